"""Date and timestamp parsing without time zones."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import strip_whitespace

_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?$"
_DAY_FIRST = r"^\d{2}-\d{2}-\d{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(c) -> Column:
    """``yyyy-MM-dd`` text naming a real calendar date, else null."""
    s = _col(c)
    return F.when(s.rlike(_ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))


def _is_day_first_shape(s: Column) -> Column:
    return (F.length(s) == 10) & (F.substring(s, 3, 1) == "-") & (F.substring(s, 6, 1) == "-")


def order_timestamp(c) -> Column:
    """Mixed order-date text to a zoneless timestamp.

    After stripping white space, 10 characters with ``-`` third and sixth are read as
    ``dd-MM-yyyy`` at midnight; anything else must be an ISO date or date-time (``T`` or
    a space between, optional fraction of seconds). Impossible dates give null.
    """
    s = strip_whitespace(c)
    day_first = F.when(s.rlike(_DAY_FIRST),
                       F.try_to_date(s, "dd-MM-yyyy").cast("timestamp_ntz"))
    generic = F.when(s.rlike(_ISO_DATETIME), s.try_cast("timestamp_ntz"))
    return F.when(_is_day_first_shape(s), day_first).otherwise(generic)


def order_date_form(c) -> Column:
    """Classify order-date text: ``missing``, ``day_first``, ``generic`` or ``unparsable``."""
    s = strip_whitespace(c)
    ts = order_timestamp(c)
    return (F.when(_col(c).isNull() | (s == ""), F.lit("missing"))
             .when(ts.isNull(), F.lit("unparsable"))
             .when(_is_day_first_shape(s), F.lit("day_first"))
             .otherwise(F.lit("generic")))


def month_offset(later, earlier) -> Column:
    """Whole calendar months between two dates: 12 x years + months, ignoring days."""
    a, b = _col(later), _col(earlier)
    return (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))
