"""Text repair expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: spaces, tabs, line breaks, form feeds.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove surrounding white space; Spark's ``trim`` only removes spaces."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def empty_to_null(c) -> Column:
    """Empty text becomes null; other values, including blanks, stay."""
    col = _col(c)
    return F.when(col == "", F.lit(None)).otherwise(col)


def title_case_runs(c) -> Column:
    """Strip, then capitalise every maximal run of letters (any script).

    ``'  YO-YO 370  '`` becomes ``'Yo-Yo 370'``: unlike ``initcap``, a capital follows any
    non-letter, not only a space. Non-letter runs are copied unchanged, so the rule is
    idempotent.
    """
    runs = F.regexp_extract_all(strip_whitespace(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def email_problem(c) -> Column:
    """Why an email is invalid, or null when it is valid.

    Invalid means null, no ``@``, ending in ``@``, or nothing between the first and second
    ``@``. No trimming or case folding is applied.
    """
    e = _col(c)
    missing_at = e.isNull() | ~e.contains("@")
    missing_domain = e.endswith("@") | (F.split_part(e, F.lit("@"), F.lit(2)) == "")
    return (F.when(missing_at, F.lit("Missing @ symbol"))
             .when(missing_domain, F.lit("Missing domain")))
