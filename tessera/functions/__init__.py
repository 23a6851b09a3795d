"""Column expressions built from Spark's native functions (no Python UDFs)."""

from tessera.functions.text import (
    email_problem,
    empty_to_null,
    strip_whitespace,
    title_case_runs,
)
from tessera.functions.dates import (
    iso_date,
    month_offset,
    order_date_form,
    order_timestamp,
)
from tessera.functions.numbers import (
    exact_mean,
    exact_ratio,
    line_revenue,
    parse_decimal,
    parse_int,
    round_money,
)

__all__ = [
    "email_problem", "empty_to_null", "strip_whitespace", "title_case_runs",
    "iso_date", "month_offset", "order_date_form", "order_timestamp",
    "exact_mean", "exact_ratio", "line_revenue", "parse_decimal", "parse_int", "round_money",
]
