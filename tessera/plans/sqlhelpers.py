"""Fragments for DuckDB reference SQL that state results exactly.

Rounded ratios are computed with integer arithmetic (DuckDB divides decimals in
floating point), rounding half away from zero: for integers ``n`` and ``d`` and
``places`` decimals, ``sign(n x d) x floor((2|n| x 10^places x scale + |d|) / 2|d|)``.
"""

from __future__ import annotations


def ratio(n: str, d: str, scale: int = 100, places: int = 2) -> str:
    """``round(n x scale / d, places)`` as DOUBLE, null when ``d`` is 0 or null; ``n``
    and ``d`` must be integer-valued expressions."""
    unit = 10 ** places
    n_, d_ = f"CAST(({n}) AS HUGEINT)", f"CAST(({d}) AS HUGEINT)"
    return (f"(CASE WHEN {d_} = 0 THEN NULL ELSE CAST(sign({n_}) * sign({d_}) * "
            f"((2 * abs({n_}) * {scale * unit} + abs({d_})) // (2 * abs({d_}))) AS DOUBLE) / {unit} END)")


def micro(x: str) -> str:
    """A decimal with at most 6 places as an exact integer count of millionths."""
    return f"CAST(({x}) * 1000000 AS HUGEINT)"


def money(x: str) -> str:
    """Round a decimal to 2 places half away from zero, as DOUBLE."""
    return f"CAST(ROUND({x}, 2) AS DOUBLE)"


def strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def title_case(x: str) -> str:
    return (rf"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform("
            rf"regexp_extract_all({strip(x)}, '(\pL+|\PL+)'), lambda r: CASE WHEN regexp_matches(r, '^\pL') "
            rf"THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END")


def iso_date(x: str) -> str:
    return rf"(CASE WHEN regexp_full_match({x}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST({x} AS DATE) END)"


def int_text(x: str) -> str:
    return (rf"(CASE WHEN regexp_full_match({x}, '\s*[+-]?\d+\s*') "
            rf"THEN TRY_CAST(regexp_replace({x}, '\s', '', 'g') AS INTEGER) END)")


def dec_text(x: str, p: int, s: int) -> str:
    return (rf"(CASE WHEN regexp_full_match({x}, '\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*') "
            rf"THEN TRY_CAST(regexp_replace({x}, '\s', '', 'g') AS DECIMAL({p},{s})) END)")
