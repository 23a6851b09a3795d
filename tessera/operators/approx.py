"""Approximate aggregates for tables too large to sort or count exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantile_cut_points(df: DataFrame, value: str, probabilities: list[float],
                        accuracy: int = 20000) -> list:
    """Approximate quantiles of ``value`` (rank error about ``1/accuracy`` of the rows),
    computed in one distributed pass; only the few cut points reach the driver."""
    row = df.agg(F.percentile_approx(value, probabilities, accuracy).alias("q")).first()
    return list(row["q"]) if row and row["q"] is not None else []


def bucket_descending(value: Column, cut_points_desc: list) -> Column:
    """Bucket 1 for values above the first cut point, 2 above the second, and so on;
    equal values always share a bucket."""
    expr = None
    for i, cut in enumerate(cut_points_desc, start=1):
        cond = value > F.lit(cut)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    last = len(cut_points_desc) + 1
    return F.lit(last) if expr is None else expr.otherwise(F.lit(last))
