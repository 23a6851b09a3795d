"""Profiling and data-quality operators; each is one or two aggregation passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, simple type and non-null count, plus the row
    count. One aggregation computes every count."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(cols)])
    stack = ", ".join(
        f"{i + 1}, '{c}', '{df.schema[c].dataType.simpleString()}', _nn{i}" for i, c in enumerate(cols))
    return counts.selectExpr(
        f"stack({len(cols)}, {stack}) as (position, column_name, data_type, non_null_count)",
        "_rows as row_count",
    ).select(F.col("position").cast("int"), "column_name", "data_type",
             F.col("non_null_count").cast("bigint"), F.col("row_count").cast("bigint"))


def null_counts(df: DataFrame, columns: list[str] | None = None, empty_is_missing: bool = True) -> DataFrame:
    """Per column: cells that are null (or empty text when ``empty_is_missing``), with the
    table's row count. Blank or unparsable text is not missing."""
    cols = columns or df.columns

    def missing(c):
        col = F.col(f"`{c}`")
        if empty_is_missing and df.schema[c].dataType.simpleString() == "string":
            return col.isNull() | (col == "")
        return col.isNull()

    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(missing(c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    stack = ", ".join(f"'{c}', _m{i}" for i, c in enumerate(cols))
    return counts.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, null_count)",
                             "_rows as row_count")


def duplicate_row_stats(df: DataFrame) -> DataFrame:
    """One row: all rows, distinct whole rows, and surplus copies (three equal rows add 2)."""
    versions = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return versions.agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")) \
        .select(F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                F.col("distinct_rows").cast("bigint"),
                (F.coalesce("row_count", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"))


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Key values on two or more rows: ``copies`` (rows) and ``distinct_versions``.

    Identical copies are combined map-side before the key shuffle, so a hot key costs
    one row per distinct version. Null keys are ignored.
    """
    versions = (df.filter(F.col(key).isNotNull())
                .groupBy(*[F.col(f"`{c}`") for c in df.columns])
                .agg(F.count(F.lit(1)).alias("_n")))
    return (versions.groupBy(key)
            .agg(F.sum("_n").cast("bigint").alias("copies"),
                 F.count(F.lit(1)).cast("bigint").alias("distinct_versions"))
            .filter(F.col("copies") > 1))


def value_counts(df: DataFrame, column: str, name: str = "row_count") -> DataFrame:
    """Frequency of each value exactly as written (null is one value)."""
    return df.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias(name))
