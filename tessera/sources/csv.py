"""CSV with quoting that survives commas, doubled quotes, JSON text and padding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.functions import empty_to_null

# Options shared by reader and writer so that a written file reads back cell for cell.
# Null is written as the conventional backslash-N token and empty text as ``""``, so the two
# stay distinct (a text cell holding exactly that token reads back as null).
NULL_TOKEN = "\\N"
_ROUND_TRIP = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", null_token: str = NULL_TOKEN) -> str:
    """Write with a header and no index column, replacing earlier output.

    Leading and trailing spaces are kept (Spark trims them by default); empty text is
    written as ``""`` and null as ``null_token``.
    """
    (df.write.mode(mode)
       .options(**_ROUND_TRIP)
       .option("ignoreLeadingWhiteSpace", "false")
       .option("ignoreTrailingWhiteSpace", "false")
       .option("emptyValue", '""')
       .option("nullValue", null_token)
       .csv(path))
    return path


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None,
             infer_types: bool = False, null_token: str = NULL_TOKEN) -> DataFrame:
    """Read CSV written by :func:`write_csv` (or any quoted CSV with a header).

    With ``schema`` the types are declared; with ``infer_types`` Spark samples them
    (an extra pass, for exploration only); otherwise every column is text.
    """
    reader = (spark.read.options(**_ROUND_TRIP)
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("emptyValue", "")
              .option("nullValue", null_token))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true" if infer_types else "false")
    return reader.csv(path)


def write_csv_export(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> str:
    """Write ``df`` as other systems export tables: a header, every cell in quotes, null as an
    empty cell. Cells may hold line breaks, so a file can only be read by one task; files
    are therefore kept to ``rows_per_file``."""
    (df.select(*[F.col(f"`{c}`").cast("string") for c in df.columns]).write.mode("overwrite").options(**_ROUND_TRIP)
       .option("quoteAll", "true").option("maxRecordsPerFile", rows_per_file)
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .option("emptyValue", "").option("nullValue", "")
       .csv(path))
    return path


def read_csv_text(spark: SparkSession, path: str | list[str], columns: list[str]) -> DataFrame:
    """Raw landing read: every column as text exactly as it stands in the file, an empty
    cell as null."""
    cells = (spark.read.options(**_ROUND_TRIP).schema(StructType([StructField(c, StringType()) for c in columns]))
             .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    return cells.select(*[empty_to_null(f"`{c}`").alias(c) for c in columns])
