"""Parquet tables: raw inputs named ``<root>/<name>.parquet`` and layer tables
``<root>/<layer>/<name>`` written whole by each run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.runtime import shared_dir


def read_source(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one raw input table; ``columns`` prunes the scan to what the caller needs."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system and path object for ``path`` (for listings and markers)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def table_exists(spark: SparkSession, path: str) -> bool:
    """A table counts as present only once its write committed (``_SUCCESS`` marker)."""
    fs, hpath = hadoop_path(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, "_SUCCESS")
    return bool(fs.exists(marker))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` whole to ``path`` (replacing earlier contents by default).

    Spark's committer writes into a staging area and publishes files at job commit, so
    a stopped run leaves no ``_SUCCESS`` marker and readers treat the table as missing
    until a rerun replaces it. Callers must never write to a path the same plan reads.
    """
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_counted(outputs: dict[str, DataFrame]) -> dict[str, int]:
    """Write DataFrames (path -> frame) whole, as :func:`write_tables` does, and return the
    rows of each, counted while they were written instead of by another scan."""
    seen = {path: Observation() for path in outputs}
    write_tables({path: df.observe(seen[path], F.count(F.lit(1)).alias("rows")) for path, df in outputs.items()})
    return {path: rows.get["rows"] for path, rows in seen.items()}


def register_views(spark: SparkSession, tables: dict[str, str], fmt: str = "parquet") -> list[str]:
    """Expose stored tables to SQL under their names; missing tables are skipped.

    Returns the names that were registered.
    """
    registered = []
    for name, path in tables.items():
        if not table_exists(spark, path):
            spark.catalog.dropTempView(name)  # an earlier batch may have left one
            continue
        spark.read.format(fmt).load(path).createOrReplaceTempView(name)
        registered.append(name)
    return registered


def write_tables(outputs: dict[str, DataFrame], fmt: str = "parquet", max_parallel: int = 4) -> dict[str, str]:
    """Write independent DataFrames (path -> frame) whole, as concurrent Spark jobs.

    Each write is its own job; submitting them from a few driver threads lets small
    jobs share the executors instead of queueing one after another. The outputs must
    not read each other."""
    from concurrent.futures import ThreadPoolExecutor

    def one(item):
        path, df = item
        return write_table(df, path, fmt)

    if len(outputs) <= 1 or max_parallel <= 1:
        return {p: write_table(df, p, fmt) for p, df in outputs.items()}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(outputs))) as pool:
        list(pool.map(one, outputs.items()))
    return {p: p for p in outputs}


def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder that all executors share and return it read back.

    This cuts the lineage: later stages and lost executors read files instead of computing
    ``df`` again. The folder stays until the owner of the shared folder clears it, because
    the returned DataFrame reads it lazily."""
    path = f"{shared_dir(df.sparkSession)}/tessera/scratch/{name}-{uuid.uuid4().hex}"
    return df.sparkSession.read.schema(df.schema).parquet(write_table(df, path))
