"""Intermediate tables in the folder that all executors share.

A written table cuts the lineage: if an executor is lost, later stages read the files
again instead of recomputing the scan. Tables stay until the owner of the shared folder
clears it, because the returned DataFrames read them lazily."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tessera.runtime import shared_dir

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and return a DataFrame that reads it.

    Rows hold whole texts, so they reach Python a thousand at a time during the write."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tessera-corpus/{name}-{uuid.uuid4().hex}"
    usual = spark.conf.get(_BATCH_ROWS)
    spark.conf.set(_BATCH_ROWS, "1000")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_BATCH_ROWS, usual)
    return spark.read.schema(df.schema).parquet(path)
