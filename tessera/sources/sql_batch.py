"""Run named SQL statements in order over registered views, recording each outcome."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def sql_batch(spark: SparkSession, statements: dict[str, str], out: str | None = None,
              args: dict | None = None) -> DataFrame:
    """Run ``statements`` (name -> SQL) in order with named parameter markers bound from
    ``args`` (``:start`` and so on, bound by Spark, never pasted into the text). Each
    result is written to ``<out>/<name>`` when ``out`` is given. A failing statement is
    recorded and the rest still run. Returns seq, name, succeeded, row_count, error."""
    rows = []
    for seq, (name, text) in enumerate(statements.items(), start=1):
        try:
            used = {k: v for k, v in (args or {}).items() if f":{k}" in text}
            df = spark.sql(text, args=used or None)
            if out:
                df.write.mode("overwrite").parquet(f"{out}/{name}")
                count = spark.read.parquet(f"{out}/{name}").count()
            else:
                count = df.count()
            rows.append((seq, name, "Yes", count, None))
        except Exception as exc:  # one failing statement must not stop the batch
            log.warning("statement %s failed: %s", name, exc)
            rows.append((seq, name, "No", None, str(exc).strip() or type(exc).__name__))
    return spark.createDataFrame(rows, "seq int, name string, succeeded string, row_count bigint, error string")
