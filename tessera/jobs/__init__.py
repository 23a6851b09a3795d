"""Runnable jobs. Every function takes ``(spark, root)`` where ``root`` is the folder of
input tables (``<root>/<table>.parquet``) and returns a DataFrame. Jobs that write
tables put them under :func:`tessera.runtime.job_dir` and return what they wrote."""
