"""Readers and writers: raw input tables, layered Parquet tables and CSV."""

from tessera.sources.tables import (
    materialized,
    path_exists,
    read_source,
    register_views,
    table_exists,
    write_counted,
    write_table,
    write_tables,
)
from tessera.sources.csv import read_csv, read_csv_text, write_csv, write_csv_export
from tessera.sources.sql_batch import sql_batch

__all__ = [
    "materialized", "path_exists", "read_source", "register_views", "table_exists",
    "write_counted", "write_table", "write_tables",
    "read_csv", "read_csv_text", "write_csv", "write_csv_export", "sql_batch",
]
