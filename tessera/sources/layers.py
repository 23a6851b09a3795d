"""Stored layers: tables derived once from the inputs and read by every later query.

A layer lives in a folder named by a fingerprint of its inputs (path, size and
modification time of every file) and the version of the rules that build it, so a
changed input or a new version builds a fresh layer, and an unchanged one is read back
instead of being recomputed by each query. Versions inside it are published by a
marker file only once complete.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import hadoop_path, table_exists, write_tables


def input_fingerprint(spark: SparkSession, paths: list[str], version: int) -> str:
    """A name for the state of all files under ``paths`` and the ``version`` of the rules.

    Spark lists the files; only their path, size and time are read, never their content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = files.select(F.xxhash64("path", "length", "modificationTime").alias("h")).agg(
        F.count("*").alias("n"), F.bit_xor("h").alias("x")).first()
    return hashlib.sha1(f"{version}|{state.n}|{state.x}".encode()).hexdigest()[:16]


def _published(spark: SparkSession, base: str) -> list[str]:
    fs, hpath = hadoop_path(spark, base)
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, "_DONE_*")
    found = fs.globStatus(pattern) or []
    return sorted(st.getPath().getName()[len("_DONE_"):] for st in found)


def stored_layer(spark: SparkSession, base: str, names: list[str],
                 build: Callable[[str], dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """Read the tables ``names`` of the layer under ``base``, building it first when no
    version has been published.

    A build writes a fresh ``v-<id>`` folder (``build(folder)`` may write tables itself
    and returns any further frames to write there) and then publishes it by creating
    the marker ``_DONE_<id>``. Readers use the earliest published version, so a build
    that stopped midway is never read, concurrent builders never overwrite each other,
    and nothing is deleted."""
    published = _published(spark, base)
    if not published:
        version = uuid.uuid4().hex[:16]
        folder = f"{base}/v-{version}"
        write_tables({f"{folder}/{name}": df for name, df in build(folder).items()})
        missing = [n for n in names if not table_exists(spark, f"{folder}/{n}")]
        if missing:
            raise RuntimeError(f"layer build did not write {missing}")
        fs, hpath = hadoop_path(spark, base)
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath, f"_DONE_{version}")
        fs.create(marker, False).close()
        published = _published(spark, base)
    folder = f"{base}/v-{published[0]}"
    return {n: spark.read.parquet(f"{folder}/{n}") for n in names}
