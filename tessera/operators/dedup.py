"""One row per key, chosen by an explicit order.

Expressed as ``row_number() = 1`` over a window partitioned by the key. Spark plans this
as a *partial* window group limit before the shuffle (each map task keeps only its best
row per key) and a final one after it, so a key holding a large share of all rows is
reduced to one row per map task before it moves; only surviving rows are sorted by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import materialized

BROADCAST_KEYS = 8_000_000  # hashes of repeated keys that every task may have


def first_per_key(df: DataFrame, keys: list[str], order: list[Column], latest: bool = False) -> DataFrame:
    """Keep, for each ``keys`` value, the row with the smallest ``order`` tuple (nulls
    before every value), or the largest when ``latest`` (nulls after every value).
    Remaining columns break full ties, so the choice never depends on partitioning.
    Output columns keep the input's order."""
    def direction(c: Column) -> Column:
        return c.desc_nulls_last() if latest else c.asc_nulls_first()

    rest = [F.col(c) for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*[direction(o) for o in order], *[direction(c) for c in rest])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """Each value of ``key`` (null is one) with its number of rows ``_n``, for keys that most
    rows have to themselves.

    Combining such keys before they move would save nothing and make every task hold all keys
    that it reads. So they are dealt out first, always to as many tasks as the session has
    shuffle partitions, and a task holds its share only."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.select(key).repartition(tasks, key).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def _repeated_hashes(own: DataFrame) -> DataFrame:
    """The values of ``_hash`` on more than one row."""
    return materialized(rows_per_key(own, "_hash").filter(F.col("_n") > 1).select("_hash"), "repeated-keys")


def split_by_repeated_key(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``df`` as (rows that have their key to themselves, all others).

    Only hashes of the keys are moved and counted; the rows themselves are neither sorted nor
    moved. A row whose hash another key shares counts among the others."""
    own = df.withColumn("_hash", F.xxhash64(*keys))
    repeated = _repeated_hashes(own)
    return (own.join(repeated, "_hash", "left_anti").select(*df.columns),
            own.join(repeated, "_hash", "left_semi").select(*df.columns))


def rows_of_repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` without rows that have their key to themselves, for keys that seldom repeat.

    A few of those may stay: rows whose hash another key shares, and all rows when more than
    BROADCAST_KEYS keys repeat."""
    own = df.withColumn("_hash", F.xxhash64(*keys))
    repeated = _repeated_hashes(own)
    return df if repeated.count() > BROADCAST_KEYS else own.join(F.broadcast(repeated), "_hash", "left_semi").select(*df.columns)


def first_per_rarely_repeated_key(df: DataFrame, keys: list[str], order: list[Column], latest: bool = False) -> DataFrame:
    """:func:`first_per_key` for keys that most rows have to themselves.

    Only rows of repeated keys are compared; all others stay as they are. The result is the
    same however often keys repeat: with more than BROADCAST_KEYS repeated keys all rows are
    compared."""
    own = df.withColumn("_hash", F.xxhash64(*keys))
    repeated = _repeated_hashes(own)
    if repeated.count() > BROADCAST_KEYS:
        return first_per_key(df, keys, order, latest)
    single, several = (own.join(F.broadcast(repeated), "_hash", how).select(*df.columns) for how in ("left_anti", "left_semi"))
    return single.unionByName(first_per_key(several, keys, order, latest))
