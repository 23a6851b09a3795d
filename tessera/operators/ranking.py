"""Global orderings without a single-partition window.

A window with no ``partitionBy`` pulls the whole table into one task. These operators
range-partition by the sort key instead: Spark samples split points, every partition
holds one contiguous slice of the order, and a tiny per-partition table (one row per
partition, a proven size bound) is broadcast to turn local results into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.runtime import shared_dir


def _slices(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def _fixed(sliced: DataFrame) -> DataFrame:
    """Write the slices down once. Spark samples split points anew for every exchange, so
    two branches over one range partitioning could otherwise see different slices."""
    sc = sliced.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(sliced.sparkSession)}/checkpoints")
    return sliced.checkpoint()


def _partition_offsets(tagged: DataFrame, weight: Column, name: str) -> DataFrame:
    """Per partition id: the sum of ``weight`` over all earlier partitions, and the grand
    total. At most one row per partition."""
    per = tagged.groupBy("_pid").agg(F.sum(weight).alias("_w"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return per.select(
        "_pid",
        F.coalesce(F.sum("_w").over(before), F.lit(0).cast(per.schema["_w"].dataType)).alias(name),
        F.sum("_w").over(everything).alias(f"{name}_total"),
    )


def global_position(df: DataFrame, order: list[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (which must be a total order,
    e.g. ending in a unique key) and ``<name>_total``, the row count.

    Rows are range-partitioned and sorted within partitions; the index inside a
    partition comes from ``monotonically_increasing_id`` (partition id in the upper
    bits, row index in the lower 33 bits), offsets from the per-partition counts.
    """
    ranged = df.repartitionByRange(_slices(df, partitions), *order).sortWithinPartitions(*order)
    tagged = _fixed(ranged
                    .withColumn("_pid", F.spark_partition_id())
                    .withColumn("_idx", F.monotonically_increasing_id()
                                - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    offsets = _partition_offsets(tagged, F.lit(1).cast("bigint"), "_off")
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_off") + F.col("_idx") + 1)
            .withColumnRenamed("_off_total", f"{name}_total")
            .drop("_pid", "_idx", "_off"))


def ntile_of(position, total, buckets: int) -> Column:
    """``ntile(buckets)`` from a 1-based position: groups of near-equal size, the first
    ``total mod buckets`` groups one larger."""
    p = F.col(position) if isinstance(position, str) else position
    n = F.col(total) if isinstance(total, str) else total
    small = F.floor(n / buckets)
    extra = n % buckets
    big_span = extra * (small + 1)
    return (F.when(p <= big_span, F.ceil(p / (small + 1)))
             .otherwise(extra + F.ceil((p - big_span) / small))).cast("int")


def cumulative_by_value(df: DataFrame, value: str, name: str = "cumulative",
                        partitions: int | None = None) -> DataFrame:
    """For every row, the sum of ``value`` over all rows whose value is greater than or
    equal to its own (equal values share one cumulative sum).

    Rows are first combined per distinct value (so a value held by many rows is one
    row), the distinct values are range-partitioned in descending order, summed inside
    each slice, shifted by the broadcast totals of earlier slices and joined back.
    """
    per_value = df.groupBy(value).agg(F.sum(value).alias("_vs"))
    ranged = per_value.repartitionByRange(_slices(df, partitions), F.col(value).desc())
    tagged = _fixed(ranged.withColumn("_pid", F.spark_partition_id()))
    running = Window.partitionBy("_pid").orderBy(F.col(value).desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_run", F.sum("_vs").over(running))
    offsets = _partition_offsets(tagged, F.col("_vs"), "_off")
    cum = (local.join(F.broadcast(offsets), "_pid")
           .select(value, (F.col("_off") + F.col("_run")).alias(name),
                   F.col("_off_total").alias(f"{name}_total")))
    return df.join(cum, value)


def previous_in_group(df: DataFrame, group: str, order: list[str], value: str, name: str = "previous",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: the ``value`` of the previous row of the same ``group`` in ``order``
    (``order`` must make rows unique within a group), null for a group's first row.

    Equivalent to ``lag(value) over (partition by group order by order)`` without putting
    a whole group in one task: rows are range-partitioned on ``(group, order)``, so a hot
    group spans several slices; lags are computed inside each (slice, group), and the
    first row of a group in a slice takes the last row of the nearest earlier non-empty
    slice when it belongs to the same group (a broadcast table of one row per slice)."""
    keys = [group] + order
    ranged = df.repartitionByRange(_slices(df, partitions), *[F.col(k) for k in keys])
    tagged = _fixed(ranged.withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy("_pid", group).orderBy(*[F.col(c) for c in order])
    local = tagged.withColumn("_lag", F.lag(value).over(w)).withColumn("_rn", F.row_number().over(w))
    last = tagged.groupBy("_pid").agg(F.max(F.struct(*[F.col(k) for k in keys], F.col(value).alias("_v")))
                                      .alias("_last"))
    before = Window.orderBy("_pid")
    edges = last.select("_pid", F.lag("_last").over(before).alias("_prev_last"))
    patched = local.join(F.broadcast(edges), "_pid", "left").withColumn(
        name,
        F.when(F.col("_rn") > 1, F.col("_lag"))
         .when(F.col(f"_prev_last.{group}") == F.col(group), F.col("_prev_last._v")))
    return patched.drop("_pid", "_lag", "_rn", "_prev_last")


def dense_rank_within(df: DataFrame, group: str, value: str, name: str = "rank", descending: bool = True,
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: ``dense_rank()`` of ``value`` within ``group`` (highest first when
    ``descending``; null values rank last, a null group is one group), without sorting
    a whole group in one task.

    Distinct (group, value) pairs get global positions from a range-partitioned order;
    a group's dense rank is its pair's position minus the group's first position plus
    one. The pairs are joined back null-safely."""
    order_value = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    pairs = df.select(group, value).distinct()
    placed = global_position(pairs, [F.col(group).asc_nulls_first(), order_value], name="_pos",
                             partitions=partitions)
    starts = placed.groupBy(F.col(group).alias("_g")).agg(F.min("_pos").alias("_start"))
    ranks = (placed.join(starts, F.col(group).eqNullSafe(F.col("_g")))
             .select(F.col(group).alias("_rg"), F.col(value).alias("_rv"),
                     (F.col("_pos") - F.col("_start") + 1).cast("int").alias(name)))
    joined = df.join(ranks, F.col(group).eqNullSafe(F.col("_rg")) & F.col(value).eqNullSafe(F.col("_rv")))
    return joined.drop("_rg", "_rv")


def exact_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, str], weight: str | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Per ``group``: ``count``, ``least`` and ``most``, and the exact quantiles of ``value``.

    ``quantiles`` maps output names to decimals such as ``"0.25"``. With n values in ascending
    order, the quantile q lies at position ``1 + q (n - 1)``, interpolated between its
    neighbours. ``weight`` says how often a row counts (default once). Null values are left
    out; a null group is a group.

    Equal values are counted first. Distinct (group, value) pairs then get their ranks from a
    range-partitioned order, so no group is sorted in one task."""
    each = F.lit(1) if weight is None else F.col(weight)
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.sum(each).cast("bigint").alias("_n"))
    order = [F.col(group).asc_nulls_first(), F.col(value).asc()]
    tagged = _fixed(counts.repartitionByRange(_slices(df, partitions), *order).withColumn("_pid", F.spark_partition_id()))
    running = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (tagged.withColumn("_run", F.sum("_n").over(running))
              .join(F.broadcast(_partition_offsets(tagged, F.col("_n"), "_off")), "_pid")
              .select(group, value, "_n", (F.col("_off") + F.col("_run") - F.col("_n")).alias("_before")))
    sizes = placed.groupBy(F.col(group).alias("_g")).agg(
        F.min("_before").alias("_start"), F.sum("_n").alias("_count"), F.min(value).alias("_least"), F.max(value).alias("_most"))
    ranked = placed.join(sizes, F.col(group).eqNullSafe(F.col("_g"))).withColumn("_before", F.col("_before") - F.col("_start"))
    found, columns = [], []
    for i, (name, q) in enumerate(quantiles.items()):
        place = F.lit(q).cast("decimal(9,6)") * (F.col("_count") - 1).cast("decimal(20,0)")
        for end, rank in (("low", F.floor(place)), ("high", F.ceil(place))):
            holds = (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_n"))
            found.append(F.max(F.when(holds, F.col(value))).cast("double").alias(f"_{end}{i}"))
        found.append(F.first(place - F.floor(place)).cast("double").alias(f"_part{i}"))
        columns.append((F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * F.col(f"_part{i}")).alias(name))
    return ranked.groupBy(group).agg(
        F.first("_count").alias("count"), F.first("_least").alias("least"), F.first("_most").alias("most"), *found).select(
        group, "count", "least", "most", *columns)
