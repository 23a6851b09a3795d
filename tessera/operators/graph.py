"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import materialized


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``id, component``: the smallest id that links reach from each id in ``links(a, b)``.

    Two steps alternate: each node hands its larger neighbours to its smallest one, then
    its smaller neighbours. A component ends as a star around its smallest id. Every step
    groups and joins on ids only, so no component is gathered in one place, and the number
    of steps grows with the logarithm of the longest path. Links of an id to itself, repeated
    links and links with a null end are ignored. Ids may be of any type with an order.
    """
    links = materialized(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
        links = materialized(_smaller_to_least(_larger_to_least(links)), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _larger_to_least(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .where("a != b").distinct())


def _smaller_to_least(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
