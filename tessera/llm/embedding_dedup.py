"""Near-duplicate vectors: random-hyperplane hashing, exact cosine, connected components.

Equal vectors collapse into one node first. The signs of projections on random
hyperplanes give each node one bucket in each of several tables; nodes that share a
bucket are compared exactly. The numbers of bits and tables follow from the number of
nodes and the wanted recall. Crowded buckets are cut into parts and every pair of parts
is its own group, so no task holds more than two parts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components
from tessera.llm.scratch import stored
from tessera.llm.vectors import matrix, usable

PART = 2000
BUCKET_NODES = 512


def tables_for(nodes: int, threshold: float, recall: float) -> tuple[int, int]:
    """Bits per table and number of tables: buckets hold about BUCKET_NODES unrelated
    nodes, and a pair exactly at the threshold shares a bucket with chance ``recall``."""
    bits = min(30, max(1, math.ceil(math.log2(max(2, nodes / BUCKET_NODES)))))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - agree))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, recall: float = 0.995,
                           seed: int = 11) -> DataFrame:
    """Link rows of ``vectors(vec_id, embedding)`` whose cosine is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (the id is its
    component's). Found links are exact; a pair at the threshold is found with chance
    ``recall`` and closer pairs more surely. Rows whose vector is null, empty, zero or has
    null or non-finite components, and rows without an id, link with nothing. Vectors of
    different lengths never link.
    """
    alive = usable("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "embedding", F.when(alive, F.xxhash64("embedding")).alias("node"))
    nodes = stored(rows.where("node is not null").groupBy("node", F.size("embedding").alias("width"))
                   .agg(F.min("vec_id").alias("least"), F.count("*").alias("n"),
                        F.first("embedding").alias("embedding")), "nodes")
    bits, tables = tables_for(nodes.count(), threshold, recall)
    signed = stored(nodes.mapInArrow(_signer(bits, tables, seed), nodes.limit(0).selectExpr(
        "*", "cast(array() as array<int>) as codes").schema), "signed")
    place = [F.posexplode("codes").alias("tab", "code")]
    crowded = stored(signed.select("width", *place).groupBy("width", "tab", "code").count().where(f"count > {PART}")
                     .select("width", "tab", "code", F.ceil(F.col("count") / PART).alias("parts")), "crowded")
    parts = F.coalesce("parts", F.lit(1))
    found = stored(
        signed.select("*", *place).join(crowded, ["width", "tab", "code"], "left")
        .withColumn("part", F.pmod("node", parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .groupBy("width", "tab", "code", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .applyInArrow(_linker(threshold), "node long, links long, root long"), "found")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = (nodes.select("node", "least", "n").join(groups, F.col("node") == F.col("id"), "left")
             .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(least, "component").select(
        F.col("node").alias("key"), "component_id", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"))
    component = F.coalesce("component_id", "vec_id")
    return (rows.join(named, F.col("node") == F.col("key"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                    component.cast("long").alias("component_id"), (F.col("vec_id") == component).alias("kept")))


def _signer(bits: int, tables: int, seed: int):
    def sign(batches):
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            codes = np.zeros((batch.num_rows, tables), np.int32)
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                if width not in planes:
                    planes[width] = np.random.default_rng([seed, int(width)]).standard_normal((int(width), bits * tables))
                at = np.flatnonzero(widths == width)
                signs = matrix(batch.column("embedding").take(pa.array(at))) @ planes[width] > 0
                codes[at] = signs.reshape(len(at), tables, bits) @ (1 << np.arange(bits))
            lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, tables, dtype=np.int32), codes.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "codes"])
    return sign


def _linker(threshold: float):
    def link(key, table):
        _, tab, _, low, high = (k.as_py() for k in key)
        part = table.column("part").to_numpy()
        node, weight = (table.column(c).to_numpy() for c in ("node", "n"))
        codes, points = matrix(table.column("codes"))[:, :tab], matrix(table.column("embedding"))
        points = points / np.abs(points).max(axis=1, keepdims=True)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        left, right = np.flatnonzero(part == low), np.flatnonzero(part == high)
        links, label = np.zeros(len(node), np.int64), np.arange(len(node))
        for start in range(0, len(left), 256):
            rows = left[start:start + 256]
            a, b = np.nonzero(points[rows] @ points[right].T >= threshold)
            a, b = rows[a], right[b]
            new = (node[a] != node[b]) & ~(codes[a] == codes[b]).any(axis=1)  # not met in an earlier table
            a, b = a[new], b[new]
            np.add.at(links, a, weight[b])
            if low != high:
                np.add.at(links, b, weight[a])
            for i, near in zip(*_runs(a, b)):
                met = np.unique(label[np.append(near, i)])
                if len(met) > 1:
                    label[np.isin(label, met)] = met[0]
        hit = links > 0
        return pa.table({"node": node[hit], "links": links[hit], "root": node[label[hit]]})
    return link


def _runs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct values of sorted ``a``, each with its share of ``b``."""
    if not len(a):
        return a, []
    cuts = np.flatnonzero(np.diff(a)) + 1
    return a[np.concatenate(([0], cuts))], np.split(b, cuts)
