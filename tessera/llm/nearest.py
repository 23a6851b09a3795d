"""Exact top-k inner products with M-trees.

The largest inner product becomes the smallest distance once every candidate gets one
more component that brings all candidates to the same length. Each shard of candidates
is an M-tree of two levels: groups of pages, pages of vectors, each node with a centre, a
covering radius and the distance to its parent. A query opens nodes best first; stored
distances and the triangle inequality rule out nodes and vectors before any distance to
them is computed.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import matrix, usable

SHARD = 16_384
QUERY_BLOCK = 2_048
PAGE = 128
_PAGES = ("shard int, width int, grp int, page int, vec_id long, vector array<long>, extra double, "
          "to_page double")


def top_inner_products(vectors: DataFrame, k: int = 5, every: int = 50, scale: int = 256) -> DataFrame:
    """The ``k`` best matches of every row of ``vectors(vec_id, embedding)`` whose id is
    divisible by ``every``, among all rows with another id.

    Components count as ``floor(scale * x)``, and the score is their integer inner
    product. Returns ``query_id, rank, vec_id, score``; ties go to the smaller id, and a
    query with fewer candidates gets fewer rows. Vectors that are null, empty or hold null
    or non-finite components, and rows without an id, take no part; vectors of different
    lengths are not compared.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    points = (vectors.where(usable("embedding") & F.col("vec_id").isNotNull())
              .select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), F.size("embedding").alias("width")))
    count = points.count()
    shards, blocks = max(1, -(-count // SHARD)), max(1, -(-count // (every * QUERY_BLOCK)))
    pages = (points.withColumn("shard", F.expr(f"cast(pmod(xxhash64(vec_id, vector), {shards}) as int)"))
             .groupBy("shard", "width").applyInArrow(_build, _PAGES)
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    queries = (points.where(F.col("vec_id") % every == 0)
               .groupBy("vec_id", "vector", "width").agg(F.count("*").alias("n"))
               .withColumn("query", F.xxhash64("vector"))
               .withColumn("block", F.expr(f"cast(pmod(xxhash64(vec_id), {blocks}) as int)"))
               .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    keys = ("shard", "width", "block")
    found = pages.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInArrow(
        _searcher(k), "query_id long, query long, n long, vec_id long, score long")
    best = Window.partitionBy("query_id", "query").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(f"rank <= {k}")
            .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
            .select("query_id", "rank", "vec_id", "score"))


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


def _nearest_centre(points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Deal points to ``count`` of them, spread evenly; the centres and each point's choice."""
    centres = points[np.linspace(0, len(points) - 1, count).astype(int)]
    gap = (centres ** 2).sum(axis=1) - 2 * points @ centres.T
    return centres, gap.argmin(axis=1)


def _build(key, table):
    """Group one shard's vectors into pages and the pages into groups.

    Pages are cut to PAGE vectors, so equal vectors fill several pages."""
    shard, width = (k.as_py() for k in key)
    vectors = matrix(table.column("vector"))
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    extra = np.sqrt(squares.max() - squares)
    points = np.column_stack((vectors, extra))
    _, group = _nearest_centre(points, max(1, int(np.sqrt(len(points) / PAGE))))
    order = np.lexsort((extra, group))
    page = np.zeros(len(points), np.int64)
    begun = 0
    for g in np.unique(group):
        own = np.flatnonzero(group == g)
        _, near = _nearest_centre(points[own], max(1, len(own) // PAGE))
        own = own[np.argsort(near, kind="stable")]
        near = np.sort(near)
        place = np.arange(len(own)) - np.searchsorted(near, near)
        new = np.concatenate(([0], np.cumsum((np.diff(near) != 0) | (place[1:] % PAGE == 0))))
        page[own] = begun + new
        begun += new[-1] + 1
    to_page = np.zeros(len(points))
    order = np.argsort(page, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(page[order])) + 1):
        to_page[own] = _distances(points[own], points[own].mean(axis=0))
    size = len(points)
    return pa.table({"shard": pa.array([shard] * size, pa.int32()), "width": pa.array([width] * size, pa.int32()),
                     "grp": pa.array(group, pa.int32()), "page": pa.array(page, pa.int32()),
                     "vec_id": table.column("vec_id"), "vector": table.column("vector"),
                     "extra": extra, "to_page": to_page})


def _searcher(k: int):
    def search(key, tree, queries):
        out = []
        if tree.num_rows and queries.num_rows:
            nodes = _Tree(tree)
            asked = matrix(queries.column("vector"))
            names = (queries.column(c).to_pylist() for c in ("vec_id", "query", "n"))
            for own, query, n, vector in zip(*names, asked):
                out += [(own, query, n, i, s) for s, i in nodes.best(vector, own, k)]
        columns = list(zip(*out)) or [[]] * 5
        return pa.table({c: pa.array(v, pa.int64()) for c, v in zip(("query_id", "query", "n", "vec_id", "score"), columns)})
    return search


class _Tree:
    """One shard's pages in memory, with the covering radii of pages and groups."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("page")
        self.ids, self.vectors = rows.column("vec_id").to_numpy(), matrix(rows.column("vector"))
        points = np.column_stack((self.vectors, rows.column("extra").to_numpy()))
        self.longest = (points[0] ** 2).sum()
        self.inner = rows.column("to_page").to_numpy()
        page, group = rows.column("page").to_numpy(), rows.column("grp").to_numpy()
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(page)) + 1, [len(page)]))
        self.spans = list(zip(cuts[:-1], cuts[1:]))
        self.centres = np.array([points[a:b].mean(axis=0) for a, b in self.spans])
        self.radii = np.array([self.inner[a:b].max() for a, b in self.spans])
        self.groups = []
        owner = group[cuts[:-1]]
        for g in np.unique(owner):
            pages = np.flatnonzero(owner == g)
            centre = self.centres[pages].mean(axis=0)
            to_group = _distances(self.centres[pages], centre)
            self.groups.append((centre, (to_group + self.radii[pages]).max(), pages, to_group))

    def best(self, query: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The k best (score, id) of this shard, best first."""
        point = np.append(query, 0.0)
        reach = (point ** 2).sum() + self.longest
        slack = 1e-6 * (1 + np.sqrt(reach))  # for rounding in the bounds
        scores, ids, limit = np.zeros(0, np.int64), np.zeros(0, np.int64), np.inf
        heap = []
        for number, (centre, radius, _, _) in enumerate(self.groups):
            gap = np.sqrt(((centre - point) ** 2).sum())
            heap.append((gap - radius, 0, number, gap))
        heapq.heapify(heap)
        while heap:
            bound, leaf, number, gap = heapq.heappop(heap)
            if bound > limit + slack:
                break
            if not leaf:
                _, _, pages, to_group = self.groups[number]
                pages = pages[np.abs(gap - to_group) - self.radii[pages] <= limit + slack]
                for page, near in zip(pages.tolist(), _distances(self.centres[pages], point).tolist()):
                    if near - self.radii[page] <= limit + slack:
                        heapq.heappush(heap, (near - self.radii[page], 1, page, near))
                continue
            low, high = self.spans[number]
            open_ = low + np.flatnonzero(np.abs(gap - self.inner[low:high]) <= limit + slack)
            open_ = open_[self.ids[open_] != own]
            scores = np.concatenate((scores, self.vectors[open_] @ query))
            ids = np.concatenate((ids, self.ids[open_]))
            order = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[order], ids[order]
            if len(ids) == k:
                limit = np.sqrt(max(0.0, reach - 2.0 * scores[-1]))
        return list(zip(scores.tolist(), ids.tolist()))
