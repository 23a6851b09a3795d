"""Hard negatives for contrastive training: rows of another label that score close to,
but below, an anchor's positives.

The negatives come from a threshold join. Each shard of rows is indexed by blocks of
dimensions, those of most weight first; a row leaves out its last blocks where their norm
alone can't lift any pair to the lowest score asked for. Anchors gather partial scores from
the index. What the norms of the left-out dimensions allow above and below them rules
pairs out; the others are scored exactly, from a high threshold downwards, until every
window of an anchor is full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.scratch import stored
from tessera.llm.vectors import matrix, usable

SHARD = 16_384  # rows in a shard
ANCHORS = 16_384  # anchors that meet a shard at once
CHUNK = 256  # anchors whose partial scores are held at once
BLOCKS = 8  # of dimensions
STEPS = 8  # from the highest threshold to the lowest
_EXACT = float(1 << 52)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10,
                   low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """Mine ``vectors(vec_id, label, embedding)`` for the rows where ``anchor`` holds.

    Components count as ``floor(scale * x)``; a row's score is its integer inner product with
    the anchor, and equal scores rank by the smaller id. An anchor's positives are its first
    ``positives`` other rows of its label. For each of them, the negatives are the first
    ``negatives`` rows of other labels that score between ``low`` and ``high`` percent of it,
    both included. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; what finds no row in its window has none.

    Rows without an id or a label, and vectors that are null, empty or hold null or
    non-finite components, take no part; vectors of different lengths are not compared. An
    id on several rows counts once, with its smallest label and vector. Other columns are
    ignored.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    points = (vectors.where(usable("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
              .groupBy(F.col("vec_id").cast("long").alias("vec_id"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
              .agg(F.min(F.struct(F.col("label").cast("string").alias("label"), whole.alias("vector"))).alias("p"))
              .select("vec_id", "anchor", "p.label", "p.vector", F.size("p.vector").alias("width")))
    points = stored(points, "points")
    sizes = points.agg(F.count("*"), F.count_if("anchor")).first()
    shards, blocks = max(1, -(-sizes[0] // SHARD)), max(1, -(-sizes[1] // ANCHORS))
    rows = (points.withColumn("shard", F.expr(f"cast(pmod(xxhash64(vec_id), {shards}) as int)"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def meet(asked: DataFrame, search, schema: str) -> DataFrame:
        own = asked.select(*[F.col(c).alias(c) for c in asked.columns])  # other columns than those of ``rows``
        spread = (own.withColumn("block", F.expr(f"cast(pmod(xxhash64(vec_id), {blocks}) as int)"))
                  .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
        keys = ("shard", "width", "block")
        return spread.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(search, schema)

    anchors = points.where("anchor")
    near = _first(meet(anchors, _positives(positives), "anchor_id long, positive_id long, positive_score long"),
                  ["anchor_id"], "positive", positives)
    lists = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("positive_score").alias("positive_scores"))
    far = meet(anchors.join(stored(lists, "positives"), "vec_id"), _negatives(negatives, low, high),
               "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(far, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _first(found: DataFrame, keys: list[str], name: str, k: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.col(f"{name}_score").desc(), f"{name}_id")
    return found.withColumn("rank", F.row_number().over(best)).where(f"rank <= {k}")


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all integer rows of ``a`` and ``b``."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < _EXACT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _table(found: list[tuple[np.ndarray, ...]], *names: str) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, columns)))


def _positives(k: int):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        ids, own = rows.column("vec_id").to_numpy(), anchors.column("vec_id").to_numpy()
        labels, asked = (t.column("label").to_numpy() for t in (rows, anchors))
        for label in set(asked) & set(labels):
            same, mine = np.flatnonzero(labels == label), np.flatnonzero(asked == label)
            vectors, queries = matrix(rows.column("vector").take(same)), matrix(anchors.column("vector").take(mine))
            for low in range(0, len(mine), CHUNK):
                for anchor, scores in zip(own[mine[low:low + CHUNK]], _products(queries[low:low + CHUNK], vectors)):
                    others = np.flatnonzero(ids[same] != anchor)
                    if len(others) > k:  # all that reach the k-th score, ties included
                        others = others[scores[others] >= np.partition(scores[others], -k)[-k]]
                    first = others[_best(scores[others], ids[same][others], k)]
                    found.append((np.full(len(first), anchor), ids[same][first], scores[first]))
        return _table(found, "anchor_id", "positive_id", "positive_score")
    return search


class _Index:
    """Rows of one shard by blocks of dimensions; rows with the longest entries come first."""

    def __init__(self, rows: pa.Table, longest_anchor: float, least: float):
        vectors = matrix(rows.column("vector"))
        self.order = np.argsort(-(vectors.astype(np.float64) ** 2).sum(axis=0))
        self.edges = np.unique(np.linspace(0, vectors.shape[1], BLOCKS + 1).astype(int))
        rest = self.rests(vectors)
        needed = rest * longest_anchor >= least  # falls from left to right
        needed[:, -1] = False
        kept = needed.sum(axis=1)  # indexed blocks of each row
        place = np.argsort(-kept, kind="stable")
        self.kept, self.rest = kept[place], rest[place, kept[place]]
        self.vectors, self.ids = vectors[place], rows.column("vec_id").to_numpy()[place]
        self.labels = rows.column("label").to_numpy()[place]
        ordered = self.vectors[:, self.order].astype(np.float64)
        self.blocks = [ordered[:(self.kept > b).sum(), low:high]
                       for b, (low, high) in enumerate(zip(self.edges[:-1], self.edges[1:]))]

    def rests(self, vectors: np.ndarray) -> np.ndarray:
        """The norm of each vector from every edge between blocks onwards."""
        squares = vectors[:, self.order].astype(np.float64) ** 2
        after = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
        return np.sqrt(np.column_stack((after, np.zeros(len(vectors)))))[:, self.edges]

    def bounds(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible score of every anchor with every row."""
        ordered = anchors[:, self.order].astype(np.float64)
        partial = np.zeros((len(anchors), len(self.ids)))
        for block, low, high in zip(self.blocks, self.edges[:-1], self.edges[1:]):
            partial[:, :len(block)] += ordered[:, low:high] @ block.T
        room = self.rests(anchors)[:, self.kept] * self.rest
        room += 1e-9 * (1 + np.abs(partial) + room)  # for rounding
        return partial - room, partial + room


def _negatives(k: int, low: int, high: int):
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            own, labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
            vectors = matrix(anchors.column("vector"))
            windows = []
            for ids, scores in zip(*(anchors.column(c).to_pylist() for c in ("positive_ids", "positive_scores"))):
                spans = [(i, s, -(-low * s // 100), high * s // 100) for i, s in zip(ids, scores)]
                windows.append([w for w in spans if w[2] <= w[3]])
            least = min((w[2] for spans in windows for w in spans), default=0)
            index = _Index(rows, np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1).max()), max(1.0, least))
            for begin in range(0, len(own), CHUNK):
                for at, lowest, highest in zip(range(begin, len(own)), *index.bounds(vectors[begin:begin + CHUNK])):
                    if windows[at]:
                        fits = index.labels != labels[at]
                        found += _filled(index, own[at], vectors[at], windows[at], fits, lowest, highest, k)
        return _table(found, "anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
    return search


def _filled(index: _Index, anchor: int, vector: np.ndarray, windows: list[tuple[int, int, int, int]],
            fits: np.ndarray, lowest: np.ndarray, highest: np.ndarray, k: int) -> list[tuple[np.ndarray, ...]]:
    """The first ``k`` rows of every window (positive id, its score, least and highest score)."""
    bottom, top = min(w[2] for w in windows), max(w[3] for w in windows)
    fits &= (lowest <= top) & (highest >= bottom)
    rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for threshold in np.linspace(top, bottom, STEPS + 1)[1:]:
        fresh = np.flatnonzero(fits & (highest >= threshold))
        fits[fresh] = False
        rows, scores = np.append(rows, fresh), np.append(scores, index.vectors[fresh] @ vector)
        full = [((scores >= max(threshold, least)) & (scores <= most)).sum() >= k for _, _, least, most in windows]
        if all(full):
            break
    out = []
    for positive, score, least, most in windows:
        inside = np.flatnonzero((scores >= least) & (scores <= most))
        inside = inside[_best(scores[inside], index.ids[rows[inside]], k)]
        same = np.ones(len(inside), np.int64)
        out.append((anchor * same, positive * same, index.ids[rows[inside]], score * same, scores[inside]))
    return out
