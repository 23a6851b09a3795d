"""The best documents for every item of a set of searches, found the other way round.

The items' terms form an inverted index small enough to send to all tasks. Documents
stream through it: a first pass counts the terms of the index in every document, a second
one scores documents against the items that share a term with them and keeps a bounded
heap of the best for each item. Only the heaps leave the tasks, to be merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.scratch import stored
from tessera.llm.words import slices, span_hashes, text_bytes, word_bounds

POSTINGS = 1_000_000  # of one index: 24 MB; more items are searched for in several turns
CELLS = 4_000_000  # scores held at once

_BETWEEN = np.ones(256, dtype=bool)  # all but digits, letters and bytes beyond ASCII
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


class Index(NamedTuple):
    """An inverted index: the items of term ``t`` are ``items[first[t]:first[t + 1]]``."""
    terms: np.ndarray   # sorted hashes
    first: np.ndarray
    items: np.ndarray   # position in ``ids``
    counts: np.ndarray  # occurrences of the term in the item
    ids: np.ndarray


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best rows of ``docs(doc_id, text)`` for each row of ``items(item_id, text)``.

    Terms are runs of ASCII letters and digits and of any character beyond ASCII; A to Z
    count as lower case. With N documents that hold a term, of L terms in all, a term in
    ``df`` of them weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``. A document of n
    terms that holds it ``tf`` times adds ``w * (10^9 tf div (1000 tf + 12 m))`` for each
    time that the item names it, where ``m = 75 + 25 n N div L``.

    Returns ``item_id, rank, doc_id, score``, equal scores by ascending ``doc_id``; documents
    without a common term are left out. Repeated documents each take a rank, rows without
    an id none. Items of one id are one item with the terms of all its different texts.
    Null texts have no terms. Other columns are ignored. Terms are told apart by 64-bit
    hashes.
    """
    spark = docs.sparkSession
    wanted = stored(items.where("item_id is not null").select(F.col("item_id").cast("long").alias("id"), "text").distinct()
                    .mapInArrow(_item_terms, "id long, term long, n long").groupBy("id", "term").agg(F.sum("n").alias("n")), "items")
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    turns = -(-wanted.count() // POSTINGS)
    found = [_searched(texts, _index(wanted.where(F.expr(f"pmod(xxhash64(id), {turns}) = {turn}")).toArrow()), k)
             for turn in range(turns)]
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(f"rank <= {k}")
            .select("item_id", "rank", "doc_id", "score"))


def _searched(texts: DataFrame, index: Index, k: int) -> DataFrame:
    held = stored(texts.mapInArrow(_counter(index.terms), "id long, n long, terms array<int>, counts array<int>"), "term_counts")
    sums = held.mapInArrow(_totals, "term int, documents long, words long").groupBy("term").agg(
        F.sum("documents").alias("documents"), F.sum("words").alias("words")).toArrow()
    holding = np.zeros(len(index.terms) + 1, np.int64)  # the last entry: all documents
    holding[sums.column("term").to_numpy()] = sums.column("documents").to_numpy()
    words = int(sums.column("words").to_numpy().sum())
    weights = np.floor(1000 * np.log((2 * holding[-1] + 2) / (2 * holding[:-1] + 1))).astype(np.int64)
    return held.mapInArrow(_searcher(index, weights, int(holding[-1]), words, k), "item_id long, doc_id long, score long")


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every term and the row that holds it."""
    raw, offsets = text_bytes(texts, lower=True)
    starts, ends = word_bounds(raw, offsets, _BETWEEN)
    return span_hashes(raw, starts, ends).view(np.int64), np.searchsorted(offsets, starts, side="right") - 1


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        terms, rows = _terms(batch.column("text"))
        yield pa.record_batch({"id": batch.column("id").take(pa.array(rows)), "term": terms, "n": np.ones(len(terms), np.int64)})


def _index(postings: pa.Table) -> Index:
    postings = postings.sort_by([("term", "ascending"), ("id", "ascending")])
    terms, first = np.unique(postings.column("term").to_numpy(), return_index=True)
    ids, items = np.unique(postings.column("id").to_numpy(), return_inverse=True)
    return Index(terms, np.append(first, postings.num_rows), items, postings.column("n").to_numpy(), ids)


def _counter(known: np.ndarray):
    def count(batches):
        for batch in slices(batches, "text"):
            terms, rows = _terms(batch.column("text"))
            words = np.bincount(rows, minlength=batch.num_rows)
            if len(known):
                at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                hit = known[at] == terms
                cells, counts = np.unique(rows[hit] * len(known) + at[hit], return_counts=True)
            else:
                cells = counts = np.zeros(0, np.int64)
            offsets = np.searchsorted(cells, np.arange(batch.num_rows + 1) * len(known)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))
                     for values in (cells % max(1, len(known)), counts)]
            held = pa.record_batch({"id": batch.column("id"), "n": words, "terms": lists[0], "counts": lists[1]})
            yield held.filter(pa.array(words > 0))
    return count


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per term, and all documents with all their words under the number -1."""
    holding, documents, words = np.zeros(0, np.int64), 0, 0
    for batch in batches:
        now = np.bincount(batch.column("terms").flatten().to_numpy())
        if len(now) > len(holding):
            holding, now = now, holding
        holding[:len(now)] += now
        documents += batch.num_rows
        words += int(batch.column("n").to_numpy().sum())
    terms = np.flatnonzero(holding)
    yield pa.record_batch({"term": np.append(terms, -1).astype(np.int32), "documents": np.append(holding[terms], documents),
                           "words": np.append(np.zeros(len(terms), np.int64), words)})


def _searcher(index: Index, weights: np.ndarray, documents: int, words: int, k: int):
    def search(batches):
        heaps = _Heaps(len(index.ids), k)
        fan = np.diff(index.first)
        rows_at_once = max(1, CELLS // max(1, len(index.ids)))
        for batch in batches:
            ids, n = batch.column("id").to_numpy(), batch.column("n").to_numpy()
            lists, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
            terms = lists.flatten().to_numpy()
            ends = np.concatenate(([0], np.cumsum(lists.value_lengths().to_numpy())))
            work = np.concatenate(([0], np.cumsum(fan[terms])))[ends]
            low = 0
            while low < len(ids):
                high = min(low + rows_at_once, int(np.searchsorted(work, work[low] + CELLS, side="right")) - 1)
                high = max(low + 1, high)
                part = slice(ends[low], ends[high])
                rows = np.repeat(np.arange(high - low), np.diff(ends[low:high + 1]))
                tf, term = counts[part], terms[part]
                gains = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * (75 + 25 * n[low:high][rows] * documents // words)))
                each = fan[term]
                posting = np.arange(each.sum()) + np.repeat(index.first[term] - np.cumsum(each) + each, each)
                scores = np.zeros((high - low) * len(index.ids), np.int64)
                np.add.at(scores, np.repeat(rows * len(index.ids), each) + index.items[posting],
                          np.repeat(gains, each) * index.counts[posting])
                heaps.offer(ids[low:high], scores.reshape(high - low, -1))
                low = high
        yield pa.record_batch({"item_id": index.ids[heaps.items], "doc_id": heaps.docs, "score": heaps.scores})
    return search


class _Heaps:
    """The k best documents of every item so far, and the score that each item asks for."""

    def __init__(self, items: int, k: int):
        self.k, self.asked = k, np.ones(items, np.int64)
        self.items = self.docs = self.scores = np.zeros(0, np.int64)

    def offer(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take what is good enough of a score for each document (row) and item (column)."""
        row, item = np.nonzero(scores >= self.asked)
        items, docs = np.append(self.items, item), np.append(self.docs, docs[row])
        scores = np.append(self.scores, scores[row, item])
        order = np.lexsort((docs, -scores, items))
        place = np.arange(len(order)) - np.searchsorted(items[order], items[order])
        order = order[place < self.k]
        self.items, self.docs, self.scores = items[order], docs[order], scores[order]
        last = place[place < self.k] == self.k - 1
        self.asked[self.items[last]] = self.scores[last]
