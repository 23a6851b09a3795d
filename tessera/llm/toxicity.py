"""Toxicity by the nearest labelled examples.

A bounded sample of labelled documents fits the model: the words and word beginnings that
mark toxic documents form the vocabulary, and the sample's TF-IDF vectors over it form an
inverted index; other terms have no weight. Document frequencies come from the whole
corpus. The index is bounded by the sample and travels to every task, where each document
looks for its exact nearest examples: the blocks of examples with the highest possible cosines come first, then
only those that can still hold a nearer one. Their labels vote, weighted by cosine.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import stored
from tessera.llm.words import SMALL_SLICE, slices, span_hashes, text_bytes, word_bounds

EXAMPLES = 20_000
FALSE_TERMS = 1.0  # terms that may enter the vocabulary by chance, of all terms together
NEIGHBOURS = 15
BLOCK = 64
FIRST_BLOCKS = 4
PRIOR_WEIGHT = 0.5
_BEGINNINGS = (4, 5)
_MARKS = np.zeros(256, bool)
_MARKS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out, threshold: float = 0.7) -> DataFrame:
    """``docs`` plus ``held_out``, ``score`` (0 to 1), ``predicted`` and ``evidence``.

    ``labels(doc_id, toxic)`` marks some rows of ``docs(doc_id, text)``; those for which
    ``held_out`` is true are not learned from. A score sees the text only. Texts without
    any word of the vocabulary, empty and null ones included, get the share of toxic
    examples among such texts. ``evidence`` lists the ids of the examples that voted,
    nearest first. Null labels and ids teach nothing; without examples every score is 0.
    """
    held = F.coalesce(held_out, F.lit(False))
    sample = (labels.where("doc_id is not null and toxic is not null").where(~held)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES))
    examples = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                      .mapInArrow(_describe, "doc_id long, toxic int, terms array<long>, counts array<int>"), "examples")
    size = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    terms = _vocabulary(examples, *size)
    seen = docs.select("text").mapInArrow(_document_frequency(terms), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    frequency = {r.term: r.n for r in seen.collect()}
    total = max(1, frequency.pop(0, 0))
    idf = np.array([np.log((total + 1) / (frequency.get(int(t), 0) + 1)) + 1 for t in terms.view(np.int64)])
    index = ExampleIndex(terms, idf, examples.mapInArrow(_within(terms), examples.schema).toArrow())
    keep = [c for c in docs.columns if c not in ("held_out", "score", "predicted", "evidence")]
    schema = docs.select(*keep).limit(0).selectExpr(
        "*", "false as held_out", "0D as score", "0 as predicted", "cast(array() as array<long>) as evidence").schema
    return docs.select(*keep, held.alias("held_out")).mapInArrow(_scorer(index, threshold), schema)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's words and of their first bytes, and the row of each hash.

    Words are lowered and lose ASCII marks at both ends."""
    raw, offsets = text_bytes(texts, lower=True)
    starts, ends = word_bounds(raw, offsets)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    for _ in range(3):
        starts = starts + (_MARKS[raw[starts]] & (ends - starts > 1))
        ends = ends - (_MARKS[raw[ends - 1]] & (ends - starts > 1))
    found = [span_hashes(raw, starts, ends)]
    for size in _BEGINNINGS:
        found.append(span_hashes(raw, starts, np.minimum(ends, starts + size)) + np.uint64(size))
    return np.concatenate(found), np.tile(owner, len(found))


def _counted(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, hash) in order, with their counts."""
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return owner[at], hashes[at], np.diff(np.append(at, len(hashes)))


def _describe(batches):
    for part in slices(batches, "text", SMALL_SLICE):
        owner, terms, counts = _counted(*features(part.column("text")))
        ends = np.searchsorted(owner, np.arange(part.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").cast(pa.int64()), part.column("toxic").cast(pa.int32()),
             pa.ListArray.from_arrays(ends, terms.view(np.int64)), pa.ListArray.from_arrays(ends, counts.astype(np.int32))],
            names=["doc_id", "toxic", "terms", "counts"])


def _vocabulary(examples: DataFrame, size: int, toxic: int) -> np.ndarray:
    """All terms that toxic examples hold more often than chance explains.

    A term that marks nothing is in toxic examples at their usual share. The chance to see
    it there at least as often as it was is at most ``exp(-n * gain)``, by Chernoff's bound. With
    as many terms as the examples have, that must stay below FALSE_TERMS in total; rare
    terms pass as well as frequent ones, and their number has no limit but the examples."""
    share = F.lit((toxic + 1) / (size + 2))
    counts = stored(examples.select("toxic", F.explode("terms").alias("term")).groupBy("term")
                    .agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")), "terms")
    seen = F.col("bad") / F.col("n")
    gain = seen * F.ln(seen / share) + F.when(seen < 1, (1 - seen) * F.ln((1 - seen) / (1 - share))).otherwise(0.0)
    marks = counts.where((seen > share) & (F.col("n") * gain > float(np.log(max(1, counts.count()) / FALSE_TERMS))))
    return np.sort(marks.select("term").toArrow().column("term").to_numpy().view(np.uint64))


def _document_frequency(terms: np.ndarray):
    def count(batches):
        n, rows = np.zeros(len(terms), np.int64), 0
        for part in slices(batches, "text", SMALL_SLICE):
            rows += part.num_rows
            hashes, owner = features(part.column("text"))
            at, hit = _find(terms, hashes)
            n += np.bincount(np.unique(owner[hit] * len(terms) + at[hit]) % max(1, len(terms)), minlength=len(terms))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(terms.view(np.int64), 0)), pa.array(np.append(n, rows))],
                                         names=["term", "n"])
    return count


def _within(terms: np.ndarray):
    """Examples with the terms of the vocabulary only."""
    def keep(batches):
        for part in batches:
            lists, counts = part.column("terms"), part.column("counts")
            _, hit = _find(terms, lists.flatten().to_numpy().view(np.uint64))
            starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            ends = np.concatenate(([0], np.cumsum(hit)))[starts].astype(np.int32)
            chosen = [pa.ListArray.from_arrays(ends, c.flatten().filter(pa.array(hit))) for c in (lists, counts)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("toxic"), *chosen], names=part.schema.names)
    return keep


def _find(terms: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place in the sorted ``terms`` and whether the hash is there."""
    if not len(terms):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return at, terms[at] == hashes


class ExampleIndex:
    """Inverted lists of labelled examples with the highest weight per block of examples."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray, examples: pa.Table):
        self.terms, self.idf = terms, idf
        vectors, plain = [], []
        for doc, toxic, own, counts in zip(*(examples.column(c).to_pylist() for c in ("doc_id", "toxic", "terms", "counts"))):
            at, hit = _find(terms, np.array(own, np.int64).view(np.uint64))
            if hit.any():
                vectors.append((doc, toxic, at[hit], self.weights(at[hit], np.array(counts)[hit])))
            else:
                plain.append(toxic)
        vectors.sort(key=lambda v: (int(v[2][v[3].argmax()]), v[0]))  # alike examples share blocks
        self.prior = (sum(plain) + 0.5 * bool(plain)) / (len(plain) + 1)
        self.docs = np.array([v[0] for v in vectors], np.int64)
        self.toxic = np.array([v[1] for v in vectors], float)
        blocks = -(-len(vectors) // BLOCK)
        sizes = [len(v[2]) for v in vectors]
        place = np.repeat(np.arange(len(vectors), dtype=np.int32), sizes)
        term = np.concatenate([v[2] for v in vectors]) if vectors else np.zeros(0, np.int64)
        weight = np.concatenate([v[3] for v in vectors]) if vectors else np.zeros(0)
        self.highest = np.zeros((len(terms), -(-len(vectors) // BLOCK)), np.float32)
        np.maximum.at(self.highest, (term, place // BLOCK), np.nextafter(weight.astype(np.float32), np.float32(2)))
        order = np.argsort(term, kind="stable")
        self.first = np.searchsorted(term[order], np.arange(len(terms) + 1))
        self.place, self.weight = place[order], weight[order]

    def weights(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Unit-length TF-IDF weights."""
        raw = (1 + np.log(counts)) * self.idf[at]
        return raw / np.sqrt((raw ** 2).sum())

    def nearest(self, at: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples with the highest cosines and those cosines, best first.

        Cosines within a millionth count as equal, and of equals those in blocks visited first
        are taken; so many alike examples don't all have to be compared."""
        most = weight @ self.highest[at]
        lists = [slice(a, b) for a, b in zip(self.first[at].tolist(), self.first[at + 1].tolist())]
        place = np.concatenate([self.place[own] for own in lists])
        gain = np.concatenate([w * self.weight[own] for w, own in zip(weight.tolist(), lists)])
        block = place // BLOCK
        cosines, found = np.zeros(0), np.zeros(0, np.int64)
        ahead = np.zeros(len(most), bool)
        ahead[np.argsort(-most, kind="stable")[:FIRST_BLOCKS]] = True  # these set the mark for all others
        others = ~ahead
        for _ in range(2):
            own = ahead[block]
            scores = np.bincount(place[own], gain[own])
            hit = np.flatnonzero(scores)
            if len(hit) > NEIGHBOURS:
                hit = hit[scores[hit] >= np.partition(scores[hit], -NEIGHBOURS)[-NEIGHBOURS]]
            cosines, found = np.append(cosines, scores[hit]), np.append(found, hit)
            order = np.argsort(-cosines, kind="stable")[:NEIGHBOURS]
            cosines, found = cosines[order], found[order]
            ahead = others & (most > (cosines[-1] + 1e-6 if len(found) == NEIGHBOURS else 0))
            if not ahead.any():
                break
        return found, cosines

    def vote(self, at: bytes, counts: bytes) -> tuple[float, list[int]]:
        """Weighted share of toxic neighbours, drawn a little towards the prior."""
        at, counts = np.frombuffer(at, np.int64), np.frombuffer(counts, np.int64)
        found, cosines = self.nearest(at, self.weights(at, counts))
        score = (cosines @ self.toxic[found] + PRIOR_WEIGHT * self.prior) / (cosines.sum() + PRIOR_WEIGHT)
        return float(score), self.docs[found].tolist()


def _scorer(index: ExampleIndex, threshold: float):
    def score(batches):
        vote = lru_cache(1 << 15)(index.vote)
        for part in slices(batches, "text", SMALL_SLICE):
            hashes, owner = features(part.column("text"))
            at, hit = _find(index.terms, hashes)
            owner, at, counts = _counted(at[hit], owner[hit])
            ends = np.searchsorted(owner, np.arange(part.num_rows + 1))
            votes = [vote(at[a:b].tobytes(), counts[a:b].tobytes()) if b > a else (index.prior, []) for a, b in zip(ends, ends[1:])]
            scores = np.array([v for v, _ in votes])
            columns = {c: part.column(c) for c in part.schema.names}
            yield pa.RecordBatch.from_pydict(columns | {
                "score": pa.array(scores), "predicted": pa.array((scores >= threshold).astype(np.int32)),
                "evidence": pa.array([e for _, e in votes], pa.list_(pa.int64()))})
    return score
