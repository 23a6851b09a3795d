"""Remove passages that recur anywhere in the corpus.

A window is a fixed number of consecutive words. First every task hashes the windows of
its documents and sends them to the bucket named by the smallest word triple inside, so
equal windows meet in one bucket; a window that recurs within a slice is sent once.
Buckets confirm which windows occur twice or more. Then each document is joined with its
recurring passages; tasks compile the passages of a slice of documents into an
Aho-Corasick automaton, one symbol per word, and stream the documents through it to
find every occurrence word for word.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import SMALL_SLICE, Words, hashed_words, ngrams, slices, text_bytes, word_bounds

WINDOW = 35
BUCKET_BYTES = 12 << 20
_SENT = "bucket int, docs binary, starts binary, lengths binary, windows binary"
_FOUND = "doc_key long, first int, last int"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, keep_layout: bool = False) -> DataFrame:
    """Drop each word of ``text`` covered by a ``window``-word run that starts elsewhere too.

    Returns the columns of ``docs`` with ``text`` replaced by the words that stay, joined
    by one space, plus ``n_words`` and ``n_removed``. Words are runs of bytes other than
    space and control characters 9 to 13. A null text counts as no words and becomes
    empty; texts under ``window`` words keep all words. Repeated rows repeat each other's
    windows, so all their full windows go. Windows are judged on the input. With
    ``keep_layout``, a text that loses nothing keeps its white space.
    """
    key = F.xxhash64("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, -(-size // BUCKET_BYTES))
    sent = (docs.where("text is not null").select(key.alias("doc_key"), "text")
            .mapInArrow(_sender(window, buckets), _SENT))
    passages = (sent.groupBy("bucket").applyInArrow(_confirm, _FOUND).distinct()
                .groupBy("doc_key").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("passages"))
                .select(F.col("doc_key").alias("p_key"), F.col("passages.first").alias("p_first"),
                        F.col("passages.last").alias("p_last")))
    fields = [f for f in docs.schema if f.name not in ("n_words", "n_removed")]
    joined = (docs.select(*(f.name for f in fields), key.alias("p_doc"))
              .join(passages, F.col("p_doc") == F.col("p_key"), "left").drop("p_doc", "p_key"))
    schema = docs.select(*(f.name for f in fields)).limit(0).selectExpr(
        "*", "0L as n_words", "0L as n_removed").schema
    return joined.mapInArrow(_remover(window, keep_layout), schema)


def _sender(window: int, buckets: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = hashed_words(part.column("text"))
            hashes, at = ngrams(words, window)
            if not len(at):
                continue
            keys = part.column("doc_key").to_numpy()[words.rows[at]]
            order = np.argsort(hashes, kind="stable")
            same = np.concatenate(([False], hashes[order][1:] == hashes[order][:-1]))
            known = np.zeros(len(at), bool)  # recurs inside this slice
            known[order[same]] = True
            later = known.copy()
            known[order[np.concatenate((same[1:], [False]))]] = True
            place = at - words.first[words.rows[at]]
            route = _least(words, window)[at]
            yield from _packed(keys[~later], place[~later], route[~later], hashes[~later], buckets)
            if known.any():
                yield from _packed(keys[known], place[known], keys[known].astype(np.uint64), None, buckets)
    return send


def _least(words: Words, window: int) -> np.ndarray:
    """The smallest hash of three words inside the window that starts at each word."""
    h = words.hashes
    triple = h[:-2] * np.uint64(3) ^ h[1:-1] * np.uint64(5) ^ h[2:] * np.uint64(7)
    width, covered = window - 2, 1
    while covered < width:
        step = min(covered, width - covered)
        triple = np.minimum(triple[:-step], triple[step:])
        covered += step
    return triple


def _packed(keys, place, route, hashes, buckets: int) -> Iterator[pa.RecordBatch]:
    """One row per bucket: runs of consecutive windows of one document and route."""
    if not len(keys):
        return
    new = np.concatenate(([True], (np.diff(place) != 1) | (keys[1:] != keys[:-1]) | (route[1:] != route[:-1])))
    starts = np.flatnonzero(new)
    lengths = np.diff(np.concatenate((starts, [len(keys)])))
    bucket = ((route[starts] >> np.uint64(11)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.concatenate(([True], np.diff(bucket[order]) != 0, [True])))
    rows = []
    for low, high in zip(cuts[:-1], cuts[1:]):
        runs = order[low:high]
        own = b""
        if hashes is not None:
            count = lengths[runs]
            shift = np.repeat(starts[runs] - np.concatenate(([0], np.cumsum(count)[:-1])), count)
            own = hashes[np.arange(count.sum()) + shift].tobytes()
        rows.append((int(bucket[runs[0]]), keys[starts[runs]].tobytes(), place[starts[runs]].astype(np.int32).tobytes(),
                     lengths[runs].astype(np.int32).tobytes(), own))
    names = ("bucket", "docs", "starts", "lengths", "windows")
    types = (pa.int32(), *(pa.binary(),) * 4)
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def _confirm(table):
    """The runs of windows in one bucket that occur at least twice."""
    column = lambda rows, name, kind: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
    sure = np.array([not w for w in table.column("windows").to_pylist()])
    out = []
    for rows, counted in ((table.filter(pa.array(sure)), False), (table.filter(pa.array(~sure)), True)):
        docs, starts, lengths = (column(rows, n, k) for n, k in (("docs", np.int64), ("starts", np.int32), ("lengths", np.int32)))
        if counted:
            hashes = column(rows, "windows", np.uint64)
            order = np.argsort(hashes)
            same = hashes[order][1:] == hashes[order][:-1]
            twice = np.zeros(len(hashes), bool)
            twice[order[1:][same]] = True
            twice[order[:-1][same]] = True
            run = np.repeat(np.arange(len(docs)), lengths)
            place = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            run, place = run[twice], place[twice]
            new = np.concatenate(([True], (np.diff(place) != 1) | (np.diff(run) != 0)))[:len(run)]
            first = np.flatnonzero(new)
            lengths = np.diff(np.concatenate((first, [len(run)])))
            docs, starts = docs[run[first]], starts[run[first]] + place[first]
        out.append((docs, starts, starts + lengths - 1))
    return pa.table({n: pa.array(np.concatenate(c).astype(k)) for n, k, c in zip(
        ("doc_key", "first", "last"), (np.int64, np.int32, np.int32), zip(*out))})


def symbols(words: Words) -> str:
    """One character per word, so that an automaton steps over words."""
    code = (words.hashes % np.uint64(1_000_000)).astype(np.uint32) + np.uint32(256)
    code[code >= 0xD800] += np.uint32(0x800)
    return code.astype("<u4").tobytes().decode("utf-32-le")


def _covered(text: str, first: np.ndarray, passages: list, window: int) -> np.ndarray:
    """Which words the recurring passages of this slice cover, in any of its documents."""
    automaton = ahocorasick.Automaton()
    for row, spans in enumerate(passages):
        low = high = None
        for start, last in [*spans, (1 << 62, 0)]:
            if high is not None and start > high + 1:
                phrase = text[first[row] + low:first[row] + high + window]
                automaton.add_word(phrase, len(phrase))
                high = None
            if high is None:
                low, high = start, last
            high = max(high, last)
    change = np.zeros(len(text) + 1, np.int32)
    if len(automaton):
        automaton.make_automaton()
        for row in range(len(first) - 1):
            for end, length in automaton.iter(text, int(first[row]), int(first[row + 1])):
                change[end + 1 - length] += 1
                change[end + 1] -= 1
    return np.cumsum(change[:-1]) > 0


def _remover(window: int, keep_layout: bool):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SMALL_SLICE):
            words = hashed_words(part.column("text"))
            spans = [list(zip(a or (), b or ())) for a, b in zip(
                part.column("p_first").to_pylist(), part.column("p_last").to_pylist())]
            gone = _covered(symbols(words), words.first, spans, window)
            raw, offsets = text_bytes(part.column("text"))
            starts, ends = word_bounds(raw, offsets)
            texts = [_kept(raw, starts[a:b][~gone[a:b]], ends[a:b][~gone[a:b]])
                     for a, b in zip(words.first[:-1], words.first[1:])]
            total = np.concatenate(([0], np.cumsum(gone)))
            if keep_layout:
                lost = total[words.first[1:]] > total[words.first[:-1]]
                texts = [new if cut else old or "" for new, old, cut in zip(texts, part.column("text").to_pylist(), lost)]
            columns = {n: part.column(n) for n in part.schema.names if n not in ("p_first", "p_last")}
            columns["text"] = pa.array(texts, pa.string())
            columns["n_words"] = pa.array(np.diff(words.first).astype(np.int64))
            columns["n_removed"] = pa.array((total[words.first[1:]] - total[words.first[:-1]]).astype(np.int64))
            yield pa.RecordBatch.from_pydict(columns)
    return remove


def _kept(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> str:
    """The words with one space between them."""
    if not len(starts):
        return ""
    lengths = ends - starts + 1
    at = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    at[np.cumsum(lengths) - 1] = 0
    out = raw[at]
    out[np.cumsum(lengths) - 1] = 32
    return out[:-1].tobytes().decode("utf-8")
