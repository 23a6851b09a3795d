"""A Katz backoff model over word pairs.

Every pair that training holds, those seen once included, has its Good-Turing discounted share
of its first word's occurrences. All other mass of a first word goes to the words that never
follow it in training, by their smoothed frequency. Its backoff weight makes the probabilities
after every word sum to one.

Pairs are counted and looked up in buckets, most of which hold all pairs of their first words.
Tasks know the LISTED most frequent words and send their numbers, which pack well, in place of
hashes. The pairs of the SPREAD most frequent words are dealt to all buckets.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import stored
from tessera.llm.words import hashed_words, slices

LISTED = 1_000_000
SPREAD = 1000
CUT = 5  # pairs seen more often are not discounted
END = np.uint64(0x9AE16A3B2F90404F)
UNLISTED = np.uint64(1 << 63)  # set in the codes of words that have no number
BUCKET_BYTES = 24 << 20
SLICE_BYTES = 4 << 20
PAIRS = {"before": np.uint64, "token": np.uint64, "trained": np.uint32, "times": np.uint32}
SUMS = {"rows": np.uint32, "score": np.float64, "base": np.float64, "known": np.uint32}


def language_model_scores(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every row of ``docs(doc_id, text)`` with a model of the rows not held out.

    A text is its words, ASCII capitals lowered, and one end token; null is an empty text.
    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens that training has),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word frequency alone)
    and ``score`` (log10 probability by the model), one row per input row.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    train = rows.where("not held_out")
    buckets = max(8, -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES))
    words = stored(train.select("text").mapInArrow(_count_words, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")), "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = _least_listed(words, LISTED)
    listed = Vocabulary(words.where(F.col("n") >= least).toArrow(), total + 0.5 * (distinct + 1))
    shared = docs.sparkSession.sparkContext.broadcast(listed)  # one copy for all steps
    rare = words.where(F.col("n") < least).select(F.col("token").bitwiseOR(F.lit(-1 << 63)).alias("token"), "n")
    rare = stored(rows.select("text").mapInArrow(_unlisted_words(shared, buckets), "bucket int, token long").join(rare, "token"),
                  "rare-words").groupBy("bucket")

    packed = "bucket int, slice long, size int, before binary, token binary, trained binary, times binary, rows binary, texts binary"
    types = [f"types_{r}" for r in range(1, CUT + 2)]
    contexts = stored(train.mapInArrow(_pack_pairs(shared, buckets, False), packed).groupBy("bucket").cogroup(rare)
                      .applyInArrow(_add_contexts(shared), "before long, single double, " + ", ".join(f"{t} long" for t in types)), "contexts")
    having = contexts.agg(*[F.coalesce(F.sum(t), F.lit(0)) for t in types]).first()
    factors = np.array(discounts(dict(enumerate(having, 1))))
    left = sum(F.sum(t) * float((1 - factor) * r) for r, (t, factor) in enumerate(zip(types, factors[:CUT]), 1))
    weights = listed.weights(contexts.where("before >= 0").groupBy("before").agg(left.alias("left"), F.sum("single").alias("single")).toArrow())

    return (rows.mapInArrow(_pack_pairs(shared, buckets, True), packed).groupBy("bucket").cogroup(rare)
            .applyInArrow(_score_pairs(shared, weights, factors), "slice long, size int, rows binary, score binary, base binary, known binary, texts binary")
            .groupBy("slice").applyInArrow(_add_scores, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))


def discounts(having: dict[int, int]) -> list[float]:
    """Good-Turing factors for counts 1 to CUT and above (the last, always 1), from the number
    of pairs with each count.

    Where these numbers are too thin for a factor between 0 and 1, half a count is taken off."""
    out = []
    top = (CUT + 1) * having.get(CUT + 1, 0) / max(having.get(1, 0), 1)
    for r in range(1, CUT + 1):
        turing = (r + 1) * having.get(r + 1, 0) / max(having.get(r, 0), 1) / r
        factor = (turing - top) / (1 - top) if top < 1 else 0
        out.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return out + [1.0]


def _least_listed(table: DataFrame, most: int) -> int:
    """The lowest count ``n`` that at most ``most`` rows reach."""
    by_count = table.groupBy("n").agg(F.count("*").alias("size")).orderBy(F.col("n").desc()).limit(most).toArrow()
    fits = np.cumsum(by_count.column("size").to_numpy()) <= most
    return int(by_count.column("n").to_numpy()[fits].min()) if fits.any() else 1 << 62


class Vocabulary:
    """The most frequent words, numbered from the most frequent on.

    Hashes are in order, with an index by their first bits. Hardly any share these, so that a
    search takes about one step."""

    BITS = 22

    def __init__(self, words: pa.Table, mass: float):
        token, n = words.column("token").to_numpy().view(np.uint64), words.column("n").to_numpy()
        by_count = np.lexsort((token, -n))
        self.mass, self.count, self.spread = mass, n[by_count], SPREAD
        order = np.argsort(token[by_count])
        self.number = np.append(order, 0).astype(np.uint32)
        self.key = np.append(token[by_count][order], np.uint64(2**64 - 1))  # an end for every search
        self.bits = min(self.BITS, max(1, len(token).bit_length() + 2))
        sizes = np.bincount((self.key[:-1] >> np.uint64(64 - self.bits)).astype(np.int64), minlength=1 << self.bits)
        self.start = (np.cumsum(sizes) - sizes).astype(np.int32)

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or its hash marked as UNLISTED."""
        at = self.start[hashes >> np.uint64(64 - self.bits)]
        behind = np.flatnonzero(self.key[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.key[at[behind]] < hashes[behind]]
        return np.where((self.key[at] == hashes) & (at < len(self.count)), self.number[at], hashes | UNLISTED)

    def buckets(self, before: np.ndarray, token: np.ndarray, buckets: int) -> np.ndarray:
        return (np.where(before < self.spread, before + token, before) % np.uint64(buckets)).astype(np.int32)

    def counts(self, codes: np.ndarray, rare: pa.Table | None = None) -> np.ndarray:
        """Occurrences in training; those of unlisted words are looked up in ``rare(token, n)``."""
        out = np.zeros(len(codes), np.int64)
        known = codes < UNLISTED
        out[known] = self.count[codes[known].astype(np.int64)]
        if rare is not None and rare.num_rows:
            token, first = np.unique(rare.column("token").to_numpy().view(np.uint64), return_index=True)
            others = np.flatnonzero(~known)
            at = np.minimum(np.searchsorted(token, codes[others]), len(token) - 1)
            out[others] = np.where(token[at] == codes[others], rare.column("n").to_numpy()[first[at]], 0)
        return out

    def single(self, counts: np.ndarray) -> np.ndarray:
        """Smoothed frequency of words with these counts."""
        return (counts + 0.5) / self.mass

    def weights(self, contexts: pa.Table) -> np.ndarray:
        """Log10 backoff weight of each listed word."""
        out = np.zeros(len(self.count))
        at = contexts.column("before").to_numpy()
        out[at] = backoff(self.count[at], contexts.column("left").to_numpy(), contexts.column("single").to_numpy())
        return out


def backoff(count: np.ndarray, left: np.ndarray, single: np.ndarray) -> np.ndarray:
    """Log10 backoff weights of first words, from their counts, what discounts take off these,
    and the frequency of all words that follow them.

    A first word counts as seen once more than it was, which leaves mass for other words even
    where no pair is discounted."""
    return np.log10((1 + left) / (count + 1) / (1 - single))


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each row, and where each row begins."""
    words = hashed_words(texts, lower=True)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(texts) + 1)


def preceding(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The token before each token; a text begins after an end token."""
    before = np.roll(codes, 1)
    before[first[:-1]] = codes[-1]
    return before


def _count_words(batches):
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged():
        values, where = np.unique(np.concatenate([v for v, _ in held]), return_inverse=True)
        return values, np.bincount(where, np.concatenate([n for _, n in held])).astype(np.int64)

    for part in slices(batches, "text"):
        held.append(np.unique(tokens(part.column("text"))[0], return_counts=True))
        if len(held) == 16:
            held = [merged()]
    if held:
        values, counts = merged()
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["token", "n"])


def _runs(*ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    new = np.ones(len(ordered[0]), dtype=bool)
    new[1:] = np.logical_or.reduce([values[1:] != values[:-1] for values in ordered])
    return np.flatnonzero(new)


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers; bytes of the same place lie together, since most high ones are zero."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: bytes, kind, size: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed, size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def _unlisted_words(shared: Broadcast, buckets: int):
    """Which buckets need the counts of which unlisted words."""
    def find(batches):
        listed = shared.value
        for part in slices(batches, "text", SLICE_BYTES):
            hashes, first = tokens(part.column("text"))
            token = listed.codes(hashes)
            at = np.flatnonzero(token >= UNLISTED)
            bucket, token = listed.buckets(preceding(token, first)[at], token[at], buckets), token[at]
            order = np.lexsort((token, bucket))
            order = order[_runs(bucket[order], token[order])]
            yield pa.RecordBatch.from_arrays([pa.array(bucket[order]), pa.array(token[order].view(np.int64))], names=["bucket", "token"])
    return find


def _pack_pairs(shared: Broadcast, buckets: int, scored: bool):
    """Send the distinct pairs of each slice of texts to their buckets, with their occurrences.

    To score the texts, the rows of all occurrences go along, and once for each slice what is
    known of its texts."""
    def pack(batches):
        listed = shared.value
        for number, part in enumerate(slices(batches, "text", SLICE_BYTES)):
            hashes, first = tokens(part.column("text"))
            token = listed.codes(hashes)
            before, row = preceding(token, first), np.repeat(np.arange(len(part), dtype=np.uint32), np.diff(first))
            bucket = listed.buckets(before, token, buckets)
            order = np.lexsort((token, before, bucket))
            low = _runs(bucket[order], before[order], token[order])
            trained = ~part.column("held_out").to_numpy(zero_copy_only=False)
            pairs = {"before": before[order[low]], "token": token[order[low]],
                     "trained": np.add.reduceat(trained[row[order]], low, dtype=np.uint32),
                     "times": np.diff(np.append(low, len(order))).astype(np.uint32)}
            cuts = _runs(bucket[order[low]])
            ends, occurrences = np.append(cuts[1:], len(low)), np.append(low, len(order))
            records = []
            for a, b in zip(cuts, ends):
                own = {name: values[a:b] for name, values in pairs.items()}
                own["before"] = np.diff(own["before"], prepend=np.uint64(0))
                records.append({"bucket": bucket[order[low[a]]], "size": b - a, **{name: _pack(values) for name, values in own.items()},
                                "rows": _pack(row[order[occurrences[a]:occurrences[b]]]) if scored else None, "texts": None})
            if scored:
                known = token < UNLISTED
                base = np.where(known, np.log10(listed.single(listed.counts(token))), 0)
                records[0]["texts"] = _batch_bytes(pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(np.diff(first)),
                     pa.array(np.add.reduceat(known.astype(np.int64), first[:-1])), pa.array(np.add.reduceat(base, first[:-1]))],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "base_score"]))
            names = ["bucket", "slice", "size", *PAIRS, "rows", "texts"]
            kinds = [pa.int32(), pa.int64(), pa.int32()] + [pa.binary()] * 6
            slice_id = TaskContext.get().partitionId() << 32 | number
            yield pa.RecordBatch.from_arrays([pa.array([r.get(n, slice_id) for r in records], k) for n, k in zip(names, kinds)], names=names)
    return pack


def _batch_bytes(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


class _Bucket(NamedTuple):
    """The distinct pairs of a bucket in order of their first words."""
    before: np.ndarray
    token: np.ndarray
    n: np.ndarray        # occurrences in training
    single: np.ndarray   # smoothed frequency of the second word
    place: np.ndarray    # of each pair that was sent
    times: np.ndarray    # occurrences of each pair that was sent


def _bucket(sent: pa.Table, rare: pa.Table, listed: Vocabulary) -> _Bucket:
    size = sent.column("size").to_pylist()
    columns = {name: [_unpack(p, kind, n) for p, n in zip(sent.column(name).to_pylist(), size)] for name, kind in PAIRS.items()}
    before = np.concatenate([np.cumsum(b, dtype=np.uint64) for b in columns["before"]])
    token, trained, times = (np.concatenate(columns[name]) for name in ("token", "trained", "times"))
    order = np.lexsort((token, before))
    low = _runs(before[order], token[order])
    place = np.empty(len(order), np.int64)
    place[order] = np.repeat(np.arange(len(low)), np.diff(np.append(low, len(order))))
    second = token[order[low]]
    return _Bucket(before[order[low]], second, np.add.reduceat(trained[order].astype(np.int64), low),
                   listed.single(listed.counts(second, rare)), place, times)


def _add_contexts(shared: Broadcast):
    """For each listed first word, its pairs with each count up to CUT + 1 and the frequency of
    the words that follow it; the pairs of all unlisted ones count together as -1."""
    def add(sent: pa.Table, rare: pa.Table) -> pa.Table:
        names = ["before", "single", *(f"types_{r}" for r in range(1, CUT + 2))]
        if not sent.num_rows:
            return pa.table([pa.array([], pa.float64() if name == "single" else pa.int64()) for name in names], names=names)
        listed = shared.value
        pairs = _bucket(sent, rare, listed)
        first = np.where(pairs.before < UNLISTED, pairs.before, UNLISTED)
        low = _runs(first)
        before = np.where(first[low] < UNLISTED, first[low].view(np.int64), -1)
        types = [np.add.reduceat((pairs.n == r).astype(np.int64), low) for r in range(1, CUT + 2)]
        return pa.table([before, np.add.reduceat(pairs.single, low), *types], names=names)
    return add


def _score_pairs(shared: Broadcast, weights: np.ndarray, factors: np.ndarray):
    """Add up what the pairs of a bucket give to the texts of each slice.

    Every token of a text is also the first word of one pair, where unlisted words add to the
    base score."""
    names = ["slice", "size", *SUMS, "texts"]
    kinds = [pa.int64(), pa.int32()] + [pa.binary()] * 5

    def score(sent: pa.Table, rare: pa.Table) -> pa.Table:
        if not sent.num_rows:
            return pa.table([pa.array([], kind) for kind in kinds], names=names)
        listed = shared.value
        pairs = _bucket(sent, rare, listed)
        low = _runs(pairs.before)
        first = pairs.before[low]
        known = first < UNLISTED
        count = np.where(known, listed.counts(first), np.add.reduceat(pairs.n, low))
        seen = factors[np.clip(pairs.n, 1, CUT + 1) - 1] * pairs.n
        follows = np.where(pairs.n > 0, pairs.single, 0)
        weight = backoff(count, np.add.reduceat(pairs.n - seen, low), np.where(known, 0, np.add.reduceat(follows, low)))
        weight[known] = weights[first[known].astype(np.int64)]
        of = np.repeat(np.arange(len(low)), np.diff(np.append(low, len(pairs.before))))
        value = np.where(pairs.n > 0, np.log10(np.maximum(seen, 1e-300) / (count[of] + 1)), weight[of] + np.log10(pairs.single))
        base, is_known = np.where(known, 0, np.log10(listed.single(count)))[of], (~known & (count > 0))[of]

        records, at = [], 0
        for record in sent.select(["slice", "size", "rows", "texts"]).to_pylist():
            place, times = (column[at:at + record["size"]] for column in (pairs.place, pairs.times))
            at += record["size"]
            row, place = _unpack(record["rows"], np.uint32, int(times.sum())), np.repeat(place, times)
            rows = np.flatnonzero(np.bincount(row))
            sums = {"rows": rows, **{name: np.bincount(row, values[place])[rows] for name, values in
                                     (("score", value), ("base", base), ("known", is_known))}}
            records.append([record["slice"], len(rows), *(_pack(sums[name].astype(kind)) for name, kind in SUMS.items()), record["texts"]])
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*records), kinds)], names=names)
    return score


def _add_scores(sent: pa.Table) -> pa.Table:
    """The texts of a slice with the sums of all buckets."""
    with pa.ipc.open_stream(sent.filter(pc.is_valid(sent.column("texts"))).column("texts")[0].as_py()) as stream:
        texts = stream.read_all()
    total = {name: np.zeros(len(texts)) for name in SUMS}
    for record in sent.drop_columns(["texts"]).to_pylist():
        sums = {name: _unpack(record[name], kind, record["size"]) for name, kind in SUMS.items()}
        for name in ("score", "base", "known"):
            total[name][sums["rows"]] += sums[name]
    return pa.table({"doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"), "n_tokens": texts.column("n_tokens"),
                     "n_known": texts.column("n_known").to_numpy() + total["known"].astype(np.int64),
                     "base_score": texts.column("base_score").to_numpy() + total["base"], "score": total["score"]})
