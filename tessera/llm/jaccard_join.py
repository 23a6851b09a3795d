"""Link documents whose n-gram sets are nearly equal, with a prefix tree.

One pass hashes every document's distinct word n-grams to a set size, a fingerprint and
min-hashes. Documents with equal sets are one node. Nodes that agree on a group of
min-hashes form a block. Every group has hashes of its own, and there are as many groups
as it takes for a pair at the threshold to miss all of them once in a billion pairs. The texts of a block then meet once: their sets, most
frequent n-grams first, go into a prefix tree. A probe walks the tree once for all sets,
carrying the overlap of shared beginnings, and leaves a subtree as soon as the remaining
lengths cannot reach the threshold. Jaccard distance is a metric, so a set close to a
probe needs no probe of its own unless some other set lies between the threshold
distance and twice that distance. Blocks of many or long texts are cut into parts of
bounded size, and each pair of parts is a group.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.scratch import stored
from tessera.llm.words import SMALL_SLICE, Words, hashed_words, mix, ngrams, slices
from tessera.operators.graph import connected_components

GROUP_SIZE = 6
MISSED = 1e-9  # share of pairs at the threshold that meet in no group
PART = 1500  # documents
PART_NGRAMS = 1_000_000


def similar_documents(docs: DataFrame, words: int = 4, percent: int = 85) -> DataFrame:
    """Group rows of ``docs(doc_id, text)`` by near-equal sets of ``words``-word n-grams.

    ASCII capitals count as small letters. A text with fewer words is one n-gram; a text
    without words, or null, has an empty set and links with nothing. Two documents link
    when the intersection holds at least ``percent`` percent of the union. Returns one row
    per input row: ``doc_id``, ``n_shingles`` (set size) and ``component_id``, the smallest
    id reachable by links, ``row`` (a hash of id and text) and ``kept``, true for the
    first row of each group, for its exact repeats and for rows with an empty set. A null
    id stays null unless it links with others.
    """
    key = F.xxhash64("doc_id", "text")
    texts = docs.select("doc_id", "text", key.alias("row"))
    rows = stored(texts.mapInArrow(_summarise(words, groups_for(percent)), "doc_id long, row long, n_shingles long, node long, keys array<long>"),
                  "sets")
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(
        F.min("row").alias("row"), F.first("keys").alias("keys"), F.first("n_shingles").alias("size"))
    met = nodes.select("node", F.explode("keys").alias("key"))
    stars = (met.groupBy("key").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
             .join(met, "key").select(F.col("node").alias("a"), "b"))
    blocks = connected_components(stars)
    members = blocks.join(nodes.select("node", "size", F.col("row").alias("text_row")), F.col("id") == F.col("node"))
    sizes = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / PART, F.sum("size") / PART_NGRAMS)).alias("parts"))
    placed = stored(
        members.join(sizes, "component").select(
            "component", "node", "text_row", "parts", F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")), "blocks")
    links = (texts.groupBy("row").agg(F.first("text").alias("text")).join(placed, F.col("row") == F.col("text_row"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .groupBy("component", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
             .applyInArrow(_linker(words, percent), "a long, b long"))
    groups = connected_components(links)
    known = rows.join(groups, F.col("node") == F.col("id"), "left").withColumn("component", F.coalesce("component", "node"))
    known = known.withColumn("component", F.when(F.col("n_shingles") > 0, F.col("component")))
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    least = known.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("least"), F.min(place).alias("first"))
    return (known.join(least, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), "row",
                    F.coalesce(F.col("first") == place, F.lit(True)).alias("kept")))


def _sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each row, row by row, and where each row begins."""
    hashes, at = ngrams(words, n)
    owner = words.rows[at]
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = [np.bitwise_xor.reduce(mix(words.hashes[a:b] + np.arange(1, b - a + 1, dtype=np.uint64)))
                 for a, b in zip(words.first[short], words.first[short + 1])]
        hashes, owner = np.concatenate((hashes, np.array(whole, np.uint64))), np.concatenate((owner, short))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(counts) + 1))


def groups_for(percent: int) -> int:
    """Groups of min-hashes that pairs at ``percent`` percent all but surely share one of."""
    return math.ceil(math.log(MISSED) / math.log1p(-min(percent / 100, 0.999) ** GROUP_SIZE))


def _summarise(words: int, groups: int):
    def summarise(batches):
        turns = np.random.default_rng(5).integers(1, 1 << 63, (groups, GROUP_SIZE), dtype=np.uint64) | np.uint64(1)
        for part in slices(batches, "text", SMALL_SLICE):
            hashes, first = _sets(hashed_words(part.column("text"), lower=True), words)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            node, keys = np.zeros(len(sizes), np.int64), np.zeros((len(sizes), groups), np.int64)
            if len(full):
                cuts = first[full]
                node[full] = mix(np.add.reduceat(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), cuts)).view(np.int64)
                for g, own in enumerate(turns):
                    code = np.full(len(full), g + 1, np.uint64)
                    for turn in own:
                        code = mix(code ^ np.minimum.reduceat(hashes * turn, cuts))
                    keys[full, g] = code.view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, groups, dtype=np.int32), keys.ravel())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), part.column("row"), pa.array(sizes.astype(np.int64)), pa.array(node), lists],
                names=["doc_id", "row", "n_shingles", "node", "keys"])
    return summarise


def _linker(words: int, percent: int):
    def link(key, table):
        _, low, high = (k.as_py() for k in key)
        table = table.combine_chunks()
        hashes, first = [], [0]
        for part in slices(table.select(["text"]).to_batches(), "text", SMALL_SLICE):
            own, starts = _sets(hashed_words(part.column("text"), lower=True), words)
            hashes.append(own)
            first += (starts[1:] + first[-1]).tolist()
        hashes = np.concatenate(hashes)
        _, local, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        rank = np.empty(len(counts), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        sets = [np.sort(rank[local[a:b]]) for a, b in zip(first, first[1:])]
        node = table.column("node").to_numpy()
        pairs = linked_sets(sets, len(counts), percent)
        return pa.table({"a": node[[a for a, _ in pairs]] if pairs else np.zeros(0, np.int64),
                         "b": node[[b for _, b in pairs]] if pairs else np.zeros(0, np.int64)})
    return link


def linked_sets(sets: list[np.ndarray], tokens: int, percent: int) -> list[tuple[int, int]]:
    """Links that connect the same groups of ``sets`` as all pairs at the threshold do,
    one fewer than each group has members.

    ``sets`` are sorted arrays of numbers below ``tokens``."""
    tree = PrefixTree(sets)
    ring = max(0, 2 * percent - 100)  # twice the threshold's distance
    near, must, probed = set(), set(), set()
    due = list(range(len(sets) - 1, -1, -1))
    held = np.zeros(tokens, bool)
    above = list(range(len(sets)))  # a smaller or equal member of the same group

    def top(i: int) -> int:
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    pairs = []
    while due:
        probe = due.pop()
        if probe in probed or (probe in near and probe not in must):
            continue
        probed.add(probe)
        held[sets[probe]] = True
        for other, shared, union in tree.matches(held, len(sets[probe]), ring):
            if other == probe:
                continue
            if 100 * shared >= percent * union:
                near.add(other)
                if (a := top(probe)) != (b := top(other)):
                    above[max(a, b)] = min(a, b)
                    pairs.append((probe, other))
            else:
                must.add(other)
                due.append(other)
        held[sets[probe]] = False
    return pairs


class _Node:
    """A stretch ``start:end`` that all sets below share; ``sample`` is one of them."""

    __slots__ = ("start", "end", "sample", "children", "ending", "shortest", "longest")

    def __init__(self, start: int, end: int, sample: int):
        self.start, self.end, self.sample = start, end, sample
        self.children, self.ending = [], []


class PrefixTree:
    """Sorted sets by their common beginnings."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.root = _Node(0, 0, 0)
        path, before = [self.root], np.zeros(0, np.int64)
        for i in sorted(range(len(sets)), key=lambda i: sets[i].astype(">i8").tobytes()):
            own, size = sets[i], min(len(before), len(sets[i]))
            differ = np.flatnonzero(before[:size] != own[:size])
            common = int(differ[0]) if len(differ) else size
            child = None
            while path[-1].end > common:
                child = path.pop()
            if path[-1].end < common:  # the last path leaves this one inside a stretch
                fork = _Node(path[-1].end, common, child.sample)
                fork.children.append(child)
                child.start = common
                path[-1].children[-1] = fork
                path.append(fork)
            if len(own) > common:
                node = _Node(common, len(own), i)
                path[-1].children.append(node)
                path.append(node)
            path[-1].ending.append(i)
            before = own
        self._measure()

    def _measure(self) -> None:
        order = [self.root]
        for node in order:
            order += node.children
        for node in reversed(order):
            below = [n.shortest for n in node.children] + [node.end] * bool(node.ending)
            node.shortest = min(below, default=0)
            node.longest = max([n.longest for n in node.children], default=node.end)

    def matches(self, held: np.ndarray, size: int, percent: int):
        """``(set, intersection, union)`` for every set whose intersection with the probe
        holds ``percent`` percent of the union. ``held`` marks the probe's members."""
        todo = [(self.root, 0)]
        while todo:
            node, shared = todo.pop()
            shared += int(np.count_nonzero(held[self.sets[node.sample][node.start:node.end]]))
            missing = node.end - shared
            length = min(max(size + missing, node.shortest), node.longest)
            most = min(size, length - missing)
            if 100 * most < percent * (size + length - most):
                continue
            union = size + missing
            if node.ending and 100 * shared >= percent * union:
                yield from ((i, shared, union) for i in node.ending)
            todo += [(child, shared) for child in node.children]
