"""Document operators against brute-force versions on small rows built here."""

import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tessera.llm import language_model
from tessera.llm.jaccard_join import linked_sets, similar_documents
from tessera.llm.language_model import discounts, language_model_scores
from tessera.llm.license_catalogue import wordings
from tessera.llm.licenses import find_licenses
from tessera.llm.mixing import mix_sources, mixed_words, repeated_documents
from tessera.llm.passages import remove_repeated_passages
from tessera.llm.toxicity import ExampleIndex, toxicity_scores
from tessera.runtime import shared_dir

SCHEMA = "doc_id long, text string, source string, row string, n string, node string"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("alfa bravo charlie delta echo foxtrot golf hotel".split()) + str(rng.randrange(40))
                              for _ in range(n))
    passage = text(50)
    out = [(i, text(rng.randrange(1, 200)), f"s{i % 4}") for i in range(60)]
    out += [(100 + i, f"{text(20)}\n{passage}\t{text(9)}", "s0") for i in range(5)]
    out += [(200 + i, out[i][1], "s1") for i in range(5)]
    out += [(300 + i, out[40 + i][1] + " End" * (i % 2), None) for i in range(10)]
    out += [(400, None, "s2"), (401, "", "s2"), (402, " \n", None), (None, "no id here", "s3"), (403, "one", "s3"),
            (404, "One", "s3"), (405, "loop " * 3000, "s3"), (7, out[7][1], out[7][2])]
    return [(*r, "a", "b", "c") for r in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_passages_match_brute_force(docs, rows):
    seen = Counter(tuple(words(r[1])[i:i + 35]) for r in rows for i in range(len(words(r[1])) - 34))
    want = []
    for doc_id, text, *_ in rows:
        own, gone = words(text), set()
        for i in range(len(own) - 34):
            if seen[tuple(own[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        want.append((doc_id, len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    got = [(r.doc_id, r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_untouched_texts_can_keep_their_layout(docs, rows):
    texts = {r.doc_id: r.text for r in remove_repeated_passages(docs, keep_layout=True).collect()}
    assert texts[402] == " \n" and texts[405] == ""


def test_similar_documents_match_brute_force(docs, rows):
    sets = []
    for _, text, *_ in rows:
        own = words((text or "").lower())
        sets.append({tuple(own[i:i + 4]) for i in range(len(own) - 3)} or ({tuple(own)} if own else set()))
    group = list(range(len(rows)))
    for _ in range(4):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    least = lambda i: min((r[0] for r, g in zip(rows, group) if g == group[i] and r[0] is not None), default=None)
    want = sorted(((r[0], len(sets[i]), least(i)) for i, r in enumerate(rows)), key=str)
    got = similar_documents(docs).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, got.collect()), key=str) == want


@pytest.mark.parametrize("percent,changed", [(85, 8), (80, 11)])
def test_no_pair_just_above_the_threshold_is_lost(spark, percent, changed):
    """Pairs of 100 n-grams each that differ in the last ``changed`` of them."""
    rng = random.Random(percent)
    text = lambda n: " ".join(f"{rng.randrange(1 << 40):x}" for _ in range(n))
    rows = []
    for i in range(3000):
        shared = text(103 - changed)
        rows += [(2 * i, f"{shared} {text(changed)}"), (2 * i + 1, f"{shared} {text(changed)}")]
    assert percent <= 100 * (100 - changed) / (100 + changed) < percent + 1
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), words=4, percent=percent)
    assert got.where("component_id != doc_id - doc_id % 2").count() == 0 and got.count() == 6000


def test_linked_sets_connects_like_all_pairs():
    import numpy as np
    rng = np.random.default_rng(2)
    base = [rng.choice(400, 60, replace=False) for _ in range(5)]
    sets = [np.sort(np.unique(np.concatenate((base[i % 5][rng.random(60) > 0.07], rng.choice(400, i % 7))))) for i in range(60)]

    def groups(pairs):
        top = list(range(60))
        for _ in range(60):
            for a, b in pairs:
                top[a] = top[b] = min(top[a], top[b])
        return top

    close = [(i, j) for i in range(60) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 85 * len(np.union1d(sets[i], sets[j]))]
    assert groups(linked_sets(sets, 400, 85)) == groups(close)


def test_mix_meets_targets_and_reruns_agree(docs, rows):
    first = sorted(map(tuple, mixed_words(mix_sources(docs, [5, 2, 1])).collect()), key=str)
    assert first == sorted(map(tuple, mixed_words(mix_sources(docs, [5, 2, 1])).collect()), key=str)
    assert len(first) == len(rows) and all(taken <= 2 * size for _, size, _, _, taken, _ in first)
    total = sum(r[1] for r in first)
    targets = {r[5]: (r[2], r[3]) for r in first}
    assert math.isclose(sum(t for _, t in targets.values()), 1.5 * total)
    for source, (size, target) in targets.items():
        own = [r for r in first if r[5] == source]
        assert target <= 2 * size and abs(sum(r[4] for r in own) - target) <= max(r[1] for r in own) / 2 + 1
    mix = mix_sources(docs, [5, 2, 1])
    copies = repeated_documents(docs, mix)
    assert copies.columns == docs.columns and copies.count() == mix.agg(F.sum("copies")).first()[0]


@pytest.mark.parametrize("listed", [1_000_000, 20, 0])
def test_language_model_equals_a_brute_force_katz_model(docs, rows, listed, monkeypatch):
    monkeypatch.setattr(language_model, "LISTED", listed)
    monkeypatch.setattr(language_model, "SPREAD", 3)
    held = lambda doc_id: doc_id is not None and doc_id % 3 == 0
    own = [(r[0], words((r[1] or "").lower()) + ["\n"]) for r in rows]
    steps = lambda ws: zip(["\n", *ws], ws)
    seen = Counter(w for i, ws in own if not held(i) for w in ws)
    pairs = Counter(p for i, ws in own if not held(i) for p in steps(ws))
    total = sum(seen.values())
    single = lambda w: (seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))
    factor = discounts(Counter(pairs.values()))
    after = {}
    for (before, w), n in pairs.items():
        after.setdefault(before, {})[w] = factor[min(n, 6) - 1] * n / (seen[before] + 1)

    def chance(before, w):
        kept = after.get(before, {})
        return kept.get(w) or single(w) * (1 - sum(kept.values())) / (1 - sum(map(single, kept)))

    assert all(math.isclose(sum(chance(b, w) for w in [*seen, "never seen"]), 1) for b in list(after)[:50])
    want = [(i, len(ws), sum(w in seen for w in ws), total, sum(math.log10(single(w)) for w in ws),
             sum(math.log10(chance(*p)) for p in steps(ws))) for i, ws in own]
    got = language_model_scores(docs, F.col("doc_id") % 3 == 0).drop("held_out").collect()
    order = lambda r: (str(r[0]), r[1], round(r[4], 3))
    assert len(got) == len(want)
    for a, b in zip(sorted(got, key=order), sorted(want, key=order)):
        assert tuple(a[:4]) == b[:4] and a[4:] == pytest.approx(b[4:], rel=1e-5)


def test_language_model_stores_no_table_of_pairs(spark):
    """Most pairs are seen once, so that a table of them is larger than the texts."""
    rng = random.Random(9)
    rows = [(i, " ".join(f"w{rng.randrange(2000)}" for _ in range(1000))) for i in range(300)]
    stored = lambda: sum(f.stat().st_size for f in Path(shared_dir(spark)).glob("tessera-corpus/*/*.parquet"))
    before = stored()
    assert language_model_scores(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(False)).count() == 300
    assert stored() - before < sum(len(text) for _, text in rows) / 4


def test_toxic_words_are_learned(spark):
    # Made-up texts; "grumpf" stands for an insult.
    rng = random.Random(1)
    rows = [(i, " ".join(f"w{rng.randrange(50)}" for _ in range(30)) + " Grumpf!" * (i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows + [(None, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    got = toxicity_scores(docs, labels, F.col("doc_id") % 5 == 0).collect()
    assert len(got) == 402
    for r in got:
        assert 0 <= r.score <= 1 and r.predicted == int(r.doc_id is not None and r.doc_id < 400 and r.doc_id % 4 == 0)


def test_many_rare_insults_are_learned(spark):
    """A hundred made-up insults, each in nine toxic texts and no other."""
    rng = random.Random(2)
    rows = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(30)) + (f" zz{i % 100}grumpf" if i < 900 else "")) for i in range(8000)]
    labels = spark.createDataFrame([(i, int(i < 900)) for i, _ in rows], "doc_id long, toxic int")
    got = toxicity_scores(spark.createDataFrame(rows, "doc_id long, text string"), labels, F.lit(False)).select("doc_id", "predicted").collect()
    assert sum(r.predicted for r in got if r.doc_id < 900) == 900 and sum(r.predicted for r in got if r.doc_id >= 900) < 20


def test_nearest_examples_match_brute_force_cosines():
    import numpy as np
    import pyarrow as pa
    rng = np.random.default_rng(3)
    terms = np.sort(rng.integers(1, 1 << 60, 40, dtype=np.uint64))
    own = [np.sort(rng.choice(40, rng.integers(1, 9), replace=False)) for _ in range(700)]
    counts = [rng.integers(1, 5, len(o)) for o in own]
    table = pa.table({"doc_id": pa.array(range(700)), "toxic": pa.array([i % 2 for i in range(700)], pa.int32()),
                      "terms": pa.array([terms[o].view(np.int64).tolist() for o in own]), "counts": pa.array([c.tolist() for c in counts])})
    index = ExampleIndex(terms, rng.random(40) + 1, table)
    vectors = np.zeros((700, 40))
    for row, (o, c) in enumerate(zip(own, counts)):
        vectors[row, o] = index.weights(o, c)
    for o, c in list(zip(own, counts))[:80]:
        found, cosines = index.nearest(o, index.weights(o, c))
        query = np.zeros(40)
        query[o] = index.weights(o, c)
        every = vectors @ query
        assert np.allclose(cosines, np.sort(every)[::-1][:len(cosines)]) and len(cosines) == min(15, (every > 0).sum())
        assert np.allclose(every[index.docs[found]], cosines)


def test_license_notices(spark):
    rows = [(1, "x\nLicensed under the APACHE license, version 2.0!"), (2, "licensed under the terms"), (3, None), (4, ""),
            (5, "word " * 5000 + "This work is licensed under the GNU General Public License, version 3.")]
    got = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in got if r.containment == 1} == {(1, "Apache-2.0"), (5, "GPL-3.0")}


def test_license_versions_are_told_apart(spark):
    gpl = "This work is licensed under the GNU General Public License, version {}.\n"
    rows = [(1, gpl.format(3)), (2, gpl.format(2)), (3, gpl.format(2) * 2 + gpl.format(3)), (4, gpl.format(9)),
            (5, "under the GNU Lesser General Public License, version 2.1"), (6, "under the Mozilla Public License, version 2.7"),
            (7, "Licensed under either of Apache License, Version 2.0 or the MIT license")]
    got = sorted((r.doc_id, r.license) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, "GPL-3.0"), (2, "GPL-2.0"), (3, "GPL-2.0"), (3, "GPL-3.0"), (4, "GPL"), (5, "LGPL-2.1"),
                   (7, "Apache-2.0"), (7, "MIT")]


def test_every_known_wording_is_found(spark):
    known = list(wordings())
    short = ["Released under the MIT License.", "Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: MIT",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
             "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."]
    rows = [(i, f"Some words before.\n{text}\nSome after.") for i, text in enumerate([text for _, text in known] + short)]
    found = {(r.doc_id, r.license) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = [license for license, _ in known] + ["MIT", "CC-BY-NC-4.0", "MIT", "GPL-3.0"]
    assert [(i, license) for i, license in enumerate(want) if (i, license) not in found] == []


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (remove_repeated_passages(empty), similar_documents(empty), mixed_words(mix_sources(empty, [1])),
                   language_model_scores(empty, F.lit(False)), toxicity_scores(empty, labels, F.lit(False)), find_licenses(empty)):
        assert result.count() == 0
