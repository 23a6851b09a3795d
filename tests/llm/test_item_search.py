"""Reversed search against a brute-force version on small rows built here."""

import math
import random
import re
from collections import Counter

from tessera.llm import item_search
from tessera.llm.item_search import best_documents


def terms(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items, k):
    held = [(doc, Counter(terms(text))) for doc, text in docs if doc is not None and terms(text)]
    documents, words = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    weigh = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1)))
    out = set()
    for item, text in items:
        scores = []
        for doc, counts in held:
            m = 75 + 25 * sum(counts.values()) * documents // words
            score = sum(weigh(t) * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if t in counts)
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_best_documents_match_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    vocabulary = [f"{w}{n}" for w in ("alfa", "Bravo", "chärlie", "ÉCHO", "日本") for n in range(12)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "_", "\n", "-", "\x7f"]) for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(300)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "?! _"), (None, text(9)), (2003, text(20_000))]
    items = [(i, text(rng.randrange(1, 40))) for i in range(30)] + [(50, None), (51, "nowhere"), (52, docs[5][1]), (53, "")]
    want = brute_force(docs, items, 7)
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, id string, n int").repartition(6)
    asked = spark.createDataFrame([(*i, "x") for i in items + items[:3]], "item_id long, text string, term string")
    assert {tuple(r) for r in best_documents(frame, asked, 7).collect()} == want
    monkeypatch.setattr(item_search, "POSTINGS", 150)
    monkeypatch.setattr(item_search, "CELLS", 90)
    assert {tuple(r) for r in best_documents(frame, asked, 7).collect()} == want
    assert best_documents(frame.limit(0), asked).count() == best_documents(frame, asked.limit(0)).count() == 0
