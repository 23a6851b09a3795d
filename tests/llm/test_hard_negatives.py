"""Hard negatives against a brute-force version on small rows built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives as module
from tessera.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, shard string, anchor string"


def brute_force(rows):
    whole = {i: (label, np.floor(256 * np.array(v, float)).astype(int)) for i, label, v in rows}
    out = set()
    for anchor in (i for i in whole if i % 10 == 0):
        label, query = whole[anchor]
        ranked = sorted((-int(v @ query), i, l) for i, (l, v) in whole.items() if i != anchor)
        for s, positive, _ in [r for r in ranked if r[2] == label][:5]:
            window = [(-n, i) for n, i, l in ranked if l != label and 30 * -s <= 100 * -n <= 90 * -s][:10]
            out |= {(anchor, positive, rank, i, -s, n) for rank, (n, i) in enumerate(window, 1)}
    return out


@pytest.mark.parametrize("shard,anchors", [(16_384, 16_384), (70, 12)])
def test_negatives_match_brute_force(spark, monkeypatch, shard, anchors):
    monkeypatch.setattr(module, "SHARD", shard)
    monkeypatch.setattr(module, "ANCHORS", anchors)
    monkeypatch.setattr(module, "CHUNK", 5)
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((4, 24)) * np.linspace(1, 0.1, 24)
    rows = [(i, int(rng.integers(3)), (centres[i % 4] + rng.standard_normal(24) * 0.6).astype(np.float32).tolist()) for i in range(500)]
    rows += [(600 + i, i % 3, rows[7][2]) for i in range(60)]  # one very common vector
    rows += [(700, 9, rows[3][2]), (710, 1, [0.0] * 24), (721, 1, (-np.array(rows[0][2])).tolist())]
    odd = [(800, None, rows[1][2]), (810, 1, None), (820, 1, []), (830, 1, [float("nan")] * 24), (840, 2, [None] * 24), (None, 1, rows[1][2])]
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows + odd + rows[:9]], SCHEMA).repartition(5)
    got = [tuple(r) for r in hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    want = brute_force(rows)
    assert len(got) == len(want) > 1000 and set(got) == want
    assert hard_negatives(frame.limit(0), F.col("vec_id") % 10 == 0).count() == 0
