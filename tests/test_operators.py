"""Operators against brute-force versions on built rows with ties and nulls."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.operators import dedup
from tessera.operators.dedup import first_per_key, first_per_rarely_repeated_key
from tessera.operators.quality import duplicate_row_stats, null_counts, profile, repeated_keys
from tessera.operators.ranking import cumulative_by_value, global_position, ntile_of
from tessera.plans.learning import gold, reports, silver


def _values(n, seed):
    rnd = random.Random(seed)
    return [(f"c{i:05d}", rnd.choice([0, 1, 1, 2, 5, 5, 5, 9, 13, -4])) for i in range(n)]


def test_global_position_and_ntile_match_window(spark):
    for n in (1, 3, 4, 5, 97, 1000):
        df = spark.createDataFrame(_values(n, n), "id string, v long")
        order = [F.col("v").desc(), F.col("id").asc()]
        ours = global_position(df, order, name="pos", partitions=7) \
            .select("id", "pos", ntile_of("pos", "pos_total", 4).alias("q"))
        w = Window.orderBy(*order)
        ref = df.select("id", F.row_number().over(w).alias("pos"), F.ntile(4).over(w).alias("q"))
        assert sorted(ours.collect()) == sorted(ref.collect()), n


def test_cumulative_by_value_matches_range_window(spark):
    df = spark.createDataFrame(_values(500, 3), "id string, v long")
    ours = cumulative_by_value(df, "v", name="cum", partitions=5).select("id", "cum", "cum_total")
    w = Window.orderBy(F.col("v").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ref = df.select("id", F.sum("v").over(w).alias("cum"),
                    F.sum("v").over(Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                    .alias("cum_total"))
    assert sorted(ours.collect()) == sorted(ref.collect())


def test_first_per_key_nulls_first_and_latest(spark):
    rows = [("k1", None, "b"), ("k1", "2024-01-01", "a"), ("k2", "2024-01-02", "z"), ("k2", "2024-01-02", "y"),
            ("k2", "2024-01-03", "x"), (None, "2024-01-01", "n")]
    df = spark.createDataFrame(rows, "k string, d string, t string")
    first = {r.k: (r.d, r.t) for r in first_per_key(df, ["k"], [F.col("d"), F.col("t")]).collect()}
    assert first == {"k1": (None, "b"), "k2": ("2024-01-02", "y"), None: ("2024-01-01", "n")}
    last = {r.k: (r.d, r.t) for r in first_per_key(df, ["k"], [F.col("d"), F.col("t")], latest=True).collect()}
    assert last == {"k1": ("2024-01-01", "a"), "k2": ("2024-01-03", "x"), None: ("2024-01-01", "n")}


def test_quality_operators(spark):
    rows = [("a", 1, None), ("a", 1, None), ("a", 1, None), ("b", None, ""), ("b", 2, "x"), (None, 3, "y")]
    df = spark.createDataFrame(rows, "k string, n long, s string")
    stats = duplicate_row_stats(df).first()
    assert (stats.row_count, stats.distinct_rows, stats.duplicate_rows) == (6, 4, 2)
    keys = {r.k: (r.copies, r.distinct_versions) for r in repeated_keys(df, "k").collect()}
    assert keys == {"a": (3, 1), "b": (2, 2)}
    nulls = {r.column_name: (r.null_count, r.row_count) for r in null_counts(df).collect()}
    assert nulls == {"k": (1, 6), "n": (1, 6), "s": (4, 6)}
    prof = [tuple(r) for r in profile(df).orderBy("position").collect()]
    assert prof == [(1, "k", "string", 5, 6), (2, "n", "bigint", 5, 6), (3, "s", "string", 3, 6)]


def test_previous_in_group_matches_lag_with_a_hot_group(spark):
    rnd = random.Random(5)
    rows = [("hot" if rnd.random() < 0.4 else f"g{rnd.randint(1, 30)}", rnd.randint(1, 50), i) for i in range(1500)]
    df = spark.createDataFrame(rows, "g string, t long, id long")
    from tessera.operators.ranking import previous_in_group
    ours = previous_in_group(df, "g", ["t", "id"], "t", "prev", partitions=9).select("id", "prev")
    ref = df.select("id", F.lag("t").over(Window.partitionBy("g").orderBy("t", "id")).alias("prev"))
    assert sorted(ours.collect()) == sorted(ref.collect())


def test_dense_rank_within_matches_window(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice(["a", "b", "hot", "hot", "hot", None]), rnd.choice([None, 1, 2, 2, 3, 5, 8, -1]), i)
            for i in range(800)]
    df = spark.createDataFrame(rows, "g string, v long, id long")
    from tessera.operators.ranking import dense_rank_within
    ours = dense_rank_within(df, "g", "v", "r", partitions=6).select("id", "r")
    ref = df.select("id", F.dense_rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())).alias("r"))
    assert sorted(ours.collect()) == sorted(ref.collect())


def test_first_per_key_with_a_hot_key_matches_brute_force(spark):
    rnd = random.Random(21)
    rows = [("hot" if i % 3 == 0 else f"k{rnd.randint(1, 200)}", rnd.choice([None, 1, 2, 3]), rnd.randint(0, 9), i)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, d long, t long, id long")
    got = {r.k: r.id for r in first_per_key(df, ["k"], [F.col("d"), F.col("t")]).collect()}

    def sort_key(r):
        return (r[1] is not None, r[1] if r[1] is not None else 0, r[2], r[3])
    want = {}
    for r in sorted(rows, key=sort_key):
        want.setdefault(r[0], r[3])
    assert got == want


def test_pair_counts_with_a_hot_order_match_brute_force(spark):
    from collections import Counter
    from itertools import combinations

    from tessera.plans.commerce import analytics
    from tessera.plans.commerce.model import ShopTables
    rnd = random.Random(4)
    lines = [("O1" if i < 400 else f"O{rnd.randint(2, 60)}", f"P{rnd.randint(1, 25):02d}") for i in range(1200)]
    items = spark.createDataFrame([(f"I{i}", o, p, 1, 1.0, 0.0) for i, (o, p) in enumerate(lines)],
                                  "item_id string, order_id string, product_id string, quantity int, "
                                  "unit_price double, discount_percent double")
    products = spark.createDataFrame([(f"P{i:02d}", f"n{i}") for i in range(1, 26)],
                                     "product_id string, product_name string")
    t = ShopTables(None, products, None, items)
    got = {(r.product_a, r.product_b): r.times_bought_together for r in analytics.bought_together(t).collect()}
    by_order = {}
    for o, p in lines:
        by_order.setdefault(o, []).append(p)
    want = Counter()
    for products_ in by_order.values():
        for a, b in combinations(products_, 2):
            if a != b:
                want[tuple(sorted((a, b)))] += 1
    assert got == dict(want)


def test_rows_with_keys_of_their_own_are_not_sorted(spark):
    rnd = random.Random(22)
    rows = [(None if i % 50 == 0 else f"k{rnd.randint(1, 2000)}", rnd.choice([None, 1, 2]), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, d long, id long")
    got = first_per_rarely_repeated_key(df, ["k"], [F.col("d")])
    assert sorted(map(str, got.collect())) == sorted(map(str, first_per_key(df, ["k"], [F.col("d")]).collect()))
    single, _ = got._jdf.queryExecution().optimizedPlan().toString().split("Window", 1)
    assert "LeftAnti" in single


@pytest.mark.parametrize("most", [0, 1000])
def test_latest_rows_of_pairs_are_found_among_repeated_pairs_only(spark, monkeypatch, most):
    monkeypatch.setattr(dedup, "BROADCAST_KEYS", most)
    rnd = random.Random(23)
    rows = [(rnd.choice([None, "a", "b"]), rnd.choice([None, *range(300)]), rnd.choice([None, 1, 2]), i) for i in range(900)]
    df = spark.createDataFrame(rows, "learner_id string, course_id int, enrol_date int, enrolment_id int")
    got, order = gold.latest_per_pair(df), [F.col("enrol_date"), F.col("enrolment_id")]
    want = first_per_key(df, ["learner_id", "course_id"], order, latest=True)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    assert ("LeftAnti" in got._jdf.queryExecution().optimizedPlan().toString()) == (most > 0)


def test_keys_are_dealt_out_before_they_are_counted(spark):
    df = spark.createDataFrame([(None if i % 9 == 0 else f"k{i % 700}",) for i in range(1000)], "enrolment_id string")
    counts = dedup.rows_per_key(df, "enrolment_id")
    assert {r.enrolment_id: r._n for r in counts.collect()} == Counter(r.enrolment_id for r in df.collect())
    assert counts.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    for audit in (counts, silver.dedup_audit(df)):
        plan = audit._jdf.queryExecution().optimizedPlan().toString()
        assert "RepartitionByExpression [enrolment_id" in plan
    assert silver.dedup_audit(df.limit(0)).first() == (0, 0, 0)


@pytest.mark.parametrize("most", [0, 1000])
def test_repeat_enrolments_group_repeated_pairs_only(spark, monkeypatch, most):
    monkeypatch.setattr(dedup, "BROADCAST_KEYS", most)
    rnd = random.Random(24)
    rows = [(rnd.choice([None, "a", "b"]), rnd.choice("xy"), rnd.choice([None, *range(300)]), "t", rnd.choice([None, 1, 2]))
            for _ in range(900)]
    df = spark.createDataFrame(rows, "learner_id string, learner_name string, course_id int, course_title string, attempts int")
    got = reports.repeat_enrolments(df)
    want = Counter(r[:4] for r in rows)
    assert {tuple(r)[:4]: r.enrolment_count for r in got.collect()} == {k: n for k, n in want.items() if n > 1}
    assert ("LeftSemi" in got._jdf.queryExecution().optimizedPlan().toString()) == (most > 0)
