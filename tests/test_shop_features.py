"""Identities, period batches and exact quantiles on rows built here."""

import datetime as dt
import random

import numpy as np

from tessera.operators.ranking import exact_quantiles
from tessera.plans.commerce import reports
from tessera.plans.commerce.identities import customer_identities
from tessera.plans.commerce.model import ShopTables
from tessera.plans.commerce.period_batch import months_and_quarters, period_reports, requested_periods
from tessera.plans.commerce.sales_cube import sales_cube


def test_accounts_join_through_long_chains_and_hot_emails(spark):
    # Made-up accounts: a chain of 300, one email on 200 accounts, and odd emails.
    rng = random.Random(3)
    rows = [(f"C{i:03}", f"{'X' if i % 2 else ' x'}{i + d}@a.b") for i in range(300) for d in (0, 1)]
    rows += [(f"H{i:03}", "\tshop@A.b ") for i in range(200)] + [("H007", "own@x.y")]
    rows += [("O1", None), ("O2", "no"), ("O3", "no"), ("O4", "a@"), ("O5", "a@"), ("O6", "É@x.y"), ("O7", "é@x.y"), ("O1", None)]
    frame = spark.createDataFrame(rng.sample(rows, len(rows)), "customer_id string, email string")
    got = {r.customer_id: (r.person_id, r.account_count) for r in customer_identities(frame).collect()}
    want = {f"C{i:03}": ("C000", 300) for i in range(300)} | {f"H{i:03}": ("H000", 200) for i in range(200)}
    assert got == want | {f"O{i}": (f"O{i}", 1) for i in range(1, 8)}
    assert customer_identities(frame.limit(0)).count() == 0


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(8)
    rows = [("a" if i % 3 else "b", float(round(v, 1))) for i, v in enumerate(rng.exponential(9, 900))]
    rows += [("one", 4.0), (None, 1.0), (None, 2.0), ("a", None)] + [("hot", 5.0)] * 3000 + [("hot", 9.0)]
    names = {"q0": "0", "low": "0.25", "mid": "0.5", "high": "0.99", "q1": "1"}
    frame = spark.createDataFrame(rows, "kind string, v double").repartition(7)
    for partitions in (1, 5):
        got = {r.kind: r for r in exact_quantiles(frame, "kind", "v", names, partitions=partitions).collect()}
        assert set(got) == {"a", "b", "one", "hot", None}
        for kind, row in got.items():
            values = [v for k, v in rows if k == kind and v is not None]
            want = np.quantile(values, [float(q) for q in names.values()])
            assert row["count"] == len(values) and (row.least, row.most) == (min(values), max(values))
            assert np.allclose([row[n] for n in names], want)


def test_every_period_equals_its_own_report(spark):
    rng, day = random.Random(5), dt.datetime(2025, 1, 1)
    orders = [(f"O{i}", rng.choice(["UNKNOWN", "A", "B", "C"]), day + dt.timedelta(hours=rng.randrange(4000)),
               rng.choice(["PLACED", "CANCELLED", "RETURNED"]), "R") for i in range(400)] + [("O999", "A", None, "PLACED", "R")]
    items = [(f"I{i}", f"O{rng.randrange(500)}", rng.choice(["P1", "P2", "P3", "P4", None]), rng.randrange(-2, 5),
              rng.randrange(100, 9999) / 100, rng.randrange(20) * 1.0) for i in range(900)]
    money = "cast(unit_price as decimal(12,2)) unit_price"
    t = ShopTables(
        None, spark.createDataFrame([(f"P{i}", f"Name {i}") for i in range(1, 5)], "product_id string, product_name string"),
        spark.createDataFrame(orders, "order_id string, customer_id string, order_date timestamp_ntz, status string, region_code string"),
        spark.createDataFrame(items, "item_id string, order_id string, product_id string, quantity int, unit_price double, discount_percent double")
        .selectExpr("item_id", "order_id", "product_id", "quantity", money, "cast(discount_percent as decimal(5,2)) discount_percent"))
    asked = months_and_quarters(dt.date(2025, 1, 1), dt.date(2025, 6, 30)) + [
        (dt.date(2025, 2, 3), dt.date(2025, 2, 3)), (dt.date(2025, 1, 20), dt.date(2025, 3, 9)), (dt.date(2030, 1, 1), dt.date(2030, 1, 9))]
    assert len(asked) == 11
    found = period_reports(t, requested_periods(spark, asked + asked[:2]))
    got = {(r.start_date, r.end_date): r for r in found.reports.collect()}
    top = [tuple(r) for r in found.top_products.orderBy("start_date", "end_date", "rank").collect()]
    assert sorted(got) == sorted(asked)
    for start, end in asked[::2]:
        row = got[start, end]
        assert (row.previous_start, row.previous_end) == reports.previous_period(start, end)
        single = {r.metric: r for r in reports.period_comparison(t, start, end).collect()}
        for name, change in (("total_orders", "orders"), ("unique_customers", "customers"), ("total_revenue", "revenue")):
            assert abs(float(row[name]) - single[name].current_value) < 1e-6
            assert abs(row[f"{change}_change_pct"] - single[name].change_pct) < 1e-6
        want = [tuple(r) for r in reports.period_top_products(t, start, end).collect()]
        assert [r[3:] for r in top if r[:2] == (start, end)] == want
    assert period_reports(t, requested_periods(spark, [])).reports.count() == 0


def test_cube_counts_orders_and_customers_once_in_every_subtotal(spark):
    stamp = dt.datetime(2026, 3, 31, 23, 59)
    tables = ShopTables(
        spark.createDataFrame([("C1", "Gold"), ("C2", "Gold")], "customer_id string, customer_type string"),
        spark.createDataFrame([("P1", "Home"), ("P2", "Toys"), ("P3", None)], "product_id string, category string"),
        spark.createDataFrame([("O1", "C1", stamp, "NEW", "N"), ("O2", "C1", stamp, None, "N"), ("O3", "C2", stamp, "NEW", None),
                               ("O4", "UNKNOWN", stamp, "CANCELLED", "N"), ("O5", "C2", None, "NEW", "N")],
                              "order_id string, customer_id string, order_date timestamp_ntz, status string, region_code string"),
        spark.createDataFrame([("O1", "P1", 2), ("O1", "P2", 1), ("O2", "P1", -1), ("O3", "P3", 4), ("O4", "P1", 9), ("O5", "P1", 9)],
                              "order_id string, product_id string, quantity int")
        .selectExpr("*", "10.00BD unit_price", "CAST(0 AS DECIMAL(5,2)) discount_percent"))
    got = {tuple(r[:4]): (r.units, r.orders, r.customers, int(r.revenue)) for r in sales_cube(tables).collect()}
    assert got[None, None, None, None] == (6, 3, 2, 60)
    assert got[None, "N", None, None] == (2, 2, 1, 20)
    assert got[None, None, "Home", None] == (1, 2, 1, 10)
    assert got["2026-03", "N", "Toys", "Gold"] == (1, 1, 1, 10)
    assert len(got) == 3 * 8  # both categories and all together, each with every choice of the three other labels
