"""Shop rules on small built tables: key checks, append, violations, bands and ties."""

import datetime as dt
from decimal import Decimal

from tessera.plans.commerce import analytics, checks, cleaning, reports
from tessera.plans.commerce.loading import load_checked, tag_key_conflicts
from tessera.plans.commerce.model import ShopTables

CUSTOMERS = "customer_id string, customer_name string, email string, registration_date string, customer_type string"
PRODUCTS = "product_id string, product_name string, category string, subcategory string, cost_price double"
ORDERS = "order_id string, customer_id string, order_date string, status string, region_code string"
ITEMS = ("item_id string, order_id string, product_id string, quantity bigint, unit_price double, "
         "discount_percent double")


def shop(spark, customers, products, orders, items):
    return ShopTables(spark.createDataFrame(customers, CUSTOMERS), spark.createDataFrame(products, PRODUCTS),
                      spark.createDataFrame(orders, ORDERS), spark.createDataFrame(items, ITEMS))


def base(spark, extra_items=()):
    # Made-up shop rows for the test.
    customers = [("C1", "Ann", "ann@x.io", "2025-01-15", "VIP"), ("C2", "Bo", "bo@x.io", "2025-02-01", "REGULAR"),
                 ("C2", "Bo", "bo2@x.io", "2025-02-01", "VIP"), ("C3", "Cy", "cyx.io", "2024-12-31", "PREMIUM")]
    products = [("P1", "  T-SHIRT 370  ", "Clothing", "T-Shirt", 10.0), ("P2", "lamp 1", "Home", "Lamp", 20.0)]
    orders = [("O1", "C1", "2025-03-01 10:00:00", "DELIVERED", "R1"), ("O2", "", "01-03-2025", "CANCELLED", "R1"),
              ("O3", "C3", "2025-03-02 00:00:00", "PLACED", "R2"), ("O4", None, "bad", "SHIPPED", "R2")]
    items = [("I1", "O1", "P1", 2, 11.5, 10.0), ("I2", "O1", "P2", -1, 23.0, 0.0), ("I2", "O1", "P2", -1, 23.0, 0.0),
             ("I3", "O3", "P1", 0, 11.5, 110.0), ("I4", "O9", "P1", 1, 11.5, 0.0), ("I5", "O3", "P9", 1, 1.0, 0.0)]
    return shop(spark, customers, products, orders, items + list(extra_items))


def test_clean_and_checked_load(spark):
    raw = base(spark)
    cleaned, orphans = cleaning.clean_shop(raw)
    assert [r.item_id for r in orphans.collect()] == ["I4"]
    orders = {r.order_id: (r.customer_id, r.order_date) for r in cleaned.orders.collect()}
    assert orders["O2"] == ("UNKNOWN", dt.datetime(2025, 3, 1)) and orders["O4"] == ("UNKNOWN", None)
    result = load_checked(cleaned)
    summary = {r.table_name: (r.rows_in, r.rows_loaded, r.rows_quarantined) for r in result.summary.collect()}
    assert summary == {"customers": (4, 2, 2), "products": (2, 2, 0), "orders": (4, 4, 0), "items": (5, 3, 1)}
    reasons = {(r.item_id, r.reason) for r in result.quarantine["items"].collect()}
    assert reasons == {("I5", "unknown product")}
    assert {r.product_name for r in result.tables.products.collect()} == {"T-Shirt 370", "Lamp 1"}


def test_item_rule_boundaries(spark):
    extra = [("J1", "O1", "P1", 1, 1.0, 100.0), ("J2", "O1", "P1", 1, 1.0, 0.0), ("J3", "O1", "P1", -1, 1.0, -5.0)]
    raw = base(spark, extra)
    orders = raw.orders.unionByName(spark.createDataFrame(
        [("O5", "C1", "2026-07-06 00:00:00", "PLACED", "R1"), ("O6", "C1", "2026-07-01 00:00:00", "PLACED", "R1")],
        ORDERS))
    got = {(r.rule, r.entity_id, r.value) for r in checks.item_rule_violations(raw.items, orders).collect()}
    assert got == {("discount_range", "I3", "110.0"), ("discount_range", "J3", "-5.0"),
                   ("zero_quantity", "I3", "0"), ("future_order", "O5", "2026-07-06 00:00:00")}


def test_checked_append_is_all_or_nothing(spark, scratch):
    cleaned, _ = cleaning.clean_shop(base(spark))
    loaded = load_checked(cleaned).tables
    target = f"{scratch}/items"
    loaded.items.limit(0).write.parquet(target)
    bad = checks.checked_append(base(spark).items, target, loaded)
    assert {r.reason for r in bad.collect()} == {"duplicate key", "unknown order", "unknown product"}
    assert spark.read.parquet(target).count() == 0
    good_batch = loaded.items.filter("item_id = 'I1'")
    assert checks.checked_append(good_batch, target, loaded).count() == 0
    assert spark.read.parquet(target).count() == 1
    again = checks.checked_append(good_batch, target, loaded)
    assert [r.reason for r in again.collect()] == ["duplicate key"]
    assert spark.read.parquet(target).count() == 1


def test_append_violations_are_found_once(spark, scratch):
    cleaned, _ = cleaning.clean_shop(base(spark))
    loaded = load_checked(cleaned).tables
    loaded.items.limit(0).write.parquet(f"{scratch}/items")
    found = checks.checked_append(base(spark).items, f"{scratch}/items", loaded)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_analysis_rules(spark):
    cleaned, _ = cleaning.clean_shop(base(spark))
    t = load_checked(cleaned).tables
    cats = {r.category: r.total_revenue for r in analytics.revenue_by_category(t).collect()}
    assert cats == {"Clothing": 20.7, "Home": -23.0}
    never = {r.customer_id for r in analytics.never_delivered_customers(t).collect()}
    assert never == {"C3"}
    rate = {r.category: (r.returned_items, r.total_items, r.return_rate_pct)
            for r in analytics.return_rate_by_category(t).collect()}
    assert rate == {"Clothing": (0, 2, 0.0), "Home": (1, 1, 100.0)}
    kpis = reports.period_kpis(t, "2025-03-01", "2025-03-01").first()
    assert (kpis.total_orders, kpis.unique_customers, kpis.total_revenue) == (1, 1, Decimal("-2.300000"))
    comp = {r.metric: r.change_pct for r in reports.period_comparison(t, "2025-03-02", "2025-03-02").collect()}
    assert comp["total_orders"] == 0.0


def test_bought_together_counts_line_pairs(spark):
    items = [("I1", "O1", "A", 1, 1.0, 0.0), ("I2", "O1", "A", 1, 1.0, 0.0), ("I3", "O1", "B", 1, 1.0, 0.0),
             ("I4", "O1", "B", 1, 1.0, 0.0), ("I5", "O1", "B", -1, 1.0, 0.0), ("I6", "O2", "B", 1, 1.0, 0.0),
             ("I7", "O2", "A", 1, 1.0, 0.0), ("I8", "O2", "A", 1, 1.0, 0.0)]
    raw = shop(spark, [("C1", "n", "e@x", "2025-01-01", "VIP")],
               [("A", "a", "c", "s", 1.0), ("B", "b", "c", "s", 1.0)],
               [("O1", "C1", "2025-01-02", "CANCELLED", "R"), ("O2", "C1", "2025-01-03", "PLACED", "R")], items)
    t = load_checked(cleaning.clean_shop(raw)[0]).tables
    got = [(r.product_a, r.product_b, r.times_bought_together) for r in analytics.bought_together(t).collect()]
    assert got == [("A", "B", 8)]


def test_quartiles_split_remainder_first(spark):
    items = [(f"I{i}", f"O{i}", "A", 1, float(10 + i), 0.0) for i in range(7)]
    orders = [(f"O{i}", f"C{i}", "2025-01-02", "PLACED", "R") for i in range(7)]
    raw = shop(spark, [("C0", "n", "e@x", "2025-01-01", "VIP")], [("A", "a", "c", "s", 1.0)], orders, items)
    t = load_checked(cleaning.clean_shop(raw)[0]).tables
    got = sorted((r.quartile, r.customer_id) for r in analytics.ltv_quartiles(t).collect())
    assert [q for q, _ in got] == [1, 1, 2, 2, 3, 3, 4]
    assert [c for q, c in got if q == 1] == ["C5", "C6"]


def test_category_shift_breaks_date_ties_by_item_id(spark):
    day = dt.datetime(2025, 1, 1)
    orders = spark.createDataFrame(
        [("O1", "C1", day), ("O2", "C1", day), ("O3", "C2", day), ("O4", "UNKNOWN", day), ("O5", "C3", None)],
        "order_id string, customer_id string, order_date timestamp")
    items = spark.createDataFrame(
        [("I2", "O1", "P1"), ("I1", "O2", "P2"), ("I3", "O2", "P1"), ("I0", "O1", None), ("I4", "O3", "P3"),
         ("I5", "O4", "P1"), ("I6", "O5", "P1")], "item_id string, order_id string, product_id string")
    products = spark.createDataFrame([("P1", "Toys"), ("P2", "Books"), ("P3", None)], "product_id string, category string")
    got = analytics.category_shift(ShopTables(customers=None, products=products, orders=orders, items=items))
    assert sorted(map(tuple, got.collect())) == [("C1", "Books", "Toys", "Yes"), ("C2", None, None, "No")]


def test_rows_with_keys_of_their_own_are_loaded_without_comparing_them(spark):
    # Made-up rows: keys alone, repeated alike, in two versions, and missing.
    rows = [(f"k{i}", i) for i in range(50)] + [("a", 1), ("a", 1), ("b", 1), ("b", 2), ("b", 2), (None, 1), (None, 1), (None, 2)]
    tagged = tag_key_conflicts(spark.createDataFrame(rows, "k string, v int"), "k")
    want = {(f"k{i}", i, 1, None) for i in range(50)} | {
        ("a", 1, 2, None), ("b", 1, 1, "conflicting key"), ("b", 2, 2, "conflicting key"),
        (None, 1, 2, "null key"), (None, 2, 1, "null key")}
    got = [tuple(r) for r in tagged.select("k", "v", "_copies", "_reason").collect()]
    assert len(got) == len(want) and set(got) == want
    alone, _ = tagged._jdf.queryExecution().optimizedPlan().toString().split("Window", 1)
    assert "LeftAnti" in alone
