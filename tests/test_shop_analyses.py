"""Analyses on small made-up tables: ties, values on a threshold, and nulls."""

import datetime as dt
from decimal import Decimal

from tessera.plans import transactions
from tessera.plans.commerce import analytics, reports
from tessera.plans.commerce.model import ShopTables
from tessera.plans.learning.reports import city_completion


def shop(spark, orders, items, customers=()):
    """``orders`` are (id, customer, time text, status); ``items`` are (order, product, quantity, price)."""
    times = [(o, c, t and dt.datetime.fromisoformat(t), s) for o, c, t, s in orders]
    lines = [(f"I{i}", o, p, q, Decimal(price), Decimal(0)) for i, (o, p, q, price) in enumerate(items)]
    products = [(f"P{i}", f"Product {i}") for i in range(1, 6)]
    return ShopTables(
        customers=spark.createDataFrame(list(customers), "customer_id string, customer_name string, registration_date date"),
        products=spark.createDataFrame(products, "product_id string, product_name string"),
        orders=spark.createDataFrame(times, "order_id string, customer_id string, order_date timestamp_ntz, status string"),
        items=spark.createDataFrame(lines, "item_id string, order_id string, product_id string, quantity int, "
                                           "unit_price decimal(12,2), discount_percent decimal(5,2)"))


def test_top_customers_break_ties_by_id_and_need_a_registration(spark):
    day = dt.date(2025, 1, 1)
    t = shop(spark, [("O1", "C2", "2025-01-01", "PLACED"), ("O2", "C1", None, "CANCELLED"), ("O3", "C3", "2025-01-01", "PLACED"),
                     ("O4", "UNKNOWN", "2025-01-01", "PLACED"), ("O5", "C9", "2025-01-01", "PLACED")],
             [("O1", "P1", 1, "100"), ("O2", "P1", 2, "50"), ("O3", "P1", 1, "99.99"), ("O4", "P1", 1, "900"), ("O5", "P1", 1, "500")],
             [("C1", None, day), ("C2", "Bo", day), ("C3", "Cy", day)])
    assert [(r[0], r[1], float(r[2])) for r in analytics.top_customers(t, 2).collect()] == [("C1", None, 100.0), ("C2", "Bo", 100.0)]


def test_monthly_orders_start_at_midnight_and_have_no_end(spark):
    t = shop(spark, [("O1", "C1", "2025-06-30 23:59:59", "PLACED"), ("O2", "C1", "2025-07-01", "CANCELLED"),
                     ("O3", None, "2026-08-02", "PLACED"), ("O4", "C1", None, "PLACED")], [])
    assert {tuple(r) for r in analytics.monthly_orders(t.orders, "2026-07-01").collect()} == {("2025-07", 1), ("2026-08", 1)}


def test_net_returned_products_are_below_zero(spark):
    t = shop(spark, [], [("O1", "P1", -2, "1"), ("O2", "P1", 1, "1"), ("O1", "P2", -1, "1"), ("O2", "P2", 1, "1"),
                         ("O1", "P3", None, "1"), ("O1", "P3", -1, "1"), ("O1", None, -5, "1")])
    got = {(r.product_id, r.net_quantity) for r in analytics.net_returned_products(t).collect()}
    assert got == {("P1", -1), ("P3", -1)}


def test_spend_segments_on_their_limits(spark):
    spend = {"C1": "10000.01", "C2": "10000", "C3": "5000", "C4": "4999.99", "UNKNOWN": "1"}
    t = shop(spark, [(c, c, "2025-01-31 23:59:59", "PLACED") for c in spend] + [("O9", "C1", None, "PLACED")],
             [(c, "P1", 1, price) for c, price in spend.items()] + [("O9", "P1", 1, "7")])
    got = {tuple(r) for r in analytics.monthly_spend_segments(t).collect()}
    assert got == {("2025-01", "High", 1), ("2025-01", "Medium", 2), ("2025-01", "Low", 1)}


def test_yearly_growth_needs_the_same_month_a_year_before(spark):
    months = {"2024-01-31": "100", "2025-01-01": "150", "2025-02-01": "10"}
    t = shop(spark, [(m, "C1", m, "PLACED") for m in months] + [("O9", "C1", None, "PLACED")],
             [(m, "P1", 1, price) for m, price in months.items()] + [("O9", "P1", 1, "7")])
    got = {(r.year, r.month): r.yoy_growth_percent for r in analytics.yoy_revenue(t).collect()}
    assert got == {(2024, 1): None, (2025, 1): 50.0, (2025, 2): None}


def test_cohort_months_follow_the_calendar(spark):
    t = shop(spark, [("O1", "C1", "2025-01-31", "PLACED"), ("O2", "C1", "2025-02-01", "PLACED"), ("O3", "C1", "2025-02-28", "PLACED"),
                     ("O4", "C1", "2025-03-01", "CANCELLED"), ("O5", "C1", None, "PLACED"), ("O6", "C9", "2025-01-01", "PLACED")], [],
             [("C1", "Ann", dt.date(2025, 1, 31)), ("C2", "Bo", dt.date(2025, 1, 1))])
    (row,) = analytics.cohort_retention(t).collect()
    assert (row.cohort_month, row.cohort_size, row.month_0, row.month_1, row.month_2) == ("2025-01", 2, 1, 1, 0)
    assert (row.month_1_retention_pct, row.month_2_retention_pct) == (50.0, 0.0)


def test_period_top_products_keep_the_last_day_whole(spark):
    t = shop(spark, [("O1", "C1", "2026-03-31 23:59:59", "PLACED"), ("O2", "C1", "2026-04-01", "PLACED"),
                     ("O3", "C1", "2026-02-01", "CANCELLED"), ("O4", "C1", None, "PLACED")],
             [("O1", "P2", 1, "10"), ("O1", "P1", 2, "5"), ("O1", "P3", 1, "11"), ("O1", "P4", 1, "9"), ("O1", None, 1, "99"),
              ("O2", "P4", 1, "100"), ("O3", "P4", 1, "100"), ("O4", "P4", 1, "100")])
    got = [(r.product_id, r.total_quantity, float(r.product_revenue)) for r in reports.period_top_products(t).collect()]
    assert got == [("P3", 1, 11.0), ("P1", 2, 10.0), ("P2", 1, 10.0)]


def test_city_completion_counts_learners_once_and_keeps_missing_cities(spark):
    silver = spark.createDataFrame(
        [("L1", "Pune", "Completed"), ("L1", "Pune", "Dropped"), ("L2", "Pune", None), ("L3", "PUNE", "Completed"), ("L4", None, "Dropped")],
        "learner_id string, city string, status string")
    got = {r.city: (r.total_learners, r.total_enrolments, round(float(r.completion_rate_pct), 1)) for r in city_completion(silver).collect()}
    assert got == {"Pune": (2, 3, 33.3), "PUNE": (1, 1, 100.0), None: (1, 1, 0.0)}


def test_store_revenue_drops_repeats_before_filling_prices(spark):
    txns = spark.createDataFrame(
        [(1, "S1", 5.0), (1, "S1", 5.0), (2, "S1", 5.0), (3, "S2", None), (3, "S2", 0.0), (4, None, 2.5)],
        "txn_id long, store_id string, price double")
    assert {tuple(r) for r in transactions.store_revenue(txns).collect()} == {("S1", 10.0), ("S2", 0.0), (None, 2.5)}
