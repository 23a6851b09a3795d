"""Approximate queries stay within their stated error."""

import os

from pyspark.sql import functions as F

from tessera.jobs import commerce as shop_jobs
from tessera.plans.commerce import analytics, approximate


def test_approx_quartiles_within_one_percent(spark, data_dir):
    t = shop_jobs.loaded_tables(spark, os.path.join(data_dir, "sf0.01"))
    exact = analytics.ltv_quartiles(t).select("customer_id", F.col("quartile").alias("q"))
    approx = approximate.ltv_quartiles_approx(t).select("customer_id", F.col("quartile").alias("a"))
    n = exact.count()
    sizes_e = dict(exact.groupBy("q").count().collect())
    sizes_a = dict(approx.groupBy("a").count().collect())
    for q in range(1, 5):
        assert abs(sizes_e.get(q, 0) - sizes_a.get(q, 0)) <= 0.01 * n + 1
    assert exact.join(approx, "customer_id").filter("q <> a").count() <= 0.02 * n + 4


def test_approx_active_customers_within_five_percent(spark, data_dir):
    t = shop_jobs.loaded_tables(spark, os.path.join(data_dir, "sf0.01"))
    orders = t.orders.filter((F.col("customer_id") != "UNKNOWN") & F.col("order_date").isNotNull())
    exact = dict(orders.groupBy(F.date_format("order_date", "yyyy-MM")).agg(F.countDistinct("customer_id")).collect())
    approx = dict(approximate.monthly_active_customers_approx(t.orders).collect())
    assert set(exact) == set(approx)
    for month, value in exact.items():
        assert abs(approx[month] - value) <= 0.05 * value


def test_order_cadence_quantiles_within_rank_error(spark, data_dir):
    import bisect
    from decimal import Decimal
    t = shop_jobs.loaded_tables(spark, os.path.join(data_dir, "sf0.01"))
    got = {r.customer_type: r for r in approximate.order_cadence(t).collect()}
    gaps = (analytics.order_gaps(t.orders).join(t.customers.select("customer_id", "customer_type"), "customer_id")
            .select("customer_type", "days_gap").collect())
    by_type = {}
    for r in gaps:
        by_type.setdefault(r.customer_type, []).append(r.days_gap)
    assert set(got) == set(by_type)
    for kind, values in by_type.items():
        values.sort()
        n = len(values)
        row = got[kind]
        assert row.gaps == n
        exact_mean = (sum(Decimal(str(v)) for v in values) / n).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        assert row.mean_gap_days == float(exact_mean)
        for q, value in ((0.5, row.median_gap_days), (0.9, row.p90_gap_days)):
            rank_lo, rank_hi = bisect.bisect_left(values, value), bisect.bisect_right(values, value)
            target = q * n
            assert rank_lo - 0.001 * n - 1 <= target <= rank_hi + 0.001 * n + 1, (kind, q)
