"""Approximate shop analyses for customer counts too large to sort or count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import round_money
from tessera.operators.approx import bucket_descending, quantile_cut_points
from tessera.plans.commerce.analytics import _dated, _known, _quartile_label, customer_revenue
from tessera.plans.commerce.model import ShopTables


def ltv_quartiles_approx(t: ShopTables, accuracy: int = 20000) -> DataFrame:
    """Quartiles from three approximate cut points (rank error about 1/accuracy of the
    customers); equal totals always share a quartile. One pass for the cut points, one
    to label, no global sort."""
    totals = customer_revenue(t)
    cuts = quantile_cut_points(totals, "revenue", [0.75, 0.5, 0.25], accuracy)
    q = bucket_descending(F.col("revenue"), cuts)
    return totals.select("customer_id", round_money("revenue").alias("total_value"),
                         q.cast("int").alias("quartile"), _quartile_label(q).alias("quartile_label"))


def monthly_active_customers_approx(orders: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Distinct known customers per month by HyperLogLog++ (``approx_count_distinct``),
    whose sketches merge map-side; the set of months is exact."""
    return (_known(_dated(orders))
            .groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month"))
            .agg(F.greatest(F.approx_count_distinct("customer_id", relative_sd), F.lit(1))
                 .cast("bigint").alias("active_customers")))


def order_cadence(t: ShopTables, accuracy: int = 10000) -> DataFrame:
    """Per registered customer type: how many consecutive-order gaps there are, their
    exact mean in days (rounded to 2), and the approximate median and 90th percentile
    gap (rank error about 1/accuracy of the gaps in the type). Gaps come from the
    range-partitioned lag of ``order_gaps``; percentiles are grouped sketches merged
    map-side, so no type is sorted in one task."""
    from tessera.functions import exact_mean
    from tessera.plans.commerce.analytics import order_gaps

    gaps = order_gaps(t.orders).select("customer_id", F.col("days_gap").cast("decimal(12,1)").alias("gap"))
    typed = gaps.join(t.customers.select("customer_id", "customer_type"), "customer_id")
    per = typed.groupBy("customer_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("gaps"),
        F.sum("gap").alias("_sum"),
        F.percentile_approx("gap", [0.5, 0.9], accuracy).alias("_q"))
    return per.select("customer_type", "gaps", exact_mean("_sum", "gaps").alias("mean_gap_days"),
                      F.col("_q")[0].cast("double").alias("median_gap_days"),
                      F.col("_q")[1].cast("double").alias("p90_gap_days"))
