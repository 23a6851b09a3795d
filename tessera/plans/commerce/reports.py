"""Period reports: KPIs of non-cancelled orders in an inclusive date range, the best
products of the range, and a comparison with the previous equal-length range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import line_revenue
from tessera.functions.numbers import REVENUE_TYPE
from tessera.plans.commerce.analytics import as_date, revenue_per_order
from tessera.plans.commerce.model import ShopTables


def previous_period(start, end) -> tuple[dt.date, dt.date]:
    """The equal-length range that ends the day before ``start``."""
    s, e = as_date(start), as_date(end)
    length = (e - s).days + 1
    prev_end = s - dt.timedelta(days=1)
    return prev_end - dt.timedelta(days=length - 1), prev_end


def _in_range(start: dt.date, end: dt.date):
    """Calendar date of order_date within [start, end], as bounds on the timestamp so
    the predicate reaches the Parquet scan."""
    lo = F.lit(start.isoformat()).cast("timestamp_ntz")
    hi = F.lit((end + dt.timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return (F.col("order_date") >= lo) & (F.col("order_date") < hi)


def _period_orders(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    return orders.filter((F.col("status") != "CANCELLED") & _in_range(start, end))


def _kpis(orders: DataFrame, per_order: DataFrame) -> DataFrame:
    """Loaded orders are unique by id, so the order count is a row count; orders
    without lines join as null revenue and still count."""
    joined = orders.select("order_id", "customer_id").join(per_order, "order_id", "left")
    return joined.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_orders"),
        F.count_distinct("customer_id").cast("bigint").alias("unique_customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("total_revenue"))


def period_kpis(t: ShopTables, start="2026-01-01", end="2026-03-31") -> DataFrame:
    """One row: orders, distinct customers (``UNKNOWN`` is one) and exact revenue."""
    s, e = as_date(start), as_date(end)
    orders = _period_orders(t.orders, s, e)
    lines = t.items.join(orders.select("order_id"), "order_id", "left_semi")
    return _kpis(orders, revenue_per_order(lines))


def period_top_products(t: ShopTables, start="2026-01-01", end="2026-03-31", k: int = 3) -> DataFrame:
    """The k products with the most exact revenue in the range, ties by product_id."""
    s, e = as_date(start), as_date(end)
    orders = _period_orders(t.orders, s, e).select("order_id")
    per = (t.items.join(orders, "order_id", "left_semi")
           .groupBy("product_id")
           .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
                F.sum(line_revenue()).cast(REVENUE_TYPE).alias("product_revenue")))
    return (per.join(t.products.select("product_id", "product_name"), "product_id")
            .orderBy(F.col("product_revenue").desc(), F.col("product_id").asc()).limit(k)
            .select("product_id", "product_name", "total_quantity", "product_revenue"))


def period_comparison(t: ShopTables, start="2026-01-01", end="2026-03-31") -> DataFrame:
    """Each KPI for the range and the previous equal-length range, with the change in
    percent when the previous value is positive (else 0.0).

    One scan of the orders tags both ranges; revenue is summed per order, then orders
    are reduced per customer (so distinct customers per range are plain counts, with no
    distinct-aggregate expansion) and a single global aggregate gives all six values."""
    s, e = as_date(start), as_date(end)
    ps, pe = previous_period(s, e)
    cur, prev = _in_range(s, e), _in_range(ps, pe)
    tagged = (t.orders.filter((F.col("status") != "CANCELLED") & (cur | prev))
              .select("order_id", "customer_id", cur.alias("_cur"), prev.alias("_prev")))
    lines = t.items.join(tagged.select("order_id"), "order_id", "left_semi")
    orders = tagged.join(revenue_per_order(lines), "order_id", "left")
    per_customer = orders.groupBy("customer_id").agg(
        F.max("_cur").alias("_c"), F.max("_prev").alias("_p"),
        F.count_if("_cur").alias("_oc"), F.count_if("_prev").alias("_op"),
        F.sum(F.when(F.col("_cur"), F.col("revenue"))).alias("_rc"),
        F.sum(F.when(F.col("_prev"), F.col("revenue"))).alias("_rp"))
    totals = per_customer.agg(
        F.coalesce(F.sum("_oc"), F.lit(0)).cast("double").alias("oc"),
        F.coalesce(F.sum("_op"), F.lit(0)).cast("double").alias("op"),
        F.count_if("_c").cast("double").alias("cc"), F.count_if("_p").cast("double").alias("cp"),
        F.coalesce(F.sum("_rc"), F.lit(0)).cast("double").alias("rc"),
        F.coalesce(F.sum("_rp"), F.lit(0)).cast("double").alias("rp"))
    rows = totals.selectExpr(
        "stack(3, 'total_orders', oc, op, 'unique_customers', cc, cp, 'total_revenue', rc, rp) "
        "as (metric, current_value, previous_value)")
    c, p = F.col("current_value"), F.col("previous_value")
    change = F.when(p > 0, (c - p) * 100.0 / p).otherwise(F.lit(0.0))
    return rows.select("metric", c, p, change.alias("change_pct"))
