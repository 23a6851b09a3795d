"""Many period reports at once: each order is read once, however many periods hold it."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import line_revenue
from tessera.functions.numbers import REVENUE_TYPE
from tessera.plans.commerce.analytics import add_months
from tessera.plans.commerce.model import ShopTables
from tessera.sources.tables import materialized

KPIS = {"total_orders": "orders_change_pct", "unique_customers": "customers_change_pct", "total_revenue": "revenue_change_pct"}


class PeriodReports(NamedTuple):
    reports: DataFrame
    top_products: DataFrame


def months_and_quarters(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Every whole calendar month and quarter from ``first``, the first of a quarter, to ``last``."""
    out = []
    for length in (1, 3):
        start = first
        while (after := add_months(start, length)) <= last + dt.timedelta(days=1):
            out.append((start, after - dt.timedelta(days=1)))
            start = after
    return out


def requested_periods(spark: SparkSession, periods: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """The requests as a table; dates travel as values."""
    return spark.createDataFrame(sorted(set(periods)), "start_date date, end_date date")


def period_reports(t: ShopTables, periods: DataFrame, k: int = 3) -> PeriodReports:
    """KPIs of every row of ``periods(start_date, end_date)`` beside those of the equally long
    range before it, and the ``k`` products with the most revenue of each period.

    Orders shrink to counts per day before they meet the periods. A customer counts for a
    range on the first day in it that they order: the one whose previous order day lies
    before the range. So orders are counted by their day and their customer's previous
    order day, and any number of overlapping periods reads that small table."""
    length = F.datediff("end_date", "start_date") + 1
    asked = periods.select("start_date", "end_date", F.date_sub("start_date", length).alias("previous_start"),
                           F.date_sub("start_date", 1).alias("previous_end"))
    ranges = (asked.select(F.col("start_date").alias("low"), F.col("end_date").alias("high"))
              .union(asked.select("previous_start", "previous_end")).distinct())
    low, high = ranges.agg(F.min("low"), F.max("high")).first()
    bound = lambda day: F.lit((day or dt.date.min).isoformat()).cast("timestamp_ntz")  # no periods: no orders
    orders = (t.orders.where((F.col("status") != "CANCELLED") & (F.col("order_date") >= bound(low))
                             & (F.col("order_date") < bound(high and high + dt.timedelta(days=1))))
              .select("order_id", "customer_id", F.to_date("order_date").alias("day")))
    earlier = Window.partitionBy("customer_id").orderBy("day")
    order_days = (orders.groupBy("customer_id", "day").agg(F.count("*").alias("orders"))
                  .withColumn("before", F.lag("day").over(earlier))
                  .groupBy("day", "before").agg(F.sum("orders").alias("orders"), F.count("customer_id").alias("customers")))
    sales = materialized(
        t.items.join(orders.select("order_id", "day"), "order_id").groupBy("day", "product_id")
        .agg(F.sum("quantity").cast("bigint").alias("quantity"), F.sum(line_revenue()).cast(REVENUE_TYPE).alias("revenue")),
        "sales_by_day")
    days = ranges.withColumn("day", F.explode(F.sequence("low", "high")))
    new = F.col("before").isNull() | (F.col("before") < F.col("low"))
    counted = days.join(order_days, "day").groupBy("low", "high").agg(
        F.sum("orders").alias("total_orders"), F.sum(F.when(new, F.col("customers"))).alias("unique_customers"))
    earned = (days.join(sales.groupBy("day").agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue")), "day")
              .groupBy("low", "high").agg(F.sum("revenue").cast(REVENUE_TYPE).alias("total_revenue")))
    kpis = ranges.join(counted, ["low", "high"], "left").join(earned, ["low", "high"], "left").select(
        "low", "high", *[F.coalesce(name, F.lit(0).cast("decimal(38,6)" if name == "total_revenue" else "bigint")).alias(name) for name in KPIS])
    now = kpis.toDF("start_date", "end_date", *KPIS)
    then = kpis.toDF("previous_start", "previous_end", *[f"previous_{name}" for name in KPIS])
    reports = asked.join(now, ["start_date", "end_date"]).join(then, ["previous_start", "previous_end"]).select(
        *asked.columns, *KPIS, *[_change(name).alias(change) for name, change in KPIS.items()])

    best = Window.partitionBy("start_date", "end_date").orderBy(F.col("product_revenue").desc(), "product_id")
    top = (asked.select("start_date", "end_date", F.explode(F.sequence("start_date", "end_date")).alias("day"))
           .join(sales, "day").groupBy("start_date", "end_date", "product_id")
           .agg(F.sum("quantity").alias("total_quantity"), F.sum("revenue").cast(REVENUE_TYPE).alias("product_revenue"))
           .join(t.products.select("product_id", "product_name"), "product_id")
           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
           .select("start_date", "end_date", "rank", "product_id", "product_name", "total_quantity", "product_revenue"))
    return PeriodReports(reports, top)


def _change(name: str) -> Column:
    """Change in percent against the previous range, 0.0 unless that is above 0."""
    now, then = F.col(name).cast("double"), F.col(f"previous_{name}").cast("double")
    return F.when(then > 0, (now - then) * 100.0 / then).otherwise(F.lit(0.0))
