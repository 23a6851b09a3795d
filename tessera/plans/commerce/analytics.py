"""Shop analyses over the loaded tables.

Line revenue is ``quantity x unit_price x (1 - discount_percent / 100)`` computed exactly
in decimals; money is rounded half away from zero only on output. Lines are always
aggregated per order or per product *before* joining to orders or products, so the
large join sides shrink to one row per key and names are attached last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import exact_ratio, line_revenue, month_offset, round_money
from tessera.operators.dedup import first_per_key
from tessera.operators.ranking import (cumulative_by_value, dense_rank_within, exact_quantiles, global_position,
                                       ntile_of, previous_in_group)
from tessera.plans.commerce.cleaning import UNKNOWN_CUSTOMER
from tessera.plans.commerce.model import ShopTables

QUARTILE_LABELS = {1: "Platinum", 2: "Gold", 3: "Silver", 4: "Bronze"}


def revenue_per_order(items: DataFrame) -> DataFrame:
    """order_id and the exact revenue of its lines."""
    return items.groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"))


def revenue_per_product(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(F.sum(line_revenue()).alias("revenue"))


def _known(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("customer_id") != UNKNOWN_CUSTOMER)


def _dated(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("order_date").isNotNull())


def customer_revenue(t: ShopTables) -> DataFrame:
    """customer_id and exact total revenue, for known customers that have lines."""
    return (_known(t.orders).select("order_id", "customer_id")
            .join(revenue_per_order(t.items), "order_id")
            .groupBy("customer_id").agg(F.sum("revenue").alias("revenue")))


def revenue_by_category(t: ShopTables) -> DataFrame:
    """Total line revenue per product category (returns subtract, every status counts)."""
    return (revenue_per_product(t.items)
            .join(t.products.select("product_id", "category"), "product_id")
            .groupBy("category").agg(round_money(F.sum("revenue")).alias("total_revenue")))


def top_customers(t: ShopTables, k: int = 10) -> DataFrame:
    """The k registered customers with the highest exact revenue, ties by id."""
    totals = customer_revenue(t).join(t.customers.select("customer_id", "customer_name"), "customer_id")
    return (totals.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(k)
            .select("customer_id", "customer_name", round_money("revenue").alias("total_order_value")))


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month shift with the day clamped to the target month's end."""
    index = day.year * 12 + day.month - 1 + months
    year, month = divmod(index, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last_day))


def as_date(value) -> dt.date:
    """A date from a date, a datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def monthly_orders(orders: DataFrame, as_of="2026-07-01", months: int = 12) -> DataFrame:
    """Orders per ``yyyy-MM`` from midnight ``months`` calendar months before ``as_of``,
    with no upper bound. Loaded orders are unique by id, so counting rows counts
    distinct orders. The start is a literal, so the filter reaches the Parquet scan."""
    start = add_months(as_date(as_of), -months)
    return (_dated(orders)
            .filter(F.col("order_date") >= F.lit(start.isoformat()).cast("timestamp_ntz"))
            .groupBy(F.date_format("order_date", "yyyy-MM").alias("order_month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("total_orders")))


def never_delivered_customers(t: ShopTables) -> DataFrame:
    """Registered customers with at least one order and none ``DELIVERED``."""
    per = (_known(t.orders).filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(F.max((F.col("status") == "DELIVERED").cast("int")).alias("_delivered")))
    return (per.filter(F.col("_delivered") == 0)
            .join(t.customers.select("customer_id", "customer_name"), "customer_id")
            .select("customer_id", "customer_name"))


def net_returned_products(t: ShopTables) -> DataFrame:
    """Products whose summed line quantity is negative."""
    per = t.items.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("net_quantity"))
    return (per.filter(F.col("net_quantity") < 0)
            .join(t.products.select("product_id", "product_name"), "product_id")
            .select("product_id", "product_name", "net_quantity"))


def return_rate_by_category(t: ShopTables) -> DataFrame:
    """Returned units over all units moved (absolute quantities), per category."""
    q = F.col("quantity")
    per = t.items.groupBy("product_id").agg(
        F.sum(F.when(q < 0, -q).otherwise(0)).alias("returned"), F.sum(F.abs(q)).alias("moved"))
    cat = (per.join(t.products.select("product_id", "category"), "product_id")
           .groupBy("category").agg(F.sum("returned").cast("bigint").alias("returned_items"),
                                    F.sum("moved").cast("bigint").alias("total_items")))
    return cat.select("category", "returned_items", "total_items",
                      exact_ratio("returned_items", "total_items").alias("return_rate_pct"))


def regional_daily_revenue(t: ShopTables) -> DataFrame:
    """Exact revenue per (region_code, order_day) with lines."""
    return (_dated(t.orders).select("order_id", "region_code", F.to_date("order_date").alias("order_day"))
            .join(revenue_per_order(t.items), "order_id")
            .groupBy("region_code", "order_day").agg(F.sum("revenue").alias("revenue")))


def regional_running_revenue(t: ShopTables) -> DataFrame:
    """Daily revenue per region and its running total over the region's days.

    The window runs over daily aggregates (one row per region and day), never over
    order lines."""
    daily = regional_daily_revenue(t)
    upto = Window.partitionBy("region_code").orderBy("order_day") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("region_code", "order_day", round_money("revenue").alias("daily_revenue"),
                        round_money(F.sum("revenue").over(upto)).alias("running_total"))


def product_rank_in_category(t: ShopTables) -> DataFrame:
    """Revenue per (category, product name), dense-ranked from highest in its category;
    products sharing a name merge. The rank is range-partitioned, so a category holding
    a large share of all products is not sorted in one task."""
    per = (revenue_per_product(t.items)
           .join(t.products.select("product_id", "category", "product_name"), "product_id")
           .groupBy("category", "product_name").agg(F.sum("revenue").alias("revenue")))
    ranked = dense_rank_within(per, "category", "revenue", name="rank_in_category")
    return ranked.select("category", "product_name", round_money("revenue").alias("total_revenue"),
                         "rank_in_category")


def consecutive_gaps(orders: DataFrame) -> DataFrame:
    """Each known customer's orders but the first, with the previous order's date and
    ``days_gap``, the days between them rounded to 1 place.

    The previous order comes from a range-partitioned lag, so a customer with a large share
    of all orders spans several tasks."""
    o = _known(_dated(orders)).filter(F.col("customer_id").isNotNull()) \
        .select("customer_id", "order_date", "order_id")
    prev = previous_in_group(o, "customer_id", ["order_date", "order_id"], "order_date", "previous_order_date")
    seconds = F.expr("timestampdiff(SECOND, previous_order_date, order_date)")
    return (prev.filter(F.col("previous_order_date").isNotNull())
            .withColumn("days_gap", F.round(seconds.cast("decimal(20,0)") / F.lit(86400), 1)))


def order_gaps(orders: DataFrame, risk_days: float = 30) -> DataFrame:
    """Days since each known customer's previous order and a flag, the same on all the
    customer's rows: ``At Risk`` when the mean rounded gap exceeds ``risk_days``, compared
    exactly as ``sum > risk_days x count``. The per-customer mean is a grouped aggregate
    joined back, never a window over a whole customer."""
    gaps = consecutive_gaps(orders)
    per = gaps.groupBy("customer_id").agg(
        (F.sum("days_gap") > F.lit(risk_days) * F.count(F.lit(1))).alias("_risk"))
    return gaps.join(per, "customer_id").select(
        "customer_id", "order_date", "previous_order_date", F.col("days_gap").cast("double"),
        F.when(F.col("_risk"), F.lit("At Risk")).otherwise(F.lit("Active")).alias("status_flag"))


QUANTILES = {"p25_days": "0.25", "median_days": "0.5", "p75_days": "0.75", "p90_days": "0.9", "p99_days": "0.99"}


def order_gap_distribution(t: ShopTables) -> DataFrame:
    """Exact quantiles of the days between consecutive orders, per customer type; customers
    that are not loaded have the type ``UNKNOWN``. Equal gaps of a customer are counted
    before they meet the customer's type."""
    gaps = consecutive_gaps(t.orders).groupBy("customer_id", "days_gap").agg(F.count("*").alias("n"))
    typed = gaps.join(t.customers.select("customer_id", "customer_type"), "customer_id", "left") \
        .withColumn("customer_type", F.coalesce("customer_type", F.lit("UNKNOWN")))
    found = exact_quantiles(typed, "customer_type", "days_gap", QUANTILES, weight="n")
    return found.select("customer_type", F.col("count").alias("gap_count"), F.col("least").cast("double").alias("min_days"),
                        *QUANTILES, F.col("most").cast("double").alias("max_days"))


def monthly_spend_segments(t: ShopTables, high: float = 10000, medium: float = 5000) -> DataFrame:
    """Known customers per month in spend bands: above ``high``, at least ``medium``, else Low."""
    spend = (_known(_dated(t.orders))
             .select("order_id", "customer_id", F.date_format("order_date", "yyyy-MM").alias("month_str"))
             .join(revenue_per_order(t.items), "order_id")
             .groupBy("customer_id", "month_str").agg(F.sum("revenue").alias("spend")))
    band = (F.when(F.col("spend") > F.lit(high), F.lit("High"))
             .when(F.col("spend") >= F.lit(medium), F.lit("Medium"))
             .otherwise(F.lit("Low")))
    return (spend.groupBy("month_str", band.alias("customer_segment"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("customer_count")))


def _quartile_label(q) -> F.Column:
    expr = None
    for n, label in QUARTILE_LABELS.items():
        expr = F.when(q == n, F.lit(label)) if expr is None else expr.when(q == n, F.lit(label))
    return expr


def ltv_quartiles(t: ShopTables) -> DataFrame:
    """Known customers ordered by revenue (desc, then id) split into four near-equal
    quartiles, the first ``N mod 4`` one larger. Positions come from a range-partitioned
    global order rather than a single-partition ``ntile`` window."""
    ranked = global_position(customer_revenue(t), [F.col("revenue").desc(), F.col("customer_id").asc()],
                             name="_pos")
    q = ntile_of("_pos", "_pos_total", 4)
    return ranked.select("customer_id", round_money("revenue").alias("total_value"),
                         q.alias("quartile"), _quartile_label(q).alias("quartile_label"))


def yoy_revenue(t: ShopTables) -> DataFrame:
    """Monthly revenue beside the same month a year earlier, with growth in percent."""
    monthly = (_dated(t.orders).select("order_id", F.year("order_date").alias("year"),
                                        F.month("order_date").alias("month"))
               .join(revenue_per_order(t.items), "order_id")
               .groupBy("year", "month").agg(F.sum("revenue").alias("revenue")))
    prev = monthly.select((F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("prev"))
    both = monthly.join(prev, ["year", "month"], "left")
    growth = exact_ratio(F.col("revenue") - F.col("prev"), "prev", integral=False)
    return both.select(F.col("year").cast("int"), F.col("month").cast("int"),
                       round_money("revenue").alias("revenue"), round_money("prev").alias("prev_year_revenue"),
                       growth.alias("yoy_growth_percent"))


def category_shift(t: ShopTables) -> DataFrame:
    """Category of each known customer's first and last line by (order_date, item_id).

    Lines are reduced to two per customer before they meet their products; loaded lines
    always have one unless their product id is null."""
    lines = (t.items.where("product_id is not null").select("item_id", "order_id", "product_id")
             .join(_known(_dated(t.orders)).select("order_id", "customer_id", "order_date"), "order_id").drop("order_id"))
    order = [F.col("order_date"), F.col("item_id")]
    first = first_per_key(lines, ["customer_id"], order).select("customer_id", F.col("product_id").alias("_first"))
    last = first_per_key(lines, ["customer_id"], order, latest=True).select("customer_id", F.col("product_id").alias("_last"))
    category = lambda end: t.products.select(F.col("product_id").alias(f"_{end}"), F.col("category").alias(f"{end}_category"))
    same = F.col("first_category").eqNullSafe(F.col("last_category"))
    return (first.join(last, "customer_id").join(category("first"), "_first").join(category("last"), "_last")
            .select("customer_id", "first_category", "last_category",
                    F.when(same, F.lit("No")).otherwise(F.lit("Yes")).alias("category_shift")))


def revenue_pareto(t: ShopTables) -> DataFrame:
    """Known customers with revenue, the cumulative revenue of all customers earning at
    least as much (ties share it) and its share of the total."""
    cum = cumulative_by_value(customer_revenue(t), "revenue", name="_cum")
    share = exact_ratio("_cum", "_cum_total", integral=False)
    return cum.select("customer_id", round_money("revenue").alias("revenue"),
                      round_money("_cum").alias("cumulative_revenue"), share.alias("cumulative_percent"))


def cohort_retention(t: ShopTables, months: int = 3) -> DataFrame:
    """Registration-month cohorts: size, customers ordering (non-cancelled) in months
    0..``months`` after registering, and retention in percent.

    Orders are first reduced to distinct (customer, calendar month) pairs, so each
    customer counts once per offset without a distinct aggregate."""
    reg = t.customers.select("customer_id", "registration_date",
                             F.date_format("registration_date", "yyyy-MM").alias("cohort_month"))
    active = (_dated(t.orders).filter(F.col("status") != "CANCELLED")
              .select("customer_id", F.trunc(F.to_date("order_date"), "month").alias("_om"))
              .distinct())
    offs = active.join(reg, "customer_id").withColumn("_off", month_offset("_om", "registration_date"))
    flags = [F.count_if(F.col("_off") == n).cast("bigint").alias(f"month_{n}") for n in range(months + 1)]
    per = offs.groupBy("cohort_month").agg(*flags)
    sizes = reg.groupBy(F.col("cohort_month").alias("_cm")).agg(
        F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    both = per.join(sizes, F.col("cohort_month").eqNullSafe(F.col("_cm")))
    cols = [F.col("cohort_month"), F.col("cohort_size"), F.col("month_0")]
    for n in range(1, months + 1):
        cols += [F.col(f"month_{n}"), exact_ratio(f"month_{n}", "cohort_size").alias(f"month_{n}_retention_pct")]
    return both.select(*cols)


def bought_together(t: ShopTables) -> DataFrame:
    """Product pairs (a < b) in one order, counted over line pairs.

    Lines are first counted per (order, product); a pair's count is then the sum of
    the products of those counts, so the self-join sees each product of an order once."""
    lines = (t.items.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
             .groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n")))
    a = lines.select("order_id", F.col("product_id").alias("product_a"), F.col("n").alias("na"))
    b = lines.select("order_id", F.col("product_id").alias("product_b"), F.col("n").alias("nb"))
    pairs = (a.join(b, "order_id").filter(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b")
             .agg(F.sum(F.col("na") * F.col("nb")).cast("bigint").alias("times_bought_together")))
    names = t.products.select("product_id", "product_name")
    na = names.select(F.col("product_id").alias("product_a"), F.col("product_name").alias("product_a_name"))
    nb = names.select(F.col("product_id").alias("product_b"), F.col("product_name").alias("product_b_name"))
    return (pairs.join(na, "product_a", "left").join(nb, "product_b", "left")
            .select("product_a", "product_a_name", "product_b", "product_b_name", "times_bought_together"))
