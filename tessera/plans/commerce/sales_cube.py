"""Sales by month, region, category and customer type, with every subtotal."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import line_revenue
from tessera.functions.numbers import REVENUE_TYPE
from tessera.plans.commerce.cleaning import UNKNOWN_CUSTOMER
from tessera.plans.commerce.model import ShopTables

ORDER_LABELS = ["order_month", "region_code", "customer_type"]


def sales_cube(t: ShopTables) -> DataFrame:
    """Units, orders, customers and exact revenue for every choice of the four labels.

    A label that is not chosen is null and stands for all its values. A line without a value
    for a label counts only where that label is not chosen. Lines of cancelled and undated
    orders are left out.

    An order has one value of every label but the category. So lines shrink to one row per
    order and category, and to one per order for the subtotals over all categories; both then
    to one per customer, after which customers are counted as rows, without distinct counts.
    """
    types = t.customers.select("customer_id", "customer_type")
    orders = (t.orders.where(F.col("order_date").isNotNull() & ~F.col("status").eqNullSafe("CANCELLED"))
              .join(types, "customer_id", "left")
              .select("order_id", "customer_id", F.date_format("order_date", "yyyy-MM").alias("order_month"), "region_code",
                      F.coalesce("customer_type", F.lit(UNKNOWN_CUSTOMER)).alias("customer_type")))
    lines = (t.items.join(t.products.select("product_id", "category"), "product_id", "left")
             .groupBy("order_id", "category").agg(F.sum("quantity").alias("units"), F.sum(line_revenue()).alias("revenue")))
    whole = lines.groupBy("order_id").agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    by_category = _per_customer(lines.where("category is not null").join(orders, "order_id"), ["category"])
    overall = _per_customer(whole.join(orders, "order_id"), []).withColumn("category", F.lit(None).cast("string"))
    return (by_category.unionByName(overall).groupBy("order_month", "region_code", "category", "customer_type")
            .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"), F.sum("orders").cast("bigint").alias("orders"),
                 F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE_TYPE).alias("revenue")))


def _per_customer(orders: DataFrame, always: list[str]) -> DataFrame:
    """Sums per customer for every choice of the order labels, beside the columns ``always``."""
    fixed = [*always, "customer_id"]
    choices = [[F.col(c) for c in (*fixed, *chosen)] for size in range(len(ORDER_LABELS) + 1)
               for chosen in combinations(ORDER_LABELS, size)]
    sums = orders.groupingSets(choices, *fixed, *ORDER_LABELS).agg(
        F.sum("units").alias("units"), F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"),
        *[F.grouping(c).alias(f"all_{c}") for c in ORDER_LABELS])
    for label in ORDER_LABELS:
        sums = sums.where((F.col(f"all_{label}") == 1) | F.col(label).isNotNull())
    return sums.drop(*[f"all_{c}" for c in ORDER_LABELS])
