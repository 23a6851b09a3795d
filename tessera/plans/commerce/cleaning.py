"""Cleaning of the raw shop exports.

Orders get a customer placeholder and typed timestamps, product names are title-cased,
invalid emails are reported (never removed) and order lines whose order does not exist
are split off as orphans. Nothing else is removed or deduplicated here; keys are
enforced by the checked load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import email_problem, order_date_form, order_timestamp, title_case_runs
from tessera.plans.commerce.model import ShopTables

UNKNOWN_CUSTOMER = "UNKNOWN"


def normalize_order_dates(orders: DataFrame) -> DataFrame:
    """order_id, the parsed zoneless order_date and how the text was read (date_form)."""
    return orders.select("order_id", order_timestamp("order_date").alias("order_date"),
                         order_date_form("order_date").alias("date_form"))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Missing or empty customer ids become ``UNKNOWN``; order_date becomes a timestamp."""
    cid = F.col("customer_id")
    return orders.select(
        "order_id",
        F.when(cid.isNull() | (cid == ""), F.lit(UNKNOWN_CUSTOMER)).otherwise(cid).alias("customer_id"),
        order_timestamp("order_date").alias("order_date"),
        "status", "region_code")


def normalize_product_names(products: DataFrame) -> DataFrame:
    """product_id, the title-cased product_name and whether it changed (Yes/No)."""
    fixed = title_case_runs("product_name")
    changed = F.when(fixed.eqNullSafe(F.col("product_name")), F.lit("No")).otherwise(F.lit("Yes"))
    return products.select("product_id", fixed.alias("product_name"), changed.alias("changed"))


def clean_products(products: DataFrame) -> DataFrame:
    return products.withColumn("product_name", title_case_runs("product_name"))


def invalid_emails(customers: DataFrame) -> DataFrame:
    """Customer rows whose email is invalid, with the reason."""
    reason = email_problem("email")
    return (customers.select("customer_id", "email", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def split_orphan_items(items: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, orphans): lines whose order_id exists in ``orders`` and lines whose does not.

    Semi and anti joins never duplicate lines, so valid plus orphans equals the input row
    for row (a null order_id matches nothing and is an orphan).
    """
    order_ids = orders.select("order_id")
    return (items.join(order_ids, "order_id", "left_semi").select(*items.columns),
            items.join(order_ids, "order_id", "left_anti").select(*items.columns))


def clean_shop(raw: ShopTables) -> tuple[ShopTables, DataFrame]:
    """Cleaned tables and the orphan lines."""
    valid, orphans = split_orphan_items(raw.items, raw.orders)
    cleaned = ShopTables(customers=raw.customers, products=clean_products(raw.products),
                         orders=clean_orders(raw.orders), items=valid)
    return cleaned, orphans


def quality_report(raw: ShopTables) -> DataFrame:
    """One row per defect metric with its count, each computed in a single pass over one
    table and combined by ``unionByName``."""
    cid = F.col("customer_id")
    orders_part = raw.orders.select(
        order_date_form("order_date").alias("form"), (cid.isNull() | (cid == "")).alias("missing")
    ).agg(F.count_if("missing").alias("missing_customer_ids"),
          F.count_if(F.col("form") == "day_first").alias("repaired_dates"),
          F.count_if(F.col("form") == "unparsable").alias("unparsable_dates"))
    names = normalize_product_names(raw.products).agg(
        F.count_if(F.col("changed") == "Yes").alias("changed_product_names"))
    emails = raw.customers.agg(F.count_if(email_problem("email").isNotNull()).alias("invalid_emails"))
    orphans = split_orphan_items(raw.items, raw.orders)[1].agg(F.count(F.lit(1)).alias("orphan_items"))

    def rows(df: DataFrame, names_: list[str]) -> DataFrame:
        stack = ", ".join(f"'{n}', {n}" for n in names_)
        return df.selectExpr(f"stack({len(names_)}, {stack}) as (metric, value)")

    return (rows(orders_part, ["missing_customer_ids", "repaired_dates", "unparsable_dates"])
            .unionByName(rows(names, ["changed_product_names"]))
            .unionByName(rows(emails, ["invalid_emails"]))
            .unionByName(rows(orphans, ["orphan_items"]))
            .select("metric", F.col("value").cast("bigint")))
