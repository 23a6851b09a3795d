"""Rule checks on shop data: repeated keys, item rules, and the all-or-nothing append."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import order_timestamp
from tessera.operators.quality import repeated_keys
from tessera.plans.commerce.model import ShopTables
from tessera.sources.tables import materialized

RAW_KEYS = {"shop_customers": "customer_id", "shop_products": "product_id",
            "shop_orders": "order_id", "shop_order_items": "item_id"}


def duplicate_primary_keys(raw: ShopTables) -> DataFrame:
    """Per raw table, key values on two or more rows, their copies and whether all
    copies are identical."""
    frames = {"shop_customers": raw.customers, "shop_products": raw.products,
              "shop_orders": raw.orders, "shop_order_items": raw.items}
    out = None
    for table, df in frames.items():
        key = RAW_KEYS[table]
        part = repeated_keys(df, key).select(
            F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"), "copies",
            F.when(F.col("distinct_versions") == 1, F.lit("Yes")).otherwise(F.lit("No")).alias("identical"))
        out = part if out is None else out.unionByName(part)
    return out


def _timestamp_text(value) -> str:
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def item_rule_violations(items: DataFrame, orders: DataFrame, as_of="2026-07-01 00:00:00") -> DataFrame:
    """Discounts outside 0..100, zero quantities and orders dated after ``as_of``; one
    row per violation, repeated rows repeating it."""
    d, q = F.col("discount_percent"), F.col("quantity")
    discount = items.filter((d < 0) | (d > 100)).select(
        F.lit("discount_range").alias("rule"), F.col("item_id").alias("entity_id"), d.cast("string").alias("value"))
    zero = items.filter(q == 0).select(
        F.lit("zero_quantity").alias("rule"), F.col("item_id").alias("entity_id"), q.cast("string").alias("value"))
    limit = F.lit(_timestamp_text(as_of)).cast("timestamp_ntz")
    ts = orders.select("order_id", order_timestamp("order_date").alias("_ts"))
    future = ts.filter(F.col("_ts") > limit).select(
        F.lit("future_order").alias("rule"), F.col("order_id").alias("entity_id"),
        F.col("_ts").cast("string").alias("value"))
    return discount.unionByName(zero).unionByName(future)


def append_violations(batch: DataFrame, target: DataFrame, loaded: ShopTables) -> DataFrame:
    """Rules broken by each batch line: unknown order, unknown product (null references
    pass) and duplicate key (already in the target or on another batch line)."""
    orders = loaded.orders.select(F.col("order_id").alias("_ok"), F.lit(True).alias("_o"))
    products = loaded.products.select(F.col("product_id").alias("_pk"), F.lit(True).alias("_p"))
    existing = target.select(F.col("item_id").alias("_ek"), F.lit(True).alias("_e")).distinct()
    # Repeated keys from a grouped count (combined map-side) joined back, not a window.
    per_key = batch.groupBy(F.col("item_id").alias("_ik")).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    checked = (batch.select("item_id", "order_id", "product_id")
               .join(per_key, F.col("item_id").eqNullSafe(F.col("_ik")), "left")
               .join(orders, F.col("order_id") == F.col("_ok"), "left")
               .join(products, F.col("product_id") == F.col("_pk"), "left")
               .join(existing, F.col("item_id") == F.col("_ek"), "left"))
    reasons = F.array(
        F.when(F.col("order_id").isNotNull() & F.col("_o").isNull(), F.lit("unknown order")),
        F.when(F.col("product_id").isNotNull() & F.col("_p").isNull(), F.lit("unknown product")),
        F.when(F.col("_n").isNotNull() | F.col("_e").isNotNull(), F.lit("duplicate key")))
    return (checked.select("item_id", "order_id", "product_id",
                           F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")))


def checked_append(batch: DataFrame, target_path: str, loaded: ShopTables) -> DataFrame:
    """Append ``batch`` to the items table at ``target_path`` only if no line breaks a
    rule; otherwise append nothing. Lines take the target's column types first. Returns the violations (empty when appended), which are found once and stored."""
    spark = batch.sparkSession
    target = spark.read.parquet(target_path)
    batch = batch.select(*(F.col(f.name).cast(f.dataType) for f in target.schema))
    violations = materialized(append_violations(batch, target, loaded), "append-violations")
    if violations.isEmpty():
        batch.write.mode("append").parquet(target_path)
    return violations
