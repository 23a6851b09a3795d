"""Checked load of the cleaned shop tables.

Columns get their declared types, primary keys are enforced (identical repeated rows
load once; every row of a key whose rows differ is quarantined) and order lines must
reference a loaded order and product (null references pass). Each table is tagged and
stored once; the loaded rows, the quarantined rows and the counts read what was stored.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import iso_date
from tessera.operators.dedup import split_by_repeated_key
from tessera.plans.commerce.model import KEYS, ShopTables

MONEY = "decimal(12,2)"
DISCOUNT = "decimal(5,2)"


def _as_date(df: DataFrame, name: str) -> Column:
    return iso_date(name) if df.schema[name].dataType.simpleString() == "string" else F.col(name).cast("date")


def typed_customers(df: DataFrame) -> DataFrame:
    return df.select("customer_id", "customer_name", "email",
                     _as_date(df, "registration_date").alias("registration_date"), "customer_type")


def typed_products(df: DataFrame) -> DataFrame:
    return df.select("product_id", "product_name", "category", "subcategory",
                     F.col("cost_price").try_cast(MONEY).alias("cost_price"))


def typed_orders(df: DataFrame) -> DataFrame:
    return df.select("order_id", "customer_id", F.col("order_date").cast("timestamp_ntz").alias("order_date"),
                     "status", "region_code")


def typed_items(df: DataFrame) -> DataFrame:
    return df.select("item_id", "order_id", "product_id",
                     F.col("quantity").try_cast("int").alias("quantity"),
                     F.col("unit_price").try_cast(MONEY).alias("unit_price"),
                     F.col("discount_percent").try_cast(DISCOUNT).alias("discount_percent"))


def tag_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Distinct versions of the rows with ``_copies`` (how many input rows each stands
    for) and ``_reason``: null when the key has exactly one version, else why the rows
    are set aside. A row that has its key to itself is one version, so only the others are
    compared. Their copies combine map-side before the key shuffle, and rows with a null
    key spread by their content instead of meeting in one window group."""
    cols = df.columns
    single, several = split_by_repeated_key(df, [key])
    versions = several.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    n_versions = F.count(F.lit(1)).over(
        Window.partitionBy(key, F.when(F.col(key).isNull(), F.xxhash64(*cols))))
    return (single.withColumns({"_copies": F.lit(1).cast("long"), "_versions": F.lit(1).cast("long")})
            .unionByName(versions.withColumn("_versions", n_versions))
            .withColumn("_reason", F.when(F.col(key).isNull(), F.lit("null key"))
                        .when(F.col("_versions") > 1, F.lit("conflicting key")))
            .drop("_versions"))


def tag_foreign_keys(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Add reasons for lines whose order or product is not loaded. ``orders`` and
    ``products`` are loaded tables, unique by key, so the lookups never add rows."""
    order_keys = orders.select(F.col("order_id").alias("_ok"), F.lit(True).alias("_has_order"))
    product_keys = products.select(F.col("product_id").alias("_pk"), F.lit(True).alias("_has_product"))
    joined = (items.join(order_keys, items["order_id"] == order_keys["_ok"], "left")
              .join(product_keys, F.col("product_id") == product_keys["_pk"], "left"))
    reason = (F.when(F.col("_reason").isNotNull(), F.col("_reason"))
               .when(F.col("order_id").isNotNull() & F.col("_has_order").isNull(), F.lit("unknown order"))
               .when(F.col("product_id").isNotNull() & F.col("_has_product").isNull(), F.lit("unknown product")))
    return joined.withColumn("_reason", reason).drop("_ok", "_pk", "_has_order", "_has_product")


@dataclass
class LoadResult:
    """``checked`` holds each table's distinct rows with ``_copies`` and ``_reason``."""

    checked: dict[str, DataFrame]

    @property
    def tables(self) -> ShopTables:
        """The rows that passed, in their declared types."""
        return ShopTables(**{name: df.filter(F.col("_reason").isNull()).drop("_reason", "_copies")
                             for name, df in self.checked.items()})

    @property
    def quarantine(self) -> dict[str, DataFrame]:
        """The rows set aside, with ``reason`` and ``copies``."""
        return {name: df.filter(F.col("_reason").isNotNull())
                .withColumnsRenamed({"_reason": "reason", "_copies": "copies"}) for name, df in self.checked.items()}

    @property
    def summary(self) -> DataFrame:
        """Rows in, loaded and quarantined per table."""
        return reduce(DataFrame.unionByName, (_summary(name, self.checked[name]) for name in KEYS))


def _summary(name: str, tagged: DataFrame) -> DataFrame:
    ok = F.col("_reason").isNull()
    return tagged.agg(
        F.sum("_copies").alias("rows_in"),
        F.count_if(ok).alias("rows_loaded"),
        F.sum(F.when(~ok, F.col("_copies")).otherwise(0)).alias("rows_quarantined"),
    ).select(F.lit(name).alias("table_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ("rows_in", "rows_loaded", "rows_quarantined")])


def load_checked(cleaned: ShopTables,
                 store: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] = lambda frames: frames) -> LoadResult:
    """Typed shop tables with their key checks.

    ``store`` writes tagged tables (name -> frame) and returns them read back, so the
    checks run once, however many results are taken from them. Customers, products and
    orders are stored before the order lines are checked against them."""
    checked = store({"customers": tag_key_conflicts(typed_customers(cleaned.customers), KEYS["customers"]),
                     "products": tag_key_conflicts(typed_products(cleaned.products), KEYS["products"]),
                     "orders": tag_key_conflicts(typed_orders(cleaned.orders), KEYS["orders"])})
    orders, products = (checked[name].filter(F.col("_reason").isNull()) for name in ("orders", "products"))
    items = tag_key_conflicts(typed_items(cleaned.items), KEYS["items"])
    return LoadResult(checked | store({"items": tag_foreign_keys(items, orders, products)}))
