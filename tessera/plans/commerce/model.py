"""The four shop tables travel together."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tessera.sources import read_source

TABLE_NAMES = ("shop_customers", "shop_products", "shop_orders", "shop_order_items")
KEYS = {"customers": "customer_id", "products": "product_id", "orders": "order_id", "items": "item_id"}


@dataclass
class ShopTables:
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    items: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"customers": self.customers, "products": self.products,
                "orders": self.orders, "items": self.items}

    @classmethod
    def read_raw(cls, spark: SparkSession, root: str) -> "ShopTables":
        """The raw shop exports ``shop_customers``, ``shop_products``, ``shop_orders`` and
        ``shop_order_items`` under ``root``."""
        return cls(*(read_source(spark, root, n) for n in TABLE_NAMES))

    @classmethod
    def read_stored(cls, spark: SparkSession, folder: str) -> "ShopTables":
        """Tables written by :func:`write` under ``folder``."""
        return cls(*(spark.read.parquet(f"{folder}/{n}") for n in ("customers", "products", "orders", "items")))

    def write(self, folder: str) -> "ShopTables":
        from tessera.sources import write_tables
        write_tables({f"{folder}/{name}": df for name, df in self.as_dict().items()})
        return self
