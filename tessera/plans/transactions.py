"""Store transaction log: filters, fills, per-store aggregates and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.dedup import first_per_key

# Prices are summed and averaged as decimals, so results do not depend on the order in
# which partitions are combined; they are presented as double.
_EXACT = "decimal(38,10)"


def _sum_price(col: str = "price"):
    return F.sum(F.col(col).cast(_EXACT)).cast("double")


def _avg_price(col: str = "price"):
    return F.avg(F.col(col).cast(_EXACT)).cast("double")


def store_revenue(txns: DataFrame) -> DataFrame:
    """Remove exact duplicate rows, *then* treat missing price as 0, and sum per store.
    The order matters: rows differing only in null versus 0 price both stay."""
    deduped = txns.dropDuplicates().na.fill({"price": 0.0})
    return deduped.groupBy("store_id").agg(_sum_price().alias("total_revenue"))


def with_user_id(txns: DataFrame) -> DataFrame:
    return txns.filter(F.col("user_id").isNotNull())


def first_per_user_day(txns: DataFrame) -> DataFrame:
    """The smallest-txn_id row of each (user_id, transaction_date); null user is one user."""
    return first_per_key(txns, ["user_id", "transaction_date"], [F.col("txn_id")])


def category_mean_in_region(txns: DataFrame, region: str = "West") -> DataFrame:
    return (txns.filter((F.col("region") == region) & F.col("product_category").isNotNull())
            .groupBy("product_category").agg(F.avg("amount").alias("mean_amount")))


def completed_large(txns: DataFrame, min_amount: int = 1000) -> DataFrame:
    return txns.filter((F.col("status") == "Completed") & (F.col("amount") > min_amount))


def region_or_priority(txns: DataFrame, region: str = "North", priority: str = "High") -> DataFrame:
    """Rows in ``region`` or of ``priority``; a null region still passes on priority."""
    return txns.filter((F.col("region") == region) | (F.col("priority") == priority))


def store_price_stats(txns: DataFrame) -> DataFrame:
    return txns.groupBy("store_id").agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                                        _avg_price().alias("avg_price"))


def price_summary(txns: DataFrame) -> DataFrame:
    return txns.agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                    _avg_price().alias("avg_price"))


def complete_rows(txns: DataFrame) -> DataFrame:
    """Rows without a null in any column (empty text is a value)."""
    return txns.na.drop(how="any")


def fill_defaults(txns: DataFrame) -> DataFrame:
    return txns.na.fill({"region": "Unknown", "price": 0.0})
