"""Transaction-log jobs over ``<root>/store_transactions.parquet``."""

from __future__ import annotations

from tessera.plans import transactions as tx
from tessera.runtime import job_dir
from tessera.sources import read_csv, read_source, write_csv


def _txns(spark, root):
    return read_source(spark, root, "store_transactions")


def store_revenue(spark, root):
    """Per store, summed prices after removing exact duplicates, missing prices as zero."""
    return tx.store_revenue(_txns(spark, root))


def transactions_to_csv(spark, root):
    """Writes rows with a user id as CSV and returns the file read back."""
    rows = tx.with_user_id(_txns(spark, root))
    path = f"{job_dir(spark, 'transactions_to_csv', root)}/transactions_csv"
    write_csv(rows, path)
    return read_csv(spark, path, schema=rows.schema)


def first_transaction_per_user_day(spark, root):
    """The smallest-id transaction of each user on each date."""
    return tx.first_per_user_day(_txns(spark, root))


def west_category_mean(spark, root):
    """Mean transaction amount per product category in the West region."""
    return tx.category_mean_in_region(_txns(spark, root), "West")


def completed_large_transactions(spark, root):
    """Completed transactions with an amount above 1000."""
    return tx.completed_large(_txns(spark, root), 1000)


def north_or_high_priority(spark, root):
    """Transactions in the North region or of High priority."""
    return tx.region_or_priority(_txns(spark, root), "North", "High")


def store_price_stats(spark, root):
    """Minimum, maximum and mean price per store."""
    return tx.store_price_stats(_txns(spark, root))


def price_summary(spark, root):
    """Whole-table minimum, maximum and mean price."""
    return tx.price_summary(_txns(spark, root))


def drop_incomplete_transactions(spark, root):
    """Transactions without a missing value in any column."""
    return tx.complete_rows(_txns(spark, root))


def fill_transaction_defaults(spark, root):
    """Missing region as Unknown and missing price as zero."""
    return tx.fill_defaults(_txns(spark, root))
