"""DuckDB reference SQL for the transaction-log queries."""

STORE_REVENUE_SQL = """
SELECT store_id, SUM(COALESCE(price, 0.0)) AS total_revenue FROM (SELECT DISTINCT * FROM store_transactions) GROUP BY 1
"""
TRANSACTIONS_TO_CSV_SQL = "SELECT * FROM store_transactions WHERE user_id IS NOT NULL"
FIRST_TRANSACTION_PER_USER_DAY_SQL = """
SELECT * EXCLUDE (rn) FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, transaction_date ORDER BY txn_id) AS rn
                            FROM store_transactions) WHERE rn = 1
"""
WEST_CATEGORY_MEAN_SQL = """
SELECT product_category, AVG(amount) AS mean_amount FROM store_transactions
WHERE region = 'West' AND product_category IS NOT NULL GROUP BY 1
"""
COMPLETED_LARGE_TRANSACTIONS_SQL = "SELECT * FROM store_transactions WHERE status = 'Completed' AND amount > 1000"
NORTH_OR_HIGH_PRIORITY_SQL = "SELECT * FROM store_transactions WHERE region = 'North' OR priority = 'High'"
STORE_PRICE_STATS_SQL = """
SELECT store_id, MIN(price) AS min_price, MAX(price) AS max_price, AVG(price) AS avg_price
FROM store_transactions GROUP BY 1
"""
PRICE_SUMMARY_SQL = ("SELECT MIN(price) AS min_price, MAX(price) AS max_price, AVG(price) AS avg_price "
                     "FROM store_transactions")
DROP_INCOMPLETE_TRANSACTIONS_SQL = """
SELECT * FROM store_transactions WHERE txn_id IS NOT NULL AND user_id IS NOT NULL AND store_id IS NOT NULL
  AND transaction_date IS NOT NULL AND amount IS NOT NULL AND price IS NOT NULL AND status IS NOT NULL
  AND region IS NOT NULL AND priority IS NOT NULL AND product_category IS NOT NULL
"""
FILL_TRANSACTION_DEFAULTS_SQL = """
SELECT txn_id, user_id, store_id, transaction_date, amount, COALESCE(price, 0.0) AS price, status,
       COALESCE(region, 'Unknown') AS region, priority, product_category FROM store_transactions
"""

TRANSACTIONS_SQL = {
    "store_revenue": STORE_REVENUE_SQL,
    "transactions_to_csv": TRANSACTIONS_TO_CSV_SQL,
    "first_transaction_per_user_day": FIRST_TRANSACTION_PER_USER_DAY_SQL,
    "west_category_mean": WEST_CATEGORY_MEAN_SQL,
    "completed_large_transactions": COMPLETED_LARGE_TRANSACTIONS_SQL,
    "north_or_high_priority": NORTH_OR_HIGH_PRIORITY_SQL,
    "store_price_stats": STORE_PRICE_STATS_SQL,
    "price_summary": PRICE_SUMMARY_SQL,
    "drop_incomplete_transactions": DROP_INCOMPLETE_TRANSACTIONS_SQL,
    "fill_transaction_defaults": FILL_TRANSACTION_DEFAULTS_SQL,
}
