"""All DuckDB reference SQL, keyed by query name. Each statement reads the raw input
tables registered as views under their own names."""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    from tessera.plans.catalog_sql import CATALOG_SQL
    from tessera.plans.commerce.shop_sql import SHOP_SQL
    from tessera.plans.learning.learning_sql import LEARNING_SQL
    from tessera.plans.transactions_sql import TRANSACTIONS_SQL

    out: dict[str, str] = {}
    for part in (SHOP_SQL, LEARNING_SQL, TRANSACTIONS_SQL, CATALOG_SQL):
        out.update(part)
    return out
