"""Web-shop data: cleaning, checked loading, sixteen analyses and period reports."""

from tessera.plans.commerce.model import ShopTables

__all__ = ["ShopTables"]
