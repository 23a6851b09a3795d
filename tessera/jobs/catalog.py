"""Catalog jobs over ``<root>/catalog_listings.parquet``."""

from __future__ import annotations

from tessera.plans import catalog
from tessera.runtime import job_dir
from tessera.sources import read_csv, read_source, write_csv, write_tables


def _listings(spark, root):
    return read_source(spark, root, "catalog_listings")


def clean_catalog(spark, root):
    """Cleans the listings, exports them as CSV and returns the export read back."""
    cleaned = catalog.clean_catalog(_listings(spark, root))
    path = f"{job_dir(spark, 'clean_catalog', root)}/catalog_csv"
    write_csv(cleaned, path)
    return read_csv(spark, path, schema=cleaned.schema)


def catalog_profile(spark, root):
    """Per listing column: position, type and non-null count, with the row count."""
    return catalog.catalog_profile(_listings(spark, root))


def catalog_duplicate_rows(spark, root):
    """Row count, distinct whole rows and surplus copies of the listing table."""
    return catalog.catalog_duplicate_rows(_listings(spark, root))


def catalog_premium_listings(spark, root):
    """Cleaned listings priced above 1000, with title, price, rating and seller."""
    return catalog.premium_listings(catalog.clean_catalog(_listings(spark, root)))


def catalog_head_tail(spark, root):
    """The first and last five listings by product id, with their rank from each end."""
    return catalog.head_tail(_listings(spark, root))


def catalog_typed(spark, root):
    """Writes the listings with typed prices, image links and lists, and beside them the cells
    that could not be read."""
    out = job_dir(spark, "catalog_typed", root)
    typed, unread = catalog.typed_catalog(_listings(spark, root))
    write_tables({f"{out}/catalog": typed, f"{out}/unreadable_cells": unread})
    return spark.read.schema(typed.schema).parquet(f"{out}/catalog")
