"""Fashion listing catalog: profiling, cleaning and export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tessera.functions import parse_decimal
from tessera.operators.quality import duplicate_row_stats, profile
from tessera.sources.tables import materialized

MISSING_TEXT = "Unknown"


def fill_by_type(df: DataFrame) -> DataFrame:
    """Null text becomes ``Unknown`` and null numbers 0; other types and all present
    values (even blank text) stay as they are."""
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    numbers = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    out = df
    if text:
        out = out.na.fill(MISSING_TEXT, subset=text)
    if numbers:
        out = out.na.fill(0, subset=numbers)
    return out


def clean_catalog(listings: DataFrame) -> DataFrame:
    """Fill by type, keep each whole row once, then add ``quantity`` = 1 and
    ``total_amount`` = initial_price x quantity. Filling before deduplicating makes
    rows that differ only in null versus ``Unknown`` collapse, as the export expects."""
    cleaned = fill_by_type(listings).dropDuplicates()
    return (cleaned.withColumn("quantity", F.lit(1).cast("int"))
            .withColumn("total_amount", F.col("initial_price") * F.col("quantity")))


def premium_listings(cleaned: DataFrame, threshold: float = 1000) -> DataFrame:
    """Cleaned listings priced strictly above ``threshold``."""
    return cleaned.filter(F.col("initial_price") > threshold).select(
        "product_id", "title", "initial_price", "rating", "seller_name")


def head_tail(listings: DataFrame, n: int = 5) -> DataFrame:
    """The first and last ``n`` listings by product_id. Each end is a top-n
    (``orderBy().limit()``, which keeps only n rows per partition before merging);
    ranks are then numbered over those n rows."""
    cols = ["product_id", "title", "initial_price"]
    head = listings.select(*cols).orderBy(F.col("product_id").asc()).limit(n)
    tail = listings.select(*cols).orderBy(F.col("product_id").desc()).limit(n)
    head = head.withColumn("rank", F.row_number().over(Window.orderBy(F.col("product_id").asc())))
    tail = tail.withColumn("rank", F.row_number().over(Window.orderBy(F.col("product_id").desc())))
    return (head.select(F.lit("head").alias("end"), F.col("rank").cast("int"), *cols)
            .unionByName(tail.select(F.lit("tail").alias("end"), F.col("rank").cast("int"), *cols)))


def catalog_profile(listings: DataFrame) -> DataFrame:
    return profile(listings)


def catalog_duplicate_rows(listings: DataFrame) -> DataFrame:
    return duplicate_row_stats(listings)


# Cells that hold a list of objects: output column and the fields to keep, by output name.
_LISTS = {
    "breadcrumbs": ("breadcrumbs", {"name": "name"}),
    "product_specifications": ("specifications", {"name": "specification_name", "value": "specification_value"}),
    "more_offers": ("offers", {"name": "offer_name", "value": "offer_value"}),
}


def _entries(cell: str, kind: str) -> Column:
    """The entries of a JSON list, null unless all of them are of ``kind``."""
    entries = F.when(F.col(cell).rlike(r"\]\s*$"), F.try_variant_get(F.try_parse_json(cell), "$", "array<variant>"))
    return F.when(F.forall(entries, lambda e: F.schema_of_variant(e).startswith(kind)), entries)


def _field(entry: Column, name: str) -> Column:
    return F.try_variant_get(entry, f"$.{name}", "string")


def _kept(entries: Column, fields: dict[str, str]) -> Column:
    """Each entry's one field, or its fields as a struct."""
    if len(fields) == 1:
        return F.transform(entries, lambda e: _field(e, *fields.values()))
    return F.transform(entries, lambda e: F.struct(*[_field(e, name).alias(out) for out, name in fields.items()]))


def typed_catalog(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Listings with their price, image links and JSON cells as typed columns, and the cells
    that could not be read, by ``product_id`` and ``column_name``; those are null in the first.

    Equal rows count once. Lists keep their order and repeated entries; a field that an
    entry lacks is null."""
    price = parse_decimal(F.regexp_replace("final_price", r'["\p{Sc}, ]', ""), 12, 2)
    columns = {"final_price": ("final_price", price),
               "delivery_options": ("delivery_options", F.transform(_entries("delivery_options", "STRING"), lambda e: e.cast("string")))}
    for cell, (name, fields) in _LISTS.items():
        columns[cell] = name, _kept(_entries(cell, "OBJECT"), fields)
    links = F.when(F.col("images") == "", F.array().cast("array<string>")).otherwise(F.split("images", ",", -1))
    unread = F.array_compact(F.array(*[F.when(F.col(cell).isNotNull() & value.isNull(), F.lit(cell)) for cell, (_, value) in columns.items()]))
    typed = materialized(listings.dropDuplicates().select(
        "product_id", "title", "category", columns["final_price"][1].alias("final_price"), links.alias("image_urls"),
        *[value.alias(name) for cell, (name, value) in columns.items() if cell != "final_price"], unread.alias("unread")), "listings")
    return typed.drop("unread"), typed.select("product_id", F.explode("unread").alias("column_name"))
