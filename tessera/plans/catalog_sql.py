"""DuckDB reference SQL for the catalog queries."""

# The listing export's columns and their types, in table order.
LISTING_COLUMNS = [
    ("product_id", "bigint"), ("title", "string"), ("product_description", "string"), ("rating", "double"),
    ("ratings_count", "bigint"), ("initial_price", "double"), ("discount", "double"), ("final_price", "string"),
    ("currency", "string"), ("images", "string"), ("delivery_options", "string"), ("product_details", "string"),
    ("breadcrumbs", "string"), ("product_specifications", "string"), ("amount_of_stars", "string"),
    ("what_customers_said", "string"), ("seller_name", "string"), ("sizes", "string"), ("videos", "string"),
    ("seller_information", "string"), ("variations", "string"), ("best_offer", "string"), ("more_offers", "string"),
    ("category", "string"),
]

CATALOG_DUPLICATE_ROWS_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM catalog_listings)) AS BIGINT) AS distinct_rows,
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM catalog_listings)) AS BIGINT) AS duplicate_rows
FROM catalog_listings
"""

CATALOG_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{name}' AS column_name, '{kind}' AS data_type, "
    f"COUNT({name}) AS non_null_count, COUNT(*) AS row_count FROM catalog_listings"
    for i, (name, kind) in enumerate(LISTING_COLUMNS))

_FILLED = ", ".join(
    f"COALESCE({name}, {'0' if kind != 'string' else chr(39) + 'Unknown' + chr(39)}) AS {name}"
    for name, kind in LISTING_COLUMNS)

CLEAN_CATALOG_SQL = f"""
SELECT *, CAST(1 AS INTEGER) AS quantity, initial_price * 1 AS total_amount
FROM (SELECT DISTINCT * FROM (SELECT {_FILLED} FROM catalog_listings))
"""

CATALOG_PREMIUM_LISTINGS_SQL = f"""
SELECT product_id, title, initial_price, rating, seller_name FROM ({CLEAN_CATALOG_SQL}) WHERE initial_price > 1000
"""

CATALOG_HEAD_TAIL_SQL = """
SELECT 'head' AS "end", CAST(ROW_NUMBER() OVER (ORDER BY product_id) AS INTEGER) AS rank,
       product_id, title, initial_price
FROM (SELECT * FROM catalog_listings ORDER BY product_id LIMIT 5)
UNION ALL
SELECT 'tail', CAST(ROW_NUMBER() OVER (ORDER BY product_id DESC) AS INTEGER), product_id, title, initial_price
FROM (SELECT * FROM catalog_listings ORDER BY product_id DESC LIMIT 5)
"""

_LIST = "list_transform(CAST({cell} AS JSON[]), lambda e: {{'name': e->>'{name}', 'value': e->>'{value}'}})"

CATALOG_TYPED_SQL = f"""
SELECT product_id, title, category, TRY_CAST(regexp_replace(final_price, '["₹, ]', '', 'g') AS DECIMAL(12,2)) AS final_price,
       string_split(images, ',') AS image_urls, CAST(CAST(delivery_options AS JSON) AS VARCHAR[]) AS delivery_options,
       list_transform(CAST(breadcrumbs AS JSON[]), lambda e: e->>'name') AS breadcrumbs,
       {_LIST.format(cell='product_specifications', name='specification_name', value='specification_value')} AS specifications,
       {_LIST.format(cell='more_offers', name='offer_name', value='offer_value')} AS offers
FROM (SELECT DISTINCT * FROM catalog_listings)
"""

CATALOG_SQL = {
    "catalog_typed": CATALOG_TYPED_SQL,
    "catalog_duplicate_rows": CATALOG_DUPLICATE_ROWS_SQL,
    "catalog_profile": CATALOG_PROFILE_SQL,
    "clean_catalog": CLEAN_CATALOG_SQL,
    "catalog_premium_listings": CATALOG_PREMIUM_LISTINGS_SQL,
    "catalog_head_tail": CATALOG_HEAD_TAIL_SQL,
}
