"""Properties: title case agrees with Python on ASCII, cleaning is idempotent, the orphan
split loses nothing, and results do not depend on the number of shuffle partitions."""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import title_case_runs
from tessera.jobs import commerce as shop_jobs
from tessera.jobs import learning as learning_jobs
from tessera.jobs import transactions as tx_jobs
from tessera.plans.commerce import cleaning
from tessera.plans.commerce.model import ShopTables

ASCII = st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126) | st.sampled_from(" \t\n"),
                max_size=30)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ASCII, min_size=40, max_size=40))
def test_title_case_matches_python_on_ascii(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(title_case_runs("s")).collect()]
    assert got == [t.strip().title() for t in texts]


def test_cleaning_is_idempotent_and_split_is_lossless(spark, data_dir):
    raw = ShopTables.read_raw(spark, os.path.join(data_dir, "odd"))
    once = cleaning.normalize_product_names(raw.products).select("product_id", "product_name")
    twice = cleaning.normalize_product_names(once.withColumn("category", F.lit(None))).select(
        "product_id", "product_name")
    assert once.exceptAll(twice).count() == 0
    orders = cleaning.clean_orders(raw.orders)
    assert orders.exceptAll(cleaning.clean_orders(orders.withColumn("order_date", F.col("order_date").cast("string")))
                            ).count() == 0
    valid, orphans = cleaning.split_orphan_items(raw.items, raw.orders)
    assert valid.unionByName(orphans).exceptAll(raw.items).count() == 0
    assert raw.items.exceptAll(valid.unionByName(orphans)).count() == 0


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    jobs = [shop_jobs.ltv_quartiles, shop_jobs.revenue_pareto, shop_jobs.order_gaps,
            shop_jobs.product_rank_in_category, learning_jobs.latest_enrolments, tx_jobs.store_revenue,
            tx_jobs.store_price_stats, learning_jobs.gold_instructor_effectiveness]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([sorted(job(spark, root).collect(), key=lambda r: tuple((v is None, str(v)) for v in r))
                            for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
