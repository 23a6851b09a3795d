"""Writers round-trip their data; layer jobs are rerunnable and report their rows."""

import os
from pathlib import Path

from pyspark.sql import functions as F

from tessera.jobs import catalog as catalog_jobs
from tessera.jobs import learning as learning_jobs
from tessera.jobs import transactions as tx_jobs
from tessera.plans import catalog
from tessera.runtime import job_dir
from tessera.sources import read_csv, read_source, write_csv
from tessera.sources.layers import input_fingerprint


def test_catalog_csv_round_trip(spark, data_dir, scratch):
    for folder in ("sf0.01", "odd"):
        cleaned = catalog.clean_catalog(read_source(spark, os.path.join(data_dir, folder), "catalog_listings"))
        path = os.path.join(scratch, folder)
        write_csv(cleaned, path)
        back = read_csv(spark, path, schema=cleaned.schema)
        assert back.count() == cleaned.count()
        assert back.exceptAll(cleaned).count() == 0 and cleaned.exceptAll(back).count() == 0


def test_csv_keeps_padding_quotes_and_empty_text(spark, scratch):
    # Made-up cells that stress CSV quoting.
    rows = [(1, '  padded  ', 'say "hi", ok', ''), (2, '{"a": [1, 2]}', 'line\nbreak', None),
            (3, '₹1,299.00', '"', 'x')]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string")
    write_csv(df, scratch + "/t")
    back = read_csv(spark, scratch + "/t", schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_transactions_to_csv(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    got = tx_jobs.transactions_to_csv(spark, root)
    want = read_source(spark, root, "store_transactions").filter(F.col("user_id").isNotNull())
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_clean_catalog_job_reads_back(spark, data_dir):
    got = catalog_jobs.clean_catalog(spark, os.path.join(data_dir, "odd"))
    assert got.columns[-2:] == ["quantity", "total_amount"]
    assert got.filter(F.col("seller_name").isNull()).count() == 0


def test_learning_refresh_is_rerunnable(spark, data_dir, scratch):
    root = os.path.join(data_dir, "odd")
    first = {(r.layer, r.table_name): r.row_count for r in learning_jobs.refresh(spark, root, scratch).collect()}
    again = {(r.layer, r.table_name): r.row_count for r in learning_jobs.refresh(spark, root, scratch).collect()}
    assert first == again and len(first) == 9
    assert first[("silver", "silver_enrolments")] == learning_jobs.silver_enrolments(spark, root).count()
    bronze = spark.read.parquet(os.path.join(scratch, "bronze", "enrolment_activity"))
    assert bronze.select("ingested_at").distinct().count() == 1
    assert bronze.count() == read_source(spark, root, "enrolment_activity").count()
    batch = learning_jobs.run_report_batch(spark, learning_jobs.stored_tables(scratch), os.path.join(scratch, "rep"))
    rows = batch.orderBy("seq").collect()
    assert [r.seq for r in rows] == list(range(1, 11)) and all(r.succeeded == "Yes" for r in rows)


def test_report_batch_records_missing_tables(spark, scratch):
    tables = {"silver_enrolments": os.path.join(scratch, "nothing_here")}
    for name in ("gold_course_completion", "gold_learner_engagement", "gold_instructor_effectiveness",
                 "gold_assessment_performance", "gold_dropout_reenrolment"):
        tables[name] = os.path.join(scratch, "missing_" + name)
    for view in list(tables):
        spark.catalog.dropTempView(view)
    rows = learning_jobs.run_report_batch(spark, tables, os.path.join(scratch, "rep")).collect()
    assert len(rows) == 10 and all(r.succeeded == "No" and r.error for r in rows)


def test_shop_flow_writes_every_result(spark, data_dir, scratch):
    from tessera.jobs import commerce as shop_jobs
    root = os.path.join(data_dir, "odd")
    report = {r.output: r.row_count for r in shop_jobs.run_shop_flow(spark, root, scratch).collect()}
    assert set(report) == {"clean_commerce", "commerce_load_checked", *shop_jobs.ANALYSES}
    assert all(v is not None for v in report.values())
    assert spark.read.parquet(os.path.join(scratch, "failures")).count() == 0
    assert report["revenue_by_category"] == shop_jobs.revenue_by_category(spark, root).count()
    assert report["bought_together"] == shop_jobs.bought_together(spark, root).count()
    again = {r.output: r.row_count for r in shop_jobs.run_shop_flow(spark, root, scratch).collect()}
    assert again == report


def test_sql_batch_binds_parameters_and_records_failures(spark, data_dir, scratch):
    from tessera.sources import sql_batch
    root = os.path.join(data_dir, "sf0.01")
    spark.read.parquet(os.path.join(root, "store_transactions.parquet")).createOrReplaceTempView("tx_view")
    statements = {
        "big": "SELECT * FROM tx_view WHERE amount > :low AND region = :region",
        "broken": "SELECT * FROM no_such_view",
        "per_store": "SELECT store_id, COUNT(*) AS n FROM tx_view GROUP BY store_id",
    }
    rows = sql_batch(spark, statements, os.path.join(scratch, "out"), {"low": 1000, "region": "North"}).collect()
    assert [(r.name, r.succeeded) for r in rows] == [("big", "Yes"), ("broken", "No"), ("per_store", "Yes")]
    want = read_source(spark, root, "store_transactions").filter("amount > 1000 AND region = 'North'").count()
    assert rows[0].row_count == want and rows[1].error


def test_csv_readers_infer_types_and_read_many_files(spark, scratch):
    # Made-up listing cells with quotes and commas.
    a = spark.createDataFrame([(1, 'x, "y"', 2.5)], "id long, t string, p double")
    b = spark.createDataFrame([(2, '{"k": [1]}', 3.0)], "id long, t string, p double")
    write_csv(a, scratch + "/a")
    write_csv(b, scratch + "/b")
    both = read_csv(spark, [scratch + "/a", scratch + "/b"], infer_types=True)
    assert dict(both.dtypes) == {"id": "int", "t": "string", "p": "double"}
    assert sorted((r.id, r.t) for r in both.collect()) == [(1, 'x, "y"'), (2, '{"k": [1]}')]


def test_stored_layer_publishes_once_and_ignores_unfinished_builds(spark, scratch):
    from tessera.sources.layers import stored_layer
    calls = []

    def build(folder):
        calls.append(folder)
        return {"t": spark.range(5)}

    # An unfinished build: tables written but never published.
    spark.range(99).write.parquet(os.path.join(scratch, "v-unfinished", "t"))
    first = stored_layer(spark, scratch, ["t"], build)["t"]
    second = stored_layer(spark, scratch, ["t"], build)["t"]
    assert len(calls) == 1 and first.count() == 5 and second.count() == 5


def test_marts_are_stored_whole_with_their_reports(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for _ in range(2):
        rows = learning_jobs.gold_dropout_reenrolment(spark, root).count()
    out = job_dir(spark, "gold_dropout_reenrolment", root)
    assert spark.read.parquet(f"{out}/gold_dropout_reenrolment").count() == rows > 0
    assert spark.read.parquet(f"{out}/report/rows").first().row_count == rows
    for column in ("is_reenrolment", "learner_outcome"):
        assert spark.read.parquet(f"{out}/report/{column}").agg({"row_count": "sum"}).first()[0] == rows


def test_fingerprint_sees_a_replaced_part_file(spark, scratch):
    table = f"{scratch}/table"
    spark.range(10).selectExpr("id", "id % 2 as half").write.partitionBy("half").parquet(table)
    before = input_fingerprint(spark, [table], 1)
    assert input_fingerprint(spark, [table], 1) == before != input_fingerprint(spark, [table], 2)
    part = next(Path(table).glob("half=0/*.parquet"))
    os.utime(part, (1, 1))
    assert input_fingerprint(spark, [table], 1) != before
