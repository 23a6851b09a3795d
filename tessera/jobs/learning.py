"""Learning-platform jobs: layers, marts, reports, audits and the full refresh."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import quality
from tessera.plans.learning import bronze, dropout_risk as risk, gold, history, recommendations, reports, silver
from tessera.runtime import job_dir
from tessera.sources import (read_csv_text, read_source, register_views, table_exists, write_counted, write_csv_export,
                             write_table, write_tables)
from tessera.sources.layers import input_fingerprint, stored_layer

log = logging.getLogger(__name__)

INGESTED_AT = "2026-02-01 00:00:00"
SILVER_VERSION = 1  # raise it when the rules that build the stored silver layer change
RISK_CUTOFF = dt.date(2025, 7, 1)
RAW = ("learners", "courses", "enrolment_activity")
GOLD = {
    "gold_course_completion": gold.gold_course_completion,
    "gold_learner_engagement": gold.gold_learner_engagement,
    "gold_instructor_effectiveness": gold.gold_instructor_effectiveness,
    "gold_assessment_performance": gold.gold_assessment_performance,
    "gold_dropout_reenrolment": gold.gold_dropout_reenrolment,
}


def _raw(spark, root, name):
    return read_source(spark, root, name)


def silver_plan(spark: SparkSession, root: str) -> DataFrame:
    """The silver enrolment table as a lazy plan over the raw tables."""
    activity = silver.silver_activity(_raw(spark, root, "enrolment_activity"))
    learners = silver.silver_learners(_raw(spark, root, "learners"))
    courses = silver.silver_courses(_raw(spark, root, "courses"), _raw(spark, root, "instructors"))
    return silver.silver_enrolments(activity, learners, courses)


def silver_enrolments_plan(spark: SparkSession, root: str) -> DataFrame:
    """The silver enrolment table the marts and reports read: built once per input
    state and ``SILVER_VERSION``, stored, and read back."""
    paths = [f"{root.rstrip('/')}/{n}.parquet" for n in RAW + ("instructors",)]
    tag = input_fingerprint(spark, paths, SILVER_VERSION)
    base = f"{job_dir(spark, 'silver_layer', root)}/{tag}"
    return stored_layer(spark, base, ["silver_enrolments"],
                        lambda folder: {"silver_enrolments": silver_plan(spark, root)})["silver_enrolments"]


def mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A gold mart as a lazy plan over the stored silver enrolments."""
    return GOLD[name](silver_enrolments_plan(spark, root))


def publish(spark: SparkSession, root: str, name: str, table: DataFrame, counted_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``table`` as ``<job folder>/<name>``, replacing it whole, and beside it its
    row count (``report/rows``) and its rows per value of each column of ``counted_by``
    (``report/<column>``). Returns the stored table."""
    out = job_dir(spark, name, root)
    rows = write_counted({f"{out}/{name}": table})[f"{out}/{name}"]
    stored = spark.read.schema(table.schema).parquet(f"{out}/{name}")
    reports_out = {f"{out}/report/rows": spark.createDataFrame([(rows,)], "row_count bigint")}
    reports_out.update({f"{out}/report/{c}": quality.value_counts(stored, c, "row_count") for c in counted_by})
    write_tables(reports_out)
    return stored


# --- layers ---------------------------------------------------------------------------

def write_bronze(spark: SparkSession, root: str, out: str, ingested_at=INGESTED_AT) -> dict[str, int]:
    """Land the three raw tables as ``<out>/bronze/<name>`` in concurrent writes; returns the
    rows of each."""
    rows = write_counted({f"{out}/bronze/{name}": bronze.land(_raw(spark, root, name), ingested_at) for name in RAW})
    return {name: rows[f"{out}/bronze/{name}"] for name in RAW}


def bronze_ingest(spark, root):
    """Lands the three raw tables as text with one ingest stamp; returns the audits."""
    out = job_dir(spark, "bronze_ingest", root)
    write_bronze(spark, root, out)
    stored = {name: spark.read.parquet(f"{out}/bronze/{name}") for name in RAW}
    return bronze.audits(stored["learners"], stored["courses"], stored["enrolment_activity"])


def land_csv(spark: SparkSession, files: dict[str, tuple[str, list[str]]], out: str, ingested_at=INGESTED_AT) -> dict[str, str]:
    """Land CSV exports (table name -> path and columns) as text tables under ``out``, each
    replaced whole, and write the rows of each to ``<out>/report/rows``."""
    landed = {name: bronze.land(read_csv_text(spark, *source), ingested_at) for name, source in files.items()}
    rows = write_counted({f"{out}/{name}": table for name, table in landed.items()})
    counts = [(name, rows[f"{out}/{name}"]) for name in landed]
    write_table(spark.createDataFrame(counts, "table_name string, row_count bigint"), f"{out}/report/rows")
    return {name: f"{out}/{name}" for name in landed}


def csv_bronze_landing(spark, root):
    """Exports the three raw tables as CSV files and lands those as text tables with one
    ingest stamp; returns the landed activity."""
    out, raw = job_dir(spark, "csv_bronze_landing", root), {name: _raw(spark, root, name) for name in RAW}
    files = {name: (write_csv_export(table, f"{out}/files/{name}"), table.columns) for name, table in raw.items()}
    return spark.read.parquet(land_csv(spark, files, f"{out}/bronze")["enrolment_activity"])


def silver_learners(spark, root):
    """Typed learners: registration date parsed, other columns as text."""
    return silver.silver_learners(_raw(spark, root, "learners"))


def silver_courses(spark, root):
    """Typed courses with instructor names backfilled from the lookup; the count of names
    still missing is written beside them."""
    courses = silver.silver_courses(_raw(spark, root, "courses"), _raw(spark, root, "instructors"))
    write_table(silver.missing_instructor_names(courses), f"{job_dir(spark, 'silver_courses', root)}/report/missing_names")
    return courses


def silver_activity(spark, root):
    """Typed activity, one row per enrolment id (earliest record wins). Rows before and
    after that choice and unparsable cells per column are written as reports."""
    raw, out = _raw(spark, root, "enrolment_activity"), job_dir(spark, "silver_activity", root)
    write_tables({f"{out}/report/dedup": silver.dedup_audit(raw),
                  f"{out}/report/unparsable_cells": silver.unparsable_cells(raw)})
    return silver.silver_activity(raw)


def silver_enrolments(spark, root):
    """Writes the 26-column silver enrolment table with its row count and rows per status."""
    return publish(spark, root, "silver_enrolments", silver_plan(spark, root), ("status",))


def gold_course_completion(spark, root):
    """Writes the course completion mart and its row count."""
    return publish(spark, root, "gold_course_completion", mart(spark, root, "gold_course_completion"))


def gold_learner_engagement(spark, root):
    """Writes open enrolments with idle days and an engagement band, and rows per band."""
    return publish(spark, root, "gold_learner_engagement", mart(spark, root, "gold_learner_engagement"),
                   ("engagement_status",))


def gold_instructor_effectiveness(spark, root):
    """Writes per instructor completion, score and feedback means, rank and tier."""
    return publish(spark, root, "gold_instructor_effectiveness", mart(spark, root, "gold_instructor_effectiveness"))


def gold_assessment_performance(spark, root):
    """Writes per course assessment counts, score statistics, pass rate and difficulty."""
    return publish(spark, root, "gold_assessment_performance", mart(spark, root, "gold_assessment_performance"))


def gold_dropout_reenrolment(spark, root):
    """Writes the latest enrolment per learner and course with re-enrolment flag and outcome,
    and rows per flag and per outcome."""
    return publish(spark, root, "gold_dropout_reenrolment", mart(spark, root, "gold_dropout_reenrolment"),
                   ("is_reenrolment", "learner_outcome"))


# --- reports --------------------------------------------------------------------------

def course_completion_report(spark, root):
    """Completion report from the mart, highest completion rate first."""
    return reports.course_completion_report(mart(spark, root, "gold_course_completion"))


def repeat_enrolments(spark, root):
    """Learner and course pairs with more than one enrolment row."""
    return reports.repeat_enrolments(silver_enrolments_plan(spark, root))


def course_rank_in_category(spark, root):
    """Completion rate per course group, dense-ranked within its category."""
    return reports.course_rank_in_category(silver_enrolments_plan(spark, root))


def latest_enrolments(spark, root):
    """Latest enrolment per learner and course, labelled by attempts."""
    return reports.latest_enrolments(silver_enrolments_plan(spark, root))


def assessment_bottlenecks(spark, root):
    """Assessment report with difficulty labels, lowest pass rate first."""
    return reports.assessment_bottlenecks(mart(spark, root, "gold_assessment_performance"))


def disengaged_learners(spark, root):
    """Open enrolments banded Disengaged, longest idle first."""
    return reports.disengaged_learners(mart(spark, root, "gold_learner_engagement"))


def top_instructors(spark, root):
    """The first five instructors by completion rank."""
    return reports.top_instructors(mart(spark, root, "gold_instructor_effectiveness"))


def category_completion(spark, root):
    """Enrolment-weighted completion rate per category."""
    return reports.category_completion(mart(spark, root, "gold_course_completion"))


def reenrolment_outcomes(spark, root):
    """Pairs, mean score and mean progress per re-enrolment flag and outcome."""
    return reports.reenrolment_outcomes(mart(spark, root, "gold_dropout_reenrolment"))


def city_completion(spark, root):
    """Distinct learners, enrolments and completion rate per learner city."""
    return reports.city_completion(silver_enrolments_plan(spark, root))


# --- audits ---------------------------------------------------------------------------

def silver_dedup_audit(spark, root):
    """Activity rows before and after keeping one row per enrolment id."""
    return silver.dedup_audit(_raw(spark, root, "enrolment_activity"))


def enrolment_null_counts(spark, root):
    """Missing (null or empty) cells per raw activity column."""
    return quality.null_counts(_raw(spark, root, "enrolment_activity")).select(
        "column_name", F.col("null_count").cast("bigint"), F.col("row_count").cast("bigint"))


def duplicate_enrolment_keys(spark, root):
    """Enrolment ids on more than one raw row, with copies and distinct versions."""
    return quality.repeated_keys(_raw(spark, root, "enrolment_activity"), "enrolment_id")


def contactable_learners(spark, root):
    """Learners with an email and a name that are present and not exactly empty."""
    lrn = _raw(spark, root, "learners")
    e, n = F.col("email"), F.col("learner_name")
    return lrn.filter(e.isNotNull() & (e != "") & n.isNotNull() & (n != "")).select(
        "learner_id", "learner_name", "email")


def frequent_cities(spark, root, min_rows: int = 100):
    """Cities (exactly as written) with more than ``min_rows`` learner rows."""
    return (quality.value_counts(_raw(spark, root, "learners"), "city", "learner_rows")
            .filter(F.col("learner_rows") > min_rows))


def status_counts(spark, root):
    """Rows per enrolment status value, exactly as written."""
    return quality.value_counts(silver_enrolments_plan(spark, root), "status", "row_count")


# --- planning and advice ---------------------------------------------------------------

def _activity(spark, root):
    return silver.silver_activity(_raw(spark, root, "enrolment_activity"))


def enrolment_history(spark, root):
    """Writes every version of each enrolment record with the dates it was valid."""
    return publish(spark, root, "enrolment_history", history.enrolment_history(_raw(spark, root, "enrolment_activity")))


def course_daily_learners(spark, root):
    """Open enrolments and distinct learners per course and day."""
    return history.course_daily_learners(_activity(spark, root))


def course_recommendations(spark, root):
    """Up to five further courses per learner, each with the taken course it resembles most."""
    return recommendations.course_recommendations(_activity(spark, root), _raw(spark, root, "courses"))


def dropout_risk(spark, root):
    """Probability of being dropped for open and recent enrolments; the errors over those that
    have ended are written beside a constant guess's."""
    found = risk.dropout_risk(_activity(spark, root), _raw(spark, root, "learners"), _raw(spark, root, "courses"), RISK_CUTOFF)
    write_table(found.errors, f"{job_dir(spark, 'dropout_risk', root)}/report/errors")
    return found.enrolments


# --- end to end -----------------------------------------------------------------------

def refresh(spark: SparkSession, root: str, out: str, ingested_at=INGESTED_AT) -> DataFrame:
    """Raw -> bronze -> silver -> gold, every table written whole under ``out``.

    Each layer reads the stored tables of the layer before it, never the table it
    writes, so a rerun after a stop rebuilds the same tables. Rows are counted while they
    are written. Side audits (the three landing audits, rows per status and engagement band, unparsable cells, dedup counts, instructor names still
    missing) are written under ``<out>/audit``.
    """
    counts = [("bronze", name, rows) for name, rows in write_bronze(spark, root, out, ingested_at).items()]
    b_learners, b_courses, b_activity = (spark.read.parquet(f"{out}/bronze/{name}").drop("ingested_at") for name in RAW)
    courses_s = silver.silver_courses(b_courses, _raw(spark, root, "instructors"))
    enrol = silver.silver_enrolments(silver.silver_activity(b_activity), silver.silver_learners(b_learners), courses_s)
    silver_path = f"{out}/silver/silver_enrolments"
    counts.append(("silver", "silver_enrolments", write_counted({silver_path: enrol})[silver_path]))
    stored = spark.read.parquet(silver_path)
    # The marts and audits read only stored bronze and silver, so they run as concurrent jobs.
    rows = write_counted({f"{out}/gold/{name}": build(stored) for name, build in GOLD.items()} | {
        f"{out}/audit/bronze": bronze.audits(b_learners, b_courses, b_activity),
        f"{out}/audit/silver_courses": silver.missing_instructor_names(courses_s),
        f"{out}/audit/silver_dedup": silver.dedup_audit(b_activity),
        f"{out}/audit/unparsable_cells": silver.unparsable_cells(b_activity),
        f"{out}/audit/status_counts": quality.value_counts(stored, "status")})
    counts += [("gold", name, rows[f"{out}/gold/{name}"]) for name in GOLD]
    engagement = spark.read.parquet(f"{out}/gold/gold_learner_engagement")
    dropout = spark.read.parquet(f"{out}/gold/gold_dropout_reenrolment")
    write_tables({f"{out}/audit/engagement": quality.value_counts(engagement, "engagement_status"),
                  f"{out}/audit/reenrolment": quality.value_counts(dropout, "is_reenrolment"),
                  f"{out}/audit/outcome": quality.value_counts(dropout, "learner_outcome")})
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")


def learning_full_refresh(spark, root):
    """Raw to bronze, silver and the five gold marts, each written whole; returns rows per table."""
    return refresh(spark, root, job_dir(spark, "learning_full_refresh", root))


def stored_tables(out: str) -> dict[str, str]:
    """View name -> path of the silver and gold tables a refresh wrote under ``out``."""
    tables = {"silver_enrolments": f"{out}/silver/silver_enrolments"}
    tables.update({name: f"{out}/gold/{name}" for name in GOLD})
    return tables


def run_report_batch(spark: SparkSession, tables: dict[str, str], out: str) -> DataFrame:
    """Register the stored tables as views (missing ones are skipped), then run the ten
    reports in order against those views, writing each result under ``out``. A failing
    report is recorded and the rest still run."""
    register_views(spark, tables)
    rows = []
    for seq, (name, (build, source)) in enumerate(reports.REPORTS.items(), start=1):
        try:
            path = f"{out}/{name}"
            build(spark.table(source)).write.mode("overwrite").parquet(path)
            rows.append((seq, name, "Yes", spark.read.parquet(path).count(), None))
        except Exception as exc:  # one failing report must not stop the batch
            log.warning("report %s failed: %s", name, exc)
            rows.append((seq, name, "No", None, str(exc).strip() or type(exc).__name__))
    return spark.createDataFrame(rows, "seq int, report string, succeeded string, row_count bigint, error string")


def sql_report_batch(spark, root):
    """Runs the ten reports over the tables the full refresh stored (refreshing first
    when they are not there yet)."""
    store = job_dir(spark, "learning_full_refresh", root)
    tables = stored_tables(store)
    if not all(table_exists(spark, p) for p in tables.values()):
        refresh(spark, root, store)
    return run_report_batch(spark, tables, job_dir(spark, "sql_report_batch", root))


def activity_unparsable_cells(spark, root):
    """Per typed activity column: raw cells whose text did not parse (they become null
    in silver). Empty cells are missing, not unparsable."""
    return silver.unparsable_cells(_raw(spark, root, "enrolment_activity"))


def courses_missing_instructor(spark, root):
    """Course rows whose instructor name is still missing after the lookup backfill,
    with the instructor id they carry."""
    courses = silver.silver_courses(_raw(spark, root, "courses"), _raw(spark, root, "instructors"))
    return courses.filter(F.col("instructor_name").isNull()).select("course_id", "course_title", "instructor_id")


def engagement_status_counts(spark, root):
    """Open enrolments per engagement band (Active, At Risk, Disengaged)."""
    return quality.value_counts(mart(spark, root, "gold_learner_engagement"), "engagement_status", "row_count")


def dropout_outcome_counts(spark, root):
    """Latest learner-course pairs per re-enrolment flag and mapped outcome."""
    pairs = mart(spark, root, "gold_dropout_reenrolment")
    return pairs.groupBy("is_reenrolment", "learner_outcome").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def instructor_roster_coverage(spark, root):
    """Instructors in the lookup without courses, and course instructor ids the lookup lacks."""
    return silver.instructor_coverage(_raw(spark, root, "courses"), _raw(spark, root, "instructors"))
