"""Every version of re-sent enrolment records, and how many learners study on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import empty_to_null, iso_date
from tessera.plans.learning.silver import ACTIVITY_COLUMNS, typed_activity


def enrolment_history(activity: DataFrame) -> DataFrame:
    """One row per version of each enrolment, with the dates between which it was valid.

    Equal raw rows are one version. Versions follow their enrolment date, a missing one
    first, then their other columns as text, so version 1 is the row that the silver layer
    keeps. A version ends when the next begins; the last one is current."""
    raw = activity.select(*[empty_to_null(F.col(c).cast("string")).alias(c) for c in ACTIVITY_COLUMNS]).distinct()
    others = [c for c in ACTIVITY_COLUMNS if c not in ("enrolment_id", "enrol_date")]
    order = Window.partitionBy("enrolment_id").orderBy(
        *[c.asc_nulls_first() for c in [iso_date("enrol_date"), *map(F.col, others), F.col("enrol_date")]])
    versions = raw.select("*", F.row_number().over(order).alias("version"),
                          F.lead(iso_date("enrol_date")).over(order).alias("valid_to"),
                          F.lead(F.lit("No"), 1, "Yes").over(order).alias("is_current"))
    return typed_activity(versions, ["version", "valid_to", "is_current"]).select(
        "enrolment_id", "version", F.col("enrol_date").alias("valid_from"), "valid_to", "is_current",
        *[c for c in ACTIVITY_COLUMNS if c not in ("enrolment_id", "enrol_date")])


def course_daily_learners(activity: DataFrame) -> DataFrame:
    """Open enrolments and distinct learners of each course on each day with any.

    An enrolment is open from its enrolment to its last activity, both days included. Every
    span adds one on its first day and takes it back after its last; the running sum of
    these changes gives each day's count. A learner's spans in a course are merged first,
    so overlapping ones count once. Changes are summed per course and day before they are
    ordered, so a course with most of all enrolments is no more work than a long calendar."""
    spans = activity.where("enrol_date <= last_activity_date").select(
        "course_id", "learner_id", F.col("enrol_date").alias("first"), F.col("last_activity_date").alias("last"))
    own = Window.partitionBy("course_id", "learner_id").orderBy("first", "last")
    seen = F.max("last").over(own.rowsBetween(Window.unboundedPreceding, -1))
    merged = (spans.where("learner_id is not null")
              .withColumn("opens", F.coalesce(F.col("first") > seen, F.lit(True)).cast("int"))
              .withColumn("run", F.sum("opens").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .groupBy("course_id", "learner_id", "run").agg(F.min("first").alias("first"), F.max("last").alias("last")))

    def changes(rows: DataFrame, enrolments: int, learners: int) -> DataFrame:
        ends = F.explode(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("by")),
                                 F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("by"))))
        return rows.select("course_id", ends.alias("end")).groupBy("course_id", "end.day").agg(
            F.sum(F.col("end.by") * enrolments).alias("enrolments"), F.sum(F.col("end.by") * learners).alias("learners"))

    turns = changes(spans, 1, 0).unionByName(changes(merged, 0, 1)).groupBy("course_id", "day").agg(
        F.sum("enrolments").alias("enrolments"), F.sum("learners").alias("learners"))
    by_day = Window.partitionBy("course_id").orderBy("day")
    upto = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = turns.select("course_id", "day", F.lead("day").over(by_day).alias("next"),
                          F.sum("enrolments").over(upto).alias("open_enrolments"), F.sum("learners").over(upto).alias("active_learners"))
    return levels.where("open_enrolments > 0").select(
        "course_id", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("activity_day"), "open_enrolments", "active_learners")
