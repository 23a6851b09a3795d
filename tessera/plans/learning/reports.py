"""The ten learning reports, over the silver enrolment table and the gold marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import exact_mean, exact_ratio
from tessera.operators.dedup import rows_of_repeated_keys
from tessera.plans.learning.gold import completion_flag, difficulty_flag, latest_per_pair

EM_DASH = "—"


def course_completion_report(completion: DataFrame) -> DataFrame:
    """Completion mart rows with the flag recomputed, highest completion rate first."""
    return (completion.select("course_title", "category", "difficulty_level", "instructor_name", "total_enrolled",
                              "total_completed", "completion_rate_pct", "dropout_rate_pct",
                              completion_flag("completion_rate_pct").alias("completion_flag"))
            .orderBy(F.col("completion_rate_pct").desc()))


def repeat_enrolments(silver: DataFrame) -> DataFrame:
    """Learner and course pairs with more than one silver row. Most pairs have one; only rows
    of the others are grouped."""
    several = rows_of_repeated_keys(silver.select("learner_id", "learner_name", "course_id", "course_title", "attempts"),
                                    ["learner_id", "course_id"])
    return (several.groupBy("learner_id", "learner_name", "course_id", "course_title")
            .agg(F.count(F.lit(1)).cast("bigint").alias("enrolment_count"),
                 F.max("attempts").cast("int").alias("max_attempts"))
            .filter(F.col("enrolment_count") > 1))


def course_rank_in_category(silver: DataFrame) -> DataFrame:
    """Completion rate per (instructor, category, title), dense-ranked in its category.
    The window runs over one row per course group."""
    per = silver.groupBy("instructor_name", "category", "course_title").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_enrolled"),
        F.count_if(F.col("status") == "Completed").alias("_done"))
    per = per.withColumn("course_completion_rate", exact_ratio("_done", "total_enrolled"))
    rank = F.dense_rank().over(Window.partitionBy("category").orderBy(F.col("course_completion_rate").desc()))
    return per.select("instructor_name", "category", "course_title", "total_enrolled", "course_completion_rate",
                      rank.cast("int").alias("rank_in_category"))


def latest_enrolments(silver: DataFrame) -> DataFrame:
    """Latest silver row per learner and course, labelled by attempts."""
    kind = F.when(F.col("attempts") >= 2, F.lit("Re-enrolment")).otherwise(F.lit("First Attempt"))
    columns = ["enrolment_id", "learner_id", "learner_name", "course_id", "course_title", "enrol_date", "status",
               "progress_pct", "attempts", "assessment_score"]
    return latest_per_pair(silver.select(*columns)).select(*columns, kind.alias("enrolment_type"))


def assessment_bottlenecks(assessment: DataFrame) -> DataFrame:
    """Assessment mart rows, label with an em dash, lowest pass rate first."""
    return (assessment.select("course_title", "category", "difficulty_level", "total_assessed", "avg_score",
                              "pass_rate_pct", "avg_attempts",
                              difficulty_flag("pass_rate_pct", EM_DASH).alias("difficulty_flag"))
            .orderBy(F.col("pass_rate_pct").asc()))


def disengaged_learners(engagement: DataFrame) -> DataFrame:
    """Engagement rows banded Disengaged, longest idle first."""
    return (engagement.filter(F.col("engagement_status") == "Disengaged")
            .select("learner_id", "learner_name", "city", "subscription_type", "course_title", "category",
                    "progress_pct", "last_activity_date", "days_since_activity", "engagement_status")
            .orderBy(F.col("days_since_activity").desc()))


def top_instructors(instructors: DataFrame, k: int = 5) -> DataFrame:
    """First k instructor rows by rank, ties at the cut broken by id then name."""
    return (instructors.orderBy(F.col("rank_by_completion").asc(), F.col("instructor_id").asc_nulls_last(),
                                F.col("instructor_name").asc_nulls_last()).limit(k)
            .select("rank_by_completion", "instructor_name", "total_courses", "total_learners",
                    "avg_completion_rate_pct", "avg_assessment_score", "avg_feedback_rating", "performance_tier"))


def category_completion(completion: DataFrame) -> DataFrame:
    """Enrolment-weighted completion rate per category."""
    per = completion.groupBy("category").agg(
        F.count_distinct("course_id").cast("bigint").alias("total_courses"),
        F.sum("total_enrolled").cast("bigint").alias("total_enrolled"),
        F.sum("total_completed").cast("bigint").alias("total_completed"),
        F.sum("total_dropped").cast("bigint").alias("total_dropped"))
    return per.select("category", "total_courses", "total_enrolled", "total_completed",
                      exact_ratio("total_completed", "total_enrolled").alias("overall_completion_rate_pct"),
                      "total_dropped")


def reenrolment_outcomes(dropout: DataFrame) -> DataFrame:
    """Pairs, mean score and mean progress per re-enrolment flag and outcome."""
    per = dropout.groupBy("is_reenrolment", "learner_outcome").agg(
        F.count(F.lit(1)).cast("bigint").alias("learner_count"),
        F.sum("assessment_score").alias("_ss"), F.count("assessment_score").alias("_sn"),
        F.sum("progress_pct").alias("_ps"), F.count("progress_pct").alias("_pn"))
    return per.select("is_reenrolment", "learner_outcome", "learner_count",
                      exact_mean("_ss", "_sn", as_double=False).cast("decimal(6,2)").alias("avg_score"),
                      exact_mean("_ps", "_pn").alias("avg_progress"))


def city_completion(silver: DataFrame) -> DataFrame:
    """Distinct learners, rows and completion rate per city as written."""
    per = silver.groupBy("city").agg(
        F.count_distinct("learner_id").cast("bigint").alias("total_learners"),
        F.count(F.lit(1)).cast("bigint").alias("total_enrolments"),
        F.count_if(F.col("status") == "Completed").alias("_done"))
    return per.select("city", "total_learners", "total_enrolments",
                      exact_ratio("_done", "total_enrolments").alias("completion_rate_pct"))


# Report name -> (function, input table name), in the order the batch runs them.
REPORTS = {
    "course_completion_report": (course_completion_report, "gold_course_completion"),
    "repeat_enrolments": (repeat_enrolments, "silver_enrolments"),
    "course_rank_in_category": (course_rank_in_category, "silver_enrolments"),
    "latest_enrolments": (latest_enrolments, "silver_enrolments"),
    "assessment_bottlenecks": (assessment_bottlenecks, "gold_assessment_performance"),
    "disengaged_learners": (disengaged_learners, "gold_learner_engagement"),
    "top_instructors": (top_instructors, "gold_instructor_effectiveness"),
    "category_completion": (category_completion, "gold_course_completion"),
    "reenrolment_outcomes": (reenrolment_outcomes, "gold_dropout_reenrolment"),
    "city_completion": (city_completion, "silver_enrolments"),
}
