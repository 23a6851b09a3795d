"""Gold marts over the silver enrolment table.

Rates are ``round(part x 100 / total, 2)`` and means ``round(sum / count, 2)``, both
computed as exact decimal quotients and rounded half away from zero; labels test the
rounded rate. Statuses match exactly (case and spaces matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import exact_mean, exact_ratio
from tessera.operators.dedup import first_per_rarely_repeated_key

COURSE_KEYS = ["course_id", "course_title", "category", "difficulty_level", "instructor_name"]
NEVER_ACTIVE_DAYS = 999


def _status(name: str):
    return F.col("status") == name


def _bands(value, rules: list[tuple], default: str):
    expr = None
    for test, label in rules:
        expr = F.when(test(value), F.lit(label)) if expr is None else expr.when(test(value), F.lit(label))
    return expr.otherwise(F.lit(default))


def completion_flag(rate):
    return _bands(F.col(rate), [(lambda v: v >= 60, "High Completion"), (lambda v: v >= 40, "Moderate")],
                  "At Risk")


SUM_COLUMNS = ["total_enrolled", "total_completed", "total_dropped", "_score_sum", "_score_n",
               "_days_sum", "_days_n"]


def course_sums(silver: DataFrame) -> DataFrame:
    """Additive per-course-key counts and sums behind the completion mart; adding the
    sums of two row sets gives the sums of their union, which lets a stream maintain
    the mart from changes only."""
    return silver.groupBy(*COURSE_KEYS).agg(
        F.count(F.lit(1)).cast("bigint").alias("total_enrolled"),
        F.count_if(_status("Completed")).cast("bigint").alias("total_completed"),
        F.count_if(_status("Dropped")).cast("bigint").alias("total_dropped"),
        F.sum("assessment_score").cast("decimal(30,2)").alias("_score_sum"),
        F.count("assessment_score").cast("bigint").alias("_score_n"),
        F.sum("learning_duration_days").cast("bigint").alias("_days_sum"),
        F.count("learning_duration_days").cast("bigint").alias("_days_n"))


def merge_course_sums(current: DataFrame, added: DataFrame, removed: DataFrame) -> DataFrame:
    """``current + added - removed`` per course keys (null keys group together); groups
    left with no rows disappear."""
    negated = removed.select(*COURSE_KEYS, *[(-F.col(c)).alias(c) for c in SUM_COLUMNS])
    both = current.select(*COURSE_KEYS, *SUM_COLUMNS).unionByName(added.select(*COURSE_KEYS, *SUM_COLUMNS)) \
        .unionByName(negated)
    merged = both.groupBy(*COURSE_KEYS).agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])
    return merged.filter(F.col("total_enrolled") > 0).select(
        *COURSE_KEYS, *[F.col(c).cast("decimal(30,2)" if c == "_score_sum" else "bigint").alias(c)
                        for c in SUM_COLUMNS])


def completion_from_sums(sums: DataFrame) -> DataFrame:
    """The completion mart columns from :func:`course_sums`."""
    return sums.select(
        *COURSE_KEYS, "total_enrolled", "total_completed", "total_dropped",
        exact_mean("_score_sum", "_score_n", as_double=False).cast("decimal(6,2)").alias("avg_assessment_score"),
        exact_mean("_days_sum", "_days_n").alias("avg_completion_days"),
        exact_ratio("total_completed", "total_enrolled").alias("completion_rate_pct"),
        exact_ratio("total_dropped", "total_enrolled").alias("dropout_rate_pct"),
    ).withColumn("completion_flag", completion_flag("completion_rate_pct"))


def gold_course_completion(silver: DataFrame) -> DataFrame:
    """Per course keys: enrolled, completed and dropped rows, mean score and days,
    completion and dropout rates and a completion flag (>= 60 high, >= 40 moderate)."""
    return completion_from_sums(course_sums(silver))


def _latest_activity_day(silver: DataFrame) -> DataFrame:
    """One row holding the latest last_activity_date of the whole table."""
    return silver.agg(F.max("last_activity_date").alias("_max_day")).withColumn("_one", F.lit(1))


def gold_learner_engagement(silver: DataFrame) -> DataFrame:
    """Open enrolments (``In Progress``/``Not Started``) with idle days measured to the
    latest activity anywhere in the table (999 when never active) and a band:
    <= 7 Active, <= 30 At Risk, else Disengaged. The table-wide maximum is a one-row
    aggregate joined by broadcast, so nothing is collected to the driver."""
    open_rows = silver.filter(_status("In Progress") | _status("Not Started")).withColumn("_one", F.lit(1))
    joined = open_rows.join(F.broadcast(_latest_activity_day(silver)), "_one")
    days = F.coalesce(F.datediff("_max_day", "last_activity_date"), F.lit(NEVER_ACTIVE_DAYS)).cast("int")
    band = _bands(F.col("days_since_activity"), [(lambda v: v <= 7, "Active"), (lambda v: v <= 30, "At Risk")],
                  "Disengaged")
    return (joined.withColumn("days_since_activity", days)
            .select("learner_id", "learner_name", "city", "subscription_type", "course_id", "course_title",
                    "category", "status", "progress_pct", "last_activity_date", "days_since_activity",
                    band.alias("engagement_status"), "enrol_date"))


def performance_tier(rate):
    return _bands(F.col(rate), [(lambda v: v >= 55, "Top Performer"), (lambda v: v >= 40, "Average")],
                  "Needs Review")


def gold_instructor_effectiveness(silver: DataFrame) -> DataFrame:
    """Per instructor: courses, learners, unweighted means of per-course completion rate
    (each rounded first), score and feedback, a dense rank by the mean rate and a tier.

    The rank window has no partition key, but it runs over one row per instructor,
    whose count is bounded by the instructor roster, not by enrolments."""
    per_course = silver.groupBy("instructor_id", "instructor_name", "course_id", "course_title", "category").agg(
        F.count(F.lit(1)).alias("_enrolled"),
        F.count_if(_status("Completed")).alias("_completed"),
        F.sum("assessment_score").alias("_ss"), F.count("assessment_score").alias("_sn"),
        F.sum("feedback_rating").alias("_fs"), F.count("feedback_rating").alias("_fn"))
    per_course = per_course.select(
        "instructor_id", "instructor_name", "_enrolled",
        exact_ratio("_completed", "_enrolled", as_double=False).alias("_rate"),
        F.try_divide(F.col("_ss").cast("decimal(30,6)"), F.col("_sn").cast("decimal(20,0)")).alias("_score"),
        F.try_divide(F.col("_fs").cast("decimal(30,6)"), F.col("_fn").cast("decimal(20,0)")).alias("_feedback"))
    per = per_course.groupBy("instructor_id", "instructor_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_courses"),
        F.sum("_enrolled").cast("bigint").alias("total_learners"),
        F.sum("_rate").alias("_rs"), F.count("_rate").alias("_rn"),
        F.sum("_score").alias("_ss"), F.count("_score").alias("_sn"),
        F.sum("_feedback").alias("_fs"), F.count("_feedback").alias("_fn"))
    per = per.select(
        "instructor_id", "instructor_name", "total_courses", "total_learners",
        exact_mean("_rs", "_rn").alias("avg_completion_rate_pct"),
        exact_mean("_ss", "_sn", as_double=False).cast("decimal(6,2)").alias("avg_assessment_score"),
        exact_mean("_fs", "_fn").alias("avg_feedback_rating"))
    rank = F.dense_rank().over(Window.orderBy(F.col("avg_completion_rate_pct").desc()))
    return per.select("*", rank.cast("int").alias("rank_by_completion"),
                      performance_tier("avg_completion_rate_pct").alias("performance_tier"))


def difficulty_flag(rate, dash: str = "-"):
    return _bands(F.col(rate), [(lambda v: v < 50, f"High Difficulty {dash} Bottleneck"),
                                (lambda v: v < 70, "Moderate Difficulty")], "Accessible")


def gold_assessment_performance(silver: DataFrame) -> DataFrame:
    """Per course keys over scored rows: count, mean/min/max score, passes (>= 60), mean
    attempts, pass rate and a difficulty flag (< 50 bottleneck, < 70 moderate)."""
    scored = silver.filter(F.col("assessment_score").isNotNull())
    agg = scored.groupBy(*COURSE_KEYS).agg(
        F.count(F.lit(1)).alias("total_assessed"),
        F.sum("assessment_score").alias("_ss"),
        F.min("assessment_score").alias("_min"), F.max("assessment_score").alias("_max"),
        F.count_if(F.col("assessment_score") >= 60).alias("total_passed"),
        F.sum("attempts").alias("_as"), F.count("attempts").alias("_an"))
    return agg.select(
        *COURSE_KEYS, F.col("total_assessed").cast("bigint"),
        exact_mean("_ss", "total_assessed", as_double=False).cast("decimal(6,2)").alias("avg_score"),
        F.col("_min").cast("decimal(6,2)").alias("min_score"), F.col("_max").cast("decimal(6,2)").alias("max_score"),
        F.col("total_passed").cast("bigint"),
        exact_mean("_as", "_an").alias("avg_attempts"),
        exact_ratio("total_passed", "total_assessed").alias("pass_rate_pct"),
    ).withColumn("difficulty_flag", difficulty_flag("pass_rate_pct"))


def latest_per_pair(silver: DataFrame) -> DataFrame:
    """The latest silver row per (learner_id, course_id): latest enrol_date, null dates
    oldest, ties to the largest enrolment_id. Most pairs have one row; only rows of the
    others are sorted, with all columns of ``silver``, so callers select those they need first."""
    return first_per_rarely_repeated_key(silver, ["learner_id", "course_id"], [F.col("enrol_date"), F.col("enrolment_id")],
                                         latest=True)


def learner_outcome(status="status"):
    s = F.col(status)
    return (F.when(s == "Completed", F.lit("Completed"))
             .when(s == "Dropped", F.lit("Dropped - At Risk"))
             .when(s == "In Progress", F.lit("In Progress"))
             .otherwise(F.lit("Not Started")))


def gold_dropout_reenrolment(silver: DataFrame) -> DataFrame:
    """Latest enrolment per learner and course with a re-enrolment flag (attempts >= 2)
    and the mapped learner outcome."""
    latest = latest_per_pair(silver.select(
        "enrolment_id", "learner_id", "course_id", "enrol_date", "status", "progress_pct", "assessment_score", "attempts",
        "certificate_issued", "learner_name", "city", "subscription_type", "course_title", "category"))
    reenrol = F.when(F.col("attempts") >= 2, F.lit("Yes")).otherwise(F.lit("No"))
    return latest.select("learner_id", "learner_name", "city", "subscription_type", "course_id", "course_title",
                         "category", "enrol_date", "status", "progress_pct", "attempts",
                         reenrol.alias("is_reenrolment"), learner_outcome().alias("learner_outcome"),
                         "assessment_score", "certificate_issued")
