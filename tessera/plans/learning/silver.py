"""Silver layer: typed learners, courses and activity, and the wide enrolment table.

Text that does not parse becomes null (never an error); the earliest record per
enrolment id is kept; learners and courses are joined without deduplication, so a
dimension row present twice doubles its activity rows, as the source data dictates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import empty_to_null, iso_date, parse_decimal, parse_int
from tessera.operators.dedup import first_per_rarely_repeated_key, rows_per_key

LEARNER_COLUMNS = ["learner_id", "learner_name", "email", "phone_number", "city",
                   "registration_date", "subscription_type"]
COURSE_COLUMNS = ["course_id", "course_title", "category", "instructor_id", "instructor_name",
                  "duration_hours", "difficulty_level", "price_inr"]
ACTIVITY_COLUMNS = ["enrolment_id", "learner_id", "course_id", "enrol_date", "expected_completion_date",
                    "actual_completion_date", "status", "progress_pct", "last_activity_date",
                    "assessment_score", "attempts", "feedback_rating", "certificate_issued"]
DATE_COLUMNS = ["enrol_date", "expected_completion_date", "actual_completion_date", "last_activity_date"]
INT_COLUMNS = ["progress_pct", "attempts", "feedback_rating"]
SCORE_TYPE = "decimal(5,2)"
PRICE_TYPE = "decimal(10,2)"


def _text(df: DataFrame, cols: list[str]) -> list:
    return [empty_to_null(F.col(c).cast("string")).alias(c) for c in cols]


def silver_learners(learners: DataFrame) -> DataFrame:
    """Registration date parsed from ``yyyy-MM-dd`` (else null); other columns as text."""
    t = learners.select(*_text(learners, LEARNER_COLUMNS))
    return t.withColumn("registration_date", iso_date("registration_date")).select(*LEARNER_COLUMNS)


def silver_courses(courses: DataFrame, instructors: DataFrame) -> DataFrame:
    """Instructor names backfilled from the lookup (the course's own value wins), hours
    as int and price as decimal(10,2)."""
    c = courses.select(*_text(courses, COURSE_COLUMNS))
    lookup = instructors.select(F.col("instructor_id").alias("_iid"), F.col("name_lookup").alias("_lookup"))
    joined = c.join(lookup, F.col("instructor_id") == F.col("_iid"), "left")
    return joined.select(
        "course_id", "course_title", "category", "instructor_id",
        F.coalesce("instructor_name", "_lookup").alias("instructor_name"),
        parse_int("duration_hours").alias("duration_hours"), "difficulty_level",
        parse_decimal("price_inr", 10, 2).alias("price_inr"))


def missing_instructor_names(courses_silver: DataFrame) -> DataFrame:
    return courses_silver.agg(F.count_if(F.col("instructor_name").isNull()).cast("bigint")
                              .alias("null_instructor_names"))


def typed_activity(df: DataFrame, more: list[str] | None = None) -> DataFrame:
    """Raw activity text as dates and numbers, with the learning duration; columns ``more``
    come along."""
    cols = [F.col(c) for c in more or []]
    for c in ACTIVITY_COLUMNS:
        if c in DATE_COLUMNS:
            cols.append(iso_date(c).alias(c))
        elif c in INT_COLUMNS:
            cols.append(parse_int(c).alias(c))
        elif c == "assessment_score":
            cols.append(parse_decimal(c, 5, 2).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols).withColumn(
        "learning_duration_days", F.datediff("actual_completion_date", "enrol_date").cast("int"))


def silver_activity(activity: DataFrame) -> DataFrame:
    """Typed activity, one row per enrolment id: the earliest enrol_date wins (null
    counts as earliest), ties go to the row whose other raw columns are smallest as text
    in table order (null first). Only rows of repeated ids are compared."""
    raw = activity.select(*_text(activity, ACTIVITY_COLUMNS))
    others = [c for c in ACTIVITY_COLUMNS if c not in ("enrolment_id", "enrol_date")]
    keyed = raw.withColumn("_enrol", iso_date("enrol_date"))
    first = first_per_rarely_repeated_key(keyed, ["enrolment_id"], [F.col("_enrol")] + [F.col(c) for c in others])
    return typed_activity(first.drop("_enrol"))


def unparsable_cells(activity: DataFrame) -> DataFrame:
    """Per typed column: cells holding text that did not parse (null or empty cells are
    missing, not unparsable)."""
    names = DATE_COLUMNS + INT_COLUMNS + ["assessment_score"]

    def typed(c):
        if c in DATE_COLUMNS:
            return iso_date(c)
        if c in INT_COLUMNS:
            return parse_int(c)
        return parse_decimal(c, 5, 2)

    raw = activity.select(*_text(activity, names))
    counts = raw.agg(*[F.count_if(F.col(c).isNotNull() & typed(c).isNull()).alias(c) for c in names])
    stack = ", ".join(f"'{c}', {c}" for c in names)
    return counts.selectExpr(f"stack({len(names)}, {stack}) as (column_name, unparsable_count)")


def dedup_audit(activity: DataFrame) -> DataFrame:
    """Rows before and after keeping one row per enrolment id, and the difference."""
    counts = rows_per_key(activity, "enrolment_id").agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_before"),
                                                        F.count("enrolment_id").alias("rows_after"))
    return counts.select(F.col("rows_before").cast("bigint"), F.col("rows_after").cast("bigint"),
                         (F.col("rows_before") - F.col("rows_after")).cast("bigint").alias("rows_removed"))


SILVER_ENROLMENT_COLUMNS = (
    ["enrolment_id", "learner_id", "course_id", "enrol_date", "expected_completion_date",
     "actual_completion_date", "status", "progress_pct", "last_activity_date", "assessment_score",
     "attempts", "feedback_rating", "certificate_issued", "learning_duration_days",
     "learner_name", "email", "city", "subscription_type", "registration_date",
     "course_title", "category", "instructor_id", "instructor_name", "duration_hours",
     "difficulty_level", "price_inr"])


def silver_enrolments(activity: DataFrame, learners: DataFrame, courses: DataFrame) -> DataFrame:
    """Typed activity left-joined to every matching learner and course row.

    The course catalog is a fixed lookup that Spark broadcasts by its size, so the
    course that holds a large share of enrolments never concentrates in one task;
    learners are joined by a shuffle on learner_id (adaptive execution splits skew) and
    hashed there, so that the far more numerous activity rows need no sorting.
    """
    lrn = learners.select(F.col("learner_id").alias("_lid"), "learner_name", "email", "city",
                          "subscription_type", "registration_date").hint("shuffle_hash")
    crs = courses.select(F.col("course_id").alias("_cid"), "course_title", "category", "instructor_id",
                         "instructor_name", "duration_hours", "difficulty_level", "price_inr")
    return (activity.join(lrn, F.col("learner_id") == F.col("_lid"), "left")
            .join(crs, F.col("course_id") == F.col("_cid"), "left")
            .select(*SILVER_ENROLMENT_COLUMNS))


def instructor_coverage(courses: DataFrame, instructors: DataFrame) -> DataFrame:
    """Roster gaps: lookup instructors with no course row ('no course') and instructor
    ids used by courses but absent from the lookup ('missing from lookup'), with the
    number of course rows naming each id. Both sides are catalog-sized."""
    used = (courses.select(empty_to_null(F.col("instructor_id")).alias("instructor_id"))
            .filter(F.col("instructor_id").isNotNull())
            .groupBy("instructor_id").agg(F.count(F.lit(1)).cast("bigint").alias("course_rows")))
    roster = instructors.select("instructor_id", "name_lookup")
    both = used.join(roster, "instructor_id", "full_outer")
    issue = (F.when(F.col("course_rows").isNull(), F.lit("no course"))
              .when(F.col("name_lookup").isNull(), F.lit("missing from lookup")))
    return (both.withColumn("issue", issue).filter(F.col("issue").isNotNull())
            .select("instructor_id", "name_lookup", F.coalesce("course_rows", F.lit(0)).cast("bigint")
                    .alias("course_rows"), "issue"))
