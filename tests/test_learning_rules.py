"""Learning marts on hand-built rows at every threshold, null rule and tie."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tessera.plans.learning import gold, reports, silver
from tessera.plans.learning.silver import SILVER_ENROLMENT_COLUMNS

SCHEMA = ("enrolment_id string, learner_id string, course_id string, enrol_date date, "
          "expected_completion_date date, actual_completion_date date, status string, progress_pct int, "
          "last_activity_date date, assessment_score decimal(5,2), attempts int, feedback_rating int, "
          "certificate_issued string, learning_duration_days int, learner_name string, email string, city string, "
          "subscription_type string, registration_date date, course_title string, category string, "
          "instructor_id string, instructor_name string, duration_hours int, difficulty_level string, "
          "price_inr decimal(10,2)")
D = dt.date(2025, 1, 1)


def row(eid, course, status, *, learner="L1", score=None, attempts=1, last=None, enrol=D, days=None, rating=None,
        instructor=("I1", "Ann")):
    values = {c: None for c in SILVER_ENROLMENT_COLUMNS}
    values.update(enrolment_id=eid, learner_id=learner, course_id=course, enrol_date=enrol, status=status,
                  progress_pct=50, last_activity_date=last, assessment_score=score, attempts=attempts,
                  feedback_rating=rating, learning_duration_days=days, course_title="T" + course, category="Cat",
                  instructor_id=instructor[0], instructor_name=instructor[1], difficulty_level="Beginner")
    return tuple(values[c] for c in SILVER_ENROLMENT_COLUMNS)


def test_completion_flags_at_40_and_60(spark):
    rows = []
    for course, done in (("A", 3), ("B", 2), ("C", 1)):
        rows += [row(f"{course}{i}", course, "Completed" if i < done else "Dropped") for i in range(5)]
    rows.append(row("X1", "C", "completed"))  # other spellings are not completions
    mart = gold.gold_course_completion(spark.createDataFrame(rows, SCHEMA))
    got = {r.course_id: (r.completion_rate_pct, r.completion_flag) for r in mart.collect()}
    assert got == {"A": (60.0, "High Completion"), "B": (40.0, "Moderate"), "C": (16.67, "At Risk")}


def test_engagement_bands_and_never_active(spark):
    latest = dt.date(2025, 3, 1)
    rows = [row("E0", "A", "Completed", last=latest)]
    for eid, idle in (("E7", 7), ("E8", 8), ("E30", 30), ("E31", 31)):
        rows.append(row(eid, "A", "In Progress", last=latest - dt.timedelta(days=idle)))
    rows += [row("EN", "A", "Not Started", last=None), row("EX", "A", "Dropped", last=None)]
    mart = gold.gold_learner_engagement(spark.createDataFrame(rows, SCHEMA))
    by_idle = sorted((r.days_since_activity, r.engagement_status) for r in mart.collect())
    assert by_idle == [(7, "Active"), (8, "At Risk"), (30, "At Risk"), (31, "Disengaged"), (999, "Disengaged")]
    assert reports.disengaged_learners(mart).count() == 2


def test_instructor_tiers_and_unweighted_means(spark):
    rows = []
    # Ann: one course at 100% (1 row) and one at 10% (10 rows): unweighted mean 55 -> Top Performer.
    rows.append(row("a1", "A", "Completed", rating=5))
    rows += [row(f"b{i}", "B", "Completed" if i == 0 else "Dropped", rating=1) for i in range(10)]
    # Bo: 40% -> Average; Cy: 39.99% -> Needs Review.
    rows += [row(f"c{i}", "C", "Completed" if i < 2 else "Dropped", instructor=("I2", "Bo")) for i in range(5)]
    rows += [row(f"d{i}", "D", "Completed" if i < 3999 else "Dropped", instructor=("I3", "Cy"))
             for i in range(10000)]
    mart = gold.gold_instructor_effectiveness(spark.createDataFrame(rows, SCHEMA))
    got = {r.instructor_name: (r.total_courses, r.total_learners, r.avg_completion_rate_pct, r.performance_tier,
                               r.rank_by_completion, r.avg_feedback_rating) for r in mart.collect()}
    assert got["Ann"] == (2, 11, 55.0, "Top Performer", 1, 3.0)
    assert got["Bo"][2:4] == (40.0, "Average") and got["Cy"][2:4] == (39.99, "Needs Review")
    assert got["Bo"][4] == 2 and got["Cy"][4] == 3


def test_assessment_pass_mark_and_difficulty(spark):
    rows = [row("p1", "A", "Completed", score=Decimal("60.00"), attempts=2),
            row("p2", "A", "Completed", score=Decimal("59.99"), attempts=None),
            row("p3", "B", "Completed", score=Decimal("70.00")), row("p4", "B", "Completed", score=Decimal("90.00")),
            row("p5", "B", "Completed", score=Decimal("10.00")),
            row("p6", "C", "Dropped")]
    mart = gold.gold_assessment_performance(spark.createDataFrame(rows, SCHEMA))
    got = {r.course_id: (r.total_assessed, r.total_passed, r.pass_rate_pct, r.avg_attempts, r.difficulty_flag,
                         r.avg_score) for r in mart.collect()}
    assert got == {"A": (2, 1, 50.0, 2.0, "Moderate Difficulty", Decimal("60.00")),
                   "B": (3, 2, 66.67, 1.0, "Moderate Difficulty", Decimal("56.67"))}
    flags = {r.course_title: r.difficulty_flag for r in reports.assessment_bottlenecks(mart).collect()}
    assert flags == {"TA": "Moderate Difficulty", "TB": "Moderate Difficulty"}


def test_latest_pair_and_reenrolment_flags(spark):
    rows = [row("e1", "A", "Dropped", enrol=None, attempts=2),
            row("e2", "A", "In Progress", enrol=D, attempts=1),
            row("e3", "B", "Completed", enrol=D, attempts=None),
            row("e4", "B", "NOT STARTED", enrol=D, attempts=2),
            row("e5", "C", "Dropped", enrol=None, attempts=3)]
    mart = gold.gold_dropout_reenrolment(spark.createDataFrame(rows, SCHEMA))
    got = {r.course_id: (r.status, r.is_reenrolment, r.learner_outcome) for r in mart.collect()}
    assert got == {"A": ("In Progress", "No", "In Progress"), "B": ("NOT STARTED", "Yes", "Not Started"),
                   "C": ("Dropped", "Yes", "Dropped - At Risk")}


def test_earliest_record_per_enrolment(spark):
    # Made-up raw activity rows: copies, a correction, a null date and an unparsable date.
    cols = silver.ACTIVITY_COLUMNS
    base = ["E1", "L1", "C1", "2025-01-05", "2025-02-01", "", "Dropped", "40", "2025-01-10", "", "1", "", "No"]
    later = base.copy()
    later[3], later[6] = "2025-01-07", "Completed"
    tie = base.copy()
    tie[6] = "Completed"
    nodate = ["E2", "L1", "C1", "", "2025-02-01", "", "Dropped", "n/a", "", "88,5", " 2 ", "", "No"]
    dated = nodate.copy()
    dated[3] = "2025-01-01"
    bad = ["E3", "L1", "C1", "05/01/2025", "2025-02-01", "", "Dropped", "45%", "", "absent", "3", "", "No"]
    good = bad.copy()
    good[3] = "2025-01-02"
    raw = spark.createDataFrame([tuple(r) for r in (later, base, tie, base, dated, nodate, good, bad)],
                                ", ".join(f"{c} string" for c in cols))
    got = {r.enrolment_id: r for r in silver.silver_activity(raw).collect()}
    assert got["E1"].status == "Completed" and got["E1"].enrol_date == dt.date(2025, 1, 5)
    assert got["E2"].enrol_date is None and got["E2"].progress_pct is None and got["E2"].attempts == 2
    assert got["E2"].assessment_score is None
    assert got["E3"].enrol_date is None and got["E3"].progress_pct is None


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_enrolments_sort_only_columns_they_return(spark, scratch):
    path = f"{scratch}/silver"
    spark.createDataFrame([], SCHEMA).write.parquet(path)
    for build in (reports.latest_enrolments, gold.gold_dropout_reenrolment):
        plan = _plan(build(spark.read.parquet(path)))
        assert "learner_name" in plan and "price_inr" not in plan and "email" not in plan


def test_activity_is_joined_to_many_learners_without_sorting(spark):
    learners = spark.range(10).select(*[F.col("id").cast("string").alias(c) for c in silver.LEARNER_COLUMNS])
    courses = spark.range(1).select(*[F.col("id").cast("string").alias(c) for c in silver.COURSE_COLUMNS])
    activity = spark.range(10).select(*[F.col("id").cast("string").alias(c) for c in silver.ACTIVITY_COLUMNS],
                                      F.lit(1).alias("learning_duration_days"))
    joined = silver.silver_enrolments(activity, learners, courses)
    assert joined.count() == 10 and "ShuffledHashJoin" in _plan(joined)
