"""DuckDB reference SQL for the learning queries, over the raw tables as views.

``SILVER`` restates the silver layer as CTEs: ``activity`` (typed, one row per
enrolment id), ``learners_s``, ``courses_s`` and ``silver`` (the enrolment table).
"""

from __future__ import annotations

from tessera.plans.sqlhelpers import dec_text, int_text, iso_date, ratio

_RAW = ["enrolment_id", "learner_id", "course_id", "enrol_date", "expected_completion_date",
        "actual_completion_date", "status", "progress_pct", "last_activity_date", "assessment_score",
        "attempts", "feedback_rating", "certificate_issued"]
_TIE = [c for c in _RAW if c not in ("enrolment_id", "enrol_date")]


def _typed(c: str) -> str:
    if c in ("enrol_date", "expected_completion_date", "actual_completion_date", "last_activity_date"):
        return f"{iso_date(c)} AS {c}"
    if c in ("progress_pct", "attempts", "feedback_rating"):
        return f"{int_text(c)} AS {c}"
    if c == "assessment_score":
        return f"{dec_text(c, 5, 2)} AS {c}"
    return c


SILVER = f"""
WITH
raw_a AS (SELECT {', '.join(f"NULLIF({c}, '') AS {c}" for c in _RAW)} FROM enrolment_activity),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY enrolment_id ORDER BY {iso_date('enrol_date')} ASC NULLS FIRST,
                 {', '.join(f'{c} ASC NULLS FIRST' for c in _TIE)}) AS rn FROM raw_a),
first_a AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
activity AS (SELECT {', '.join(_typed(c) for c in _RAW)},
                    date_diff('day', {iso_date('enrol_date')}, {iso_date('actual_completion_date')}) AS learning_duration_days
             FROM first_a),
learners_s AS (SELECT NULLIF(learner_id, '') AS learner_id, NULLIF(learner_name, '') AS learner_name,
                      NULLIF(email, '') AS email, NULLIF(city, '') AS city,
                      {iso_date("NULLIF(registration_date, '')")} AS registration_date,
                      NULLIF(subscription_type, '') AS subscription_type FROM learners),
courses_s AS (SELECT NULLIF(c.course_id, '') AS course_id, NULLIF(c.course_title, '') AS course_title,
                     NULLIF(c.category, '') AS category, NULLIF(c.instructor_id, '') AS instructor_id,
                     COALESCE(NULLIF(c.instructor_name, ''), i.name_lookup) AS instructor_name,
                     {int_text("NULLIF(c.duration_hours, '')")} AS duration_hours,
                     NULLIF(c.difficulty_level, '') AS difficulty_level,
                     {dec_text("NULLIF(c.price_inr, '')", 10, 2)} AS price_inr
              FROM courses c LEFT JOIN instructors i ON i.instructor_id = NULLIF(c.instructor_id, '')),
silver AS (SELECT a.*, l.learner_name, l.email, l.city, l.subscription_type, l.registration_date,
                  c.course_title, c.category, c.instructor_id, c.instructor_name, c.duration_hours,
                  c.difficulty_level, c.price_inr
           FROM activity a LEFT JOIN learners_s l ON l.learner_id = a.learner_id
                           LEFT JOIN courses_s c ON c.course_id = a.course_id)
"""

KEYS = "course_id, course_title, category, difficulty_level, instructor_name"


def _mean(sum_int: str, n: str) -> str:
    return ratio(sum_int, n, scale=1)


GOLD_COURSE_COMPLETION_SQL = SILVER + f"""
, g AS (SELECT {KEYS}, COUNT(*) AS n, COUNT(*) FILTER (WHERE status = 'Completed') AS done,
               COUNT(*) FILTER (WHERE status = 'Dropped') AS dropped,
               SUM(CAST(assessment_score * 100 AS BIGINT)) AS s100, COUNT(assessment_score) AS sn,
               SUM(learning_duration_days) AS ds, COUNT(learning_duration_days) AS dn
        FROM silver GROUP BY ALL)
SELECT {KEYS}, n AS total_enrolled, done AS total_completed, dropped AS total_dropped,
       CAST({ratio('s100', '100 * sn', scale=1)} AS DECIMAL(6,2)) AS avg_assessment_score,
       {_mean('ds', 'dn')} AS avg_completion_days,
       {ratio('done', 'n')} AS completion_rate_pct, {ratio('dropped', 'n')} AS dropout_rate_pct,
       CASE WHEN {ratio('done', 'n')} >= 60 THEN 'High Completion' WHEN {ratio('done', 'n')} >= 40 THEN 'Moderate'
            ELSE 'At Risk' END AS completion_flag
FROM g
"""

GOLD_ASSESSMENT_PERFORMANCE_SQL = SILVER + f"""
, g AS (SELECT {KEYS}, COUNT(*) AS n, SUM(CAST(assessment_score * 100 AS BIGINT)) AS s100,
               MIN(assessment_score) AS mn, MAX(assessment_score) AS mx,
               COUNT(*) FILTER (WHERE assessment_score >= 60) AS passed, SUM(attempts) AS a_s, COUNT(attempts) AS a_n
        FROM silver WHERE assessment_score IS NOT NULL GROUP BY ALL)
SELECT {KEYS}, n AS total_assessed, CAST({ratio('s100', '100 * n', scale=1)} AS DECIMAL(6,2)) AS avg_score,
       CAST(mn AS DECIMAL(6,2)) AS min_score, CAST(mx AS DECIMAL(6,2)) AS max_score, passed AS total_passed,
       {_mean('a_s', 'a_n')} AS avg_attempts, {ratio('passed', 'n')} AS pass_rate_pct,
       CASE WHEN {ratio('passed', 'n')} < 50 THEN 'High Difficulty - Bottleneck'
            WHEN {ratio('passed', 'n')} < 70 THEN 'Moderate Difficulty' ELSE 'Accessible' END AS difficulty_flag
FROM g
"""

GOLD_LEARNER_ENGAGEMENT_SQL = SILVER + """
, m AS (SELECT MAX(last_activity_date) AS max_day FROM silver),
e AS (SELECT s.*, COALESCE(date_diff('day', s.last_activity_date, m.max_day), 999) AS d
      FROM silver s, m WHERE s.status IN ('In Progress', 'Not Started'))
SELECT learner_id, learner_name, city, subscription_type, course_id, course_title, category, status, progress_pct,
       last_activity_date, CAST(d AS INTEGER) AS days_since_activity,
       CASE WHEN d <= 7 THEN 'Active' WHEN d <= 30 THEN 'At Risk' ELSE 'Disengaged' END AS engagement_status, enrol_date
FROM e
"""

LATEST = SILVER + """
, latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY learner_id, course_id
                                 ORDER BY enrol_date DESC NULLS LAST, enrolment_id DESC) AS rn FROM silver) WHERE rn = 1)
"""

GOLD_DROPOUT_REENROLMENT_SQL = LATEST + """
SELECT learner_id, learner_name, city, subscription_type, course_id, course_title, category, enrol_date, status,
       progress_pct, attempts, CASE WHEN attempts >= 2 THEN 'Yes' ELSE 'No' END AS is_reenrolment,
       CASE status WHEN 'Completed' THEN 'Completed' WHEN 'Dropped' THEN 'Dropped - At Risk'
                   WHEN 'In Progress' THEN 'In Progress' ELSE 'Not Started' END AS learner_outcome,
       assessment_score, certificate_issued
FROM latest
"""

LATEST_ENROLMENTS_SQL = LATEST + """
SELECT enrolment_id, learner_id, learner_name, course_id, course_title, enrol_date, status, progress_pct, attempts,
       assessment_score, CASE WHEN attempts >= 2 THEN 'Re-enrolment' ELSE 'First Attempt' END AS enrolment_type
FROM latest
"""

REPEAT_ENROLMENTS_SQL = SILVER + """
SELECT learner_id, learner_name, course_id, course_title, COUNT(*) AS enrolment_count, MAX(attempts) AS max_attempts
FROM silver GROUP BY ALL HAVING COUNT(*) > 1
"""

COURSE_RANK_IN_CATEGORY_SQL = SILVER + f"""
, g AS (SELECT instructor_name, category, course_title, COUNT(*) AS n,
               COUNT(*) FILTER (WHERE status = 'Completed') AS done FROM silver GROUP BY ALL),
r AS (SELECT *, {ratio('done', 'n')} AS rate FROM g)
SELECT instructor_name, category, course_title, n AS total_enrolled, rate AS course_completion_rate,
       CAST(DENSE_RANK() OVER (PARTITION BY category ORDER BY rate DESC) AS INTEGER) AS rank_in_category FROM r
"""

CITY_COMPLETION_SQL = SILVER + f"""
SELECT city, COUNT(DISTINCT learner_id) AS total_learners, COUNT(*) AS total_enrolments,
       {ratio("COUNT(*) FILTER (WHERE status = 'Completed')", 'COUNT(*)')} AS completion_rate_pct
FROM silver GROUP BY city
"""

STATUS_COUNTS_SQL = SILVER + "SELECT status, COUNT(*) AS row_count FROM silver GROUP BY status"

SILVER_ACTIVITY_SQL = SILVER + "SELECT * FROM activity"

SILVER_DEDUP_AUDIT_SQL = """
SELECT COUNT(*) AS rows_before, COUNT(DISTINCT enrolment_id) AS rows_after,
       COUNT(*) - COUNT(DISTINCT enrolment_id) AS rows_removed FROM enrolment_activity
"""

ENROLMENT_NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS null_count, "
    f"COUNT(*) AS row_count FROM enrolment_activity" for c in _RAW)

DUPLICATE_ENROLMENT_KEYS_SQL = """
SELECT enrolment_id, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) AS distinct_versions
FROM (SELECT *, COUNT(*) AS n FROM enrolment_activity GROUP BY ALL) WHERE enrolment_id IS NOT NULL
GROUP BY enrolment_id HAVING SUM(n) > 1
"""

CONTACTABLE_LEARNERS_SQL = """
SELECT learner_id, learner_name, email FROM learners
WHERE email IS NOT NULL AND email <> '' AND learner_name IS NOT NULL AND learner_name <> ''
"""

FREQUENT_CITIES_SQL = "SELECT city, COUNT(*) AS learner_rows FROM learners GROUP BY city HAVING COUNT(*) > 100"

LEARNING_SQL = {
    "silver_activity": SILVER_ACTIVITY_SQL,
    "gold_course_completion": GOLD_COURSE_COMPLETION_SQL,
    "gold_assessment_performance": GOLD_ASSESSMENT_PERFORMANCE_SQL,
    "gold_learner_engagement": GOLD_LEARNER_ENGAGEMENT_SQL,
    "gold_dropout_reenrolment": GOLD_DROPOUT_REENROLMENT_SQL,
    "latest_enrolments": LATEST_ENROLMENTS_SQL,
    "repeat_enrolments": REPEAT_ENROLMENTS_SQL,
    "course_rank_in_category": COURSE_RANK_IN_CATEGORY_SQL,
    "city_completion": CITY_COMPLETION_SQL,
    "status_counts": STATUS_COUNTS_SQL,
    "silver_dedup_audit": SILVER_DEDUP_AUDIT_SQL,
    "enrolment_null_counts": ENROLMENT_NULL_COUNTS_SQL,
    "duplicate_enrolment_keys": DUPLICATE_ENROLMENT_KEYS_SQL,
    "contactable_learners": CONTACTABLE_LEARNERS_SQL,
    "frequent_cities": FREQUENT_CITIES_SQL,
}

SILVER_LEARNERS_SQL = f"""
SELECT NULLIF(learner_id, '') AS learner_id, NULLIF(learner_name, '') AS learner_name, NULLIF(email, '') AS email,
       NULLIF(phone_number, '') AS phone_number, NULLIF(city, '') AS city,
       {iso_date("NULLIF(registration_date, '')")} AS registration_date, NULLIF(subscription_type, '') AS subscription_type
FROM learners
"""

SILVER_COURSES_SQL = SILVER + "SELECT * FROM courses_s"

SILVER_ENROLMENTS_SQL = SILVER + "SELECT * FROM silver"

GOLD_INSTRUCTOR_EFFECTIVENESS_SQL = SILVER + f"""
, c AS (SELECT instructor_id, instructor_name, course_id, course_title, category, COUNT(*) AS n,
               COUNT(*) FILTER (WHERE status = 'Completed') AS done,
               SUM(CAST(assessment_score * 100 AS BIGINT)) AS s100, COUNT(assessment_score) AS sn,
               SUM(feedback_rating) AS fs, COUNT(feedback_rating) AS fn
        FROM silver GROUP BY ALL),
r AS (SELECT *, CAST({ratio('done', 'n', scale=10000, places=0)} AS BIGINT) AS rate100 FROM c),
i AS (SELECT instructor_id, instructor_name, COUNT(*) AS total_courses, SUM(n) AS total_learners,
             SUM(rate100) AS rs, COUNT(*) AS rn,
             -- plain means of the per-course means, in floating point
             SUM(CASE WHEN sn > 0 THEN CAST(s100 AS DOUBLE) / sn END) AS score_means, COUNT(CASE WHEN sn > 0 THEN 1 END) AS scn,
             SUM(CASE WHEN fn > 0 THEN CAST(fs AS DOUBLE) / fn END) AS feedback_means, COUNT(CASE WHEN fn > 0 THEN 1 END) AS fcn
      FROM r GROUP BY ALL),
o AS (SELECT instructor_id, instructor_name, total_courses, total_learners,
             {ratio('rs', '100 * rn', scale=1)} AS avg_completion_rate_pct,
             CAST(ROUND(score_means / scn / 100, 2) AS DECIMAL(6,2)) AS avg_assessment_score,
             ROUND(feedback_means / fcn, 2) AS avg_feedback_rating FROM i)
SELECT *, CAST(DENSE_RANK() OVER (ORDER BY avg_completion_rate_pct DESC) AS INTEGER) AS rank_by_completion,
       CASE WHEN avg_completion_rate_pct >= 55 THEN 'Top Performer' WHEN avg_completion_rate_pct >= 40 THEN 'Average'
            ELSE 'Needs Review' END AS performance_tier
FROM o
"""

COURSE_COMPLETION_REPORT_SQL = GOLD_COURSE_COMPLETION_SQL.replace(
    f"\nSELECT {KEYS}, n AS total_enrolled", f"\n, mart AS (SELECT {KEYS}, n AS total_enrolled", 1) + """)
SELECT course_title, category, difficulty_level, instructor_name, total_enrolled, total_completed, completion_rate_pct,
       dropout_rate_pct, CASE WHEN completion_rate_pct >= 60 THEN 'High Completion'
                              WHEN completion_rate_pct >= 40 THEN 'Moderate' ELSE 'At Risk' END AS completion_flag
FROM mart
"""

CATEGORY_COMPLETION_SQL = GOLD_COURSE_COMPLETION_SQL.replace(
    f"\nSELECT {KEYS}, n AS total_enrolled", f"\n, mart AS (SELECT {KEYS}, n AS total_enrolled", 1) + f""")
SELECT category, COUNT(DISTINCT course_id) AS total_courses, SUM(total_enrolled) AS total_enrolled,
       SUM(total_completed) AS total_completed,
       {ratio('SUM(total_completed)', 'SUM(total_enrolled)')} AS overall_completion_rate_pct,
       SUM(total_dropped) AS total_dropped
FROM mart GROUP BY category
"""

ASSESSMENT_BOTTLENECKS_SQL = GOLD_ASSESSMENT_PERFORMANCE_SQL.replace(
    f"\nSELECT {KEYS}, n AS total_assessed", f"\n, mart AS (SELECT {KEYS}, n AS total_assessed", 1) + """)
SELECT course_title, category, difficulty_level, total_assessed, avg_score, pass_rate_pct, avg_attempts,
       CASE WHEN pass_rate_pct < 50 THEN 'High Difficulty — Bottleneck' WHEN pass_rate_pct < 70 THEN 'Moderate Difficulty'
            ELSE 'Accessible' END AS difficulty_flag
FROM mart
"""

DISENGAGED_LEARNERS_SQL = GOLD_LEARNER_ENGAGEMENT_SQL.replace(
    "\nSELECT learner_id, learner_name, city", "\n, mart AS (SELECT learner_id, learner_name, city", 1) + """)
SELECT learner_id, learner_name, city, subscription_type, course_title, category, progress_pct, last_activity_date,
       days_since_activity, engagement_status FROM mart WHERE engagement_status = 'Disengaged'
"""

REENROLMENT_OUTCOMES_SQL = GOLD_DROPOUT_REENROLMENT_SQL.replace(
    "\nSELECT learner_id, learner_name, city", "\n, mart AS (SELECT learner_id, learner_name, city", 1) + f""")
SELECT is_reenrolment, learner_outcome, COUNT(*) AS learner_count,
       CAST({ratio('SUM(CAST(assessment_score * 100 AS BIGINT))', '100 * COUNT(assessment_score)', scale=1)}
            AS DECIMAL(6,2)) AS avg_score,
       {ratio('SUM(progress_pct)', 'COUNT(progress_pct)', scale=1)} AS avg_progress
FROM mart GROUP BY 1, 2
"""

BRONZE_INGEST_SQL = """
SELECT 'duplicate_enrolment_ids' AS audit,
       (SELECT COUNT(*) FROM (SELECT enrolment_id FROM enrolment_activity GROUP BY 1 HAVING COUNT(*) > 1)) AS value
UNION ALL SELECT 'null_instructor_names', COUNT(*) FILTER (WHERE instructor_name IS NULL OR instructor_name = '') FROM courses
UNION ALL SELECT 'null_assessment_scores', COUNT(*) FILTER (WHERE assessment_score IS NULL OR assessment_score = '')
          FROM enrolment_activity
"""

LEARNING_SQL.update({
    "silver_learners": SILVER_LEARNERS_SQL,
    "silver_courses": SILVER_COURSES_SQL,
    "silver_enrolments": SILVER_ENROLMENTS_SQL,
    "course_completion_report": COURSE_COMPLETION_REPORT_SQL,
    "category_completion": CATEGORY_COMPLETION_SQL,
    "assessment_bottlenecks": ASSESSMENT_BOTTLENECKS_SQL,
    "disengaged_learners": DISENGAGED_LEARNERS_SQL,
    "reenrolment_outcomes": REENROLMENT_OUTCOMES_SQL,
    "bronze_ingest": BRONZE_INGEST_SQL,
})

TOP_INSTRUCTORS_SQL = GOLD_INSTRUCTOR_EFFECTIVENESS_SQL.replace(
    "\nSELECT *, CAST(DENSE_RANK()", "\n, mart AS (SELECT *, CAST(DENSE_RANK()", 1) + """)
SELECT rank_by_completion, instructor_name, total_courses, total_learners, avg_completion_rate_pct,
       avg_assessment_score, avg_feedback_rating, performance_tier
FROM mart ORDER BY rank_by_completion, instructor_id NULLS LAST, instructor_name NULLS LAST LIMIT 5
"""

LEARNING_SQL.update({
    "gold_instructor_effectiveness": GOLD_INSTRUCTOR_EFFECTIVENESS_SQL,
    "top_instructors": TOP_INSTRUCTORS_SQL,
})

ACTIVITY_UNPARSABLE_CELLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE NULLIF({c}, '') IS NOT NULL AND "
    f"{_typed(c).rsplit(' AS ', 1)[0]} IS NULL) AS unparsable_count FROM enrolment_activity"
    for c in ["enrol_date", "expected_completion_date", "actual_completion_date", "last_activity_date",
              "progress_pct", "attempts", "feedback_rating", "assessment_score"])

COURSES_MISSING_INSTRUCTOR_SQL = SILVER + """
SELECT course_id, course_title, instructor_id FROM courses_s WHERE instructor_name IS NULL
"""

# The streamed outputs end equal to their batch counterparts over all rows read.
ACTIVITY_STREAM_INGEST_SQL = SILVER_ACTIVITY_SQL
COURSE_COMPLETION_STREAM_SQL = GOLD_COURSE_COMPLETION_SQL

LEARNING_SQL.update({
    "activity_unparsable_cells": ACTIVITY_UNPARSABLE_CELLS_SQL,
    "courses_missing_instructor": COURSES_MISSING_INSTRUCTOR_SQL,
})

ENGAGEMENT_STATUS_COUNTS_SQL = GOLD_LEARNER_ENGAGEMENT_SQL.replace(
    "\nSELECT learner_id, learner_name, city", "\n, mart AS (SELECT learner_id, learner_name, city", 1) + """)
SELECT engagement_status, COUNT(*) AS row_count FROM mart GROUP BY 1
"""

DROPOUT_OUTCOME_COUNTS_SQL = GOLD_DROPOUT_REENROLMENT_SQL.replace(
    "\nSELECT learner_id, learner_name, city", "\n, mart AS (SELECT learner_id, learner_name, city", 1) + """)
SELECT is_reenrolment, learner_outcome, COUNT(*) AS row_count FROM mart GROUP BY 1, 2
"""

LEARNING_SQL.update({
    "engagement_status_counts": ENGAGEMENT_STATUS_COUNTS_SQL,
    "dropout_outcome_counts": DROPOUT_OUTCOME_COUNTS_SQL,
})

INSTRUCTOR_ROSTER_COVERAGE_SQL = """
WITH used AS (SELECT NULLIF(instructor_id, '') AS instructor_id, COUNT(*) AS course_rows FROM courses
              WHERE NULLIF(instructor_id, '') IS NOT NULL GROUP BY 1)
SELECT COALESCE(u.instructor_id, i.instructor_id) AS instructor_id, i.name_lookup,
       CAST(COALESCE(u.course_rows, 0) AS BIGINT) AS course_rows,
       CASE WHEN u.course_rows IS NULL THEN 'no course' ELSE 'missing from lookup' END AS issue
FROM used u FULL OUTER JOIN instructors i ON u.instructor_id = i.instructor_id
WHERE u.course_rows IS NULL OR i.name_lookup IS NULL
"""

LEARNING_SQL["instructor_roster_coverage"] = INSTRUCTOR_ROSTER_COVERAGE_SQL


def _count(sql: str) -> str:
    return f"(SELECT COUNT(*) FROM ({sql}))"


# Rows written per table by the full refresh: bronze keeps every raw row.
LEARNING_FULL_REFRESH_SQL = " UNION ALL ".join(
    [f"SELECT 'bronze' AS layer, '{t}' AS table_name, (SELECT COUNT(*) FROM {t}) AS row_count"
     for t in ("learners", "courses", "enrolment_activity")]
    + [f"SELECT 'silver', 'silver_enrolments', {_count(SILVER_ENROLMENTS_SQL)}"]
    + [f"SELECT 'gold', '{name}', {_count(sql)}" for name, sql in (
        ("gold_course_completion", GOLD_COURSE_COMPLETION_SQL),
        ("gold_learner_engagement", GOLD_LEARNER_ENGAGEMENT_SQL),
        ("gold_instructor_effectiveness", GOLD_INSTRUCTOR_EFFECTIVENESS_SQL),
        ("gold_assessment_performance", GOLD_ASSESSMENT_PERFORMANCE_SQL),
        ("gold_dropout_reenrolment", GOLD_DROPOUT_REENROLMENT_SQL))])

# The ten reports in batch order, each succeeding with its row count.
SQL_REPORT_BATCH_SQL = " UNION ALL ".join(
    f"SELECT CAST({seq} AS INTEGER) AS seq, '{name}' AS report, 'Yes' AS succeeded, {_count(sql)} AS row_count, "
    f"CAST(NULL AS VARCHAR) AS error"
    for seq, (name, sql) in enumerate((
        ("course_completion_report", COURSE_COMPLETION_REPORT_SQL), ("repeat_enrolments", REPEAT_ENROLMENTS_SQL),
        ("course_rank_in_category", COURSE_RANK_IN_CATEGORY_SQL), ("latest_enrolments", LATEST_ENROLMENTS_SQL),
        ("assessment_bottlenecks", ASSESSMENT_BOTTLENECKS_SQL), ("disengaged_learners", DISENGAGED_LEARNERS_SQL),
        ("top_instructors", TOP_INSTRUCTORS_SQL), ("category_completion", CATEGORY_COMPLETION_SQL),
        ("reenrolment_outcomes", REENROLMENT_OUTCOMES_SQL), ("city_completion", CITY_COMPLETION_SQL)), start=1))

LEARNING_SQL.update({
    "learning_full_refresh": LEARNING_FULL_REFRESH_SQL,
    "sql_report_batch": SQL_REPORT_BATCH_SQL,
})

# Every distinct raw row is a version; its typed cells as in the silver layer.
ENROLMENT_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT {', '.join(f"NULLIF({c}, '') AS {c}" for c in _RAW)} FROM enrolment_activity),
o AS (SELECT *, {iso_date('enrol_date')} AS d FROM v)
SELECT enrolment_id, CAST(ROW_NUMBER() OVER w AS INTEGER) AS version, d AS valid_from, LEAD(d) OVER w AS valid_to,
       CASE WHEN LEAD(enrolment_id) OVER w IS NULL THEN 'Yes' ELSE 'No' END AS is_current,
       {', '.join(_typed(c) for c in _RAW if c not in ('enrolment_id', 'enrol_date'))}
FROM o WINDOW w AS (PARTITION BY enrolment_id ORDER BY d NULLS FIRST, {', '.join(f'o.{c} NULLS FIRST' for c in _TIE)}, o.enrol_date NULLS FIRST)
"""

COURSE_DAILY_LEARNERS_SQL = SILVER + """
, days AS (SELECT course_id, learner_id, CAST(unnest(generate_series(enrol_date, last_activity_date, INTERVAL 1 DAY)) AS DATE) AS activity_day
           FROM activity WHERE enrol_date <= last_activity_date)
SELECT course_id, activity_day, COUNT(*) AS open_enrolments, COUNT(DISTINCT learner_id) AS active_learners FROM days GROUP BY 1, 2
"""

COURSE_RECOMMENDATIONS_SQL = SILVER + """
, t AS (SELECT DISTINCT learner_id, course_id FROM activity WHERE learner_id IS NOT NULL AND course_id IN (SELECT course_id FROM courses)),
n AS (SELECT course_id, COUNT(*) AS n FROM t GROUP BY 1),
b AS (SELECT x.course_id AS a, y.course_id AS b, COUNT(*) AS n FROM t x JOIN t y USING (learner_id) WHERE x.course_id <> y.course_id GROUP BY 1, 2),
s AS (SELECT b.a, b.b, b.n / (p.n + q.n - b.n) AS score FROM b JOIN n p ON p.course_id = b.a JOIN n q ON q.course_id = b.b),
c AS (SELECT learner_id, s.b AS course_id, score, s.a AS because,
             ROW_NUMBER() OVER (PARTITION BY learner_id, s.b ORDER BY score DESC, s.a) AS best
      FROM t JOIN s ON s.a = t.course_id WHERE NOT EXISTS (SELECT 1 FROM t o WHERE o.learner_id = t.learner_id AND o.course_id = s.b)),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY learner_id ORDER BY score DESC, course_id) AS place FROM c WHERE best = 1)
SELECT learner_id, CAST(place AS INTEGER) AS recommendation_rank, course_id, score, because AS because_course_id FROM r WHERE place <= 5
"""

CSV_BRONZE_LANDING_SQL = f"""
SELECT {', '.join(f"NULLIF({c}, '') AS {c}" for c in _RAW)}, TIMESTAMP '2026-02-01 00:00:00' AS ingested_at FROM enrolment_activity
"""

LEARNING_SQL.update({
    "enrolment_history": ENROLMENT_HISTORY_SQL,
    "course_daily_learners": COURSE_DAILY_LEARNERS_SQL,
    "course_recommendations": COURSE_RECOMMENDATIONS_SQL,
    "csv_bronze_landing": CSV_BRONZE_LANDING_SQL,
})
