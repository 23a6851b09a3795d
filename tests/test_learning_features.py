"""History, daily learners, recommendations, dropout risk and CSV landing on rows built here."""

import datetime as dt
import os
import random
from fractions import Fraction

from tessera.jobs import learning
from tessera.plans.catalog import typed_catalog
from tessera.plans.learning.dropout_risk import dropout_risk
from tessera.plans.learning.history import course_daily_learners, enrolment_history
from tessera.plans.learning.recommendations import course_recommendations
from tessera.plans.learning.silver import ACTIVITY_COLUMNS
from tessera.sources import write_csv_export

RAW = ", ".join(f"{c} string" for c in ACTIVITY_COLUMNS)
SPANS = "course_id string, learner_id string, enrol_date date, last_activity_date date"


def _raw(enrolment, enrol_date, status, progress="5"):
    given = {"enrolment_id": enrolment, "enrol_date": enrol_date, "status": status, "progress_pct": progress, "learner_id": ""}
    return tuple(given.get(c) for c in ACTIVITY_COLUMNS)


def test_history_keeps_every_version(spark):
    rows = [_raw("E1", "2025-01-02", "B"), _raw("E1", "2025-01-02", "A"), _raw("E1", "2025-01-05", "C"), _raw("E1", None, "D", "x"),
            _raw("E1", "2025-01-05", "C"), _raw("E2", "02/03/2025", "A")]
    got = enrolment_history(spark.createDataFrame(rows, RAW)).orderBy("enrolment_id", "version").collect()
    day = lambda d: dt.date(2025, 1, d)
    assert [(r.version, r.valid_from, r.valid_to, r.is_current, r.status, r.progress_pct) for r in got] == [
        (1, None, day(2), "No", "D", None), (2, day(2), day(2), "No", "A", 5), (3, day(2), day(5), "No", "B", 5),
        (4, day(5), None, "Yes", "C", 5), (1, None, None, "Yes", "A", 5)]
    assert got[0].learner_id is None


def test_daily_learners_match_brute_force(spark):
    rng, start = random.Random(1), dt.date(2025, 1, 1)
    rows = []
    for _ in range(400):
        first = start + dt.timedelta(days=rng.randrange(60))
        rows.append((rng.choice(["A", "A", "A", "B", None]), rng.choice(["L1", "L2", "L3", "L4", None]), first,
                     first + dt.timedelta(days=rng.randrange(-2, 9))))
    rows += [("A", "L1", None, start), ("A", "L1", start, None), ("C", "L1", start, start), ("C", "L1", dt.date(2025, 3, 1), dt.date(2025, 3, 2))]
    open_, learners = {}, {}
    for course, learner, first, last in rows:
        for n in range((last - first).days + 1 if first and last else 0):
            key = course, first + dt.timedelta(days=n)
            open_[key] = open_.get(key, 0) + 1
            learners.setdefault(key, set()).update([learner] if learner else [])
    got = {(r.course_id, r.activity_day): (r.open_enrolments, r.active_learners)
           for r in course_daily_learners(spark.createDataFrame(rows, SPANS)).collect()}
    assert got == {key: (n, len(learners[key])) for key, n in open_.items()}


def test_recommendations_match_exact_fractions(spark):
    rng = random.Random(2)
    courses = [f"C{i:02}" for i in range(14)]
    taken = {f"L{i}": set(rng.sample(courses, rng.randrange(1, 6))) for i in range(70)} | {"all": set(courses), "new": {"C99"}}
    rows = [(learner, c, "x") for learner, own in taken.items() for c in own for _ in range(rng.randrange(1, 3))] + [(None, "C01", "x")]
    catalog = spark.createDataFrame([(c,) for c in courses + courses[:2]], "course_id string")
    takers = {c: {learner for learner, own in taken.items() if c in own} for c in courses}
    alike = lambda a, b: Fraction(len(takers[a] & takers[b]), len(takers[a] | takers[b]))
    want = set()
    for learner, own in taken.items():
        own = own & set(courses)
        best = {c: min((-alike(c, t), t) for t in own) for c in courses if own and c not in own}
        ranked = sorted((score, c, because) for c, (score, because) in best.items() if score < 0)[:5]
        want |= {(learner, rank, c, float(-score), because) for rank, (score, c, because) in enumerate(ranked, 1)}
    frame = spark.createDataFrame(rows, "learner_id string, course_id string, status string")
    assert {tuple(r) for r in course_recommendations(frame, catalog).collect()} == want
    assert course_recommendations(frame.limit(0), catalog).count() == 0


def test_dropout_risk_learns_from_the_past_only(spark):
    # Made-up enrolments: some courses lose most learners, others few.
    rng, cutoff = random.Random(4), dt.date(2025, 7, 1)
    rows = []
    for i in range(6000):
        course, day = rng.randrange(30), dt.date(2025, 1, 1) + dt.timedelta(days=rng.randrange(360))
        status = rng.choice(["In Progress", "Other"]) if i % 10 == 0 else "Dropped" if rng.random() < 0.1 + course / 40 else "Completed"
        rows.append((f"E{i}", f"L{rng.randrange(900)}", f"C{course}", day, day + dt.timedelta(days=30), status, rng.randrange(1, 4)))
    rows += [("E-1", None, None, dt.date(2025, 8, 1), None, "Not Started", None), ("E-2", "L1", "C1", None, None, "Completed", 1)]
    schema = "enrolment_id string, learner_id string, course_id string, enrol_date date, expected_completion_date date, status string, attempts int"
    learners = spark.createDataFrame([(f"L{i}", "Free") for i in range(900)] + [("L1", "Free")], "learner_id string, subscription_type string")
    courses = spark.createDataFrame([(f"C{i}", "Any") for i in range(29)], "course_id string, category string")
    model = dropout_risk(spark.createDataFrame(rows, schema), learners, courses, cutoff)
    got, errors = {r.enrolment_id: r for r in model.enrolments.collect()}, model.errors.first()
    want = {r[0] for r in rows if r[3] and r[5] != "Other" and (r[5] in ("In Progress", "Not Started") or r[3] >= cutoff)}
    assert set(got) == want and all(0 <= r.dropout_probability <= 1 for r in got.values())
    assert errors.model_error < 0.9 * errors.base_error and errors.ended > 1000
    flipped = [(*r[:5], "Completed" if r[5] == "Dropped" and r[3] and r[3] >= cutoff else r[5], r[6]) for r in rows]
    again = dropout_risk(spark.createDataFrame(flipped, schema), learners, courses, cutoff).enrolments.collect()
    assert all(abs(r.dropout_probability - got[r.enrolment_id].dropout_probability) < 1e-8 for r in again)
    assert dropout_risk(spark.createDataFrame([], schema), learners, courses, cutoff).enrolments.count() == 0


def test_csv_cells_survive_landing(spark, scratch):
    # Made-up cells that break careless CSV readers.
    cells = [' pad ', '\ttab', 'a,b', '"', '""', 'say "hi", ok', 'two\nlines', 'win\r\nline', '\r', '007', 'é日本', 'NaN', 'n/a', 'null', '\\', '\\"',
             '\\N', "'", '#x', ' ', '', None]
    rows = [(a, b) for a in cells for b in cells]
    path = write_csv_export(spark.createDataFrame(rows, "id string, `odd name` string").repartition(3), os.path.join(scratch, "files"))
    out = os.path.join(scratch, "bronze")
    for _ in range(2):  # the second run replaces the first
        paths = learning.land_csv(spark, {"t": (path, ["id", "odd name"])}, out, "2025-01-02 03:04:05")
    got = spark.read.parquet(paths["t"]).collect()
    key = lambda r: tuple(x or "" for x in r)
    assert sorted((tuple(r)[:2] for r in got), key=key) == sorted(((a or None, b or None) for a, b in rows), key=key)
    assert {r.ingested_at for r in got} == {dt.datetime(2025, 1, 2, 3, 4, 5)}
    assert spark.read.parquet(f"{out}/report/rows").collect() == [("t", len(rows))]


def test_catalog_cells_are_typed_or_listed(spark):
    # Made-up listings with broken cells.
    names = ["product_id", "title", "category", "final_price", "images", "delivery_options", "breadcrumbs", "product_specifications", "more_offers"]
    good = (1, "T", "c", '"₹1,299.00"', "u1,u2", '["a "," b","a "]', '[{"name":"x"},{"url":"y"}]', '[{"specification_name":"s"}]', " [ ] ")
    bad = (2, "T", "c", "free", "u", '["a"', '{"name":"x"}', '["s"]', "[] x")
    missing = (3, None, None, None, None, None, None, None, None)
    frame = spark.createDataFrame([good, good, bad, missing], ", ".join(f"{n} {'long' if n == 'product_id' else 'string'}" for n in names))
    typed, unread = typed_catalog(frame)
    got = {r.product_id: r for r in typed.collect()}
    one = got[1]
    assert len(got) == typed.count() == 3 and float(one.final_price) == 1299 and one.image_urls == ["u1", "u2"]
    assert one.delivery_options == ["a ", " b", "a "] and one.breadcrumbs == ["x", None]
    assert [tuple(s) for s in one.specifications] == [("s", None)] and one.offers == []
    assert all(got[2][c] is None for c in ("final_price", "delivery_options", "breadcrumbs", "specifications", "offers"))
    assert tuple(got[3])[3:] == (None,) * 6
    assert {tuple(r) for r in unread.collect()} == {(2, c) for c in ["final_price", *names[5:]]}
