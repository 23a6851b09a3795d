"""How likely an enrolment is to be dropped, learnt from those that have ended.

The probability is the share of dropped enrolments plus one effect for each factor known at
enrolment. Effects are fitted one after another to what the earlier ones leave open. Each is
a group's mean, drawn towards zero as far as chance alone would explain how the groups
differ: a course with many enrolments speaks for itself, a learner with one says little.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import materialized

FACTORS = ("category", "course_id", "subscription_type", "attempts", "planned_days", "learner_id")


class Risk(NamedTuple):
    enrolments: DataFrame
    errors: DataFrame


def dropout_risk(activity: DataFrame, learners: DataFrame, courses: DataFrame, cutoff: dt.date) -> Risk:
    """Probabilities for open enrolments and for those ended that began on ``cutoff`` or later.

    Only enrolments that began before ``cutoff`` and have ended are learnt from. ``dropped`` is 1
    or 0 for ended enrolments and null for open ones. ``errors`` compares the mean squared error
    over the ended ones with that of giving all of them the share learnt."""
    dropped = F.when(F.col("status") == "Dropped", 1).when(F.col("status") == "Completed", 0)
    one = lambda table, key, value: table.groupBy(key).agg(F.min(value).alias(value))
    rows = materialized(
        activity.where("enrol_date is not null and status in ('Completed', 'Dropped', 'In Progress', 'Not Started')")
        .withColumn("dropped", dropped).withColumn("planned_days", F.datediff("expected_completion_date", "enrol_date"))
        .join(one(courses, "course_id", "category"), "course_id", "left")
        .join(one(learners, "learner_id", "subscription_type"), "learner_id", "left")
        .select("enrolment_id", "enrol_date", "dropped", *FACTORS), "enrolments")
    past = F.col("dropped").isNotNull() & (F.col("enrol_date") < F.lit(cutoff))
    known = rows.where(past)
    base = known.agg(F.avg("dropped")).first()[0]
    base = 0.5 if base is None else base
    known = known.withColumn("open", F.col("dropped") - F.lit(base))
    scored = rows.where(~past).withColumn("risk", F.lit(base))
    for factor in FACTORS:
        effects = _effects(known, factor)
        if effects is not None:
            same = F.col(factor).eqNullSafe(F.col("group"))
            effect = F.coalesce("effect", F.lit(0.0))
            known = known.join(effects, same, "left").withColumn("open", F.col("open") - effect).drop("group", "effect")
            scored = scored.join(effects, same, "left").withColumn("risk", F.col("risk") + effect).drop("group", "effect")
    probability = F.greatest(F.least("risk", F.lit(1.0)), F.lit(0.0))
    found = scored.select("enrolment_id", "learner_id", "course_id", "enrol_date", F.col("dropped").cast("int"),
                          F.round(probability, 9).alias("dropout_probability"))
    off = lambda guess: F.avg((guess - F.col("dropped")) ** 2)
    return Risk(found, found.where("dropped is not null").agg(
        F.count("*").alias("ended"), off(F.col("dropout_probability")).alias("model_error"), off(F.lit(base)).alias("base_error")))


def _effects(known: DataFrame, factor: str) -> DataFrame | None:
    """The effect of every value of ``factor``; None if its groups differ by chance only."""
    groups = materialized(known.groupBy(F.col(factor).alias("group")).agg(
        F.count("*").alias("n"), F.sum("open").alias("total"), F.sum(F.col("open") ** 2).alias("squares")), "groups")
    s = groups.agg(F.count("*").alias("groups"), F.sum("n").alias("n"), F.sum(F.col("n") ** 2).alias("n2"),
                   F.sum(F.col("total") ** 2 / F.col("n")).alias("between"), F.sum("squares").alias("squares")).first()
    if not s.groups or s.groups < 2 or s.n <= s.groups:
        return None
    within = (s.squares - s.between) / (s.n - s.groups)  # variance inside groups
    across = (s.between - s.groups * within) / (s.n - s.n2 / s.n)  # variance of the groups' true means
    if across <= 0:
        return None
    return groups.select("group", (F.col("total") / (F.col("n") + F.lit(within / across))).alias("effect"))
