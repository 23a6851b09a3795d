"""Bronze layer: raw exports landed unchanged as text with one ingest stamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import empty_to_null
from tessera.operators.dedup import rows_per_key


def land(df: DataFrame, ingested_at) -> DataFrame:
    """Every column as text with empty text turned to null, plus ``ingested_at``."""
    stamp = ingested_at if isinstance(ingested_at, (dt.datetime, dt.date)) else dt.datetime.fromisoformat(str(ingested_at))
    return df.select(*[empty_to_null(F.col(f"`{c}`").cast("string")).alias(c) for c in df.columns],
                     F.lit(stamp).cast("timestamp").alias("ingested_at"))


def audits(learners: DataFrame, courses: DataFrame, activity: DataFrame) -> DataFrame:
    """The three landing audits: repeated enrolment ids (distinct ids on more than one
    row), courses without instructor name and activity rows without a score."""
    def blank(c):
        return F.col(c).isNull() | (F.col(c) == "")

    dup_ids = (rows_per_key(activity, "enrolment_id")
               .agg(F.count_if(F.col("_n") > 1).alias("value"))
               .select(F.lit("duplicate_enrolment_ids").alias("audit"), "value"))
    names = courses.agg(F.count_if(blank("instructor_name")).alias("value")) \
        .select(F.lit("null_instructor_names").alias("audit"), "value")
    scores = activity.agg(F.count_if(blank("assessment_score")).alias("value")) \
        .select(F.lit("null_assessment_scores").alias("audit"), "value")
    return dup_ids.unionByName(names).unionByName(scores).select("audit", F.col("value").cast("bigint"))
