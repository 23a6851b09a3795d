"""Further courses for every learner, each explained by a course already taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.tables import materialized

# Digits that tell apart any two different shares of up to 10^11 learners.
_SHARE = "decimal(38,27)"


def course_similarity(baskets: DataFrame) -> DataFrame:
    """For both directions of each pair of courses with common learners: ``score``, the
    share of the learners of either who took both, and ``worse``, which sorts by it exactly.

    ``baskets(learner_id, courses)`` holds each learner's distinct courses. Pairs are counted
    where the baskets lie, so the shuffle carries one row per task and pair of the catalog."""
    each = baskets.select(F.explode("courses").alias("course_id"), "courses")
    takers = each.groupBy("course_id").agg(F.count("*").alias("n"))
    both = (each.select("course_id", F.explode(F.filter("courses", lambda c: c > F.col("course_id"))).alias("other_id"))
            .groupBy("course_id", "other_id").agg(F.count("*").alias("both")))
    shares = (both.join(takers, "course_id").join(takers.toDF("other_id", "m"), "other_id")
              .withColumn("either", F.col("n") + F.col("m") - F.col("both"))
              .select("course_id", "other_id", (F.col("both") / F.col("either")).alias("score"),
                      (-F.col("both").cast(_SHARE) / F.col("either").cast("decimal(10,0)")).alias("worse")))
    return shares.unionByName(shares.select(F.col("other_id").alias("course_id"), F.col("course_id").alias("other_id"), "score", "worse"))


def course_recommendations(activity: DataFrame, courses: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` courses that each learner hasn't taken, by their highest similarity to one
    that the learner has; ties go to the smaller id, also for the course that explains it.

    Of the courses most like a taken one, at most the learner's other courses are no news.
    So the first ``k`` plus that many hold all that can be recommended for its sake, and
    nothing grows with learners times the catalog."""
    taken = (activity.join(courses.select("course_id").distinct(), "course_id", "left_semi")
             .where("learner_id is not null").groupBy("learner_id").agg(F.collect_set("course_id").alias("courses")))
    baskets = materialized(taken, "baskets")
    alike = course_similarity(baskets).groupBy(F.col("course_id").alias("because_course_id")).agg(
        F.array_sort(F.collect_list(F.struct("worse", F.col("other_id").alias("course_id"), "score"))).alias("alike"))
    near = F.slice("alike", 1, F.size("courses") + k)
    fresh = F.slice(F.filter(near, lambda c: ~F.array_contains("courses", c["course_id"])), 1, k)
    offers = (baskets.select("learner_id", "courses", F.explode("courses").alias("because_course_id"))
              .join(alike, "because_course_id")
              .select("learner_id", "because_course_id", F.explode(fresh).alias("c"))
              .groupBy("learner_id", "c.course_id").agg(F.min(F.struct("c.worse", "because_course_id", "c.score")).alias("best")))
    first = Window.partitionBy("learner_id").orderBy("best.worse", "course_id")
    return (offers.withColumn("recommendation_rank", F.row_number().over(first)).where(F.col("recommendation_rank") <= k)
            .select("learner_id", "recommendation_rank", "course_id", "best.score", "best.because_course_id"))
