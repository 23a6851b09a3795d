"""Find licence notices in documents.

Texts and the known wordings become five-word shingles of lower-case letters and digits; a
shorter wording is one shingle of its own length. Every shingle of a text is looked up
among those of all wordings, which are broadcast, so no notice is missed by chance and only
hits are shuffled. Hits that put the start of a wording at about the same place belong to
one passage, and the share of the wording's shingles in it decides. Wordings of different
licences and versions are much alike, so words count for one wording only, the one that
covers most of them, and the numbers that name a version must be there.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.license_catalogue import wordings

WORDS = 5
NOTICE = 100  # words; a longer wording is a full text, which names its version in the title
TITLE = 12


def find_licenses(docs: DataFrame, notices: Iterable[tuple[str, str]] | None = None, share: float = 0.8) -> DataFrame:
    """``doc_id, license, containment`` for every licence that a row of ``docs(doc_id, text)`` states.

    ``notices`` are pairs of a licence and a wording. ``containment`` is the share of a
    wording's shingles found in one passage, the highest of the licence; only values of at
    least ``share`` count. Null and empty texts match nothing; repeated rows match each on
    their own.
    """
    known = [(i, license, re.findall(r"[^\W_]+", text.lower())) for i, (license, text) in enumerate(notices or wordings())]
    short = {len(words): set() for _, _, words in known if 0 < len(words) < WORDS}
    for _, _, words in known:
        if len(words) in short:
            short[len(words)].add(words[-1])
    plain = F.trim(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    runs = lambda words: F.concat(_shingles(words, WORDS), *(
        F.when(F.arrays_overlap(words, F.array(*map(F.lit, sorted(last)))), _shingles(words, size)).otherwise(_none())
        for size, last in short.items()))
    hits = (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
            .select("doc_id", "row", F.inline(F.transform(F.array(F.split(plain, " ")), runs)[0]))
            .join(F.broadcast(_catalogue(docs, known)), "shingle").repartition("row"))
    return _best(_passages(hits, share))


def _catalogue(docs: DataFrame, known: list[tuple[int, str, list[str]]]) -> DataFrame:
    """One row per shingle of each wording, with its place there."""
    rows = [(i, license, words, min(len(words), WORDS), [
        at for at, word in enumerate(words[:TITLE if len(words) > NOTICE else NOTICE], 1) if word.isnumeric()])
            for i, license, words in known if words]
    table = docs.sparkSession.createDataFrame(rows, "wording int, license string, words array<string>, size int, numbers array<int>")
    of_size = F.coalesce(*(F.when(F.col("size") == n, _shingles(F.col("words"), n)) for n in range(1, WORDS + 1)))
    return (table.withColumn("runs", of_size)
            .select("wording", "license", "size", "numbers", F.size("words").alias("length"),
                    F.size(F.array_distinct("runs.shingle")).alias("shingles"), F.inline("runs"))
            .withColumnRenamed("at", "place"))


def _shingles(words: Column, size: int) -> Column:
    """Place and hash of every run of ``size`` words."""
    return F.when(F.size(words) >= size, F.transform(F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.slice(words, i, size)).alias("shingle")))).otherwise(_none())


def _none() -> Column:
    """No runs."""
    return F.array().cast("array<struct<at:int,shingle:bigint>>")


def _passages(hits: DataFrame, share: float) -> DataFrame:
    """Wordings found in a passage of a row, with the words that they cover."""
    start = F.col("at") - F.col("place")
    order = Window.partitionBy("row", "wording").orderBy("start")
    apart = F.col("start") - F.lag("start").over(order) > F.col("length") / 2
    spread = lambda places: F.array_distinct(F.flatten(F.transform(places, lambda a: F.sequence(a, a + F.col("size") - 1))))
    return (hits.withColumn("start", start).withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
            .withColumn("passage", F.sum("apart").over(order))
            .groupBy("row", "wording", "passage")
            .agg(*(F.first(c).alias(c) for c in ("doc_id", "license", "size", "numbers", "shingles")),
                 F.size(F.collect_set("shingle")).alias("found"),
                 F.collect_set("at").alias("at"), F.collect_set("place").alias("place"))
            .withColumn("containment", F.col("found") / F.col("shingles")).where(F.col("containment") >= share)
            .where(F.size(F.array_except("numbers", spread(F.col("place")))) == 0)
            .withColumn("covered", spread(F.col("at"))))


def _best(passages: DataFrame) -> DataFrame:
    """Take wordings by the words they cover, unless half of those are taken already."""
    fit = F.struct((-F.size("covered")).alias("few"), (-F.col("containment")).alias("low"), "wording", "license", "containment", "covered")
    start = F.struct(F.array().cast("array<int>").alias("taken"),
                     F.array().cast("array<struct<license:string,containment:double>>").alias("best"))

    def take(so_far: Column, fit: Column) -> Column:
        free = 2 * F.size(F.array_intersect(fit["covered"], so_far["taken"])) < F.size(fit["covered"])
        return F.when(free, F.struct(
            F.array_union(so_far["taken"], fit["covered"]).alias("taken"),
            F.concat(so_far["best"], F.array(F.struct(fit["license"].alias("license"), fit["containment"].alias("containment")))).alias("best"),
        )).otherwise(so_far)

    return (passages.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(fit)).alias("fits"))
            .select("row", "doc_id", F.inline(F.aggregate("fits", start, take)["best"]))
            .groupBy("row", "license").agg(F.first("doc_id").alias("doc_id"), F.max("containment").alias("containment"))
            .select("doc_id", "license", "containment"))
