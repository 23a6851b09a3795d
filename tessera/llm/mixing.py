"""Mix sources to target weights by pivotal rounding.

Every source gets a share of the wanted words. The share fixes how often its documents
are copied on average, for example 1.4 times: every document is taken once, and some
once more. Pivotal rounding picks those: it pairs two fractional documents and moves
word mass from one to the other at random until one is settled, so the source's total
stays put and every document keeps its chance. Blocks of a bounded number of documents do
this independently and hand on one unsettled document each; blocks of those do the same,
until one document per source is left, which goes to the nearer side. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 256


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], volume: float, max_repeats: int) -> DataFrame:
    """``source, rank, source_size, target`` for ``sizes(source, size, n)``.

    Sources in code point order (null last) weigh ``weights``, repeating, and share
    ``volume`` times all words. A target stops at ``max_repeats`` times its source's size
    and the excess goes to the others by weight: sorted by how soon they fill up, the
    first sources are full and the rest share what remains. The windows run over one row
    per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
            .withColumn("rank", F.row_number().over(by_name))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") - 1) % len(weights) + 1))
            .withColumn("cap", F.col("source_size") * float(max_repeats))
            .withColumn("left", F.sum("source_size").over(everything) * F.lit(volume)
                        - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(before), F.lit(0)))
            .withColumn("level", F.when(F.col("cap") * F.col("open") > F.col("left") * F.col("weight"),
                                        F.col("left") / F.col("open")))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "rank", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target")))


def mix_sources(docs: DataFrame, weights: list[int], volume: float = 1.5, max_repeats: int = 2,
                seed: int = 7) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, source, text)``.

    Returns ``doc_id, source, size, source_size, target, n, copies``: one row per distinct
    document id, source and size, with the number ``n`` of such rows and the ``copies``
    taken of them together. Null and empty texts have size 0 and are copied by the whole
    part of their source's rate only. The choice depends on ids, sizes and ``seed`` alone,
    so reruns agree.
    """
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size"))
                   .groupBy("source", "doc_id", "size").agg(F.count("*").alias("n")), "sizes")
    targets = stored(source_targets(sizes, weights, volume, max_repeats), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size") * F.col("n")).otherwise(0.0)
    units = (sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
             .withColumn("rate", rate)
             .select("rank", F.struct(
                 F.col("size").cast("double").alias("size"), _chance(seed, "doc_id", "size").alias("chance"),
                 ((F.col("rate") - F.floor("rate")) * F.col("size")).alias("mass"),
                 F.col("doc_id").cast("long").alias("id"), "n", F.floor("rate").alias("whole")).alias("unit")))
    return (_settled(units, seed).join(targets, "rank")
            .select(F.col("unit.id").alias("doc_id"), "source", F.col("unit.size").cast("long").alias("size"),
                    "source_size", "target", "unit.n", (F.col("unit.whole") + F.col("won").cast("long")).alias("copies")))


def repeated_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` with every row as often as ``mix`` takes it, columns unchanged.

    Rows that share id, source and size split their copies as evenly as their position
    in the input allows."""
    keys = [F.col("doc_id").eqNullSafe(F.col("m_id")), F.col("source").eqNullSafe(F.col("m_source")),
            word_count("text") == F.col("m_size")]
    taken = mix.select(F.col("doc_id").alias("m_id"), F.col("source").alias("m_source"),
                       F.col("size").alias("m_size"), F.col("n").alias("m_n"), F.col("copies").alias("m_copies"))
    extra = (F.monotonically_increasing_id() % F.col("m_n") < F.col("m_copies") % F.col("m_n")).cast("long")
    copies = F.floor(F.col("m_copies") / F.col("m_n")) + extra
    return (docs.join(taken, keys).withColumn("m_copy", F.explode(F.array_repeat(F.lit(1), copies.cast("int"))))
            .select(*docs.columns))


def mixed_words(mix: DataFrame) -> DataFrame:
    """One row per input row with the words taken of it, repeats counted."""
    row = F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("row")
    copies = F.floor(F.col("copies") / F.col("n")) + (F.col("row") <= F.col("copies") % F.col("n")).cast("long")
    return (mix.select("*", row)
            .select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), "source"))


def _chance(seed: int, *columns: str) -> Column:
    """A uniform number in [0, 1) that depends on the columns and the seed only."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def _settled(units: DataFrame, seed: int) -> DataFrame:
    """Settle every unit of each rank, ``rank, unit, won``: blocks first, then what they
    hand on, until each rank has one block."""
    blocks = stored(units.groupBy("rank").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")), "blocks")
    settled = stored(
        units.join(blocks, "rank")
        .groupBy("rank", F.expr("pmod(xxhash64(unit.id, unit.size), blocks)").alias("block"))
        .agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units"))
        .withColumn("state", F.aggregate(F.sequence(F.lit(0), F.size("units") - 1), _nobody(),
                                         lambda state, at: _pair(state, F.col("units")[at], at)))
        .withColumn("last", F.col("units")[F.col("state.at")]), "settled")
    if settled.groupBy("rank").count().where("count > 1").isEmpty():
        settled = settled.withColumn("last_won", F.col("state.mass") * 2 > F.col("last.size"))
    else:
        upper = settled.select("rank", F.struct(
            "last.size", _chance(seed + 2, "rank", "block").alias("chance"), F.col("state.mass").alias("mass"),
            F.col("block").alias("id"), F.lit(1).cast("long").alias("n"), F.lit(0).cast("long").alias("whole"))
            .alias("unit"))
        settled = settled.join(_settled(upper, seed + 3).select("rank", F.col("unit.id").alias("block"),
                                                                F.col("won").alias("last_won")), ["rank", "block"])
    won = F.array_contains("state.won", F.col("pos")) | ((F.col("pos") == F.col("state.at")) & F.col("last_won"))
    return (settled.select("rank", "state", "last_won", F.posexplode("units").alias("pos", "unit"))
            .select("rank", "unit", won.alias("won")))



def _nobody() -> Column:
    """No unsettled document yet, and nobody won."""
    return _state(F.lit(-1), F.lit(0.0), F.lit(0.0), F.array().cast("array<int>"))


def _state(at: Column, size: Column, mass: Column, won: Column) -> Column:
    return F.struct(at.cast("int").alias("at"), size.alias("size"), mass.alias("mass"), won.alias("won"))


def _pair(state: Column, unit: Column, at: Column) -> Column:
    """Move mass between the unsettled document and ``unit`` until one is empty or full.

    Mass moves either way with chances that leave each document's expectation unchanged.
    """
    held_room, room = state['size'] - state.mass, unit.size - unit.mass
    gain, loss = F.least(held_room, unit.mass), F.least(state.mass, room)
    both = state.mass + unit.mass
    up = unit.chance * (gain + loss) < loss
    return (F.when(up & (held_room <= unit.mass),
                   _state(at, unit.size, unit.mass - held_room, F.array_append(state.won, state["at"])))
            .when(up, _state(state["at"], state['size'], both, state.won))
            .when(state.mass <= room, _state(at, unit.size, both, state.won))
            .otherwise(_state(state["at"], state['size'], state['mass'] - room, F.array_append(state.won, at))))
