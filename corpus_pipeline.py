"""From raw documents to encoded training text, one Spark job after another.

Toxic documents go, one document of each group of near copies stays, passages that recur
are cut, sources are mixed to their target weights, and what is left is encoded. Every
stage works on all that its predecessor kept; its output is written as Parquet in the
shared folder and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.jaccard_join import similar_documents
from tessera.llm.jobs import SOURCE_WEIGHTS, default_model
from tessera.llm.mixing import mix_sources, repeated_documents
from tessera.llm.passages import remove_repeated_passages
from tessera.llm.pieces import encoded_pieces
from tessera.llm.scratch import stored
from tessera.llm.toxicity import toxicity_scores
from tessera.sources.tables import read_source


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score stays under the threshold."""
    labels = read_source(spark, sf_dir, "labels", ["doc_id", "toxic"])
    return toxicity_scores(docs, labels, F.lit(False)).where("predicted = 0").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word phrases."""
    kept = similar_documents(docs, words=5, percent=80).where("kept").select(F.col("row").alias("near_copy_row")).distinct()
    return (docs.withColumn("near_copy_row", F.xxhash64("doc_id", "text")).join(kept, "near_copy_row", "left_semi")
            .dropDuplicates(["near_copy_row"]).select(*docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that recur; other documents keep their layout."""
    return (remove_repeated_passages(docs, keep_layout=True)
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of words."""
    return repeated_documents(docs, mix_sources(docs, SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the piece ids of every text and the text that they decode to."""
    return encoded_pieces(docs, default_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir`` and return the last one's rows."""
    docs = read_source(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
