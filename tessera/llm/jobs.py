"""Corpus queries: each applies one operator, with its production settings, to the
tables under ``root`` and derives the digest columns it returns."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.embedding_dedup import near_duplicate_vectors
from tessera.llm.item_search import best_documents
from tessera.llm.jaccard_join import similar_documents
from tessera.llm.language_model import language_model_scores
from tessera.llm.licenses import find_licenses
from tessera.llm.main_text import main_text
from tessera.llm.mixing import mix_sources, mixed_words
from tessera.llm.nearest import top_inner_products
from tessera.llm.passages import remove_repeated_passages
from tessera.llm.pieces import encoded_pieces
from tessera.llm.toxicity import toxicity_scores
from tessera.sources.tables import read_source

SOURCE_WEIGHTS = [5, 2, 1]


def default_model() -> str:
    """The merge vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document."""
    return mixed_words(mix_sources(read_source(spark, root, "documents"), SOURCE_WEIGHTS))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices found in documents."""
    return find_licenses(read_source(spark, root, "documents", ["doc_id", "text"]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all web pages."""
    return main_text(read_source(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Documents without passages of 35 words or more that recur; the kept text as a digest."""
    return (remove_repeated_passages(read_source(spark, root, "documents", ["doc_id", "text"]))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word phrases."""
    return similar_documents(read_source(spark, root, "documents", ["doc_id", "text"]))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language model scores of all documents; one in five is held out from training."""
    return language_model_scores(read_source(spark, root, "documents", ["doc_id", "text"]), id_remainder(5) == 1)


def toxic_texts(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents; one labelled document in three is held out."""
    return toxicity_scores(read_source(spark, root, "documents", ["doc_id", "text"]),
                           read_source(spark, root, "labels", ["doc_id", "toxic"]), id_remainder(3) == 1).drop("text")


def id_remainder(divisor: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    return top_inner_products(read_source(spark, root, "embeddings"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of embeddings."""
    return near_duplicate_vectors(read_source(spark, root, "embeddings"))


def piece_digests(spark: SparkSession, root: str) -> DataFrame:
    """Documents encoded to piece ids and decoded again, both as digests."""
    return encoded_pieces(read_source(spark, root, "documents", ["doc_id", "text"]), default_model()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def item_matches(spark: SparkSession, root: str) -> DataFrame:
    """The twenty best documents for every benchmark item."""
    return best_documents(read_source(spark, root, "documents", ["doc_id", "text"]),
                          read_source(spark, root, "benchmark", ["item_id", "text"]))
