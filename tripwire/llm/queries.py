"""Corpus jobs over a folder of tables, each ``job(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.llm import (
    language, lexical_search, minhash_dedup, mixing, page_text, pieces, quality, quality_rules, toxicity, vector_dedup, vector_search, warc, whitening,
)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def piece_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A SentencePiece model from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, from its text."""
    return language.languages(_table(spark, base_dir, "documents"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back, with repeated payloads stored once."""
    return warc.page_records(_table(spark, base_dir, "pages"))


def vector_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors within each label, from a cosine of 0.93 on."""
    return vector_dedup.near_vectors(_table(spark, base_dir, "embeddings"), 0.93)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document."""
    return quality.quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: runs of four words, at least 80% in common."""
    return minhash_dedup.near_duplicates(_table(spark, base_dir, "documents"), shingle_words=4, percent=80)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each document is read to bring the sources to their target weights."""
    return mixing.plan(_table(spark, base_dir, "documents"))


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """A sampled, reproducible segmentation of every document into pieces."""
    return pieces.segment(_table(spark, base_dir, "documents"), piece_model())


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    return page_text.page_texts(_table(spark, base_dir, "pages"))


def vector_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every 50th vector, its five best matches among all others by inner product."""
    return vector_search.top_k(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is repeated, and whether it passes the rules on that."""
    return quality_rules.rules(_table(spark, base_dir, "documents"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first four whitened components of every vector."""
    return whitening.whitened(_table(spark, base_dir, "embeddings"), components=4, scale=256)


def item_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every benchmark item, the ten documents that match its words best."""
    return lexical_search.ranked(_table(spark, base_dir, "benchmark"), _table(spark, base_dir, "documents"), k=10)
