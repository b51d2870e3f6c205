"""Prepare a training corpus from raw documents.

Each stage takes the documents that the one before kept and decides on all of
them: poor texts go, then texts in no known language, then near-duplicates;
sources are brought to their target weights, and texts are cut into pieces.
Every stage's result is written before the next one starts, so a lost executor
or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwire.llm import language, minhash_dedup, mixing, pieces, quality
from tripwire.llm.queries import piece_model
from tripwire.llm.samples import in_fold
from tripwire.llm.storage import saved


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from ``labels``, less the held-out fold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~in_fold("doc_id", 5, 0))
    return quality.accepted(docs, quality.train(docs, labels))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in one of the languages that the corpus names."""
    return language.accepted(docs, language.train(docs.where(~in_fold("doc_id", 3, 1))))


def without_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return minhash_dedup.deduplicated(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for, each at least once."""
    return mixing.mixed(docs)


def in_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as piece ids."""
    return pieces.segment(docs, piece_model())


STAGES = [
    ("quality classifier", good_texts),
    ("language ID", known_languages),
    ("MinHash near-dedup", without_duplicates),
    ("source mixing", mixed_sources),
    ("pieces", in_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = saved(stage(spark, docs, sf_dir), f"corpus-stage-{number}")
    return docs
