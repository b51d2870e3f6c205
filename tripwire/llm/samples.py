"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(column: str, folds: int) -> Column:
    """The fold of an id: crc32 of its text form, modulo ``folds``; null for a null id."""
    return F.crc32(F.col(column).cast("string")) % folds


def in_fold(column: str, folds: int, number: int) -> Column:
    return F.coalesce(fold(column, folds) == number, F.lit(False))


def bounded(rows: DataFrame, column: str, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by the hash of ``column`` alone, so the same every time."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(column, F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most about ``most`` documents ``(doc_id, text, label)`` that ``labels`` marks.

    A document with several marks gets the commoner one, and is left out on a tie.
    Null marks and ids are ignored.  Only the chosen ids are sent to the documents.
    """
    marks = labels.where(f"doc_id is not null and {label} is not null").groupBy("doc_id").agg(F.avg(F.col(label).cast("double")).alias("label"))
    marks = bounded(marks.where("label != 0.5").withColumn("label", (F.col("label") > 0.5).cast("int")), "doc_id", most)
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(marks), "doc_id")
