"""Intermediate tables in the shared checkpoint folder, and size-checked joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.session import new_run_dir

#: A side of a join is broadcast only after it was counted and found to have at most this many rows of a few numbers.
BROADCAST_ROWS = 2_000_000


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_ids(df: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``ids`` (a saved table of that column).

    The ids are counted first: up to ``BROADCAST_ROWS`` they are broadcast and
    ``df`` stays where it is, beyond that both sides are shuffled.
    """
    side = F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
    return df.join(side, column, "left_semi")
