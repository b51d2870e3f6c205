"""The next event after a moment, and chains of events that keep a distance.

Both work on time buckets, so a busy key is spread over many tasks: inside a bucket
the next event is a window function, and across its end the first event of the next
filled bucket counts, found among one small row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.functions.atoms import DAY_MS
from tripwire.operators.progress import MIN_LONG
from tripwire.session import new_run_dir
from tripwire.sources.archive import write_new_version


def first_after(moments: DataFrame, events: DataFrame, keys: Sequence[str], bucket_ms: int = DAY_MS) -> DataFrame:
    """``moments`` with ``next``, the ``(ts_ms, seq)`` of the first of ``events`` after each, or null.

    Both tables have ``keys``, ``ts_ms`` and ``seq``.  An event at the very moment is not after it.
    """
    places = [*keys, "bucket"]
    rows = moments.withColumn("is_event", F.lit(0)).unionByName(events.select(*keys, "ts_ms", "seq").withColumn("is_event", F.lit(1)), allowMissingColumns=True)
    rows = rows.withColumn("bucket", F.floor(F.col("ts_ms") / bucket_ms)).withColumn("target", F.when(F.col("is_event") == 1, F.struct("ts_ms", "seq")))
    # From the end of the bucket backwards; at one moment the asking row comes before the event.
    later = Window.partitionBy(*places).orderBy(F.desc("ts_ms"), F.desc("seq"), "is_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = rows.withColumn("here", F.last("target", ignorenulls=True).over(later)).where("is_event = 0")
    beyond = Window.partitionBy(*keys).orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(*places).agg(F.min("target").alias("first")).select(*places, F.last("first", ignorenulls=True).over(beyond).alias("beyond"))
    return here.join(buckets, places).select(*moments.columns, F.coalesce("here", "beyond").alias("next"))


def spaced(events: DataFrame, keys: Sequence[str], distance_ms: int) -> DataFrame:
    """Events thinned out per key: the first, then always the next one at least ``distance_ms`` after the last kept.

    ``events`` has ``keys``, ``ts_ms`` and ``seq``.  Returns the kept ones with ``dropped``, the number
    of events between each and the next kept one (or the end).

    Every event points to the one that would be kept after it.  The kept ones are found by
    doubling: each round follows the pointers of all events found so far, and makes every
    pointer twice as long, so rounds grow with the logarithm of the longest chain.
    """
    spark, at = events.sparkSession, F.struct("ts_ms", "seq")
    saved = lambda rows: write_new_version(rows, new_run_dir(spark, "spaced-events"))
    places = [*keys, "bucket"]
    # The number of each event within its key: within its bucket, after all of the buckets before.
    order, before = Window.partitionBy(*places).orderBy("ts_ms", "seq"), Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    rows = events.select(*keys, "ts_ms", "seq").withColumn("bucket", F.floor(F.col("ts_ms") / max(distance_ms, 1)))
    totals = rows.groupBy(*places).agg(F.count("*").alias("events")).select(
        *places, F.coalesce(F.sum("events").over(before), F.lit(0)).alias("earlier"), F.sum("events").over(Window.partitionBy(*keys)).alias("total"))
    numbered = saved(rows.withColumn("number", F.row_number().over(order)).join(totals, places).select(
        *keys, "ts_ms", "seq", (F.col("number") + F.col("earlier")).alias("number"), "total"))

    # The next kept one is the first event after the last moment before the distance is over.
    asks = numbered.select(*keys, F.struct("ts_ms", "seq", "number", "total").alias("own"),
                           (F.col("ts_ms") + distance_ms).alias("ts_ms"), F.lit(MIN_LONG).alias("seq"))
    pointing = first_after(asks, numbered, keys, max(distance_ms, 1)).select(*keys, "own.*", "next")
    nodes = saved(pointing.join(numbered.select(*keys, at.alias("next"), F.col("number").alias("next_number")), [*keys, "next"], "left"))

    hops = nodes.where("next_number is not null").select(*keys, "number", "next_number")
    kept = nodes.where("number = 1").select(*keys, "number")
    while True:
        reached = kept.join(hops, [*keys, "number"]).select(*keys, F.col("next_number").alias("number"))
        longer = saved(kept.union(reached))
        if reached.isEmpty():
            break
        kept = longer
        ends = hops.select(*keys, F.col("number").alias("next_number"), F.col("next_number").alias("end"))
        hops = saved(hops.join(ends, [*keys, "next_number"]).select(*keys, "number", F.col("end").alias("next_number")))
    return nodes.join(kept, [*keys, "number"], "left_semi").select(
        *keys, "ts_ms", "seq", (F.coalesce("next_number", F.col("total") + 1) - F.col("number") - 1).alias("dropped"))
