"""Ordered pairs of event types per device, and whether a goal event followed them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.functions.atoms import DAY_MS


def type_pairs(events: DataFrame, goal: str, bucket_ms: int = DAY_MS) -> DataFrame:
    """Per pair of event types: ``devices`` that did the first and later the second, and
    how many of them ``reached`` an event of type ``goal`` after two such events.

    ``events`` has ``device_id``, ``event_type``, ``ts_ms`` and ``seq``; copies change nothing.
    A device did a pair if its earliest event of the first type lies before its latest
    of the second.  It reached the goal if that also holds for the latest one before its
    last goal event.  So three moments per device and type decide every pair, and a busy
    device's events are reduced to them before they are shuffled.  Only events in the
    time bucket of a device's last goal event are compared with it one by one.
    """
    at, bucket = F.struct("ts_ms", "seq"), F.floor(F.col("ts_ms") / bucket_ms)
    events = events.select("device_id", "event_type", at.alias("at"), bucket.alias("bucket"))
    goals = events.where(F.col("event_type") == goal).groupBy("device_id").agg(F.max("at").alias("goal"), F.max("bucket").alias("goal_bucket"))
    spans = events.groupBy("device_id", "event_type", "bucket").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    types = spans.join(goals, "device_id", "left").groupBy("device_id", "event_type").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max(F.when(F.col("bucket") < F.col("goal_bucket"), F.col("last"))).alias("earlier"))
    same_bucket = (events.join(goals.withColumnRenamed("goal_bucket", "bucket"), ["device_id", "bucket"]).where(F.col("at") < F.col("goal"))
                   .groupBy("device_id", "event_type").agg(F.max("at").alias("same_bucket")))
    types = types.join(same_bucket, ["device_id", "event_type"], "left").select(
        "device_id", F.struct("event_type", "first", "last", F.coalesce("same_bucket", "earlier").alias("before_goal")).alias("type"))
    # One entry per event type, however many events a device has.
    done = (types.groupBy("device_id").agg(F.collect_list("type").alias("types"))
            .select("types", F.explode("types").alias("a")).select("a", F.explode("types").alias("b"))
            .where(F.col("a.first") < F.col("b.last")))
    return done.groupBy(F.col("a.event_type").alias("first_type"), F.col("b.event_type").alias("second_type")).agg(
        F.count("*").alias("devices"), F.count_if(F.col("a.first") < F.col("b.before_goal")).alias("reached"))
