"""The moments from which a device's lasting conditions hold.

A count without a trailing period never falls, and a step that was reached stays reached.
So whether such a condition holds at a trigger is decided by one moment per device and
condition, and no trigger has to meet the device's events.  A moment is ``(ts_ms, seq)``.

Both functions return ``device_id``, ``cid``, ``before`` and ``moments``: the value that a
stored result gave (0 without one), and when it rose by 1, 2, ... after that.  Copies of an
event have the same moment and change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.functions.atoms import DAY_MS

MIN_LONG = -(1 << 63)
MOMENTS = "array<struct<ts_ms:bigint,seq:bigint>>"
_KEYS = ["device_id", "cid"]


def _moment() -> Column:
    return F.struct("ts_ms", "seq")


def _none() -> Column:
    return F.array().cast(MOMENTS)


def first_hits(hits: DataFrame, most: int, start: DataFrame | None = None) -> DataFrame:
    """The first ``most`` hits of each device and condition.

    Ranks up to a limit are cut before the shuffle too, so a busy device sends only a few hits from each task.
    ``start`` (device_id, cid, value) holds stored counts of hits that are not among ``hits``.
    """
    place = F.dense_rank().over(Window.partitionBy(*_KEYS).orderBy("ts_ms", "seq"))
    found = (hits.select(*_KEYS, "ts_ms", "seq", place.alias("place")).where(F.col("place") <= most)
             .groupBy(*_KEYS).agg(F.sort_array(F.collect_set(_moment())).alias("moments")))
    if start is None:
        return found.select(*_KEYS, F.lit(0).cast("bigint").alias("before"), "moments")
    return found.join(start.select(*_KEYS, "value"), _KEYS, "full").select(
        *_KEYS, F.coalesce("value", F.lit(0)).cast("bigint").alias("before"), F.coalesce("moments", _none()).alias("moments"))


def step_moments(hits: DataFrame, n_max: int, start: DataFrame | None = None, bucket_ms: int = 7 * DAY_MS) -> DataFrame:
    """When each device reached each step of its sequences.

    ``hits`` has device_id, cid, ts_ms, seq and a flag per step; ``start`` (device_id, cid, value) steps reached
    before them.  A device's time is cut into buckets, so a busy one is spread over many tasks.  A bucket says for
    each step that it may start from when the following ones were reached; buckets are then followed in order.
    """
    places, n_max = [*_KEYS, "bucket"], max(n_max, 1)
    rows = hits.select(*_KEYS, F.floor(F.col("ts_ms") / F.lit(bucket_ms)).alias("bucket"), "ts_ms", "seq", "flags")
    together = Window.partitionBy(*places)
    # Of hits in a row that fit the same single step, only the first can be a moment.  An event's later
    # steps come first, so that its earlier ones part it from the next event.
    order = together.orderBy("ts_ms", "seq", "flags")
    single = F.size(F.array_remove("flags", False)) == 1
    rows = rows.select("*", F.row_number().over(order).alias("number"), F.lag("flags").over(order).alias("last")).where(
        ~(single & F.col("flags").eqNullSafe(F.col("last")))).drop("last")

    def reached(first: int, step: int) -> Column:
        """The moment of a row that can be ``step``, if the bucket's first step is ``first``."""
        fits = F.coalesce(F.get("flags", F.lit(step)), F.lit(False))
        return F.when(fits if step == first else fits & (_moment() > F.col(f"at{first}_{step - 1}")), _moment())

    for length in range(n_max):
        rows = rows.select("*", *[F.min(reached(s, s + length)).over(together).alias(f"at{s}_{s + length}") for s in range(n_max - length)])
    ways = rows.where("number = 1").select(*places, F.array(*[
        F.array_compact(F.array(*[F.col(f"at{s}_{i}") for i in range(s, n_max)])) for s in range(n_max)]).alias("ways"))
    found = ways.groupBy(*_KEYS).agg(F.sort_array(F.collect_list(F.struct("bucket", "ways"))).alias("buckets"))
    before = F.lit(0).cast("bigint")
    if start is not None:
        found = found.join(start.select(*_KEYS, "value"), _KEYS, "full")
        before = F.coalesce("value", F.lit(0)).cast("bigint")
    found = found.select(*_KEYS, before.alias("before"), "buckets")
    follow = lambda done, b: F.concat(done, F.coalesce(F.get(b["ways"], (F.col("before") + F.size(done)).cast("int")), _none()))
    return found.select(*_KEYS, "before", F.coalesce(F.aggregate("buckets", _none(), follow), _none()).alias("moments"))


def holds_since(least: Column) -> Column:
    """The moment from which the value is ``least`` or more: long ago if a stored result says so, null if never."""
    always = F.struct(F.lit(MIN_LONG).alias("ts_ms"), F.lit(MIN_LONG).alias("seq"))
    return F.when(F.col("before") >= least, always).otherwise(F.get("moments", (least - F.col("before") - 1).cast("int")))
