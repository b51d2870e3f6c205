"""Event patterns beyond ordered steps: exact gaps, forbidden events, repeats in a row, time limits.

A pattern is completed by an event B of its type ``last`` and looks at what the same
device did before B, in ``(ts_ms, seq)`` order.  All patterns together need two
things of an event's past: the types of the few events directly before it, and the
latest earlier event of some types.

Events are shuffled once, by device and time bucket, so a busy device is spread over
many tasks.  Within a bucket both are window functions.  Across its border a bucket
gets a summary of what came before: the last few events and the latest of each type,
folded from one small row per earlier bucket.  So neither the bucket width nor a
quiet stretch between events changes an answer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.functions.atoms import DAY_MS

_KEYS = ["device_id", "bucket"]


@dataclass(frozen=True)
class Past:
    """What came before an event: ``previous(n)`` is the type of the n-th event before it,
    ``latest(type)`` the ``(ts_ms, seq)`` of the latest earlier event of a type; null if there is none."""

    previous: Callable[[int], Column]
    latest: Callable[[str], Column]


@dataclass(frozen=True)
class ExactGap:
    """``last`` with exactly ``between`` events of any type between it and a ``first``."""

    name: str
    first: str
    last: str
    between: int

    reach = property(lambda self: self.between + 1)
    types = ()

    def holds(self, past: Past) -> Column:
        return past.previous(self.between + 1) == self.first


@dataclass(frozen=True)
class Without:
    """``last`` after a ``first``, with no ``forbidden`` event between the two."""

    name: str
    first: str
    last: str
    forbidden: str

    reach = 0
    types = property(lambda self: (self.first, self.forbidden))

    def holds(self, past: Past) -> Column:
        # The latest first has the fewest events between; the two types may be one.
        return past.latest(self.first).isNotNull() & ~F.coalesce(past.latest(self.forbidden) > past.latest(self.first), F.lit(False))


@dataclass(frozen=True)
class Repeat:
    """``last`` with ``times`` events of type ``repeated`` directly before it."""

    name: str
    repeated: str
    last: str
    times: int

    reach = property(lambda self: self.times)
    types = ()

    def holds(self, past: Past) -> Column:
        return reduce(lambda a, b: a & b, [past.previous(n) == self.repeated for n in range(1, self.times + 1)])


@dataclass(frozen=True)
class Within:
    """``last`` at most ``limit_ms`` after a ``first``."""

    name: str
    first: str
    last: str
    limit_ms: int

    reach = 0
    types = property(lambda self: (self.first,))

    def holds(self, past: Past) -> Column:
        return F.col("ts_ms") - past.latest(self.first)["ts_ms"] <= self.limit_ms


Pattern = ExactGap | Without | Repeat | Within


def find_patterns(events: DataFrame, patterns: Sequence[Pattern], bucket_ms: int = DAY_MS) -> DataFrame:
    """Every event that completes a pattern: ``pattern``, ``device_id``, ``ts_ms``, ``seq``.

    ``events`` has ``seq``, ``device_id``, ``ts_ms`` and ``event_type``; rows that share a seq
    are copies and count once.  An event gives one row per pattern however many earlier events
    fit.  ``bucket_ms`` is the width of a time bucket: smaller ones split a busy device further.
    """
    reach = max([p.reach for p in patterns], default=0)
    types = sorted({t for p in patterns for t in p.types})
    rows = (events.select("device_id", "seq", "ts_ms", "event_type", F.floor(F.col("ts_ms") / bucket_ms).alias("bucket"))
            .repartition(*_KEYS).dropDuplicates([*_KEYS, "seq"]))
    at = F.struct("ts_ms", "seq")
    of_type = lambda t: F.when(F.col("event_type") == t, at)

    # The last ``reach`` events, latest first, and the latest event of each type: per bucket, then of all earlier ones.
    # Each bucket with events adds at least one, so ``reach`` buckets back are enough for the former.
    place = F.row_number().over(Window.partitionBy(*_KEYS).orderBy(F.desc("ts_ms"), F.desc("seq")))
    newest = F.collect_list(F.when(F.col("place") <= max(reach, 1), F.struct("ts_ms", "seq", "event_type")))
    summary = rows.withColumn("place", place).groupBy(*_KEYS).agg(
        newest.alias("tail"), *[F.max(of_type(t)).alias(f"latest{i}") for i, t in enumerate(types)])
    by_bucket = Window.partitionBy("device_id").orderBy("bucket")
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    before = summary.select(
        *_KEYS, F.sort_array(F.flatten(F.collect_list("tail").over(by_bucket.rowsBetween(-max(reach, 1), -1))), asc=False).alias("tail"),
        *[F.max(f"latest{i}").over(earlier).alias(f"before{i}") for i in range(len(types))])

    order = Window.partitionBy(*_KEYS).orderBy("ts_ms", "seq")
    so_far = order.rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.select("*", F.row_number().over(order).alias("number"), *[F.lag("event_type", n).over(order).alias(f"back{n}") for n in range(1, reach + 1)],
                       *[F.max(of_type(t)).over(so_far).alias(f"here{i}") for i, t in enumerate(types)])
    ends = sorted({p.last for p in patterns})
    seen = seen.where(F.col("event_type").isin(ends)).join(before, _KEYS)
    # The n-th event before row r of a bucket is in the bucket if n < r, else the (n - r + 1)-th last before it.
    past = Past(lambda n: F.when(F.col("number") > n, F.col(f"back{n}")).otherwise(F.get("tail", F.lit(n) - F.col("number"))["event_type"]),
                lambda t: F.coalesce(f"here{types.index(t)}", f"before{types.index(t)}"))
    found = F.array_compact(F.array(*[F.when((F.col("event_type") == p.last) & p.holds(past), p.name) for p in patterns]))
    return seen.select(F.explode(found).alias("pattern"), "device_id", "ts_ms", "seq")
