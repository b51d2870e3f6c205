"""Column expressions for atoms: type and property matching, time ranges, keys.

An *atom* is an event type, a map of required properties, and an inclusive
time range.  Everything here builds Catalyst expressions, so matching runs in
the JVM next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest bigint; stored rules write it as an open range end.
OPEN_END_SENTINEL = 9223372036854775807
# Stand-in for "no trailing period" in arithmetic on times: far beyond any
# event time, small enough that ts_ms + NO_TRAILING never overflows.
NO_TRAILING = 4_000_000_000_000_000_000
# Default trailing period for trailing reports: three days.
DEFAULT_TRAILING_MS = 259_200_000
DAY_MS = 86_400_000

PROPS_TYPE = T.MapType(T.StringType(), T.StringType())


def open_start(start: Column) -> Column:
    """Range start with the open sentinels (-1, 0, null) turned into null."""
    return F.when(start.isNull() | start.isin(-1, 0), F.lit(None).cast("bigint")).otherwise(start)


def open_end(end: Column) -> Column:
    """Range end with the open sentinels (-1, max bigint, null) turned into null."""
    return F.when(end.isNull() | end.isin(-1, OPEN_END_SENTINEL),
                  F.lit(None).cast("bigint")).otherwise(end)


def start_or_zero(start: Column) -> Column:
    """Range start as stored conditions key it: -1 and null read as 0."""
    return F.when(start.isNull() | (start == -1), F.lit(0).cast("bigint")).otherwise(start)


def in_range(ts: Column, start: Column, end: Column) -> Column:
    """Inclusive range test on normalised bounds (null bound = open)."""
    return (start.isNull() | (ts >= start)) & (end.isNull() | (ts <= end))


def props_match(event_props: Column, required: Column, max_keys: int | None = None) -> Column:
    """Every required key is present in the event with an equal value.

    Comparison is exact (case, white space, Unicode as stored); a null event
    map has no properties; an empty requirement passes.  With ``max_keys``
    (the most keys any requirement has) the test is unrolled into plain map
    lookups, which stay in generated code; without it a higher-order
    ``forall`` handles any size.
    """
    req = F.coalesce(required, F.create_map().cast(PROPS_TYPE))
    if max_keys is not None:
        keys, vals = F.map_keys(req), F.map_values(req)
        test = F.size(req) <= F.lit(max_keys)
        for i in range(max_keys):
            k = F.get(keys, i)
            test = test & (k.isNull() | F.coalesce(event_props[k] == F.get(vals, i), F.lit(False)))
        return test
    return F.forall(
        F.map_entries(req),
        lambda kv: F.coalesce(event_props[kv["key"]] == kv["value"], F.lit(False)),
    )


def atom_text(event_type: Column, props: Column) -> Column:
    """Readable atom identity: ``type{k=v,k=v}`` with keys in binary order."""
    entries = F.array_sort(F.map_entries(F.coalesce(props, F.create_map().cast(PROPS_TYPE))))
    body = F.array_join(
        F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit("")))),
        ",",
    )
    return F.concat(F.coalesce(event_type, F.lit("")), F.lit("{"), body, F.lit("}"))


def sorted_entries(props: Column) -> Column:
    """Properties as a sorted array of (key, value): an orderable, groupable identity."""
    return F.array_sort(F.map_entries(F.coalesce(props, F.create_map().cast(PROPS_TYPE))))


def utc_day(ts_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(ts_ms / F.lit(DAY_MS)).cast("int"))


def bucket_of(ts_ms: Column, width_ms: Column) -> Column:
    """Time bucket number for splitting one device's timeline into tasks."""
    return F.floor(ts_ms / width_ms).cast("bigint")
