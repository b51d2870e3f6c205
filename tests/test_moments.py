"""Moments from which conditions hold, arrivals of several files, and copies in wide rows (all events are made up)."""

import tempfile
from tripwire.operators.moments import first_hits, step_moments
from tripwire.sources import topic
from tripwire.sources.archive import ENVELOPE_COLUMNS, whole_clean_events


def test_steps_continue_across_buckets(spark):
    rows = [("a", 1, 5, 1, [False, True, False]), ("a", 1, 6, 2, [True, True, False]), ("a", 1, 6, 2, [True, True, False]),
            ("a", 1, 25, 3, [False, True, False]), ("a", 1, 26, 4, [False, False, True]), ("b", 1, 7, 5, [False, True, True])]
    hits = spark.createDataFrame(rows, "device_id string, cid int, ts_ms bigint, seq bigint, flags array<boolean>")
    for bucket_ms in (10, 1000):
        got = {r.device_id: [m.seq for m in r.moments] for r in step_moments(hits, 3, bucket_ms=bucket_ms).collect()}
        assert got == {"a": [2, 3, 4], "b": []}
    stored = spark.createDataFrame([("b", 1, 1), ("c", 1, 3)], "device_id string, cid int, value bigint")
    got = {r.device_id: (r.before, [m.seq for m in r.moments]) for r in step_moments(hits, 3, stored, 10).collect()}
    assert got == {"a": (0, [2, 3, 4]), "b": (1, [5]), "c": (3, [])}


def test_hits_in_a_row_count_once_and_an_event_fills_one_step(spark):
    # The first event fits both steps, in a row for each; the second step is then done by the next one.
    rows = [("a", 1, 5, 1, [True, False]), ("a", 1, 5, 1, [False, True]), ("a", 1, 6, 2, [False, True]), ("a", 1, 7, 3, [False, True]),
            ("b", 1, 5, 4, [False, True]), ("b", 1, 6, 5, [True, False]), ("b", 1, 7, 6, [True, False]), ("b", 1, 8, 7, [False, True])]
    hits = spark.createDataFrame(rows, "device_id string, cid int, ts_ms bigint, seq bigint, flags array<boolean>")
    got = {r.device_id: [m.seq for m in r.moments] for r in step_moments(hits, 2).collect()}
    assert got == {"a": [1, 2], "b": [5, 7]}


def test_only_first_hits_are_shuffled(spark):
    hits = spark.range(1000).selectExpr("'a' device_id", "1 cid", "1000 - id ts_ms", "id seq")
    found = first_hits(hits.union(hits), 2)
    assert [(m.ts_ms, m.seq) for m in found.first().moments] == [(1, 999), (2, 998)]
    assert "WindowGroupLimit" in found._jdf.queryExecution().executedPlan().toString()


def test_wide_rows_lose_copies_only(spark):
    columns = {"seq": "id % 8", "device_id": "'d'", "event_type": "'A'", "ts_ms": "1 + id % 8", "properties": "cast(null as map<string,string>)"}
    rows = spark.range(10).selectExpr(*[f"{columns.get(c, 'cast(null as string)')} {c}" for c in ENVELOPE_COLUMNS])
    got = whole_clean_events(rows)
    assert sorted((r.seq, r.properties == {}) for r in got.collect()) == [(i, True) for i in range(8)]
