"""Hits with trailing periods are shuffled to a second bucket only if a trigger there can reach them (all events are made up)."""

from tripwire.functions.atoms import DAY_MS
from tripwire.operators import progress

HOUR = DAY_MS // 24


def test_counts_shuffle_a_hit_to_the_buckets_it_reaches(spark, monkeypatch):
    shuffled = []
    once = progress._shuffle_once
    monkeypatch.setattr(progress, "_shuffle_once", lambda rows, *a, **b: shuffled.append(rows.where("kind != 1").count()) or once(rows, *a, **b))
    # Two hours back: a hit at noon ends on its day, one at 23:00 reaches the next.
    hits = spark.createDataFrame([("d", 1, 12 * HOUR, 1, 2 * HOUR), ("d", 1, 23 * HOUR, 2, 2 * HOUR), ("d", 1, 23 * HOUR, 2, 2 * HOUR)],
                                 "device_id string, cid int, ts_ms bigint, seq bigint, trail bigint")
    times = [12 * HOUR, 14 * HOUR, 14 * HOUR + 1, 24 * HOUR, 25 * HOUR, 25 * HOUR + 1]
    probes = spark.createDataFrame([("d", 1, t, 10 + i, 2 * HOUR, "r") for i, t in enumerate(times)],
                                   "device_id string, cid int, ts_ms bigint, seq bigint, trail bigint, rule_id string")
    got = {r.ts_ms: r.cnt for r in progress.running_counts(hits, probes, ["rule_id"], lasting=False).collect()}
    assert [got[t] for t in times] == [1, 1, 0, 1, 1, 0]
    assert shuffled == [5]


def test_sequences_shuffle_a_hit_to_the_buckets_it_reaches(spark):
    hits = spark.createDataFrame([("d", 1, 12 * HOUR, 1, [True], [2 * HOUR], 1, False, DAY_MS), ("d", 1, 22 * HOUR, 2, [True], [2 * HOUR], 1, False, DAY_MS)],
                                 "device_id string, cid int, ts_ms bigint, seq bigint, flags array<boolean>, trails array<bigint>, n int, fixed boolean, width_ms bigint")
    assert sorted((r.seq, r.bucket) for r in progress._seq_rows(hits, None, DAY_MS).collect()) == [(1, 0), (2, 0), (2, 1)]
