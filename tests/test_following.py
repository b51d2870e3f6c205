"""Next events and spaced chains against plain loops."""

import random

import pytest

from tripwire.operators.following import first_after, spaced
from tripwire.plans.campaigns import campaign_conversion, conversions

from tests.test_rules_small import EVENT_SCHEMA, PROFILE_SCHEMA, RULE_SCHEMA, rule

ROWS = "rule_id string, device_id string, ts_ms bigint, seq bigint"


def _matches(count, last, seed=1):
    rng = random.Random(seed)
    # Made-up matches: one busy device, equal times, and pauses of several buckets.
    return [(rng.choice(["r1", "r2"]), rng.choice(["busy", "busy", "d1", "d2"]), rng.choice([rng.randrange(last), rng.randrange(20)]), i) for i in range(count)]


@pytest.mark.parametrize("distance", [1, 10, 1000])
def test_spaced_equals_a_loop(spark, distance):
    rows, want = _matches(260, 400), []
    for key in {r[:2] for r in rows}:
        kept = []
        for ts, seq in sorted((r[2], r[3]) for r in rows if r[:2] == key):
            if not kept or ts >= kept[-1][0] + distance:
                kept.append([ts, seq, 0])
            else:
                kept[-1][2] += 1
        want += [(*key, *k) for k in kept]
    got = spaced(spark.createDataFrame(rows, ROWS), ["rule_id", "device_id"], distance)
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("bucket", [3, 10 ** 6])
def test_first_after_equals_a_loop(spark, bucket):
    asks, events = _matches(80, 200, 2), _matches(60, 300, 3) + [("r1", "busy", 7, 500), ("r1", "busy", 7, 501)]
    asks += [("r1", "busy", 7, 500)]
    got = first_after(spark.createDataFrame(asks, ROWS), spark.createDataFrame(events, ROWS), ["device_id"], bucket).collect()
    want = [(*a, min(((e[2], e[3]) for e in events if e[1] == a[1] and e[2:] > a[2:]), default=None)) for a in asks]
    assert sorted([(*r[:4], r.next and tuple(r.next)) for r in got], key=str) == sorted(want, key=str)


def test_conversions(spark):
    # Made-up matches and payments. r1: d1 pays at its own match only, d2 right after; r2: d1 pays too late.
    matches = [("r1", "d1", 100, 1), ("r1", "d2", 100, 2), ("r1", "d2", 101, 5), ("r2", "d1", 10, 0)]
    payments = [("", "d1", 100, 1), ("", "d2", 110, 7), ("", "d2", 111, 8)]
    rules = spark.createDataFrame([("r1",), ("r2",), ("r3",)], "rule_id string")
    got = conversions(spark.createDataFrame(matches, ROWS), spark.createDataFrame(payments, ROWS), rules, within_ms=10).collect()
    assert sorted(map(tuple, got)) == [("r1", 2, 1), ("r2", 1, 0), ("r3", 0, 0)]


def test_matches_are_evaluated_once_for_conversions(spark, tmp_path):
    # Made-up events: d1 pays right after its match, d2 two days later.
    events = [(1, "d1", 100, "E", {}), (2, "d1", 200, "pay_success", {}), (3, "d2", 100, "E", {}), (4, "d2", 200_000_000, "pay_success", {})]
    tables = {"event_history": (events, EVENT_SCHEMA), "rules": ([rule()], RULE_SCHEMA), "device_profiles": ([], PROFILE_SCHEMA)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = campaign_conversion(spark, str(tmp_path))
    assert [tuple(r) for r in found.collect()] == [("r", 2, 1)]
    assert any("/matches-" in name for name in found.inputFiles())
