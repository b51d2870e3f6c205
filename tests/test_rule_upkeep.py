"""Jobs that judge rules and stored results, on small made-up tables."""

import random

import pytest

from tripwire.operators.pairs import type_pairs
from tripwire.plans.rule_edits import compared_devices, rule_versions
from tripwire.plans.summary_audit import audit_totals, audited_summaries

EVENTS = "seq bigint, device_id string, ts_ms bigint, event_type string, properties map<string,string>"
ATOM = "event_type:string,properties:map<string,string>"
RULE = (f"trigger struct<{ATOM},start_ms:bigint,end_ms:bigint>, profile map<string,string>, "
        f"counts array<struct<{ATOM},threshold:int,start_ms:bigint,end_ms:bigint,trailing_ms:bigint>>, "
        f"sequence array<struct<{ATOM},start_ms:bigint,end_ms:bigint,trailing_ms:bigint>>")
STORED = "device_id string, cond_key string, value bigint, covered_start_ms bigint, covered_end_ms bigint, computed_at_ms bigint"
END = (1 << 63) - 1


@pytest.mark.parametrize("bucket_ms", [1, 9, 10 ** 9])
def test_type_pairs_equal_a_plain_loop(spark, bucket_ms):
    rng = random.Random(5)
    rows = [(i, rng.choice(["busy", "busy", "d1", "d2", "d3", f"n{i % 40}"]), rng.randint(1, 50), rng.choice("ABCP"), None) for i in range(300)]
    want = {}
    for device in {r[1] for r in rows}:
        own = [r[3] for r in sorted((r for r in rows if r[1] == device), key=lambda r: (r[2], r[0]))]
        for first in "ABCP":
            for second in "ABCP":
                ends = [j for i, a in enumerate(own) for j in range(i + 1, len(own)) if (a, own[j]) == (first, second)]
                if ends:
                    devices, paid = want.get((first, second), (0, 0))
                    want[first, second] = devices + 1, paid + ("P" in own[min(ends) + 1:])
    got = type_pairs(spark.createDataFrame(rows + rows[:30], EVENTS), "P", bucket_ms).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in got} == want and len(got) == len(want)


def test_edits_replace_the_previous_version(spark):
    at = lambda kind, **more: {"event_type": kind, "properties": None, "start_ms": -1, "end_ms": -1, **more}
    stored = spark.createDataFrame([("r", at("pay"), None, None, None)], f"rule_id string, {RULE}")
    twice = [at("pay", threshold=2, trailing_ms=None)]
    changes = spark.createDataFrame([
        ("c1", "r", 10, at("pay"), {}, twice, []), ("c1", "r", 10, at("pay"), {}, twice, []),  # delivered twice
        ("c3", "r", 20, at("view"), None, None, None), ("c2", "r", 20, None, None, None, None),  # removed, and back at the same time
        ("c4", "new", 5, None, None, None, None)], f"change_id string, rule_id string, published_ms bigint, {RULE}")
    history = spark.createDataFrame([(1, "a", 1, "pay", None), (2, "a", 2, "pay", None), (3, "b", 1, "pay", None), (4, "b", 1, "view", None)], EVENTS)
    edits, versions = rule_versions(stored, changes)
    got = compared_devices(history, spark.createDataFrame([], "device_id string, tags map<string,string>"), edits, versions)
    assert sorted(tuple(r) for r in got.select("change_id", "device_id", "matches_before", "matches_after", "outcome").collect()) == [
        ("c1", "a", 2, 1, "kept"), ("c1", "b", 1, 0, "lost"), ("c2", "a", 1, 0, "lost"), ("c3", "b", 0, 1, "gained")]
    assert edits.count() == 4


def test_stored_results_are_held_against_events(spark):
    atom = lambda kind: {"event_type": kind, "properties": {}, "start_ms": 3, "end_ms": 4, "trailing_ms": 1}
    rules = spark.createDataFrame([("r", atom("A"), {}, [atom("A") | {"threshold": 9}], [atom("A"), atom("A"), atom("B")])], f"rule_id string, {RULE}")
    day = 86_400_000
    history = spark.createDataFrame([(1, "d", 5, "A", None), (1, "d", 5, "A", None), (2, "d", 5, "B", None), (3, "d", 2 * day, "A", None), (4, "d", 5 * day, "B", None)], EVENTS)
    count, steps = "count:A{}", "seq:A{}>A{}>B{}"
    expected = [(count, 0, END, 2), (count, 5, 5, 1), (count, 6, 2 * day - 1, 0), (count, 9, 3, 0),
                (steps, 0, END, 3), (steps, 5, 5 * day - 1, 2), (steps, 6, END, 1), (steps, 9, 3, 0), ("count:Z{}", 0, END, None)]
    rows = [("d", key, 2, start, end, 7) for key, start, end, _ in expected] + [("unseen", steps, 2, 0, END, 7)]
    audited = audited_summaries(history, spark.createDataFrame(rows + rows[:3], STORED), rules).cache()
    got = {(r["cond_key"], r["covered_start_ms"], r["covered_end_ms"]): r["actual"] for r in audited.where("device_id = 'd'").collect()}
    assert got == {(key, start, end): actual for key, start, end, actual in expected} and audited.count() == len(rows)
    assert {tuple(r) for r in audit_totals(audited).collect()} == {(count, 1, 3, 0), (steps, 1, 4, 0), ("count:Z{}", 0, 0, 1)}
