"""Stored summaries that agree with the archive must not change any answer."""

import os

from pyspark.sql import functions as F

from tripwire.plans import rule_eval
from tripwire.plans.summaries import condition_seeds, merge_summaries, refresh_rows
from tripwire.sources.archive import read_table

SPLIT_MS = 1779926400000


def test_seeded_equals_full_recompute(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    history = read_table(spark, base, "event_history")
    rules = read_table(spark, base, "rules")
    profiles = read_table(spark, base, "device_profiles")
    stored = refresh_rows(history, rules, SPLIT_MS)
    events = rule_eval.valid_events(history)
    full = rule_eval.trigger_verdicts(events, rules, profiles, gate_first=False)
    seeded = rule_eval.trigger_verdicts(
        events, rules, profiles, gate_first=False,
        trigger_source=events.where(F.col("ts_ms") >= SPLIT_MS),
        seeds=lambda cs: condition_seeds(stored, rules, cs, SPLIT_MS))
    cols = ["rule_id", "seq", "profile_ok", "counts_ok", "seq_ok"]
    want = sorted(tuple(r) for r in full.where(F.col("ts_ms") >= SPLIT_MS).select(*cols).collect())
    got = sorted(tuple(r) for r in seeded.select(*cols).collect())
    assert got == want and len(got) > 0


def test_merge_keeps_newest(spark):
    cols = "device_id string, cond_key string, value bigint, covered_start_ms bigint, covered_end_ms bigint, computed_at_ms bigint"
    old = spark.createDataFrame([("d", "k", 1, 0, 10, 5), ("d", "k", 1, 0, 10, 5), ("d", "j", 7, 0, 3, 1)], cols)
    new = spark.createDataFrame([("d", "k", 2, 0, 20, 5)], cols)
    got = sorted(tuple(r) for r in merge_summaries(old, new).collect())
    assert got == [("d", "j", 7, 0, 3, 1), ("d", "k", 2, 0, 20, 5)]
