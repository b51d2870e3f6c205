"""Batch jobs against their reference SQL on the smallest bundled tables."""

import os
from collections import Counter

import duckdb
import pytest

from tripwire.plans import behaviour, campaigns, per_device, quarantine, reports, rule_edits, rule_eval, summary_audit
from tripwire.plans.reference_sql import reference_sql

TABLES = ["event_history", "rules", "device_profiles", "event_messages", "condition_summaries",
          "profile_updates", "rule_changes", "stations"]
JOBS = {
    "rule_match": rule_eval.rule_match,
    "sequence_patterns": behaviour.sequence_patterns,
    "sequence_discovery": behaviour.sequence_discovery,
    "rule_backtest": rule_edits.rule_backtest,
    "summary_audit": summary_audit.summary_audit,
    "match_cooldown": campaigns.match_cooldown,
    "campaign_conversion": campaigns.campaign_conversion,
    "reject_quarantine": quarantine.reject_quarantine,
    "counts_at_trigger": rule_eval.counts_at_trigger,
    "sequence_trailing": rule_eval.sequence_trailing,
    "count_atoms": per_device.count_atoms,
    "sequence_max_step": per_device.sequence_max_step,
    "filter_any_step": per_device.filter_any_step,
    "audience_size": per_device.audience_size,
    "clean_history": reports.clean_history,
    "event_type_daily_volume": reports.event_type_daily_volume,
}


def _norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference(spark, data_dir, name):
    base = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    df = JOBS[name](spark, base)
    cols = df.columns
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    rel = con.execute(reference_sql()[name])
    names = [d[0] for d in rel.description]
    exp = Counter(tuple(_norm(r[names.index(c)]) for c in cols) for r in rel.fetchall())
    assert got == exp


def test_rules_do_not_depend_on_each_other(spark, data_dir):
    """Evaluating rules together gives each rule exactly the rows it gets alone."""
    from pyspark.sql import functions as F

    from tripwire.sources.archive import read_table

    base = os.path.join(data_dir, "sf0.001")
    history = read_table(spark, base, "event_history")
    rules = read_table(spark, base, "rules")
    profiles = read_table(spark, base, "device_profiles")
    together = rule_eval.match_rules(history, rules, profiles).collect()
    ids = [r["rule_id"] for r in rules.select("rule_id").collect()]
    for rid in ids:
        alone = rule_eval.match_rules(history, rules.where(F.col("rule_id") == rid), profiles).collect()
        assert sorted(r["seq"] for r in alone) == sorted(r["seq"] for r in together if r["rule_id"] == rid)
