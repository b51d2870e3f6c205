"""Matching events against conditions and profiles against tag requirements.

Events meet conditions through an equi-join on ``event_type`` with a
broadcast, size-checked condition table; property and range tests are
residual column predicates.  Event types named by the rules are also pushed
to the scan as an ``IN`` filter, so the archive reader skips other types.
Profiles meet tag requirements through an equi-join on (tag, value), so no
step pairs every profile with every rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.functions.atoms import PROPS_TYPE, in_range, props_match
from tripwire.operators.conditions import ConditionSet, small


def relevant_events(events: DataFrame, cs: ConditionSet) -> DataFrame:
    """Events of the types the rule set names (a pushed-down ``IN`` filter)."""
    return events.where(F.col("event_type").isin(cs.event_types))


def atom_hits(events: DataFrame, count_conds: DataFrame, max_props: int | None = None) -> DataFrame:
    """One row per event and count condition it matches (type, properties, range).

    Output: device_id, cid, ts_ms, seq, trail.
    """
    c = small(count_conds)
    j = events.join(c, "event_type")
    return j.where(props_match(F.col("properties"), F.col("req"), max_props)
                   & in_range(F.col("ts_ms"), F.col("c_start"), F.col("c_end"))).select(
        "device_id", "cid", "ts_ms", "seq", "trail")


def step_hits(events: DataFrame, seq_conds: DataFrame, max_props: int | None = None) -> DataFrame:
    """One row per event and sequence it can advance, with a flag per step.

    Output: device_id, cid, ts_ms, seq, flags, trails, n, fixed, width_ms.
    """
    c = small(seq_conds)
    j = events.join(c, "event_type")
    flags = F.transform("steps", lambda s: (
        (s["event_type"] == F.col("event_type"))
        & props_match(F.col("properties"), s["req"], max_props)
        & in_range(F.col("ts_ms"), s["c_start"], s["c_end"])))
    j = j.select("device_id", "cid", "ts_ms", "seq", flags.alias("flags"),
                 F.transform("steps", lambda s: s["trail"]).alias("trails"),
                 "n", "fixed", "width_ms")
    return j.where(F.exists("flags", lambda f: f))


def single_step_hits(events: DataFrame, seq_conds: DataFrame, n_max: int, max_props: int | None = None) -> DataFrame:
    """``step_hits`` with a row of its own for each step that an event fits.

    Each step is tested like a count atom, which is much cheaper than testing all steps of a
    sequence for every event.  For users that look at steps one by one, such as ``step_moments``.
    Output: device_id, cid, ts_ms, seq, flags, fixed.
    """
    steps = seq_conds.select("cid", "fixed", "event_type", F.posexplode("steps").alias("place", "step")).where(
        "step.event_type = event_type").select("cid", "fixed", "event_type", "place", "step.req", "step.c_start", "step.c_end")
    j = events.join(small(steps), "event_type").where(
        props_match(F.col("properties"), F.col("req"), max_props) & in_range(F.col("ts_ms"), F.col("c_start"), F.col("c_end")))
    return j.select("device_id", "cid", "ts_ms", "seq", F.array(*[F.col("place") == i for i in range(max(n_max, 1))]).alias("flags"), "fixed")


def trigger_events(events: DataFrame, triggers: DataFrame, max_props: int | None = None) -> DataFrame:
    """Events matching each rule's trigger atom: rule_id, seq, device_id, ts_ms."""
    t = small(triggers)
    j = events.join(t, "event_type")
    return j.where(props_match(F.col("properties"), F.col("req"), max_props)
                   & in_range(F.col("ts_ms"), F.col("c_start"), F.col("c_end"))).select(
        "rule_id", "seq", "device_id", "ts_ms")


def _rule_tags(rules: DataFrame) -> DataFrame:
    prof = F.coalesce(F.col("profile"), F.create_map().cast(PROPS_TYPE))
    return rules.select("rule_id", F.size(prof).alias("n_tags"),
                        F.explode(prof).alias("tag", "value"))


def tag_audience(profiles: DataFrame, rules: DataFrame, rule_tags: DataFrame | None = None) -> DataFrame:
    """(rule_id, device_id) for rules with required tags and devices holding all of them.

    Every required tag must be present with an exactly equal, non-null value.
    ``rule_tags`` (rule_id, n_tags, tag, value) may be passed precompiled.
    """
    req = small(rule_tags if rule_tags is not None else _rule_tags(rules))
    held = profiles.select("device_id", F.explode("tags").alias("tag", "value")).where(
        F.col("value").isNotNull())
    return (held.join(req, ["tag", "value"])
            .groupBy("rule_id", "device_id")
            .agg(F.count(F.lit(1)).alias("hits"), F.first("n_tags").alias("n_tags"))
            .where(F.col("hits") == F.col("n_tags"))
            .select("rule_id", "device_id"))


def filter_profile_tags(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule, the profiled devices whose tags satisfy all its required tags.

    A rule without required tags accepts every profile row; those ids are a
    short literal list (bounded by the rule set) exploded beside each profile.
    """
    open_rules = [r[0] for r in rules.where(
        F.size(F.coalesce(F.col("profile"), F.create_map().cast(PROPS_TYPE))) == 0)
        .select("rule_id").collect()]
    tagged = tag_audience(profiles, rules)
    if not open_rules:
        return tagged
    everyone = profiles.select(
        F.explode(F.array(*[F.lit(r) for r in open_rules])).alias("rule_id"), "device_id")
    return tagged.unionByName(everyone)


def gate_by_profile(triggers: DataFrame, profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Triggers whose device passes the rule's profile condition.

    Rules with no required tags keep all triggers, also of devices with no
    profile row.  One left join against the tagged audience; no branch of
    the trigger plan is evaluated twice.
    """
    need = small(rules.select(
        "rule_id",
        (F.size(F.coalesce(F.col("profile"), F.create_map().cast(PROPS_TYPE))) > 0)
        .alias("needs_profile")))
    aud = tag_audience(profiles, rules).withColumn("in_audience", F.lit(True))
    return (triggers.join(need, "rule_id")
            .join(aud, ["rule_id", "device_id"], "left")
            .where(~F.col("needs_profile") | F.coalesce(F.col("in_audience"), F.lit(False)))
            .drop("needs_profile", "in_audience"))
