"""Rules as data: flattened condition rows and the condition tables jobs join against.

The rules table is a small configuration table (one row per rule).  It is
flattened into one row per trigger, count atom and sequence step, and the
distinct conditions get a dense id ``cid`` so that a condition used by several
rules is evaluated once.  All tables here derive from the rules table only,
so their size is bounded by the rule set, not by the event data; ``small``
checks that bound before a table is broadcast.
"""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwire.functions.atoms import (
    DEFAULT_TRAILING_MS,
    PROPS_TYPE,
    atom_text,
    open_end,
    open_start,
    start_or_zero,
)

# Largest condition table that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000

TRAILING_AS_STORED = "as_stored"      # null trailing_ms = no trailing period
TRAILING_IGNORED = "ignored"          # every trailing_ms read as null
TRAILING_DEFAULTED = "defaulted"      # null trailing_ms = the default period


def small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a rule-derived table after checking its row count.

    Tables made by ``fixed_table`` carry their checked size; others are
    counted.  Above the limit the table is joined with a regular shuffle
    join, where adaptive execution still splits skewed partitions.
    """
    rows = getattr(df, "_checked_rows", None)
    if rows is None:
        rows = df.count()
    return F.broadcast(df) if rows <= limit else df


def rule_conditions(rules: DataFrame) -> DataFrame:
    """One normalised row per rule and condition (trigger, count atom, sequence step).

    Open bounds become null, a null property map becomes empty, and
    ``valid`` flags a missing type, a negative threshold, or an inverted range.
    """
    null_int = F.lit(None).cast("int")
    null_long = F.lit(None).cast("bigint")
    trig = rules.select(
        "rule_id", F.lit("trigger").alias("kind"), F.lit(0).alias("idx"),
        F.col("trigger.event_type").alias("event_type"),
        F.col("trigger.properties").alias("properties"), null_int.alias("threshold"),
        F.col("trigger.start_ms").alias("start_ms"), F.col("trigger.end_ms").alias("end_ms"),
        null_long.alias("trailing_ms"))
    counts = rules.select("rule_id", F.posexplode("counts").alias("idx", "a")).select(
        "rule_id", F.lit("count").alias("kind"), F.col("idx").cast("int").alias("idx"),
        "a.event_type", "a.properties", F.col("a.threshold").cast("int").alias("threshold"),
        "a.start_ms", "a.end_ms", "a.trailing_ms")
    steps = rules.select("rule_id", F.posexplode("sequence").alias("idx", "a")).select(
        "rule_id", F.lit("step").alias("kind"), F.col("idx").cast("int").alias("idx"),
        "a.event_type", "a.properties", null_int.alias("threshold"),
        "a.start_ms", "a.end_ms", "a.trailing_ms")
    rows = trig.unionByName(counts).unionByName(steps)
    props = F.coalesce(F.col("properties"), F.create_map().cast(PROPS_TYPE))
    start = open_start(F.col("start_ms"))
    end = open_end(F.col("end_ms"))
    valid = (
        F.col("event_type").isNotNull() & (F.col("event_type") != "")
        & (F.col("threshold").isNull() | (F.col("threshold") >= 0))
        & ~F.coalesce(start > end, F.lit(False))
    )
    return rows.select(
        "rule_id", "kind", "idx", "event_type", props.alias("properties"), "threshold",
        start.alias("start_ms"), end.alias("end_ms"), F.col("trailing_ms").cast("bigint"),
        F.concat(F.lit("count:"), atom_text(F.col("event_type"), props)).alias("cond_key"),
        valid.alias("valid"))


def _ordered_steps(conds: DataFrame) -> DataFrame:
    """Per rule with a non-empty sequence: its steps in order."""
    steps = conds.where(F.col("kind") == "step")
    return steps.groupBy("rule_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "idx", "event_type", "properties", "start_ms", "end_ms", "trailing_ms",
            F.col("cond_key").alias("atom_key"))),
            lambda a, b: (a["idx"] - b["idx"]).cast("int")).alias("steps"))


def sequence_key(steps: Column) -> Column:
    """``seq:`` + the step atom texts joined by ``>``."""
    return F.concat(F.lit("seq:"), F.array_join(
        F.transform(steps, lambda s: F.substring(s["atom_key"], 7, 1 << 30)), ">"))


def condition_catalog(rules: DataFrame) -> DataFrame:
    """Distinct count and sequence conditions keyed independently of rule, range and threshold."""
    conds = rule_conditions(rules)
    counts = conds.where(F.col("kind") == "count").select(
        "cond_key", start_or_zero(F.col("start_ms")).alias("start_ms"),
        F.lit("count").alias("kind"), "rule_id")
    seqs = _ordered_steps(conds).select(
        sequence_key(F.col("steps")).alias("cond_key"),
        start_or_zero(F.col("steps")[0]["start_ms"]).alias("start_ms"),
        F.lit("seq").alias("kind"), "rule_id")
    return (counts.unionByName(seqs).groupBy("cond_key", "start_ms", "kind")
            .agg(F.array_sort(F.collect_set("rule_id")).alias("rule_ids")))


def _trailing(col: Column, mode: str, default_ms: int) -> Column:
    if mode == TRAILING_IGNORED:
        return F.lit(None).cast("bigint")
    if mode == TRAILING_DEFAULTED:
        return F.coalesce(col, F.lit(default_ms).cast("bigint"))
    return col


COUNT_ATOMS_SCHEMA = "rule_id string, atom_idx int, threshold int, cid int, trail bigint"
COUNT_CONDS_SCHEMA = ("cid int, event_type string, req map<string,string>, c_start bigint, "
                      "c_end bigint, trail bigint")
STEP_TYPE = ("struct<event_type:string, req:map<string,string>, c_start:bigint, c_end:bigint, "
             "trail:bigint>")
SEQ_RULES_SCHEMA = "rule_id string, cid int, n int, fixed boolean, width_ms bigint"
SEQ_CONDS_SCHEMA = (f"cid int, steps array<{STEP_TYPE}>, n int, fixed boolean, width_ms bigint, "
                    "event_type string")
TRIGGERS_SCHEMA = "rule_id string, event_type string, req map<string,string>, c_start bigint, c_end bigint"
RULE_TAGS_SCHEMA = "rule_id string, n_tags int, tag string, value string"
NEEDS_PROFILE_SCHEMA = "rule_id string, needs_profile boolean"
LASTING_SCHEMA = "rule_id string, kind string, cid int, least int"
LASTING_NEEDS_SCHEMA = "rule_id string, n_counts int, n_steps int"


@dataclass
class ConditionSet:
    """Condition tables of one rule set, ready to join with events.

    count_atoms    rule_id, atom_idx, threshold, cid, trail
    count_conds    cid, event_type, req, c_start, c_end, trail
    seq_rules      rule_id, cid, n, fixed, width_ms
    seq_conds      cid, steps, n, fixed, width_ms, event_type  (one row per step type)
    triggers       rule_id, event_type, req, c_start, c_end
    rule_tags      rule_id, n_tags, tag, value  (required profile tags)
    needs_profile  rule_id, needs_profile
    n_max          the longest sequence
    max_props      the most required properties of any atom
    event_types    every event type any condition or trigger names
    lasting        rule_id, kind, cid, least: counts and sequences without trailing periods, and the value each needs
    lasting_needs  rule_id, n_counts, n_steps: how many of them a rule has
    highest        the most hits that any of them needs
    trailing       the tables of conditions with trailing periods alone, or None without any
    """

    count_atoms: DataFrame
    count_conds: DataFrame
    seq_rules: DataFrame
    seq_conds: DataFrame
    triggers: DataFrame
    rule_tags: DataFrame
    needs_profile: DataFrame
    n_max: int
    max_props: int
    event_types: list[str]
    lasting: DataFrame | None = None
    lasting_needs: DataFrame | None = None
    highest: int = 1
    trailing: ConditionSet | None = None


def _identity(value):
    """Sort key for condition identities with None before any value."""
    if isinstance(value, (tuple, list)):
        return tuple(_identity(v) for v in value)
    return (value is not None, value if value is not None else 0)


def fixed_table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A small table of given rows, part of the plan itself, so using it needs no Python worker.

    It carries its number of rows for ``small``.
    """
    names = [field.name for field in StructType.fromDDL(schema)]
    text = json.dumps([dict(zip(names, row)) for row in rows], ensure_ascii=False)
    df = spark.range(1, numPartitions=1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema}>>")))
    df._checked_rows = len(rows)
    return df


def build_conditions(rules: DataFrame, count_trailing: str = TRAILING_AS_STORED,
                     step_trailing: str = TRAILING_AS_STORED,
                     default_trailing_ms: int = DEFAULT_TRAILING_MS,
                     bucket_ms: int = 86_400_000, use_ranges: bool = True,
                     limit: int = BROADCAST_ROW_LIMIT) -> ConditionSet:
    """Compile a rules table into condition tables.

    The normalised condition rows (``rule_conditions``) and the profile
    requirements are fetched once, after a row-limit check; the condition
    tables are built from those rows and carry their checked size, so later
    plans broadcast them without further jobs.  ``count_trailing`` / ``step_trailing`` choose
    how ``trailing_ms`` is read; ``use_ranges=False`` drops step ranges.
    """
    spark = rules.sparkSession
    rows = rule_conditions(rules).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"rule set has more than {limit} conditions; evaluate it in groups")
    prof_rows = rules.select("rule_id", "profile").collect()

    def trail(value, mode):
        if mode == TRAILING_IGNORED:
            return None
        if mode == TRAILING_DEFAULTED and value is None:
            return default_trailing_ms
        return value

    def entries(props):
        return tuple(sorted((props or {}).items()))

    counts = [r for r in rows if r["kind"] == "count"]
    count_ident = {}
    for r in counts:
        key = (r["event_type"], entries(r["properties"]), r["start_ms"], r["end_ms"],
               trail(r["trailing_ms"], count_trailing))
        count_ident.setdefault(key, r)
    count_cid = {k: i + 1 for i, k in enumerate(sorted(count_ident, key=_identity))}
    count_atoms, count_conds = [], []
    for r in counts:
        t = trail(r["trailing_ms"], count_trailing)
        key = (r["event_type"], entries(r["properties"]), r["start_ms"], r["end_ms"], t)
        count_atoms.append((r["rule_id"], r["idx"], r["threshold"], count_cid[key], t))
    for key, cid in count_cid.items():
        et, props, start, end, t = key
        count_conds.append((cid, et, dict(props), start, end, t))

    per_rule = {}
    for r in rows:
        if r["kind"] == "step":
            start, end = (r["start_ms"], r["end_ms"]) if use_ranges else (None, None)
            per_rule.setdefault(r["rule_id"], []).append(
                (r["idx"], r["event_type"], entries(r["properties"]), start, end,
                 trail(r["trailing_ms"], step_trailing)))
    seq_keys = {rid: tuple(s[1:] for s in sorted(steps)) for rid, steps in per_rule.items()}
    seq_cid = {k: i + 1 for i, k in enumerate(sorted(set(seq_keys.values()), key=_identity))}
    seq_rules, seq_conds = [], []

    def shape(steps):
        trails = [s[4] for s in steps]
        fixed = all(t is None for t in trails)
        if fixed:
            width = bucket_ms
        elif all(t is not None for t in trails):
            width = max(bucket_ms, -(-max(trails) // bucket_ms) * bucket_ms)
        else:
            width = None
        return fixed, width

    for rid, key in seq_keys.items():
        fixed, width = shape(key)
        seq_rules.append((rid, seq_cid[key], len(key), fixed, width))
    for key, cid in seq_cid.items():
        fixed, width = shape(key)
        steps = [{"event_type": et, "req": dict(props), "c_start": st, "c_end": en, "trail": t}
                 for et, props, st, en, t in key]
        for et in sorted({s[0] for s in key if s[0] is not None}):
            seq_conds.append((cid, steps, len(key), fixed, width, et))

    triggers = [(r["rule_id"], r["event_type"], dict(r["properties"] or {}), r["start_ms"], r["end_ms"])
                for r in rows if r["kind"] == "trigger"]
    rule_tags, needs = [], []
    for r in prof_rows:
        prof = r["profile"] or {}
        needs.append((r["rule_id"], len(prof) > 0))
        rule_tags.extend((r["rule_id"], len(prof), k, v) for k, v in prof.items())

    n_max = max([len(k) for k in seq_cid] or [0])
    max_props = max([len(r["properties"] or {}) for r in rows] or [0])
    types = sorted({r["event_type"] for r in rows if r["event_type"] is not None})
    cs = ConditionSet(
        fixed_table(spark, count_atoms, COUNT_ATOMS_SCHEMA), fixed_table(spark, count_conds, COUNT_CONDS_SCHEMA),
        fixed_table(spark, seq_rules, SEQ_RULES_SCHEMA), fixed_table(spark, seq_conds, SEQ_CONDS_SCHEMA),
        fixed_table(spark, triggers, TRIGGERS_SCHEMA), fixed_table(spark, rule_tags, RULE_TAGS_SCHEMA),
        fixed_table(spark, needs, NEEDS_PROFILE_SCHEMA), int(n_max), int(max_props), types)

    # A threshold of 0 always holds.
    least = {(rid, "count", cid, low) for rid, _, low, cid, t in count_atoms if t is None and low is not None and low >= 1}
    chains = {(rid, "step", cid, n) for rid, cid, n, fixed, _ in seq_rules if fixed}
    cs.lasting = fixed_table(spark, sorted(least | chains), LASTING_SCHEMA)
    n_counts, n_steps = (Counter(rid for rid, *_ in rows) for rows in (least, chains))
    cs.lasting_needs = fixed_table(spark, [(r["rule_id"], n_counts[r["rule_id"]], n_steps[r["rule_id"]]) for r in prof_rows], LASTING_NEEDS_SCHEMA)
    cs.highest = max([low for *_, low in least], default=1)
    atoms = [r for r in count_atoms if r[4] is not None and (r[2] or 0) >= 1]
    chains = [r for r in seq_rules if not r[3]]
    if atoms or chains:
        cs.trailing = replace(
            cs, count_atoms=fixed_table(spark, atoms, COUNT_ATOMS_SCHEMA),
            count_conds=fixed_table(spark, [r for r in count_conds if r[5] is not None], COUNT_CONDS_SCHEMA),
            seq_rules=fixed_table(spark, chains, SEQ_RULES_SCHEMA),
            seq_conds=fixed_table(spark, [r for r in seq_conds if not r[3]], SEQ_CONDS_SCHEMA),
            n_max=max([r[2] for r in chains], default=0))
    return cs
