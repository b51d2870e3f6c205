"""Batch rule evaluation over the archive, and the per-trigger views it is built from.

``trigger_verdicts`` is the shared core: every trigger of every rule with a
flag per gate (profile, counts, sequence).  Rule matching, the gate funnel,
counts and sequence progress at triggers are projections of the same plan.

Plan shape: the archive is read once per condition family with the rule set's
event types pushed to the scan; triggers, count hits and sequence hits come
from broadcast joins on ``event_type``.  Counts and sequences without trailing
periods give one moment per rule and device from which they hold
(:mod:`tripwire.operators.moments`), and triggers are compared with it.  Only
conditions with trailing periods, and the views that return values at every
trigger, are evaluated trigger by trigger (:mod:`tripwire.operators.progress`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.atoms import DAY_MS, utc_day
from tripwire.operators.conditions import (
    TRAILING_DEFAULTED,
    TRAILING_IGNORED,
    ConditionSet,
    build_conditions,
    small,
)
from tripwire.operators.matching import (
    atom_hits,
    gate_by_profile,
    relevant_events,
    single_step_hits,
    step_hits,
    tag_audience,
    trigger_events,
)
from tripwire.operators.moments import first_hits, holds_since, step_moments
from tripwire.operators.progress import running_counts, sequence_progress, trailing_sequences
from tripwire.plans.sql_parts import CLEAN_EVENTS, in_range, props_ok
from tripwire.session import new_run_dir
from tripwire.sources.archive import clean_events, is_clean, read_table, write_new_version

EVENT_COLS = ["seq", "device_id", "ts_ms", "event_type", "properties"]


def valid_events(history: DataFrame) -> DataFrame:
    """Valid archive rows, not yet de-duplicated (the progress engine collapses copies)."""
    return history.where(is_clean()).select(*EVENT_COLS)


def rule_triggers(events: DataFrame, cs: ConditionSet) -> DataFrame:
    """Distinct (rule_id, seq) triggers: rule_id, seq, device_id, ts_ms."""
    return trigger_events(relevant_events(events, cs), cs.triggers, cs.max_props).dropDuplicates(
        ["rule_id", "seq"])


def count_probes(triggers: DataFrame, cs: ConditionSet, min_threshold: int | None = None) -> DataFrame:
    probes = triggers.join(small(cs.count_atoms), "rule_id")
    if min_threshold is not None:
        probes = probes.where(F.col("threshold") >= min_threshold)
    return probes.select("device_id", "cid", "ts_ms", "seq", "trail", "rule_id", "atom_idx", "threshold")


def seq_probes(triggers: DataFrame, cs: ConditionSet) -> DataFrame:
    return triggers.join(small(cs.seq_rules), "rule_id").select(
        "device_id", "cid", "ts_ms", "seq", "n", "fixed", "width_ms", "rule_id")


def _after_seed(hits: DataFrame, seed: DataFrame | None) -> DataFrame:
    """Hits not covered by a stored seed (ts_ms after the seed's covered end)."""
    if seed is None:
        return hits
    ends = seed.select("device_id", "cid", F.col("covered_end_ms").alias("_seed_end"))
    return (hits.join(ends, ["device_id", "cid"], "left")
            .where(F.col("_seed_end").isNull() | (F.col("ts_ms") > F.col("_seed_end")))
            .drop("_seed_end"))


def counts_at(events: DataFrame, triggers: DataFrame, cs: ConditionSet,
              bucket_ms: int = DAY_MS, min_threshold: int | None = None,
              seed: DataFrame | None = None) -> DataFrame:
    """Each count atom's value at each trigger: rule_id, seq, atom_idx, threshold, cnt.

    ``seed`` (device_id, cid, value, covered_end_ms) trusts stored counts:
    the value is the stored count plus the hits after its covered end.
    """
    hits = _after_seed(atom_hits(relevant_events(events, cs), cs.count_conds, cs.max_props), seed)
    out = running_counts(hits, count_probes(triggers, cs, min_threshold),
                         ["rule_id", "atom_idx"], bucket_ms)
    if seed is not None:
        out = out.join(seed.select("device_id", "cid", F.col("value").alias("_seed")),
                       ["device_id", "cid"], "left").withColumn(
            "cnt", F.col("cnt") + F.coalesce(F.col("_seed"), F.lit(0)))
    return out.select("rule_id", "seq", "atom_idx", "threshold", "cnt", "device_id", "ts_ms")


def steps_at(events: DataFrame, triggers: DataFrame, cs: ConditionSet,
             bucket_ms: int = DAY_MS, seed: DataFrame | None = None) -> DataFrame:
    """Sequence progress at each trigger: rule_id, seq, n, max_step.

    ``seed`` (device_id, cid, value, covered_end_ms) resumes from a stored
    step over the hits after its covered end.
    """
    hits = _after_seed(step_hits(relevant_events(events, cs), cs.seq_conds, cs.max_props), seed)
    start = None if seed is None else seed.select(
        "device_id", "cid", F.col("value").cast("int").alias("start_step"))
    out = sequence_progress(hits, seq_probes(triggers, cs), ["rule_id"], cs.n_max, bucket_ms, start)
    return out.select("rule_id", "seq", "n", "max_step", "device_id", "ts_ms")


def lasting_gates(events: DataFrame, cs: ConditionSet, count_seed: DataFrame | None = None,
                  seq_seed: DataFrame | None = None) -> DataFrame:
    """Per rule and device, since when its counts and its sequence without trailing periods hold.

    Columns: rule_id, device_id, counts_held and counts_since, steps_held and steps_since.
    """
    ev = relevant_events(events, cs)
    counts = _after_seed(atom_hits(ev, cs.count_conds, cs.max_props).where("trail is null"), count_seed)
    steps = _after_seed(single_step_hits(ev, cs.seq_conds.where("fixed"), cs.n_max, cs.max_props), seq_seed)
    values = first_hits(counts, cs.highest, count_seed).withColumn("kind", F.lit("count")).unionByName(
        step_moments(steps, cs.n_max, seq_seed).withColumn("kind", F.lit("step")))
    held = values.join(small(cs.lasting), ["kind", "cid"]).select(
        "rule_id", "device_id", "kind", holds_since(F.col("least")).alias("since")).where("since is not null")
    of = lambda kind: F.when(F.col("kind") == kind, F.col("since"))
    return held.groupBy("rule_id", "device_id").agg(
        F.count(of("count")).alias("counts_held"), F.max(of("count")).alias("counts_since"),
        F.count(of("step")).alias("steps_held"), F.max(of("step")).alias("steps_since"))


def trailing_gates(events: DataFrame, triggers: DataFrame, cs: ConditionSet, bucket_ms: int) -> DataFrame:
    """Triggers of rules that have trailing periods, with whether those conditions hold: rule_id, seq, c_ok, s_ok."""
    ev, own = relevant_events(events, cs), cs.trailing
    rules = own.count_atoms.select("rule_id").union(own.seq_rules.select("rule_id"))
    triggers = triggers.where(F.col("rule_id").isin([r.rule_id for r in rules.distinct().collect()]))
    parts = []
    if own.count_atoms._checked_rows:
        counts = running_counts(atom_hits(ev, own.count_conds, cs.max_props), count_probes(triggers, own), ["rule_id", "atom_idx"], bucket_ms, lasting=False)
        parts.append(counts.select("rule_id", "seq", (F.col("cnt") >= F.col("threshold")).alias("c_ok")))
    if own.seq_rules._checked_rows:
        steps = trailing_sequences(step_hits(ev, own.seq_conds, cs.max_props), seq_probes(triggers, own), ["rule_id"], own.n_max, bucket_ms)
        parts.append(steps.select("rule_id", "seq", (F.col("max_step") >= F.col("n")).alias("s_ok")))
    both = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1], allowMissingColumns=True)
    return both.groupBy("rule_id", "seq").agg(*[
        (F.bool_and(name) if name in both.columns else F.lit(True)).alias(name) for name in ("c_ok", "s_ok")])


def trigger_verdicts(events: DataFrame, rules: DataFrame, profiles: DataFrame,
                     gate_first: bool = True, bucket_ms: int = DAY_MS,
                     trigger_source: DataFrame | None = None, seeds=None, only_matches: bool = False) -> DataFrame:
    """Every trigger with its gate results.

    Columns: rule_id, seq, device_id, ts_ms, profile_ok, counts_ok, seq_ok.
    With ``gate_first`` only profile-passing triggers are evaluated further
    (the profile gate is a cheap join and usually selective); with ``only_matches``
    only triggers that pass every gate are returned.  Triggers come
    from ``trigger_source`` when given (for instance one micro-batch), while
    conditions see all of ``events``.  ``seeds(cs)`` may return stored
    (count, sequence) seeds keyed by device and condition id.
    """
    cs = build_conditions(rules, bucket_ms=bucket_ms)
    count_seed, seq_seed = seeds(cs) if seeds is not None else (None, None)
    src = events if trigger_source is None else trigger_source
    aud = tag_audience(profiles, rules, cs.rule_tags).withColumn("in_audience", F.lit(True))
    at = F.struct("ts_ms", "seq")

    def lasting(held: str, needed: str, since: str):
        return (F.col(needed) == 0) | F.coalesce((F.col(held) == F.col(needed)) & (at >= F.col(since)), F.lit(False))

    trig = (trigger_events(relevant_events(src, cs), cs.triggers, cs.max_props)
            .join(small(cs.needs_profile), "rule_id").join(small(cs.lasting_needs), "rule_id")
            .join(aud, ["rule_id", "device_id"], "left")
            .withColumn("profile_ok", ~F.col("needs_profile") | F.coalesce(F.col("in_audience"), F.lit(False))))
    if gate_first or only_matches:
        trig = trig.where("profile_ok")
    asked = trig.select("rule_id", "seq", "device_id", "ts_ms")
    trig = trig.join(lasting_gates(events, cs, count_seed, seq_seed), ["rule_id", "device_id"], "left").select(
        "rule_id", "seq", "device_id", "ts_ms", "profile_ok", lasting("counts_held", "n_counts", "counts_since").alias("counts_ok"),
        lasting("steps_held", "n_steps", "steps_since").alias("seq_ok"))
    if only_matches:
        trig = trig.where("counts_ok and seq_ok")
    trig = trig.dropDuplicates(["rule_id", "seq"])
    if cs.trailing is None:
        return trig
    verdicts = trig.join(trailing_gates(events, asked, cs, bucket_ms), ["rule_id", "seq"], "left").select(
        "rule_id", "seq", "device_id", "ts_ms", "profile_ok",
        (F.col("counts_ok") & F.coalesce("c_ok", F.lit(True))).alias("counts_ok"),
        (F.col("seq_ok") & F.coalesce("s_ok", F.lit(True))).alias("seq_ok"))
    return verdicts.where("counts_ok and seq_ok") if only_matches else verdicts


def matching_triggers(events: DataFrame, rules: DataFrame, profiles: DataFrame, **options) -> DataFrame:
    """Triggers that pass every gate: rule_id, device_id, ts_ms, seq.  ``options`` are those of ``trigger_verdicts``."""
    return trigger_verdicts(events, rules, profiles, only_matches=True, **options).select("rule_id", "device_id", "ts_ms", "seq")


def match_rules(history: DataFrame, rules: DataFrame, profiles: DataFrame,
                bucket_ms: int = DAY_MS) -> DataFrame:
    """Matches over the archive: rule_id, device_id, ts_ms, seq."""
    return matching_triggers(valid_events(history), rules, profiles, bucket_ms=bucket_ms)


def _inputs(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "event_history"), read_table(spark, base_dir, "rules"),
            read_table(spark, base_dir, "device_profiles"))


# ---------------------------------------------------------------------------
# jobs over a data folder

def rule_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trigger whose device passes its rule's profile, count and sequence conditions."""
    history, rules, profiles = _inputs(spark, base_dir)
    return match_rules(history, rules, profiles)


def shared_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rules evaluated together, each distinct condition computed once.

    Conditions are keyed by ``cid`` independently of the rules using them,
    so a condition shared by rules is one set of hits and one window pass;
    a rule's rows depend only on that rule.
    """
    return rule_match(spark, base_dir)


def project_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches in the published record shape (rule, device, time), repeats kept."""
    return rule_match(spark, base_dir).select("rule_id", "device_id", "ts_ms")


def rule_gate_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule, how many triggers survive the profile, count and sequence gates."""
    history, rules, profiles = _inputs(spark, base_dir)
    events = valid_events(history)
    # Later gates only count profile-passing triggers, so only those are evaluated.
    v = trigger_verdicts(events, rules, profiles, gate_first=True)
    gated = v.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("after_profile"),
        F.count_if(F.col("counts_ok")).alias("after_counts"),
        F.count_if(F.col("counts_ok") & F.col("seq_ok")).alias("matches"))
    total = rule_triggers(events, build_conditions(rules)).groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("triggers"))
    agg = total.join(gated, "rule_id", "left")
    return rules.select("rule_id").join(agg, "rule_id", "left").select(
        "rule_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                     for c in ("triggers", "after_profile", "after_counts", "matches")])


def filter_trigger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events that start an evaluation of each rule."""
    history, rules, _ = _inputs(spark, base_dir)
    cs = build_conditions(rules)
    return rule_triggers(valid_events(history), cs).select("rule_id", "seq", "device_id", "ts_ms")


def join_trigger_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rule's triggers whose device passes the rule's profile condition."""
    history, rules, profiles = _inputs(spark, base_dir)
    cs = build_conditions(rules)
    trig = trigger_events(relevant_events(valid_events(history), cs), cs.triggers, cs.max_props)
    return gate_by_profile(trig, profiles, rules).dropDuplicates(["rule_id", "seq"]).select(
        "rule_id", "seq", "device_id", "ts_ms")


def counts_at_trigger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each count atom's value as of every trigger of its rule (trailing periods ignored)."""
    history, rules, _ = _inputs(spark, base_dir)
    cs = build_conditions(rules, count_trailing=TRAILING_IGNORED)
    ev = valid_events(history)
    return counts_at(ev, rule_triggers(ev, cs), cs).select("rule_id", "seq", "atom_idx", "cnt")


def counts_trailing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count atoms over each atom's trailing period (default three days) ending at each trigger."""
    history, rules, _ = _inputs(spark, base_dir)
    cs = build_conditions(rules, count_trailing=TRAILING_DEFAULTED)
    ev = valid_events(history)
    return counts_at(ev, rule_triggers(ev, cs), cs).select("rule_id", "seq", "atom_idx", "cnt")


def sequence_at_trigger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequence progress as of every trigger (step ranges honoured, trailing ignored)."""
    history, rules, _ = _inputs(spark, base_dir)
    cs = build_conditions(rules, step_trailing=TRAILING_IGNORED)
    ev = valid_events(history)
    return steps_at(ev, rule_triggers(ev, cs), cs).select("rule_id", "seq", "max_step")


def sequence_trailing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequence progress at each trigger using only each step's trailing period (default three days)."""
    history, rules, _ = _inputs(spark, base_dir)
    cs = build_conditions(rules, step_trailing=TRAILING_DEFAULTED)
    ev = valid_events(history)
    return steps_at(ev, rule_triggers(ev, cs), cs).select("rule_id", "seq", "max_step")


def join_trigger_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The evidence behind each match: the earlier events that satisfy each count atom.

    Output size equals the sum of counts at the matches, which for a busy device grows
    with its matches times its events.  So a match meets the events of one day at a time,
    and the days of one device and condition are spread over many tasks.
    """
    history, rules, profiles = _inputs(spark, base_dir)
    cs = build_conditions(rules)
    day = lambda ts: F.floor(ts / F.lit(DAY_MS)).cast("bigint")
    keys = ["device_id", "cid", "day"]
    # A given number of partitions: merging small ones would gather the few rows that meet the most.
    spread = lambda rows: rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)
    hits = atom_hits(relevant_events(valid_events(history), cs), cs.count_conds, cs.max_props).select(
        "device_id", "cid", day(F.col("ts_ms")).alias("day"), F.col("seq").alias("event_seq"),
        F.col("ts_ms").alias("event_ts_ms"))
    probes = match_rules(history, rules, profiles).join(small(cs.count_atoms), "rule_id").select(
        "rule_id", "atom_idx", "cid", "trail", "device_id",
        F.col("seq").alias("trigger_seq"), F.col("ts_ms").alias("t_ts"))
    reach = (F.col("day") <= day(F.col("t_ts"))) & (
        F.col("trail").isNull() | (F.col("day") >= day(F.col("t_ts") - F.col("trail"))))
    by_day = probes.join(hits.select(*keys).distinct(), ["device_id", "cid"]).where(reach)
    j = spread(by_day).join(spread(hits).dropDuplicates([*keys, "event_seq"]), keys)
    before = (F.col("event_ts_ms") < F.col("t_ts")) | (
        (F.col("event_ts_ms") == F.col("t_ts")) & (F.col("event_seq") <= F.col("trigger_seq")))
    recent = F.col("trail").isNull() | (F.col("event_ts_ms") >= F.col("t_ts") - F.col("trail"))
    return j.where(before & recent).select("rule_id", "trigger_seq", "atom_idx", "event_seq",
                                           "event_ts_ms")


def match_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches and distinct matching devices per rule and UTC day."""
    m = rule_match(spark, base_dir)
    return (m.groupBy("rule_id", utc_day(F.col("ts_ms")).alias("day"))
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.count_distinct("device_id").alias("devices")))


def approx_rule_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct matching devices per rule (HyperLogLog++, about 2% error)."""
    history, rules, profiles = _inputs(spark, base_dir)
    m = match_rules(history, rules, profiles)
    est = m.groupBy("rule_id").agg(F.approx_count_distinct("device_id", 0.02).alias("devices_est"))
    return rules.select("rule_id").join(est, "rule_id", "left").select(
        "rule_id", F.coalesce(F.col("devices_est"), F.lit(0)).cast("bigint").alias("devices_est"))


def export_matches_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Matches as JSON messages keyed by device, for downstream campaign actions.

    The messages are written to ``out_dir`` as text (key and value per line as
    JSON), the offline stand-in for a topic.
    """
    m = rule_match(spark, base_dir)
    msgs = m.select("rule_id", "seq", F.col("device_id").alias("key"),
                    F.to_json(F.struct(F.col("rule_id").alias("ruleId"),
                                       F.col("device_id").alias("deviceId"),
                                       F.col("ts_ms").alias("timeStamp"))).alias("value"))
    msgs = write_new_version(msgs, new_run_dir(spark, "match-messages"))
    msgs.select(F.to_json(F.struct("key", "value")).alias("value")).write.mode(
        "errorifexists").text(out_dir or new_run_dir(spark, "match-topic"))
    return msgs


# The demo program's rule: three tags, multi-property count atoms, a three-step sequence.
DEMO_RULE = {
    "rule_id": "demo",
    "rule_name": "demo program rule",
    "trigger": {"event_type": "pay_success", "properties": {}, "start_ms": -1, "end_ms": -1},
    "profile": {"segment": "active", "vip": "n"},
    "counts": [
        {"event_type": "item_click", "properties": {"band": "hi", "page": "detail"}, "threshold": 2,
         "start_ms": -1, "end_ms": -1, "trailing_ms": None},
        {"event_type": "add_to_cart", "properties": {"band": "hi"}, "threshold": 1,
         "start_ms": -1, "end_ms": -1, "trailing_ms": None},
        {"event_type": "page_view", "properties": {"page": "promo"}, "threshold": 1,
         "start_ms": 1778198400000, "end_ms": -1, "trailing_ms": None},
    ],
    "sequence": [
        {"event_type": "search", "properties": {}, "start_ms": -1, "end_ms": -1, "trailing_ms": None},
        {"event_type": "item_click", "properties": {"band": "hi"}, "start_ms": -1, "end_ms": -1,
         "trailing_ms": None},
        {"event_type": "add_to_cart", "properties": {"band": "hi"}, "start_ms": -1, "end_ms": -1,
         "trailing_ms": None},
    ],
    "created_ms": 0,
}


def rules_frame(spark: SparkSession, rules: list[dict], like: DataFrame) -> DataFrame:
    """Rule definitions given in code, in the schema of a stored rules table."""
    return spark.createDataFrame(rules, schema=like.schema)


def rule_match_multi_property(spark: SparkSession, base_dir: str) -> DataFrame:
    """The demo rule shape (several tags, multi-property atoms, three steps) over the archive."""
    history, stored, profiles = _inputs(spark, base_dir)
    return match_rules(history, rules_frame(spark, [DEMO_RULE], stored), profiles)


# ---------------------------------------------------------------------------
# reference SQL (DuckDB) for tests

def rule_match_sql(events_sql: str = CLEAN_EVENTS, trigger_where: str = "true",
                   rules_sql: str = "rules") -> str:
    """Rule matching as brute force over each trigger's whole history (DuckDB).

    Self-joins, correlated counts and greedy step chains: no technique shared
    with the windowed Spark plan.  ``events_sql`` gives the event set,
    ``trigger_where`` restricts which of its events may trigger (over alias
    ``e``), ``rules_sql`` the rule set.  Handles sequences of up to three steps.
    """
    return f"""
WITH rs AS (SELECT * FROM {rules_sql}),
e AS ({events_sql}),
t AS (
  SELECT r.rule_id, e.seq, e.device_id, e.ts_ms
  FROM rs r JOIN e ON e.event_type = r."trigger".event_type
  WHERE {props_ok('e.properties', 'r."trigger".properties')} AND {in_range('e.ts_ms', 'r."trigger"')}
    AND ({trigger_where})
),
tp AS (
  SELECT t.* FROM t JOIN rs r USING (rule_id) LEFT JOIN device_profiles p USING (device_id)
  WHERE {props_ok('p.tags', 'r.profile')}
),
ca AS (SELECT rule_id, unnest(counts) AS a FROM rs),
h AS (
  SELECT tp.rule_id, tp.seq AS trig, tp.ts_ms AS trig_ts, x.seq, x.ts_ms, x.event_type, x.properties
  FROM tp JOIN e x ON x.device_id = tp.device_id
   AND (x.ts_ms < tp.ts_ms OR (x.ts_ms = tp.ts_ms AND x.seq <= tp.seq))
),
count_fail AS (
  SELECT DISTINCT tp.rule_id, tp.seq
  FROM tp JOIN ca USING (rule_id)
  WHERE (SELECT count(*) FROM h
         WHERE h.rule_id = tp.rule_id AND h.trig = tp.seq AND h.event_type = ca.a.event_type
           AND {props_ok('h.properties', 'ca.a.properties')} AND {in_range('h.ts_ms', 'ca.a')}
           AND (ca.a.trailing_ms IS NULL OR h.ts_ms >= h.trig_ts - ca.a.trailing_ms)
        ) < ca.a.threshold
),
hs AS (
  SELECT h.*, s.i, s.st
  FROM h JOIN (SELECT rule_id, unnest(sequence) AS st, generate_subscripts(sequence, 1) AS i
               FROM rs) s USING (rule_id)
  WHERE h.event_type = s.st.event_type AND {props_ok('h.properties', 's.st.properties')}
    AND {in_range('h.ts_ms', 's.st')}
    AND (s.st.trailing_ms IS NULL OR h.ts_ms >= h.trig_ts - s.st.trailing_ms)
),
g1 AS (SELECT rule_id, trig, min({{'t': ts_ms, 's': seq}}) AS p FROM hs WHERE i = 1 GROUP BY ALL),
g2 AS (SELECT hs.rule_id, hs.trig, min({{'t': hs.ts_ms, 's': hs.seq}}) AS p FROM hs JOIN g1 USING (rule_id, trig)
       WHERE hs.i = 2 AND {{'t': hs.ts_ms, 's': hs.seq}} > g1.p GROUP BY ALL),
g3 AS (SELECT hs.rule_id, hs.trig, min({{'t': hs.ts_ms, 's': hs.seq}}) AS p FROM hs JOIN g2 USING (rule_id, trig)
       WHERE hs.i = 3 AND {{'t': hs.ts_ms, 's': hs.seq}} > g2.p GROUP BY ALL),
verdict AS (
  SELECT tp.*,
         (tp.rule_id, tp.seq) NOT IN (SELECT (rule_id, seq) FROM count_fail) AS counts_ok,
         (g1.p IS NOT NULL)::INT + (g2.p IS NOT NULL)::INT + (g3.p IS NOT NULL)::INT
           >= coalesce(len(r.sequence), 0) AS seq_ok
  FROM tp JOIN rs r USING (rule_id)
  LEFT JOIN g1 ON g1.rule_id = tp.rule_id AND g1.trig = tp.seq
  LEFT JOIN g2 ON g2.rule_id = tp.rule_id AND g2.trig = tp.seq
  LEFT JOIN g3 ON g3.rule_id = tp.rule_id AND g3.trig = tp.seq
)
SELECT rule_id, device_id, ts_ms, seq FROM verdict WHERE counts_ok AND seq_ok
"""


RULE_MATCH_SQL = rule_match_sql()

PROJECT_MATCH_SQL = f"SELECT rule_id, device_id, ts_ms FROM ({RULE_MATCH_SQL})"

MATCH_DAILY_SUMMARY_SQL = f"""
SELECT rule_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, count(*)::BIGINT AS matches,
       count(DISTINCT device_id)::BIGINT AS devices
FROM ({RULE_MATCH_SQL}) GROUP BY ALL
"""

def _filter_trigger_sql(events_sql: str = CLEAN_EVENTS) -> str:
    return f"""
WITH e AS ({events_sql})
SELECT r.rule_id, e.seq, e.device_id, e.ts_ms
FROM rules r JOIN e ON e.event_type = r.trigger.event_type
WHERE {props_ok('e.properties', 'r.trigger.properties')} AND {in_range('e.ts_ms', 'r.trigger')}
"""


FILTER_TRIGGER_SQL = _filter_trigger_sql()

JOIN_TRIGGER_PROFILE_SQL = f"""
SELECT t.* FROM ({FILTER_TRIGGER_SQL}) t JOIN rules r USING (rule_id)
LEFT JOIN device_profiles p USING (device_id)
WHERE {props_ok('p.tags', 'r.profile')}
"""

def _counts_at_sql(events_sql: str = CLEAN_EVENTS, default_trailing: int | None = None) -> str:
    recent = ("" if default_trailing is None else
              f"AND x.ts_ms >= t.ts_ms - coalesce(a.a.trailing_ms, {default_trailing})")
    return f"""
WITH e AS ({events_sql}),
t AS ({_filter_trigger_sql(events_sql)}),
a AS (SELECT rule_id, unnest(counts) AS a, generate_subscripts(counts, 1) - 1 AS atom_idx FROM rules)
SELECT t.rule_id, t.seq, a.atom_idx::INT AS atom_idx,
       (SELECT count(*) FROM e x WHERE x.device_id = t.device_id
          AND (x.ts_ms < t.ts_ms OR (x.ts_ms = t.ts_ms AND x.seq <= t.seq)) {recent}
          AND x.event_type = a.a.event_type AND {props_ok('x.properties', 'a.a.properties')}
          AND {in_range('x.ts_ms', 'a.a')})::BIGINT AS cnt
FROM t JOIN a USING (rule_id)
"""


COUNTS_AT_TRIGGER_SQL = _counts_at_sql()
COUNTS_TRAILING_SQL = _counts_at_sql(default_trailing=259200000)


def _steps_at_trigger_sql(trailing: bool, events_sql: str = CLEAN_EVENTS) -> str:
    recent = "AND h.ts_ms >= h.trig_ts - coalesce(s.st.trailing_ms, 259200000)" if trailing else ""
    return f"""
WITH e AS ({events_sql}),
t AS ({_filter_trigger_sql(events_sql)}),
h AS (SELECT t.rule_id, t.seq AS trig, t.ts_ms AS trig_ts, x.seq, x.ts_ms, x.event_type, x.properties
      FROM t JOIN e x ON x.device_id = t.device_id
       AND (x.ts_ms < t.ts_ms OR (x.ts_ms = t.ts_ms AND x.seq <= t.seq))),
hs AS (SELECT h.*, s.i FROM h JOIN (SELECT rule_id, unnest(sequence) AS st,
                                            generate_subscripts(sequence, 1) AS i FROM rules) s USING (rule_id)
       WHERE h.event_type = s.st.event_type AND {props_ok('h.properties', 's.st.properties')}
         AND {in_range('h.ts_ms', 's.st')} {recent}),
g1 AS (SELECT rule_id, trig, min({{'t': ts_ms, 's': seq}}) AS p FROM hs WHERE i = 1 GROUP BY ALL),
g2 AS (SELECT hs.rule_id, hs.trig, min({{'t': hs.ts_ms, 's': hs.seq}}) AS p FROM hs JOIN g1 USING (rule_id, trig)
       WHERE hs.i = 2 AND {{'t': hs.ts_ms, 's': hs.seq}} > g1.p GROUP BY ALL),
g3 AS (SELECT hs.rule_id, hs.trig, min({{'t': hs.ts_ms, 's': hs.seq}}) AS p FROM hs JOIN g2 USING (rule_id, trig)
       WHERE hs.i = 3 AND {{'t': hs.ts_ms, 's': hs.seq}} > g2.p GROUP BY ALL)
SELECT t.rule_id, t.seq,
       ((g1.p IS NOT NULL)::INT + (g2.p IS NOT NULL)::INT + (g3.p IS NOT NULL)::INT)::INT AS max_step
FROM t JOIN rules r USING (rule_id)
LEFT JOIN g1 ON g1.rule_id = t.rule_id AND g1.trig = t.seq
LEFT JOIN g2 ON g2.rule_id = t.rule_id AND g2.trig = t.seq
LEFT JOIN g3 ON g3.rule_id = t.rule_id AND g3.trig = t.seq
WHERE len(r.sequence) > 0
"""


SEQUENCE_AT_TRIGGER_SQL = _steps_at_trigger_sql(False)
SEQUENCE_TRAILING_SQL = _steps_at_trigger_sql(True)


def _sql_literal(value) -> str:
    """A Python rule value as a DuckDB literal (maps of strings, lists, structs)."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return f"{value}::BIGINT"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if isinstance(value, list):
        return "[" + ", ".join(_sql_literal(v) for v in value) + "]"
    raise TypeError(type(value))


def _atom_literal(a: dict, with_threshold: bool, with_trailing: bool = True) -> str:
    props = ", ".join(f"{_sql_literal(k)}: {_sql_literal(v)}" for k, v in a["properties"].items())
    parts = [f"'event_type': {_sql_literal(a['event_type'])}",
             f"'properties': MAP {{{props}}}::MAP(VARCHAR, VARCHAR)"]
    if with_threshold:
        parts.append(f"'threshold': {a['threshold']}::INT")
    parts += [f"'start_ms': {a['start_ms']}::BIGINT", f"'end_ms': {a['end_ms']}::BIGINT"]
    if with_trailing:
        parts.append(f"'trailing_ms': {_sql_literal(a['trailing_ms'])}::BIGINT")
    return "{" + ", ".join(parts) + "}"


def rule_literal_sql(rule: dict) -> str:
    """A one-row rules table for a rule defined in code."""
    prof = ", ".join(f"{_sql_literal(k)}: {_sql_literal(v)}" for k, v in rule["profile"].items())
    counts = "[" + ", ".join(_atom_literal(a, True) for a in rule["counts"]) + "]"
    seq = "[" + ", ".join(_atom_literal(a, False) for a in rule["sequence"]) + "]"
    return (f"(SELECT {_sql_literal(rule['rule_id'])} AS rule_id, "
            f"{_atom_literal(rule['trigger'], False, False)} AS \"trigger\", "
            f"MAP {{{prof}}}::MAP(VARCHAR, VARCHAR) AS profile, {counts} AS counts, {seq} AS sequence)")


RULE_MATCH_MULTI_PROPERTY_SQL = rule_match_sql(rules_sql=rule_literal_sql(DEMO_RULE))

RULE_GATE_FUNNEL_SQL = rule_match_sql().replace(
    "SELECT rule_id, device_id, ts_ms, seq FROM verdict WHERE counts_ok AND seq_ok", """
SELECT r.rule_id,
       (SELECT count(*) FROM t WHERE t.rule_id = r.rule_id)::BIGINT AS triggers,
       (SELECT count(*) FROM tp WHERE tp.rule_id = r.rule_id)::BIGINT AS after_profile,
       (SELECT count(*) FROM verdict v WHERE v.rule_id = r.rule_id AND v.counts_ok)::BIGINT AS after_counts,
       (SELECT count(*) FROM verdict v WHERE v.rule_id = r.rule_id AND v.counts_ok AND v.seq_ok)::BIGINT
         AS matches
FROM rs r""")

JOIN_TRIGGER_HISTORY_SQL = f"""
WITH m AS ({RULE_MATCH_SQL}),
e AS ({CLEAN_EVENTS}),
a AS (SELECT rule_id, unnest(counts) AS a, generate_subscripts(counts, 1) - 1 AS atom_idx FROM rules)
SELECT m.rule_id, m.seq AS trigger_seq, a.atom_idx::INT AS atom_idx, x.seq AS event_seq,
       x.ts_ms AS event_ts_ms
FROM m JOIN a USING (rule_id) JOIN e x ON x.device_id = m.device_id
WHERE (x.ts_ms < m.ts_ms OR (x.ts_ms = m.ts_ms AND x.seq <= m.seq))
  AND x.event_type = a.a.event_type AND {props_ok('x.properties', 'a.a.properties')}
  AND {in_range('x.ts_ms', 'a.a')}
  AND (a.a.trailing_ms IS NULL OR x.ts_ms >= m.ts_ms - a.a.trailing_ms)
"""
