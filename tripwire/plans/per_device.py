"""Per-device analytics over the whole archive: counts, thresholds, sequence progress, filters.

Counts are plain aggregations: clean events meet the condition table in one
broadcast left join, then ``groupBy(device_id, cid)`` with map-side partial
aggregation, so a device with a third of all events is pre-aggregated in
every task before the shuffle.  Each device's counts fit in a small map
(one entry per distinct condition), which the per-rule answers read.

Sequences use the time-bucketed fold of :mod:`tripwire.operators.progress`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.functions.atoms import in_range, props_match
from tripwire.operators.conditions import (
    TRAILING_IGNORED,
    build_conditions,
    rule_conditions,
    small,
)
from tripwire.operators.matching import filter_profile_tags as _filter_profile_tags
from tripwire.operators.matching import single_step_hits
from tripwire.operators.progress import sequence_final
from tripwire.plans.rule_eval import valid_events
from tripwire.plans.sql_parts import CLEAN_EVENTS
from tripwire.plans.sql_parts import in_range as _sql_range
from tripwire.plans.sql_parts import props_ok as _sql_props
from tripwire.sources.archive import clean_events, read_table

EVENT_COLS = ["seq", "device_id", "ts_ms", "event_type", "properties"]


def _lit(value, dtype: T.DataType) -> Column:
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.StructType):
        return F.struct(*[_lit(value[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        if not value:
            return F.array().cast(dtype)
        return F.array(*[_lit(v, dtype.elementType) for v in value])
    return F.lit(value).cast(dtype)


def _literal_rows(df: DataFrame) -> Column:
    """A small rule-derived table as a literal array of structs (bounded by the rule set)."""
    return _lit(df.collect(), T.ArrayType(df.schema))


def _count_maps(events: DataFrame, count_conds: DataFrame, max_props: int | None = None) -> DataFrame:
    """device_id, m: map of cid to count, for every device with a valid event.

    Copies of an event are removed after matching, so only ids are shuffled; events that match
    nothing shrink to one row per device before that.
    """
    c = small(count_conds)
    cond = ((events["event_type"] == c["event_type"])
            & props_match(events["properties"], c["req"], max_props)
            & in_range(events["ts_ms"], c["c_start"], c["c_end"]))
    per = (events.join(c, cond, "left")
           .select(events["device_id"], c["cid"], F.when(c["cid"].isNotNull(), events["seq"]).alias("seq")).distinct()
           .groupBy("device_id", "cid").agg(F.count(F.lit(1)).alias("n")))
    return per.groupBy("device_id").agg(F.map_from_entries(F.collect_list(
        F.when(F.col("cid").isNotNull(), F.struct("cid", "n")))).alias("m"))


def count_atoms_per_device(history: DataFrame, rules: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """device_id, rule_id, atom_idx, threshold, cnt for every device and count atom.

    ``events`` (valid ones, copies allowed) replaces the archive when given.
    """
    cs = build_conditions(rules, count_trailing=TRAILING_IGNORED)
    ev = events if events is not None else valid_events(history)
    maps = _count_maps(ev, cs.count_conds, cs.max_props)
    atoms = _literal_rows(cs.count_atoms.select("rule_id", "atom_idx", "threshold", "cid"))
    return maps.select("device_id", "m", F.explode(atoms).alias("a")).select(
        "device_id", "a.rule_id", "a.atom_idx", "a.threshold",
        F.coalesce(F.col("m")[F.col("a.cid")], F.lit(0)).cast("bigint").alias("cnt"))


def count_atoms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rule's count atoms per device in one pass over the archive, zeros included."""
    history, rules = read_table(spark, base_dir, "event_history"), read_table(spark, base_dir, "rules")
    return count_atoms_per_device(history, rules).select("device_id", "rule_id", "atom_idx", "cnt")


def count_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule, devices whose whole-archive counts reach every threshold."""
    history, rules = read_table(spark, base_dir, "event_history"), read_table(spark, base_dir, "rules")
    cs = build_conditions(rules, count_trailing=TRAILING_IGNORED)
    maps = _count_maps(valid_events(history), cs.count_conds, cs.max_props)
    per_rule = (cs.count_atoms.groupBy("rule_id").agg(
        F.collect_list(F.struct("cid", "threshold")).alias("atoms")))
    per_rule = rules.select("rule_id").join(per_rule, "rule_id", "left").select(
        "rule_id", F.coalesce("atoms", F.array().cast("array<struct<cid:int,threshold:int>>")).alias("atoms"))
    lit_rules = _literal_rows(per_rule)
    x = maps.select("device_id", "m", F.explode(lit_rules).alias("r"))
    ok = F.forall("r.atoms", lambda a: F.coalesce(F.col("m")[a["cid"]], F.lit(0)) >= a["threshold"])
    return x.where(ok).select(F.col("r.rule_id").alias("rule_id"), "device_id")


COUNT_ATOM_EVENT = "pay_success"
COUNT_ATOM_START_MS = 1777593600000


def count_atom(spark: SparkSession, base_dir: str, event_type: str = COUNT_ATOM_EVENT,
               start_ms: int | None = COUNT_ATOM_START_MS, end_ms: int | None = None) -> DataFrame:
    """Per device with a clean event, the clean events matching one atom over its range."""
    ev = clean_events(read_table(spark, base_dir, "event_history"), columns=EVENT_COLS)
    match = (F.col("event_type") == event_type) & in_range(
        F.col("ts_ms"), F.lit(start_ms).cast("bigint"), F.lit(end_ms).cast("bigint"))
    return ev.groupBy("device_id").agg(F.count_if(match).cast("bigint").alias("cnt"))


def sequence_steps_per_device(history: DataFrame, rules: DataFrame, use_ranges: bool = True,
                              events: DataFrame | None = None) -> DataFrame:
    """rule_id, device_id, n, max_step for every rule with steps and device with a clean event."""
    cs = build_conditions(rules, step_trailing=TRAILING_IGNORED, use_ranges=use_ranges)
    ev = events if events is not None else valid_events(history)
    final = sequence_final(single_step_hits(ev, cs.seq_conds, cs.n_max, cs.max_props), cs.n_max)
    per_dev = final.groupBy("device_id").agg(
        F.map_from_entries(F.collect_list(F.struct("cid", "max_step"))).alias("m"))
    devices = ev.select("device_id").distinct()
    lit_rules = _literal_rows(cs.seq_rules.select("rule_id", "cid", "n"))
    x = devices.join(per_dev, "device_id", "left").select(
        "device_id", "m", F.explode(lit_rules).alias("r"))
    return x.select(F.col("r.rule_id").alias("rule_id"), "device_id", F.col("r.n").alias("n"),
                    F.coalesce(F.col("m")[F.col("r.cid")], F.lit(0)).cast("int").alias("max_step"))


def sequence_max_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule and device, the longest prefix of the steps done in order within each step's range."""
    history, rules = read_table(spark, base_dir, "event_history"), read_table(spark, base_dir, "rules")
    return sequence_steps_per_device(history, rules).select("rule_id", "device_id", "max_step")


def sequence_max_step_all_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """As sequence_max_step with every step's time range ignored."""
    history, rules = read_table(spark, base_dir, "event_history"), read_table(spark, base_dir, "rules")
    return sequence_steps_per_device(history, rules, use_ranges=False).select(
        "rule_id", "device_id", "max_step")


def sequence_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule, devices that completed every step; rules without steps accept every device."""
    history, rules = read_table(spark, base_dir, "event_history"), read_table(spark, base_dir, "rules")
    steps = sequence_steps_per_device(history, rules)
    done = steps.where(F.col("max_step") >= F.col("n")).select("rule_id", "device_id")
    open_rules = rules.where(F.coalesce(F.size("sequence"), F.lit(0)) <= 0).select("rule_id")
    devices = clean_events(history, columns=["seq", "device_id"]).select("device_id").distinct()
    everyone = devices.select("device_id", F.explode(_literal_rows(open_rules)).alias("r")).select(
        F.col("r.rule_id").alias("rule_id"), "device_id")
    return done.unionByName(everyone)


def sequence_prefix_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """A 0/1 flag per device and step prefix; a device's flags sum to its max_step."""
    history, rules = read_table(spark, base_dir, "event_history"), read_table(spark, base_dir, "rules")
    steps = sequence_steps_per_device(history, rules)
    return steps.select("rule_id", "device_id", "max_step",
                        F.explode(F.sequence(F.lit(1), F.col("n"))).alias("step")).select(
        "rule_id", "device_id", F.col("step").cast("int").alias("step"),
        (F.col("max_step") >= F.col("step")).cast("int").alias("reached"))


def sequence_funnel_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule and step, how many devices reached it."""
    flags = sequence_prefix_flags(spark, base_dir)
    return flags.groupBy("rule_id", "step").agg(F.sum("reached").cast("bigint").alias("devices"))


# ---------------------------------------------------------------------------
# filters

def _atom_rows(rules: DataFrame, kind: str, use_ranges: bool) -> DataFrame:
    conds = rule_conditions(rules).where(F.col("kind") == kind)
    if not use_ranges:
        conds = conds.withColumn("start_ms", F.lit(None).cast("bigint")).withColumn(
            "end_ms", F.lit(None).cast("bigint"))
    return conds.select("rule_id", F.col("idx").alias("atom_idx"), "event_type",
                        F.col("properties").alias("req"), F.col("start_ms").alias("c_start"),
                        F.col("end_ms").alias("c_end"))


def _matching(events: DataFrame, atoms: DataFrame) -> DataFrame:
    j = events.join(small(atoms), "event_type")
    return j.where(props_match(F.col("properties"), F.col("req"))
                   & in_range(F.col("ts_ms"), F.col("c_start"), F.col("c_end")))


def _types_filter(rules: DataFrame, kind: str) -> list[str]:
    return [r[0] for r in rule_conditions(rules).where(F.col("kind") == kind)
            .select("event_type").distinct().collect() if r[0] is not None]


def _filter_atoms(spark: SparkSession, base_dir: str, use_ranges: bool) -> DataFrame:
    history, rules = read_table(spark, base_dir, "event_history"), read_table(spark, base_dir, "rules")
    types = _types_filter(rules, "count")
    ev = clean_events(history, where=F.col("event_type").isin(types), columns=EVENT_COLS)
    return _matching(ev, _atom_rows(rules, "count", use_ranges)).select(
        "rule_id", "atom_idx", "seq", "device_id", "ts_ms")


def filter_atom(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events matching each count atom by type and properties (ranges ignored)."""
    return _filter_atoms(spark, base_dir, use_ranges=False)


def filter_atom_in_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events matching each count atom within its inclusive range."""
    return _filter_atoms(spark, base_dir, use_ranges=True)


def filter_any_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule, clean events matching at least one sequence step within its range."""
    history, rules = read_table(spark, base_dir, "event_history"), read_table(spark, base_dir, "rules")
    types = _types_filter(rules, "step")
    ev = clean_events(history, where=F.col("event_type").isin(types), columns=EVENT_COLS)
    return (_matching(ev, _atom_rows(rules, "step", True))
            .select("rule_id", "seq", "device_id", "ts_ms").dropDuplicates(["rule_id", "seq"]))


def filter_profile_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule, profiled devices whose tags satisfy all its required tags."""
    return _filter_profile_tags(read_table(spark, base_dir, "device_profiles"),
                                read_table(spark, base_dir, "rules"))


def audience_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule, profiled devices passing its profile condition, and how many were active."""
    rules = read_table(spark, base_dir, "rules")
    aud = _filter_profile_tags(read_table(spark, base_dir, "device_profiles"), rules)
    active = (clean_events(read_table(spark, base_dir, "event_history"), columns=["seq", "device_id"])
              .select("device_id").distinct().withColumn("active", F.lit(True)))
    agg = (aud.join(active, "device_id", "left").groupBy("rule_id")
           .agg(F.count(F.lit(1)).alias("profiled"), F.count_if(F.col("active")).alias("active")))
    return rules.select("rule_id").join(agg, "rule_id", "left").select(
        "rule_id", F.coalesce("profiled", F.lit(0)).cast("bigint").alias("profiled"),
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"))


# ---------------------------------------------------------------------------
# reference SQL (DuckDB) for tests


def _count_atoms_sql(events_sql: str) -> str:
    return f"""
WITH e AS ({events_sql}),
a AS (SELECT rule_id, unnest(counts) AS a, generate_subscripts(counts, 1) - 1 AS atom_idx FROM rules),
d AS (SELECT DISTINCT device_id FROM e)
SELECT d.device_id, a.rule_id, a.atom_idx::INT AS atom_idx,
       (SELECT count(*) FROM e WHERE e.device_id = d.device_id AND e.event_type = a.a.event_type
          AND {_sql_props('e.properties', 'a.a.properties')} AND {_sql_range('e.ts_ms', 'a.a')})::BIGINT AS cnt
FROM d, a
"""


COUNT_ATOMS_SQL = _count_atoms_sql(CLEAN_EVENTS)

COUNT_THRESHOLDS_SQL = f"""
WITH c AS ({COUNT_ATOMS_SQL}),
t AS (SELECT rule_id, unnest(counts) AS a, generate_subscripts(counts, 1) - 1 AS atom_idx FROM rules),
d AS (SELECT DISTINCT device_id FROM c)
SELECT r.rule_id, d.device_id FROM rules r, d
WHERE NOT EXISTS (SELECT 1 FROM c JOIN t ON c.rule_id = t.rule_id AND c.atom_idx = t.atom_idx
                  WHERE c.device_id = d.device_id AND c.rule_id = r.rule_id AND c.cnt < t.a.threshold)
"""

COUNT_ATOM_SQL = f"""
WITH e AS ({CLEAN_EVENTS})
SELECT device_id, count(*) FILTER (WHERE event_type = 'pay_success' AND ts_ms >= 1777593600000)::BIGINT AS cnt
FROM e GROUP BY device_id
"""


def _sequence_steps_sql(use_ranges: bool, events_sql: str = CLEAN_EVENTS) -> str:
    rng = (lambda ts, a: _sql_range(ts, a)) if use_ranges else (lambda ts, a: "true")
    return f"""
WITH e AS ({events_sql}),
st AS (SELECT rule_id, unnest(sequence) AS s, generate_subscripts(sequence, 1) AS i FROM rules
       WHERE len(sequence) > 0),
hs AS (SELECT st.rule_id, st.i, e.device_id, e.ts_ms, e.seq FROM st JOIN e ON e.event_type = st.s.event_type
       WHERE {_sql_props('e.properties', 'st.s.properties')} AND {rng('e.ts_ms', 'st.s')}),
g1 AS (SELECT rule_id, device_id, min({{'t': ts_ms, 's': seq}}) AS p FROM hs WHERE i = 1 GROUP BY ALL),
g2 AS (SELECT hs.rule_id, hs.device_id, min({{'t': hs.ts_ms, 's': hs.seq}}) AS p FROM hs JOIN g1 USING (rule_id, device_id)
       WHERE hs.i = 2 AND {{'t': hs.ts_ms, 's': hs.seq}} > g1.p GROUP BY ALL),
g3 AS (SELECT hs.rule_id, hs.device_id, min({{'t': hs.ts_ms, 's': hs.seq}}) AS p FROM hs JOIN g2 USING (rule_id, device_id)
       WHERE hs.i = 3 AND {{'t': hs.ts_ms, 's': hs.seq}} > g2.p GROUP BY ALL),
d AS (SELECT DISTINCT device_id FROM e)
SELECT r.rule_id, d.device_id,
       ((g1.p IS NOT NULL)::INT + (g2.p IS NOT NULL)::INT + (g3.p IS NOT NULL)::INT)::INT AS max_step
FROM rules r CROSS JOIN d
LEFT JOIN g1 ON g1.rule_id = r.rule_id AND g1.device_id = d.device_id
LEFT JOIN g2 ON g2.rule_id = r.rule_id AND g2.device_id = d.device_id
LEFT JOIN g3 ON g3.rule_id = r.rule_id AND g3.device_id = d.device_id
WHERE len(r.sequence) > 0
"""


SEQUENCE_MAX_STEP_SQL = _sequence_steps_sql(True)
SEQUENCE_MAX_STEP_ALL_TIME_SQL = _sequence_steps_sql(False)

FILTER_ATOM_SQL = f"""
WITH e AS ({CLEAN_EVENTS}),
a AS (SELECT rule_id, unnest(counts) AS a, generate_subscripts(counts, 1) - 1 AS atom_idx FROM rules)
SELECT a.rule_id, a.atom_idx::INT AS atom_idx, e.seq, e.device_id, e.ts_ms
FROM a JOIN e ON e.event_type = a.a.event_type WHERE {_sql_props('e.properties', 'a.a.properties')}
"""

FILTER_ATOM_IN_RANGE_SQL = FILTER_ATOM_SQL.rstrip() + f" AND {_sql_range('e.ts_ms', 'a.a')}\n"

FILTER_ANY_STEP_SQL = f"""
WITH e AS ({CLEAN_EVENTS}),
st AS (SELECT rule_id, unnest(sequence) AS s FROM rules)
SELECT DISTINCT st.rule_id, e.seq, e.device_id, e.ts_ms
FROM st JOIN e ON e.event_type = st.s.event_type
WHERE {_sql_props('e.properties', 'st.s.properties')} AND {_sql_range('e.ts_ms', 'st.s')}
"""

FILTER_PROFILE_TAGS_SQL = f"""
SELECT r.rule_id, p.device_id FROM rules r, device_profiles p
WHERE {_sql_props('p.tags', 'r.profile')}
"""

AUDIENCE_SIZE_SQL = f"""
WITH e AS ({CLEAN_EVENTS}),
f AS ({FILTER_PROFILE_TAGS_SQL})
SELECT r.rule_id, count(f.device_id)::BIGINT AS profiled,
       count(f.device_id) FILTER (WHERE f.device_id IN (SELECT device_id FROM e))::BIGINT AS active
FROM rules r LEFT JOIN f USING (rule_id) GROUP BY r.rule_id
"""

SEQUENCE_MATCH_SQL = f"""
WITH m AS ({SEQUENCE_MAX_STEP_SQL}),
d AS (SELECT DISTINCT device_id FROM ({CLEAN_EVENTS}))
SELECT m.rule_id, m.device_id FROM m JOIN rules r USING (rule_id) WHERE m.max_step >= len(r.sequence)
UNION ALL
SELECT r.rule_id, d.device_id FROM rules r, d WHERE coalesce(len(r.sequence), 0) = 0
"""

SEQUENCE_PREFIX_FLAGS_SQL = f"""
WITH m AS ({SEQUENCE_MAX_STEP_SQL})
SELECT m.rule_id, m.device_id, s.step::INT AS step, (m.max_step >= s.step)::INT AS reached
FROM m JOIN rules r USING (rule_id), LATERAL (SELECT unnest(range(1, len(r.sequence) + 1)) AS step) s
"""

SEQUENCE_FUNNEL_REPORT_SQL = f"""
SELECT rule_id, step, sum(reached)::BIGINT AS devices FROM ({SEQUENCE_PREFIX_FLAGS_SQL}) GROUP BY ALL
"""
