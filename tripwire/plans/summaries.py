"""Stored condition results: refresh, merge, expiry, coverage and incremental advance.

A summary row holds one device's value for one condition (a count atom, or a
whole sequence) over the event-time range it covers.  Conditions are keyed by
``cond_key`` (rule-independent) and their range start; the nightly refresh
recomputes every row up to the archive cut-off, the incremental jobs advance
stored rows from the events after their covered end only, and the merge
keeps the newest row per key.  Every job writes a new table version and never
overwrites the table it reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.atoms import in_range, open_end, open_start, props_match, start_or_zero
from tripwire.operators.conditions import (
    _ordered_steps,
    build_conditions,
    rule_conditions,
    sequence_key,
    small,
)
from tripwire.operators.matching import single_step_hits, step_hits, trigger_events
from tripwire.operators.progress import sequence_final
from tripwire.plans.per_device import _count_maps, _literal_rows
from tripwire.plans.rule_eval import valid_events
from tripwire.plans.sql_parts import CLEAN_EVENTS, RULE_ATOMS, TOPIC_EVENTS
from tripwire.plans.sql_parts import atom_text as sql_atom_text
from tripwire.plans.sql_parts import in_range as sql_range
from tripwire.plans.sql_parts import props_ok as sql_props
from tripwire.session import new_run_dir
from tripwire.sources import archive, topic
from tripwire.sources.archive import clean_events, read_table

EVENT_COLS = ["seq", "device_id", "ts_ms", "event_type", "properties"]
SUMMARY_COLS = ["device_id", "cond_key", "value", "covered_start_ms", "covered_end_ms", "computed_at_ms"]
# Archive cut-off of the bundled tables (2026-05-29 00:00 UTC) and the default retention (4 h).
AS_OF_MS = 1780012800000
RETENTION_MS = 14_400_000


def capped_rules(rules: DataFrame, as_of_ms: int) -> DataFrame:
    """Rules reduced to summarisable conditions, with ranges ending before ``as_of_ms``.

    Count atoms with a trailing period and sequences with any trailing step
    are dropped (a trailing window cannot be resumed).  Each end becomes the
    smaller of the range end (open = ``as_of_ms - 1``) and ``as_of_ms - 1``;
    sequence steps are also held inside the first step's start and end.
    """
    last = F.lit(as_of_ms - 1).cast("bigint")

    def cap(end: Column, limit: Column) -> Column:
        return F.least(F.coalesce(open_end(end), limit), limit)

    counts = F.transform(F.filter(F.coalesce("counts", F.array()), lambda a: a["trailing_ms"].isNull()),
                         lambda a: a.withField("end_ms", cap(a["end_ms"], last)))
    seq = F.coalesce(F.col("sequence"), F.array())
    first_start = F.coalesce(open_start(seq[0]["start_ms"]), F.lit(0).cast("bigint"))
    seq_end = cap(seq[0]["end_ms"], last)
    steps = F.when(
        (F.size(seq) > 0) & F.forall(seq, lambda s: s["trailing_ms"].isNull()),
        F.transform(seq, lambda s: s.withField(
            "start_ms", F.greatest(F.coalesce(open_start(s["start_ms"]), F.lit(0).cast("bigint")),
                                   first_start))
            .withField("end_ms", F.least(cap(s["end_ms"], seq_end), seq_end))))
    return rules.select("rule_id", "rule_name", "trigger", "profile", counts.alias("counts"),
                        steps.alias("sequence"), "created_ms")


def _summary_conditions(rules: DataFrame, as_of_ms: int):
    """Compiled capped conditions plus, per cid: cond_key, covered start and end."""
    capped = capped_rules(rules, as_of_ms)
    cs = build_conditions(capped)
    conds = rule_conditions(capped)
    count_keys = (conds.where(F.col("kind") == "count")
                  .select("rule_id", F.col("idx").alias("atom_idx"), "cond_key",
                          start_or_zero(F.col("start_ms")).alias("start_ms"),
                          F.col("end_ms").alias("end_ms"))
                  .join(cs.count_atoms, ["rule_id", "atom_idx"])
                  .select("cid", "cond_key", "start_ms", "end_ms").dropDuplicates(["cid"]))
    seq_keys = (_ordered_steps(conds).select(
        "rule_id", sequence_key(F.col("steps")).alias("cond_key"),
        start_or_zero(F.col("steps")[0]["start_ms"]).alias("start_ms"),
        F.col("steps")[0]["end_ms"].alias("end_ms"))
        .join(cs.seq_rules, "rule_id").select("cid", "cond_key", "start_ms", "end_ms", "n")
        .dropDuplicates(["cid"]))
    return cs, count_keys, seq_keys


def refresh_rows(history: DataFrame, rules: DataFrame, as_of_ms: int) -> DataFrame:
    """Every summarisable (condition, start) for every device with a clean event, recomputed."""
    cs, count_keys, seq_keys = _summary_conditions(rules, as_of_ms)
    ev = valid_events(history).where(F.col("ts_ms") < F.lit(as_of_ms))
    devices = valid_events(history).select("device_id").distinct()
    maps = _count_maps(ev, cs.count_conds, cs.max_props)
    counts = (devices.join(maps, "device_id", "left")
              .select("device_id", "m", F.explode(_literal_rows(count_keys)).alias("k"))
              .select("device_id", F.col("k.cond_key").alias("cond_key"),
                      F.coalesce(F.col("m")[F.col("k.cid")], F.lit(0)).cast("bigint").alias("value"),
                      F.col("k.start_ms").alias("covered_start_ms"),
                      F.col("k.end_ms").alias("covered_end_ms")))
    final = sequence_final(single_step_hits(ev, cs.seq_conds, cs.n_max, cs.max_props), cs.n_max)
    per_dev = final.groupBy("device_id").agg(
        F.map_from_entries(F.collect_list(F.struct("cid", "max_step"))).alias("m"))
    seqs = (devices.join(per_dev, "device_id", "left")
            .select("device_id", "m", F.explode(_literal_rows(seq_keys)).alias("k"))
            .select("device_id", F.col("k.cond_key").alias("cond_key"),
                    F.coalesce(F.col("m")[F.col("k.cid")], F.lit(0)).cast("bigint").alias("value"),
                    F.col("k.start_ms").alias("covered_start_ms"),
                    F.col("k.end_ms").alias("covered_end_ms")))
    return counts.unionByName(seqs).withColumn("computed_at_ms", F.lit(as_of_ms).cast("bigint"))


def merge_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per (device_id, cond_key, covered_start_ms): newest computed_at_ms wins.

    Ties go to the new row, then the greater covered end, then the greater
    value; exact copies collapse.
    """
    rows = (old.select(*SUMMARY_COLS, F.lit(0).alias("is_new"))
            .unionByName(new.select(*SUMMARY_COLS, F.lit(1).alias("is_new"))))
    best = rows.groupBy("device_id", "cond_key", "covered_start_ms").agg(F.max_by(
        F.struct(*SUMMARY_COLS),
        F.struct("computed_at_ms", "is_new", "covered_end_ms", "value")).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in SUMMARY_COLS])


def expire_summaries(stored: DataFrame, as_of_ms: int, retention_ms: int) -> DataFrame:
    """Stored rows computed within the retention period, exact copies once."""
    return stored.where(F.col("computed_at_ms") > F.lit(as_of_ms - retention_ms)).select(
        *SUMMARY_COLS).distinct()


def _latest(stored: DataFrame, keys: list[str]) -> DataFrame:
    best = stored.groupBy(*keys).agg(F.max_by(
        F.struct(*SUMMARY_COLS), F.struct("computed_at_ms", "covered_end_ms")).alias("r"))
    return best.select(*[F.col(f"r.{c}").alias(c) for c in SUMMARY_COLS])


def _advance_base(history: DataFrame, stored: DataFrame, keys: DataFrame, as_of_ms: int) -> DataFrame:
    """Per device and condition: its stored row (if any) next to the target end E.

    Covers every device with a clean event and every stored row of a current
    (cond_key, start).
    """
    latest = _latest(stored, ["device_id", "cond_key", "covered_start_ms"])
    devices = clean_events(history, columns=["seq", "device_id"]).select("device_id").distinct()
    grid = devices.select("device_id", F.explode(_literal_rows(keys)).alias("k")).select(
        "device_id", "k.*")
    k = small(keys).withColumnRenamed("start_ms", "covered_start_ms")
    st = latest.join(k, ["cond_key", "covered_start_ms"]).select(
        "device_id", "cid", F.col("value").alias("s_value"), F.col("covered_end_ms").alias("s_end"),
        F.col("computed_at_ms").alias("s_at"))
    g = grid.withColumnRenamed("start_ms", "covered_start_ms")
    return g.join(st, ["device_id", "cid"], "full_outer").join(
        small(k.select("cid", F.col("cond_key").alias("k_key"),
                       F.col("covered_start_ms").alias("k_start"), F.col("end_ms").alias("e"))),
        "cid").select("device_id", "cid", F.col("k_key").alias("cond_key"),
                      F.col("k_start").alias("covered_start_ms"), "e", "s_value", "s_end", "s_at")


def _finish(base: DataFrame, new_value: Column, as_of_ms: int) -> DataFrame:
    unchanged = F.col("s_end").isNotNull() & (F.col("s_end") >= F.col("e"))
    return base.select(
        "device_id", "cond_key",
        F.when(unchanged, F.col("s_value")).otherwise(new_value).cast("bigint").alias("value"),
        "covered_start_ms",
        F.when(unchanged, F.col("s_end")).otherwise(F.col("e")).cast("bigint").alias("covered_end_ms"),
        F.when(unchanged, F.col("s_at")).otherwise(F.lit(as_of_ms)).cast("bigint").alias("computed_at_ms"))


def advance_counts(history: DataFrame, stored: DataFrame, rules: DataFrame, as_of_ms: int) -> DataFrame:
    """Count summaries brought up to E from the events after each stored end only."""
    cs, count_keys, _ = _summary_conditions(rules, as_of_ms)
    base = _advance_base(history, stored, count_keys, as_of_ms)
    ev = clean_events(history, where=F.col("ts_ms") < F.lit(as_of_ms), columns=EVENT_COLS)
    c = small(cs.count_conds)
    hits = ev.join(c, "event_type").where(
        props_match(F.col("properties"), F.col("req"), cs.max_props)
        & in_range(F.col("ts_ms"), F.col("c_start"), F.col("c_end"))).select("device_id", "cid", "ts_ms")
    lower = base.select("device_id", "cid", "s_end")
    delta = (hits.join(lower, ["device_id", "cid"], "left")
             .where(F.col("s_end").isNull() | (F.col("ts_ms") > F.col("s_end")))
             .groupBy("device_id", "cid").agg(F.count(F.lit(1)).alias("delta")))
    b = base.join(delta, ["device_id", "cid"], "left")
    return _finish(b, F.coalesce(F.col("s_value"), F.lit(0)) + F.coalesce(F.col("delta"), F.lit(0)),
                   as_of_ms)


def advance_sequences(history: DataFrame, stored: DataFrame, rules: DataFrame, as_of_ms: int) -> DataFrame:
    """Sequence summaries resumed from the stored step over the events after the stored end."""
    cs, _, seq_keys = _summary_conditions(rules, as_of_ms)
    base = _advance_base(history, stored, seq_keys.drop("n"), as_of_ms)
    ev = clean_events(history, where=F.col("ts_ms") < F.lit(as_of_ms), columns=EVENT_COLS)
    hits = step_hits(ev, cs.seq_conds, cs.max_props)
    ends = base.select("device_id", "cid", "s_end", "s_value")
    fresh = (hits.join(ends, ["device_id", "cid"], "left")
             .where(F.col("s_end").isNull() | (F.col("ts_ms") > F.col("s_end")))
             .drop("s_end", "s_value"))
    start = base.where(F.col("s_value").isNotNull()).select(
        "device_id", "cid", F.col("s_value").alias("start_step"))
    final = sequence_final(fresh, cs.n_max, start=start)
    b = base.join(final, ["device_id", "cid"], "left")
    return _finish(b, F.coalesce(F.col("max_step").cast("bigint"), F.col("s_value"), F.lit(0)), as_of_ms)


def coverage_levels(stored: DataFrame, topic_events: DataFrame, rules: DataFrame) -> DataFrame:
    """Whole / partial / none per trigger request and count atom without a trailing period."""
    cs = build_conditions(rules)
    trig = trigger_events(topic_events.where(F.col("event_type").isin(cs.event_types)),
                          cs.triggers, cs.max_props).dropDuplicates(["rule_id", "seq"])
    atoms = rule_conditions(rules).where((F.col("kind") == "count") & F.col("trailing_ms").isNull()).select(
        "rule_id", F.col("idx").alias("atom_idx"), "cond_key",
        start_or_zero(F.col("start_ms")).alias("s"), F.col("end_ms").alias("end_ms"),
        F.col("threshold").alias("h"))
    req = trig.join(small(atoms), "rule_id").select(
        "rule_id", "seq", "atom_idx", "device_id", "cond_key", "s", "h",
        F.least(F.coalesce(F.col("end_ms"), F.col("ts_ms")), F.col("ts_ms")).alias("e"))
    latest = _latest(stored, ["device_id", "cond_key"])
    j = req.join(latest, ["device_id", "cond_key"], "left")
    level = (F.when((F.col("covered_start_ms") >= F.col("s")) & (F.col("covered_end_ms") <= F.col("e"))
                    & (F.col("value") >= F.col("h")), "whole")
             .when((F.col("covered_start_ms") == F.col("s")) & (F.col("covered_end_ms") <= F.col("e")),
                   "partial")
             .otherwise("none"))
    return j.select("rule_id", "seq", "atom_idx", "device_id", level.alias("level"))


# ---------------------------------------------------------------------------
# jobs over a data folder

def _tables(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "event_history"),
            read_table(spark, base_dir, "condition_summaries"),
            read_table(spark, base_dir, "rules"))


def summary_refresh(spark: SparkSession, base_dir: str, as_of_ms: int = AS_OF_MS,
                    out_path: str | None = None) -> DataFrame:
    """Nightly refresh: every summarisable condition recomputed up to the cut-off, written as a new version."""
    history, _, rules = _tables(spark, base_dir)
    fresh = refresh_rows(history, rules, as_of_ms).select(*SUMMARY_COLS)
    return archive.write_new_version(fresh, out_path or new_run_dir(spark, "refreshed-summaries"))


def summary_upsert(spark: SparkSession, base_dir: str, as_of_ms: int = AS_OF_MS,
                   out_path: str | None = None) -> DataFrame:
    """Refreshed rows merged into the stored summaries (newest wins), written as a new version."""
    history, stored, rules = _tables(spark, base_dir)
    merged = merge_summaries(stored, refresh_rows(history, rules, as_of_ms))
    return archive.write_new_version(merged, out_path or new_run_dir(spark, "summaries"))


def summary_expire(spark: SparkSession, base_dir: str, as_of_ms: int = AS_OF_MS,
                   retention_ms: int = RETENTION_MS) -> DataFrame:
    """Stored summaries without those older than the retention period."""
    return expire_summaries(read_table(spark, base_dir, "condition_summaries"), as_of_ms, retention_ms)


def summary_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far stored summaries answer each count-condition request made at a topic trigger."""
    msgs = topic.read_messages(spark, f"{base_dir.rstrip('/')}/event_messages.parquet")
    return coverage_levels(read_table(spark, base_dir, "condition_summaries"), topic.topic_events(msgs),
                           read_table(spark, base_dir, "rules"))


def counts_incremental(spark: SparkSession, base_dir: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """Stored count summaries advanced to the cut-off from later events only."""
    history, stored, rules = _tables(spark, base_dir)
    return advance_counts(history, stored, rules, as_of_ms)


def sequence_incremental(spark: SparkSession, base_dir: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """Stored sequence steps resumed from later events only."""
    history, stored, rules = _tables(spark, base_dir)
    return advance_sequences(history, stored, rules, as_of_ms)


def condition_seeds(stored: DataFrame, rules: DataFrame, cs, split_ms: int):
    """Stored summaries usable as seeds for the conditions of ``cs``.

    Per device and condition without a trailing period: the newest stored
    row (greatest computed_at_ms, then covered_end_ms) whose covered start is
    the condition's start (-1 read as 0) and whose covered end is before
    ``split_ms``.  Returns (count seeds, sequence seeds), each device_id,
    cid, value, covered_end_ms.
    """
    return _seeds_for(stored, rules, cs, split_ms)


def summary_keys(rules: DataFrame, cs):
    """(cid, cond_key, covered_start_ms) of the seedable count and sequence conditions of ``cs``."""
    conds = rule_conditions(rules)
    count_keys = (conds.where((F.col("kind") == "count") & F.col("trailing_ms").isNull())
                  .select("rule_id", F.col("idx").alias("atom_idx"), "cond_key",
                          start_or_zero(F.col("start_ms")).alias("covered_start_ms"))
                  .join(cs.count_atoms.where(F.col("trail").isNull()), ["rule_id", "atom_idx"])
                  .select("cid", "cond_key", "covered_start_ms").distinct())
    seq_keys = (_ordered_steps(conds).select(
        "rule_id", sequence_key(F.col("steps")).alias("cond_key"),
        start_or_zero(F.col("steps")[0]["start_ms"]).alias("covered_start_ms"))
        .join(cs.seq_rules.where(F.col("fixed")), "rule_id")
        .select("cid", "cond_key", "covered_start_ms").distinct())
    return count_keys, seq_keys


def _seeds_for(stored: DataFrame, rules: DataFrame, cs, split_ms: int):
    count_keys, seq_keys = summary_keys(rules, cs)
    latest = _latest(stored.where(F.col("covered_end_ms") < F.lit(split_ms)),
                     ["device_id", "cond_key", "covered_start_ms"])

    def seeds(keys: DataFrame) -> DataFrame:
        return latest.join(small(keys), ["cond_key", "covered_start_ms"]).select(
            "device_id", "cid", "value", "covered_end_ms")

    return seeds(count_keys), seeds(seq_keys)


# ---------------------------------------------------------------------------
# reference SQL (DuckDB) for tests

_X = f"SELECT *, coalesce(properties, MAP{{}}::MAP(VARCHAR, VARCHAR)) AS p FROM ({RULE_ATOMS})"
_LAST = AS_OF_MS - 1

# Count conditions without trailing periods: key, start, capped end, atom.
_COUNT_KEYS_SQL = f"""
  SELECT DISTINCT 'count:' || {sql_atom_text('event_type', 'p')} AS cond_key,
         CASE WHEN s IS NULL OR s = -1 THEN 0 ELSE s END AS start_ms,
         least(CASE WHEN e IS NULL OR e IN (-1, 9223372036854775807) THEN {_LAST} ELSE e END, {_LAST}) AS end_ms,
         event_type, p
  FROM ({_X}) WHERE kind = 'count' AND trailing_ms IS NULL
"""

SUMMARY_REFRESH_SQL = f"""
WITH e AS ({CLEAN_EVENTS}),
d AS (SELECT DISTINCT device_id FROM e),
k AS ({_COUNT_KEYS_SQL}),
counts AS (
  SELECT d.device_id, k.cond_key,
         (SELECT count(*) FROM e WHERE e.device_id = d.device_id AND e.event_type = k.event_type
            AND {sql_props('e.properties', 'k.p')} AND e.ts_ms BETWEEN k.start_ms AND k.end_ms)::BIGINT AS value,
         k.start_ms AS covered_start_ms, k.end_ms AS covered_end_ms
  FROM d, k),
st AS (SELECT x.rule_id, x.idx + 1 AS i, x.event_type, x.p,
              CASE WHEN x.s IS NULL OR x.s IN (-1, 0) THEN 0 ELSE x.s END AS s0,
              CASE WHEN x.e IS NULL OR x.e IN (-1, 9223372036854775807) THEN {_LAST} ELSE least(x.e, {_LAST}) END AS e0
       FROM ({_X}) x WHERE kind = 'step'
         AND rule_id NOT IN (SELECT rule_id FROM ({_X}) WHERE kind = 'step' AND trailing_ms IS NOT NULL)),
sk AS (SELECT rule_id, 'seq:' || string_agg({sql_atom_text('event_type', 'p')}, '>' ORDER BY i) AS cond_key,
              arg_min(s0, i) AS start_ms, arg_min(e0, i) AS end_ms FROM st GROUP BY rule_id),
hs AS (SELECT st.rule_id, st.i, e.device_id, e.ts_ms, e.seq
       FROM st JOIN sk USING (rule_id) JOIN e ON e.event_type = st.event_type
       WHERE {sql_props('e.properties', 'st.p')}
         AND e.ts_ms BETWEEN greatest(st.s0, sk.start_ms) AND least(st.e0, sk.end_ms)),
g1 AS (SELECT rule_id, device_id, min({{'t': ts_ms, 's': seq}}) AS p FROM hs WHERE i = 1 GROUP BY ALL),
g2 AS (SELECT hs.rule_id, hs.device_id, min({{'t': hs.ts_ms, 's': hs.seq}}) AS p FROM hs JOIN g1 USING (rule_id, device_id)
       WHERE hs.i = 2 AND {{'t': hs.ts_ms, 's': hs.seq}} > g1.p GROUP BY ALL),
g3 AS (SELECT hs.rule_id, hs.device_id, min({{'t': hs.ts_ms, 's': hs.seq}}) AS p FROM hs JOIN g2 USING (rule_id, device_id)
       WHERE hs.i = 3 AND {{'t': hs.ts_ms, 's': hs.seq}} > g2.p GROUP BY ALL),
seqs AS (
  SELECT DISTINCT d.device_id, sk.cond_key,
         ((g1.p IS NOT NULL)::INT + (g2.p IS NOT NULL)::INT + (g3.p IS NOT NULL)::INT)::BIGINT AS value,
         sk.start_ms AS covered_start_ms, sk.end_ms AS covered_end_ms
  FROM d CROSS JOIN sk
  LEFT JOIN g1 ON g1.rule_id = sk.rule_id AND g1.device_id = d.device_id
  LEFT JOIN g2 ON g2.rule_id = sk.rule_id AND g2.device_id = d.device_id
  LEFT JOIN g3 ON g3.rule_id = sk.rule_id AND g3.device_id = d.device_id)
SELECT *, {AS_OF_MS}::BIGINT AS computed_at_ms FROM (SELECT * FROM counts UNION ALL SELECT * FROM seqs)
"""

COUNTS_INCREMENTAL_SQL = f"""
WITH e AS ({CLEAN_EVENTS}),
k AS ({_COUNT_KEYS_SQL}),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id, cond_key, covered_start_ms
                                                  ORDER BY computed_at_ms DESC, covered_end_ms DESC) AS rn
                     FROM condition_summaries) WHERE rn = 1),
keys AS (SELECT DISTINCT e.device_id, k.cond_key, k.start_ms FROM e, k
         UNION SELECT s.device_id, s.cond_key, s.covered_start_ms FROM s JOIN k
               ON s.cond_key = k.cond_key AND s.covered_start_ms = k.start_ms),
j AS (SELECT keys.device_id, k.*, s.value AS s_value, s.covered_end_ms AS s_end, s.computed_at_ms AS s_at
      FROM keys JOIN k ON keys.cond_key = k.cond_key AND keys.start_ms = k.start_ms
      LEFT JOIN s ON s.device_id = keys.device_id AND s.cond_key = k.cond_key AND s.covered_start_ms = k.start_ms)
SELECT device_id, cond_key,
       CASE WHEN s_end >= end_ms THEN s_value
            ELSE coalesce(s_value, 0) + (SELECT count(*) FROM e WHERE e.device_id = j.device_id
                   AND e.event_type = j.event_type AND {sql_props('e.properties', 'j.p')}
                   AND e.ts_ms BETWEEN j.start_ms AND j.end_ms
                   AND (j.s_end IS NULL OR e.ts_ms > j.s_end)) END::BIGINT AS value,
       start_ms AS covered_start_ms,
       CASE WHEN s_end >= end_ms THEN s_end ELSE end_ms END AS covered_end_ms,
       CASE WHEN s_end >= end_ms THEN s_at ELSE {AS_OF_MS} END::BIGINT AS computed_at_ms
FROM j
"""

SUMMARY_COVERAGE_SQL = f"""
WITH t AS (SELECT * FROM ({TOPIC_EVENTS})),
trig AS (SELECT DISTINCT r.rule_id, t.seq, t.device_id, t.ts_ms
         FROM rules r JOIN t ON t.event_type = r."trigger".event_type
         WHERE {sql_props('coalesce(t.properties, MAP{}::MAP(VARCHAR, VARCHAR))', 'r."trigger".properties')}
           AND {sql_range('t.ts_ms', 'r."trigger"')}),
a AS (SELECT rule_id, idx AS atom_idx, 'count:' || {sql_atom_text('event_type', 'p')} AS cond_key,
             CASE WHEN s IS NULL OR s = -1 THEN 0 ELSE s END AS s0,
             CASE WHEN e IS NULL OR e IN (-1, 9223372036854775807) THEN NULL ELSE e END AS e0, threshold AS h
      FROM ({_X}) WHERE kind = 'count' AND trailing_ms IS NULL),
st AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id, cond_key
                                                   ORDER BY computed_at_ms DESC, covered_end_ms DESC) AS rn
                      FROM condition_summaries) WHERE rn = 1)
SELECT trig.rule_id, trig.seq, a.atom_idx::INT AS atom_idx, trig.device_id,
       CASE WHEN st.covered_start_ms >= a.s0 AND st.covered_end_ms <= least(coalesce(a.e0, trig.ts_ms), trig.ts_ms)
                 AND st.value >= a.h THEN 'whole'
            WHEN st.covered_start_ms = a.s0 AND st.covered_end_ms <= least(coalesce(a.e0, trig.ts_ms), trig.ts_ms)
                 THEN 'partial'
            ELSE 'none' END AS level
FROM trig JOIN a USING (rule_id)
LEFT JOIN st ON st.device_id = trig.device_id AND st.cond_key = a.cond_key
"""

SUMMARY_UPSERT_SQL = f"""
WITH r AS (SELECT *, 1 AS is_new FROM ({SUMMARY_REFRESH_SQL})
           UNION ALL SELECT *, 0 AS is_new FROM condition_summaries)
SELECT device_id, cond_key, value, covered_start_ms, covered_end_ms, computed_at_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, cond_key, covered_start_ms
                               ORDER BY computed_at_ms DESC, is_new DESC, covered_end_ms DESC, value DESC) AS rn
  FROM r) WHERE rn = 1
"""

SEQUENCE_INCREMENTAL_SQL = f"""
WITH e AS ({CLEAN_EVENTS}),
st AS (SELECT x.rule_id, x.idx + 1 AS i, x.event_type, x.p,
              CASE WHEN x.s IS NULL OR x.s IN (-1, 0) THEN 0 ELSE x.s END AS s0,
              CASE WHEN x.e IS NULL OR x.e IN (-1, 9223372036854775807) THEN {_LAST} ELSE least(x.e, {_LAST}) END AS e0
       FROM ({_X}) x WHERE kind = 'step'
         AND rule_id NOT IN (SELECT rule_id FROM ({_X}) WHERE kind = 'step' AND trailing_ms IS NOT NULL)),
sk AS (SELECT rule_id, 'seq:' || string_agg({sql_atom_text('event_type', 'p')}, '>' ORDER BY i) AS cond_key,
              arg_min(s0, i) AS start_ms, arg_min(e0, i) AS end_ms, count(*) AS n FROM st GROUP BY rule_id),
k AS (SELECT DISTINCT ON (cond_key, start_ms) * FROM sk ORDER BY cond_key, start_ms, rule_id),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY device_id, cond_key, covered_start_ms
                                                  ORDER BY computed_at_ms DESC, covered_end_ms DESC) AS rn
                     FROM condition_summaries) WHERE rn = 1),
keys AS (SELECT DISTINCT e.device_id, k.cond_key, k.start_ms FROM e, k
         UNION SELECT s.device_id, s.cond_key, s.covered_start_ms FROM s JOIN k
               ON s.cond_key = k.cond_key AND s.covered_start_ms = k.start_ms),
b AS (SELECT keys.device_id, k.rule_id, k.cond_key, k.start_ms, k.end_ms, k.n,
             s.value AS s_value, s.covered_end_ms AS s_end, s.computed_at_ms AS s_at,
             coalesce(s.value, 0) AS s0v, coalesce(s.covered_end_ms, k.start_ms - 1) AS lb
      FROM keys JOIN k ON keys.cond_key = k.cond_key AND keys.start_ms = k.start_ms
      LEFT JOIN s ON s.device_id = keys.device_id AND s.cond_key = k.cond_key AND s.covered_start_ms = k.start_ms),
hs AS (SELECT b.device_id, b.cond_key, b.start_ms, st.i - b.s0v AS c, e.ts_ms, e.seq
       FROM b JOIN st ON st.rule_id = b.rule_id JOIN e ON e.device_id = b.device_id AND e.event_type = st.event_type
       WHERE {sql_props('e.properties', 'st.p')} AND e.ts_ms > b.lb AND e.ts_ms <= b.end_ms
         AND e.ts_ms BETWEEN greatest(st.s0, b.start_ms) AND least(st.e0, b.end_ms) AND st.i > b.s0v),
c1 AS (SELECT device_id, cond_key, start_ms, min({{'t': ts_ms, 's': seq}}) AS p FROM hs WHERE c = 1 GROUP BY ALL),
c2 AS (SELECT hs.device_id, hs.cond_key, hs.start_ms, min({{'t': hs.ts_ms, 's': hs.seq}}) AS p
       FROM hs JOIN c1 USING (device_id, cond_key, start_ms)
       WHERE hs.c = 2 AND {{'t': hs.ts_ms, 's': hs.seq}} > c1.p GROUP BY ALL),
c3 AS (SELECT hs.device_id, hs.cond_key, hs.start_ms, min({{'t': hs.ts_ms, 's': hs.seq}}) AS p
       FROM hs JOIN c2 USING (device_id, cond_key, start_ms)
       WHERE hs.c = 3 AND {{'t': hs.ts_ms, 's': hs.seq}} > c2.p GROUP BY ALL)
SELECT b.device_id, b.cond_key,
       CASE WHEN b.s_end >= b.end_ms THEN b.s_value
            WHEN b.s0v >= b.n THEN b.s0v
            ELSE least(b.n, b.s0v + (c1.p IS NOT NULL)::INT + (c2.p IS NOT NULL)::INT + (c3.p IS NOT NULL)::INT)
       END::BIGINT AS value,
       b.start_ms AS covered_start_ms,
       CASE WHEN b.s_end >= b.end_ms THEN b.s_end ELSE b.end_ms END AS covered_end_ms,
       CASE WHEN b.s_end >= b.end_ms THEN b.s_at ELSE {AS_OF_MS} END::BIGINT AS computed_at_ms
FROM b
LEFT JOIN c1 ON c1.device_id = b.device_id AND c1.cond_key = b.cond_key AND c1.start_ms = b.start_ms
LEFT JOIN c2 ON c2.device_id = b.device_id AND c2.cond_key = b.cond_key AND c2.start_ms = b.start_ms
LEFT JOIN c3 ON c3.device_id = b.device_id AND c3.cond_key = b.cond_key AND c3.start_ms = b.start_ms
"""
