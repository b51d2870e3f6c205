"""Comparing stored condition results with the archive, so that rules don't reuse wrong ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators.conditions import build_conditions, small
from tripwire.operators.following import first_after
from tripwire.operators.matching import atom_hits, relevant_events, step_hits
from tripwire.operators.progress import MIN_LONG, running_counts
from tripwire.plans.rule_eval import valid_events
from tripwire.plans.sql_parts import CLEAN_EVENTS, RULE_ATOMS, atom_text, props_ok
from tripwire.plans.summaries import SUMMARY_COLS, summary_keys
from tripwire.session import new_run_dir
from tripwire.sources.archive import read_table, write_new_version

MAX_LONG = (1 << 63) - 1
RANGE = ["device_id", "cid", "cond_key", "covered_start_ms", "covered_end_ms"]


def _without_ranges(rules: DataFrame) -> DataFrame:
    """Rules whose conditions hold at any time; a stored result brings its own range."""
    def opened(atom):
        for name in ("start_ms", "end_ms", "trailing_ms"):
            atom = atom.withField(name, F.lit(None).cast("bigint"))
        return atom

    return rules.withColumn("counts", F.transform("counts", opened)).withColumn("sequence", F.transform("sequence", opened))


def _counts(hits: DataFrame, ranges: DataFrame) -> DataFrame:
    """Hits within each range: those up to its end less those before its start."""
    edges = ranges.select(*RANGE, F.lit(None).cast("bigint").alias("trail"), F.explode(F.array(
        F.struct(F.col("covered_start_ms").alias("ts_ms"), F.lit(MIN_LONG).alias("seq"), F.lit(-1).alias("sign")),
        F.struct(F.col("covered_end_ms").alias("ts_ms"), F.lit(MAX_LONG).alias("seq"), F.lit(1).alias("sign")))).alias("edge")).select(*RANGE, "trail", "edge.*")
    counted = running_counts(hits, edges, ["covered_start_ms", "covered_end_ms", "sign"])
    return counted.groupBy(*RANGE).agg(F.greatest(F.sum(F.col("sign") * F.col("cnt")), F.lit(0)).alias("actual"))


def _steps(hits: DataFrame, ranges: DataFrame, longest: int) -> DataFrame:
    """Steps done in order within each range: from its start to the next hit of step 1, from there to the next of step 2, and so on."""
    spark = ranges.sparkSession
    saved = lambda rows: write_new_version(rows, new_run_dir(spark, "audited-steps"))
    hits = saved(hits.select("device_id", "cid", "ts_ms", "seq", "flags"))
    reached = saved(ranges.select(*RANGE, F.col("covered_start_ms").alias("ts_ms"), F.lit(MIN_LONG).alias("seq"), F.lit(0).cast("bigint").alias("actual")))
    for step in range(longest):
        done = F.coalesce(F.col("next.ts_ms") <= F.col("covered_end_ms"), F.lit(False)).cast("bigint")
        reached = saved(first_after(reached, hits.where(F.get("flags", F.lit(step))), ["device_id", "cid"]).select(
            *RANGE, (F.col("actual") + done).alias("actual"), *[F.coalesce(f"next.{c}", F.lit(MAX_LONG)).alias(c) for c in ("ts_ms", "seq")]))
    return reached.select(*RANGE, "actual")


def audited_summaries(history: DataFrame, stored: DataFrame, rules: DataFrame) -> DataFrame:
    """Stored results, each version once, with the ``actual`` value over the range they cover.

    ``actual`` is null where no rule uses the condition.  Work follows the events and the stored
    ranges, not their product: counts are read at both ends of a range, and a sequence jumps
    from step to step.
    """
    rules = _without_ranges(rules)
    conditions = build_conditions(rules)
    stored = stored.select(*SUMMARY_COLS).distinct()
    events = relevant_events(valid_events(history), conditions)
    count_ranges, step_ranges = [stored.join(small(keys.select("cid", "cond_key")), "cond_key").select(*RANGE).distinct() for keys in summary_keys(rules, conditions)]
    actual = _counts(atom_hits(events, conditions.count_conds, conditions.max_props), count_ranges).unionByName(
        _steps(step_hits(events, conditions.seq_conds, conditions.max_props), step_ranges, conditions.n_max))
    return stored.join(actual.drop("cid"), ["device_id", "cond_key", "covered_start_ms", "covered_end_ms"], "left").select(*SUMMARY_COLS, "actual")


def audit_totals(audited: DataFrame) -> DataFrame:
    """Per condition, how many stored results are right, wrong and unchecked."""
    same = F.col("value") == F.col("actual")
    return audited.groupBy("cond_key").agg(F.count_if(same).alias("right"), F.count_if(~same).alias("wrong"), F.count_if(F.col("actual").isNull()).alias("unchecked"))


def summary_audit(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Stored condition results that the archive contradicts, with the value it gives.

    Writes all results with their actual values to ``out_path/results`` and the totals per condition to ``out_path/totals``.
    """
    out_path = out_path or new_run_dir(spark, "summary-audit")
    audited = write_new_version(audited_summaries(*[read_table(spark, base_dir, name) for name in ("event_history", "condition_summaries", "rules")]), f"{out_path}/results")
    write_new_version(audit_totals(audited), f"{out_path}/totals")
    return audited.where("value <> actual")


_ATOM = atom_text("event_type", "p")
_NEXT = "min({'t': ts_ms, 's': seq})"

SUMMARY_AUDIT_SQL = f"""
WITH e AS ({CLEAN_EVENTS}),
x AS (SELECT *, coalesce(properties, MAP{{}}::MAP(VARCHAR, VARCHAR)) AS p FROM ({RULE_ATOMS})),
k AS (SELECT cond_key, any_value(steps) AS steps FROM (
        SELECT 'count:' || {_ATOM} AS cond_key, [{{'t': event_type, 'p': p}}] AS steps FROM x WHERE kind = 'count'
        UNION ALL
        SELECT 'seq:' || string_agg({_ATOM}, '>' ORDER BY idx), list({{'t': event_type, 'p': p}} ORDER BY idx) FROM x WHERE kind = 'step' GROUP BY rule_id)
      GROUP BY cond_key),
r AS (SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM condition_summaries) JOIN k USING (cond_key)),
s AS (SELECT id, device_id, covered_start_ms, covered_end_ms, unnest(steps) AS a, generate_subscripts(steps, 1) AS i FROM r),
h AS (SELECT s.id, s.i, e.ts_ms, e.seq FROM s JOIN e ON e.device_id = s.device_id AND e.event_type = s.a.t
      AND e.ts_ms BETWEEN s.covered_start_ms AND s.covered_end_ms WHERE {props_ok('e.properties', 's.a.p')}),
g1 AS (SELECT id, {_NEXT} AS p, count(*) AS n FROM h WHERE i = 1 GROUP BY id),
g2 AS (SELECT id, {_NEXT} AS p FROM (SELECT h.*, g1.p FROM h JOIN g1 USING (id)) WHERE i = 2 AND {{'t': ts_ms, 's': seq}} > p GROUP BY id),
g3 AS (SELECT id, {_NEXT} AS p FROM (SELECT h.*, g2.p FROM h JOIN g2 USING (id)) WHERE i = 3 AND {{'t': ts_ms, 's': seq}} > p GROUP BY id),
v AS (SELECT r.*, CASE WHEN cond_key LIKE 'count:%' THEN coalesce(g1.n, 0)
                       ELSE (g1.p IS NOT NULL)::INT + (g2.p IS NOT NULL)::INT + (g3.p IS NOT NULL)::INT END::BIGINT AS actual
      FROM r LEFT JOIN g1 USING (id) LEFT JOIN g2 USING (id) LEFT JOIN g3 USING (id))
SELECT device_id, cond_key, value, covered_start_ms, covered_end_ms, computed_at_ms, actual FROM v WHERE value <> actual
"""
