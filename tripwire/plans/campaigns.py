"""What follows from matches: actions that devices get, and payments that come after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.atoms import DAY_MS
from tripwire.operators.following import first_after, spaced
from tripwire.plans.rule_eval import RULE_MATCH_SQL, rule_match
from tripwire.plans.sql_parts import CLEAN_EVENTS
from tripwire.session import new_run_dir
from tripwire.sources.archive import clean_events, read_table, write_new_version

COLUMNS = ["rule_id", "device_id", "ts_ms", "seq"]


def match_cooldown(spark: SparkSession, base_dir: str, wait_ms: int = DAY_MS) -> DataFrame:
    """Matches thinned out so that a device gets at most one action per rule within ``wait_ms``.

    ``dropped`` counts the matches left out between an action and the next one.
    """
    matches = write_new_version(rule_match(spark, base_dir), new_run_dir(spark, "matches"))
    return spaced(matches, ["rule_id", "device_id"], wait_ms).select(*COLUMNS, "dropped")


def conversions(matches: DataFrame, payments: DataFrame, rules: DataFrame, within_ms: int = DAY_MS) -> DataFrame:
    """Per rule, its matched ``devices`` and how many of them paid within ``within_ms`` after a match.

    Each match meets the next payment only: if that comes too late, so do all others.
    """
    paid = first_after(matches.select(*COLUMNS), payments, ["device_id"])
    devices = paid.groupBy("rule_id", "device_id").agg(F.bool_or(F.coalesce(F.col("next.ts_ms") - F.col("ts_ms") <= within_ms, F.lit(False))).alias("paid"))
    totals = devices.groupBy("rule_id").agg(F.count("*").alias("devices"), F.count_if("paid").alias("converted"))
    return rules.select("rule_id").join(totals, "rule_id", "left").select(
        "rule_id", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("devices", "converted")])


def campaign_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per rule, how many of the devices it matched paid within a day of a match."""
    payments = clean_events(read_table(spark, base_dir, "event_history"), F.col("event_type") == "pay_success", ["seq", "device_id", "ts_ms"])
    # Payments are looked up in two passes over the matches, so these are written once.
    matches = write_new_version(rule_match(spark, base_dir), new_run_dir(spark, "matches"))
    return conversions(matches, payments, read_table(spark, base_dir, "rules"))


MATCH_COOLDOWN_SQL = f"""
WITH RECURSIVE m AS (SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY rule_id, device_id) AS total
                     FROM ({RULE_MATCH_SQL}) WINDOW w AS (PARTITION BY rule_id, device_id ORDER BY ts_ms, seq)),
kept AS (
  SELECT * FROM m WHERE n = 1
  UNION ALL
  SELECT x.* FROM kept k JOIN m x ON x.rule_id = k.rule_id AND x.device_id = k.device_id
  WHERE x.n = (SELECT min(y.n) FROM m y WHERE y.rule_id = k.rule_id AND y.device_id = k.device_id AND y.ts_ms >= k.ts_ms + {DAY_MS})
)
SELECT rule_id, device_id, ts_ms, seq,
       (coalesce(lead(n) OVER (PARTITION BY rule_id, device_id ORDER BY n), total + 1) - n - 1)::BIGINT AS dropped
FROM kept
"""

CAMPAIGN_CONVERSION_SQL = f"""
WITH m AS ({RULE_MATCH_SQL}), p AS (SELECT * FROM ({CLEAN_EVENTS}) WHERE event_type = 'pay_success')
SELECT r.rule_id, count(DISTINCT m.device_id)::BIGINT AS devices, count(DISTINCT p.device_id)::BIGINT AS converted
FROM rules r LEFT JOIN m USING (rule_id)
LEFT JOIN p ON p.device_id = m.device_id AND p.ts_ms <= m.ts_ms + {DAY_MS} AND (p.ts_ms > m.ts_ms OR (p.ts_ms = m.ts_ms AND p.seq > m.seq))
GROUP BY r.rule_id
"""
