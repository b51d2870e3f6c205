"""Jobs on what devices did in which order, beyond the rules' ordered steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwire.operators.pairs import type_pairs
from tripwire.operators.patterns import ExactGap, Repeat, Within, Without, find_patterns
from tripwire.plans.rule_eval import valid_events
from tripwire.plans.sql_parts import CLEAN_EVENTS
from tripwire.sources.archive import read_table

SHOP_PATTERNS = (
    ExactGap("gap", first="search", last="item_click", between=2),
    Without("without", first="add_to_cart", last="checkout", forbidden="error"),
    Repeat("repeat", repeated="page_view", last="item_click", times=3),
    Within("within", first="search", last="item_click", limit_ms=300_000),
)


def sequence_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that complete a pattern of browsing and buying: a click two events after a search,
    a checkout without an error since the cart was filled, a click after three page views in a
    row, and a click within five minutes of a search."""
    return find_patterns(valid_events(read_table(spark, base_dir, "event_history")), SHOP_PATTERNS)


def sequence_discovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which two-step behaviours lead to a payment: per ordered pair of event types, the devices
    that did it and how many of them paid afterwards.  Candidates for the steps of new rules."""
    pairs = type_pairs(valid_events(read_table(spark, base_dir, "event_history")), goal="pay_success")
    return pairs.withColumnRenamed("reached", "paid")


SEQUENCE_PATTERNS_SQL = f"""
WITH e AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts_ms, seq) AS p FROM ({CLEAN_EVENTS}))
SELECT 'gap' AS pattern, b.device_id, b.ts_ms, b.seq FROM e b JOIN e a ON a.device_id = b.device_id AND a.p = b.p - 3
WHERE b.event_type = 'item_click' AND a.event_type = 'search'
UNION ALL
SELECT 'without', b.device_id, b.ts_ms, b.seq FROM e b
WHERE b.event_type = 'checkout' AND EXISTS (
  SELECT 1 FROM e a WHERE a.device_id = b.device_id AND a.event_type = 'add_to_cart' AND a.p < b.p AND NOT EXISTS (
    SELECT 1 FROM e x WHERE x.device_id = b.device_id AND x.event_type = 'error' AND x.p > a.p AND x.p < b.p))
UNION ALL
SELECT 'repeat', b.device_id, b.ts_ms, b.seq FROM e b
WHERE b.event_type = 'item_click' AND (SELECT count(*) FROM e a WHERE a.device_id = b.device_id AND a.event_type = 'page_view'
                                       AND a.p BETWEEN b.p - 3 AND b.p - 1) = 3
UNION ALL
SELECT 'within', b.device_id, b.ts_ms, b.seq FROM e b
WHERE b.event_type = 'item_click' AND EXISTS (
  SELECT 1 FROM e a WHERE a.device_id = b.device_id AND a.event_type = 'search' AND a.p < b.p AND b.ts_ms - a.ts_ms <= 300000)
"""

SEQUENCE_DISCOVERY_SQL = f"""
WITH e AS (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts_ms, seq) AS p FROM ({CLEAN_EVENTS})),
done AS (SELECT a.device_id, a.event_type AS first_type, b.event_type AS second_type, min(b.p) AS p
         FROM e a JOIN e b ON a.device_id = b.device_id AND a.p < b.p GROUP BY ALL)
SELECT first_type, second_type, count(*)::BIGINT AS devices,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM e WHERE e.device_id = done.device_id AND e.event_type = 'pay_success'
                                      AND e.p > done.p))::BIGINT AS paid
FROM done GROUP BY ALL
"""
