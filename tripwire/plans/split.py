"""Conditions over an archive and a recent table that overlap, combined at a split time.

Archive events before the split and topic events from the split on form one
event set: an event present in both tables counts once, and one exactly at the
split comes from the topic.  Both filters are plain
column predicates, so each side reads only its part; counts and sequences are
then the whole-archive jobs on the combined set, so where a range lies
relative to the split cannot change the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.plans.per_device import (
    _count_atoms_sql,
    _sequence_steps_sql,
    count_atoms_per_device,
    sequence_steps_per_device,
)
from tripwire.plans.rule_eval import valid_events
from tripwire.plans.sql_parts import CLEAN_EVENTS, TOPIC_EVENTS
from tripwire.sources import topic
from tripwire.sources.archive import read_table

EVENT_COLS = ["seq", "device_id", "ts_ms", "event_type", "properties"]
# Split of the bundled tables: 2026-05-28 00:00 UTC.
SPLIT_MS = 1779926400000


def combined_events(history: DataFrame, topic_events: DataFrame, split_ms: int) -> DataFrame:
    """Valid archive events before ``split_ms`` plus topic events from it.

    Copies (rows equal in ``seq``) stay, as counts and steps per device take each event once;
    so events are not shuffled with their properties.
    """
    return valid_events(history).where(F.col("ts_ms") < F.lit(split_ms)).unionByName(
        topic_events.where(F.col("ts_ms") >= F.lit(split_ms)).select(*EVENT_COLS))


def _combined(spark: SparkSession, base_dir: str, split_ms: int) -> DataFrame:
    msgs = topic.read_messages(spark, f"{base_dir.rstrip('/')}/event_messages.parquet")
    return combined_events(read_table(spark, base_dir, "event_history"), topic.topic_events(msgs),
                           split_ms)


def counts_history_plus_recent(spark: SparkSession, base_dir: str, split_ms: int = SPLIT_MS) -> DataFrame:
    """Count atoms per device over the archive before the split plus the topic from it."""
    ev = _combined(spark, base_dir, split_ms)
    return count_atoms_per_device(None, read_table(spark, base_dir, "rules"), events=ev).select(
        "device_id", "rule_id", "atom_idx", "cnt")


def sequence_history_plus_recent(spark: SparkSession, base_dir: str, split_ms: int = SPLIT_MS) -> DataFrame:
    """Sequences that may start in the archive and finish in the topic's recent events."""
    ev = _combined(spark, base_dir, split_ms)
    return sequence_steps_per_device(None, read_table(spark, base_dir, "rules"), events=ev).select(
        "rule_id", "device_id", "max_step")


# ---------------------------------------------------------------------------
# reference SQL (DuckDB) for tests

COMBINED_EVENTS_SQL = f"""
  SELECT DISTINCT ON (seq) * FROM (
    SELECT seq, device_id, ts_ms, event_type, properties FROM ({CLEAN_EVENTS}) WHERE ts_ms < {SPLIT_MS}
    UNION ALL
    SELECT seq, device_id, ts_ms, event_type,
           coalesce(properties, MAP{{}}::MAP(VARCHAR, VARCHAR)) AS properties
    FROM ({TOPIC_EVENTS}) WHERE ts_ms >= {SPLIT_MS})
"""

COUNTS_HISTORY_PLUS_RECENT_SQL = _count_atoms_sql(COMBINED_EVENTS_SQL)
SEQUENCE_HISTORY_PLUS_RECENT_SQL = _sequence_steps_sql(True, COMBINED_EVENTS_SQL)
