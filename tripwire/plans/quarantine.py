"""Rejected topic records, kept in one durable table with their reason.

Defects can be traced to the record they came from, and records replayed once a client
is mended.  A reject is known by its record and its place in it, so the topic can be read
again, from anywhere, without adding a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.plans.sql_parts import TOPIC_RECORDS, parsed_record
from tripwire.session import new_run_dir
from tripwire.sources import topic

REJECTS = "msg_id bigint, pos int, topic string, reason string, value string"


def rejected(messages: DataFrame) -> DataFrame:
    """Every rejected record (``pos`` -1) and batch element (``pos`` from 0), with the whole record's text."""
    _, single = topic.ingest_json_events(messages)
    _, batch = topic.ingest_json_batches(messages)
    records = topic.distinct_records(messages, topic.BATCH_TOPIC).select("msg_id", "value")
    batch = batch.drop("value").join(records, "msg_id").withColumn("pos", F.coalesce("pos", F.lit(-1)))
    columns = ["msg_id", "pos", "topic", "reason", "value"]
    return single.withColumn("pos", F.lit(-1)).select(columns).unionByName(batch.select(columns))


def quarantine(rejects: DataFrame, folder: str) -> DataFrame:
    """Append the rejects that the table in ``folder`` lacks, and return the table.  One writer at a time."""
    spark = rejects.sparkSession
    spark.createDataFrame([], REJECTS).write.mode("ignore").parquet(folder)
    kept = spark.read.schema(REJECTS).parquet(folder)
    rejects.join(kept.select("msg_id", "pos"), ["msg_id", "pos"], "left_anti").select(kept.columns).write.mode("append").parquet(folder)
    return spark.read.schema(REJECTS).parquet(folder)


def reject_quarantine(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Every reject of both topics, kept in a table that takes each one once."""
    messages = topic.read_messages(spark, f"{base_dir.rstrip('/')}/event_messages.parquet")
    return quarantine(rejected(messages), folder or new_run_dir(spark, "quarantine"))


REJECT_QUARANTINE_SQL = f"""
WITH b AS (SELECT DISTINCT ON (msg_id) msg_id, value FROM event_messages WHERE topic = 'action_log_batch'),
arr AS (SELECT *, coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'ARRAY', false) AS ok FROM b),
lists AS (SELECT msg_id, value, json_extract(CASE WHEN ok THEN value END, '$[*]') AS l FROM arr WHERE ok),
elems AS (SELECT msg_id, value AS record, unnest(l)::VARCHAR AS e, unnest(range(len(l))) AS pos FROM lists)
SELECT msg_id, -1 AS pos, 'action_log' AS topic, reason, value FROM ({TOPIC_RECORDS}) WHERE reason IS NOT NULL
UNION ALL
SELECT msg_id, -1, 'action_log_batch', 'not_array', value FROM arr WHERE NOT ok
UNION ALL
SELECT msg_id, pos::INT, 'action_log_batch', CASE WHEN reason = 'bad_json' THEN 'missing_device' ELSE reason END, record
FROM (SELECT msg_id, pos, record, {parsed_record('e')} FROM elems) WHERE reason IS NOT NULL
"""
