"""The event topic: raw JSON records to typed events plus a reject table.

Records come from two topics: ``action_log`` (one JSON object per record) and
``action_log_batch`` (a JSON array of event objects).  Their text is read strictly (see
``event_json``).  The same columns serve batch reads and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripwire.sources.event_json import WIRE_FIELDS, parse_elements, parse_event

RECORD_TOPIC = "action_log"
BATCH_TOPIC = "action_log_batch"

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

EVENT_COLUMNS = ["seq", *[ours for _, ours in WIRE_FIELDS], "properties"]


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Topic records as a batch table (explicit schema)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def distinct_records(messages: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, one row per ``msg_id`` (re-read copies are identical)."""
    return messages.where(F.col("topic") == topic).dropDuplicates(["msg_id"])


def parsed_records(records: DataFrame) -> DataFrame:
    """Records of the single-event topic with their parsed event and reject reason."""
    return records.select("msg_id", "topic", "received_at", "value",
                          parse_event(F.col("value")).alias("ev"))


def events_from_parsed(parsed: DataFrame) -> DataFrame:
    """Valid parsed records as typed events (``seq`` = ``msg_id``)."""
    cols = [F.col("msg_id").alias("seq")] + [F.col(f"ev.{c}").alias(c) for c in EVENT_COLUMNS[1:]]
    return parsed.where(F.col("ev.reason").isNull()).select(*cols)


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    """Invalid parsed records: ``msg_id``, ``topic``, ``value``, ``reason``."""
    return parsed.where(F.col("ev.reason").isNotNull()).select(
        "msg_id", "topic", "value", F.col("ev.reason").alias("reason"))


def ingest_json_events(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed events and rejects from the single-record topic.

    Returns ``(events, rejects)``; each invalid record appears once in
    ``rejects`` with its reason, and processing continues past it.
    """
    parsed = parsed_records(distinct_records(messages, RECORD_TOPIC))
    return events_from_parsed(parsed), rejects_from_parsed(parsed)


BATCH_COLUMNS = ["msg_id", "pos", "device_id", "ts_ms", "event_type", "session_id",
                 "net_type", "properties"]


def parsed_elements(messages: DataFrame) -> DataFrame:
    """Elements of batch records with their place, parsed event and reject reason.

    A record that is not a JSON array gives one row without a place, with reason
    ``not_array``; an empty array gives none.  ``value`` is the rejected text.
    """
    records = distinct_records(messages, BATCH_TOPIC).select(
        "msg_id", "topic", "value", parse_elements("value").alias("elements"))
    whole = F.col("elements").isNull()
    rows = (records.select("msg_id", "topic", F.when(whole, F.col("value")).alias("record"), whole.alias("whole"),
                           F.posexplode_outer("elements").alias("pos", "element"))
            .where("whole or pos is not null")
            .select("*", parse_event("element").alias("ev")))
    # An element that is not an object has no fields: it lacks a device.
    reason = (F.when(F.col("whole"), "not_array").when(F.col("ev.reason") == "bad_json", "missing_device")
              .otherwise(F.col("ev.reason")))
    return rows.select("msg_id", "topic", "pos", "ev", reason.alias("reason"),
                       F.when(reason.isNotNull(), F.coalesce("record", "element")).alias("value"))


def element_events(parsed: DataFrame) -> DataFrame:
    """Valid parsed elements as typed events."""
    return parsed.where("reason is null").select(
        "msg_id", "pos", *[F.col(f"ev.{c}").alias(c) for c in BATCH_COLUMNS[2:]])


def element_rejects(parsed: DataFrame) -> DataFrame:
    """Rejected batch records and elements: ``msg_id``, ``topic``, ``pos``, ``value``, ``reason``."""
    return parsed.where("reason is not null").select("msg_id", "topic", "pos", "value", "reason")


def ingest_json_batches(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One typed row per valid element of batch records, plus rejects.

    A record that is not a JSON array (truncated, or a lone object) is
    rejected whole as ``not_array``; an empty array gives nothing; each
    element is validated as a single event and rejected on its own.
    """
    parsed = parsed_elements(messages)
    return element_events(parsed), element_rejects(parsed)


def reject_report(messages: DataFrame) -> DataFrame:
    """Rejected records and batch elements counted by topic and reason."""
    _, single = ingest_json_events(messages)
    _, batch = ingest_json_batches(messages)
    return (single.select("topic", "reason").unionByName(batch.select("topic", "reason"))
            .groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("rejects")))


def topic_events(messages: DataFrame) -> DataFrame:
    """Valid events of the single-record topic (``seq`` = ``msg_id``)."""
    return ingest_json_events(messages)[0]
