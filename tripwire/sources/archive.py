"""The event archive: reading, validating, de-duplicating, clustering, scanning, merging.

The archive (``event_history``) is the largest table.  Every job filters and
prunes columns before the first shuffle, so Parquet gets the type, device and
time predicates (``PushedFilters``) and reads only the needed columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.atoms import PROPS_TYPE, utc_day
from tripwire.session import new_run_dir

ENVELOPE_COLUMNS = [
    "seq", "account", "app_id", "app_version", "carrier", "device_id", "device_type", "ip",
    "latitude", "longitude", "net_type", "os_name", "os_version", "release_channel",
    "resolution", "session_id", "ts_ms", "event_type", "properties",
]
#: Most ids of repeated rows that are shipped whole to every task.
REPEATED_LIMIT = 2_000_000
CLEAN_COLUMNS = ["seq", "device_id", "ts_ms", "event_type", "properties"]


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def is_clean(df: DataFrame | None = None) -> Column:
    """Validity of an archive row: a device, a type and a positive time."""
    return (F.col("device_id") != "") & (F.col("event_type") != "") & (F.col("ts_ms") > 0)


def clean_events(history: DataFrame, where: Column | None = None,
                 columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Valid archive events, one row per ``seq``.

    Rows sharing ``seq`` are copies of one load and count once; rows equal in
    all but ``seq`` are distinct events.  A null property map reads as empty.
    ``where`` is applied before the de-duplicating shuffle so it reaches the
    scan; ``columns`` prunes what is shuffled.
    """
    df = history.where(is_clean())
    if where is not None:
        df = df.where(where)
    cols = [
        F.coalesce(F.col("properties"), F.create_map().cast(PROPS_TYPE)).alias("properties")
        if c == "properties" else F.col(c)
        for c in columns
    ]
    return df.select(*cols).dropDuplicates(["seq"])


def whole_clean_events(history: DataFrame) -> DataFrame:
    """``clean_events`` with all columns, for jobs that write the archive anew.

    Whole rows are wide, so only the ``seq`` of every row is shuffled, to find those that have
    copies.  Rows without a copy then stay where they are.
    """
    cols = [F.coalesce(F.col(c), F.create_map().cast(PROPS_TYPE)).alias(c) if c == "properties" else F.col(c) for c in ENVELOPE_COLUMNS]
    rows = history.where(is_clean()).select(*cols)
    repeated = write_new_version(rows.groupBy("seq").agg(F.count("*").alias("rows")).where("rows > 1").select("seq"),
                                 new_run_dir(history.sparkSession, "repeated-events"))
    if repeated.count() <= REPEATED_LIMIT:
        repeated = F.broadcast(repeated)
    return rows.join(repeated, "seq", "left_anti").unionByName(rows.join(repeated, "seq", "left_semi").dropDuplicates(["seq"])).select(*ENVELOPE_COLUMNS)


def drop_report(history: DataFrame) -> DataFrame:
    """Rows the cleaning step drops, by reason (first reason that applies).

    ``duplicate`` counts extra copies of a valid ``seq``.  One aggregation
    pass plus one distinct count on ``seq``.
    """
    reason = (
        F.when(F.col("device_id") == "", "missing_device")
        .when(F.col("event_type") == "", "missing_type")
        .when(F.col("ts_ms") <= 0, "missing_time")
    )
    invalid = (history.select(reason.alias("reason")).where(F.col("reason").isNotNull())
               .groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))
    valid = history.where(is_clean()).select("seq")
    dup = valid.agg((F.count(F.lit(1)) - F.count_distinct("seq")).alias("rows")).select(
        F.lit("duplicate").alias("reason"), "rows")
    return invalid.unionByName(dup)


def clean_history(spark: SparkSession, history: DataFrame) -> DataFrame:
    """The clean-events table every rule and count job reads."""
    return clean_events(history)


def with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", utc_day(F.col("ts_ms")))


def cluster_history(history: DataFrame, out_path: str, num_partitions: int | None = None,
                    spark: SparkSession | None = None) -> DataFrame:
    """Rewrite clean archive rows partitioned by event date, sorted by device and time.

    A range shuffle on (event_date, device_id, ts_ms) spreads each date over
    many tasks (a busy date or device is split by the sampled range bounds),
    and each task writes its slice sorted by device, time and seq, so Parquet
    row-group statistics let device and time filters skip data.  Writes to a
    new folder and reads it back.
    """
    spark = spark or history.sparkSession
    df = with_event_date(whole_clean_events(history))
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, "event_date", "device_id", "ts_ms")
       .sortWithinPartitions("event_date", "device_id", "ts_ms", "seq")
       .write.mode("errorifexists").partitionBy("event_date").parquet(out_path))
    return spark.read.parquet(out_path)


def scan_history(history: DataFrame, devices: Iterable[str], start_ms: int | None,
                 end_ms: int | None) -> DataFrame:
    """Clean events of given devices within an inclusive time range.

    Device and time tests are plain column predicates, so they are pushed to
    the Parquet reader; on a clustered archive the derived ``event_date``
    bounds prune whole date folders too.
    """
    cond = F.col("device_id").isin(list(devices))
    if start_ms is not None:
        cond = cond & (F.col("ts_ms") >= F.lit(start_ms))
    if end_ms is not None:
        cond = cond & (F.col("ts_ms") <= F.lit(end_ms))
    if "event_date" in history.columns:
        if start_ms is not None:
            cond = cond & (F.col("event_date") >= utc_day(F.lit(start_ms)))
        if end_ms is not None:
            cond = cond & (F.col("event_date") <= utc_day(F.lit(end_ms)))
    return clean_events(history, where=cond)


def archive_rows(history: DataFrame) -> DataFrame:
    """Archive rows in the archive schema with doubles for coordinates."""
    cols = [F.col(c).cast("double").alias(c) if c in ("latitude", "longitude") else F.col(c)
            for c in ENVELOPE_COLUMNS]
    return history.select(*cols)


def merge_topic_into_history(history: DataFrame, topic_events: DataFrame) -> DataFrame:
    """The archive after upserting topic events by ``seq``.

    Archive copies collapse to one row per seq; a topic event is added only
    when its seq is absent, so an existing row always wins and merging twice
    changes nothing.  Invalid archive rows are kept as they are.
    """
    base = archive_rows(history).dropDuplicates(["seq"])
    new = archive_rows(topic_events).dropDuplicates(["seq"])
    added = new.join(base.select("seq"), "seq", "left_anti")
    return base.unionByName(added)


def write_new_version(df: DataFrame, out_path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a table to a new version folder and read it back.

    The output folder must not exist: the previous version stays readable and
    untouched until the new one is complete, and a failed write leaves
    nothing that readers use.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out_path)
    return df.sparkSession.read.parquet(out_path)
