"""Table jobs and monitoring reports: cleaning, clustering, scans, profiles, topic checks.

Each job takes a data folder and returns a DataFrame; jobs that must write
(clustered archive, merged snapshots) write a new version folder under the
session's shared scratch root and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.atoms import PROPS_TYPE, utc_day
from tripwire.operators.conditions import condition_catalog as _condition_catalog
from tripwire.operators.conditions import rule_conditions as _rule_conditions
from tripwire.session import new_run_dir
from tripwire.sources import archive, topic
from tripwire.plans.sql_parts import CLEAN_EVENTS, RULE_ATOMS, TOPIC_EVENTS, TOPIC_RECORDS, parsed_record
from tripwire.plans.sql_parts import atom_text as sql_atom_text
from tripwire.sources.archive import clean_events, read_table

EVENT_COLS = ["seq", "device_id", "ts_ms", "event_type", "properties"]

# Archive load cut-off of the bundled tables: 2026-05-29 00:00 UTC.
ARCHIVE_CUTOFF_MS = 1780012800000


def _history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "event_history")


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.read_messages(spark, f"{base_dir.rstrip('/')}/event_messages.parquet")


def clean_history(spark: SparkSession, base_dir: str, drops_path: str | None = None) -> DataFrame:
    """Validated, de-duplicated archive events: the input of every rule and count job.

    The rows dropped for each reason are counted in a table at ``drops_path``.
    """
    archive.write_new_version(clean_history_drops(spark, base_dir), drops_path or new_run_dir(spark, "history-drops"))
    return clean_events(_history(spark, base_dir))


def clean_history_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows the cleaning step drops, counted per reason."""
    return archive.drop_report(_history(spark, base_dir))


def rule_conditions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rules validated and flattened into one normalised row per condition."""
    return _rule_conditions(read_table(spark, base_dir, "rules"))


def condition_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct conditions of all rules, keyed independently of rule, range and threshold."""
    return _condition_catalog(read_table(spark, base_dir, "rules"))


SCAN_DEVICES = ("0000000042", "0000001000", "0000001001")
SCAN_START_MS = 1779321600000
SCAN_END_MS = 1779926399999


def scan_history(spark: SparkSession, base_dir: str, devices=SCAN_DEVICES,
                 start_ms: int = SCAN_START_MS, end_ms: int = SCAN_END_MS) -> DataFrame:
    """Clean events of given devices in an inclusive time range, with pushed-down filters."""
    return archive.scan_history(_history(spark, base_dir), devices, start_ms, end_ms)


def cluster_history(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Rewrite the archive partitioned by event date and sorted by device, time and seq."""
    out = out_path or new_run_dir(spark, "clustered-history")
    df = archive.cluster_history(_history(spark, base_dir), out, spark=spark)
    return df.select("seq", "device_id", "ts_ms", "event_type", "properties", "event_date",
                     *[c for c in archive.ENVELOPE_COLUMNS if c not in EVENT_COLS])


def profile_lookup(spark: SparkSession, base_dir: str,
                   tags=("segment", "member_level", "city_tier")) -> DataFrame:
    """Named profile tags of every active device, null where the device or tag is missing."""
    active = clean_events(_history(spark, base_dir), columns=["seq", "device_id"]).select(
        "device_id").distinct()
    prof = read_table(spark, base_dir, "device_profiles").select(
        "device_id", *[F.col("tags")[t].alias(t) for t in tags])
    return active.join(prof, "device_id", "left")


def profile_tag_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiled devices per tag and exact value (null values form their own group)."""
    prof = read_table(spark, base_dir, "device_profiles")
    return (prof.select("device_id", F.explode("tags").alias("tag", "value"))
            .groupBy("tag", "value").agg(F.count(F.lit(1)).alias("devices")))


def merge_profiles(snapshot: DataFrame, updates: DataFrame) -> DataFrame:
    """Profile snapshot after merging bulk tag writes; one current value per device and tag.

    Snapshot entries are writes at the snapshot's ``updated_ms``.  The
    greatest version wins, then the greatest value (null lowest); updates
    with a null value are ignored.  One shuffle on (device_id, tag), then a
    per-device fold of a handful of tags.
    """
    snap = snapshot.select("device_id", "updated_ms",
                           F.explode_outer("tags").alias("tag", "value"))
    snap_w = snap.where(F.col("tag").isNotNull()).select(
        "device_id", "tag", "value", F.col("updated_ms").alias("version"))
    upd_w = updates.where(F.col("value").isNotNull()).select("device_id", "tag", "value", "version")
    winners = (snap_w.unionByName(upd_w).groupBy("device_id", "tag")
               .agg(F.max(F.struct("version", "value")).alias("w")))
    per_dev = winners.groupBy("device_id").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", F.col("w.value").alias("value")))).alias("tags"),
        F.max("w.version").alias("kept_version"))
    prev = snapshot.select("device_id", F.col("updated_ms").alias("prev_ms"))
    devices = (snapshot.select("device_id").unionByName(updates.select("device_id")).distinct())
    return (devices.join(per_dev, "device_id", "left").join(prev, "device_id", "left")
            .select("device_id",
                    F.coalesce("tags", F.create_map().cast(PROPS_TYPE)).alias("tags"),
                    F.greatest("kept_version", "prev_ms").cast("bigint").alias("updated_ms")))


def profile_upsert(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge bulk tag writes into the snapshot and write it as a new table version."""
    merged = merge_profiles(read_table(spark, base_dir, "device_profiles"),
                            read_table(spark, base_dir, "profile_updates"))
    return archive.write_new_version(merged, out_path or new_run_dir(spark, "profiles"))


def device_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device: first and last event time, event count, distinct event types."""
    ev = clean_events(_history(spark, base_dir), columns=["seq", "device_id", "ts_ms", "event_type"])
    return ev.groupBy("device_id").agg(
        F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_type").alias("event_types"))


def event_type_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events and distinct devices per UTC day and event type."""
    ev = clean_events(_history(spark, base_dir), columns=["seq", "device_id", "ts_ms", "event_type"])
    return (ev.groupBy(utc_day(F.col("ts_ms")).alias("day"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("device_id").alias("devices")))


def approx_daily_active_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct devices per UTC day and event type (HyperLogLog++, ~2% error).

    Copies of a row carry the same device, so the sketch needs no
    de-duplication shuffle: only the partial sketches are exchanged.
    """
    h = _history(spark, base_dir).where(archive.is_clean())
    return (h.groupBy(utc_day(F.col("ts_ms")).alias("day"), "event_type")
            .agg(F.approx_count_distinct("device_id", 0.02).alias("devices_est")))


def approx_events_per_device_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event type, estimated p50/p90/p99 of events per device, exact device count and max."""
    ev = clean_events(_history(spark, base_dir), columns=["seq", "device_id", "event_type"])
    per = ev.groupBy("event_type", "device_id").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], 10000)
    return per.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("devices"), q.alias("q"), F.max("n").alias("max_events")).select(
        "event_type", "devices", F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max_events").cast("bigint").alias("max_events"))


# ---------------------------------------------------------------------------
# topic jobs

def ingest_json_events(spark: SparkSession, base_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Typed events from the single-record topic; invalid records go to a table at ``rejects_path``.

    Records are parsed once, into a stored table that both results are taken from.
    """
    records = topic.parsed_records(topic.distinct_records(_messages(spark, base_dir), topic.RECORD_TOPIC))
    records = records.withColumn("value", F.when(F.col("ev.reason").isNotNull(), F.col("value")))
    parsed = archive.write_new_version(records, new_run_dir(spark, "parsed-records"))
    archive.write_new_version(topic.rejects_from_parsed(parsed), rejects_path or new_run_dir(spark, "rejected-records"))
    return topic.events_from_parsed(parsed)


def ingest_json_batches(spark: SparkSession, base_dir: str, rejects_path: str | None = None) -> DataFrame:
    """One typed row per valid element of batch records; the others go to a table at ``rejects_path``."""
    parsed = archive.write_new_version(topic.parsed_elements(_messages(spark, base_dir)), new_run_dir(spark, "parsed-elements"))
    archive.write_new_version(topic.element_rejects(parsed), rejects_path or new_run_dir(spark, "rejected-elements"))
    return topic.element_events(parsed)


def reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records and batch elements per topic and reason."""
    return topic.reject_report(_messages(spark, base_dir))


def history_topic_reconcile(spark: SparkSession, base_dir: str,
                            cutoff_ms: int = ARCHIVE_CUTOFF_MS) -> DataFrame:
    """Per record that arrived before the archive cut-off: valid, and reached the archive."""
    recs = topic.distinct_records(_messages(spark, base_dir), topic.RECORD_TOPIC).where(
        F.col("received_at") < F.timestamp_millis(F.lit(cutoff_ms)))
    parsed = topic.parsed_records(recs).select("msg_id", F.col("ev.reason").isNull().alias("valid"))
    seqs = _history(spark, base_dir).select(F.col("seq").alias("msg_id")).distinct().withColumn(
        "in_archive", F.lit(True))
    return parsed.join(seqs, "msg_id", "left").select(
        "msg_id", "valid", F.coalesce("in_archive", F.lit(False)).alias("in_archive"))


def late_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late valid topic events arrive, per UTC arrival day."""
    recs = topic.distinct_records(_messages(spark, base_dir), topic.RECORD_TOPIC)
    parsed = topic.parsed_records(recs).where(F.col("ev.reason").isNull())
    lag = (F.unix_millis("received_at") - F.col("ev.ts_ms"))
    x = parsed.select(utc_day(F.unix_millis("received_at")).alias("day"), lag.alias("lag"))
    return x.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("lag") > 3600000).alias("late_1h"),
        F.count_if(F.col("lag") > 86400000).alias("late_1d"),
        F.count_if(F.col("lag") < 0).alias("ahead"),
        F.max("lag").alias("max_lag_ms"))


def export_events_json(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean archive events as JSON messages in the topic's wire format, keyed by device.

    Ingesting the messages gives the same events back.  They are written to
    ``out_dir`` as lines of gzipped text.
    """
    ev = archive.whole_clean_events(_history(spark, base_dir))
    fields = []
    for wire, ours in topic.WIRE_FIELDS:
        c = F.col(ours)
        if ours in ("latitude", "longitude"):
            c = c.cast("double")
        fields.append(c.alias(wire))
    fields.append(F.col("properties").alias("properties"))
    msgs = ev.select("seq", "device_id", F.to_json(F.struct(*fields)).alias("value"))
    msgs.select("value").write.mode("errorifexists").text(out_dir or new_run_dir(spark, "event-messages"), compression="gzip")
    return msgs


def history_merge_topic(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The archive after upserting the topic's valid events by seq, written as a new version."""
    merged = archive.merge_topic_into_history(
        _history(spark, base_dir), topic.topic_events(_messages(spark, base_dir)))
    return archive.write_new_version(merged, out_path or new_run_dir(spark, "merged-history"))


# ---------------------------------------------------------------------------
# relational source

def read_jdbc_table(spark: SparkSession, url: str, table: str, id_column: str, lower: int,
                    upper: int, num_partitions: int, properties: dict[str, str]) -> DataFrame:
    """Read a relational table in parallel id-range partitions.

    Connection settings come from the caller.  Spark's partitioned JDBC read
    leaves the first and last ranges open, so rows outside [lower, upper]
    are still read exactly once: bounds only shape the split.
    """
    return spark.read.jdbc(url, table, column=id_column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties)


def source_jdbc_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The station table with every column exactly as stored.

    The bundled data keeps the relational table as a Parquet export; this job
    reads that export.  ``read_jdbc_table`` is the reader for a live database.
    """
    return read_table(spark, base_dir, "stations")


def clean_stations(stations: DataFrame) -> DataFrame:
    """Stations with trimmed text, split phone numbers, parsed times and checked coordinates.

    ``location`` is ``lng,lat``; when its two numbers match the row's
    coordinates in the other order they are swapped back
    (``location_swapped``).  Times written with ``/`` parse like those with
    ``-``.
    """
    parts = F.split(F.col("location"), ",")
    loc_a = F.trim(parts[0]).try_cast("double")
    loc_b = F.trim(parts[1]).try_cast("double")
    swapped = F.coalesce((loc_a == F.col("lat")) & (loc_b == F.col("lng")) & (F.col("lat") != F.col("lng")),
                         F.lit(False))

    def ts(c):
        return F.try_to_timestamp(F.regexp_replace(F.trim(F.col(c)), "/", "-"),
                                  F.lit("yyyy-MM-dd HH:mm:ss"))

    tels = F.filter(F.transform(F.split(F.coalesce(F.col("tel"), F.lit("")), ";"), lambda t: F.trim(t)),
                    lambda t: t != "")
    return stations.select(
        "id", F.trim("gd_id").alias("gd_id"), F.trim("name").alias("name"),
        F.trim("type").alias("type"), F.trim("type_code").alias("type_code"),
        F.trim("province_name").alias("province_name"), F.trim("city_name").alias("city_name"),
        F.trim("adname").alias("adname"), F.trim("address").alias("address"),
        "lng", "lat", tels.alias("tels"), ts("create_time").alias("created_at"),
        ts("update_time").alias("updated_at"),
        F.when(swapped, loc_b).otherwise(loc_a).alias("location_lng"),
        F.when(swapped, loc_a).otherwise(loc_b).alias("location_lat"),
        swapped.alias("location_swapped"))


def station_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The station table cleaned for use (see ``clean_stations``)."""
    return clean_stations(source_jdbc_table(spark, base_dir))


# ---------------------------------------------------------------------------
# reference SQL (DuckDB) for tests

CLEAN_HISTORY_SQL = f"SELECT seq, device_id, ts_ms, event_type, properties FROM ({CLEAN_EVENTS})"

DEVICE_ACTIVITY_SUMMARY_SQL = f"""
SELECT device_id, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms, count(*)::BIGINT AS events,
       count(DISTINCT event_type)::BIGINT AS event_types
FROM ({CLEAN_EVENTS}) GROUP BY device_id
"""

EVENT_TYPE_DAILY_VOLUME_SQL = f"""
SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, event_type, count(*)::BIGINT AS events,
       count(DISTINCT device_id)::BIGINT AS devices
FROM ({CLEAN_EVENTS}) GROUP BY ALL
"""

PROFILE_TAG_DISTRIBUTION_SQL = """
SELECT e.key AS tag, e.value AS value, count(*)::BIGINT AS devices
FROM (SELECT unnest(map_entries(tags)) AS e FROM device_profiles) GROUP BY ALL
"""

PROFILE_LOOKUP_SQL = f"""
SELECT d.device_id, p.tags['segment'] AS segment, p.tags['member_level'] AS member_level,
       p.tags['city_tier'] AS city_tier
FROM (SELECT DISTINCT device_id FROM ({CLEAN_EVENTS})) d LEFT JOIN device_profiles p USING (device_id)
"""

SCAN_HISTORY_SQL = f"""
SELECT seq, device_id, ts_ms, event_type, properties FROM ({CLEAN_EVENTS})
WHERE device_id IN ('0000000042', '0000001000', '0000001001')
  AND ts_ms BETWEEN 1779321600000 AND 1779926399999
"""

INGEST_JSON_EVENTS_SQL = f"""
SELECT seq, account, app_id, app_version, carrier, device_id, device_type, ip, latitude, longitude,
       net_type, os_name, os_version, release_channel, resolution, session_id, ts_ms, event_type,
       properties
FROM ({TOPIC_EVENTS})
"""

HISTORY_TOPIC_RECONCILE_SQL = f"""
SELECT r.msg_id, r.reason IS NULL AS valid,
       r.msg_id IN (SELECT seq FROM event_history) AS in_archive
FROM ({TOPIC_RECORDS}) r
WHERE epoch_ms(r.received_at) < 1780012800000
"""

LATE_EVENT_REPORT_SQL = f"""
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE epoch_ms(received_at) - ts_ms > 3600000)::BIGINT AS late_1h,
       count(*) FILTER (WHERE epoch_ms(received_at) - ts_ms > 86400000)::BIGINT AS late_1d,
       count(*) FILTER (WHERE epoch_ms(received_at) - ts_ms < 0)::BIGINT AS ahead,
       max(epoch_ms(received_at) - ts_ms)::BIGINT AS max_lag_ms
FROM ({TOPIC_EVENTS}) GROUP BY ALL
"""

REJECT_REPORT_SQL = f"""
WITH single AS (SELECT 'action_log' AS topic, reason FROM ({TOPIC_RECORDS}) WHERE reason IS NOT NULL),
b AS (SELECT DISTINCT ON (msg_id) msg_id, value FROM event_messages WHERE topic = 'action_log_batch'),
arr AS (SELECT msg_id, value,
               coalesce(json_type(CASE WHEN json_valid(value) THEN value END) = 'ARRAY', false) AS ok FROM b),
elems AS (SELECT msg_id, unnest(json_extract(CASE WHEN ok THEN value END, '$[*]'))::VARCHAR AS e FROM arr),
batch AS (
  SELECT 'action_log_batch' AS topic, 'not_array' AS reason FROM arr WHERE NOT ok
  UNION ALL
  SELECT 'action_log_batch', CASE WHEN x.reason = 'bad_json' THEN 'missing_device' ELSE x.reason END
  FROM (SELECT {parsed_record('e')} FROM elems) x WHERE x.reason IS NOT NULL)
SELECT topic, reason, count(*)::BIGINT AS rejects FROM (SELECT * FROM single UNION ALL SELECT * FROM batch)
GROUP BY ALL
"""

SUMMARY_EXPIRE_SQL = """
SELECT DISTINCT device_id, cond_key, value, covered_start_ms, covered_end_ms, computed_at_ms
FROM condition_summaries WHERE computed_at_ms > 1780012800000 - 14400000
"""

PROFILE_UPSERT_SQL = """
WITH w AS (
  SELECT device_id, e.key AS tag, e.value AS value, updated_ms AS version
  FROM (SELECT device_id, updated_ms, unnest(map_entries(tags)) AS e FROM device_profiles)
  UNION ALL
  SELECT device_id, tag, value, version FROM profile_updates WHERE value IS NOT NULL),
win AS (SELECT device_id, tag, value, version FROM (
          SELECT *, row_number() OVER (PARTITION BY device_id, tag
                                       ORDER BY version DESC, value DESC NULLS LAST) AS rn FROM w)
        WHERE rn = 1),
d AS (SELECT device_id FROM device_profiles UNION SELECT device_id FROM profile_updates)
SELECT d.device_id, coalesce(map_from_entries(list({'k': win.tag, 'v': win.value}) FILTER (WHERE win.tag IS NOT NULL)),
                             MAP{}::MAP(VARCHAR, VARCHAR)) AS tags,
       greatest(max(win.version), max(p.updated_ms))::BIGINT AS updated_ms
FROM d LEFT JOIN win USING (device_id) LEFT JOIN device_profiles p USING (device_id)
GROUP BY d.device_id
"""

RULE_CONDITIONS_SQL = f"""
WITH x AS ({RULE_ATOMS}),
y AS (SELECT *, coalesce(properties, MAP{{}}::MAP(VARCHAR, VARCHAR)) AS p,
             CASE WHEN s IS NULL OR s IN (-1, 0) THEN NULL ELSE s END AS s2,
             CASE WHEN e IS NULL OR e IN (-1, 9223372036854775807) THEN NULL ELSE e END AS e2 FROM x)
SELECT rule_id, kind, idx::INT AS idx, event_type, p AS properties, threshold, s2 AS start_ms,
       e2 AS end_ms, trailing_ms, 'count:' || {sql_atom_text('event_type', 'p')} AS cond_key,
       (event_type IS NOT NULL AND event_type <> '' AND (threshold IS NULL OR threshold >= 0)
        AND NOT coalesce(s2 > e2, false)) AS valid
FROM y
"""

CONDITION_CATALOG_SQL = f"""
WITH x AS (SELECT *, coalesce(properties, MAP{{}}::MAP(VARCHAR, VARCHAR)) AS p FROM ({RULE_ATOMS})),
c AS (SELECT 'count:' || {sql_atom_text('event_type', 'p')} AS cond_key,
             CASE WHEN s IS NULL OR s = -1 THEN 0 ELSE s END AS start_ms, 'count' AS kind, rule_id
      FROM x WHERE kind = 'count'),
q AS (SELECT 'seq:' || string_agg({sql_atom_text('event_type', 'p')}, '>' ORDER BY idx) AS cond_key,
             CASE WHEN arg_min(s, idx) IS NULL OR arg_min(s, idx) = -1 THEN 0 ELSE arg_min(s, idx) END
               AS start_ms, 'seq' AS kind, rule_id
      FROM x WHERE kind = 'step' GROUP BY rule_id)
SELECT cond_key, start_ms, kind, list_sort(list_distinct(list(rule_id))) AS rule_ids
FROM (SELECT * FROM c UNION ALL SELECT * FROM q) GROUP BY cond_key, start_ms, kind
"""

CLUSTER_HISTORY_SQL = """
SELECT DISTINCT ON (seq) * REPLACE (coalesce(properties, MAP{}::MAP(VARCHAR, VARCHAR)) AS properties),
       CAST(make_timestamp(ts_ms * 1000) AS DATE) AS event_date
FROM event_history WHERE device_id <> '' AND event_type <> '' AND ts_ms > 0
"""

HISTORY_MERGE_TOPIC_SQL = f"""
WITH a AS (SELECT DISTINCT ON (seq) * REPLACE (latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude)
           FROM event_history)
SELECT * FROM a
UNION ALL
SELECT seq, account, app_id, app_version, carrier, device_id, device_type, ip, latitude, longitude, net_type,
       os_name, os_version, release_channel, resolution, session_id, ts_ms, event_type, properties
FROM ({TOPIC_EVENTS}) WHERE seq NOT IN (SELECT seq FROM a)
"""

SOURCE_JDBC_TABLE_SQL = "SELECT * FROM stations"

INGEST_JSON_BATCHES_SQL = f"""
WITH b AS (SELECT DISTINCT ON (msg_id) msg_id, value FROM event_messages WHERE topic = 'action_log_batch'),
arr AS (SELECT msg_id, CASE WHEN json_type(CASE WHEN json_valid(value) THEN value END) = 'ARRAY'
                            THEN value END AS value FROM b),
el AS (SELECT msg_id, unnest(json_extract(value, '$[*]'))::VARCHAR AS e,
              unnest(range(json_array_length(value)::BIGINT)) AS pos FROM arr WHERE value IS NOT NULL),
p AS (SELECT msg_id, pos, {parsed_record('e')} FROM el)
SELECT msg_id, pos::INT AS pos, device_id, ts_ms, event_type, session_id, net_type, properties
FROM p WHERE reason IS NULL
"""
