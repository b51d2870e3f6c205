"""Topic records: validation, reject reasons, batch arrays, and the export round trip."""

from pyspark.sql import functions as F

from tripwire.sources import topic

MSG = "msg_id bigint, topic string, partition_no int, msg_offset bigint, received_at timestamp, value string"


def _msgs(spark, rows):
    import datetime as dt
    ts = dt.datetime(2026, 5, 28)
    return spark.createDataFrame([(i, t, 0, i, ts, v) for i, (t, v) in enumerate(rows, start=1)], MSG)


def test_single_records_and_reasons(spark):
    # Made-up topic records, including deliberately broken ones.
    rows = [
        ("action_log", '{"deviceId":"d1","eventId":"A","timeStamp":5,"properties":{"amount":129.9}}'),
        ("action_log", '{"deviceId":"d1","eventId":"A","timeStamp":"7","extra":1}'),
        ("action_log", '{bad'),
        ("action_log", '{"eventId":"A","timeStamp":5}'),
        ("action_log", '{"deviceId":"d1","eventId":null,"timeStamp":5}'),
        ("action_log", '{"deviceId":"d1","eventId":"A","timeStamp":"x5"}'),
        ("action_log", '[1,2]'),
    ]
    events, rejects = topic.ingest_json_events(_msgs(spark, rows))
    ev = {r["seq"]: r for r in events.collect()}
    assert sorted(ev) == [1, 2]
    assert ev[1]["properties"] == {"amount": "129.9"} and ev[2]["ts_ms"] == 7 and ev[2]["properties"] is None
    reasons = {r["msg_id"]: r["reason"] for r in rejects.collect()}
    assert reasons == {3: "bad_json", 4: "missing_device", 5: "missing_type", 6: "missing_time",
                       7: "bad_json"}


def test_strict_json(spark):
    # Made-up records in odd shapes, each with the outcome it must have.
    def record(device='"d"', kind='"A"', time="5", rest=""):
        return f'{{"deviceId":{device},"eventId":{kind},"timeStamp":{time}{rest}}}'

    cases = [
        (record(device="123"), "missing_device"), (record(device="true"), "missing_device"),
        (record(device='{"x":1}'), "missing_device"), (record(device='""'), "missing_device"),
        (record(kind="7"), "missing_type"), (record(kind="[]"), "missing_type"),
        (record() + " junk", "bad_json"), (record() + record(), "bad_json"), (record().replace('"', "'"), "bad_json"),
        (record(rest=',"x":NaN'), "bad_json"), ("", "bad_json"), (None, "bad_json"), ("[" * 100000, "bad_json"),
        (record(time="5.5"), "missing_time"), (record(time="null"), "missing_time"), (record(time='"-5"'), "missing_time"),
        (record(time="9223372036854775808"), "missing_time"),
        ("\n\t" + record() + "\n", None), (record(time="-5"), -5), (record(time="1234567890123456789"), 1234567890123456789),
        (record(rest=',"properties":"text"'), None), (record(rest=',"properties":[1]'), None),
        (record(rest=',"properties":{"a":129.90,"b":1e3,"c":[1, 2],"d":{"x": "\u00e9"},"e":true,"f":null,"g":"\\ud800"}'),
         {"a": "129.90", "b": "1e3", "c": "[1, 2]", "d": '{"x": "\u00e9"}', "e": "true", "f": None, "g": "?"}),
    ]
    events, rejects = topic.ingest_json_events(_msgs(spark, [("action_log", text) for text, _ in cases]))
    good = {r["seq"]: r for r in events.collect()}
    reasons = {r["msg_id"]: r["reason"] for r in rejects.collect()}
    for number, (text, outcome) in enumerate(cases, 1):
        if isinstance(outcome, str):
            assert reasons.get(number) == outcome, text
            continue
        row = good[number]
        assert row["ts_ms"] == (outcome if isinstance(outcome, int) else 5)
        assert row["properties"] == (outcome if isinstance(outcome, dict) else None)
    assert len(good) + len(reasons) == len(cases)


def test_rejects_are_stored(spark, data_dir, tmp_path):
    from tripwire.plans import reports
    base = f"{data_dir}/sf0.001"
    reports.ingest_json_events(spark, base, f"{tmp_path}/records")
    reports.ingest_json_batches(spark, base, f"{tmp_path}/elements")
    stored = [spark.read.parquet(f"{tmp_path}/{t}").select("msg_id", "topic", "value", "reason") for t in ("records", "elements")]
    counts = {(r["topic"], r["reason"]): r["count"] for r in stored[0].union(stored[1]).groupBy("topic", "reason").count().collect()}
    assert counts == {(r["topic"], r["reason"]): r["rejects"] for r in reports.reject_report(spark, base).collect()}
    assert stored[0].count() == stored[0].select("msg_id").distinct().count() > 0


def test_batch_records(spark):
    # Made-up batch records: an array, an empty array, a lone object, a truncated array.
    rows = [
        ("action_log_batch", '[{"deviceId":"d1","eventId":"A","timeStamp":1},{"eventId":"B","timeStamp":2}]'),
        ("action_log_batch", "[]"),
        ("action_log_batch", '{"deviceId":"d1","eventId":"A","timeStamp":1}'),
        ("action_log_batch", '[{"deviceId":"d1"'),
        ("action_log_batch", '[{"deviceId":"d1","eventId":"A","timeStamp":1}] junk'),
        ("action_log_batch", ' [ 3, {"deviceId":"d2","eventId":"A","timeStamp":1} ]'),
    ]
    events, rejects = topic.ingest_json_batches(_msgs(spark, rows))
    assert [(r["msg_id"], r["pos"]) for r in events.orderBy("msg_id").collect()] == [(1, 0), (6, 1)]
    got = sorted((r["msg_id"], r["reason"]) for r in rejects.collect())
    assert got == [(1, "missing_device"), (3, "not_array"), (4, "not_array"), (5, "not_array"),
                   (6, "missing_device")]


def test_export_round_trip(spark, data_dir):
    from tripwire.plans import reports
    base = f"{data_dir}/sf0.001"
    msgs = reports.export_events_json(spark, base)
    as_topic = msgs.select(F.col("seq").alias("msg_id"), F.lit("action_log").alias("topic"),
                           F.lit(0).alias("partition_no"), F.col("seq").alias("msg_offset"),
                           F.current_timestamp().alias("received_at"), "value")
    back, rejects = topic.ingest_json_events(as_topic)
    assert rejects.count() == 0
    orig = reports.clean_history(spark, base)
    key = ["seq", "device_id", "ts_ms", "event_type", "properties"]

    def rows(df):
        return sorted((r["seq"], r["device_id"], r["ts_ms"], r["event_type"],
                       tuple(sorted((r["properties"] or {}).items()))) for r in df.select(*key).collect())

    assert rows(back) == rows(orig)
