"""Approximate reports stay within their error bounds; exported matches parse back."""

import os

from pyspark.sql import functions as F

from tripwire.plans import reports, rule_eval
from tripwire.sources.archive import clean_events, read_table


def test_approx_daily_active_devices_error(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    est = reports.approx_daily_active_devices(spark, base)
    exact = reports.event_type_daily_volume(spark, base).select("day", "event_type", "devices")
    rows = est.join(exact, ["day", "event_type"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r["devices_est"] is not None and r["devices"] is not None
        assert abs(r["devices_est"] - r["devices"]) <= 0.05 * r["devices"] + 2


def test_quantiles_rank_error(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    got = {r["event_type"]: r for r in reports.approx_events_per_device_quantiles(spark, base).collect()}
    ev = clean_events(read_table(spark, base, "event_history"), columns=["seq", "device_id", "event_type"])
    per = ev.groupBy("event_type", "device_id").count().collect()
    by_type = {}
    for r in per:
        by_type.setdefault(r["event_type"], []).append(r["count"])
    for et, ns in by_type.items():
        ns.sort()
        g = got[et]
        assert g["devices"] == len(ns) and g["max_events"] == ns[-1]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = q * len(ns)
            lo = sum(1 for n in ns if n < g[col])
            hi = sum(1 for n in ns if n <= g[col])
            assert lo - (0.01 * len(ns) + 1) <= target <= hi + (0.01 * len(ns) + 1)


def test_rule_reach_error_and_zero(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    est = {r["rule_id"]: r["devices_est"] for r in rule_eval.approx_rule_reach(spark, base).collect()}
    m = rule_eval.rule_match(spark, base)
    exact = {r["rule_id"]: r["n"] for r in m.groupBy("rule_id").agg(F.count_distinct("device_id").alias("n")).collect()}
    for rid, e in est.items():
        x = exact.get(rid, 0)
        assert abs(e - x) <= 0.05 * x + 2
        if x == 0:
            assert e == 0


def test_export_matches_round_trip(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    msgs = rule_eval.export_matches_json(spark, base)
    parsed = msgs.select("rule_id", "seq", "key", F.from_json("value", "ruleId string, deviceId string, timeStamp bigint").alias("v"))
    back = sorted((r["rule_id"], r["v"]["ruleId"], r["key"], r["v"]["deviceId"], r["v"]["timeStamp"], r["seq"])
                  for r in parsed.collect())
    want = sorted((r["rule_id"], r["rule_id"], r["device_id"], r["device_id"], r["ts_ms"], r["seq"])
                  for r in rule_eval.rule_match(spark, base).collect())
    assert back == want and back


def test_clean_stations(spark):
    # Made-up station rows with the defects the cleaner handles.
    schema = ("id bigint, gd_id string, name string, type string, type_code string, province_name string, "
              "city_name string, adname string, address string, lng double, lat double, tel string, "
              "create_time string, update_time string, location string")
    rows = [(1, "g1", "  North Hub ", "t", "c", "p", "c", "a", "addr", 120.5, 30.25, "111;222",
             "2024/01/02 03:04:05", None, "30.25,120.5"),
            (2, "g2", "South", "t", "c", "p", "c", "a", "addr", 121.0, 31.0, None,
             "2024-01-02 03:04:05", "2024-02-01 00:00:00", "121.0,31.0")]
    out = {r["id"]: r for r in reports.clean_stations(spark.createDataFrame(rows, schema)).collect()}
    assert out[1]["name"] == "North Hub" and out[1]["tels"] == ["111", "222"]
    assert out[1]["location_swapped"] and (out[1]["location_lng"], out[1]["location_lat"]) == (120.5, 30.25)
    assert out[1]["created_at"] == out[2]["created_at"] and out[1]["updated_at"] is None
    assert not out[2]["location_swapped"] and out[2]["tels"] == []
