"""Rejects are kept once each, however often the topic is read."""

import datetime as dt

from tripwire.plans.quarantine import quarantine, rejected
from tripwire.sources import topic


def test_reading_again_adds_nothing(spark, tmp_path):
    # Made-up records, some of them broken on purpose.
    batch = '[{"deviceId":"d","eventId":"A","timeStamp":1}, 5, {"deviceId":"d","eventId":"A"}]'
    values = [("action_log", '{"deviceId":"d","eventId":"A","timeStamp":1}'), ("action_log", '{"deviceId":'), ("action_log", '{"eventId":"A"}'),
              ("action_log", None), ("action_log_batch", batch), ("action_log_batch", "{}"), ("action_log_batch", "[]")]
    rows = [(i, name, 0, i, dt.datetime(2026, 5, 28), value) for i, (name, value) in enumerate(values)]
    messages = spark.createDataFrame(rows + rows[1:3], topic.MESSAGE_SCHEMA)
    want = [(1, -1, "action_log", "bad_json", values[1][1]), (2, -1, "action_log", "missing_device", values[2][1]), (3, -1, "action_log", "bad_json", None),
            (4, 1, "action_log_batch", "missing_device", batch), (4, 2, "action_log_batch", "missing_time", batch), (5, -1, "action_log_batch", "not_array", "{}")]
    folder = str(tmp_path / "rejects")
    read = lambda part: sorted(map(tuple, quarantine(rejected(part), folder).collect()))
    assert read(messages.where("msg_id < 4")) == want[:3]
    assert read(messages) == want and read(messages) == want
    report = {(r.topic, r.reason): r.rejects for r in topic.reject_report(messages).collect()}
    assert report == {key: sum(r[2:4] == key for r in want) for key in {r[2:4] for r in want}}
