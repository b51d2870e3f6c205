"""Rule semantics on small hand-built histories, including tied times and odd rows."""

from pyspark.sql import functions as F

from tripwire.operators.conditions import build_conditions
from tripwire.operators.matching import single_step_hits, step_hits
from tripwire.operators.progress import sequence_final
from tripwire.plans import rule_eval

RULE_SCHEMA = (
    "rule_id string, rule_name string, "
    "trigger struct<event_type:string, properties:map<string,string>, start_ms:bigint, end_ms:bigint>, "
    "profile map<string,string>, "
    "counts array<struct<event_type:string, properties:map<string,string>, threshold:int, start_ms:bigint, "
    "end_ms:bigint, trailing_ms:bigint>>, "
    "sequence array<struct<event_type:string, properties:map<string,string>, start_ms:bigint, end_ms:bigint, "
    "trailing_ms:bigint>>, created_ms bigint"
)
EVENT_SCHEMA = "seq bigint, device_id string, ts_ms bigint, event_type string, properties map<string,string>"
PROFILE_SCHEMA = "device_id string, tags map<string,string>, updated_ms bigint"


def atom(t, props=None, thr=None, start=-1, end=-1, trail=None, step=False):
    a = {"event_type": t, "properties": props or {}, "start_ms": start, "end_ms": end, "trailing_ms": trail}
    if not step:
        a["threshold"] = thr
    return a


def rule(counts=(), sequence=None, profile=None, trigger="E"):
    return {"rule_id": "r", "rule_name": "t", "created_ms": 0, "profile": profile or {},
            "trigger": {"event_type": trigger, "properties": {}, "start_ms": -1, "end_ms": -1},
            "counts": list(counts), "sequence": sequence}


def events(spark, spec, device="d1"):
    rows = []
    for i, item in enumerate(spec, start=1):
        t, ts = item[0], item[1]
        props = item[2] if len(item) > 2 else {}
        dev = item[3] if len(item) > 3 else device
        rows.append((i, dev, ts, t, props))
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def matches(spark, ev, r, profiles=()):
    rules = spark.createDataFrame([r], RULE_SCHEMA)
    prof = spark.createDataFrame(list(profiles), PROFILE_SCHEMA)
    return sorted(x["seq"] for x in rule_eval.match_rules(ev, rules, prof, bucket_ms=10).collect())


def test_trigger_counts_itself(spark):
    assert matches(spark, events(spark, [("E", 1)]), rule([atom("E", thr=1)])) == [1]


def test_no_look_ahead_on_tie(spark):
    assert matches(spark, events(spark, [("E", 5), ("A", 5)]), rule([atom("A", thr=1)])) == []
    assert matches(spark, events(spark, [("A", 5), ("E", 5)]), rule([atom("A", thr=1)])) == [2]


def test_repeat_firing_and_no_accumulation(spark):
    ev = events(spark, [("A", 1), ("E", 2), ("E", 3)])
    assert matches(spark, ev, rule([atom("A", thr=1)])) == [2, 3]
    assert matches(spark, ev, rule([atom("A", thr=2)])) == []


def test_device_isolation(spark):
    ev = events(spark, [("A", 1, {}, "d1"), ("E", 2, {}, "d2")])
    assert matches(spark, ev, rule([atom("A", thr=1)])) == []


def test_empty_conditions_and_zero_threshold(spark):
    assert matches(spark, events(spark, [("E", 1)]), rule([atom("A", thr=0)], sequence=[])) == [1]


def test_missing_profile_row_fails_required_tag(spark):
    # The profile is stored under the event type, not the device: it must not match.
    prof = [("E", {"k": "v"}, 0)]
    assert matches(spark, events(spark, [("E", 1)]), rule(profile={"k": "v"}), prof) == []
    assert matches(spark, events(spark, [("E", 1)]), rule(profile={"k": "v"}), [("d1", {"k": "v"}, 0)]) == [1]


def test_inclusive_and_open_ranges(spark):
    ev = events(spark, [("A", 9), ("A", 10), ("A", 20), ("A", 21), ("E", 30)])
    assert matches(spark, ev, rule([atom("A", thr=2, start=10, end=20)])) == [5]
    assert matches(spark, ev, rule([atom("A", thr=3, start=10, end=20)])) == []
    assert matches(spark, ev, rule([atom("A", thr=4)])) == [5]


def test_missing_property_and_null_map(spark):
    ev = events(spark, [("A", 1, {}), ("A", 2, None), ("E", 3)])
    assert matches(spark, ev, rule([atom("A", {"p1": "v1"}, thr=1)])) == []
    assert matches(spark, ev, rule([atom("A", {}, thr=2)])) == [3]


def test_sequence_not_first_occurrences(spark):
    ev = events(spark, [("B", 1), ("A", 2), ("B", 3), ("E", 4)])
    steps = [atom("A", step=True), atom("B", step=True)]
    assert matches(spark, ev, rule(sequence=steps)) == [4]


def test_sequence_prefix_only_and_one_event_per_step(spark):
    ev = events(spark, [("B", 1), ("C", 2), ("E", 3)])
    assert matches(spark, ev, rule(sequence=[atom(t, step=True) for t in "ABC"])) == []
    ev2 = events(spark, [("A", 1), ("E", 2)])
    assert matches(spark, ev2, rule(sequence=[atom("A", step=True), atom("A", step=True)])) == []


def test_trailing_sequence_restarts(spark):
    steps = [atom("A", trail=10, step=True), atom("B", trail=10, step=True)]
    ev = events(spark, [("A", 1), ("A", 15), ("B", 18), ("E", 20)])
    assert matches(spark, ev, rule(sequence=steps)) == [4]
    ev2 = events(spark, [("A", 1), ("B", 18), ("E", 20)])
    assert matches(spark, ev2, rule(sequence=steps)) == []


def test_copies_count_once(spark):
    # The same archive row loaded twice (same seq) is one event.
    rows = [(1, "d1", 1, "A", {}), (1, "d1", 1, "A", {}), (2, "d1", 2, "E", {})]
    ev = spark.createDataFrame(rows, EVENT_SCHEMA)
    assert matches(spark, ev, rule([atom("A", thr=2)])) == []
    assert matches(spark, ev, rule([atom("A", thr=1)])) == [2]


def test_bucket_width_does_not_change_answers(spark):
    import random
    rnd = random.Random(7)
    spec = []
    for _ in range(300):
        dev = rnd.choice(["d1", "d2", "d3"])
        spec.append((rnd.choice("ABCE"), rnd.randint(1, 200), {"p": rnd.choice(["x", "y"])}, dev))
    ev = events(spark, spec)
    r = rule([atom("A", {"p": "x"}, thr=3), atom("B", thr=2, trail=30)],
             sequence=[atom("A", step=True), atom("B", step=True), atom("C", step=True)])
    rules = spark.createDataFrame([r], RULE_SCHEMA)
    prof = spark.createDataFrame([], PROFILE_SCHEMA)
    got = [sorted(x["seq"] for x in rule_eval.match_rules(ev, rules, prof, bucket_ms=b).collect())
           for b in (7, 50, 10**9)]
    assert got[0] == got[1] == got[2]
    assert len(got[0]) > 0

    # Brute force over each trigger's history.
    by_dev = {}
    for i, (t, ts, props, dev) in enumerate(spec, start=1):
        by_dev.setdefault(dev, []).append((ts, i, t, props))
    expect = []
    for dev, evs in by_dev.items():
        evs.sort()
        for k, (ts, i, t, _) in enumerate(evs):
            if t != "E":
                continue
            hist = evs[:k + 1]
            a = sum(1 for x in hist if x[2] == "A" and x[3].get("p") == "x")
            b = sum(1 for x in hist if x[2] == "B" and x[0] >= ts - 30)
            step = 0
            for x in hist:
                if step < 3 and x[2] == "ABC"[step]:
                    step += 1
            if a >= 3 and b >= 2 and step == 3:
                expect.append(i)
    assert got[0] == sorted(expect)


def test_counts_at_trigger_column_shape(spark):
    ev = events(spark, [("A", 1), ("E", 2)])
    rules = spark.createDataFrame([rule([atom("A", thr=1)])], RULE_SCHEMA)
    from tripwire.operators.conditions import build_conditions
    cs = build_conditions(rules)
    out = rule_eval.counts_at(ev, rule_eval.rule_triggers(ev, cs), cs).select("seq", "cnt").collect()
    assert [(r["seq"], r["cnt"]) for r in out] == [(2, 1)]
    assert ev.where(F.col("event_type") == "E").count() == 1


def test_evidence_of_one_device_is_spread_over_tasks(spark, tmp_path):
    day = 86_400_000
    ev = events(spark, [(t, d * day + i) for d in range(1, 9) for i, t in enumerate("AAE")])
    ev.union(ev).write.parquet(str(tmp_path / "event_history.parquet"))
    rules = [rule([atom("A", thr=1), atom("A", thr=1, trail=day)])]
    spark.createDataFrame(rules, RULE_SCHEMA).write.parquet(str(tmp_path / "rules.parquet"))
    spark.createDataFrame([], PROFILE_SCHEMA).write.parquet(str(tmp_path / "device_profiles.parquet"))
    rows = rule_eval.join_trigger_history(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
    # Match d has 2 * d events before it, and those of the last day again: two, as the day before ends earlier.
    expected = [(3 * d, atom_idx, 3 * e - 2 + i) for d in range(1, 9) for atom_idx in (0, 1)
                for e in range(1 if atom_idx == 0 else d, d + 1) for i in (0, 1)]
    assert sorted((r.trigger_seq, r.atom_idx, r.event_seq) for r in rows) == sorted(expected)
    assert len({r.task for r in rows if r.atom_idx == 0}) > 1


def test_running_state_sorts_its_rows_once(spark, capsys):
    ev, rules = events(spark, [("A", 1), ("E", 2)]), spark.createDataFrame([rule(sequence=[atom("A", step=True)])], RULE_SCHEMA)
    cs = build_conditions(rules)
    steps = sequence_final(step_hits(ev.union(ev), cs.seq_conds), cs.n_max)
    assert [(r.device_id, r.max_step) for r in steps.collect()] == [("d1", 1)]
    steps.explain()
    assert "SortAggregate" not in capsys.readouterr().out


def test_single_steps_reach_as_far_as_whole_sequences(spark):
    # One event fits the first and the second step; it fills one of them only.
    ev = events(spark, [("A", 1, {"p": "x"}), ("A", 2), ("B", 3), ("A", 1, {"p": "x"}, "d2"), ("B", 4, {}, "d2")])
    steps = [atom("A", {"p": "x"}, step=True), atom("A", step=True), atom("B", end=3, step=True)]
    cs = build_conditions(spark.createDataFrame([rule(sequence=steps)], RULE_SCHEMA))
    single = single_step_hits(ev, cs.seq_conds, cs.n_max, cs.max_props)
    assert sorted((r.seq, r.flags.index(True), sum(r.flags)) for r in single.collect()) == [(1, 0, 1), (1, 1, 1), (2, 1, 1), (3, 2, 1), (4, 0, 1), (4, 1, 1)]
    for hits in (single, step_hits(ev, cs.seq_conds, cs.max_props)):
        assert {r.device_id: r.max_step for r in sequence_final(hits, cs.n_max).collect()} == {"d1": 3, "d2": 1}
