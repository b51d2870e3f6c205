"""Archive and topic events combined at a split time (all events are made up)."""

from tests.test_rules_small import EVENT_SCHEMA, RULE_SCHEMA, atom, rule
from tripwire.plans.per_device import count_atoms_per_device, sequence_steps_per_device
from tripwire.plans.split import combined_events


def test_copies_count_once_without_a_shuffle_of_properties(spark):
    old = [(1, "d", 10, "A", {"p": "x"}), (1, "d", 10, "A", {"p": "x"}), (2, "d", 50, "A", {"p": "x"}), (3, "", 5, "A", {"p": "x"})]
    new = [(2, "d", 50, "A", {"p": "x"}), (4, "d", 20, "A", {"p": "x"}), (5, "e", 60, "B", None)]
    events = combined_events(spark.createDataFrame(old, EVENT_SCHEMA), spark.createDataFrame(new, EVENT_SCHEMA), 50)
    assert "Exchange" not in events._jdf.queryExecution().executedPlan().toString()
    rules = spark.createDataFrame([rule([atom("A", {"p": "x"}, thr=1)], [atom("A", step=True)] * 3)], RULE_SCHEMA)
    assert {r.device_id: r.cnt for r in count_atoms_per_device(None, rules, events).collect()} == {"d": 2, "e": 0}
    assert {r.device_id: r.max_step for r in sequence_steps_per_device(None, rules, events=events).collect()} == {"d": 2, "e": 0}
