"""Event patterns against a plain loop over each device's events, for several bucket widths."""

import random

import pytest

from tripwire.operators.patterns import ExactGap, Repeat, Within, Without, find_patterns

EVENTS = "seq bigint, device_id string, ts_ms bigint, event_type string, properties string"
PATTERNS = (ExactGap("gap", "A", "B", 2), ExactGap("next", "B", "B", 0), Without("without", "A", "B", "C"), Without("same", "A", "B", "A"),
            Repeat("repeat", "A", "C", 2), Within("within", "A", "B", 4), Within("again", "C", "C", 3))


def _plain(rows):
    found, devices = set(), {}
    for seq, device, ts, kind, _ in set(rows):
        devices.setdefault(device, []).append((ts, seq, kind))
    for device, own in devices.items():
        own.sort()
        for i, (ts, seq, kind) in enumerate(own):
            before = own[:i]
            types = [k for _, _, k in before]
            since_a = types[len(types) - types[::-1].index("A"):] if "A" in types else None
            hold = {"gap": kind == "B" and i > 2 and types[-3] == "A", "next": kind == "B" and types[-1:] == ["B"],
                    "without": kind == "B" and since_a is not None and "C" not in since_a, "same": kind == "B" and since_a is not None,
                    "repeat": kind == "C" and types[-2:] == ["A", "A"],
                    "within": kind == "B" and any(k == "A" and ts - t <= 4 for t, _, k in before),
                    "again": kind == "C" and any(k == "C" and ts - t <= 3 for t, _, k in before)}
            found |= {(name, device, ts, seq) for name, ok in hold.items() if ok}
    return found


@pytest.mark.parametrize("bucket_ms", [1, 7, 10 ** 9])
def test_equals_a_plain_loop(spark, bucket_ms):
    rng = random.Random(3)
    # Made-up events: one busy device, some with long pauses, many at the same time, and copies.
    rows = [(i, rng.choice(["busy", "busy", "d1", "d2", "d3"]), rng.choice([rng.randint(1, 60), rng.randint(1, 60), 5000]), rng.choice("ABCD"), "x") for i in range(700)]
    rows += rows[:50]
    rng.shuffle(rows)
    got = [tuple(r) for r in find_patterns(spark.createDataFrame(rows, EVENTS), PATTERNS, bucket_ms).collect()]
    want = _plain(rows)
    assert len(got) == len(set(got)) and set(got) == want and {p[0] for p in want} == {p.name for p in PATTERNS}


def test_no_events(spark):
    assert find_patterns(spark.createDataFrame([], EVENTS), PATTERNS).isEmpty()
