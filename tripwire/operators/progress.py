"""Running condition state per device, evaluated at probe points (triggers).

This is the engine behind every "as of this trigger" question.  The input is
two row sets:

* hits: events that match a condition (a count atom, or any step of a
  sequence), keyed by ``device_id`` and condition id ``cid``;
* probes: the points where the value is wanted (one per trigger and
  condition), carrying whatever columns the caller needs back.

Order is ``(ts_ms, seq)``; a probe sees every hit at or before it, its own
event included.  Rows are shuffled once on ``(device_id, cid, bucket)``,
where ``bucket`` cuts each device's timeline into fixed time slices, so one
very busy device (or one busy condition on it) is spread over many tasks
instead of landing in one.  Copies of an archive row (same ``seq``) collapse
inside that same shuffle.  What crosses a bucket boundary is carried
explicitly:

* counts without a trailing period: the hit total of earlier buckets, a
  running sum over a per-bucket summary (one row per bucket);
* counts with a trailing period ``L``: buckets are at least ``L`` wide and
  a hit whose period reaches into the next bucket is placed there too; an
  expiry row at ``ts_ms + L + 1``, made after the shuffle, cancels it, so one
  running sum is exact;
* sequences without trailing periods: each bucket's effect is a transition
  function on the step reached (``tr{s}``: the step at the bucket's end when
  it starts at step ``s``), composed in bucket order;
* sequences with trailing periods: the same halo as trailing counts; each
  step keeps the latest deadline by which a chain through it stays valid.

Only these summaries, one row per device, condition and bucket, are brought
together by ``(device_id, cid)``; what they add up to is joined back to the
probes of each bucket.  So no task holds all triggers of a hot device, and no
window is longer than a bucket's rows or a device's buckets (the time span).
The price is a second, narrower pass over the hits for the summaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwire.functions.atoms import DAY_MS, NO_TRAILING
from tripwire.operators.moments import MIN_LONG, step_moments

HIT, PROBE, EXPIRY = 0, 1, 2
_KEYS = ["device_id", "cid", "bucket"]


def _running() -> Window:
    return (Window.partitionBy(*_KEYS).orderBy("ts_ms", "sort_seq", "kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def _ordered() -> Window:
    return Window.partitionBy(*_KEYS).orderBy("ts_ms", "sort_seq", "kind")


def _by_bucket() -> Window:
    """One device's summary rows of one condition, in time order."""
    return Window.partitionBy("device_id", "cid").orderBy("bucket")


def _shuffle_once(rows: DataFrame, dedupe_keys: Sequence[str], order: Sequence[str] = ("ts_ms", "sort_seq", "kind"),
                  arrived: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """One exchange on (device_id, cid, bucket); copies collapse after it.

    Copies are neighbours in ``order``, so the one sort that the running windows
    need finds them too, and a task holds its rows once.  ``arrived`` may add rows
    to a bucket that need not be shuffled.
    """
    own = F.struct(*dedupe_keys)
    sort = Window.partitionBy(*_KEYS).orderBy(*order, *[k for k in dedupe_keys if k not in order])
    return (arrived(rows.repartition(*_KEYS)).withColumn("previous", F.lag(own).over(sort))
            .where(~F.col("previous").eqNullSafe(own)).drop("previous"))


# ---------------------------------------------------------------------------
# counts

def _width(trail: Column, bucket_ms: int) -> Column:
    return F.when(trail.isNull(), F.lit(bucket_ms).cast("bigint")).otherwise(
        F.greatest(F.lit(bucket_ms).cast("bigint"),
                   (F.ceil(trail / F.lit(bucket_ms)) * F.lit(bucket_ms)).cast("bigint")))


def _reached_buckets(width: Column, longest: Column) -> Column:
    """The bucket of a hit, and the next one if a period of ``longest`` after the hit reaches into it."""
    own = F.floor(F.col("ts_ms") / width).cast("bigint")
    return F.when(F.col("ts_ms") + longest >= (own + 1) * width, F.array(own, own + 1)).otherwise(F.array(own))


def _with_expiry(rows: DataFrame) -> DataFrame:
    """Rows with their ``weight`` in a running count, and a row that cancels each hit when its trailing period is over."""
    ends = F.when((F.col("kind") == HIT) & F.col("trail").isNotNull(), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    either = lambda then, name: F.when(F.col("ends"), then).otherwise(F.col(name)).alias(name)
    changed = ("ts_ms", "sort_seq", "kind")
    return rows.select("*", F.explode(ends).alias("ends")).select(
        *[c for c in rows.columns if c not in changed], either(F.col("ts_ms") + F.col("trail") + 1, "ts_ms"),
        either(F.lit(MIN_LONG), "sort_seq"), either(F.lit(EXPIRY), "kind"),
        F.when(F.col("ends"), -1).when(F.col("kind") == HIT, 1).otherwise(0).alias("weight"))


def running_counts(hits: DataFrame, probes: DataFrame, probe_keys: Sequence[str],
                   bucket_ms: int = DAY_MS, lasting: bool = True) -> DataFrame:
    """Count of matching hits as of each probe.

    hits:   device_id, cid, ts_ms, seq, trail (null = no trailing period)
    probes: device_id, cid, ts_ms, seq, trail, plus ``probe_keys`` and any
            other payload columns.
    Returns the probe rows with ``cnt``.  With a trailing period ``L`` a hit
    counts only when ``ts_ms >= probe ts_ms - L``.  Without ``lasting`` all
    conditions have one, and nothing is carried from earlier buckets.
    """
    payload = [c for c in probes.columns if c not in ("device_id", "cid", "ts_ms", "seq", "trail")]
    width = _width(F.col("trail"), bucket_ms)
    hit_rows = hits.select("device_id", "cid", "ts_ms", "seq", "trail", F.explode(_reached_buckets(width, F.coalesce("trail", F.lit(0)))).alias("bucket"),
                           F.col("seq").alias("sort_seq"), F.lit(HIT).alias("kind"))
    probe_rows = probes.select(
        *probes.columns, F.floor(F.col("ts_ms") / width).cast("bigint").alias("bucket"),
        F.col("seq").alias("sort_seq"), F.lit(PROBE).alias("kind"))
    rows = hit_rows.unionByName(probe_rows, allowMissingColumns=True)
    within = _shuffle_once(rows, ["seq", "kind", *probe_keys], arrived=_with_expiry).select(
        "*", F.sum("weight").over(_running()).alias("within")).where(F.col("kind") == PROBE)
    if not lasting:
        return within.select("device_id", "cid", "ts_ms", "seq", "trail", *payload, F.col("within").cast("bigint").alias("cnt"))
    fixed_hit = ((F.col("kind") == HIT) & F.col("trail").isNull()).cast("long")
    earlier = _by_bucket().rowsBetween(Window.unboundedPreceding, -1)
    # Totals need neither the order of the hits nor a probe per rule.
    places = _shuffle_once(rows.select(*_KEYS, "seq", "kind", "trail"), ["seq", "kind"], order=())
    carry = places.groupBy(*_KEYS).agg(F.sum(fixed_hit).alias("total")).select(
        *_KEYS, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carry"))
    return within.join(carry, _KEYS).select(
        "device_id", "cid", "ts_ms", "seq", "trail", *payload,
        (F.col("within") + F.col("carry")).cast("bigint").alias("cnt"))


# ---------------------------------------------------------------------------
# sequences

def _seq_rows(hits: DataFrame, probes: DataFrame | None, bucket_ms: int) -> DataFrame:
    """Hit and probe rows of sequences with their bucket.

    Hits of trailing sequences (``width_ms`` set, ``fixed`` false) are also placed
    in the next bucket if a period reaches into it; sequences mixing trailing and open steps use one
    bucket per device.
    """
    ts = F.col("ts_ms")
    fixed_b = F.floor(ts / F.lit(bucket_ms)).cast("bigint")
    halo_b = F.floor(ts / F.col("width_ms")).cast("bigint")
    buckets = (F.when(F.col("fixed"), F.array(fixed_b))
               .when(F.col("width_ms").isNotNull(), _reached_buckets(F.col("width_ms"), F.array_max("trails")))
               .otherwise(F.array(F.lit(0).cast("bigint"))))
    hit_rows = hits.select(*hits.columns, F.explode(buckets).alias("bucket"),
                           F.col("seq").alias("sort_seq"), F.lit(HIT).alias("kind"))
    if probes is None:
        return hit_rows
    probe_bucket = (F.when(F.col("fixed"), fixed_b)
                    .when(F.col("width_ms").isNotNull(), halo_b)
                    .otherwise(F.lit(0).cast("bigint")))
    probe_rows = probes.select(*probes.columns, probe_bucket.alias("bucket"),
                               F.col("seq").alias("sort_seq"), F.lit(PROBE).alias("kind"))
    return hit_rows.unionByName(probe_rows, allowMissingColumns=True)


def _step_state(rows: DataFrame, n_max: int) -> DataFrame:
    """Per-row step progress columns.

    ``p{s}``: steps reached after step ``s`` when the bucket starts at step
    ``s`` (sequences without trailing periods).  ``d{i}``: latest deadline of
    a chain through step ``i`` (trailing sequences); step ``i`` holds at a
    probe while ``d{i} >= ts_ms``.  A ``lag`` keeps one event from filling
    two steps.
    """
    flag = [None] + [F.coalesce(F.get(F.col("flags"), i - 1), F.lit(False)) for i in range(1, n_max + 1)]
    limit = [None] + [F.col("ts_ms") + F.coalesce(F.get(F.col("trails"), i - 1), F.lit(NO_TRAILING))
                      for i in range(1, n_max + 1)]
    run, ordered = _running(), _ordered()
    df = rows
    for i in range(1, n_max + 1):
        if i > 1:
            lags = [F.lag(f"r{s}_{i - 1}", 1, 0).over(ordered).alias(f"l{s}_{i - 1}") for s in range(i - 1)]
            lags.append(F.lag(f"d{i - 1}", 1).over(ordered).alias(f"ld{i - 1}"))
            df = df.select("*", *lags)
        reach = []
        for s in range(i):
            hit = flag[i] if s == i - 1 else (flag[i] & (F.col(f"l{s}_{i - 1}") == 1))
            reach.append(F.max(hit.cast("int")).over(run).alias(f"r{s}_{i}"))
        if i == 1:
            dl = F.max(F.when(flag[1], limit[1])).over(run)
        else:
            prev = F.col(f"ld{i - 1}")
            dl = F.max(F.when(flag[i] & prev.isNotNull(), F.least(prev, limit[i]))).over(run)
        df = df.select("*", *reach, dl.alias(f"d{i}"))
    progress = [sum((F.col(f"r{s}_{i}") for i in range(s + 1, n_max + 1)), F.lit(0)).alias(f"p{s}")
                for s in range(n_max)]
    trail_step = sum((F.coalesce((F.col(f"d{i}") >= F.col("ts_ms")).cast("int"), F.lit(0))
                      for i in range(1, n_max + 1)), F.lit(0)).alias("trail_step")
    return df.select("*", *progress, trail_step)


def _carried_steps(state: DataFrame, n_max: int, start: DataFrame | None) -> DataFrame:
    """Per bucket of each sequence without trailing periods: the step at its start and at its end.

    A bucket's transition ``tr{s}`` is the step reached at its end when it starts
    at step ``s``.  ``r{i}`` (step ``i`` reached) turns on at the first bucket whose
    transition takes some reached step ``s < i`` to ``i`` or beyond; since a
    bucket's transition never lowers a higher starting step, this equals
    composing the transitions in bucket order.  ``start`` seeds reached steps.
    Returns the bucket keys with ``carry`` and ``reached``.
    """
    df = state.where("fixed").groupBy(*_KEYS).agg(
        *[(F.lit(s) + F.max(f"p{s}")).cast("int").alias(f"tr{s}") for s in range(n_max)])
    seed = F.lit(0)
    if start is not None:
        df = df.join(start.select("device_id", "cid", "start_step"), ["device_id", "cid"], "left")
        seed = F.coalesce(F.col("start_step").cast("int"), F.lit(0))
    order = _by_bucket()
    run = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.select("*", seed.alias("seed"))
    before = [F.lit(True)]
    for i in range(1, n_max + 1):
        moves = F.lit(False)
        for k in range(i):
            moves = moves | (before[k] & (F.col(f"tr{k}") >= i))
        df = df.select("*", F.greatest((F.col("seed") >= i).cast("int"), F.max(moves.cast("int")).over(run)).alias(f"r{i}"))
        df = df.select("*", F.lag(f"r{i}", 1).over(order).alias(f"lr{i}"))
        before.append(F.coalesce(F.col(f"lr{i}") == 1, F.col("seed") >= i))
    return df.select(*_KEYS, sum((c.cast("int") for c in before[1:]), F.lit(0)).alias("carry"),
                     sum((F.col(f"r{i}") for i in range(1, n_max + 1)), F.lit(0)).alias("reached"))


def sequence_progress(hits: DataFrame, probes: DataFrame, probe_keys: Sequence[str],
                      n_max: int, bucket_ms: int = DAY_MS, start: DataFrame | None = None) -> DataFrame:
    """Longest prefix of a sequence done in order, as of each probe.

    hits:   device_id, cid, ts_ms, seq, flags, trails, n, fixed, width_ms
    probes: device_id, cid, ts_ms, seq, n, fixed, width_ms, plus payload.
    start:  optional device_id, cid, start_step: resume sequences without
            trailing periods from a stored step.
    Returns the probe rows with ``max_step``.
    """
    n_max = max(n_max, 1)  # 0 when no rule has a sequence
    payload = [c for c in probes.columns
               if c not in ("device_id", "cid", "ts_ms", "seq", "n", "fixed", "width_ms")]
    rows = _shuffle_once(_seq_rows(hits, probes, bucket_ms), ["seq", "kind", *probe_keys])
    state = _step_state(rows, n_max)
    out = (state.where(F.col("kind") == PROBE)
           .join(_carried_steps(state, n_max, start).drop("reached"), _KEYS, "left")
           .withColumn("carry", F.coalesce("carry", F.lit(0))))
    parr = F.array(*[F.col(f"p{s}") for s in range(n_max)], F.lit(0))
    fixed_step = F.col("carry") + F.get(parr, F.col("carry"))
    step = F.when(F.col("fixed"), fixed_step).otherwise(F.col("trail_step"))
    return out.select("device_id", "cid", "ts_ms", "seq", "n", *payload,
                      F.least(step, F.col("n")).cast("int").alias("max_step"))


def trailing_sequences(hits: DataFrame, probes: DataFrame, probe_keys: Sequence[str], n_max: int,
                       bucket_ms: int = DAY_MS) -> DataFrame:
    """``sequence_progress`` for sequences with trailing periods only.

    Their steps carry deadlines, not steps reached in earlier buckets, so one running
    window per step is enough.  Returns the probe rows with ``max_step``.
    """
    df = _shuffle_once(_seq_rows(hits, probes, bucket_ms), ["seq", "kind", *probe_keys])
    earlier = _ordered().rowsBetween(Window.unboundedPreceding, -1)
    for i in range(1, n_max + 1):
        limit = F.col("ts_ms") + F.coalesce(F.get("trails", F.lit(i - 1)), F.lit(NO_TRAILING))
        if i > 1:
            limit = F.when(F.col("before").isNotNull(), F.least("before", limit))
        reach = F.max(F.when(F.get("flags", F.lit(i - 1)), limit))
        # In one pass; ``before`` keeps one event from filling two steps.
        df = df.withColumns({f"d{i}": reach.over(_running())} | ({"before": reach.over(earlier)} if i < n_max else {}))
    held = sum((F.coalesce((F.col(f"d{i}") >= F.col("ts_ms")).cast("int"), F.lit(0)) for i in range(1, n_max + 1)), F.lit(0))
    return df.where(F.col("kind") == PROBE).select(*probes.columns, F.least(held, F.col("n")).alias("max_step"))


def sequence_final(hits: DataFrame, n_max: int, bucket_ms: int = 7 * DAY_MS,
                   start: DataFrame | None = None) -> DataFrame:
    """Step reached by each device over all of its hits (sequences without trailing periods).

    ``start`` (device_id, cid, start_step) resumes devices from a stored step
    instead of 0.  Returns device_id, cid, max_step for every (device,
    sequence) with a hit or a stored step.
    """
    seed = None if start is None else start.withColumnRenamed("start_step", "value")
    return step_moments(hits.where(F.col("fixed")), n_max, seed, bucket_ms).select(
        "device_id", "cid", (F.col("before") + F.size("moments")).cast("int").alias("max_step"))
