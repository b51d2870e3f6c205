"""Near-duplicate documents by one-permutation MinHash.

Each document's shingle set is hashed once.  The hash range is cut into
``BINS`` bins and a bin keeps its smallest hash; an empty bin borrows from
another one that its own probe sequence finds (optimal densification), so short
texts get full signatures.  Signatures are cut into bands; documents that agree
in a band share a bucket.  Each document first meets one hub of its buckets, which
joins most of a large group at once.  Then every two members of a bucket that are
not yet in one component are compared, first on sketches and then on the full
shingle sets.  This happens inside tasks of bounded size: a crowded bucket is cut
into blocks, and only links that join two components are written out.

With 32 bands of 4 bins, a pair of similarity 0.8 misses every bucket with a
chance of about 5 in 100 million.  Signatures also decide which pairs go to the full
check (``SURE``); there a pair of exactly 0.8 fails with a chance of about 5 in 100,000.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.components import connected_components
from tripwire.llm.storage import BROADCAST_ROWS, keep_ids, saved
from tripwire.llm.words import Words, mix, shingle_sets, slices

BINS, BAND = 128, 4
#: Pairs whose signatures agree in fewer bins than this share are not checked on full sets. At a similarity of 0.8 the share is 0.8 with a deviation of 0.035.
SURE = 0.66
#: Texts, and shingles of all its texts, in a block of a crowded bucket.
BLOCK, LOAD = 1500, 4_000_000
#: What a task compares: the members of one bucket that are in block ``low`` with those in block ``high``.
TASK = ["bucket", "low", "high"]


def densify(signature: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first filled one on that bin's own probe sequence."""
    out, bits = signature.copy(), np.uint64(64 - (BINS - 1).bit_length())
    rows, bins = np.nonzero(~filled & filled.any(axis=1)[:, None])
    tries = 0
    while rows.size:
        tries += 1
        probe = (mix(bins.astype(np.uint64) * np.uint64(0x632BE59BD9B4E019) + np.uint64(tries)) >> bits).astype(np.int64)
        hit = filled[rows, probe]
        out[rows[hit], bins[hit]] = signature[rows[hit], probe[hit]]
        rows, bins = rows[~hit], bins[~hit]
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``BINS`` minima per set; all zero for an empty set."""
    sizes = [len(s) for s in sets]
    hashes = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    bins = (hashes >> np.uint64(64 - (BINS - 1).bit_length())).astype(np.int64)
    # Sets are sorted, so the first hash of each bin is its minimum.
    place = owner * BINS + bins
    first = np.flatnonzero(np.diff(place, prepend=-1))
    signature, filled = np.zeros((len(sets), BINS), np.uint64), np.zeros((len(sets), BINS), bool)
    signature.ravel()[place[first]] = hashes[first]
    filled.ravel()[place[first]] = True
    return densify(signature, filled)


def _node(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches):
            sets = shingle_sets(Words(data, offsets), size)
            signature = signatures(sets)
            bands = np.zeros((len(sets), BINS // BAND), np.uint64)
            for k in range(BAND):
                bands = mix(bands + signature[:, k::BAND] + np.uint64(k + 1))
            bands = mix(bands + np.arange(BINS // BAND, dtype=np.uint64)).astype(np.int64)
            short = (mix(signature) >> np.uint64(56)).astype(np.uint8)
            some = [len(s) > 0 for s in sets]
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_node(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([x.tobytes() if ok else None for x, ok in zip(short, some)], pa.binary()),
                pa.array([x if ok else None for x, ok in zip(bands, some)], pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "node", "sketch", "bands"])

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in slices(batches):
            sets = [s for s in shingle_sets(Words(data, offsets), size) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array([_node(s) for s in sets], pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())], names=["node", "shingles"])

    return run


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches agree in at least the share ``SURE`` of the bins."""
    for batch in batches:
        if batch.num_rows:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, BINS) for c in ("x", "y"))
            yield batch.filter(pa.array((x == y).mean(axis=1) >= SURE)).select(["a", "b"])


def _linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def _shingles(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.uint64) for x in column]


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [_linked(x, y, percent) for x, y in zip(_shingles(batch.column("x")), _shingles(batch.column("y")))]
            yield batch.filter(pa.array(good, pa.bool_())).select(["a", "b"])

    return run


def _tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each ``TASK``, which follow one another but may span batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.column_stack([batch.column(k).to_numpy() for k in TASK])
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *cuts.tolist(), len(keys)]):
            if held and (keys[start] != last).any():
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.concat_batches(held)


def _candidates(rows: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a task with the rows to compare it with: of another component, with a
    sketch that agrees, and not met in an earlier bucket of both."""
    bucket, low, high = (rows.column(k)[0].as_py() for k in TASK)
    component, block = rows.column("component").to_numpy(), rows.column("block").to_numpy()
    if (component == component[0]).all():
        return
    sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
    bands = rows.column("bands").flatten().to_numpy().reshape(len(rows), -1)
    place = (bands == bucket).argmax(axis=1)
    for i in np.flatnonzero(block == low):
        others = component != component[i]
        if low == high:
            others[:i] = False
        else:
            others &= block == high
        found = np.flatnonzero(others)
        found = found[np.count_nonzero(sketches[found] == sketches[i], axis=1) >= SURE * BINS]
        if len(found):
            found = found[(bands[found] == bands[i]).argmax(axis=1) == place[i]]
            if len(found):
                yield int(i), found


def _to_compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each task that have a candidate there."""
    for rows in _tasks(batches):
        needed = np.zeros(len(rows), bool)
        for i, found in _candidates(rows):
            needed[i] = needed[found] = True
        if needed.any():
            yield rows.filter(pa.array(needed))


def _joining(percent: int):
    """Links that join two components, from all candidates of each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _tasks(batches):
            sets, node, root, links = _shingles(rows.column("shingles")), rows.column("node").to_numpy(), rows.column("component").to_numpy().copy(), []
            for i, found in _candidates(rows):
                for j in found:
                    if root[i] != root[j] and _linked(sets[i], sets[j], percent):
                        root[root == root[j]] = root[i]
                        links.append((node[i], node[j]))
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])

    return run


def _with_both(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
    """Pairs with ``value`` of their ``a`` as x and of their ``b`` as y."""
    return (pairs.join(table.select(F.col("node").alias("a"), F.col(value).alias("x")), "a")
            .join(table.select(F.col("node").alias("b"), F.col(value).alias("y")), "b"))


def _hub_pairs(members: DataFrame) -> DataFrame:
    """A pair ``(a, b)`` for each text: with the hub that most of its buckets have.

    A bucket's hub is its smallest member, so that large groups meet around few hubs
    (node numbers are hashes).
    """
    hubs = members.groupBy("bucket").agg(F.min("node").alias("hub"))
    shared = members.join(hubs, "bucket").where("node != hub").groupBy("node", "hub").agg(F.count("*").alias("buckets"))
    best = shared.groupBy("node").agg(F.max(F.struct("buckets", "hub")).alias("best")).select("node", "best.hub")
    return best.select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()


def _strays(members: DataFrame, texts: DataFrame, components: DataFrame | None) -> DataFrame:
    """Members of buckets with several components, once for each ``TASK`` that they take part in.

    Members of a bucket's largest component meet only the other ones, its strays; these
    also meet each other.  A bucket of up to one block is one task.
    """
    texts = texts.select("node", "n_shingles", "sketch", "bands")
    if components is None:
        texts = texts.withColumn("component", F.col("node"))
    else:
        texts = texts.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    texts = saved(texts, "minhash-texts")
    parts = members.join(texts.select("node", "n_shingles", "component"), "node").groupBy("bucket", "component").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("load"))
    buckets = parts.groupBy("bucket").agg(F.max(F.struct("n", "component", "load")).alias("lead"), F.sum("n").alias("n"), F.sum("load").alias("load"),
                                          F.count("*").alias("parts")).where("parts > 1")

    def blocks(n, load):
        return F.ceil(F.greatest(n / BLOCK, load / LOAD)).cast("int")

    buckets = (buckets.withColumn("whole", blocks(F.col("n"), F.col("load")) <= 1)
               .select("bucket", F.when(~F.col("whole"), F.col("lead.component")).alias("lead"),
                       F.when(F.col("whole"), 1).otherwise(blocks(F.col("n") - F.col("lead.n"), F.col("load") - F.col("lead.load"))).alias("strays"),
                       F.when(F.col("whole"), 0).otherwise(blocks(F.col("lead.n"), F.col("lead.load"))).alias("others")))
    # Blocks of strays come first, those of the largest component after them.
    inside, spread = F.col("component").eqNullSafe(F.col("lead")), F.xxhash64("node", "bucket")
    placed = (members.join(saved(buckets, "minhash-mixed"), "bucket").join(texts, "node")
              .withColumn("block", F.when(inside, F.col("strays") + F.pmod(spread, F.greatest("others", F.lit(1)))).otherwise(F.pmod(spread, "strays")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(inside, F.col("strays")).otherwise(F.col("strays") + F.col("others")) - 1))))
    return placed.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         "block", "node", "component", "sketch", "bands")


def _by_task(rows: DataFrame) -> DataFrame:
    return rows.repartition(*TASK).sortWithinPartitions(*TASK)


def _extended(components: DataFrame | None, links: DataFrame) -> DataFrame:
    """Components after adding ``links``; only the components that these touch are contracted."""
    if components is None:
        return connected_components(links)
    for end in ("a", "b"):
        links = (links.join(components.toDF(end, "root"), end, "left")
                 .withColumn(end, F.coalesce("root", end)).drop("root"))
    moved = connected_components(links.select("a", "b")).toDF("component", "root")
    kept = components.join(moved, "component", "left").select("node", F.coalesce("root", "component").alias("component"))
    return kept.union(moved.join(components, moved["component"] == components["node"], "left_anti").select("component", "root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate groups of ``docs(doc_id, text)``; other columns are ignored.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct runs of
    ``shingle_words`` words; a shorter text is one run), ``component_id`` (smallest
    doc_id reachable over links) and ``kept`` (whether that is the row's own id).
    Two documents are linked if the shared shingles are at least ``percent`` of
    their union.  Null and empty texts have no shingles and no links.  A row
    without an id stays in its group but is never the kept one.  Repeated rows are
    copies of each other.
    """
    docs = docs.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, node long, sketch binary, bands array<long>"
    sketches = saved(docs.mapInArrow(_sketches(shingle_words), schema), "minhash-sketches")

    # Buckets with more than one text. Copies fall together in the partial aggregate.
    entries = sketches.where("node is not null").select(F.explode("bands").alias("bucket"), "node")
    shared = entries.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = saved(entries.join(shared.select("bucket"), "bucket").distinct(), "minhash-buckets")
    one = saved(sketches.join(members.select("node").distinct(), "node", "left_semi").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"), F.first("bands").alias("bands")), "minhash-nodes")

    def sets_of(nodes: DataFrame) -> DataFrame:
        needed = saved(nodes.distinct().join(one, "node").select("doc_id"), "minhash-ids")
        return saved(keep_ids(docs, needed, "doc_id").mapInArrow(_full_sets(shingle_words), "node long, shingles binary")
                     .dropDuplicates(["node"]), "minhash-sets")

    components = None
    pairs = saved(_with_both(_hub_pairs(members), one, "sketch").mapInArrow(_alike, "a long, b long"), "minhash-pairs")
    if not pairs.isEmpty():
        sets = sets_of(pairs.selectExpr("a node").union(pairs.selectExpr("b node")))
        found = saved(_with_both(pairs, sets, "shingles").mapInArrow(_confirmed(percent), "a long, b long"), "minhash-links")
        components = None if found.isEmpty() else saved(_extended(None, found), "minhash-components")
    strays = _strays(members, one, components)
    strays = saved(_by_task(strays).mapInArrow(_to_compare, strays.schema), "minhash-strays")
    if not strays.isEmpty():
        rows = _by_task(strays.join(sets_of(strays.select("node")), "node"))
        found = saved(rows.mapInArrow(_joining(percent), "a long, b long"), "minhash-links")
        if not found.isEmpty():
            components = saved(_extended(components, found), "minhash-components")

    grouped = sketches.select("doc_id", "n_shingles", "node")
    if components is None:
        grouped = grouped.withColumn("component", F.col("node"))
    else:
        grouped = grouped.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = grouped.where("node is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    result = grouped.join(least, "component", "left")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return result.select("doc_id", "n_shingles", own.alias("component_id"),
                         F.coalesce(F.col("doc_id") == own, F.lit(False)).alias("kept"))


def deduplicated(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs``, all columns, with one document of each near-duplicate group.

    Of repeated rows of a kept document one stays.  Documents without text or without
    an id have no duplicates here and all stay.
    """
    groups = saved(near_duplicates(docs, shingle_words, percent), "minhash-groups")
    lost = saved(groups.where("n_shingles > 0 and doc_id is not null and not kept").select("doc_id").distinct(), "minhash-lost")
    again = saved(groups.where("n_shingles > 0 and kept").groupBy("doc_id").count().where("count > 1").select("doc_id"), "minhash-again")
    left = docs.join(_counted(lost), "doc_id", "left_anti").select(*docs.columns)
    once = left.join(_counted(again), "doc_id", "left_anti").select(*docs.columns)
    return once.unionByName(left.join(_counted(again), "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"]))


def _counted(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids
