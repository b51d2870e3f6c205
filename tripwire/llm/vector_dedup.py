"""Near-duplicate vectors by a forest of random-projection trees.

A tree splits the vectors of one label at the median of their projections on a random
direction, again and again, until parts are small.  Vectors close to a split go
to both sides (spill), so close pairs seldom part; several trees with other
directions catch the rest.  Only vectors in one leaf, and of one label, are
compared, by exact cosine.  A pair that shares several leaves counts in the first
one, so links are counted where they are found and pairs are never written out.

Equal vectors are compared once and counted by their number.  A crowded leaf is
cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.components import connected_components
from tripwire.llm.storage import BROADCAST_ROWS, saved
from tripwire.llm.vectors import finite, matrix

#: Vectors that the splits are drawn from, trees, wished vectors per leaf, and vectors in a block of a crowded leaf.
SAMPLE, TREES, LEAF, BLOCK = 50_000, 5, 1000, 1500
#: Half-width of the spill zone, in deviations of a barely linked pair's projected distance.
SPILL = 0.6
#: A split that sends more than this share of a part to one side ends the branch.
USEFUL = 0.8


@dataclass
class Tree:
    """Inner nodes with direction, threshold and children; a negative child -k-1 is leaf k."""

    directions: np.ndarray
    thresholds: np.ndarray
    children: np.ndarray
    leaves: int

    def leaves_of(self, x: np.ndarray, spill: float) -> tuple[np.ndarray, np.ndarray]:
        """All (row, leaf) pairs of unit vectors."""
        rows, nodes = np.arange(len(x)), np.full(len(x), 0 if len(self.thresholds) else -1)
        done = []
        while len(rows):
            leaf = nodes < 0
            done.append(np.column_stack([rows[leaf], -nodes[leaf] - 1]))
            rows, nodes = rows[~leaf], nodes[~leaf]
            side = np.einsum("ij,ij->i", x[rows], self.directions[nodes]) - self.thresholds[nodes]
            left, right = side <= spill, side >= -spill
            rows, nodes = np.r_[rows[left], rows[right]], np.r_[self.children[nodes[left], 0], self.children[nodes[right], 1]]
        found = np.concatenate(done) if done else np.zeros((0, 2), int)
        return found[:, 0], found[:, 1]


def grow(x: np.ndarray, leaf: float, spill: float, rng: np.random.Generator) -> Tree:
    """A tree over sample vectors ``x`` whose leaves hold about ``leaf`` of them."""
    directions, thresholds, children, leaves = [], [], [], 0
    todo = [(np.arange(len(x)), None, 0)]
    while todo:
        rows, parent, side = todo.pop()
        number = None
        if len(rows) > max(leaf, 8):
            direction = rng.normal(size=x.shape[1])
            direction /= np.linalg.norm(direction)
            along = x[rows] @ direction
            middle = np.median(along)
            left, right = rows[along <= middle + spill], rows[along >= middle - spill]
            if max(len(left), len(right)) <= USEFUL * len(rows):
                number = len(thresholds)
                directions.append(direction)
                thresholds.append(middle)
                children.append([0, 0])
                todo += [(left, number, 0), (right, number, 1)]
        if number is None:
            leaves += 1
            number = -leaves
        if parent is not None:
            children[parent][side] = number
    return Tree(np.array(directions).reshape(-1, x.shape[1]), np.array(thresholds), np.array(children, int).reshape(-1, 2), leaves)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _met_before(a: list[np.ndarray], b: list[np.ndarray], leaf: int) -> np.ndarray:
    """Which rows of ``a`` (down) and ``b`` (across) share a leaf before ``leaf``, by their sorted leaves."""
    def flags(rows: list[np.ndarray]) -> np.ndarray:
        earlier = [np.searchsorted(early, own[own < leaf]) for own in rows]
        found = np.zeros((len(rows), len(early)), np.float32)
        found[np.repeat(np.arange(len(rows)), [len(e) for e in earlier]), np.concatenate(earlier)] = 1
        return found

    every = np.unique(np.concatenate(a + b))
    early = every[every < leaf]
    return flags(a) @ flags(b).T > 0


def _compare(least: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        leaf, low, high = int(key[1]), int(key[2]), int(key[3])
        rows = rows.sort_values("node", ignore_index=True)
        a, b = (rows, rows) if low == high else (rows[rows.block == low], rows[rows.block == high])
        if not len(a) or not len(b):
            return pd.DataFrame({"node": [], "links": [], "root": []})
        linked = _unit(matrix(a.embedding)) @ _unit(matrix(b.embedding)).T >= least
        if low == high:
            np.fill_diagonal(linked, False)
        # Only rows with a link can have counted one in an earlier leaf.
        i, j = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        if len(i):
            linked[np.ix_(i, j)] &= ~_met_before(list(a.leaves.iloc[i]), list(b.leaves.iloc[j]), leaf)
        # Links weigh as many vectors as the other side stands for.
        x, y = a.node.to_numpy(), b.node.to_numpy()
        links_a, links_b = linked @ b.copies.to_numpy(), a.copies.to_numpy() @ linked
        # Smallest node reachable within the block, for the components.
        root_a, root_b, top = x.copy(), y.copy(), np.iinfo(np.int64).max
        while linked.any():
            new_a = np.minimum(root_a, np.where(linked, root_b, top).min(1))
            new_b = np.minimum(root_b, np.where(linked, new_a[:, None], top).min(0))
            if low == high:
                new_a = new_b = np.minimum(new_a, new_b)
            if (new_a == root_a).all() and (new_b == root_b).all():
                break
            root_a, root_b = new_a, new_b
        parts = [(x, links_a, root_a)] if low == high else [(x, links_a, root_a), (y, links_b, root_b)]
        node, links, root = (np.concatenate(p) for p in zip(*parts))
        some = links > 0
        return pd.DataFrame({"node": node[some], "links": links[some], "root": root[some]})

    return run


def near_vectors(vectors: DataFrame, least: float = 0.93, seed: int = 5) -> DataFrame:
    """Links between ``vectors(vec_id, embedding, label)`` of one label with a cosine of ``least`` or more.

    Returns one row per row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest vec_id reachable) and ``kept`` (whether that is its own).
    Null, empty and zero vectors, vectors with a null or non-finite component, and
    rows without a label or an id link with nothing.  Vectors of different lengths
    are never linked.  Repeated rows are vectors of their own that link with each other.
    """
    usable = finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "label", "embedding").where(usable)
    nodes = saved(rows.groupBy("label", "embedding").agg(F.count("*").alias("copies"))
                  .withColumn("node", F.xxhash64("label", "embedding")), "vector-nodes")
    count = nodes.count()
    sizes = [r[0] for r in nodes.select(F.size("embedding")).distinct().collect()]
    found = None
    for size in sizes:
        part = nodes.where(F.size("embedding") == size)
        here = _links(part, size, count, least, seed)
        found = here if found is None else found.union(here)
    result = vectors.select("vec_id", F.when(usable, F.xxhash64("label", "embedding")).alias("node"))
    if found is None:
        return result.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = saved(found, "vector-links")
    components = connected_components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    facts = (nodes.select("node", "copies").join(links, "node", "left").join(components, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    facts = saved(result.join(facts, "node", "left"), "vector-facts")
    first = facts.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("first"))
    own = F.coalesce("first", "vec_id")
    return facts.join(first, "component", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        own.alias("component_id"), F.coalesce(own == F.col("vec_id"), F.lit(False)).alias("kept"))


def _links(nodes: DataFrame, size: int, count: int, least: float, seed: int) -> DataFrame:
    """(node, links, root) found in each leaf among vectors of one length."""
    spill = SPILL * float(np.sqrt(2 * (1 - least) / size))
    share = min(1.0, SAMPLE / max(count, 1))
    picked = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < int(share * (1 << 30))).orderBy("node").select("label", "embedding").toPandas()
    rng, forests, leaves = np.random.default_rng(seed), {}, 0
    for label, own in picked.groupby("label"):
        sample = _unit(matrix(own.embedding))
        trees = [grow(sample, LEAF * share, spill, rng) for _ in range(TREES)]
        # One leaf for all needs no second tree.
        trees = trees if any(tree.leaves > 1 for tree in trees) else trees[:1]
        forests[label] = [(tree, start) for tree, start in zip(trees, leaves + np.cumsum([0] + [tree.leaves for tree in trees]))]
        leaves += sum(tree.leaves for tree in trees)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            x, found = _unit(matrix(rows.embedding)), []
            for label, own in rows.groupby("label").indices.items():
                # A label too rare for the sample is one leaf.
                for tree, start in forests.get(label, [(None, leaves)]):
                    i, leaf = tree.leaves_of(x[own], spill) if tree else (np.arange(len(own)), np.zeros(len(own), int))
                    found.append(np.column_stack([own[i], leaf + start]))
            i, leaf = np.concatenate(found).T
            order = np.lexsort((leaf, i))
            yield rows.assign(leaves=np.split(leaf[order], np.searchsorted(i[order], np.arange(1, len(x)))))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema)
    routed = saved(nodes.mapInPandas(route, f"{kinds}, leaves array<long>"), "vector-leaves")
    crowds = saved(routed.select("label", F.explode("leaves").alias("leaf")).groupBy("label", "leaf").count()
                   .select("label", "leaf", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")).where("blocks > 1"), "vector-crowds")
    placed = routed.select("*", F.explode("leaves").alias("leaf")).join(
        F.broadcast(crowds) if crowds.count() <= BROADCAST_ROWS else crowds, ["label", "leaf"], "left")
    placed = (placed.withColumn("blocks", F.coalesce("blocks", F.lit(1)))
              .withColumn("block", F.pmod(F.xxhash64("node", "leaf"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    return placed.select("label", "leaf", "low", "high", "node", "copies", "embedding", "leaves", "block").groupBy(
        "label", "leaf", "low", "high").applyInPandas(_compare(least), "node long, links long, root long")
