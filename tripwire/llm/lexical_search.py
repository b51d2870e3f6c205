"""Ranked lexical search by a walk down two trees at once: one over items, one over documents.

An item asks for the documents that score best on its words.  Every node of a tree
holds, for each term, the most that any member below it has.  The product of an
item node and a document node is therefore at least as high as the score of any
pair below them.  Where it is less than the weakest k-th best score of the items
below, the whole batch of pairs is left out; so the result is exact.

Documents are cut into terms once and kept as the terms they share with the items.
A bounded sample of them is searched first: its k-th best scores are where the
search of all documents starts from.  Items are taken in blocks of bounded size,
and each task returns at most k documents for each item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.storage import saved
from tripwire.llm.words import NOT_ALNUM, Words, distinct, slices

#: Most characters of the items of a block (a longer item is a block of its own, or shares one), and of items in it.
BLOCK_CHARS, BLOCK_ITEMS = 400_000, 2_000
#: Items and documents below the lowest nodes, and document leaves scored between two looks at the bounds.
ITEM_LEAF, DOC_LEAF, AT_ONCE = 1, 8, 16
#: Cells (documents times terms) held at once, and documents searched first for starting scores.
CELLS, SAMPLE = 12_000_000, 20_000
#: Random directions by which members are arranged.
DIRECTIONS = 12
_EXACT = 2 ** 53


def arranged(points: np.ndarray, leaf: int) -> np.ndarray:
    """An order of the points in which each aligned run of leaf, 2 leaf, 4 leaf, ... members lies close together."""
    order, todo = np.arange(len(points)), [(0, len(points))]
    while todo:
        first, last = todo.pop()
        if last - first <= leaf:
            continue
        half = leaf
        while 2 * half < last - first:
            half *= 2
        own = order[first:last]
        along = points[own, np.ptp(points[own], axis=0).argmax()]
        order[first:last] = own[np.argpartition(along, half - 1)]
        todo += [(first, first + half), (first + half, last)]
    return order


def _directions(terms: int) -> np.ndarray:
    return np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (terms, DIRECTIONS))


@dataclass
class ItemNode:
    """Terms of the items below, the most that any of them gives each term, and children or the items themselves."""

    terms: np.ndarray
    most: np.ndarray
    items: np.ndarray
    children: list[ItemNode] = field(default_factory=list)
    weights: np.ndarray | None = None


def item_tree(terms: list[np.ndarray], weights: list[np.ndarray], width: int) -> ItemNode:
    """A tree over items, each given by its sorted terms (of ``width``) and their weights."""
    turn = _directions(width)
    order = arranged(np.stack([w.astype(np.float64) @ turn[t] / max(1.0, float(np.linalg.norm(w.astype(np.float64)))) for t, w in zip(terms, weights)]), ITEM_LEAF)
    kind = np.float64 if max(int(w.sum()) for w in weights) < _EXACT // 10 ** 6 else np.int64
    level = []
    for first in range(0, len(order), ITEM_LEAF):
        own = order[first:first + ITEM_LEAF]
        union = np.unique(np.concatenate([terms[i] for i in own]))
        table = np.zeros((len(union), len(own)), kind)
        for column, i in enumerate(own):
            table[np.searchsorted(union, terms[i]), column] = weights[i]
        level.append(ItemNode(union, table.max(1), own, weights=table))
    while len(level) > 1:
        above = []
        for pair in (level[i:i + 2] for i in range(0, len(level), 2)):
            union = np.unique(np.concatenate([node.terms for node in pair]))
            most = np.zeros(len(union), kind)
            for node in pair:
                at = np.searchsorted(union, node.terms)
                most[at] = np.maximum(most[at], node.most)
            above.append(ItemNode(union, most, np.concatenate([node.items for node in pair]), children=pair))
        level = above
    return level[0]


class Search:
    """The k best documents of each item so far.  ``pairs`` counts the pairs of item and document that were scored."""

    def __init__(self, root: ItemNode, width: int, k: int, start: np.ndarray):
        self.root, self.width, self.k, self.pairs = root, width, k, 0
        self.turn = _directions(width)
        self.least = np.maximum(start, 1)  # a document needs a score above 0
        self.scores = [np.zeros(0, np.int64) for _ in start]
        self.ids = [np.zeros(0, np.int64) for _ in start]

    def add(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Search documents ``ids``; entry j says that document ``rows[j]`` (sorted) has ``terms[j]`` with ``impacts[j]``."""
        points = np.zeros((len(ids), DIRECTIONS))
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        if len(starts):
            points[rows[starts]] = np.add.reduceat(self.turn[terms] * impacts[:, None].astype(np.float32), starts, axis=0)
        order = arranged(points, DOC_LEAF)
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        # Impacts are below a million, so single precision holds them exactly.
        leaves = -(-len(ids) // DOC_LEAF)
        table = np.zeros((leaves * DOC_LEAF, self.width), np.float32)
        table[place[rows], terms] = impacts
        levels = [table.reshape(leaves, DOC_LEAF, self.width).max(1)]
        while len(levels[-1]) > 1:
            below = levels[-1]
            levels.append(np.maximum(below[::2], np.vstack([below[1::2], below[-1:]]) if len(below) % 2 else below[1::2]))
        self._walk(self.root, levels, len(levels) - 1, np.zeros(1, np.int64), table, ids[order])

    def _walk(self, node: ItemNode, levels: list[np.ndarray], level: int, nodes: np.ndarray, table: np.ndarray, ids: np.ndarray) -> None:
        """Go down from an item node and document ``nodes`` of one level, as far as the bounds allow."""
        while True:
            bounds = levels[level][np.ix_(nodes, node.terms)].astype(node.most.dtype) @ node.most
            some = bounds >= self.least[node.items].min()
            nodes, bounds = nodes[some], bounds[some]
            if not len(nodes):
                return
            if level == 0 and not node.children:
                return self._score(node, nodes[np.argsort(-bounds, kind="stable")], np.sort(bounds)[::-1], table, ids)
            if level:
                level -= 1
                nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
                nodes = nodes[nodes < len(levels[level])]
            if node.children:
                for child in node.children:
                    self._walk(child, levels, level, nodes, table, ids)
                return

    def _score(self, node: ItemNode, leaves: np.ndarray, bounds: np.ndarray, table: np.ndarray, ids: np.ndarray) -> None:
        """Score the items of a lowest node against document leaves, given by falling bound."""
        for first in range(0, len(leaves), AT_ONCE):
            own = leaves[first:first + AT_ONCE][bounds[first:first + AT_ONCE] >= self.least[node.items].min()]
            if not len(own):
                return
            rows = (own[:, None] * DOC_LEAF + np.arange(DOC_LEAF)).ravel()
            rows = rows[rows < len(ids)]
            scores = (table[np.ix_(rows, node.terms)].astype(node.weights.dtype) @ node.weights).astype(np.int64)
            self.pairs += scores.size
            for item, column in zip(node.items, scores.T):
                good = np.flatnonzero(column >= self.least[item])
                if len(good):
                    score, name = np.r_[self.scores[item], column[good]], np.r_[self.ids[item], ids[rows[good]]]
                    best = np.lexsort((name, -score))[:self.k]
                    self.scores[item], self.ids[item] = score[best], name[best]
                    if len(best) == self.k:
                        self.least[item] = max(self.least[item], score[best[-1]])


def _item_terms(items: DataFrame) -> list[np.ndarray]:
    """Term hashes of each row of ``items(number, text)``, by number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches):
            words = Words(data, offsets, NOT_ALNUM)
            found = pa.ListArray.from_arrays(pa.array(words.rows, pa.int32()), pa.array(words.hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("number"), found], names=["number", "terms"])

    got = items.mapInArrow(run, "number int, terms array<long>").toPandas().sort_values("number")
    return [np.asarray(terms, np.int64).view(np.uint64) for terms in got.terms]


def _documents_by_terms(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """``doc_id``, number of terms ``size``, and the ``terms`` (places in ``known``) with their ``times``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches):
            words = Words(data, offsets, NOT_ALNUM)
            at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
            hit = known[at] == words.hashes
            keys, times = np.unique(words.owners()[hit] * len(known) + at[hit], return_counts=True)
            edges = pa.array(np.searchsorted(keys, np.arange(len(offsets)) * len(known)), pa.int32())
            listed = lambda values: pa.ListArray.from_arrays(edges, pa.array(values, pa.int32()))
            rows = pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(words.rows), pa.int64()), listed(keys % len(known)), listed(times)],
                                              names=["doc_id", "size", "terms", "times"])
            yield rows.filter(pa.array(np.diff(words.rows) > 0))

    return docs.select("doc_id", "text").where("doc_id is not null and text is not null").mapInArrow(
        run, "doc_id long, size long, terms array<int>, times array<int>")


def _holders(index: DataFrame, width: int) -> np.ndarray:
    """How many documents hold each term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(width, np.int64)
        for batch in batches:
            found += np.bincount(batch.column("terms").flatten(), minlength=width)
        some = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(found[some])], names=["term", "docs"])

    got = index.select("terms").mapInArrow(run, "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toPandas()
    held = np.zeros(width, np.int64)
    held[got.term] = got.docs
    return held


def _best(index: DataFrame, root: ItemNode, width: int, k: int, count: int, total: int, start: np.ndarray) -> DataFrame:
    """``number`` (of the item), ``doc_id`` and ``score``: each task's k best documents of each item."""
    together = max(DOC_LEAF, min(8192, CELLS // width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(root, width, k, start.copy())
        for batch in batches:
            for first in range(0, batch.num_rows, together):
                part = batch.slice(first, together)
                terms, times = (part.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "times"))
                rows = np.repeat(np.arange(part.num_rows), np.diff(part.column("terms").offsets.to_numpy()))
                length = 25 + 75 * part.column("size").to_numpy() * count // total
                search.add(part.column("doc_id").to_numpy(), rows, terms, 10 ** 9 * times // (1000 * times + 8 * length[rows]))
        numbers = np.repeat(np.arange(len(start)), [len(ids) for ids in search.ids])
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(np.concatenate(search.ids)), pa.array(np.concatenate(search.scores))],
                                         names=["number", "doc_id", "score"])

    found = index.mapInArrow(run, "number int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def _ranked(items: DataFrame, docs: DataFrame, k: int) -> DataFrame | None:
    """The search for one block of ``items(number, item_id, text)``; None if it has no term or no document has one."""
    asked = _item_terms(items.select("number", "text"))
    known = distinct(np.concatenate(asked)) if asked else np.zeros(0, np.uint64)
    if not len(known):
        return None
    index = saved(_documents_by_terms(docs, known), "documents-by-terms")
    count, total = index.agg(F.count("*"), F.sum("size")).first()
    if not count:
        return None
    weight = np.floor(1000 * np.log((2 * count + 2) / (2 * _holders(index, len(known)) + 1))).astype(np.int64)
    pairs = [np.unique(np.searchsorted(known, terms), return_counts=True) for terms in asked]
    root = item_tree([terms for terms, _ in pairs], [weight[terms] * times for terms, times in pairs], len(known))

    start = np.zeros(len(asked), np.int64)
    first = index.where(F.pmod(F.xxhash64("doc_id", F.lit("first")), F.lit(1 << 30)) < int(min(1 / 8, SAMPLE / count) * (1 << 30)))
    got = _best(first, root, len(known), k, count, total, start).where(F.col("rank") == k).toPandas()
    start[got.number] = got.score
    return _best(index, root, len(known), k, count, total, start).join(F.broadcast(items.select("number", "item_id")), "number").select(
        "item_id", "rank", "doc_id", "score")


def ranked(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``docs(doc_id, text)`` for each of ``items(item_id, text)``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z as a-z, over whole texts.
    A term's weight falls with the number of documents that hold it; a document's score adds up
    the weights of the item's terms, repeats included, times a share that grows with their
    occurrences and falls with the document's length.  All of it is whole numbers, so ranks are
    exact; equal scores go by doc_id.

    Documents without a term, a text or an id take no part.  Items without a term, or whose terms
    no document has, get no row.  Repeated items count once, and two texts of one item_id are two items.
    Repeated documents are documents of their own.  Other columns are ignored.
    """
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.count("*").alias("items"), F.sum(F.length("text")).alias("chars")).first()
    blocks = max(1, -(-size["items"] // BLOCK_ITEMS), -(-(size["chars"] or 0) // BLOCK_CHARS))
    order = Window.partitionBy("block").orderBy("item_id", "text")
    placed = saved(items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
                   .withColumn("number", F.row_number().over(order) - 1), "search-items")
    found = [_ranked(placed.where(F.col("block") == block), docs, k) for block in range(blocks)]
    found = [rows for rows in found if rows is not None]
    if not found:
        return items.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found)
