"""Text quality from a generalised additive model with pairwise interactions.

A text is described by a few shares and averages (``FEATURES``), computed over
the whole text.  The model holds a lookup table of score parts for each feature
and for a few pairs of features.  Cyclic boosting fits them: each round visits
every feature in turn, grows a shallow tree on the current errors and adds its
steps to that feature's table.  Scoring is then one table lookup and one
addition per feature, for many texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripwire.llm.samples import in_fold, labelled
from tripwire.llm.words import Words, distinct, slices

#: Labelled documents to fit on; bins per feature, and per feature of a pair; pairs kept; boosting rounds.
TRAIN_ROWS, BINS, PAIR_BINS, PAIRS, ROUNDS, RATE = 40_000, 48, 12, 6, 250, 0.15
FEATURES = ["bytes", "words", "word_bytes", "longest_word", "distinct_words", "repeats_previous", "commonest_hash",
            "lines", "upper", "digits", "marks", "exclamations", "bars", "symbols", "other_letters"]

# Byte kinds: 0 other, 1 capital, 2 digit, 3 sentence mark, 4 exclamation, 5 bar, 6 symbol, 7 line end, 8 beyond ASCII.
_KIND = np.zeros(256, np.int64)
for _kind, _chars in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?", "!", "|", "#$%&*@^~_=+<>/\\{}[]", "\n"), 1):
    _KIND[[ord(c) for c in _chars]] = _kind
_KIND[128:] = 8


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty text has zeros."""
    n, sizes = len(offsets) - 1, np.diff(offsets)
    kinds = np.bincount(np.repeat(np.arange(n) * 9, sizes) + _KIND[data], minlength=n * 9).reshape(n, 9)
    words = Words(data, offsets)
    owner, count = words.owners(), np.diff(words.rows)
    some, length = np.maximum(count, 1), words.end - words.start
    longest, different, commonest = np.zeros(n), np.zeros(n), np.zeros(n)
    np.maximum.at(longest, owner, length)
    for i, (first, last) in enumerate(zip(words.rows[:-1], words.rows[1:])):
        if last > first:
            different[i] = len(distinct(words.hashes[first:last]))
            commonest[i] = np.bincount((words.hashes[first:last] >> np.uint64(56)).astype(np.int64)).max()
    same = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1]))
    whole = np.maximum(sizes, 1)
    return np.column_stack([
        np.log1p(sizes), np.log1p(count), np.bincount(owner, length, n) / some, longest, different / some,
        np.bincount(owner[same], minlength=n) / some, commonest / some, kinds[:, 7] / some, kinds[:, 1] / whole,
        kinds[:, 2] / whole, kinds[:, 3] / some, kinds[:, 4] / some, kinds[:, 5] / some, kinds[:, 6] / some, kinds[:, 8] / whole])


@dataclass
class Additive:
    """Bin edges and score tables of single features and of pairs."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    start: float
    singles: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of features."""
        total = np.full(len(x), self.start)
        for k, table in enumerate(self.singles):
            total += table[np.searchsorted(self.edges[k], x[:, k], "right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], x[:, i], "right"), np.searchsorted(self.coarse[j], x[:, j], "right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Best gain, and the bin where the right side begins (0: no cut helps)."""
    if len(g) < 2:
        return 0.0, 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    best = int(np.argmax(gains))
    return (float(gains[best]), best + 1) if gains[best] > 1e-9 else (0.0, 0)


def _steps(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Newton steps per bin from a tree of this depth over one feature's bins."""
    cut = _cut(g, h)[1] if depth else 0
    if not cut:
        return np.full(len(g), -g.sum() / (h.sum() + 1.0))
    return np.concatenate([_steps(g[:cut], h[:cut], depth - 1), _steps(g[cut:], h[cut:], depth - 1)])


def _pair_steps(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The same for a pair: one cut on the first feature, then one on the second in each half."""
    best, steps = 0.0, np.full(g.shape, -g.sum() / (h.sum() + 1.0))
    for cut in range(1, len(g)):
        halves = [(slice(0, cut), g[:cut].sum(0), h[:cut].sum(0)), (slice(cut, None), g[cut:].sum(0), h[cut:].sum(0))]
        gain = sum(_cut(a, b)[0] + _gain(a.sum(), b.sum()) for _, a, b in halves)
        if gain > best:
            best = gain
            for part, a, b in halves:
                steps[part] = _steps(a, b, 1)
    return best, steps


def fit(x: np.ndarray, y: np.ndarray, rounds: int = ROUNDS) -> Additive:
    """Fit the tables to rows of features and their labels (0 or 1)."""
    y, quantiles = np.asarray(y, float), lambda column, bins: np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))
    share = y.mean() if len(y) else 0.5
    if not len(y) or not 0 < share < 1:
        # Nothing to tell apart: every text gets the same score.
        empty = [np.zeros(0)] * len(FEATURES)
        return Additive(empty, empty, 60 * share - 30, [np.zeros(1)] * len(FEATURES), {})
    edges = [quantiles(c, BINS) for c in x.T]
    coarse = [quantiles(c, PAIR_BINS) for c in x.T]
    fine = [np.searchsorted(e, c, "right") for e, c in zip(edges, x.T)]
    rough = [np.searchsorted(e, c, "right") for e, c in zip(coarse, x.T)]
    start = float(np.log(share / (1 - share)))
    total, singles, pairs = np.full(len(y), start), [np.zeros(len(e) + 1) for e in edges], {}

    def errors() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return p - y, p * (1 - p)

    for _ in range(rounds):
        for k, table in enumerate(singles):
            g, h = (np.bincount(fine[k], v, len(table)) for v in errors())
            steps = RATE * _steps(g, h)
            table += steps
            total += steps[fine[k]]

    def grown(i: int, j: int) -> tuple[float, np.ndarray]:
        shape = len(coarse[i]) + 1, len(coarse[j]) + 1
        return _pair_steps(*(np.bincount(rough[i] * shape[1] + rough[j], v, shape[0] * shape[1]).reshape(shape) for v in errors()))

    best = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -grown(*p)[0])[:PAIRS]
    for _ in range(rounds // 5):
        for i, j in best:
            steps = RATE * grown(i, j)[1]
            pairs[i, j] = pairs.get((i, j), 0) + steps
            total += steps[rough[i], rough[j]]
    return Additive(edges, coarse, start, singles, pairs)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, data, offsets in slices(batches):
        values = features(data, offsets)
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), pa.array(list(values), pa.list_(pa.float64()))],
                                         names=["doc_id", "label", "features"])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = TRAIN_ROWS) -> Additive:
    """Fit on at most about ``most`` of the documents that ``labels`` marks."""
    sample = labelled(docs, labels, label, most)
    kind = sample.schema["doc_id"].dataType.simpleString()
    found = sample.mapInArrow(_measured, f"doc_id {kind}, label int, features array<double>").toArrow()
    found = found.take(pc.sort_indices(found, [("doc_id", "ascending")])).combine_chunks()
    values = np.asarray(found.column("features").combine_chunks().flatten() if len(found) else []).reshape(-1, len(FEATURES))
    return fit(values, found.column("label").to_numpy())


def score(docs: DataFrame, model: Additive, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for every row;
    null texts count as empty ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches):
            scores = model.scores(features(data, offsets))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document; learn only from marks outside fold 0 of 5, which is held out."""
    model = train(docs, labels.where(~in_fold("doc_id", 5, 0)))
    return score(docs, model).select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", "predicted")


def accepted(docs: DataFrame, model: Additive, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores at least ``threshold``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches):
            yield part.filter(pa.array(model.scores(features(data, offsets)) >= threshold))

    return docs.mapInArrow(run, docs.schema)
