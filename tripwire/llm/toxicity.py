"""Toxicity scores from a factorization machine over hashed terms.

Terms of a text are its distinct words and word beginnings (5 to 8 bytes), the
latter marked with how many different words share them (1, 2, or more).  A
machine of order two adds a weight per term and an inner product of factors per
pair of terms, so two terms that are harmless alone can count together.

The machine is fitted on a bounded sample (``TRAIN_ROWS``); every text is then
scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tripwire.llm.samples import in_fold, labelled
from tripwire.llm.words import NOT_ALNUM, Words, distinct, mix, slices

#: Labelled documents to fit on, terms kept for the machine, and factors per term.
TRAIN_ROWS, TERMS, FACTORS = 12_000, 4096, 8
BEGINNINGS = (5, 6, 7, 8)
_BITS = 20


def terms(data: np.ndarray, offsets: np.ndarray, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, term) pairs. ``wanted`` marks the hash buckets that matter; others are passed over."""
    words = Words(data, offsets, NOT_ALNUM)
    owner, rows, buckets, whole = words.owners(), [], [], []
    for size in (0, *BEGINNINGS):
        if size:
            at = np.flatnonzero(words.end - words.start >= size)
            hashes = words.spans(words.start[at], words.start[at] + size)
        else:
            at, hashes = np.arange(len(owner)), words.hashes
        bucket = mix(hashes + np.uint64(size)) >> np.uint64(64 - _BITS)
        if wanted is not None:
            hit = np.flatnonzero(wanted[bucket])
            at, bucket = at[hit], bucket[hit]
        rows.append(owner[at])
        buckets.append(bucket)
        whole.append(words.hashes[at])
    # One entry per text, bucket and word: 40 bits name the first two, the rest tells words apart.
    place = (np.concatenate(rows).astype(np.uint64) << np.uint64(_BITS)) | np.concatenate(buckets)
    entries = distinct((place << np.uint64(22)) | (np.concatenate(whole) >> np.uint64(42)))
    place, times = np.unique(entries >> np.uint64(22), return_counts=True)
    term = (place & np.uint64((1 << _BITS) - 1)) * np.uint64(3) + np.minimum(times, 3).astype(np.uint64) - np.uint64(1)
    return (place >> np.uint64(_BITS)).astype(np.int64), term.astype(np.int64)


@dataclass
class Machine:
    """Weights and factors of the kept terms; term 0 stands for all others and counts nothing."""

    number: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, rows: np.ndarray, numbers: np.ndarray, texts: int) -> np.ndarray:
        """Chance of label 1 for each text, from its (text, kept term) pairs."""
        total = np.bincount(rows, self.weights[numbers], texts) + self.bias
        for factor in self.factors.T:
            value = factor[numbers]
            total += (np.bincount(rows, value, texts) ** 2 - np.bincount(rows, value ** 2, texts)) / 2
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(examples: list[np.ndarray], labels: np.ndarray, rounds: int = 30, seed: int = 7) -> Machine:
    """Fit a machine to term lists and their labels (0 or 1) by AdaGrad on the logistic loss."""
    size = 3 << _BITS
    number, labels = np.zeros(size, np.int32), np.asarray(labels, np.float64)
    share = labels.mean() if len(labels) else 0.0
    if not 0 < share < 1:
        return Machine(number, 30.0 if share else -30.0, np.zeros(1), np.zeros((1, FACTORS)))
    rows = np.repeat(np.arange(len(examples)), [len(x) for x in examples])
    flat = np.concatenate(examples)
    seen, bad = np.bincount(flat, minlength=size), np.bincount(flat, labels[rows], minlength=size)
    # Terms whose share of label 1 strays furthest from the average, in standard deviations.
    stray = np.where(seen >= 4, np.abs(bad - share * seen) / np.sqrt(share * (1 - share) * np.maximum(seen, 1)), 0)
    best = np.argsort(-stray, kind="stable")[:TERMS]
    best = best[stray[best] > 0]
    number[best] = np.arange(1, len(best) + 1)
    kept = number[flat]
    rows, kept = rows[kept > 0], kept[kept > 0]
    first = np.searchsorted(rows, np.arange(len(examples) + 1))
    rng = np.random.default_rng(seed)
    n = len(best) + 1
    bias, w, v = np.log(share / (1 - share)), np.zeros(n), rng.normal(0, 0.02, (n, FACTORS))
    sums = [np.full(1, 1e-6), np.full(n, 1e-6), np.full((n, FACTORS), 1e-6)]
    for turn in range(rounds):
        order = rng.permutation(len(examples))
        for batch in np.array_split(order, max(1, len(order) // 200)):
            x = np.zeros((len(batch), n), np.float32)
            for k, i in enumerate(batch):
                x[k, kept[first[i]:first[i + 1]]] = 1
            inner = x @ v
            z = bias + x @ w + (inner ** 2 - x @ v ** 2).sum(1) / 2
            slope = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[batch]) / len(batch)
            steps = (slope.sum(keepdims=True), x.T @ slope + 2e-5 * w, x.T @ (slope[:, None] * inner) - v * (x.T @ slope)[:, None] + 2e-5 * v)
            moves = []
            for total, step in zip(sums, steps):
                total += step ** 2
                moves.append(0.08 * step / np.sqrt(total))
            bias, w, v = bias - moves[0][0], w - moves[1], v - moves[2]
    w[0], v[0] = 0, 0
    return Machine(number, float(bias), w, v)


def _lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pc.utf8_lower(batch.column("text")))


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, data, offsets in slices(_lower(batches)):
        rows, term = terms(data, offsets)
        ends = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"),
                                          pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32)))], names=["doc_id", "label", "terms"])


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = TRAIN_ROWS) -> Machine:
    """Fit on at most about ``most`` of the documents that ``labels`` marks."""
    sample = labelled(docs, labels, label, most)
    kind = sample.schema["doc_id"].dataType.simpleString()
    found = sample.mapInArrow(_term_lists, f"doc_id {kind}, label int, terms array<int>").toArrow()
    found = found.take(pc.sort_indices(found, [("doc_id", "ascending")]))
    return fit([np.asarray(x.values) for x in found.column("terms")], found.column("label").to_numpy())


def score(docs: DataFrame, machine: Machine, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for every row.

    Null and empty texts have no terms and get the machine's base rate.
    """
    wanted = (machine.number.reshape(-1, 3) > 0).any(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(_lower(batches)):
            rows, term = terms(data, offsets, wanted)
            scores = machine.scores(rows, machine.number[term], part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double, predicted int")


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document; learn only from marks outside fold 0 of 5, which is held out."""
    machine = train(docs, labels.where(~in_fold("doc_id", 5, 0)))
    return score(docs, machine).select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", "predicted")
