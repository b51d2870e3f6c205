"""Language identification with string kernels.

Two texts are as similar as the runs of 1 to 4 bytes that both contain, however
often: a blended-spectrum presence kernel, scaled by the number of runs in each.
A long text is read in windows that cover all of it, and counts as their average,
so that its length changes neither its language nor its score.
Everything but letters and their marks counts as one space.  The kernel is approximated from
``LANDMARKS`` training texts (Nyström) and one ridge regression per language is
fitted on those similarities.  Texts are scored in batches by matrix products;
as the landmarks and the regressions never change, their product is made once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.llm.samples import in_fold
from tripwire.llm.storage import saved
from tripwire.llm.words import mix, slices

#: Labelled documents to fit on, landmarks among them, longest run, and hash buckets for runs.
TRAIN_ROWS, LANDMARKS, LONGEST, BUCKETS = 6_000, 160, 4, 1 << 13
#: Labelled documents of a rare language to fit on, as far as it has them.
RARE_ROWS = 50
RIDGE, UNKNOWN = 1e-3, "und"
#: Most bytes in a window of a text, and windows handled at once.
WINDOW, AT_ONCE = 4096, 256


def _plain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in lower case, with one space for each run of other characters than letters and marks."""
    for batch in batches:
        text = pc.replace_substring_regex(pc.utf8_lower(batch.column("text")), r"[^\pL\pM]+", " ")
        yield batch.set_column(batch.schema.get_field_index("text"), "text", text)


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``BUCKETS`` shares (0 to 1) per text: how many of its windows contain each run of bytes."""
    sizes = np.diff(offsets)
    windows = np.maximum(1, -(-sizes // WINDOW))
    owner = np.repeat(np.arange(len(sizes)), windows)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    edges = np.r_[offsets[owner] + sizes[owner] * number // windows[owner], offsets[-1]]
    shares = np.zeros((len(sizes), BUCKETS), np.float32)
    for first in range(0, len(owner), AT_ONCE):
        here = owner[first:first + AT_ONCE]
        cuts = edges[first:first + len(here) + 1]
        starts = np.flatnonzero(np.diff(here, prepend=-1))
        shares[here[starts]] += np.add.reduceat(_flags(data[cuts[0]:cuts[-1]], cuts - cuts[0]), starts, axis=0)
    return shares / windows[:, None].astype(np.float32)


def _flags(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``BUCKETS`` flags (0 or 1) per window: the runs of bytes that it contains."""
    texts = len(offsets) - 1
    found = np.zeros(texts * BUCKETS, np.float32)
    owner = np.repeat(np.arange(texts) * BUCKETS, np.diff(offsets))
    runs = np.zeros(len(data), np.uint64)
    for size in range(1, LONGEST + 1):
        runs = (runs[:len(data) - size + 1] << np.uint64(8)) | data[size - 1:]
        here = owner[:len(runs)]
        whole = here == owner[size - 1:]
        bucket = (mix(runs[whole] + np.uint64(size << 40)) >> np.uint64(64 - (BUCKETS - 1).bit_length())).astype(np.int64)
        found[here[whole] + bucket] = 1
        if len(data) <= size:
            break
    return found.reshape(texts, BUCKETS)


def _scaled(found: np.ndarray) -> np.ndarray:
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


@dataclass
class Languages:
    names: list[str]
    weights: np.ndarray
    start: np.ndarray

    def predict(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each row, and its share of the positive evidence."""
        evidence = np.clip(_scaled(found) @ self.weights + self.start, 1e-6, None)
        best = evidence.argmax(1)
        return best, evidence[np.arange(len(best)), best] / evidence.sum(1)


def fit(alike: np.ndarray, names: list[str], marks: np.ndarray) -> Languages:
    """Fit to each text's similarities to the landmarks ``marks`` and its language."""
    known = sorted(set(names)) or [UNKNOWN]
    if len(known) == 1:
        return Languages(known, np.zeros((BUCKETS, 1), np.float32), np.ones(1))
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    project = vectors[:, good] / np.sqrt(values[good])
    phi = alike @ project
    target = (np.asarray(names)[:, None] == np.asarray(known)).astype(float)
    middle, mean = phi.mean(0), target.mean(0)
    phi = phi - middle
    ridge = np.linalg.solve(phi.T @ phi + RIDGE * len(phi) * np.eye(phi.shape[1]), phi.T @ (target - mean))
    return Languages(known, (marks.T @ (project @ ridge)).astype(np.float32), mean - middle @ ridge)


def _sample(docs: DataFrame, most: int) -> tuple[DataFrame, int]:
    """About ``most`` documents that have a text and a ``lang``, and the number of their languages.

    Of a rare language it takes ``RARE_ROWS`` documents if there are so many.  ``order`` is
    a hash of the id, so the sample is the same every time.  The driver gets one number per language.
    """
    rows = docs.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "text", "lang")
    sizes = rows.groupBy("lang").count().collect()
    total = max(1, sum(r["count"] for r in sizes))
    shares = docs.sparkSession.createDataFrame(
        [(r["lang"], int(min(1.0, max(most / total, RARE_ROWS / r["count"])) * (1 << 30))) for r in sizes], "lang string, share long")
    order = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30))
    chosen = rows.withColumn("order", order).join(F.broadcast(shares), "lang").where("order < share")
    return saved(chosen.select("order", "lang", "text"), "language-sample"), len(sizes)


def _vectors(docs: DataFrame, made: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, list[str]]:
    """What ``made`` gives for the shares of each text, and the texts' languages, in order of their hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(_plain(batches), most_rows=256):
            rows = [x.astype(np.float32).tobytes() for x in made(presence(data, offsets))]
            yield pa.RecordBatch.from_arrays([part.column("order"), part.column("lang"), pa.array(rows, pa.binary())], names=["order", "lang", "x"])

    got = docs.mapInArrow(run, "order long, lang string, x binary").toArrow()
    got = got.take(pc.sort_indices(got, [("order", "ascending"), ("x", "ascending")]))
    flat = np.frombuffer(b"".join(got.column("x").to_pylist()), np.float32)
    return flat.reshape(len(got), -1) if len(got) else np.zeros((0, 0), np.float32), got.column("lang").to_pylist()


def train(docs: DataFrame, most: int = TRAIN_ROWS) -> Languages:
    """Fit on about ``most`` of the documents that have a text and a ``lang``.

    The landmarks are the first texts of each language, equally many.  Only the landmarks come to the driver whole; of every other text it gets its
    similarities to them, ``LANDMARKS`` numbers.
    """
    sample, languages = _sample(docs, most)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order", F.xxhash64("text")))
    first = sample.withColumn("place", place).where(F.col("place") <= max(1, LANDMARKS // max(1, languages)))
    found, names = _vectors(first, _scaled)
    return fit(*_vectors(sample, lambda shares: _scaled(shares) @ found.T), found) if names else fit(found, names, found)


def _predicted(model: Languages, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str], np.ndarray]]:
    for part, data, offsets in slices(_plain(batches), most_rows=256):
        best, share = model.predict(presence(data, offsets))
        inked = pc.match_substring_regex(part.column("text"), r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
        yield part, [model.names[k] if ok else UNKNOWN for k, ok in zip(best, inked)], np.where(inked, share, 0.0)


def predict(docs: DataFrame, model: Languages) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row, from its whole text.

    A null text, or one without a letter, is ``und`` with a score of 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, names, share in _predicted(model, batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(share)], names=["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")


def languages(docs: DataFrame) -> DataFrame:
    """The language of every document; fold 1 of 3 is held out from learning."""
    model = train(docs.where(~in_fold("doc_id", 3, 1)))
    return predict(docs, model).select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")


def accepted(docs: DataFrame, model: Languages, least: float = 0.35) -> DataFrame:
    """The rows of ``docs``, all columns, whose text has a language with a score of ``least`` or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The texts are changed for scoring, so the rows to keep are taken from the batch itself.
            keep = [share >= least for _, _, shares in _predicted(model, iter([batch])) for share in shares]
            yield batch.filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
