"""Quality rules on repetition: how much of a text lies inside repeated runs of words and repeated lines.

Every run of ``n`` words has a rolling hash, made from the hashes of its words.
A run that a text holds twice or more covers its characters, the first time
included, and each length of ``LIMITS`` may cover a share of the text at most:
the longer the run, the smaller the share that chance explains.  Lines that repeat
an earlier line are measured in the same way, without the first one.  All texts of
a slice are hashed, sorted and measured together in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripwire.llm.words import SPACE, Words, mix, slices

#: Most percent of a text's word characters inside repeated runs, by the run's number of words.
LIMITS = {5: 40, 7: 35, 10: 30}
#: Most percent of a text's word characters in lines that repeat an earlier line.
LINE_LIMIT = 20
#: A text with fewer words, or with more percent of its words in repeated runs of ``BASE_RUN`` words, fails at once.
LEAST_WORDS, BASE_RUN, BASE_LIMIT = 50, 3, 50
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal another one of the same owner, and which of these are not its first."""
    keys = mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    some, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    some[order[1:][same]] = some[order[:-1][same]] = later[order[1:][same]] = True
    return some, later


def _covered(words: Words, owner: np.ndarray, size: int) -> np.ndarray:
    """Which words stand in a run of ``size`` words that their text holds twice or more."""
    count = len(owner) - size + 1
    if count <= 0:
        return np.zeros(len(owner), bool)
    runs = np.zeros(count, np.uint64)
    for k in range(size):
        runs = mix(runs + words.hashes[k:k + count] + np.uint64(k + 1))
    whole = np.flatnonzero(owner[:count] == owner[size - 1:])
    repeated = whole[_repeats(runs[whole], owner[whole])[0]]
    edges = np.bincount(repeated, minlength=len(owner) + 1) - np.bincount(repeated + size, minlength=len(owner) + 1)
    return np.cumsum(edges)[:-1] > 0


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The figures of each text, from the bytes and offsets of all."""
    texts, words = len(offsets) - 1, Words(data, offsets, exact=True)
    owner = words.owners()
    total = lambda weights, of: np.bincount(of, weights, texts).astype(np.int64)
    # Code points start at every byte but the continuation bytes of UTF-8.
    points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    size = points[words.end] - points[words.start]
    symbols = np.r_[0, np.cumsum(SYMBOLS[data])]

    # Lines end at a line feed or with their text.
    feeds = np.flatnonzero(data == 10)
    start = np.unique(np.r_[offsets[:-1][np.diff(offsets) > 0], feeds + 1])
    start = start[start < len(data)]
    line_owner = np.searchsorted(offsets, start, "right") - 1
    next_feed = np.r_[feeds, len(data)][np.searchsorted(feeds, start)]
    end = np.minimum(next_feed, offsets[line_owner + 1])
    inked = np.r_[0, np.cumsum(~SPACE[data] & ((data & 0xC0) != 0x80))]
    worded = inked[end] > inked[start]
    start, end, line_owner = start[worded], end[worded], line_owner[worded]
    again = _repeats(words.spans(start, end), line_owner)[1]

    found = {
        "n_words": np.diff(words.rows).astype(np.int64),
        "word_chars": total(size, owner),
        "n_symbols": symbols[offsets[1:]] - symbols[offsets[:-1]],
        "n_dup_lines": total(again, line_owner),
        "n_repeat_words": total(_covered(words, owner, BASE_RUN), owner),
        "dup_line_chars": total((inked[end] - inked[start]) * again, line_owner),
    }
    for run in LIMITS:
        found[f"dup_{run}_chars"] = total(size * _covered(words, owner, run), owner)
    return found


def rules(docs: DataFrame) -> DataFrame:
    """Repetition figures and a verdict for every row of ``docs(doc_id, text)``, over its whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words in repeated runs of three);
    ``dup_line_chars`` and ``dup_<n>_chars`` are word characters in repeated lines and in repeated
    runs of n words.  ``base_failed`` marks texts that are too short or mostly repeated runs of
    three words; ``kept`` those that pass this and all limits.

    A null or empty text has no words, so it fails.  Rows are judged one by one: repeated rows
    get equal results, other columns are ignored, an empty table gives an empty result, and
    a very long text needs memory of some 100 times its size in one task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in slices(batches):
            found = measure(data, offsets)
            chars = np.maximum(found["word_chars"], 1)
            failed = (found["n_words"] < LEAST_WORDS) | (100 * found["n_repeat_words"] > BASE_LIMIT * found["n_words"])
            kept = ~failed & (100 * found["dup_line_chars"] <= LINE_LIMIT * chars)
            for length, most in LIMITS.items():
                kept &= 100 * found[f"dup_{length}_chars"] <= most * chars
            columns = {"doc_id": part.column("doc_id")} | {name: pa.array(x) for name, x in found.items()}
            yield pa.RecordBatch.from_pydict(columns | {"base_failed": pa.array(failed), "kept": pa.array(kept)})

    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "dup_line_chars", *[f"dup_{run}_chars" for run in LIMITS]]
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, {', '.join(f'{name} long' for name in figures)}, base_failed boolean, kept boolean")
    return found.select("doc_id", *figures[:5], "base_failed", "kept", *figures[5:])
