"""Sampled, reproducible segmentation of texts into the pieces of a SentencePiece model.

A text can be cut into pieces in many ways.  Each way has a probability, the
product of its pieces' probabilities; this module draws one way at random.  It
first sums the probabilities of all ways up to every position (forward
filtering), then draws the pieces from the end of the text to its start
(backward sampling).  The draws depend only on the seed, the row's key and the
position, so a row gets the same pieces wherever and whenever it is encoded.
Decoding gives back the exact text.

A space is the piece character U+2581.  Characters that no piece holds, and a
U+2581 of the text itself, are written as byte pieces.  No piece goes beyond a
word, so words are handled on their own: the sums are made once for each
distinct word of a slice of texts, for all of them at once.  Long words, such as
sentences of scripts without spaces, are cut where no piece holds both neighbours,
which leaves all segmentations possible; what is longer than ``LONGEST`` characters
even so is cut there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tripwire.llm.words import mix, slices

SPACE = 0x2581
_OWN_MARK = 0x110000  # stands for a U+2581 of the text, beyond all characters
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_DRAWER_BITS = 18
#: Characters from which on a word is cut where no piece can be lost, and most characters of a word.
LONG, LONGEST = 64, 1024


class Pieces:
    """Pieces of a model as hash tables of character codes, with their probabilities.

    A byte-pair model carries merge ranks in place of probabilities; rank r is
    then taken as frequency 1 / (r + 3) (Zipf's law).  ``sharpness`` is the power
    that probabilities are raised to: 0 draws all segmentations alike, high values almost always
    give the likeliest.
    """

    def __init__(self, model: bytes, sharpness: float = 1.0):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        names, scores = [source.id_to_piece(i) for i in range(size)], np.array([source.get_score(i) for i in range(size)])
        self.bytes = np.full(256, -1, np.int32)
        usual = []
        for i, name in enumerate(names):
            if source.is_byte(i):
                self.bytes[int(name[3:5], 16)] = i
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)) and chr(SPACE) not in name.lstrip(chr(SPACE)):
                usual.append(i)
        if (self.bytes < 0).any():
            raise ValueError("the model needs a piece for every byte")
        own = scores[usual]
        if (own == np.round(own)).all():
            own = -np.log(3 - own)
        codes = [np.frombuffer(names[i].encode("utf-32-le"), np.uint32) for i in usual]
        hashes = np.array([_hash(c) for c in codes], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(usual, np.int32)[order]
        self.chances = np.exp(own * sharpness)[order]
        self.longest = max(map(len, codes))
        # Neighbouring characters that some piece holds.
        self.pairs = np.unique(np.concatenate([c[:-1].astype(np.uint64) << np.uint64(32) | c[1:] for c in codes]))
        self.byte_chance = float(np.exp(sharpness * (own.min() - 1)))
        # Sorted hashes that share their first bits lie together: where they start, and how many there are at most.
        drawer = (self.hashes >> np.uint64(64 - _DRAWER_BITS)).astype(np.int64)
        self.drawers = np.full(1 << _DRAWER_BITS, -1, np.int32)
        self.drawers[drawer[::-1]] = np.arange(len(drawer), dtype=np.int32)[::-1]
        self.deepest = int(np.bincount(drawer).max())
        # What each piece stands for, for decoding.
        self.texts = [bytes([int(n[3:5], 16)]) if source.is_byte(i) else n.replace(chr(SPACE), " ").encode() for i, n in enumerate(names)]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each hash among the pieces, or -1."""
        found = self.drawers[hashes >> np.uint64(64 - _DRAWER_BITS)]
        open_ = np.flatnonzero(found >= 0)
        for _ in range(self.deepest):
            open_ = open_[self.hashes[found[open_]] != hashes[open_]]
            found[open_] += 1
            past = found[open_] >= len(self.hashes)
            found[open_[past]] = -1
            open_ = open_[~past]
        found[open_[self.hashes[found[open_]] != hashes[open_]]] = -1
        return found


def _hash(codes: np.ndarray) -> np.uint64:
    total = np.zeros(1, np.uint64)
    for code in codes:
        total = total * _BASE + np.uint64(code) + np.uint64(1)
    return mix(total)[0]


def _units(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where words begin: at a text's start, at a space after something else, and around line ends."""
    begin = np.zeros(len(codes), bool)
    begin[texts[texts < len(codes)]] = True
    begin[1:] |= (codes[1:] == SPACE) & (codes[:-1] != SPACE)
    begin[1:] |= (codes[1:] == 10) != (codes[:-1] == 10)
    return np.flatnonzero(begin)


def _shorter(pieces: Pieces, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where words begin once the long ones of those that begin at ``first`` are cut."""
    sizes = np.diff(np.r_[first, len(codes)])
    if sizes.max() <= LONG:
        return first
    inside = np.repeat(sizes > LONG, sizes)
    inside[first] = False
    spots = np.flatnonzero(inside)
    pairs = codes[spots - 1] << np.uint64(32) | codes[spots]
    near = np.minimum(np.searchsorted(pieces.pairs, pairs), len(pieces.pairs) - 1)
    first = np.union1d(first, spots[pieces.pairs[near] != pairs])
    sizes = np.diff(np.r_[first, len(codes)])
    long = np.flatnonzero(sizes > LONGEST)
    return np.union1d(first, np.concatenate([np.arange(first[w], first[w] + sizes[w], LONGEST) for w in long])) if len(long) else first


def _lattice(pieces: Pieces, codes: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position of the words at ``first``, the pieces that can end there by
    length: their chances, summed up, and their indices."""
    n = len(codes)
    room = np.repeat(first + sizes, sizes) - np.arange(n)
    at, hashes, found = np.arange(n), np.zeros(n, np.uint64), []
    for size in range(1, pieces.longest + 1):
        if size > 1:
            fits = room[at] >= size
            at, hashes = at[fits], hashes[fits]
        hashes = hashes * _BASE + codes[at + size - 1] + np.uint64(1)
        index = pieces.find(mix(hashes))
        hit = np.flatnonzero(index >= 0)
        found.append((at[hit] + size - 1, index[hit]))
    most = max([k for k, (hit, _) in enumerate(found, 1) if len(hit)], default=1)
    ending, chances = np.full((n, most), -1, np.int32), np.zeros((n, most), np.float32)
    for k, (end, index) in enumerate(found[:most]):
        ending[end, k], chances[end, k] = index, pieces.chances[index]
    alone = np.flatnonzero(ending[:, 0] < 0)
    code = codes[alone]
    width = 1 + (code >= 0x80).astype(int) + (code >= 0x800) + ((code >= 0x10000) & (code != _OWN_MARK))
    chances[alone, 0] = pieces.byte_chance ** width
    # Forward filtering, one column of words at a time. ``sums`` holds the summed chances
    # of the positions before, the nearest first, each time scaled so that the nearest is 1.
    order = np.argsort(-sizes, kind="stable")
    start, size = first[order], -sizes[order]
    sums = np.zeros((len(first), most))
    sums[:, 0] = 1
    for j in range(int(sizes.max())):
        live = np.searchsorted(size, -j, "left")
        here, sums = start[:live] + j, sums[:live]
        ways = np.cumsum(chances[here] * sums, 1)
        total = ways[:, -1:]
        chances[here] = ways / total
        sums[:, 1:] = sums[:, :-1] / total
        sums[:, 0] = 1
    return chances, ending


def encode(pieces: Pieces, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and where each text's ids begin."""
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.uint64)
    starts = np.r_[0, np.cumsum((data & 0xC0) != 0x80)][offsets]
    codes[codes == SPACE] = _OWN_MARK
    codes[codes == 32] = SPACE
    if not len(codes):
        return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
    first = _shorter(pieces, codes, _units(codes, starts))
    sizes = np.diff(np.r_[first, len(codes)])
    # Distinct words by hash and length.
    place = np.arange(len(codes)) - np.repeat(first, sizes)
    powers = np.full(int(sizes.max()), _BASE, np.uint64)
    powers[0] = 1
    words = mix(np.add.reduceat(mix(codes + np.uint64(1)) * np.cumprod(powers)[place], first) + sizes.astype(np.uint64))
    _, sample, which = np.unique(words, return_index=True, return_inverse=True)
    own_sizes = sizes[sample]
    own_first = np.r_[0, np.cumsum(own_sizes)[:-1]]
    own_codes = codes[np.repeat(first[sample] - own_first, own_sizes) + np.arange(own_sizes.sum())]
    chances, ending = _lattice(pieces, own_codes, own_first, own_sizes)

    # Backward sampling: every word occurrence draws its last piece, then the one before, and so on.
    text = np.searchsorted(starts, first, "right") - 1
    salt = mix(keys.astype(np.uint64) ^ mix(np.uint64([seed & (2**64 - 1)])))[text]
    at, shift, word_start = own_first[which] + sizes, first - own_first[which], own_first[which]
    chosen = np.full(len(codes), -2, np.int32)
    while len(at):
        end = at + shift
        draw = (mix(salt + (end - starts[text]).astype(np.uint64)) >> np.uint64(11)).astype(np.float64) / 2**53
        back = 1 + (chances[at - 1] <= draw[:, None]).sum(1)
        back = np.minimum(back, at - word_start)
        chosen[end - back] = ending[at - 1, back - 1]
        at = at - back
        more = at > word_start
        at, shift, word_start, salt, text = at[more], shift[more], word_start[more], salt[more], text[more]

    # Ids in text order; a character without a piece becomes its bytes.
    spots = np.flatnonzero(chosen > -2)
    ids, counts = np.where(chosen[spots] >= 0, pieces.ids[chosen[spots]], -1), np.ones(len(spots), np.int64)
    odd = np.flatnonzero(ids < 0)
    spelled = [chr(SPACE if c == _OWN_MARK else c).encode() for c in codes[spots[odd]].tolist()]
    counts[odd] = [len(b) for b in spelled]
    ends = np.r_[0, np.cumsum(counts)]
    result = np.repeat(ids, counts).astype(np.int32)
    if len(odd):
        result[result < 0] = pieces.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
    return result, ends[np.searchsorted(spots, starts)]


def decode(pieces: Pieces, ids: np.ndarray) -> bytes:
    """The UTF-8 text that these pieces spell."""
    return b"".join(map(pieces.texts.__getitem__, ids.tolist()))


_LOADED: dict[tuple[int, float], Pieces] = {}


def _loaded(model: bytes, sharpness: float) -> Pieces:
    """The model's tables, made once per Python worker."""
    key = hash(model), sharpness
    if key not in _LOADED:
        _LOADED[key] = Pieces(model, sharpness)
    return _LOADED[key]


def segment(docs: DataFrame, model: bytes, sharpness: float = 1.0, seed: int = 0) -> DataFrame:
    """One sampled segmentation of every text of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``pieces`` (ids), ``n_pieces`` and ``lossless`` (whether decoding
    gave the text back).  Null and empty texts have no pieces.  Repeated rows get
    the same pieces; rows with a null id are keyed as 0.  ``model`` holds the bytes
    of a SentencePiece model with byte pieces.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(model, sharpness)
        for part, data, offsets in slices(batches):
            keys = np.asarray(part.column("key").fill_null(0), np.int64)
            ids, ends = encode(pieces, data, offsets, keys, seed)
            same = [decode(pieces, ids[a:b]) == data[c:d].tobytes() for a, b, c, d in zip(ends[:-1], ends[1:], offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                pa.array(np.diff(ends)), pa.array(same, pa.bool_())], names=["doc_id", "pieces", "n_pieces", "lossless"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.selectExpr("doc_id", "text", "cast(doc_id as long) key")
    return rows.mapInArrow(run, f"doc_id {kind}, pieces array<int>, n_pieces long, lossless boolean")


def joined(docs: DataFrame, model: bytes) -> DataFrame:
    """The texts that the ``pieces`` (ids) of ``docs(doc_id, pieces)`` spell: ``doc_id`` and ``text``.

    Null and empty lists give an empty text. Bytes that are no UTF-8, as in a list cut
    within a character, become U+FFFD; an id that the model lacks or a null in a list is an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _loaded(model, 1.0)
        for batch in batches:
            texts = [decode(pieces, ids.values.to_numpy(zero_copy_only=False)).decode("utf-8", "replace") if ids.is_valid else "" for ids in batch.column("pieces")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return docs.select("doc_id", "pieces").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string")
