"""Near-duplicates of texts and vectors, and vector search, against brute force on made-up rows."""

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwire.llm import minhash_dedup
from tripwire.llm.components import connected_components
from tripwire.llm.minhash_dedup import deduplicated, near_duplicates
from tripwire.llm.vector_dedup import near_vectors
from tripwire.llm.vector_search import search, top_k

DOCS = "doc_id long, text string, node string, component string"


def _groups(ids, linked):
    """Smallest id reachable from each, over pairs for which ``linked`` holds."""
    root = dict(zip(ids, ids))
    for _ in ids:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components(spark):
    chain = [(i, i + 1) for i in range(20)] + [(50, 40), (40, 50), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, 40: 40, 50: 40}
    assert connected_components(spark.createDataFrame([], "x long, y long")).isEmpty()


def test_documents(spark):
    rng = np.random.default_rng(3)
    words, rows = [f"w{i}" for i in range(300)], []
    for base in range(12):
        text = rng.choice(words, 80)
        for copy in range(5):
            changed = text.copy()
            changed[rng.integers(0, 80, copy)] = "x"
            rows.append((base * 10 + copy, "  ".join(changed).upper() if copy == 2 else "\n".join(changed), "n", "c"))
    rows += [(500, None, None, None), (501, "", None, None), (502, " \t", None, None), (503, "two words", None, None), (504, "Two WORDS", None, None),
             (505, "É x", None, None), (506, "é x", None, None), (507, "word " * 50_000, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    sets = {}
    for i, text, *_ in rows:
        found = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[k:k + 4]) for k in range(max(1, len(found) - 3))} if found else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = _groups(list(sets), links)
    assert len(links) > 20
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, 4).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    left = deduplicated(docs.union(docs.where("doc_id = 0")), 4)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(set(root.values()))


@pytest.mark.parametrize("block", [1500, 40])
def test_copies_in_a_family(spark, monkeypatch, block):
    """Made-up texts from one template: all are alike, but only each one's own near copy is linked to it."""
    monkeypatch.setattr(minhash_dedup, "BLOCK", block)
    rng, rows = np.random.default_rng(8), []
    template = [f"t{i}" for i in range(400)]
    for base in range(150):
        text = list(template)
        for k in rng.choice(100, 6, replace=False) * 4:
            text[k] = f"b{base}-{k}"
        copy = list(text)
        for k in rng.choice(80, 8, replace=False) * 5:
            copy[k] = f"c{base}-{k}"
        rows += [(2 * base, " ".join(text), None, None), (2 * base + 1, " ".join(copy), None, None)]
    sets = {i: {tuple(words[k:k + 5]) for k in range(len(words) - 4)} for i, text, *_ in rows for words in [text.split()]}
    links = [(a, b) for a, b in combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert 100 < len(links) < 400
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == _groups(list(sets), links)


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).isEmpty()


VECTORS = "vec_id long, embedding array<float>, label int, node string"
NAN = float("nan")
ODD = [(900, None, 1, ""), (901, [0.0] * 8, 1, ""), (902, [NAN] * 8, 1, ""), (903, [None] * 8, 1, ""), (904, [1.0] * 8, None, ""), (905, [1.0, 2.0], 1, ""), (906, [], 1, "")]


def _vectors():
    rng, rows = np.random.default_rng(5), []
    for base in range(40):
        middle = rng.normal(size=8)
        for copy in range(6):
            vector = middle + rng.normal(size=8) * 0.12 * (copy > 1)
            rows.append((base * 6 + copy, [float(x) for x in vector.astype(np.float32)], base % 3, "n"))
    return rows


def test_vectors(spark):
    rows = _vectors()
    x = np.array([r[1] for r in rows])
    cosine = x @ x.T / np.outer(*[np.linalg.norm(x, axis=1)] * 2)
    links = [(a, b) for a, b in combinations(range(len(rows)), 2) if cosine[a, b] >= 0.93 and rows[a][2] == rows[b][2]]
    root, counts = _groups(range(len(rows)), links), np.bincount(np.array(links).ravel(), minlength=len(rows))
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows + ODD, VECTORS)).collect()}
    assert {i: got[i] for i in range(len(rows))} == {i: (counts[i], root[i]) for i in range(len(rows))}
    assert all(got[r[0]] == (0, r[0]) for r in ODD)
    assert near_vectors(spark.createDataFrame([], VECTORS)).isEmpty()


def test_search(spark):
    rows = _vectors()
    rows.append((1000, rows[0][1], 0, "tie"))
    ids, x = np.array([r[0] for r in rows]), np.floor(np.array([r[1] for r in rows]) * 256).astype(int)
    want = []
    for q in np.flatnonzero(ids % 50 == 0):
        best = sorted((-int(x[q] @ x[k]), int(ids[k])) for k in range(len(ids)) if k != q)[:5]
        want += [(int(ids[q]), n, k, -s) for n, (s, k) in enumerate(best, 1)]
    got = top_k(spark.createDataFrame(rows + ODD[:4], VECTORS), F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert top_k(spark.createDataFrame([], VECTORS), F.lit(True)).isEmpty()


@pytest.mark.parametrize("block", [1, 7, 64])
def test_pruning_changes_nothing(block):
    rng = np.random.default_rng(block)
    x, ids = rng.integers(-4, 5, (90, 6)), rng.permutation(90)
    scores, found = search(ids[:9], x[:9], ids, x, 3, block)
    for q in range(9):
        assert list(zip(-scores[q], found[q])) == sorted((-(x[q] @ x[k]), ids[k]) for k in range(90) if k != q)[:3]
