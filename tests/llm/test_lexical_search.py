"""Ranked search against a plain score of every pair."""

import math
import re
from collections import Counter

import numpy as np

from tripwire.llm import lexical_search

ITEMS, DOCS = "item_id long, text string, rank int", "doc_id long, text string, score string"


def _terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return ["".join(c.lower() if c.isascii() else c for c in term) for term in found]


def _plain(items, docs, k):
    docs = [(i, Counter(_terms(text))) for i, text in docs if i is not None and _terms(text)]
    count, total = len(docs), sum(sum(c.values()) for _, c in docs)
    held = Counter(term for _, c in docs for term in c)
    weight = lambda term: math.floor(1000 * math.log((2 * count + 2) / (2 * held[term] + 1)))
    rows = []
    for item, text in set(items):
        scored = []
        for i, c in docs:
            m = 25 + 75 * sum(c.values()) * count // total
            score = sum(weight(t) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if t in c)
            if score > 0:
                scored.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows, key=str)


def test_equals_plain_scores(spark, monkeypatch):
    rng = np.random.default_rng(8)
    # Made-up words, a few of them very common; one document in five is a copy of another.
    words = np.array(["Ab", "ab", "ÄB", "x1", "漢字", "d-e", "f's"] + [f"w{i}" for i in range(150)])
    share = 1 / np.arange(1, len(words) + 1)
    text = lambda n: " ".join(rng.choice(words, n, p=share / share.sum()))
    docs = [(i, text(int(rng.integers(1, 60)))) for i in range(600)]
    docs += [(1000 + i, docs[i][1]) for i in range(150)] + [(2000, None), (2001, ""), (2002, "-- !"), (None, text(9)), (2003, text(30_000)), (5, docs[5][1])]
    items = [(i, text(int(rng.integers(1, 25)))) for i in range(37)] + [(50, None), (51, ""), (52, "nowhere"), (53, "ab"), (53, "w3 w3 w3"), (1, text(900))]
    items.append(items[0])
    frames = (spark.createDataFrame([(i, t, 0) for i, t in items], ITEMS), spark.createDataFrame([(i, t, "") for i, t in docs], DOCS).repartition(3))
    want = _plain(items, docs, 10)
    assert sorted([tuple(r) for r in lexical_search.ranked(*frames).collect()], key=str) == want and len(want) > 300
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 15)
    monkeypatch.setattr(lexical_search, "CELLS", 5000)
    assert sorted([tuple(r) for r in lexical_search.ranked(*frames).collect()], key=str) == want


def test_empty_tables(spark):
    items, docs = spark.createDataFrame([(1, "a", 0)], ITEMS), spark.createDataFrame([(1, "a", "")], DOCS)
    assert lexical_search.ranked(items.limit(0), docs).isEmpty() and lexical_search.ranked(items, docs.limit(0)).isEmpty()


def test_bounds_leave_out_most_pairs():
    rng = np.random.default_rng(9)
    # Made-up topics: documents of a topic share terms that no other topic has.
    topics, width = 40, 40 * 12
    entries = []
    for doc in range(4000):
        own = np.sort(rng.choice(12, 6, replace=False)) + 12 * (doc % topics)
        entries.append(np.column_stack([np.full(6, doc), own, rng.integers(10_000, 900_000, 6)]))
    rows, terms, impacts = np.concatenate(entries).T
    asked = [np.sort(rng.choice(12, 5, replace=False)) + 12 * (i % topics) for i in range(80)]
    root = lexical_search.item_tree(asked, [np.full(5, 1000) for _ in asked], width)
    search = lexical_search.Search(root, width, 10, np.zeros(80, np.int64))
    search.add(np.arange(4000), rows, terms, impacts)
    table = np.zeros((4000, width), np.int64)
    table[rows, terms] = impacts
    for i, own in enumerate(asked):
        scores = table[:, own].sum(1) * 1000
        assert search.ids[i].tolist() == np.lexsort((np.arange(4000), -scores))[:10].tolist()
    assert search.pairs < 0.2 * 4000 * 80
