"""Repetition figures against a plain count, and verdicts on made-up texts."""

import re
from collections import Counter

import numpy as np

from tripwire.llm import quality_rules

DOCS = "doc_id long, text string, kept string"


def _plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often, inside, seen, again = Counter(runs), set(), set(), 0
    for i, run in enumerate(runs):
        if often[run] > 1:
            inside |= {i, i + 1, i + 2}
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(inside)


def test_figures_equal_a_plain_count(spark):
    rng = np.random.default_rng(6)
    # Made-up texts of few words, with repeated lines, wide characters and odd white space.
    parts = ["a", "A", "bb", "ü", "漢字", "$5", "<b>", "&", " ", "  ", "\n", "\n", "\r\n", "\t", "\x0b", " ", "😀"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 60))) for _ in range(400)]
    texts += [None, "", "\n", "\n\n a", "x\nx", "x\n\nx\nx ", "a b c a b c", "w " * 70_000, "end\n", "same", "same"]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    got = {r.doc_id: r for r in quality_rules.rules(spark.createDataFrame(rows, DOCS).repartition(3)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _plain(text), repr(text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and not (r.base_failed and r.kept)


def test_verdicts(spark):
    rng = np.random.default_rng(7)
    prose = lambda n: " ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(n))
    line = prose(12)
    # Made-up texts: prose; prose with one line said twice; prose around a line said four times.
    rows = [(1, prose(200), ""), (2, "\n".join([line, prose(150), line]), ""), (3, "\n".join([prose(60)] + [line] * 4 + [prose(60)]), ""), (4, prose(20), "")]
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: (False, True), 2: (False, True), 3: (False, False), 4: (True, False)}
    assert quality_rules.rules(spark.createDataFrame([], DOCS)).isEmpty()
