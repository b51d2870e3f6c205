"""Classifiers on small made-up texts: they learn, hold up on odd rows, and never crash on empty input."""

import numpy as np
import pytest

from tripwire.llm import language, quality, toxicity

DOCS = "doc_id long, text string, lang string, source string, extra string"
MARKS = "doc_id long, quality int, toxic int"
# Made-up sentences in two languages.
EN, DE = "the old house by the river was quiet and the people there liked it", "das alte haus am fluss war still und die leute dort mochten es sehr"
ODD = [(None, EN, "en", None, None), (9001, None, "en", None, None), (9002, "", None, None, None), (9003, "12 34 !!", None, None, None),
       (9004, "wort " * 60_000, "de", None, None), (9004, "wort " * 60_000, "de", None, None)]


def _documents(spark):
    rng, rows = np.random.default_rng(1), []
    for i in range(240):
        words = (EN if i % 2 else DE).split()
        rows.append((i, " ".join(rng.choice(words, 14)), "en" if i % 2 else "de", "s", "x"))
    return spark.createDataFrame(rows + ODD, DOCS)


def test_language(spark):
    docs = _documents(spark)
    got = {r.doc_id: r for r in language.languages(docs).collect()}
    held = [got[i].lang_pred == ("en" if i % 2 else "de") for i in range(240) if got[i].held_out]
    assert len(held) > 40 and np.mean(held) > 0.95
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {got[i].lang_pred for i in (9001, 9002, 9003)} == {"und"} and got[9004].lang_pred == "de"
    assert language.languages(docs).count() == 246
    kept = language.accepted(docs, language.train(docs))
    assert kept.columns == docs.columns and kept.where("doc_id in (9001, 9002, 9003)").isEmpty()
    assert kept.where("doc_id < 9000").count() == 240


def test_presence_counts_a_run_once():
    data = np.frombuffer(b"abababab" + b"ab", np.uint8)
    found = language.presence(data, np.array([0, 8, 10]))
    # ab, a, b of the second text, and aba, bab, abab, baba besides, are in the first; it also has ba.
    assert found[1].sum() == 3 and found[0].sum() == 8 and (found[0] >= found[1]).all()


@pytest.mark.parametrize("job, label", [(quality.quality, "quality"), (toxicity.toxicity, "toxic")])
def test_scores(spark, job, label):
    rows, marks = [], []
    for i in range(400):
        bad = i % 4 == 0
        text = " ".join(np.random.default_rng(i).choice(EN.split(), 20))
        # Made-up examples: an insult makes a text toxic, shouting makes it poor.
        rows.append((i, (text + " you nitwit") if bad and label == "toxic" else text.upper() + "!!" if bad else text, "en", "s", "x"))
        marks.append((i, int(not bad), int(bad)))
    marks += [(0, None, None), (None, 1, 1), (1, 1, 0)]
    docs = spark.createDataFrame(rows + ODD, DOCS)
    got = job(docs, spark.createDataFrame(marks, MARKS)).toPandas()
    assert len(got) == 406 and got.score.between(0, 1).all() and not got.held_out.isna().any()
    held = got[got.held_out & (got.doc_id < 400)]
    truth = [(i % 4 == 0) == (label == "toxic") for i in held.doc_id]
    assert len(held) > 50 and (held.predicted == np.array(truth, int)).mean() > 0.95


def test_without_rows_or_labels(spark):
    docs, marks = spark.createDataFrame([], DOCS), spark.createDataFrame([], MARKS)
    assert quality.quality(docs, marks).isEmpty() and toxicity.toxicity(docs, marks).isEmpty() and language.languages(docs).isEmpty()
    some = spark.createDataFrame(ODD, DOCS)
    assert quality.quality(some, marks).count() == toxicity.toxicity(some, marks).count() == len(ODD)


def test_pairs_of_terms_count_together():
    # Two terms that are harmless alone and bad together.
    rng = np.random.default_rng(0)
    sets, labels = [], []
    for _ in range(900):
        a, b = (rng.random(2) < 0.5).tolist()
        sets.append(np.array([3] * a + [6] * b + [9 + 3 * int(rng.integers(5))]))
        labels.append(int(a and b))
    machine = toxicity.fit(sets, np.array(labels), rounds=60)
    score = lambda *terms: machine.scores(np.zeros(len(terms), int), machine.number[list(terms)], 1)[0]
    assert score(3, 6) > 0.9 > 0.2 > max(score(3), score(6))


def test_length_does_not_change_the_score():
    # Made-up languages: words of random letters, each language with its own preferences.
    rng = np.random.default_rng(4)
    habits = [rng.dirichlet(np.full(26, 0.7)) for _ in range(4)]

    def text(k, size):
        letters = rng.choice(np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8), size, p=habits[k])
        letters[rng.random(size) < 0.17] = 32
        return letters

    def found(texts):
        return language.presence(np.concatenate(texts), np.r_[0, np.cumsum([len(t) for t in texts])])

    names = [k for k in range(4) for _ in range(50)]
    known = language._scaled(found([text(k, 1500) for k in names]))
    model = language.fit(known @ known[::5].T, [str(k) for k in names], known[::5])
    for k in range(4):
        best, score = model.predict(found([text(k, 4000), text(k, 3_000_000)]))
        assert best.tolist() == [k, k] and abs(score[0] - score[1]) < 0.1


def test_rare_languages_are_learned_and_marks_are_kept(spark):
    # Made-up corpus: a language with 8 of 2,400 texts, written with combining vowel signs.
    hindi = "पुराना घर नदी के पास शांत था और वहाँ के लोग उसे बहुत पसंद करते थे".split()
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(hindi if i % 300 == 0 else (EN if i % 2 else DE).split(), 14)), "hi" if i % 300 == 0 else "en" if i % 2 else "de")
            for i in range(2400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.predict(docs, language.train(docs, most=200)).collect()}
    assert all(got[i] == "hi" for i in range(0, 2400, 300)) and np.mean([got[r[0]] == r[2] for r in rows]) > 0.97
    only_marks = spark.createDataFrame([(1, "\u0301\u0302 12")], "doc_id long, text string")
    assert language.predict(only_marks, language.train(docs, most=200)).first().lang_pred == "und"
