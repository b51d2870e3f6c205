"""The whole corpus pipeline on a small made-up table folder."""

import numpy as np

import corpus_pipeline


def test_whole_run(spark, tmp_path):
    rng = np.random.default_rng(12)
    words = {k: ["".join(rng.choice(list(letters), rng.integers(2, 8))) for _ in range(300)] for k, letters in (("aa", "abcdefghij"), ("bb", "klmnopqrst"))}
    # Made-up documents in two languages: good prose, shouting of poor quality, copies, and odd rows.
    rows, marks = [], []
    for i in range(400):
        lang, poor = ("aa", "bb")[i % 2], i % 5 == 0
        text = " ".join(rng.choice(words[lang], 60))
        rows.append((i, text.upper() + " !!! $$$" if poor else text, lang, f"s{i % 3}", 0))
        marks.append((i, int(not poor), 0))
    rows += [(1000 + i, rows[i][1], rows[i][2], "s0", 0) for i in range(1, 41) if i % 5]
    rows += [(2000, None, None, None, None), (2001, "", "aa", "s1", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    good = {i for i in range(400) if i % 5}
    # Poor texts, copies and texts without letters go; good ones stay.
    assert len(kept & good) > 0.97 * len(good) and len(kept - good) < 5
