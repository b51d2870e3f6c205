"""Archives, page texts, source mixing and pieces on small made-up rows."""

import base64
import gzip
import hashlib
import io
import math
import tracemalloc
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripwire.llm import mixing, page_text, pieces, warc
from tripwire.llm.queries import piece_model

PAGES = "page_id long, url string, html string, type string"


def test_archives_round_trip(spark):
    # Made-up payloads, one that looks like an archive itself and one of several segments.
    html = [None, "", "<p>ä</p>", "<p>ä</p>", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nxyz", "long ö " * 30_000, "long ö " * 30_000, "0\r\n\r\n"]
    rows = [(i, None if i == 2 else f"http://h/{i}\n", h, "t") for i, h in enumerate(html)] + [(None, "u", "no id", "t")]
    pages = spark.createDataFrame(rows, PAGES)
    got = {r.page_id: r for r in warc.page_records(pages).collect()}
    last = {h or "": i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        data, holder = (h or "").encode(), last[h or ""]
        want = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if holder == i else "revisit", None if holder == i else holder, True)
        assert tuple(got[i])[1:] == want
    assert got[None].record_type == "response" and len(got) == len(rows)
    found = warc.read_archives(spark, warc.write_archives(pages)).where("record_type = 'response'")
    assert {bytes(r.payload).decode() for r in found.collect()} == {h or "" for h in html} | {"no id"}
    assert warc.page_records(pages.limit(0)).isEmpty()


def test_archives_are_unpacked_record_by_record():
    # A made-up archive of 300 MB, each record packed on its own as crawlers do.
    record = gzip.compress(b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1000000\r\n\r\n" + b"x" * 1_000_000 + b"\r\n\r\n")
    tracemalloc.start()
    found = [(headers["warc-type"], len(block)) for headers, block in warc.parse(gzip.open(io.BytesIO(record * 300)))]
    assert found == [("response", 1_000_000)] * 300 and tracemalloc.get_traced_memory()[1] < 20_000_000
    tracemalloc.stop()
    assert list(warc.parse(io.BytesIO(b"WARC/1.1\r\nWARC-Type: resp"))) == []


def test_missing_segment_is_told(spark, tmp_path):
    records = [r + warc.END for r in warc.records("1", 0, "u", "x" * 100_000, None)]
    (tmp_path / "a.warc").write_bytes("".join(records[:1] + records[2:]).encode())
    assert [r.complete for r in warc.read_archives(spark, str(tmp_path)).collect()] == [False]


def test_page_text(spark):
    # Made-up pages of two layouts: one with an article element, one with plain divisions.
    article = "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav>menu</nav><article><h1>Head &amp; tail</h1><p>One <b>bold\n  text.<p>Two<div class='comments'><p>mine</p></div><form>ask</form></article><footer>foot</footer>"
    plain = "<body><div id=menu><a href=/>Home</a></div><div id=content><h2>Title {0}</h2><p>Body {0} is long enough to be the main text here.</p><p>More &eacute;{0}</p></div><div class='sidebar left'>side</div></body>"
    rows = [(1, "http://a.org/1", article, "t"), (2, "http://b.org/1", plain.format(1), "t"), (3, "http://b.org/2", plain.format(2), "t"),
            (4, None, None, "t"), (5, "x", "", "t"), (6, "http://b.org/3", "just text < 3", "t"), (7, "http://c.org", "<div>" * 3000 + "deep", "t")]
    got = {r.page_id: r for r in page_text.page_texts(spark.createDataFrame(rows, PAGES)).collect()}
    assert got[1].text == "Head & tail\nOne bold text.\nTwo"
    assert got[3].text == "Title 2\nBody 2 is long enough to be the main text here.\nMore é2"
    assert [got[i].text for i in (4, 5, 6, 7)] == ["", "", "just text < 3", "deep"]
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_wrapper_has_optional_and_repeated_groups():
    shape = lambda page: page_text._shape(page_text.tree(page))
    both = page_text.merge(shape("<main><h1>a</h1><p>b</p></main>"), shape("<main><p>b</p><p>c</p></main>"))
    assert page_text.expression(both) == "<main>(<h1>#</h1>)?(<p>#</p>)+</main>"


def _texts(*pages):
    """Texts of made-up pages of one host."""
    shapes = [page_text._shape(page_text.tree(page)) for page in pages]
    found = [set(x) for x in page_text.places(reduce(page_text.merge, shapes))]
    return [page_text.extract(page, *found) for page in pages]


def test_all_varying_text_is_kept():
    page = "<body><div class=brand>One site</div><div class=lead>Lead {0}</div><div class=story><p>" + "Long story {0}. " * 9 + "</p></div></body>"
    rare = "<body><div class=brand>One site</div><div class=story><p>Caption</p></div><section><p>Rare text</p></section></body>"
    got = _texts(*map(page.format, range(4)), rare)
    assert [x.split("\n")[0] for x in got[:4]] == [f"Lead {i}" for i in range(4)] and all("Long story" in x for x in got[:4])
    assert got[4] == "Caption\nRare text"
    assert _texts("<article class=a>One</article><article class=b>Two, longer</article>") == ["One\nTwo, longer"]


@pytest.mark.parametrize("start, end", [("<div class='content no-sidebar'>", "</div>"), ("<form>", "</form>"), ("<form><div class=with-comments>", "</div></form>")])
def test_marked_element_with_the_article(start, end):
    page = f"<body><div class=ad>Buy</div>{start}<p>The whole article {{0}} is in here.</p><div class=comments>Mine {{0}}</div>{end}</body>"
    assert _texts(page.format(1), page.format(2)) == [f"The whole article {i} is in here." for i in (1, 2)]


def test_copies_of_an_article_are_kept():
    page = "<body><div class=story><p>An article that two pages of the host have.</p></div><div class=count>Read {0} times</div></body>"
    assert _texts(page.format(12), page.format(7)) == [f"An article that two pages of the host have.\nRead {n} times" for n in (12, 7)]


@pytest.mark.parametrize("title", ["<header class='entry-header'><h1>T {0}</h1></header>", "<div class='post-header'><h1>T {0}</h1></div>", "<h1 class='page-header'>T {0}</h1>",
                                   "<div class='notice-text'>T {0}</div>", "<p><span class='alert-word'>T</span> {0}</p>"])
def test_titles_and_notes_of_an_article_are_kept(title):
    page = f"<body><header>Site name <p>Tagline</p></header><article>{title}<p>Body {{0}}</p><div class=notice>Log in</div></article></body>"
    assert _texts(page.format(1)) == ["T 1\nBody 1"]
    assert _texts(page.format(1), page.format(2)) == ["T 1\nBody 1", "T 2\nBody 2"]


def test_wrapper_tells_titles_from_site_names():
    page = "<body><header><div>Site name</div><h1>Title {0}</h1></header><div><p>Long enough text of page {0}.</p></div></body>"
    assert _texts(page.format(1)) == ["Long enough text of page 1."]
    assert _texts(*map(page.format, range(3))) == [f"Title {i}\nLong enough text of page {i}." for i in range(3)]


def test_wrapper_stays_small_with_a_name_per_page():
    letters = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    pages = [f"<body><div class=brand>One site</div><div id={letters(i)}><p>Story {i} of this site</p></div></body>" for i in range(600)]
    shape = reduce(page_text.merge, [page_text._shape(page_text.tree(page)) for page in pages])
    assert len(page_text.expression(shape)) < 5000
    found = [set(x) for x in page_text.places(shape)]
    assert [page_text.extract(page, *found) for page in pages] == [f"Story {i} of this site" for i in range(600)]
    long = "<body>" + "".join(f"<h2>H{i}</h2><p>P{i}</p>" for i in range(200)) + "</body>"
    assert _texts(long, long.replace("P", "Q"))[0].count("\n") == 399


def test_mixing(spark):
    sizes = {"big": 600, "mid": 200, "small": 80, None: 120}
    rows = [(i + 10_000 * k, "w " * 9 + "w", s, "c") for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(99_000, None, "blank", "c"), (99_001, " ", "blank", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    plan = mixing.plan(docs, evenness=0.5, max_passes=5.0).toPandas()
    assert len(plan) == len(rows) and plan.copies.between(1, 5).all()
    tokens = (plan.n_tokens * plan.copies).groupby(plan.source.fillna("null")).sum()
    weights = plan.assign(source=plan.source.fillna("null")).groupby("source").weight.first()
    assert abs(tokens / tokens.sum() - weights).max() < 0.01
    entropy = lambda shares: -sum(s * math.log(s) for s in shares if s)
    natural = entropy([n / 1000 for n in sizes.values()])
    assert abs(entropy(weights) - (natural + 0.5 * (math.log(4) - natural))) < 0.01
    copies = mixing.blocks(docs, evenness=0.5, max_passes=5.0).select("row.doc_id", "row.source", "block", "position").toPandas()
    assert copies.position.between(0, 1).all() and not copies.duplicated(["doc_id", "block"]).any()
    small = copies[copies.source == "small"].pivot(index="doc_id", columns="block", values="position")
    assert small.shape[1] > 1 and (small[1] < small[2].fillna(1)).all()
    assert list(small[1].sort_values().index) != list(small[2].sort_values().index)  # every block has its own order
    early = copies[(copies.position < 0.5) & (copies.source != "blank")].source.fillna("null").value_counts(normalize=True)
    assert abs(early - weights[early.index]).max() < 0.05  # sources meet at their weights throughout
    mixed = mixing.mixed(docs, evenness=0.5, max_passes=5.0)
    assert mixed.columns == docs.columns and mixed.count() == plan.copies.sum()
    assert mixing.plan(docs, evenness=1.0, max_passes=2.0).agg(F.max("copies")).first()[0] == 2
    assert mixing.plan(docs.limit(0)).isEmpty() and mixing.plan(docs.where("source = 'blank'")).count() == 2


@pytest.fixture(scope="module")
def model():
    return piece_model()


def test_pieces_are_lossless_and_reproducible(spark, model):
    texts = ["Hello  world, again and again", " x\n\n▁y 漢字😀\t\u0000", "", None, "a" * 50_000, "é" * 300]
    docs = spark.createDataFrame([(i, t, "p") for i, t in enumerate(texts)] + [(None, "no id", "p")], "doc_id long, text string, pieces string")
    one = {r.doc_id: r for r in pieces.segment(docs, model).collect()}
    assert all(r.lossless and r.n_pieces == len(r.pieces) for r in one.values()) and one[2].pieces == one[3].pieces == []
    again = {r.doc_id: r for r in pieces.segment(docs.repartition(3), model).collect()}
    assert one == again
    assert one[4].pieces != pieces.segment(docs, model, seed=1).where("doc_id = 4").first().pieces


def test_pieces_spell_their_texts(spark, model):
    docs = spark.createDataFrame([(1, "One  ▁ 漢字\n"), (2, ""), (3, None), (None, "no id")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in pieces.joined(pieces.segment(docs, model), model).collect()}
    assert got == {1: "One  ▁ 漢字\n", 2: "", 3: "", None: "no id"}
    assert pieces.joined(spark.createDataFrame([(1, None)], "doc_id long, pieces array<int>"), model).first().text == ""


def test_long_words_are_cut_without_losing_a_piece(model):
    # Made-up runs without spaces; no text of the second kind has a place that all its pieces leave free.
    tables = pieces.Pieces(model)
    for text in ("漢字かな交じり文と、" * 20_000, "there" * 40_000):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        first = pieces._shorter(tables, codes, np.array([0]))
        assert np.diff(np.r_[first, len(codes)]).max() <= pieces.LONGEST
        cut = {text[i - 1:i + 1] for i in first[1:].tolist() if i % pieces.LONGEST}
        assert not any(pair in piece.decode("utf-8", "replace") for piece in tables.texts for pair in cut)
        data = np.frombuffer(text.encode(), np.uint8)
        ids, _ = pieces.encode(tables, data, np.array([0, len(data)]), np.array([1]))
        assert pieces.decode(tables, ids) == data.tobytes()


def test_pieces_follow_their_chances(spark, model):
    # Brute force: all segmentations of a short word, weighed by their pieces.
    tables = pieces.Pieces(model)
    chance = {tables.texts[i].decode(): p for i, p in zip(tables.ids.tolist(), tables.chances.tolist())}

    def ways(word):
        return [([word[:k]] + rest, chance[word[:k]] * p) for k in range(1, len(word) + 1) if word[:k] in chance for rest, p in ways(word[k:])] if word else [([], 1.0)]

    total = sum(p for _, p in ways("there"))
    docs = spark.range(4000).selectExpr("id doc_id", "'there' text")
    seen = pieces.segment(docs, model).groupBy("pieces").count().collect()
    share = {tuple(tables.texts[i].decode() for i in r.pieces): r["count"] / 4000 for r in seen}
    for parts, p in ways("there"):
        assert abs(share.get(tuple(parts), 0) - p / total) < 0.03
