"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is read as a tree of elements.  The trees of a host's pages are aligned one
after another into a wrapper, a regular expression without unions: equal elements
in a row become a repeated group, elements that some pages lack an optional
group, and text a slot.  The wrapper records whether a slot's text differs between
the pages and how much text its elements hold.  A page's text is all that it has
outside menus, adverts and the like, less the slots that repeat one text on most of
the host's pages.  The wrapper also decides what markup leaves open:

* An element that looks like a menu or form by its attributes but holds most of the
  host's text is read like any other.
* A header inside an article belongs to it, one beside an article does not.  On pages
  without article elements, a header is read if its text varies between the pages (a
  title), and left out if it does not (the site's name).
* Pages that share most of their text are copies of one page, and so say nothing about
  which text is the host's own: they keep all of it.

A page of which nothing is left is treated as a host of its own.

All pages take part.  Wrappers are merged first within partitions and then over
them, so a large host does not meet in one task.  A wrapper's rows of elements have a
bounded length, however many names a host's pages use; elements that a wrapper
forgets are read.
"""

from __future__ import annotations

import html as entities
import json
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwire.llm.storage import BROADCAST_ROWS, saved

# Elements that end the current line of text.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead title tr ul""".split())
# Elements without content.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never belong to an article.
ASIDE = set("head nav footer aside menu dialog button select textarea label iframe object audio video canvas map title".split())
# Words in class, id or role that mark menus, footers, sidebars, adverts, forms and reader comments.
MARKS = set("""ad ads advert adverts advertisement advertising adsense adbox sponsor sponsored promo promotion cookie cookies consent gdpr
menu nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar sidebar aside complementary footer contentinfo masthead
comment comments commentlist disqus reply replies respond share sharing social related recommended newsletter subscribe signup login search popup modal
overlay widget skip""".split())
# Words that mark notices when they stand alone, or anywhere outside an article.
NOTICES = set("notice alert banner".split())
# Words that make a header or notice the article's own, as in post-header.
OWN = set("article entry post story".split())
ARTICLES, HEADINGS = {"article", "main"}, {"h1", "h2", "h3", "h4", "h5", "h6"}
# A new one of these ends an open one of the second kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# In place of the checksum of a slot's text: it differs between pages.
VARIES = -1

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
DEEPEST = 60
#: Most elements in a row of a wrapper before those of one name are put together.
WIDEST = 64


class Element:
    """An element: its ``name``, whether it is ``aside`` (beside the article), and its texts and
    inner elements in page order.

    The name is the tag with the first class or id. It ends in ! if only attributes or a form
    tag set the element aside, and in ? if it is a header that the wrapper decides on.
    """

    __slots__ = ("aside", "inside", "name", "tag", "within")

    def __init__(self, tag: str, attributes: str, within: bool = False):
        self.tag, self.name, self.inside, self.within = tag, tag, [], within
        self.aside, header = tag in ASIDE or tag == "form", tag == "header"
        if attributes and not attributes.isspace():
            for key, *value in ATTRIBUTE.findall(attributes):
                values = "".join(value).lower().split()
                if key.lower() != "role" and self.name == tag and values:
                    self.name = f"{tag}.{re.sub(r'\d+', '', values[0])}"
                if tag in ARTICLES or tag in ("body", "html"):
                    continue
                for value in values:
                    words = set(re.split(r"[^a-z]+", value))
                    self.aside |= not MARKS.isdisjoint(words) or value in NOTICES
                    if tag in BLOCKS and tag not in HEADINGS and not within:
                        if words & OWN:
                            header = False
                        else:
                            self.aside |= not NOTICES.isdisjoint(words)
                            header |= "header" in words
        if self.aside and tag not in ASIDE:
            self.name += "!"
        elif header and not within and not self.aside:
            self.name, self.aside = self.name + "?", True


def tree(page: str) -> Element:
    """The elements of a page. Missing end tags are added, stray ones ignored."""
    root = Element("", "")
    stack, at = [root], 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            stack[-1].inside.append(page[at:token.start()])
        at = token.end()
        tag = token[3]
        if not tag:
            continue
        tag = tag.lower()
        if token[2]:
            for back in range(len(stack) - 1, 0, -1):
                if stack[back].tag == tag:
                    del stack[back:]
                    break
            continue
        # A new block ends an open paragraph, with the unclosed markup in it.
        ends = ENDS.get(tag, {"p"} if tag in BLOCKS else set()) | ({"p"} if tag in BLOCKS else set())
        if ends:
            for back in range(len(stack) - 1, 0, -1):
                if stack[back].tag in ends:
                    del stack[back:]
                    break
                if stack[back].tag in BLOCKS:
                    break
        element = Element(tag, token[4], stack[-1].within or stack[-1].tag in ARTICLES)
        stack[-1].inside.append(element)
        if tag not in EMPTY and not token[4].endswith("/"):
            stack.append(element)
    if at < len(page):
        stack[-1].inside.append(page[at:])
    return root


def _size(element: Element) -> int:
    """Length of the text in an element, without links and what is never part of an article."""
    size, todo = 0, [element]
    while todo:
        for part in todo.pop().inside:
            if isinstance(part, str):
                size += len(part.strip())
            elif part.tag != "a" and part.tag not in ASIDE:
                todo.append(part)
    return size


def _shape(element: Element, depth: int = 0, page: int | None = None) -> list:
    """[name, repeated, optional, text, inner shapes, pages, checksum] of an element; inline markup is text.

    ``text`` is a length and leaves out links.  An element set aside by its attributes is
    opened if it holds most of the text of the ``page``.
    """
    page = _size(element) if page is None else page
    text, check, inner = 0, 0, []
    todo = [(part, False) for part in reversed(element.inside)]
    while todo:
        part, link = todo.pop()
        if isinstance(part, str):
            if part := part.strip():
                text += 0 if link else len(part)
                check = zlib.crc32(part.encode("utf-8", "replace"), check)
        elif part.aside and (part.name[-1] != "?" or depth >= DEEPEST):
            if part.tag in BLOCKS:
                size = 0 if part.tag in ASIDE else _size(part)
                inner.append(_shape(part, depth + 1, page) if 2 * size > page and depth < DEEPEST else [part.name, False, False, size, [], 1, VARIES])
        elif part.tag not in BLOCKS or depth >= DEEPEST:
            todo += [(x, link or part.tag == "a") for x in reversed(part.inside)]
        else:
            inner.append(_shape(part, depth + 1, page))
    return [element.name, False, False, text, _folded(inner, True), 1, check]


def _folded(shapes: list, one_page: bool) -> list:
    """Neighbours of one name become one repeated group."""
    found: list = []
    for shape in shapes:
        if found and found[-1][0] == shape[0]:
            found[-1] = merge(found[-1], shape, one_page)
            found[-1][1] = True
        else:
            found.append(shape)
    return _gathered(found) if len(found) > WIDEST else found


def _gathered(shapes: list) -> list:
    """A long row of shapes with one repeated group per name.

    Of many names the most frequent stay; the others' text is summed up under the name *.
    """
    names: dict[str, list] = {}
    for shape in shapes:
        names[shape[0]] = merge(names[shape[0]], shape) if shape[0] in names else [*shape[:2], True, *shape[3:]]
    if len(names) <= WIDEST:
        return list(names.values())
    rest = names.pop("*", ["*", True, True, 0, [], 0, VARIES])
    order = sorted(names.values(), key=lambda s: (-s[5], -_mass(s), s[0]))
    few = order[WIDEST // 2:]
    return [*order[:WIDEST // 2], [*rest[:3], rest[3] + sum(map(_mass, few)), [], max(s[5] for s in [rest, *few]), VARIES]]


def _mass(shape: list) -> int:
    """Length of all text in a shape."""
    return shape[3] + sum(map(_mass, shape[4]))


def _title(shape: list) -> bool:
    """Whether a header's text varies between pages."""
    return shape[5] > 1 and shape[3] > 0 and shape[6] == VARIES or any(_title(s) for s in shape[4] if s[0][-1] != "!")


def merge(a: list, b: list, one_page: bool = False) -> list:
    """Align two shapes of one name. What only one of them has becomes optional.

    Texts of two pages that do not match make a slot that varies; those of ``one_page``
    are one text together.
    """
    x, y = a[4], b[4]
    if [s[0] for s in x] == [s[0] for s in y]:
        inner = [merge(s, t, one_page) for s, t in zip(x, y)]
    else:
        # Longest common run of names, from the ends backwards.
        best = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
        for i in range(len(x) - 1, -1, -1):
            for j in range(len(y) - 1, -1, -1):
                best[i][j] = best[i + 1][j + 1] + 1 if x[i][0] == y[j][0] else max(best[i + 1][j], best[i][j + 1])
        i = j = 0
        inner = []
        while i < len(x) or j < len(y):
            if i < len(x) and j < len(y) and x[i][0] == y[j][0]:
                inner.append(merge(x[i], y[j], one_page))
                i, j = i + 1, j + 1
            elif j == len(y) or i < len(x) and best[i + 1][j] >= best[i][j + 1]:
                inner.append([*x[i][:2], True, *x[i][3:]])
                i += 1
            else:
                inner.append([*y[j][:2], True, *y[j][3:]])
                j += 1
        inner = _folded(inner, one_page)
    if VARIES in (a[6], b[6]) or not one_page and a[6] != b[6]:
        check = VARIES
    else:
        check = zlib.crc32(b"%d %d" % (a[6], b[6])) if one_page else a[6]
    return [a[0], a[1] or b[1], a[2] or b[2], a[3] + b[3], inner, 1 if one_page else a[5] + b[5], check]


def expression(shape: list) -> str:
    """A wrapper as a regular expression over elements, with # for a text slot."""
    name, repeated, optional, text, inner, *_ = shape
    body = f"<{name}>" * bool(name) + "#" * bool(text) + "".join(map(expression, inner)) + f"</{name}>" * bool(name)
    mark = "*" if repeated and optional else "+" if repeated else "?" if optional else ""
    return f"({body}){mark}" if mark else body


def places(shape: list) -> tuple[list[str], list[str]]:
    """Paths of names to slots that repeat one text on most pages, and to elements to open although they are set aside.

    All text of an ``article`` or ``main`` element belongs to the page, repeated or not.
    """
    total, pages = _mass(shape), shape[5]
    repeated, other, opened = {}, set(), set()
    read, articles = 0, _has_article(shape)
    todo = [(shape, "", False)]
    while todo:
        part, path, article = todo.pop()
        article |= re.split("[.!?]", part[0])[0] in ARTICLES
        read += part[3]
        if part[6] not in (0, VARIES) and pages > 1 and 2 * part[5] > pages and not article:
            repeated[path] = repeated.get(path, 0) + part[3]
        else:
            other.add(path)
        for inner in part[4]:
            own = f"{path}/{inner[0]}"
            if inner[0][-1] not in "!?":
                todo.append((inner, own, article))
            elif not (inner[0][-1] == "?" and articles) and (2 * _mass(inner) > total or inner[0][-1] == "?" and _title(inner)):
                opened.add(own)
                todo.append((inner, own, article))
    copies = 2 * sum(repeated.values()) > read
    return [] if copies else sorted(repeated.keys() - other), sorted(opened)


def _has_article(shape: list) -> bool:
    """Whether at least half of the pages have an ``article`` or ``main`` element."""
    todo, most = [shape], 0
    while todo:
        part = todo.pop()
        most = max(most, part[5] if re.split("[.!?]", part[0])[0] in ARTICLES else 0)
        todo += part[4]
    return 2 * most >= shape[5]


def text_of(root: Element, repeated: set[str], opened: set[str]) -> str:
    """The lines of text of a page, without those at the paths ``repeated`` and in elements set aside but not ``opened``."""
    lines, line = [], []
    todo: list = [(root, "")]
    while todo:
        part, path = todo.pop()
        if part is None:
            lines.append("".join(line))
            line = []
            continue
        if isinstance(part, str):
            if path not in repeated:
                line.append(part)
            continue
        if part.tag in BLOCKS:
            todo.append((None, ""))
            lines.append("".join(line))
            line = []
        if part.tag == "br":
            line.append(" ")
        for inner in reversed(part.inside):
            if isinstance(inner, str):
                todo.append((inner, path))
            else:
                # Inline markup is no part of a path.
                own = f"{path}/{inner.name}" if inner.tag in BLOCKS else path
                if not inner.aside or inner.tag in BLOCKS and own in opened:
                    todo.append((inner, own))
    lines.append("".join(line))
    clean = (" ".join(entities.unescape(x).split()) for x in lines)
    return "\n".join(x for x in clean if x)


def extract(page: str, repeated: set[str], opened: set[str]) -> str:
    """Main text of a page, given the ``places`` of its host."""
    root = tree(page)
    return text_of(root, repeated, opened) or text_of(root, *map(set, places(_shape(root))))


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    total = None
    for text in rows.wrapper:
        shape = json.loads(text)
        total = shape if total is None else merge(total, shape)
    return pd.DataFrame({"host": [rows.host.iloc[0]], "wrapper": [json.dumps(total)]})


def wrappers(pages: DataFrame) -> DataFrame:
    """One row per host of ``pages(url, html)``: ``host``, ``expression`` (its wrapper), and its ``places``: ``repeated`` and ``opened``."""
    def shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, list] = {}
        for batch in batches:
            for host, page in zip(batch.host, batch.html):
                shape = _shape(tree(page))
                known[host] = merge(known[host], shape) if host in known else shape
            if len(known) > 5000:
                yield pd.DataFrame({"host": list(known), "wrapper": [json.dumps(s) for s in known.values()]})
                known = {}
        yield pd.DataFrame({"host": list(known), "wrapper": [json.dumps(s) for s in known.values()]}, dtype=object)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [json.loads(w) for w in batch.wrapper]
            known = [places(s) for s in found]
            yield pd.DataFrame({"host": batch.host, "expression": [expression(s) for s in found],
                                "repeated": [r for r, _ in known], "opened": [o for _, o in known]})

    part = pages.where("html is not null").select(_host().alias("host"), "html").mapInPandas(shapes, "host string, wrapper string")
    part = part.withColumn("salt", F.pmod(F.spark_partition_id(), F.lit(32)))
    part = part.groupBy("host", "salt").applyInPandas(_merged, "host string, wrapper string")
    return part.groupBy("host").applyInPandas(_merged, "host string, wrapper string").mapInPandas(
        finish, "host string, expression string, repeated array<string>, opened array<string>")


def _host():
    return F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def page_texts(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages(page_id, url, html)``.

    Returns ``page_id``, ``url``, ``text`` (lines in page order; empty if there is none) and
    ``n_chars``.  A null html is an empty page; pages without a host in their url share
    a wrapper.  Repeated rows get equal results.
    """
    hosts = saved(wrappers(pages), "page-wrappers").select("host", "repeated", "opened")
    rows = pages.select("page_id", "url", "html", _host().alias("host")).join(
        F.broadcast(hosts) if hosts.count() <= BROADCAST_ROWS else hosts, "host", "left").select("page_id", "url", "html", "repeated", "opened")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [extract(page, set(repeated), set(opened)) if page else "" for page, repeated, opened in zip(batch.html, batch.repeated, batch.opened)]
            yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url, "text": text, "n_chars": [len(t) for t in text]})

    kind = pages.schema["page_id"].dataType.simpleString()
    return rows.mapInPandas(run, f"page_id {kind}, url string, text string, n_chars long")
