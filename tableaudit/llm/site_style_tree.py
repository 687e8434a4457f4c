"""The main text of web pages, by a style tree of each site.

Pages of one site share a layout. Merging their element trees shows, for each branch, how
many contents and child layouts it has over the site's pages. What is the same on every
page (menus, notices, copyright lines) has no entropy and little importance; what differs
from page to page is content. Branches of low importance are cut from each page, and so
is a single block whose text nearly every page repeats in that branch. Headings, list
items and the like stay if content follows them in the same section, since they belong to it.
The fewer pages a site has, the less its repetitions count.

An ``article`` or ``main`` element around a branch adds to its importance, but neither
saves what the whole site repeats nor hides what stands beside it. Navigation, forms,
adverts, reader comments and the like differ from page to page as well, so they are told
by their markup, unless the branch holds the page's article. Inside an article, only the full
name of a box counts (``comments``, not ``comments-on-method``), and only for things that no article has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.frames import settle
from tableaudit.llm.url_rules import url_host

#: Branches below this importance (0 to 1) are cut.
LEAST_IMPORTANCE = 0.3
#: What an ``article`` or ``main`` element adds to the importance of the branches in it.
ARTICLE_HINT = 0.2

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[a-zA-Z/!?][^>]*>""", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

#: Elements whose text is never shown as text of the page.
UNSEEN = frozenset("script style noscript template head title svg iframe object select textarea canvas audio video".split())
#: Elements that end a block of text where they begin and end.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Blocks that another block of the same group closes.
CLOSED_BY_NEXT = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
ASIDE = frozenset("nav aside form footer menu dialog".split())
#: Words in a class, id or role that mark a branch as something other than the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog disqus footer form login menu modal nav navbar navigation newsletter notice notices pager pagination popup "
    "promo related search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Names that mark a box inside an article as something else.
BOX_NAMES = frozenset(
    "ad ads advert adverts advertisement comment comments consent cookie cookies disqus login newsletter promo share sharing signup "
    "social sponsor sponsored subscribe".split()
)
BOXES = frozenset("article body center div html main section".split())
#: Words that make a name tell an element's state ("has-sidebar", "comments-open"), not its purpose.
STATE_WORDS = frozenset("has have no not with without is are open opened closed enabled disabled allowed on off free".split())


@dataclass
class Block:
    path: str
    text: str
    in_article: bool
    #: Number of the innermost section around a heading, paragraph or list; 0 if there is none.
    section: int


@dataclass
class Element:
    tag: str
    name: str
    #: Number of the element around it.
    parent: int
    in_article: bool
    hidden: bool
    #: Whether its markup names it as something other than the article.
    aside: bool
    #: Characters of visible text right in it, later also of the elements in it.
    size: int = 0


def _attributes(text: str) -> dict[str, str]:
    """Attributes by their full names in lower case; the first of equal names counts."""
    found: dict[str, str] = {}
    for name, value in _ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), unescape(value.strip("\"'")))
    return found


def _aside(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    for name in " ".join(attributes.get(a, "") for a in ("class", "id", "role")).lower().split():
        if in_article:
            if tag in BOXES and name in BOX_NAMES:
                return True
            continue
        words = set(re.split(r"[^a-z0-9]+", name))
        if not words & STATE_WORDS and words & (ASIDE_WORDS | {"header", "masthead"}):
            return True
    return False


def _left_out(elements: list[Element]) -> list[bool]:
    """For each element, whether it lies in a hidden branch or in one beside the article.

    A branch marked as something else holds the article after all if the page's first
    ``article`` or ``main`` element is in it, or most of the page's text while no
    such element outside has a tenth of it.
    """
    # Elements stand in the order of their opening tags, so each branch is a range of them.
    last = list(range(len(elements)))
    for i in range(len(elements) - 1, 0, -1):
        parent = elements[i].parent
        last[parent] = max(last[parent], last[i])
        elements[parent].size += elements[i].size
    articles = [i for i, e in enumerate(elements) if e.tag in ("article", "main") and e.size]
    total = elements[0].size

    def holds_article(i: int) -> bool:
        if articles and i <= articles[0] <= last[i]:
            return True
        return 2 * elements[i].size > total and not any((a > last[i] or last[a] < i) and 10 * elements[a].size >= total for a in articles)

    out: list[bool] = []
    for i, e in enumerate(elements):
        out.append(e.hidden or i > 0 and out[e.parent] or e.aside and not holds_article(i))
    return out


def blocks(html: str) -> list[Block]:
    """The page's visible blocks of text in order, without branches marked as something else."""
    found: list[tuple[int, str, str]] = []
    elements = [Element("", "", 0, False, False, False)]
    # Numbers of the open block elements.
    stack = [0]
    text: list[str] = []

    def end_block() -> None:
        words = " ".join("".join(text).split())
        text.clear()
        if words:
            found.append((stack[-1], "/".join(elements[i].name for i in stack[1:]), words))
            elements[stack[-1]].size += 0 if elements[stack[-1]].hidden else len(words)

    at, size = 0, len(html)
    while at < size:
        token = _TOKEN.search(html, at)
        upto = token.start() if token else size
        if upto > at:
            text.append(unescape(html[at:upto]))
        if token is None:
            break
        at = token.end()
        closing, tag, attributes = token[1], (token[2] or "").lower(), token[3] or ""
        if tag in UNSEEN and not closing:
            if not attributes.endswith("/"):
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                # An element that is never closed hides nothing but itself.
                at = end.end() if end else at
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            end_block()
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if elements[stack[i]].tag == tag), None)
                if depth is not None:
                    del stack[depth:]
            elif tag != "hr":
                while elements[stack[-1]].tag in CLOSED_BY_NEXT and tag in CLOSED_BY_NEXT[elements[stack[-1]].tag]:
                    stack.pop()
                outer = elements[stack[-1]]
                inside = outer.in_article
                known = _attributes(attributes)
                name = ".".join([tag, *known.get("class", "").split()])
                elements.append(
                    Element(tag, name, stack[-1], inside or tag in ("article", "main"), outer.hidden or "hidden" in known, _aside(tag, known, inside))
                )
                stack.append(len(elements) - 1)
    end_block()
    out = _left_out(elements)

    def section(i: int) -> int:
        if elements[i].tag in BOXES:
            return 0
        while i and elements[i].tag not in BOXES:
            i = elements[i].parent
        return 0 if elements[i].tag in ("html", "body") else i

    return [Block(path, words, elements[i].in_article, section(i)) for i, path, words in found if not out[i]]


def _key(*parts: str) -> int:
    """A number for a branch, or for a text in it, that is the same in every process."""
    return int.from_bytes(blake2b("\0".join(parts).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def low_branches(pages: DataFrame) -> DataFrame:
    """``(host, keys)``: the branches of each site's style tree that hold no content of its own.

    A branch's importance is the mean of two entropies over the site's pages, that of its
    contents and that of its layouts, each divided by its largest possible value. The
    importance of one text in a branch is the share of the branch's pages without it.
    Both are averaged with one more page of full importance, so that on two pages nothing
    is sure. Pages with the same text count once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                found = blocks(html or "")
                page = _key(*(b.text for b in found))
                branches: dict[str, list[Block]] = {}
                for block in found:
                    branches.setdefault(block.path, []).append(block)
                for path, held in branches.items():
                    branch, hint = _key(path), ARTICLE_HINT * held[0].in_article
                    rows.append((host, branch, hint, "layout", len(held), page))
                    rows.append((host, branch, hint, "content", _key(*(b.text for b in held)), page))
                    rows += [(host, branch, hint, "text", key, page) for key in {_key(path, b.text) for b in held}]
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.string(), pa.int64(), pa.float64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=["host", "branch", "hint", "of", "value", "page"]
            )

    nodes = pages.mapInArrow(run, "host string, branch long, hint double, of string, value long, page long")
    node = ["host", "branch", "hint", "of", "value"]
    counts = nodes.distinct().groupBy(node).agg(F.count("*").alias("n"))
    # Texts on one or two pages are never of low importance.
    counts = settle(pages.sparkSession, counts.where((F.col("of") != "text") | (F.col("n") > 2)), "style-tree-counts")
    entropy = counts.where("of != 'text'").groupBy("host", "branch", "hint", "of").agg(
        F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("weighted")
    ).where("pages > 1")
    varied = F.avg(1 - F.col("weighted") / (F.col("pages") * F.log("pages")))
    branches = entropy.groupBy("host", "branch", "hint").agg(F.first("pages").alias("pages"), varied.alias("varied"))
    branches = branches.withColumn("importance", (F.col("varied") * F.col("pages") + 1) / (F.col("pages") + 1))
    low = branches.where(F.col("importance") + F.col("hint") < LEAST_IMPORTANCE).select("host", F.col("branch").alias("key"))
    texts = counts.where("of = 'text'").join(branches.select("host", "branch", "pages"), ["host", "branch"])
    repeated = texts.where((F.col("pages") - F.col("n") + 1) / (F.col("pages") + 1) + F.col("hint") < LEAST_IMPORTANCE).select("host", F.col("value").alias("key"))
    return low.union(repeated).groupBy("host").agg(F.collect_list("key").alias("keys"))


def main_text(html: str, low: list[int] | None) -> str:
    """The page's main text, one line for each block."""
    keys, kept, sections = set(low or ()), [], set()
    for block in reversed(blocks(html)):
        if not keys or _key(block.path) not in keys and _key(block.path, block.text) not in keys:
            sections.add(block.section)
        elif not block.section or block.section not in sections:
            continue
        kept.append(block.text)
    return "\n".join(reversed(kept))


def page_texts(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """``(id, url, text, n_chars)`` for every row of ``pages``.

    Character references are decoded and white space in a block becomes one space. A page
    without main text, or with null HTML, has an empty text. Pages without a host form a
    site of their own. Repeated rows each get their text, and long pages are read whole.
    """
    rows = pages.select(
        pages[id_column].alias("id"), pages[url_column].alias("url"), url_host(pages[url_column]).alias("host"), pages[html_column].alias("html")
    )
    low = settle(pages.sparkSession, low_branches(rows.select("host", "html")), "style-tree")
    kind = rows.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h or "", p) for h, p in zip(batch.column("html").to_pylist(), batch.column("keys").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["id", "url", "text", "n_chars"],
            )

    found = rows.join(low, "host", "left").select("id", "url", "html", "keys")
    return found.mapInArrow(run, f"id {kind}, url string, text string, n_chars long").withColumnsRenamed(
        {"id": id_column, "url": url_column}
    )
