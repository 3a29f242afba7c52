"""Main text of web pages, with a style tree for each site.

The pages of one host share a template.  Merged into one tree by element path,
they show which branches are template: there, content and layout are the same
on page after page (low entropy), while articles differ.  Pages are cut down to
the article where it is marked, known furniture (menus, forms, adverts, reader
comments) goes by element and class names, and what remains is cut by the
importance that the site's tree gives to its branches.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.columns import keeps_columns

#: The beginning of a tag.
UNFINISHED = re.compile("<[a-zA-Z]")
#: Branches of less importance than LOW go, if at least PAGES pages of the site have them.
LOW, PAGES = 0.3, 8
#: An article loses branches only on sites whose articles differ at least this much.
DISTINCT = 0.8
#: A container with more than this share of a page's text is never cut from it.
MOST = 2 / 3
#: Tasks that the pages of one site are divided between.
SALTS = 32

#: Elements whose whole content is never text of an article.
FURNITURE = frozenset((
    "nav", "footer", "aside", "form", "script", "style", "noscript", "template", "iframe", "object", "svg", "canvas",
    "button", "select", "textarea", "dialog", "menu", "title", "head",
))
#: Words that mark furniture: classes, ids and roles made of them alone, or with words of PARTS.
MARKS = frozenset((
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies", "consent",
    "notice", "popup", "modal", "newsletter", "subscribe", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs",
    "sidebar", "widget", "footer", "comment", "comments", "disqus", "respond", "share", "sharing", "social", "related",
    "complementary", "contentinfo", "search", "alert",
))
#: Words that say which part of the furniture it is, as in site-footer or share-buttons.
PARTS = frozenset((
    "site", "top", "bottom", "box", "bar", "list", "item", "items", "link", "links", "button", "buttons", "icons", "form", "wrapper", "wrap",
    "container", "block", "area", "section", "slot", "unit", "posts", "articles", "stories", "toggle", "primary", "secondary", "thread",
))
#: Elements that are never furniture by their names; nor is an article, unless it is part of another one.
NEVER_MARKED = frozenset(("html", "body", "main", "h1", "h2", "h3", "h4", "h5", "h6"))
#: Elements that end one block of text and begin another.
BLOCKS = frozenset((
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "legend", "li",
    "main", "menu", "nav", "ol", "option", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "title", "tr", "ul",
))
CONTAINERS = frozenset(("div", "section", "ul", "ol", "dl", "table", "figure", "details"))
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"))
#: Elements that a new element of the same group closes, unless one of the second set lies between.
CLOSES = {
    **dict.fromkeys(("li",), (("li",), ("ul", "ol", "menu"))),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("tr",), (("tr", "td", "th"), ("table",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))),
    **dict.fromkeys(("option",), (("option",), ("select",))),
}
_BARRIERS = ("article", "section", "div", "td", "th", "li", "main", "body", "table")
_CLASS_WORD = re.compile(r"[a-z]+")


def _mix(before: int, *values: int | str) -> int:
    """A signed 64-bit number for a sequence, given the number of its beginning."""
    for value in values:
        number = xxhash.xxh3_64_intdigest(value.encode("utf-8", "replace")) if isinstance(value, str) else value
        before = (before * 0x9E3779B97F4A7C15 + number + 1) & 0xFFFFFFFFFFFFFFFF
        before ^= before >> 29
    return before - 2**64 if before >= 2**63 else before


@lru_cache(maxsize=100_000)
def _path(above: int, tag: str, words: tuple[str, ...]) -> int:
    return _mix(above, tag, " ".join(words))


@lru_cache(maxsize=10_000)
def _words(value: str) -> tuple[str, ...]:
    return tuple(_CLASS_WORD.findall(value.lower()))


@lru_cache(maxsize=10_000)
def _marked(value: str) -> bool:
    """Whether one of the names in a class, id or role is a name of furniture; has-sidebar and related-work are not."""
    names = (_words(name) for name in value.split())
    return any(any(w in MARKS for w in name) and all(w in MARKS or w in PARTS for w in name) for name in names)


class _Element:
    __slots__ = ("tag", "path", "gone", "article", "branch", "seen", "children", "content", "size", "mark")

    def __init__(self, tag: str, words: tuple[str, ...], above: _Element | None) -> None:
        self.tag = tag
        self.path = _path(above.path if above else 0, tag, words)
        inside = above.article if above else False
        gone = tag in FURNITURE or tag == "header" and not inside
        self.gone = gone or above is not None and above.gone
        #: the outermost element, this one included, that its names mark as furniture
        self.mark = above.mark if above else None
        self.article = inside or tag in ("article", "main")
        #: path of the outermost containers first; what the style tree can cut
        self.branch = (above.branch if above else None, self.path) if tag in CONTAINERS else above.branch if above else None
        self.children: list[str] = []
        self.content = 0
        #: characters of text that is not furniture
        self.size = 0


class PageParser(HTMLParser):
    """Reads a page into blocks of text, and notes what each element path holds and how it is laid out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element("", (), None)]
        self.count: dict[str, int] = {}
        #: (text, branch, in an article, furniture, element that marks it as furniture)
        self.blocks: list[tuple[str, tuple | None, str | None, bool, _Element | None]] = []
        #: marked elements that hold an article or main element -> whether they are in a main element
        self.holders: dict[_Element, bool] = {}
        #: which of article and main occur outside marked elements
        self.plain: set[str] = set()
        self.parts: list[str] = []
        #: path -> (hash of the content, hash of the layout, inside an article, article itself)
        self.nodes: dict[int, tuple[int, int, bool, bool]] = {}
        #: path -> characters of text below it that is not furniture
        self.sizes: dict[int, int] = {}
        #: paths of the elements around articles and main elements
        self.around: set[int] = set()

    def _end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            self.parts = []
            if text:
                top = self.open[-1]
                top.content = _mix(top.content, text)
                top.size += 0 if top.gone or top.mark else len(text)
                self.blocks.append((text, top.branch, "article" if self.count.get("article") else "main" if self.count.get("main") else None, top.gone, top.mark))

    def _pop(self) -> None:
        node = self.open.pop()
        self.count[node.tag] -= 1
        above = self.open[-1]
        above.content = _mix(above.content, node.content) if node.content else above.content
        above.size += node.size
        if node.tag in CONTAINERS:
            self.sizes[node.path] = self.sizes.get(node.path, 0) + node.size
        if node.tag in CONTAINERS or node.tag in ("article", "main"):
            before = self.nodes.get(node.path, (0, 0))
            region = node.tag in ("article", "main")
            self.nodes[node.path] = (_mix(before[0], node.content), _mix(before[1], *node.children), node.article and not region, region)

    def _close(self, tags: Iterable[str], barriers: Iterable[str]) -> None:
        if any(self.count.get(t) for t in tags):
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at].tag in barriers:
                    return
                if self.open[at].tag in tags:
                    while len(self.open) > at:
                        self._pop()
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCKS:
            self._end_block()
            self._close(("p",), _BARRIERS)
            if tag in CLOSES:
                self._close(*CLOSES[tag])
            if tag == "body":
                self._close(("head",), ())
        above = self.open[-1]
        if tag in BLOCKS and (not above.children or above.children[-1] != tag):
            above.children.append(tag)
        if tag in VOID:
            return
        values = " ".join([v for k, v in attrs if k in ("class", "id", "role") and v]) if attrs else ""
        node = _Element(tag, _words(values) if values else (), above)
        node.gone = node.gone or bool(attrs) and any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        own = tag in ("article", "main") and not self.count.get("article")
        if values and node.mark is None and not own and tag not in NEVER_MARKED and _marked(values):
            node.mark = node
        if own and not node.gone:
            self.around.update(x.path for x in self.open)
            if node.mark:
                self.holders[node.mark] = self.holders.get(node.mark, False) or bool(self.count.get("main"))
            else:
                self.plain.add(tag)
        self.open.append(node)
        self.count[tag] = self.count.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
        if self.count.get(tag):
            while self.open[-1].tag != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        self.parts.append(data)

    def content(self) -> int:
        """A number for the text and layout of a finished page, the same for its copies."""
        return _mix(self.open[0].content, *(x for node in self.nodes.values() for x in node[:2]))

    def finish(self) -> PageParser:
        self.close()
        self._end_block()
        while len(self.open) > 1:
            self._pop()
        return self


def parse(html: str | None) -> PageParser:
    parser, html = PageParser(), html or ""
    # tags that never end are text; the parser would read the rest of the page again for each of them
    open_tag = UNFINISHED.search(html, html.rfind(">") + 1)
    end = open_tag.start() if open_tag else len(html)
    parser.feed(html[:end])
    parser.close()
    if open_tag:
        parser.handle_data(unescape(html[end:]))
    return parser.finish()


def _misnamed(page: PageParser) -> set[_Element]:
    """Marked elements that hold the page's article: there is none outside of them."""
    return {mark for mark, in_main in page.holders.items() if "article" not in page.plain and (in_main or "main" not in page.plain)}


def main_text(page: PageParser, cut: Iterable[int] = ()) -> str:
    """The blocks of a page's article, else of its main part, else of the whole page, joined by single spaces.

    Blocks below a path in ``cut``, and furniture, are left out.  A path around
    an article or a main element, or with most of the text below it, is not cut.
    """
    most = MOST * page.open[0].size
    cut, known = {x for x in cut if x not in page.around and page.sizes.get(x, 0) <= most}, {}

    def below(branch: tuple | None) -> bool:
        trail = []
        while branch is not None and id(branch) not in known:
            trail.append(branch)
            branch = branch[0]
        found = branch is not None and known[id(branch)]
        for one in reversed(trail):
            found = known[id(one)] = found or one[1] in cut
        return found

    misnamed = _misnamed(page)
    kept = [(text, part) for text, branch, part, gone, mark in page.blocks
            if not gone and (mark is None or mark in misnamed) and not below(branch)]
    for part in ("article", "main"):
        if any(x == part for _, x in kept):
            return " ".join(text for text, x in kept if x == part)
    return " ".join(text for text, _ in kept)


def site_branches(pages: DataFrame) -> DataFrame:
    """(host, cut): for each site, the element paths of little importance, from (host, html).

    A path's importance is the larger of two entropies over the pages that have
    it, each from 0 (the same on all) to 1 (different on every one): of its
    content and of its layout.  Copies of a page count once.  Counts are combined before they are shuffled,
    so a site with very many pages is no burden to one task.
    """
    def nodes(frames):
        for frame in frames:
            read = ((host, parse(html)) for host, html in zip(frame["host"], frame["html"]))
            rows = [(host, page.content(), path, *node) for host, page in read for path, node in page.nodes.items()]
            yield pd.DataFrame(rows, columns=["host", "page", "path", "content", "layout", "inside", "region"])

    found = pages.select("host", "html").mapInPandas(
        nodes, "host string, page long, path long, content long, layout long, inside boolean, region boolean").distinct()
    seen = found.select("host", "path", "inside", "region", F.explode(F.array(
        F.struct(F.lit(0).alias("kind"), F.col("content").alias("value")), F.struct(F.lit(1).alias("kind"), F.col("layout").alias("value")))).alias("x"))
    counts = seen.groupBy("host", "path", "inside", "region", "x.kind", "x.value").agg(F.count("*").alias("n"))
    entropy = F.when(F.sum("n") > 1, 1 - F.sum(F.col("n") * F.log("n")) / F.sum("n") / F.log(F.sum("n"))).otherwise(1.0)
    ranked = (
        counts.groupBy("host", "path", "inside", "region", "kind").agg(F.sum("n").alias("pages"), entropy.alias("importance"))
        .groupBy("host", "path", "inside", "region").agg(F.first("pages").alias("pages"), F.max("importance").alias("importance"))
    )
    weak = (F.col("importance") < LOW) & (F.col("pages") >= PAGES) & ~F.col("region")
    return (
        ranked.groupBy("host").agg(
            F.collect_list(F.when(weak & ~F.col("inside"), F.col("path"))).alias("outer"),
            F.collect_list(F.when(weak & F.col("inside"), F.col("path"))).alias("inner"),
            F.min(F.when(F.col("region"), F.col("importance"))).alias("articles"))
        .select("host", F.when(F.col("articles") >= DISTINCT, F.concat("outer", "inner")).otherwise(F.col("outer")).alias("cut"))
        .where(F.size("cut") > 0)
    )


@keeps_columns
def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add text and n_chars, its length in code points, to ``pages``; columns of these names are replaced.

    Character references are decoded, white space within a block becomes one
    space and blocks are joined by one.  Null and empty pages give an empty
    text; pages with a null url count as one site.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"://([^/?#]*)", 1), F.lit("")))
    rows = pages.withColumn("_host", host)
    cut = site_branches(rows.select(F.col("_host").alias("host"), F.col(html_col).alias("html"))).select(F.col("host").alias("_host"), F.col("cut").alias("_cut"))

    @F.pandas_udf("string")
    def text(html: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([main_text(parse(x), () if c is None else c.tolist()) for x, c in zip(html, cuts)], dtype=object)

    # each site's list is there for every value of the salt, which divides the pages of a busy site between tasks
    cut = cut.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64(url_col, html_col), F.lit(SALTS)).cast("int"))
    return (
        rows.join(cut, ["_host", "_salt"], "left").withColumn("text", text(html_col, "_cut"))
        .withColumn("n_chars", F.length("text").cast("long")).drop("_host", "_salt", "_cut")
    )


def text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract(pages).select("page_id", "url", "text", "n_chars")
