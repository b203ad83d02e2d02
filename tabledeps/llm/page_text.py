"""The main text of web pages, without what a site repeats on its pages.

The block elements of every page are hashed with all they contain and counted
per host.  An element that recurs on many pages of a host is part of the site's
template and is deleted.  Elements that are furniture by their name or class
(menus, footers, forms, comments) are deleted wherever they stand.  If a page
marks its article, the text is that of the article; paragraphs and headings in
it always stay, however often other pages repeat them.  An element of either
kind that holds a marked article is left out only if another article has text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabledeps.llm.workspace import save

MIN_PAGES = 10
BROADCAST_ELEMENTS = 1_000_000
HOST_PARTS = 64

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|textarea|template|iframe|svg|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)(?:>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q s samp small span strike strong sub sup time tt u var wbr img".split()
)
_FURNITURE = frozenset("nav footer aside form dialog menu".split())
_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_FURNITURE_NAME = re.compile(
    r"(?:(?:site|page|main|top|bottom|post|cookie|social|primary|secondary)[-_])?"
    r"(?:ads?|advert\w*|sponsor\w*|banner|cookies?|consent|notices?|comments?|disqus|sidebar|menu|nav"
    r"|navbar|navigation|breadcrumbs?|footer|share|sharing|social|related|recommended|promo|newsletter|popup|modal|subscribe|login|complementary|contentinfo)"
    r"(?:[-_](?:\d+|area|bar|box|buttons?|form|links|list|menu|posts|section|widget))?",
    re.I,
)


def _named_furniture(attributes: str) -> bool:
    """Whether a whole class, id or role names furniture; ``has-sidebar`` and ``comments-open`` don't."""
    return any(_FURNITURE_NAME.fullmatch(name) for values in _NAMES.findall(attributes) for name in "".join(values).split())


class _Element:
    __slots__ = ("name", "at", "part", "furniture", "text", "inside", "holds")

    def __init__(self, name: str, at: int, part: int, furniture: bool, inside: bool):
        self.name, self.at, self.part, self.furniture, self.text, self.inside = name, at, part, furniture, False, inside
        self.holds = name in ("article", "main")


def read_page(page: str, template: frozenset[int] = frozenset()) -> tuple[str, set[int]]:
    """Main text of a page without the elements in ``template``, and the hashes of its block elements."""
    parts: list[str] = []
    stack: list[_Element] = []
    articles: list[tuple[int, int, str]] = []
    doubtful: list[tuple[int, int]] = []
    hashes: set[int] = set()
    last = depth = 0

    def close(end: int) -> None:
        nonlocal depth
        element = stack.pop()
        if stack:
            stack[-1].text |= element.text or element.name in _TEXT
            stack[-1].holds |= element.holds
        main = element.name in ("article", "main")
        depth -= main
        if element.name in _INLINE:
            return
        gone = element.furniture
        if not main and element.name not in ("html", "body", "head") and not (element.inside and (element.text or element.name in _TEXT)):
            key = xxhash.xxh64_intdigest(page[element.at : end]) - (1 << 63)
            hashes.add(key)
            gone = gone or key in template
        if gone and element.holds:
            doubtful.append((element.part, len(parts)))
        elif gone:
            del parts[element.part :]
        if main:
            articles.append((element.part, len(parts), element.name))
        parts.append(" ")

    for token in _TOKEN.finditer(page):
        if token.start() > last:
            parts.append(page[last : token.start()])
        last = token.end()
        name = token[3]
        if not name:
            continue
        name = name.lower()
        if token[2]:
            if any(e.name == name for e in stack):
                while stack[-1].name != name:
                    close(token.start())
                close(last)
            continue
        if name in _VOID:
            if name in ("br", "hr"):
                parts.append(" ")
            continue
        if name in _ENDS_PARAGRAPH and any(e.name == "p" for e in stack):
            while stack[-1].name != "p":
                close(token.start())
            close(token.start())
        if name not in _INLINE:
            parts.append(" ")
        furniture = name in _FURNITURE or (name == "header" and not depth) or (name not in _INLINE and name not in ("html", "body") and _named_furniture(token[4]))
        stack.append(_Element(name, token.start(), len(parts), furniture, depth > 0))
        depth += name in ("article", "main")
    if last < len(page):
        parts.append(page[last:])
    while stack:
        close(len(page))

    def read(parts: list[str], articles: list[tuple[int, int, str]]) -> str:
        chosen = [a for a in articles if a[2] == "article"] or articles
        outer = [a for a in chosen if not any(b is not a and b[0] <= a[0] and a[1] <= b[1] for b in chosen)]
        if outer:
            parts = [text for start, end, _ in sorted(outer) for text in (*parts[start:end], " ")]
        return " ".join(html.unescape("".join(parts)).split())

    sure = [a for a in articles if not any(start <= a[0] and a[1] <= end for start, end in doubtful)]
    if doubtful and sure:
        rest = list(parts)
        for start, end in doubtful:
            rest[start:end] = [""] * (end - start)
        text = read(rest, sure)
        if text:
            return text, hashes
    return read(parts, articles), hashes


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``host, template``: hashes of the elements that recur on at least ``min_pages`` different pages of a host."""

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, keys, contents = [], [], []
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = read_page(page or "")[1]
                hosts += [host] * len(found)
                keys += found
                contents += [xxhash.xxh64_intdigest(page or "") - (1 << 63)] * len(found)
            columns = [pa.array(hosts, pa.string()), pa.array(keys, pa.int64()), pa.array(contents, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["host", "element", "content"])

    found = pages.select("host", "html").mapInArrow(elements, "host string, element long, content long")
    counts = found.groupBy("host", "element").agg(F.count_distinct("content").alias("count"))
    return counts.where(F.col("count") >= min_pages).groupBy("host").agg(F.collect_list("element").alias("template"))


def main_text(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    Character references are decoded, and each run of white space becomes one
    space.  Null or empty html gives an empty text.  Pages with a null or
    malformed url count as one host.  Repeated rows stay; pages of a host with
    the same html count as one.
    An empty table gives an empty result; other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages, templates = batch.column("html").to_pylist(), batch.column("template").to_pylist()
            texts = [read_page(page or "", frozenset(template or ()))[0] for page, template in zip(pages, templates)]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    kind = pages.schema["page_id"].dataType.simpleString()
    templates = save(site_templates(pages, min_pages), "templates")
    if (templates.agg(F.sum(F.size("template"))).first()[0] or 0) <= BROADCAST_ELEMENTS:
        joined = pages.join(F.broadcast(templates), "host", "left")
    else:
        # Pages of a large host go to several tasks, each with a copy of its template.
        part = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)))
        pages = pages.withColumn("part", F.pmod(F.xxhash64("html", "page_id"), F.lit(HOST_PARTS)).cast("int"))
        joined = pages.join(templates.withColumn("part", part), ["host", "part"], "left")
    return joined.select("page_id", "url", "html", "template").mapInArrow(extract, f"page_id {kind}, url string, text string")


def pages_text(spark, folder: str) -> DataFrame:
    """Main text of all crawled pages."""
    return main_text(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
