"""The main text of web pages, with what neighbouring pages share taken out.

Pages of one site repeat their frame. Each page is compared with the one whose
URL is nearest on the same host and that is no copy of it: their text lines are
aligned by longest common subsequence, and aligned lines are frame. What a page itself declares
helps: scripts, menus, forms and the like are never text, and lines inside an
article element are kept even if another page has the same article.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlake.llm.staging import read_table

# Elements that never hold main text.
FRAME = {"head", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select", "textarea", "iframe", "svg", "dialog", "menu"}
# Names that authors give to the same things. Only a name made of such words alone counts: "ad-slot" does, "share-price" doesn't.
_FRAME_WORD = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|sidebar|"
    r"menu|nav\w*|breadcrumbs?|footer|comments?|replies|share|social|related|login)"
)
_PLACE_WORD = r"(?:site|page|user|top|bottom|left|right|box|bar|block|area|list|section|wrap|wrapper|container|widget|slot|unit|links?|buttons?|\d+)"
FRAME_NAMES = re.compile(rf"(?:^|\s)(?:{_PLACE_WORD}[_-])*{_FRAME_WORD}(?:[_-](?:{_FRAME_WORD}|{_PLACE_WORD}))*(?:$|\s)", re.I)
HEADER_NAMES = re.compile(rf"(?:^|\s)(?:{_PLACE_WORD}[_-])*header(?:$|\s)", re.I)
# Elements that run on inside a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
ARTICLE = {"article", "main"}


# Authors may leave out some end tags: such an element ends where one of these starts, unless a list or table cell lies between.
BLOCKS = set(
    "address article aside blockquote center details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main menu nav ol p pre section table ul dt dd".split()
)
ROWS = {"tr", "tbody", "thead", "tfoot"}
ENDED_BY = {
    "p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"} | ROWS, "th": {"td", "th"} | ROWS,
    "tr": ROWS, "thead": ROWS - {"tr"}, "tbody": ROWS - {"tr"}, "option": {"option", "optgroup"}, "head": {"body"},
}
SCOPES = {"ul", "ol", "menu", "dl", "table", "select", "button"}


class PageLines(HTMLParser):
    """Collects (line, inside an article) for each block of visible text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self.text: list[str] = []
        # Open elements: tag, whether it hides its text, whether it is an article.
        self.open: list[tuple[str, bool, bool]] = []
        self.hidden, self.article = 0, 0

    def flush(self):
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((line, self.article > 0))
        self.text = []

    def close_from(self, low: int, high: int | None = None):
        for _, hides, article in self.open[low:high]:
            self.hidden -= hides
            self.article -= article
        del self.open[low:high]

    def end_open_elements(self, tag: str):
        """Close the elements whose end tag was left out before ``tag``."""
        low = None
        for i in range(len(self.open) - 1, -1, -1):
            if tag in ENDED_BY.get(self.open[i][0], ()):
                low = i
            elif self.open[i][0] in SCOPES:
                break
        if low is not None:
            self.close_from(low)

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.text.append("" if self.hidden else " ")
        elif tag not in INLINE:
            self.flush()
            self.end_open_elements(tag)
        if tag in VOID:
            return
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        named = tag not in ARTICLE | {"html", "body"} and (FRAME_NAMES.search(names) or (not self.article and HEADER_NAMES.search(names)))
        hides, article = bool(tag in FRAME or (tag == "header" and not self.article) or named), tag in ARTICLE
        self.open.append((tag, hides, article))
        self.hidden += hides
        self.article += article

    def handle_startendtag(self, tag, attrs):
        if tag in VOID:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is not None:
            self.close_from(at, at + 1 if tag in INLINE else None)

    def handle_data(self, data):
        if not self.hidden:
            self.text.append(data)


def page_lines(html: str | None) -> list[tuple[str, bool]]:
    parser = PageLines()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.lines


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in ``a`` of a longest common subsequence with ``b``; the n-th copy of a line only matches the n-th."""

    def numbered(lines):
        seen = Counter()
        for line in lines:
            seen[line] += 1
            yield line, seen[line]

    where = {key: j for j, key in enumerate(numbered(b))}
    pairs = [(i, where[key]) for i, key in enumerate(numbered(a)) if key in where]
    ends, last, before = [], [], {}
    for i, j in pairs:
        at = bisect_left(ends, j)
        ends[at : at + 1], last[at : at + 1] = [j], [i]
        before[i] = last[at - 1] if at else None
    found, i = set(), last[-1] if last else None
    while i is not None:
        found.add(i)
        i = before[i]
    return found


def main_text(lines: list[tuple[str, bool]], neighbour: list[tuple[str, bool]] | None) -> str:
    """The lines that the neighbour does not share. A page with an article has its main text there."""
    shared = common_lines([x for x, _ in lines], [x for x, _ in neighbour]) if neighbour else set()
    declared = any(inside for _, inside in lines)
    return " ".join(x for i, (x, inside) in enumerate(lines) if (inside if declared else i not in shared))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages in URL order -> their text.

    A page's neighbour is the last one before it with other lines. The first
    pages of a host, while all have the same lines, wait for the one after them.
    """
    host, lines, other, waiting = None, [], None, []

    def out(pages):
        ids, urls, found = zip(*pages)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(found, pa.string())], names=["page_id", "url", "text"])

    def settled(neighbour):
        text = main_text(lines, neighbour) if waiting else ""
        for low in range(0, len(waiting), 1000):
            yield out([(*page, text) for page in waiting[low : low + 1000]])
        waiting.clear()

    for batch in batches:
        done = []
        for page, url, html, own_host in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "host"))):
            own = page_lines(html)
            if not own_host or own_host != host:
                yield from settled(None)
                other = None
            elif own != lines:
                yield from settled(own)
                other = lines
            host, lines = own_host, own
            if other is None:
                waiting.append((page, url))
            else:
                done.append((page, url, main_text(own, other)))
        if done:
            yield out(done)
    yield from settled(None)


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page (page_id, url, html); blocks are joined by one space.

    Pages are dealt out in ranges of host and path, so a large host is spread
    over many tasks. Missing or empty pages have an empty text. Pages without
    a URL, and pages whose range has only copies of them on their host, are read
    without a neighbour and keep their frame.
    """
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^\w+://[^/?#]*([^?#]*)", 1)
    placed = pages.select("page_id", "url", "html", F.coalesce(host, F.lit("")).alias("host"), path.alias("path"))
    ordered = placed.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")
    return ordered.mapInArrow(_extract, "page_id long, url string, text string")


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every landed page and its length."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
