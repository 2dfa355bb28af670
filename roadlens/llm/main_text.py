"""Main text of web pages by tree scoring.

Each block of text passes points for its length and commas to the elements around it, less with
each level. An element's points are then discounted by the share of its text that is link text.
The best element is the article, or the article or main element around it if the page has one.
Headings beside it and neighbours that score well on their own are kept with it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
# Elements without text for readers.
SILENT = frozenset("annotation applet audio button canvas datalist embed head iframe noscript object script select style svg template textarea title video".split())
# Elements that hold what surrounds an article.
AROUND = frozenset("aside dialog fieldset footer form menu nav".split())
# Words in a class, id or role that name the same.
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|menu|masthead|modal|nav\w*|newsletter|notice|"
    r"pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
# Those for readers' comments, which can outgrow the article.
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.I)
# Class names that only tell what a page has around its article.
_STATES = re.compile(r"(?<!\S)(?:has|with|no|is)-\S+|\S+-(?:open|closed|enabled|disabled)(?!\S)", re.I)
_CLOSED_BY_NEXT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
_LISTS = frozenset(["ul", "ol", "dl", "table", "menu"])
LEVELS = 3
# Elements whose content is text up to their end tag, so that a comment can't start in them.
RAW = frozenset("iframe noscript textarea title".split())
_COMMENT = re.compile(r"<!--(?:-?>|.*?--(?:!|\s*)>)", re.S)


class Element:
    __slots__ = ("around", "chars", "inside", "links", "mark", "parent", "parts", "points", "tag")

    def __init__(self, tag: str, parent: Element | None, mark: str = ""):
        self.tag, self.parent, self.mark = tag, parent, mark
        self.points, self.chars, self.links, self.parts = 0.0, 0, 0, 0
        self.around = self.inside = False

    def score(self) -> float:
        return self.points * (1 - self.links / self.chars) if self.chars else 0.0


class PageReader(HTMLParser):
    """Reads a page into blocks of text, each with the element that holds it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = Element("", None)
        self.elements, self.open = [self.at], Counter()
        self.blocks: list[tuple[str, int, Element]] = []
        self.text: list[str] = []
        self.linked, self.in_link, self.silent = 0, False, []

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, min(self.linked, len(text)), self.at))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if self.silent or tag in SILENT:
            if tag not in ("embed",) and (not self.silent or tag == self.silent[-1]):
                self.silent.append(tag)
        elif tag in BLOCKS:
            self.end_block()
            self.in_link = False
            self._close_open(tag)
            if tag != "hr":
                self.at = Element(tag, self.at, self._mark(tag, attrs))
                self.elements.append(self.at)
                self.open[tag] += 1
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.text.append(" ")

    def handle_startendtag(self, tag, attrs):
        if tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def _mark(self, tag: str, attrs: list[tuple[str, str | None]]) -> str:
        """Why an element should lie around the article: by its tag, its name or as the place of comments."""
        if tag in AROUND or tag == "header" and not self.open["article"]:
            return "name" if tag in ("form", "fieldset") else "tag"
        names = " ".join(_STATES.sub("", v) for k, v in attrs if k in ("class", "id", "role") and v)
        if tag in ("html", "body", "main", "article") or not AROUND_NAMES.search(names):
            return ""
        return "comments" if COMMENT_NAMES.search(names) else "name"

    def _leave(self, node: Element) -> None:
        """Close all elements up to and including ``node``."""
        end = node.parent
        while self.at is not end:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def _close_open(self, tag: str) -> None:
        """A new block ends an open paragraph, and a list item or cell the one before it."""
        if self.at.tag == "p":
            self._leave(self.at)
        node = self.at
        while tag in _CLOSED_BY_NEXT and node is not None and node.tag not in _LISTS:
            if tag in _CLOSED_BY_NEXT.get(node.tag, ()):
                self._leave(node)
                break
            node = node.parent

    def handle_endtag(self, tag):
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.pop()
            elif tag == "head":
                self.silent.clear()
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCKS and self.open[tag]:
            self.end_block()
            node = self.at
            while node.tag != tag:
                node = node.parent
            self._leave(node)

    def handle_data(self, data):
        if not self.silent:
            self.text.append(data)
            if self.in_link:
                self.linked += len(data.strip())

    def parse_comment(self, i, report=1):
        """A comment without an end takes the rest of the page, or of an element that can't hold comments."""
        closed = _COMMENT.match(self.rawdata, i)
        if self.silent and self.silent[-1] in RAW:
            end = re.compile(f"</{self.silent[-1]}", re.I).search(self.rawdata, i)
            if end and not (closed and closed.end() <= end.start()):
                return end.start()
        return closed.end() if closed else len(self.rawdata)

    def parse_marked_section(self, i, report=0):
        return self.parse_bogus_comment(i)


def _whole(best: Element) -> Element:
    """The outermost article element around ``best``, else the main element, else itself."""
    found, node = {}, best
    while node is not None:
        found[node.tag], node = node, node.parent
    return found.get("article") or found.get("main") or best


def _is_heading(node: Element) -> bool:
    return node.tag[:1] == "h" and node.tag[1:].isdigit()


def _heads(node: Element, top: Element) -> bool:
    """Whether ``node`` is a heading beside ``top``, alone or in wrappers that hold nothing else."""
    if not _is_heading(node):
        return False
    chars = node.chars
    while node.parent is not None and node.parent is not top.parent and node.parent.chars == chars:
        node = node.parent
    return node.parent is top.parent


def _sum_up(elements: list[Element]) -> None:
    """Add sizes up from the leaves to the page; elements come after those that hold them."""
    for node in reversed(elements[1:]):
        node.parts += node.tag in ("article", "main")
        up = node.parent
        up.chars, up.links, up.parts = up.chars + node.chars, up.links + node.links, up.parts + node.parts


def _find_surroundings(elements: list[Element]) -> None:
    """Mark what lies around the article, unless a name was given to an element around the whole page.

    Such a wrapper holds nine tenths of the text, or more than half of it with every article.
    What is named for comments must hold both.
    """
    page = elements[0]
    for node in elements[1:]:
        most, every = 10 * node.chars >= 9 * page.chars, 2 * node.chars > page.chars and node.parts == page.parts > 0
        wraps = most and every if node.mark == "comments" else most or every
        node.around = node.parent.around or node.mark == "tag" or node.mark != "" and not wraps


def main_text(html: str | None) -> str:
    """The article's blocks in page order, two line feeds apart; empty if the page has none."""
    reader = PageReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    elements = reader.elements
    for text, linked, node in reader.blocks:
        node.chars, node.links = node.chars + len(text), node.links + linked
    _sum_up(elements)
    _find_surroundings(elements)
    blocks = [b for b in reader.blocks if not b[2].around]
    for node in elements:
        node.chars = node.links = 0
    scored: dict[Element, None] = {}
    for text, linked, node in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        node.chars, node.links = node.chars + len(text), node.links + linked
        holder = node.parent if node.tag == "p" or _is_heading(node) else node
        for level in range(1, LEVELS + 1):
            if holder is not None:
                holder.points += points / level
                scored[holder] = None
                holder = holder.parent
    if not scored:
        return ""
    _sum_up(elements)
    best = max(scored, key=Element.score)
    top = _whole(best)
    kept = {n for n in scored if n.parent in (best.parent, top.parent) and n is not best and n.score() >= max(3, best.score() / 5)}
    # A container keeps all that isn't marked. A page without one has its menus beside the text.
    whole = top if top.tag in ("article", "main") else best if best.tag not in ("", "html", "body") else None
    for node in elements:
        node.inside = node is whole or node.parent is not None and node.parent.inside
        if node is best or node.parent in kept:
            kept.add(node)

    def stays(text: str, linked: int, node: Element) -> bool:
        if node.inside or _heads(node, top):
            return True
        if node in kept:
            return 2 * linked <= len(text)
        # A paragraph beside the article, not in an element of its own.
        return node.tag == "p" and node.parent is top.parent and 4 * linked < len(text)

    return "\n\n".join(text for text, linked, node in blocks if stays(text, linked, node))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the article of every page: page_id, url, text and n_chars.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and markup are
    left out, and white space inside a block becomes one space. Pages that are null, empty or
    without text give an empty text. Repeated pages are read apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return rows.mapInArrow(run, f"page_id {kind}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
