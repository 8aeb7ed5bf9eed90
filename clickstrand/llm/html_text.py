"""Main text of web pages by composite text density.

Every element of the page tree gets a density: its characters per tag, adjusted
by how many of them are link text. The densities of an element's children are
summed, and the element with the largest sum below the body holds the article.
The smallest density on the way from the body to it is the threshold for what else
around it belongs to the article. Parts whose name says "menu", "advert" or "comment"
stay out; within the article nothing else is left out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstrand.sources.tables import table_path

#: Elements without content.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose text is never part of an article.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "nav", "footer", "aside", "form", "button",
          "select", "textarea", "iframe", "svg", "canvas", "object", "dialog", "menu"}
#: Elements that flow within a block; all others begin and end one.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: A new start tag of the key closes an open element of the values.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}, "thead": {"tr"}, "tbody": {"thead", "tr"}, "tfoot": {"tbody", "tr"}}
#: Implied closing doesn't reach beyond these.
SCOPES = {"ul", "ol", "dl", "table", "body", "article", "section", "div", "main"}
#: Elements that can hold an article.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center", "figure", "details"}
#: Headings keep their text even if their class says "header".
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Words in an element's class, id or role that mark something beside the article.
BESIDE = re.compile(
    r"(?:^|\s|(?<!\bhas)(?<!\bwith)(?<!\bwithout)(?<!\bno)[-_])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menus?|breadcrumbs?|masthead|footer|sidebar|side|aside|widgets?|"
    r"related|recommend\w*|comments?|disqus|replies|respond|share|sharing|social|cookies?|consent|notices?|popup|modal|overlay|newsletter|subscribe|"
    r"login|signup|search|pagination|pager|toolbar|complementary|contentinfo|alert\w*|dialog)(?:$|[-_\s])", re.IGNORECASE)
#: The same for headers: that of the page stays out, the article's own is part of it.
HEADER = re.compile(r"(?:^|[-_\s])header(?:$|[-_\s])", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


class Element:
    __slots__ = ("tag", "parent", "children", "beside", "header", "chars", "tags", "link_chars", "link_tags", "density", "total", "prose")

    def __init__(self, tag: str, parent: Element | None, beside: bool = False, header: bool = False):
        self.tag, self.parent, self.beside, self.header = tag, parent, beside, header
        self.children: list[Element | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.prose = False  # holds a paragraph that isn't mostly links


class _Tree(HTMLParser):
    """Builds the element tree; forgives tags that were never closed."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", None)
        self.open = [self.root]  # from the root to the element that is being filled
        self.places: dict[str, list[int]] = {"html": [0]}  # of each tag's open elements

    @property
    def at(self) -> Element:
        return self.open[-1]

    def _close(self, tags: set[str], scopes: set[str]) -> None:
        """Close the innermost open element of ``tags`` and all within it, unless one of ``scopes`` lies in between."""
        if self.open[-1].tag in tags and len(self.open) > 1:
            self.places[self.open.pop().tag].pop()
            return
        place = max([self.places[t][-1] for t in tags if self.places.get(t)], default=0)
        if place and place > max([self.places[t][-1] for t in scopes if self.places.get(t)], default=0):
            for node in self.open[place:]:
                self.places[node.tag].pop()
            del self.open[place:]

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body") and self.at.tag == tag:
            return
        if tag not in INLINE and tag not in VOID:
            self._close({"p"}, SCOPES | {"td", "th", "li", "button"})
            for closed in CLOSES.get(tag, ()):
                self._close({closed}, SCOPES - {tag})
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") or (k == "style" and v and re.search(r"display\s*:\s*none", v))
                     for k, v in attrs)
        named = tag not in ("html", "body", "article", "main")
        node = Element(tag, self.at, tag in HIDDEN or hidden or (named and bool(BESIDE.search(names))),
                       tag == "header" or (named and tag not in HEADINGS and bool(HEADER.search(names))))
        self.at.children.append(node)
        if tag not in VOID:
            self.places.setdefault(tag, []).append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._close({tag}, set() if tag in SCOPES else SCOPES - {tag})

    def handle_data(self, data):
        self.at.children.append(data)

    def parse_html_declaration(self, i):
        try:
            return super().parse_html_declaration(i)
        except AssertionError:  # a marked section of no known kind, which browsers take for a comment
            return self.parse_bogus_comment(i)


def _nodes(root: Element) -> list[Element]:
    """All elements, parents before children."""
    out = [root]
    for node in out:
        out.extend(x for x in node.children if isinstance(x, Element))
    return out


def _measure(nodes: list[Element]) -> None:
    """Characters, tags, densities and density sums of all elements."""
    for node in reversed(nodes):
        if node.beside:
            continue
        for x in node.children:
            if isinstance(x, str):
                node.chars += len(_SPACE.sub("", x))
            elif not x.beside and not x.header:
                node.chars += x.chars
                node.tags += 1 + x.tags
                node.link_chars += x.link_chars
                node.link_tags += x.link_tags
                node.prose |= x.prose
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        node.prose |= node.tag == "p" and node.link_chars * 2 < node.chars
    body = nodes[0]
    share = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        if node.beside or not node.chars:
            continue
        linked, plain = max(1, node.link_chars), max(1, node.chars - node.link_chars)
        tags, link_tags = max(1, node.tags), max(1, node.link_tags)
        base = math.log(node.chars / plain * linked + share * node.chars + math.e)
        node.density = node.chars / tags * max(0.0, math.log(max(1.0, node.chars / linked * tags / link_tags), base))
        node.total = sum(x.density for x in node.children if isinstance(x, Element) and not x.header)


def _inside_beside(nodes: list[Element]) -> set[Element]:
    """Elements inside of one that is beside the article. One that holds the main
    element or the first headline is around the article, whatever its name says."""
    around = set()
    for node in [*(x for x in nodes if x.tag == "main"), *[x for x in nodes if x.tag == "h1"][:1]]:
        while node is not None:
            around.add(node)
            node = node.parent
    inside = set()
    for node in nodes[1:]:
        if node.header or node.parent in inside or (node.parent.beside and node.parent not in around):
            inside.add(node)
    return inside


def _blocks(article: Element, threshold: float) -> Iterator[str | None]:
    """Text of the article in page order; None where a block begins or ends."""
    whole_page = article.tag in ("html", "body")

    def belongs(x: Element) -> bool:
        mostly_links = x.link_chars * 2 > x.chars
        if x.beside or (x.header and (whole_page or mostly_links)):
            return False
        return not (threshold and mostly_links and x.tag in CONTAINERS and x.density < threshold)

    stack: list[Element | str | None] = [article]
    while stack:
        x = stack.pop()
        if x is None or isinstance(x, str):
            yield x
        elif x.tag == "br":
            yield " "
        elif x is article or belongs(x):
            edge = [] if x.tag in INLINE else [None]
            stack.extend([*edge, *reversed(x.children), *edge])


def _whole_article(node: Element) -> tuple[Element, float]:
    """The article that ``node`` is a part of: the enclosing article element, or
    else what holds it and the parts beside it that have paragraphs or are as dense as
    the threshold. Also that threshold if such parts were added, otherwise 0."""
    above = node
    while above is not None and above.tag not in ("article", "main"):
        above = above.parent
    if above is not None:
        return above, 0.0
    threshold, above = node.density, node
    while above.parent is not None and above.tag != "body":
        above = above.parent
        threshold = min(threshold, above.density)
    whole = node
    while whole.tag != "body" and whole.parent is not None and any(
            x is not whole and isinstance(x, Element) and x.tag in CONTAINERS and not x.beside and not x.header
            and (x.prose or (x.density >= threshold and x.link_chars * 2 < x.chars)) for x in whole.parent.children):
        whole = whole.parent
    return whole, threshold if whole is not node or whole.tag == "body" else 0.0


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order, joined by an empty line.

    White space inside a block becomes one space. A page without markup is one
    block; a null or empty page, or one without any text, gives an empty text.
    """
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    nodes = _nodes(tree.root)
    _measure(nodes)
    inside = _inside_beside(nodes)
    containers = [x for x in reversed(nodes) if x.tag in CONTAINERS and not x.beside]
    best = max((x for x in containers if x not in inside), key=lambda x: x.total)
    if not best.total:  # as when a form is around the whole page
        best = max(containers, key=lambda x: x.total)
    if not best.total:
        best = tree.root
    blocks, part = [], []
    for x in [*_blocks(*_whole_article(best)), None]:
        if x is not None:
            part.append(x)
        elif part:
            blocks.append(_SPACE.sub(" ", "".join(part)).strip())
            part = []
    return "\n\n".join(x for x in blocks if x)


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``html_col`` replaced by the page's main text in ``text_col``, which takes
    the place of an older column of that name. Other columns and the number of rows
    stay as they are, repeated rows and empty tables included."""
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    rows = pages.select(*[F.col(f"`{c}`") for c in kept], F.col(html_col).cast("string").alias(text_col))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=batch.schema.names)
    return rows.mapInArrow(extract, rows.schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
