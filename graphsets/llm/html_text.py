"""Extracting the main text of web pages by composite text density.

For each node of the page, characters per tag are adjusted for how much of the text is links. A
node's density sum is the sum over its children. The subtree with the greatest density sum holds
most of the main text; the lowest density on the path from the body to it is the threshold that a
node needs to count as text. In every branch that reaches it, the subtree with the greatest density
sum belongs to the main text (Sun, Song and Liao, "DOM based content extraction via text density",
2011).
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.llm.common import read_table

#: Elements that never hold the main text.
DROPPED = frozenset(
    "script style head nav header footer aside button select option textarea noscript template iframe object svg"
    " canvas audio video dialog menu".split()
)
#: What may stand before and after the word in a class name: "site-footer", "comment-list", but not "has-sidebar".
_NAME = (
    r"(?:^|\s)(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|user|reader|cookie|social)[_-]+)*"
    r"(?:%s)(?:[_-]+(?:area|bar|block|box|body|buttons?|container|content|form|inner|items?|links?|list|menu|nav|section"
    r"|slot|thread|wrap|wrapper|\d+))*(?=$|\s)"
)
#: Class names, ids and roles of readers' comments.
COMMENTS = re.compile(_NAME % r"comments?|commentlist|disqus|replies|respond", re.IGNORECASE)
#: Those of page furniture.
FURNITURE = re.compile(
    _NAME % r"ads?|advert\w*|banner|breadcrumbs?|cookies?|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter"
    r"|notices?|pager|popup|promo\w*|related|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget|complementary"
    r"|contentinfo|search",
    re.IGNORECASE,
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr"
    " main menu nav ol p pre section table ul".split()
)
_SAME_LEVEL = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("body article aside div section main table td th ul ol dl blockquote figure form".split())


class Node:
    """An element with its children, which are nodes and strings."""

    __slots__ = ("tag", "parent", "children", "dropped", "marked", "chars", "tags", "link_chars", "link_tags", "density", "total", "peak")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False, marked: bool = False):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.marked = marked  # dropped as well, unless it holds the page's article
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0
        self.peak = self  # the node with the greatest total in this subtree


class _Tree(HTMLParser):
    """Builds the tree, closing elements that the page leaves open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("html", None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in _CLOSES_P:
            self._close({"p"})
        elif tag in _SAME_LEVEL:
            self._close(_SAME_LEVEL[tag])
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        named = bool(names) and tag != "article" and tag not in HEADINGS
        dropped = tag in DROPPED or named and bool(COMMENTS.search(names))
        child = Node(tag, self.node, dropped, tag == "form" or named and bool(FURNITURE.search(names)))
        self.node.children.append(child)
        if tag not in VOID:
            self.node = child

    def handle_endtag(self, tag: str) -> None:
        node = self.node
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            self.node = node.parent

    def handle_data(self, data: str) -> None:
        self.node.children.append(data)

    def _close(self, tags: set[str]) -> None:
        """Close the nearest open element of ``tags``, unless another block was opened in it."""
        node = self.node
        while node.parent and node.tag not in tags:
            if node.tag in _SCOPES:
                return
            node = node.parent
        if node.parent:
            self.node = node.parent


def _drop_marked(root: Node) -> None:
    """Drop marked elements, except those around the longest article or more than half of the text."""
    found, left = [], [root]
    while left:
        node = left.pop()
        found.append(node)
        left.extend(child for child in node.children if isinstance(child, Node) and not child.dropped)
    if not any(node.marked for node in found):
        return
    sizes: dict[Node, int] = {}
    for node in reversed(found):
        sizes[node] = sum(len(child.strip()) if isinstance(child, str) else sizes.get(child, 0) for child in node.children)
    node = max((node for node in found if node.tag in ("article", "main")), key=sizes.__getitem__, default=None)
    around = set()
    while node:
        around.add(node)
        node = node.parent
    for node in found:
        node.dropped = node.marked and node not in around and 2 * sizes[node] <= sizes[root]


def _wrap_text(node: Node) -> None:
    """Put text that stands beside blocks into blocks of its own, so that it is measured like them."""
    if all(isinstance(child, str) or child.tag in INLINE or child.tag in VOID for child in node.children):
        return
    children: list[Node | str] = []
    run: Node | None = None
    for child in node.children:
        if isinstance(child, Node) and child.tag not in INLINE and child.tag not in VOID:
            run = None
        elif run or isinstance(child, Node) or child.strip():
            if not run:
                run = Node("p", node)
                children.append(run)
            run.children.append(child)
            if isinstance(child, Node):
                child.parent = run
            continue
        children.append(child)
    node.children = children


def _nodes(root: Node) -> list[Node]:
    """All nodes that may hold text, parents first."""
    found, left = [], [root]
    while left:
        node = left.pop()
        _wrap_text(node)
        found.append(node)
        left.extend(child for child in node.children if isinstance(child, Node) and not child.dropped)
    return found


def _measure(nodes: list[Node]) -> None:
    """Set the density of every node and the sum over its children."""
    for node in reversed(nodes):
        node.chars += sum(len(child.strip()) for child in node.children if isinstance(child, str))
        if node.tag == "a":
            node.link_chars = node.chars
        if parent := node.parent:
            parent.chars += node.chars
            parent.tags += node.tags + 1
            parent.link_chars += node.link_chars
            parent.link_tags += node.link_tags + (node.tag == "a")
    body = nodes[0]
    links = body.link_chars / max(1, body.chars)
    for node in reversed(nodes):
        if node.chars:
            tags, own_links = max(1, node.tags), max(1, node.link_chars)
            plain = max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + links * node.chars + math.e)
            ratio = node.chars / own_links * tags / max(1, node.link_tags)
            node.density = node.chars / tags * math.log(max(ratio, 1.0)) / math.log(max(base, math.e))
        if node.parent:
            node.parent.total += node.density
    for node in reversed(nodes):
        if node.total >= node.peak.total:
            node.peak = node
        if node.parent and node.peak.total > node.parent.peak.total:
            node.parent.peak = node.peak


def _dense_parts(body: Node, threshold: float) -> list[Node]:
    """The subtrees that hold the main text, in page order, with the headings right before them."""
    chosen, around, left = set(), set(), [body]
    while left:
        node = left.pop()
        if node in chosen or node.density < threshold or not node.chars:
            continue
        chosen.add(node.peak)
        above = node.peak.parent
        while above and above not in around:
            around.add(above)
            above = above.parent
        if node.peak is not node:
            left.extend(child for child in node.children if isinstance(child, Node) and not child.dropped)
    parts, left = [], [body]
    while left:
        node = left.pop()
        if node in chosen:
            parts.append(node)
        elif node in around:
            below = [child for child in node.children if isinstance(child, Node) and not child.dropped]
            for child, following in zip(below[-2::-1], below[:0:-1]):
                if child.tag in HEADINGS and (following in chosen or following in around):
                    chosen.add(child)
            left.extend(reversed(below))
    return parts


def _blocks(top: Node) -> list[str]:
    """The texts of the blocks below ``top``."""
    blocks: list[list[str]] = [[]]
    left: list[Node | str | None] = [top]
    while left:
        item = left.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            blocks[-1].append(item)
        elif not item.dropped:
            block = item.tag not in INLINE
            if block:
                left.append(None)
            left.extend(reversed(item.children))
            if block:
                left.append(None)
    return [text for parts in blocks if (text := " ".join("".join(parts).split()))]


def main_text(html: str) -> str:
    """The main text of a page: its blocks in page order, joined by single spaces."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _drop_marked(tree.root)
    nodes = _nodes(tree.root)
    _measure(nodes)
    path = [tree.root.peak]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    # Where the page marks its article, that is the main text.
    top = next((node for node in reversed(path) if node.tag in ("article", "main")), None)
    parts = [top] if top else _dense_parts(tree.root, threshold)
    return " ".join(text for part in parts for text in _blocks(part))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points.

    Menus, page headers and footers, sidebars, notices, adverts, forms, scripts and readers'
    comments are left out. A form or an element named like furniture stays if it holds the page's
    article or most of its text. A null or empty page has an empty text. Columns of those names are
    replaced; every row is read by itself.
    """

    @F.arrow_udf("string")
    def text(column: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in column], pa.string())

    return pages.withColumn("text", text(F.col(html))).withColumn("n_chars", F.char_length("text").cast("long"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")
