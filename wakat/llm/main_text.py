"""Extract the main text of web pages by composite text density.

A page is parsed into a tree.  Parts that are marked as lying around an article, like
menus and comments, are left out, unless they wrap all of the page.  Each node's density
is its characters per tag, lowered where much of its text is in links.  The subtree whose
children have the largest sum of densities is the heart of the article.  What stands beside
the way from it up to the body belongs to the article too, however short, except for lists
of links that are thinner than the thinnest node on that way: unmarked menus.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
#: Elements whose content is not markup, and whose text nobody reads.
_RAW = frozenset("script style textarea title noscript iframe template svg xmp".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i img ins kbd label mark q s samp small span strong "
                    "sub sup time tt u var wbr".split())
#: Parts of a page around its article.
_ASIDE = frozenset("nav footer header aside form menu dialog button select head".split())
#: Those of them, by element and by name, that may be wrapped around a whole page.
_WRAPPERS = frozenset({"form", "header"})
_WRAPPER_NAMES = re.compile(r"search|header|masthead|banner|modal|popup|notices?|promo", re.I)
#: Whole class names, ids and roles of such parts.
_ASIDE_NAMES = re.compile(
    r"ads?|advert\w*|sponsor(?:s|ed)?|promo(?:s|tions?)?|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|"
    r"nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|header|masthead|comments?|disqus|replies|related|share|sharing|"
    r"social|complementary|contentinfo|search|"
    r"(?:site|main|global|top|left|right|primary|secondary)[-_](?:nav\w*|menu|sidebar|header|footer|banner)|"
    r"(?:comments?|related|share|social|cookie|search|newsletter)[-_](?:area|list|section|box|bar|posts?|articles?|links|buttons?|"
    r"banner|consent|notice|form)", re.I)
_NAMES = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: An element that ends an open one when it begins.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}, "p": {"p"}}


@dataclass
class Node:
    tag: str
    parent: "Node | None" = None
    #: Text and child nodes in order.
    parts: list = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    tags: int = 0
    #: Marked as a part around the article.
    aside: bool = False
    #: Such a part that may still be wrapped around the page.
    wraps: bool = False
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def children(self) -> Iterator["Node"]:
        return (x for x in self.parts if isinstance(x, Node))


def parse(page: str) -> Node:
    """The page's tree without scripts, styles and the parts around an article.
    Open elements end where their parent ends."""
    root = _tree(page)
    _drop_asides(root)
    return root


def _tree(page: str) -> Node:
    root = node = Node("body")
    at, closes = 0, ""
    for m in _MARKUP.finditer(page):
        if closes:
            if m[1] and m[2].lower() == closes:
                closes, at = "", m.end()
            continue
        if m.start() < at:
            continue
        if m.start() > at:
            node.parts.append(html.unescape(page[at:m.start()]))
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if m[1]:
            up = node
            while up is not root and up.tag != tag:
                up = up.parent
            if up is not root:
                node = up.parent
            continue
        if tag in _RAW:
            closes = tag
            continue
        ends = _ENDS.get(tag) or (set() if tag in _INLINE or tag in _VOID else {"p"})
        up = node
        while up is not root and up.tag not in ends and (up.tag in _INLINE or up.tag == "p"):
            up = up.parent
        if up.tag in ends:
            node = up.parent
        new = Node(tag, node)
        node.parts.append(new)
        if tag not in _VOID and not m[3].endswith("/"):
            node = new
            # In an article, a header holds its headline.
            names = [n for n in _names(m[3]) if _ASIDE_NAMES.fullmatch(n)]
            new.aside = bool(names) or tag in _ASIDE and not (tag == "header" and _within(new, "article"))
            new.wraps = new.aside and (tag in _WRAPPERS or tag not in _ASIDE) and all(map(_WRAPPER_NAMES.fullmatch, names))
    if at < len(page) and not closes:
        node.parts.append(html.unescape(page[at:]))
    return root


def _names(attributes: str) -> list[str]:
    return [name for m in _NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split()]


def _drop_asides(root: Node) -> None:
    """Take out the parts around an article.  What holds the page's largest article element
    stays.  So does a part that may wrap a page, if there is no text outside such parts; the
    parts within it are judged by themselves."""
    nodes = _walk(root)
    if not any(x.aside for x in nodes):
        return
    for node in reversed(nodes):
        node.chars = sum(len(x.strip()) if isinstance(x, str) else x.chars for x in node.parts)
    node = max((x for x in nodes if x.tag in ("article", "main") and not x.aside), key=lambda x: x.chars, default=None)
    while node:
        node.aside, node = False, node.parent
    while True:
        marked = _drop_marked(root)
        wrapper = max((x for x in marked if x.wraps), key=lambda x: x.chars, default=None)
        if wrapper is None or any(isinstance(x, str) and x.strip() for node in _walk(root) for x in node.parts):
            return
        wrapper.aside = False
        wrapper.parent.parts.append(wrapper)


def _drop_marked(root: Node) -> list[Node]:
    """Take out the outermost marked parts, and return them."""
    dropped, found = [], [root]
    for node in found:
        dropped.extend(x for x in node.children if x.aside)
        node.parts = [x for x in node.parts if isinstance(x, str) or not x.aside]
        found.extend(node.children)
    return dropped


def _within(node: Node, tag: str) -> bool:
    while node and node.tag != tag:
        node = node.parent
    return node is not None


def _walk(root: Node) -> list[Node]:
    """All nodes, parents first."""
    found = [root]
    for node in found:
        found.extend(node.children)
    return found


def measure(root: Node) -> list[Node]:
    """Fill in densities and their sums."""
    nodes = _walk(root)
    for node in reversed(nodes):
        node.chars = sum(len(x.strip()) if isinstance(x, str) else x.chars for x in node.parts)
        node.link_chars = node.chars if node.tag == "a" else sum(x.link_chars for x in node.children)
        node.links = (node.tag == "a") + sum(x.links for x in node.children)
        node.tags = sum(1 + x.tags for x in node.children)
    share = root.link_chars / max(root.chars, 1)
    for node in reversed(nodes):
        plain = node.chars - node.link_chars
        if node.chars:
            base = math.log(node.chars * node.link_chars / max(plain, 1) + share * node.chars + math.e)
            tags = max(node.tags, 1)
            links = (node.chars / max(node.link_chars, 1)) * (tags / max(sum(x.tag == "a" for x in node.children), 1))
            node.density = node.chars / tags * math.log(max(links, 1) + 1) / math.log(base + 1)
        node.density_sum = sum(x.density for x in node.children)
    return nodes


def article(root: Node) -> Node:
    """The page without the unmarked menus beside the way from the subtree with the largest
    sum of densities to the body: parts with most of their text in links that are thinner
    than the thinnest node on that way."""
    path = [max(measure(root), key=lambda x: x.density_sum)]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(x.density for x in path)
    for inner, outer in zip(path, path[1:]):
        outer.parts = [x for x in outer.parts if isinstance(x, str) or x is inner or x.links < 2 or x.link_chars * 2 < x.chars or x.density >= threshold]
    return root


def blocks(node: Node) -> list[str]:
    """Text between the borders of block elements, with single spaces."""
    found: list[list[str]] = [[]]
    stack: list = [node]
    while stack:
        x = stack.pop()
        if x is None:
            found.append([])
        elif isinstance(x, str):
            found[-1].append(x)
        elif x.tag == "br":
            found[-1].append(" ")
        elif x.tag in _INLINE:
            stack.extend(reversed(x.parts))
        else:
            stack.extend([None, *reversed(x.parts), None])
    return [text for text in (" ".join("".join(b).split()) for b in found) if text]


def main_text(page: str | None) -> str:
    return "\n".join(blocks(article(parse(page)))) if page else ""


@F.pandas_udf(StringType())
def extract(pages: pd.Series) -> pd.Series:
    """The main text of HTML pages: one line per block, empty without any."""
    return pages.map(main_text, na_action=None)


def page_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", extract("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))
