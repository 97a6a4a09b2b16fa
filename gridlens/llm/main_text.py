"""Main text of web pages by composite text density.

Every node of a page gets a density: its characters per tag, lowered where many
of them belong to links.  The node whose children have the largest sum of
densities marks the content.  If it lies in an article element, that is the
text.  Otherwise the lowest density on its way up to the body is the threshold
for everything beside that way: blocks that reach it belong to the text too.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data dfn del em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that a start tag of the same set closes when it is still open.
_CLOSES = {**{tag: {tag} for tag in ("li", "option", "tr")}, **dict.fromkeys(("dt", "dd"), {"dt", "dd"}), **dict.fromkeys(("td", "th"), {"td", "th"})}
_SCOPES = frozenset("html body ul ol dl table article section main div td th blockquote".split())
# Parts of a page beside its article, by element and by word in class, id or role.
_ASIDE_TAGS = frozenset("head nav footer aside form button dialog menu".split())
_ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog disqus "
    "footer form login masthead menu modal nav navbar navigation newsletter notice notices notification pagination popup promo recommended related search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
_ROOTS = frozenset(("html", "body", "main", "article"))
# Running text, kept beside the densest node however short it is, unless it is made of links.
_TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
NO, YES, BY_NAME = 0, 1, 2  # whether an element stands beside the article; the last only by its class, id or role


class Node:
    __slots__ = ("tag", "parent", "content", "beside", "aside", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, beside: int = NO):
        self.tag, self.parent, self.beside, self.aside = tag, parent, beside, False
        self.content: list[Node | str] = []


def _beside(tag: str, attributes: str, parent: Node) -> int:
    """Whether an element is not part of the article."""
    if tag in _ROOTS:
        return NO
    if tag in _ASIDE_TAGS:
        return YES
    if tag == "header":
        while parent and parent.tag != "article":
            parent = parent.parent
        return YES if parent is None else NO
    for name, value in _NAMES.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and "display:none" in value.replace(" ", ""):
            return YES
        if name in ("class", "id", "role") and not _ASIDE_WORDS.isdisjoint(re.split(r"[^a-z]+", value)):
            return BY_NAME
    return NO


def parse(page: str) -> tuple[Node, list[Node]]:
    """The page's tree and all its nodes, parents before children."""
    root = here = Node("html", None)
    nodes, at = [root], 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            here.content.append(page[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            node = here
            while node and node.tag != tag:
                node = node.parent
            if node and node.parent:
                here = node.parent
            continue
        if tag not in _INLINE or tag in _CLOSES:
            closes, node = _CLOSES.get(tag, {"p"}), here
            while node and node.tag not in closes and node.tag not in _SCOPES:
                node = node.parent
            if node and node.parent and node.tag in closes:
                here = node.parent
        node = Node(tag, here, _beside(tag, m[4], here))
        here.content.append(node)
        nodes.append(node)
        if tag not in _VOID and not m[4].endswith("/"):
            here = node
    if at < len(page):
        here.content.append(page[at:])
    return root, nodes


def _way_up(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _set_aside(nodes: list[Node]) -> None:
    """Mark what stands beside the article.

    A name such as "has-sidebar" may belong to an element around the whole
    page.  One that holds the main element, the longest article or most of the
    text is not set aside for its name.
    """
    for node in nodes:
        node.aside = node.beside == YES or node.parent is not None and node.parent.aside
    if not any(node.beside == BY_NAME for node in nodes):
        return
    _count(nodes)
    inner = [node for node in nodes if not node.aside]
    anchors = [node for node in inner if node.tag == "main"]
    anchors += sorted((node for node in inner if node.tag == "article"), key=lambda node: node.chars)[-1:]
    around = {node for anchor in anchors for node in _way_up(anchor)}
    if not anchors:
        title = next((node for node in inner if node.tag == "h1"), None)
        around = {node for node in (_way_up(title) if title else inner) if 2 * node.chars > nodes[0].chars}
    for node in nodes:
        by_name = node.beside == BY_NAME and node not in around
        node.aside = node.beside == YES or by_name or node.parent is not None and node.parent.aside


def _count(nodes: list[Node]) -> None:
    for node in reversed(nodes):
        node.chars = node.tags = node.link_chars = node.link_tags = 0
        for part in node.content:
            if isinstance(part, str):
                node.chars += len(part.strip())
            elif not part.aside:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags + (part.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars


def _measure(nodes: list[Node]) -> None:
    _count(nodes)
    body = next((n for n in nodes if n.tag == "body"), nodes[0])
    link_share = body.link_chars / max(body.chars, 1)
    for node in nodes:
        plain = max(node.chars - node.link_chars, 1)
        base = math.log(node.chars * node.link_chars / plain + link_share * node.chars + math.e)
        ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
        node.density = node.chars / max(node.tags, 1) * math.log(max(ratio, 1)) / base if node.chars else 0.0
    for node in nodes:
        node.total = sum(part.density for part in node.content if not isinstance(part, str) and not part.aside)


def _content(nodes: list[Node]) -> Node:
    """The element that holds the text; what does not belong to it inside is set aside."""
    _set_aside(nodes)
    _measure(nodes)
    inner = [n for n in nodes if not n.aside]
    best = max(inner, key=lambda n: (n.total, n.density), default=nodes[0])
    path = list(_way_up(best))
    if article := next((node for node in path if node.tag == "article"), None):
        return article
    top = next((i for i, node in enumerate(path) if node.tag == "body"), len(path) - 1)
    threshold = min(node.density for node in path[: top + 1])
    on_path = set(path)
    for node in path[: top + 1]:
        for part in node.content:
            if isinstance(part, str) or part in on_path or part.tag in _INLINE:
                continue
            links = part.link_tags > 1 and 2 * part.link_chars > part.chars
            part.aside = part.aside or links or node is not best and part.tag not in _TEXT_TAGS and part.density < threshold
    return path[top]


def _blocks(top: Node) -> Iterator[str]:
    """Pieces of text in page order, with a line break wherever a block begins or ends."""
    work: list[Node | str] = [top]
    while work:
        part = work.pop()
        if isinstance(part, str):
            yield part
        elif part.tag == "br":
            yield " "
        elif part is top or not part.aside:
            edge = "" if part.tag in _INLINE else "\n"
            yield edge
            work.append(edge)
            work.extend(html.unescape(x).replace("\n", " ") if isinstance(x, str) else x for x in reversed(part.content))


def main_text(page: str | None) -> str:
    """The article's text: one line per block, white space inside a block as one space."""
    if not page:
        return ""
    lines = "".join(_blocks(_content(parse(page)[1]))).split("\n")
    return "\n".join(line for line in (" ".join(line.split()) for line in lines) if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the main text of every page.

    pages: page_id, url, html; other columns are ignored.  Returns page_id, url
    and text, which is empty for a null, an empty or a wordless page.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([main_text(page.as_py()) for page in batch.column(2)], pa.string())], ["page_id", "url", "text"])

    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return pages.mapInArrow(extract, "page_id long, url string, text string")
