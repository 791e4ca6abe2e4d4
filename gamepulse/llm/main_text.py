"""Main text of web pages by composite text density."""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gamepulse.llm.batches import pieces, texts

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^'">]++|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?][^>]*>""",
                   re.S)
CLASS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
SKIP = RAW | {"head", "nav", "header", "footer", "aside", "form", "button", "select", "svg", "dialog", "menu", "object",
              "canvas", "video", "audio"}
BLOCK = {"address", "article", "aside", "blockquote", "body", "br", "caption", "center", "dd", "details", "dialog", "div",
         "dl", "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header",
         "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td",
         "tfoot", "th", "thead", "tr", "ul"}
# An opening tag of the key closes an open element of the values.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "tbody": {"thead", "tbody", "tr", "td", "th"}}
SCOPE = {"ul", "ol", "dl", "table", "body", "html", "article", "section", "div", "blockquote", "main"}
# Words in a class, id or role that mark parts of a page that are not its article.
APART = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|comments?|respond|disqus|sidebar|"
    r"widget|nav\w*|menu|breadcrumbs?|footer|header|masthead|share|sharing|social|related|recommended|newsletter|subscribe|"
    r"signup|popup|modal|pagination|pager|complementary|contentinfo|search)(?:$|[\s_-])", re.I)


@dataclass
class Node:
    """An element with its own pieces of text and its child elements, in page order."""

    tag: str
    apart: bool = False
    parts: list = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    total: float = 0.0


def parse(page: str) -> Node:
    """The element tree of a page; missing and stray end tags are repaired."""
    root = Node("html")
    stack, at = [root], 0
    while match := TOKEN.search(page, at):
        if match.start() > at:
            stack[-1].parts.append(page[at:match.start()])
        at, tag = match.end(), (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            depth = next((d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag), 0)
            del stack[depth or len(stack):]
            continue
        shut = CLOSES.get(tag, set()) | ({"p"} if tag in BLOCK and tag != "br" else set())
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in shut:
                del stack[depth:]
                break
            if stack[depth].tag in SCOPE:
                break
        marks = " ".join(filter(None, (v for m in CLASS.findall(match[3]) for v in m)))
        node = Node(tag, tag in SKIP or bool(marks and tag not in ("body", "html") and APART.search(marks)))
        stack[-1].parts.append(node)
        if tag in RAW:
            end = re.compile(f"</{tag}\\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not match[3].endswith("/"):
            stack.append(node)
    stack[-1].parts.append(page[at:])
    return root


def measure(root: Node) -> None:
    """Composite density of every node: characters per tag, less where links hold the text.

    A node with many characters in links, or many links among its tags, gets a
    larger logarithm base and so a smaller density. Parts set apart count as empty.
    """
    order = [root]
    for node in order:
        order += [p for p in node.parts if isinstance(p, Node) and not p.apart]
    for node in reversed(order):
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(" ".join(part.split()))
            elif not part.apart:
                node.chars, node.tags = node.chars + part.chars, node.tags + part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
    page = root.link_chars / max(root.chars, 1)
    for node in order:
        tags, links, held = max(node.tags, 1), max(node.link_tags, 1), max(node.link_chars, 1)
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + page * node.chars + math.e)
            node.density = node.chars / tags * math.log(max(node.chars / held * tags / links, 1) + 1) / max(base, 1)
    for node in order:
        node.total = sum(p.density for p in node.parts if isinstance(p, Node) and not p.apart and p.tag in BLOCK)


def main_node(root: Node) -> Node:
    """The subtree with the largest sum of block densities, widened by the body-path threshold.

    The threshold is the least density on the path from the page to that subtree.
    An ancestor replaces it when another of its blocks reaches the threshold or is
    the title, and an article element around it always does.
    """
    best, path = root, [root]
    stack = [(root, [root])]
    while stack:
        node, above = stack.pop()
        if node.total > best.total:
            best, path = node, above
        stack += [(p, [*above, p]) for p in node.parts if isinstance(p, Node) and not p.apart]
    threshold = min(n.density for n in path)
    for ancestor in reversed(path[:-1]):
        beside = [p for p in ancestor.parts if isinstance(p, Node) and not p.apart and not any(p is n for n in path)]
        if ancestor.tag == "article" or any(p.chars and (p.density >= threshold or p.tag == "h1") for p in beside):
            best = ancestor
    return best


def blocks(node: Node) -> Iterator[str]:
    """Texts of the blocks below a node, with white space inside each made single."""
    held: list[str] = []
    stack: list = [node]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            held.append(part)
        elif part is None or part.tag in BLOCK:
            if block := " ".join(html.unescape("".join(held)).split()):
                yield block
            held = []
        if isinstance(part, Node):
            if part.tag in BLOCK:
                stack.append(None)
            stack += reversed([p for p in part.parts if isinstance(p, str) or not p.apart])
    if block := " ".join(html.unescape("".join(held)).split()):
        yield block


def main_text(page: str) -> str:
    """The article of a page, its blocks joined by an empty line; an empty page has none."""
    root = parse(page)
    measure(root)
    return "\n\n".join(blocks(main_node(root)))


def extract_pages(pages: DataFrame, id_col: str = "page_id", html_col: str = "html",
                  keep: Sequence[str] = ()) -> DataFrame:
    """(id, the columns in ``keep``, text): the main text of every page.

    NULL and empty pages, and pages without an article, give an empty text.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "page"):
            found = pa.array([main_text(p) for p in texts(batch, "page")], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.drop_columns("page").columns, found], ["id", *keep, "text"])

    rows = pages.select(F.col(id_col).cast("long").alias("id"), *keep, F.col(html_col).alias("page"))
    return rows.mapInArrow(extract, StructType([*rows.drop("page").schema, StructField("text", StringType())]))
