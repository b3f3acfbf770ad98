"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that is main text or not.  A node's
own potential comes from its tag, the words of its class and id, and its
text; a further potential ties it to its parent.  Sum-product messages up and
down the tree give each node's marginal.  All potentials are learnt from
labelled pages.
"""

from __future__ import annotations

import html
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from vigilo.llm.labelled_pages import PAGES
from vigilo.llm.words import slices

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)([^=>]*+(?:=\s*+(?>\"[^\"]*\"|'[^']*'|)[^=>]*+)*+)>", re.S)  # a quote opens a value only behind =
_ATTRIBUTE = re.compile(r"""([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_NAMES = re.compile(r"[A-Z]?[a-z]+")
#: Elements whose content is never text of the page.
SILENT = {"script", "style", "noscript", "template", "title", "svg", "iframe", "textarea", "select", "button", "object"}
#: Those of them in which tags are text, so that nothing but their end tag ends them.
_RAW = {"script", "style", "title", "iframe", "textarea"}
#: Elements within a line of text; all others start and end blocks.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An open element of the value that ends when the key starts.
_ENDS = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
         "th": {"td", "th", "p"}, "option": {"option"}}
_CLOSES_P = {"address", "article", "aside", "blockquote", "div", "dl", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol",
             "pre", "section", "table", "ul"}
#: Where a silent element without an end tag is over: at the next start or end of a block.
_BLOCK = re.compile(rf"</?(?:{'|'.join(sorted((_CLOSES_P | set(_ENDS) | {'body', 'details', 'figure'}) - {'option'}))})(?=[\s/>])", re.I)
_HEAD_OVER = re.compile(r"</head\s*>|(?=<body\b)", re.I)


@dataclass
class Node:
    tag: str
    parent: int
    names: tuple[str, ...] = ()
    label: int = 0
    length: int = 0
    linked: int = 0


@dataclass
class Page:
    """Block elements, parents before children, and the text blocks with the element that each lies in."""

    nodes: list[Node] = field(default_factory=lambda: [Node("page", -1)])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def _after_raw(source: str, at: int, name: str) -> int:
    """Where an element whose tags are text is over; one without an end tag takes the rest of the head, or of the page."""
    over = re.compile(rf"</{name}\s*>", re.I).search(source, at) or _HEAD_OVER.search(source, at)
    return over.end() if over else len(source)


def _closed(source: str) -> dict[int, int]:
    """Where the silent elements that have an end tag of their own are over, by the end of their start tag."""
    over, open_tags, count, at = {}, [], defaultdict(int), 0

    def close(name: str) -> int:
        while True:
            found, start = open_tags.pop()
            count[found] -= 1
            if found == name:
                return start

    while tag := _TAG.search(source, at):
        at = tag.end()
        name = (tag[2] or "br").lower()
        if name in INLINE or name in _EMPTY or (not tag[1] and tag[3].endswith("/")):
            continue
        if name in _RAW:
            at = at if tag[1] else _after_raw(source, at, name)
        elif tag[1]:
            if count[name]:
                start = close(name)
                if name in SILENT:
                    over[start] = at
        else:
            if name in ("button", "select") and count[name]:  # these don't hold one another
                close(name)
            open_tags.append((name, at))
            count[name] += 1
    return over


def parse(source: str) -> Page:
    """The block tree of a page; unclosed, stray and unfinished tags are tolerated as browsers do."""
    page, open_tags, text = Page(), [("page", 0)], []
    at, links = 0, 0
    closed: dict[int, int] | None = None

    def end_block() -> None:
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            page.blocks.append((open_tags[-1][1], line))
            page.nodes[open_tags[-1][1]].length += len(line)

    def close(k: int) -> None:
        end_block()
        del open_tags[k:]

    while True:
        tag = _TAG.search(source, at)
        piece = source[at:tag.start() if tag else len(source)]
        if piece:
            text.append(piece)
            page.nodes[open_tags[-1][1]].linked += len(piece) * (links > 0)
        if not tag:
            end_block()
            return page
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in SILENT:
            if not tag[1] and not tag[3].endswith("/"):
                if name in _RAW:
                    at = _after_raw(source, at, name)
                    continue
                closed = _closed(source) if closed is None else closed
                if at in closed:
                    at = closed[at]
                else:
                    block = _BLOCK.search(source, at)
                    at = block.start() if block else len(source)
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if tag[1] else 1
            elif name == "br":
                text.append(" ")
            continue
        if tag[1]:
            found = next((k for k in range(len(open_tags) - 1, 0, -1) if open_tags[k][0] == name), 0)
            close(found) if found else end_block()
            continue
        end_block()
        ends = _ENDS.get(name, {"p"} if name in _CLOSES_P else ())
        while len(open_tags) > 1 and open_tags[-1][0] in ends:
            close(len(open_tags) - 1)
        if name in _EMPTY or name in ("html", "head"):  # what may stand in a head is silent or empty
            continue
        attributes = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(tag[3])} if "=" in tag[3] else {}
        parent = open_tags[-1][1]
        label = attributes.get("data-main")
        page.nodes.append(Node(name, parent, tuple(x.lower() for x in _NAMES.findall(f"{attributes.get('class', '')} {attributes.get('id', '')}")),
                               int(label) if label in ("0", "1") else page.nodes[parent].label))
        if not tag[3].endswith("/"):
            open_tags.append((name, len(page.nodes) - 1))
        links = 0


def _features(node: Node) -> list[str]:
    found = [f"tag {node.tag}", *(f"name {x}" for x in node.names)]
    if node.length:
        found.append(f"length {min(4, int(math.log2(node.length) / 2))}")
        found.append(f"linked {min(2, 3 * node.linked // node.length)}")
    return found


class MainTextModel:
    """Log-odds of main text by feature, and log P(child's state | parent's state)."""

    def __init__(self, pages: Iterable[str] = PAGES):
        """Learns from pages whose elements carry ``data-main`` labels."""
        seen, pairs, states = defaultdict(lambda: [0.5, 0.5]), [[0.5, 0.5], [0.5, 0.5]], [1.0, 1.0]
        for page in map(parse, pages):
            for node in page.nodes[1:]:
                states[node.label] += 1
                pairs[page.nodes[node.parent].label][node.label] += 1
                for name in _features(node):
                    seen[name][node.label] += 1
        self.odds = {k: math.log(v[1] / states[1]) - math.log(v[0] / states[0]) for k, v in seen.items()}
        self.tie = [[math.log(x / sum(row)) for x in row] for row in pairs]

    def marginals(self, page: Page) -> list[float]:
        """P(main text) of every node."""
        nodes, tie = page.nodes, self.tie
        own = [[0.0, sum(self.odds.get(f, 0.0) for f in _features(n))] for n in nodes]
        own[0] = [0.0, -20.0]
        up = [[0.0, 0.0] for _ in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            a, b = own[i]
            up[i] = [_add(t[0] + a, t[1] + b) for t in tie]
            above = own[nodes[i].parent]
            above[0] += up[i][0]
            above[1] += up[i][1]
        whole = [own[0], *([None] * (len(nodes) - 1))]
        for i in range(1, len(nodes)):
            above = whole[nodes[i].parent]
            a, b = above[0] - up[i][0], above[1] - up[i][1]
            down = [_add(a + tie[0][s], b + tie[1][s]) for s in (0, 1)]
            top = max(own[i][0] + down[0], own[i][1] + down[1])
            whole[i] = [own[i][0] + down[0] - top, own[i][1] + down[1] - top]
        return [1 / (1 + math.exp(min(700.0, w[0] - w[1]))) for w in whole]

    def extract(self, source: str) -> str:
        """The blocks of the nodes that are rather main text than not, in page order."""
        page = parse(source)
        likely, outside = self.marginals(page), _outside(page)
        return "\n\n".join(text for node, text in page.blocks if likely[node] >= 0.5 and not outside[node])


def _outside(page: Page) -> list[bool]:
    """The nodes in footers and forms, which are never main text; a form around most of a page's text is its frame and not meant."""
    held = [n.length for n in page.nodes]
    for i in range(len(held) - 1, 0, -1):
        held[page.nodes[i].parent] += held[i]
    out = [False] * len(held)
    for i, node in enumerate(page.nodes[1:], 1):
        out[i] = out[node.parent] or node.tag == "footer" or (node.tag == "form" and 2 * held[i] < held[0])
    return out


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def extract_main_text(pages: DataFrame, page: str = "html", keep: tuple[str, ...] = ("page_id", "url"), labelled: Iterable[str] = PAGES) -> DataFrame:
    """The columns ``keep`` of every row with ``text``, its main text (null, empty and textless pages: empty), and ``n_chars``."""
    examples = list(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = MainTextModel(examples)
        for batch in batches:
            for rows in slices(batch, "_html"):
                texts = [model.extract(x) if x else "" for x in rows.column("_html").to_pylist()]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in keep), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                                 names=[*keep, "text", "n_chars"])

    source = pages.select(*keep, pages[page].alias("_html"))
    kinds = [f"`{c}` {source.schema[c].dataType.simpleString()}" for c in keep]
    return source.mapInArrow(run, ", ".join([*kinds, "text string", "n_chars long"]))
