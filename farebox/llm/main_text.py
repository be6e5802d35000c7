"""Main text of web pages by a tree-structured graphical model.

Every element is a variable, content or not. Its tag, the words of its class and id, and its text
give a node potential; parent and child share a pair potential. Sum-product messages passed from
the leaves up and from the root down yield each element's exact marginal. Potentials are smoothed
counts over labelled pages.

Defined cases: null or empty HTML gives an empty text; unclosed and stray tags are tolerated;
scripts, styles, comments and other raw elements never count as text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.tables import read_table

MARK = "data-main"
"""Attribute that labels the content elements of a training page; their descendants are content too,
except those marked ``data-main="0"``."""

# Made-up pages in common layouts, labelled by hand, that teach the potentials.
_TEXT = "A sentence of the article, with commas, that runs on for a while. " * 3
_SHORT = "A short remark of a few words."
LABELLED_PAGES = [page.replace("TEXT", _TEXT).replace("SHORT", _SHORT) for page in (
    '<head><title>SHORT</title></head><body><nav><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav><div class="ad">SHORT</div>'
    '<article data-main="1"><h1>SHORT</h1><p>TEXT</p><p>SHORT</p><p>TEXT</p><p>TEXT</p><p><b>TEXT</b></p><p>SHORT</p><ul><li>SHORT</li></ul></article><footer>SHORT</footer></body>',
    '<head><title>SHORT</title></head><body><header class="site-header"><a>Logo</a><form class="search"><label>SHORT</label></form></header>'
    '<main data-main="1"><article><h1>SHORT</h1><p>TEXT</p><h2>SHORT</h2><p>TEXT <a>SHORT</a></p><blockquote><p>TEXT</p></blockquote>'
    '<aside data-main="0" class="related"><h3>SHORT</h3><a>SHORT</a></aside></article>'
    '<section data-main="0" class="comments" id="comments"><h3>SHORT</h3><div class="comment"><p>TEXT</p></div><div class="comment"><p>SHORT</p></div></section></main>'
    '<aside class="sidebar"><h3>SHORT</h3><p>TEXT</p><ul><li><a>SHORT</a></li></ul></aside><footer class="footer"><p>SHORT</p></footer></body>',
    '<body><div class="cookie notice banner" role="dialog"><p>TEXT</p><button>OK</button></div><div class="menu navigation"><a>Home</a><a>SHORT</a></div>'
    '<div id="content" class="content" data-main="1"><h1>SHORT</h1><div class="text body"><p>TEXT</p><p>SHORT</p><table><tr><td>SHORT</td><td>SHORT</td></tr></table></div>'
    '<div data-main="0" class="share social"><a>SHORT</a></div><div data-main="0" class="ads advert sponsored promo"><p>SHORT</p></div></div>'
    '<div class="newsletter subscribe"><form><p>SHORT</p><input></form></div><div id="footer" class="footer copyright"><p>SHORT</p></div></body>',
    '<body><div class="header top"><p>SHORT</p></div><div class="post entry story main" id="main" data-main="1"><h2>SHORT</h2>'
    '<p>TEXT</p><p>SHORT</p><p>TEXT</p><p>TEXT</p><p>SHORT</p><p>TEXT</p><pre>SHORT</pre>'
    '<figure><figcaption>SHORT</figcaption></figure></div><div class="replies discussion"><ol><li class="reply comment"><p>TEXT</p></li></ol></div>'
    '<div class="widget popular recommended"><ul><li><a>SHORT</a></li></ul></div><div class="breadcrumb"><a>SHORT</a></div></body>',
)]

RAW = {"script", "style", "noscript", "template", "textarea", "svg", "iframe", "object", "select"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var"}
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in RAW}
_NAMES = re.compile(r"""(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


class Node:
    __slots__ = ("tag", "names", "parent", "chars", "linked", "label")

    def __init__(self, tag: str, attributes: str, parent: int, label: bool) -> None:
        self.tag, self.parent, self.chars, self.linked = tag, parent, 0, 0
        self.names = re.findall(r"[a-z]+", " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower()) if attributes else []
        mark = re.search(MARK + r'="(.)"', attributes) if MARK in attributes else None
        self.label = mark[1] == "1" if mark else label


def parse(page: str) -> tuple[list[Node], list[tuple[int, int, str]]]:
    """Elements, each after its parent, and texts as (element, block number, text)."""
    nodes, texts = [Node("html", "", -1, False)], []
    open_, at, block = [0], 0, 0
    while m := _MARKUP.search(page, at):
        if m.start() > at:
            texts.append((open_[-1], block, page[at:m.start()]))
        closing, tag, at = m[1], (m[2] or "").lower(), m.end()
        if not tag:
            continue
        if tag not in INLINE and tag != "br":
            block += 1
        if closing:
            for depth in range(len(open_) - 1, 0, -1):
                if nodes[open_[depth]].tag == tag:
                    del open_[depth:]
                    break
        elif tag == "br":
            texts.append((open_[-1], block, " "))
        elif tag in RAW:
            if tag != "svg" or not m[3].endswith("/"):  # what is inside need not be markup, as in i<n
                end = _RAW_END[tag].search(page, at)
                at = end.end() if end else len(page)
        elif tag not in VOID:
            if tag not in INLINE:  # a block ends an open paragraph
                for depth in range(len(open_) - 1, 0, -1):
                    if nodes[open_[depth]].tag == "p":
                        del open_[depth:]
                        break
                    if nodes[open_[depth]].tag not in INLINE:
                        break
            nodes.append(Node(tag, m[3], open_[-1], nodes[open_[-1]].label))
            if not m[3].endswith("/"):
                open_.append(len(nodes) - 1)
    if at < len(page):
        texts.append((open_[-1], block, page[at:]))
    for i, _, text in texts:
        nodes[i].chars += len(text.strip())
    for node in reversed(nodes[1:]):
        parent = nodes[node.parent]
        node.linked = node.chars if node.tag == "a" else node.linked
        parent.chars, parent.linked = parent.chars + node.chars, parent.linked + node.linked
    return nodes, texts


def _features(node: Node) -> tuple[str, ...]:
    size = 0 if not node.chars else 1 if node.chars < 80 else 2
    links = 0 if not node.linked else 1 if 2 * node.linked < node.chars else 2
    return (f"tag={node.tag}", f"size={size}", f"links={links}", *(f"name={w}" for w in node.names))


def train(pages: list[str]) -> tuple[dict[str, float], list[list[float]]]:
    """Log odds of content per feature and log potentials of (parent, child) states."""
    seen, total, pairs = (Counter(), Counter()), [0, 0], [[1.0, 1.0], [1.0, 1.0]]
    for page in pages:
        nodes, _ = parse(page)
        for node in nodes[1:]:
            seen[node.label].update(_features(node))
            total[node.label] += 1
            pairs[nodes[node.parent].label][node.label] += 1
    odds = {f: math.log((seen[1][f] + 0.2) / (total[1] + 0.4)) - math.log((seen[0][f] + 0.2) / (total[0] + 0.4)) for f in seen[0] | seen[1]}
    return odds, [[math.log(v / sum(row)) for v in row] for row in pairs]


@cache
def default_model() -> tuple[dict[str, float], list[list[float]]]:
    return train(LABELLED_PAGES)


def _log_sum(a: float, b: float) -> float:
    high = max(a, b)
    return high + math.log1p(math.exp(min(a, b) - high))


def marginals(nodes: list[Node], model: tuple[dict[str, float], list[list[float]]]) -> list[float]:
    """Log odds that each element is content, by one upward and one downward pass."""
    odds, ((nn, nc), (cn, cc)) = model
    belief = [sum(odds.get(f, 0.0) for f in _features(n)) for n in nodes]
    belief[0] = -2.0
    up = [0.0] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        up[i] = _log_sum(cn, cc + belief[i]) - _log_sum(nn, nc + belief[i])
        belief[nodes[i].parent] += up[i]
    for i in range(1, len(nodes)):
        rest = belief[nodes[i].parent] - up[i]
        belief[i] += _log_sum(nc, cc + rest) - _log_sum(nn, cn + rest)
    return belief


def extract(page: str | None, model: tuple[dict[str, float], list[list[float]]] | None = None) -> str:
    """Text of the elements that are more likely content than not, blocks joined by one space."""
    nodes, texts = parse(page or "")
    content = marginals(nodes, model or default_model())
    blocks: dict[int, list[str]] = {}
    for i, block, text in texts:
        if content[i] > 0:
            blocks.setdefault(block, []).append(text)
    return " ".join(filter(None, (" ".join(html.unescape("".join(parts)).split()) for parts in blocks.values())))


def main_text(pages: DataFrame, page: str = "html", labelled: list[str] | None = None) -> DataFrame:
    """``pages`` with their HTML column replaced by ``text`` and its length ``n_chars``."""
    model = train(labelled or LABELLED_PAGES)
    plain = pages.select(*[c for c in pages.columns if c != page], F.col(page).alias("page_html"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [extract(p, model) for p in batch["page_html"]]
            yield batch.drop(columns="page_html").assign(text=text, n_chars=[len(t) for t in text])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in plain.schema.fields[:-1])
    return plain.mapInPandas(run, f"{fields}text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read_table(spark, folder, "pages", ["page_id", "url", "html"]))
