"""The main text of web pages, by a probabilistic model over the page's tree.

Every block element is content or not. An element's own evidence (its tag, the
words in its class and id, how much of its text is links) and a potential for
each parent-child pair make up a tree-structured model; passing messages from
the leaves to the root and back gives each element's exact probability of being
content. The weights are fitted to a few labelled pages by gradient ascent on
their likelihood, which takes a few seconds.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.labelled_pages import labelled_pages

TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>|[!?/][^>]*>|[!/a-zA-Z][^<>]*\Z)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
# Elements that stand in the line of text around them.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr "
                   "math merror mfrac mi mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup "
                   "msup mtable mtd mtext mtr munder munderover semantics".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Their text is never shown as text of the page.
UNSEEN = frozenset("title script style noscript template svg iframe object select option button textarea "
                   "canvas audio video annotation annotation-xml".split())
INLINE_UNSEEN = frozenset("svg object select button textarea canvas annotation annotation-xml".split())
# Boxes that say nothing by their kind; without a telling name they go with what is around and inside them.
PLAIN = frozenset(("div", "center"))
# Without an end tag, all that follows these is code.
CODE = frozenset(("script", "style"))
# An option may leave out its end tag before these.
OPTION_END = re.compile(r"</option\s*>|(?=<(?:option|optgroup|hr)[\s/>]|</(?:optgroup|select|datalist)\s*>)", re.I)
# A slash that ends a start tag, unless it belongs to a value without quotes.
VALUE_SLASH = re.compile(r"""=\s*[^\s"'=]*/\Z""")
# Opening one of these ends an open element of the listed kinds.
ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
        "td": {"td", "th", "p"}, "th": {"td", "th", "p"}}


class Node:
    __slots__ = ("attrs", "chars", "features", "link_chars", "parent", "tag")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: int):
        self.tag, self.attrs, self.parent, self.chars, self.link_chars = tag, attrs, parent, 0, 0


class PageTree:
    """Block elements in page order, each after its parent, and the runs of text between their borders."""

    def __init__(self, html: str):
        self.nodes, self.open, self.links = [Node("#page", {}, -1)], [0], 0
        self.runs: list[tuple[int, list[str]]] = []
        self.fresh = True
        self.endless: set[str] = set()  # unseen elements with no end tag in the rest of the page
        at = 0
        while tag := TAG.search(html, at):
            self._text(html[at:tag.start()])
            closing, name, attributes = tag.groups()
            at = tag.end()
            if name:
                name = name.lower()
                if name == "head":  # it may lack its end tag, and all it can hold is unseen by itself
                    self.fresh = True
                elif closing:
                    self._close(name)
                elif name in UNSEEN:
                    at = self._after(html, name, attributes, at)
                else:
                    self._open(name, attributes)
        self._text(html[at:])

    def _after(self, html: str, name: str, attributes: str, at: int) -> int:
        """The place after an unseen element whose start tag ends at ``at``.

        Only the start tag is left out if the element has no end tag, or is
        written as an empty one and the next end tag belongs to a later element.
        """
        self.fresh = self.fresh or name not in INLINE_UNSEEN
        empty = attributes.endswith("/") and not VALUE_SLASH.search(attributes)
        if empty:
            following = re.compile(f"<(/?){name}[\\s/>]", re.I).search(html, at)
            if name == "svg" or not following or not following[1]:
                return at
        if name not in self.endless:
            end = (OPTION_END if name == "option" else re.compile(f"</{name}\\s*>", re.I)).search(html, at)
            if end:
                return end.end()
            self.endless.add(name)
        return len(html) if name in CODE else at

    def _open(self, name: str, attributes: str) -> None:
        if name in INLINE:
            self.links += name == "a"
            if name == "br":
                self._text(" ")
            return
        ended = ENDS.get(name, {"p"})
        while self.nodes[self.open[-1]].tag in ended:
            self.open.pop()
        self.fresh = True
        if name not in VOID:
            found = {k.lower(): unescape(a or b or c) for k, a, b, c in ATTRIBUTE.findall(attributes)}
            around = self.nodes[self.open[-1]]
            if name in PLAIN and name == around.tag and not found and not around.attrs:
                self.open.append(self.open[-1])  # boxes right inside each other count as one
                return
            self.nodes.append(Node(name, found, self.open[-1]))
            self.open.append(len(self.nodes) - 1)

    def _close(self, name: str) -> None:
        if name in INLINE:
            self.links -= name == "a" and self.links > 0
            return
        self.fresh = True
        at = next((i for i in range(len(self.open) - 1, 0, -1) if self.nodes[self.open[i]].tag == name), 0)
        if at:
            del self.open[at:]

    def _text(self, data: str) -> None:
        if not data:
            return
        if "&" in data:
            data = unescape(data)
        node = self.nodes[self.open[-1]]
        node.chars += len(data)
        node.link_chars += len(data) if self.links else 0
        if self.fresh:
            self.runs.append((self.open[-1], []))
            self.fresh = False
        self.runs[-1][1].append(data)


def features(node: Node) -> list[str]:
    """What an element shows by itself."""
    hints = " ".join(node.attrs.get(k, "") for k in ("class", "id", "role")).lower()
    found = {f"hint={w}" for w in re.findall(r"[a-z]+", hints)}
    if node.tag not in PLAIN:
        found |= {f"tag={node.tag}", "any"}
    if node.link_chars * 2 > node.chars:
        found.add("mostly links")
    return sorted(found)


def agreements(plain: bool) -> tuple[list[str], list[str]]:
    """The weights for an element being content like its parent, and for being none like its parent; plain boxes have
    one more of each, as they rarely differ from what is around them."""
    return ["inside content", "box inside content"][:1 + plain], ["outside content", "box outside content"][:1 + plain]


def content_odds(nodes: list[Node], weights: dict[str, float]) -> tuple[list[float], list[tuple[float, float]]]:
    """Log-odds of content for every element, and for each its (expected agreement with its parent as
    content, as other), by sum-product message passing."""
    pairs_of = {plain: [sum(weights.get(f, 0.0) for f in names) for names in agreements(plain)] for plain in (False, True)}
    bonds = [pairs_of[n.tag in PLAIN] for n in nodes]
    own = [sum(weights.get(f, 0.0) for f in features(n)) for n in nodes]
    up = [0.0] * len(nodes)
    gathered = own[:]

    def message(odds: float, inside: float, outside: float) -> float:
        # log of the ratio, content parent to other parent, of the sums over the child's two states
        return _log_add(odds + inside, 0.0) - _log_add(odds, outside)

    for i in range(len(nodes) - 1, 0, -1):
        up[i] = message(gathered[i], *bonds[i])
        gathered[nodes[i].parent] += up[i]
    both = [(0.0, 0.0)] * len(nodes)
    belief = gathered[:]
    for i in range(1, len(nodes)):
        rest = belief[nodes[i].parent] - up[i]  # what the parent knows without this child
        pairs = (rest + gathered[i] + bonds[i][0], rest, gathered[i], bonds[i][1])
        top = max(pairs)
        weighed = [math.exp(p - top) for p in pairs]
        total = sum(weighed)
        both[i] = (weighed[0] / total, weighed[3] / total)
        belief[i] = math.log((weighed[0] + weighed[2] + 1e-300) / (weighed[1] + weighed[3] + 1e-300))
    return belief, both


def _log_add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def _probability(odds: float) -> float:
    return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))


def train(pages: Iterable[str] | None = None, rounds: int = 150, rate: float = 0.3,
          decay: float = 0.003) -> dict[str, float]:
    """Weights that make the labels of ``pages`` likely; see labelled_pages for the marks."""
    trees = []
    for page in pages or labelled_pages():
        nodes, labels = PageTree(page).nodes, []
        for node in nodes:
            marked, left_out = "data-main" in node.attrs, "data-rest" in node.attrs
            labels.append(not left_out and (marked or (node.parent >= 0 and labels[node.parent])))
        trees.append((nodes, labels))
    weights: dict[str, float] = defaultdict(float)
    for f in (*agreements(True)[0], *agreements(True)[1]):
        weights[f] = 1.0
    squares: dict[str, float] = defaultdict(float)  # of each weight's gradients: steps shorten where these were large
    for _ in range(rounds):
        gradient: dict[str, float] = defaultdict(float)
        for nodes, labels in trees:
            odds, both = content_odds(nodes, weights)
            for i, node in enumerate(nodes):
                for f in features(node):
                    gradient[f] += labels[i] - _probability(odds[i])
                if i:
                    agree = (labels[i] and labels[node.parent], not labels[i] and not labels[node.parent])
                    for names, known, expected in zip(agreements(node.tag in PLAIN), agree, both[i]):
                        for f in names:
                            gradient[f] += known - expected
        for f, g in gradient.items():
            g -= decay * weights[f] * len(trees)
            squares[f] += g * g
            weights[f] += rate * g / math.sqrt(squares[f] + 1e-12)
    return dict(weights)


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """Content blocks of a page, one per line, white space inside each made single spaces."""
    tree = PageTree(html or "")
    odds, _ = content_odds(tree.nodes, weights)
    lines = (" ".join("".join(parts).split()) for node, parts in tree.runs if odds[node] >= 0)
    return "\n".join(line for line in lines if line)


def extract_text(pages: DataFrame, html_col: str = "html", out_col: str = "text",
                 weights: dict[str, float] | None = None) -> DataFrame:
    """``pages`` with the main text of each page in ``out_col``.

    NULL, empty and content-free pages have an empty text. Repeated rows are
    treated alike, an empty table stays empty, and an existing ``out_col`` is
    replaced; other columns are kept.
    """
    weights = weights or train()

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pages.map(lambda html: main_text(html, weights))

    return pages.withColumn(out_col, text(F.col(html_col).cast("string")))
