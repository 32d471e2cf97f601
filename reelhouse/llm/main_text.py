"""The main text of web pages, by minimum-cut labelling.

A page is cut into blocks of text.  A linear classifier gives each block a cost
for being called content and one for being called boilerplate; these are the
capacities to the two terminals of a graph.  Blocks that follow each other and
blocks under the same parent element are joined by edges, so splitting them
costs something too.  The minimum cut is the cheapest labelling overall.

What elements and their names hint at (an article, a sidebar) is a feature of
the classifier like the length of the text.
"""

from __future__ import annotations

import html as entities
import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.logistic import fit

SAMPLE_PAGES = 300
NEXT_EDGE = 0.5
PARENT_EDGE = 0.5
DEFAULT_WEIGHTS = (2.0, -4.0, 1.0, 1.5, 5.0, -6.0, -2.5)

# A head ends where its text begins, with or without an end tag: all it may hold is void or left out here.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>"
    r"|<(script|style|noscript|template|svg|iframe|object|canvas|title|select|textarea|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meter output "
    "picture q ruby rp rt s samp small source span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
REPEATED = {"li", "dt", "dd", "tr", "td", "th", "option"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BOILERPLATE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog"}
# Names such as "no-sidebar" and "has-sidebar" describe the layout around the main text.
BOILERPLATE_NAMES = re.compile(
    r"(?:^|\s|(?<!\bno)(?<!\bhas)(?<!\bwith)(?<!\bwithout)[_-])(?:nav\w*|menu\w*|footer\w*|(?:site|top)[_-]?header|masthead|side-?bar\w*|ads?|advert\w*|banner\w*|sponsor\w*"
    r"|promo\w*|cookie\w*|consent\w*|gdpr|notice\w*|popup\w*|modal\w*|newsletter\w*|subscri\w*|sign-?up|login|share\w*|social\w*"
    r"|related\w*|recommend\w*|comments?|comment-?\w*|disqus\w*|repl(?:y|ies)|breadcrumb\w*|pagination|pager|widget\w*|toolbar"
    r"|copyright|navigation|contentinfo|complementary|search|alert)(?=$|[\s_-])",
    re.I,
)
# Posts and teasers are often marked as articles too, without being the page's own.
LISTED_NAMES = re.compile(r"(?:^|[\s_-])(?:related\w*|recommend\w*|comments?|disqus\w*|repl(?:y|ies))(?=$|[\s_-])", re.I)


@dataclass(frozen=True)
class Hint:
    """What an element's tag or names say about the text inside."""

    element: int
    content: bool
    listed: bool = False
    may_wrap: bool = False  # some pages have all their text in such an element


@dataclass
class Block:
    """A run of text between block-level tags, with the hints of the elements around it, outermost first."""

    text: str
    parent: int
    hints: tuple[Hint, ...]
    link_share: float
    heading: bool
    said: int = 0  # 1: content, -1: boilerplate, 0: nothing

    def features(self, hinted: bool = True) -> tuple[float, ...]:
        size = len(self.text)
        ends = self.text[-1:] in ".!?…:;\"”»。！？"
        said = self.said if hinted else 0
        return math.log1p(size) / 3, self.link_share, float(ends), float(self.heading), float(said > 0), float(said < 0), 1.0


class Element(NamedTuple):
    """An open element, with what its text needs to know about the elements around it."""

    tag: str
    number: int
    hints: tuple[Hint, ...]
    parent: int  # the element around the nearest block-level one
    heading: bool


def _hint(tag: str, attributes: str, element: int, outer: Hint | None) -> Hint | None:
    """What an element says about its text, if anything; ``outer`` is the nearest hint around it."""
    if tag in BOILERPLATE_TAGS or tag == "header" and not (outer and outer.content):
        return Hint(element, False, may_wrap=tag == "form")
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role") and tag not in ("body", "html", "main") and BOILERPLATE_NAMES.search(value):
            listed = bool(LISTED_NAMES.search(value))
            return Hint(element, False, listed, not listed)
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return Hint(element, False, may_wrap=True)
    if tag == "main" or tag == "article" and not (outer and outer.listed):
        return Hint(element, True)
    return None


def _settle(found: list[Block]) -> None:
    """Let the innermost hint speak for each block, except those of elements around most of the main text."""
    marked = [block for block in found if any(hint.content for hint in block.hints)] or found
    inside: Counter[int] = Counter()
    for block in marked:
        for hint in block.hints:
            inside[hint.element] += len(block.text)
    half = sum(len(block.text) for block in marked) / 2
    for block in found:
        said = (hint for hint in reversed(block.hints) if not (hint.may_wrap and inside[hint.element] > half))
        hint = next(said, None)
        block.said = 0 if hint is None else 1 if hint.content else -1


def blocks(page: str) -> list[Block]:
    """The page's blocks in order, references decoded and white space reduced to single spaces."""
    found: list[Block] = []
    stack = [Element("", 0, (), 0, False)]
    open_tags: Counter[str] = Counter()
    parts: list[str] = []
    linked = at = number = links = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(entities.unescape("".join(parts)).split())
        if text:
            top = stack[-1]
            found.append(Block(text, top.parent, top.hints, min(linked / len(text), 1.0), top.heading))
        parts.clear()
        linked = 0

    def drop(place: int) -> None:
        open_tags.subtract(element.tag for element in stack[place:])
        del stack[place:]

    page += ">"  # ends a tag that the page breaks off in, or every later "<" would be followed to the end
    for token in TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at : token.start()])
            linked += links and token.start() - at
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        inline = tag in INLINE
        if not inline:
            close()
        if token[2]:
            if open_tags[tag]:
                drop(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag))
        elif tag not in VOID:
            if not inline:
                if tag in REPEATED and stack[-1].tag == tag:
                    drop(len(stack) - 1)
                for k in range(len(stack) - 1, 0, -1):  # a new block ends an open paragraph
                    if stack[k].tag == "p":
                        drop(k)
                        break
                    if stack[k].tag not in INLINE:
                        break
            number += 1
            top = stack[-1]
            hint = _hint(tag, token[4], number, top.hints[-1] if top.hints else None)
            hints = (*top.hints, hint) if hint else top.hints
            stack.append(Element(tag, number, hints, top.parent if inline else top.number, top.heading or tag in HEADINGS))
            open_tags[tag] += 1
        if tag == "a":
            links = 0 if token[2] else 1
    parts.append(page[at:-1])
    close()
    _settle(found)
    return found


def minimum_cut(costs: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """For each node whether it is on the content side of the cheapest cut.

    ``costs`` are what calling a node boilerplate costs more than calling it
    content.  Nodes whose own cost outweighs all their edges are settled
    first, and count as terminals for their neighbours; augmenting paths
    settle the rest.  Undecided nodes are boilerplate.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for (a, b), weight in edges.items():
        near[a][b] = near[a].get(b, 0.0) + weight
        near[b][a] = near[b].get(a, 0.0) + weight
    side: list[bool | None] = [None] * len(costs)
    costs = list(costs)
    waiting = deque(range(len(costs)))
    while waiting:
        node = waiting.popleft()
        if side[node] is None and abs(costs[node]) > sum(near[node].values()):
            side[node] = costs[node] > 0
            for other, weight in near[node].items():
                costs[other] += weight if side[node] else -weight
                del near[other][node]
                waiting.append(other)
            near[node] = {}
    while True:  # shortest augmenting paths from nodes with content capacity to nodes with boilerplate capacity
        came: dict[int, int | None] = {k: None for k, cost in enumerate(costs) if side[k] is None and cost > 1e-9}
        queue, end = deque(came), None
        while queue and end is None:
            node = queue.popleft()
            for other, room in near[node].items():
                if room > 1e-9 and other not in came:
                    came[other] = node
                    if costs[other] < -1e-9:
                        end = other
                        break
                    queue.append(other)
        if end is None:
            return [bool(x) if x is not None else k in came for k, x in enumerate(side)]
        path = [end]
        while came[path[-1]] is not None:
            path.append(came[path[-1]])
        flow = min(-costs[end], costs[path[-1]], *(near[b][a] for a, b in zip(path, path[1:])))
        costs[end] += flow
        costs[path[-1]] -= flow
        for a, b in zip(path, path[1:]):
            near[b][a] -= flow
            near[a][b] = near[a].get(b, 0.0) + flow


def main_text(page: str | None, weights: tuple[float, ...] = DEFAULT_WEIGHTS) -> str:
    """The content blocks of a page, one per line; empty if there are none."""
    found = blocks(page or "")
    costs, edges, latest = [], {}, {}
    for k, block in enumerate(found):
        costs.append(sum(w * x for w, x in zip(weights, block.features())))
        if k:
            edges[k - 1, k] = NEXT_EDGE
        if block.parent in latest:
            pair = latest[block.parent], k
            edges[pair] = edges.get(pair, 0.0) + PARENT_EDGE
        latest[block.parent] = k
    return "\n".join(block.text for block, content in zip(found, minimum_cut(costs, edges)) if content)


def learn_weights(pages: DataFrame, key: str = "page_id", html: str = "html", max_pages: int = SAMPLE_PAGES) -> tuple[float, ...]:
    """Train the classifier on blocks whose markup says what they are.

    The sample is the ``max_pages`` pages with the smallest hashed keys.  Each
    block counts twice, with its hint and without: so what is learned about
    texts (how long content is, how much of it is links, ...) also serves pages
    whose markup says nothing.  Learning starts from ``DEFAULT_WEIGHTS``, which
    the less is changed the fewer such blocks there are.
    """
    chosen = pages.select(key).orderBy(F.xxhash64(key), key).limit(max_pages)
    sample = pages.select(key, html).join(F.broadcast(chosen), key, "left_semi").where(F.col(html).isNotNull())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said = [block for page in batch.column(html) for block in blocks(page.as_py()) if block.said]
            rows = [[*block.features(hinted), float(block.said > 0)] for block in said for hinted in (True, False)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], ["row"])

    rows = sorted(row.row for row in sample.select(html).mapInArrow(extract, "row array<double>").collect())
    table = np.array(rows, np.float32)
    return tuple(fit(table[:, :-1], table[:, -1], prior=np.array(DEFAULT_WEIGHTS)).tolist()) if rows else DEFAULT_WEIGHTS


def extract(pages: DataFrame, weights: tuple[float, ...] = DEFAULT_WEIGHTS, html: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of every page; a null page has an empty one.  All other columns stay."""

    @F.arrow_udf("string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py(), weights) for page in batch], pa.string())

    return pages.withColumn(name, run(F.col(html)))
