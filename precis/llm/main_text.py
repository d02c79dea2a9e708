"""Main text of web pages by belief propagation over the page's tree.

Every element and every run of text is a node that is either content or not. How
a node looks (its tag, the words of its class and id, the length of its text and
the share of links in it) speaks for one or the other, and so does what its parent
is. Sum-product messages up and down the tree combine all that into each node's
exact marginal probability. The potentials are counts over labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def markup(attributes: str, end: str) -> re.Pattern:
    """Comments, elements whose content is no text, then tags."""
    return re.compile(
        r"<!--.*?(?:-->|\Z)"
        r"|<(script|style|noscript|template|textarea|select|svg|iframe|object|head)(?=[\s>/]).*?(?:</\1\s*>|\Z)"
        rf"|<(/?)([a-zA-Z][^\s/>]*)({attributes}){end}"
        r"|<[!?][^>]*(?:>|\Z)",
        re.DOTALL | re.IGNORECASE,
    )


# The last group of MARKUP matches where a quote or the tag itself never closes.
MARKUP = markup(r"""(?:[^>"']++|"[^"]*"|'[^']*')*+""", r"""(?:>|(\Z|["']))""")
# From there on, tags end at the next ">" whatever the quotes say.
LOOSE_MARKUP = markup("[^<>]*+", ">")
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")
# Names such as "with-sidebar" tell how a page is laid out, not what the element holds.
LAYOUT_NAME = re.compile(r"(?<![\w-])(?:with|without|has|no)[-_][\w-]*")
# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
ALONE = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag that ends an open element of the same kind.
ENDED = {tag: kinds for kinds in ("li", "dt dd", "tr", "td th", "option") for tag in kinds.split()}

# What these elements and class names hold is known beforehand.
CONTENT_TAGS = ("article", "main")
OTHER_TAGS = ("nav", "header", "footer", "aside", "form", "button", "menu", "dialog", "fieldset")
CLOSED = 1e-6  # probability of being content inside an element that is known to hold something else
STRONGEST = 3.0  # most that one sign may say, as log-odds; pages to come may differ from the labelled ones
OTHER_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer discussion footer form header login masthead menu modal nav navbar navigation newsletter notice notices pagination "
    "popup promo promoted promotion related replies reply respond share sharing sidebar signup skip social sponsor "
    "sponsored subscribe toolbar widget".split()
)


@dataclass
class Node:
    """An element or, with ``text``, a run of text; ``parent`` is the place of the parent in the page's list."""

    parent: int
    tag: str
    signs: tuple[str, ...] = ()
    text: str = ""
    closed: bool = False  # inside an element that is known to hold no content


def marks(html: str) -> Iterator[re.Match]:
    """All markup of a page in order."""
    pattern, at = MARKUP, 0
    while mark := pattern.search(html, at):
        if pattern is MARKUP and mark[5] is not None:
            pattern, at = LOOSE_MARKUP, mark.start()
        else:
            yield mark
            at = mark.end()


def parse(html: str) -> list[Node]:
    """The page's block elements and its runs of text, parents first, runs in page order."""
    nodes = [Node(-1, "#page", ("<#page>",))]
    open_nodes = [0]
    run: list[str] = []
    links = at = 0
    link_from = -1
    spans: list[tuple[int, int, int] | None] = []  # open spans; where the text was before one that holds no content

    def flush() -> None:
        nonlocal links, link_from
        raw = "".join(run)
        text = " ".join((unescape(raw) if "&" in raw else raw).split())
        if text:
            if link_from >= 0:
                links += sum(map(len, run)) - link_from
            size = min(6, len(text).bit_length() // 2)
            linked = min(4, 4 * links // max(1, len(raw)))
            parent = open_nodes[-1]
            nodes.append(Node(parent, "#text", (f"length {size}", f"links {linked}"), text, nodes[parent].closed))
        run.clear()
        spans.clear()
        links, link_from = 0, 0 if link_from >= 0 else -1

    for mark in marks(html):
        if mark.start() > at:
            run.append(html[at : mark.start()])
        at = mark.end()
        tag = mark[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag == "span":
            if not mark[2]:
                spans.append((len(run), links, link_from) if OTHER_NAMES.intersection(names(mark[4])) else None)
            elif spans and (before := spans.pop()):
                del run[before[0] :]
                links, link_from = before[1:]
            continue
        if tag in INLINE:
            if tag == "a":
                size = sum(map(len, run))
                if mark[2] and link_from >= 0:
                    links += size - link_from
                link_from = -1 if mark[2] else size
            elif tag == "br":
                run.append(" ")
            continue
        flush()
        if mark[2]:
            for depth in range(len(open_nodes) - 1, 0, -1):
                if nodes[open_nodes[depth]].tag == tag:
                    del open_nodes[depth:]
                    break
            continue
        if nodes[open_nodes[-1]].tag == "p" or (tag in ENDED and nodes[open_nodes[-1]].tag in ENDED[tag].split()):
            open_nodes.pop()
        words = names(mark[4])
        closed = tag in OTHER_TAGS or (tag not in ("html", "body") and not OTHER_NAMES.isdisjoint(words))
        closed = tag not in CONTENT_TAGS and (closed or nodes[open_nodes[-1]].closed)
        nodes.append(Node(open_nodes[-1], tag, (f"<{tag}>", *words), closed=closed))
        if tag not in ALONE and not mark[4].endswith("/"):
            open_nodes.append(len(nodes) - 1)
    run.append(html[at:])
    flush()
    return nodes


def names(attributes: str) -> set[str]:
    """Words of an element's class, id and role."""
    if not attributes or "=" not in attributes:
        return set()
    given = (LAYOUT_NAME.sub(" ", " ".join(found)) for found in NAMED.findall(attributes))
    return {word.lower() for value in given for word in NAME_WORD.findall(value)}


def landmark_labels(nodes: list[Node]) -> list[bool] | None:
    """Which nodes are content, from elements that say so; None for a page without such an element."""
    labels: list[bool] = []
    for node in nodes:
        labels.append(node.tag in CONTENT_TAGS or (node.parent >= 0 and labels[node.parent] and not node.closed))
    return labels if any(node.tag in CONTENT_TAGS for node in nodes) else None


@dataclass
class PageModel:
    """Log-odds of content for each sign, and of a child's label given its parent's."""

    signs: dict[str, float] = field(default_factory=dict)
    # Probabilities of being content under a parent that is not, and under one that is.
    inner: tuple[float, float] = (0.1, 0.9)
    runs: tuple[float, float] = (0.02, 0.98)

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Probability of being content of every node, by messages up and then down the tree."""
        look, size = self.signs.get, len(nodes)
        # odds: evidence for content from a node and all below it, as a ratio
        odds = [math.exp(max(-30.0, min(30.0, sum(look(s, 0.0) for s in node.signs)))) for node in nodes]
        up = [1.0] * size
        edges = [(CLOSED, CLOSED) if node.closed else self.runs if node.text else self.inner for node in nodes]
        for i in range(size - 1, 0, -1):
            low, high = edges[i]
            up[i] = (high * odds[i] + 1 - high) / (low * odds[i] + 1 - low)
            parent = nodes[i].parent
            odds[parent] = min(1e200, max(1e-200, odds[parent] * up[i]))
        out = [odds[0] * self.inner[0] / (odds[0] * self.inner[0] + 1 - self.inner[0])]
        for i in range(1, size):
            low, high = edges[i]
            # Given the parent's label, the rest of the page says nothing more about this node.
            parent = out[nodes[i].parent]
            out.append(
                parent * high * odds[i] / (high * odds[i] + 1 - high) + (1 - parent) * low * odds[i] / (low * odds[i] + 1 - low)
            )
        return out


def count_labelled(nodes: list[Node], labels: list[bool]) -> Iterator[tuple[str, bool, bool]]:
    """``(what, condition, label)`` of everything that the potentials are counted from."""
    for i, (node, label) in enumerate(zip(nodes, labels, strict=True)):
        for sign in node.signs:
            yield sign, False, label
        if i:
            yield "#runs" if node.text else "#inner", labels[node.parent], label


def learn(pages: DataFrame, sample: int = 2000) -> PageModel:
    """Fit the potentials on about ``sample`` pages, chosen by a hash of the id.

    Pages with an ``article`` or ``main`` element label themselves.
    """
    share = min(1.0, sample / max(1, pages.count()))
    drawn = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_000)) < share * 1_000_000).where("html is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for html in batch.column(0):
                nodes = parse(html.as_py())
                if labels := landmark_labels(nodes):
                    found.update(count_labelled(nodes, labels))
            what, parent, label = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(what, pa.string()), pa.array(parent, pa.bool_()), pa.array(label, pa.bool_()), pa.array(found.values(), pa.int64())],
                ["what", "parent", "label", "n"],
            )

    rows = drawn.select("html").mapInArrow(count, "what string, parent boolean, label boolean, n long")
    sums = rows.groupBy("what", "parent", "label").agg(F.sum("n").alias("n")).where("n >= 3").orderBy(F.desc("n"), "what").limit(10_000)
    counts = Counter({(r["what"], r["parent"], r["label"]): r["n"] for r in sums.collect()})
    for tag in CONTENT_TAGS:
        counts[f"<{tag}>", False, True] += 100
    return fitted(counts)


def fitted(counts: Counter) -> PageModel:
    """Potentials from counts of ``(what, condition, label)``."""

    def chance(what: str, parent: bool) -> float:
        yes, no = counts[what, parent, True], counts[what, parent, False]
        return (yes + (2 if parent else 0.1)) / (yes + no + 2.1)

    signs = {what for what, _, _ in counts if not what.startswith("#")}
    odds = {s: math.log((counts[s, False, True] + 1) / (counts[s, False, False] + 1)) for s in signs}
    weights = {s: max(-STRONGEST, min(STRONGEST, x)) for s, x in odds.items()}
    return PageModel(
        weights, (chance("#inner", False), chance("#inner", True)), (chance("#runs", False), chance("#runs", True))
    )


def extract(html: str, model: PageModel) -> str:
    """The runs of text that are more likely content than not, one a line."""
    nodes = parse(html)
    if len(nodes) == 1:
        return ""
    chances = model.marginals(nodes)
    return "\n".join(node.text for node, chance in zip(nodes, chances, strict=True) if node.text and chance > 0.5)


def main_texts(pages: DataFrame, model: PageModel) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every row: the main text of its whole ``html``.

    Character references are decoded, white space within a block is one space and
    blocks are joined by line ends. A null or empty page has an empty text.
    Repeated rows give repeated results; other columns are ignored.
    """
    rows = pages.select("page_id", "url", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [extract(html.as_py() or "", model) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
