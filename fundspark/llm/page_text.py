"""The main text of web pages, found by a graphical model over their elements.

A page is a tree of block elements with runs of text as leaves. Each node is
content or not, unknown at first. What a node looks like (tag, words of its
class, amount of text, share of links) speaks for one or the other, and each
child tends to agree with its parent as far as its tag suggests. Messages sent
once up and once down the tree give the exact probability of each node, in
which all others have had their say. The weights of looks and agreements are
learnt from pages whose main text is known.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

TAG = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)""",
    re.DOTALL,
)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# Elements whose content is never shown as text of the page.
HIDDEN = {"script", "style", "title", "noscript", "template", "iframe", "svg"}
# Elements without content, and elements that stand within a run of text.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Opening one of these ends an open element of the same set, if none of the listed parents stands between.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
            "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr", "td", "th"}, {"table"}),
            "option": ({"option"}, {"select"})}
FEATURES = 1 << 14
LINKS = 64
PAGES_AT_ONCE = 200
# Text as likely content as not is kept; sums over large trees are off by a little.
EVEN = 0.5 - 1e-6


@dataclass
class Forest:
    """The nodes of some pages; parents come before their children."""

    parent: list[int] = field(default_factory=list)
    depth: list[int] = field(default_factory=list)
    tag: list[str] = field(default_factory=list)
    looks: list[list[str]] = field(default_factory=list)
    text: list[str | None] = field(default_factory=list)
    links: list[int] = field(default_factory=list)

    def add(self, parent: int, tag: str, looks: list[str], text: str | None = None, links: int = 0) -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.tag.append(tag)
        self.looks.append(looks)
        self.text.append(text)
        self.links.append(links)
        return len(self.parent) - 1


def _words(attributes: str) -> list[str]:
    """The words that classes, ids and roles are made of."""
    found = " ".join("".join(match) for match in LABELS.findall(attributes))
    return [word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", found)]


def read_page(page: str, forest: Forest) -> None:
    """Add the elements and runs of text of one page to ``forest``.

    Character references are decoded and white space within a run becomes one space.
    """
    root = forest.add(-1, "page", [])
    stack, open_tags = [root], Counter()
    pieces, looks, links, in_link = [], [], 0, 0

    def end_run():
        nonlocal links
        text = " ".join("".join(pieces).split())
        if text:
            forest.add(stack[-1], "text", looks[:], text, links)
        pieces.clear()
        looks.clear()
        links = 0

    def close_to(tags):
        while True:
            tag = forest.tag[stack.pop()]
            open_tags[tag] -= 1
            if tag in tags:
                return

    def innermost(tags):
        return next((forest.tag[node] for node in reversed(stack) if forest.tag[node] in tags), None)

    at = 0
    while at < len(page):
        match = TAG.search(page, at)
        shown = html.unescape(page[at : match.start() if match else len(page)])
        pieces.append(shown)
        links += len(shown.strip()) if in_link else 0
        if not match:
            break
        at, (closing, name, attributes) = match.end(), match.groups()
        tag = (name or "").lower()
        if not tag:
            continue
        if tag in HIDDEN:
            if not closing:
                end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
        elif tag in INLINE:
            if tag == "a":
                in_link = 0 if closing else 1
            if tag == "br":
                pieces.append(" ")
            elif not closing and attributes:
                looks += [f"within {word}" for word in _words(attributes)]
        else:
            end_run()
            in_link = 0
            if closing:
                if open_tags[tag]:
                    close_to({tag})
                continue
            if open_tags["p"] and innermost({"p", "td", "th", "li"}) == "p":
                close_to({"p"})
            if tag in SIBLINGS:
                same, bounds = SIBLINGS[tag]
                if any(open_tags[other] for other in same) and innermost(same | bounds) in same:
                    close_to(same)
            if tag not in EMPTY:
                stack.append(forest.add(stack[-1], tag, [f"word {word}" for word in _words(attributes)]))
                open_tags[tag] += 1
    end_run()


class _Places(dict):
    """The place of each word in a table of ``size`` weights, worked out once."""

    def __init__(self, size: int):
        super().__init__()
        self.size = size

    def __missing__(self, look: str) -> int:
        self[look] = place = zlib.crc32(look.encode()) % self.size
        return place


def _sizes(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Characters of text and of links in each node, those of its children included."""
    chars = np.array([len(text) if text else 0 for text in forest.text], float)
    links = np.array(forest.links, float)
    for node in range(len(chars) - 1, -1, -1):
        if forest.parent[node] >= 0:
            chars[forest.parent[node]] += chars[node]
            links[forest.parent[node]] += links[node]
    return chars, links


def describe(forest: Forest) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What speaks for each node: features, the node each belongs to, and the kind of its tie to its parent."""
    chars, links = _sizes(forest)
    places, owners, ties = [], [], []
    feature, link = _Places(FEATURES), _Places(LINKS)
    for node, tag in enumerate(forest.tag):
        above = forest.tag[forest.parent[node]] if forest.parent[node] >= 0 else ""
        looks = ["any", tag, f"{above} {tag}", *forest.looks[node]]
        kind = "text" if tag == "text" else "element"
        looks.append(f"{kind} size {int(chars[node]).bit_length() // 2}")
        looks.append(f"{kind} links {int(4 * links[node] / max(chars[node], 1))}")
        if tag == "text":
            looks.append(f"ends {forest.text[node][-1] in '.!?:'} {above}")
        places += [feature[look] for look in looks]
        owners += [node] * len(looks)
        ties.append(link[tag])
    return np.array(places, int), np.array(owners, int), np.array(ties, int)


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    return np.logaddexp(values.take(0, axis), values.take(1, axis))


def pass_messages(looks: np.ndarray, ties: np.ndarray, parent: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each node to be content, and of each pair of states of parent and child.

    ``looks`` is what speaks for content at each node and ``ties[node, a, b]`` for
    state ``b`` under a parent in state ``a``, all as logarithms. Whole levels of
    all trees are handled at once.
    """
    belief = np.stack([np.zeros_like(looks), looks], axis=1)
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.cumsum(np.bincount(depth))[:-1])[1:]
    to_parent = np.zeros_like(belief)
    for nodes in reversed(levels):
        to_parent[nodes] = _log_sum(belief[nodes][:, None, :] + ties[nodes], 2)
        np.add.at(belief, parent[nodes], to_parent[nodes])
    pairs = np.zeros_like(ties)
    for nodes in levels:
        others = belief[parent[nodes]] - to_parent[nodes]
        from_parent = others[:, :, None] + ties[nodes]
        pairs[nodes] = from_parent + belief[nodes][:, None, :]
        belief[nodes] += _log_sum(from_parent, 1)
    total = _log_sum(belief, 1)
    return np.exp(belief[:, 1] - total), np.exp(pairs - total[:, None, None]) * (parent >= 0)[:, None, None]


@dataclass
class PageModel:
    """Weights of what nodes look like, and of how they agree with their parents."""

    looks: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))
    ties: np.ndarray = field(default_factory=lambda: np.zeros((LINKS, 2, 2)))

    def judge(self, forest: Forest, described=None):
        places, owners, ties = described or describe(forest)
        looks = np.bincount(owners, self.looks[places], len(forest.tag))
        return pass_messages(looks, self.ties[ties], np.array(forest.parent), np.array(forest.depth))


def _known(forest: Forest, texts: list[str]) -> np.ndarray:
    """Whether each node is content: runs of the known text, and elements mostly made of them."""
    roots = np.cumsum(np.array(forest.parent) < 0) - 1
    wanted = [set(text.split("\n\n")) for text in texts]
    content = np.array([len(text) if text and text in wanted[root] else 0 for text, root in zip(forest.text, roots)], float)
    for node in range(len(content) - 1, -1, -1):
        if forest.parent[node] >= 0:
            content[forest.parent[node]] += content[node]
    return content * 2 > _sizes(forest)[0]


def fit_page_model(labelled: DataFrame, most: int = 2000, rounds: int = 100, rate: float = 0.1) -> PageModel:
    """Learn from pages (``html``) whose main text (``text``, blocks joined by two line breaks) is known.

    At most ``most`` pages are used; rows with a null are left out. Without any
    page the model knows nothing, and every text counts as content. The weights
    climb the likelihood of the known states, whose slope is what the pages show
    minus what the model expects.
    """
    pages = labelled.select("html", "text").dropna().limit(most).collect()
    model, forest = PageModel(), Forest()
    if not pages:
        return model
    for page in pages:
        read_page(page["html"], forest)
    known = _known(forest, [page["text"] for page in pages]).astype(int)
    described = places, owners, kinds = describe(forest)
    children = np.flatnonzero(np.array(forest.parent) >= 0)
    seen = np.zeros((len(known), 2, 2))
    seen[children, known[np.array(forest.parent)[children]], known[children]] = 1
    weights = [model.looks, model.ties]
    steadiness = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, rounds + 1):
        content, pairs = model.judge(forest, described)
        for_ties = np.zeros_like(model.ties)
        np.add.at(for_ties, kinds, seen - pairs)
        for_looks = np.bincount(places, (known - content)[owners], FEATURES)
        for weight, slope, (mean, square) in zip(weights, (for_looks, for_ties), steadiness):
            slope = slope / len(pages) - 1e-4 * weight
            mean += (slope - mean) * 0.1
            square += (slope * slope - square) * 0.01
            weight += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def main_texts(pages: list[str | None], model: PageModel) -> list[str]:
    """The main text of each page; runs of text are joined by two line breaks."""
    forest = Forest()
    for page in pages:
        read_page(page or "", forest)
    content, _ = model.judge(forest)
    found: list[list[str]] = []
    for parent, text, chance in zip(forest.parent, forest.text, content):
        if parent < 0:
            found.append([])
        if text and chance >= EVEN:
            found[-1].append(text)
    return ["\n\n".join(runs) for runs in found]


def extract_main_text(pages: DataFrame, model: PageModel, column: str = "html", out: str = "main_text") -> DataFrame:
    """``pages`` with the main text of each page's ``column`` added as ``out``.

    A null or empty page has an empty text; repeated rows stay. An input column
    named ``out`` is replaced. Whole pages are read, however long.
    """
    kept = pages.drop(out)
    names = kept.columns
    at = names.index(column)

    def extract(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                part = batch.slice(start, PAGES_AT_ONCE)
                texts = pa.array(main_texts(part.column(at).to_pylist(), model), pa.string())
                yield pa.record_batch([*part.columns, texts], [*names, out])

    schema = T.StructType([*kept.schema.fields, T.StructField(out, T.StringType())])
    return kept.mapInArrow(extract, schema)
