"""Main text of web pages by minimum cut.

A page is a row of text blocks.  A logistic classifier gives each block the cost of
calling it content and the cost of calling it boilerplate; these are its capacities to the
two terminals.  Blocks next to each other, and blocks in the same container, are tied by
edges that cost something when they part, the more the closer they are in the document
tree.  The minimum cut is the cheapest labelling of the page as a whole.

The classifier starts from what element and class names usually mean, and is then fitted
to pages whose structure says what is content (``article``, ``nav`` and the like), so it
also learns what blocks look like on pages without such elements.
"""

from __future__ import annotations

import html
import math
import re
import zlib
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most pages that the classifier is fitted to, and the longest among them.
TRAINING_PAGES = 1_000
TRAINING_CHARS = 100_000
TIE = 0.6

#: A quotation mark opens a value only right after the equals sign.
_ATTRIBUTES = r"(?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|svg(?!\b[^>]*/>)|iframe|textarea|select|button)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][\w:-]*)({_ATTRIBUTES})>|<[!?][^>]*>|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_NAME_WORD = re.compile(r"[a-z]+")
#: In names such as "with-sidebar", what follows tells of another element.
_ABOUT_OTHERS = frozenset("with without has no show hide".split())
_SPACE = re.compile(r"\s+")
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup svg time tt u var wbr".split())
#: Elements that hold no blocks.  All that a head may hold is skipped or empty itself, so other text belongs to the body.
_EMPTY = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
_CONTENT_ELEMENTS = frozenset(("article", "main"))
_OTHER_ELEMENTS = frozenset(("nav", "header", "footer", "aside", "form", "menu", "dialog"))
_OTHER_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login menu modal"
    " nav navbar navigation newsletter notice pagination popup promo promoted related replies reply search share sharing sidebar signup"
    " social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_NAMES = frozenset("article body content entry main post story text".split())
_HEADINGS = frozenset(("<h1>", "<h2>", "<h3>", "<h4>", "<h5>", "<h6>"))
_ROWS = 1 << 12


@dataclass
class Block:
    """A run of text between block elements.  ``side`` is 1 if the element names around it
    say content, -1 if they say boilerplate and 0 if they say neither."""

    text: str
    path: tuple[int, ...]
    names: tuple[str, ...]
    linked: float
    side: int
    #: The form that made it boilerplate, and the side that it has without that form.
    form: int = 0
    outside: int = 0

    @property
    def heading(self) -> bool:
        """Headings belong to what follows them."""
        return any(name in _HEADINGS for name in self.names[-3:])


def page_blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order; scripts, styles, comments and controls left out.

    An article's own header counts as a header.  A form that holds most of the page's text is
    taken for its wrapping.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, int, tuple[str, ...], int]] = []
    parts: list[str] = []
    linked = count = 0

    def finish() -> None:
        nonlocal parts, linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            sides = [(s, i if tag == "form" else 0) for tag, i, _, s in reversed(stack) if s]
            side, form = sides[0] if sides else (0, 0)
            outside = next((s for s, i in sides if not i), 0)
            names = tuple(n for _, _, own, _ in stack[-6:] for n in own)
            boxes = tuple(i for tag, i, _, _ in stack if tag not in _INLINE)
            blocks.append(Block(text, boxes, names, min(1.0, linked / len(text)), side, form, outside))
        parts, linked = [], 0

    for token in _TOKEN.finditer(page or ""):
        tag = token[3]
        if tag is None:
            text = token[0]
            if token[1] is None and (text[0] != "<" or text == "<"):
                parts.append(text)
                if any(t == "a" for t, *_ in stack[-3:]):
                    linked += len(text)
            elif token[1] is not None:
                parts.append(" ")
            continue
        tag = tag.lower()
        if tag not in _INLINE:
            finish()
        elif tag == "br":
            parts.append(" ")
        if token[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                del stack[at:]
        elif tag not in _EMPTY and not token[4].endswith("/"):
            if tag not in _INLINE:
                while stack and (stack[-1][0] in _INLINE or stack[-1][0] == "p"):
                    stack.pop()
            count += 1
            names = [_NAME_WORD.findall(name) for m in _NAMES.findall(token[4]) for name in "".join(m).lower().split()]
            words = [w for name in names for w in takewhile(lambda w: w not in _ABOUT_OTHERS, name)]
            stack.append((tag, count, (f"<{tag}>", *words), _side(tag, words, [name[0] for name in names if len(name) == 1])))
    finish()
    held = Counter()
    for block in blocks:
        held[block.form] += len(block.text)
    for block in blocks:
        if block.form and 2 * held[block.form] > held.total():
            block.side = block.outside
    return blocks


def _side(tag: str, words: list[str], whole: list[str]) -> int:
    """What an element's names say of its text.  ``whole`` are the names of a single word:
    on elements made for content, only such a name can say otherwise."""
    if tag in ("html", "body"):
        return 0
    if tag in _OTHER_ELEMENTS or any(w in _OTHER_NAMES for w in (whole if tag in _CONTENT_ELEMENTS else words)):
        return -1
    return int(tag in _CONTENT_ELEMENTS or any(w in _CONTENT_NAMES for w in words))


def _row(name: str) -> int:
    return 8 + zlib.crc32(name.encode()) % (_ROWS - 8)


def _features(block: Block) -> tuple[list[int], list[float]]:
    """Rows and values: bias, what the names say, length, links, sentences, names."""
    words = block.text.count(" ") + 1
    shape = [1.0, float(block.side), min(math.log1p(words), 6) / 3 - 1, block.linked, float(block.text[-1] in ".!?…\"'”»:")]
    names = set(block.names)
    return [*range(5), *map(_row, names)], [*shape, *[1 / len(names)] * len(names)] if names else shape


#: Weights before any page is seen: content is named so, long, unlinked and in sentences.
PRIOR = (0.3, 4.0, 0.8, -2.5, 0.4)


def fit_blocks(pages: list[str]) -> np.ndarray:
    """Logistic weights, fitted to the blocks whose surroundings name their side.

    For half of the steps what the names say is hidden, so that the other features learn
    too.  Weights are drawn to their starting values.
    """
    start = np.zeros(_ROWS)
    start[: len(PRIOR)] = PRIOR
    weights, rng = start.copy(), np.random.default_rng(11)
    known = [(*_features(b), b.side) for page in pages for b in page_blocks(page) if b.side]
    for at in rng.permutation(len(known)).tolist():
        rows, values, side = known[at]
        values = np.array(values)
        if rng.random() < 0.5:
            values[1] = 0.0
        chance = 1 / (1 + math.exp(-max(-30.0, min(30.0, float(weights[rows] @ values)))))
        weights[rows] -= 0.05 * ((chance - (side > 0)) * values + 0.02 * (weights[rows] - start[rows]))
    weights[1] = max(weights[1], PRIOR[1])
    return weights


def content_labels(blocks: list[Block], weights: np.ndarray, tie: float = TIE) -> list[bool]:
    """Which blocks are content, by the minimum cut of the page."""
    scores = []
    for block in blocks:
        rows, values = _features(block)
        scores.append(float(weights[rows] @ values))
    edges: list[tuple[int, int, float]] = []
    last_in: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            before = blocks[i - 1].path
            shared = next((k for k, (x, y) in enumerate(zip(before, block.path)) if x != y), min(len(before), len(block.path)))
            near = 4 * tie if blocks[i - 1].heading else tie
            edges.append((i - 1, i, near / (len(before) + len(block.path) - 2 * shared + 1)))
        box = block.path[-2] if len(block.path) > 1 else 0
        if last_in.get(box, i - 1) != i - 1:
            edges.append((last_in[box], i, tie / 3))
        last_in[box] = i
    return minimum_cut(scores, edges)


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Nodes on the source's side of the minimum cut.

    A positive score is the capacity from the source, a negative one that to the sink;
    edges hold in both directions.  Flow is pushed along shortest paths until none is left.
    Nodes from which a search found no sink can never reach one later, so none is searched twice.
    """
    capacity: list[dict[int, float]] = [{} for _ in scores]
    for a, b, c in edges:
        capacity[a][b] = capacity[a].get(b, 0.0) + c
        capacity[b][a] = capacity[b].get(a, 0.0) + c
    spare, closed = list(scores), set()
    for source in range(len(scores)):
        while spare[source] > 1e-9 and source not in closed:
            came, waiting, sink = {source: source}, deque([source]), None
            while waiting and sink is None:
                node = waiting.popleft()
                for other, room in capacity[node].items():
                    if room > 1e-9 and other not in came and other not in closed:
                        came[other] = node
                        if spare[other] < -1e-9:
                            sink = other
                            break
                        waiting.append(other)
            if sink is None:
                closed |= came.keys()
                break
            path, node = [], sink
            while node != source:
                path.append((came[node], node))
                node = came[node]
            flow = min(spare[source], -spare[sink], *(capacity[a][b] for a, b in path))
            for a, b in path:
                capacity[a][b] -= flow
                capacity[b][a] += flow
            spare[source] -= flow
            spare[sink] += flow
    content, waiting = {i for i, s in enumerate(spare) if s > 1e-9}, deque(i for i, s in enumerate(spare) if s > 1e-9)
    while waiting:
        for other, room in capacity[waiting.popleft()].items():
            if room > 1e-9 and other not in content:
                content.add(other)
                waiting.append(other)
    return [i in content for i in range(len(scores))]


def main_text(page: str | None, weights: np.ndarray) -> str:
    """The content blocks of a page, one a line; empty if there are none."""
    blocks = page_blocks(page)
    return "\n".join(b.text for b, kept in zip(blocks, content_labels(blocks, weights)) if kept)


def with_main_text(pages: DataFrame, column: str = "text", source: str = "html") -> DataFrame:
    """``pages`` with the main text of each whole page; null pages have an empty one."""
    # Thinned out where the pages lie: what the tasks send does not grow with their number.
    share = min(1.0, 1.5 * TRAINING_PAGES / max(1, pages.count()))
    chosen = F.pmod(F.xxhash64(source, F.lit("sample")), F.lit(1 << 40)) < int(share * (1 << 40))
    sample = pages.where(chosen & (F.length(source) <= TRAINING_CHARS)).orderBy(F.xxhash64(source)).select(source).limit(TRAINING_PAGES)
    weights = pages.sparkSession.sparkContext.broadcast(fit_blocks([row[0] for row in sample.collect()]))

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, weights.value) for page in batch], dtype=object)

    extract.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return pages.withColumn(column, F.pandas_udf(extract, "string")(source))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    pages = with_main_text(spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
