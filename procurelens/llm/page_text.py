"""Main text of web pages.

A page is cut into leaf blocks: the runs of text between block-level tags.  A
linear-chain conditional random field labels each block as main text or not,
from the tags above it and the look of its text.  It learns from pages that
mark their article themselves, each seen a second time without those marks, so
that it also reads pages that have none.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.common import map_texts

#: A tag whose ``>`` is missing ends before the next ``<`` outside quotes, so that no tag is searched through the rest of the page.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea)(?=[\s/>])(?:[^<>\"']|\"[^\"]*\"|'[^']*')*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:._-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)(?:>|(?=<))",
    re.S | re.I,
)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements whose content is not text of the page, if they are closed.
HIDDEN = frozenset("noscript template svg iframe select button object".split())
#: Tags inside a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Tags that hold a part of a page.
PARTS = frozenset("article main section div nav header footer aside form ul ol table menu dialog figure details".split())
ASIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
#: Words in a class, id or role that tell what a part holds.
ASIDE_NAME = re.compile(
    r"(?<![a-z])(?:nav|navbar|navigation|menu|masthead|header|footer|sidebar|aside|cookies?|consent|notice|banner|ads?|advert\w*|promo\w*|sponsor\w*|related|recommend\w*|share|sharing|social|comments?|replies|disqus|login|signup|subscribe|newsletter|breadcrumbs?|pagination|pager|popup|modal|widget|toolbar|complementary|contentinfo|search)(?![a-z])",
    re.I,
)
MAIN_NAME = re.compile(r"(?<![a-z])(?:article|main|content|post|entry|story|prose)(?![a-z])", re.I)

#: Features of a block, and the weights that training starts from and stays near.
PRIOR = {
    "part=main": 2.0,
    "part=aside": -4.0,
    "part=open": 0.0,
    "tag=heading": 0.5,
    "tag=p": 0.5,
    "tag=li": -0.3,
    "tag=cell": 0.0,
    "tag=other": -0.3,
    "links=none": 0.3,
    "links=some": 0.0,
    "links=all": -2.0,
    "words<4": -0.5,
    "words<12": 0.0,
    "words<30": 0.5,
    "words>=30": 1.0,
    "sentence": 0.5,
    "copyright": -1.0,
}
FEATURE = {name: i for i, name in enumerate(PRIOR)}


@dataclass
class Block:
    """One leaf block: its text, the features that hold, and whether the page itself marks it as article (None: no marks)."""

    text: str
    features: list[int]
    marked: bool


def part_of(tag: str, attributes: str, above: str) -> str:
    """Whether the part that ``tag`` opens is main text, an aside, or undecided, given the part above it."""
    names = " ".join(NAMED.findall(attributes)) if "=" in attributes else ""
    if tag in ASIDE_TAGS or names and ASIDE_NAME.search(names):
        return "aside"
    if tag in ("article", "main"):
        return "main"
    if tag == "header" and above != "main":
        return "aside"
    if above == "open" and names and MAIN_NAME.search(names):
        return "main"
    return above


def hidden_parts(tokens: list[re.Match[str]]) -> dict[int, int]:
    """First and last token of each hidden element; a closing tag belongs to the latest open one, and what stays open hides nothing."""
    last: dict[int, int] = {}
    opened: dict[str, list[int]] = {name: [] for name in HIDDEN}
    for i, token in enumerate(tokens):
        name = (token.group(3) or "").lower()
        if name not in HIDDEN:
            continue
        if token.group(2):
            if opened[name]:
                last[opened[name].pop()] = i
        elif name == "svg" and token.group(4).endswith("/"):
            last[i] = i
        else:
            opened[name].append(i)
    return last


def cut(html: str) -> list[Block]:
    """The blocks of a page in order; markup that is broken or left open never hides text."""
    blocks: list[Block] = []
    stack: list[tuple[str, str]] = [("", "open")]
    still_open = Counter[str]()
    pieces: list[str] = []
    linked, in_link, tag_now = 0, False, "other"

    def close() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                blocks.append(Block(text, describe(text, linked, stack[-1][1], tag_now), stack[-1][1] == "main"))
            pieces.clear()
        linked = 0

    at = 0
    tokens = list(TOKEN.finditer(html))
    hidden = hidden_parts(tokens)
    for i, token in enumerate(tokens):
        start = token.start()
        if start < at:
            continue
        if start > at:
            pieces.append(html[at:start])
            if in_link:
                linked += start - at
        at = tokens[hidden.get(i, i)].end()
        name = token.group(3)
        if not name or i in hidden:
            continue
        name, closing = name.lower(), token.group(2)
        if name in INLINE:
            if name == "a":
                in_link = not closing
            elif name in ("br", "img"):
                pieces.append(" ")
            continue
        close()
        in_link = False
        if name in PARTS:
            if not closing:
                stack.append((name, part_of(name, token.group(4), stack[-1][1])))
                still_open[name] += 1
            while closing and still_open[name]:
                ended = stack.pop()[0]
                still_open[ended] -= 1
                if ended == name:
                    break
        if closing:
            tag_now = "other"
        elif name in ("p", "li"):
            tag_now = name
        elif len(name) == 2 and name[0] == "h" and name[1].isdigit():
            tag_now = "heading"
        else:
            tag_now = "cell" if name in ("td", "th", "dd", "dt") else "other"
    if at < len(html):
        pieces.append(html[at:])
    close()
    return blocks


def describe(text: str, linked: int, part: str, tag: str) -> list[int]:
    """The numbers of the features that hold for a block."""
    words = text.count(" ") + 1
    found = [
        FEATURE["part=" + part],
        FEATURE["tag=" + tag],
        FEATURE["links=none" if not linked else "links=all" if 2 * linked > len(text) else "links=some"],
        FEATURE["words<4" if words < 4 else "words<12" if words < 12 else "words<30" if words < 30 else "words>=30"],
    ]
    if text[-1] in ".!?:;\"'”»":
        found.append(FEATURE["sentence"])
    if "©" in text:
        found.append(FEATURE["copyright"])
    return found


@dataclass
class BlockTagger:
    """Weights of main text against the rest, and of staying (0) or changing (1) between neighbours."""

    weights: np.ndarray
    change: float

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of a page's blocks (Viterbi)."""
        weights, cost = self.weights.tolist(), self.change
        back: list[tuple[bool, bool]] = []
        off = on = 0.0
        for block in blocks:
            emit = sum([weights[f] for f in block.features])
            from_on, from_off = on + cost > off, off + cost > on
            back.append((from_on, from_off))
            off, on = (on + cost if from_on else off), (off + cost if from_off else on) + emit
        label, labels = on > off, []
        for from_on, from_off in reversed(back):
            labels.append(label)
            label = (not from_off) if label else from_on
        return labels[::-1]


def fit_tagger(pages: list[tuple[list[list[int]], list[bool]]], steps: int = 150) -> BlockTagger:
    """Maximise the conditional likelihood of labelled block sequences, with a pull towards the starting weights.

    All pages advance together through the forward and backward passes.
    """
    prior = np.array([*PRIOR.values(), -1.0])
    theta = prior.copy()
    longest = max((len(labels) for _, labels in pages), default=0)
    if not longest:
        return BlockTagger(theta[:-1], float(theta[-1]))
    n = len(pages)
    x = np.zeros((longest, n, len(PRIOR)), np.float32)
    y = np.zeros((longest, n), np.int64)
    real = np.zeros((longest, n), bool)
    for i, (features, labels) in enumerate(pages):
        for t, known in enumerate(features):
            x[t, i, known] = 1
        y[: len(labels), i] = labels
        real[: len(labels), i] = True
    both = real[1:] & real[:-1]
    changes = ((y[1:] != y[:-1]) & both).sum()
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        emit = np.zeros((longest, n, 2))
        emit[:, :, 1] = x @ theta[:-1].astype(np.float32)
        move = np.array([[0, theta[-1]], [theta[-1], 0]])
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        forward[0] = emit[0]
        for t in range(1, longest):
            now = np.logaddexp.reduce(forward[t - 1][:, :, None] + move, axis=1) + emit[t]
            forward[t] = np.where(real[t][:, None], now, forward[t - 1])
        for t in range(longest - 2, -1, -1):
            now = np.logaddexp.reduce(move + (backward[t + 1] + emit[t + 1])[:, None, :], axis=2)
            backward[t] = np.where(real[t + 1][:, None], now, 0)
        total = np.logaddexp.reduce(forward[-1], axis=1)
        on = np.exp(np.minimum(forward[:, :, 1] + backward[:, :, 1] - total, 0)) * real
        pair = sum(np.exp(forward[:-1, :, a] + theta[-1] + emit[1:, :, b] + backward[1:, :, b] - total) for a, b in ((0, 1), (1, 0)))
        gradient = np.append(np.einsum("tn,tnf->f", on - y * real, x), (pair * both).sum() - changes)
        gradient += 0.5 * (theta - prior)
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return BlockTagger(theta[:-1], float(theta[-1]))


def train(pages: DataFrame, most_pages: int = 300, most_blocks: int = 500) -> BlockTagger:
    """Fit on pages (page_id, html) that mark their article, at most ``most_pages``, chosen by a hash of their ids.

    Pages of more than ``most_blocks`` blocks are not learned from, which bounds
    the memory that fitting takes.  Each page is used twice: as it is, and with the hints of its parts hidden.
    """

    def compute(texts: list[str | None]) -> dict[str, list]:
        cuts = [cut(t or "") for t in texts]
        return {"features": [[b.features for b in page] for page in cuts], "marked": [[b.marked for b in page] for page in cuts]}

    chosen = pages.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(most_pages)
    sample = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id")
    rows = map_texts(sample, compute, "features array<array<int>>, marked array<boolean>", text="html", keep=("page_id",))
    hidden = {FEATURE["part=main"], FEATURE["part=aside"]}
    seen = []
    for row in rows.where(f"exists(marked, m -> m) and exists(marked, m -> not m) and size(marked) <= {most_blocks}").orderBy("page_id").limit(most_pages).collect():
        seen.append((row["features"], row["marked"]))
        blind = [[FEATURE["part=open"] if f in hidden else f for f in block] for block in row["features"]]
        seen.append((blind, row["marked"]))
    return fit_tagger(seen)


def extract_main_text(pages: DataFrame, tagger: BlockTagger) -> DataFrame:
    """``page_id``, ``url`` and ``text``: the main text of each whole page.

    Character references are decoded, white space inside a block becomes one
    space, and the chosen blocks are joined by one line break in page order.
    ``text`` is empty for a NULL or empty page and where no block is main text.
    One row per row of ``pages``, whose other columns are not read.
    """

    def compute(texts: list[str | None]) -> dict[str, list]:
        out = []
        for html in texts:
            blocks = cut(html or "")
            out.append("\n".join(b.text for b, main in zip(blocks, tagger.decode(blocks), strict=True) if main))
        return {"text": out}

    return map_texts(pages, compute, "text string", text="html", keep=("page_id", "url"))
