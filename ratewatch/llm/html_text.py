"""The main text of web pages.

A page is cut into flat blocks of text, one for each stretch between tags that
start a new line. A decision tree looks at the words and link density of a
block and of its neighbours, and at what the containers around it claim to be,
and says whether the block belongs to the article. A container that holds most of
the page's text is no furniture, whatever it is called. The tree is trained here on a
small labelled table. Scripts, styles, form fields and hidden parts never become
blocks.

Character references are decoded and white space inside a block becomes one
space. A null or empty page has no text, very long pages are read whole, and repeated
rows are extracted each. An empty table gives no rows. Input columns named like a new
one are replaced.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewatch.llm.page_examples import PAGES

#: Elements that start a new block.
BREAKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol "
    "option p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is not text to read. <head> isn't among them: all it may
#: hold is silent anyway, and whatever else comes ends it, with or without </head>.
SILENT = frozenset(
    "button canvas datalist iframe input noscript object script select style svg template "
    "textarea title video audio".split()
)
#: Elements without an end tag.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
#: What a button or a list of choices can't hold: it ends there, with or without end tag.
PHRASES_ONLY = frozenset("button select datalist".split())
NOT_PHRASES = BREAKS - {"div", "option", "hr"}
#: Elements that are page furniture, wherever they stand.
FURNITURE = frozenset("aside dialog footer form menu nav".split())
#: Words in class, id or role that say the same of any element.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies "
    "footer header masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo promoted related share sharing sidebar social sponsor sponsored subscribe toolbar "
    "widget".split()
)
#: The same for what readers write, which an inner <article> doesn't redeem.
READER_NAMES = frozenset("comment comments disqus replies reply respond".split())
#: Names with one of these tell of a state, not of what the element is: has-comments.
STATES = frozenset(
    "closed disabled enabled has hide is no off on open show with without".split()
)
#: A container with more than this share of the page's text, in several blocks, isn't
#: furniture, whatever it claims.
MOST_TEXT = 2 / 3

NONE, ARTICLE, WEAK, STRONG = 0, 1, -1, -2


@dataclass
class Container:
    tag: str
    outer: int  # the number of the container around it, -1 for none
    claim: int
    words: int = 0  # outside links, here and further in
    blocks: int = 0


class Blocks(HTMLParser):
    """Collects (text, words, words in links, container) for each block of a page,
    and its containers in the order of their start. `heard` are elements that are
    not silent though they should be, since they never end."""

    def __init__(self, heard: frozenset[str] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.heard = heard
        self.found, self.pieces, self.linked = [], [], []
        self.containers: list[Container] = []
        self.open: list[int] = []
        self.silent: str | None = None
        self.silent_depth = self.links = 0

    def flush(self) -> None:
        words = "".join(self.pieces).split()
        if words:
            in_links = len("".join(self.linked).split())
            self.found.append((" ".join(words), len(words), in_links, self.open[-1] if self.open else -1))
        self.pieces, self.linked = [], []

    def handle_starttag(self, tag, attrs):
        if self.silent in PHRASES_ONLY and tag in NOT_PHRASES:
            self.silent = None
        if self.silent:
            self.silent_depth += tag == self.silent
            return
        if tag == "body":  # whatever stood open before it ends here
            self.open.clear()
        if tag in SILENT and tag not in self.heard:
            if tag not in VOID:
                self.silent, self.silent_depth = tag, 1
            return
        if tag == "a":
            self.links = 1
        elif tag == "br":
            self.handle_data(" ")
        if tag in BREAKS:
            self.flush()
            if tag not in VOID and tag != "p":
                self.containers.append(Container(tag, self.open[-1] if self.open else -1, claim_of(tag, attrs)))
                self.open.append(len(self.containers) - 1)

    def handle_endtag(self, tag):
        if self.silent:
            self.silent_depth -= tag == self.silent
            if not self.silent_depth or tag == "head":
                self.silent = None
            return
        if tag == "a":
            self.links = 0
        if tag in BREAKS:
            self.flush()
            for at in range(len(self.open) - 1, -1, -1):
                if self.containers[self.open[at]].tag == tag:
                    del self.open[at:]
                    break

    def handle_data(self, data):
        if not self.silent:
            self.pieces.append(data)
            if self.links:
                self.linked.append(data)


def claim_of(tag: str, attrs: list[tuple[str, str | None]]) -> int:
    """What a start tag by itself says of its content."""
    if tag in ("html", "body"):
        return NONE
    names = set()
    for name, value in attrs:
        if name in ("class", "id", "role"):
            for words in map(re.compile("[a-z]+").findall, (value or "").lower().split()):
                names.update(words if STATES.isdisjoint(words) else ())
        elif name == "hidden" or name == "style" and "display:none" in (value or "").replace(" ", ""):
            return STRONG
    if tag in FURNITURE or names & READER_NAMES:
        return STRONG
    if tag in ("article", "main"):
        return ARTICLE
    return WEAK if tag == "header" or names & FURNITURE_NAMES else NONE


def parsed(html: str) -> Blocks:
    """The blocks of a page. An element that should be silent but doesn't end would
    swallow the rest of the page, so the page is then read again without its silence."""
    heard: frozenset[str] = frozenset()
    while True:
        parser = Blocks(heard)
        parser.feed(html)
        if not re.match("<[a-zA-Z/!?]", parser.rawdata):  # else the page breaks off within a tag
            parser.close()
        parser.flush()
        if parser.silent is None or parser.silent in ("script", "style"):
            return parser
        heard |= {parser.silent}


def blocks(html: str) -> list[tuple[str, int, int, int]]:
    """(text, words, words in links, claim) for each block of a page. The claim is
    what the containers around the block say of it, as far as that is believable."""
    page = parsed(html)
    for _, words, linked, at in page.found:
        if at >= 0:
            page.containers[at].words += words - linked
            page.containers[at].blocks += 1
    for container in reversed(page.containers):
        if container.outer >= 0:
            page.containers[container.outer].words += container.words
            page.containers[container.outer].blocks += container.blocks
    most = MOST_TEXT * sum(words - linked for _, words, linked, _ in page.found)
    claims: list[int] = []
    for container in page.containers:
        outer = claims[container.outer] if container.outer >= 0 else NONE
        own = container.claim
        if own < 0 and container.words > most and container.blocks > 1:
            own = ARTICLE if container.tag == "article" else NONE
        if outer == STRONG or own == NONE or own == WEAK and container.tag == "header" and outer == ARTICLE:
            own = outer
        claims.append(own)
    found = [(text, words, linked, claims[at] if at >= 0 else NONE) for text, words, linked, at in page.found]
    # The headline may stand in a header before the article. A site's name is a link.
    headlines = [k for k, (*_, at) in enumerate(page.found) if at >= 0 and page.containers[at].tag == "h1"]
    if headlines and all(found[k][3] < 0 for k in headlines):
        for k in headlines:
            text, words, linked, claim = found[k]
            if claim == WEAK and 2 * linked < words and ARTICLE in claims:
                found[k] = (text, words, linked, ARTICLE)
                break
    return found


def features(found: list[tuple[str, int, int, int]]) -> np.ndarray:
    """Per block: its claim, then words and link density of it, of the block
    before and of the block after."""
    own = np.array([(n, linked / n) for _, n, linked, _ in found], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    claims = np.array([[claim] for *_, claim in found], float).reshape(-1, 1)
    return np.hstack([claims, own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])


def grow(rows: np.ndarray, labels: np.ndarray, depth: int):
    """A decision tree by Gini impurity: (column, threshold, low side, high
    side), or the share of article blocks at a leaf."""
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return share
    best = (len(labels) * share * (1 - share), None, None)
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] < threshold
            cost = sum(len(s) * s.mean() * (1 - s.mean()) for s in (labels[low], labels[~low]))
            if cost < best[0] - 1e-9:
                best = (cost, column, threshold)
    _, column, threshold = best
    if column is None:
        return share
    low = rows[:, column] < threshold
    sides = (grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1))
    return (column, threshold, *sides)


def decide(tree, rows: np.ndarray) -> np.ndarray:
    """Whether each row ends in a leaf with mostly article blocks."""
    if not isinstance(tree, tuple):
        return np.full(len(rows), tree >= 0.5)
    column, threshold, below, above = tree
    low = rows[:, column] < threshold
    out = np.empty(len(rows), bool)
    out[low], out[~low] = decide(below, rows[low]), decide(above, rows[~low])
    return out


@cache
def trained_tree(depth: int = 5):
    """The tree for the labelled examples; the same in every process."""
    filler = "some words that stand for a sentence of the page here."
    rows, labels = [], []
    for page in PAGES:
        found = blocks("".join(html for _, html in page).replace("~", filler))
        if len(found) != len(page):
            raise ValueError("a labelled fragment must hold exactly one block")
        rows.append(features(found))
        labels.extend(label for label, _ in page)
    return grow(np.vstack(rows), np.array(labels, float), depth)


def main_text(html: str) -> str:
    """The article's blocks in page order, joined by a space."""
    found = blocks(html)
    if not found:
        return ""
    return " ".join(b[0] for b, keep in zip(found, decide(trained_tree(), features(found))) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """The pages with `text` in place of `html`, and its length `n_chars`."""
    kept = [c for c in pages.columns if c not in ("html", "text", "n_chars")]

    def rows(batches):
        for batch in batches:
            texts = [main_text(h) if h else "" for h in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], pa.array(texts, pa.string())], [*kept, "text"]
            )

    schema = T.StructType([*pages.select(*kept).schema.fields, T.StructField("text", T.StringType())])
    out = pages.select(*kept, "html").mapInArrow(rows, schema)
    return out.withColumn("n_chars", F.length("text").cast("long"))
