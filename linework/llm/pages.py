"""Main text of web pages, from flat blocks of text.

A page is cut into blocks at its block-level tags.  Each block is described by
the number and link density of its words, those of the blocks before and after
it, and whether a tag around it marks article or surroundings.  A decision
tree, grown from a small labelled table, says which blocks are main text.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.batches import Rows, map_rows

#: Labelled blocks: words and link density of the block, of the one before and
#: of the one after; zone (1 in an article, -1 in surroundings, 0 in neither);
#: 1 for main text.
EXAMPLES = """
  8 0.0    2 1.0   45 0.0   1  1
 45 0.0    8 0.0   60 0.0   1  1
  2 0.0   60 0.0   30 0.0   1  1
 30 0.0    2 0.0    1 0.0   1  1
  1 0.0   30 0.0    9 0.2   1  1
120 0.1   15 0.0    0 0.0   1  1
  6 1.0   80 0.0   70 0.0   1  1
 12 0.5   40 0.0   20 0.0   1  1
  3 0.0    0 0.0    0 0.0   1  1
  3 0.0    5 0.0    6 1.0   1  1
  2 0.0    0 0.0    8 0.5   1  1
  5 0.0    3 1.0   12 1.0   1  1
  8 0.0    5 0.0    0 0.0   1  1
  8 0.0    4 1.0    6 0.2   1  1
  7 0.3    4 0.0    6 0.5   1  1
  6 1.0    3 0.0   12 0.0   1  1
  9 0.9   40 0.0    3 0.0   1  1
  4 1.0    5 1.0    6 1.0   1  1
  1 1.0    0 0.0    1 1.0  -1  0
  1 0.0    1 1.0    1 1.0  -1  0
 12 0.0    1 1.0    8 0.0  -1  0
 40 0.0    6 0.0   12 0.0  -1  0
150 0.0   60 0.0   90 0.0  -1  0
  9 0.2   50 0.0    0 0.0  -1  0
 25 0.0   80 0.0   30 0.1  -1  0
  3 0.0   70 0.0   60 0.0  -1  0
 50 0.0    9 0.0   70 0.0   0  1
 70 0.1   50 0.0    2 0.0   0  1
 22 0.0   60 0.0   40 0.0   0  1
 18 0.0    3 1.0   55 0.0   0  1
  9 0.0   50 0.0   48 0.0   0  1
  5 0.0   42 0.0   75 0.0   0  1
  7 0.0    2 1.0   64 0.0   0  1
 35 0.2   10 0.0    4 1.0   0  1
 55 0.0   60 0.0    0 0.0   0  1
 90 0.0    0 0.0    0 0.0   0  1
 30 0.0   25 0.0    0 0.0   0  1
  2 1.0    3 1.0    2 1.0   0  0
  4 0.0    2 1.0    3 1.0   0  0
  3 1.0   60 0.0    5 1.0   0  0
 40 0.9    3 1.0    2 1.0   0  0
 25 0.7   50 0.0   30 0.8   0  0
  6 0.0    4 1.0    5 0.2   0  0
  8 0.0    5 0.0    0 0.0   0  0
  7 0.3    4 0.0    6 0.5   0  0
  2 0.0    0 0.0    3 1.0   0  0
 21 0.0   40 0.0    6 1.0   0  1
 24 0.0    3 1.0   40 0.1   0  1
 40 0.0   30 0.0   12 0.2   0  1
 45 0.0    0 0.0   60 0.1   0  1
 60 0.0    4 1.0    3 1.0   0  1
 80 0.1   70 0.0   50 0.1   0  1
120 0.0   90 0.0   80 0.1   0  1
120 0.0    2 1.0    1 1.0   0  1
200 0.1    6 0.0   30 0.9   0  1
400 0.0    0 0.0    5 1.0   0  1
  8 0.0   50 0.0   70 0.1   0  1
  4 0.0    5 0.0    6 0.0   0  1
  3 0.0    4 0.0    3 0.0   0  1
  7 0.0    6 0.0    2 0.0   0  1
  2 0.0   60 0.0    4 0.0   0  1
  6 0.0   70 0.0    5 1.0   0  1
  5 0.0   45 0.1    2 1.0   0  1
 14 0.0   60 0.0    0 0.0   0  1
  5 0.0   60 0.0    0 0.0   0  1
 10 0.0    3 0.0    5 1.0   0  1
 12 0.1    4 0.0   30 0.1   0  1
 16 0.0    2 0.0    4 0.9   0  1
 20 0.0    1 0.0   90 0.0   0  1
 28 0.1    5 0.0    2 1.0   0  1
 33 0.0    3 1.0    8 0.0   0  1
 10 0.0    2 1.0    3 0.0   0  1
 11 0.0    0 0.0   20 0.1   0  1
 17 0.0    0 0.0    3 1.0   0  1
 26 0.0    5 1.0    0 0.0   0  1
  8 0.0    5 0.0   40 0.0   0  1
  8 0.0   60 0.0    0 0.0   0  1
  8 0.0    3 0.0    6 0.0   0  1
  3 0.0    3 1.0   10 1.0   0  0
  2 1.0    3 1.0   70 0.0   0  0
  2 0.0    5 1.0   12 1.0   0  0
 12 0.0   60 0.0   45 0.1   0  1
  5 0.0    3 1.0   80 0.1   0  1
 14 0.0   35 0.1    4 1.0   0  1
 90 0.9    4 1.0    3 1.0   0  0
200 0.9   80 0.0    2 1.0   0  0
 60 0.8   90 0.1    0 0.0   0  0
"""

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot th "
    "thead title tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = frozenset("head script style template noscript title textarea select iframe svg object".split())
OUTER_TAGS = frozenset("nav footer aside menu dialog button".split())
#: Whole class names and ids of surroundings: what they are, with words for their place before and for their parts after.
#: Names that only mention them, such as "with-sidebar" or "comments-open", tell nothing about what is inside.
OUTER_NAME = re.compile(
    r"(?:(?:article|blog|bottom|desktop|dropdown|entry|global|google|left|main|mobile|page|post|primary|right|secondary|site|sticky|top)[_-]+)*"
    r"(?:ads?|advert[a-z]*|alerts?|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|gdpr|menu|nav[a-z]*|newsletter|"
    r"notice|popup|promo[a-z]*|related|replies|share|sharing|side[_-]?bar|social|sponsor[a-z]*|subscribe|widgets?)"
    r"(?:[_-]+(?:ads?|area|articles?|banner|bar|block|body|bottom|box|buttons?|container|content|footer|form|icons?|inner|items?|left|"
    r"links?|list|menu|message|nav|notice|overlay|popup|posts?|respond|right|section|signup|slot|space|text|thread|top|unit|widgets?|wrap|wrapper|"
    r"[0-9][0-9a-z]*))*",
    re.IGNORECASE,
)
OUTER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert".split())
#: Lines that claim a copyright, which stand below the main text.
COPYRIGHT = re.compile(r"(?:©|\(c\)|copyright)(?:\W|\(c\)|copyright)*[12][0-9]{3}\b|©|.{0,200}\ball rights reserved\W*$", re.IGNORECASE)
ARTICLE_TAGS = frozenset(("article", "main"))
#: Zones of an article inside surroundings and of a form outside an article, until the whole page is read.
INNER_ARTICLE, FORM = 2, 3
#: Start tags that end an open paragraph, and those that end an open tag of their own kind.
ENDS_PARAGRAPH = BLOCK_TAGS - {"body", "html", "option", "title", "button", "summary", "legend"}
ENDS_ITSELF = frozenset("li dd dt tr td th option".split())


class BlockParser(HTMLParser):
    """Collects ``blocks``: (text, words, words in links, zone)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, int, bool]] = []  # tag, zone, hidden
        self.text: list[str] = []
        self.linked: list[str] = []
        self.count: Counter[str] = Counter()  # open tags by name

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            zone = self.open[-1][1] if self.open else 0
            if zone in (0, FORM) and COPYRIGHT.match(text):
                zone = -1
            self.blocks.append((text, len(text.split()), len("".join(self.linked).split()), zone))
        self.text, self.linked = [], []

    def _close(self, at: int) -> None:
        self._end_block()
        self.count.subtract(tag for tag, _, _ in self.open[at:])
        del self.open[at:]

    def _close_open(self, kind: str) -> None:
        """Close the innermost open ``kind``, unless another block is open inside it."""
        if not self.count[kind]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            tag = self.open[at][0]
            if tag == kind:
                self._close(at)
            if tag in BLOCK_TAGS:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS:
            if tag == "hr":
                self._end_block()
            return
        if tag in BLOCK_TAGS:
            self._end_block()
            if tag in ENDS_PARAGRAPH:
                self._close_open("p")
            if tag in ENDS_ITSELF:
                self._close_open(tag)
        zone, hidden = self.open[-1][1:] if self.open else (0, False)
        named = dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}".split()
        outer = tag in OUTER_TAGS or named.get("role") in OUTER_ROLES or any(map(OUTER_NAME.fullmatch, names)) and tag not in ("body", "html")
        if tag in ARTICLE_TAGS and not any(self.count[t] for t in ARTICLE_TAGS):
            zone = INNER_ARTICLE if outer or zone < 0 else 1
        elif outer or tag == "header" and zone in (0, FORM) or tag == "form" and zone in (1, INNER_ARTICLE):
            zone = -1
        elif tag == "form" and zone == 0:
            zone = FORM
        self.count[tag] += 1
        self.open.append((tag, zone, hidden or tag in HIDDEN_TAGS or "hidden" in named))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.count[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if tag in BLOCK_TAGS:
                    self._close(at)
                else:
                    self.count[tag] -= 1
                    del self.open[at]
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][2]):
            self.text.append(data)
            if self.count["a"]:
                self.linked.append(data + " ")

    def close(self) -> None:
        super().close()
        self._close(0)
        # Articles in surroundings are comments or teasers, unless the page has no other.
        inner = -1 if any(zone == 1 for *_, zone in self.blocks) else 1
        # A form is one of the surroundings, unless it is put around most of the page's text.
        words = Counter()
        for _, n, _, zone in self.blocks:
            words[zone] += n
        form = 0 if words[FORM] > words[0] + words[1] + words[INNER_ARTICLE] else -1
        final = {INNER_ARTICLE: inner, FORM: form}
        self.blocks = [(*block, final.get(zone, zone)) for *block, zone in self.blocks]


def grow_tree(x: np.ndarray, y: np.ndarray):
    """A decision tree by Gini impurity: a class, or (feature, limit, tree up to it, tree above)."""
    if y.min() == y.max():
        return int(y[0])
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= limit
            impurity = sum(part.sum() * y[part].mean() * (1 - y[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, float(limit), low
    if best is None:
        return int(y.mean() >= 0.5)
    _, feature, limit, low = best
    return feature, limit, grow_tree(x[low], y[low]), grow_tree(x[~low], y[~low])


def default_tree():
    table = np.array([line.split() for line in EXAMPLES.strip().splitlines()], float)
    return grow_tree(table[:, :-1], table[:, -1])


def main_text(html: str, tree) -> str:
    """Main text of one page, a line for each block."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    shape = [(0, 0.0), *((words, linked / words) for _, words, linked, _ in parser.blocks), (0, 0.0)]
    kept = []
    for i, (text, _, _, zone) in enumerate(parser.blocks):
        features, node = (*shape[i + 1], *shape[i], *shape[i + 2], zone), tree
        while isinstance(node, tuple):
            feature, limit, low, high = node
            node = low if features[feature] <= limit else high
        if node:
            kept.append(text)
    return "\n".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    White space inside a block becomes one space.  A page without main text, or
    whose ``html`` is null or empty, has an empty text.  Unclosed and crossed
    tags are closed where the next block begins.  Repeated rows are extracted
    alike.
    """
    tree = default_tree()

    def work(rows: Rows) -> Rows:
        for page, url, html in rows:
            text = main_text(html or "", tree)
            yield page, url, text, len(text)

    slim = pages.select(F.col("page_id").cast("long"), "url", "html")
    return map_rows(slim, work, "page_id long, url string, text string, n_chars long")
