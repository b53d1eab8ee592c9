"""The main text of web pages, by text-to-tag ratio.

The standard library's parser streams a page's tags and text.  Each block of
text becomes a line with its ratio of characters to tags.  Smoothed over
neighbouring lines, the ratio is high in the content and low in menus and lists
of links.  The lines above the threshold point to the element that holds the
content, and all its blocks are the result, short ones included.  Without an
article element, that is the smallest one with no heading, paragraph or dense
text outside it.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never content.
SKIPPED = frozenset(
    "head title nav header footer aside form button select textarea script style noscript template iframe object svg "
    "canvas dialog menu".split()
)
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar".split())
# Whole classes and ids that clearly mark adverts, notices, sidebars and reader comments, inside an article too.
INSERTS = frozenset(
    "ad ads advert advertisement advertising ad-slot ad-banner ad-container sponsored newsletter newsletter-signup subscribe "
    "comment comments comment-list comments-area disqus sidebar side-bar related related-posts related-articles recommended "
    "cookie-notice cookie-banner share-buttons social-share breadcrumb breadcrumbs pagination".split()
)
# Whole classes and ids that mark the page around an article.  Each part of the name has to be a word
# for that, so names made from a section's heading, such as related-work, do not match.
_AROUND = (
    r"(?:ads?|adverts?|advertisements?|advertising|sponsor|sponsors|sponsored|promo|promos|banner|nav|navbar|navigation|menu|breadcrumbs?|"
    r"sidebar|side-bar|footer|header|masthead|cookies?|consent|notice|gdpr|popup|modal|overlay|newsletter|subscribe|signup|login|"
    r"comments?|disqus|replies|respond|related|recommended|share|sharing|social|toolbar|widget|pagination|pager)"
)
_PLACE = r"(?:site|top|bottom|left|right|global|bar|box|slot|area|list|links|buttons?|icons|container|wrapper|wrap|thread|form|posts|articles)"
SKIPPED_NAMES = re.compile(rf"(?:{_PLACE}[_-])*{_AROUND}(?:[_-](?:{_AROUND}|{_PLACE}))*", re.IGNORECASE)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that can hold the content as a whole.
HOLDERS = frozenset("article main section div td body html".split())
ARTICLES = frozenset(("article", "main"))
PROSE = HEADINGS | {"p"}
# An open element of these kinds ends when another of the same kind begins.
_SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SIGMA = 1.0
# Part of the selected text that the content's element must hold.
_MOST = 0.8
# Characters to a tag from which text is dense on any page: about a sentence, more than a menu's entry.
_DENSE = 80

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _named_as_skipped(tag: str, names: str, ident: str, in_article: bool) -> bool:
    """Whether an element's class or id says that it is not content."""
    if in_article:
        return not INSERTS.isdisjoint(names.lower().split()) or (tag not in HEADINGS and ident.strip().lower() in INSERTS)
    return tag not in HEADINGS and any(map(SKIPPED_NAMES.fullmatch, [*names.split(), ident.strip()]))


@dataclass
class Line:
    """A block of text, the tags that stand in it, the number of the element around it, and whether it is a heading or paragraph."""

    text: str
    tags: int
    holder: int
    prose: bool


class _Blocks(HTMLParser):
    """Collects a page's blocks of text that are not in skipped elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        # Elements that can hold the content, numbered in page order, each with the one around it.
        self.kinds: list[str] = ["html"]
        self.parents: list[int] = [0]
        self.open: list[tuple[str, bool, bool]] = []
        self.names: Counter[str] = Counter()
        self.skipped = 0
        self.prose = 0
        self.articles = 0
        self.holder = 0
        self.pieces: list[str] = []
        self.tags = 0

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed, and counting them takes time."""
        return j

    def end_block(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            self.lines.append(Line(text, self.tags, self.holder, self.prose > 0))
            self.tags = 0
        self.pieces = []

    def _pop(self) -> str:
        tag, holds, skipped = self.open.pop()
        self.names[tag] -= 1
        if holds:
            self.holder = self.parents[self.holder]
        self.skipped -= skipped
        self.prose -= tag in PROSE
        self.articles -= tag in ARTICLES
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if not self.skipped:
            self.tags += 1
            if tag in BLOCKS:
                self.end_block()
            elif tag == "br":
                self.pieces.append(" ")
        if tag in VOID:
            return
        ends = _SELF_CLOSING.get(tag, {"p"} if tag in BLOCKS else ())
        while self.open and self.open[-1][0] in ends:
            self._pop()
        # An article's own header has its title and lead.
        skip = tag in SKIPPED and not (tag == "header" and self.articles)
        if attrs and not skip and tag not in ("html", "body", "article", "main"):
            named = dict(attrs)
            skip = (named.get("role") or "").lower() in SKIPPED_ROLES or "hidden" in named
            skip = skip or _named_as_skipped(tag, named.get("class") or "", named.get("id") or "", self.articles > 0)
        if tag in HOLDERS:
            self.parents.append(self.holder)
            self.holder = len(self.kinds)
            self.kinds.append(tag)
        self.open.append((tag, tag in HOLDERS, skip))
        self.names[tag] += 1
        self.skipped += skip
        self.prose += tag in PROSE
        self.articles += tag in ARTICLES

    def handle_endtag(self, tag: str) -> None:
        if not self.skipped:
            self.tags += 1
            if tag in BLOCKS:
                self.end_block()
        if self.names[tag]:
            while self._pop() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.pieces.append(data)


_REACH = np.arange(-int(3 * SIGMA), int(3 * SIGMA) + 1)
_BELL = np.exp(-(_REACH**2) / (2 * SIGMA**2))


@lru_cache(maxsize=1024)
def _bell_inside(lines: int) -> np.ndarray:
    """For each line of a page, the total weight of the neighbours that exist."""
    return np.convolve(np.ones(lines), _BELL)[len(_BELL) // 2 :][:lines]


def smooth(values: list[float]) -> list[float]:
    """Gaussian smoothing over neighbouring lines."""
    return (np.convolve(values, _BELL)[len(_BELL) // 2 :][: len(values)] / _bell_inside(len(values))).tolist()


def two_clusters(values: list[float]) -> float:
    """The threshold between a low and a high group: halfway between their means, found by iteration."""
    threshold = sum(values) / len(values)
    while True:
        high = [v for v in values if v > threshold]
        low = [v for v in values if v <= threshold]
        if not high or not low:
            return threshold
        moved = (sum(high) / len(high) + sum(low) / len(low)) / 2
        if abs(moved - threshold) < 1e-6 * (1 + abs(threshold)):
            return threshold
        threshold = moved


def main_text(html: str | None) -> str:
    """The page's content: white space in a block made one space, blocks joined by line breaks."""
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    lines = parser.lines
    if not lines:
        return ""
    own = [len(x.text) / max(1, x.tags) for x in lines]
    ratio = smooth(own)
    threshold = min(two_clusters(ratio), max(ratio))
    # For each element the selected text and the lines of content in it, and the last element inside it.
    held, inside, last = [0] * len(parser.kinds), [0] * len(parser.kinds), list(range(len(parser.kinds)))
    for line, value, alone in zip(lines, ratio, own):
        held[line.holder] += len(line.text) * (value >= threshold)
        inside[line.holder] += line.prose or alone >= min(threshold, _DENSE)
    for element in range(len(held) - 1, 0, -1):
        around = parser.parents[element]
        held[around] += held[element]
        inside[around] += inside[element]
        last[around] = max(last[around], last[element])
    # From the outermost element inwards: an article is taken whole, others only if they leave no content of the last one outside.
    best = 0
    for element, size in enumerate(held):
        if size >= _MOST * held[0]:
            if parser.kinds[element] in ARTICLES:
                best = element
                break
            if inside[element] == inside[best]:
                best = element
    return "\n".join(x.text for x in lines if best <= x.holder <= last[best])


def extract_text(pages: DataFrame, html_col: str, keep: list[str]) -> DataFrame:
    """The main text of every whole page: the columns ``keep`` and ``text``, one row for each input row.

    Null or empty html, and a page without content, give an empty text.  Broken
    markup is read as far as it goes.  Rows may repeat; other columns are ignored.
    """
    kept = pages.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(f"`{html_col}`"), F.lit("")).alias("text"))
    schema = kept.schema

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(cell.as_py()) for cell in batch.column(len(keep))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], texts], schema.names)

    return kept.mapInArrow(of_batches, schema)
