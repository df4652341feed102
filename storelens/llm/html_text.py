"""Main text of web pages by tag-path ratios.

Text blocks are grouped by their path of tags from the root.  A path whose
blocks are long and well punctuated carries prose; menus and link lists have
short blocks without punctuation.  The two ratios are fused into one score per
block and smoothed along the page, and the blocks above the page's threshold
show which article or main element holds the article.  Where the page has none,
the smallest element around all prose is the article, without the link lists in
it.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.common import read_table

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Elements that never hold article text.
ASIDE = frozenset("head title nav footer aside button select textarea script style noscript template iframe "
                  "object svg canvas dialog menu".split())
#: Words in class, id or role that mark everything but the article, as a form does.  They also stand on
#: wrappers of a whole page (has-sidebar), so a marked element is only left out if the article is elsewhere.
ASIDE_WORDS = frozenset("ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments "
                        "complementary consent contentinfo cookie cookies dialog disqus footer gdpr menu modal nav "
                        "navbar navigation newsletter notice popup promo related replies reply search share sharing "
                        "sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that only say which part of such an element it is.  With any other word the name is about a subject (related-work).
PART_WORDS = frozenset("area bar block body bottom box button buttons container content count form header heading icon icons "
                       "inner item items label left link links list main articles outer panel posts region right row section "
                       "signup slot thread title top unit wrapper".split())
#: An opening tag ends an open element of these kinds.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
        "th": ("td", "th"), "option": ("option",)}
BORDERS = frozenset("ul ol dl table article section div body td th".split())
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
                           "main nav ol p pre section table ul".split())
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
PUNCTUATION = re.compile(r"[.,;:!?。，、！？；：]")
#: Part of the chosen text that the article or main element must hold.
SHARE = 0.8
SMOOTHING = np.array([0.25, 0.5, 0.25])


def marked_aside(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether a name of the element says that it is beside the article.

    Ids of headings repeat the heading, so they say nothing about the element.
    """
    names = " ".join(v for k, v in attrs if v and (k in ("class", "role") or k == "id" and tag not in HEADINGS)).lower().split()
    for name in names:
        words = {w for w in re.split(r"[^a-z]+", name) if len(w) > 1}
        if not words.isdisjoint(ASIDE_WORDS) and words <= ASIDE_WORDS | PART_WORDS:
            return True
    return False


class PageBlocks(HTMLParser):
    """The text blocks of a page: (pieces, tag path, enclosing elements), without what is aside.

    A piece is a text, the marked elements around it, and whether it is inside a link.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[list[tuple[str, tuple[int, ...], bool]], str, tuple[int, ...]]] = []
        self.open: list[tuple[str, int, bool, tuple[int, ...], bool]] = []  # tag, number, aside, marked elements, link
        self.pieces: list[tuple[str, tuple[int, ...], bool]] = []
        self.number = 0
        self.mains: set[int] = set()
        self.articles: dict[int, tuple[int, ...]] = {}  # elements that say they do, and the marked ones around them

    def flush(self) -> None:
        pieces, self.pieces = self.pieces, []
        if any(not text.isspace() for text, *_ in pieces):
            outer = [(tag, number) for tag, number, *_ in self.open if tag not in INLINE]
            self.blocks.append((pieces, "/".join(tag for tag, _ in outer), tuple(number for _, number in outer)))

    def close_to(self, tags: tuple[str, ...], borders: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of these tags with all inside it, unless a border lies between."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] in tags:
                del self.open[k:]
                return
            if self.open[k][0] in borders:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
        if tag in VOID:
            return
        if tag in ENDS_PARAGRAPH:
            self.close_to(("p",), BORDERS)
        if tag in ENDS:
            self.close_to(ENDS[tag], BORDERS - set(ENDS[tag]))
        aside, marks, linked = self.open[-1][2:] if self.open else (False, (), False)
        aside = aside or tag in ASIDE
        if tag == "header" and not any(t in ("article", "main") for t, *_ in self.open):
            aside = True
        self.number += 1
        if not aside and tag not in ("html", "body", "article", "main"):
            if tag == "form" or marked_aside(tag, attrs):
                marks += (self.number,)
        if tag in ("article", "main"):
            self.articles[self.number] = marks
            if tag == "main":
                self.mains.add(self.number)
        self.open.append((tag, self.number, aside, marks, linked or tag == "a" and "href" in dict(attrs)))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        self.close_to((tag,), BORDERS - {tag} if tag in INLINE or tag == "p" else frozenset())

    def handle_data(self, data: str) -> None:
        aside, marks, linked = self.open[-1][2:] if self.open else (False, (), False)
        if not aside:
            self.pieces.append((data, marks, linked))

    def wrappers(self) -> set[int]:
        """The marked elements around the article.

        They are those around most of the prose: of the article and main
        elements, unmarked ones first, or else of the page.
        """
        declared = {n for _, _, outer in self.blocks for n in outer if n in self.articles}
        declared = {n for n in declared if not self.articles[n]} or declared
        prose, other = Counter(), Counter()
        for pieces, _, outer in self.blocks:
            if not declared or not declared.isdisjoint(outer):
                for text, marks, _ in pieces:
                    (prose if PUNCTUATION.search(text) else other)[marks] += len(text)
        if declared and not prose:
            prose = other
        return set(max(prose, key=prose.get, default=()))

    def unmarked(self) -> list[tuple[str, str, tuple[int, ...], bool]]:
        """The blocks without marked elements beside the article: (text, tag path, enclosing elements, only links)."""
        around, blocks = self.wrappers(), []
        for pieces, path, outer in self.blocks:
            pieces = [(text, linked) for text, marks, linked in pieces if around.issuperset(marks)]
            if text := " ".join("".join(t for t, _ in pieces).split()):
                only_links = not any(any(map(str.isalnum, t)) for t, linked in pieces if not linked)
                blocks.append((text, path, outer, only_links and any(linked for _, linked in pieces)))
        return blocks


def path_scores(blocks: list[tuple[str, str, tuple[int, ...], bool]]) -> np.ndarray:
    """Text length times punctuation per block of the same tag path."""
    totals: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for text, path, *_ in blocks:
        total = totals[path]
        total[0] += len(text)
        total[1] += len(PUNCTUATION.findall(text))
        total[2] += 1
    ratios = {path: (chars / count) * (marks + 1) / count for path, (chars, marks, count) in totals.items()}
    return np.array([ratios[path] for _, path, *_ in blocks])


def above_threshold(scores: np.ndarray) -> np.ndarray:
    return scores >= min(scores.std(), scores.max())


def undeclared_article(blocks: list[tuple[str, str, tuple[int, ...], bool]], scores: np.ndarray) -> list[str]:
    """The article's blocks on a page without an element that says it holds one.

    Only links with a low score of their own are left out, and headings over
    nothing else.
    """
    kept, prose = [], []
    under: list[bool | None] = [None] * len(HEADINGS)  # per level: is anything kept below, None if nothing is there
    for (text, path, outer, only_links), high in zip(reversed(blocks), reversed(above_threshold(scores).tolist())):
        tag, level = path.rpartition("/")[2], len(HEADINGS)
        keep = high or not only_links
        if tag in HEADINGS:
            level = HEADINGS.index(tag)
            keep = high or under[level] is not False
        under = [keep or bool(below) for below in under[:level]] + [None] * (len(HEADINGS) - level)
        if keep:
            kept.append((text, outer))
            if high or tag in HEADINGS or PUNCTUATION.search(text):
                prose.append(set(outer))
    around = set.intersection(*prose)
    return [text for text, outer in reversed(kept) if around.issubset(outer)]


def main_text(html: str | None) -> str:
    """The article of a page as one line; empty if it has none."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    page.flush()
    blocks = page.unmarked()
    if not blocks:
        return ""
    scores = path_scores(blocks)
    chosen = above_threshold(np.convolve(np.pad(scores, 1, "edge"), SMOOTHING, "valid"))
    weight: dict[int, int] = defaultdict(int)
    for (text, _, outer, _), good in zip(blocks, chosen):
        for number in outer if good else ():
            weight[number] += len(text)
    most = SHARE * max(weight.values(), default=0)
    article = max((n for n in page.articles if weight[n] >= max(most, 1)), default=0)  # numbered from the outside in
    if not article:
        return " ".join(undeclared_article(blocks, scores))
    # Its title and lead may come before it, in the same main element and in no other article.
    around = next(page.mains.intersection(outer[:outer.index(article)]) for _, _, outer, _ in blocks if article in outer)

    def leads(text: str, path: str, outer: tuple[int, ...], only_links: bool) -> bool:
        return (not around.isdisjoint(outer) and max(outer) < article and page.mains.issuperset(page.articles.keys() & set(outer))
                and not only_links and bool(path.rpartition("/")[2] in HEADINGS or PUNCTUATION.search(text)))

    return " ".join(block[0] for block in blocks if article in block[2] or leads(*block))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Article text of every page: page_id, url, text and n_chars.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined in page order by one space.  A NULL or empty
    page, or one without an article, gives an empty text.  Every input row
    gives a row; other columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(h.as_py()) for h in batch.column(2)), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    source = pages.select(F.col(id_col).cast("long"), F.col(url_col).cast("string"), F.col(html_col))
    return source.mapInArrow(extract, "page_id long, url string, text string").withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Article text of the whole pages table."""
    return extract_main_text(read_table(spark, root, "pages"))
