"""Main text of web pages by scoring the element tree.

Every block of text gives points for its length and its commas to the elements around it, fewer the further out they are.
An element's points are discounted by the share of its text that stands in links.  The best element is taken, or
the article around it; without one, those of its siblings that score well and the headings and paragraphs beside it.  Elements that are never part of an article (menus, forms, adverts, comments and so on) are left
out from the start, but not those that only look so and hold the article themselves.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that start and end a block of text.
BLOCKS = frozenset("address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
LEFT_OUT = frozenset("aside button dialog footer head header iframe menu nav noscript object script select style svg template textarea title".split())
#: Words in class, id and role that mark elements as not part of the article.
MARKED = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|header|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Parts of class names that say what an element has beside it or lacks, not what it is.
BESIDE = re.compile(r"(?<![^\s_-])(?:has|with|no)[_-]\S*", re.I)
#: Share of the page's text from which a marked element counts as the page's frame.
FRAME = 0.8
#: Elements that an opening element of the same kind ends.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
#: Share of the best score from which a sibling is kept.
SIBLING = 0.2
#: Share of text in links up to which a heading or paragraph beside the best element is kept.
LINKED = 0.25
#: Elements that say themselves that they hold the article.
ARTICLES = ("article", "main")
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")


class _Element:
    __slots__ = ("tag", "parent", "out", "marked", "in_marked", "in_article", "frame", "kept", "points", "size", "linked", "total")

    def __init__(self, tag: str, parent: _Element | None, out: bool, marked: bool):
        self.tag, self.parent, self.out, self.marked = tag, parent, out, marked
        self.in_marked = marked or parent is not None and parent.in_marked
        self.in_article = tag in ARTICLES or parent is not None and parent.in_article
        self.frame = self.kept = False
        self.points, self.size, self.linked, self.total = 0.0, 0, 0, 0


class _Reader(HTMLParser):
    """Collects blocks of text, each with the element that it stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.at = _Element("", None, False, False)
        self.elements = [self.at]  # parents come before their children
        self.blocks: list[tuple[_Element, str]] = []
        self.text: list[str] = []
        self.links = self.linked = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            holder = self.at
            while holder.tag and holder.tag not in BLOCKS:
                holder = holder.parent
            self.blocks.append((holder, text))
            holder.size += len(text)
            holder.linked += min(self.linked, len(text))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end_block()
            element = self.at
            while element.tag and (element.tag not in BLOCKS or element.tag == "p"):
                if element.tag == "p" or element.tag == tag:
                    self.at = element.parent
                element = element.parent
            if tag in SELF_ENDING and self.at.tag == tag:
                self.at = self.at.parent
        elif tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            marks = [v for k, v in attrs if v and k in ("class", "id", "role")]
            marked = tag == "form" or tag not in ("html", "body", *ARTICLES) and any(MARKED.search(BESIDE.sub("", m)) for m in marks)
            self.at = _Element(tag, self.at, self.at.out or tag in LEFT_OUT or marked and tag not in BLOCKS, marked)
            self.elements.append(self.at)
            element = self.at.parent if tag in ARTICLES else None
            while element and not element.frame:
                element.frame, element = True, element.parent
            self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        element = self.at
        while element.tag and element.tag != tag:
            element = element.parent
        if not element.tag:
            return
        if tag in BLOCKS:
            self._end_block()
        while self.at is not element.parent:
            self.links -= self.at.tag == "a"
            self.at = self.at.parent

    def handle_data(self, data: str) -> None:
        if not self.at.out:
            self.text.append(data)
            self.linked += len(data) if self.links > 0 else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """As in any browser, a section of unknown kind ends at the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def close(self) -> None:
        super().close()
        self._end_block()


def _leave_out_marked(elements: list[_Element], blocks: list[tuple[_Element, str]]) -> list[tuple[_Element, str]]:
    """The blocks outside marked elements.

    Where no article has a paragraph outside them, those around an article or nearly all of the text are the page's frame.
    """
    for holder, text in blocks:
        holder.total += len(text)
    for element in reversed(elements[1:]):
        element.parent.total += element.total
    found = any(h.in_article and not h.in_marked and h.tag not in HEADINGS for h, _ in blocks)
    least = FRAME * elements[0].total
    for element in elements:
        element.marked = element.marked and (found or not element.frame and element.total < least)
        element.in_marked = element.marked or element.parent is not None and element.parent.in_marked
    return [(holder, text) for holder, text in blocks if not holder.in_marked]


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by an empty line; empty if there are none."""
    reader = _Reader()
    reader.feed(html or "")
    reader.close()
    elements = reader.elements
    blocks = _leave_out_marked(elements, reader.blocks)
    if not blocks:
        return ""
    for holder, text in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        inner = holder.tag in ("p", "pre", "li", "td") or holder.tag[:1] == "h" and holder.tag[1:].isdigit()
        element = (holder.parent if inner else holder) or holder
        element.points += points * (1 - holder.linked / max(1, holder.size))
    for element in reversed(elements[1:]):
        element.parent.points += element.points / 2
    best = max(elements, key=lambda e: e.points)
    around = best
    while around and around.tag not in ARTICLES:
        around = around.parent
    best, least = around or best, SIBLING * best.points
    for element in elements:
        beside = element.parent is best.parent and (element.points >= least or not around and element.tag in ("p", *HEADINGS) and element.linked <= LINKED * element.size)
        element.kept = element is best or beside or element.parent is not None and element.parent.kept
    return "\n\n".join(text for holder, text in blocks if holder.kept)


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``; null and empty pages have an empty text.

    Broken markup is read as far as it makes sense, and rows are independent of each other.
    """
    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), text(F.col(html)).alias("text"))
    return rows.withColumn("n_chars", F.length("text").cast("bigint"))
