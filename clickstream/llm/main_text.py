"""The main text of web pages, found by the ratios of their tag paths."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from math import sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold the text of an article.
LEFT_OUT_TAGS = frozenset(
    "head title script style noscript template nav footer aside form button select textarea menu dialog iframe object svg canvas audio video".split())
# Elements that end a run of text before and after them.
BLOCK_TAGS = frozenset(
    "html body main article section header div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "blockquote pre figure figcaption address details summary center hr br".split()) | LEFT_OUT_TAGS
# Elements without content or end tag.
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that hold one piece of text each, never a whole article.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption blockquote pre summary address".split())
# Which open elements a start tag ends, up to the nearest of the others.
ENDED_BY = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}
# Words in a class, id or role that name a part beside the article.
LEFT_OUT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs "
    "header masthead footer sidebar aside complementary widget cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe "
    "subscription signup login search form share sharing social related recommended comment comments discussion replies respond disqus pagination pager "
    "toolbar contentinfo skip".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?…，。；：！？、،؛؟।]")

#: The part of the content that the element around the article holds at least.
MOST = 0.9


class _Page(HTMLParser):
    """Collects a page's runs of text with the elements they stand in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.ignored = [""], [0], [False]
        self.open, self.text, self.linked, self.in_link = [0], [], 0, 0
        self.blocks: list[tuple[int, str, float]] = []  # (element, text, part of it in links)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            element = next(e for e in reversed(self.open) if self.tags[e] in BLOCK_TAGS or not e)
            self.blocks.append((element, text, min(1.0, self.linked / len(text))))
        self.text, self.linked = [], 0

    def _close(self, place: int) -> None:
        self.end_block()
        del self.open[place:]
        self.in_link = sum(self.tags[e] == "a" for e in self.open)

    def _beside(self, tag: str, attributes: dict[str, str | None]) -> bool:
        if tag in LEFT_OUT_TAGS or "hidden" in attributes or attributes.get("aria-hidden") == "true" or _HIDDEN.search(attributes.get("style") or ""):
            return True
        inside = any(self.tags[e] in ("article", "main") for e in self.open)
        if tag == "header":
            return not inside
        if tag in ("html", "body", "main", "article"):
            return False
        names = " ".join(attributes.get(a) or "" for a in ("class", "id", "role"))
        return any(w.lower() in LEFT_OUT_WORDS for w in _WORDS.findall(names))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag in BLOCK_TAGS and tag != "br":
            ended = next((i for i in reversed(range(1, len(self.open))) if self.tags[self.open[i]] == "p"), None)
            if ended:
                self._close(ended)
        if tag in ENDED_BY:
            same, outer = (names.split() for names in ENDED_BY[tag])
            for i in reversed(range(1, len(self.open))):
                name = self.tags[self.open[i]]
                if name in same:
                    self._close(i)
                if name in same or name in outer:
                    break
        if tag in EMPTY_TAGS:
            return
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.ignored.append(self.ignored[self.open[-1]] or self._beside(tag, dict(attrs)))
        self.open.append(len(self.tags) - 1)
        self.in_link += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        place = next((i for i in reversed(range(1, len(self.open))) if self.tags[self.open[i]] == tag), None)
        if place is None:
            return
        if tag in BLOCK_TAGS:
            self._close(place)
        elif not any(self.tags[e] in BLOCK_TAGS for e in self.open[place:]):
            del self.open[place:]
            self.in_link = sum(self.tags[e] == "a" for e in self.open)

    def handle_data(self, data: str) -> None:
        if not self.ignored[self.open[-1]]:
            self.text.append(data)
            self.linked += len(data) if self.in_link else 0

    def ancestors(self, element: int) -> Iterator[int]:
        while element:
            yield element
            element = self.parents[element]


def _path_scores(page: _Page) -> list[float]:
    """For each run of text, how much its tag path looks like an article's.

    Length and punctuation are summed over all runs with the same path, from the
    root to the run, and divided by their number. Both ratios are smoothed over the
    neighbours in page order, and then fused: text scores high that is both long and
    punctuated, and not made of links.
    """
    sums: dict[str, list[float]] = defaultdict(lambda: [0, 0, 0, 0])
    paths = []
    for element, text, linked in page.blocks:
        paths.append("/".join(page.tags[e] for e in page.ancestors(element)))
        for i, value in enumerate((1, len(text), len(_PUNCTUATION.findall(text)), linked)):
            sums[paths[-1]][i] += value
    ratios = {p: (length / n, marks / n, 1 - linked / n) for p, (n, length, marks, linked) in sums.items()}
    padded = [paths[0], *paths, paths[-1]]
    scores: dict[str, list[float]] = defaultdict(list)
    for i, path in enumerate(paths):
        length, marks = (sum(w * ratios[padded[i + k]][c] for k, w in enumerate((0.1, 0.8, 0.1))) for c in (0, 1))
        scores[path].append(sqrt(length * (marks + 0.1)) * ratios[path][2])
    return [sum(scores[p]) / len(scores[p]) for p in paths]


def main_text(html: str | None) -> str:
    """The text of the article in a page, its runs of text joined by single spaces."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.end_block()
    if not page.blocks:
        return ""
    scores = _path_scores(page)
    mean = sum(scores) / len(scores)
    limit = sqrt(sum((s - mean) ** 2 for s in scores) / len(scores))
    held: dict[int, int] = defaultdict(int)
    for (element, text, _), score in zip(page.blocks, scores):
        if score >= limit:
            for outer in page.ancestors(element):
                held[outer] += len(text)
    # From the outside in, to the innermost element that still holds the article.
    most = MOST * max(held.values(), default=0)
    around = max((e for e, n in held.items() if n >= most and page.tags[e] in BLOCK_TAGS - TEXT_TAGS), default=0)
    whole = [e for e in page.ancestors(around) if page.tags[e] in ("article", "main")]
    around = whole[0] if whole else around
    return " ".join(text for element, text, _ in page.blocks if not around or around in page.ancestors(element))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``page_id, url, html``; other columns don't matter.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments are left out; of what remains, tag paths with much punctuated text
    show which element holds the article. White space inside a run of text becomes
    one space. Null and empty pages, and those without an article, have the text
    ''. Repeated rows are repeated in the result.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    kept = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    return kept.mapInArrow(extract, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")
