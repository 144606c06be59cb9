"""The main text of web pages, found by how text is distributed over their lines.

Markup is stripped first, and each block-level piece of text becomes a line. Text of
menus, adverts, forms and the like leaves an empty line behind. Then text lengths are
summed over sliding windows of lines. Where the sum surges, the article begins; where
it dives to nothing, the article ends. The text lines between stay, short ones included.

Where a page marks its article itself, lines outside it count as empty and any text
inside makes a surge, so even a one-word article is found whole.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines in a window, and characters in one that make a surge on pages that do not mark their article.
WINDOW, SURGE = 3, 150
BATCH_ROWS = 200

# Comments, elements whose content is not markup, and single tags. As in browsers, an unfinished one reaches to the end.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    |<(script|style|title|textarea|iframe|noembed|noframes|xmp)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)
    |<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)
    |<[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section select "
    "summary table tbody template tfoot thead tr ul".split()
)
SPACES = frozenset("br img td th".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOT_TEXT = frozenset(
    "aside audio button canvas datalist dialog footer form head label map menu nav noscript object search select svg template video".split()
)
# Names and roles that pages give to parts around the article, as whole words of a class, id or role.
AROUND = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies copyright disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination paywall popup promo promoted promotion recommended related replies reply respond search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe subscription toolbar".split()
)
PAGE_HEADERS = frozenset(("header", "site-header", "page-header", "global-header"))
NAMED = re.compile(r"""(?:^|\s)(class|id|role|style|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?(?=[\s/]|$)""", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Elements that also end where one of these begins, or where the list or table around them ends.
FOLLOWED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
}
NESTS = frozenset("ul ol menu dl table".split())


class Line(NamedTuple):
    text: str
    linked: int  # characters inside links
    in_article: bool
    is_title: bool


class Part:
    """An open element around the article. Elements inside it need not be closed properly."""

    def __init__(self, name: str):
        self.name, self.depth, self.nested = name, 1, 0

    def ends_at(self, name: str, closes: bool) -> bool:
        """Whether it ends with, or before, the next tag."""
        if self.name == "p":
            return name in BLOCKS
        if self.name == "form" and name in ("article", "main", "h1"):
            return True  # The form was drawn around the whole page.
        if self.name in FOLLOWED_BY:
            if not self.nested and (name in NESTS or name == self.name if closes else name in FOLLOWED_BY[self.name]):
                return True
            self.nested += (name in NESTS) * (-1 if closes else 1)
            return False
        self.depth += (name == self.name) * (-1 if closes else 1)
        return not self.depth


def is_around(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element belongs to what surrounds an article, or is not shown."""
    if name in NOT_TEXT or name == "header" and not in_article:
        return True
    if name in ("html", "body", "main"):
        return False
    for key, value in NAMED.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or key == "aria-hidden" and value.lower() == "true":
            return True
        if key == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.IGNORECASE):
            return True
        if key in ("class", "id", "role"):
            for part in value.split():
                words = [word.lower() for word in WORD.findall(part)] or [""]
                if name == "article":  # Its class often lists topics, which may be anything.
                    words = [word for word in words if word.startswith("comment")] or [""]
                if not AROUND.isdisjoint(words) and words[0] not in ("no", "has", "with", "without"):
                    return True
                if part.lower() in PAGE_HEADERS and not in_article:
                    return True
    return False


def lines(page: str) -> list[Line]:
    """The page's lines in order. Those of parts around the article are there, but empty."""
    found, runs = [], []
    linked, in_link, articles, is_title, part = 0, False, 0, False, None

    def end_line() -> None:
        text = " ".join("".join(runs).split())
        if text:
            found.append(Line(text, linked, articles > 0, is_title))
        runs.clear()

    def add(text: str) -> int:
        runs.append(html.unescape(text))
        return len(text.strip()) if in_link else 0

    at = 0
    for tag in MARKUP.finditer(page):
        if tag.start() > at and not part:
            linked += add(page[at : tag.start()])
        at = tag.end()
        if not tag[3]:
            continue
        name, closes = tag[3].lower(), bool(tag[2])
        if part and not part.ends_at(name, closes):
            if name in BLOCKS:
                found.append(Line("", 0, False, False))
            continue
        part = None
        if name in BLOCKS:
            end_line()
            linked = 0
        elif name in SPACES:
            runs.append(" ")
        if name == "a":
            in_link = not closes
        elif name in ("article", "main"):
            articles = max(articles + (-1 if closes else 1), 0)
        elif name == "h1":
            is_title = not closes
        if not closes and name not in VOID and is_around(name, tag[4], articles > 0):
            if name in BLOCKS:
                found.append(Line("", 0, False, False))
            part = Part(name)
    if not part:
        add(page[at:])
    end_line()
    return found


def main_text(page: str) -> str:
    """The text of the page's article: its blocks in order, with an empty line between them."""
    found = lines(page)
    marked = any(line.in_article for line in found)
    shown = [len(line.text) if (line.in_article if marked else 2 * line.linked <= len(line.text)) else 0 for line in found]
    sums = [sum(shown[k : k + WINDOW]) for k in range(len(shown))]
    surge = 1 if marked else min(SURGE, max(sums, default=0))
    kept, k = [], 0
    while k < len(found):
        if not shown[k] or sums[k] < surge:
            k += 1
            continue
        dive = next((end for end in range(k, len(found)) if not sums[end]), len(found))
        # The window may reach back to lines before the title.
        begin = k if marked else max((n for n in range(k, min(k + WINDOW, dive)) if found[n].is_title), default=k)
        kept += [found[n].text for n in range(begin, dive) if shown[n]]
        k = dive
    return "\n\n".join(kept)


def extract_text(pages: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``pages``, text (the page's article) and n_chars, its code points, for every row.

    The article comes without menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    comments of readers. Character references are decoded, and white space inside a block is one
    space. A null or empty page, or one without text, gives an empty text. Broken markup is read as far as
    it goes. Repeated rows stay, other columns are ignored, and no pages give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (batch.slice(first, BATCH_ROWS) for batch in batches for first in range(0, batch.num_rows, BATCH_ROWS)):
            texts = [main_text(page.as_py() or "") for page in some.column("_html")]
            columns = [*(some.column(name) for name in keep), pa.array(texts, pa.string()), pa.array([len(text) for text in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "text", "n_chars"])

    rows = pages.select(*keep, F.col("html").alias("_html"))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pages.select(*keep).dtypes)
    return rows.mapInArrow(run, f"{schema}, text string, n_chars bigint")
