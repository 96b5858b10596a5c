"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped to lines, one for each block element. Notices, adverts and
other page furniture leave no line, so a box inside the article does not
interrupt it; lines of links carry no text length. Lengths are summed over a
sliding window of lines: the sum surges where text begins and dives to nothing
where it ends, and the text from the first surge to the last dive is kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3
# Characters in a window that make a surge; on a page with less text, its fullest window does.
SURGE = 86
# A line is a menu when links hold at least this share of its text.
LINK_SHARE = 0.8
# Lines in an article or main element count so many times their length, and their links count as text.
ARTICLE_WEIGHT = 4

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-zA-Z][^>]*>", re.S | re.I)
_HINT = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HIDDEN = re.compile(r"""\bhidden\b(?!\s*=\s*["']?false)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

# Elements that begin a new line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody "
    "td tfoot th thead tr ul".split())
# Elements that never hold the article, and words in class or id that say so.
FURNITURE = frozenset("nav footer aside form menu button dialog head".split())
FURNITURE_WORDS = frozenset(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments comentarios consent "
    "cookie cookies copyright disqus footer gdpr legal login masthead menu modal nav navbar navigation newsletter "
    "notice notices pagination pager popup promo promoted promotion related replies respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe subscription toolbar widget".split())
# An element that one of these words names too is the article if it holds most of the page's text, unless it holds comments.
ARTICLE_WORDS = frozenset("article story post entry content body main text".split())
COMMENT_WORDS = frozenset("comment comments comentarios disqus respond replies".split())
# Elements whose closing tag may be left out: start tags that end them, and parents that end them.
_LIST, _TABLE = frozenset("ul ol menu".split()), frozenset("table thead tbody tfoot".split())
OPEN_ENDED = {
    "p": (BLOCKS, BLOCKS - {"p"}), "li": (frozenset({"li"}), _LIST),
    "dt": (frozenset({"dt", "dd"}), frozenset({"dl"})), "dd": (frozenset({"dt", "dd"}), frozenset({"dl"})),
    "td": (frozenset({"td", "th", "tr"}), _TABLE | {"tr"}), "th": (frozenset({"td", "th", "tr"}), _TABLE | {"tr"}),
    "tr": (frozenset({"tr"}), _TABLE),
}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main") and "comment" not in attributes.lower():
        return False
    if _HIDDEN.search(attributes):
        return True
    return not FURNITURE_WORDS.isdisjoint(_hints(attributes))


def _hints(attributes: str) -> set[str]:
    """The words in an element's class, id, role and label."""
    return {word for hint in _HINT.findall(attributes)
            for word in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", hint).lower())}


def page_lines(html: str, spared: frozenset[int] = frozenset()) -> list[tuple[str, int, bool]]:
    """Lines of a page without its furniture: text, its characters inside links, and whether an article or h1 holds it.

    ``spared`` has the places of elements that are kept whatever they are called.
    """
    lines: list[tuple[str, int, bool]] = []
    parts: list[str] = []
    linked: list[str] = []
    skipped: list[str] = []  # open elements from the outermost piece of furniture on
    doubtful: dict[int, int] = {}  # characters in furniture that may be the article, by its place
    articles = links = at = box = 0
    heading = False

    def end_line() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text and not skipped:
            lines.append((text, len(" ".join(unescape(" ".join(linked)).split())), articles > 0 or heading))
        elif text and box in doubtful:
            doubtful[box] += len(text)
        parts.clear()
        linked.clear()

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at:token.start()])
            if links:
                linked.append(parts[-1])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS or tag in FURNITURE:
            end_line()
        elif tag == "br":
            parts.append(" ")
        closing, attributes = token[2] == "/", token[4]
        if skipped and skipped[0] in OPEN_ENDED:
            starts, parents = OPEN_ENDED[skipped[0]]
            if tag not in skipped and tag in parents if closing else len(skipped) == 1 and tag in starts:
                skipped.clear()
        if skipped:
            if closing and tag in skipped:
                while skipped.pop() != tag:
                    pass
            elif not closing and tag not in VOID and (
                    tag == skipped[0] or tag in FURNITURE or skipped[0] in OPEN_ENDED and tag in _LIST | {"dl", "table"}):
                skipped.append(tag)
        elif not closing and tag not in VOID and token.start() not in spared and _is_furniture(tag, attributes, articles > 0):
            end_line()
            skipped.append(tag)
            box, words = token.start(), _hints(attributes)
            if tag not in FURNITURE and words & ARTICLE_WORDS and not words & COMMENT_WORDS and not _HIDDEN.search(attributes):
                doubtful[box] = 0
        elif tag in ("article", "main"):
            articles = max(0, articles + (-1 if closing else 1))
        elif tag == "a":
            links = 0 if closing else 1
        elif tag == "h1":
            heading = not closing
    parts.append(html[at:])
    end_line()
    total = sum(len(text) for text, _, _ in lines) + sum(doubtful.values())
    most = frozenset(place for place, n in doubtful.items() if 2 * n > total)
    return page_lines(html, spared | most) if most else lines


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    lines = page_lines(html or "")
    lengths = [ARTICLE_WEIGHT * len(text) if article else 0 if inside >= LINK_SHARE * len(text) else len(text)
               for text, inside, article in lines]
    start, end = _surge_to_dive(lengths)
    if sum(len(text) for text, _, article in lines[start:end] if article) >= SURGE:
        # Short lines before and after a marked article, such as the site's name, are not part of it.
        def apart(i: int) -> bool:
            return not lines[i][2] and lengths[i] < SURGE

        while apart(start):
            start += 1
        while apart(end - 1):
            end -= 1
    return "\n".join(line[0] for line, n in zip(lines[start:end], lengths[start:end]) if n)


def _surge_to_dive(lengths: list[int]) -> tuple[int, int]:
    """Where the first stretch with a surge begins and the last one ends; a stretch lies between empty windows."""
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lengths))]
    needed = min(SURGE, max(sums, default=0))
    surges = [i for i, total in enumerate(sums) if total and total >= needed]
    if not surges:
        return 0, 0
    start, end = surges[0], surges[-1]
    while start and sums[start - 1]:
        start -= 1
    while end < len(sums) and sums[end]:
        end += 1
    return start, end


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of every page. One row per input row; a null or empty page has empty text."""
    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"],
                                "text": [main_text(h) for h in batch["html"]]})

    found = pages.select("page_id", "url", "html").mapInPandas(texts, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
