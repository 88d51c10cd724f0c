"""The main text of web pages, found by their line-block distribution.

Markup is stripped to lines, one for each block element.  A line weighs as many
characters as it has outside links, menus, forms and the like.  Sums over a
sliding window of lines surge where the article begins and dive to nothing
where it ends; the lines between the first and the last such point are the text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprig.session import ship_package

_RAW = "script|style|noscript|template|textarea|title|svg|iframe|object|select|math"
_TAG = re.compile(rf"""<!--.*?(?:-->|$)|<({_RAW})\b(?:[^<>"']|"[^"]*"|'[^']*')*>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>|<[a-zA-Z/!?][^<>]*$""", re.S | re.I)
_BLOCKS = frozenset("address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ASIDE = frozenset("nav footer aside button menu dialog head".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that the next of their kind ends.
_UNCLOSED = frozenset("li dt dd tr td th".split())
_MAY_HIDE = re.compile("hidden|display", re.I)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NOISE = re.compile(r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|masthead|menu|nav\w*|newsletter|notice|popup|promo\w*|related|replies|search|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget")
#: Parts of a name that say nothing about what is in a block.
_NEUTRAL = re.compile(r"\d*|area|articles?|bar|block|body|bottom|box|buttons?|container|content|form|global|group|header|icons?|inner|items?|left|links?|list|main|media|outer|page|panel|posts?|primary|right|secondary|section|site|stories|top|wrap(?:per)?")
#: What readers wrote may well be longer than the article.
_REPLIES = re.compile(r"comments?|disqus|replies")
_HEADER = re.compile(r"""\b(?:class|id)\s*=\s*["']?(?:site-|page-)?header\b""", re.I)
_UNSEEN = frozenset(("hidden", "is-hidden", "visually-hidden", "visuallyhidden"))


def _names(tag: str, attributes: str) -> tuple[bool, list[str]]:
    """Whether a block is hidden, and the parts of its names that are nothing but noise."""
    found = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)}
    hidden = found.get("hidden", "false") != "false" or found.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", found.get("style", "")) is not None
    if tag in _HEADINGS:
        return hidden or not _UNSEEN.isdisjoint(found.get("class", "").split()), []
    noise = []
    for name in [*found.get("class", "").split(), found.get("id", ""), *found.get("role", "").split(), found.get("aria-label", "")]:
        parts = re.split(r"[\s_-]+", name)
        said = [x for x in parts if _NOISE.fullmatch(x)]
        if name in _UNSEEN or said and all(_NOISE.fullmatch(x) or _NEUTRAL.fullmatch(x) for x in parts):
            noise += said or [name]
    return hidden, noise


def _lines(html: str) -> list[tuple[str, int, int, bool]]:
    """The page's blocks of text: text, weight, number of the marked article it is in (0: none), whether it is a heading.

    A block that is noise by its name alone, or that was never closed, stays if it holds most of the text.
    """
    lines: list[tuple[str, int, int, bool]] = []
    homes: list[int] = []  # the noise scope that each line is in
    outer, sure = [0], [False]  # each scope's own scope, and whether it is noise whatever it holds; 0 is the page
    stack: list[tuple[str, int, int, bool]] = []  # open elements with the state before them
    opened: Counter[str] = Counter()
    parts: list[str] = []
    plain = scope = inside = articles = at = 0
    linked = unseen = False

    def end_line() -> None:
        nonlocal plain
        if text := " ".join(unescape("".join(parts)).split()):
            lines.append((text, len(text) if plain else 0, inside and articles, bool(stack) and stack[-1][0] in _HEADINGS))
            homes.append(scope)
        parts.clear()
        plain = 0

    for m in _TAG.finditer(html):
        if m.start() > at and not unseen:
            parts.append(html[at : m.start()])
            plain += 0 if linked and not inside else len(parts[-1].strip())
        at = m.end()
        name, attributes = (m[3] or "").lower(), m[4]
        if name in _BLOCKS:
            end_line()
            linked = False
        elif name == "a":
            linked = not m[2]
        elif name == "br":
            parts.append(" ")
        if m[2]:
            while opened[name]:
                last, before, inside, unseen = stack.pop()
                opened[last] -= 1
                if last == name:
                    sure[scope] |= before != scope and name in _ASIDE
                    scope = before
                    break
                scope = before
            continue
        if not name or name in _VOID:
            continue
        if stack and name in _BLOCKS and (stack[-1][0] == "p" or stack[-1][0] == name and name in _UNCLOSED):
            last, scope, inside, unseen = stack.pop()
            opened[last] -= 1
        hidden, noise = _names(name, attributes) if attributes and (name in _BLOCKS or _MAY_HIDE.search(attributes)) else (False, [])
        if name not in _BLOCKS and not hidden and not (stack and stack[-1][0] == name):
            continue
        stack.append((name, scope, inside, unseen))
        opened[name] += 1
        unseen |= hidden
        if name in _BLOCKS and name not in ("body", "html") and (noise or name in _ASIDE or name == "form" or not inside and (name == "header" or _HEADER.search(attributes))):
            outer.append(scope)
            sure.append(any(_REPLIES.fullmatch(x) for x in noise))
            scope = len(outer) - 1
        if name in ("article", "main"):
            articles += not inside
            inside += 1
    if not unseen:
        parts.append(html[at:])
        plain += len(html[at:].strip())
    end_line()
    marked, sums = any(x[2] for x in lines), [0] * len(outer)
    for (_, weight, mark, _), home in zip(lines, homes, strict=True):
        sums[home] += weight if mark or not marked else 0
    for i in range(len(outer) - 1, 0, -1):
        sums[outer[i]] += sums[i]
    dropped = [False] * len(outer)
    for i in range(1, len(outer)):
        dropped[i] = dropped[outer[i]] or sure[i] or 2 * sums[i] <= sums[0]
    return [line for line, home in zip(lines, homes, strict=True) if not dropped[home]]


def main_text(html: str | None, window: int = 3, share: float = 0.2, enough: int = 80, trust: int = 4) -> str:
    """The article's blocks, joined by line ends; empty if the page has none.

    ``window`` lines are summed at a time.  The article goes from the first to the last stretch whose peak is
    ``enough`` characters, or ``share`` of the highest if that is less, with a linked heading right before it.  A page
    that marks one ``article`` or ``main`` has its text there alone.  Several may be teasers of other pages: they are
    the text if their highest peak, counted ``trust`` times, is the page's, and left out if not.
    """
    lines = _lines(html or "")
    weights, marks = np.array([x[1] for x in lines], np.int64), np.array([x[2] for x in lines], np.int64)
    if not weights.any():
        return ""
    block = np.ones(window, np.int64)  # the last window that holds line i has its sum at i + window - 1
    sums, marked = np.convolve(weights * (marks == 0), block), np.convolve(weights * (marks > 0), block)
    by_marks = bool(marked.any()) and (marks[marks > 0].min() == marks.max() or trust * marked.max() >= sums.max())
    sums = marked if by_marks else sums
    edges = np.flatnonzero(np.diff(np.r_[0, sums > 0, 0])).reshape(-1, 2)
    least = 0 if by_marks else min(enough, share * sums.max())
    accepted = [(surge, dive - window + 1) for surge, dive in edges if sums[surge:dive].max() >= least]
    first, last = accepted[0][0], accepted[-1][1]
    while first and lines[first - 1][3] and (marks[first - 1] > 0) == by_marks:
        first -= 1
    return "\n".join(x[0] for x in lines[first:last] if (x[2] > 0) == by_marks)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"page_id": batch["page_id"], "url": batch["url"], "text": pa.array([main_text(x.as_py()) for x in batch["html"]], pa.string())})


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page; a page without html or without an article has an empty text.

    Character references are decoded and white space in a block becomes one space; blocks stand in page order,
    one a line.  Repeated rows stay, and other columns are ignored.
    """
    ship_package(pages.sparkSession)
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id long, url string, text string")


def article_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every stored page with its length in characters."""
    return extract_articles(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
