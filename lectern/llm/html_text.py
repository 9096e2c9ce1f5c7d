"""Main text of web pages by line-block distribution.

Markup is stripped so that each block element begins a line. Elements that are no part of an article leave
an empty line. Text lengths are then summed over a sliding window of lines. Where the sum rises from
nothing the text surges; where it falls back to nothing it dives. What lies between is a stretch of text.

The stretches locate the article. One within an article or main element widens to all of that element.
Others count only if they are longer than all text in such elements: then the long ones widen to the
smallest element around them, so that short lines at an article's edge are not lost. Links outside article
and main elements have no length, as menus are made of them.
"""

from __future__ import annotations

import html
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lectern.llm.words import slices

WINDOW = 3  # lines
SHARE = 0.25  # of the longest stretch

RAW = "script style noscript template iframe svg canvas math object title textarea select".split()
ASIDE = "nav footer aside form menu dialog button".split()
BLOCKS = set("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer
form frameset h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th
thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Words in a class, id or role that mark an element as no part of the article.
MARKS = set("""ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments commentlist consent
cookie cookies complementary contentinfo disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices
pagination pager popup promo promoted promotion related replies reply respond search share sharing sidebar signup social sponsor
sponsored subscribe toolbar widget""".split())
#: Words that may stand beside such a mark in one name. Any other, as in `has-sidebar` or `related-work`, makes it no mark.
PLACES = set("""area bar block bottom box buttons container form global group inner item items left links list main outer panel posts
primary reader right secondary section site slot sticky top unit user wrap wrapper""".split())
HOLDERS = set("article div main section td".split())  # what a stretch may widen to
SIBLINGS = set("dd dt li option p td th tr".split())  # end where the next one begins

_TAG = re.compile(
    r"<!--.*?(?:-->|$)|<(" + "|".join(RAW) + r")\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[!?/][^>]*>", re.S | re.I)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)


def is_mark(name: str) -> bool:
    """Whether a whole class name, id or role says that an element is no part of the article."""
    words = set(re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name))
    words = {w.lower() for w in words}
    return not words.isdisjoint(MARKS) and words <= MARKS | PLACES


def _apart(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is a menu, footer, advert or the like."""
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if tag in ("body", "html", "main", "article"):
        return False
    return any(is_mark(name) for named in _NAMED.findall(attributes) for name in named.strip("\"'").split())


def _ends(tags: list[re.Match]) -> dict[int, int]:
    """For each element that ends before the page does, the number of the tag that begins it and of the one that ends it."""
    ends: dict[int, int] = {}
    stack: list[tuple[str, int]] = []
    held = Counter()

    def end(i: int) -> str:
        tag, begin = stack.pop()
        held[tag] -= 1
        ends[begin] = i
        return tag

    for i, m in enumerate(tags):
        tag = (m[3] or "").lower()
        if not tag or tag in VOID or m[4].endswith("/"):
            continue
        if m[2]:
            while held[tag] and end(i) != tag:
                pass
            continue
        if stack and (stack[-1][0] == "p" and tag in BLOCKS or stack[-1][0] == tag and tag in SIBLINGS):
            end(i)
        stack.append((tag, i))
        held[tag] += 1
    return ends


@dataclass
class Page:
    """Lines of text, how much of each counts, and which lines elements span."""

    lines: list[str]
    lengths: list[int]
    articles: list[tuple[int, int]]  # outermost article and main elements
    holders: list[tuple[int, int]]


def page_lines(page: str) -> Page:
    """Take a page apart. Gaps of WINDOW empty lines stand around article and main elements."""
    tags = list(_TAG.finditer(page))
    ends = _ends(tags)
    inner = [i for i, m in enumerate(tags) if m[3] and not m[2] and m[3].lower() in ("article", "main")]
    out = Page([], [], [], [])
    text: list[str] = []
    closing_at: dict[int, list[tuple[int, bool]]] = {}  # by tag, first line of the elements that end there, and whether they are articles
    own, links, article_end, at, i = 0, 0, -1, 0, 0

    def end_line() -> None:
        nonlocal own
        line = " ".join(html.unescape("".join(text)).split())
        if line:
            out.lines.append(line)
            out.lengths.append(own)
        text.clear()
        own = 0

    def gap(lines: int = WINDOW) -> None:
        end_line()
        out.lines.extend([""] * lines)
        out.lengths.extend([0] * lines)

    while i <= len(tags):
        m = tags[i] if i < len(tags) else None
        piece, at = page[at : m.start() if m else len(page)], m.end() if m else at
        if piece:
            text.append(piece)
            own += 0 if links and article_end < 0 else len(piece.strip())
        for begin, is_article in closing_at.pop(i, ()):
            end_line()
            (out.articles if is_article else out.holders).append((begin, len(out.lines)))
            if is_article:
                article_end = -1
                gap()
        i += 1
        if not m or not m[3]:
            continue
        closing, tag = bool(m[2]), m[3].lower()
        if tag == "a":
            links = max(0, links + (-1 if closing else 1))
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            links = 0
            end_line()
        if closing or tag in VOID:
            continue
        end = ends.get(i - 1, len(tags))
        if tag in ("article", "main") and article_end < 0:
            gap()
            article_end = end
            closing_at.setdefault(end, []).append((len(out.lines), True))
        elif end < len(tags) and _apart(tag, m[4], article_end >= 0) and bisect(inner, end) == bisect(inner, i - 1):
            gap(1)
            explicit = tags[end][2] and tags[end][3].lower() == tag
            i, at = (end + 1, tags[end].end()) if explicit else (end, tags[end].start())
        elif tag in HOLDERS:
            closing_at.setdefault(end, []).append((len(out.lines), False))
    end_line()
    return out


def stretches(lengths: list[int]) -> list[tuple[int, int, int]]:
    """(length, first line, line after) of all text between a surge and the dive that follows."""
    found, start = [], None
    sums = [sum(lengths[i : i + WINDOW]) for i in range(len(lengths))]
    for i, total in enumerate([*sums, 0]):
        if total and start is None:
            start = next(k for k in range(i, len(lengths)) if lengths[k])
        elif not total and start is not None:
            found.append((sum(lengths[start:i]), start, i))
            start = None
    return found


def main_text(page: str | None) -> str:
    """The article's blocks in page order, joined by a space; empty if there is no text."""
    parts = page_lines(page or "")
    found = stretches(parts.lengths)
    kept = [False] * len(parts.lines)
    outside, inside = [], 0
    spans = iter(sorted(parts.articles))
    span = next(spans, None)
    for length, a, b in found:
        while span and span[1] <= a:
            span = next(spans, None)
        if span and span[0] <= a:
            inside += length
            kept[span[0] : span[1]] = [True] * (span[1] - span[0])
        else:
            outside.append((length, a, b))
    longest = max(outside, default=(0,))[0]
    for length, a, b in outside:
        if longest > inside and length >= SHARE * longest:
            a, b = min((x for x in parts.holders if x[0] <= a and x[1] >= b), key=lambda x: x[1] - x[0], default=(a, b))
            kept[a:b] = [True] * (b - a)
    return " ".join(line for line, keep in zip(parts.lines, kept) if keep and line)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (x for whole in batches for x in slices(whole, "html")):
        texts = [main_text(x) for x in batch.column("html").to_pylist()]
        rest = {c: batch.column(c) for c in batch.schema.names if c != "html"}
        yield pa.RecordBatch.from_pydict(rest | {"text": pa.array(texts, pa.string()), "n_chars": pa.array(map(len, texts), pa.int64())})


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace `html` by the page's main `text` and its length in code points, n_chars.

    White space within a block is one space. A page that is null or has no text gets an empty one.
    Columns of `pages` named as a new one are replaced; all other columns and all rows stay.
    """
    pages = pages.drop("text", "n_chars")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != "html")
    return pages.mapInArrow(_extract, f"{kept}{', ' if kept else ''}text string, n_chars long")


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{path}/pages.parquet").select("page_id", "url", "html"))
