"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that each block becomes a line; scripts, menus, forms and the like leave an empty
line. If the page has article or main elements with text, all their lines are its main text. On other pages
text lengths are summed over a sliding window of lines. Where the sum surges from zero a stretch of text
starts, where it dives to zero the stretch ends, and the stretch with the most text is the main text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)", re.DOTALL
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
_RAW = frozenset("script style noscript template textarea title iframe svg math object canvas".split())
_ASIDE = frozenset("head nav aside footer form button select dialog menu".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = frozenset(["article", "main"])
_ASIDE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies respond "
    "share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that say nothing about what an element holds.
_PART_NAMES = frozenset(
    "area article articles block body box container group inner item items links list outer panel post posts reader readers section slot "
    "stories thread unit user users wrap wrapper".split()
)


def _has_aside_name(attributes: str) -> bool:
    """Whether a name in class, id or role is made of listed words only, such as ``cookie-notice`` or ``comment-list``, but not ``no-ads``."""
    named = " ".join(_NAMED.findall(attributes)).lower() if "=" in attributes else ""
    parts = (set(re.split(r"[^a-z]+", name)) - {""} for name in re.split(r"[\s\"']+", named))
    return any(words & _ASIDE_NAMES and words <= _ASIDE_NAMES | _PART_NAMES for words in parts)


def _is_article(name: str, attributes: str) -> bool:
    """Whether an opening tag starts an article; a reader's comment is often marked up as one too."""
    return name == "main" or (name == "article" and not _has_aside_name(attributes))


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in _ASIDE or name in _RAW or (name == "header" and not in_article):
        return True
    return name not in ("html", "body") and _has_aside_name(attributes)


def _tags(html: str) -> list[tuple[int, int, bool, str, str]]:
    """``(start, end, closing, name, attributes)`` of each tag; a script or the like is one tag with all its content."""
    tags, position = [], 0
    while match := _TAG.search(html, position):
        position = match.end()
        closing, name, attributes = bool(match[1]), (match[2] or "").lower(), match[3] or ""
        if name in _RAW and not closing and not attributes.endswith("/"):
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(html, position)
            position = end.end() if end else len(html)
        tags.append((match.start(), position, closing, name, attributes))
    return tags


def _ends(tags: list[tuple[int, int, bool, str, str]]) -> list[int]:
    """For each tag the index of the one that closes it, or the number of tags."""
    ends, opened = [len(tags)] * len(tags), defaultdict(list)
    for k, (_, _, closing, name, _) in enumerate(tags):
        if not closing and name not in _RAW:
            opened[name].append(k)
        elif opened[name]:
            ends[opened[name].pop()] = k
    return ends


def _lines(html: str) -> tuple[list[str], list[str]]:
    """Text of each block, with an empty line for what is left out; and the blocks inside articles alone.

    An element around an article is never left out, unless it is itself part of an article.
    """
    lines, inside, held = [], [], []
    tags = _tags(html)
    ends = _ends(tags)
    # Number of articles that open before each tag.
    before = [0, *accumulate(not closing and _is_article(name, attributes) for _, _, closing, name, attributes in tags)]
    k, position, opened = 0, 0, dict.fromkeys(_ARTICLE, 0)

    def close() -> None:
        line = " ".join(unescape("".join(held)).split())
        held.clear()
        if line:
            lines.append(line)
            if any(opened.values()):
                inside.append(line)

    while k < len(tags):
        start, end, closing, name, attributes = tags[k]
        held.append(html[position:start])
        position = end
        if name == "br":
            held.append(" ")
        elif name and name not in _INLINE:
            close()
        if name in _ARTICLE and (closing or _is_article(name, attributes)):
            opened[name] = max(0, opened[name] + (-1 if closing else 1))
        elif name and not closing and name not in _VOID and not attributes.endswith("/") and _is_aside(name, attributes, any(opened.values())):
            if name in _RAW:
                lines.append("")
            elif opened["article"] or before[ends[k]] == before[k]:
                if name not in _INLINE:
                    lines.append("")
                k = ends[k]
                position = tags[k][1] if k < len(tags) else len(html)
        k += 1
    held.append(html[position:])
    close()
    return lines, inside


def main_text(html: str | None) -> str:
    """Blocks of the main text, joined by line breaks; empty if there is none."""
    lines, inside = _lines(html or "")
    if inside:
        return "\n".join(inside)
    lengths = np.array([0, *map(len, lines), 0])
    # The window reaches back over earlier lines, so a single line left out does not end a stretch.
    sums = np.convolve(lengths, np.ones(WINDOW_LINES, int))[: len(lengths)]
    surges = np.flatnonzero((sums[1:] > 0) & (sums[:-1] == 0))
    dives = np.append(np.flatnonzero((sums[1:] == 0) & (sums[:-1] > 0)), len(lines))
    stretches = [lines[a:b] for a, b in zip(surges, dives, strict=False)]
    best = max(stretches, key=lambda s: sum(map(len, s)), default=[])
    return "\n".join(line for line in best if line)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``.

    ``pages`` needs ``page_id, url, html``; other columns are ignored. A null or empty page has an empty text.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[main_text(html) for html in batch["html"]])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return rows.mapInPandas(extract, "page_id long, url string, text string")
