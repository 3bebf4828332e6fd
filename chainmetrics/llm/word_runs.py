"""Periodic runs of words: stretches that repeat themselves, such as looped phrases and pasted blocks.

A run is a stretch of words with a smallest period of at most half its length that no neighbouring
word extends. Every run has a Lyndon root under the order of its words or under the reverse order: the
longest Lyndon word that starts at some place of the run. The first phase of Baier's suffix
sorter groups suffixes by just these words, so it is run once per order, and each root is
extended to both sides as far as words one period apart are equal.

A run is covered by word sequences of half its least length that occur twice, so only stretches of
such sequences are searched. Ordinary prose has few of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmetrics.llm.text_hashing import CHUNK_BYTES, mix


@dataclass(frozen=True)
class RunSettings:
    """``min_words``: length of the shortest run to report; a run also has at least two periods."""

    min_words: int = 12


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place.

    Negative ranks are borders that no word crosses; their own lengths mean nothing. Groups of suffixes are taken from the
    highest to the lowest. Each suffix of a group lengthens the word of the nearest suffix before it that is in a lower
    group, and suffixes lengthened alike move to a new group just above their old one.
    """
    group = ranks.tolist()
    n_groups = max(group, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(n_groups)]
    for place, rank in enumerate(group):
        if rank >= 0:
            members[rank].append(place)
    lower, upper = list(range(-1, n_groups - 1)), list(range(1, n_groups + 1))
    size = [1] * n_groups
    length = [1] * len(group)
    # Nearest place at or before each one that is not done yet; the last entry stands for none.
    open_before = [*range(len(group)), -1]
    current = n_groups - 1
    while current >= 0:
        places = [i for i in members[current] if group[i] == current]
        members[current] = []
        for i in places:
            length[i] = size[current]
            open_before[i] = i - 1
        reached: dict[int, int] = {}
        for i in places:
            j = i - 1
            while (k := open_before[j]) != j:
                open_before[j] = open_before[k]
                j = k
                if j < 0:
                    break
            if j >= 0 and group[j] >= 0:
                reached[j] = reached.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, times in reached.items():
            moves.setdefault((times, group[j]), []).append(j)
        for times, old in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            new, above = len(size), upper[old]
            moved = moves[times, old]
            size.append(size[old] + times * size[current])
            members.append(moved)
            lower.append(old)
            upper.append(above)
            upper[old] = new
            lower[above] = new
            for j in moved:
                group[j] = new
        current = lower[current]
    return np.array(length, np.int64)


class _Blocks:
    """Names of all blocks of 1, 2, 4, ... words: equal blocks have equal names, so comparisons are exact."""

    def __init__(self, codes: np.ndarray):
        self.names = []
        width, names = 1, np.unique(codes, return_inverse=True)[1].astype(np.int64)
        while names.max() + 1 < len(names):
            # Blocks that would pass the end get names of their own.
            own = np.arange(len(codes) - len(names)) + len(codes)
            self.names.append(np.concatenate([names, own]).astype(np.int32))
            if len(names) <= width:
                break
            pairs = names[:-width] * len(codes) + names[width:]
            names = np.unique(pairs, return_inverse=True)[1]
            width *= 2

    def shared(self, first: np.ndarray, second: np.ndarray, step: int) -> np.ndarray:
        """How many words are equal from both places on, to the right (``step`` 1) or to the left (-1)."""
        length = np.zeros(len(first), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            back = 0 if step > 0 else (1 << level) - 1
            a, b = first + step * length - back, second + step * length - back
            inside = a >= 0
            names = self.names[level]
            length += (inside & (names[np.where(inside, a, 0)] == names[b])).astype(np.int64) << level
        return length


def _repetitive(codes: np.ndarray, doc: np.ndarray, width: int) -> np.ndarray:
    """Places covered by sequences of ``width`` words that occur twice in their text."""
    covered = np.zeros(len(codes), bool)
    if len(codes) < width:
        return covered
    n = len(codes) - width + 1
    total = doc[:n].astype(np.uint64)
    for k in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n].astype(np.uint64)
    total = mix(total)
    ordered = np.sort(total)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):
        slot = np.minimum(np.searchsorted(twice, total), len(twice) - 1)
        starts = np.flatnonzero(twice[slot] == total)
        change = np.zeros(len(codes) + 1, np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + width, -1)
        covered = np.cumsum(change[:-1]) > 0
    return covered


def word_runs(codes: np.ndarray, min_words: int) -> np.ndarray:
    """``(start, length, period)`` of all runs, ordered. Negative codes are borders, and each must be another one."""
    n_borders = int((codes < 0).sum())
    ranks = np.unique(codes, return_inverse=True)[1].astype(np.int64) - n_borders
    places = np.flatnonzero(ranks >= 0)
    if not len(places):
        return np.empty((0, 3), np.int64)
    turned = np.where(ranks >= 0, ranks.max() - ranks, -1)
    # A place and a length are one number, which sorts faster than a pair.
    factor = len(codes) + 1
    roots = np.concatenate([places * factor + lyndon_lengths(order)[places] for order in (np.maximum(ranks, -1), turned)])
    start, period = np.divmod(np.unique(roots), factor)
    # A border at the end keeps every place that is compared inside.
    blocks = _Blocks(np.append(codes, codes.min() - 1))
    right = blocks.shared(start, start + period, 1)
    left = blocks.shared(start - 1, start + period - 1, -1)
    length = left + period + right
    found = length >= np.maximum(min_words, 2 * period)
    _, first = np.unique(((start - left) * factor + period)[found], return_index=True)
    return np.stack([start - left, length, period], 1)[found][first]


def _runs_of_texts(words: list[list[bytes]], min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of several texts at once: the text of each run, and ``(start, length, period)`` within it."""
    counts = np.array([len(w) + 1 for w in words])
    starts = np.cumsum(counts) - counts
    doc = np.repeat(np.arange(len(words)), counts)
    codes = np.empty(len(doc), np.int64)
    is_word = np.ones(len(doc), bool)
    is_word[starts + counts - 1] = False
    codes[is_word] = pd.factorize(np.array([word for some in words for word in some], object))[0]
    codes[~is_word] = -1 - np.arange(len(words))
    covered = _repetitive(codes, doc, (min_words + 1) // 2)
    # Each stretch keeps one place after it, which becomes its border.
    kept = covered.copy()
    kept[1:] |= covered[:-1]
    places = np.flatnonzero(kept)
    stretches = codes[places]
    border = ~covered[places]
    stretches[border] = -1 - np.arange(int(border.sum()))
    runs = word_runs(stretches, min_words)
    start = places[runs[:, 0]]
    owner = doc[start]
    return owner, np.stack([start - starts[owner], runs[:, 1], runs[:, 2]], 1)


def _groups(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """Words of consecutive texts, about ``CHUNK_BYTES`` of text at a time."""
    group, held = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if group and held + len(data) > CHUNK_BYTES:
            yield group
            group, held = [], 0
        group.append(data.split())
        held += len(data)
    if group:
        yield group


def find_word_runs(docs: DataFrame, settings: RunSettings = RunSettings()) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, runs, collapsed``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are stretches without space, tab, line
    break, vertical tab or form feed. ``runs`` has ``start, length, period`` in words, by start and then period. ``collapsed`` is
    the text with one period left of every run, its words joined by one space. Null texts count as empty: they have no
    words, no runs and an empty ``collapsed``. Repeated rows and ids are all kept. A text is held by one task as a whole.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for words in _groups(batch["text"]):
                owner, runs = _runs_of_texts(words, settings.min_words)
                order = np.lexsort((runs[:, 2], runs[:, 0], owner))
                ends = np.searchsorted(owner[order], np.arange(len(words) + 1))
                of_text = [runs[order[a:b]] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[done : done + len(words)].array,
                        "n_words": [len(w) for w in words],
                        "starts": [r[:, 0] for r in of_text],
                        "lengths": [r[:, 1] for r in of_text],
                        "periods": [r[:, 2] for r in of_text],
                        "collapsed": [_collapse(w, r) for w, r in zip(words, of_text, strict=True)],
                    }
                )
                done += len(words)

    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        find, "doc_id long, n_words long, starts array<long>, lengths array<long>, periods array<long>, collapsed string"
    )
    zipped = F.arrays_zip(F.col("starts").alias("start"), F.col("lengths").alias("length"), F.col("periods").alias("period"))
    runs = zipped.cast("array<struct<start:long,length:long,period:long>>")
    return found.select("doc_id", "n_words", runs.alias("runs"), "collapsed")


def _collapse(words: list[bytes], runs: np.ndarray) -> str:
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode("utf-8")
