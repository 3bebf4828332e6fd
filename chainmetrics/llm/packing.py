"""Packing documents into training sequences, in their order and with little padding.

The documents' ids form one stream, which is cut into sequences of at most a given length. Cuts are best
at the end of a document, then at the end of a sentence, then anywhere else. Dynamic programming over the possible
cuts finds those with the least padding and truncation: the price of a sequence falls by one with each id more, so
the best place for it to start is the smallest of a sliding window, which a monotone queue keeps at its head.

A sequence shorter than the limit is padded up to it, unless its length is a power of two: such lengths are few,
so batches of them need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainmetrics.llm.tokenizing import id_bytes, task_encoder

_PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class PackingSettings:
    """``end_id`` closes every document. Prices are in ids of padding.

    ``sentence_price``: a cut between two sentences of a document. ``word_price``: a cut within a sentence, which is possible
    after every ``long_sentence`` ids. ``short_price``: a sequence below the limit that needs no padding; only
    the last ones of a task are shorter than ``shortest``. ``block_ids``: how many ids are packed at once, at least; more only change the cuts' quality.
    """

    length: int = 1024
    end_id: int = 0
    sentence_price: float = 2.0
    word_price: float = 16.0
    short_price: float = 16.0
    long_sentence: int = 32
    shortest: int = 128
    block_ids: int = 1 << 20


def sentence_marks(tokenizer_path: str) -> tuple[np.ndarray, np.ndarray]:
    """Per id: whether a sentence can end with it, and whether it starts with white space."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())], skip_special_tokens=False)
    bare = [text.rstrip("\"')]}”’»") for text in texts]
    ends = [b.endswith((".", "!", "?", "。", "！", "？", "\n")) for b in bare]
    return np.array(ends), np.array([text[:1].isspace() for text in texts])


def _possible_cuts(
    ids: np.ndarray, doc_ends: np.ndarray, marks: tuple[np.ndarray, np.ndarray], settings: PackingSettings, last: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream can be cut, from 0 to its end, and their prices."""
    ends, opens = marks
    price = np.full(len(ids) + 1, np.inf)
    price[1:-1][ends[ids[:-1]] & opens[ids[1:]]] = settings.sentence_price
    price[doc_ends] = 0
    price[[0, -1]] = 0
    places = np.flatnonzero(np.isfinite(price))
    room = (np.diff(places) - 1) // settings.long_sentence
    inside = np.arange(room.sum()) - np.repeat(np.cumsum(room) - room, room) + 1
    price[np.repeat(places[:-1], room) + inside * settings.long_sentence] = settings.word_price
    if last:
        # Nothing follows that could fill the last sequence, so it may end in several short ones.
        end = price[-settings.length :]
        end[np.isinf(end)] = settings.word_price
    places = np.flatnonzero(np.isfinite(price))
    return places, price[places]


def best_cuts(places: np.ndarray, prices: np.ndarray, length: int, short_price: float, shortest: int = 1) -> list[int]:
    """Indexes into ``places`` of the cheapest cuts, without the first place. No gap may be longer than ``length``.

    Sequences of a power of two, but of ``shortest`` ids at least, cost ``short_price`` instead of their padding.
    """
    jumps: dict[int, list[int]] = {}
    for size in (1 << k for k in range(length.bit_length())):
        if shortest <= size < length:
            index = np.searchsorted(places, places - size)
            for j in np.flatnonzero(places[index] == places - size).tolist():
                jumps.setdefault(j, []).append(int(index[j]))
    at, extra = places.tolist(), (prices + length).tolist()
    # Keys are costs plus places. Padding falls as a sequence grows, so from key to key it is just the limit.
    keys, came_from = [0.0] * len(at), [0] * len(at)
    queue, head = [0], 0
    for j in range(1, len(at)):
        oldest = at[j] - length
        while at[queue[head]] < oldest:
            head += 1
        origin = queue[head]
        key = keys[origin] + extra[j]
        if j in jumps:
            for i in jumps[j]:
                other = keys[i] - at[i] + at[j] + short_price + extra[j] - length
                if other < key:
                    key, origin = other, i
        keys[j], came_from[j] = key, origin
        while len(queue) > head and keys[queue[-1]] >= key:
            queue.pop()
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(j)
        j = came_from[j]
    return cuts[::-1]


class _Packer:
    """Packs a stream of documents block by block; the end of a block is packed again with the next one."""

    def __init__(self, marks: tuple[np.ndarray, np.ndarray], settings: PackingSettings, first_sequence: int):
        self.marks, self.settings, self.sequence = marks, settings, first_sequence
        self.docs: list[tuple[object, int, int]] = []  # id, ids of the document, those packed already
        self.ids: list[np.ndarray] = []
        self.held = 0

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.docs.append((doc_id, len(ids), 0))
        self.ids.append(ids)
        self.held += len(ids)

    def pack(self, last: bool) -> pd.DataFrame:
        settings = self.settings
        ids = np.concatenate(self.ids)
        doc_ends = np.cumsum([total - done for _, total, done in self.docs])
        places, prices = _possible_cuts(ids, doc_ends, self.marks, settings, last)
        cuts = places[best_cuts(places, prices, settings.length, settings.short_price, 1 if last else settings.shortest)]
        if not last:
            cuts = cuts[: max(1, len(cuts) - 4)]
        packed = int(cuts[-1])
        ends = np.union1d(cuts, doc_ends[doc_ends < packed])
        starts = np.append(0, ends[:-1])
        doc = np.searchsorted(doc_ends, starts, side="right")
        sequence = np.searchsorted(cuts, starts, side="right")
        doc_starts = np.array([end - total for end, (_, total, _) in zip(doc_ends.tolist(), self.docs, strict=True)])
        data = ids.tobytes()
        names = [self.docs[d][0] for d in doc.tolist()]
        pieces = pd.DataFrame(
            {
                "doc_id": pd.array([None if pd.isna(name) else int(name) for name in names], "Int64"),
                "start": starts - doc_starts[doc],
                "length": ends - starts,
                "ids": [data[4 * a : 4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)],
                "doc_tokens": [self.docs[d][1] for d in doc.tolist()],
                "sequence_id": self.sequence + sequence,
                "offset": starts - np.append(0, cuts)[sequence],
            }
        )
        self.sequence += len(cuts)
        first = int(np.searchsorted(doc_ends, packed, side="right"))
        self.docs = self.docs[first:]
        if self.docs:
            name, total, _ = self.docs[0]
            self.docs[0] = (name, total, int(total - (doc_ends[first] - packed)))
        self.ids, self.held = [ids[packed:]], len(ids) - packed
        return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, settings: PackingSettings = PackingSettings()) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Every whole text is encoded and closed by the end id, and
    each of its ids lies in one piece. ``start`` counts the document's ids before the piece, ``offset`` those before it in its
    sequence, and ``doc_tokens`` all of the document's. ``ids`` are little-endian unsigned 32-bit integers. Null and empty texts
    have only the end id. Repeated rows are all packed. Documents follow each other as they are stored; nothing is
    shuffled, and each task packs what it reads. Pass a stored table: if the order of rows changed when a lost task runs
    again, its sequences would differ.
    """
    marks = sentence_marks(tokenizer_path)
    end = np.array([settings.end_id], "<u4").tobytes()

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = _Packer(marks, settings, TaskContext.get().partitionId() << 40)
        with task_encoder(tokenizer_path, id_bytes) as encoder:
            for batch in batches:
                for doc_id, pieces in zip(batch["doc_id"], encoder.values(batch["text"]), strict=True):
                    packer.add(doc_id, np.frombuffer(b"".join([*pieces, end]), "<u4"))
                    if packer.held >= settings.block_ids:
                        yield packer.pack(last=False)
        if packer.held:
            yield packer.pack(last=True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(pack, _PIECES)
