"""Toxicity scores from compression with two zstandard dictionaries.

Both dictionaries end in the same ordinary prose; the toxic one starts with words that toxic texts
use far more than ordinary ones. Long words, such as passages in scripts without spaces, are cut into
overlapping parts that count as words. Each word, set between two fixed pieces of prose, is a window. It is
compressed with either dictionary, and the bytes that the toxic one saves, with the word's
length, place it in a cell. What a cell says about toxicity is calibrated on labelled texts that
the dictionaries were not made from.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmetrics.llm.sampling import labelled_sample

_NOT_WORD = re.compile(rb"[\x00-\x60\x7b-\x7f]+")
_LENGTHS, _SAVINGS = 16, 12
_REMEMBERED = 500_000
_LONGEST_WORD = 60
_STRETCH_WORDS = 40


@dataclass(frozen=True)
class ToxicitySettings:
    """The model is fitted on up to ``docs_per_label`` documents of each label, chosen by a hash."""

    docs_per_label: int = 6000
    prose_bytes: int = 16_384
    toxic_words: int = 600
    least_texts: int = 2
    rate: float = 20.0


@dataclass(frozen=True)
class ToxicityModel:
    """``prose`` and ``toxic`` are dictionary contents; ``weights`` are by cell, the last is the offset."""

    prose: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _words(text: str | None) -> list[bytes]:
    words = _NOT_WORD.sub(b" ", (text or "").lower().encode("utf-8", "replace")).split()
    if max(map(len, words), default=0) <= _LONGEST_WORD:
        return words
    return [part for word in words for part in _parts(word)]


def _parts(word: bytes) -> list[bytes]:
    """``word``, or windows over all of it if it is long; each shares half of its bytes with the one before."""
    if len(word) <= _LONGEST_WORD:
        return [word]
    step = _LONGEST_WORD // 2
    return [word[start : start + _LONGEST_WORD] for start in range(0, len(word) - step, step)]


class _Windows:
    """Cell of each word, remembered from text to text."""

    def __init__(self, prose: bytes, toxic: bytes):
        self.before, self.after = prose[-2000:-1970] + b" ", b" " + prose[-1000:-980]
        self.compressors = [self._compressor(prose), self._compressor(toxic + prose)]
        self.cells: dict[bytes, int] = {}

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        # A thorough search: fast ones skip positions of the dictionary and miss short words.
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTLAZY2, min_match=4, window_log=17, chain_log=17, hash_log=17, search_log=8,
            target_length=64, write_content_size=False, write_dict_id=False, write_checksum=False,
        )
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(compression_params=parameters, dict_data=dictionary)

    def counts(self, texts: list[list[bytes]]) -> np.ndarray:
        """Number of distinct words of each text by cell."""
        if len(self.cells) > _REMEMBERED:
            self.cells.clear()
        sets = [set(words) for words in texts]
        new = list(set().union(*sets) - self.cells.keys())
        if new:
            windows = [self.before + word + self.after for word in new]
            ordinary, toxic = (np.fromiter(map(len, c.multi_compress_to_buffer(windows, threads=1)), int) for c in self.compressors)
            length = np.minimum([len(word) for word in new], _LENGTHS) - 1
            self.cells.update(zip(new, (length * _SAVINGS + np.clip(ordinary - toxic, 0, _SAVINGS - 1)).tolist(), strict=True))
        out = np.zeros((len(texts), _LENGTHS * _SAVINGS))
        for row, words in zip(out, sets, strict=True):
            row += np.bincount([self.cells[w] for w in words], minlength=len(row))
        return out


def _features(counts: np.ndarray) -> np.ndarray:
    """How common each cell is in a text, on a scale where a first word weighs most."""
    return np.hstack([np.log1p(counts), np.log1p(counts.sum(1, keepdims=True)), np.ones((len(counts), 1))])


@cache
def _windows(prose: bytes, toxic: bytes) -> _Windows:
    return _Windows(prose, toxic)


def _fit_weights(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method."""
    weights = np.zeros(features.shape[1])
    ridge = penalty * np.eye(len(weights))
    ridge[-1, -1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - p) - ridge @ weights
        weights = weights + np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + ridge, slope)
    return weights


def fit_toxicity(docs: DataFrame, settings: ToxicitySettings = ToxicitySettings()) -> ToxicityModel | None:
    """Fit on ``doc_id, text, toxic`` (1 or 0); None unless both labels occur at least four times."""
    known: dict[bytes, bytes] = {}
    texts: dict[int, list[list[bytes]]] = {0: [], 1: []}
    stretches, chance = [], random.Random(9)
    for text, toxic in labelled_sample(docs.where("toxic IN (0, 1)"), "toxic", settings.docs_per_label):
        words = _words(text)
        if not toxic and len(texts[0]) % 3:
            # Ordinary prose comes from anywhere in the texts.
            start = chance.randrange(max(1, len(words) - _STRETCH_WORDS))
            stretches.append(words[start : start + _STRETCH_WORDS])
        # Each distinct word is in memory once, however many texts have it.
        texts[toxic].append([known.setdefault(word, word) for word in set(words)])
    if min(map(len, texts.values())) < 4:
        return None
    # Two in three texts make the dictionaries, the others calibrate them.
    making = {label: [t for k, t in enumerate(rows) if k % 3] for label, rows in texts.items()}
    seen = {label: Counter(word for words in rows for word in words) for label, rows in making.items()}
    expected = len(making[1]) / len(making[0])
    toxic = [
        (count, word) for word, count in seen[1].items()
        if count >= settings.least_texts and len(word) > 2 and count > settings.rate * expected * (seen[0][word] + 0.5)
    ]
    toxic = b" ".join([b""] + [word for _, word in sorted(toxic)[-settings.toxic_words :]] + [b""])
    chance.shuffle(stretches)
    prose = b" ".join(word for words in stretches for word in words)[-settings.prose_bytes :]
    calibrating = {label: rows[::3] for label, rows in texts.items()}
    rows = calibrating[0] + calibrating[1]
    features = _features(_Windows(prose, toxic).counts(rows))
    labels = np.repeat([0.0, 1.0], [len(calibrating[0]), len(calibrating[1])])
    return ToxicityModel(prose, toxic, tuple(_fit_weights(features, labels)))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``: 0 to 1, higher for toxic texts.

    The whole text counts, and only ``doc_id`` and ``text`` are used. Null and empty texts, and texts without letters, score as a
    text without words; without a model every score is 0.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start : start + 500]
                scores = np.zeros(len(part))
                if model is not None:
                    counts = _windows(model.prose, model.toxic).counts([_words(t) for t in part["text"]])
                    scores = 1 / (1 + np.exp(-np.clip(_features(counts) @ np.array(model.weights), -30, 30)))
                yield pd.DataFrame({"doc_id": part["doc_id"], "score": scores})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(score, "doc_id long, score double")
