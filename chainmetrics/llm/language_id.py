"""Language identification with a blended-spectrum string kernel.

The kernel of two passages counts the character runs of 1 to 4 bytes that both have, whatever their
number, over the geometric mean of what each has. Passages are described by their kernels
with a fixed set of landmark passages (the Nyström method), and one ridge regression per language
separates it from the rest. Scoring a batch is two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmetrics.llm.sampling import labelled_sample
from chainmetrics.llm.text_hashing import chunks

UNDETERMINED = "und"
_NO_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


@dataclass(frozen=True)
class LanguageSettings:
    """The model is fitted on up to ``docs_per_language`` documents of each language, chosen by a hash."""

    longest_run: int = 4
    slots: int = 4096
    passage_bytes: int = 1024
    landmarks: int = 160
    ridge: float = 0.1
    docs_per_language: int = 400


@dataclass(frozen=True)
class LanguageModel:
    """``landmarks``: run presence by slot and landmark; ``weights``: by landmark and language."""

    settings: LanguageSettings
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray


def _n_passages(group: list[bytes], settings: LanguageSettings) -> np.ndarray:
    return 1 + (np.maximum([len(t) for t in group], 1) - 1) // settings.passage_bytes


def _presence(group: list[bytes], settings: LanguageSettings) -> tuple[np.ndarray, np.ndarray]:
    """Runs present in each passage, scaled to unit length, and the offsets of each text's passages."""
    gap = b" " * settings.longest_run
    buffer = np.frombuffer(b"".join(t.translate(_NO_LETTERS) + gap for t in group), np.uint8)
    lengths = np.array([len(t) for t in group])
    passages = _n_passages(group, settings)
    offsets = np.concatenate([[0], np.cumsum(passages)])
    starts = np.cumsum(lengths + len(gap)) - lengths - len(gap)
    text = np.repeat(np.arange(len(group)), lengths + len(gap))
    place = np.minimum((np.arange(len(buffer)) - starts[text]) // settings.passage_bytes, passages[text] - 1)
    row = offsets[text] + place
    present = np.zeros((offsets[-1], settings.slots), np.float32)
    code = np.zeros(len(buffer), np.uint32)
    for length in range(1, settings.longest_run + 1):
        code = (code[: len(buffer) - length + 1] << np.uint32(8)) | buffer[length - 1 :]
        slot = ((code + np.uint32(length)) * np.uint32(2654435761)) >> np.uint32(16)
        present[row[: len(slot)], slot % settings.slots] = 1
    return present / np.sqrt(present.sum(1, keepdims=True)), offsets


def fit_languages(docs: DataFrame, settings: LanguageSettings = LanguageSettings()) -> LanguageModel | None:
    """Fit on ``doc_id, text, lang``; rows without text or language are left out. None without any rows.

    All passages of the sampled texts count. Only the landmarks' runs and sums over the others are kept at once.
    """
    sample = list(labelled_sample(docs, "lang", settings.docs_per_language))
    if not sample:
        return None
    languages = sorted({lang for _, lang in sample})
    texts, labels = [text for text, _ in sample], np.array([languages.index(lang) for _, lang in sample])
    target = np.repeat(labels, np.concatenate([_n_passages(group, settings) for group in chunks(texts)]))
    random = np.random.Generator(np.random.PCG64(11))
    per_language = settings.landmarks // len(languages) + 1
    chosen = np.concatenate([random.permutation(np.flatnonzero(target == k))[:per_language] for k in range(len(languages))])
    landmarks = np.empty((len(chosen), settings.slots), np.float32)
    for start, present in _numbered_presence(texts, settings):
        here = (chosen >= start) & (chosen < start + len(present))
        landmarks[here] = present[chosen[here] - start]
    landmarks = np.ascontiguousarray(landmarks.T)
    inner = settings.ridge * (landmarks.T @ landmarks).astype(np.float64) + 1e-6 * len(target) * np.eye(len(chosen))
    outer = np.zeros((len(chosen), len(languages)))
    for start, present in _numbered_presence(texts, settings):
        kernel = (present @ landmarks).astype(np.float64)
        inner += kernel.T @ kernel
        outer += kernel.T @ (target[start : start + len(kernel), None] == np.arange(len(languages)))
    return LanguageModel(settings, languages, landmarks, np.linalg.solve(inner, outer).astype(np.float32))


def _numbered_presence(texts: list[str], settings: LanguageSettings) -> Iterator[tuple[int, np.ndarray]]:
    """Runs present in the passages of consecutive texts, with the number of passages before them."""
    start = 0
    for group in chunks(texts):
        present, _ = _presence(group, settings)
        yield start, present
        start += len(present)


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """``lang_pred`` and ``score`` of a text column, as a struct.

    The whole text is scored, passage by passage, and the passages' scores are averaged. Null
    texts and texts without a letter are ``und`` with score 0, as is everything without a model.
    """

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            best, scores = [], []
            for group in chunks(batch):
                if model is None:
                    best += [UNDETERMINED] * len(group)
                    scores += [0.0] * len(group)
                    continue
                present, offsets = _presence(group, model.settings)
                passage = (present @ model.landmarks) @ model.weights
                mean = np.add.reduceat(passage, offsets[:-1]) / np.diff(offsets)[:, None]
                best += [model.languages[k] for k in mean.argmax(1)]
                scores += np.clip(mean.max(1), 0, 1).tolist()
            known = np.array([t is not None and any(map(str.isalpha, t)) for t in batch], bool)
            yield pd.DataFrame({"lang_pred": np.where(known, np.array(best, object), UNDETERMINED), "score": np.where(known, scores, 0.0)})

    return identify(text)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs``, as :func:`language_of` gives them; other columns are ignored."""
    found = docs.select(F.col("doc_id").cast("long"), language_of(F.col("text").cast("string"), model).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")
