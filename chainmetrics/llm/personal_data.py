"""Personal data by fixed patterns and a semi-Markov conditional random field.

The patterns find e-mail addresses, IP addresses, payment card numbers and phone numbers in their
usual forms. The random field finds further forms: it scores whole candidate spans of up to four
tokens (how many digits, which marks between them, how long) and picks the best segmentation of a
passage by dynamic programming, deciding boundaries and kinds together. It learns from a sample in which
the patterns' finds are the labels, and from made-up phone numbers in local forms, which the patterns miss, among dates, amounts
and other numbers. A number that fails the card checksum is never a card.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmetrics.llm.sampling import sampled_texts

KINDS = ("email", "ip", "card", "phone")
LONGEST_SPAN = 4

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"\S+")

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    end = 0
    at = text.find("@")
    while at >= 0:
        local = text[end:at]
        start = end + len(local.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        end = domain.end() if domain else at + 1
        at = text.find("@", end)


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """``(kind, start, end)`` of the fixed patterns' finds, by kind and start."""
    spans = list(_emails(text))
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and _luhn(digits(m))]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return spans


def _passages(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that have a digit or an at sign, as token spans; others cannot be personal data here."""
    tokens: list[tuple[int, int]] = []
    position = 0
    while mark := _MARK.search(text, position):
        start = mark.start()
        while start > position and not text[start - 1].isspace():
            start -= 1
        end = _TOKEN.match(text, start).end()
        if tokens and start > tokens[-1][1] + 1:
            yield tokens
            tokens = []
        tokens.append((start, end))
        position = end
    if tokens:
        yield tokens


def _features(span: str, n_tokens: int) -> list[int]:
    """Indices of the features that a whole candidate span has."""
    digits = sum(map(span.count, "0123456789"))
    letters = sum(map(str.isalpha, span))
    steps = (0, 1, 4, 7, 9, 10, 11, 13, 16, 17, 20)
    shape = sum(digits >= s for s in steps)
    marks = [min(span.count(c), 4) for c in "@.-+("]
    return [
        0, 1 + shape, *(14 + 5 * k + m for k, m in enumerate(marks)), 40 + min(n_tokens, 5),
        46 + min(4, 5 * letters // max(1, len(span))), 52 + 5 * (shape // 2) + min(span.count(".") + 2 * ("@" in span), 4),
        85 + (13 <= digits <= 19) * (1 + _luhn("".join(filter(str.isdecimal, span)))),
    ]


N_FEATURES = 90
_CARD_KIND, _PASSES_CHECKSUM = KINDS.index("card"), 87


@dataclass(frozen=True)
class SpanModel:
    """``weights`` by kind and feature; text outside spans scores zero."""

    weights: np.ndarray


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The candidate without punctuation at its edges."""
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while end > start and not text[end - 1].isalnum():
        end -= 1
    return start, end


def _candidates(text: str, tokens: list[tuple[int, int]]) -> dict[tuple[int, int], list[int]]:
    """Features of each candidate, by first token and token after the last."""
    out = {}
    for i in range(len(tokens)):
        for j in range(i + 1, min(i + LONGEST_SPAN, len(tokens)) + 1):
            start, end = _trimmed(text, tokens[i][0], tokens[j - 1][1])
            if start < end:
                out[i, j] = _features(text[start:end], j - i)
    return out


def _scores(candidates: dict, weights: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
    return {key: weights[:, features].sum(1) for key, features in candidates.items()}


def _gradient(candidates: dict, gold: dict[tuple[int, int], int], n: int, weights: np.ndarray) -> np.ndarray:
    """Features of the labelled segmentation less those expected under the model."""
    scores = _scores(candidates, weights)
    ahead, back = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
    ahead[0] = back[n] = 0.0
    for j in range(1, n + 1):
        starts = (i for i in range(max(0, j - LONGEST_SPAN), j) if (i, j) in scores)
        ends = [ahead[j - 1]] + [ahead[i] + np.logaddexp.reduce(scores[i, j]) for i in starts]
        ahead[j] = np.logaddexp.reduce(ends)
    for i in range(n - 1, -1, -1):
        ends = (j for j in range(i + 1, min(i + LONGEST_SPAN, n) + 1) if (i, j) in scores)
        back[i] = np.logaddexp.reduce([back[i + 1]] + [np.logaddexp.reduce(scores[i, j]) + back[j] for j in ends])
    change = np.zeros_like(weights)
    for (i, j), features in candidates.items():
        change[:, features] -= np.exp(ahead[i] + scores[i, j] + back[j] - ahead[n])[:, None]
        if (i, j) in gold:
            change[gold[i, j], features] += 1
    return change


def _made_up_examples(chance: random.Random, n: int) -> Iterator[tuple[str, bool]]:
    """Numbers as people write them, and whether they are phone numbers in a local form."""
    digits = lambda k: "".join(chance.choice("0123456789") for _ in range(k))
    for _ in range(n):
        area, middle, last = f"{chance.randint(2, 9)}{digits(2)}", digits(3), digits(4)
        yield chance.choice([f"({area}) {middle}-{last}", f"{area}-{middle}-{last}", f"{area}.{middle}.{last}", f"0{area} {middle}{last}", f"(0{area}) {middle} {last}"]), True
        yield chance.choice([
            f"20{digits(2)}-0{chance.randint(1, 9)}-{chance.randint(10, 28)}", f"{area},{middle}.{digits(2)}", digits(chance.randint(1, 6)), digits(16),
            f"{digits(1)}.{digits(1)}.{digits(2)}", f"{digits(2)}:{digits(2)}", f"{digits(3)} {digits(2)}", f"{digits(12)}", f"{digits(1)}.",
        ]), False


def fit_spans(docs: DataFrame, sample_docs: int = 2000, made_up: int = 400, rounds: int = 12) -> SpanModel:
    """Fit on whole texts of up to ``sample_docs`` documents, chosen by a hash of their id, and ``made_up`` local phone numbers."""
    chance, examples, phone = random.Random(5), [], KINDS.index("phone")
    for text in sampled_texts(docs, sample_docs):
        found = {(start, end): KINDS.index(kind) for kind, start, end in pattern_spans(text)}
        for tokens in _passages(text):
            candidates = _candidates(text, tokens)
            spans = {(i, j): _trimmed(text, tokens[i][0], tokens[j - 1][1]) for i, j in candidates}
            examples.append((candidates, {key: found[span] for key, span in spans.items() if span in found}, len(tokens)))
    for text, is_phone in _made_up_examples(chance, made_up):
        tokens = next(_passages(text))
        examples.append((_candidates(text, tokens), {(0, len(tokens)): phone} if is_phone else {}, len(tokens)))
    weights, squares = np.zeros((len(KINDS), N_FEATURES)), np.full((len(KINDS), N_FEATURES), 1e-6)
    weights[:, 0] = -2.0
    for _ in range(rounds):
        chance.shuffle(examples)
        for example in examples[:3000]:
            change = _gradient(*example, weights) - 1e-4 * weights
            squares += change**2
            weights += 0.3 * change / np.sqrt(squares)
    return SpanModel(weights)


def model_spans(text: str, model: SpanModel) -> list[Span]:
    """Spans of the best segmentation of each passage."""
    spans = []
    for tokens in _passages(text):
        candidates = _candidates(text, tokens)
        scores = _scores(candidates, model.weights)
        for key, features in candidates.items():
            if features[-1] != _PASSES_CHECKSUM:
                scores[key][_CARD_KIND] = -np.inf
        best, chosen = np.zeros(len(tokens) + 1), [None] * (len(tokens) + 1)
        for j in range(1, len(tokens) + 1):
            best[j] = best[j - 1]
            for i in range(max(0, j - LONGEST_SPAN), j):
                if (i, j) in scores and best[i] + scores[i, j].max() > best[j]:
                    best[j], chosen[j] = best[i] + scores[i, j].max(), (i, int(scores[i, j].argmax()))
        j = len(tokens)
        while j:
            if chosen[j]:
                i, kind = chosen[j]
                spans.append((KINDS[kind], *_trimmed(text, tokens[i][0], tokens[j - 1][1])))
                j = i
            else:
                j -= 1
    return spans


def _apart_from(fixed: list[Span], spans: list[Span]) -> list[Span]:
    """``spans`` that touch none of ``fixed``."""
    fixed = sorted(fixed, key=lambda s: s[1])
    starts, reach = [start for _, start, _ in fixed], list(accumulate((end for _, _, end in fixed), max))
    before = ((s, bisect_left(starts, s[2])) for s in spans)
    return [s for s, k in before if k == 0 or reach[k - 1] <= s[1]]


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1:])))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``(doc_id, pattern_spans, spans)`` for every row of ``docs``, each as ``kind:start:end`` joined by commas.

    ``spans`` has the patterns' finds and those of the model that touch none of them. Positions count
    characters, the end excluded. ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null and
    empty texts have no spans.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                fixed = pattern_spans(text) if text and _MARK.search(text) else []
                more = _apart_from(fixed, model_spans(text, model)) if text else []
                rows.append((_joined(fixed), _joined(fixed + more)))
            yield pd.DataFrame(rows, columns=["pattern_spans", "spans"]).assign(doc_id=batch["doc_id"].array)[["doc_id", "pattern_spans", "spans"]]

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInPandas(find, "doc_id long, pattern_spans string, spans string")
