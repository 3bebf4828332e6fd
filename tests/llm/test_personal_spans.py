"""The span model on phone numbers in local forms and other numbers, all made up for these tests."""

import random
import time

import pytest

from chainmetrics.llm.fingerprints import fingerprint_texts, likeness
from chainmetrics.llm.personal_data import find_personal_data, fit_spans


@pytest.fixture(scope="module")
def model(spark):
    chance = random.Random(2)
    digits = lambda k: "".join(chance.choice("123456789") for _ in range(k))
    texts = [f"Call +1 {digits(3)} {digits(7)} now, or write to me{k}@mail.example.org from 10.0.{k % 200}.7. Order {digits(16)}, version 2.{k % 9}." for k in range(200)]
    return fit_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_local_phone_numbers_are_found_and_other_numbers_left_alone(docs_of, model):
    phones = ["(415) 555-0134", "212-555-0187", "0301 5550199", "(0221) 555 0166", "646.555.0123"]
    others = ["1234567890123456", "2024-05-17", "1,250.00", "version 3.11", "12:30", "page 7"]
    rows = find_personal_data(docs_of([f"They said {n} again" for n in phones + others]), model).collect()
    spans = {r.doc_id: r.spans for r in rows if r.doc_id is not None}
    found = [spans[k] == f"phone:10:{10 + len(n)}" for k, n in enumerate(phones)]
    assert sum(found) >= 4 and [spans[len(phones) + k] for k in range(len(others))] == [""] * len(others)


def test_time_grows_with_the_text(docs_of, model):
    seconds = []
    for n in (4000, 16_000):
        docs = docs_of([" ".join(f"me{k}@mail.example.org" for k in range(n))]).limit(1).coalesce(1)
        start = time.monotonic()
        assert find_personal_data(docs, model).first().spans.count("email:") == n
        seconds.append(time.monotonic() - start)
    assert seconds[1] < 9 * seconds[0]


def test_likeness_of_long_repetitive_texts():
    text = "word " * 40_000
    own, half = fingerprint_texts([text, text[: len(text) // 2] + "other " * 20_000])[:, None]
    assert 0.6 < likeness(own, half)[0] < 0.8
