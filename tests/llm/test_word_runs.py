"""Periodic runs of words against a brute-force search, on texts made up for these tests."""

import random

import numpy as np

from chainmetrics.llm.word_runs import RunSettings, find_word_runs, lyndon_lengths


def _runs(words, least):
    """All runs: for each period from the smallest, stretches of equal words that no smaller period explains."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        place = 0
        while place + period < len(words):
            start = place
            while place + period < len(words) and words[place] == words[place + period]:
                place += 1
            length = place - start + period
            explained = any(s <= start and start + length <= s + n and period % p == 0 for s, n, p in found)
            if place > start and length >= max(least, 2 * period) and not explained:
                found.append((start, length, period))
            place += place == start
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(words, runs):
    dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def _repetitive_text(seed):
    chance, words = random.Random(seed), []
    while len(words) < 80:
        phrase = [chance.choice("abcd") for _ in range(chance.randint(1, 6))]
        words += (phrase * chance.randint(1, 7))[: chance.randint(1, 30)]
    return " ".join(words)


def test_lyndon_lengths_match_their_definition():
    chance = random.Random(5)
    for _ in range(300):
        word = [chance.randrange(3) for _ in range(chance.randint(1, 25))]
        lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
        want = [max(e - s for e in range(s + 1, len(word) + 1) if lyndon(word[s:e])) for s in range(len(word))]
        assert lyndon_lengths(np.array(word)).tolist() == want


def test_runs_match_brute_force(docs_of):
    texts = ["", "  \n", "one", "a " * 11, "a " * 12, " ".join("xyz" * 4), "no-break space " * 12, "A a " * 6 + "a a"]
    texts += [_repetitive_text(seed) for seed in range(60)]
    for least in (12, 5):
        rows = find_word_runs(docs_of(texts), RunSettings(min_words=least)).collect()
        assert len(rows) == len(texts) + 3
        for row in rows:
            text = "" if row.doc_id == len(texts) else texts[row.doc_id or 0]
            words = text.replace("\n", " ").split(" ")
            words = [w for w in words if w]
            want = _runs(words, least)
            assert (row.n_words, [tuple(r) for r in row.runs], row.collapsed) == (len(words), want, _collapsed(words, want))


def test_long_text_of_one_run_and_empty_table(docs_of):
    phrase = [f"w{k}" for k in range(700)]
    row = find_word_runs(docs_of([" ".join(["start", *phrase * 100, "end"])])).first()
    assert [tuple(r) for r in row.runs] == [(1, 70_000, 700)] and row.collapsed == " ".join(["start", *phrase, "end"])
    assert find_word_runs(docs_of([])).collect() == []
