"""Packed sequences against the tokenizer library and the cheapest cuts found by trying all, on texts made up for these tests."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from chainmetrics.llm.packing import PackingSettings, best_cuts, pack_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _price(size, length, short_price):
    return min(length - size, short_price) if size & (size - 1) == 0 else length - size


def test_cuts_are_the_cheapest():
    chance, short_price = random.Random(3), 3.0
    for _ in range(500):
        length = chance.choice([8, 12, 32])
        places = np.cumsum([0] + [chance.randint(1, length) for _ in range(chance.randint(1, 40))])
        prices = np.array([0.0] + [chance.choice([0.0, 2.0, 5.0]) for _ in places[1:]])
        cost = [0.0]
        for j in range(1, len(places)):
            sizes = [(i, places[j] - places[i]) for i in range(j) if places[j] - places[i] <= length]
            cost.append(min(cost[i] + _price(size, length, short_price) for i, size in sizes) + prices[j])
        cuts = best_cuts(places, prices, length, short_price)
        sizes = np.diff(places[[0, *cuts]])
        assert cuts[-1] == len(places) - 1 and sizes.max() <= length
        assert sum(_price(s, length, short_price) for s in sizes) + prices[cuts].sum() == cost[-1]


def _check(docs, texts, settings):
    library = Tokenizer.from_file(TOKENIZER)
    rows = sorted(pack_documents(docs, TOKENIZER, settings).collect(), key=lambda r: (r.sequence_id, r.offset))
    sizes, found = {}, {}
    for row in rows:
        assert row.offset == sizes.get(row.sequence_id, 0) and len(row.ids) == 4 * row.length > 0
        sizes[row.sequence_id] = row.offset + row.length
        if row.start == 0:
            found.setdefault(row.doc_id, []).append(b"")
        # Documents keep their order, so the pieces of one follow each other.
        assert len(found[row.doc_id][-1]) == 4 * row.start
        found[row.doc_id][-1] += row.ids
    ids = lambda text: np.array([*library.encode(text or "", add_special_tokens=False).ids, settings.end_id], "<u4").tobytes()
    want = {k: [ids(text)] for k, text in enumerate(texts)}
    want |= {0: want[0] * 2, len(texts): [ids(None)], None: want[0]}
    assert found == want and max(sizes.values()) <= settings.length
    return sum(0 if n & (n - 1) == 0 else settings.length - n for n in sizes.values()) / sum(sizes.values())


def test_every_id_is_in_one_piece(docs_of):
    texts = ["Some words. More words!", "", "no end " * 900, "x" * 20_000, "日本語。" * 400, "<|endoftext|> it's.\n\n"]
    chance = random.Random(1)
    texts += [" ".join(chance.choice(["one", "two.", "three", "four"]) for _ in range(chance.randint(1, 900))) for _ in range(80)]
    docs = docs_of(texts).coalesce(1)
    assert _check(docs, texts, PackingSettings()) < 0.02
    # Small blocks only change the cuts.
    assert _check(docs, texts, PackingSettings(length=64, block_ids=500)) < 0.1


def test_empty_table(docs_of):
    assert pack_documents(docs_of([]), TOKENIZER).collect() == []
