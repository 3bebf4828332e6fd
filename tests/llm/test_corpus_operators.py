"""Corpus operators against brute force, round trips and held-out labels, with odd rows.

The small texts, the personal data in them included, are made up for these tests.
"""

import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainmetrics.llm.components import connected_components
from chainmetrics.llm.decontaminate import find_contamination
from chainmetrics.llm.fingerprints import delete_paragraph, fingerprint_edits, fingerprint_texts, insert_paragraph
from chainmetrics.llm.html_text import extract_main_text, main_text
from chainmetrics.llm.language_id import fit_languages, identify_languages
from chainmetrics.llm.mixing import mix_sources, mixed_documents
from chainmetrics.llm.near_duplicates import NearDuplicateSettings, near_duplicates
from chainmetrics.llm.personal_data import find_personal_data, fit_spans
from chainmetrics.llm.token_counts import count_tokens
from chainmetrics.llm.token_files import read_token_files, write_token_files
from chainmetrics.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, score string, value string, row string"
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "so") for b in ("na", "lo", "di", "ven", "qua", "st")]


def _docs(spark, texts):
    """Rows with columns whose names clash with the operators' own; a null text and a null id at the end."""
    rows = [(k, text, "aa", f"s{k % 3}", "x", "x", "x") for k, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (len(rows), None, None, None, None, None, None), (None, "alone here", *[None] * 5)], SCHEMA)


def _prose(seed, n):
    chance = random.Random(seed)
    return [chance.choice(WORDS) for _ in range(n)]


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


ODD_TEXTS = ["", " ", "one", "a  b\n\n c\t d ", " lead", "trail ", "it's <|endoftext|> Él ÅNGSTRÖM", "x\x00y \x1c z", "w" * 5000, "same", "same"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_are_the_librarys_and_the_cache_is_used(spark, tmp_path, name):
    docs = _docs(spark, ODD_TEXTS)
    library = Tokenizer.from_file(_tokenizer(name))
    want = {r.doc_id: len(library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()}
    for _ in range(2):
        assert {r.doc_id: r.n_tokens for r in count_tokens(docs, _tokenizer(name), str(tmp_path)).collect()} == want
    cached = spark.read.parquet(str(tmp_path))
    assert cached.count() == cached.select("digest").distinct().count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()


def test_token_files_round_trip(spark, tmp_path):
    docs, path = _docs(spark, ODD_TEXTS), _tokenizer("word_bpe_49k.json")
    write_token_files(docs, path, str(tmp_path / "files"))
    library, start = Tokenizer.from_file(path), 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(len(ODD_TEXTS) + 1)]
    for row in rows:
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 1]
        assert row.start == start and bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        start += len(ids)
    assert read_token_files(spark, str(tmp_path / "files"), 6).first().ids == next(r.ids for r in rows if r.doc_id == 6)


def test_near_duplicates_match_brute_force_even_in_blocks(spark):
    base = _prose(1, 120)
    texts = [" ".join(base)] * 3
    for k in range(40):
        words, chance = list(base), random.Random(k)
        for _ in range(k % 5):
            words[chance.randrange(len(words))] = f"new{k}"
        texts.append(" ".join(words))
    texts += [" ".join(_prose(k, 60)) for k in range(50, 60)] + ["", "one", "One", "two words"]
    shingles = lambda w: {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    sets = [shingles(t.lower().split()) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    for settings in (NearDuplicateSettings(), NearDuplicateSettings(block_shingles=900)):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(_docs(spark, texts), settings).collect()}
        assert got == {k: (len(sets[k]), group[k], group[k] == k) for k in range(len(texts))} | {len(texts): (0, len(texts), True), None: (1, None, True)}


def test_texts_of_one_template_stay_apart(spark):
    template = _prose(2, 120)
    texts = [" ".join(template + [f"own{k}x{i}" for i in range(40)]) for k in range(300)]
    rows = near_duplicates(_docs(spark, texts)).collect()
    assert len(rows) == 302 and all(r.kept for r in rows)


def test_components_of_long_paths(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(99, 98), (98, 99), (7, 7), (None, 3)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(k, 1) for k in range(1, 41)} | {(98, 98), (99, 98)}


def test_contamination_matches_brute_force_with_short_items(spark):
    long_item, short_item = _prose(3, 25), ["only", "three", "words"]
    texts = [
        " ".join(_prose(4, 30) + long_item[5:15] + _prose(5, 9)), " ".join(_prose(6, 30) + long_item[5:14] + ["end"]),
        "Say ONLY, three words. Only three", " ".join(long_item * 2), "", "...",
    ]
    items = spark.createDataFrame([("long", " ".join(long_item)), ("short", "only three words"), ("none", None), ("empty", "!")], "item_id string, text string")
    spans = {tuple(long_item[i : i + 10]): "long" for i in range(16)} | {tuple(short_item): "short"}
    want = {}
    for k, text in enumerate(texts):
        words, hit, names = re.findall(r"\w+", text.lower()), set(), set()
        for i in range(len(words)):
            for span, name in spans.items():
                if tuple(words[i : i + len(span)]) == span:
                    hit |= set(range(i, i + len(span)))
                    names.add(name)
        want[k] = (len(words), len(hit), sorted(names), bool(hit))
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in find_contamination(_docs(spark, texts), items).collect()}
    assert got == want | {len(texts): (0, 0, [], False), None: (2, 0, [], False)}
    assert want[0][1] == 10 and want[1][1] == 0 and want[2][1] == 3


def test_mix_meets_its_targets_in_order(spark):
    docs = _docs(spark, [" ".join(_prose(k, 5 + k % 40)) for k in range(300)])
    rows = mix_sources(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target = {}, {}
    for row in rows:
        assert 0 <= row.taken <= 2 * row["size"]
        taken[source[row.doc_id]] = taken.get(source[row.doc_id], 0) + row.taken
        target[source[row.doc_id]] = row.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    first = [r.positions[0] for r in rows if r.positions]
    assert first == sorted(first) and 0 < first[0] and first[-1] <= 1
    assert mixed_documents(docs).count() == sum(len(r.positions) for r in rows)


def test_main_text():
    page = (
        "<html><head><title>T</title></head><body><header>Site</header><nav><ul><li>Home</li></ul></nav><div class='cookie-notice'>We</div>"
        "<article><h1>Head&amp;line</h1><p>One <b>bold</b>\n word<p>Two<script>if(a<b)</script><aside>Ad</aside><p>End.</article>"
        "<div id=comments><p>I disagree with all of this and say so at length, at great length.</div><footer>F</footer>"
    )
    assert main_text(page) == "Head&line\nOne bold word\nTwo\nEnd."
    aside = "<div class=ad>Buy</div><form>Join</form><aside>See also</aside><nav>Next</nav>"
    assert main_text(f"<p>Before all of it<article><p>One{aside}<p>Two, longer</article><p>After all of it") == "One\nTwo, longer"
    assert main_text(f"<main><h1>Title</h1>{aside}<article><p>One</article>{aside}<article><p>Two</article></main>{aside}<p>End") == "Title\nOne\nTwo"
    assert main_text(f"<article></article><p>One, longer{aside}<p>Two") == "One, longer"
    for wrapper in ("div class='layout has-sidebar'", "div class='content no-ads'", "div class=sidebar", "form id=menu"):
        wrapped = f"<body><{wrapper}><nav>Home</nav><article><p>One<p>Two</article></{wrapper.split()[0]}><div class='cookie-notice'>We</div>"
        assert main_text(wrapped) == "One\nTwo"
    assert main_text("<div class='text no-ads'>One</div><div class='wide ad'>Buy</div><div id=cookie-notice>We</div>") == "One"
    assert main_text(None) == main_text("") == main_text("<p> ") == "" and main_text("plain") == "plain"


def test_main_text_without_comments_and_adverts_inside_articles():
    # The reader's comments are made up.
    comment = "<article class=comment><p>I disagree, and at length</article>"
    for name in ("comment-list", "user-comments", "ad-slot", "related-posts"):
        assert main_text(f"<article><p>One<div class={name}><p>Left out</div><p>Two</article>") == "One\nTwo"
    assert main_text(f"<article><p>One{comment}<p>Two</article>") == "One\nTwo"
    assert main_text(f"<article><p>One</article><ol class='comment-list'><li>{comment}<li>{comment}</ol>") == "One"
    assert main_text("<p data=it's>One</p><p data=it's title='a > b'>Two</p>") == "One\nTwo"
    assert main_text("<article class='post has-comments'><p>One<p class=\"unclosed>Two") == "One\nTwo"


def test_page_texts_of_odd_rows(spark):
    rows = [(1, "u", "<p>One", "x", "x"), (1, "u", "<p>One", "x", "x"), (2, None, None, None, None), (None, "v", "", None, None), (3, "w", "<p>" + "long " * 200_000, "x", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars string")
    got = sorted(((r.page_id or 0, r.url, len(r.text)) for r in extract_main_text(pages).collect()), key=lambda r: r[0])
    assert got == [(0, "v", 0), (1, "u", 3), (1, "u", 3), (2, None, 0), (3, "w", 999_999)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_fingerprints_ignore_order_and_can_be_updated(spark):
    one, two, again = fingerprint_texts(["a b\nc d", "c d\na b", "a b"])
    assert (one == two).all() and (insert_paragraph(again, "c d") == one).all() and (delete_paragraph(one, "c d") == again).all()
    rows = {r.doc_id: r for r in fingerprint_edits(_docs(spark, ["abcdef", "123", "abcdef"])).collect()}
    assert len(rows) == 5 and rows[0].fingerprint == rows[2].fingerprint
    assert rows[2].edited_sha256 == __import__("hashlib").sha256(b"abc123").hexdigest()


def test_personal_data_spans(spark):
    text = "Write to ann.lee@mail.example.org, call +1 (555) 555-0101, pay 4111 1111 1111 1111 from 10.0.0.7 or 10.0.0.700"
    docs = _docs(spark, [text, "nothing"] * 20)
    row = {r.doc_id: r for r in find_personal_data(docs, fit_spans(docs)).collect()}
    places = [(k, text.index(s), text.index(s) + len(s)) for k, s in (
        ("email", "ann.lee@mail.example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0101"))]
    assert row[0].pattern_spans == ",".join(f"{k}:{a}:{b}" for k, a, b in places)
    assert set(row[0].pattern_spans.split(",")) <= set(row[0].spans.split(",")) and row[1].spans == row[None].spans == ""


def test_classifiers_on_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    held_out = lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    rest = docs.where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)
    known = {r.doc_id: r for r in docs.join(labels, "doc_id", "left").collect() if held_out(r.doc_id)}
    languages = [r for r in identify_languages(docs, fit_languages(rest)).collect() if r.doc_id in known]
    assert sum(r.lang_pred == known[r.doc_id].lang for r in languages) >= 0.98 * len(languages)
    scores = [r for r in score_toxicity(docs, fit_toxicity(rest.join(labels, "doc_id"))).collect() if r.doc_id in known and known[r.doc_id].toxic is not None]
    assert sum((r.score >= 0.5) == known[r.doc_id].toxic for r in scores) >= 0.93 * len(scores)


def test_toxicity_counts_all_of_a_text_without_spaces(spark):
    # The model is made up: every byte that the toxic dictionary saves adds to the score.
    weights = tuple(0.1 * (cell % 12) for cell in range(16 * 12)) + (0.0, -2.0)
    model = ToxicityModel(" ".join(_prose(1, 1000)).encode(), " 坏话坏人坏事 ".encode(), weights)
    plain = "今天天气很好我们一起去公园散步然后回家吃饭看书写字听音乐"
    texts = [plain * 3, plain + "坏话坏人坏事" + plain, plain * 2 + "坏话坏人坏事"]
    scores = {r.doc_id: r.score for r in score_toxicity(_docs(spark, texts), model).collect()}
    assert scores[1] > scores[0] and scores[2] > scores[0]


def test_empty_tables(spark):
    docs = _docs(spark, []).limit(0)
    assert fit_languages(docs) is None and fit_toxicity(docs.withColumn("toxic", F.lit(1))) is None
    for result in (near_duplicates(docs), mix_sources(docs), fingerprint_edits(docs), find_personal_data(docs, fit_spans(docs)),
                   find_contamination(docs, docs.withColumn("item_id", F.lit("a"))), identify_languages(docs, None), score_toxicity(docs, None)):
        assert result.count() == 0
