"""Fill-in-the-middle texts: exact round trips and a plain version, on texts made up for these tests."""

import hashlib
import re

from chainmetrics.llm.fill_in_middle import MiddleSettings, digests, fill_in_middle, joined_texts, restored

TEXTS = ["a\nb\nc\n", "", "one line", "\n", "\n\n\n", "has <S> already\nx", "é\n日本語\n" * 9, "end < \n<", *(f"{k}\n" * k for k in range(3, 40))]


def _transformed(text, doc_id, settings):
    """Form and text of a document, put together in one go."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{settings.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    numbers = [int(digest[k : k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or numbers[2] % 100 >= settings.percent:
        return "plain", text
    first, second = sorted(n % (len(lines) + 1) for n in numbers[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:first], lines[first:second], lines[second:]))
    if numbers[3] % 100 < settings.suffix_first_percent:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_and_round_trip(docs_of):
    # Pieces of five characters: most parts have several, and some lines are cut.
    for settings in (MiddleSettings(), MiddleSettings(piece_chars=5), MiddleSettings(seed=1, percent=60, suffix_first_percent=0)):
        source = {**dict(enumerate(TEXTS)), len(TEXTS): "", None: TEXTS[0]}
        pieces = fill_in_middle(docs_of(TEXTS), settings)
        outputs = {r.doc_id: (r.form, r.text) for r in joined_texts(pieces).collect()}
        assert outputs == {k: _transformed(text, k, settings) for k, text in source.items()}
        assert {r.doc_id: r.text for r in joined_texts(restored(pieces).drop("output_sha256")).collect()} == source
        rows = digests(restored(pieces)).collect()
        assert len(rows) == len(TEXTS) + 3
        for row in rows:
            assert row.output_sha256 == hashlib.sha256(outputs[row.doc_id][1].encode()).hexdigest()
            assert row.sha256 == hashlib.sha256(source[row.doc_id].encode()).hexdigest()
            assert row.n_lines == len(source[row.doc_id].splitlines())


def test_long_line_and_empty_table(docs_of):
    text = "x" * 300_000 + "\nend"
    row = digests(restored(fill_in_middle(docs_of([text])))).first()
    assert row.sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert fill_in_middle(docs_of([])).collect() == []
