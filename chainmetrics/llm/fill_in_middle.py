"""Fill-in-the-middle training texts: a text's middle moves to its end, behind markers that tell the parts apart.

Each text is cut into pieces of whole lines, and each piece knows its position in the output. Sorting the pieces by document
and position puts the outputs together, so neither a task nor a group ever holds more than a piece of them.
Read in that order, pieces go straight into digests or files. Sorted by where the markers say they came from, they give
the texts as they were.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ABOUT = "row long, doc_id long, n_lines long, form string, prefix_chars long, middle_chars long"
_PIECES = f"{_ABOUT}, position long, piece string"
_ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
_ORIGINAL_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}


@dataclass(frozen=True)
class MiddleSettings:
    """``seed``, with the document's id, decides on cuts and form. ``percent`` of the texts are transformed.

    ``suffix_first_percent`` of those start with the suffix (``spm``), the others with the prefix (``psm``). ``piece_chars``: length of a
    piece at most, but for markers.
    """

    seed: int = 7
    percent: int = 100
    suffix_first_percent: int = 50
    piece_chars: int = 1 << 16


def _cut_points(text: str, seed: int, doc_id: object) -> tuple[int, int, int, int, int]:
    """Number of lines, ends of prefix and middle, and two random numbers, all fixed by the document's id."""
    n_lines = text.count("\n") + (text[-1:] not in ("", "\n"))
    name = "" if pd.isna(doc_id) else int(doc_id)
    digest = hashlib.sha256(f"{seed}:{name}".encode()).digest()
    first, second, chance, form = (int.from_bytes(digest[k : k + 4], "big") for k in (0, 4, 8, 12))
    ends = [
        len(text) if lines == n_lines else len(text) - len(text.split("\n", lines)[-1])
        for lines in sorted((first % (n_lines + 1), second % (n_lines + 1)))
    ]
    return n_lines, *ends, chance, form


def _pieces(part: str, size: int) -> Iterator[str]:
    """``part`` in pieces of whole lines; lines of more than ``size`` characters are cut."""
    start = 0
    while len(part) - start > size:
        end = part.rfind("\n", start, start + size) + 1 or start + size
        yield part[start:end]
        start = end
    yield part[start:]


def fill_in_middle(docs: DataFrame, settings: MiddleSettings = MiddleSettings()) -> DataFrame:
    """The transformed texts as pieces, sorted by ``row`` and ``position`` within each task, which has whole documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each row of ``docs`` gets a ``row`` number of its own, so repeated rows
    and ids stay apart. All its pieces say how it was transformed: ``n_lines``, ``form`` (``psm``, ``spm`` or ``plain``) and the lengths
    ``prefix_chars`` and ``middle_chars``, null if plain. Texts that have a marker already, empty ones and null ones, which count
    as empty, stay plain. Pass a stored table, so that rows keep their numbers if a lost task runs again.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, held = [], 0
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"], strict=True):
                text, doc_id = text or "", None if pd.isna(doc_id) else int(doc_id)
                n_lines, first, second, chance, form = _cut_points(text, settings.seed, doc_id)
                if not text or any(m in text for m in _ORIGINAL_ORDER) or chance % 100 >= settings.percent:
                    about, parts = (row, doc_id, n_lines, "plain", None, None), [text]
                else:
                    form = "spm" if form % 100 < settings.suffix_first_percent else "psm"
                    about = (row, doc_id, n_lines, form, first, second - first)
                    part = {PREFIX: text[:first], MIDDLE: text[first:second], SUFFIX: text[second:]}
                    parts = [marker + part[marker] for marker in _ORDERS[form]]
                pieces = [piece for part in parts for piece in _pieces(part, settings.piece_chars)]
                rows += [(*about, position, piece) for position, piece in enumerate(pieces)]
                held += len(text)
                if held > 1 << 21:
                    yield _frame(rows)
                    rows, held = [], 0
            yield _frame(rows)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return numbered.mapInPandas(cut, _PIECES).repartition("row").sortWithinPartitions("row", "position")


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = ["row", "doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "position", "piece"]
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"doc_id": "Int64", "prefix_chars": "Int64", "middle_chars": "Int64"})


def _streamed(pieces: DataFrame, start: Callable[[], object], finish: Callable[[object], str], column: str) -> DataFrame:
    """One row per document: its sorted pieces go one by one into what ``start`` gives, and ``finish`` makes ``column`` of it.

    Other columns are those of the document's last piece.
    """
    carried = [c for c in pieces.columns if c not in ("position", "piece")]

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row, about, state = None, None, None
        for batch in batches:
            done = []
            for values in zip(*(batch[c] for c in ["piece", *carried]), strict=True):
                if values[1] != row:
                    if row is not None:
                        done.append((*about, finish(state)))
                    row, state = values[1], start()
                about = values[1:]
                state.update(values[0].encode())
            yield typed(done)
        if row is not None:
            yield typed([(*about, finish(state))])

    def typed(rows: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(rows, columns=[*carried, column])
        return frame.astype({"doc_id": "Int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    return pieces.select("piece", *carried).mapInPandas(stream, pieces.select(*carried, F.lit("").alias(column)).schema)


class _Text(bytearray):
    update = bytearray.extend


def joined_texts(pieces: DataFrame) -> DataFrame:
    """One row per document, with its pieces joined in ``text``; only this holds whole outputs in memory."""
    return _streamed(pieces, _Text, lambda text: text.decode(), "text")


def digests(pieces: DataFrame, column: str = "sha256") -> DataFrame:
    """One row per document, with the SHA-256 digest of its joined pieces in ``column``."""
    return _streamed(pieces, hashlib.sha256, lambda digest: digest.hexdigest(), column)


def restored(pieces: DataFrame) -> DataFrame:
    """The pieces of the texts as they were, sorted, from the pieces of :func:`fill_in_middle`.

    Only the output and its form are used: markers tell where a part begins and which one it is. ``output_sha256`` is the digest of the
    output; it is on the last piece of a document, an empty one.
    """

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row, part, digest, last = None, 0, None, None
        for batch in batches:
            places, texts, ends = [], [], []
            for values in batch.itertuples(index=False):
                if values.row != row:
                    if row is not None:
                        ends.append((last, digest.hexdigest()))
                    row, part, digest = values.row, 0, hashlib.sha256()
                text, last = values.piece, values
                digest.update(text.encode())
                if values.form != "plain" and text[:3] in _ORIGINAL_ORDER:
                    part, text = _ORIGINAL_ORDER[text[:3]], text[3:]
                places.append((part << 40) + values.position)
                texts.append(text)
            yield batch.assign(position=places, piece=texts, output_sha256=None)
            yield closing(ends)
        if row is not None:
            yield closing([(last, digest.hexdigest())])

    def closing(ends: list[tuple]) -> pd.DataFrame:
        frame = _frame([tuple(values) for values, _ in ends])
        return frame.assign(position=3 << 40, piece="", output_sha256=[digest for _, digest in ends])

    placed = pieces.mapInPandas(place, f"{_PIECES}, output_sha256 string")
    return placed.sortWithinPartitions("row", "position")
