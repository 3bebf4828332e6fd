"""Fast exact encoding with the files of public tokenizers."""

from __future__ import annotations

import re
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from tokenizers import Tokenizer

_SPACES_IN_A_ROW = re.compile(r"\s\s")
_BEFORE_WORD = re.compile(r"(?<=\S) (?=\S)")
_FIRST = "\0"
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff"
# No apostrophe: it can start a contraction.
_PLAIN_WORD = re.compile(rf"({_FIRST}?)([{_LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    data = array("I", ids)
    if sys.byteorder == "big":
        data.byteswap()
    return data.tobytes()


class PieceEncoder:
    """Encodes texts piece by piece, remembering what each piece gave.

    A single space between two visible characters always starts a new pre-token in byte-level and
    word tokenizers, and a single line break is one, so the pieces between them can be encoded apart. Words of
    Latin letters are pre-tokens as they stand and go straight to the tokenizer's model. ``value`` turns a list of ids into
    what is kept of it; values of consecutive pieces are added. At most about ``remembered`` pieces are kept: those not
    met for the longest time are forgotten first.
    """

    def __init__(self, path: str, value: Callable[[list[int]], object], remembered: int = 700_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.value = value
        self.known = _Memory(self._encode, remembered // 2)
        normalizer = self.tokenizer.normalizer
        self.lowers = normalizer is not None and normalizer.normalize_str("A") == "a"
        form = lambda text: self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]
        self.tokenize, self.word_start = self.tokenizer.model.tokenize, form(" a")[:-1]
        self.forms = {c: form(chr(c)) for c in range(0xC0, 0x100)}

    def forget(self) -> None:
        """Drop all remembered pieces."""
        self.known = _Memory(self._encode, self.known.size)

    def values(self, texts: Iterable[str | None]) -> Iterator[Iterable[object]]:
        """For each text, the values of its pieces in order."""
        for text in texts:
            yield map(self.known.__getitem__, self._pieces(text or ""))

    def _pieces(self, text: str) -> list[str]:
        """Pieces without the space before them; the first, which has none, is marked."""
        lower = text.lower()
        if _FIRST in text or any(s in lower for s in self.special):
            return [_FIRST + text]  # the library looks for special strings before it splits
        if _SPACES_IN_A_ROW.search(text):
            pieces = _BEFORE_WORD.split(text)
            pieces[0] = _FIRST + pieces[0]
            return pieces
        return (_FIRST + text.replace("\n", f" {_FIRST}\n {_FIRST}")).split(" ")

    def _encode(self, piece: str) -> object:
        if piece.isascii() and piece.isalpha():
            if self.lowers and not piece.islower():
                return self.known[piece.lower()]
            return self.value([t.id for t in self.tokenize(self.word_start + piece)])
        match = _PLAIN_WORD.fullmatch(piece)
        if match is None:
            raw = piece[1:] if piece[:1] == _FIRST else " " + piece
            return self.value(self.tokenizer.encode(raw, add_special_tokens=False).ids)
        first, word, end = match.groups()
        if end:
            return self.known[first + word] + self.known[_FIRST + end]
        form = (word.lower() if self.lowers else word).translate(self.forms)
        return self.value([t.id for t in self.tokenize(("" if first else self.word_start) + form)])


class _Memory(dict):
    """Values by piece in two generations: when the younger one is full, it replaces the older one."""

    def __init__(self, encode: Callable[[str], object], size: int):
        super().__init__()
        self.encode, self.size, self.older = encode, size, {}

    def __missing__(self, piece: str) -> object:
        value = self.older.get(piece)
        if value is None:
            value = self.encode(piece)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[piece] = value
        return value


@cache
def _loaded_encoder(path: str, value: Callable[[list[int]], object]) -> PieceEncoder:
    return PieceEncoder(path, value)


@contextmanager
def task_encoder(path: str, value: Callable[[list[int]], object]) -> Iterator[PieceEncoder]:
    """An encoder for one task. Later tasks of the worker find the tokenizer loaded, but the pieces are forgotten.

    Workers outlive the job, and what they remember would take memory from whatever runs next.
    """
    encoder = _loaded_encoder(path, value)
    try:
        yield encoder
    finally:
        encoder.forget()
        # Freed memory stays with the worker unless it is told to give it back.
        pa.default_memory_pool().release_unused()
