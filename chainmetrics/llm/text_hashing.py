"""Vectorised hashing of words and word shingles over batches of texts.

Texts are joined into one byte buffer and hashed with array operations, so the cost per word
does not depend on Python. Words are runs of bytes outside space, tab, newline, vertical tab,
form feed and carriage return; the letters A-Z are lower-cased first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_BYTES = 1 << 21

_U64 = np.uint64
_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, dtype=_U64) * _U64(2) + _U64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPACES = b" \t\n\x0b\x0c\r"
_IS_SPACE = np.isin(np.arange(256), list(_SPACES))
_powers = [np.ones(1, _U64), np.ones(1, _U64)]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = values ^ (values >> _U64(33))
    values = values * _U64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> _U64(33))
    values = values * _U64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> _U64(33))


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < length:
        for slot, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(length, base, _U64)
            table[0] = 1
            _powers[slot] = np.cumprod(table, dtype=_U64)
    return _powers[0], _powers[1]


def chunks(texts: Iterable[str | None], size: int = CHUNK_BYTES // 4) -> Iterator[list[bytes]]:
    """Group texts, lower-cased and encoded, so that each group has about ``size`` bytes."""
    group, held = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace").translate(_LOWER)
        if group and held + len(data) > size:
            yield group
            group, held = [], 0
        group.append(data)
        held += len(data)
    if group:
        yield group


def word_hashes(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a group, and the offsets of each text's words (one more than texts)."""
    buffer = np.frombuffer(b"\n" + b"\n".join(group) + b"\n", np.uint8)
    space = _IS_SPACE[buffer]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    power, inverse = _power_tables(len(buffer))
    sums = np.empty(len(buffer) + 1, _U64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[buffer] * power[: len(buffer)], dtype=_U64, out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverse[starts])
    text_starts = np.cumsum([1] + [len(t) + 1 for t in group])
    return hashes, np.searchsorted(starts, text_starts)


def shingle_hashes(group: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the offsets of each text's runs.

    A text of fewer words has its whole word sequence as one run; a text without words has none.
    Repeated runs are kept.
    """
    words, offsets = word_hashes(group)
    counts = np.diff(offsets)
    runs = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(runs)])
    firsts = np.repeat(offsets[:-1] - out_offsets[:-1], runs) + np.arange(out_offsets[-1])
    lengths = np.repeat(np.minimum(counts, width), runs)
    padded = np.concatenate([words, np.zeros(width, _U64)])
    total = lengths.astype(_U64)
    for k in range(width):
        total = total * _U64(_BASE) + np.where(k < lengths, padded[firsts + k], _U64(0))
    return mix(total), out_offsets
