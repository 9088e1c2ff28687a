"""Words of whole text columns as 64-bit codes, computed with numpy on Arrow buffers.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed
and carriage return. A code depends on the word alone, so it is the same in every
task and every run. Windows of consecutive words get a Rabin-Karp code: the sum of
word codes times powers of an odd base, modulo 2**64, from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
WHITE_SPACE = b" \t\n\v\f\r"

PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalpha())


def _inside(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit code (a bijection)."""
    codes = codes ^ (codes >> np.uint64(30))
    codes = codes * np.uint64(0xBF58476D1CE4E5B9)
    codes ^= codes >> np.uint64(27)
    codes *= np.uint64(0x94D049BB133111EB)
    codes ^= codes >> np.uint64(31)
    return codes


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            size = max(size, SLICE_BYTES // 4)
            self.up, self.down = (
                np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, b, dtype=np.uint64)]), dtype=np.uint64)
                for b in (self.base, self.inverse)
            )
        return self.up, self.down


_IN_WORD = _Powers(0x5851F42D4C957F2D)
_IN_WINDOW = _Powers(0xD1342543DE82EF95)


def _running_codes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers) -> np.ndarray:
    up, down = powers.upto(len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


class Words(NamedTuple):
    """Words of consecutive rows: row i holds codes[rows[i]:rows[i + 1]]."""

    first_row: int
    rows: np.ndarray
    codes: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes of every window of `width` words inside one row, and each row's first window."""
        counts = np.maximum(np.diff(self.rows) - (width - 1), 0)
        rows = np.concatenate([[0], np.cumsum(counts)])
        starts = np.arange(rows[-1]) + np.repeat(self.rows[:-1] - rows[:-1], counts)
        return _running_codes(self.codes, starts, starts + width, _IN_WINDOW), rows

    def whole_rows(self) -> np.ndarray:
        """One code for each row's whole word sequence."""
        return _running_codes(self.codes, self.rows[:-1], self.rows[1:], _IN_WINDOW)


def read_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False, separators: bytes = WHITE_SPACE, marks: bytes = b"") -> Iterator[Words]:
    """Words of each text, in slices of about two megabytes; a null text has no words.

    With `lower`, the letters A-Z get the codes of a-z. Words end at `separators`; one
    also ends between a letter a-z or A-Z and one of `marks`, which stay words.
    """
    inside = _inside(separators)
    kinds = np.zeros(256, dtype=np.uint8)
    if marks:
        kinds[[b for b in range(128) if chr(b).isalpha()]] = 1
        kinds[list(marks)] = 2
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    row = 0
    for chunk in chunks:
        chunk = chunk.fill_null("").cast(pa.large_string())
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
        begin = 0
        while begin < len(chunk):
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + SLICE_BYTES, side="right")) - 1)
            yield _slice(row + begin, data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin], lower, inside, kinds if marks else None)
            begin = end
        row += len(chunk)


def _slice(first_row: int, text: np.ndarray, offsets: np.ndarray, lower: bool, is_word: np.ndarray, kinds: np.ndarray | None) -> Words:
    inside = is_word[text]
    edge = np.zeros(len(text) + 1, dtype=bool)
    edge[offsets] = True
    if kinds is not None:
        kind = kinds[text]
        edge[1:-1] |= kind[1:] * kind[:-1] == 2
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    codes = _running_codes((_LOWER_CODES if lower else _BYTE_CODES)[text], starts, ends, _IN_WORD)
    return Words(first_row, np.searchsorted(starts, offsets), codes, text, starts, ends)
