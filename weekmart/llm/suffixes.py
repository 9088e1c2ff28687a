"""Suffix sorting of symbol sequences with numpy, by doubling prefix lengths."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

FIRST = 3


class Repeated(NamedTuple):
    """Blocks of `length` symbols that occur more than once.

    The block at `starts[i]` has its occurrences in the places `low[i]` to `high[i]` of the
    suffix array.
    """

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _leading_keys(symbols: np.ndarray) -> np.ndarray:
    """One number for the first symbols of every suffix, in the order of the suffixes."""
    keys, most = symbols.astype(np.int64) + 1, int(symbols.max(initial=0)) + 2
    symbols = keys
    for step in range(1, FIRST):
        if int(keys.max(initial=0)) >= (1 << 62) // most:
            keys = np.unique(keys, return_inverse=True)[1]
        after = np.zeros_like(symbols)
        after[:-step] = symbols[step:]
        keys = keys * most + after
    return keys


def _ties(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and size of each run of equal sorted keys."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return first, np.diff(np.append(first, len(keys)))


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, Iterator[Repeated]]:
    """The suffix array of `symbols`, filled while the returned iterator runs to its end.

    The iterator yields the repeated blocks of 3, 6, 12, 24... symbols; only suffixes that
    still tie are sorted again. A suffix that is a prefix of another comes first.
    """
    order = np.zeros(len(symbols), np.int64)

    def rounds() -> Iterator[Repeated]:
        size = len(symbols)
        if not size:
            return
        keys = _leading_keys(symbols)
        order[:] = np.argsort(keys)
        first, sizes = _ties(keys[order])
        rank = np.empty(size, np.int64)
        rank[order] = np.repeat(first, sizes)
        places, length = np.arange(size), FIRST
        while True:
            tied = sizes > 1
            inside = np.repeat(tied, sizes)
            low, high = np.repeat(places[first[tied]], sizes[tied]), np.repeat(places[first[tied]] + sizes[tied], sizes[tied])
            places = places[inside]
            if not len(places):
                return
            suffixes = order[places]
            yield Repeated(length, suffixes, low, high)
            after = suffixes + length
            keys = low * (size + 1) + np.where(after < size, rank[np.minimum(after, size - 1)] + 1, 0)
            by_key = np.argsort(keys)
            suffixes = suffixes[by_key]
            order[places] = suffixes
            first, sizes = _ties(keys[by_key])
            rank[suffixes] = np.repeat(places[first], sizes)
            length *= 2

    return order, rounds()
