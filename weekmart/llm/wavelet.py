"""Wavelet trees over integer sequences, answering many queries at once with numpy."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts, ranks and successors in a sequence of integers from 0 to `most`.

    One level for each binary digit, highest first: a level keeps how many digits before
    each place are one, and sorts its values stably by that digit for the next.
    """

    def __init__(self, values: np.ndarray, most: int) -> None:
        self.levels = []
        for bit in reversed(range(max(1, int(most).bit_length()))):
            one = (values >> bit & 1).astype(bool)
            ones = np.zeros(len(values) + 1, np.int32)
            np.cumsum(one, out=ones[1:])
            self.levels.append((bit, ones, len(values) - int(ones[-1])))
            values = np.concatenate([values[~one], values[one]])

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place in `at`."""
        begin = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            one = symbols >> bit & 1 == 1
            begin = np.where(one, zeros + ones[begin], begin - ones[begin])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return at - begin

    def read(self, at: np.ndarray) -> np.ndarray:
        """The values at the places `at`."""
        values = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            before = ones[at]
            one = ones[at + 1] > before
            values |= one.astype(values.dtype) << bit
            at = np.where(one, zeros + before, at - before)
        return values

    def successor(self, low: np.ndarray, high: np.ndarray, above: np.ndarray) -> np.ndarray:
        """The least value greater than `above` at the places `low` to `high`; -1 where there is none.

        `above` lies below the greatest possible value.
        """
        smaller = self._count_below(low, high, above + 1)
        found = np.flatnonzero(smaller < high - low)
        result = np.full(len(low), -1, np.int64)
        result[found] = self._nth_least(low[found], high[found], smaller[found])
        return result

    def _count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        count = np.zeros(len(low), np.int64)
        for bit, ones, zeros in self.levels:
            one = limit >> bit & 1 == 1
            ones_low, ones_high = ones[low], ones[high]
            count += np.where(one, (high - low) - (ones_high - ones_low), 0)
            low = np.where(one, zeros + ones_low, low - ones_low)
            high = np.where(one, zeros + ones_high, high - ones_high)
        return count

    def _nth_least(self, low: np.ndarray, high: np.ndarray, nth: np.ndarray) -> np.ndarray:
        value = np.zeros(len(low), np.int64)
        for bit, ones, zeros in self.levels:
            ones_low, ones_high = ones[low], ones[high]
            zeros_here = (high - low) - (ones_high - ones_low)
            one = nth >= zeros_here
            value |= one.astype(np.int64) << bit
            nth = np.where(one, nth - zeros_here, nth)
            low = np.where(one, zeros + ones_low, low - ones_low)
            high = np.where(one, zeros + ones_high, high - ones_high)
        return value
