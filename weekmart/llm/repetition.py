"""Periodic runs of words: stretches that repeat one phrase four times or more.

A run whose period lies between half of `length` and `length` words holds a block of
`length` words that starts at a multiple of half of it and occurs again exactly one period
later. So for `length` 3, 6, 12, 24... the next occurrence of each such block is looked up in
the window behind it: the suffix array lists a block's occurrences side by side, and a
wavelet tree over it returns the least one beyond the block. Blocks of a run have their next
occurrences at one distance; that progression's step is the candidate period, and its
stretch is widened word by word to the whole run.

Every text is searched whole, about two megabytes of texts at a time.

Odd rows: a null or wordless text has no words and no runs, and its text is empty; repeated
rows are each returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from weekmart.llm.suffixes import sort_suffixes
from weekmart.llm.wavelet import WaveletTree
from weekmart.llm.words import Words, read_words

LEAST_WORDS = 6
LEAST_TURNS = 4


def _symbols(words: Words) -> np.ndarray:
    """A number for each word, and after each row a number that occurs nowhere else."""
    distinct, which = np.unique(words.codes, return_inverse=True)
    return np.insert(which, words.rows[1:], len(distinct) + np.arange(len(words.rows) - 1))


def _candidates(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks that occur again within their own length: start, length and distance."""
    order, rounds = sort_suffixes(symbols)
    starts, lows, highs, lengths = [], [], [], []
    for length, suffixes, low, high in rounds:
        on_grid = suffixes % (length // 2 if length > 3 else 2) == 0
        starts.append(suffixes[on_grid])
        lows.append(low[on_grid])
        highs.append(high[on_grid])
        lengths.append(np.full(len(starts[-1]), length))
    if not starts:
        return tuple(np.zeros((3, 0), np.int64))
    start, length = np.concatenate(starts), np.concatenate(lengths)
    following = WaveletTree(order, len(order)).successor(np.concatenate(lows), np.concatenate(highs), start)
    near = (following >= 0) & (following - start <= length)
    return start[near], length[near], (following - start)[near]


def _reach(symbols: np.ndarray, at: int, period: int, step: int) -> int:
    """The first place from `at` on, in steps of 1 or -1, whose word is not the one a period later."""
    size = 64
    while True:
        begin, end = (at, at + size) if step > 0 else (max(at - size + 1, 0), at + 1)
        end = min(end, len(symbols) - period)
        unlike = np.flatnonzero(symbols[begin:end] != symbols[begin + period : end + period])
        if len(unlike):
            return begin + int(unlike[0] if step > 0 else unlike[-1])
        if step > 0 and end == len(symbols) - period:
            return end
        if step < 0 and begin == 0:
            return -1
        at, size = (end, 2 * size) if step > 0 else (begin - 1, 2 * size)


def periodic_runs(symbols: np.ndarray) -> np.ndarray:
    """Start, length and period of every run, by start and then period."""
    start, length, period = _candidates(symbols)
    order = np.lexsort((start, period))
    runs, last, end = [], 0, 0
    for at, size, step in zip(start[order].tolist(), length[order].tolist(), period[order].tolist(), strict=True):
        if step == last and at + size + step <= end:
            continue
        begin, end, last = _reach(symbols, at, step, -1) + 1, _reach(symbols, at, step, 1) + step, step
        if end - begin >= max(LEAST_WORDS, LEAST_TURNS * step):
            runs.append((begin, end - begin, step))
    return np.array(sorted(set(runs)), np.int64).reshape(-1, 3)


def without_repetition(docs: DataFrame) -> DataFrame:
    """Cut every run of words in `docs` (doc_id, text) down to its first period.

    A run has at least 6 words and 4 turns of its smallest period, and no neighbouring word
    continues it. Returns doc_id, n_words, runs (start, length and period in words, by start
    and then period) and text: the words left, joined by one space.
    """

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for words in read_words(batch["text"]):
                size = len(words.rows) - 1
                runs = periodic_runs(_symbols(words))
                # Each row before a run has one more symbol than words.
                ends = words.rows[1:] + np.arange(size)
                row = np.searchsorted(ends, runs[:, 0])
                begin, length, period = runs[:, 0] - row, runs[:, 1], runs[:, 2]
                edges = np.zeros(len(words.codes) + 1, np.int64)
                np.add.at(edges, begin + period, 1)
                np.add.at(edges, begin + length, -1)
                keep = np.cumsum(edges)[:-1] == 0
                texts = []
                for text, a, b in zip(batch["text"].slice(words.first_row, size).to_pylist(), words.rows[:-1].tolist(), words.rows[1:].tolist(), strict=True):
                    own = (text or "").encode().split()
                    texts.append(b" ".join(own if keep[a:b].all() else compress(own, keep[a:b])).decode())
                found = pa.StructArray.from_arrays([pa.array(begin - words.rows[row]), pa.array(length), pa.array(period)], ["start", "length", "period"])
                at = pa.array(np.searchsorted(row, np.arange(size + 1)), pa.int32())
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(words.first_row, size), "n_words": pa.array(np.diff(words.rows)),
                    "runs": pa.ListArray.from_arrays(at, found), "text": pa.array(texts, pa.string()),
                })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(batches, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
