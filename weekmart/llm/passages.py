"""Removal of passages that already stand in an earlier document.

Every window of `width` consecutive words has a Rabin-Karp code. Spark finds, for each
code, the smallest doc_id that holds it; a window held by an earlier document is
removed, and overlapping windows merge into one removed stretch.

To count only windows that can repeat, each is first named by its anchor, the smallest
code among the half-width windows inside it. Equal windows have equal anchors, and
documents have few, so windows whose anchor is in one document only are settled early.

Odd rows: a null text has no words; a null doc_id counts as later than every other;
rows with the same doc_id do not remove each other's words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekmart.llm.tallies import Totals, in_chunks, tally, with_totals
from weekmart.llm.words import Words, read_words

LAST = np.iinfo(np.int64).max


def _running_least(values: np.ndarray, span: int) -> np.ndarray:
    """The least of every `span` consecutive values."""
    done = 1
    while done < span:
        step = min(done, span - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _anchors(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every window, and each row's first window."""
    half = (width + 1) // 2
    parts, at = words.windows(half)
    span = width - half + 1
    counts = np.maximum(np.diff(words.rows) - width + 1, 0)
    rows = np.concatenate([[0], np.cumsum(counts)])
    if not rows[-1]:
        return parts[:0], rows
    starts = np.arange(rows[-1]) + np.repeat(at[:-1] - rows[:-1], counts)
    return _running_least(parts, span)[starts], rows


def _ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].cast(pa.int64()).fill_null(LAST).to_numpy()


def _owners(ids: np.ndarray, words: Words, rows: np.ndarray) -> np.ndarray:
    return np.repeat(ids[words.first_row : words.first_row + len(rows) - 1], np.diff(rows))


def _least_owner(codes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(codes)
    codes, owners = codes[order], owners[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else np.zeros(0, np.int64)
    return codes[first], np.minimum.reduceat(owners, first) if len(first) else owners


def without_repeated_passages(docs: DataFrame, width: int = 50, layout: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Remove from each text every window of words that an earlier document holds.

    `docs` has doc_id and text. Returns doc_id, n_words, n_removed, text (the kept words
    joined by one space) and `carried`, a struct of the columns to `carry` along. With
    `layout`, texts that lose nothing stay as they are.
    """

    def anchors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for words in read_words(table["text"]):
            codes, rows = _anchors(words, width)
            changes = np.concatenate([[True], codes[1:] != codes[:-1]]) if len(codes) else np.zeros(0, bool)
            changes[rows[:-1][np.diff(rows) > 0]] = True
            found += [np.unique(codes[a:b][changes[a:b]]) for a, b in zip(rows[:-1], rows[1:], strict=True) if b > a]
        return np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)

    def windows(table: pa.Table, holders: Totals) -> tuple[np.ndarray, np.ndarray]:
        ids, codes, owners = _ids(table), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for words in read_words(table["text"]):
            may_repeat = holders.of(_anchors(words, width)[0], 1) > 1
            found, rows = words.windows(width)
            codes.append(found[may_repeat])
            owners.append(_owners(ids, words, rows)[may_repeat])
        return _least_owner(np.concatenate(codes), np.concatenate(owners))

    def remove(table: pa.Table, first: Totals) -> Iterator[pa.Table]:
        ids, n_words, n_removed, kept = _ids(table), [], [], []
        for words in read_words(table["text"]):
            codes, rows = words.windows(width)
            starts = np.flatnonzero(first.of(codes, LAST) < _owners(ids, words, rows))
            at = starts + np.repeat(words.rows[:-1] - rows[:-1], np.diff(rows))[starts]
            edges = np.zeros(len(words.codes) + 1, dtype=np.int64)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + width, -1)
            keep = np.cumsum(edges)[:-1] == 0
            for i, (a, b) in enumerate(zip(words.rows[:-1], words.rows[1:], strict=True)):
                own = (table["text"][words.first_row + i].as_py() or "").encode().split()
                left = int(keep[a:b].sum())
                n_words.append(b - a)
                n_removed.append(b - a - left)
                if layout and left == b - a:
                    kept.append(table["text"][words.first_row + i].as_py())
                    continue
                kept.append(b" ".join(own if left == b - a else compress(own, keep[a:b])).decode())
        yield pa.table({"doc_id": table["doc_id"].cast(pa.int64()), "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64()), "text": pa.array(kept, pa.string()), "carried": table["carried"]})

    carried = F.struct(*(F.col(f"`{c}`") for c in carry)) if carry else F.lit(None).cast("struct<none:int>")
    chunked, chunks = in_chunks(docs.select("doc_id", "text", carried.alias("carried")))
    shared = tally(chunked, chunks, anchors, np.add, least=2)
    first = tally(chunked, chunks, windows, np.minimum, given=shared)
    schema = StructType().add("doc_id", "long").add("n_words", "long").add("n_removed", "long").add("text", "string").add("carried", chunked.schema["carried"].dataType)
    return with_totals(chunked, first, remove, schema)
