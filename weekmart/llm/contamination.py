"""Passages of test items inside training documents, found with an FM-index per shard.

A task indexes its documents shard by shard, about two megabytes of text each. Words that
no test item has cannot be part of a match, so each stretch of them enters the index as
one break. A phrase is searched backwards, its last word first: the ranks of a word in a
wavelet tree over the Burrows-Wheeler transform narrow the range of suffixes that start
with the phrase so far. Only every eighth suffix position is kept; the others are found by
stepping back to the next kept one. Overlapping matches merge into one removal span.

Documents never leave their task. Test items come to it in blocks of bounded size.

Odd rows: a null or wordless text has no words and no spans; items without text or
without item_id are not searched; a repeated item counts once; each of several rows with
one doc_id is judged by its own text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekmart.llm.suffixes import sort_suffixes
from weekmart.llm.wavelet import WaveletTree
from weekmart.llm.words import Words, read_words

ITEM_BYTES = 16_000_000
KEPT_EVERY = 8
END, BREAK, FIRST_WORD = 0, 1, 2

# Words are runs of digits, letters and all characters beyond ASCII.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


class FMIndex:
    """Finds phrases in a sequence of symbols, of which the last alone is `END`."""

    def __init__(self, symbols: np.ndarray) -> None:
        order, rounds = sort_suffixes(symbols)
        for _ in rounds:
            pass
        self.most = int(symbols.max())
        self.before = WaveletTree(symbols[order - 1], self.most)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=self.most + 1))])
        kept = order % KEPT_EVERY == 0
        self.kept = np.concatenate([[0], np.cumsum(kept)])
        self.positions = order[kept]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of symbols the range of suffixes that start with it, empty if none does."""
        low, high = self.first[phrases[:, -1]], self.first[phrases[:, -1] + 1]
        for column in reversed(range(phrases.shape[1] - 1)):
            open_ = np.flatnonzero(high > low)
            symbols = phrases[open_, column]
            ranks = self.before.rank(np.tile(symbols, 2), np.concatenate([low[open_], high[open_]]))
            low[open_], high[open_] = (self.first[symbols] + r for r in np.split(ranks, 2))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes in these places of the suffix array start."""
        found, left, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(left):
            kept = self.kept[rows + 1] > self.kept[rows]
            found[left[kept]] = self.positions[self.kept[rows[kept]]] + steps
            left, rows, steps = left[~kept], rows[~kept], steps + 1
            symbols = self.before.read(rows)
            rows = self.first[symbols] + self.before.rank(symbols, rows)
        return found


class Phrases(NamedTuple):
    """Distinct phrases of one length; phrase i is one of the items `items[starts[i]:starts[i + 1]]`."""

    words: np.ndarray
    starts: np.ndarray
    items: np.ndarray


def _phrases(texts: pa.Array, width: int) -> tuple[np.ndarray, list[Phrases]]:
    """The items' distinct word codes, and their phrases as rows of places in them.

    An item's phrases are its windows of `width` words, or all its words if it has fewer.
    """
    parts = list(read_words(texts, lower=True, separators=SEPARATORS))
    codes = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w.codes for w in parts)]))
    by_length: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for words in parts:
        places = np.searchsorted(codes, words.codes)
        for i, (begin, end) in enumerate(zip(words.rows[:-1].tolist(), words.rows[1:].tolist(), strict=True)):
            if end > begin:
                windows = np.lib.stride_tricks.sliding_window_view(places[begin:end], min(width, end - begin))
                by_length.setdefault(windows.shape[1], []).append((windows, np.full(len(windows), words.first_row + i)))
    found = []
    for same in by_length.values():
        distinct, which = np.unique(np.concatenate([w for w, _ in same]), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([which.ravel(), np.concatenate([i for _, i in same])]), axis=1)
        found.append(Phrases(distinct, np.searchsorted(pairs[0], np.arange(len(distinct) + 1)), pairs[1]))
    return codes, found


def _shard(words: Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shard's symbols, and the place of each among the words; each row ends with a break."""
    row = np.repeat(np.arange(len(words.rows) - 1), np.diff(words.rows))
    symbols = np.full(len(words.codes) + len(words.rows) - 1, BREAK)
    if len(known):
        at = np.minimum(np.searchsorted(known, words.codes), len(known) - 1)
        symbols[np.arange(len(row)) + row] = np.where(known[at] == words.codes, at + FIRST_WORD, BREAK)
    word = np.concatenate([np.arange(len(row)) + row, words.rows[1:] + np.arange(len(words.rows) - 1)])
    place = np.empty(len(symbols), np.int64)
    place[word] = np.concatenate([np.arange(len(row)), words.rows[1:]])
    kept = symbols != BREAK
    kept[1:] |= kept[:-1]
    return np.append(symbols[kept], END), place[kept]


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges, and which range each is of."""
    sizes = high - low
    which = np.repeat(np.arange(len(low)), sizes)
    return np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes), which


def _matches(words: Words, known: np.ndarray, phrases: list[Phrases]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word and end of each match, and all distinct pairs of a row and an item in it."""
    symbols, place = _shard(words, known)
    starts, ends, pairs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros((2, 0), np.int64)]
    if len(symbols) > 1:
        index = FMIndex(symbols)
        present = np.zeros(len(known) + FIRST_WORD, bool)
        present[symbols] = True
        for same in phrases:
            able = np.flatnonzero(present[same.words + FIRST_WORD].all(axis=1))
            low, high = index.search(same.words[able] + FIRST_WORD)
            suffixes, which = _ranges(low, high)
            start = place[index.locate(suffixes)]
            starts.append(start)
            ends.append(start + same.words.shape[1])
            found = np.unique(np.stack([np.searchsorted(words.rows, start, side="right") - 1, able[which]]), axis=1)
            items, of = _ranges(same.starts[found[1]], same.starts[found[1] + 1])
            pairs.append(np.stack([found[0][of], same.items[items]]))
    rows, items = np.unique(np.concatenate(pairs, axis=1), axis=1)
    return np.concatenate(starts), np.concatenate(ends), rows, items


def _stretches(covered: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each stretch of covered words; none reaches into the next row."""
    edge = np.zeros(len(covered) + 1, bool)
    edge[rows] = True
    around = np.concatenate([[False], covered, [False]])
    return np.flatnonzero(covered & (~around[:-2] | edge[:-1])), np.flatnonzero(covered & (~around[2:] | edge[1:])) + 1


def _lists(values: pa.Array, rows: np.ndarray, size: int) -> pa.ListArray:
    """One list for each of `size` rows, of the values whose ascending row numbers are given."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(size + 1)), pa.int32()), values)


def _search(items: pa.Table, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    known, phrases = _phrases(items["text"], width)
    ids = items["item_id"].combine_chunks()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            # Rows that share a text share its result, so a text is indexed once.
            texts = batch["text"].fill_null("").dictionary_encode()
            which = texts.indices.to_numpy()
            earlier = np.unique(which, return_index=True)[1]
            for words in read_words(texts.dictionary, lower=True, separators=SEPARATORS):
                size = len(words.rows) - 1
                own = np.flatnonzero((which >= words.first_row) & (which < words.first_row + size))
                before = batch["spans"].take(pa.array(earlier[words.first_row : words.first_row + size]))
                starts, ends, in_row, found = _matches(words, known, phrases)
                spans = before.flatten()
                of = np.repeat(words.rows[:-1], np.diff(before.offsets.to_numpy()))
                edges = np.zeros(len(words.codes) + 1, np.int64)
                np.add.at(edges, np.concatenate([starts, spans.field("start").to_numpy() + of]), 1)
                np.add.at(edges, np.concatenate([ends, spans.field("end").to_numpy() + of]), -1)
                start, end = _stretches(np.cumsum(edges)[:-1] > 0, words.rows)
                row = np.searchsorted(words.rows, start, side="right") - 1
                merged = pa.StructArray.from_arrays([pa.array(start - words.rows[row]), pa.array(end - words.rows[row])], ["start", "end"])
                columns = {"n_words": pa.array(np.diff(words.rows)), "spans": _lists(merged, row, size), "items": _lists(ids.take(pa.array(found)), in_row, size)}
                table = pa.table(columns).take(pa.array(which[own] - words.first_row))
                rest = batch.take(pa.array(own))
                table = table.append_column("doc_id", rest["doc_id"]).append_column("text", rest["text"])
                table = table.append_column("earlier", rest["items"])
                yield from table.select(["doc_id", "text", "n_words", "spans", "items", "earlier"]).to_batches()

    return batches


def contaminated_words(docs: DataFrame, items: DataFrame, width: int = 10, item_bytes: int = ITEM_BYTES) -> DataFrame:
    """Where the texts of `docs` (doc_id, text) hold passages of `items` (item_id, text).

    A passage is a window of `width` words of an item, or the whole item if it is shorter;
    A-Z count as a-z. Returns doc_id, n_words, spans (start and end word of each stretch
    that passages cover, the end not included) and items (ids of the items, as strings).
    Items are searched in blocks of about `item_bytes`, which are sent to the tasks.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null").distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // item_bytes)
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.expr("cast(array() as array<struct<start: long, end: long>>)").alias("spans"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_words long, spans array<struct<start: long, end: long>>, items array<string>"
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found = found.mapInArrow(_search(part, width), f"{schema}, earlier array<string>").withColumn("items", F.array_union("items", "earlier")).drop("earlier")
    return found.select("doc_id", "n_words", "spans", "items")
