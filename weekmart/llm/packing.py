"""Packing documents into training sequences by power-of-two lengths.

Each document's token ids, with an end id, are cut into pieces: as many of the longest
length as fit, then one for each binary digit of the rest. Every piece is a sequence of
its own, so no sequence crosses documents and none is padded. Sequences are written in
buckets by length, so that a batch of one length reads the files of its bucket alone.

Tokenizing goes word by word: the tokenizer lowers case and never joins characters across
white space, nor letters with marks such as a full stop, so a task encodes each distinct
word once.

Odd rows: a null text is an empty one, which packs as its end id alone. Repeated rows
are packed each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekmart.llm.storage import stored
from weekmart.llm.words import Words, read_words

REMEMBERED_WORDS = 1_000_000
# Words tokenized at once; encodings take far more memory than their ids.
BATCH = 10_000
# Marks that a letter a-z never shares a token with. Not the apostrophe, as in don't, nor
# those in the names of special tokens.
MARKS = b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
SPECIAL = "<|"


def _words(texts: pa.Array) -> Iterator[Words]:
    """Words as the tokenizer sees them; case counts only near special tokens."""
    special = pc.any(pc.match_substring(texts, SPECIAL)).as_py()
    yield from read_words(texts, lower=not special, marks=MARKS)


class WordEncoder:
    """Token ids of words, remembering those seen before in arrays sorted by word code."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.codes, self.ids = np.zeros(0, np.uint64), np.zeros(1, np.uint32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: Words, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words at places `first`; where their ids start and how many they are."""
        text = words.text.tobytes()
        batch = [text[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
        found = [x.ids for i in range(0, len(batch), BATCH) for x in self.tokenizer.encode_batch_fast(batch[i : i + BATCH], add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])
        return starts, sizes

    def encode(self, words: Words, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows, each closed by `end_id`, and each row's first id."""
        if len(self.codes) > REMEMBERED_WORDS:
            self.forget()
        self.ids[0] = end_id
        codes, first, which = np.unique(words.codes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.codes, codes)
        known = np.append(self.codes, np.uint64(0))[at] == codes
        known[at == len(self.codes)] = False
        # The last entry stands for the end of a row, whose single id is kept first.
        starts, sizes = np.zeros(len(codes) + 1, np.int64), np.ones(len(codes) + 1, np.int64)
        old, new = np.flatnonzero(known), np.flatnonzero(~known)
        starts[old], sizes[old] = self.starts[at[old]], self.sizes[at[old]]
        starts[new], sizes[new] = self._learn(words, first[new])
        self.codes = np.insert(self.codes, at[new], codes[new])
        self.starts, self.sizes = np.insert(self.starts, at[new], starts[new]), np.insert(self.sizes, at[new], sizes[new])
        order = np.insert(which, words.rows[1:], len(codes))
        count = sizes[order]
        ends = np.cumsum(count)
        ids = self.ids[np.arange(ends[-1]) + np.repeat(starts[order] - ends + count, count)]
        return ids, np.concatenate([[0], ends[words.rows[1:] + np.arange(len(words.rows) - 1)]])


@cache
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(path)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """`tokens` as a sum of `longest`, repeated, and smaller powers of two, falling."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, longest: int = 4096, end_id: int = 2) -> DataFrame:
    """Pack `docs` (doc_id, text) into sequences of at most `longest` ids, a power of two.

    `tokenizer` is the path of a tokenizer file whose tokens never span white space,
    readable on every executor; it must lower case and keep letters and marks apart. Returns doc_id, start (ids of the document before the
    piece), length, doc_tokens, sequence_id, offset (always 0) and ids, the piece's ids as
    little-endian unsigned 32-bit numbers.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for words in _words(batch["text"]):
                ids, rows = encoder.encode(words, end_id)
                raw = ids.astype("<u4").tobytes()
                out = [(words.first_row + i, at, length, end - begin, begin)
                       for i, (begin, end) in enumerate(zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True))
                       for at, length in _starts(piece_lengths(end - begin, longest))]
                row, start, length, tokens, begin = map(list, zip(*out, strict=True))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(pa.array(row)).cast(pa.int64()),
                    "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "doc_tokens": pa.array(tokens, pa.int64()),
                    "ids": pa.array([raw[4 * (b + s) : 4 * (b + s + n)] for b, s, n in zip(begin, start, length, strict=True)], pa.binary()),
                })

    cut = docs.select("doc_id", "text").mapInArrow(pieces, "doc_id long, start long, length long, doc_tokens long, ids binary")
    return cut.select("doc_id", "start", "length", "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "ids")


def in_buckets(pieces: DataFrame) -> DataFrame:
    """The result of `pack`, written with one folder for each length and read again."""
    return stored(pieces, "sequences", by="length")


def _starts(lengths: list[int]) -> Iterator[tuple[int, int]]:
    at = 0
    for length in lengths:
        yield at, length
        at += length
