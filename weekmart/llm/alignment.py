"""Alignment of two tokenizers' tokens over a corpus, with corpus-wide counts of id pairs.

Side A is a byte-level tokenizer, side B a piece tokenizer with byte fallback; both cover
a space followed by the text. Byte offsets where tokens of both sides end cut them into
groups. An A and a B token whose bytes overlap are linked.

Counting works by external spilling. A task aligns about four megabytes of text at a time
and writes one record for each id pair and text that holds it, sorted by B id and then A id
and dealt by B id into parts; each such run is compressed with zstd. Per part, a heap merges
the runs of all tasks: a pair's counts meet, and with all pairs of one B id together the
highest of them is known as well. The totals stream back to each run's own task group, whose
records turn them into contributions to every text. A pair in all texts thus costs one count
for each run, and runs are read from the shared folder again if an executor is lost.

Tokens of either side never reach across a single space before a word, so each distinct
word with its space is tokenized and aligned once for each run.

Odd rows: a text that is null or empty, or whose tokens do not give its bytes back, has no
tokens: all its numbers are 0 and its groups are empty. Repeated rows count each.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekmart.llm.storage import stored

if TYPE_CHECKING:
    from tokenizers import Tokenizer

RUN_BYTES = 4_000_000
PART_BYTES = 256_000_000
LEAST_PARTS = 24
# Words tokenized at once; encodings take far more memory than their ids.
BATCH = 10_000

# A word may start after a single space: at ASCII marks, letters and digits, and at characters
# beyond ASCII apart from those whose first byte white space has too.
STARTS_WORD = np.zeros(256, bool)
STARTS_WORD[0x21:0x7F] = STARTS_WORD[0xC3:0xF5] = True
STARTS_WORD[[0xE1, 0xE2, 0xE3]] = False
SPACE = 0x20


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _piece_bytes(piece: str) -> bytes:
    if len(piece) == 6 and piece.startswith("<0x") and piece.endswith(">"):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


class Side(NamedTuple):
    """One tokenizer: its function from texts to ids, each id's bytes, and ids as text with their separators."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: pa.Array
    labels: pa.Array

    @staticmethod
    def of(encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes], closing: str) -> Side:
        return Side(encode, pa.array(tokens, pa.large_binary()), pa.array([f"{i}{end}" for end in (",", closing) for i in range(len(tokens))], pa.large_binary()))


def _encode_joined(tokenizer: Tokenizer, sizes: np.ndarray, words: list[str]) -> list[list[int]]:
    """Ids of each word, from texts of up to 64 words: a text costs the tokenizer more than its words do.

    `sizes` holds the bytes of each id. Words are joined only where a text would be cut into them.
    """
    begins = [i for i, (before, word) in enumerate(zip(["", *words], words, strict=False)) if i % 64 == 0 or before.endswith(" ") or not "!" <= word[1:2] <= "~"]
    found = tokenizer.encode_batch_fast(["".join(words[i:j]) for i, j in zip(begins, [*begins[1:], len(words)], strict=True)], add_special_tokens=False)
    ids = list(chain.from_iterable(x.ids for x in found))
    ends, word_ends = np.cumsum(sizes[ids]), np.cumsum([len(w.encode()) for w in words])
    cuts = np.searchsorted(ends, word_ends) + 1
    if len(ids) < len(words) or cuts[-1] != len(ids) or (ends[cuts - 1] != word_ends).any():
        return [x.ids for x in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
    return [ids[i:j] for i, j in zip([0, *cuts[:-1].tolist()], cuts.tolist(), strict=True)]


@cache
def _sides(byte_file: str, piece_file: str) -> tuple[Side, Side]:
    """Both tokenizers, loaded once for all tasks that a Python worker runs."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    by_byte = Tokenizer.from_file(byte_file)
    by_byte.encode_special_tokens = True
    of_character = _byte_of_character()
    tokens = [by_byte.id_to_token(i) or "" for i in range(by_byte.get_vocab_size())]
    tokens = [bytes(of_character[c] for c in token) if all(c in of_character for c in token) else token.encode() for token in tokens]
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))

    def encode(words: list[str]) -> list[list[int]]:
        return [x for i in range(0, len(words), BATCH) for x in _encode_joined(by_byte, sizes, words[i : i + BATCH])]

    a = Side.of(encode, tokens, "|")
    pieces = SentencePieceProcessor(model_file=piece_file)
    b = Side.of(lambda texts: pieces.encode([x[1:] for x in texts], num_threads=1), [_piece_bytes(pieces.id_to_piece(i)) for i in range(pieces.get_piece_size())], ";")
    return a, b


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that start at `starts`, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _bounds(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _joined(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """All values in one buffer, and where each starts."""
    values = pa.concat_arrays([values])
    _, offsets, data = values.buffers()
    return memoryview(data or b""), np.frombuffer(offsets, np.int64)[: len(values) + 1]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Each text after a space, cut before single spaces that start a word; and each text's first word."""
    data, offsets = _joined(pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts.cast(pa.large_string()), pa.scalar(" ", pa.large_string())).cast(pa.large_binary()))
    found = np.frombuffer(data, np.uint8)
    cut = np.zeros(len(found) + 1, bool)
    cut[1:-2] = (found[1:-1] == SPACE) & (found[:-2] != SPACE) & STARTS_WORD[found[2:]]
    cut[offsets] = True
    places = np.flatnonzero(cut)
    words = pa.Array.from_buffers(pa.large_string(), len(places) - 1, [None, pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data)])
    return words, np.searchsorted(places, offsets)


class Aligned(NamedTuple):
    """Alignment of each of some words: numbers of tokens, groups and links, and the links' ids."""

    good: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    a: np.ndarray
    b: np.ndarray
    groups: pa.Array


def _tokens(side: Side, words: list[str]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Ids of all words, how many each has, and the bytes that each word's tokens stand for."""
    found = side.encode(words)
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    ids = np.fromiter(chain.from_iterable(found), np.int64, sizes.sum())
    data, offsets = _joined(side.tokens.take(pa.array(ids)))
    data, at = bytes(data), offsets[_bounds(sizes)].tolist()
    return ids, sizes, [data[i:j] for i, j in zip(at[:-1], at[1:], strict=True)]


def align_words(words: list[str], a: Side, b: Side) -> Aligned:
    """Align both sides' tokens of each word; a word that a side does not give back has none."""
    (a_ids, n_a, a_bytes), (b_ids, n_b, b_bytes) = _tokens(a, words), _tokens(b, words)
    good = np.fromiter((x == y == w.encode() for w, x, y in zip(words, a_bytes, b_bytes, strict=True)), bool, len(words))
    a_ids, b_ids = a_ids[np.repeat(good, n_a)], b_ids[np.repeat(good, n_b)]
    n_a, n_b = np.where(good, n_a, 0), np.where(good, n_b, 0)
    ends = np.cumsum(np.where(good, np.fromiter(map(len, a_bytes), np.int64, len(words)), 0))
    a_ends, b_ends = (np.cumsum(pc.binary_length(side.tokens).to_numpy()[ids]) for side, ids in ((a, a_ids), (b, b_ids)))
    # Between two neighbouring ends lies one token of each side, so every stretch is one link.
    stretches, groups = np.union1d(a_ends, b_ends), np.intersect1d(a_ends, b_ends)
    n_links, n_groups = (np.diff(np.searchsorted(cuts, ends, side="right"), prepend=0) for cuts in (stretches, groups))
    labels, group = [], []
    for side, ids, ended in ((a, a_ids, a_ends), (b, b_ids, b_ends)):
        of = np.searchsorted(groups, ended)
        last = np.append(of[1:] != of[:-1], True)[: len(of)]
        labels.append(side.labels.take(pa.array(ids + last * len(side.tokens))))
        group.append(of)
    order = np.argsort(np.concatenate([2 * group[0], 2 * group[1] + 1]), kind="stable")
    data, offsets = _joined(pa.concat_arrays(labels).take(pa.array(order)))
    text = pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(offsets[_bounds(n_a + n_b)].astype(np.int64)), pa.py_buffer(data)])
    return Aligned(good, n_a, n_b, n_groups, n_links, a_ids[np.searchsorted(a_ends, stretches)], b_ids[np.searchsorted(b_ends, stretches)], text)


def _packed(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def _pieces(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The rows of all batches in tables of about `size` bytes of text."""
    held, total = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy().astype(np.int64))
        begin = 0
        while begin < len(batch):
            done = ends[begin - 1] if begin else 0
            end = min(len(batch), int(np.searchsorted(ends, done + size - total)) + 1)
            held.append(batch.slice(begin, end - begin))
            total, begin = total + int(ends[end - 1] - done), end
            if total >= size:
                yield pa.Table.from_batches(held)
                held, total = [], 0
    if held:
        yield pa.Table.from_batches(held)


class _Run(NamedTuple):
    """Distinct texts of one piece of the corpus, aligned."""

    numbers: np.ndarray
    groups: list[bytes]
    pairs: np.ndarray
    counts: np.ndarray
    holders: np.ndarray
    texts: np.ndarray
    uses: np.ndarray


def _run(texts: pa.Array, copies: np.ndarray, a: Side, b: Side, parts: int) -> _Run:
    words, rows = _words(texts)
    distinct = words.dictionary_encode()
    which, found = distinct.indices.to_numpy(), align_words(distinct.dictionary.to_pylist(), a, b)
    good = np.add.reduceat(~found.good[which], rows[:-1]) == 0 if len(texts) else np.zeros(0, bool)
    numbers = np.stack([np.add.reduceat(n[which], rows[:-1]) * good for n in (found.n_a, found.n_b, found.n_groups, found.n_links)]) if len(texts) else np.zeros((4, 0), np.int64)
    data, offsets = _joined(found.groups.take(pa.array(which)))
    at = offsets[rows].tolist()
    groups = [bytes(data[i : j - 1]) if fine else b"" for i, j, fine in zip(at[:-1], at[1:], good.tolist(), strict=True)]
    text = np.repeat(np.arange(len(texts)), np.diff(rows))
    which, text = which[good[text]], text[good[text]]
    links, sizes = _bounds(found.n_links)[which], found.n_links[which]
    at = _spread(links, sizes)
    # Sorted by part, then B id, then A id, then text.
    pair = ((found.b % parts * (len(b.tokens) // parts + 1) + found.b // parts) * len(a.tokens) + found.a)[at]
    records, uses = np.unique(pair * max(len(texts), 1) + np.repeat(text, sizes), return_counts=True)
    pair, text = np.divmod(records, max(len(texts), 1))
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    return _Run(numbers, groups, pair[first], np.add.reduceat(uses * copies[text], first) if len(first) else uses, np.diff(np.append(first, len(pair))), text, uses)


def _merge(runs: pa.Table, a_size: int) -> pa.Table:
    """Total count of every pair of one part, and whether it is its B id's highest, for each run."""
    totals = []

    def by_side(number: int) -> Iterator[tuple[int, int, int, int]]:
        b = pairs[number] // a_size
        edges = np.flatnonzero(np.diff(b, prepend=-1, append=-1)).tolist()
        yield from zip(b[edges[:-1]].tolist(), [number] * len(edges), edges[:-1], edges[1:])

    pairs = [_unpacked(x, np.int64) for x in runs["pairs"].to_pylist()]
    counts = [_unpacked(x, np.int64) for x in runs["counts"].to_pylist()]
    totals = [np.empty_like(x) for x in counts]
    for _, same in groupby(heapq.merge(*map(by_side, range(len(pairs)))), key=itemgetter(0)):
        places = [place[1:] for place in same]
        codes = np.concatenate([pairs[n][i:j] for n, i, j in places])
        distinct, which = np.unique(codes, return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, which, np.concatenate([counts[n][i:j] for n, i, j in places]))
        answer = (2 * total + (total == total.max()))[which]
        at = 0
        for n, i, j in places:
            totals[n][i:j] = answer[at : at + j - i]
            at += j - i
    return pa.table({"run": runs["run"], "part": runs["part"], "totals": pa.array(map(_packed, totals), pa.binary())})


def aligned_texts(docs: DataFrame, byte_file: str, piece_file: str, digest: bool = False, run_bytes: int = RUN_BYTES) -> DataFrame:
    """Align the tokens of two tokenizers over every text of `docs` (doc_id, text).

    `byte_file` and `piece_file` are tokenizer files readable on every executor. Returns
    doc_id, n_a, n_b, n_groups, n_links, n_best (links whose id pair is the commonest of its
    B id in the corpus, ties included), count_sum (the corpus-wide counts of all links' id
    pairs) and groups: `a1,a2|b1;a3|b2,b3`, the ids of each group in order. With `digest`,
    groups holds the lowercase hex SHA-256 of that text, which is much shorter to keep.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(LEAST_PARTS, -(-size // PART_BYTES))
    kind = docs.schema["doc_id"].dataType.simpleString()
    numbers = ("n_a", "n_b", "n_groups", "n_links")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _sides(byte_file, piece_file)
        a_size, per_part = len(a.tokens), len(b.tokens) // parts + 1
        for turn, rows in enumerate(_pieces(batches, run_bytes)):
            number = (TaskContext.get().partitionId() << 32) + turn
            texts = rows["text"].combine_chunks().fill_null("").dictionary_encode()
            which = texts.indices.to_numpy()
            run = _run(texts.dictionary, np.bincount(which, minlength=len(texts.dictionary)), a, b, parts)
            groups = [sha256(x).hexdigest() if digest and x else x.decode() for x in run.groups]
            columns = {"doc_id": rows["doc_id"].combine_chunks(), "text": pa.array(which.astype(np.int32)), **{n: pa.array(x[which]) for n, x in zip(numbers, run.numbers, strict=True)},
                       "groups": pa.array(groups, pa.string()).take(texts.indices)}
            texts = pa.StructArray.from_arrays(list(columns.values()), list(columns))
            part = run.pairs // (per_part * a_size)
            at = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            held = _bounds(run.holders)[at]
            cut = list(zip(at[:-1].tolist(), at[1:].tolist(), held[:-1].tolist(), held[1:].tolist(), strict=True))
            yield pa.record_batch({
                "run": pa.array([number] * (len(cut) + 1), pa.int64()),
                "part": pa.array([None, *part[at[:-1]].tolist()], pa.int32()),
                "pairs": pa.array([None, *(_packed(run.pairs[i:j]) for i, j, _, _ in cut)], pa.binary()),
                "counts": pa.array([None, *(_packed(run.counts[i:j]) for i, j, _, _ in cut)], pa.binary()),
                "holders": pa.array([None, *(_packed(run.holders[i:j].astype(np.int32)) for i, j, _, _ in cut)], pa.binary()),
                "texts": pa.array([None, *(_packed(run.texts[i:j].astype(np.int32)) for _, _, i, j in cut)], pa.binary()),
                "uses": pa.array([None, *(_packed(run.uses[i:j].astype(np.int32)) for _, _, i, j in cut)], pa.binary()),
                "docs": pa.ListArray.from_arrays(pa.array([0, len(texts)] + [len(texts)] * len(cut), pa.int32()), texts),
            })

    def contribute(run: pa.Table, answers: pa.Table) -> pa.Table:
        docs = pa.concat_arrays([x.values for x in run["docs"] if len(x)])
        which = docs.field("text").to_numpy()
        best, total = np.zeros((2, which.max() + 1), np.int64)
        by_part = dict(zip(answers["part"].to_pylist(), answers["totals"].to_pylist(), strict=True))
        for part, holders, texts, uses in zip(*(run[c].to_pylist() for c in ("part", "holders", "texts", "uses")), strict=True):
            if part is not None:
                answer = np.repeat(_unpacked(by_part[part], np.int64), _unpacked(holders, np.int32))
                texts, uses = _unpacked(texts, np.int32), _unpacked(uses, np.int32)
                np.add.at(best, texts, uses * (answer & 1))
                np.add.at(total, texts, uses * (answer >> 1))
        return pa.table({"doc_id": docs.field("doc_id"), **{n: docs.field(n) for n in numbers}, "n_best": best[which], "count_sum": total[which], "groups": docs.field("groups")})

    columns = f"{', '.join(f'{n}: long' for n in numbers)}, groups: string"
    runs = stored(docs.select("doc_id", "text").mapInArrow(align, f"run long, part int, pairs binary, counts binary, holders binary, texts binary, uses binary, docs array<struct<doc_id: {kind}, text: int, {columns}>>"), "token-pairs")
    a_size = len(_sides(byte_file, piece_file)[0].tokens)
    totals = runs.where("part is not null").select("run", "part", "pairs", "counts").groupBy("part").applyInArrow(
        lambda table: _merge(table, a_size), "run long, part int, totals binary")
    return runs.select("run", "part", "holders", "texts", "uses", "docs").groupBy("run").cogroup(totals.groupBy("run")).applyInArrow(
        contribute, f"doc_id {kind}, {', '.join(f'{n} long' for n in numbers)}, n_best long, count_sum long, groups string")
