"""Log probabilities of texts under a hashed maximum-entropy language model.

A token is a lower-cased word or the end of a text. Tokens fall into classes by their last
letters, so that P(token | context) = P(class | context) * P(token | class). The classes
are predicted by a softmax over hashed features of the context (the word before, the one
before that, and the classes of both); the second factor comes from counts over all
training texts, with a discount that leaves room for unknown words.

Training goes in rounds over separate parts of the training texts: every task improves the
weights on its own texts by gradient steps, and Spark averages what the tasks return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekmart.llm.storage import stored
from weekmart.llm.tallies import Totals, in_chunks, summed, tally, with_totals
from weekmart.llm.words import mix, read_words

CLASSES = 32
END_CLASS = CLASSES - 1
SLOTS = 1 << 13
FEATURES = 3
BATCH = 1024
RATE = 0.3
ROUNDS = 2
_CLASS_BITS = np.uint64(CLASSES - 1)
_END = np.uint64(0xE7D) & ~_CLASS_BITS | np.uint64(END_CLASS)


def tokens(texts: pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Token codes of each slice of texts: first row, codes and each row's first token.

    The low bits of a code are its class.
    """
    lower = np.arange(256, dtype=np.int64)
    lower[ord("A") : ord("Z") + 1] += 32
    for words in read_words(texts, lower=True):
        last = lower[words.text[words.ends - 1]]
        before = np.where(words.ends - words.starts > 1, lower[words.text[words.ends - 2]], 0)
        kind = ((last * 31 + before) * 40503 >> 4) % END_CLASS
        codes = words.codes & ~_CLASS_BITS | kind.astype(np.uint64)
        rows = words.rows + np.arange(len(words.rows))
        yield words.first_row, np.insert(codes, words.rows[1:], _END), rows


def contexts(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The weight rows that each token's context points to, FEATURES for each."""
    first = np.zeros(len(codes) + 1, dtype=bool)
    first[rows] = True
    one = np.concatenate([[_END], codes[:-1]])
    one[first[:-1]] = _END
    two = np.concatenate([[_END], one[:-1]])
    two[first[:-1]] = _END
    both = (one & _CLASS_BITS) * np.uint64(CLASSES) + (two & _CLASS_BITS)
    found = np.column_stack([mix(one + np.uint64(1)), mix(two + np.uint64(2)), mix(both + np.uint64(3))])
    return (found % np.uint64(SLOTS)).astype(np.int64)


def class_shares(weights: np.ndarray, at: np.ndarray) -> np.ndarray:
    """P(class | context) of each row of `at`."""
    scores = weights[at[:, 0]]
    for i in range(1, at.shape[1]):
        scores = scores + weights[at[:, i]]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def improve(weights: np.ndarray, spread: np.ndarray, codes: np.ndarray, at: np.ndarray) -> None:
    """One gradient step in place, its size by each weight row's past gradients."""
    wrong = class_shares(weights, at)
    wrong[np.arange(len(codes)), (codes & _CLASS_BITS).astype(np.int64)] -= 1
    flat = at.ravel()
    order = np.argsort(flat, kind="stable")
    own = flat[order]
    first = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
    slope = np.add.reduceat(wrong[order // FEATURES], first, axis=0)
    rows = own[first]
    spread[rows] += (slope * slope).mean(axis=1)
    weights[rows] -= RATE * slope / np.sqrt(spread[rows] + 1e-6)[:, None]


def train(texts: DataFrame, rounds: int = ROUNDS) -> np.ndarray:
    """Weights of the class model, learned from all of `texts` (doc_id, text)."""
    weights = np.zeros((SLOTS, CLASSES), dtype=np.float32)
    part = SLOTS // 16
    for turn in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, spread, seen = shared.value.copy(), np.ones(SLOTS, dtype=np.float32), 0
            for batch in batches:
                for _, codes, rows in tokens(batch["text"]):
                    at = contexts(codes, rows)
                    for i in range(0, len(codes), BATCH):
                        improve(own, spread, codes[i : i + BATCH], at[i : i + BATCH])
                    seen += len(codes)
            if seen:
                yield pa.record_batch({"part": pa.array(range(16), pa.int32()), "seen": pa.array([float(seen)] * 16),
                                       "weights": pa.array([own[i : i + part].tobytes() for i in range(0, SLOTS, part)], pa.binary())})

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[int, list] = {}
            for batch in batches:
                for i, seen, values in zip(*(batch[c].to_pylist() for c in ("part", "seen", "weights")), strict=True):
                    sums = total.setdefault(i, [0.0, 0.0])
                    sums[0] += seen
                    sums[1] = sums[1] + seen * np.frombuffer(values, np.float32).astype(np.float64)
            if total:
                yield pa.record_batch({"part": pa.array(list(total), pa.int32()), "seen": pa.array([s for s, _ in total.values()]),
                                       "weights": pa.array([(v / s).astype(np.float32).tobytes() for s, v in total.values()], pa.binary())})

        schema = "part int, seen double, weights binary"
        own = texts.where(F.pmod(F.xxhash64("doc_id", F.lit("round")), F.lit(rounds)) == turn)
        # The second averaging joins what tasks of the first hold of one part, if any.
        found = own.select("text").mapInArrow(learn, schema).repartition(16, "part").mapInArrow(average, schema)
        for row in found.collect():
            weights[row.part * part : (row.part + 1) * part] = np.frombuffer(row.weights, np.float32).reshape(-1, CLASSES)
    return weights


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every text of `docs` (doc_id, text), learning from those not `held_out`.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by add-half counts of single tokens) and score (that of
    the model). A null text is an empty one; a null `held_out` counts as false.
    """
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    chunked, chunks = in_chunks(docs)

    def counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        training = ~table["held_out"].to_numpy()
        codes, used = [np.zeros(0, np.uint64)], [np.zeros(0, bool)]
        for first, found, rows in tokens(table["text"]):
            codes.append(found)
            used.append(np.repeat(training[first : first + len(rows) - 1], np.diff(rows)))
        distinct, which = np.unique(np.concatenate(codes), return_inverse=True)
        return distinct, np.bincount(which, weights=np.concatenate(used), minlength=len(distinct)).astype(np.int64)

    def by_class(codes: np.ndarray, totals: np.ndarray) -> np.ndarray:
        kind = (codes & _CLASS_BITS).astype(np.int64)
        sums = [np.bincount(kind, weights=w, minlength=CLASSES) for w in (totals, totals > 0, totals == 1, totals == 2)]
        return np.array(sums).astype(np.int64)

    known = stored(tally(chunked, chunks, counts, np.add, least=1, summary=by_class), "token-counts")
    sums = summed(known)
    size, types, once, twice = np.reshape(sums if np.ndim(sums) else np.zeros(4 * CLASSES, np.int64), (4, CLASSES))
    all_tokens, all_types = int(size.sum()), int(types.sum())
    discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.05, 0.95)
    unknown = np.where(size > 0, discount * types / np.maximum(size, 1), 1.0)
    shared = docs.sparkSession.sparkContext.broadcast(train(docs.where("not held_out")))

    def score(table: pa.Table, counted: Totals) -> Iterator[pa.Table]:
        weights, out = shared.value, []
        for _, codes, rows in tokens(table["text"]):
            count = counted.of(codes, 0)
            kind = (codes & _CLASS_BITS).astype(np.int64)
            at = contexts(codes, rows)
            share = np.concatenate([class_shares(weights, at[i : i + BATCH])[np.arange(len(kind[i : i + BATCH])), kind[i : i + BATCH]] for i in range(0, len(codes), BATCH)])
            within = np.where(count > 0, (count - discount[kind]) / np.maximum(size[kind], 1), unknown[kind])
            base = np.log10((count + 0.5) / (all_tokens + 0.5 * (all_types + 1)))
            model = np.log10(np.maximum(share, 1e-30)) + np.log10(within)
            out.append([np.diff(rows), np.add.reduceat(count > 0, rows[:-1], dtype=np.int64), np.add.reduceat(base, rows[:-1]), np.add.reduceat(model, rows[:-1])])
        n_tokens, n_known, base, model = (np.concatenate(x) for x in zip(*out, strict=True))
        yield pa.table({"doc_id": table["doc_id"].cast(pa.int64()), "held_out": table["held_out"], "n_tokens": pa.array(n_tokens, pa.int64()), "n_known": pa.array(n_known, pa.int64()),
                        "train_tokens": pa.array([all_tokens] * len(table), pa.int64()), "base_score": pa.array(base, pa.float64()), "score": pa.array(model, pa.float64())})

    return with_totals(chunked, known.drop("summary"), score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
