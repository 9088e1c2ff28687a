"""Toxicity by a chain of linear classifiers over the words of whole texts.

The categories are predicted one after another. Each model is a logistic regression on
the presence of telling words and on the earlier categories' predictions; in training
those are out-of-fold, so a later model meets them as they are for unseen documents.

Models are fitted on at most `most_labelled` labelled documents, chosen by a hash of
their doc_id, and applied to every document. Odd rows: a null or empty text has no words
and gets the base rates; a null label is left out of its category's fit; a category
without both labels gets the share of its positive labels (0 without any).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekmart.llm.words import PUNCTUATION, WHITE_SPACE, read_words

FOLDS = 5
TELLING_WORDS = 256
LEAST_SCORE = 5.0
PENALTY = 1.0


class Bags(NamedTuple):
    """Distinct words of `size` texts: text rows[i] holds word words[i]."""

    size: int
    rows: np.ndarray
    words: np.ndarray

    def among(self, chosen: np.ndarray) -> Bags:
        place = np.full(self.size, -1, dtype=np.int32)
        place[chosen] = np.arange(len(chosen))
        kept = place[self.rows] >= 0
        return Bags(len(chosen), place[self.rows[kept]], self.words[kept])

    def matrix(self, words: np.ndarray) -> np.ndarray:
        """Texts by `words` (ascending): 1 where the text holds the word."""
        out = np.zeros((self.size, len(words)), dtype=np.float32)
        if len(words) and len(self.words):
            column = np.full(max(words[-1], self.words.max()) + 1, -1, dtype=np.int32)
            column[words] = np.arange(len(words))
            at = column[self.words]
            held = at >= 0
            out[self.rows[held], at[held]] = 1
        return out


def _codes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word codes and rows of each slice of `texts`."""
    for words in read_words(texts, lower=True, separators=WHITE_SPACE + PUNCTUATION):
        yield words.first_row, words.codes, words.rows


class Link(NamedTuple):
    """One category's model: weights of its words, of the earlier predictions, and the base."""

    words: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    base: float

    def logits(self, texts: Bags, before: np.ndarray) -> np.ndarray:
        return texts.matrix(self.words) @ self.weights + before @ self.earlier + self.base


def _telling(texts: Bags, labels: np.ndarray) -> np.ndarray:
    """Words whose share among positive texts differs most surely from that among the others."""
    total = np.bincount(texts.words)
    positive = np.bincount(texts.words[(labels == 1)[texts.rows]], minlength=len(total))
    share = labels.mean()
    surprise = np.abs(positive - total * share) / np.sqrt(total * share * (1 - share) + 1)
    best = np.argsort(-surprise, kind="stable")[:TELLING_WORDS]
    return np.sort(best[surprise[best] >= LEAST_SCORE])


def _logit(share: float) -> float:
    return float(np.log(share / (1 - share))) if 0 < share < 1 else -np.inf if share <= 0 else np.inf


def _fit(texts: Bags, before: np.ndarray, labels: np.ndarray) -> Link:
    """Penalised logistic regression by Newton's method."""
    if len(labels) == 0 or labels.min() == labels.max():
        return Link(np.zeros(0, np.int64), np.zeros(0), np.zeros(before.shape[1]), _logit(labels.mean() if len(labels) else 0.0))
    words = _telling(texts, labels)
    x = np.hstack([texts.matrix(words), before, np.ones((texts.size, 1))])
    penalty = np.full(x.shape[1], PENALTY)
    penalty[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (p - labels) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return Link(words, w[: len(words)], w[len(words) : -1], float(w[-1]))


def _finite(logits: np.ndarray) -> np.ndarray:
    return np.clip(logits, -10, 10)


def train_chain(texts: Bags, labels: np.ndarray) -> list[Link]:
    """One model for each column of `labels` (0, 1 or nan), in order."""
    before, links = np.zeros((texts.size, 0)), []
    fold = np.arange(texts.size) % FOLDS

    def fit(column: np.ndarray, rows: np.ndarray) -> Link:
        rows = np.flatnonzero(rows & ~np.isnan(column))
        return _fit(texts.among(rows), before[rows], column[rows])

    for column in labels.T:
        unseen = np.zeros(texts.size)
        for k in range(FOLDS):
            own = np.flatnonzero(fold == k)
            if len(own):
                unseen[own] = _finite(fit(column, fold != k).logits(texts.among(own), before[own]))
        links.append(fit(column, np.ones(texts.size, bool)))
        before = np.column_stack([before, unseen])
    return links


def labelled_words(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...], most_labelled: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct word codes and labels of at most `most_labelled` documents."""
    chosen = (labels.where("doc_id is not null").select("doc_id", *(F.col(c).cast("double").alias(f"label_{i}") for i, c in enumerate(categories)))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled))
    names = ["words", *(f"label_{i}" for i in range(len(categories)))]

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.unique(found[a:b]).tobytes() for _, found, rows in _codes(batch["text"]) for a, b in zip(rows[:-1], rows[1:], strict=True)]
            yield pa.record_batch([pa.array(codes, pa.binary()), *(batch[name] for name in names[1:])], names=names)

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(words, ", ".join(["words binary", *(f"{n} double" for n in names[1:])])).toArrow())
    return ([np.frombuffer(x.as_buffer(), np.uint64) for x in rows["words"]],
            np.column_stack([rows[n].to_numpy(zero_copy_only=False).astype(float) for n in names[1:]]))


def numbered(texts: list[np.ndarray]) -> tuple[np.ndarray, Bags]:
    """All distinct codes of `texts`, and the texts with each code's place among them."""
    codes = np.unique(np.concatenate([*texts, np.zeros(1, np.uint64)]))
    words = [np.searchsorted(codes, text).astype(np.int32) for text in texts]
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), [len(text) for text in texts])
    return codes, Bags(len(texts), rows, np.concatenate([*words, np.zeros(0, np.int32)]))


def classify(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = ("quality", "toxic"), most_labelled: int = 20_000) -> DataFrame:
    """Every document's probability of each category, in columns named after them.

    `docs` has doc_id and text, `labels` doc_id and a 0/1 column for each category.
    """
    texts, marks = labelled_words(docs, labels, categories, most_labelled)
    codes, bagged = numbered(texts)
    del texts
    links = train_chain(bagged, marks)
    del bagged
    used = np.unique(np.concatenate([link.words for link in links]))
    known, links = codes[used], [link._replace(words=np.searchsorted(used, link.words)) for link in links]

    def bags(texts: pa.Array) -> Bags:
        rows, words = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first, found, ends in _codes(texts) if len(known) else ():
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            held = np.flatnonzero(known[at] == found)
            rows.append(first + np.searchsorted(ends, held, side="right") - 1)
            words.append(at[held])
        return Bags(len(texts), np.concatenate(rows), np.concatenate(words))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found = bags(batch["text"]), []
            before = np.zeros((texts.size, 0))
            for link in links:
                logits = link.logits(texts, before)
                found.append(pa.array(1 / (1 + np.exp(-np.clip(logits, -700, 700))), pa.float64()))
                before = np.column_stack([before, _finite(logits)])
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), *found], names=["doc_id", *categories])

    return docs.select("doc_id", "text").mapInArrow(score, ", ".join(["doc_id long", *(f"`{c}` double" for c in categories)]))


def toxic_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Every document with its toxicity and the verdict: doc_id, toxic, probability."""
    scored = classify(docs, labels)
    return scored.select("doc_id", (F.col("toxic") >= threshold).alias("toxic"), F.col("toxic").alias("probability"))
