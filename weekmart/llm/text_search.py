"""Exact top-k search by BM25 over an index in shards.

Each shard indexes its documents for the terms that queries ask for. Terms that many of its
documents hold form a matrix of terms by documents, which many queries are multiplied with at
once; every other term has a list of its documents. Both give every document's score in single
precision. The documents that may be among the k best, given the error bound of these scores,
are then scored in double precision. Scores use document counts and the mean length of the
whole corpus, so the shards' lists merge into the exact result.

A query is a whole document: all its distinct terms take part, each weighed by its rarity
and by how often the document holds it. Queries travel in packs that name each term once.

Odd rows: a null or empty text matches nothing and asks nothing; rows without doc_id take
no part; rows that repeat a doc_id are found once for each. Equal scores go to the smaller
doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekmart.llm.storage import stored
from weekmart.llm.tallies import Totals, in_chunks, tally, with_totals
from weekmart.llm.words import PUNCTUATION, WHITE_SPACE, read_words

K1, B = 1.2, 0.75
# Terms in more than this share of a shard's documents go to the matrix, the most frequent first.
FREQUENT = 0.05
MATRIX_CELLS = 2**24
SCORES_AT_ONCE = 2**21
CHUNKS_IN_A_SHARD = 4
# Codes under which the number of documents and of words travels with the terms' counts.
DOCUMENTS, WORDS = np.uint64(0), np.uint64(1)
PACK = {"query_ids": np.int64, "sizes": np.int64, "places": np.uint32, "times": np.uint32, "terms": np.uint64, "rarity": np.float64}


def term_counts(texts: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Each text's distinct terms with their frequencies, and its length in words."""
    for words in read_words(texts, lower=True, separators=WHITE_SPACE + PUNCTUATION):
        for a, b in zip(words.rows[:-1], words.rows[1:], strict=True):
            yield *np.unique(words.codes[a:b], return_counts=True), int(b - a)


def query_packs(docs: DataFrame, asking: Column) -> DataFrame:
    """The queries that documents with `asking` pose, one row for each pack of them.

    A pack has its distinct terms with their rarity, and its queries one after another:
    query_ids, sizes (how many terms each has), places (of these terms in the pack) and times.
    """
    chunked, chunks = in_chunks(docs)
    # Asking documents come a second time, in chunks of their own that add nothing to the counts.
    again, _ = in_chunks(docs.where(asking))
    both = chunked.withColumn("asks", F.lit(False)).unionByName(again.withColumn("asks", F.lit(True)).withColumn("chunk", (F.col("chunk") + chunks).cast("int")))

    def holders(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        found = list(term_counts(table["text"]))
        codes, counts = np.unique(np.concatenate([c for c, _, _ in found]), return_counts=True)
        totals = np.concatenate([[len(found), sum(n for _, _, n in found)], counts])
        return np.concatenate([[DOCUMENTS, WORDS], codes]), totals * (not table["asks"][0].as_py())

    def pose(table: pa.Table, counted: Totals) -> Iterator[pa.Table]:
        everyone, words = counted.of(np.array([DOCUMENTS, WORDS]), 0)
        codes, times, _ = zip(*term_counts(table["text"]), strict=True)
        terms, places = np.unique(np.concatenate(codes), return_inverse=True)
        held = counted.of(terms, 1)
        pack = {"query_ids": table["doc_id"].cast(pa.int64()).to_numpy(), "sizes": np.array([len(x) for x in codes], np.int64), "places": places.astype(np.uint32),
                "times": np.concatenate(times).astype(np.uint32), "terms": terms, "rarity": np.log(1 + (everyone - held + 0.5) / (held + 0.5))}
        yield pa.table({name: pa.array([values.tobytes()], pa.binary()) for name, values in pack.items()} | {"mean_words": pa.array([words / everyone], pa.float64())})

    counted = tally(both, chunks, holders, np.add).where(F.col("chunk") >= chunks).drop("summary")
    schema = ", ".join(f"{name} binary" for name in PACK) + ", mean_words double"
    return with_totals(both.where("asks"), counted, pose, schema)


class Shard:
    """Documents indexed for some terms."""

    def __init__(self, table: pa.Table, asked: np.ndarray, mean_words: float) -> None:
        self.ids = table["doc_id"].cast(pa.int64()).to_numpy()
        terms, parts = [], []
        for codes, times, length in term_counts(table["text"]):
            at = np.minimum(np.searchsorted(asked, codes), len(asked) - 1)
            held = asked[at] == codes
            terms.append(at[held])
            parts.append(times[held] * (K1 + 1) / (times[held] + K1 * (1 - B + B * length / mean_words)))
        sizes = np.array([len(x) for x in terms])
        self.ends = np.append(0, np.cumsum(sizes))
        self.terms, self.parts = np.concatenate(terms), np.concatenate(parts)
        docs = np.repeat(np.arange(len(self.ids)), sizes)

        holders = np.bincount(self.terms, minlength=len(asked))
        frequent = np.argsort(-holders, kind="stable")[: MATRIX_CELLS // len(self.ids)]
        frequent = frequent[holders[frequent] > FREQUENT * len(self.ids)]
        self.row = np.full(len(asked), -1)
        self.row[frequent] = np.arange(len(frequent))
        rows = self.row[self.terms]
        self.matrix = np.zeros((len(frequent), len(self.ids)), np.float32)
        self.matrix[rows[rows >= 0], docs[rows >= 0]] = self.parts[rows >= 0]
        # Relative: each rounding of a sum of positive numbers adds at most 2**-24.
        self.error = (len(frequent) + 8) * 2.0**-24

        rare = np.flatnonzero(rows < 0)
        rare = rare[np.argsort(self.terms[rare], kind="stable")]
        self.list_docs, self.list_parts = docs[rare], self.parts[rare]
        self.lists = np.searchsorted(self.terms[rare], np.arange(len(asked) + 1))
        self.weights = np.zeros(len(asked))

    def best(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the k best documents for each query, given as terms and their weights."""
        at_once = max(1, SCORES_AT_ONCE // len(self.ids))
        for i in range(0, len(queries), at_once):
            now = queries[i : i + at_once]
            asked = np.zeros((len(now), len(self.matrix)), np.float32)
            for own, (terms, weights) in zip(asked, now, strict=True):
                rows = self.row[terms]
                own[rows[rows >= 0]] = weights[rows >= 0]
            for scores, (terms, weights) in zip(asked @ self.matrix, now, strict=True):
                begin, end = self.lists[terms], self.lists[terms + 1]
                listed = _ranges(begin, end)
                gained = self.list_parts[listed] * np.repeat(weights, end - begin)
                yield self._exact(scores + np.bincount(self.list_docs[listed], weights=gained, minlength=len(scores)), terms, weights, k)

    def _exact(self, near: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best documents in double precision, given all scores to within the error bound."""
        least = np.partition(near, -k)[-k] * (1 - 2 * self.error) if len(near) > k else 0
        docs = np.flatnonzero((near > 0) & (near >= least))
        begin, end = self.ends[docs], self.ends[docs + 1]
        held = _ranges(begin, end)
        self.weights[terms] = weights
        # Terms are added in one order everywhere, so equal documents get equal scores.
        scores = np.bincount(np.repeat(np.arange(len(docs)), end - begin), weights=self.parts[held] * self.weights[self.terms[held]], minlength=len(docs))
        self.weights[terms] = 0
        top = np.lexsort((self.ids[docs], -scores))[:k]
        return self.ids[docs[top]], scores[top]


def _ranges(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers of all ranges begin..end, one after another."""
    size = end - begin
    return np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)


def similar_documents(docs: DataFrame, asking: Column, k: int = 10) -> DataFrame:
    """The `k` best documents for each document with `asking`, itself included.

    `docs` has doc_id and text. Returns query_id, rank, doc_id and score.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    queries = stored(query_packs(docs, asking), "queries")
    chunked, chunks = in_chunks(docs)
    shards = max(24, -(-chunks // CHUNKS_IN_A_SHARD))
    shard = F.pmod("chunk", F.lit(shards)).alias("shard")
    asked = queries.where("length(terms) > 0").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def search(table: pa.Table, packs: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(table) and len(packs):
            asked = np.unique(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in packs["terms"]]))
            index = Shard(table, asked, packs["mean_words"][0].as_py())
            for row in range(len(packs)):
                pack = {name: np.frombuffer(packs[name][row].as_buffer(), kind) for name, kind in PACK.items()}
                terms, weights = np.searchsorted(asked, pack["terms"])[pack["places"]], pack["rarity"][pack["places"]] * pack["times"]
                ends = np.cumsum(pack["sizes"])
                posed = [(terms[a:b], weights[a:b]) for a, b in zip(ends - pack["sizes"], ends, strict=True)]
                for query, (ids, scores) in zip(pack["query_ids"], index.best(posed, k), strict=True):
                    out.append((np.full(len(ids), query), ids, scores))
        return pa.table(dict(zip(("query_id", "doc_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    found = (chunked.select("doc_id", "text", shard).groupBy("shard").cogroup(asked.groupBy("shard"))
             .applyInArrow(search, "query_id long, doc_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
