"""Near-duplicate documents by the exact Jaccard similarity of their word shingles.

A document's set holds its distinct shingles of `width` lower-cased words; with fewer
words the whole sequence is one shingle, and without words the set is empty and
linked with nothing. Two documents link when 100 * intersection >= percent * union.

How it stays exact without comparing all pairs:

* Shingles are ordered from rare to common. Two sets that link must share a shingle
  among the first n - ceil(percent * n / 100) + 1 of each, so only those are indexed.
  Shingles that no other document holds are never indexed; most documents end there.
* Each index list is compared with its first document only, skipping entries whose
  positions already rule out enough overlap. What links takes over its component.
* Lists that still hold several components are settled by comparing the documents
  outside the largest one with all others of the list. Consecutive sets there are very
  similar, so the overlaps of one follow from those of the one before and the few
  shingles in which they differ.

Odd rows: a null text has no words. A null doc_id gets its shingle count and a null
component. Rows that repeat a doc_id count as documents of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekmart.llm.components import components
from weekmart.llm.storage import stored
from weekmart.llm.tallies import Totals, in_chunks, tally, with_totals
from weekmart.llm.words import mix, read_words

COUNTED = np.uint64(1 << 63)
VISITORS, RESIDENTS = 1024, 4096


def shingle_sets(texts: pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """The distinct shingle codes of each text, ascending."""
    for words in read_words(texts, lower=True):
        codes, rows = words.windows(width)
        whole, sizes = words.whole_rows(), np.diff(words.rows)
        for i, size in enumerate(sizes):
            yield np.unique(codes[rows[i] : rows[i + 1]]) if size >= width else whole[i : i + 1] if size else codes[:0]


def document_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document its set's size and, if it may link, what the join needs of the set.

    Columns: doc_id, n_shingles, mark (equal for equal sets), shingles (those that
    another document may hold) and indexed (its entries in the index, rare first).
    Holders are counted for half of all codes; the other half ranks as common.
    """

    def held(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sets = [s[: np.searchsorted(s, COUNTED)] for s in shingle_sets(table["text"], width)]
        return np.unique(np.concatenate(sets), return_counts=True)

    def describe(table: pa.Table, holders: Totals) -> Iterator[pa.Table]:
        sizes, marks, shingles, indexed = [], [], [], []
        for codes in shingle_sets(table["text"], width):
            size = len(codes)
            counted = np.searchsorted(codes, COUNTED)
            level = np.full(size, 64)
            level[:counted] = np.ceil(np.log2(holders.of(codes[:counted], 1)))
            shared = level > 0
            sizes.append(size)
            if not size or 100 * shared.sum() < percent * size:
                marks.append(None), shingles.append(None), indexed.append(None)
                continue
            first = np.lexsort((codes, level))[: size - -(-percent * size // 100) + 1]
            marks.append(np.array([codes.sum(), mix(codes).sum()]).tobytes())
            shingles.append(codes[shared].view(np.int64))
            indexed.append(codes[first[shared[first]]].view(np.int64))
        longs = pa.list_(pa.int64())
        yield pa.table({
            "doc_id": table["doc_id"].cast(pa.int64()),
            "n_shingles": pa.array(sizes, pa.int64()),
            "mark": pa.array(marks, pa.binary()),
            "shingles": pa.array(shingles, longs),
            "indexed": pa.array(indexed, longs),
        })

    chunked, chunks = in_chunks(docs.select("doc_id", "text"))
    holders = tally(chunked, chunks, held, np.add, least=2)
    return with_totals(chunked, holders, describe, "doc_id long, n_shingles long, mark binary, shingles array<long>, indexed array<long>")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of `pairs` (a, b) whose sets are similar enough."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("shingles").alias(f"s_{name}"))
    both = F.size(F.array_intersect("s_a", "s_b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * both >= percent * (F.col("n_a") + F.col("n_b") - both)).select("a", "b")


def _settle(percent: int):
    """Links between the visitors of one cell and its residents, at most one for each component."""

    def columns(table: pa.Table) -> tuple[np.ndarray, ...]:
        lists = table["shingles"].combine_chunks()
        return *(table[c].to_numpy() for c in ("doc_id", "component", "n_shingles")), lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())]).astype(np.int64)

    def settle(visitors: pa.Table, residents: pa.Table) -> pa.Table:
        found: list[tuple[int, int]] = []
        if len(visitors) and len(residents):
            _, own, sizes, codes, at = columns(visitors)
            _, components_, n, held, ends = columns(residents)
            order = np.argsort(held, kind="stable")
            held, holder = held[order], np.repeat(np.arange(len(n)), np.diff(ends))[order]

            def holders(some: np.ndarray) -> np.ndarray:
                a, b = np.searchsorted(held, some), np.searchsorted(held, some, side="right")
                count = b - a
                return np.bincount(holder[np.arange(count.sum()) + np.repeat(a - np.cumsum(count) + count, count)], minlength=len(n))

            last, overlap = codes[:0], np.zeros(len(n), dtype=np.int64)
            for i in range(len(own)):
                now = codes[at[i] : at[i + 1]]
                come, gone = np.setdiff1d(now, last, assume_unique=True), np.setdiff1d(last, now, assume_unique=True)
                if len(come) + len(gone) < len(now):
                    overlap = overlap + holders(come) - holders(gone)
                else:
                    overlap = holders(now)
                last = now
                near = components_[100 * overlap >= percent * (n + sizes[i] - overlap)]
                found += [(int(own[i]), int(c)) for c in np.unique(near) if c != own[i]]
        a, b = zip(*set(found), strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return settle


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group `docs` (doc_id, text) into components of near duplicates.

    Returns doc_id, n_shingles and component_id, the smallest doc_id reachable by links.
    """
    sets = stored(document_sets(docs, width, percent), "shingle-sets")
    marked = sets.where("mark is not null and doc_id is not null")
    leaders = stored(marked.groupBy("n_shingles", "mark").agg(F.min("doc_id").alias("leader")), "shingle-leaders")
    texts = stored(marked.join(leaders.select(F.col("leader").alias("doc_id"), "mark"), ["doc_id", "mark"], "left_semi").dropDuplicates(["doc_id", "mark"]), "shingle-texts")

    entries = texts.select("doc_id", "n_shingles", F.posexplode("indexed").alias("place", "code"))
    heads = entries.groupBy("code").agg(F.min(F.struct("doc_id", "place", "n_shingles")).alias("head"), F.count("*").alias("held")).where("held > 1")
    index = stored(entries.join(heads.select("code", "head"), "code"), "shingle-index")
    rest = F.least(F.col("n_shingles") - F.col("place"), F.col("head.n_shingles") - F.col("head.place"))
    most = F.least("place", "head.place") + rest
    enough = 100 * most >= percent * (F.col("n_shingles") + F.col("head.n_shingles") - most)
    pairs = index.where((F.col("doc_id") != F.col("head.doc_id")) & enough).select(F.col("doc_id").alias("a"), F.col("head.doc_id").alias("b")).distinct()
    first = components(_links(pairs, texts, percent))

    labelled = index.select("code", "doc_id").join(first.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    shares = labelled.groupBy("code", "component").agg(F.count("*").alias("n"))
    hosts = shares.groupBy("code").agg(F.max(F.struct("n", "component"))["component"].alias("host"), F.count("*").alias("parts")).where("parts > 1")
    visits = stored(labelled.join(hosts, "code").where("component <> host").select("host", "doc_id", "component").distinct(), "shingle-visits")
    counts = visits.groupBy("host").agg(F.count("*").alias("visitors"))
    members = texts.select("doc_id").join(first.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("component"))
    at_home = members.join(counts, members["component"] == counts["host"]).groupBy("host", "visitors").agg(F.count("*").alias("residents"))
    cells = at_home.select("host", F.ceil(F.col("visitors") / VISITORS).alias("rows"), F.ceil((F.col("visitors") + F.col("residents")) / RESIDENTS).alias("columns"))
    payload = texts.select("doc_id", "n_shingles", "shingles")
    part = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    visiting = visits.join(cells, "host").withColumn("row", part("rows")).withColumn("column", every("columns"))
    residing = members.withColumn("host", F.col("component")).select("host", "doc_id", "component").unionByName(visits).join(cells, "host").withColumn("column", part("columns")).withColumn("row", every("rows"))
    keys, wanted = ["host", "row", "column"], ["host", "row", "column", "doc_id", "component", "n_shingles", "shingles"]
    settled = (visiting.join(payload, "doc_id").select(wanted).groupBy(keys)
               .cogroup(residing.join(payload, "doc_id").select(wanted).groupBy(keys))
               .applyInArrow(_settle(percent), "a long, b long"))
    second = components(settled)

    merged = first.join(second.select(F.col("node").alias("component"), F.col("component").alias("merged")), "component", "left").select(F.col("node").alias("leader"), F.coalesce("merged", "component").alias("component"))
    alone = second.join(first.select("node"), "node", "left_anti").select(F.col("node").alias("leader"), "component")
    labels = leaders.join(merged.unionByName(alone), "leader", "left").select("n_shingles", "mark", F.coalesce("component", "leader").alias("component_id"))
    return sets.join(labels, ["n_shingles", "mark"], "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
