"""Corpus-wide tallies of codes (words, windows), handed back to the texts they came from.

Documents are dealt into chunks of a few megabytes. Each chunk sends its distinct
codes with one value each, packed by code range; one range at a time, the values of
equal codes from all chunks are combined, and each chunk gets the combined values of
its own codes. So a code held by a third of all documents costs one entry per chunk,
and nothing is gathered per document or on Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 6_000_000
LEAST_CHUNKS = 96

Tally = tuple[np.ndarray, np.ndarray]


def in_chunks(docs: DataFrame) -> tuple[DataFrame, int]:
    """`docs` with column `chunk`, about `CHUNK_BYTES` of text each, and the number of chunks."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(LEAST_CHUNKS, -(-size // CHUNK_BYTES))
    return docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int")), chunks


def tally(chunked: DataFrame, chunks: int, codes_of: Callable[..., Tally], combine: np.ufunc, given: DataFrame | None = None, least: int | None = None,
          summary: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Combine one value per distinct code over all chunks.

    `codes_of` takes a chunk's rows (and, with `given`, that chunk's earlier `Totals`)
    and returns its distinct codes in ascending order and their values. The result
    holds, per chunk and code range, the chunk's codes and their combined values,
    without those below `least`. `summary` takes the distinct codes of a range with their
    combined values; `summed` adds up what it returns.
    """
    ranges = min(chunks, 4096)
    edges = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)

    def split(table: pa.Table, *earlier: Totals) -> Iterator[pa.Table]:
        codes, values = codes_of(table, *earlier)
        at = [0, *np.searchsorted(codes, edges).tolist(), len(codes)]
        kept = [i for i in range(ranges) if at[i + 1] > at[i]]
        chunk = table["chunk"][0].as_py() if len(table) else None
        yield pa.table({
            "part": pa.array(kept, pa.int32()),
            "chunk": pa.array([chunk] * len(kept), pa.int32()),
            "codes": pa.array([codes[at[i] : at[i + 1]].tobytes() for i in kept], pa.binary()),
            "totals": pa.array([values[at[i] : at[i + 1]].astype(np.int64).tobytes() for i in kept], pa.binary()),
        })

    def combined(table: pa.Table) -> pa.Table:
        codes = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["codes"]]
        values = np.concatenate([np.frombuffer(x.as_buffer(), np.int64) for x in table["totals"]])
        ends = np.cumsum([len(x) for x in codes])[:-1]
        codes = np.concatenate(codes)
        order = np.argsort(codes)
        ordered = codes[order]
        first = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        distinct = combine.reduceat(values[order], np.flatnonzero(first))
        totals = np.empty_like(values)
        totals[order] = distinct[np.cumsum(first) - 1]
        sums = [None] * len(table)
        if summary:
            sums[0] = summary(ordered[first], distinct).tobytes()
        kept = [np.ones(len(x), bool) if least is None else x >= least for x in np.split(totals, ends)]
        return pa.table({
            "part": table["part"],
            "chunk": table["chunk"],
            "codes": pa.array([x[k].tobytes() for x, k in zip(np.split(codes, ends), kept, strict=True)], pa.binary()),
            "totals": pa.array([x[k].tobytes() for x, k in zip(np.split(totals, ends), kept, strict=True)], pa.binary()),
            "summary": pa.array(sums, pa.binary()),
        })

    schema = "part int, chunk int, codes binary, totals binary"
    if given is None:
        sent = chunked.groupBy("chunk").applyInArrow(lambda table: pa.concat_tables(split(table)), schema)
    else:
        sent = with_totals(chunked, given, split, schema)
    return sent.groupBy("part").applyInArrow(combined, f"{schema}, summary binary")


def summed(tallies: DataFrame) -> np.ndarray:
    """The sum of the ranges' summaries, at most 4096 short rows."""
    return sum(np.frombuffer(r.summary, np.int64) for r in tallies.where("summary is not null").select("summary").collect())


class Totals:
    """A chunk's codes in ascending order with their combined values."""

    def __init__(self, answers: pa.Table) -> None:
        order = np.argsort(answers["part"].to_numpy())
        codes, totals = answers["codes"].to_pylist(), answers["totals"].to_pylist()
        self.codes = np.frombuffer(b"".join(codes[i] for i in order), np.uint64)
        self.values = np.frombuffer(b"".join(totals[i] for i in order), np.int64)

    def of(self, codes: np.ndarray, otherwise: int) -> np.ndarray:
        """The combined value of each code, or `otherwise` where none was kept."""
        if not len(self.codes):
            return np.full(len(codes), otherwise, dtype=np.int64)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.values[at], otherwise)


def with_totals(chunked: DataFrame, tallies: DataFrame, use: Callable[[pa.Table, Totals], Iterator[pa.Table]], schema: str | StructType) -> DataFrame:
    """Apply `use` to each chunk's rows and the combined values of its codes."""

    def each(rows: pa.Table, answers: pa.Table) -> pa.Table:
        return pa.concat_tables(use(rows, Totals(answers)))

    return chunked.groupBy("chunk").cogroup(tallies.groupBy("chunk")).applyInArrow(each, schema)
