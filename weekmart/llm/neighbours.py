"""Approximate nearest neighbours by inner product along shifted Hilbert curves.

Vectors are projected at random onto a few axes, shifted, and ordered by their place on
a Hilbert curve; several projections give several orderings. Each ordering is cut into
ranges of keys, and a query is compared with the vectors of its own range and of those
beside it. The best of all orderings are merged and ranked by their exact inner product.
Many copies of a vector share one key and so one range; ranges without vectors are passed
over, and a query goes on to further ranges until it has seen half of all vectors.

To make the largest inner product the nearest point, vectors get one more coordinate that
brings all to the same length; queries get zero there.

Odd rows: vectors that are null, zero, hold null or non-finite components, or have another
length than most, take no part, nor do rows without an id. Equal scores go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekmart.llm.storage import stored

AXES, BITS = 8, 7
SLICE_ROWS = 8192
LEAST_SHARE = 0.5


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with whole coordinates below 2**bits."""
    x = cells.astype(np.int64).T.copy()
    for level in reversed(range(1, bits)):
        bit, low = 1 << level, (1 << level) - 1
        for axis in x:
            turned = (axis & bit) > 0
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in reversed(range(1, bits)):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for level in reversed(range(bits)):
        for axis in x:
            key = key << 1 | axis >> level & 1
    return key


def _curve(seed: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    axes = np.linalg.qr(rng.normal(size=(width + 1, min(AXES, width + 1))))[0]
    return axes, rng.uniform(0, 0.5, axes.shape[1])


def _keys(vectors: np.ndarray, last: np.ndarray, longest: float, seed: int) -> np.ndarray:
    axes, shift = _curve(seed, vectors.shape[1])
    # A coordinate of a random unit vector spreads by one over the root of its length.
    spread = 3 * longest / np.sqrt(len(axes))
    at = np.clip((np.column_stack([vectors, last]) @ axes / spread + 1) / 2, 0, 1) + shift
    return hilbert_keys(np.minimum(at / 1.5 * (1 << BITS), (1 << BITS) - 1), BITS)


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)


def usable(vectors: DataFrame, name: str) -> DataFrame:
    """Rows (id, vector) that can take part."""
    finite = F.forall(name, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    good = vectors.where(F.col("id").isNotNull() & finite & F.exists(name, lambda x: x != 0)).select("id", F.col(name).cast("array<double>").alias("vector"))
    return good


def ranges_beside(own: int, sizes: list[int], reach: int) -> list[int]:
    """The ranges that a query in range `own` looks at, given how many vectors each holds.

    These are its own and, on each side, the next `reach` that hold vectors, or more until
    they have `LEAST_SHARE` of all vectors. The last range is beside the first.
    """
    around = [(own + i) % len(sizes) for i in range(1, len(sizes))]
    filled = [r for r in around if sizes[r]]
    looked = [own] if sizes[own] else []
    for turn in range(len(filled)):
        if turn >= reach and sum(sizes[r] for r in looked) >= LEAST_SHARE * sum(sizes):
            break
        looked += [r for r in dict.fromkeys((filled[turn], filled[-1 - turn])) if r not in looked]
    return looked


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, curves: int = 3, ranges: int = 5, reach: int = 1) -> DataFrame:
    """The `k` nearest of `vectors` for each of `queries`, other than the query's own id.

    Both have id and vector. A query looks at 2 * reach + 1 of the ranges of each curve, or
    more where these hold few vectors; more ranges search less and find less. Returns query_id, rank, id and score.
    """
    good = usable(vectors, "vector")
    shape = good.groupBy(F.size("vector").alias("width")).agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("longest")).orderBy(F.desc("n"), "width").first()
    if shape is None:
        return good.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score")).limit(0)
    width, longest = shape["width"], float(np.sqrt(shape["longest"]))

    def keyed(asking: bool):
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _matrix(batch["vector"], width)
                size = np.sqrt((x * x).sum(axis=1))
                placed, last = (x * (longest / size)[:, None], 0 * size) if asking else (x, np.sqrt(np.maximum(longest**2 - size**2, 0)))
                keys = np.column_stack([_keys(placed, last, longest, seed) for seed in range(curves)])
                yield pa.record_batch({"id": batch["id"].cast(pa.int64()), "vector": batch["vector"], "keys": pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * curves, keys.ravel())})

        return add

    schema = "id long, vector array<double>, keys array<long>"
    fit = F.size("vector") == width
    placed = stored(good.where(fit).mapInArrow(keyed(False), schema), "vector-keys")
    asked = usable(queries, "vector").where(fit).mapInArrow(keyed(True), schema)
    shares = [i / ranges for i in range(1, ranges)]
    cuts = placed.agg(*(F.percentile_approx(F.col("keys")[c], shares, 10_000).alias(f"c{c}") for c in range(curves))).first()
    edges = [sorted(set(cuts[f"c{c}"])) for c in range(curves)]
    each = F.explode(F.sequence(F.lit(0), F.lit(curves - 1))).alias("curve")
    own = F.size(F.filter(F.lit(edges)[F.col("curve")], lambda e: e < F.col("keys")[F.col("curve")])).alias("range")
    held = placed.select("id", "vector", "keys", each).select("id", "vector", "curve", own)
    sizes = [[0] * (len(e) + 1) for e in edges]
    for row in held.groupBy("curve", "range").agg(F.count("*").alias("n")).collect():
        sizes[row["curve"]][row["range"]] = row["n"]
    slices = F.lit([[-(-n // SLICE_ROWS) for n in own] for own in sizes])[F.col("curve")][F.col("range")]
    beside = F.lit([[ranges_beside(r, own, reach) for r in range(len(own))] for own in sizes])[F.col("curve")][F.col("range")]
    held = held.withColumn("slice", F.pmod(F.xxhash64("id"), slices))
    asking = (asked.select("id", "vector", "keys", each).select("id", "vector", "curve", own).withColumn("range", F.explode(beside))
              .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), slices.cast("long") - 1))))

    def compare(questions: pa.Table, answers: pa.Table) -> pa.Table:
        found = []
        if len(questions) and len(answers):
            ids = answers["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            ids, x = ids[order], _matrix(answers["vector"], width)[order]
            asked_ids, q = questions["id"].to_numpy(), _matrix(questions["vector"], width)
            for a in range(0, len(q), 256):
                rough = q[a : a + 256] @ x.T
                rough[asked_ids[a : a + 256, None] == ids] = -np.inf
                least = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(rough), -np.finfo(float).max)
                # Equal vectors may differ in the last digits of a matrix product; the exact sums below do not.
                row, at = np.nonzero(rough >= (least - 1e-9 * longest * np.linalg.norm(q[a : a + 256], axis=1))[:, None])
                score = (q[a + row] * x[at]).sum(axis=1)
                best = np.lexsort((at, -score, row))
                row, at, score = row[best], at[best], score[best]
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                found.append((asked_ids[a + row][rank < k], ids[at][rank < k], score[rank < k]))
        columns = zip(*found, strict=True) if found else [[np.zeros(0)]] * 3
        return pa.table([pa.array(np.concatenate(c), kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], names=["query_id", "id", "score"])

    cell = ["curve", "range", "slice"]
    near = asking.select(*cell, "id", "vector").groupBy(cell).cogroup(held.select(*cell, "id", "vector").groupBy(cell)).applyInArrow(compare, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
