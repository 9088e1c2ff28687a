"""Joins that hold a promise about their keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_to_one(left: DataFrame, right: DataFrame, on: Sequence[str], hint: str | None = None) -> DataFrame:
    """Every row of ``left`` with the one row of ``right`` that has its key, if any.

    The query fails, naming the key, when ``right`` holds a key twice, so the join
    never multiplies rows of ``left``. Adaptive execution splits keys that hold a
    large share of ``left``. ``hint`` names a join strategy for ``right``.
    """
    values = [c for c in right.columns if c not in on]
    repeated = F.raise_error(F.concat(F.lit(f"more than one row to join for {', '.join(on)} = "),
                                      F.to_json(F.struct(*on))))
    row = F.when(F.count("*") == 1, F.first(F.struct(*values))).otherwise(repeated)
    single = right.groupBy(*on).agg(row.alias("_row")).select(*on, "_row.*")
    return left.join(single.hint(hint) if hint else single, list(on), "left")
