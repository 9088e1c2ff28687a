"""Intermediate tables in the session's shared folder, to cut lineage and save rework."""

from __future__ import annotations

from pyspark.sql import DataFrame

from weekmart.sources.workspace import new_run_dir


def stored(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write `df` as Parquet to a new shared folder and read it back.

    Later steps read the files, so a lost executor costs a re-read only. With `by`, each
    value of that column has a folder of its own, with a file from each task that holds it.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, name)}/table"
    if by is None:
        df.write.parquet(path)
    else:
        df.write.partitionBy(by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(df.columns)
