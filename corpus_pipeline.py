"""From raw documents to packed training sequences.

Each stage takes all that the one before it kept. Stages other than the last return the
columns of the documents table (doc_id, text, lang, source, n_chars).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekmart.llm.mixing import mixed_documents
from weekmart.llm.packing import in_buckets, pack
from weekmart.llm.passages import without_repeated_passages
from weekmart.llm.queries import tokenizer_file
from weekmart.llm.shingle_join import near_duplicates
from weekmart.llm.storage import stored
from weekmart.llm.toxicity import toxic_documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the classifier calls toxic.

    Of rows that repeat a doc_id all go if one is toxic; rows without a doc_id all stay.
    """
    toxic = toxic_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).where("toxic")
    return docs.join(toxic.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Of rows that repeat a doc_id one stays; rows without a doc_id all stay.
    """
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    first = docs.where("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return first.select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without passages of 50 words or more that an earlier document holds.

    Documents of which nothing is left go; those that were empty before stay.
    """
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    kept = without_repeated_passages(docs, layout=True, carry=others).where("n_removed = 0 or n_removed < n_words")
    own = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*(own[c] if c in own else F.col("carried")[c] for c in docs.columns)).toDF(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources mixed by the weights 1, 2, 3 in turn and written by shard; a document may come up to three times."""
    return mixed_documents(docs, written=True)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths up to 4096, written in buckets by length."""
    return in_buckets(pack(docs, tokenizer_file()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
        # The mix and the sequences are written already, by shard and by length.
        if stage not in (mix, pack_sequences):
            docs = stored(docs, name.replace(" ", "-"))
    return docs
