"""Each corpus operation over its whole table, for a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekmart.llm.alignment import aligned_texts
from weekmart.llm.contamination import contaminated_words
from weekmart.llm.language_model import score_texts
from weekmart.llm.mixing import words_taken
from weekmart.llm.neighbours import nearest
from weekmart.llm.packing import in_buckets, pack
from weekmart.llm.passages import without_repeated_passages
from weekmart.llm.repetition import without_repetition
from weekmart.llm.shingle_join import near_duplicates
from weekmart.llm.text_search import similar_documents
from weekmart.llm.toxicity import toxic_documents
from weekmart.llm.url_filter import judge


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix of all sources, weighed 1, 2, 3 in turn, takes from each document."""
    return words_taken(_table(spark, base, "documents"), weights=(1, 2, 3))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The component of near-duplicate texts that each document belongs to."""
    return near_duplicates(_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds."""
    kept = without_repeated_passages(_table(spark, base, "documents"), width=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as token sequences of power-of-two lengths up to 4096."""
    pieces = in_buckets(pack(_table(spark, base, "documents"), tokenizer_file()))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every 20th vector."""
    vectors = _table(spark, base, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest(vectors, vectors.where("id % 20 = 0"), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Which documents are toxic, learned from the labelled ones."""
    return toxic_documents(_table(spark, base, "documents"), _table(spark, base, "labels"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
    return judge(_table(spark, base, "pages"), spark.createDataFrame(rules, "rule string, verdict string"))


def text_scores(spark: SparkSession, base: str) -> DataFrame:
    """Each text's log probability by a model of four fifths of the documents."""
    return score_texts(_table(spark, base, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 1)


def search_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches, by BM25, for every hundredth document."""
    return similar_documents(_table(spark, base, "documents"), F.col("doc_id") % 100 == 0, k=10)


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that stand in a ten-word passage of a benchmark item, and those items."""
    found = contaminated_words(_table(spark, base, "documents"), _table(spark, base, "benchmark"), width=10)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256")).withColumn("contaminated", F.col("n_hit") > 0)


def repetition_report(docs: DataFrame) -> DataFrame:
    """Each text's number of periodic runs, the one with the most turns, and digests of all runs and of the text without them."""
    found = without_repetition(docs)
    # Fields in the order that decides ties; two different quotients of numbers below 2**26 differ as doubles.
    best = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("turns"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in each document."""
    found = aligned_texts(_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), digest=True)
    return found.withColumnRenamed("groups", "groups_sha256")
