"""Mixing document sources to target weights.

Each source's words form one stream, cut into blocks of `block_words`. The mix is a set
of output slots, one block each: a source has as many slots as its target needs, and
each slot draws its output shard, so the counts of sources in a shard are multinomial.
A slot's number, sent through a pseudorandom permutation of the source's blocks, names
the block it takes; a source whose target exceeds its size starts again with another
permutation. Everything is joins, windows and built-in functions.

Targets: the sources share all words by weight; none may exceed `most_repeats` times its
own size, and what is over is shared again by weight among the others.

Odd rows: a null source is a source of its own; a null text has no words; repeated rows
are separate documents. The same input gives the same mix in every run. A source may
have up to 2**31 blocks; use longer blocks beyond that.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekmart.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_WORDS = 1_000_000
STRETCH_DOCS = 4096
SLOT_RANGE = 65_536
# Primes just above 2**31, so that none shares a factor with a number of blocks.
PRIMES = (2147483659, 2147483693, 2147483713, 2147483743, 2147483777, 2147483783, 2147483813, 2147483857)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_repeats: int = 3) -> DataFrame:
    """Target words of each source in `sizes` (source, size: one row per document).

    Sources in ascending order, null last, take the weights in turn. Returns place (the
    source's number from 0), source, source_size and target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = totals.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod("place", F.lit(len(weights))).cast("int") + 1).cast("double")
    capped = ordered.withColumn("weight", weight).withColumn("most", most_repeats * F.col("source_size"))
    fill = Window.orderBy(F.col("most") / F.col("weight"), "place")
    every = Window.partitionBy(F.lit(1))
    before = F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = capped.withColumn("level", (F.sum("source_size").over(every) - before) / after)
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(every))
    return levels.select("place", "source", "source_size", target.alias("target"))


def document_streams(docs: DataFrame, weights: tuple[int, ...], most_repeats: int = 3, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each document's place in its source's stream of words.

    Adds to doc_id, source and the columns to `carry`: size, start (words of the source before the document),
    and its source's place, source_size and target. Sums run within stretches of a few
    thousand documents and then over the stretches, so no source is summed in one task.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", *carry, words.alias("size")), "mix-sizes")
    targets = source_targets(sizes, weights, most_repeats)
    stretches = max(128, -(-sizes.count() // STRETCH_DOCS))
    spread = sizes.withColumn("stretch", F.pmod(F.xxhash64("doc_id", "size"), F.lit(stretches)))
    before = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spread.groupBy("source", "stretch").agg(F.sum("size").alias("words")).select("source", "stretch", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "stretch").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = spread.withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    offsets = offsets.withColumnsRenamed({"source": "of", "stretch": "at"})
    targets = targets.withColumnRenamed("source", "named")
    return (placed.join(offsets, placed["source"].eqNullSafe(offsets["of"]) & (placed["stretch"] == offsets["at"]))
            .join(targets, placed["source"].eqNullSafe(targets["named"]))
            .select("doc_id", "source", *carry, "size", (F.col("start") + F.col("offset")).alias("start"), "place", "source_size", "target"))


def output_slots(sources: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix's slots for `sources` (place, source_size, target), one block of words each.

    Returns place, slot, shard, block and words (the last slot of a source takes only
    what its target still needs).
    """
    size, width = F.col("source_size"), F.lit(block_words)
    taken = F.least(F.round("target").cast("long"), 3 * size)
    shards = F.greatest(F.lit(1), F.ceil(F.sum(taken).over(Window.partitionBy(F.lit(1))) / SHARD_WORDS))
    blocks = F.ceil(size / width)
    repeats = F.floor(taken / size)
    slots = repeats * blocks + F.ceil((taken - repeats * size) / width)
    plan = (sources.where("source_size > 0 and round(target) > 0")
            .select("place", size, taken.alias("taken"), blocks.alias("blocks"), slots.alias("slots"), shards.alias("shards"))
            .withColumn("range", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / SLOT_RANGE))))
            .repartition("place", "range"))
    last = F.least(F.col("slots"), (F.col("range") + 1) * SLOT_RANGE) - 1
    each = plan.withColumn("slot", F.explode(F.sequence(F.col("range") * SLOT_RANGE, last)))
    turn, index = F.floor(F.col("slot") / F.col("blocks")), F.pmod("slot", "blocks")
    prime = F.element_at(F.array(*map(F.lit, PRIMES)), F.pmod(F.xxhash64("place", turn, F.lit(seed)), F.lit(len(PRIMES))).cast("int") + 1)
    # Multiples of a prime permute 1..blocks and leave the last, possibly shorter, block last.
    block = F.pmod(F.pmod(prime, F.col("blocks")) * (index + 1) + F.col("blocks") - 1, F.col("blocks"))
    done = turn * F.col("source_size") + index * width
    return each.select("place", "slot", F.pmod(F.xxhash64("place", "slot", F.lit(seed)), "shards").alias("shard"), block.alias("block"),
                       F.least(width, F.col("source_size") - block * width, F.col("taken") - done).alias("words"))


def mix_sources(streams: DataFrame, block_words: int = BLOCK_WORDS, seed: int = 0) -> DataFrame:
    """The mix as pieces of documents, for the result of `document_streams`.

    Returns shard, slot, place, start (of the document in its stream), doc_id, first (the
    piece's first word in the document, from 0) and words.
    """
    sources = streams.select("place", "source_size", "target").distinct()
    end = F.col("start") + F.col("size")
    parts = streams.where("size > 0").select("place", "doc_id", "start", end.alias("end"), F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"))
    begin = F.col("block") * block_words
    first = F.greatest("start", begin)
    words = F.least(F.col("end"), begin + F.col("words")) - first
    # Slots come from a few source rows, so Spark would take them for a small table.
    return (parts.join(output_slots(sources, block_words, seed).hint("merge"), ["place", "block"])
            .select("shard", "slot", "place", "start", "doc_id", (first - F.col("start")).alias("first"), words.alias("words")).where("words > 0"))


def words_taken(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    Returns doc_id, size, source_size, target and taken, one row per row of `docs`.
    """
    streams = stored(document_streams(docs, weights, most_repeats), "mix-streams")
    taken = mix_sources(streams).groupBy("place", "start").agg(F.sum("words").alias("taken"))
    return (streams.join(taken.hint("merge"), ["place", "start"], "left")
            .select("doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3, written: bool = False) -> DataFrame:
    """The rows of `sharded_documents`, written with one folder for each shard and read again."""
    # There may be many shards, so their rows are brought together first.
    sharded = sharded_documents(docs, weights, most_repeats, written).hint("rebalance", F.col("shard"))
    return stored(sharded, "mix-shards", by="shard").select("doc.*")


def _named_rows(docs: DataFrame, written: bool) -> DataFrame:
    """Each row of `docs` as the struct `doc`, with a value `row` that no other row has.

    Rows of written Parquet files go by file and position. Others are written first, with a number each.
    """
    if written:
        try:
            return docs.select(F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")).alias("row"), F.struct(*map(F.col, docs.columns)).alias("doc"))
        except AnalysisException:
            pass  # not read from files after all
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "mix-documents")


def sharded_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3, written: bool = False) -> DataFrame:
    """The mix as documents: `docs` with the words taken, one row each time a document is used.

    Returns shard and doc, a struct. A document stays in one piece: each use of it goes to
    the shard that the slot of its first words drew.

    A document taken whole keeps its text as it is; of one taken in part, the chosen
    words stay in order, joined by one space. Fields are the columns of `docs`, with n_chars
    following the text if there is one. Rows are told apart by a number they get when
    written to the shared folder, so doc_id may be null or repeat. With `written`, `docs`
    is a table just as read from Parquet files, and no copy of it is made.
    """
    rows = _named_rows(docs, written)
    streams = stored(document_streams(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), weights, most_repeats, carry=("row",)), "mix-streams")
    turn = F.floor(F.col("slot") / F.ceil(F.col("source_size") / BLOCK_WORDS)).alias("turn")
    sizes = streams.where("size > 0").select("row", "place", "start", "size", "source_size")
    uses = (mix_sources(streams).join(sizes, ["place", "start"]).groupBy("row", "size", turn)
            .agg(F.sum("words").alias("taken"), F.min_by("shard", "first").alias("shard"), F.sort_array(F.collect_list(F.struct(F.col("first").cast("int").alias("first"), F.col("words").cast("int").alias("words")))).alias("pieces"))
            .select("row", "shard", F.when(F.col("taken") < F.col("size"), F.col("pieces")).alias("pieces")))
    whole = F.col("doc")["text"]
    words = F.regexp_extract_all(whole, F.lit(WORD), F.lit(0))
    chosen = F.array_join(F.flatten(F.transform("pieces", lambda p: F.slice(F.col("all"), p["first"] + 1, p["words"]))), " ")
    used = rows.join(uses, "row").withColumn("all", F.when(F.col("pieces").isNotNull(), words)).withColumn("text", F.when(F.col("pieces").isNull(), whole).otherwise(chosen))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return used.select("shard", F.struct(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns)).alias("doc"))
