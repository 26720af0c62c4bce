"""Finding benchmark items inside documents by MinHash containment.

A short item has almost no Jaccard similarity with a long document that contains it, so whole
signatures cannot be compared. Items are instead partitioned by their number of shingles, and
each partition has its own sketch size and bound: the smallest shingle hashes of an item, more of
them the longer it is, or all of them for a short one. The share of a sketch that a document holds estimates how much
of the item it contains. Candidates are then verified with all shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from . import common

WORDS = 5
CONTAINED = 0.8
#: Items of up to 2**WHOLE_CLASS shingles are kept whole. Every further size class, of items twice as
#: long, adds STEP hashes to the sketch.
WHOLE_CLASS, STEP = 6, 16
#: How far, in standard deviations, the share of a sketch may fall short of the item's containment.
#: A contained item falls short of that less than once in 100,000 times.
SLACK = 5
#: Sketch rows up to which the sketches are sent to every task; beyond that both sides are shuffled.
BROADCAST_ROWS = 500_000


def shingles(text: Column) -> Column:
    """Distinct hashes of the runs of five words; a shorter text is one shingle, an empty one none."""
    found = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda x: x != "")

    def hashed(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(words) - WORDS), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WORDS))))
        short = F.when(F.size(words) > 0, F.array(F.xxhash64(F.array_join(words, " ")))).otherwise(F.array().cast("array<bigint>"))
        return F.when(F.size(words) >= WORDS, F.array_distinct(runs)).otherwise(short)

    # bound once as a lambda's argument, so that the text is not split again for every run
    return F.get(F.transform(F.array(found), hashed), F.lit(0))


def sketch_size(size_class: Column) -> Column:
    """Hashes kept of an item of that size class (the base-2 logarithm of its shingles)."""
    return F.greatest(F.lit(2**WHOLE_CLASS), F.lit(2**WHOLE_CLASS) + STEP * (size_class - WHOLE_CLASS + 1)).cast("int")


def least_hits(kept: Column, item_size: Column) -> Column:
    """Hashes of a sketch of ``kept`` that a document with the item has to hold; all of 0.8 where nothing was left out."""
    spread = F.sqrt(kept * CONTAINED * (1 - CONTAINED))
    return kept * CONTAINED - F.when(kept < item_size, SLACK * spread).otherwise(1e-6)


def contained_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs ``doc_id``, ``text_key``, ``item_id``, ``containment`` of at least 0.8.

    Containment is the share of an item's distinct shingles that the document has. Null and empty
    texts match nothing. ``text_key`` tells apart rows that share a doc_id; equal rows give one pair.
    """
    items = common.checkpoint(benchmark.select("item_id", shingles(F.col("text")).alias("all")).filter(F.size("all") > 0))
    classed = items.withColumn("size_class", F.floor(F.log2(F.size("all"))))
    sketches = classed.select("item_id", F.size("all").alias("item_size"), F.slice(F.sort_array("all"), F.lit(1), sketch_size(F.col("size_class"))).alias("sketch"))
    probes = sketches.select("item_id", "item_size", least_hits(F.size("sketch"), F.col("item_size")).alias("needed"), F.explode("sketch").alias("hash"))
    probes = F.broadcast(probes) if probes.count() <= BROADCAST_ROWS else probes
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    read = texts.select("doc_id", "text_key", shingles(F.col("text")).alias("all"))
    held = read.select("doc_id", "text_key", F.size("all").alias("n"), F.explode("all").alias("hash")).join(probes, "hash")
    # a document with too few shingles cannot hold the item; equal rows add up here, which only adds candidates
    hits = held.filter(F.col("n") >= CONTAINED * F.col("item_size")).groupBy("doc_id", "text_key", "item_id", "needed").agg(F.count("*").alias("hits"))
    candidates = common.checkpoint(hits.filter(F.col("hits") >= F.col("needed")).select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "item_id").distinct())
    suspects = texts.join(common.sent_if_few(candidates.select("id", "key").distinct()), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))).dropDuplicates(["id", "key"])
    verified = suspects.select("id", "key", shingles(F.col("text")).alias("held")).alias("d").join(candidates.alias("c"), F.col("d.id").eqNullSafe(F.col("c.id")) & (F.col("d.key") == F.col("c.key"))).join(items, "item_id")
    share = F.size(F.array_intersect("all", "held")) / F.size("all")
    return verified.select(F.col("d.id").alias("doc_id"), F.col("d.key").alias("text_key"), "item_id", share.alias("containment")).filter(F.col("containment") >= CONTAINED)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items, and how much of them."""
    found = contained_items(common.table(spark, folder, "documents"), common.table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "containment")
