"""Mixing sources to target weights by hash thresholds, without sorting any document.

Every document has a fixed 36-bit hash. Words are summed by source and leading hash bits;
the running sums show in which bucket a source's budget ends, and only that bucket is summed
again by the next bits. After three levels each source has one threshold: documents below it
get one copy more than the rest. Thresholds are nested, so a larger budget keeps every
document that a smaller one took, and reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from . import common

WORD = r"[^\x20\x09-\x0D]+"
#: Weights that the sources take in turn, in code point order, and the share of all words mixed.
WEIGHTS, SHARE, MOST_COPIES = (3.0, 1.0, 2.0), 1.5, 2.0
LEVELS, BITS = 3, 12


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target`` in words.

    The budget is dealt by weight; a source stops at ``most`` times its size and the excess goes
    to the others by weight. Sources are filled in order of size per weight, so one running sum
    finds the level at which the budget is used up. The windows see one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((rank - 1) % len(weights) + 1).cast("int"))
    ranked = by_source.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    rest, everything = order.rowsBetween(0, Window.unboundedFollowing), Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    budget = share * F.sum("source_size").over(everything)
    level = ranked.withColumn("level", (budget - filled) / F.sum("weight").over(rest))
    free = F.when(F.col("level") < F.col("cap") / F.col("weight"), F.col("level"))
    level = level.withColumn("level", F.first(free, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return level.select("source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole ``copies`` of everything and the hash ``below`` which one more is taken."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    bounds = targets.withColumn("copies", whole).withColumn("left", F.col("target") - F.col("copies") * F.col("source_size")).withColumn("below", F.lit(0).cast("long"))
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        bucket = F.shiftright("hash", shift)
        inside = sizes.join(bounds.select(F.col("source").alias("of"), F.shiftright("below", shift + BITS).alias("within")), F.col("source").eqNullSafe(F.col("of")))
        sums = inside.filter(F.shiftright("hash", shift + BITS) == F.col("within")).groupBy("of", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        before = F.sum("words").over(Window.partitionBy("of").orderBy("bucket")) - F.col("words")
        cut = (
            sums.withColumn("before", before).join(bounds.select(F.col("source").alias("name"), "left"), F.col("of").eqNullSafe(F.col("name")))
            .filter(F.col("before") <= F.col("left"))
            .groupBy("of").agg(F.max_by(F.struct("bucket", "before", "words"), "bucket").alias("cut"))
        )
        # the last bucket is taken whole when that comes nearer to the budget
        over = F.lit(level == LEVELS) & (F.col("cut.before") + F.col("cut.words") - F.col("left") < F.col("left") - F.col("cut.before"))
        found = (F.col("cut.bucket") + over.cast("long")) * (1 << shift)
        bounds = common.checkpoint(
            bounds.join(cut, F.col("source").eqNullSafe(F.col("of")), "left")
            .select("source", "source_size", "target", "copies", (F.col("left") - F.coalesce("cut.before", F.lit(0))).alias("left"), F.coalesce(found, "below").alias("below"))
        )
    return bounds


def mix_sources(documents: DataFrame, size: Column | None = None) -> DataFrame:
    """Each document with ``copies``, how often the mix takes it: 0, 1 or 2 times.

    Adds ``size``, ``source_size``, ``target`` and ``copies`` as a struct column ``mix``. A null
    text has no words; a null source is one source of its own and comes last; repeated rows share
    a hash and are taken together.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long") if size is None else size
    hashed = documents.withColumn("mix", F.struct(size.alias("size"), F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - LEVELS * BITS).alias("hash")))
    sizes = common.checkpoint(hashed.groupBy("source", "mix.hash").agg(F.sum("mix.size").alias("size")))
    bounds = _thresholds(sizes, source_targets(sizes)).select(F.struct("*").alias("bound"))
    # texts without words can lie below a threshold of a source that is taken whole already
    copies = F.least(F.col("bound.copies") + (F.col("mix.hash") < F.col("bound.below")).cast("long"), F.lit(int(MOST_COPIES)))
    chosen = F.struct("mix.size", "bound.source_size", "bound.target", copies.alias("copies"))
    return hashed.join(F.broadcast(bounds) if bounds.count() < 100_000 else bounds, F.col("source").eqNullSafe(F.col("bound.source"))).withColumn("mix", chosen).drop("bound")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes."""
    mixed = mix_sources(common.table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
