"""How document filters overlap: what each one removes in every order in which they can run.

Five filters judge a text: too few words (A), too few distinct words (B), too many capitals (C), markup
characters (D), and an exact copy of an earlier document (E). Which filter gets the credit for a removal
depends on the order, so the audit follows all 120 orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from shoplens.llm import common

#: Filter letters and the bit of a document's mask that each sets.
FILTERS = {"A": 1, "B": 2, "C": 4, "D": 8, "E": 16}
#: What is summed for every part, order and step.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

# Filter prefixes grow by one unused letter at a time, beside every mask a document can have. Each level
# keeps the bits applied before it, from which follows what its last filter does to the mask.
PREFIXES_SQL = """
WITH RECURSIVE letters AS (SELECT * FROM {letters}),
masks AS (SELECT id AS mask FROM range(0, {n_masks}, 1, 1)),
prefixes (prefix, step, bit, before, mask) AS (
  SELECT '', 0, 0, 0, mask FROM masks
  UNION ALL
  SELECT /*+ BROADCAST(l) */ concat(p.prefix, l.letter), p.step + 1, l.bit, p.before | p.bit, p.mask
  FROM prefixes p JOIN letters l ON ((p.before | p.bit) & l.bit) = 0
  WHERE p.step < {steps}
)
SELECT prefix, step, right(prefix, 1) AS letter, mask,
       (mask & (before | bit)) = 0 AS kept,
       (mask & bit) <> 0 AND (mask & before) = 0 AS removed,
       (mask & bit) <> 0 AND (mask & before) <> 0 AS redundant,
       mask = bit AS unique_fails
FROM prefixes WHERE step > 0
"""


def text_mask(text: Column) -> Column:
    """Bits of the filters A to D that a text fails; a null text is empty and fails A alone."""
    whole = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(F.regexp_replace(whole, "[^A-Z]+", ""))

    def per_words(found: Column) -> Column:
        n = F.size(found)
        few = F.when(n < 50, FILTERS["A"]).otherwise(0)
        alike = F.when(F.size(F.array_distinct(found)) * 100 < n * 65, FILTERS["B"]).otherwise(0)
        return few + alike

    return (
        # The array is bound once here, as the planner would otherwise split the text for each use.
        F.transform(F.array(words), per_words)[0]
        + F.when(capitals * 100 > F.length(whole) * 5, FILTERS["C"]).otherwise(0)
        + F.when(whole.rlike(r"[#$%&*|]"), FILTERS["D"]).otherwise(0)
    )


def mask_cells(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part`` (their source) and ``mask``: ``n``, with ``good`` and ``toxic`` among them.

    A document fails E when a smaller ``doc_id`` has the same text, told by its MD5 digest. Copies of a
    text agree in all other bits, so each combination of source and labels becomes one row per text before
    the rows of a text meet, and a text with any number of copies stays small. Repeated rows of the
    smallest id do not fail E; a null id counts as greater than all others.
    """
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = documents.select(
        "doc_id",
        F.coalesce("source", F.lit("")).alias("part"),
        F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("digest"),
        text_mask(F.col("text")).alias("mask"),
    )
    kind = ["digest", "mask", "part", "good", "toxic"]
    rows = judged.join(known, "doc_id", "left").groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "n"))
    copies = rows.groupBy(*kind).agg(F.sum("n").alias("n"), smallest.alias("head"))
    head = F.struct("head.unnamed", "head.doc_id")
    copies = copies.withColumn("is_first", head == F.min(head).over(Window.partitionBy("digest")))
    original = F.when(F.col("is_first"), F.col("head.n")).otherwise(0)
    halves = F.array(
        F.struct(F.col("mask").alias("mask"), original.alias("n")),
        F.struct(F.col("mask").bitwiseOR(FILTERS["E"]).alias("mask"), (F.col("n") - original).alias("n")),
    )
    return copies.select("part", "good", "toxic", F.inline(halves)).groupBy("part", "mask").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("good") == 1, F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("toxic"),
    )


def prefix_effects(spark: SparkSession) -> DataFrame:
    """What the last filter of every prefix does to every mask: 325 prefixes beside 32 masks."""
    letters = spark.createDataFrame(list(FILTERS.items()), "letter string, bit int")
    return spark.sql(PREFIXES_SQL, letters=letters, n_masks=2 ** len(FILTERS), steps=len(FILTERS))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step, with what the step keeps and removes.

    ``documents`` needs ``doc_id``, ``text`` and ``source`` (``part``; null is the empty string), and ``labels``
    has ``doc_id``, ``quality`` and ``toxic``; other columns are ignored. Documents without a label count
    as neither good nor toxic. Within the part, ``kept`` remain after the step and ``removed`` fall to its filter;
    ``redundant`` fail it but were removed earlier, and ``unique_fails`` fail no other. ``good_lost`` and
    ``toxic_lost`` are removed documents with that label. ``shapley`` sums the filter's removals over all
    orders, its fair share of the whole. No documents give no rows.
    """
    effects = common.written(prefix_effects(documents.sparkSession))

    def total(flag: str, amount: str = "n") -> Column:
        return F.sum(F.when(F.col(flag), F.col(amount)).otherwise(0)).cast("long")

    # Both sides of the join are counts; the effects have a fixed number of rows.
    steps = mask_cells(documents, labels).join(F.broadcast(effects), "mask").groupBy("part", "prefix", "letter").agg(
        *[total(c).alias(c) for c in COUNTS[:4]], total("removed", "good").alias("good_lost"), total("removed", "toxic").alias("toxic_lost")
    )
    orders = effects.filter((F.col("step") == len(FILTERS)) & (F.col("mask") == 0)).select(
        F.col("prefix").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step")
    )
    orders = orders.withColumn("prefix", F.substring("filter_order", F.lit(1), F.col("step")))
    share = F.sum("removed").over(Window.partitionBy("part", "letter"))
    return steps.join(F.broadcast(orders), "prefix").select("part", "filter_order", "step", *COUNTS, share.alias("shapley"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of ``documents`` with their ``labels``."""
    return audit_filters(common.table(spark, folder, "documents"), common.table(spark, folder, "labels"))
