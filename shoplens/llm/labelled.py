"""The labelled rows that a classifier learns from, with a fixed share held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents that no classifier learns from; a null id is held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(True))


def training_rows(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``documents`` with a column ``label``, for at most ``most`` labelled ids outside the held-out fold.

    Which ids are taken depends on their hash alone. The labels are cut to ``most`` rows before they
    are sent to all tasks, so no text is shuffled.
    """
    known = labels.filter(~held_out(F.col("doc_id")) & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumnRenamed("doc_id", "labelled_id")
    return documents.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).drop("labelled_id")
