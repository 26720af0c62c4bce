"""From raw documents to a training mix: quality, duplicates, benchmarks, credentials, sources.

Each stage takes ``(spark, docs, folder)``, works on all documents that the stage before kept, and
returns a DataFrame. ``folder`` holds the tables ``labels`` and ``benchmark``. All stages but the
last return the columns of ``documents``; the last adds ``copies``, how often the mix takes a row.

Documents need ``doc_id``, ``text`` and ``source``, each of which may be null. Other columns come back as they
are, whatever their names. Null and empty texts are judged by the quality rules like any other, resemble
nothing, and hold no benchmark item, credential or word for the mix. Repeated rows share their fate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shoplens.llm import common, decontaminate, mixing, near_dedup, quality, secrets

LEAST_QUALITY = 0.3
READ = ("doc_id", "text", "source")


def wrapped(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that the stages do not read inside ``_rest``, where no name can clash."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*READ, F.struct(F.lit(None).cast("int").alias("_"), *rest).alias("_rest"))


def unwrapped(docs: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns of ``docs`` before it was wrapped, but for those ``changed``."""
    return docs.select(*[
        (changed[c] if c in changed else F.col(c) if c in READ else F.col("_rest")[c]).alias(c) for c in columns
    ])


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules accept."""
    scored = quality.score_quality(wrapped(docs), common.table(spark, folder, "labels"))
    return unwrapped(scored.filter(F.col("score") >= LEAST_QUALITY), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return unwrapped(near_dedup.near_duplicates(wrapped(docs)).filter("kept"), docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = wrapped(docs)
    found = decontaminate.contained_items(rows, common.table(spark, folder, "benchmark"))
    found = common.checkpoint(found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return unwrapped(rows.join(common.sent_if_few(found), same, "left_anti"), docs.columns)


def redact_credentials(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with live-looking credentials replaced in the text and ``n_chars``, if there, counted again."""
    rows = wrapped(docs)
    found = secrets.scan_secrets(rows).filter(F.exists("spans", lambda x: x["live"]))
    found = found.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(F.first("spans").alias("_spans"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    is_live = F.col("_spans").isNotNull()
    redacted = F.when(is_live, secrets.redact(F.col("text"), F.col("_spans"))).otherwise(F.col("text"))
    joined = rows.join(found, same, "left").withColumn("text", redacted)
    if "n_chars" not in docs.columns:
        return unwrapped(joined, docs.columns)
    old = F.col("_rest")["n_chars"]
    return unwrapped(joined, docs.columns, n_chars=F.when(is_live, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(old))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with ``copies`` (instead of a column of that name)."""
    mixed = mixing.mix_sources(wrapped(docs)).filter("mix.copies > 0")
    columns = [c for c in docs.columns if c != "copies"]
    return unwrapped(mixed, [*columns, "copies"], copies=F.col("mix.copies"))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmarks", drop_contaminated),
    ("credentials", redact_credentials),
    ("mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each computed once."""
    docs = common.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = common.checkpoint(stage(spark, docs, folder))
    return docs
