"""The clickstream as a Structured Streaming source, and the event table that it fills."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources import schemas
from shoplens.sources.raw import blank_to_null, delivered_again, parse_product_id
from shoplens.sources.store import checkpoint_root


def read_event_stream(spark: SparkSession, source_dir: str, pattern: str = "web_events*", max_files: int | None = None) -> DataFrame:
    """Raw event files arriving in ``source_dir`` as a stream, with the declared schema.

    ``pattern`` may match single files and folders of part files.  Blanks become
    null and product ids are parsed as in batch loading; re-deliveries are
    removed when the event table is read.
    """
    reader = spark.readStream.schema(schemas.RAW_EVENTS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.parquet(f"{source_dir.rstrip('/')}/{pattern}")
    return blank_to_null(raw).withColumn("product_id", parse_product_id("product_id")).select(
        *schemas.EVENTS.fieldNames()
    )


def stream_root(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder holding one stream's checkpoint and its stored tables.

    Checkpoint and tables live together, so progress and results never
    disagree.  Naming ``root`` resumes the stream kept there; otherwise a new
    one starts under the cluster's shared checkpoint folder.
    """
    return root.rstrip("/") if root else f"{checkpoint_root(spark)}/shoplens-streams/{name}/{uuid.uuid4().hex}"


class EventTable:
    """The events that a stream has delivered so far: plain Parquet under ``root``.

    Batches are only ever appended, as they arrive.  Copies of an event are equal in every column and count
    once when the table is read, so it does not matter whether a copy was delivered again, or stored again
    because a batch was stopped halfway and repeated.  Events without a time are left out.
    """

    def __init__(self, spark: SparkSession, root: str, keep: Callable[[DataFrame], DataFrame] = lambda events: events):
        self.spark, self.path, self.keep = spark, f"{root}/events", keep
        empty = keep(spark.createDataFrame([], schemas.EVENTS))
        self.schema = empty.schema
        self.append(empty)  # makes the folder, so that a stream without files reads as no events

    def append(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Store what the table keeps of one micro-batch."""
        self.keep(batch).where(F.col("ts").isNotNull()).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """Every event once; only those stored more than once are shuffled whole to find their copies."""
        # Streams begun earlier have some of their files in one folder per day.
        stored = self.spark.read.schema(self.schema).option("recursiveFileLookup", True).parquet(self.path)
        single, repeated = (delivered_again(stored, x) for x in (False, True))
        return single.unionByName(repeated.distinct())


def process_arrived(spark: SparkSession, name: str, source_dir: str, root: str, events: EventTable, max_files: int | None) -> DataFrame:
    """Add every event file that has arrived and was not handled yet to ``events``, and return all of them."""
    query = (
        read_event_stream(spark, source_dir, max_files=max_files)
        .writeStream.foreachBatch(events.append)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .queryName(f"shoplens_{name}")
        .start()
    )
    query.awaitTermination()
    return events.read()
