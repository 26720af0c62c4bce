"""Streaming experiment monitor: daily checkout and purchase counts per test arm.

Only tagged events (checkout or purchase with an arm) are kept, a few percent of the clickstream.  Each call
adds the files that have arrived and counts again, so re-delivered events count once however late they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.rates import pct
from shoplens.sources.store import TableStore
from shoplens.streaming.source import EventTable, process_arrived, stream_root

TAGGED = ("checkout", "purchase")


def _with_rate(counts: DataFrame) -> DataFrame:
    return counts.select("*", pct("purchases", "checkouts").alias("conversion_pct"))


def daily_arm_counts(events: DataFrame) -> DataFrame:
    """Checkout and purchase events per (test, arm, day) and their ratio in percent."""
    return _with_rate(
        events.groupBy("ab_test_id", "variant", F.to_date("ts").alias("event_date")).agg(
            F.count_if(F.col("event_type") == "checkout").alias("checkouts"),
            F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        )
    )


def tagged_events(events: DataFrame) -> DataFrame:
    """Checkout and purchase events that carry an arm, with the columns the monitor needs."""
    tagged = events.where(F.col("event_type").isin(*TAGGED) & F.col("variant").isNotNull())
    return tagged.select("event_id", "event_type", "ab_test_id", "variant", "ts")


def streaming_experiment_monitor(
    spark: SparkSession, source_dir: str, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Process all event files that have arrived and return the daily arm counts.

    Naming ``root`` resumes the monitor kept there; without it all files are processed anew.
    """
    base = stream_root(spark, "experiment_monitor", root)
    events = process_arrived(spark, "experiment_monitor", source_dir, base, EventTable(spark, base, tagged_events), max_files)
    store = TableStore(spark, base)
    store.write(daily_arm_counts(events), "daily_arm_counts")
    return store.read("daily_arm_counts")
