"""Streaming sessionization and the live funnel dashboard table.

Late and re-delivered events are the norm, and a late event can merge or split sessions that were closed
long ago.  So arriving events are added to a table, and each call derives the sessions from it with the
batch sessionizer.  The result is stored as a new version of its table (see
:mod:`shoplens.sources.store`), which replaces the last one once it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import funnel as fu
from shoplens.sources.store import TableStore
from shoplens.streaming.source import EventTable, process_arrived, stream_root


def _refreshed(spark: SparkSession, name: str, source_dir: str, root: str | None, max_files: int | None, derive) -> DataFrame:
    """Take in all files that have arrived, and store and return what ``derive`` makes of the sessions."""
    base = stream_root(spark, name, root)
    events = process_arrived(spark, name, source_dir, base, EventTable(spark, base), max_files)
    store = TableStore(spark, base)
    store.write(derive(fu.funnel_sessions_from_events(events)), name)
    return store.read(name)


def streaming_sessions(spark: SparkSession, source_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Process all event files that have arrived and return the stored sessions.

    Call it again with the same ``root`` as more files arrive: it resumes where
    the last run stopped.  Without ``root`` all files are processed anew.
    """
    def spans(funnel: DataFrame) -> DataFrame:
        return funnel.select(
            "user_id", "session_start_ts", "session_end_ts",
            F.col("total_events").alias("event_count"), F.col("purchase_count").alias("purchase_events"),
        )

    return _refreshed(spark, "sessions", source_dir, root, max_files, spans)


def streaming_funnel_metrics(spark: SparkSession, source_dir: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Process all event files that have arrived and return the live funnel dashboard table.

    ``root`` works as in :func:`streaming_sessions`.
    """
    return _refreshed(spark, "funnel_metrics", source_dir, root, max_files, fu.funnel_metrics)
