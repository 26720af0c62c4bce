"""Streaming jobs equal the batch results, with late files, re-deliveries, a restart and replays.

The input is the last two months of the odd clickstream (it ends with the year-end pile-up
of sessions), copied to a scratch folder so the batch results can be computed from it too.
"""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoplens.plans import queries as q
from shoplens.sources import schemas
from shoplens.streaming import monitor, sessions as ss, source as stream

SINCE = "2024-11-01 00:00:00"


@pytest.fixture(scope="module")
def source(spark, data_dir):
    """(raw rows, folder holding them as web_events.parquet)."""
    raw = (
        spark.read.schema(schemas.RAW_EVENTS)
        .parquet(f"{data_dir}/odd/web_events.parquet")
        .where(F.col("ts") >= F.lit(SINCE).cast("timestamp_ntz"))
    )
    folder = tempfile.mkdtemp(prefix="shoplens-stream-batch-")
    raw.toPandas().to_parquet(
        f"{folder}/web_events.parquet", index=False, coerce_timestamps="us", allow_truncated_timestamps=True
    )
    return raw, folder


def split_source(raw, parts):
    """The rows cut into files by a hash of the event id and row position, so every file holds
    events from the whole time span (late rows) and copies of one event may land in
    different files."""
    src = tempfile.mkdtemp(prefix="shoplens-stream-src-")
    tagged = raw.withColumn("_part", F.pmod(F.xxhash64("event_id", F.monotonically_increasing_id()), F.lit(parts)))
    for p in range(parts):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{src}/web_events_{p}")
    return src


def stage(spark, src, parts, dest):
    """Deliver parts as single files into the watched folder, as an upstream writer would."""
    for p in parts:
        spark.read.parquet(f"{src}/web_events_{p}").toPandas().to_parquet(
            f"{dest}/web_events_{p}.parquet", index=False, coerce_timestamps="us", allow_truncated_timestamps=True
        )


def batch_sessions(spark, folder):
    f = q.funnel_sessions(spark, folder)
    return f.select("user_id", "session_start_ts", "session_end_ts",
                    F.col("total_events").alias("event_count"), F.col("purchase_count").alias("purchase_events"))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sessions_with_restart(spark, source):
    raw, folder = source
    src = split_source(raw, 4)
    live = tempfile.mkdtemp(prefix="shoplens-stream-in-")
    root = tempfile.mkdtemp(prefix="shoplens-stream-out-")
    stage(spark, src, [0, 1], live)
    first = ss.streaming_sessions(spark, live, root=root, max_files=1)
    assert first.count() > 0
    stage(spark, src, [2, 3], live)
    final = ss.streaming_sessions(spark, live, root=root, max_files=1)
    assert same(final, batch_sessions(spark, folder))


def test_funnel_metrics_stream(spark, source):
    raw, folder = source
    src = split_source(raw, 3)
    live = tempfile.mkdtemp(prefix="shoplens-stream-in-")
    root = tempfile.mkdtemp(prefix="shoplens-stream-out-")
    stage(spark, src, [0, 1, 2], live)
    got = ss.streaming_funnel_metrics(spark, live, root=root, max_files=1)
    assert same(got, q.funnel_metrics(spark, folder))


def test_experiment_monitor_counts_copies_once(spark, source):
    raw, folder = source
    src = split_source(raw, 3)
    live = tempfile.mkdtemp(prefix="shoplens-stream-in-")
    root = tempfile.mkdtemp(prefix="shoplens-stream-out-")
    stage(spark, src, [0, 1, 2], live)
    got = monitor.streaming_experiment_monitor(spark, live, root=root, max_files=1)
    events = q.events(spark, folder).where(
        F.col("event_type").isin("checkout", "purchase") & F.col("variant").isNotNull()
    )
    assert same(got, monitor.daily_arm_counts(events))


def made_up_events(spark, *rows):
    """Events invented for the test: (id, shopper, time, type), tagged with one arm."""
    return spark.createDataFrame(
        [(i, user, None, kind, None, None, None, datetime.fromisoformat(at), "ads", None, "t1", "A") for i, user, at, kind in rows],
        schemas.EVENTS,
    )


@pytest.mark.parametrize("stored", (False, True))
def test_a_stopped_batch_is_repeated_without_loss_or_copies(spark, monkeypatch, stored):
    """The second file joins two sessions and repeats an event; its batch stops before or after it is stored."""
    live, root = tempfile.mkdtemp(prefix="shoplens-stop-in-"), tempfile.mkdtemp(prefix="shoplens-stop-")

    def deliver(name, *rows):
        made_up_events(spark, *rows).withColumn("product_id", F.lit("")).withColumn("page", F.lit("home")).select(
            *schemas.RAW_EVENTS.fieldNames()
        ).coalesce(1).write.parquet(f"{live}/web_events_{name}")

    deliver("first", ("a", 1, "2024-03-01 23:50:00", "visit"), ("b", 1, "2024-03-02 00:35:00", "checkout"), ("c", 2, "2024-03-02 09:00:00", "visit"))
    jobs = {ss.streaming_sessions: "s", ss.streaming_funnel_metrics: "f", monitor.streaming_experiment_monitor: "m"}
    assert [job(spark, live, f"{root}/{name}").count() for job, name in jobs.items()] == [3, 2, 1]
    deliver("late", ("d", 1, "2024-03-02 00:15:00", "purchase"), ("b", 1, "2024-03-02 00:35:00", "checkout"), ("e", None, "2024-03-04 01:00:00", "visit"))
    append = stream.EventTable.append

    def failing(table, batch, batch_id=None):
        if batch_id is None or stored:
            append(table, batch, batch_id)
        if batch_id is not None:
            raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(stream.EventTable, "append", failing)
        for job, name in jobs.items():
            with pytest.raises(Exception, match="InterruptedError"):
                job(spark, live, f"{root}/{name}")
    sessions, metrics, counts = (job(spark, live, f"{root}/{name}").collect() for job, name in jobs.items())
    assert {(r.user_id, str(r.session_start_ts), str(r.session_end_ts), r.event_count, r.purchase_events) for r in sessions} == {
        (1, "2024-03-01 23:50:00", "2024-03-02 00:35:00", 3, 1),
        (2, "2024-03-02 09:00:00", "2024-03-02 09:00:00", 1, 0),
        (None, "2024-03-04 01:00:00", "2024-03-04 01:00:00", 1, 0),
    }
    assert sorted((str(r.session_date), r.total_sessions) for r in metrics) == [("2024-03-01", 1), ("2024-03-02", 1), ("2024-03-04", 1)]
    assert [(str(r.event_date), r.checkouts, r.purchases) for r in counts] == [("2024-03-02", 1, 1)]


def test_events_stored_once_are_not_shuffled_to_find_copies(spark):
    table = stream.EventTable(spark, tempfile.mkdtemp(prefix="shoplens-table-"))
    rows = [(f"e{i}", i, "2024-03-01 10:00:00", "visit") for i in range(3000)]
    table.append(made_up_events(spark, *rows, rows[7]).coalesce(1))
    got = [r.user_id for r in table.read().collect()]
    assert sorted(got) == list(range(3000))
    # The repeated event and the few that share its mark come last; the others keep the order of the file.
    stayed = got[:-10]
    assert 7 not in stayed and stayed == sorted(stayed)


def test_event_table_keeps_what_differs_and_reads_folders_by_day(spark):
    """Made-up odd rows: an id on two different events, events without id or shopper, and copies in an older layout."""
    root = tempfile.mkdtemp(prefix="shoplens-table-")
    table = stream.EventTable(spark, root)
    copied = ("a", 1, "2024-03-01 10:00:00", "visit")
    odd = [("a", 1, "2024-03-01 10:00:00", "purchase"), (None, 2, "2024-03-01 11:00:00", "visit"), (None, None, "2024-03-02 11:00:00", None)]
    made_up_events(spark, copied, odd[1]).write.parquet(f"{root}/events/day=2024-03-01")
    table.append(made_up_events(spark, copied, *odd, odd[2]))
    got = [(r.event_id, r.user_id, str(r.ts), r.event_type) for r in table.read().collect()]
    assert sorted(got, key=str) == sorted([copied, *odd], key=str)


def test_a_folder_of_part_files_and_a_replaced_input(spark, source):
    raw, folder = source
    live = tempfile.mkdtemp(prefix="shoplens-stream-in-")
    raw.limit(0).write.parquet(f"{live}/web_events.parquet")
    assert ss.streaming_sessions(spark, live).count() == 0
    assert ss.streaming_funnel_metrics(spark, live).columns == q.funnel_metrics(spark, folder).columns
    assert monitor.streaming_experiment_monitor(spark, live).count() == 0
    raw.repartition(3).write.mode("overwrite").parquet(f"{live}/web_events.parquet")
    assert same(ss.streaming_sessions(spark, live), batch_sessions(spark, folder))
