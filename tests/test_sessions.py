"""Sessionization: boundaries, ids, skew-safe slicing against a brute-force reference."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from shoplens.operators import funnel as fu
from shoplens.operators import sessions as se
from tests.fixtures import SESSION_EVENTS, events_df


def test_hand_fixture_session_ids(spark):
    us = se.sessionize(events_df(spark, SESSION_EVENTS))
    got = {r["event_id"]: r["session_id"] for r in us.collect()}
    assert got == {
        "e1": "1_2024-01-01 10:00:00_1",
        "e2": "1_2024-01-01 10:00:00_1",
        "e3": "1_2024-01-01 11:00:00_2",
        "e4": "2_2024-01-01 23:00:00_1",
        "e5": "2_2024-01-01 23:00:00_1",
        "e6": "2_2024-01-01 23:00:00_1",
    }


def test_hand_fixture_funnel_rows(spark):
    f = fu.funnel_sessions(se.sessionize(events_df(spark, SESSION_EVENTS)))
    rows = {r["session_id"]: r for r in f.collect()}
    a, b, c = rows["1_2024-01-01 10:00:00_1"], rows["1_2024-01-01 11:00:00_2"], rows["2_2024-01-01 23:00:00_1"]
    assert (a.total_events, a.session_duration_minutes, a.has_visit, a.source) == (2, 30.0, 1, "paid")
    assert (b.total_events, b.session_duration_minutes, b.has_visit, b.source) == (1, 0.0, 0, None)
    assert (c.total_events, c.session_duration_minutes, c.has_visit, c.source) == (3, 20.0, 1, "email")
    assert a.product_categories_viewed == ["home"] and c.product_categories_viewed == ["electronics"]
    assert c.has_checkout == 1 and c.has_purchase == 1 and c.distinct_products_viewed == 1


def test_sessions_in_order_are_those_of_the_event_windows(spark):
    rng = random.Random(5)
    start = dt.datetime(2024, 1, 1, 23, 0, 0)
    steps = [0, 1, 899, 1799, 1800, 1800.000001, 1801, 5400]
    rows = []
    for user in range(6):
        ts = start
        for i in range(200):
            ts += dt.timedelta(seconds=rng.choice(steps))
            rows.append((f"e{user}-{rng.random()}", user, "visit", ts))
    events = spark.createDataFrame(rows, "event_id string, user_id long, event_type string, ts timestamp_ntz")
    for name in ("product_id", "product_category", "source", "device", "ab_test_id", "variant"):
        events = events.selectExpr("*", f"cast(null AS string) AS {name}")
    for gap in (30, 15, 0.25):
        got = se.sessionize(events.repartition(5), gap, in_order=True)
        want = se.session_frame(events, gap).select(*got.columns)
        in_order = want.orderBy("user_id", "session_index", "ts", "event_id").collect()
        assert got.collect() == in_order


def test_fill_session_id_falls_back_to_user_and_hour(spark):
    out = {r["event_id"]: r["session_id"] for r in se.fill_session_id(events_df(spark, SESSION_EVENTS)).collect()}
    assert out["e2"] == "1_2024-01-01 10:00:00"


def _brute_force(pdf: pd.DataFrame, gap_us: int) -> dict:
    out = {}
    for _, g in pdf.sort_values(["user_id", "ts", "event_id"]).groupby("user_id"):
        idx, prev, start = 0, None, None
        for r in g.itertuples():
            if prev is None or (r.ts - prev) / pd.Timedelta(microseconds=1) > gap_us:
                idx += 1
                start = r.ts
            prev = r.ts
            out[r.event_id] = f"{r.user_id}_{start.strftime('%Y-%m-%d %H:00:00')}_{idx}"
    return out


def test_random_events_match_brute_force_across_slices(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 30, 22, 0, 0)
    rows = []
    n = 0
    for user in (1, 2, 3, 2**40 + 5):
        t = base
        for _ in range(rng.randint(30, 120)):
            step = rng.choice([0, 1, 60, 600, 1799, 1800, 1800, 1801, 3600, 7200, 20000])
            t = t + dt.timedelta(seconds=step, microseconds=rng.choice([0, 0, 1]))
            n += 1
            rows.append((f"ev{n:05d}", user, t.isoformat(sep=" "), "visit", None, None, "organic"))
    # a burst of ties at exactly midnight
    for k in range(5):
        n += 1
        rows.append((f"ev{n:05d}", 9, "2024-12-31 00:00:00", "visit", None, None, None))
    df = events_df(spark, rows)
    for slice_minutes in (1, 7, 60):
        got = {
            r["event_id"]: r["session_id"]
            for r in se.session_frame(df.repartition(5), slice_minutes=slice_minutes).collect()
        }
        want = _brute_force(df.toPandas(), 30 * 60_000_000)
        assert got == want


def test_every_row_kept_and_indexes_contiguous(spark, data_dir):
    from shoplens.sources.raw import read_events

    events = read_events(spark, f"{data_dir}/odd")
    us = se.sessionize(events)
    assert us.count() == events.count()
    per_user = us.groupBy("user_id").agg({"session_index": "max", "session_id": "count"})
    distinct = us.select("user_id", "session_index").distinct().groupBy("user_id").count()
    bad = per_user.join(distinct, "user_id").where("`max(session_index)` != count")
    assert bad.count() == 0


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    from shoplens.sources.raw import read_events

    events = read_events(spark, f"{data_dir}/sf0.001")
    a = se.sessionize(events).select("event_id", "session_id")
    b = se.sessionize(events.repartition(13)).select("event_id", "session_id")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_top_users_and_longest_sessions_break_ties(spark):
    us = se.sessionize(events_df(spark, SESSION_EVENTS))
    top = [tuple(r) for r in se.top_users_by_sessions(us, k=2).collect()]
    assert top == [(1, 2, 3), (2, 1, 3)]
    longest = [r["session_id"] for r in se.longest_sessions(us, k=3).collect()]
    assert longest == ["1_2024-01-01 10:00:00_1", "2_2024-01-01 23:00:00_1", "1_2024-01-01 11:00:00_2"]


def test_top_k_from_sessions_equals_from_events(spark, data_dir):
    from shoplens.operators.funnel import funnel_sessions
    from shoplens.sources.raw import read_events

    us = se.sessionize(read_events(spark, f"{data_dir}/odd"))
    f = funnel_sessions(us)
    assert se.top_users_by_sessions(us).collect() == se.top_users_from_funnel(f).collect()
    assert se.longest_sessions(us).collect() == se.longest_from_funnel(f).collect()


def test_sessions_equal_spark_session_windows(spark, data_dir):
    """Spark's own session_window (30-minute gap) is an independent oracle for the boundaries."""
    from pyspark.sql import functions as F

    from shoplens.plans import queries as q

    sf = f"{data_dir}/odd"
    events = q.events(spark, sf, q.SESSION_COLUMNS)
    windows = (
        events.withColumn("_t", F.col("ts").cast("timestamp"))
        .groupBy("user_id", F.session_window("_t", "30 minutes"))
        .agg(F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("n"))
        .drop("session_window")
    )
    ours = q.funnel_sessions(spark, sf).select(
        "user_id", F.col("session_start_ts").alias("start"), F.col("session_end_ts").alias("end"),
        F.col("total_events").alias("n"),
    )
    assert windows.exceptAll(ours).count() == 0 and ours.exceptAll(windows).count() == 0


def test_gaps_across_a_clock_change(spark):
    """Short slices keep their order where the session time zone skips an hour."""
    times = ["2024-03-10 01:55:00", "2024-03-10 02:45:00", "2024-03-10 03:05:00"]
    events = spark.createDataFrame([(1, str(i), t) for i, t in enumerate(times)], "user_id long, event_id string, ts string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        frame = se.session_frame(events.selectExpr("user_id", "event_id", "cast(ts as timestamp_ntz) as ts"), slice_minutes=10)
        assert [r[0] for r in frame.orderBy("event_id").select("minutes_since_last_event").collect()] == [None, 50.0, 20.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
