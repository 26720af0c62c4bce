"""Hot keys: one shopper with a third of all events, one event delivered thousands of times."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shoplens.operators import funnel as fu
from shoplens.operators import sessions as se
from shoplens.sources import raw, schemas


def skewed_raw_events(spark):
    """Made-up clickstream: user 1 sends a third of the rows inside two days (bursts with
    pauses around 30 minutes), event 'hot' is re-delivered 3,000 times, others are sparse."""
    rng = random.Random(11)
    rows = []
    t = dt.datetime(2024, 6, 1, 0, 0, 0)
    for i in range(6000):
        t += dt.timedelta(seconds=rng.choice([5, 20, 60, 1799, 1800, 1801, 2400]))
        etype = rng.choice(["visit", "product_view", "product_view", "add_to_cart", "checkout", "purchase"])
        rows.append((f"u1-{i}", 1, None, etype, "product", str(rng.randint(1, 50)), "home", t, "paid", "mobile", None, None))
    for u in range(2, 400):
        base = dt.datetime(2024, 6, 1) + dt.timedelta(hours=rng.randint(0, 48))
        for j in range(rng.randint(1, 15)):
            base += dt.timedelta(minutes=rng.choice([1, 10, 30, 45]))
            rows.append((f"u{u}-{j}", u, None, "visit", "home", "", None, base, "organic", "desktop", None, None))
    hot = ("hot", 2, None, "checkout", "checkout", None, None, dt.datetime(2024, 6, 1, 12), "email", None, "t1", "control")
    rows.extend([hot] * 3000)
    return spark.createDataFrame(rows, schemas.RAW_EVENTS)


def brute_force_sessions(pdf):
    out = []
    for user, g in pdf.sort_values(["user_id", "ts", "event_id"]).groupby("user_id"):
        start = prev = None
        count = 0
        for r in g.itertuples():
            if prev is not None and (r.ts - prev).total_seconds() * 1e6 > 30 * 60 * 1e6:
                out.append((user, start, prev, count))
                start, count = None, 0
            if start is None:
                start = r.ts
            count += 1
            prev = r.ts
        out.append((user, start, prev, count))
    return sorted(out)


def test_hot_user_and_hot_copies(spark):
    events = raw.clean_events(skewed_raw_events(spark).repartition(7))
    assert events.where("event_id = 'hot'").count() == 1
    f = fu.funnel_sessions_from_events(events)
    got = sorted(
        (r.user_id, r.session_start_ts, r.session_end_ts, r.total_events)
        for r in f.select("user_id", "session_start_ts", "session_end_ts", "total_events").collect()
    )
    assert got == brute_force_sessions(events.toPandas())
    joined = fu.funnel_sessions(se.sessionize(events))
    assert f.exceptAll(joined).count() == 0 and joined.exceptAll(f).count() == 0


def test_slices_bound_window_partitions(spark):
    events = raw.clean_events(skewed_raw_events(spark))
    sliced = se.with_slice(events, se.SLICE_MINUTES)
    biggest = sliced.groupBy("user_id", "_slice").count().agg(F.max("count")).first()[0]
    assert biggest < events.where("user_id = 1").count() / 10
