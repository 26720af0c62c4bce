"""Small hand-built inputs for unit tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources import schemas


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def events_df(spark: SparkSession, rows) -> DataFrame:
    """Typed events from tuples (event_id, user_id, ts, event_type, product_id, category, source[, variant])."""
    full = []
    for r in rows:
        event_id, user_id, t, etype, pid, cat, source = r[:7]
        variant = r[7] if len(r) > 7 else None
        test_id = r[8] if len(r) > 8 else ("t1" if variant else None)
        full.append(
            (event_id, user_id, None, etype, "home", pid, cat, ts(t), source, "mobile", test_id, variant)
        )
    return spark.createDataFrame(full, schemas.EVENTS)


SESSION_EVENTS = [
    ("e1", 1, "2024-01-01 10:00:00", "visit", None, None, "organic"),
    ("e2", 1, "2024-01-01 10:30:00", "product_view", 7, "home", "paid"),
    ("e3", 1, "2024-01-01 11:00:00.000001", "add_to_cart", 7, "home", None),
    ("e4", 2, "2024-01-01 23:50:00", "checkout", None, None, "email"),
    ("e5", 2, "2024-01-01 23:50:00", "purchase", 5, "electronics", "email"),
    ("e6", 2, "2024-01-02 00:10:00", "visit", None, None, "email"),
]


def users_df(spark: SparkSession, rows) -> DataFrame:
    """Typed users from (user_id, signup date text)."""
    return spark.createDataFrame(
        [(u, dt.date.fromisoformat(d), "mobile", "US", "bronze") for u, d in rows], schemas.USERS
    )


def orders_df(spark: SparkSession, rows) -> DataFrame:
    """Typed orders from (order_id, user_id, date text, status[, price, product_id])."""
    out = []
    for r in rows:
        oid, uid, day, status = r[:4]
        price = r[4] if len(r) > 4 else 10.0
        pid = r[5] if len(r) > 5 else 1
        out.append((oid, uid, pid, "home", price, 1, 0.0, ts(f"{day} 12:00:00"), status))
    return spark.createDataFrame(out, schemas.ORDERS)
