"""Gap-based sessionization of the clickstream.

A shopper's events, ordered by ``(ts, event_id)``, start a new session on the
shopper's first event or after a pause strictly longer than the gap (30
minutes by default; exactly 30 minutes stays in the session, midnight does not
split).  Sessions are numbered per shopper from 1 and named
``<user_id>_<hour of session start>_<session_index>``; logged session ids are
ignored.

Skew.  One crawler account can own a large share of all events, so the
per-event window is never partitioned by shopper alone.  Events are windowed
per ``(user_id, time slice)`` (one hour by default), which bounds the rows in
any task by one shopper-hour.  What crosses a slice boundary -- the previous
event's time, the number of sessions started earlier and the start of the
session in progress -- comes from a per-slice summary (one row per
shopper-hour, so its per-shopper window holds at most the hours of the time
span) joined back on the slice key.  Where only the sessions are wanted, slices
as long as the gap need no window to find them (:func:`slice_sessions`).  The
result is identical to a plain per-shopper window.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timecols import MICROS_PER_MINUTE, epoch_micros, hour_label, longer_than, minutes_between

SESSION_GAP_MINUTES = 30
SLICE_MINUTES = 60

_USER_SESSION_COLUMNS = [
    "user_id",
    "session_id",
    "session_index",
    "event_id",
    "event_type",
    "product_id",
    "product_category",
    "source",
    "device",
    "ab_test_id",
    "variant",
    "ts",
]


def fill_session_id(events: DataFrame) -> DataFrame:
    """Every event with a session id: the logged one, else ``<user_id>_<hour of ts>``."""
    fallback = F.concat(F.col("user_id").cast("string"), F.lit("_"), hour_label("ts"))
    return events.select(
        "event_id", "user_id", F.coalesce(F.col("session_id"), fallback).alias("session_id")
    )


def slice_number(ts, slice_minutes: int = SLICE_MINUTES) -> Column:
    """Number of the time slice that holds ``ts`` (declared non-null, so joins on it infer no
    extra filters that would make the two sides of a self-join differ)."""
    # From the date and clock fields, which carry no zone: the key never decreases with time.
    c = F.col(ts) if isinstance(ts, str) else ts
    minute = F.datediff(c.cast("date"), F.lit(datetime.date(1970, 1, 1))) * 1440 + F.hour(c) * 60 + F.minute(c)
    return F.coalesce(F.floor(minute / F.lit(int(slice_minutes))).cast("long"), F.lit(0).cast("long"))


def with_slice(events: DataFrame, slice_minutes: int = SLICE_MINUTES) -> DataFrame:
    """``events`` with the slice number of their ``ts`` as ``_slice``."""
    return events.withColumn("_slice", slice_number("ts", slice_minutes))


def _local_starts(events: DataFrame, gap_minutes: float, slice_minutes: int) -> DataFrame:
    """Per event within its (user, slice): whether it opens a session inside the
    slice and how many such openings precede it (the fragment number)."""
    in_slice = Window.partitionBy("user_id", "_slice").orderBy("ts", "event_id")
    keyed = with_slice(events, slice_minutes)
    local = keyed.withColumn("_prev_local", F.lag("ts").over(in_slice))
    local = local.withColumn(
        "_local_start",
        F.when(
            F.col("_prev_local").isNotNull()
            & longer_than(F.col("_prev_local"), F.col("ts"), gap_minutes),
            1,
        ).otherwise(0),
    )
    return local.withColumn(
        "_fragment", F.sum("_local_start").over(in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )


def session_fragments(
    events: DataFrame,
    fragment_aggs,
    session_aggs,
    gap_minutes: float = SESSION_GAP_MINUTES,
    slice_minutes: int = SLICE_MINUTES,
    before_sessions=None,
) -> DataFrame:
    """Aggregate events per session without joining sessions back to events.

    A fragment is the run of one session's events inside one (user, slice).
    ``fragment_aggs`` aggregate events into fragments (they must produce
    ``_first_ts`` and ``_last_ts``, the fragment's time bounds); fragments
    are then numbered into sessions by a window over each shopper's
    fragments (a fragment opens a session when it starts inside its slice
    after a long pause, or when the pause since the previous fragment is
    longer than the gap) and ``session_aggs`` combine them per
    (user_id, session_index).  ``before_sessions`` may reshape the numbered
    fragments first (it runs on the same partitioning, without a shuffle).
    The event-level aggregation runs on the window's partitioning, so events
    are shuffled only for the window; the per-shopper window sees one row per
    fragment, bounded by the shopper's sessions plus active hours however
    many events it sends.
    """
    local = _local_starts(events, gap_minutes, slice_minutes)
    fragments = local.groupBy("user_id", "_slice", "_fragment").agg(*fragment_aggs)
    by_user = Window.partitionBy("user_id").orderBy("_slice", "_fragment")
    prev_last = F.lag("_last_ts").over(by_user)
    opens = (
        (F.col("_fragment") > 0)
        | prev_last.isNull()
        | longer_than(prev_last, F.col("_first_ts"), gap_minutes)
    ).cast("int")
    numbered = fragments.withColumn("_opens", opens).withColumn(
        "session_index",
        F.sum("_opens").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("long"),
    )
    if before_sessions is not None:
        numbered = before_sessions(numbered)
    return numbered.groupBy("user_id", "session_index").agg(*session_aggs)


def _session_id() -> Column:
    """``<user_id>_<hour of session start>_<session_index>``."""
    return F.concat(
        F.col("user_id").cast("string"),
        F.lit("_"),
        hour_label("session_start_ts"),
        F.lit("_"),
        F.col("session_index").cast("string"),
    )


def session_frame(
    events: DataFrame,
    gap_minutes: float = SESSION_GAP_MINUTES,
    slice_minutes: int = SLICE_MINUTES,
) -> DataFrame:
    """Events with their session bookkeeping columns added.

    Adds ``minutes_since_last_event`` (null for a shopper's first event),
    ``is_session_start`` (0/1), ``session_index`` (bigint, from 1),
    ``session_start_ts`` and ``session_id``.  Needs ``user_id``, ``event_id``
    and ``ts``; every other column passes through.
    """

    def pause_over_gap(prev, cur):
        return longer_than(prev, cur, gap_minutes)

    in_slice = Window.partitionBy("user_id", "_slice").orderBy("ts", "event_id")
    so_far = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = _local_starts(events, gap_minutes, slice_minutes).withColumnRenamed("_fragment", "_local_starts")
    local = local.withColumn(
        "_local_start_ts", F.max(F.when(F.col("_local_start") == 1, F.col("ts"))).over(so_far)
    )

    # One row per shopper-slice; reuses the window's partitioning.
    summary = local.groupBy("user_id", "_slice").agg(
        F.min("ts").alias("_first_ts"),
        F.max("ts").alias("_last_ts"),
        F.sum("_local_start").alias("_n_local"),
        F.max(F.when(F.col("_local_start") == 1, F.col("ts"))).alias("_last_local_start"),
    )
    by_slice = Window.partitionBy("user_id").orderBy("_slice")
    before = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_prev_slice_last", F.lag("_last_ts").over(by_slice))
    summary = summary.withColumn(
        "_first_starts",
        F.when(
            F.col("_prev_slice_last").isNull() | pause_over_gap(F.col("_prev_slice_last"), F.col("_first_ts")), 1
        ).otherwise(0),
    )
    summary = summary.withColumns(
        {
            "_slice_starts": F.col("_n_local") + F.col("_first_starts"),
            "_slice_last_start": F.coalesce(
                F.col("_last_local_start"), F.when(F.col("_first_starts") == 1, F.col("_first_ts"))
            ),
        }
    )
    summary = summary.select(
        "user_id",
        "_slice",
        "_first_ts",
        "_prev_slice_last",
        "_first_starts",
        F.coalesce(F.sum("_slice_starts").over(before), F.lit(0)).alias("_offset"),
        F.last("_slice_last_start", ignorenulls=True).over(before).alias("_carry_start"),
    )

    joined = local.join(summary, on=["user_id", "_slice"], how="inner")
    prev_ts = F.coalesce(F.col("_prev_local"), F.col("_prev_slice_last"))
    session_index = (F.col("_offset") + F.col("_first_starts") + F.col("_local_starts")).cast("long")
    start_ts = (
        F.when(F.col("_local_starts") > 0, F.col("_local_start_ts"))
        .when(F.col("_first_starts") == 1, F.col("_first_ts"))
        .otherwise(F.col("_carry_start"))
    )
    out = joined.withColumns(
        {
            "minutes_since_last_event": minutes_between(prev_ts, F.col("ts")),
            "is_session_start": F.when(F.col("_prev_local").isNull(), F.col("_first_starts"))
            .otherwise(F.col("_local_start"))
            .cast("int"),
            "session_index": session_index,
            "session_start_ts": start_ts,
        }
    )
    out = out.withColumn("session_id", _session_id())
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def event_gaps(events: DataFrame) -> DataFrame:
    """Each event with the fractional minutes since the shopper's previous event."""
    return session_frame(events).select("event_id", "user_id", "ts", "minutes_since_last_event")


def session_starts(events: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES) -> DataFrame:
    """Each event flagged 1 when it opens a session, else 0."""
    return session_frame(events, gap_minutes).select("event_id", "user_id", "ts", "is_session_start")


def session_index(events: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES) -> DataFrame:
    """Each event with its shopper's running session number (from 1)."""
    return session_frame(events, gap_minutes).select("event_id", "user_id", "ts", "session_index")


def slice_sessions(events: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES) -> DataFrame:
    """The session of every (user_id, ``_slice``) of ``events``: ``session_index`` and ``session_start_ts``.

    ``_slice`` must be no longer than the gap (:func:`gap_slice`).  No session can then start inside a
    slice, so the first and last event time of each, found map-side, are all that the numbering needs.
    """
    slices = events.groupBy("user_id", "_slice").agg(F.min("ts").alias("_first_ts"), F.max("ts").alias("_last_ts"))
    by_slice = Window.partitionBy("user_id").orderBy("_slice")
    so_far = by_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_last = F.lag("_last_ts").over(by_slice)
    opens = prev_last.isNull() | longer_than(prev_last, F.col("_first_ts"), gap_minutes)
    return slices.withColumn("_opens", opens).select(
        "user_id",
        "_slice",
        F.count_if("_opens").over(so_far).alias("session_index"),
        F.last(F.when(F.col("_opens"), F.col("_first_ts")), ignorenulls=True).over(so_far).alias("session_start_ts"),
    )


def gap_slice(ts, gap_minutes: float = SESSION_GAP_MINUTES) -> Column:
    """Start, in microseconds, of the time slice as long as the gap that holds ``ts``."""
    micros = epoch_micros(ts)
    return F.coalesce(micros - F.pmod(micros, F.lit(max(1, round(gap_minutes * MICROS_PER_MINUTE)))), F.lit(0))


def sessionize(events: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES, in_order: bool = False) -> DataFrame:
    """user_sessions: one row per event with its rebuilt session id and index; page dropped.

    Each slice's session travels as one more row among the slice's events and is handed on to them, so
    the events are shuffled once.  With ``in_order`` that shuffle also sorts the result as a whole by
    user_id, session_index, ts and event_id: a shopper's later slices never belong to earlier sessions.
    """
    kept = [c for c in _USER_SESSION_COLUMNS if c not in ("session_id", "session_index")]
    keyed = events.select(*kept, gap_slice("ts", gap_minutes).alias("_slice"))
    sessions = slice_sessions(keyed, gap_minutes).withColumnsRenamed(
        {"session_index": "_index", "session_start_ts": "_start_ts"}
    )
    rows = keyed.unionByName(sessions, allowMissingColumns=True)
    # The session's row has neither time nor event id and comes first.
    order = [F.asc("ts"), F.asc("event_id"), F.desc_nulls_last("_index")]
    if in_order:
        rows = rows.repartitionByRange("user_id", "_slice").sortWithinPartitions("user_id", "_slice", *order)
    up_to_now = (
        Window.partitionBy("user_id", "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = rows.withColumns(
        {"session_index": F.first("_index").over(up_to_now), "session_start_ts": F.first("_start_ts").over(up_to_now)}
    ).where(F.col("_index").isNull())
    return placed.withColumn("session_id", _session_id()).select(*_USER_SESSION_COLUMNS)


def top_users_by_sessions(user_sessions: DataFrame, k: int = 10) -> DataFrame:
    """The k shoppers with the most rebuilt sessions (ties: smaller user_id)."""
    per_user = user_sessions.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("num_sessions"), F.count(F.lit(1)).alias("num_events")
    )
    return per_user.orderBy(F.desc("num_sessions"), F.asc("user_id")).limit(k)


def top_users_from_funnel(funnel: DataFrame, k: int = 10) -> DataFrame:
    """As :func:`top_users_by_sessions`, from one row per session (a smaller input)."""
    per_user = funnel.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("num_sessions"), F.sum("total_events").cast("long").alias("num_events")
    )
    return per_user.orderBy(F.desc("num_sessions"), F.asc("user_id")).limit(k)


def longest_from_funnel(funnel: DataFrame, k: int = 10) -> DataFrame:
    """As :func:`longest_sessions`, from one row per session (a smaller input)."""
    spans = funnel.select(
        "session_id",
        "user_id",
        F.col("session_start_ts").alias("session_start"),
        F.col("session_end_ts").alias("session_end"),
        F.col("session_duration_minutes").alias("duration_minutes"),
        F.col("total_events").alias("event_count"),
    )
    return spans.orderBy(F.desc("duration_minutes"), F.asc("session_id")).limit(k)


def session_spans(user_sessions: DataFrame) -> DataFrame:
    """Per session id: user, first and last event time, span in minutes, events."""
    spans = user_sessions.groupBy("session_id").agg(
        F.max("user_id").alias("user_id"),
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
    )
    return spans.select(
        "session_id",
        "user_id",
        "session_start",
        "session_end",
        minutes_between("session_start", "session_end").alias("duration_minutes"),
        "event_count",
    )


def longest_sessions(user_sessions: DataFrame, k: int = 10) -> DataFrame:
    """The k sessions with the longest first-to-last span (ties: smaller session_id)."""
    return session_spans(user_sessions).orderBy(F.desc("duration_minutes"), F.asc("session_id")).limit(k)


def session_hours(sessions: DataFrame, slice_minutes: int = SLICE_MINUTES) -> DataFrame:
    """``sessions`` repeated for every time slice (``_slice``) between their first and last event.

    A shopper's sessions never overlap, so a slice holds very few of them, and a join on
    (user_id, _slice) finds the session around a moment without comparing it with all others.
    """
    span = F.sequence(slice_number("session_start_ts", slice_minutes), slice_number("session_end_ts", slice_minutes))
    return sessions.withColumn("_slice", F.explode(span))


def place_in_sessions(moments: DataFrame, sessions: DataFrame, slice_minutes: int = SLICE_MINUTES) -> DataFrame:
    """``moments`` (``user_id``, ``ts``, ...) with the ``session_index`` they fall into, null outside sessions.

    Both ends of a session belong to it.  Every row of ``moments`` comes back exactly once.
    """
    spans = session_hours(
        sessions.select("user_id", "session_index", "session_start_ts", "session_end_ts"), slice_minutes
    ).withColumnsRenamed({"user_id": "_user", "_slice": "_span"})
    keyed = with_slice(moments, slice_minutes)
    inside = (
        (F.col("user_id") == F.col("_user"))
        & (F.col("_slice") == F.col("_span"))
        & F.col("ts").between(F.col("session_start_ts"), F.col("session_end_ts"))
    )
    return keyed.join(spans, inside, "left").select(*moments.columns, "session_index")
