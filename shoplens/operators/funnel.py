"""Session funnels: per-session step flags and conversion reports.

``funnel_sessions`` turns sessionized events into one row per session in a
single grouped aggregation.  Its input is partitioned by shopper-slice, so the
aggregation runs map-side first (partial aggregates per task) and only one row
per session and task crosses the shuffle, however many events a crawler
session holds.  Every report below is a second, small aggregation over those
session rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.rates import pct, ratio
from shoplens.functions.timecols import hour_label, minutes_between, month_start, week_start

STEPS = ("visit", "product_view", "add_to_cart", "checkout", "purchase")
UNKNOWN = "unknown"


def session_step_flags(steps=STEPS) -> list:
    """Aggregates ``has_<step>``: 1 when any event of the session has that type."""
    return [
        F.max(F.when(F.col("event_type") == s, 1).otherwise(0)).cast("int").alias(f"has_{s}") for s in steps
    ]


def session_activity(steps=STEPS) -> list:
    """Aggregates for time bounds, per-step counts and the total event count."""
    return (
        [F.min("ts").alias("session_start_ts"), F.max("ts").alias("session_end_ts")]
        + [F.count_if(F.col("event_type") == s).alias(f"{s}_count") for s in steps]
        + [F.count(F.lit(1)).alias("total_events")]
    )


def session_attributes() -> list:
    """Aggregates taking the greatest non-null source, device, test id and variant."""
    return [F.max(c).alias(c) for c in ("source", "device", "ab_test_id", "variant")]


def session_products() -> list:
    """Aggregates for the sorted category set and the distinct product count."""
    return [
        F.array_sort(F.collect_set("product_category")).alias("product_categories_viewed"),
        F.size(F.collect_set("product_id")).cast("long").alias("distinct_products_viewed"),
    ]


def funnel_sessions(user_sessions: DataFrame, steps=STEPS) -> DataFrame:
    """One row per (user_id, session_index) with flags, counts, bounds and attributes."""
    agg = user_sessions.groupBy("user_id", "session_index").agg(
        *session_step_flags(steps), *session_activity(steps), *session_attributes(), *session_products()
    )
    session_id = F.concat(
        F.col("user_id").cast("string"),
        F.lit("_"),
        hour_label("session_start_ts"),
        F.lit("_"),
        F.col("session_index").cast("string"),
    )
    return agg.select(
        "user_id",
        session_id.alias("session_id"),
        "session_index",
        *[f"has_{s}" for s in steps],
        "session_start_ts",
        "session_end_ts",
        minutes_between("session_start_ts", "session_end_ts").alias("session_duration_minutes"),
        *[f"{s}_count" for s in steps],
        "total_events",
        "source",
        "device",
        "ab_test_id",
        "variant",
        "product_categories_viewed",
        "distinct_products_viewed",
    )


def funnel_sessions_from_events(events: DataFrame, steps=STEPS, gap_minutes: float | None = None) -> DataFrame:
    """F straight from cleaned events, without building per-event session ids.

    Same rows as ``funnel_sessions(sessionize(events))``: events are folded
    into per-slice session fragments and fragments into sessions (see
    :func:`shoplens.operators.sessions.session_fragments`), which avoids a
    second pass over the events.
    """
    from shoplens.operators.sessions import SESSION_GAP_MINUTES, session_fragments

    attrs = ("source", "device", "ab_test_id", "variant")
    fragment_aggs = (
        [F.max(F.when(F.col("event_type") == s, 1).otherwise(0)).alias(f"_h_{s}") for s in steps]
        + [F.count_if(F.col("event_type") == s).alias(f"_c_{s}") for s in steps]
        + [F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first_ts"), F.max("ts").alias("_last_ts")]
        + [F.max(c).alias(f"_a_{c}") for c in attrs]
        + [
            F.collect_set("product_category").alias("_cats"),
            F.collect_set("product_id").alias("_products"),
        ]
    )
    metrics = [f"_h_{s}" for s in steps] + [f"_c_{s}" for s in steps] + ["_n", "_first_ts", "_last_ts"] + [
        f"_a_{c}" for c in attrs
    ]

    def one_row_per_item(fragments: DataFrame) -> DataFrame:
        """One row per distinct product and category of a fragment; the fragment's
        metrics ride on its first row only, so sums stay exact.  A session's item
        sets are then merged with collect_set, which holds each distinct value once
        (a long crawler session never accumulates per-fragment copies)."""
        items = F.concat(
            F.transform("_products", lambda p: F.struct(F.lit("p").alias("kind"), p.cast("string").alias("value"))),
            F.transform("_cats", lambda c: F.struct(F.lit("c").alias("kind"), c.alias("value"))),
        )
        exploded = fragments.select(
            "user_id", "session_index", *metrics, F.posexplode_outer(items).alias("_pos", "_item")
        )
        first = F.col("_pos").isNull() | (F.col("_pos") == 0)
        return exploded.select(
            "user_id",
            "session_index",
            *[F.when(first, F.col(m)).alias(m) for m in metrics],
            F.col("_item.kind").alias("_kind"),
            F.col("_item.value").alias("_value"),
        )

    session_aggs = (
        [F.max(f"_h_{s}").cast("int").alias(f"has_{s}") for s in steps]
        + [F.min("_first_ts").alias("session_start_ts"), F.max("_last_ts").alias("session_end_ts")]
        + [F.sum(f"_c_{s}").cast("long").alias(f"{s}_count") for s in steps]
        + [F.sum("_n").cast("long").alias("total_events")]
        + [F.max(f"_a_{c}").alias(c) for c in attrs]
        + [
            F.array_sort(F.collect_set(F.when(F.col("_kind") == "c", F.col("_value")))).alias(
                "product_categories_viewed"
            ),
            F.size(F.collect_set(F.when(F.col("_kind") == "p", F.col("_value")))).cast("long").alias(
                "distinct_products_viewed"
            ),
        ]
    )
    gap = SESSION_GAP_MINUTES if gap_minutes is None else gap_minutes
    agg = session_fragments(events, fragment_aggs, session_aggs, gap_minutes=gap, before_sessions=one_row_per_item)
    session_id = F.concat(
        F.col("user_id").cast("string"),
        F.lit("_"),
        hour_label("session_start_ts"),
        F.lit("_"),
        F.col("session_index").cast("string"),
    )
    return agg.select(
        "user_id",
        session_id.alias("session_id"),
        "session_index",
        *[f"has_{s}" for s in steps],
        "session_start_ts",
        "session_end_ts",
        minutes_between("session_start_ts", "session_end_ts").alias("session_duration_minutes"),
        *[f"{s}_count" for s in steps],
        "total_events",
        "source",
        "device",
        "ab_test_id",
        "variant",
        "product_categories_viewed",
        "distinct_products_viewed",
    )


def _step_sums(steps=STEPS, prefix="sessions_with_") -> list:
    return [F.sum(f"has_{s}").cast("long").alias(f"{prefix}{s}") for s in steps]


def funnel_metrics(funnel: DataFrame) -> DataFrame:
    """Session counts and step rates per source, device and start day.

    Null dimensions are grouped as null and labelled 'unknown' afterwards, so
    a null group and a literal 'unknown' group stay two rows.
    """
    grouped = funnel.groupBy(
        "source", "device", F.to_date("session_start_ts").alias("session_date")
    ).agg(F.count(F.lit(1)).alias("total_sessions"), *_step_sums())
    return grouped.select(
        F.coalesce("source", F.lit(UNKNOWN)).alias("source"),
        F.coalesce("device", F.lit(UNKNOWN)).alias("device"),
        "session_date",
        "total_sessions",
        *[f"sessions_with_{s}" for s in STEPS],
        ratio("sessions_with_product_view", "sessions_with_visit").alias("visit_to_product_view_rate"),
        ratio("sessions_with_add_to_cart", "sessions_with_product_view").alias("product_view_to_cart_rate"),
        ratio("sessions_with_checkout", "sessions_with_add_to_cart").alias("cart_to_checkout_rate"),
        ratio("sessions_with_purchase", "sessions_with_checkout").alias("checkout_to_purchase_rate"),
        ratio("sessions_with_purchase", "sessions_with_visit").alias("visit_to_purchase_rate"),
    )


def funnel_overall(funnel: DataFrame) -> DataFrame:
    """One row: sessions reaching each step and adjacent-step percentages."""
    totals = funnel.agg(F.count(F.lit(1)).alias("total_sessions"), *_step_sums())
    return totals.select(
        "total_sessions",
        *[f"sessions_with_{s}" for s in STEPS],
        pct("sessions_with_product_view", "sessions_with_visit").alias("visit_to_product_view_pct"),
        pct("sessions_with_add_to_cart", "sessions_with_product_view").alias("product_view_to_cart_pct"),
        pct("sessions_with_checkout", "sessions_with_add_to_cart").alias("cart_to_checkout_pct"),
        pct("sessions_with_purchase", "sessions_with_checkout").alias("checkout_to_purchase_pct"),
    )


def funnel_by_dimension(funnel: DataFrame, dim: str) -> DataFrame:
    """Step counts and purchase rate per value of ``dim``; null values left out."""
    grouped = (
        funnel.where(F.col(dim).isNotNull())
        .groupBy(dim)
        .agg(F.count(F.lit(1)).alias("total_sessions"), *_step_sums(STEPS[1:], prefix="with_"))
    )
    return grouped.select(
        dim,
        "total_sessions",
        "with_product_view",
        "with_add_to_cart",
        "with_checkout",
        "with_purchase",
        pct("with_purchase", "total_sessions").alias("purchase_rate_pct"),
    )


def funnel_by_device(funnel: DataFrame) -> DataFrame:
    """Funnel step counts and purchase rate per device."""
    return funnel_by_dimension(funnel, "device")


def funnel_by_source(funnel: DataFrame) -> DataFrame:
    """Funnel step counts and purchase rate per traffic source (exact text)."""
    return funnel_by_dimension(funnel, "source")


def funnel_by_variant(funnel: DataFrame) -> DataFrame:
    """Checkout rate and purchase conversion of sessions per experiment arm."""
    grouped = (
        funnel.where(F.col("variant").isNotNull())
        .groupBy("variant")
        .agg(F.count(F.lit(1)).alias("total_sessions"), *_step_sums(("checkout", "purchase")))
    )
    return grouped.select(
        "variant",
        "total_sessions",
        "sessions_with_checkout",
        "sessions_with_purchase",
        pct("sessions_with_checkout", "total_sessions").alias("checkout_rate_pct"),
        pct("sessions_with_purchase", "sessions_with_checkout").alias("purchase_conversion_pct"),
    )


def funnel_by_category(funnel: DataFrame) -> DataFrame:
    """Step counts per product category; a session counts once in each category it touched."""
    exploded = funnel.select(
        F.explode("product_categories_viewed").alias("product_category"),
        "has_add_to_cart",
        "has_checkout",
        "has_purchase",
    )
    grouped = exploded.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("total_sessions"), *_step_sums(("add_to_cart", "checkout", "purchase"))
    )
    return grouped.select(
        "product_category",
        "total_sessions",
        "sessions_with_add_to_cart",
        "sessions_with_checkout",
        "sessions_with_purchase",
        ratio("sessions_with_purchase", "total_sessions").alias("purchase_rate"),
    )


def funnel_by_signup_cohort(funnel: DataFrame, users: DataFrame) -> DataFrame:
    """Step counts per signup week of the session's shopper (unknown shoppers: null week).

    The session rows are pre-aggregated per shopper before the join, so the
    join moves one row per shopper rather than one per session, and a crawler
    with very many sessions contributes a single row.
    """
    per_user = funnel.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_sessions"), *_step_sums(STEPS[1:])
    )
    cohorts = users.select("user_id", week_start("signup_date").alias("cohort_week"))
    joined = per_user.join(cohorts, on="user_id", how="left")
    grouped = joined.groupBy("cohort_week").agg(
        F.sum("total_sessions").cast("long").alias("total_sessions"),
        *[F.sum(f"sessions_with_{s}").cast("long").alias(f"sessions_with_{s}") for s in STEPS[1:]],
    )
    return grouped.select(
        "cohort_week",
        "total_sessions",
        *[f"sessions_with_{s}" for s in STEPS[1:]],
        ratio("sessions_with_purchase", "total_sessions").alias("visit_to_purchase_rate"),
    )


def raw_session_funnel(events: DataFrame) -> DataFrame:
    """Funnel on the site's logged session ids (a data-quality comparison).

    Distinct counts are computed by first reducing to distinct
    (event_type, session_id) pairs, which aggregates map-side.
    """
    pairs = events.where(F.col("session_id").isNotNull()).select("event_type", "session_id").distinct()
    totals = pairs.agg(
        F.count_distinct("session_id").alias("total_sessions"),
        *[
            F.count_if(F.col("event_type") == s).alias(f"{s}_sessions")
            for s in ("product_view", "add_to_cart", "checkout", "purchase")
        ],
    )
    return totals.select(
        "total_sessions",
        "product_view_sessions",
        "add_to_cart_sessions",
        "checkout_sessions",
        "purchase_sessions",
        pct("add_to_cart_sessions", "product_view_sessions").alias("view_to_cart_pct"),
        pct("checkout_sessions", "add_to_cart_sessions").alias("cart_to_checkout_pct"),
        pct("purchase_sessions", "checkout_sessions").alias("checkout_to_purchase_pct"),
    )


# Session length bands in minutes: [lower, upper) with the last one open.
DURATION_BANDS = [("0 (one event)", 0.0, 0.0), ("under 1", 0.0, 1.0), ("1-5", 1.0, 5.0), ("5-15", 5.0, 15.0),
                  ("15-30", 15.0, 30.0), ("30-60", 30.0, 60.0), ("60 and over", 60.0, None)]


def session_duration_distribution(funnel: DataFrame) -> DataFrame:
    """Sessions per duration band and device, with purchase conversion per band.

    Sizes the 30-minute rule: long bands hold sessions kept together by
    pauses under the gap.  Single-event sessions are a band of their own.
    """
    d = F.col("session_duration_minutes")
    band = None
    order = None
    for i, (name, lo, hi) in enumerate(DURATION_BANDS):
        if i == 0:
            cond = F.col("total_events") == 1
        elif hi is None:
            cond = d >= lo
        else:
            cond = (d >= lo) & (d < hi)
        band = F.when(cond, name) if band is None else band.when(cond, name)
        order = F.when(cond, i) if order is None else order.when(cond, i)
    g = funnel.groupBy(
        F.coalesce("device", F.lit(UNKNOWN)).alias("device"), band.alias("duration_band"), order.alias("band_order")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("total_events").cast("long").alias("events"),
        F.sum("has_purchase").cast("long").alias("purchasing_sessions"),
    )
    return g.select("*", ratio("purchasing_sessions", "sessions").alias("purchase_rate"))


def explain_conversion_changes(funnel: DataFrame) -> DataFrame:
    """Each month's change in purchase conversion, split over segments of source and device.

    ``rate_effect`` is what a segment's own change of conversion adds, ``mix_effect`` what its change of
    traffic share adds.  Over a month's segments both together make the change of the overall rate.  A
    new or vanished segment has no change of its own.  Months whose preceding calendar month has no
    sessions, or that have none themselves, are left out.

    Every count is entered for its own month and, as the previous one, for the month after, so one
    aggregation brings both together without a join.
    """
    month = month_start("session_start_ts")
    counts = funnel.groupBy(month.alias("_month"), "source", "device").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("has_purchase").alias("_x")
    )
    entries = F.array(
        F.struct(F.col("_month").alias("month_start"), F.lit(True).alias("_now")),
        F.struct(F.add_months("_month", 1).alias("month_start"), F.lit(False).alias("_now")),
    )

    def total(column: str, now: bool):
        return F.coalesce(F.sum(F.when(F.col("_now") == now, F.col(column))), F.lit(0)).cast("long")

    segments = counts.select("source", "device", "_n", "_x", F.inline(entries)).groupBy("month_start", "source", "device").agg(
        total("_n", True).alias("sessions"), total("_n", False).alias("previous_sessions"),
        total("_x", True).alias("_x"), total("_x", False).alias("_x0"),
    )
    # A month has a row for each source and device.
    whole = Window.partitionBy("month_start")
    segments = segments.select(
        "*", *[F.sum(c).over(whole).alias(f"_all_{c}") for c in ("sessions", "previous_sessions", "_x0")]
    ).where((F.col("_all_sessions") > 0) & (F.col("_all_previous_sessions") > 0))
    rate = F.col("_x") / F.nullif("sessions", F.lit(0))
    previous = F.col("_x0") / F.nullif("previous_sessions", F.lit(0))
    share = F.col("sessions") / F.col("_all_sessions")
    moved = share - F.col("previous_sessions") / F.col("_all_previous_sessions")
    before = F.coalesce(previous, rate)
    return segments.select(
        "month_start", "source", "device", "sessions", "previous_sessions",
        rate.alias("conversion_rate"),
        previous.alias("previous_rate"),
        (moved * (before - F.col("_all__x0") / F.col("_all_previous_sessions"))).alias("mix_effect"),
        (share * (F.coalesce(rate, previous) - before)).alias("rate_effect"),
    )
