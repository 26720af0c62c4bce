"""Steps, carts, channels, reconciliation and cohort value on hand-made rows (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shoplens.operators import cohorts as co
from shoplens.operators import experiments as ex
from shoplens.operators import funnel as fu
from shoplens.operators import journeys as jo
from shoplens.operators import quality as qa
from shoplens.operators import sessions as se
from shoplens.operators import star
from tests.fixtures import events_df, orders_df, ts, users_df

DAY = "2024-01-01"


def event(event_id, user, clock, kind="visit", product=None, source="organic", variant=None, day=DAY):
    return (event_id, user, f"{day} {clock}", kind, product, "home" if product else None, source, variant)


def sale(spark, rows):
    """Orders (order_id, user_id, time, price, status)."""
    return spark.createDataFrame(
        [(o, u, 1, p, 1, 0.0, ts(t), s) for o, u, t, p, s in rows],
        "order_id string, user_id long, product_id long, price double, quantity int, discount_amount double, "
        "ts timestamp_ntz, payment_status string",
    )


def test_transitions_follow_events_across_hours_and_stop_at_long_pauses(spark):
    events = events_df(spark, [
        event("a", 1, "10:50:00"), event("b", 1, "11:05:00", "product_view"),      # next hour, same session
        event("c", 1, "11:35:00", "checkout"),                                     # exactly 30 minutes: same session
        event("d", 1, "12:05:00.000001", "visit"),                                 # a microsecond more: a new one
        event("f", 2, "10:00:00", "purchase"), event("e", 2, "10:00:00"),          # same moment: by event id
    ])
    got = {(r.from_type, r.to_type): (r.transitions, r.share, r.avg_minutes) for r in jo.funnel_transitions(events).collect()}
    assert got == {
        ("visit", "product_view"): (1, 1 / 3, 15.0),
        ("product_view", "checkout"): (1, 1.0, 30.0),
        ("checkout", None): (1, 1.0, None),
        ("visit", None): (1, 1 / 3, None),
        ("visit", "purchase"): (1, 1 / 3, 0.0),
        ("purchase", None): (1, 1.0, None),
    }


@pytest.mark.parametrize("block", [1, 200])
def test_shoppers_count_once_for_products_viewed_together(spark, block):
    def views(user, *seen):
        return [event(f"{user}-{i}", user, clock, "product_view", product) for i, (clock, product) in enumerate(seen)]

    events = events_df(spark, [
        *views(1, ("08:00:00", 7), ("08:10:00", 5), ("08:20:00", 7), ("12:00:00", 5), ("12:01:00", 7)),  # twice together
        *views(2, ("08:50:00", 5), ("09:10:00", 7), ("09:15:00", 9), ("09:16:00", None)),
        *views(3, ("08:00:00", 5), ("08:30:00.000001", 9)),                                             # two sessions
        event("x", 4, "08:00:00", "product_view", 5), event("y", 4, "08:01:00", "add_to_cart", 7),
    ])
    got = [tuple(r) for r in jo.products_viewed_together(events, block=block).orderBy("product_a", "product_b").collect()]
    assert got == [(5, 7, 2, 4, 2, 1.0), (5, 9, 1, 4, 2, 0.5), (7, 9, 1, 2, 2, 1.0)]


def test_one_purchase_recovers_several_carts(spark):
    events = events_df(spark, [
        event("a", 1, "08:00:00", "add_to_cart", 5), event("b", 1, "08:10:00", "add_to_cart", 5),
        event("c", 1, "10:00:00", "add_to_cart", 5),
        event("d", 1, "12:00:00", "purchase", 5), event("e", 1, "12:05:00", "add_to_cart", 5),  # bought before it was carted
        event("f", 1, "14:00:00", "add_to_cart", 5), event("g", 1, "14:00:00", "purchase", 6),
        event("h", 2, "08:00:00", "add_to_cart"), event("i", 2, "09:00:00", "purchase", 5),
    ])
    got = [tuple(r) for r in jo.abandoned_carts(events).orderBy("session_index").collect()]
    bought = ts(f"{DAY} 12:00:00")
    assert got == [
        (1, 1, 5, ts(f"{DAY} 08:00:00"), 2, bought),
        (1, 2, 5, ts(f"{DAY} 10:00:00"), 1, bought),
        (1, 4, 5, ts(f"{DAY} 14:00:00"), 1, None),
    ]


def test_touches_of_the_same_moment_and_none(spark):
    events = events_df(spark, [
        event("b", 1, "10:00:00", source=" Paid"), event("a", 1, "10:00:00", source="email"),
        event("c", 1, "11:00:00", source=None), event("d", 1, "11:00:00", source="  "),
        event("z", 1, "12:00:00", source="referral"), event("y", 1, "12:00:00", source="organic"),
        event("e", 2, "12:00:00.000001", source="organic"),
    ])
    orders = sale(spark, [
        ("o1", 1, f"{DAY} 11:30:00", 10.0, "success"), ("o2", 1, f"{DAY} 12:00:00", 20.0, "success"),
        ("o3", 2, f"{DAY} 12:00:00", 5.0, "success"), ("o4", 3, f"{DAY} 12:00:00", 1.0, "success"),
        ("o5", 1, f"{DAY} 12:00:00", 99.0, "SUCCESS"),
    ])
    got = {r.channel: tuple(r)[1:] for r in jo.attribute_revenue_to_channels(events, orders).collect()}
    assert got == {
        "email": (2, 30.0, 0, 0.0),      # smallest id of the first moment
        "paid": (0, 0.0, 1, 10.0),       # greatest id of the last moment before 11:30
        "referral": (0, 0.0, 1, 20.0),   # an event at the order's own moment counts
        "unknown": (2, 6.0, 2, 6.0),     # the only touch comes a microsecond late
    }


@pytest.mark.parametrize("slice_minutes", [7, 60, 1440])
def test_touches_match_brute_force(spark, slice_minutes):
    rng = random.Random(3)
    clock = lambda: f"2024-01-{rng.randint(1, 3):02d} {rng.randint(0, 23):02d}:{rng.choice((0, 15, 30)):02d}:00"
    touches = [(f"e{i}", rng.randint(1, 4), clock(), rng.choice(("a", "b", "c", None))) for i in range(150)]
    sales = [(f"o{i}", rng.randint(1, 5), clock(), float(i), "success") for i in range(60)]
    events = events_df(spark, [(i, u, t, "visit", None, None, s) for i, u, t, s in touches])
    want = []
    for _, user, when, price, _ in sales:
        before = sorted((t, i, s) for i, u, t, s in touches if u == user and s and t <= when)
        want.append((price, *((before[0][2], before[-1][2]) if before else ("unknown", "unknown"))))
    got = jo.order_touches(events, sale(spark, sales), slice_minutes)
    assert sorted((r.price, r.first_channel, r.last_channel) for r in got.collect()) == want


def test_reconciliation_counts_rows_at_one_moment(spark):
    events = events_df(spark, [
        event("a", 1, "10:00:00", "purchase"), event("b", 1, "10:00:00", "purchase"), event("c", 2, "10:00:00", "purchase"),
        event("d", 3, "10:00:00", "checkout"),
    ])
    orders = sale(spark, [
        ("o1", 1, f"{DAY} 10:00:00", 1.0, None), ("o2", 2, f"{DAY} 10:00:00", 1.0, "failed"),
        ("o3", 3, f"{DAY} 10:00:00", 1.0, "success"), ("o4", 3, f"{DAY} 10:00:00.000001", 1.0, "success"),
    ])
    got = {(r.user_id, r.ts.microsecond): tuple(r)[2:] for r in qa.reconcile_orders_with_events(events, orders).collect()}
    assert got == {(1, 0): (2, 1, "missing_order"), (3, 0): (0, 1, "missing_event"), (3, 1): (0, 1, "missing_event")}


def test_cohort_value_counts_from_each_signup_day(spark):
    users = users_df(spark, [(1, "2024-01-01"), (2, "2024-01-03"), (3, "2024-01-02"), (4, "2024-04-01"), (5, "2024-04-08")])
    orders = orders_df(spark, [
        ("a", 1, "2023-12-30", "success", 5.0), ("b", 1, "2024-03-30", "success", 7.0),   # ages -2 and 89
        ("c", 2, "2024-04-02", "success", 9.0),                                           # age 90: late only
        ("d", 3, "2024-01-02", "success", 1.0), ("e", 3, "2024-04-01", "success", 50.0),  # ages 0 and 90: returns
        ("f", 4, "2024-04-02", "failed", 3.0), ("g", 9, "2024-04-02", "success", 3.0),
        ("h", 4, "2024-09-28", "failed", 3.0),                                            # the last day of all
    ])
    got = {str(r.cohort_week): tuple(r)[1:] for r in co.cohort_value_and_churn(users, orders).collect()}
    assert got == {
        "2024-01-01": (3, 2, 13.0, 13 / 3, 1, 0.5, True),
        "2024-04-01": (1, 0, 0.0, 0.0, 0, None, True),
        "2024-04-08": (1, 0, 0.0, 0.0, 0, None, False),
    }


def test_scorecard_places_orders_in_checkout_sessions(spark):
    events = events_df(spark, [
        event("a", 1, "09:50:00", "checkout", variant="control"), event("b", 1, "10:10:00", "purchase", 1, variant="control"),
        event("c", 1, "12:00:00", "visit"), event("d", 2, "10:00:00", "checkout", source=None, variant="variant"),
    ])
    orders = sale(spark, [
        ("o1", 1, f"{DAY} 09:50:00", 10.0, "success"), ("o2", 1, f"{DAY} 10:10:00", 20.0, "success"),
        ("o3", 1, f"{DAY} 10:00:00", 5.0, "failed"), ("o4", 1, f"{DAY} 10:10:01", 40.0, "success"),
        ("o5", 1, f"{DAY} 12:00:00", 80.0, "success"),
    ])
    funnel = fu.funnel_sessions_from_events(events)
    card = ex.experiment_scorecard(funnel, orders, users_df(spark, [(1, DAY)]))
    got = {(r.dimension, r.segment, r.variant): tuple(r)[3:] for r in card.collect()}
    control, variant = (1, 1, 1.0, 3, 1, 30.0, 30.0, 10.0, 1 / 3), (1, 0, 0.0, 0, 0, 0.0, 0.0, None, None)
    assert got == {
        ("all", "all", "control"): control, ("all", "all", "variant"): variant,
        ("device", "mobile", "control"): control, ("device", "mobile", "variant"): variant,
        ("source", "organic", "control"): control, ("source", None, "variant"): variant,
        ("country", "US", "control"): control, ("country", None, "variant"): variant,
    }


def test_an_order_stays_one_row_wherever_it_falls(spark):
    events = events_df(spark, [event("a", 1, "09:59:00"), event("b", 1, "10:20:00"), event("c", 1, "10:50:00.000001")])
    orders = sale(spark, [(f"o{m}", 1, f"{DAY} 10:{m}:00", 1.0, None) for m in (10, 20, 21, 50)])
    placed = se.place_in_sessions(orders, fu.funnel_sessions_from_events(events))
    assert {r.order_id: r.session_index for r in placed.collect()} == {"o10": 1, "o20": 1, "o21": None, "o50": None}


def test_product_category_by_most_events(spark):
    events = events_df(spark, [
        ("a", 1, f"{DAY} 10:00:00", "visit", 1, "sports", None), ("b", 1, f"{DAY} 10:00:00", "visit", 1, "beauty", None),
        ("c", 1, f"{DAY} 10:00:00", "visit", 2, "sports", None), ("d", 1, f"{DAY} 10:00:00", "visit", 2, "sports", None),
        ("e", 1, f"{DAY} 10:00:00", "visit", 2, "beauty", None), ("f", 1, f"{DAY} 10:00:00", "visit", 3, None, None),
        ("g", 1, f"{DAY} 10:00:00", "visit", None, "home", None),
    ])
    orders = spark.createDataFrame([(4,), (1,), (None,)], "product_id long")
    got = {r.product_id: r.product_category for r in star.dim_products(events, orders).collect()}
    assert got == {1: "beauty", 2: "sports", 3: "unknown", 4: "unknown"}


def test_unmatched_keys_are_named(spark):
    facts = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k long")
    dimension = spark.createDataFrame([(1,), (2,), (2,)], "id long")
    assert sorted(tuple(r) for r in star.unmatched_keys(facts, "k", dimension, "id").collect()) == [(2, 2), (3, 0)]


def test_loading_report_of_empty_and_untagged_events(spark):
    none = qa.loading_report(events_df(spark, [event("a", 1, "10:00:00")]).limit(0), {"events_raw": 0})
    assert {tuple(r) for r in none.collect()} == {("rows", "events_raw", 0, None, None), ("ab_coverage", "checkout", 0, 0, 0.0)}
    # Three sessions with a purchase and one with a checkout: 300%.
    rows = [(f"e{i}", 1, f"s{i}", "purchase" if i else "checkout", None, None, None, dt.datetime(2024, 1, 1), None, None, None, "control") for i in range(4)]
    events = spark.createDataFrame(rows, events_df(spark, [event("a", 1, "10:00:00")]).schema)
    report = {(r.section, r.item): tuple(r)[2:] for r in qa.loading_report(events, {}).collect()}
    assert report[("conversion", "control")] == (3, 1, 300.0)
    assert report[("ab_coverage", "checkout")] == (0, 1, 0.0)
    assert report[("event_type", "purchase")] == (3, 4, 75.0)
