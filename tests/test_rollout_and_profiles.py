"""Rollout alarms, shopper-level tests, conversion changes and profiles on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

from shoplens.operators import experiments as ex
from shoplens.operators import funnel as fu
from shoplens.operators import activity, profiles
from tests.fixtures import events_df, ts, users_df
from tests.test_journeys import event, sale


def checkouts(spark, rows):
    """Events of one checkout session per (shopper, day, arm, bought)."""
    events = []
    for n, (user, day, arm, bought) in enumerate(rows):
        events.append(event(f"c{n}", user, "10:00:00", "checkout", variant=arm, day=day))
        if bought:
            events.append(event(f"p{n}", user, "10:05:00", "purchase", 1, variant=arm, day=day))
    return fu.funnel_sessions_from_events(events_df(spark, events))


def test_alarms_need_two_calendar_days_in_a_row(spark):
    rows = [(1, "2024-01-01", "control", True), (2, "2024-01-01", "control", False)]  # baseline 1/2
    for n, (day, bought) in enumerate([("01", False), ("02", False), ("04", False), ("05", True), ("06", False), ("07", False), ("08", False)]):
        rows.append((10 + n, f"2024-01-{day}", "variant", bought))
    got = {r.day.day: (r.days_below, r.conversion_alarm) for r in ex.monitor_rollout(checkouts(spark, rows), sale(spark, [])).collect()}
    assert got == {1: (1, False), 2: (2, True), 4: (1, False), 5: (0, False), 6: (1, False), 7: (2, True), 8: (3, True)}


def test_failures_are_compared_as_fractions(spark):
    day = "2024-01-01"
    funnel = checkouts(spark, [(1, day, "control", True), (2, day, "variant", True), (3, "2024-01-02", "variant", True), (4, "2024-01-03", "variant", True)])
    orders = [(f"a{i}", 1, f"{day} 10:01:00", 1.0, "failed" if i < 2 else "success") for i in range(10)]              # 2 of 10
    orders += [(f"b{i}", 2, f"{day} 10:01:00", 3.0, "failed" if i < 3 else "success") for i in range(10)]             # 3 of 10: exactly 1.5 times
    orders += [(f"c{i}", 3, "2024-01-02 10:01:00", 3.0, "failed" if i < 4 else "success") for i in range(13)]         # 4 of 13: above
    got = {r.day.day: (r.failure_rate, r.revenue_per_session, r.failure_alarm) for r in ex.monitor_rollout(funnel, sale(spark, orders)).collect()}
    assert got == {1: (0.3, 21.0, False), 2: (4 / 13, 27.0, True), 3: (None, 0.0, False)}


def test_shoppers_are_the_units_of_a_metric(spark):
    days = [f"2024-01-0{i}" for i in range(1, 5)]
    rows = [(1, d, "control", False) for d in days[:3]] + [(2, days[0], "control", True)]
    rows += [(3, days[0], "variant", True), (4, days[0], "variant", True), (4, days[1], "variant", False), (5, days[0], "other", True)]
    got = {r.metric: r for r in ex.experiment_metric_tests(checkouts(spark, rows), sale(spark, [("o", 3, f"{days[0]} 10:05:00", 9.0, "success")])).collect()}
    c = got["conversion"]
    # Control: 1 of 4; shoppers depart by 0 - 3/4 and 1 - 1/4. Variant: 2 of 3; by 1 - 2/3 and 1 - 4/3.
    error = math.sqrt(2 * (2 * 0.75**2) / 16 + 2 * (2 / 9) / 9)
    assert (c.control_shoppers, c.variant_shoppers, c.control_value) == (2, 2, 0.25)
    assert math.isclose(c.variant_value, 2 / 3) and math.isclose(c.standard_error, error) and not c.is_significant
    v = got["avg_order_value"]
    assert (v.control_value, v.variant_value, v.standard_error, v.is_significant) == (None, 9.0, None, None)


def test_metrics_are_listed_without_sessions(spark):
    got = ex.experiment_metric_tests(checkouts(spark, [(1, "2024-01-01", None, True)]), sale(spark, [])).collect()
    assert {(r.metric, r.control_shoppers, r.variant_shoppers, r.difference) for r in got} == {(m, 0, 0, None) for m in ex.SHOPPER_METRICS}


def test_conversion_changes_add_up_with_new_and_vanished_segments(spark):
    def visits(month, source, sessions, bought, first):
        return [event(f"{source}{month}{i}", first + i, "10:00:00", "purchase" if i < bought else "visit", source=source, day=f"2024-{month}-05") for i in range(sessions)]

    events = visits("01", "old", 4, 1, 100) + visits("01", "paid", 6, 3, 200) + visits("02", "paid", 5, 4, 300) + visits("02", "new", 5, 0, 400)
    events += visits("04", "paid", 1, 1, 500)  # March has no sessions
    got = fu.explain_conversion_changes(fu.funnel_sessions_from_events(events_df(spark, events))).collect()
    rows = {r.source: r for r in got}
    assert len(got) == 3 and {r.month_start for r in got} == {dt.date(2024, 2, 1)}
    assert (rows["new"].previous_rate, rows["new"].rate_effect, rows["old"].conversion_rate, rows["old"].rate_effect) == (None, 0.0, None, 0.0)
    assert math.isclose(rows["paid"].rate_effect, 0.5 * (0.8 - 0.5))
    assert math.isclose(sum(r.mix_effect + r.rate_effect for r in got), 0.4 - 0.4, abs_tol=1e-12)


def test_profiles_hold_everyone(spark):
    events = events_df(spark, [
        ("a", 1, "2024-01-01 10:00:00", "visit", 1, "home", None), ("b", 1, "2024-01-02 10:00:00", "visit", 1, "beauty", None),
        ("c", 1, "2024-01-02 10:01:00", "visit", None, None, None), ("d", 2, "2024-01-02 10:01:00", "visit", None, None, None),
    ])
    orders = sale(spark, [
        ("o1", 1, "2024-01-01 12:00:00", 5.0, "success"), ("o2", 1, "2024-01-02 00:00:00", 6.0, "success"),
        ("o3", 1, "2024-01-09 00:00:00", 6.0, "failed"), ("o4", 4, "2024-01-01 12:00:00", 1.0, "failed"),
    ])
    table = profiles.shopper_profiles(users_df(spark, [(1, "2023-12-01"), (3, "2023-12-02")]), events, fu.funnel_sessions_from_events(events), orders)
    got = {r.user_id: r for r in table.collect()}
    assert set(got) == {1, 2, 3, 4}
    one = got[1]
    assert (one.country, one.sessions, one.top_category, one.orders, one.revenue, one.avg_days_between_orders) == ("US", 2, "beauty", 2, 11.0, 0.5)
    assert one.last_seen_ts == ts("2024-01-02 10:01:00")
    assert (got[2].country, got[2].sessions, got[2].top_category, got[2].orders) == (None, 1, None, 0)
    assert (got[4].sessions, got[4].orders, got[4].revenue, got[4].first_order_ts) == (0, 0, 0.0, None)


def test_profiles_read_the_events_once_and_find_the_same_crawlers(spark):
    # Made-up accounts: 5 and nobody (null) only browse, 6 browses as much and buys; one event has no type.
    sent = [(u, "visit") for u in (1, 2, 3, 4)] + [(u, "visit") for u in (5, None, 6) for _ in range(40)] + [(6, "purchase"), (1, None)]
    rows = [(f"e{i}", u, f"2024-01-{1 + i % 20:02d} 10:00:00", kind, None, None, None) for i, (u, kind) in enumerate(sent)]
    folder = tempfile.mkdtemp(prefix="shoplens-profiles-")
    events_df(spark, rows).write.parquet(f"{folder}/events")
    events = spark.read.parquet(f"{folder}/events")
    fu.funnel_sessions_from_events(events).write.parquet(f"{folder}/funnel")
    table = profiles.shopper_profiles(users_df(spark, [(7, "2023-12-01")]), events, spark.read.parquet(f"{folder}/funnel"), sale(spark, []))
    crawlers = {r.user_id for r in activity.crawler_accounts(events).collect()}
    assert {r.user_id for r in table.collect() if r.is_crawler} == crawlers == {5, None}
    assert len([x for x in table._jdf.queryExecution().sparkPlan().toString().split("FileScan")[1:] if f"{folder}/events" in x]) == 1
