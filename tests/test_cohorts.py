"""Cohort retention on a hand fixture: calendar weeks, dropped periods, sparse rows."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.operators import cohorts as co
from tests.fixtures import orders_df, users_df

USERS = [(1, "2024-01-03"), (2, "2024-01-07"), (3, "2024-01-01"), (4, "2024-01-08")]
ORDERS = [
    ("o1", 1, "2024-01-01", "success"),
    ("o2", 1, "2024-01-02", "success"),
    ("o3", 1, "2024-01-09", "success"),
    ("o4", 2, "2024-01-08", "success"),
    ("o5", 3, "2024-01-16", "failed"),
    ("o6", 1, "2024-01-22", "success"),
    ("o7", 4, "2024-01-05", "success"),
    ("o8", 9, "2024-01-05", "success"),
]
MONDAY = dt.date(2024, 1, 1)


@pytest.fixture(scope="module")
def rates(spark):
    return co.retention_table(users_df(spark, USERS), orders_df(spark, ORDERS)).cache()


def test_retention_rows(rates):
    rows = sorted((r.cohort_week, r.cohort_index, r.users_active, r.cohort_size, r.retention_rate) for r in rates.collect())
    assert rows == [(MONDAY, 0, 1, 3, 0.3333), (MONDAY, 1, 2, 3, 0.6667), (MONDAY, 3, 1, 3, 0.3333)]


def test_sizes_include_cohorts_without_buyers(spark):
    sizes = {r.cohort_week: r.cohort_size for r in co.cohort_sizes(co.cohort_users(users_df(spark, USERS))).collect()}
    assert sizes == {MONDAY: 3, dt.date(2024, 1, 8): 1}


def test_changes_and_top_changes(rates):
    changes = co.retention_changes(co.retention_by_period(rates))
    got = {r.cohort_index: r.retention_drop for r in changes.collect()}
    assert got[0] is None
    assert got[1] == pytest.approx(0.3334) and got[3] == pytest.approx(-0.3334)
    assert [r.cohort_index for r in co.top_retention_changes(changes, "gain", k=1).collect()] == [1]
    assert [r.cohort_index for r in co.top_retention_changes(changes, "drop", k=1).collect()] == [3]


def test_representative_curves_and_halves(spark):
    weeks = ["2024-01-01", "2024-01-08", "2024-01-15"]
    users = users_df(spark, [(i + 1, w) for i, w in enumerate(weeks)])
    orders = orders_df(spark, [(f"o{i}", i + 1, w, "success") for i, w in enumerate(weeks)])
    rates = co.retention_table(users, orders)
    picks = sorted((r.pick, r.cohort_week.isoformat()) for r in co.representative_curves(rates).collect())
    assert [w for _, w in picks] == ["2024-01-01", "2024-01-01", "2024-01-08", "2024-01-15", "2024-01-15"]
    halves = co.early_vs_late(rates).collect()
    assert len(halves) == 1 and halves[0].early_avg == 1.0 and halves[0].late_avg == 1.0


def test_week0_and_stats(rates):
    w0 = co.week0_summary(rates).first()
    assert (w0.avg_week0, w0.min_week0, w0.max_week0) == (0.3333, 0.3333, 0.3333)
    s = co.cohort_size_stats(rates).first()
    assert s.cohort_count == 1 and s.std_size is None and s.total_size == 3


def test_monthly_grain(spark):
    rates = co.retention_table(users_df(spark, USERS), orders_df(spark, ORDERS), grain="month")
    rows = sorted((r.cohort_month, r.cohort_index, r.users_active) for r in rates.collect())
    assert rows == [(dt.date(2024, 1, 1), 0, 3)]


def test_repeat_purchase_curve(spark):
    orders = orders_df(spark, [("a", 1, "2024-01-01", "success"), ("b", 1, "2024-01-02", "success"),
                               ("c", 2, "2024-01-02", "success"), ("d", 2, "2024-01-03", "failed")])
    got = sorted(tuple(r) for r in co.repeat_purchase_curve(orders).collect())
    assert got == [(1, 2, 1.0), (2, 1, 0.5)]
