"""Small hand cases: label collisions, order value statistics, CSV events, the pivot."""

from __future__ import annotations

import datetime as dt

import pytest

from shoplens.operators import activity as ac
from shoplens.operators import cohorts as co
from shoplens.operators import funnel as fu
from shoplens.operators import quality as qa
from shoplens.sources import raw
from tests.fixtures import events_df, orders_df


def test_null_and_literal_unknown_source_stay_two_rows(spark):
    events = events_df(
        spark,
        [
            ("a", 1, "2024-01-01 10:00:00", "visit", None, None, None),
            ("b", 2, "2024-01-01 11:00:00", "visit", None, None, "unknown"),
        ],
    )
    rows = fu.funnel_metrics(fu.funnel_sessions_from_events(events)).collect()
    assert len(rows) == 2
    assert {r.source for r in rows} == {"unknown"}
    assert all(r.total_sessions == 1 and r.visit_to_product_view_rate == 0.0 for r in rows)


def test_rates_are_null_without_denominator(spark):
    events = events_df(spark, [("a", 1, "2024-01-01 10:00:00", "product_view", 3, "home", "paid")])
    r = fu.funnel_metrics(fu.funnel_sessions_from_events(events)).first()
    assert r.visit_to_product_view_rate is None and r.product_view_to_cart_rate == 0.0


def test_order_value_stats(spark):
    orders = orders_df(
        spark,
        [("a", 1, "2024-01-01", "success", 10.0), ("b", 1, "2024-01-01", "success", 20.0),
         ("c", 2, "2024-01-02", "failed", 60.0), ("c", 2, "2024-01-02", "failed", 60.0)],
    ).drop("product_category").distinct()
    r = qa.order_value_stats(orders).first()
    assert (r.avg_order_value, r.median_order_value, r.total_revenue) == (30.0, 20.0, 30.0)


def test_events_csv_round_trip(spark, data_dir, tmp_path):
    src = raw.read_raw_events(spark, f"{data_dir}/odd")
    src.write.option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        str(tmp_path / "web_events.csv")
    )
    back = raw.read_events(spark, str(tmp_path), fmt="csv")
    want = raw.read_events(spark, f"{data_dir}/odd")
    # CSV has no null/empty distinction; both become null after loading.
    assert back.count() == want.count()
    assert back.select("event_id", "user_id", "ts", "product_id").exceptAll(
        want.select("event_id", "user_id", "ts", "product_id")
    ).count() == 0


def test_retention_matrix(spark):
    rates = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 0, 0.5), (dt.date(2024, 1, 1), 2, 0.25), (dt.date(2024, 1, 8), 1, 1.0)],
        "cohort_week date, cohort_index int, retention_rate double",
    )
    m = {r.cohort_week: r for r in co.retention_matrix(rates).collect()}
    assert (m[dt.date(2024, 1, 1)].period_0, m[dt.date(2024, 1, 1)].period_1, m[dt.date(2024, 1, 1)].period_2) == (
        0.5, None, 0.25
    )
    assert m[dt.date(2024, 1, 8)].period_1 == 1.0


@pytest.mark.parametrize("a,b", [(0, 7), (1, 8), (57, 800), (123456789, 987654321), (3, 2)])
def test_ratio_matches_exact_fraction(spark, a, b):
    from fractions import Fraction

    from shoplens.functions import ratio

    got = spark.createDataFrame([(a, b)], "a long, b long").select(ratio("a", "b").alias("r")).first().r
    q = Fraction(a, b) * 10000
    want = int(q + Fraction(1, 2)) / 10000
    assert got == want


def test_csv_time_spellings(spark, tmp_path):
    # Made-up rows in the spellings CSV writers produce.
    header = "event_id,user_id,session_id,event_type,page,product_id,product_category,ts,source,device,ab_test_id,variant"
    lines = [
        "a,1,,visit,home,,,2024-01-01 10:00:00,paid,mobile,,",
        "b,1,,visit,home,17.0,home,2024-01-01T10:00:00.5,paid,mobile,,",
        "c,1,,visit,home,17,home,2024-01-01 10:00:00.123456,paid,mobile,,",
    ]
    folder = tmp_path / "web_events.csv"
    folder.mkdir()
    (folder / "part-0.csv").write_text("\n".join([header, *lines]) + "\n")
    got = {r.event_id: (r.ts, r.product_id) for r in raw.read_events(spark, str(tmp_path), fmt="csv").collect()}
    assert got == {
        "a": (dt.datetime(2024, 1, 1, 10, 0, 0), None),
        "b": (dt.datetime(2024, 1, 1, 10, 0, 0, 500000), 17),
        "c": (dt.datetime(2024, 1, 1, 10, 0, 0, 123456), 17),
    }


def test_retention_matrix_keeps_late_periods(spark):
    rates = spark.createDataFrame(
        [(dt.date(2023, 1, 2), 0, 0.5), (dt.date(2023, 1, 2), 9, 0.2), (dt.date(2023, 1, 2), 35, 0.1)],
        "cohort_week date, cohort_index int, retention_rate double",
    )
    matrix = co.retention_matrix(rates)
    assert matrix.columns == ["cohort_week", "period_0", "period_9", "period_35"]
    assert matrix.first()["period_35"] == 0.1


def test_product_ids_keep_every_digit(spark):
    texts = ["17", "17.0", "17d", "17f", "9007199254740993", "1.5", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in rows.select(raw.parse_product_id("t")).collect()]
    assert got == [17, 17, None, None, 9007199254740993, None, None, None]


def test_more_orders_give_a_higher_lifetime_value(spark):
    users = spark.createDataFrame([(u, dt.date(2023, 1, 1)) for u in (1, 2, 3)], "user_id long, signup_date date")
    days = {1: [2], 2: [2, 8], 3: [2, 5, 8]}
    orders = spark.createDataFrame(
        [(u, 100.0, 1, 0.0, dt.datetime(2023, m, 3), "success") for u, months in days.items() for m in months],
        "user_id long, price double, quantity int, discount_amount double, ts timestamp_ntz, payment_status string",
    )
    value = {r.user_id: r.proxy_ltv for r in ac.proxy_lifetime_value(orders, users).collect()}
    assert value[1] < value[2] < value[3]
