"""Properties: bounded rates, results independent of partitioning, exact rounding."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions import pct, ratio
from shoplens.operators import cohorts as co
from shoplens.operators import funnel as fu
from shoplens.sources import raw


def test_retention_rates_are_fractions(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        sf = f"{data_dir}/{folder}"
        rates = co.retention_table(raw.read_users(spark, sf), raw.read_orders(spark, sf))
        bad = rates.where((F.col("retention_rate") < 0) | (F.col("retention_rate") > 1)).count()
        assert bad == 0
        assert rates.where(F.col("users_active") > F.col("cohort_size")).count() == 0


def test_results_ignore_partitioning(spark, data_dir):
    sf = f"{data_dir}/odd"
    events = raw.read_events(spark, sf)
    users = raw.read_users(spark, sf)
    orders = raw.read_orders(spark, sf)
    a = fu.funnel_metrics(fu.funnel_sessions_from_events(events))
    b = fu.funnel_metrics(fu.funnel_sessions_from_events(events.repartition(17, "event_type")))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    r1 = co.retention_table(users, orders)
    r2 = co.retention_table(users.repartition(5), orders.repartition(11))
    assert r1.exceptAll(r2).count() == 0 and r2.exceptAll(r1).count() == 0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(0, 10**12)), min_size=1, max_size=300))
def test_count_ratios_round_half_up_exactly(spark, pairs):
    df = spark.createDataFrame(pairs, "a long, b long")
    got = df.select("a", "b", ratio("a", "b").alias("r"), pct("a", "b").alias("p")).collect()
    for row in got:
        if row.b == 0:
            assert row.r is None and row.p is None
            continue
        q = Fraction(row.a, row.b)
        assert row.r == int(q * 10000 + Fraction(1, 2)) / 10000
        assert row.p == int(q * 10000 + Fraction(1, 2)) / 100


def test_results_ignore_session_time_zone(spark, data_dir):
    from shoplens.plans import queries as q

    sf = f"{data_dir}/odd"
    names = ("user_sessions", "funnel_metrics", "retention_rates", "ab_test_detailed", "daily_active_users")
    before = {n: getattr(q, n)(spark, sf).collect() for n in names}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = {n: getattr(q, n)(spark, sf).collect() for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    for n in names:
        assert sorted(map(str, before[n])) == sorted(map(str, after[n])), n
