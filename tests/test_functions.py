"""Exact rounding and the normal tail."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shoplens.functions import normal_cdf, normal_two_sided_p, pct, ratio


def test_ratio_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(57, 800), (1, 0), (1, 3), (2, 3), (0, 5), (5, 4)], "a long, b long")
    got = [(r.r, r.p) for r in df.select(ratio("a", "b").alias("r"), pct("a", "b").alias("p")).collect()]
    assert got == [(0.0713, 7.13), (None, None), (0.3333, 33.33), (0.6667, 66.67), (0.0, 0.0), (1.25, 125.0)]


def test_two_sided_p_value_accuracy(spark):
    zs = [i / 20 for i in range(0, 800)] + [-1.96, -30.0, 40.0]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    rows = df.select("z", normal_two_sided_p(F.col("z")).alias("p"), normal_cdf(F.col("z")).alias("c")).collect()
    for r in rows:
        exact = math.erfc(abs(r.z) / math.sqrt(2))
        assert abs(r.p - exact) < 1e-12
        if exact > 1e-300:
            assert r.p == pytest.approx(exact, rel=1e-10)
        assert r.c == pytest.approx(0.5 * math.erfc(-r.z / math.sqrt(2)), abs=1e-12)


def test_time_arithmetic_ignores_daylight_saving(spark):
    import datetime as dt

    from shoplens.functions import epoch_micros, hour_label, minutes_between

    rows = [(dt.datetime(2024, 3, 10, 1, 50), dt.datetime(2024, 3, 10, 2, 20, 0, 500)),
            (dt.datetime(2024, 11, 3, 1, 10), dt.datetime(2024, 11, 3, 1, 55))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/New_York", "Australia/Lord_Howe"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            got = df.select(
                minutes_between("a", "b").alias("m"), hour_label("b").alias("h"), epoch_micros("a").alias("e")
            ).collect()
            assert got[0].m == pytest.approx(30.0 + 500 / 60_000_000) and got[0].h == "2024-03-10 02:00:00"
            assert got[1].m == 45.0 and got[1].h == "2024-11-03 01:00:00"
            assert got[0].e == int((dt.datetime(2024, 3, 10, 1, 50) - dt.datetime(1970, 1, 1)).total_seconds()) * 10**6
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
