"""Experiment statistics on the published two-arm checkout counts, and edge cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shoplens.operators import bootstrap as bs
from shoplens.operators import experiments as ex

# Published summary of the checkout experiment: (arm, sessions, purchases).
ARMS = [("control", 23481, 20025), ("variant", 23522, 21555)]


def population(spark, arms=ARMS):
    parts = []
    for arm, n, x in arms:
        parts.append(
            spark.range(n).select(
                F.col("id").alias("user_id"),
                F.lit(1).cast("long").alias("session_index"),
                F.lit(arm).alias("variant"),
                F.when(F.col("id") < x, 1).otherwise(0).alias("has_purchase"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@pytest.fixture(scope="module")
def pop(spark):
    return population(spark).cache()


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_sample_balance(pop):
    rows = {r.variant: r for r in ex.sample_balance(pop).collect()}
    assert rows["control"].n == 23481
    assert rows["variant"].size_ratio == pytest.approx(1.001746, abs=1e-6)
    assert rows["variant"].verdict == "balanced"


def test_conversion_lift_uses_rounded_rates(pop):
    r = one(ex.conversion_lift(pop))
    assert (r.control_rate, r.variant_rate) == (0.8528, 0.9164)
    assert r.absolute_diff == pytest.approx(0.0636, abs=1e-12)
    assert r.relative_diff == pytest.approx(7.4578, abs=1e-4)
    assert r.direction == "improvement"


def test_variance_check(pop):
    r = one(ex.variance_check(pop))
    assert r.variance_ratio == pytest.approx(1.637982, abs=1e-6)
    assert r.equal_variance is False


def test_ztest(pop):
    r = one(ex.two_proportion_ztest(pop))
    assert r.p_pooled == pytest.approx(0.884624, abs=1e-6)
    assert r.se_pooled == pytest.approx(0.00294716, abs=1e-8)
    assert r.z_stat == pytest.approx(21.566175, abs=1e-5)
    assert r.p_value < 1e-6 and r.p_value >= 0 and r.is_significant is True
    assert r.p_value == pytest.approx(math.erfc(r.z_stat / math.sqrt(2)), rel=1e-9)


def test_cohens_h_and_interval(pop):
    h = one(ex.cohens_h(pop))
    assert h.h == pytest.approx(0.200743, abs=1e-6) and h.interpretation == "small"
    ci = one(ex.difference_ci(pop))
    assert ci.diff == pytest.approx(0.063559, abs=1e-6)
    assert (ci.ci_lower, ci.ci_upper) == (pytest.approx(0.057783, abs=1e-6), pytest.approx(0.069335, abs=1e-6))
    assert ci.verdict == "above zero"


def test_practical_impact_and_class_balance(pop):
    r = one(ex.practical_impact(pop))
    assert r.relative_lift_pct == pytest.approx(7.4528, abs=1e-4)
    assert r.extra_per_10k == pytest.approx(635.59, abs=0.01)
    c = one(ex.class_balance(pop))
    assert c.imbalance_ratio == pytest.approx(7.667343, abs=1e-6) and c.label == "highly imbalanced"


def test_swapping_arms_negates_z_and_h(spark):
    swapped = population(spark, [("control", 23522, 21555), ("variant", 23481, 20025)])
    z = one(ex.two_proportion_ztest(swapped)).z_stat
    assert z == pytest.approx(-21.566175, abs=1e-5)
    assert one(ex.cohens_h(swapped)).h == pytest.approx(-0.200743, abs=1e-6)


def test_empty_arm_and_constant_outcome_give_nulls(spark):
    empty = population(spark, [("control", 10, 3)])
    r = one(ex.two_proportion_ztest(empty))
    assert r.z_stat is None and r.p_value is None and r.is_significant is None
    same = population(spark, [("control", 10, 10), ("variant", 10, 10)])
    r = one(ex.two_proportion_ztest(same))
    assert r.z_stat is None and r.p_value is None
    assert one(ex.cohens_h(empty)).h is None
    assert one(ex.class_balance(same)).imbalance_ratio is None


def test_bootstrap_matches_interval_and_is_deterministic(spark, pop):
    uplifts = bs.bootstrap_uplift(pop).cache()
    assert uplifts.count() == 10000
    s = one(bs.bootstrap_summary(uplifts))
    assert s.ci_lower == pytest.approx(0.057783, abs=5e-4)
    assert s.ci_upper == pytest.approx(0.069335, abs=5e-4)
    assert s.std == pytest.approx(0.0029, abs=3e-4)
    assert s.prob_positive == 1.0
    assert one(bs.risk_level(bs.bootstrap_summary(uplifts))).risk_level == "LOW"
    again = bs.bootstrap_uplift(pop.repartition(7))
    assert uplifts.exceptAll(again).count() == 0
    hist = bs.uplift_histogram(uplifts).collect()
    assert len(hist) == 50 and sum(r.frequency for r in hist) == 10000


def test_bootstrap_small_arms_within_allowed_error(spark):
    small = population(spark, [("control", 40, 12), ("variant", 50, 30)])
    s = one(bs.bootstrap_summary(bs.bootstrap_uplift(small)))
    pc, pv = 12 / 40, 30 / 50
    sd = math.sqrt(pc * (1 - pc) / 40 + pv * (1 - pv) / 50)
    assert abs(s.mean - (pv - pc)) < 0.05 * sd
    assert abs(s.std - sd) < 0.05 * sd


def test_risk_levels(spark):
    df = spark.createDataFrame([(0.001, 0.1), (0.0, 0.1), (-0.01, 0.1)], "ci_lower double, ci_upper double")
    assert [r.risk_level for r in bs.risk_level(df).collect()] == ["LOW", "MEDIUM", "HIGH"]


def test_histogram_of_equal_values(spark):
    df = spark.range(10).select(F.lit(0.25).alias("uplift"))
    hist = bs.uplift_histogram(df).orderBy("bin").collect()
    assert hist[0].lower == pytest.approx(-0.25) and hist[-1].upper == pytest.approx(0.75)
    assert sum(r.frequency for r in hist) == 10


def test_ab_summary_reproduces_published_counts(spark):
    """Session rows built from the published arm counts give back those counts and rates."""
    rows = []
    for arm, n, x in ARMS:
        rows.append(
            spark.range(n).select(
                F.lit("checkout_flow_v2").alias("ab_test_id"),
                F.lit(arm).alias("variant"),
                F.lit(1).alias("has_add_to_cart"),
                F.lit(1).alias("has_checkout"),
                F.when(F.col("id") < x, 1).otherwise(0).alias("has_purchase"),
            )
        )
    funnel = rows[0].unionByName(rows[1])
    got = {r.variant: r for r in ex.ab_test_summary(funnel).collect()}
    c, v = got["control"], got["variant"]
    assert (c.total_sessions, c.sessions_with_checkout, c.sessions_with_purchase) == (23481, 23481, 20025)
    assert (v.total_sessions, v.sessions_with_checkout, v.sessions_with_purchase) == (23522, 23522, 21555)
    assert (c.checkout_to_purchase_rate, v.checkout_to_purchase_rate) == (0.8528, 0.9164)
    assert (c.visit_to_checkout_rate, c.visit_to_cart_rate, c.visit_to_purchase_rate) == (1.0, 1.0, 0.8528)


def test_outcomes_after_a_checkout(spark):
    # Made-up sessions: shopper, number, start and end, checkouts, purchase, arm.
    rows = [
        (1, 1, "2024-01-01 10:00:00", "2024-01-01 11:00:00", 2, 0, "control"),
        (1, 2, "2024-01-08 11:00:00", "2024-01-08 11:10:00", 1, 1, "variant"),   # exactly a week later
        (1, 3, "2024-01-15 11:10:00.000001", "2024-01-15 12:00:00", 0, 0, None),  # a microsecond too late
        (2, 1, "2024-01-20 10:00:00", "2024-01-20 10:00:00", 1, 1, "control"),   # both are too close to the end to tell
        (3, 1, "2024-01-21 10:00:00", "2024-01-21 10:00:00", 1, 0, "variant"),
        (3, 2, "2024-01-22 10:00:00", "2024-01-22 10:00:00", 0, 0, None),
    ]
    funnel = spark.createDataFrame(
        [(u, i, dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b), c, int(c > 0), p, "t" if v else None, v) for u, i, a, b, c, p, v in rows],
        "user_id long, session_index long, session_start_ts timestamp_ntz, session_end_ts timestamp_ntz, checkout_count long, "
        "has_checkout int, has_purchase int, ab_test_id string, variant string",
    )
    got = sorted((r.variant, r.purchase, r.repeated_checkout, r.return_visit) for r in ex.checkout_outcomes(funnel).collect() if r.return_visit is not None)
    assert got == [("control", 0, 1, 1), ("variant", 1, 0, 0)]
    assert ex.checkout_outcomes(funnel).where("return_visit IS NULL").count() == 2
