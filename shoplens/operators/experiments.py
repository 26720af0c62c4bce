"""A/B experiment reports and statistics on checkout sessions.

The analysis population ``P`` is every rebuilt session that reached checkout
and carries an arm.  Sessions are treated as the independent unit, although
arms are assigned per shopper; the reports state results under that
assumption.  Per arm, ``n`` is sessions, ``x`` purchases and ``p = x / n``;
suffix ``c`` is control and ``v`` variant.

All statistics are column expressions over one distributed aggregation of
``P`` to ``(nc, xc, nv, xv)``; nothing is collected to the driver.  Every
division is guarded, so an empty arm yields nulls instead of an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.rates import ratio
from shoplens.functions.stats import normal_two_sided_p
from shoplens.functions.timecols import longer_than, month_start, week_start
from shoplens.operators.sessions import session_hours, with_slice

CONTROL = "control"
VARIANT = "variant"
UNKNOWN = "unknown"
# Two-sided 95% critical value of the standard normal distribution.
Z_975 = 1.959963984540054


def _div(a, b):
    """a / b, null when b is 0 or null (never raises)."""
    return a / F.nullif(b, F.lit(0))


def ab_test_summary(funnel: DataFrame) -> DataFrame:
    """Sessions, checkouts, purchases and rates per (test, arm); a null test shows as 'unknown'.

    Only checkout and purchase events carry an arm, so the visit-based rates
    (checkouts or carts over all sessions) are usually 1.
    """
    grouped = (
        funnel.where(F.col("variant").isNotNull())
        .groupBy("ab_test_id", "variant")
        .agg(
            F.count(F.lit(1)).alias("total_sessions"),
            F.sum("has_checkout").cast("long").alias("sessions_with_checkout"),
            F.sum("has_purchase").cast("long").alias("sessions_with_purchase"),
            F.sum("has_add_to_cart").cast("long").alias("_carts"),
        )
    )
    return grouped.select(
        F.coalesce("ab_test_id", F.lit(UNKNOWN)).alias("ab_test_id"),
        "variant",
        "total_sessions",
        "sessions_with_checkout",
        "sessions_with_purchase",
        ratio("sessions_with_purchase", "total_sessions").alias("visit_to_purchase_rate"),
        ratio("sessions_with_purchase", "sessions_with_checkout").alias("checkout_to_purchase_rate"),
        ratio("sessions_with_checkout", "total_sessions").alias("visit_to_checkout_rate"),
        ratio("_carts", "total_sessions").alias("visit_to_cart_rate"),
    )


def ab_test_detailed(funnel: DataFrame) -> DataFrame:
    """Every session in a test arm with flags, times and day, week and month buckets."""
    day = F.to_date("session_start_ts")
    return funnel.where(F.col("variant").isNotNull()).select(
        "user_id",
        "session_id",
        "session_index",
        "ab_test_id",
        "variant",
        "has_visit",
        "has_product_view",
        "has_add_to_cart",
        "has_checkout",
        "has_purchase",
        "session_start_ts",
        "session_end_ts",
        "session_duration_minutes",
        "source",
        "device",
        day.alias("session_date"),
        week_start(day).alias("session_week"),
        month_start(day).alias("session_month"),
    )


def experiment_population(
    funnel: DataFrame, exposure: str = "has_checkout", outcome: str = "has_purchase", keep=()
) -> DataFrame:
    """P: sessions with the exposure flag set and an arm, whatever the test id, with the outcome.

    ``keep`` names further session columns to return.
    """
    return funnel.where((F.col(exposure) == 1) & F.col("variant").isNotNull()).select(
        "user_id", "session_index", "variant", F.col(outcome).cast("int").alias("has_purchase"), *keep
    )


def arms(pop: DataFrame, control: str = CONTROL, variant: str = VARIANT) -> DataFrame:
    """One row (nc, xc, nv, xv): sessions and purchases of the two named arms."""
    is_c = F.col("variant") == control
    is_v = F.col("variant") == variant
    return pop.agg(
        F.count_if(is_c).alias("nc"),
        F.coalesce(F.sum(F.when(is_c, F.col("has_purchase"))), F.lit(0)).cast("long").alias("xc"),
        F.count_if(is_v).alias("nv"),
        F.coalesce(F.sum(F.when(is_v, F.col("has_purchase"))), F.lit(0)).cast("long").alias("xv"),
    )


def _with_rates(a: DataFrame) -> DataFrame:
    return a.withColumns({"pc": _div(F.col("xc"), F.col("nc")), "pv": _div(F.col("xv"), F.col("nv"))})


def sample_balance(pop: DataFrame) -> DataFrame:
    """Arm sizes and shares with the largest/smallest size ratio and a verdict for two arms."""
    sizes = pop.groupBy("variant").agg(F.count(F.lit(1)).alias("n"))
    # One row per arm label: a single-partition window over it is tiny.
    everything = Window.partitionBy()
    with_totals = sizes.select(
        "variant",
        "n",
        F.sum("n").over(everything).alias("_total"),
        F.max("n").over(everything).alias("_max"),
        F.min("n").over(everything).alias("_min"),
        F.count(F.lit(1)).over(everything).alias("_arms"),
    )
    size_ratio = _div(F.col("_max").cast("double"), F.col("_min"))
    verdict = (
        F.when(F.col("_arms") != 2, F.lit(None).cast("string"))
        .when(size_ratio < 1.1, "balanced")
        .when(size_ratio < 1.2, "slightly imbalanced")
        .otherwise("imbalanced")
    )
    return with_totals.select(
        "variant",
        "n",
        _div(F.col("n").cast("double"), F.col("_total")).alias("share"),
        size_ratio.alias("size_ratio"),
        verdict.alias("verdict"),
    )


def conversion_by_variant(pop: DataFrame) -> DataFrame:
    """Per arm: sessions, purchases, rate (4 places) and its standard error from the rounded rate."""
    grouped = pop.groupBy("variant").agg(
        F.count(F.lit(1)).alias("sample_size"), F.sum("has_purchase").cast("long").alias("purchases")
    )
    rate = ratio("purchases", "sample_size")
    with_rate = grouped.select("variant", "sample_size", "purchases", rate.alias("conversion_rate"))
    se = F.sqrt(_div(F.col("conversion_rate") * (1 - F.col("conversion_rate")), F.col("sample_size")))
    return with_rate.select("*", se.alias("standard_error"))


def conversion_lift(pop: DataFrame) -> DataFrame:
    """Rounded arm rates, their absolute and relative difference and its direction."""
    a = arms(pop).select(ratio("xc", "nc").alias("control_rate"), ratio("xv", "nv").alias("variant_rate"))
    diff = F.col("variant_rate") - F.col("control_rate")
    with_diff = a.select("control_rate", "variant_rate", diff.alias("absolute_diff"))
    direction = (
        F.when(F.col("absolute_diff") > 0, "improvement")
        .when(F.col("absolute_diff") < 0, "decrease")
        .when(F.col("absolute_diff") == 0, "none")
    )
    return with_diff.select(
        "*", _div(F.col("absolute_diff") * 100.0, F.col("control_rate")).alias("relative_diff"), direction.alias("direction")
    )


def outcome_stats(pop: DataFrame) -> DataFrame:
    """Per arm: count, purchases and 4-place mean, median, std, variance, min, max and quartiles."""
    q = F.percentile("has_purchase", [0.5, 0.25, 0.75])
    grouped = pop.groupBy("variant").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("has_purchase").cast("long").alias("purchases"),
        F.stddev_samp("has_purchase").alias("_std"),
        F.var_samp("has_purchase").alias("_var"),
        F.min("has_purchase").alias("_min"),
        F.max("has_purchase").alias("_max"),
        q.alias("_q"),
    )
    return grouped.select(
        "variant",
        "count",
        "purchases",
        ratio("purchases", "count").alias("mean"),
        F.round(F.col("_q")[0], 4).alias("median"),
        F.round("_std", 4).alias("std"),
        F.round("_var", 4).alias("variance"),
        F.col("_min").cast("double").alias("min"),
        F.col("_max").cast("double").alias("max"),
        F.round(F.col("_q")[1], 4).alias("q1"),
        F.round(F.col("_q")[2], 4).alias("q3"),
    )


def variance_check(pop: DataFrame) -> DataFrame:
    """Sample and binomial outcome variance per arm, their ratio and an equal-variance flag."""
    is_c = F.col("variant") == CONTROL
    is_v = F.col("variant") == VARIANT
    a = pop.agg(
        F.var_samp(F.when(is_c, F.col("has_purchase"))).alias("control_var"),
        F.var_samp(F.when(is_v, F.col("has_purchase"))).alias("variant_var"),
        F.avg(F.when(is_c, F.col("has_purchase"))).alias("_pc"),
        F.avg(F.when(is_v, F.col("has_purchase"))).alias("_pv"),
    )
    bigger = F.greatest("control_var", "variant_var")
    smaller = F.least("control_var", "variant_var")
    vr = F.when(F.col("control_var").isNotNull() & F.col("variant_var").isNotNull(), _div(bigger, smaller))
    out = a.select(
        "control_var",
        "variant_var",
        (F.col("_pc") * (1 - F.col("_pc"))).alias("control_binomial_var"),
        (F.col("_pv") * (1 - F.col("_pv"))).alias("variant_binomial_var"),
        vr.alias("variance_ratio"),
    )
    return out.select("*", (F.col("variance_ratio") < 1.5).alias("equal_variance"))


def _ztest_columns(a: DataFrame, alpha: float) -> DataFrame:
    """Adds p_pooled, se_pooled, z_stat, p_value and is_significant to an arms row."""
    r = _with_rates(a)
    pooled = _div((F.col("xc") + F.col("xv")).cast("double"), F.col("nc") + F.col("nv"))
    r = r.withColumn("p_pooled", pooled)
    inv = _div(F.lit(1.0), F.col("nc")) + _div(F.lit(1.0), F.col("nv"))
    r = r.withColumn("se_pooled", F.sqrt(F.col("p_pooled") * (1 - F.col("p_pooled")) * inv))
    r = r.withColumn("z_stat", _div(F.col("pv") - F.col("pc"), F.col("se_pooled")))
    r = r.withColumn("p_value", normal_two_sided_p(F.col("z_stat")))
    return r.withColumn("is_significant", F.col("p_value") < alpha)


def two_proportion_ztest(pop: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Two-sided pooled z-test of the difference in conversion between the arms."""
    return _ztest_columns(arms(pop), alpha).select("p_pooled", "se_pooled", "z_stat", "p_value", "is_significant")


def _cohens_h(pc, pv):
    return (F.asin(F.sqrt(pv)) - F.asin(F.sqrt(pc))) * 2.0


def cohens_h(pop: DataFrame) -> DataFrame:
    """Cohen's h of the arm rates with its conventional size label."""
    h = _with_rates(arms(pop)).select(_cohens_h(F.col("pc"), F.col("pv")).alias("h"))
    size = F.abs("h")
    label = (
        F.when(size < 0.2, "negligible").when(size < 0.5, "small").when(size < 0.8, "medium").when(size.isNotNull(), "large")
    )
    return h.select("h", label.alias("interpretation"))


def difference_ci(pop: DataFrame, z_crit: float = Z_975) -> DataFrame:
    """Interval of pv - pc using the pooled standard error, with a verdict on zero."""
    r = _ztest_columns(arms(pop), 0.05)
    diff = F.col("pv") - F.col("pc")
    out = r.select(
        diff.alias("diff"),
        (diff - F.col("se_pooled") * z_crit).alias("ci_lower"),
        (diff + F.col("se_pooled") * z_crit).alias("ci_upper"),
    )
    verdict = (
        F.when(F.col("ci_lower") > 0, "above zero")
        .when(F.col("ci_upper") < 0, "below zero")
        .when(F.col("ci_lower").isNotNull(), "includes zero")
    )
    return out.select("*", verdict.alias("verdict"))


def practical_impact(pop: DataFrame) -> DataFrame:
    """Unrounded lift and extra purchases per 10,000, 100,000 and 1,000,000 checkouts."""
    r = _with_rates(arms(pop))
    lift = F.col("pv") - F.col("pc")
    return r.select(
        lift.alias("absolute_lift"),
        _div(lift * 100.0, F.col("pc")).alias("relative_lift_pct"),
        (F.col("pc") * 10000.0).alias("control_per_10k"),
        (F.col("pv") * 10000.0).alias("variant_per_10k"),
        (lift * 10000.0).alias("extra_per_10k"),
        (lift * 100000.0).alias("extra_per_100k"),
        (lift * 1000000.0).alias("extra_per_1m"),
    )


def class_balance(pop: DataFrame) -> DataFrame:
    """Counts and shares of purchase and non-purchase outcomes, with an imbalance label."""
    c = pop.agg(
        F.count_if(F.col("has_purchase") == 1).alias("purchased"),
        F.count_if(F.col("has_purchase") == 0).alias("not_purchased"),
        F.count(F.lit(1)).alias("_n"),
    )
    majority = F.greatest("purchased", "not_purchased").cast("double")
    minority = F.least("purchased", "not_purchased")
    out = c.select(
        "purchased",
        "not_purchased",
        _div(F.col("purchased").cast("double"), F.col("_n")).alias("purchased_share"),
        _div(F.col("not_purchased").cast("double"), F.col("_n")).alias("not_purchased_share"),
        _div(F.col("purchased").cast("double"), F.col("_n")).alias("purchase_rate"),
        _div(majority, minority).alias("imbalance_ratio"),
    )
    label = (
        F.when(F.col("imbalance_ratio") < 2, "balanced")
        .when(F.col("imbalance_ratio") < 5, "moderately imbalanced")
        .when(F.col("imbalance_ratio").isNotNull(), "highly imbalanced")
    )
    return out.select("*", label.alias("label"))


def class_balance_by_variant(pop: DataFrame) -> DataFrame:
    """Per arm: unrounded purchase rate and sessions with and without a purchase."""
    return pop.groupBy("variant").agg(
        F.avg("has_purchase").alias("purchase_rate"),
        F.count_if(F.col("has_purchase") == 1).alias("purchased"),
        F.count_if(F.col("has_purchase") == 0).alias("not_purchased"),
    )


def ab_test_report(pop: DataFrame, alpha: float = 0.05, z_crit: float = Z_975) -> DataFrame:
    """The whole checkout experiment in one row: counts, rates, z-test, effect size and interval."""
    r = _ztest_columns(arms(pop), alpha)
    diff = F.col("pv") - F.col("pc")
    return r.select(
        F.col("nc").alias("control_sessions"),
        F.col("xc").alias("control_purchases"),
        F.col("nv").alias("variant_sessions"),
        F.col("xv").alias("variant_purchases"),
        F.col("pc").alias("control_rate"),
        F.col("pv").alias("variant_rate"),
        diff.alias("absolute_diff"),
        "z_stat",
        "p_value",
        "is_significant",
        _cohens_h(F.col("pc"), F.col("pv")).alias("cohens_h"),
        (diff - F.col("se_pooled") * z_crit).alias("ci_lower"),
        (diff + F.col("se_pooled") * z_crit).alias("ci_upper"),
    )


def session_sales(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """``sessions`` with the ``orders`` their shoppers placed in them, the ``failed_orders`` among these and the paid ``revenue``.

    An order belongs to the session whose first and last event enclose it.  Orders meet sessions by
    (shopper, hour), so no order is compared with all sessions of its shopper.  ``revenue`` is null
    where nothing was paid.
    """
    sales = with_slice(orders).select(
        F.col("user_id").alias("_buyer"), F.col("_slice").alias("_hour"), F.col("ts").alias("_ts"), "price", "payment_status"
    )
    placed = (
        (F.col("user_id") == F.col("_buyer"))
        & (F.col("_slice") == F.col("_hour"))
        & F.col("_ts").between(F.col("session_start_ts"), F.col("session_end_ts"))
    )
    paid = F.when(F.col("payment_status") == "success", F.col("price").cast("decimal(38,6)"))
    return session_hours(sessions).join(sales, placed, "left").groupBy(*sessions.columns).agg(
        F.count("_ts").alias("orders"),
        F.count_if(F.col("payment_status") == "failed").alias("failed_orders"),
        F.sum(paid).alias("revenue"),
    )


def experiment_scorecard(funnel: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Revenue, order value and payment failures per arm, overall and by device, source and country.

    Sessions are folded into one row per combination of device, source, country and arm, and every
    dimension is a sum over those few rows; so each adds up to the ``all`` rows.
    """
    details = ("device", "source", "session_start_ts", "session_end_ts")
    sessions = session_sales(experiment_population(funnel, keep=details), orders)
    totals = ("sessions", "purchases", "orders", "failed_orders", "revenue")
    per_shopper = sessions.groupBy("user_id", "variant", "device", "source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("has_purchase").alias("purchases"),
        *[F.sum(c).alias(c) for c in totals[2:]],
    )
    located = per_shopper.join(users.select("user_id", "country"), "user_id", "left")
    cells = located.groupBy("variant", "device", "source", "country").agg(*[F.sum(c).alias(c) for c in totals])
    segments = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("all").alias("segment")),
        *[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("segment")) for d in ("device", "source", "country")],
    )
    rows = cells.select("variant", *totals, F.inline(segments))
    card = rows.groupBy("dimension", "segment", "variant").agg(
        *[F.sum(c).cast("long").alias(c) for c in totals[:4]],
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )
    return card.select(
        "dimension",
        "segment",
        "variant",
        "sessions",
        "purchases",
        _div(F.col("purchases"), F.col("sessions")).alias("conversion_rate"),
        "orders",
        "failed_orders",
        "revenue",
        _div(F.col("revenue"), F.col("sessions")).alias("revenue_per_session"),
        _div(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
        _div(F.col("failed_orders"), F.col("orders")).alias("failure_rate"),
    )


def monitor_rollout(funnel: DataFrame, orders: DataFrame, least_days: int = 2, failure_factor: tuple = (3, 2)) -> DataFrame:
    """A launched variant day by day against the control arm of the same test, with alarms.

    The baselines are the conversion and payment failure rates of all control sessions of the test.
    ``days_below`` counts the calendar days in a row, up to this one, on which the variant converted
    below its baseline; from ``least_days`` on that is an alarm.  So is a failure rate over
    ``failure_factor`` (a fraction) times its baseline.  Rates are compared as exact fractions, and a
    missing rate or baseline raises no alarm.  After the first aggregation there is one row per test, arm and day.
    """
    details = ("ab_test_id", "session_start_ts", "session_end_ts")
    tested = experiment_population(funnel, keep=details).where(F.col("ab_test_id").isNotNull())
    daily = session_sales(tested, orders).groupBy("ab_test_id", "variant", F.to_date("session_start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("has_purchase").alias("purchases"),
        *[F.sum(c).alias(c) for c in ("orders", "failed_orders", "revenue")],
    )
    counts = ("sessions", "purchases", "orders", "failed_orders")
    control = daily.where(F.col("variant") == CONTROL).groupBy("ab_test_id").agg(*[F.sum(c).alias(f"base_{c}") for c in counts])
    days = daily.where(F.col("variant") == VARIANT).join(control, "ab_test_id", "left")
    below = F.col("purchases") * F.col("base_sessions") < F.col("base_purchases") * F.col("sessions")
    times, per = failure_factor
    failing = (F.col("orders") > 0) & (F.col("base_orders") > 0) & (
        F.col("failed_orders") * F.col("base_orders") * per > F.col("base_failed_orders") * F.col("orders") * times
    )
    days = days.withColumn("_below", F.coalesce(below, F.lit(False)))
    # Days in a row share the day before their first one.
    rank = F.row_number().over(Window.partitionBy("ab_test_id", "_below").orderBy("day"))
    in_a_row = F.row_number().over(Window.partitionBy("ab_test_id", "_below", "_since").orderBy("day"))
    days = days.withColumn("_since", F.date_sub("day", rank)).withColumn(
        "days_below", F.when(F.col("_below"), in_a_row).otherwise(0).cast("long")
    )
    return days.select(
        "ab_test_id",
        "day",
        "sessions",
        _div(F.col("purchases"), F.col("sessions")).alias("conversion_rate"),
        (F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)) / F.col("sessions")).alias("revenue_per_session"),
        _div(F.col("failed_orders"), F.col("orders")).alias("failure_rate"),
        "days_below",
        (F.col("days_below") >= least_days).alias("conversion_alarm"),
        F.coalesce(failing, F.lit(False)).alias("failure_alarm"),
    )


# Each metric is the ratio of two sums over an arm's shoppers.
SHOPPER_METRICS = {
    "conversion": ("purchases", "sessions"),
    "revenue_per_session": ("revenue", "sessions"),
    "avg_order_value": ("revenue", "orders"),
}


def experiment_metric_tests(funnel: DataFrame, orders: DataFrame, z_crit: float = round(Z_975, 9)) -> DataFrame:
    """Conversion, revenue per checkout and order value of the two arms, with shoppers as independent units.

    Arms are assigned per shopper, so a shopper's sessions are not independent.  Each metric is a ratio of
    sums over shoppers, and its variance follows from how far each shopper departs from the arm's ratio
    (the delta method).  A shopper seen in both arms is a unit of each.  All three metrics are always
    listed; a figure that would divide by zero is null.
    """
    pop = experiment_population(funnel, keep=("session_start_ts", "session_end_ts"))
    sessions = session_sales(pop.where(F.col("variant").isin(CONTROL, VARIANT)), orders)
    units = sessions.groupBy("user_id", "variant").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("has_purchase").alias("purchases"),
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
    )
    ratios = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(y).cast("double").alias("y"), F.col(x).cast("double").alias("x"))
        for m, (y, x) in SHOPPER_METRICS.items()
    ])
    rows = units.select("variant", F.inline(ratios))
    arm = ["metric", "variant"]
    values = rows.groupBy(*arm).agg(F.count(F.lit(1)).alias("k"), F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"))
    values = values.withColumn("value", _div(F.col("sum_y"), F.col("sum_x")))
    # Two arms and three metrics: six rows at most.
    spread = rows.join(F.broadcast(values), arm).groupBy(*arm, "k", "sum_x", "value").agg(
        F.sum(F.pow(F.col("y") - F.col("value") * F.col("x"), 2)).alias("squares")
    )
    variance = _div(F.col("k"), F.col("k") - 1) * _div(F.col("squares"), F.pow("sum_x", F.lit(2)))

    def of(name: str, column):
        return F.max(F.when(F.col("variant") == name, column))

    names = funnel.sparkSession.createDataFrame([(m,) for m in SHOPPER_METRICS], "metric string")
    both = names.join(spread, "metric", "left").groupBy("metric").agg(
        *[F.coalesce(of(a, F.col("k")), F.lit(0)).alias(f"{a}_shoppers") for a in (CONTROL, VARIANT)],
        *[of(a, F.col("value")).alias(f"{a}_value") for a in (CONTROL, VARIANT)],
        F.sqrt(of(CONTROL, variance) + of(VARIANT, variance)).alias("standard_error"),
    )
    both = both.withColumn("difference", F.col("variant_value") - F.col("control_value"))
    margin = F.col("standard_error") * z_crit
    return both.select(
        "metric", "control_shoppers", "variant_shoppers", "control_value", "variant_value", "difference", "standard_error",
        (F.col("difference") - margin).alias("ci_lower"),
        (F.col("difference") + margin).alias("ci_upper"),
        (F.abs("difference") > margin).alias("is_significant"),
    )


# Standard normal quantiles for two-sided alpha 0.05 and power 0.8.
Z_POWER_80 = 0.8416212335729143
RETURN_DAYS = 7
DETECTABLE_LIFTS = [0.005, 0.01, 0.02, 0.03, 0.05]


def sample_size_estimate(pop: DataFrame, lifts=DETECTABLE_LIFTS, z_alpha: float = Z_975, z_power: float = Z_POWER_80) -> DataFrame:
    """Sessions per arm needed to detect each absolute lift over the control rate.

    Uses the pooled-variance formula for two proportions:
    ``n = (z_a sqrt(2 p(1-p)) + z_b sqrt(p1(1-p1) + p2(1-p2)))^2 / lift^2`` with
    ``p1`` the observed control rate, ``p2 = p1 + lift`` and ``p`` their mean.
    Lifts that would push the rate above 1 give null.  The current arm sizes
    are reported next to the need.
    """
    a = _with_rates(arms(pop))
    grid = a.select(
        "nc", "nv", "pc", F.explode(F.array(*[F.lit(float(x)) for x in lifts])).alias("detectable_lift")
    )
    p1, d = F.col("pc"), F.col("detectable_lift")
    p2 = p1 + d
    pbar = (p1 + p2) / 2
    need = F.pow(
        F.sqrt(pbar * (1 - pbar) * 2) * z_alpha + F.sqrt(p1 * (1 - p1) + p2 * (1 - p2)) * z_power, 2
    ) / F.pow(d, 2)
    per_arm = F.when(p2 <= 1, F.ceil(need)).cast("long")
    return grid.select(
        F.col("pc").alias("baseline_rate"),
        "detectable_lift",
        per_arm.alias("sessions_per_arm"),
        F.least("nc", "nv").alias("smallest_arm_sessions"),
        (F.least("nc", "nv") >= per_arm).alias("enough_sessions"),
    )


def checkout_outcomes(funnel: DataFrame, return_days: int = RETURN_DAYS) -> DataFrame:
    """Tagged checkout sessions with three different outcomes, each 0 or 1.

    ``purchase``: the session bought.  ``repeated_checkout``: it had to check out more than once.
    ``return_visit``: the shopper's next session began within ``return_days`` of its end; null where the
    data end before that time is over.  Sessions are numbered per shopper, so the next one is an equi-join.
    """
    tagged = funnel.where(F.col("variant").isNotNull() & F.col("ab_test_id").isNotNull() & (F.col("has_checkout") == 1))
    following = funnel.select("user_id", (F.col("session_index") - 1).alias("session_index"), F.col("session_start_ts").alias("_next"))
    last = funnel.agg(F.max("session_end_ts")).scalar()
    minutes = return_days * 24 * 60
    back = F.col("_next").isNotNull() & ~longer_than(F.col("session_end_ts"), F.col("_next"), minutes)
    judged = longer_than(F.col("session_end_ts"), last, minutes)
    return tagged.join(following, ["user_id", "session_index"], "left").select(
        "ab_test_id",
        "variant",
        F.col("has_purchase").alias("purchase"),
        (F.col("checkout_count") > 1).cast("int").alias("repeated_checkout"),
        F.when(judged, back.cast("int")).alias("return_visit"),
    )


def _metric_tests(funnel: DataFrame) -> DataFrame:
    """Per (test, metric): arm counts and the pooled z-test p-value."""
    metrics = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("outcome")) for m in ("purchase", "repeated_checkout", "return_visit")
    ])
    outcomes = checkout_outcomes(funnel).select("ab_test_id", "variant", F.explode(metrics).alias("_m"))
    long = outcomes.where(F.col("_m.outcome").isNotNull())
    is_c, is_v = F.col("variant") == CONTROL, F.col("variant") == VARIANT
    counts = long.groupBy("ab_test_id", F.col("_m.metric").alias("metric")).agg(
        F.count_if(is_c).alias("nc"),
        F.coalesce(F.sum(F.when(is_c, F.col("_m.outcome"))), F.lit(0)).cast("long").alias("xc"),
        F.count_if(is_v).alias("nv"),
        F.coalesce(F.sum(F.when(is_v, F.col("_m.outcome"))), F.lit(0)).cast("long").alias("xv"),
    )
    return _ztest_columns(counts, 0.05)


def multiple_test_correction(funnel: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Adjusted p-values over every (test, metric) hypothesis of the tagged sessions.

    Metrics: the three of :func:`checkout_outcomes`, all measured from the checkout
    on, where the arms begin to differ; each is a pooled two-proportion z-test between
    the arms of one test.  Adjustments over the m hypotheses with a p-value: Bonferroni
    ``min(1, m p)``, Holm step-down and Benjamini-Hochberg step-up, each made
    monotone as the procedures require.  The family has one row per test and
    metric, so the single-partition windows here are small.
    """
    t = _metric_tests(funnel).where(F.col("p_value").isNotNull())
    asc = Window.orderBy(F.asc("p_value"), F.asc("ab_test_id"), F.asc("metric"))
    desc = Window.orderBy(F.desc("p_value"), F.desc("ab_test_id"), F.desc("metric"))
    everything = Window.partitionBy()
    ranked = t.select(
        "ab_test_id", "metric", "nc", "xc", "nv", "xv", "pc", "pv", "z_stat", "p_value",
        F.row_number().over(asc).alias("rank"),
        F.count(F.lit(1)).over(everything).alias("m"),
    )
    holm_raw = F.least(F.lit(1.0), (F.col("m") - F.col("rank") + 1) * F.col("p_value"))
    bh_raw = F.least(F.lit(1.0), F.col("m") * F.col("p_value") / F.col("rank"))
    adjusted = ranked.select(
        "*",
        F.least(F.lit(1.0), F.col("m") * F.col("p_value")).alias("bonferroni_p"),
        holm_raw.alias("_holm"),
        bh_raw.alias("_bh"),
    )
    adjusted = adjusted.select(
        "*",
        F.max("_holm").over(asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("holm_p"),
        F.min("_bh").over(desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("bh_p"),
    )
    return adjusted.select(
        "ab_test_id",
        "metric",
        F.col("nc").alias("control_n"),
        F.col("xc").alias("control_successes"),
        F.col("nv").alias("variant_n"),
        F.col("xv").alias("variant_successes"),
        "z_stat",
        "p_value",
        "bonferroni_p",
        "holm_p",
        "bh_p",
        (F.col("holm_p") < alpha).alias("significant_holm"),
        (F.col("bh_p") < alpha).alias("significant_bh"),
    )
