"""Signup cohorts and purchase retention.

Shoppers join the cohort of their signup week (Monday-based calendar weeks;
calendar months as an alternative grain).  A shopper is active in a period
when it has a successful order then; periods count whole calendar periods
from the cohort, so an order before signup in the signup week is period 0 and
earlier periods are dropped.  The retention table ``R`` is sparse: a period
without buyers has no row, and averages skip it.

Sizes.  Per-shopper activity is reduced map-side to distinct (shopper, period)
pairs before any join.  The cohort table has one row per calendar period of
the signup span, so it is bounded by the calendar, not by the data, and the
reports over ``R`` (cohorts x periods) are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.rates import ratio, round_scaled_mean
from shoplens.functions.timecols import month_start, week_start

SUCCESS = "success"


def _bucket(col, grain: str):
    if grain == "week":
        return week_start(col)
    if grain == "month":
        return month_start(col)
    raise ValueError(f"unknown cohort grain: {grain}")


def _periods_between(start, end, grain: str):
    if grain == "week":
        return F.floor(F.datediff(end, start) / 7).cast("int")
    return ((F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))).cast("int")


def cohort_users(users: DataFrame, grain: str = "week") -> DataFrame:
    """Every shopper, buyer or not, with the start of its signup period."""
    return users.select("user_id", _bucket(F.col("signup_date"), grain).alias(f"cohort_{grain}"))


def cohort_activity(orders: DataFrame, grain: str = "week") -> DataFrame:
    """Distinct (user_id, period) pairs with a successful order (exact status text)."""
    return (
        orders.where(F.col("payment_status") == SUCCESS)
        .select("user_id", _bucket(F.to_date("ts"), grain).alias(f"activity_{grain}"))
        .distinct()
    )


def cohort_sizes(cohorts: DataFrame, grain: str = "week", by=()) -> DataFrame:
    """Shoppers per cohort (``by`` adds grouping columns, e.g. a channel).

    Shopper ids are unique in the users table, so a row count is the number
    of distinct shoppers.
    """
    return cohorts.groupBy(*by, f"cohort_{grain}").agg(F.count(F.lit(1)).alias("cohort_size"))


def cohort_retention(cohorts: DataFrame, activity: DataFrame, grain: str = "week", by=()) -> DataFrame:
    """Active shoppers per cohort and non-negative period index.

    Activity holds distinct (shopper, period) pairs and each shopper has one
    cohort, so counting joined rows counts distinct shoppers without a
    second aggregation level.
    """
    joined = cohorts.join(activity, on="user_id", how="inner")
    indexed = joined.select(
        *by,
        f"cohort_{grain}",
        "user_id",
        _periods_between(F.col(f"cohort_{grain}"), F.col(f"activity_{grain}"), grain).alias("cohort_index"),
    ).where(F.col("cohort_index") >= 0)
    return indexed.groupBy(*by, f"cohort_{grain}", "cohort_index").agg(
        F.count(F.lit(1)).alias("users_active")
    )


def cohort_retention_rates(retention: DataFrame, sizes: DataFrame, grain: str = "week", by=()) -> DataFrame:
    """R: retention rows with cohort size and rate (half up, 4 places).

    ``sizes`` has one row per cohort (calendar-bounded), so it is broadcast.
    """
    joined = retention.join(F.broadcast(sizes), on=[*by, f"cohort_{grain}"], how="inner")
    return joined.select(
        *by,
        f"cohort_{grain}",
        "cohort_index",
        F.col("users_active").cast("long").alias("users_active"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        ratio("users_active", "cohort_size").alias("retention_rate"),
    )


def retention_table(users: DataFrame, orders: DataFrame, grain: str = "week") -> DataFrame:
    """R from typed users and orders: cohorts, activity, retention and rates in one plan."""
    cohorts = cohort_users(users, grain)
    retention = cohort_retention(cohorts, cohort_activity(orders, grain), grain)
    return cohort_retention_rates(retention, cohort_sizes(cohorts, grain), grain)


def acquisition_channel(events: DataFrame) -> DataFrame:
    """Each shopper's channel: the source of its earliest event (by ts, then event_id).

    A grouped ``min_by`` aggregates map-side, so a crawler's many events
    collapse to one partial row per task before the shuffle.
    """
    return events.groupBy("user_id").agg(
        F.min_by("source", F.struct("ts", "event_id")).alias("channel")
    )


def retention_by_channel(users: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """Weekly retention with cohorts split by acquisition channel (null channel is a group)."""
    cohorts = users.join(acquisition_channel(events), on="user_id", how="left").select(
        "user_id", "channel", week_start("signup_date").alias("cohort_week")
    )
    retention = cohort_retention(cohorts, cohort_activity(orders), "week", by=("channel",))
    sizes = cohort_sizes(cohorts, "week", by=("channel",))
    cond = [retention["channel"].eqNullSafe(sizes["channel"]), retention["cohort_week"] == sizes["cohort_week"]]
    joined = retention.join(sizes, on=cond)
    return joined.select(
        retention["channel"],
        retention["cohort_week"],
        "cohort_index",
        F.col("users_active").cast("long").alias("users_active"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        ratio("users_active", "cohort_size").alias("retention_rate"),
    )


def retention_matrix(rates: DataFrame) -> DataFrame:
    """Cohort x period pivot of the retention rate; missing cells stay null.

    Every period in ``rates`` gets a column, in numeric order. Periods are weeks or months of the
    calendar, so their list stays short at any data size.
    """
    periods = sorted(r[0] for r in rates.select("cohort_index").where("cohort_index is not null").distinct().collect())
    wide = rates.groupBy("cohort_week").pivot("cohort_index", periods).agg(F.avg("retention_rate")) if periods else rates.select("cohort_week").distinct()
    return wide.select("cohort_week", *[F.col(str(p)).alias(f"period_{p}") for p in periods])


def _rate_units(col="retention_rate"):
    """A 4-place rate as an exact integer count of ten-thousandths."""
    return F.round(F.col(col) * 10000).cast("long")


def cohort_size_stats(rates: DataFrame) -> DataFrame:
    """Statistics of cohort size over the cohorts present in R."""
    sizes = rates.select("cohort_week", "cohort_size").distinct()
    q = F.percentile("cohort_size", [0.25, 0.5, 0.75])
    stats = sizes.agg(
        F.count(F.lit(1)).alias("cohort_count"),
        F.avg("cohort_size").alias("mean_size"),
        F.stddev_samp("cohort_size").alias("std_size"),
        F.min("cohort_size").alias("min_size"),
        q.alias("_q"),
        F.max("cohort_size").alias("max_size"),
        F.sum("cohort_size").alias("total_size"),
    )
    return stats.select(
        "cohort_count",
        "mean_size",
        "std_size",
        F.col("min_size").cast("long").alias("min_size"),
        F.col("_q")[0].alias("q1_size"),
        F.col("_q")[1].alias("median_size"),
        F.col("_q")[2].alias("q3_size"),
        F.col("max_size").cast("long").alias("max_size"),
        F.col("total_size").cast("long").alias("total_size"),
    )


def retention_rate_stats(rates: DataFrame) -> DataFrame:
    """Statistics of all retention rates, highest period and number of periods."""
    q = F.percentile("retention_rate", [0.25, 0.5, 0.75])
    stats = rates.agg(
        F.count(F.lit(1)).alias("rate_count"),
        F.avg("retention_rate").alias("mean_rate"),
        F.stddev_samp("retention_rate").alias("std_rate"),
        F.min("retention_rate").alias("min_rate"),
        q.alias("_q"),
        F.max("retention_rate").alias("max_rate"),
        F.max("cohort_index").alias("max_cohort_index"),
        F.count_distinct("cohort_index").alias("distinct_periods"),
    )
    return stats.select(
        "rate_count",
        "mean_rate",
        "std_rate",
        "min_rate",
        F.col("_q")[0].alias("q1_rate"),
        F.col("_q")[1].alias("median_rate"),
        F.col("_q")[2].alias("q3_rate"),
        "max_rate",
        "max_cohort_index",
        "distinct_periods",
    )


def retention_by_period(rates: DataFrame) -> DataFrame:
    """Per period: mean, median, sample std, min and max of the rate across cohorts (4 places).

    Rates carry 4 decimals, so the mean and median are computed on integer
    ten-thousandths and rounded half up without floating ties.
    """
    per = rates.groupBy("cohort_index").agg(
        F.sum(_rate_units()).alias("_units"),
        F.count(F.lit(1)).alias("_n"),
        F.median(_rate_units()).alias("_median_units"),
        F.stddev_samp("retention_rate").alias("_std"),
        F.min("retention_rate").alias("min"),
        F.max("retention_rate").alias("max"),
    )
    return per.select(
        "cohort_index",
        round_scaled_mean("_units", "_n").alias("mean"),
        (F.floor(F.col("_median_units") + 0.5) / 10000.0).alias("median"),
        F.round("_std", 4).alias("std"),
        "min",
        "max",
    )


def _cohort_positions(rates: DataFrame) -> DataFrame:
    """Distinct cohorts with 0-based position and count (one row per cohort week)."""
    order = Window.orderBy("cohort_week")
    return (
        rates.select("cohort_week")
        .distinct()
        .select(
            "cohort_week",
            (F.row_number().over(order) - 1).alias("pos"),
            F.count(F.lit(1)).over(Window.partitionBy()).alias("n"),
        )
    )


def representative_curves(rates: DataFrame) -> DataFrame:
    """Curves of the cohorts at positions 0, n/4, n/2, 3n/4 and n-1 (a cohort may repeat)."""
    n = F.col("n")
    pick_positions = [F.lit(0), F.floor(n / 4), F.floor(n / 2), F.floor(n * 3 / 4), n - 1]
    picks = F.array(*[F.struct(F.lit(i + 1).alias("pick"), p.cast("long").alias("at")) for i, p in enumerate(pick_positions)])
    chosen = _cohort_positions(rates).select(
        "cohort_week", F.explode(F.filter(picks, lambda s: s["at"] == F.col("pos"))).alias("_p")
    ).select("cohort_week", F.col("_p.pick").cast("int").alias("pick"))
    return rates.join(F.broadcast(chosen), on="cohort_week").select(
        "pick", "cohort_week", "cohort_index", "retention_rate"
    )


def early_vs_late(rates: DataFrame) -> DataFrame:
    """Mean rate per period for the earlier floor(n/2) cohorts against the rest."""
    halves = _cohort_positions(rates).select(
        "cohort_week", (F.col("pos") < F.floor(F.col("n") / 2)).alias("_early")
    )
    tagged = rates.join(F.broadcast(halves), on="cohort_week")
    per = tagged.groupBy("cohort_index").agg(
        F.avg(F.when(F.col("_early"), F.col("retention_rate"))).alias("early_avg"),
        F.avg(F.when(~F.col("_early"), F.col("retention_rate"))).alias("late_avg"),
    )
    return per.select("cohort_index", "early_avg", "late_avg", (F.col("late_avg") - F.col("early_avg")).alias("difference"))


def retention_changes(by_period: DataFrame) -> DataFrame:
    """Change of the average curve from the previous present period, absolute and in percent."""
    prev = F.lag("mean").over(Window.orderBy("cohort_index"))
    with_prev = by_period.select("cohort_index", "mean", prev.alias("_prev"))
    return with_prev.select(
        "cohort_index",
        "mean",
        (F.col("mean") - F.col("_prev")).alias("retention_drop"),
        F.when(F.col("_prev") != 0, (F.col("mean") - F.col("_prev")) * 100.0 / F.col("_prev")).alias("pct_drop"),
    )


def top_retention_changes(changes: DataFrame, direction: str = "drop", k: int = 5) -> DataFrame:
    """The k periods with the greatest fall (``drop``) or rise (``gain``) of the average curve."""
    order = F.asc("retention_drop") if direction == "drop" else F.desc("retention_drop")
    return changes.where(F.col("retention_drop").isNotNull()).orderBy(order, F.asc("cohort_index")).limit(k)


def week0_conversion(rates: DataFrame) -> DataFrame:
    """Each cohort's retention in its signup period."""
    return rates.where(F.col("cohort_index") == 0).select(
        "cohort_week", F.col("retention_rate").alias("week0_conversion")
    )


def week0_summary(rates: DataFrame) -> DataFrame:
    """Mean, min and max of signup-period retention across cohorts."""
    w0 = rates.where(F.col("cohort_index") == 0)
    return w0.agg(
        F.avg("retention_rate").alias("avg_week0"),
        F.min("retention_rate").alias("min_week0"),
        F.max("retention_rate").alias("max_week0"),
    )


def top_active_users(orders: DataFrame, k: int = 20) -> DataFrame:
    """The k buyers with the most distinct weeks holding a successful order (ties: smaller id)."""
    weeks = cohort_activity(orders).groupBy("user_id").agg(F.count(F.lit(1)).alias("weeks_active"))
    return weeks.orderBy(F.desc("weeks_active"), F.asc("user_id")).limit(k)


def weekly_active_buyers(orders: DataFrame) -> DataFrame:
    """Distinct buyers with a successful order per calendar week."""
    return cohort_activity(orders).groupBy("activity_week").agg(F.count(F.lit(1)).alias("active_users"))


def active_users_by_period(rates: DataFrame) -> DataFrame:
    """Mean and largest number of active shoppers per period since signup."""
    return rates.groupBy("cohort_index").agg(
        F.avg("users_active").alias("avg_active"), F.max("users_active").alias("max_active")
    )


def repeat_purchase_curve(orders: DataFrame) -> DataFrame:
    """Buyers with at least k successful orders, for every k, and their share of all buyers.

    Each buyer contributes one row per order number up to its count (one row
    per successful order in total), aggregated map-side per order number.
    """
    per_user = (
        orders.where(F.col("payment_status") == SUCCESS)
        .select("user_id", "order_id")
        .distinct()
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    curve = per_user.select(F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))).alias("order_number"))
    counts = curve.groupBy("order_number").agg(F.count(F.lit(1)).alias("buyers"))
    # The curve has one row per order number (at most the largest per-buyer
    # order count), so a single-partition window for the first value is small.
    first = F.max("buyers").over(Window.partitionBy())
    return counts.select("order_number", "buyers", ratio(F.col("buyers"), first).alias("share"))


def cohort_value_and_churn(users: DataFrame, orders: DataFrame, early_days: int = 90, late_days: int = 180) -> DataFrame:
    """What each signup week's shoppers spend in their first ``early_days``, and how many buyers then stay away.

    Periods are counted from each shopper's own signup day.  Early orders are younger than
    ``early_days`` (orders before signup included), late ones come after that and before ``late_days``.
    A churned buyer has early orders and no late one.  ``is_complete`` marks cohorts whose last shopper
    has had ``late_days`` by the day of the last order of any status, so that younger cohorts are not
    mistaken for churning ones.  Orders of unknown shoppers are left out.

    Orders are summed per shopper and day before they meet the shoppers, so one busy buyer brings at
    most a row for each day.
    """
    day = F.to_date("ts")
    daily = orders.where(F.col("payment_status") == "success").groupBy("user_id", day.alias("_day")).agg(
        F.sum(F.col("price").cast("decimal(38,6)")).alias("_spent")
    )
    age = F.datediff("_day", "signup_date")
    is_early, is_late = age < early_days, (age >= early_days) & (age < late_days)
    per_user = (
        users.select("user_id", "signup_date")
        .join(daily, "user_id", "left")
        .groupBy("user_id", "signup_date")
        .agg(
            F.sum(F.when(is_early, F.col("_spent"))).alias("_early"),
            F.coalesce(F.bool_or(is_late), F.lit(False)).alias("_returns"),
        )
    )
    bought = F.col("_early").isNotNull()
    cohorts = per_user.groupBy(week_start("signup_date").alias("cohort_week")).agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count_if(bought).alias("early_buyers"),
        F.coalesce(F.sum("_early").cast("double"), F.lit(0.0)).alias("early_revenue"),
        F.count_if(bought & ~F.col("_returns")).alias("churned_buyers"),
        F.max("signup_date").alias("_last_signup"),
    )
    last_day = orders.agg(F.max(day)).scalar()
    return cohorts.select(
        "cohort_week",
        "cohort_size",
        "early_buyers",
        "early_revenue",
        (F.col("early_revenue") / F.col("cohort_size")).alias("revenue_per_user"),
        "churned_buyers",
        (F.col("churned_buyers") / F.nullif(F.col("early_buyers"), F.lit(0))).alias("churn_rate"),
        F.coalesce(F.date_add("_last_signup", late_days) <= last_day, F.lit(False)).alias("is_complete"),
    )
