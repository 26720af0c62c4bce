"""Activity and business metrics: active shoppers, order value and growth KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timecols import month_start

QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def _money(col):
    return F.col(col).cast("decimal(38,6)")


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct shoppers with any event per calendar day (crawlers included)."""
    return events.groupBy(F.to_date("ts").alias("event_date")).agg(
        F.count_distinct("user_id").alias("active_users")
    )


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Distinct shoppers with any event per calendar month."""
    return events.groupBy(month_start("ts").alias("month_start")).agg(
        F.count_distinct("user_id").alias("active_users")
    )


def approx_daily_active_users(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct shoppers per day (DataSketches HLL).

    With ``lg_config_k`` 14 the relative standard error is about 0.8%, and the
    sketch's sparse mode is practically exact for days with few shoppers
    (where a dense sketch would lose whole shoppers to hash collisions).
    Sketches merge map-side, so the shuffle carries one sketch of at most
    16 KB per day and task instead of (day, shopper) pairs, and daily
    sketches could be stored and unioned into weeks or months.
    """
    return events.groupBy(F.to_date("ts").alias("event_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).alias("active_users_estimate")
    )


def approx_order_value_quantiles(orders: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate price quantiles (rank error about 1/accuracy); each value is an actual price."""
    q = orders.agg(F.percentile_approx("price", list(quantiles), accuracy).alias("_p"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(x)) for x in quantiles]).alias("quantile"), F.col("_p").alias("price"))
    return q.select(F.explode(pairs).alias("_z")).select(
        F.col("_z.quantile").alias("quantile"), F.col("_z.price").alias("price")
    )


def growth_kpis_monthly(orders: DataFrame) -> DataFrame:
    """Per month: orders, successful orders and revenue, buyers, AOV and revenue per buyer (2 places)."""
    ok = F.col("payment_status") == "success"
    m = orders.groupBy(month_start("ts").alias("month_start")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(ok).alias("successful_orders"),
        F.coalesce(F.sum(F.when(ok, _money("price"))), F.lit(0).cast("decimal(38,6)")).alias("_revenue"),
        F.count_distinct(F.when(ok, F.col("user_id"))).alias("buyers"),
    )
    return m.select(
        "month_start",
        "orders",
        "successful_orders",
        F.col("_revenue").cast("double").alias("revenue"),
        "buyers",
        F.round(F.col("_revenue") / F.nullif(F.col("orders"), F.lit(0)), 2).cast("double").alias("aov"),
        F.round(F.col("_revenue") / F.nullif(F.col("buyers"), F.lit(0)), 2).cast("double").alias("revenue_per_buyer"),
    )


def proxy_lifetime_value(orders: DataFrame, users: DataFrame, horizon_months: int = 12) -> DataFrame:
    """Per shopper, a proxy lifetime value from repeat purchase patterns.

    From successful orders: order count, net revenue (price x quantity minus
    discount), first and last order, average order value and orders per
    observed month: from signup, or the first order if that is earlier or no
    signup is known, to the last order of any shopper, plus one.  The proxy
    value is average order value x orders per month x ``horizon_months``.
    Shoppers without a successful order get zeros; buyers missing from the
    users table are kept.
    """
    ok = orders.where(F.col("payment_status") == "success")
    net = F.col("price").cast("decimal(38,6)") * F.col("quantity") - F.coalesce(
        F.col("discount_amount"), F.lit(0.0)
    ).cast("decimal(38,6)")
    per = ok.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(net).alias("_revenue"),
        F.min("ts").alias("first_order_ts"),
        F.max("ts").alias("last_order_ts"),
    )
    per = per.select(
        "user_id",
        "orders",
        F.col("_revenue").cast("double").alias("revenue"),
        "first_order_ts",
        "last_order_ts",
        (F.col("_revenue").cast("double") / F.col("orders")).alias("avg_order_value"),
    )
    end = ok.agg(F.max("ts").cast("date").alias("_end"))
    joined = users.select("user_id", "signup_date").join(per, on="user_id", how="full").join(F.broadcast(end))
    since = F.least("signup_date", F.col("first_order_ts").cast("date"))
    joined = joined.withColumn("orders_per_month", F.col("orders") / (F.months_between("_end", since) + 1))
    return joined.select(
        "user_id",
        "signup_date",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        "first_order_ts",
        "last_order_ts",
        F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
        F.coalesce("orders_per_month", F.lit(0.0)).alias("orders_per_month"),
        F.round(
            F.coalesce(F.col("avg_order_value") * F.col("orders_per_month") * horizon_months, F.lit(0.0)), 2
        ).alias("proxy_ltv"),
    )


def crawler_accounts(
    events: DataFrame, heavy_factor: float = 10.0, most_purchases_pct: float = 1.0, weight: str | None = None
) -> DataFrame:
    """Accounts whose heavy browsing distorts sessions and funnels.

    An account is listed when it has at least ``heavy_factor`` times the median shopper's events and
    its purchase events are below ``most_purchases_pct`` percent of them, so that an odd purchase does
    not clear it.  ``event_share`` is its share of all events.

    Events are counted once per (shopper, purchase or not).  The listing and the median both start
    from these counts, so the plan shuffles them once, and one busy account is a row or two there.
    Where rows of ``events`` are counts already, ``weight`` names the column with the number of events.
    """
    number = F.count(F.lit(1)) if weight is None else F.sum(weight)
    kinds = events.groupBy("user_id", (F.col("event_type") == "purchase").alias("_buys")).agg(number.alias("_n"))
    per_user = kinds.groupBy("user_id").agg(
        F.sum("_n").cast("long").alias("event_count"),
        F.coalesce(F.sum(F.when(F.col("_buys"), F.col("_n"))), F.lit(0)).cast("long").alias("purchase_count"),
    )
    overall = per_user.agg(
        F.struct(F.median("event_count").alias("median"), F.sum("event_count").alias("events"))
    ).scalar()
    heavy = F.col("event_count") >= overall["median"] * heavy_factor
    browses = F.col("purchase_count") * 100 < F.col("event_count") * most_purchases_pct
    return per_user.where(heavy & browses).select(
        "user_id", "event_count", "purchase_count", (F.col("event_count") / overall["events"]).alias("event_share")
    )


def dau_mau_ratio(events: DataFrame) -> DataFrame:
    """Stickiness per month: mean daily active shoppers over monthly active shoppers.

    Daily and monthly distinct counts are both computed from distinct
    (shopper, day) pairs, which aggregate map-side.
    """
    pairs = events.select("user_id", F.to_date("ts").alias("_day")).distinct()
    daily = pairs.groupBy("_day").agg(F.count(F.lit(1)).alias("_dau"))
    per_month_daily = daily.groupBy(month_start("_day").alias("month_start")).agg(
        F.avg("_dau").alias("avg_daily_active"), F.count(F.lit(1)).alias("active_days")
    )
    monthly = pairs.groupBy(month_start("_day").alias("month_start")).agg(
        F.count_distinct("user_id").alias("monthly_active")
    )
    joined = per_month_daily.join(monthly, on="month_start")
    return joined.select(
        "month_start",
        "active_days",
        "avg_daily_active",
        "monthly_active",
        (F.col("avg_daily_active") / F.col("monthly_active")).alias("stickiness"),
    )


def date_dimension(events: DataFrame) -> DataFrame:
    """Calendar table for dashboards: every day from the first to the last event day."""
    return calendar(events.select(F.to_date("ts").alias("date")))


def calendar(dates: DataFrame) -> DataFrame:
    """Every day from the first to the last ``date``, with its calendar attributes.

    One row per day with its week (Monday), month, quarter, year, ISO day of
    week and a weekend flag.  The day range comes from one aggregate of the
    dates; the days themselves are generated from it.
    """
    bounds = dates.agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    days = bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias("date"))
    dow = F.dayofweek("date")
    iso_dow = F.when(dow == 1, 7).otherwise(dow - 1)
    return days.select(
        "date",
        F.trunc("date", "week").alias("week_start"),
        F.trunc("date", "month").alias("month_start"),
        F.trunc("date", "quarter").alias("quarter_start"),
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        iso_dow.alias("iso_day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        (iso_dow >= 6).alias("is_weekend"),
    )


def time_to_first_purchase(users: DataFrame, orders: DataFrame, within_days: int = 7) -> DataFrame:
    """Per signup week: shoppers, buyers, days from signup to first successful order, quick buyers.

    Days are counted from the signup date to the first successful order's
    date (an order before signup counts as 0 days).  The median is exact.
    Buyers missing from the users table have no cohort and are left out.
    """
    first = (
        orders.where(F.col("payment_status") == "success")
        .groupBy("user_id")
        .agg(F.min(F.to_date("ts")).alias("_first"))
    )
    joined = users.select("user_id", "signup_date").join(first, on="user_id", how="left")
    # greatest() skips nulls, so shoppers without an order are kept null explicitly.
    days = F.when(F.col("_first").isNotNull(), F.greatest(F.datediff("_first", "signup_date"), F.lit(0)))
    per = joined.select(F.trunc("signup_date", "week").alias("cohort_week"), days.alias("_days"))
    g = per.groupBy("cohort_week").agg(
        F.count(F.lit(1)).alias("shoppers"),
        F.count("_days").alias("buyers"),
        F.median("_days").alias("median_days_to_first_purchase"),
        F.avg("_days").alias("mean_days_to_first_purchase"),
        F.count_if(F.col("_days") <= within_days).alias(f"buyers_within_{within_days}_days"),
    )
    return g.select("*", (F.col(f"buyers_within_{within_days}_days") / F.col("shoppers")).alias(f"share_within_{within_days}_days"))
