"""One profile per shopper, the table behind segments, campaigns and per-shopper metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.timecols import minutes_between
from shoplens.operators.activity import crawler_accounts


def shopper_profiles(users: DataFrame, events: DataFrame, funnel: DataFrame, orders: DataFrame) -> DataFrame:
    """Visits, interests and successful orders of every shopper found in any of the four inputs.

    ``top_category`` is the one that most of the shopper's events carry (ties: the smallest name).
    Attributes of unregistered shoppers are null.  ``funnel`` holds the sessions of ``events``, with their
    event counts, so crawlers are told from it without reading the events again.  Each input is reduced to a few rows per shopper before
    they meet, and they meet in one aggregation, so a busy account is spread over many tasks until then.
    """
    categories = events.groupBy("user_id", "product_category").agg(F.count(F.lit(1)).alias("_n"), F.max("ts").alias("last_seen_ts"))
    choice = F.when(F.col("product_category").isNotNull(), F.struct((-F.col("_n")).alias("rank"), "product_category"))
    purchases = F.struct(F.lit("purchase").alias("event_type"), F.col("purchase_count").alias("_events"))
    others = F.struct(F.lit("other").alias("event_type"), (F.col("total_events") - F.col("purchase_count")).alias("_events"))
    counted = funnel.select("user_id", F.inline(F.array(purchases, others)))
    sold = F.col("payment_status") == "success"
    parts = [
        users.select("user_id", "signup_date", "country", "loyalty_tier"),
        categories.select("user_id", "last_seen_ts", choice.alias("_choice")),
        funnel.groupBy("user_id").agg(F.count(F.lit(1)).alias("sessions")),
        orders.groupBy("user_id").agg(
            F.count_if(sold).alias("orders"),
            F.sum(F.when(sold, F.col("price").cast("decimal(38,6)"))).alias("revenue"),
            F.min(F.when(sold, F.col("ts"))).alias("first_order_ts"),
            F.max(F.when(sold, F.col("ts"))).alias("last_order_ts"),
        ),
        crawler_accounts(counted, weight="_events").select("user_id", F.lit(True).alias("is_crawler")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    # At most one part has a value for each of these.
    single = ("signup_date", "country", "loyalty_tier", "sessions", "orders", "revenue", "first_order_ts", "last_order_ts", "is_crawler")
    found = rows.groupBy("user_id").agg(*[F.max(c).alias(c) for c in single], F.max("last_seen_ts").alias("last_seen_ts"), F.min("_choice").alias("_choice"))
    pause = minutes_between("first_order_ts", "last_order_ts") / 1440.0
    return found.select(
        "user_id", "signup_date", "country", "loyalty_tier",
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
        "last_seen_ts",
        F.col("_choice.product_category").alias("top_category"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
        "first_order_ts", "last_order_ts",
        F.when(F.col("orders") > 1, pause / (F.col("orders") - 1)).alias("avg_days_between_orders"),
        F.coalesce("is_crawler", F.lit(False)).alias("is_crawler"),
    )
