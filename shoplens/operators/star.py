"""A star schema for dashboards: order facts and the shopper, product and date dimensions around them.

Session facts are the rows of :func:`shoplens.operators.funnel.funnel_sessions`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.activity import calendar
from shoplens.operators.sessions import place_in_sessions
from shoplens.sources.raw import UNKNOWN_CATEGORY


def dim_products(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Every product seen or ordered, with the category that most of its events carry.

    Ties go to the smallest name; a product whose events name none is ``unknown``.
    """
    seen = events.groupBy("product_id", "product_category").agg(F.count(F.lit(1)).alias("_n"))
    ordered = orders.select("product_id").distinct()
    # Ordered by count downwards, then by name; null without a category.
    choice = F.when(F.col("product_category").isNotNull(), F.struct((-F.col("_n")).alias("rank"), "product_category"))
    products = seen.unionByName(ordered, allowMissingColumns=True).where(F.col("product_id").isNotNull())
    return products.groupBy("product_id").agg(
        F.coalesce(F.min(choice)["product_category"], F.lit(UNKNOWN_CATEGORY)).alias("product_category")
    )


def fact_orders(orders: DataFrame, sessions: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order with its day, the session it was placed in (null if none) and its category."""
    placed = place_in_sessions(orders, sessions)
    return placed.join(products, "product_id", "left").select(
        "order_id",
        "user_id",
        "product_id",
        F.to_date("ts").alias("order_date"),
        "session_index",
        F.coalesce("product_category", F.lit(UNKNOWN_CATEGORY)).alias("product_category"),
        "price",
        "discount_amount",
        "payment_status",
    )


def dim_users(users: DataFrame, *facts: DataFrame) -> DataFrame:
    """Every registered shopper and every shopper of a fact; the attributes of unknown ones are null."""
    attributes = [c for c in users.columns if c != "user_id"]
    ids = [f.select("user_id").distinct() for f in facts]
    everyone = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), ids, users)
    return everyone.groupBy("user_id").agg(*[F.max(c).alias(c) for c in attributes])


def dim_dates(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """The calendar from the first to the last day with an order or a session start."""
    starts = sessions.select(F.to_date("session_start_ts").alias("date"))
    return calendar(orders.select(F.col("order_date").alias("date")).unionByName(starts))


def unmatched_keys(facts: DataFrame, fact_key, dimension: DataFrame, key: str) -> DataFrame:
    """Fact keys that do not stand exactly once in ``dimension``, with how often they do (``found``)."""
    known = dimension.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("found"))
    used = facts.select(F.col(fact_key).alias("key") if isinstance(fact_key, str) else fact_key.alias("key")).distinct()
    joined = used.where(F.col("key").isNotNull()).join(known, F.col("key") == F.col("_key"), "left")
    return joined.select("key", F.coalesce("found", F.lit(0)).alias("found")).where(F.col("found") != 1)
