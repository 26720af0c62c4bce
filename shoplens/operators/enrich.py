"""Deterministic enrichment rules applied to user-supplied tables.

These re-derive attributes from fixed business rules: loyalty tiers by signup
order, experiment arms by shopper id parity, product categories by id, and
orders from purchase events with price and discount limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Product categories, indexed by product_id mod 5.
CATEGORIES = ["electronics", "fashion", "home", "beauty", "sports"]
# Loyalty tiers from the earliest signups on, with their share of all shoppers.
TIER_SHARES = [("platinum", 0.03), ("gold", 0.12), ("silver", 0.25)]
REST_TIER = "bronze"
TEST_ID = "checkout_flow_v2"
TAGGED_EVENTS = ("checkout", "purchase")
MIN_PRICE, MAX_PRICE = 9.99, 999.99
# Parts of about equal size into which the shoppers of a signup day are cut for ranking.
DAY_PARTS = 100


def categorize(product_id) -> "F.Column":
    """Category of a product id: entry (id mod 5) of the category list; null stays null."""
    return F.get(F.array(*[F.lit(c) for c in CATEGORIES]), F.pmod(product_id, F.lit(5)).cast("int"))


def categorize_products(orders: DataFrame) -> DataFrame:
    """Each order with the category derived from its product id."""
    return orders.select("order_id", "product_id", categorize(F.col("product_id")).alias("product_category"))


def assign_variants(events: DataFrame, test_id: str = TEST_ID, tagged=TAGGED_EVENTS) -> DataFrame:
    """Experiment tags re-derived from the rule: tagged event types get the test and an arm by id parity."""
    is_tagged = F.col("event_type").isin(*tagged)
    arm = F.when(F.pmod(F.col("user_id"), F.lit(2)) == 0, "variant").otherwise("control")
    return events.select(
        "event_id",
        "user_id",
        "event_type",
        F.when(is_tagged, F.lit(test_id)).alias("ab_test_id"),
        F.when(is_tagged, arm).alias("variant"),
    )


def assign_loyalty_tiers(users: DataFrame) -> DataFrame:
    """Tiers by (signup_date, user_id): first floor(3%) platinum, next floor(12%) gold, next floor(25%) silver, rest bronze.

    Every signup day is cut into parts by quantiles of the id, so that no task ranks a whole day and the
    spacing of the ids does not matter.  Counts per part tell how many shoppers come before each.
    """
    shares = [k / DAY_PARTS for k in range(1, DAY_PARTS)]
    cuts = users.groupBy("signup_date").agg(F.percentile_approx("user_id", shares).alias("_cuts"))
    parted = users.select("user_id", "signup_date").join(F.broadcast(cuts), "signup_date").select(
        "user_id", "signup_date", F.size(F.filter("_cuts", lambda c: c < F.col("user_id"))).alias("_part")
    )
    before = Window.orderBy("signup_date", "_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part
    parts = parted.groupBy("signup_date", "_part").agg(F.count(F.lit(1)).alias("_size")).select(
        "signup_date",
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"),
        F.sum("_size").over(Window.partitionBy()).alias("_n"),
    )
    rank = F.row_number().over(Window.partitionBy("signup_date", "_part").orderBy("user_id")) - 1
    tier, bound = F, F.lit(0)
    for name, share in TIER_SHARES:
        bound = bound + F.floor(F.col("_n") * share)
        tier = tier.when(F.col("_start") + rank < bound, name)
    ranked = parted.join(F.broadcast(parts), ["signup_date", "_part"])
    return ranked.select("user_id", "signup_date", tier.otherwise(REST_TIER).alias("loyalty_tier"))


def orders_from_purchases(purchases: DataFrame) -> DataFrame:
    """One order per purchase event from its ``raw_price`` and ``raw_discount`` columns.

    The price is clipped to 9.99..999.99 and rounded half up to cents; the
    discount is rounded to cents and lowered so the net price stays at least
    9.99 (never below 0).
    """
    # least()/greatest() skip nulls, so a missing input stays missing explicitly.
    raw_price = F.col("raw_price")
    price = F.when(raw_price.isNotNull(), F.round(F.least(F.greatest(raw_price, F.lit(MIN_PRICE)), F.lit(MAX_PRICE)), 2))
    priced = purchases.where(F.col("event_type") == "purchase").withColumn("price", price)
    cap = F.greatest(F.lit(0.0), F.round(F.col("price") - MIN_PRICE, 2))
    return priced.select(
        F.concat(F.lit("o-"), F.col("event_id")).alias("order_id"),
        "user_id",
        "product_id",
        "ts",
        "price",
        F.when(F.col("raw_discount").isNotNull(), F.least(F.round(F.col("raw_discount"), 2), cap)).alias(
            "discount_amount"
        ),
    )
