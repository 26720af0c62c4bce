"""What shoppers do next: steps within sessions, carts left behind, the channels that led to a sale, and
products viewed together.

All of them need an event's neighbours in time.  As in :mod:`shoplens.operators.sessions`, events are
windowed per (shopper, hour), and one row per shopper-hour carries what crosses the hour, so a crawler
with a large share of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.timecols import longer_than, micros_between
from shoplens.operators.sessions import SESSION_GAP_MINUTES, SLICE_MINUTES, session_frame, with_slice

UNKNOWN_CHANNEL = "unknown"
#: Products of one session that a join group holds; longer sessions are cut into blocks of about that size.
SESSION_BLOCK = 200


def next_steps(
    events: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES, slice_minutes: int = SLICE_MINUTES
) -> DataFrame:
    """Each event's type with the type of the next event in its session and the microseconds between them.

    A pause over the gap ends a session, so the next event is the shopper's next one by
    (ts, event_id) unless that pause lies between them; then ``to_type`` and ``micros`` are null.
    """
    step = F.struct("ts", "event_id", "event_type")
    keyed = with_slice(events, slice_minutes).select("user_id", "_slice", step.alias("_step"))
    in_slice = Window.partitionBy("user_id", "_slice").orderBy("_step")
    inner = keyed.select("_step", F.lead("_step").over(in_slice).alias("_next")).where(F.col("_next").isNotNull())
    # The last event of an hour is followed by the first one of the shopper's next hour with events.
    edges = keyed.groupBy("user_id", "_slice").agg(F.min("_step").alias("_first"), F.max("_step").alias("_step"))
    by_slice = Window.partitionBy("user_id").orderBy("_slice")
    outer = edges.select("_step", F.lead("_first").over(by_slice).alias("_next"))
    pairs = inner.unionByName(outer)
    stays = ~longer_than(F.col("_step.ts"), F.col("_next.ts"), gap_minutes)
    return pairs.select(
        F.col("_step.event_type").alias("from_type"),
        F.when(stays, F.col("_next.event_type")).alias("to_type"),
        F.when(stays, micros_between(F.col("_step.ts"), F.col("_next.ts"))).alias("micros"),
    )


def funnel_transitions(events: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES) -> DataFrame:
    """How often each step leads to each other one, or out of the session (``to_type`` null).

    ``share`` is among all events of ``from_type``; ``avg_minutes`` is the mean time to the next event.
    Transitions add up to the events, and those that leave to the sessions.
    """
    counted = next_steps(events, gap_minutes).groupBy("from_type", "to_type").agg(
        F.count(F.lit(1)).alias("transitions"), F.sum("micros").alias("_micros")
    )
    of_type = F.sum("transitions").over(Window.partitionBy("from_type"))
    return counted.select(
        "from_type",
        "to_type",
        "transitions",
        (F.col("transitions") / of_type).alias("share"),
        (F.col("_micros") / F.col("transitions") / 60_000_000.0).alias("avg_minutes"),
    )


def abandoned_carts(events: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES) -> DataFrame:
    """Products added to the cart in a session and not bought in it, and when the shopper came back for them.

    ``recovered_ts`` is the shopper's first purchase of the product in a later session, so one purchase
    can recover the carts of several sessions.  Events without a product are left out.  The window over
    later sessions holds one row per session in which the shopper carted or bought the product.
    """
    added, bought = F.col("event_type") == "add_to_cart", F.col("event_type") == "purchase"
    carted = session_frame(events, gap_minutes).where(F.col("product_id").isNotNull() & (added | bought))
    visits = carted.groupBy("user_id", "product_id", "session_index").agg(
        F.min(F.when(added, F.col("ts"))).alias("added_ts"),
        F.count_if(added).alias("times_added"),
        F.min(F.when(bought, F.col("ts"))).alias("_bought_ts"),
    )
    later = Window.partitionBy("user_id", "product_id").orderBy("session_index").rowsBetween(1, Window.unboundedFollowing)
    return (
        visits.withColumn("recovered_ts", F.min("_bought_ts").over(later))
        .where((F.col("times_added") > 0) & F.col("_bought_ts").isNull())
        .select("user_id", "session_index", "product_id", "added_ts", "times_added", "recovered_ts")
    )


def products_viewed_together(
    events: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES, block: int = SESSION_BLOCK
) -> DataFrame:
    """Pairs of products that a shopper viewed in one session, and how far they attract each other.

    ``lift`` compares the shoppers who viewed both together with those expected if views of the two were
    independent.  A shopper counts once per pair and once per product, however much they browse.  Product
    views without a product are left out.

    Repeated views are folded before anything is paired.  The products of a long session are cut into
    blocks, and each join group pairs one block with another, so a crawler's session is spread over tasks.
    """
    viewed = (F.col("event_type") == "product_view") & F.col("product_id").isNotNull()
    seen = session_frame(events, gap_minutes).where(viewed).select("user_id", "session_index", "product_id").distinct()
    session = ["user_id", "session_index"]
    sizes = seen.groupBy(*session).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    members = seen.join(sizes.select(*session, F.ceil(F.col("_n") / block).alias("_blocks")), session)
    own = F.pmod(F.xxhash64("product_id"), F.col("_blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    left = members.select(*session, F.col("product_id").alias("product_a"), own.alias("_i"), every.alias("_j"))
    right = members.select(*session, F.col("product_id").alias("product_b"), every.alias("_i"), own.alias("_j"))
    pairs = left.join(right, [*session, "_i", "_j"]).where(F.col("product_a") < F.col("product_b"))
    together = pairs.select("user_id", "product_a", "product_b").distinct().groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("shoppers_together")
    )
    alone = seen.select("user_id", "product_id").distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("_shoppers"))
    shoppers = seen.agg(F.count_distinct("user_id")).scalar()

    def viewers(side):
        return alone.select(F.col("product_id").alias(f"product_{side}"), F.col("_shoppers").alias(f"shoppers_{side}"))

    return together.join(viewers("a"), "product_a").join(viewers("b"), "product_b").select(
        "product_a",
        "product_b",
        "shoppers_together",
        "shoppers_a",
        "shoppers_b",
        (F.col("shoppers_together") * shoppers / (F.col("shoppers_a") * F.col("shoppers_b"))).alias("lift"),
    )


def order_touches(events: DataFrame, orders: DataFrame, slice_minutes: int = SLICE_MINUTES) -> DataFrame:
    """Each row of ``orders`` (``user_id``, ``ts``, ``price``) with its first and last channel.

    A touch is an event with a traffic source; its channel is that text trimmed and in lower case.  The
    first touch is the shopper's earliest one, if it is not after the order, and the last touch the
    latest one up to the order.  Ties are settled by event id.  Orders without touches get ``unknown``.

    Orders look for their last touch among the shopper's events of the same hour, then in one row for
    each earlier hour, so no order is paired with all touches of its shopper.
    """
    channel = F.nullif(F.lower(F.trim("source")), F.lit(""))
    touches = with_slice(events.withColumn("_channel", channel).where(F.col("_channel").isNotNull()), slice_minutes)
    touches = touches.select(
        "user_id", "_slice", "ts", F.struct("ts", "event_id", F.col("_channel").alias("channel")).alias("_touch")
    )
    sales = with_slice(orders, slice_minutes).select("user_id", "_slice", "ts", "price", F.lit(True).alias("_is_order"))
    rows = touches.unionByName(sales, allowMissingColumns=True)

    # Within the hour; touches of the order's very moment come before it.
    up_to_now = Window.partitionBy("user_id", "_slice").orderBy(
        "ts", F.col("_is_order").isNotNull(), "_touch"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_hour = rows.withColumn("_here", F.last("_touch", ignorenulls=True).over(up_to_now)).where("_is_order")

    # Across hours.
    hours = rows.groupBy("user_id", "_slice").agg(
        F.min("_touch").alias("_first"), F.max("_touch").alias("_last"), F.count("_is_order").alias("_orders")
    )
    by_hour = Window.partitionBy("user_id").orderBy("_slice")
    carried = hours.select(
        "user_id",
        "_slice",
        "_orders",
        F.min("_first").over(by_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_first"),
        F.max("_last").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
    ).where(F.col("_orders") > 0)

    joined = in_hour.drop("_orders").join(carried, ["user_id", "_slice"])
    first = F.when(F.col("_first.ts") <= F.col("ts"), F.col("_first.channel"))
    return joined.select(
        "user_id",
        "ts",
        "price",
        F.coalesce(first, F.lit(UNKNOWN_CHANNEL)).alias("first_channel"),
        F.coalesce("_here.channel", "_before.channel", F.lit(UNKNOWN_CHANNEL)).alias("last_channel"),
    )


def attribute_revenue_to_channels(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Successful orders and their revenue per traffic channel, credited by first and by last touch.

    Under either rule the orders and the revenue add up to those of all successful orders.
    """
    touched = order_touches(events, orders.where(F.col("payment_status") == "success"))
    # Few channels exist, so counting pairs of channels first leaves little to unfold.
    pairs = touched.groupBy("first_channel", "last_channel").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum(F.col("price").cast("decimal(38,6)")).alias("_revenue")
    )
    credit = F.array(
        F.struct(F.col("first_channel").alias("channel"), F.lit(True).alias("_is_first")),
        F.struct(F.col("last_channel").alias("channel"), F.lit(False).alias("_is_first")),
    )
    rows = pairs.select("_orders", "_revenue", F.inline(credit))

    def total(column, is_first):
        return F.coalesce(F.sum(F.when(F.col("_is_first") == is_first, F.col(column))), F.lit(0))

    return rows.groupBy("channel").agg(
        total("_orders", True).cast("long").alias("first_touch_orders"),
        total("_revenue", True).cast("double").alias("first_touch_revenue"),
        total("_orders", False).cast("long").alias("last_touch_orders"),
        total("_revenue", False).cast("double").alias("last_touch_revenue"),
    )
