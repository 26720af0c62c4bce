"""Profiling and data-quality checks of the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from shoplens.functions.rates import pct
from shoplens.operators.enrich import categorize
from shoplens.operators.funnel import STEPS

CONTROL, VARIANT = "control", "variant"
PRODUCT_EVENTS = ("product_view", "add_to_cart", "purchase")

_COUNTS_SCHEMA = StructType(
    [StructField("table_name", StringType()), StructField("present", BooleanType()), StructField("row_count", LongType())]
)


def table_counts(spark: SparkSession, store, names) -> DataFrame:
    """Presence and row count of each stored table; a missing table is reported, not raised."""
    parts = []
    for name in names:
        if store.exists(name):
            parts.append(
                store.read(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                    F.lit(name).alias("table_name"), F.lit(True).alias("present"), "row_count"
                )
            )
        else:
            parts.append(spark.createDataFrame([(name, False, None)], _COUNTS_SCHEMA))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_distribution(tables: dict) -> DataFrame:
    """Count and share of every value (null included) of profiled columns.

    ``tables`` maps a table name to ``(DataFrame, [columns])``.  Each table is
    scanned once: its rows become (column, value) pairs that one grouped,
    map-side-combined aggregation counts.  Shares are of the table's rows; the
    per-column total comes from a window over the grouped values, which has
    one row per distinct value.
    """
    parts = []
    for table, (df, cols) in tables.items():
        pairs = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
        )
        parts.append(
            df.select(pairs.alias("_p"))
            .groupBy(F.col("_p.column_name").alias("column_name"), F.col("_p.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("count"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    total = F.sum("count").over(Window.partitionBy("table_name", "column_name"))
    return out.select("table_name", "column_name", "value", "count", pct(F.col("count"), total).alias("pct"))


def null_profile(tables: dict) -> DataFrame:
    """Null count and percentage for every column of each table, one scan per table."""
    parts = []
    for table, df in tables.items():
        cols = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
        )
        stacked = counts.select(
            "_rows",
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count")) for i, c in enumerate(cols)])
            ).alias("_c"),
        )
        parts.append(
            stacked.select(
                F.lit(table).alias("table_name"),
                F.col("_c.column_name").alias("column_name"),
                F.col("_c.null_count").alias("null_count"),
                pct(F.col("_c.null_count"), F.col("_rows")).alias("null_pct"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ab_tag_coverage(events: DataFrame) -> DataFrame:
    """Share of checkout events that carry an experiment id."""
    c = events.where(F.col("event_type") == "checkout").agg(
        F.count("ab_test_id").alias("tagged"), F.count(F.lit(1)).alias("total_checkouts")
    )
    return c.select("tagged", "total_checkouts", pct("tagged", "total_checkouts").alias("coverage_pct"))


def purchases_by_variant(events: DataFrame) -> DataFrame:
    """Purchase events per arm (exact text, null arm left out)."""
    return (
        events.where((F.col("event_type") == "purchase") & F.col("variant").isNotNull())
        .groupBy("variant")
        .agg(F.count(F.lit(1)).alias("purchase_count"))
    )


def ab_conversion_by_raw_session(events: DataFrame) -> DataFrame:
    """Per arm: distinct logged sessions with a checkout and with a purchase, and their ratio in %."""
    pairs = (
        events.where(F.col("variant").isNotNull() & F.col("event_type").isin("checkout", "purchase"))
        .select("variant", "event_type", "session_id")
        .distinct()
    )
    per = pairs.groupBy("variant").agg(
        F.count_if((F.col("event_type") == "checkout") & F.col("session_id").isNotNull()).alias("checkouts"),
        F.count_if((F.col("event_type") == "purchase") & F.col("session_id").isNotNull()).alias("purchases"),
    )
    return per.select("variant", "checkouts", "purchases", F.coalesce(pct("purchases", "checkouts"), F.lit(0.0)).alias("conversion_pct"))


def ab_conversion_by_event(events: DataFrame) -> DataFrame:
    """Checkout and purchase event counts of both named arms (always two rows) and their ratio in %."""
    def n(step, arm):
        return F.count_if((F.col("event_type") == step) & (F.col("variant") == arm))

    c = events.agg(
        n("checkout", CONTROL).alias("cc"), n("purchase", CONTROL).alias("pc"),
        n("checkout", VARIANT).alias("cv"), n("purchase", VARIANT).alias("pv"),
    )
    rows = c.select(
        F.explode(
            F.array(
                F.struct(F.lit(CONTROL).alias("variant"), F.col("cc").alias("checkouts"), F.col("pc").alias("purchases")),
                F.struct(F.lit(VARIANT).alias("variant"), F.col("cv").alias("checkouts"), F.col("pv").alias("purchases")),
            )
        ).alias("_r")
    ).select("_r.*")
    return rows.select("variant", "checkouts", "purchases", F.coalesce(pct("purchases", "checkouts"), F.lit(0.0)).alias("conversion_pct"))


def _money(col):
    """Prices as exact decimals, so sums do not depend on summation order."""
    return F.col(col).cast("decimal(38,6)")


def order_value_stats(orders: DataFrame) -> DataFrame:
    """Mean and exact median price of all orders, and revenue of successful ones."""
    return orders.agg(
        F.avg(_money("price")).cast("double").alias("avg_order_value"),
        F.median("price").alias("median_order_value"),
        F.sum(F.when(F.col("payment_status") == "success", _money("price"))).cast("double").alias("total_revenue"),
    )


def orders_by_category(orders: DataFrame) -> DataFrame:
    """Orders per category derived from the product id, as a share of all orders."""
    cats = orders.select(categorize(F.col("product_id")).alias("product_category"))
    grouped = cats.groupBy("product_category").agg(F.count(F.lit(1)).alias("count"))
    # At most one row per category plus the null group.
    total = F.sum("count").over(Window.partitionBy())
    return (
        grouped.select("product_category", "count", pct(F.col("count"), total).alias("pct"))
        .where(F.col("product_category").isNotNull())
    )


def retention_bounds_check(rates: DataFrame) -> DataFrame:
    """Number of retention rates above 1 (a warning, never a failure)."""
    return rates.agg(F.count_if(F.col("retention_rate") > 1).alias("invalid_count"))


def event_problems(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events with an array of the reasons they break the event model (empty when clean).

    Reasons: unknown_event_type, unknown_user, missing_product, before_signup.
    The user lookup is a left join on user_id; adaptive execution splits the
    partitions of very active shoppers if they are skewed.
    """
    u = users.select("user_id", F.col("signup_date").alias("_signup"), F.lit(True).alias("_known"))
    joined = events.join(u, on="user_id", how="left")
    reasons = F.array(
        F.when(~F.col("event_type").isin(*STEPS), F.lit("unknown_event_type")),
        F.when(F.col("_known").isNull(), F.lit("unknown_user")),
        F.when(F.col("event_type").isin(*PRODUCT_EVENTS) & F.col("product_id").isNull(), F.lit("missing_product")),
        F.when(F.to_date("ts") < F.col("_signup"), F.lit("before_signup")),
    )
    return joined.select(*events.columns, F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))


def rejected_events(checked: DataFrame) -> DataFrame:
    """One row per (event_id, reason) of the events that :func:`event_problems` found fault with."""
    return checked.select("event_id", "user_id", F.explode("reasons").alias("reason"))


def accepted_events(checked: DataFrame) -> DataFrame:
    """The events in which :func:`event_problems` found no fault, with their own columns."""
    return checked.where(F.size("reasons") == 0).drop("reasons")


def quarantine_invalid_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """One row per (event_id, reason) for every rule an event breaks."""
    return rejected_events(event_problems(events, users))


def reconcile_orders_with_events(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Moments at which a shopper's purchase events and orders differ in number.

    Every purchase event should have one order of the same shopper and microsecond, whatever its
    product or payment.  ``problem`` is ``missing_order`` where events prevail and ``missing_event``
    where orders do.  Both tables are counted in one aggregation, without a join.
    """
    purchases = events.where(F.col("event_type") == "purchase").select("user_id", "ts", F.lit(1).alias("_sign"))
    both = purchases.unionByName(orders.select("user_id", "ts", F.lit(-1).alias("_sign")))
    counted = both.groupBy("user_id", "ts").agg(
        F.count_if(F.col("_sign") > 0).alias("purchase_events"),
        F.count_if(F.col("_sign") < 0).alias("orders"),
    )
    problem = F.when(F.col("purchase_events") > F.col("orders"), "missing_order").when(
        F.col("purchase_events") < F.col("orders"), "missing_event"
    )
    return counted.withColumn("problem", problem).where(F.col("problem").isNotNull())


def loading_report(events: DataFrame, row_counts: dict[str, int]) -> DataFrame:
    """One table of checks to read after loading: (section, item, count, total, pct).

    ``rows`` lists ``row_counts``, the sizes noted when the tables were stored.  ``event_type`` has
    each type's share of all events, ``ab_coverage`` the checkout events with a test id, ``purchases``
    the purchase events per arm, and ``conversion`` the logged sessions with a purchase against those
    with a checkout per arm (which may exceed 100%).

    The events are read once: they are folded into one row per type, arm and, for checkouts and
    purchases, logged session; then into one row per type and arm, from which all sections follow.
    """
    steps = F.col("event_type").isin("checkout", "purchase")
    per_session = events.groupBy(
        "event_type", "variant", F.when(steps, F.col("session_id")).alias("session_id")
    ).agg(F.count(F.lit(1)).alias("n"), F.count("ab_test_id").alias("tagged"))
    kinds = per_session.groupBy("event_type", "variant").agg(
        F.sum("n").alias("n"), F.sum("tagged").alias("tagged"), F.count("session_id").alias("sessions")
    )

    def entry(section, item, count=None, total=None, when=None):
        line = F.struct(
            F.lit(section).alias("section"),
            item.alias("item"),
            (F.lit(0) if count is None else count).cast("long").alias("count"),
            (F.lit(None) if total is None else total).cast("long").alias("total"),
        )
        return line if when is None else F.when(when, line)

    is_checkout, is_purchase = F.col("event_type") == "checkout", F.col("event_type") == "purchase"
    has_arm, zero = F.col("variant").isNotNull(), F.lit(0)
    lines = F.array(
        entry("event_type", F.col("event_type"), F.col("n"), zero),
        entry("ab_coverage", F.lit("checkout"), F.when(is_checkout, F.col("tagged")).otherwise(0), F.when(is_checkout, F.col("n")).otherwise(0)),
        entry("purchases", F.col("variant"), F.col("n"), when=is_purchase & has_arm),
        entry("conversion", F.col("variant"), F.when(is_purchase, F.col("sessions")).otherwise(0),
              F.when(is_checkout, F.col("sessions")).otherwise(0), when=(is_purchase | is_checkout) & has_arm),
    )
    found = kinds.select(F.inline(F.filter(lines, lambda x: x.isNotNull())))
    stored = [("rows", name, n, None) for name, n in row_counts.items()]
    fixed = events.sparkSession.createDataFrame([*stored, ("ab_coverage", "checkout", 0, 0)], found.schema)
    report = found.unionByName(fixed).groupBy("section", "item").agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
    # The report has a row per event type and arm, so this window is small.
    all_events = F.sum("count").over(Window.partitionBy("section"))
    report = report.withColumn("total", F.when(F.col("section") == "event_type", all_events).otherwise(F.col("total")))
    return report.withColumn("pct", F.when(F.col("total").isNotNull(), F.coalesce(pct("count", "total"), F.lit(0.0))))
