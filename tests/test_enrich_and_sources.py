"""Enrichment rules, raw loading and the order category lookup."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import enrich as en
from shoplens.sources import raw, schemas
from tests.fixtures import orders_df, users_df


@pytest.mark.parametrize("n,expected", [(100, [3, 12, 25, 60]), (10, [0, 1, 2, 7])])
def test_loyalty_tiers(spark, n, expected):
    users = users_df(spark, [(i, f"2024-01-{1 + i % 5:02d}") for i in range(1, n + 1)])
    tiers = {r.loyalty_tier: r["count"] for r in en.assign_loyalty_tiers(users).groupBy("loyalty_tier").count().collect()}
    assert [tiers.get(t, 0) for t in ("platinum", "gold", "silver", "bronze")] == expected


def test_loyalty_order_is_signup_then_id(spark):
    users = users_df(spark, [(5, "2024-01-02"), (3, "2024-01-02"), (9, "2024-01-01")] + [(100 + i, "2024-02-01") for i in range(97)])
    tiers = {r.user_id: r.loyalty_tier for r in en.assign_loyalty_tiers(users).collect()}
    assert [tiers[9], tiers[3], tiers[5], tiers[100]] == ["platinum", "platinum", "platinum", "gold"]


def test_loyalty_tiers_of_sparse_ids_on_one_day(spark):
    ids = [(i * 7_919_000_000_033) % (1 << 62) for i in range(1, 1001)]
    users = users_df(spark, [(i, "2024-01-01") for i in ids])
    tiers = {r.user_id: r.loyalty_tier for r in en.assign_loyalty_tiers(users).collect()}
    assert [tiers[i] for i in sorted(ids)] == ["platinum"] * 30 + ["gold"] * 120 + ["silver"] * 250 + ["bronze"] * 600


def test_orders_from_purchases_limits(spark):
    df = spark.createDataFrame(
        [("p1", 1, 1, "purchase", 5.0, 1.0), ("p2", 1, 1, "purchase", 12.0, 5.0), ("p3", 1, 1, "purchase", 2000.0, 0.0),
         ("v1", 1, 1, "visit", 50.0, 0.0)],
        "event_id string, user_id long, product_id long, event_type string, raw_price double, raw_discount double",
    ).withColumn("ts", F.lit(None).cast("timestamp_ntz"))
    got = sorted((r.order_id, r.price, r.discount_amount) for r in en.orders_from_purchases(df).collect())
    assert got == [("o-p1", 9.99, 0.0), ("o-p2", 12.0, 2.01), ("o-p3", 999.99, 0.0)]


def test_categories_and_variants(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "product_id long")
    assert [r.c for r in df.select(en.categorize(F.col("product_id")).alias("c")).collect()] == ["fashion", "electronics", None]
    ev = spark.createDataFrame(
        [("a", 2, "checkout"), ("b", 3, "purchase"), ("c", 4, "visit")], "event_id string, user_id long, event_type string"
    )
    got = {r.event_id: (r.ab_test_id, r.variant) for r in en.assign_variants(ev).collect()}
    assert got == {"a": ("checkout_flow_v2", "variant"), "b": ("checkout_flow_v2", "control"), "c": (None, None)}


def test_product_id_parsing_and_blanks(spark):
    rows = [(f"e{i}", 1, "", "product_view", "home", pid, "home", None, "paid", "mobile", "", "")
            for i, pid in enumerate(["17.0", "17", "", None, "abc", "17.5"])]
    df = spark.createDataFrame(rows, schemas.RAW_EVENTS)
    cleaned = {r.event_id: r for r in raw.clean_events(df.unionByName(df)).collect()}
    assert len(cleaned) == 6
    assert [cleaned[f"e{i}"].product_id for i in range(6)] == [17, 17, None, None, None, None]
    assert all(r.session_id is None and r.variant is None and r.ab_test_id is None for r in cleaned.values())


def test_order_category_lookup(spark):
    events = spark.createDataFrame(
        [(7, "home"), (7, "beauty"), (8, None), (None, "home")], "product_id long, product_category string"
    )
    orders = orders_df(spark, [("a", 1, "2024-01-01", "success", 10.0, 7), ("b", 1, "2024-01-01", "success", 10.0, 99)])
    orders = orders.drop("product_category").unionByName(
        orders_df(spark, [("c", 1, "2024-01-01", "success", 10.0, 7)]).drop("product_category").withColumn(
            "product_id", F.lit(None).cast("long")
        )
    )
    got = sorted((r.order_id, r.product_category) for r in raw.enrich_orders(orders, events).collect())
    assert got == [("a", "beauty"), ("a", "home"), ("b", "unknown"), ("c", "unknown")]


def test_missing_file_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        raw.read_users(spark, str(tmp_path))


def test_csv_round_trip(spark, data_dir, tmp_path):
    users = raw.read_users(spark, f"{data_dir}/sf0.001")
    users.write.option("header", True).csv(str(tmp_path / "shop_users.csv"))
    back = raw.read_users(spark, str(tmp_path), fmt="csv")
    assert back.schema == users.schema
    assert back.exceptAll(users).count() == 0 and users.exceptAll(back).count() == 0
