"""Physical plans: pruned scans, no Python evaluation, bounded exchanges."""

from __future__ import annotations

from shoplens.operators import sessions as se
from shoplens.plans import queries as q
from shoplens.sources import raw


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_funnel_plan_is_jvm_only_and_pruned(spark, data_dir):
    text = plan(q.funnel_metrics(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in text and "ArrowEval" not in text
    assert "page" not in text.split("ReadSchema")[1].split("\n")[0]


def test_sessionization_windows_are_partitioned_by_user_and_slice(spark, data_dir):
    text = plan(q.user_sessions(spark, f"{data_dir}/sf0.001"))
    assert "hashpartitioning(user_id" in text
    assert "SinglePartition" not in text


def test_events_delivered_once_stay_where_they_were_read(spark):
    events = spark.range(0, 5000, 1, 4).selectExpr("concat('e', id) AS event_id", "id AS user_id", "cast(id AS string) AS product_id")
    for name in ("session_id", "event_type", "page", "product_category", "source", "device", "ab_test_id", "variant"):
        events = events.selectExpr("*", f"'' AS {name}")
    events = events.selectExpr("*", "timestamp_ntz'2024-01-01 00:00:00' AS ts")
    got = [r.user_id for r in raw.clean_events(events.unionByName(events.where("user_id = 7"))).collect()]
    assert sorted(got) == list(range(5000))
    # Events that share the mark of the repeated one come last, with it; they are very few.
    stayed = got[:-10]
    assert 7 not in stayed and stayed == sorted(stayed)


def test_sorted_sessions_take_one_shuffle_of_the_events(spark, data_dir):
    stored = spark.read.parquet(f"{data_dir}/sf0.001/web_events.parquet")
    text = plan(se.sessionize(stored, in_order=True))
    assert text.count("rangepartitioning") == 1 and "Join" not in text
    shuffled = text.split("rangepartitioning")[1]
    # The other two shuffles hold a row per shopper and half-hour, made from user and time alone.
    assert shuffled.count("Exchange") == 2
    assert "event_id" not in shuffled.split("Exchange", 1)[1]


def test_funnel_sessions_shuffles_events_twice_at_most(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(q.funnel_sessions(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # de-duplication, (user, slice) window, fragments by user; nothing else
    assert text.count("Exchange hashpartitioning") == 3
    assert "SinglePartition" not in text
    assert text.count("FileScan") == 1


def test_loyalty_ranking_has_no_global_sort_of_users(spark, data_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan(q.assign_loyalty_tiers(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "rangepartitioning" not in text
    # the only single-partition window runs over (signup day, id chunk) counts
    single = text.split("SinglePartition")
    assert len(single) <= 2
