"""Stored-table jobs: the nightly chain, reruns, exports and the table check."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from shoplens.operators.quality import table_counts
from shoplens.plans import jobs, queries as q
from shoplens.sources.store import TableStore


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_nightly_refresh_and_rerun(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    store = TableStore(spark, tempfile.mkdtemp(prefix="shoplens-store-"))
    first = counts(jobs.nightly_refresh(spark, sf, store))
    assert first["users_raw"] == q.users(spark, sf).count()
    assert first["events_raw"] == q.events(spark, sf).count()
    assert first["user_sessions"] == first["events_raw"]
    assert first["funnel_sessions"] == q.funnel_sessions(spark, sf).count()
    assert first["funnel_metrics_export"] == q.funnel_metrics(spark, sf).count()
    assert first["cohort_retention_export"] == first["cohort_retention_rates"]
    second = counts(jobs.nightly_refresh(spark, sf, store))
    assert first == second
    assert spark.table("v_funnel_metrics").count() == first["funnel_metrics_export"]
    assert os.path.isdir(f"{store.root}/exports/ab_test_summary_export")
    stored = store.read("funnel_sessions")
    assert stored.exceptAll(q.funnel_sessions(spark, sf)).count() == 0


def test_table_counts_reports_missing_tables(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="shoplens-store-"))
    store.write(spark.range(3), "users_raw")
    got = {r.table_name: (r.present, r.row_count) for r in table_counts(spark, store, ["users_raw", "events_raw"]).collect()}
    assert got == {"users_raw": (True, 3), "events_raw": (False, None)}


def test_quarantine_job_splits_events(spark, data_dir):
    sf = f"{data_dir}/odd"
    store = TableStore(spark, tempfile.mkdtemp(prefix="shoplens-store-"))
    quarantined = jobs.quarantine_invalid_events(spark, sf, store)
    events = q.events(spark, sf)
    clean = store.read("events_clean")
    bad_ids = quarantined.select("event_id").distinct()
    assert clean.count() + bad_ids.count() == events.count()
    assert clean.join(bad_ids, "event_id").count() == 0
    assert set(r.reason for r in quarantined.select("reason").distinct().collect()) <= {
        "unknown_event_type", "unknown_user", "missing_product", "before_signup"
    }


def test_views_are_published(spark, data_dir):
    sf = f"{data_dir}/sf0.001"
    jobs.publish_views(q.funnel_sessions(spark, sf), q.retention_rates(spark, sf))
    for name in ("v_funnel_metrics", "v_cohort_retention", "v_ab_test_summary", "v_ab_test_detailed"):
        assert spark.sql(f"SELECT count(*) AS n FROM {name}").first().n > 0


def test_runs_on_two_folders_stay_readable(spark, data_dir):
    root = tempfile.mkdtemp(prefix="shoplens-store-")
    first = jobs.load_users(spark, f"{data_dir}/sf0.001", TableStore(spark, root))
    want = first.count()
    second = jobs.load_users(spark, f"{data_dir}/odd", TableStore(spark, root))
    assert first.count() == want
    assert TableStore(spark, root).read("users_raw").count() == second.count()


def test_missing_orders_leave_every_table_untouched(spark, data_dir):
    raw_dir, root = tempfile.mkdtemp(prefix="raw-"), tempfile.mkdtemp(prefix="shoplens-store-")
    for name in ("shop_users", "web_events"):
        os.symlink(f"{data_dir}/sf0.001/{name}.parquet", f"{raw_dir}/{name}.parquet")
    with pytest.raises(FileNotFoundError):
        jobs.load_raw_tables(spark, raw_dir, TableStore(spark, root))
    assert os.listdir(root) == []


def test_analytics_tables_are_sorted_as_a_whole(spark, data_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="shoplens-store-"))
    first = counts(jobs.materialize_tables(spark, f"{data_dir}/odd", store))
    assert set(first) == set(jobs.TABLE_ORDER)
    for name, order in jobs.TABLE_ORDER.items():
        folder = store.path(name)
        parts = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
        rows = [r for f in parts for r in pq.read_table(f"{folder}/{f}", columns=list(order)).to_pylist()]
        keys = [tuple(r[c] for c in order) for r in rows]
        assert len(keys) == first[name] and keys == sorted(keys), name
    assert counts(jobs.materialize_tables(spark, f"{data_dir}/odd", store)) == first


def test_star_schema_keys_stand_once_in_their_dimensions(spark, data_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="shoplens-store-"))
    orders = jobs.build_star_schema(spark, f"{data_dir}/odd", store).toPandas()
    sessions, users, products, dates = (
        store.read(n).toPandas() for n in ("fact_sessions", "dim_users", "dim_products", "dim_dates")
    )
    assert orders.order_id.is_unique and len(orders) == q.distinct_orders(spark, f"{data_dir}/odd").count()
    for table, key in ((users, "user_id"), (products, "product_id"), (dates, "date")):
        assert table[key].is_unique
    assert set(orders.user_id) | set(sessions.user_id) <= set(users.user_id)
    assert set(orders.product_id.dropna()) <= set(products.product_id)
    assert set(orders.order_date) | set(sessions.session_start_ts.dt.date) <= set(dates.date)
    assert min(dates.date) == min(orders.order_date.min(), sessions.session_start_ts.dt.date.min())


def test_loading_logs_the_validation_report(spark, data_dir, caplog):
    store = TableStore(spark, tempfile.mkdtemp(prefix="shoplens-store-"))
    with caplog.at_level("INFO", logger="shoplens"):
        loaded = counts(jobs.load_raw_tables(spark, f"{data_dir}/odd", store))
    assert f"rows events_raw: {loaded['events_raw']}" in caplog.messages
    assert any(m.startswith("ab_coverage checkout: ") for m in caplog.messages)
    # The types come from the stored report, not from another pass over the events.
    types = {r["event_type"]: r["count"] for r in store.read("events_raw").groupBy("event_type").count().orderBy("event_type").collect()}
    reported = next(i for i, m in enumerate(caplog.messages) if m.startswith("stored loading_report: "))
    assert [i > reported for i, m in enumerate(caplog.messages) if m == f"events_raw per event_type: {types}"] == [True]


def test_experiment_report_stores_its_sessions(spark, data_dir):
    store = TableStore(spark, tempfile.mkdtemp(prefix="shoplens-store-"))
    report = jobs.ab_test_report(spark, f"{data_dir}/odd", store).collect()
    assert store.exists("funnel_sessions")
    assert report == q.ab_test_report(spark, f"{data_dir}/odd").collect()
