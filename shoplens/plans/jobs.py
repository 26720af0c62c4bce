"""Batch jobs from raw files to stored tables and dashboard exports.

:class:`Refresh` runs the chain for one raw-data folder.  Each stage reads the
table the previous stage stored, so lineage is cut at every stage and a
failed task only recomputes its own stage.  Every write replaces its table:
rerunning after a stop at any point gives the same tables and counts as an
uninterrupted run, without duplicates or partial results.

Stage order: users_raw, events_raw, orders_raw (needs events), user_sessions,
funnel_sessions, the five cohort tables, then the three exports.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shoplens.operators import cohorts as co
from shoplens.operators import experiments as ex
from shoplens.operators import funnel as fu
from shoplens.operators import quality as qa
from shoplens.operators import star
from shoplens.operators.profiles import shopper_profiles
from shoplens.operators.quality import retention_bounds_check
from shoplens.operators.sessions import sessionize
from shoplens.sources import raw
from shoplens.sources.store import TableStore, export_csv, materialize_table, publish_view

log = logging.getLogger("shoplens")

RAW_TABLES = ("users_raw", "events_raw", "orders_raw")
ANALYSIS_TABLES = RAW_TABLES + ("user_sessions", "funnel_sessions", "cohort_retention_rates")
# The stored analytics tables and the order in which analysts read each.
TABLE_ORDER = {
    "user_sessions": ("user_id", "session_index", "ts", "event_id"),
    "funnel_sessions": ("user_id", "session_index"),
    "cohort_users": ("cohort_week", "user_id"),
    "cohort_activity": ("user_id", "activity_week"),
    "cohort_retention": ("cohort_week", "cohort_index"),
    "cohort_sizes": ("cohort_week",),
    "cohort_retention_rates": ("cohort_week", "cohort_index"),
}
COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


class Refresh:
    """The stored-table chain for one raw-data folder.

    ``store`` defaults to a namespace under the session's warehouse
    directory; ``fmt`` is the raw file format (``parquet`` or ``csv``).
    """

    def __init__(self, spark: SparkSession, raw_dir: str, store: TableStore | None = None, fmt: str = "parquet"):
        self.spark = spark
        self.raw_dir = raw_dir
        self.store = store or TableStore(spark)
        self.fmt = fmt
        self.counts: dict[str, int] = {}

    # -- helpers -----------------------------------------------------------
    def _stored(self, name: str, build, order_by=None, in_order: bool = False) -> DataFrame:
        """Store what ``build`` returns, unless this run has; ``in_order``: it comes in the table's order."""
        if name not in self.counts:
            order = None if in_order else order_by or TABLE_ORDER.get(name)
            self.counts[name] = materialize_table(self.store, build(), name, order_by=order)
        return self.store.read(name)

    def _export(self, name: str, df: DataFrame, view: str, sort_by) -> DataFrame:
        publish_view(df, view)
        path = self.store.new_version(f"exports/{name}")
        export_csv(df, path, sort_by=sort_by)
        self.store.published(f"exports/{name}", path)
        self.counts[name] = self.spark.read.option("header", True).csv(path).count()
        log.info("exported %s: %d rows", name, self.counts[name])
        return df

    def report(self, names) -> DataFrame:
        """(table_name, row_count) of the results produced in this run."""
        return self.spark.createDataFrame([(n, self.counts[n]) for n in names], COUNT_SCHEMA)

    # -- load -----------------------------------------------------------------
    def users(self) -> DataFrame:
        return self._stored("users_raw", lambda: raw.read_users(self.spark, self.raw_dir, self.fmt))

    def events(self, log_types: bool = True) -> DataFrame:
        first = "events_raw" not in self.counts
        df = self._stored("events_raw", lambda: raw.read_events(self.spark, self.raw_dir, self.fmt))
        if first and log_types:
            by_type = df.groupBy("event_type").count().orderBy("event_type").collect()
            log.info("events_raw per event_type: %s", {r["event_type"]: r["count"] for r in by_type})
        return df

    def orders(self) -> DataFrame:
        events = self.events()
        return self._stored(
            "orders_raw",
            lambda: raw.enrich_orders(raw.read_raw_orders(self.spark, self.raw_dir, self.fmt), events),
        )

    def check_inputs(self) -> None:
        """Fail before anything is written when one of the three raw files is missing."""
        raw.read_users(self.spark, self.raw_dir, self.fmt)
        raw.read_raw_events(self.spark, self.raw_dir, self.fmt)
        raw.read_raw_orders(self.spark, self.raw_dir, self.fmt)

    def load_raw_tables(self) -> DataFrame:
        self.validation_report()
        return self.report(RAW_TABLES)

    def validation_report(self) -> DataFrame:
        """Load the three tables, then log and return the checks on them."""
        self.check_inputs()
        self.users()
        self.events(log_types=False)  # the report counts them
        self.orders()
        # The report has a row per event type and arm.
        report = qa.loading_report(self.events(), {n: self.counts[n] for n in RAW_TABLES})
        self._stored("loading_report", lambda: report, order_by=("section", "item"))
        lines = self.store.read("loading_report").orderBy("section", "item").collect()
        log.info("events_raw per event_type: %s", {x["item"]: x["count"] for x in lines if x["section"] == "event_type"})
        for x in lines:
            log.info("%s %s: %s of %s (%s%%)", *x) if x.total is not None else log.info("%s %s: %s", *x[:3])
        return self.store.read("loading_report")

    def quarantine(self) -> DataFrame:
        """Store events_clean and events_quarantine from events_raw and users_raw.

        Both come from events_checked, so that the events are joined with the shoppers once.
        """
        events, users = self.events(), self.users()
        checked = self._stored("events_checked", lambda: qa.event_problems(events, users))
        self._stored("events_quarantine", lambda: qa.rejected_events(checked))
        self._stored("events_clean", lambda: qa.accepted_events(checked))
        quarantined = self.store.read("events_quarantine")
        by_reason = quarantined.groupBy("reason").count().orderBy("reason").collect()
        log.info("quarantined events per reason: %s", {r["reason"]: r["count"] for r in by_reason})
        return quarantined

    # -- sessions and funnel ---------------------------------------------------
    def user_sessions(self) -> DataFrame:
        events = self.events()
        return self._stored("user_sessions", lambda: sessionize(events, in_order=True), in_order=True)

    def funnel_sessions(self) -> DataFrame:
        sessions = self.user_sessions()
        return self._stored("funnel_sessions", lambda: fu.funnel_sessions(sessions))

    # -- cohorts -------------------------------------------------------------------
    def cohort_retention(self) -> DataFrame:
        users, orders = self.users(), self.orders()
        cohorts = self._stored("cohort_users", lambda: co.cohort_users(users))
        activity = self._stored("cohort_activity", lambda: co.cohort_activity(orders))
        retention = self._stored("cohort_retention", lambda: co.cohort_retention(cohorts, activity))
        sizes = self._stored("cohort_sizes", lambda: co.cohort_sizes(cohorts))
        rates = self._stored("cohort_retention_rates", lambda: co.cohort_retention_rates(retention, sizes))
        self._check_rates(rates)
        return rates

    def _check_rates(self, rates: DataFrame) -> None:
        invalid = retention_bounds_check(rates).first()["invalid_count"]
        if invalid:
            log.warning("%d retention rates are above 1", invalid)
        w0 = co.week0_summary(rates).first()
        log.info("week-0 retention: mean %s, min %s, max %s", w0["avg_week0"], w0["min_week0"], w0["max_week0"])

    def analytics_tables(self) -> DataFrame:
        """Store the seven analytics tables, each sorted as a whole, and report their row counts."""
        self.check_inputs()
        self.funnel_sessions()
        self.cohort_retention()
        return self.report(TABLE_ORDER)

    # -- star schema and reconciliation ------------------------------------------------
    def star_schema(self) -> DataFrame:
        """Store the order and session facts with their dimensions, check all keys and return the order facts."""
        self.check_inputs()
        users, events = self.users(), self.events()
        orders = raw.distinct_orders(self.spark, self.raw_dir, self.fmt)
        sessions = self._stored(
            "fact_sessions", lambda: fu.funnel_sessions_from_events(events), order_by=TABLE_ORDER["funnel_sessions"]
        )
        products = self._stored("dim_products", lambda: star.dim_products(events, orders))
        sales = self._stored("fact_orders", lambda: star.fact_orders(orders, sessions, products))
        people = self._stored("dim_users", lambda: star.dim_users(users, sales, sessions))
        dates = self._stored("dim_dates", lambda: star.dim_dates(sales, sessions))
        started = F.to_date("session_start_ts")
        for fact, frame, fact_key, dimension, key in (
            ("fact_orders", sales, "user_id", people, "user_id"),
            ("fact_orders", sales, "product_id", products, "product_id"),
            ("fact_orders", sales, "order_date", dates, "date"),
            ("fact_sessions", sessions, "user_id", people, "user_id"),
            ("fact_sessions", sessions, started, dates, "date"),
        ):
            wrong = star.unmatched_keys(frame, fact_key, dimension, key).head(5)
            if wrong:
                raise ValueError(f"{fact} has keys without exactly one row of the dimension by {key}: {wrong}")
        return sales

    def shopper_profiles(self) -> DataFrame:
        """Store one profile per shopper."""
        self.check_inputs()
        users, events, funnel = self.users(), self.events(), self.funnel_sessions()
        orders = raw.distinct_orders(self.spark, self.raw_dir, self.fmt)
        return self._stored("shopper_profiles", lambda: shopper_profiles(users, events, funnel, orders), order_by=("user_id",))

    def reconciliation(self) -> DataFrame:
        """Store the moments at which purchase events and orders disagree, and log their number per problem."""
        self.check_inputs()
        events = raw.read_events(self.spark, self.raw_dir, self.fmt, ("user_id", "event_type", "ts"))
        orders = raw.distinct_orders(self.spark, self.raw_dir, self.fmt)
        found = self._stored("order_event_mismatches", lambda: qa.reconcile_orders_with_events(events, orders))
        per_problem = {r["problem"]: r["count"] for r in found.groupBy("problem").count().collect()}
        log.info("purchases and orders that disagree, rows per problem: %s", per_problem or "none")
        return found

    def ab_test_report(self) -> DataFrame:
        """The checkout experiment in one row, from the stored funnel_sessions."""
        return ex.ab_test_report(ex.experiment_population(self.funnel_sessions()))

    # -- exports ---------------------------------------------------------------------
    def export_funnel_metrics(self) -> DataFrame:
        metrics = fu.funnel_metrics(self.funnel_sessions())
        return self._export(
            "funnel_metrics_export", metrics, "v_funnel_metrics", ["session_date", "source", "device"]
        )

    def export_cohort_retention(self) -> DataFrame:
        rates = self.cohort_retention()
        return self._export("cohort_retention_export", rates, "v_cohort_retention", ["cohort_week", "cohort_index"])

    def export_ab_test_summary(self) -> DataFrame:
        summary = ex.ab_test_summary(self.funnel_sessions())
        return self._export("ab_test_summary_export", summary, "v_ab_test_summary", ["ab_test_id", "variant"])

    def nightly(self) -> DataFrame:
        self.load_raw_tables()
        publish_views(self.funnel_sessions(), self.cohort_retention())
        self.export_funnel_metrics()
        self.export_cohort_retention()
        self.export_ab_test_summary()
        return self.report(
            RAW_TABLES
            + (
                "user_sessions",
                "funnel_sessions",
                "cohort_retention_rates",
                "funnel_metrics_export",
                "cohort_retention_export",
                "ab_test_summary_export",
            )
        )


def publish_views(funnel: DataFrame, rates: DataFrame) -> dict[str, DataFrame]:
    """Make the four dashboard views queryable in SQL: funnel metrics, cohort retention,
    the A/B summary and the A/B session detail."""
    views = {
        "v_funnel_metrics": fu.funnel_metrics(funnel),
        "v_cohort_retention": rates,
        "v_ab_test_summary": ex.ab_test_summary(funnel),
        "v_ab_test_detailed": ex.ab_test_detailed(funnel),
    }
    for name, df in views.items():
        publish_view(df, name)
    return views


def nightly_refresh(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run the whole chain and report each result's row count."""
    return Refresh(spark, raw_dir, store).nightly()


def load_raw_tables(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load users, events and orders into stored tables and report their row counts."""
    return Refresh(spark, raw_dir, store).load_raw_tables()


def validate_loaded_tables(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the three tables and return the validation report on them."""
    return Refresh(spark, raw_dir, store).validation_report()


def materialize_tables(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the seven analytics tables in reading order and report their row counts."""
    return Refresh(spark, raw_dir, store).analytics_tables()


def build_star_schema(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the dashboards' facts and dimensions and return the order facts."""
    return Refresh(spark, raw_dir, store).star_schema()


def build_shopper_profiles(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store and return one profile per shopper."""
    return Refresh(spark, raw_dir, store).shopper_profiles()


def reconcile_orders_with_events(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store and return the moments at which purchase events and orders disagree."""
    return Refresh(spark, raw_dir, store).reconciliation()


def ab_test_report(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the chain up to funnel_sessions and return the checkout experiment's report."""
    return Refresh(spark, raw_dir, store).ab_test_report()


def load_users(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the typed shopper table users_raw and return it."""
    return Refresh(spark, raw_dir, store).users()


def load_events(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the cleaned event table events_raw and return it."""
    return Refresh(spark, raw_dir, store).events()


def load_orders(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store events_raw, then orders_raw with looked-up categories, and return orders_raw."""
    return Refresh(spark, raw_dir, store).orders()


def sessionize_events(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store events_raw and the sessionized user_sessions, and return user_sessions."""
    return Refresh(spark, raw_dir, store).user_sessions()


def build_funnel_sessions(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the chain up to funnel_sessions and return it."""
    return Refresh(spark, raw_dir, store).funnel_sessions()


def build_cohort_retention(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the cohort tables up to cohort_retention_rates and return the rates."""
    return Refresh(spark, raw_dir, store).cohort_retention()


def export_funnel_metrics(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish v_funnel_metrics, write its CSV and return it."""
    return Refresh(spark, raw_dir, store).export_funnel_metrics()


def export_cohort_retention(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish v_cohort_retention (after the bounds check), write its CSV and return it."""
    return Refresh(spark, raw_dir, store).export_cohort_retention()


def export_ab_test_summary(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish v_ab_test_summary, write its CSV and return it."""
    return Refresh(spark, raw_dir, store).export_ab_test_summary()


def quarantine_invalid_events(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the clean and quarantined events and return one row per (event, broken rule)."""
    return Refresh(spark, raw_dir, store).quarantine()


def table_counts(spark: SparkSession, raw_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build the analysis tables for ``raw_dir``, then report their presence and size.

    The check itself (:func:`shoplens.operators.quality.table_counts`) only
    looks at the store and reports missing tables instead of failing.
    """
    from shoplens.operators.quality import table_counts as counts

    refresh = Refresh(spark, raw_dir, store)
    refresh.funnel_sessions()
    refresh.cohort_retention()
    return counts(spark, refresh.store, ANALYSIS_TABLES)
