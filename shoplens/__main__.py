"""Command line: run the nightly chain or one named analysis over a raw-data folder.

    python -m shoplens nightly RAW_DIR [--store ROOT]
    python -m shoplens query NAME RAW_DIR [--out PATH] [--limit N]
    python -m shoplens list

``query`` shows the result, or writes it as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import logging

from shoplens.plans import jobs, queries


def analyses() -> dict:
    """Every named analysis: the lazy ones in plans.queries and the stored-table jobs."""
    names = {
        n: f
        for n, f in inspect.getmembers(queries, inspect.isfunction)
        if f.__module__ == queries.__name__ and not n.startswith("_")
    }
    for n in (
        "load_users", "load_events", "load_orders", "load_raw_tables", "sessionize_events", "build_funnel_sessions",
        "build_cohort_retention", "export_funnel_metrics", "export_cohort_retention", "export_ab_test_summary",
        "quarantine_invalid_events", "table_counts", "nightly_refresh", "validate_loaded_tables", "materialize_tables",
        "build_star_schema", "build_shopper_profiles", "reconcile_orders_with_events", "ab_test_report",
    ):
        names[n] = getattr(jobs, n)
    from shoplens.streaming import monitor, sessions

    names["streaming_sessions"] = sessions.streaming_sessions
    names["streaming_funnel_metrics"] = sessions.streaming_funnel_metrics
    names["streaming_experiment_monitor"] = monitor.streaming_experiment_monitor
    return names


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens")
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly", help="load, build and export everything")
    nightly.add_argument("raw_dir")
    nightly.add_argument("--store", help="root folder for stored tables")
    one = sub.add_parser("query", help="run one named analysis")
    one.add_argument("name")
    one.add_argument("raw_dir")
    one.add_argument("--out", help="write the result as Parquet here")
    one.add_argument("--limit", type=int, default=20, help="rows to show")
    sub.add_parser("list", help="list the named analyses")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(analyses())))
        return

    from shoplens.session import build_session
    from shoplens.sources.store import TableStore

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session()
    if args.command == "nightly":
        store = TableStore(spark, args.store) if args.store else None
        jobs.nightly_refresh(spark, args.raw_dir, store).show(truncate=False)
        return
    result = analyses()[args.name](spark, args.raw_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.limit, truncate=False)


if __name__ == "__main__":
    main()
