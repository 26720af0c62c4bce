"""A SparkSession configured for the analytics jobs.

Used by the command line, the tests and the benchmark.  On a cluster, pass
settings through ``spark-submit`` instead; the jobs only rely on what a stock
session provides.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shoplens", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC session time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
