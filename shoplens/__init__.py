"""shoplens: product analytics for clickstream and order tables on Apache Spark.

The library turns raw shopper, event and order tables into sessions, funnel
conversion, cohort retention and A/B experiment statistics.  Every operator is
a lazy ``DataFrame -> DataFrame`` function built from Spark's DataFrame API, so
Catalyst plans the whole chain and nothing is collected to the driver.

Layout:

* ``shoplens.functions`` -- column expressions: exact rounding, calendar
  buckets, normal tail probabilities.
* ``shoplens.sources`` -- declared schemas, raw readers and the stored-table
  layer (Parquet tables, views, CSV exports).
* ``shoplens.operators`` -- sessions, funnels, cohorts, experiments, bootstrap,
  data quality, enrichment and activity metrics.
* ``shoplens.plans`` -- jobs that chain operators from raw files to stored
  tables, and one ``(spark, raw_dir)`` function per named query.
* ``shoplens.streaming`` -- Structured Streaming versions of the sessions,
  funnel dashboard and experiment monitor.
"""

__version__ = "0.1.3"
