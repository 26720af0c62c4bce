"""Stored tables, views and CSV exports.

A :class:`TableStore` keeps each result as a Parquet folder under one root
(by default ``<spark.sql.warehouse.dir>/shoplens``).  Every write makes a new
version in a folder of its own, and the committer's ``_SUCCESS`` marker, written
last, publishes it.  Runs can therefore overlap, a stopped run leaves the
previous version in force, and DataFrames read earlier stay readable.  Old
versions are kept until the owner of the folder removes them.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

log = logging.getLogger("shoplens")

DEFAULT_NAMESPACE = "shoplens"


def default_root(spark: SparkSession) -> str:
    """Shared folder for stored tables: a namespace under the session's warehouse directory."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/{DEFAULT_NAMESPACE}"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a folder under the warehouse is used and
    registered, so streaming progress and checkpoints still land on shared
    storage rather than a machine-local temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    chosen = f"{default_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(chosen)
    spark.conf.set("spark.checkpoint.dir", chosen)
    return chosen


class TableStore:
    """Parquet tables by name under ``root``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")
        self._written: dict[str, str] = {}

    def new_version(self, name: str) -> str:
        """A folder that no other run writes to; later versions sort after earlier ones."""
        return f"{self.root}/{name}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def path(self, name: str) -> str:
        """What this store wrote last under ``name``, or else the newest complete version."""
        if name in self._written:
            return self._written[name]
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        marks = hadoop.Path(f"{self.root}/{name}/v*/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks)
        versions = sorted(str(x.getPath().getParent()) for x in found or ())
        return versions[-1] if versions else f"{self.root}/{name}"

    def published(self, name: str, path: str) -> None:
        """Let this store read ``name`` from the version it has just completed."""
        self._written[name] = path

    def write(self, df: DataFrame, name: str, sort_by=None, partition_by=None) -> int:
        """Publish ``df`` as the new version of ``name`` and return its row count.

        ``sort_by`` sorts the table as a whole: its part files, taken by name, hold consecutive
        ranges.  The count is gathered while writing (``observe``), so the data is not scanned
        twice; it follows the sort, whose sampling would otherwise be counted as well.
        """
        obs = Observation(f"rows_{name}")
        out = df.orderBy(*sort_by) if sort_by else df
        out = out.observe(obs, F.count(F.lit(1)).alias("rows"))
        path, writer = self.new_version(name), out.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.published(name, path)
        rows = int(obs.get["rows"])
        log.info("stored %s: %d rows", name, rows)
        return rows

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        """True when table ``name`` was written completely."""
        try:
            self.spark.read.text(f"{self.path(name)}/_SUCCESS").schema
            self.spark.read.parquet(self.path(name)).schema
        except AnalysisException:
            return False
        return True


def materialize_table(store: TableStore, df: DataFrame, name: str, order_by=None, partition_by=None) -> int:
    """Replace stored table ``name`` with ``df``, sorted by ``order_by``, and return its row count.

    A sorted table costs one more shuffle when it is stored; a reader of a few shoppers or weeks then
    skips all other row groups by their statistics.
    """
    return store.write(df, name, sort_by=order_by, partition_by=partition_by)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` queryable in SQL as ``name`` for this session."""
    df.createOrReplaceTempView(name)
    return df


def export_csv(df: DataFrame, path: str, sort_by=None) -> None:
    """Write a dashboard summary as one headed CSV file, replacing the old one.

    Summaries are small; one shuffle gathers them into a single sorted file
    while the upstream work keeps its parallelism.
    """
    out = df.repartition(1)
    if sort_by:
        out = out.sortWithinPartitions(*sort_by)
    # Microseconds are kept; Spark's default zone-less format stops at milliseconds.
    out.write.mode("overwrite").option("header", True).option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)
