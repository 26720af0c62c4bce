"""Readers and cleaning of the raw shopper, event and order files.

Raw files arrive as the loading jobs receive them: re-delivered rows, blank
strings, product ids as text.  These functions turn them into the typed
``users_raw``, ``events_raw`` and ``orders_raw`` frames.  All of them are lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplens.sources import schemas

BLANK_TO_NULL_COLUMNS = ("session_id", "product_id", "ab_test_id", "variant")
# Zone-less times in CSV: date, space or 'T', time, and 0 to 6 fraction digits.
CSV_TIME_FORMAT = "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS]"
UNKNOWN_CATEGORY = "unknown"
# Event ids that were delivered again are marked in a table of this many 64-bit words.
MARK_WORDS = 1 << 18


def raw_path(raw_dir: str, name: str, fmt: str = "parquet") -> str:
    """Path of raw input ``name`` inside ``raw_dir``."""
    return f"{raw_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read one raw file with a declared schema; a missing file is an error.

    ``fmt`` is ``parquet`` or ``csv`` (headed, as the shop's loaders deliver).
    """
    reader = spark.read.schema(schema)
    try:
        if fmt == "csv":
            df = (
                reader.option("header", True)
                .option("mode", "PERMISSIVE")
                .option("timestampNTZFormat", CSV_TIME_FORMAT)
                .csv(path)
            )
        else:
            df = reader.format(fmt).load(path)
        df.schema  # resolves the path now, so a missing file fails here
    except AnalysisException as exc:
        raise FileNotFoundError(f"raw input not found or unreadable: {path}") from exc
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_users(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """users_raw: every shopper row as stored, typed."""
    return read_raw(spark, raw_path(raw_dir, schemas.USERS_FILE, fmt), schemas.RAW_USERS, fmt)


def read_raw_events(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """The clickstream file as delivered, re-deliveries and blanks included."""
    return read_raw(spark, raw_path(raw_dir, schemas.EVENTS_FILE, fmt), schemas.RAW_EVENTS, fmt)


def read_raw_orders(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """The order file as delivered, repeated rows included."""
    return read_raw(spark, raw_path(raw_dir, schemas.ORDERS_FILE, fmt), schemas.RAW_ORDERS, fmt)


def blank_to_null(df: DataFrame, cols=BLANK_TO_NULL_COLUMNS) -> DataFrame:
    """Turn empty strings into null in ``cols``; other text is not trimmed."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in cols})


def parse_product_id(col):
    """Product id text as bigint: '17' and '17.0' give 17; other text gives null.

    The digits are cast as they stand, so ids beyond 2^53 keep every digit.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(F.regexp_extract(c, r"^\s*([+-]?\d+)(?:\.0*)?\s*$", 1), F.lit("")).try_cast("bigint")


def delivered_again(raw_events: DataFrame, repeated: bool) -> DataFrame:
    """The rows whose event id may stand on several rows, or (``repeated=False``) the others.

    Only hashes of the ids are shuffled and counted.  Those found more than once set a bit in a table of
    at most ``MARK_WORDS`` rows, small enough to broadcast however many events there are.  Ids may share
    a bit, so a few single events count as repeated; no repeated event ever counts as single.
    """

    def word(h):
        return h.bitwiseAND(F.lit(MARK_WORDS - 1))

    def bit(h):
        return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 58).cast("int"))

    found = raw_events.select(F.xxhash64("event_id").alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    marks = (
        found.where(F.col("_n") > 1)
        .groupBy(word(F.col("_hash")).alias("_word"))
        .agg(F.bit_or(bit(F.col("_hash"))).alias("_bits"))
    )
    own = F.xxhash64("event_id")
    marked = (word(own) == F.col("_word")) & (F.col("_bits").bitwiseAND(bit(own)) != 0)
    return raw_events.join(F.broadcast(marks), marked, "left_semi" if repeated else "left_anti")


def clean_events(raw_events: DataFrame, columns=None) -> DataFrame:
    """events_raw: blanks to null, product ids parsed, re-delivered events counted once.

    Copies of an event are identical in every column, so a distinct over the
    event id and any other columns keeps exactly one row per event.  It plans
    as a hash aggregate without buffers that combines copies map-side before
    the shuffle, so even one event delivered a very large number of times
    does not pile up in a single task.  ``columns`` limits the result (the
    event id is always kept) so that the scan reads only what is needed.

    Whole events are wide, and few are delivered again: without ``columns``,
    only these go through the distinct.  All others stay where they were read,
    neither held in memory nor shuffled, and keep the order of the file.
    """
    names = schemas.EVENTS.fieldNames()
    wanted = [c for c in names if columns is None or c in columns or c == "event_id"]

    def typed(rows: DataFrame) -> DataFrame:
        cleaned = blank_to_null(rows, [c for c in BLANK_TO_NULL_COLUMNS if c in wanted])
        if "product_id" in wanted:
            cleaned = cleaned.withColumn("product_id", parse_product_id("product_id"))
        return cleaned.select(*wanted)

    if columns is not None:
        return typed(raw_events).distinct()
    single, repeated = (delivered_again(raw_events, x) for x in (False, True))
    return typed(single).unionByName(typed(repeated).distinct())


def read_events(spark: SparkSession, raw_dir: str, fmt: str = "parquet", columns=None) -> DataFrame:
    """events_raw from the raw clickstream file (optionally only some columns)."""
    return clean_events(read_raw_events(spark, raw_dir, fmt), columns)


def product_dimension(events: DataFrame) -> DataFrame:
    """Distinct (product_id, product_category) pairs of the events with both present."""
    return (
        events.select("product_id", "product_category")
        .where(F.col("product_id").isNotNull() & F.col("product_category").isNotNull())
        .distinct()
    )


def enrich_orders(orders: DataFrame, events: DataFrame) -> DataFrame:
    """orders_raw: each distinct order with its product category looked up from the events.

    A product logged under k categories yields k rows for its order; an order
    without a match (or without a product) gets 'unknown'.  The lookup is a
    distinct aggregate of the product catalogue; adaptive execution turns the
    join into a broadcast when its measured size is small.
    """
    dim = product_dimension(events)
    joined = orders.distinct().join(dim, on="product_id", how="left")
    return joined.select(
        "order_id",
        "user_id",
        "product_id",
        F.coalesce(F.col("product_category"), F.lit(UNKNOWN_CATEGORY)).alias("product_category"),
        "price",
        "quantity",
        "discount_amount",
        "ts",
        "payment_status",
    )


def read_orders(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """orders_raw from the raw order and event files."""
    events = read_events(spark, raw_dir, fmt, columns=("product_id", "product_category"))
    return enrich_orders(read_raw_orders(spark, raw_dir, fmt), events)


def distinct_orders(spark: SparkSession, raw_dir: str, fmt: str = "parquet") -> DataFrame:
    """The raw orders, each distinct order_id once, without the category lookup.

    Repeated orders are identical in every column, so a distinct over all
    columns is exact and combines copies map-side.
    """
    return read_raw_orders(spark, raw_dir, fmt).distinct()
