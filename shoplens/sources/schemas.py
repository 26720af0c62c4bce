"""Declared schemas of the raw inputs and of the typed tables built from them.

Raw files are never read with schema inference: a declared schema fixes
column names and types, so a malformed file fails fast instead of silently
changing type.  Ids are 64-bit.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw shopper profiles, one row per registered shopper.
RAW_USERS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("signup_date", DateType()),
        StructField("device", StringType()),
        StructField("country", StringType()),
        StructField("loyalty_tier", StringType()),
    ]
)

# Raw clickstream events; product_id arrives as text ("17", "17.0", "").
RAW_EVENTS = StructType(
    [
        StructField("event_id", StringType()),
        StructField("user_id", LongType()),
        StructField("session_id", StringType()),
        StructField("event_type", StringType()),
        StructField("page", StringType()),
        StructField("product_id", StringType()),
        StructField("product_category", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("source", StringType()),
        StructField("device", StringType()),
        StructField("ab_test_id", StringType()),
        StructField("variant", StringType()),
    ]
)

# Raw order lines.
RAW_ORDERS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("user_id", LongType()),
        StructField("product_id", LongType()),
        StructField("price", DoubleType()),
        StructField("quantity", IntegerType()),
        StructField("discount_amount", DoubleType()),
        StructField("ts", TimestampNTZType()),
        StructField("payment_status", StringType()),
    ]
)

USERS = RAW_USERS

EVENTS = StructType(
    [f if f.name != "product_id" else StructField("product_id", LongType()) for f in RAW_EVENTS.fields]
)

ORDERS = StructType(
    [
        StructField("order_id", StringType()),
        StructField("user_id", LongType()),
        StructField("product_id", LongType()),
        StructField("product_category", StringType()),
        StructField("price", DoubleType()),
        StructField("quantity", IntegerType()),
        StructField("discount_amount", DoubleType()),
        StructField("ts", TimestampNTZType()),
        StructField("payment_status", StringType()),
    ]
)

CATEGORY_LIST = ArrayType(StringType())

# File names of the raw inputs inside a raw-data folder.
USERS_FILE = "shop_users"
EVENTS_FILE = "web_events"
ORDERS_FILE = "shop_orders"
