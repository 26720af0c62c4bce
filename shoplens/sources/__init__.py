"""Declared schemas, raw readers and the stored-table layer."""

from shoplens.sources.raw import (
    blank_to_null,
    clean_events,
    distinct_orders,
    enrich_orders,
    parse_product_id,
    product_dimension,
    read_events,
    read_orders,
    read_raw,
    read_raw_events,
    read_raw_orders,
    read_users,
)
from shoplens.sources.store import TableStore, checkpoint_root, export_csv, materialize_table, publish_view

__all__ = [
    "TableStore",
    "blank_to_null",
    "checkpoint_root",
    "clean_events",
    "distinct_orders",
    "enrich_orders",
    "export_csv",
    "materialize_table",
    "parse_product_id",
    "product_dimension",
    "publish_view",
    "read_events",
    "read_orders",
    "read_raw",
    "read_raw_events",
    "read_raw_orders",
    "read_users",
]
