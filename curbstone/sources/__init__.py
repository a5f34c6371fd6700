"""Readers of the logs and request log, and the keyed stores the jobs write."""

from curbstone.sources.logs import (
    distinct_records, from_kafka, log_order, read_log, read_requests, table_path,
)
from curbstone.sources.stores import KeyedStore

__all__ = [
    "KeyedStore", "distinct_records", "from_kafka", "log_order", "read_log",
    "read_requests", "table_path",
]
