"""Explicit schemas for every input, intermediate and output table.

Nothing is inferred: the logs carry free text, so every reader and every JSON
decode names its types.
"""

from pyspark.sql import types as T

# Envelope of both logs. ``record_ts`` is the log's own append time in ms;
# ``(partition, seq)`` identifies a record. Log order is (record_ts, partition, seq).
LOG_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("record_ts", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("seq", T.LongType()),
])

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("param", T.StringType()),
])

# A meter row as the meter database holds it.
METER_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
])

# The fields of a status payload that the jobs read.
STATUS_PAYLOAD_TYPE = "struct<prev:string,status:string,timestamp:bigint>"

ENRICHED_FIELDS = ["id", "address", "latitude", "longitude", "previousStatus", "status", "timestamp"]
ORDER_FIELDS = ["record_ts", "partition", "seq"]

ENRICHED_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("previousStatus", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("record_ts", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("seq", T.LongType()),
])

# The enriched log as written: a JSON message keyed by meter id, plus the
# order columns of the status record it came from.
ENRICHED_LOG_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("record_ts", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("seq", T.LongType()),
])

# Decoding schema of an enriched JSON message.
ENRICHED_VALUE_SCHEMA = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("previousStatus", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

STREET_SCHEMA = T.StructType([
    T.StructField("street", T.StringType()),
    T.StructField("available", T.IntegerType()),
    T.StructField("occupied", T.IntegerType()),
    T.StructField("outoforder", T.IntegerType()),
    T.StructField("updated", T.LongType()),
])

LATEST_STATUS_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# Last offset read of each log partition.
OFFSETS_SCHEMA = T.StructType([
    T.StructField("log", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("seq", T.LongType()),
])

# The three statuses the street counters track, and the counter names.
COUNTED_STATUSES = {"available": "available", "occupied": "occupied", "outoforder": "out-of-order"}
