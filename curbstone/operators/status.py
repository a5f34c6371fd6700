"""The status log: payload decoding, the latest-status table and per-meter order checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.functions.columns import JSON_READ_OPTIONS, as_written, decode_status, only_object, parse_one_object, with_parsed
from curbstone.operators.ordering import DAY_MS, with_neighbor
from curbstone.sources.logs import distinct_records, log_order, spread, with_share


def parse_status(status: DataFrame, keep_value: bool = False) -> DataFrame:
    """One row per distinct status record with a non-null key, classified and decoded.

    Columns: partition, seq, record_ts, key, kind, prev, status, timestamp
    (plus, with ``keep_value``, the raw ``value`` of malformed and empty
    records). Copies are removed first: each payload is decoded once, and in
    parallel even if the log is one small file. The records are dealt to tasks by key
    and ``_share``, as ``enrich.match_versions`` needs them, so they are exchanged once.
    """
    base = status.where(F.col("key").isNotNull()).select("partition", "seq", "record_ts", "key", "value")
    decoded = decode_status(distinct_records(spread(with_share(base), "key", "_share")))
    # Only quarantined kinds keep their raw text; valid rows go on without it.
    raw = [F.when(F.col("kind").isin("malformed", "empty"), F.col("value")).alias("value")] if keep_value else []
    return decoded.select("partition", "seq", "record_ts", "key", *raw, "kind", "prev", "status", "timestamp", "_share")


def latest_status(status: DataFrame) -> DataFrame:
    """The last raw value received per meter key; a null last value removes the key.

    Copies and re-sends do not need removing first: ``max_by`` over the log
    order picks the same row either way, and it aggregates map-side, so a meter
    sending a tenth of the log is reduced in every task before the shuffle.
    """
    return (status.where(F.col("key").isNotNull())
            .groupBy("key").agg(F.max_by("value", log_order()).alias("value"))
            .where(F.col("value").isNotNull()))


def latest_status_changes(status: DataFrame) -> DataFrame:
    """Like ``latest_status`` but keeps removed keys as ``deleted`` rows, for upserting a store."""
    return (status.where(F.col("key").isNotNull())
            .groupBy("key").agg(F.max_by("value", log_order()).alias("value"))
            .withColumn("deleted", F.col("value").isNull()))


def inconsistent_transitions(parsed: DataFrame, slice_ms: int = DAY_MS) -> DataFrame:
    """Valid records whose reported ``prev`` differs from the status of the
    meter's previous valid record (exact text; two nulls are equal)."""
    valid = parsed.where(F.col("kind") == "valid")
    prev = with_neighbor(valid, ["key"], ["status"], "_prev", "previous", slice_ms)
    return (prev.where(F.col("_prev").isNotNull()
                       & ~F.col("prev").eqNullSafe(F.col("_prev.status")))
            .select("partition", "seq", "record_ts", "key", "prev",
                    F.col("_prev.status").alias("expected_prev")))


def late_payload_timestamps(parsed: DataFrame, slice_ms: int = DAY_MS) -> DataFrame:
    """Valid records whose payload timestamp is lower than that of the meter's
    previous valid record (both non-null)."""
    valid = parsed.where(F.col("kind") == "valid")
    prev = with_neighbor(valid, ["key"], ["timestamp"], "_prev", "previous", slice_ms)
    return (prev.where(F.col("timestamp") < F.col("_prev.timestamp"))
            .select("partition", "seq", "record_ts", "key", "timestamp",
                    F.col("_prev.timestamp").alias("previous_timestamp"),
                    # Null rather than a failed job if a bogus timestamp overflows.
                    F.try_subtract(F.col("record_ts"), F.col("timestamp")).alias("lag_ms")))


def redelivered_status_events(status: DataFrame) -> DataFrame:
    """Records whose exact (key, value) already arrived earlier under another offset.

    The first arrival of each (key, value) is found by an aggregation (combined
    map-side, so a value repeated many times is not gathered in one task) and
    joined back to the records.
    """
    recs = distinct_records(status.where(F.col("key").isNotNull() & F.col("value").isNotNull())
                            .select("partition", "seq", "record_ts", "key", "value"))
    first = (recs.groupBy("key", "value")
             .agg(F.min(log_order()).alias("_first")))
    return (recs.join(first, on=["key", "value"], how="inner")
            .where(log_order() > F.col("_first"))
            .select("partition", "seq", "record_ts", "key",
                    F.col("_first.partition").alias("original_partition"),
                    F.col("_first.seq").alias("original_seq")))


def mended_status_events(matched: DataFrame) -> DataFrame:
    """Malformed status records whose meaning is plain, as enriched rows.

    ``matched`` holds malformed records with their ``value`` and meter row. A value is
    mended if it is a JSON object as it stands, or once every ' is a ", and its
    ``timestamp`` is missing, null, a number or digits in a text. Fractions are cut off;
    times beyond the range of bigint can't be mended.
    """
    fields = "struct<prev:string,status:string,timestamp:string>"
    as_it_stands = with_parsed(matched.withColumn("_quoted", F.translate("value", "'", '"')), "_first", parse_one_object(F.col("value"), fields))
    text = F.when(only_object(F.col("_first"), F.col("value")).isNotNull(), F.col("value")).otherwise(F.col("_quoted"))
    read = with_parsed(as_it_stands.withColumn("_text", text), "_read", parse_one_object(F.col("_text"), fields))
    objects = with_parsed(read, "_object", only_object(F.col("_read"), F.col("_text"))).where(F.col("_object").isNotNull())

    written = as_written(F.col("_object.timestamp"), F.col("_text"), "timestamp")
    is_number = F.from_json("_text", "timestamp double", JSON_READ_OPTIONS)["timestamp"].isNotNull()
    whole = F.when(written.rlike("[eE]"), written.try_cast("decimal(38,15)").try_cast("bigint")).otherwise(
        F.regexp_replace(written, r"\.[0-9]*$", "").try_cast("bigint"))
    time = F.when(is_number | F.col("_object.timestamp").rlike("^-?[0-9]+$"), whole)
    return (objects.withColumn("_time", time).where(F.col("_time").isNotNull() | F.col("_object.timestamp").isNull())
            .select(F.col("key").alias("id"), "address", "latitude", "longitude",
                    as_written(F.col("_object.prev"), F.col("_text"), "prev").alias("previousStatus"),
                    as_written(F.col("_object.status"), F.col("_text"), "status").alias("status"),
                    F.col("_time").alias("timestamp"), "record_ts", "partition", "seq"))
