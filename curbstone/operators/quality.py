"""Data-quality views of the two logs: what is dropped, quarantined or drifts, and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.functions.columns import street_of
from curbstone.operators.enrich import match_versions
from curbstone.operators.ordering import with_neighbor


def dropped_status_events(parsed: DataFrame, versions: DataFrame) -> DataFrame:
    """Valid status records the enrichment drops: ``deleted`` if the key was a
    registered id at some earlier point in the merged order, else ``unregistered``."""
    valid = parsed.where(F.col("kind") == "valid").select("partition", "seq", "record_ts", "key")
    unmatched = match_versions(valid, versions, "left").where(~F.col("_matched"))
    first_seen = versions.groupBy("id").agg(F.min("valid_from").alias("_first"))
    return (unmatched.join(first_seen, unmatched["key"] == first_seen["id"], "left")
            .select("partition", "seq", "record_ts", "key",
                    F.when(F.col("_first") <= F.col("record_ts"), F.lit("deleted"))
                    .otherwise(F.lit("unregistered")).alias("reason")))


def unregistered_meters(dropped: DataFrame, after_image: DataFrame) -> DataFrame:
    """Per key, how many valid records were dropped and whether it was ever registered."""
    registered = (after_image.where(~F.col("deleted")).select(F.col("id").alias("key")).distinct()
                  .withColumn("ever_registered", F.lit(True)))
    per_key = (dropped.groupBy("key")
               .agg(F.count(F.lit(1)).alias("dropped"),
                    F.count(F.when(F.col("reason") == "deleted", 1)).alias("deleted"),
                    F.min("record_ts").alias("first_record_ts"),
                    F.max("record_ts").alias("last_record_ts")))
    return (per_key.join(registered, on="key", how="left")
            .select("key", "dropped", "deleted", "first_record_ts", "last_record_ts",
                    F.coalesce(F.col("ever_registered"), F.lit(False)).alias("ever_registered")))


def malformed_status_events(parsed_with_value: DataFrame, versions: DataFrame) -> DataFrame:
    """Status records whose value cannot be parsed (malformed or empty), raw value
    kept; ``matched`` marks those whose meter was registered at arrival."""
    bad = parsed_with_value.where(F.col("kind").isin("malformed", "empty")).select(
        "partition", "seq", "record_ts", "key", "value", "kind")
    return (match_versions(bad, versions, "left")
            .select("partition", "seq", "record_ts", "key", "value", "kind",
                    F.col("_matched").alias("matched")))


def drop_null_keys(status: DataFrame, after_scan: DataFrame, enriched: DataFrame) -> DataFrame:
    """Records that never reach a table, join or group because their key is null.

    ``after_scan`` is the decoded change log (``decode_changes``), whose
    ``null_id`` flags rows discarded for a null id.
    """
    s = (status.where(F.col("key").isNull()).select("partition", "seq").distinct()
         .select(F.lit("meter_status").alias("log"), "partition", "seq",
                 F.lit("null_key").alias("reason")))
    c = (after_scan.where(F.col("null_id")).select("partition", "seq")
         .select(F.lit("meter_changes").alias("log"), "partition", "seq",
                 F.lit("null_id").alias("reason")))
    e = (enriched.where(F.col("address").isNull())
         .select(F.lit("meter_status").alias("log"), "partition", "seq",
                 F.lit("null_street").alias("reason")))
    return s.unionByName(c).unionByName(e)


CHANGE_MEASURES = ["rows", "distinct", "upsert", "delete", "skip", "tombstone", "malformed"]
STATUS_MEASURES = ["rows", "distinct", "null_key", "tombstone", "empty", "malformed", "valid",
                   "enriched", "unregistered", "deleted", "null_street", "redelivered"]


def log_quality_report(spark: SparkSession, changes: DataFrame, scanned: DataFrame,
                       status: DataFrame, parsed: DataFrame, enriched: DataFrame,
                       dropped: DataFrame, redelivered: DataFrame) -> DataFrame:
    """Counts of rows and records in each class of dirt and fate, for both logs.

    Every measure is present (0 when nothing matches): the counts are
    left-joined onto the fixed list of measures.
    """
    def one(log: str, measure: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(log).alias("log"), F.lit(measure).alias("measure"), "records")

    def by(log: str, df: DataFrame, col: str) -> DataFrame:
        return df.groupBy(F.col(col).alias("measure")).agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(log).alias("log"), "measure", "records")

    status_distinct = status.select("partition", "seq", "key").distinct()
    parts = [
        one("meter_changes", "rows", changes),
        one("meter_changes", "distinct", changes.select("partition", "seq").distinct()),
        by("meter_changes", scanned, "kind"),
        one("meter_status", "rows", status),
        one("meter_status", "distinct", status_distinct),
        one("meter_status", "null_key", status_distinct.where(F.col("key").isNull())),
        by("meter_status", parsed, "kind"),
        one("meter_status", "enriched", enriched),
        by("meter_status", dropped, "reason"),
        one("meter_status", "null_street",
            enriched.where(street_of(F.col("address")).isNull())),
        one("meter_status", "redelivered", redelivered),
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    measures = spark.createDataFrame(
        [("meter_changes", m) for m in CHANGE_MEASURES] + [("meter_status", m) for m in STATUS_MEASURES],
        "log string, measure string")
    return (measures.join(counts, on=["log", "measure"], how="left")
            .select("log", "measure", F.coalesce(F.col("records"), F.lit(0)).cast("long").alias("records")))


def archived_offsets(archive: DataFrame, slice_offsets: int = 100_000) -> DataFrame:
    """Per log, day and partition of an archive, its records and missing offsets.

    ``missing`` counts the offsets between each record and the one before it in its
    log partition, on whatever day; a partition's first record adds none.
    """
    # Offsets take the place of times, so a log partition is split like any long history.
    rows = archive.select("log", F.col("partition").alias("_part"), "day", F.col("seq").alias("record_ts"),
                          F.lit(0).alias("partition"), "seq")
    gaps = with_neighbor(rows, ["log", "_part"], ["seq"], "_prev", "previous", slice_offsets)
    missing = F.coalesce(F.col("seq") - F.col("_prev.seq") - F.lit(1), F.lit(0))
    return (gaps.groupBy("log", "day", F.col("_part").alias("partition"))
            .agg(F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
                 F.sum(missing).alias("missing")))
