"""The whole dataflow as batch jobs that write their tables.

``run_topology`` reads both logs once and writes the meter table, the enriched
log, the street table, the latest-status table and the quarantines. Tables are
keyed stores (see ``curbstone.sources.stores``) and the logs are appended
idempotently, so running the same job twice over the same logs leaves the
same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.functions.columns import enriched_json
from curbstone.operators import changelog, enrich, occupancy, status
from curbstone.schemas import (ENRICHED_LOG_SCHEMA, ENRICHED_VALUE_SCHEMA, LATEST_STATUS_SCHEMA,
                               METER_SCHEMA, STREET_SCHEMA)
from curbstone.sources.logs import unrepeated
from curbstone.session import cut_lineage
from curbstone.sources.stores import KeyedStore, path_exists


@dataclass(frozen=True)
class TopologyConfig:
    """Where the dataflow writes: a base folder and the name of each output."""

    base: str
    meters: str = "meters"
    enriched: str = "iot-meters-enriched"
    streets: str = "iot-meters-aggregated"
    latest: str = "iot-meters-update"
    quarantine: str = "quarantine"

    def path(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}"


def append_new(df: DataFrame, path: str, by: tuple[str, ...] = ()) -> None:
    """Append the records of ``df`` that the log at ``path`` does not hold yet, so
    that a repeated run adds nothing.

    ``df`` should be stored: it is read twice, first to see which stretch of time
    needs comparing. ``by`` names the folders' columns.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        first = df.agg(F.min("record_ts")).first()[0]
        keys = [*by, "partition", "seq"]
        seen = spark.read.schema(df.schema).parquet(path).where(F.col("record_ts") >= F.lit(first)).select(*keys)
        df = df.join(seen, on=keys, how="left_anti")
    df.write.mode("append").partitionBy(*by).parquet(path, compression="zstd")


def enriched_log(enriched: DataFrame) -> DataFrame:
    """Enriched rows as the enriched log's messages keyed by meter id, order columns kept."""
    return enriched.select(
        F.col("id").alias("key"),
        enriched_json(F.col("address"), F.col("id"), F.col("latitude"), F.col("longitude"),
                      F.col("previousStatus"), F.col("status"), F.col("timestamp")).alias("value"),
        "record_ts", "partition", "seq")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The messages of an enriched log, each once."""
    return unrepeated(spark.read.schema(ENRICHED_LOG_SCHEMA).parquet(path))


def read_enriched_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an enriched log back into enriched rows; absent JSON fields are null."""
    return (read_messages(spark, path)
            .select(F.from_json("value", ENRICHED_VALUE_SCHEMA).alias("v"), "record_ts", "partition", "seq")
            .select("v.id", "v.address", "v.latitude", "v.longitude", "v.previousStatus",
                    "v.status", "v.timestamp", "record_ts", "partition", "seq"))


class MalformedRecordError(ValueError):
    """A record the dataflow cannot read, under ``on_malformed="fail"``."""


def _fail_on(bad: DataFrame, what: str) -> None:
    first = bad.select("partition", "seq").limit(1).collect()
    if first:
        raise MalformedRecordError(f"{what} at partition {first[0][0]}, offset {first[0][1]}")


def run_topology(spark: SparkSession, changes: DataFrame, status_log: DataFrame,
                 config: TopologyConfig, on_malformed: str = "quarantine") -> DataFrame:
    """Run the dataflow once over both logs, write every table, return the street table.

    ``on_malformed="quarantine"`` (default) writes unreadable change records
    and unreadable status records of registered meters to the quarantine
    folder and carries on; ``"fail"`` stops before writing anything when
    such a record exists, as a strict deployment would.
    """
    if on_malformed not in ("quarantine", "fail"):
        raise ValueError("on_malformed must be 'quarantine' or 'fail'")
    # Each log is decoded once and stored: both feed several tables.
    decoded = cut_lineage(changelog.decode_changes(changes, keep_key=True), "decoded-changes")
    matched = match_records(status.parse_status(status_log, keep_value=True), changelog.meter_history(changelog.after_images(decoded)))
    if on_malformed == "fail":
        _fail_on(changelog.unreadable(decoded), "unreadable change record")
        _fail_on(matched.where(F.col("kind") != "valid"), "unreadable status record of a registered meter")
    write_meter_table(decoded, config)
    write_enriched_log(matched, config)
    write_latest_status(status_log, config)
    return write_street_table(enrich.enriched_rows(matched), config)


def write_meter_table(decoded: DataFrame, config: TopologyConfig) -> DataFrame:
    """Upsert the meter table and quarantine malformed change records; returns the table.

    ``decoded`` is the change log from ``decode_changes(..., keep_key=True)``.
    """
    store = KeyedStore(decoded.sparkSession, config.path(config.meters), METER_SCHEMA, ["id"])
    store.upsert(changelog.meter_table_rows(changelog.after_images(decoded)), store.next_batch(), deleted="deleted")
    append_new(changelog.unreadable(decoded), config.path(f"{config.quarantine}/meter_changes"))
    return store.read()


def match_records(parsed: DataFrame, versions: DataFrame, how: str = "inner") -> DataFrame:
    """The status records of registered meters, readable or not, with their meter row; stored.

    ``parsed`` is the status log from ``parse_status(..., keep_value=True)``. With ``how="left"``
    the records of other meters are kept as well, as not ``_matched``.
    """
    return cut_lineage(enrich.match_versions(parsed.where(F.col("kind") != "tombstone"), versions, how), "matched-records")


def write_enriched_log(matched: DataFrame, config: TopologyConfig) -> None:
    """Append the enriched log and quarantine the unreadable ones of ``match_records``."""
    append_new(enriched_log(enrich.enriched_rows(matched)), config.path(config.enriched))
    bad = matched.where(F.col("kind") != "valid")
    append_new(bad.select("partition", "seq", "record_ts", "key", "value", "kind", F.col("_matched").alias("matched")),
               config.path(f"{config.quarantine}/meter_status"))


def write_street_table(enriched: DataFrame, config: TopologyConfig) -> DataFrame:
    """Fold enriched rows into the street table, which they replace; returns the table."""
    store = KeyedStore(enriched.sparkSession, config.path(config.streets), STREET_SCHEMA, ["street"])
    store.replace(cut_lineage(occupancy.street_occupancy(occupancy.transition_deltas(enriched)), "streets"))
    return store.read()


def write_latest_status(status_log: DataFrame, config: TopologyConfig) -> DataFrame:
    """Upsert the latest-status table and remove keys whose last value is null; returns the table."""
    store = KeyedStore(status_log.sparkSession, config.path(config.latest), LATEST_STATUS_SCHEMA, ["key"])
    store.upsert(status.latest_status_changes(status_log), store.next_batch(), deleted="deleted")
    return store.read()


def resume_street_table(changes_after: DataFrame, status_after: DataFrame, saved_meters: DataFrame,
                        saved_streets: DataFrame) -> DataFrame:
    """Continue the street table from a saved state with only the later records.

    The saved meter table is in force before every later change record; the
    saved counters are continued with ``x = S + max(x0, -M)``.
    """
    versions = enrich.meter_versions(changes_after, saved_meters=saved_meters)
    enriched = enrich.enrich(status.parse_status(status_after), versions)
    return occupancy.street_occupancy(occupancy.transition_deltas(enriched), saved=saved_streets)
