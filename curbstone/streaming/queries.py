"""Starting the continuous queries.

Each query has its own checkpoint folder; restarting a query with the same
configuration resumes from its checkpoint. A micro-batch runs the batch
operators over its records and the state that earlier micro-batches saved in
keyed stores, so no meter or street has to fit one worker. Everything written is
tagged with the micro-batch id, and a replayed micro-batch reads the state from
before it: it changes nothing.

Results equal the batch jobs when every micro-batch holds all remaining
records of both logs up to some ``record_ts`` (for instance, log files that
each cover a time slice and arrive in order).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from curbstone.functions.columns import enriched_json
from curbstone.operators import changelog, enrich, occupancy, status
from curbstone.schemas import (COUNTED_STATUSES, ENRICHED_LOG_SCHEMA, ENRICHED_VALUE_SCHEMA, LATEST_STATUS_SCHEMA,
                               METER_SCHEMA, OFFSETS_SCHEMA, STREET_SCHEMA)
from curbstone.session import cut_lineage
from curbstone.sources.logs import log_order, read_log, unseen
from curbstone.sources.stores import KeyedStore, path_exists

# The enriched log's layout: the message columns plus two partition columns.
# ``kind=valid`` holds the enriched log, ``kind=malformed`` and ``kind=empty`` the
# quarantined status records whose meter was registered.
ENRICHED_SINK_SCHEMA = T.StructType(ENRICHED_LOG_SCHEMA.fields + [
    T.StructField("batch_id", T.LongType()), T.StructField("kind", T.StringType())])

LIVE_SCHEMA = T.StructType([T.StructField("street", T.StringType())] + [
    T.StructField(c, T.LongType()) for c in ("meters", *COUNTED_STATUSES, "other", "unreported")])

# A stay's first record, and an alert about one that passed the time limit.
STAY_SCHEMA = T.StructType([f for f in METER_SCHEMA.fields if f.name in ("id", "address", "latitude", "longitude")] + [
    T.StructField("record_ts", T.LongType()), T.StructField("partition", T.IntegerType()), T.StructField("seq", T.LongType())])
OVERSTAY_SCHEMA = T.StructType(STAY_SCHEMA.fields[:4] + [T.StructField(c, T.LongType()) for c in ("started_ts", "due_ts")])
CLOCK_SCHEMA = T.StructType([T.StructField("log", T.StringType()), T.StructField("record_ts", T.LongType())])

# Micro-batches between two snapshots of a store.
SNAPSHOT_EVERY = 100


@dataclass(frozen=True)
class StreamConfig:
    """Sources, outputs and checkpoints of the continuous queries.

    ``changes`` and ``status`` are folders of log files (optionally narrowed
    by ``*_glob``) or, with ``fmt="kafka"``, topics; outputs and checkpoints go
    under ``base``.
    """

    changes: str
    status: str
    base: str
    changes_glob: str | None = None
    status_glob: str | None = None
    fmt: str = "parquet"
    # Source options, e.g. {"kafka.bootstrap.servers": ...} with fmt="kafka",
    # where ``changes`` and ``status`` are then topic names.
    source_options: tuple = ()
    enriched: str = "iot-meters-enriched"
    streets: str = "iot-meters-aggregated"
    latest: str = "iot-meters-update"
    meters: str = "meters"
    live: str = "live-availability"
    overstays: str = "overstays"
    quarantine: str = "quarantine"

    def out(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.base.rstrip('/')}/checkpoints/{name}"


def _read(spark: SparkSession, path: str, glob: str | None, fmt: str,
          options: dict | None = None) -> DataFrame:
    opts = dict(options or {})
    if glob:
        opts["pathGlobFilter"] = glob
    return read_log(spark, path, fmt=fmt, streaming=True, options=opts)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def street_store(spark: SparkSession, cfg: StreamConfig) -> KeyedStore:
    return KeyedStore(spark, cfg.out(cfg.streets), STREET_SCHEMA, ["street"])


def latest_store(spark: SparkSession, cfg: StreamConfig) -> KeyedStore:
    return KeyedStore(spark, cfg.out(cfg.latest), LATEST_STATUS_SCHEMA, ["key"])


def meter_store(spark: SparkSession, cfg: StreamConfig) -> KeyedStore:
    return KeyedStore(spark, cfg.out(cfg.meters), METER_SCHEMA, ["id"])


def live_store(spark: SparkSession, cfg: StreamConfig) -> KeyedStore:
    return KeyedStore(spark, cfg.out(cfg.live), LIVE_SCHEMA, ["street"])


def overstay_store(spark: SparkSession, cfg: StreamConfig) -> KeyedStore:
    return KeyedStore(spark, cfg.out(cfg.overstays), OVERSTAY_SCHEMA, ["id", "started_ts"])


def _upsert(store: KeyedStore, rows: DataFrame, batch_id: int, deleted: str | None = None) -> None:
    """Upsert a micro-batch's rows, with a snapshot of the batches before it now and then."""
    if batch_id and batch_id % SNAPSHOT_EVERY == 0 and store.exists():
        store.snapshot(batch_id - 1)
    store.upsert(rows, batch_id, deleted)


def _state(spark: SparkSession, cfg: StreamConfig, query: str, name: str, schema: T.StructType,
           keys: list[str]) -> KeyedStore:
    return KeyedStore(spark, cfg.out(f"state/{query}/{name}"), schema, keys)


def _unseen(rows: DataFrame, offsets: KeyedStore, batch_id: int) -> DataFrame:
    """Records that no earlier micro-batch has applied."""
    return unseen(rows, offsets.read(before=batch_id))


def _save_offsets(rows: DataFrame, offsets: KeyedStore, batch_id: int) -> None:
    _upsert(offsets, rows.groupBy("log", "partition").agg(F.max("seq").alias("seq")), batch_id)


def _both_logs(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    """The change log and the status log as one stream, told apart by ``log``."""
    options = dict(cfg.source_options)
    return (_read(spark, cfg.changes, cfg.changes_glob, cfg.fmt, options).withColumn("log", F.lit("changes"))
            .unionByName(_read(spark, cfg.status, cfg.status_glob, cfg.fmt, options)
                         .withColumn("log", F.lit("status"))))


def _commits(spark: SparkSession, cfg: StreamConfig) -> str:
    """The folder that lists the finished micro-batches of the enriched log, created if missing."""
    path = cfg.out(f"{cfg.enriched}-commits")
    if not path_exists(spark, path):
        spark.range(0).withColumnRenamed("id", "batch_id").write.mode("append").parquet(path)
    return path


def start_enrich(spark: SparkSession, cfg: StreamConfig, trigger: dict | None = None) -> StreamingQuery:
    """Enrich arriving status records with the meter row in force at arrival.

    Each micro-batch joins its status records to the meter versions made of the
    saved meter rows and its own changes. Output rows are appended to the
    enriched log and never revised; readers see a micro-batch once it is complete.
    """
    commits = _commits(spark, cfg)
    meters = _state(spark, cfg, "enrich", "meters", METER_SCHEMA, ["id"])
    offsets = _state(spark, cfg, "enrich", "offsets", OFFSETS_SCHEMA, ["log", "partition"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = _unseen(batch, offsets, batch_id)
        changes = new.where(F.col("log") == "changes")
        versions = enrich.meter_versions(changes, saved_meters=meters.read(before=batch_id))
        parsed = status.parse_status(new.where(F.col("log") == "status"), keep_value=True)
        message = enriched_json(F.col("address"), F.col("key"), F.col("latitude"), F.col("longitude"),
                                F.col("prev"), F.col("status"), F.col("timestamp"))
        (enrich.match_versions(parsed.where(F.col("kind") != "tombstone"), versions)
         .select("key", F.when(F.col("kind") == "valid", message).otherwise(F.col("value")).alias("value"),
                 "record_ts", "partition", "seq", "kind")
         .write.mode("append").partitionBy("kind").parquet(f"{cfg.out(cfg.enriched)}/batch_id={batch_id}"))
        _upsert(meters, changelog.meter_table_rows(changelog.cdc_after_image(changes)), batch_id, "deleted")
        _save_offsets(new, offsets, batch_id)
        (batch.sparkSession.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"))
         .write.mode("append").parquet(commits))

    writer = (_both_logs(spark, cfg).writeStream.foreachBatch(apply)
              .option("checkpointLocation", cfg.checkpoint("enrich")))
    return _start(writer, trigger)


def enriched_rows(df: DataFrame) -> DataFrame:
    """Decode enriched-log messages (``kind = valid``) back into enriched rows."""
    return (df.where(F.col("kind") == "valid")
            .select(F.from_json("value", ENRICHED_VALUE_SCHEMA).alias("v"), "record_ts", "partition", "seq")
            .select("v.id", "v.address", "v.latitude", "v.longitude", "v.previousStatus", "v.status",
                    "v.timestamp", "record_ts", "partition", "seq"))


def read_enriched(spark: SparkSession, cfg: StreamConfig) -> DataFrame:
    """The enriched log written so far, as enriched rows (one per record)."""
    log = spark.read.schema(ENRICHED_SINK_SCHEMA).parquet(cfg.out(cfg.enriched))
    done = spark.read.schema("batch_id bigint").parquet(_commits(spark, cfg))
    return enriched_rows(log.join(done, "batch_id", "left_semi")).distinct()


def start_street_occupancy(spark: SparkSession, cfg: StreamConfig,
                           trigger: dict | None = None) -> StreamingQuery:
    """Fold the growing enriched log into per-street counters.

    The query follows the list of finished enrichment micro-batches, so it can
    start before the first of them. Each of its own micro-batches continues the
    saved counters and upserts only the streets it touched.
    """
    # A restart after a long pause must still find every finished micro-batch.
    done = (spark.readStream.schema("batch_id bigint").option("maxFileAge", "3650d")
            .parquet(_commits(spark, cfg)))
    store = street_store(spark, cfg)
    offsets = _state(spark, cfg, "streets", "offsets", OFFSETS_SCHEMA, ["log", "partition"])

    def fold(batch: DataFrame, batch_id: int) -> None:
        # One number per finished micro-batch: the scan reads only their folders.
        finished = [r.batch_id for r in batch.distinct().collect()]
        if not finished:
            return
        log = (batch.sparkSession.read.schema(ENRICHED_SINK_SCHEMA).parquet(cfg.out(cfg.enriched))
               .where(F.col("batch_id").isin(finished)).withColumn("log", F.lit("status")))
        new = _unseen(log, offsets, batch_id)
        deltas = occupancy.transition_deltas(enriched_rows(new).distinct())
        _upsert(store, occupancy.street_occupancy(deltas, saved=store.read(before=batch_id), only_changed=True),
                batch_id)
        _save_offsets(new, offsets, batch_id)

    writer = (done.writeStream.foreachBatch(fold)
              .option("checkpointLocation", cfg.checkpoint("streets")))
    return _start(writer, trigger)


def start_live_availability(spark: SparkSession, cfg: StreamConfig,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keep, per street, how many of the meters registered there now are free,
    occupied, broken, in another status or not heard of yet.

    Each meter counts once, by the status of its last valid record, so lost or
    repeated reports cause no drift. A micro-batch updates the saved meter rows
    and last statuses, then the counts of the streets where meters changed, and
    removes streets without meters.
    """
    last_schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("status", T.StringType())])
    meters = _state(spark, cfg, "live", "meters", METER_SCHEMA, ["id"])
    reported = _state(spark, cfg, "live", "statuses", last_schema, ["id"])
    offsets = _state(spark, cfg, "live", "offsets", OFFSETS_SCHEMA, ["log", "partition"])
    store = live_store(spark, cfg)

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = _unseen(batch, offsets, batch_id)
        after = changelog.cdc_after_image(new.where(F.col("log") == "changes"))
        _upsert(meters, changelog.meter_table_rows(after), batch_id, "deleted")
        valid = status.parse_status(new.where(F.col("log") == "status")).where(F.col("kind") == "valid")
        _upsert(reported, valid.groupBy(F.col("key").alias("id"))
                .agg(F.max_by(F.struct("status"), log_order()).alias("_last")).select("id", "_last.status"), batch_id)
        # Each changed meter leaves the count it was in and joins the one it is in now.
        changed = cut_lineage(after.select("id").unionByName(valid.select(F.col("key").alias("id"))).distinct(), "changed-meters")
        counts = [c for c in LIVE_SCHEMA.names if c != "street"]
        state = lambda upto: occupancy.live_availability(*[
            kept.read(before=upto).join(changed, "id", "left_semi") for kept in (meters, reported)])
        moves = state(batch_id + 1).unionByName(state(batch_id).select("street", *[(-F.col(c)).alias(c) for c in counts]))
        moves = cut_lineage(moves, "changed-counts")
        saved = store.read(before=batch_id).join(moves.select("street").distinct(), "street", "left_semi")
        now = saved.unionByName(moves).groupBy("street").agg(*[F.sum(c).alias(c) for c in counts])
        _upsert(store, now.withColumn("deleted", F.col("meters") == 0), batch_id, "deleted")
        _save_offsets(new, offsets, batch_id)

    writer = (_both_logs(spark, cfg).writeStream.foreachBatch(apply)
              .option("checkpointLocation", cfg.checkpoint("live")))
    return _start(writer, trigger)


def start_latest_status(spark: SparkSession, cfg: StreamConfig, trigger: dict | None = None) -> StreamingQuery:
    """Keep the latest raw status per meter key: each micro-batch upserts its
    keys' last values and removes keys whose last value is null."""
    st = _read(spark, cfg.status, cfg.status_glob, cfg.fmt, dict(cfg.source_options))
    store = latest_store(spark, cfg)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        _upsert(store, status.latest_status_changes(batch), batch_id, "deleted")

    writer = (st.writeStream.foreachBatch(upsert)
              .option("checkpointLocation", cfg.checkpoint("latest")))
    return _start(writer, trigger)


def start_meter_table(spark: SparkSession, cfg: StreamConfig, trigger: dict | None = None) -> StreamingQuery:
    """Merge the change log into the meter table: each micro-batch upserts the
    last row of every id it touched (or removes it after a delete) and
    quarantines malformed records."""
    changes = _read(spark, cfg.changes, cfg.changes_glob, cfg.fmt, dict(cfg.source_options))
    store = meter_store(spark, cfg)
    quarantine = cfg.out(f"{cfg.quarantine}/meter_changes")

    def merge(batch: DataFrame, batch_id: int) -> None:
        (changelog.malformed_meter_changes(batch)
         .write.mode("append").parquet(f"{quarantine}/batch_id={batch_id}"))
        _upsert(store, changelog.meter_table_rows(changelog.cdc_after_image(batch)), batch_id, "deleted")

    writer = (changes.writeStream.foreachBatch(merge)
              .option("checkpointLocation", cfg.checkpoint("meters")))
    return _start(writer, trigger)


def start_topology(spark: SparkSession, cfg: StreamConfig, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start enrichment, street counters and latest status (three queries).

    The queries run side by side. With a one-off trigger the street query starts
    after enrichment has finished, to see all of its output.
    """
    enriching = start_enrich(spark, cfg, trigger)
    latest = start_latest_status(spark, cfg, trigger)
    if trigger and (trigger.get("availableNow") or trigger.get("once")):
        enriching.awaitTermination()
    return [enriching, start_street_occupancy(spark, cfg, trigger), latest]
