"""The two served tables, kept current by incremental runs.

``update`` holds each meter's latest raw status, ``aggregated`` each street's counters as
JSON. A run reads the records beyond the last offsets saved of every log partition, in
whatever order partitions arrive, and leaves the tables as one run over all records
would:

* A late status record changes one time slice of a street. The counter changes of
  each street and slice are saved as a summary, so only that summary is made anew and
  merged with the street's others.
* A late change record can move, add or drop status records already counted. Those of its
  meter from that time on are read from the log again.

Runs are numbered. A run is committed once all its tables are written; readers and later
runs pass over the others, so a run that stopped half-way is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbstone.functions.columns import street_json
from curbstone.operators import changelog, enrich, occupancy, status
from curbstone.operators.occupancy import COUNTERS
from curbstone.operators.ordering import ORDER, SLICE_MS, time_slice
from curbstone.schemas import OFFSETS_SCHEMA
from curbstone.session import cut_lineage
from curbstone.sources.logs import log_order, unseen
from curbstone.sources.stores import KeyedStore, path_exists

STORE_UPDATE = "update"
STORE_AGGREGATED = "aggregated"
BUCKETS = 16

_ORDER = "record_ts bigint, partition int, seq bigint"
# A key whose last value is null keeps its row, so that an older record that comes later can't revive it.
LATEST_FIELDS = f"k string, v string, {_ORDER}"
KV_FIELDS = "k string, v string"
IMAGE_FIELDS = f"{_ORDER}, id string, address string, latitude double, longitude double, deleted boolean"
COUNTED_FIELDS = f"_slice bigint, {_ORDER}, street string, timestamp bigint, " + ", ".join(f"d_{c} int" for c in COUNTERS)
SLICE_FIELDS = ("street string, _slice bigint, rows bigint, " + ", ".join(f"s_{c} int, m_{c} int" for c in COUNTERS)
                + f", last_timestamp bigint, last_order struct<{_ORDER}>")


class ServedTables:
    """The served tables and the state behind them, in one folder."""

    def __init__(self, spark: SparkSession, folder: str, update_name: str = STORE_UPDATE, aggregated_name: str = STORE_AGGREGATED):
        self.spark, self.folder = spark, folder.rstrip("/")
        store = lambda name, fields, keys, buckets=0: KeyedStore(spark, f"{self.folder}/{name}", T.StructType.fromDDL(fields), keys, buckets)
        self.update = store(update_name, LATEST_FIELDS, ["k"], BUCKETS)
        self.aggregated = store(aggregated_name, KV_FIELDS, ["k"], BUCKETS)
        self.images = store("state/changes", IMAGE_FIELDS, ORDER)
        self.counted = store("state/counted", COUNTED_FIELDS, ["_slice", *ORDER])
        self.slices = store("state/slices", SLICE_FIELDS, ["street", "_slice"])
        self.offsets = KeyedStore(spark, f"{self.folder}/state/offsets", OFFSETS_SCHEMA, ["log", "partition"])

    def _runs(self) -> DataFrame:
        path = f"{self.folder}/runs"
        schema = "batch_id bigint, committed boolean"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def _note(self, run: int, committed: bool) -> None:
        self.spark.range(1).select(F.lit(run).cast("bigint").alias("batch_id"), F.lit(committed).alias("committed")) \
            .write.mode("append").parquet(f"{self.folder}/runs")

    def committed(self, current: int | None = None) -> DataFrame:
        """The numbers of finished runs, and of the ``current`` one."""
        return self._runs().where(F.col("committed") | (F.col("batch_id") == F.lit(current))).select("batch_id").distinct()

    def run(self, changes: DataFrame, status_log: DataFrame, until_ts: int | None = None, slice_ms: int = SLICE_MS) -> int | None:
        """Apply all records not yet seen (up to ``until_ts``); returns the run's number, or None if there were none."""
        before = self.committed()
        offsets = cut_lineage(self.offsets.read(before), "offsets")
        logs = {"changes": changes.withColumn("log", F.lit("changes")), "status": status_log.withColumn("log", F.lit("status"))}
        new = {name: unseen(log, offsets) if until_ts is None else unseen(log.where(F.col("record_ts") <= int(until_ts)), offsets)
               for name, log in logs.items()}
        reached = new["changes"].select("log", "partition", "seq").unionByName(new["status"].select("log", "partition", "seq")) \
            .groupBy("log", "partition").agg(F.max("seq").alias("seq"))
        reached = cut_lineage(reached, "reached-offsets")
        if reached.isEmpty():
            return None
        number = 1 + (self._runs().agg(F.max("batch_id")).first()[0] or 0)
        self._note(number, False)

        self.images.upsert(changelog.cdc_after_image(new["changes"]), number)
        self._count(logs["status"], new["status"], offsets, before, number, slice_ms)
        latest = new["status"].where(F.col("key").isNotNull()).select(F.col("key").alias("k"), F.col("value").alias("v"), *ORDER)
        saved = self.update.read(before).join(latest.select("k").distinct(), "k", "left_semi")
        last = latest.unionByName(saved).groupBy("k").agg(F.max_by(F.struct("v", *ORDER), log_order()).alias("_last"))
        self.update.upsert(last.select("k", "_last.*"), number)
        self.offsets.upsert(reached, number)
        self._note(number, True)
        return number

    def _count(self, status_log: DataFrame, new_status: DataFrame, offsets: DataFrame, before: DataFrame, number: int, slice_ms: int) -> None:
        """Bring the counted records, the slice summaries and the street table up to date."""
        now = self.committed(number)
        changed = (self.images.read(now.join(before, "batch_id", "left_anti"))
                   .groupBy("id").agg(F.min("record_ts").alias("since")))
        changed = cut_lineage(changed, "changed-meters")
        since = changed.agg(F.min("since")).first()[0]
        # Records counted before that a changed meter row may concern. Normally no log has got that far.
        seen = status_log.where(F.col("record_ts") >= F.lit(since)).join(F.broadcast(offsets.withColumnRenamed("seq", "_last")), ["log", "partition"]) \
            .where(F.col("seq") <= F.col("_last")).drop("_last")
        again = seen.join(changed, (F.col("key") == F.col("id")) & (F.col("record_ts") >= F.col("since")), "left_semi")
        parsed = cut_lineage(status.parse_status(new_status.unionByName(again.select(new_status.columns))), "parsed-status")

        images = self.images.read(now).join(parsed.select(F.col("key").alias("id")).distinct(), "id", "left_semi")
        deltas = occupancy.transition_deltas(enrich.enrich(parsed, changelog.meter_history(images, slice_ms)))
        fresh = cut_lineage(deltas.where(F.col("street").isNotNull()).withColumn("_slice", time_slice("record_ts", slice_ms)), "counted")
        # What these records counted for until now; nothing unless they were seen before.
        old = self.counted.read(before).where(F.col("_slice") >= F.lit(since).cast("bigint") / slice_ms - 1).join(parsed.select(*ORDER), ORDER, "left_semi")
        old = cut_lineage(old, "counted-before")
        gone = old.join(fresh.select(*ORDER), ORDER, "left_anti").withColumn("_gone", F.lit(True))
        self.counted.upsert(fresh.withColumn("_gone", F.lit(False)).unionByName(gone), number, deleted="_gone")

        touched = cut_lineage(fresh.select("street", "_slice").unionByName(old.select("street", "_slice")).distinct(), "touched-slices")
        first = touched.agg(F.min("_slice")).first()[0]
        rows = self.counted.read(now).where(F.col("_slice") >= F.lit(first)).join(touched, ["street", "_slice"], "left_semi")
        self._upsert_or_remove(self.slices, occupancy.slice_summaries(rows, slice_ms), touched, number)

        streets = touched.select("street").distinct()
        table = occupancy.fold_summaries(self.slices.read(now).join(streets, "street", "left_semi"), order_col="_slice")
        bodies = table.select(F.col("street").alias("k"), street_json(*[F.col(c) for c in table.columns]).alias("v"))
        self._upsert_or_remove(self.aggregated, bodies, streets.withColumnRenamed("street", "k"), number)

    @staticmethod
    def _upsert_or_remove(store: KeyedStore, rows: DataFrame, touched: DataFrame, number: int) -> None:
        """Upsert ``rows``; the ``touched`` keys that have none are removed."""
        found = touched.join(rows.withColumn("_found", F.lit(True)), touched.columns, "left")
        store.upsert(found.withColumn("_gone", F.col("_found").isNull()), number, deleted="_gone")

    def read(self) -> DataFrame:
        """Both tables as one relation ``(store, k, v)``, as of the last finished run."""
        done = self.committed()
        name = lambda store: F.lit(store.path.rsplit("/", 1)[1]).alias("store")
        latest = self.update.read(done).where(F.col("v").isNotNull())
        return latest.select(name(self.update), "k", "v").unionByName(self.aggregated.read(done).select(name(self.aggregated), "k", "v"))

    def meter(self, meter_id: str) -> str | None:
        """The latest raw status of one meter; None if there is none or it is empty."""
        return self._body(self.update, meter_id)

    def street(self, name: str) -> str | None:
        """The counters of one street as JSON; None if it has no records."""
        return self._body(self.aggregated, name)

    def _body(self, store: KeyedStore, key: str) -> str | None:
        row = store.find(key, committed=self.committed()).first()
        return (row["v"] or None) if row else None
