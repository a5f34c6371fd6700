"""The meter change log: classification, after-images, versions and the meter table.

The change log carries database change events in three shapes (a wrapped
envelope, a bare envelope, a flat row). Only the row after the change is read,
so snapshots, inserts and updates are all upserts of the row's own id; a delete
removes ``before.id``. The record key is ignored and the row is re-keyed by its
id. Copies of a record (same ``partition, seq``) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.functions.columns import decode_change, street_of
from curbstone.operators.ordering import SLICE_MS, with_neighbor
from curbstone.sources.logs import distinct_records, log_order

# Lowest record time: rows of a saved meter table are in force from here on.
SEED_TS = -(2 ** 62)


def decode_changes(changes: DataFrame, keep_key: bool = False) -> DataFrame:
    """One row per distinct change record with its shape, kind and carried row.

    Columns: partition, seq, record_ts, (key,) value, shape, kind, op, id,
    address, latitude, longitude, null_id. The record key plays no part in
    the meter table, so it is only read when ``keep_key`` asks for it.
    """
    cols = ["partition", "seq", "record_ts"] + (["key"] if keep_key else []) + ["value"]
    return decode_change(distinct_records(changes.select(*cols)))


def scan_meter_changes(changes: DataFrame) -> DataFrame:
    """Every change record classified by message shape and by its effect on the meter table."""
    return decode_changes(changes).select("partition", "seq", "record_ts", "shape", "kind", "op", "id")


def malformed_meter_changes(changes: DataFrame) -> DataFrame:
    """Change records whose value is not a JSON object, raw text kept for repair."""
    return unreadable(decode_changes(changes, keep_key=True))


def unreadable(decoded: DataFrame) -> DataFrame:
    """The malformed records of ``decode_changes(..., keep_key=True)``."""
    return (decoded.where(F.col("kind") == "malformed")
            .select("partition", "seq", "record_ts", "key", "value"))


def cdc_after_image(changes: DataFrame) -> DataFrame:
    """Upsert and delete records as meter rows re-keyed by their own id.

    A delete carries ``before.id`` with null row fields and ``deleted = true``.
    """
    return after_images(decode_changes(changes))


def after_images(decoded: DataFrame) -> DataFrame:
    """The upsert and delete records of ``decode_changes`` as meter rows."""
    return (decoded.where(F.col("kind").isin("upsert", "delete"))
            .select("partition", "seq", "record_ts", "id", "address", "latitude", "longitude",
                    (F.col("kind") == "delete").alias("deleted")))


def seed_rows(meters: DataFrame) -> DataFrame:
    """A saved meter table as after-image rows in force before any later record."""
    return meters.select(
        F.lit(-1).cast("int").alias("partition"), F.lit(-1).cast("long").alias("seq"),
        F.lit(SEED_TS).cast("long").alias("record_ts"), "id", "address", "latitude", "longitude",
        F.lit(False).alias("deleted"))


def meter_history(after_image: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Every version of every meter row and the interval it was in force.

    A version starts at its upsert's ``record_ts`` (``valid_from``) and ends at
    the id's next upsert or delete (``valid_to``, ``ended_by``); both null while
    it is still in force.
    """
    nxt = with_neighbor(after_image, ["id"], ["record_ts", "deleted"], "_next",
                        direction="next", slice_ms=slice_ms)
    return (nxt.where(~F.col("deleted"))
            .select("partition", "seq", "id", "address", "latitude", "longitude",
                    F.col("record_ts").alias("valid_from"),
                    F.col("_next.record_ts").alias("valid_to"),
                    F.when(F.col("_next").isNull(), F.lit(None).cast("string"))
                    .when(F.col("_next.deleted"), F.lit("delete"))
                    .otherwise(F.lit("update")).alias("ended_by")))


def meter_table_rows(after_image: DataFrame) -> DataFrame:
    """Each id's last upsert or delete: ``id, address, latitude, longitude, deleted``.

    One partial aggregation per id (``max_by`` over log order): no window, so a
    meter with a very long history is still combined map-side.
    """
    last = (after_image.groupBy("id")
            .agg(F.max_by(F.struct("deleted", "address", "latitude", "longitude"),
                          log_order()).alias("_last")))
    return last.select("id", "_last.address", "_last.latitude", "_last.longitude", "_last.deleted")


def meter_table(after_image: DataFrame) -> DataFrame:
    """The meter table after all records: each id's last upsert, unless a delete came after it."""
    return meter_table_rows(after_image).where(~F.col("deleted")).drop("deleted")


def street_of_address(after_image: DataFrame) -> DataFrame:
    """Each distinct non-null address of the upsert rows with the street derived from it."""
    return (after_image.where(~F.col("deleted") & F.col("address").isNotNull())
            .select("address").distinct()
            .select("address", street_of(F.col("address")).alias("street")))


def meters_per_street(meters: DataFrame) -> DataFrame:
    """Meters currently registered per street (meters without an address are not counted)."""
    return (meters.select(street_of(F.col("address")).alias("street"), "id")
            .where(F.col("street").isNotNull())
            .groupBy("street").agg(F.count("id").alias("meters")))


def meter_street_moves(after_image: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Upserts whose street differs from the same id's previous upsert (deletes ignored).

    Counts from before a move stay on the old street, so these are the meters
    whose history is split across two street rows.
    """
    ups = (after_image.where(~F.col("deleted"))
           .withColumn("street", street_of(F.col("address"))))
    prev = with_neighbor(ups, ["id"], ["street"], "_prev", direction="previous", slice_ms=slice_ms)
    return (prev.where(F.col("_prev").isNotNull()
                       & ~F.col("_prev.street").eqNullSafe(F.col("street")))
            .select("partition", "seq", "record_ts", "id",
                    F.col("_prev.street").alias("old_street"), F.col("street").alias("new_street")))
