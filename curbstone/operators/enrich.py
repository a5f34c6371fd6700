"""Enrichment: each status record joined to the meter row in force when it arrived.

Both logs are merged in log order with change records first at equal
``record_ts``, so a change applies to status records with ``record_ts`` at or
after its own. A meter version (see ``meter_history``) is in force for status
records with ``valid_from <= record_ts < valid_to``; versions of one id never
overlap, so the as-of join is an equi-join on the meter id plus that range
test, and every status record matches at most one version.

Join strategy: the versions table is one row per meter change, far smaller
than the status log. Adaptive execution broadcasts it only when the measured
size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``; above that the
join is a sort-merge join. ``parse_status`` has already dealt the records to tasks
by meter and share (a meter may send a tenth of all records), so only the
versions are exchanged, one copy for each share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.functions.columns import with_parsed
from curbstone.operators.changelog import cdc_after_image, meter_history, seed_rows
from curbstone.operators.ordering import HOUR_MS, SLICE_MS, time_slice
from curbstone.operators.status import parse_status
from curbstone.sources.logs import shares

ENRICHED_COLUMNS = ["id", "address", "latitude", "longitude", "previousStatus", "status",
                    "timestamp", "record_ts", "partition", "seq"]


def meter_versions(changes: DataFrame, saved_meters: DataFrame | None = None,
                   slice_ms: int = SLICE_MS) -> DataFrame:
    """Meter versions with their validity interval, from a change log and an
    optional saved meter table that was in force before the log begins."""
    after = cdc_after_image(changes)
    if saved_meters is not None:
        after = seed_rows(saved_meters).unionByName(after)
    return meter_history(after, slice_ms)


def match_versions(events: DataFrame, versions: DataFrame, how: str = "inner") -> DataFrame:
    """Join status records (``key``, ``record_ts``) to the version in force at arrival.

    Adds ``address, latitude, longitude`` and ``_matched``. Events must have a
    non-null key (a null key would gather all such rows in one partition and
    can never match).

    Versions of a meter that began in the same hour travel as one row. An event is
    compared with these rows, of which one can cover its time, and then with the
    versions inside it: with few, however often the meter has changed.
    """
    ends = F.coalesce("valid_to", F.lit(2 ** 63 - 1))
    hours = versions.groupBy(F.col("id").alias("_vid"), time_slice("valid_from", HOUR_MS).alias("_hour")).agg(
        F.min("valid_from").alias("_vfrom"), F.max(ends).alias("_vto"),
        F.collect_list(F.struct(F.col("valid_from").alias("since"), ends.alias("until"), "address", "latitude", "longitude")).alias("_versions"))
    at = F.col("record_ts")
    same = (F.col("key") == F.col("_vid")) & (F.col("_vfrom") <= at) & (at < F.col("_vto"))
    dealt = events.schema["_share"].metadata if "_share" in events.columns else {}
    if "busy" in dealt:  # a busy meter's records are spread over several tasks; each gets the meter's versions
        hours = hours.withColumn("_vshare", F.explode(F.sequence(F.lit(0), shares("_vid", dealt["busy"]) - 1)))
        same = same & (F.col("_share") == F.col("_vshare"))
    columns = [c for c in events.columns if c != "_share"]
    joined = events.join(hours, same, how)
    version = F.get(F.filter("_versions", lambda v: (v["since"] <= at) & (at < v["until"])), F.lit(0))
    found = with_parsed(joined, "_version", version)
    if how == "inner":  # no version covers the time between a delete and the next insert
        found = found.where(F.col("_version").isNotNull())
    return found.select(*columns, "_version.address", "_version.latitude", "_version.longitude",
                        F.col("_version").isNotNull().alias("_matched"))


def enrich(parsed: DataFrame, versions: DataFrame) -> DataFrame:
    """Enriched rows for the valid records of a parsed status log."""
    return enriched_rows(match_versions(parsed.where(F.col("kind") == "valid"), versions, "inner"))


def enriched_rows(matched: DataFrame) -> DataFrame:
    """The valid ones of status records matched with their meter, as enriched rows."""
    return (matched.where(F.col("kind") == "valid")
            .select(F.col("key").alias("id"), "address", "latitude", "longitude",
                    F.col("prev").alias("previousStatus"), "status", "timestamp",
                    "record_ts", "partition", "seq"))


def enrich_as_of(changes: DataFrame, status: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """The enriched log: one row per valid status record whose meter was
    registered when it arrived, carrying that meter row as it stood then."""
    return enrich(parse_status(status), meter_versions(changes, slice_ms=slice_ms))


def latest_enriched_per_meter(enriched: DataFrame) -> DataFrame:
    """Each meter's last enriched row (log order), with the address it had then."""
    order = F.struct("record_ts", "partition", "seq")
    rest = [c for c in ENRICHED_COLUMNS if c != "id"]
    last = enriched.groupBy("id").agg(F.max_by(F.struct(*rest), order).alias("_r"))
    return last.select("id", *[F.col(f"_r.{c}").alias(c) for c in rest])


def late_registrations(parsed: DataFrame, after_image: DataFrame) -> DataFrame:
    """Valid status records that were dropped because their meter was registered
    only later, with the meter row of that first registration.

    ``registered_ts`` is when it arrived. Records of meters deleted before the
    record, or never registered, are not recovered.
    """
    row = F.struct("address", "latitude", "longitude", F.col("record_ts").alias("registered_ts"))
    first = (after_image.where(~F.col("deleted")).groupBy("id")
             .agg(F.min_by(row, F.struct("record_ts", "partition", "seq")).alias("_first")))
    # Change records come first at equal times.
    return (parsed.where(F.col("kind") == "valid").join(first, F.col("key") == F.col("id"))
            .where(F.col("record_ts") < F.col("_first.registered_ts"))
            .select("id", "_first.address", "_first.latitude", "_first.longitude",
                    F.col("prev").alias("previousStatus"), "status", "timestamp",
                    "record_ts", "partition", "seq", "_first.registered_ts"))
