"""When streets had no free meter, and who looked for one there in vain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstone.functions.columns import street_of
from curbstone.operators.ordering import DAY_MS, asof_latest, time_slice, with_last_known, with_neighbor
from curbstone.operators.usage import status_spells
from curbstone.session import cut_lineage
from curbstone.sources.logs import log_order


def meter_states(after_image: DataFrame, parsed: DataFrame, slice_ms: int = DAY_MS) -> DataFrame:
    """Where each meter was registered, and whether it was free, from each of its records on.

    Returns ``id, street, free, from_ts, to_ts``, for times on a street only. A meter is
    free if its last valid record says ``available``, or if it has none yet. ``to_ts`` is
    null for the last state. Records of one millisecond take effect together.
    """
    place = F.struct(F.when(~F.col("deleted"), street_of(F.col("address"))).alias("street"))
    report = F.struct(F.col("status").eqNullSafe(F.lit("available")).alias("free"))
    order = ["record_ts", "partition", "seq"]
    records = after_image.select("id", *order, place.alias("place")).unionByName(
        parsed.where(F.col("kind") == "valid").select(F.col("key").alias("id"), *order, report.alias("report")), allowMissingColumns=True)
    moments = records.where(F.col("id").isNotNull()).groupBy("id", "record_ts").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), log_order())).alias(c) for c in ("place", "report")])
    known = with_last_known(moments, ["id"], ["place", "report"], slice_ms)
    ended = with_neighbor(known.withColumns({"partition": F.lit(0), "seq": F.lit(0)}), ["id"], ["record_ts"], "_next", "next", slice_ms)
    return ended.where(F.col("place.street").isNotNull()).select(
        "id", "place.street", F.coalesce("report.free", F.lit(True)).alias("free"),
        F.col("record_ts").alias("from_ts"), F.col("_next.record_ts").alias("to_ts"))


def full_periods(states: DataFrame, slice_ms: int = DAY_MS) -> DataFrame:
    """Every longest period in which a street had meters but no free one.

    Returns ``street, start_ts, end_ts``; the last moment is not included, and null
    means still full. ``states`` comes from ``meter_states``.
    """
    free = F.col("free").cast("int")
    steps = F.array(F.struct(F.col("from_ts").alias("record_ts"), F.lit(1).alias("meters"), free.alias("free")),
                    F.struct(F.col("to_ts").alias("record_ts"), F.lit(-1).alias("meters"), (-free).alias("free")))
    counts = ["meters", "free"]
    changes = (states.select("street", F.explode(steps).alias("step")).select("street", "step.*")
               .where(F.col("record_ts").isNotNull()).groupBy("street", "record_ts").agg(*[F.sum(c).alias(c) for c in counts])
               .where((F.col("meters") != 0) | (F.col("free") != 0)))
    changes = cut_lineage(changes, "street-changes").withColumn("_slice", time_slice("record_ts", slice_ms))
    # Each slice starts from the counts that the earlier ones add up to.
    earlier = Window.partitionBy("street").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (changes.groupBy("street", "_slice").agg(*[F.sum(c).alias(c) for c in counts])
              .select("street", "_slice", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in counts]))
    so_far = Window.partitionBy("street", "_slice").orderBy("record_ts")
    now = changes.withColumns({c: F.sum(c).over(so_far) for c in counts}).join(starts, ["street", "_slice"])
    full = (F.col("meters") + F.col("_meters") > 0) & (F.col("free") + F.col("_free") == 0)
    rows = now.select(F.col("street").alias("id"), F.when(full, "full").alias("status"), "record_ts",
                      F.lit(0).alias("partition"), F.lit(0).alias("seq"))
    return status_spells(rows, "full", slice_ms).select(F.col("id").alias("street"), F.col("record_ts").alias("start_ts"), "end_ts")


def with_lookups(periods: DataFrame, requests: DataFrame, slice_ms: int = DAY_MS) -> DataFrame:
    """Add ``lookups``: how many requests asked for exactly this street during the period."""
    periods = cut_lineage(periods, "full-periods")
    turns = periods.select("street", F.col("start_ts").alias("record_ts"), "start_ts").unionByName(
        periods.where(F.col("end_ts").isNotNull()).select("street", F.col("end_ts").alias("record_ts"), F.lit(None).cast("long").alias("start_ts")))
    asked = requests.where((F.col("kind") == "street") & F.col("param").isNotNull()).dropDuplicates(["request_id"]).select(
        F.col("request_id").alias("probe_id"), F.col("param").alias("street"), F.unix_millis("requested_at").alias("probe_ts"))
    met = asof_latest(asked, turns.withColumns({"partition": F.lit(0), "seq": F.lit(0).cast("long")}), "street", ["street", "start_ts"], slice_ms)
    counted = met.where(F.col("_rec.start_ts").isNotNull()).groupBy("_rec.street", "_rec.start_ts").agg(F.count(F.lit(1)).alias("lookups"))
    return periods.join(counted, ["street", "start_ts"], "left").select(
        "street", "start_ts", "end_ts", F.coalesce("lookups", F.lit(0)).cast("long").alias("lookups"))
