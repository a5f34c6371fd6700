"""Street counters: the floored running fold over enriched records, per street.

Each street starts at zero. For each counter c (available, occupied,
out-of-order) a record applies ``x = max(0, x + d)`` with
``d = [status = c] - [previousStatus = c]``. This is Lindley's recursion, which
has a closed form: with ``S`` the sum of ``d`` and ``M`` the lowest prefix sum
(or 0 if lower), the final value is ``S - M``; resuming from a saved ``x0`` it
is ``S + max(x0, -M)``; and two consecutive segments merge as
``(S1 + S2, min(M1, S1 + M2))``.

So no row-at-a-time code is needed, and a hot street does not need one task:
every street's history is cut into time slices (see
``curbstone.operators.ordering``), every slice is summarised by ``(S, M)``
inside a ``(street, slice)`` window, and the summaries of a street are merged
in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbstone.functions.columns import counter_delta, street_json, street_of
from curbstone.operators.ordering import HOUR_MS, ORDER, SLICE_MS, bucket_start, time_slice
from curbstone.schemas import COUNTED_STATUSES
from curbstone.session import cut_lineage
from curbstone.sources.logs import log_order

COUNTERS = list(COUNTED_STATUSES)  # available, occupied, outoforder

def transition_deltas(enriched: DataFrame) -> DataFrame:
    """Per enriched row, its street (maybe null) and the change it asks of each counter."""
    return enriched.select(
        "partition", "seq", "record_ts", street_of(F.col("address")).alias("street"),
        *[counter_delta(F.col("status"), F.col("previousStatus"), s).alias(f"d_{c}")
          for c, s in COUNTED_STATUSES.items()],
        "timestamp")


def _counted(deltas: DataFrame, slice_ms: int) -> DataFrame:
    """Rows with a street, with the time slice each falls in."""
    return deltas.where(F.col("street").isNotNull()).withColumn("_slice", time_slice("record_ts", slice_ms))


def _running(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Running sums of the deltas among rows with equal ``keys``, in log order,
    and the running minimum of those sums."""
    w = (Window.partitionBy(*keys).orderBy(*ORDER)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for c in COUNTERS:
        rows = rows.withColumn(f"_p_{c}", F.sum(f"d_{c}").over(w))
        rows = rows.withColumn(f"_lo_{c}", F.min(f"_p_{c}").over(w))
    return rows


def _slice_summaries(running: DataFrame, keys: list[str]) -> DataFrame:
    """Per slice: ``s_c`` the sum of deltas, ``m_c`` the lowest running sum (at
    most 0), the last payload timestamp and the last log position. Grouped on
    the window's own keys, so no further shuffle."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in COUNTERS:
        aggs += [F.sum(f"d_{c}").cast("int").alias(f"s_{c}"),
                 F.least(F.lit(0), F.min(f"_p_{c}")).cast("int").alias(f"m_{c}")]
    aggs += [F.max_by("timestamp", log_order()).alias("last_timestamp"),
             F.max(log_order()).alias("last_order")]
    return running.groupBy(*keys).agg(*aggs)


def _with_offsets(summaries: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Add, per summary, ``before_c`` (the sum of the earlier ones with equal
    ``keys``) and ``low_c`` (the lowest prefix sum reached before it, at most 0).
    The window holds one small row per slice, also for a hot street."""
    prior = (Window.partitionBy(*keys).orderBy(order_col)
             .rowsBetween(Window.unboundedPreceding, -1))
    out = summaries
    for c in COUNTERS:
        out = out.withColumn(f"before_{c}", F.coalesce(F.sum(f"s_{c}").over(prior), F.lit(0)))
    for c in COUNTERS:
        out = out.withColumn(f"low_{c}", F.least(
            F.lit(0), F.coalesce(F.min(F.col(f"before_{c}") + F.col(f"m_{c}")).over(prior), F.lit(0))))
    return out


def fold_summaries(summaries: DataFrame, saved: DataFrame | None = None,
                   order_col: str = "hour_start", only_changed: bool = False) -> DataFrame:
    """Merge consecutive summaries (ordered by ``order_col``) into the street
    table, optionally continuing from a saved street table (``x = S + max(x0, -M)``).
    ``only_changed`` leaves out the saved streets that have no summary."""
    offs = _with_offsets(summaries, ["street"], order_col)
    aggs = []
    for c in COUNTERS:
        aggs += [F.sum(f"s_{c}").alias(f"S_{c}"),
                 F.least(F.min(F.col(f"before_{c}") + F.col(f"m_{c}")), F.lit(0)).alias(f"M_{c}")]
    aggs += [F.max_by("last_timestamp", "last_order").alias("_upd")]
    per_street = offs.groupBy("street").agg(*aggs)
    if saved is None:
        return per_street.select(
            "street", *[(F.col(f"S_{c}") - F.col(f"M_{c}")).cast("int").alias(c) for c in COUNTERS],
            F.col("_upd").alias("updated"))
    old = saved.select("street", *[F.col(c).alias(f"x0_{c}") for c in COUNTERS],
                       F.col("updated").alias("_old_upd"))
    both = per_street.withColumn("_new", F.lit(True)).join(old, on="street", how="left" if only_changed else "full")
    return both.select(
        "street",
        *[F.when(F.col("_new").isNull(), F.col(f"x0_{c}"))
          .otherwise(F.col(f"S_{c}") + F.greatest(F.coalesce(F.col(f"x0_{c}"), F.lit(0)),
                                                  -F.col(f"M_{c}"))).cast("int").alias(c)
          for c in COUNTERS],
        F.when(F.col("_new").isNull(), F.col("_old_upd")).otherwise(F.col("_upd")).alias("updated"))


def street_occupancy(deltas: DataFrame, saved: DataFrame | None = None,
                     slice_ms: int = SLICE_MS, only_changed: bool = False) -> DataFrame:
    """The street table: per street, the three floored counters and ``updated``,
    the payload timestamp of the last record folded (even if null or older).

    With a ``saved`` street table the counters continue from it; ``only_changed``
    then returns just the streets that ``deltas`` touch.
    """
    return fold_summaries(slice_summaries(deltas, slice_ms), saved, "_slice", only_changed)


def slice_summaries(deltas: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """The counter changes of each street and time slice (``_slice``), ready to be merged in order."""
    keys = ["street", "_slice"]
    return _slice_summaries(_running(_counted(deltas, slice_ms), keys), keys)


def prefix_sums(deltas: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Each counted row with its street-level running sum ``P_c`` of every
    counter's deltas and ``LOW_c``, the lowest of 0 and all running sums up to
    and including the row."""
    keys = ["street", "_slice"]
    # The rows feed the summaries and the result: compute them once.
    rows = _running(_counted(cut_lineage(deltas, "street-deltas"), slice_ms), keys)
    offs = _with_offsets(_slice_summaries(rows, keys), ["street"], "_slice").select(
        *keys, *[f"before_{c}" for c in COUNTERS], *[f"low_{c}" for c in COUNTERS])
    joined = rows.join(offs, on=keys, how="inner")
    cols = []
    for c in COUNTERS:
        cols.append((F.col(f"before_{c}") + F.col(f"_p_{c}")).alias(f"P_{c}"))
        cols.append(F.least(F.lit(0), F.col(f"low_{c}"), F.col(f"before_{c}") + F.col(f"_lo_{c}"))
                    .alias(f"LOW_{c}"))
    return joined.select("partition", "seq", "record_ts", "street",
                         *[f"d_{c}" for c in COUNTERS], "timestamp", *cols)


def counter_history(deltas: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """The change stream of the street table: each street's counters right after
    every enriched row folded into it (``x_i = P_i - min(0, min_{j<=i} P_j)``)."""
    pre = prefix_sums(deltas, slice_ms)
    return pre.select("partition", "seq", "record_ts", "street",
                      *[(F.col(f"P_{c}") - F.col(f"LOW_{c}")).cast("int").alias(c) for c in COUNTERS],
                      F.col("timestamp").alias("updated"))


def segment_summaries(deltas: DataFrame, bucket_ms: int = HOUR_MS,
                      slice_ms: int = SLICE_MS) -> DataFrame:
    """Per street and hour (``bucket_ms``), the mergeable summary of its counter changes.

    ``s_c`` is the sum of ``d_c``, ``m_c`` the lowest running sum within the
    hour (the empty prefix counts as 0, so ``m_c <= 0``), ``last_timestamp``
    the payload timestamp of the hour's last row and ``last_order`` its log
    position. The summaries of an hour's time slices are merged in order, as
    ``(S1 + S2, min(M1, S1 + M2))``.
    """
    rows = _counted(deltas, slice_ms).withColumn("hour_start", bucket_start(F.col("record_ts"), bucket_ms))
    keys = ["street", "hour_start"]
    slices = _slice_summaries(_running(rows, [*keys, "_slice"]), [*keys, "_slice"])
    aggs = [F.sum("rows").alias("rows")]
    for c in COUNTERS:
        aggs += [F.sum(f"s_{c}").cast("int").alias(f"s_{c}"),
                 F.least(F.lit(0), F.min(F.col(f"before_{c}") + F.col(f"m_{c}"))).cast("int").alias(f"m_{c}")]
    aggs += [F.max_by("last_timestamp", "last_order").alias("last_timestamp"),
             F.max("last_order").alias("last_order")]
    return _with_offsets(slices, keys, "_slice").groupBy(*keys).agg(*aggs)


def hourly_snapshots(history: DataFrame) -> DataFrame:
    """Each street's counters at the end of every hour in which it changed."""
    last = (history.groupBy("street", bucket_start(F.col("record_ts"), HOUR_MS).alias("hour_start"))
            .agg(F.max_by(F.struct(*COUNTERS, "updated"), log_order()).alias("_r")))
    return last.select("street", "hour_start", *[f"_r.{c}" for c in COUNTERS], "_r.updated")


def group_by_street(enriched: DataFrame) -> DataFrame:
    """Streets the counters track, with how many enriched records and meters each received."""
    rows = enriched.select("id", "record_ts", street_of(F.col("address")).alias("street"))
    return (rows.where(F.col("street").isNotNull()).groupBy("street")
            .agg(F.count(F.lit(1)).alias("records"), F.countDistinct("id").alias("meters"),
                 F.min("record_ts").alias("first_record_ts"), F.max("record_ts").alias("last_record_ts")))


def street_last_update(deltas: DataFrame) -> DataFrame:
    """Per street, the payload timestamp of its last folded row (not the maximum) and that row."""
    last = (deltas.where(F.col("street").isNotNull()).groupBy("street")
            .agg(F.max_by(F.struct("timestamp", "partition", "seq"), log_order()).alias("_r")))
    return last.select("street", F.col("_r.timestamp").alias("updated"),
                       F.col("_r.partition").alias("last_partition"), F.col("_r.seq").alias("last_seq"))


def street_json_table(streets: DataFrame) -> DataFrame:
    """Each street's counters as the street lookup's JSON text."""
    return streets.select("street", street_json(F.col("street"), F.col("available"), F.col("occupied"),
                                                F.col("outoforder"), F.col("updated")).alias("json"))


def street_counter_reconciliation(streets: DataFrame, latest_enriched: DataFrame) -> DataFrame:
    """Folded counters beside the number of meters whose latest enriched status
    places them on the street, to measure counter drift."""
    cur = (latest_enriched.select(street_of(F.col("address")).alias("street"), "status")
           .where(F.col("street").isNotNull())
           .groupBy("street")
           .agg(*[F.count(F.when(F.col("status") == F.lit(s), 1)).alias(f"cur_{c}")
                  for c, s in COUNTED_STATUSES.items()]))
    return (streets.join(cur, on="street", how="left")
            .select("street", *COUNTERS,
                    *[F.coalesce(F.col(f"cur_{c}"), F.lit(0)).cast("long").alias(f"cur_{c}")
                      for c in COUNTERS]))


def occupancy_rate_hourly(snapshots: DataFrame, versions: DataFrame) -> DataFrame:
    """Per street and hour of ``hourly_snapshots``: the counters at the end of
    the hour, the meters registered on the street at that moment, and the
    occupied share of them (null when none is registered).

    A meter version counts on its address's street from ``valid_from`` until
    ``valid_to``. Registrations are turned into +1/-1 events, summed per
    street and hour, and accumulated over a street's hours, so no version is
    expanded hour by hour and a street's window holds one row per hour.
    """
    located = versions.select(street_of(F.col("address")).alias("street"), "valid_from", "valid_to") \
        .where(F.col("street").isNotNull())
    starts = located.select("street", bucket_start(F.col("valid_from"), HOUR_MS).alias("hour_start"),
                            F.lit(1).alias("delta"))
    ends = located.where(F.col("valid_to").isNotNull()).select(
        "street", bucket_start(F.col("valid_to"), HOUR_MS).alias("hour_start"), F.lit(-1).alias("delta"))
    changes = (starts.unionByName(ends).groupBy("street", "hour_start")
               .agg(F.sum("delta").alias("delta")).withColumn("_snap", F.lit(False)))
    snaps = snapshots.select("street", "hour_start", F.lit(0).cast("long").alias("delta"),
                             F.lit(True).alias("_snap"), *COUNTERS, "updated")
    timeline = changes.unionByName(snaps, allowMissingColumns=True)
    w = (Window.partitionBy("street").orderBy("hour_start", "_snap")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    registered = F.sum("delta").over(w)
    return (timeline.withColumn("registered", registered).where(F.col("_snap"))
            .select("street", "hour_start", *COUNTERS, F.col("registered").cast("long").alias("registered"),
                    F.when(F.col("registered") > 0, F.col("occupied") / F.col("registered"))
                    .alias("occupied_rate")))


def live_availability(meters: DataFrame, last_status: DataFrame) -> DataFrame:
    """Per street, the meters registered there by their last reported status.

    ``last_status`` holds ``id, status``, one row per meter that ever reported; a
    null status counts as ``other``, a meter without a row as ``unreported``.
    """
    known = last_status.select("id", "status", F.lit(True).alias("_reported"))
    located = (meters.select("id", street_of(F.col("address")).alias("street"))
               .where(F.col("street").isNotNull()).join(known, "id", "left"))
    counts = {c: F.count(F.when(F.col("status") == F.lit(s), 1)) for c, s in COUNTED_STATUSES.items()}
    reported = F.count("_reported")
    return located.groupBy("street").agg(
        F.count(F.lit(1)).alias("meters"), *[n.alias(c) for c, n in counts.items()],
        (reported - sum(counts.values())).alias("other"), (F.count(F.lit(1)) - reported).alias("unreported"))
