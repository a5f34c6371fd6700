"""Order-dependent helpers that stay parallel when one key holds a large share of a log.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task; a meter or street holding a third of a log would then be processed
by a single core. Here the history of every key is cut into time slices of a
fixed width. Row-level work runs in windows over ``(key, slice)``, and
consecutive slices of a key are connected through one small row per slice. So
no key has to be counted or treated differently, and the rows that meet in one
task depend on the slice width, not on the length of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstone.session import cut_lineage
from curbstone.sources.logs import log_order

HOUR_MS = 3_600_000
# Width of a time slice: a month of one key's history makes about 4,400 slices.
SLICE_MS = 600_000
# Width where each slice only passes on its last record: fewer slices leave less to store and exchange.
DAY_MS = 86_400_000
# Keys that are sent to every task to leave out the records of others.
FEW_KEYS = 10_000
ORDER = ["record_ts", "partition", "seq"]


def bucket_start(record_ts: Column, bucket_ms: int) -> Column:
    """``record_ts`` rounded down to a multiple of ``bucket_ms``."""
    return record_ts - F.pmod(record_ts, F.lit(int(bucket_ms)))


def time_slice(time_col: str, slice_ms: int) -> Column:
    """Number of the time slice a row falls in; later slices have higher numbers."""
    return F.expr(f"`{time_col}` div {int(slice_ms)}L")


def with_neighbor(df: DataFrame, keys: list[str], fields: list[str], name: str,
                  direction: str = "previous", slice_ms: int = DAY_MS) -> DataFrame:
    """Add column ``name``: a struct of ``fields`` of the row just before
    (``direction="previous"``) or just after (``"next"``) each row, in log order
    among rows with equal ``keys``; null when there is none.

    Rows must be distinct records with non-null keys.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    previous = direction == "previous"
    shift, pick = (F.lag, F.max_by) if previous else (F.lead, F.min_by)
    payload = F.struct(*[F.col(c) for c in fields])
    # The rows feed the windows and the slice edges: compute them once.
    rows = cut_lineage(df, "neighbor-rows").withColumn("_slice", time_slice("record_ts", slice_ms))
    edges = rows.groupBy(*keys, "_slice").agg(pick(payload, log_order()).alias("_edge"))
    carry = edges.select(*keys, "_slice", shift("_edge").over(
        Window.partitionBy(*keys).orderBy("_slice")).alias("_carry"))
    inner = shift(payload).over(Window.partitionBy(*keys, "_slice").orderBy(*ORDER))
    return (rows.withColumn("_inner", inner)
            .join(carry, on=[*keys, "_slice"], how="left")
            .withColumn(name, F.coalesce(F.col("_inner"), F.col("_carry")))
            .drop("_inner", "_carry", "_slice"))


def with_last_known(df: DataFrame, keys: list[str], fields: list[str], slice_ms: int = DAY_MS) -> DataFrame:
    """Fill nulls in ``fields`` with the last earlier value among rows with equal ``keys``.

    Rows must have non-null keys, and each key one row per ``record_ts``.
    """
    rows = cut_lineage(df, "known-rows").withColumn("_slice", time_slice("record_ts", slice_ms))
    last = rows.groupBy(*keys, "_slice").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("record_ts"))).alias(c) for c in fields])
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(*keys, "_slice", *[F.last(c, ignorenulls=True).over(earlier).alias(f"_carry_{c}") for c in fields])
    so_far = Window.partitionBy(*keys, "_slice").orderBy("record_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = rows.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in fields})
    filled = inner.join(carry, [*keys, "_slice"]).withColumns({c: F.coalesce(c, f"_carry_{c}") for c in fields})
    return filled.select(*df.columns)


def asof_latest(probes: DataFrame, records: DataFrame, key: str, fields: list[str],
                slice_ms: int = DAY_MS) -> DataFrame:
    """For every probe, the ``fields`` of the last record with the same ``key``
    whose ``record_ts`` is at most the probe's ``probe_ts`` (log order; records
    at equal times count as earlier). Returns ``probe_id, found, _rec`` where
    ``_rec`` is the record's struct of fields (null when none).

    ``probes``: ``probe_id, key, probe_ts``; ``records``: records (copies do no harm) with
    ``key, record_ts, partition, seq`` and ``fields``. With few probed keys only
    their records are sorted. Nothing is paired: a probe and the records before it meet
    in one ordered window per ``(key, slice)``, and every slice passes its last
    record on to the later ones.
    """
    rec_struct = F.struct(*[F.col(c) for c in fields])
    asked = cut_lineage(probes.select(key).distinct(), "asked-keys")
    if asked.count() <= FEW_KEYS:  # else sorting the records of all keys costs less than another exchange
        records = records.join(F.broadcast(asked), key, "left_semi")
    recs = records.select(
        F.col(key).alias("_k"), F.col("record_ts").alias("_t"), F.lit(0).alias("_side"),
        F.col("partition").alias("_p"), F.col("seq").alias("_s"),
        rec_struct.alias("_rec"), F.lit(None).cast(probes.schema["probe_id"].dataType).alias("_probe"))
    prb = probes.select(
        F.col(key).alias("_k"), F.col("probe_ts").alias("_t"), F.lit(1).alias("_side"),
        F.lit(None).cast("int").alias("_p"), F.lit(None).cast("long").alias("_s"),
        F.lit(None).cast(recs.schema["_rec"].dataType).alias("_rec"),
        F.col("probe_id").alias("_probe"))
    both = recs.unionByName(prb).withColumn("_slice", time_slice("_t", slice_ms))
    w = (Window.partitionBy("_k", "_slice").orderBy("_t", "_side", "_p", "_s")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ordered = Window.partitionBy("_k", "_slice").orderBy("_t", "_side", "_p", "_s")
    is_probe = F.col("_side") == 1
    tagged = both.withColumn("_in", F.last("_rec", ignorenulls=True).over(w)).withColumn("_end", F.lead("_side").over(ordered).isNull())
    # Of the records, only the last of each slice is needed from here on; the slice's last row knows it.
    tagged = cut_lineage(tagged.where(is_probe | F.col("_end")).select("_k", "_slice", "_side", "_end", "_in", "_probe"), "asof-tagged")
    before = (Window.partitionBy("_k").orderBy("_slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = (tagged.where("_end").select("_k", "_slice", "_in")
             .withColumn("_carry", F.last("_in", ignorenulls=True).over(before)).select("_k", "_slice", "_carry"))
    hit = F.coalesce(F.col("_in"), F.col("_carry"))
    return (tagged.where(is_probe).join(carry, on=["_k", "_slice"], how="left")
            .select(F.col("_probe").alias("probe_id"), hit.isNotNull().alias("found"), hit.alias("_rec")))
