"""Forecasts of meter states, learned from the history before each moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstone.functions.columns import street_of
from curbstone.operators.ordering import HOUR_MS, SLICE_MS, with_neighbor
from curbstone.session import cut_lineage

FORECAST_START = 1_774_224_000_000  # 2026-03-23 00:00 UTC
DAY_MS = 24 * HOUR_MS
PRIOR_DAYS = 20  # what the share of all meters counts for beside alike ones


def free_hourly(enriched: DataFrame, start: int, end: int, slice_ms: int = SLICE_MS) -> DataFrame:
    """How many meters were free on each street at every full hour, counted from ``start``, up to ``end``.

    A meter is where and in what status its last enriched record before the hour put it.
    Streets appear with the first hour after their first record. Returns ``street, hour_start, free``.
    """
    rows = enriched.select("id", "record_ts", "partition", "seq", street_of(F.col("address")).alias("street"),
                           F.col("status").eqNullSafe(F.lit("available")).cast("int").alias("free"))
    moves = with_neighbor(rows, ["id"], ["street", "free"], "_prev", "previous", slice_ms)
    after = F.lit(start) + F.expr(f"floor((record_ts - {start}) / {HOUR_MS}) + 1").cast("long") * HOUR_MS
    both = F.array(F.struct("street", F.col("free").alias("change")),
                   F.struct(F.col("_prev.street").alias("street"), (-F.col("_prev.free")).alias("change")))
    changes = (moves.select(after.alias("hour_start"), F.inline(both)).where(F.col("street").isNotNull() & F.col("change").isNotNull())
               .groupBy("street", "hour_start").agg(F.sum("change").alias("change")).where(F.col("hour_start") <= end))
    changes = cut_lineage(changes, "hourly-changes")
    hours = changes.groupBy("street").agg(F.min("hour_start").alias("first")).select(
        "street", F.explode(F.sequence("first", F.lit(end), F.lit(HOUR_MS).cast("long"))).alias("hour_start"))
    until = Window.partitionBy("street").orderBy("hour_start")
    return hours.join(changes, ["street", "hour_start"], "left").select(
        "street", "hour_start", F.sum(F.coalesce("change", F.lit(0))).over(until).alias("free"))


def street_free_forecast(enriched: DataFrame, start: int = FORECAST_START, hours: int = 168,
                         slice_ms: int = SLICE_MS) -> DataFrame:
    """Forecast, one hour ahead, how many meters will be free on each street.

    Returns, for each of ``hours`` hours from ``start`` and each street known before it,
    ``free_before``, ``actual`` (an hour later) and ``predicted``. Streets drift back to
    their usual level and have daily habits: a linear model, fitted to the hours up to
    ``start``, weighs how far the street is from its mean of the last day and of the last
    week, and its mean change at the same hour of the last seven days. Each forecast uses
    only records from before its hour. Without any earlier hour it is ``free_before``.
    """
    end = start + hours * HOUR_MS
    by_hour = Window.partitionBy("street").orderBy("hour_start")
    free = free_hourly(enriched, start, end, slice_ms)
    free = free.withColumn("actual", F.lead("free").over(by_hour))
    # The street's hours at one time of day: the change over the coming hour, on earlier days.
    same_hour = Window.partitionBy("street", F.pmod("hour_start", F.lit(24 * HOUR_MS))).orderBy("hour_start")
    features = {
        "day_gap": F.avg("free").over(by_hour.rowsBetween(-23, 0)) - F.col("free"),
        "week_gap": F.avg("free").over(by_hour.rowsBetween(-167, 0)) - F.col("free"),
        "habit": F.coalesce(F.avg(F.col("actual") - F.col("free")).over(same_hour.rowsBetween(-7, -1)), F.lit(0.0))}
    rows = cut_lineage(free.withColumns(features).where(F.col("actual").isNotNull()), "street-hours")
    change = _linear(rows.where(F.col("hour_start") < start).withColumn("label", (F.col("actual") - F.col("free")).cast("double")), list(features))
    return rows.where(F.col("hour_start") >= start).select(
        "street", "hour_start", F.col("free").alias("free_before"), "actual",
        F.greatest(F.lit(0.0), F.col("free") + change).alias("predicted"))


def _linear(rows: DataFrame, features: list[str]) -> Column:
    """The weighted sum of ``features`` that is nearest to ``label`` by least squares."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    if rows.isEmpty():
        return F.lit(0.0)
    model = LinearRegression(fitIntercept=False, solver="normal", regParam=1e-6).fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(rows))
    return sum((F.col(name) * float(weight) for name, weight in zip(features, model.coefficients)), F.lit(0.0))


def meter_fault_forecast(enriched: DataFrame, versions: DataFrame, start: int = FORECAST_START, days: int = 7,
                         history: int = 28) -> DataFrame:
    """How likely each registered meter is to report a fault within the next day.

    Returns, for each of ``days`` days from ``start`` and each meter registered when it
    begins, ``broke`` (it reported ``out-of-order`` that day) and ``risk``. Meters are alike
    if they reported about as often in the seven days before, and a fault on as many of
    them. The risk is the share of faulty days among alike meters in the ``history``
    days before ``start``, drawn towards the share of all where few are alike.
    """
    day = F.expr(f"floor((record_ts - {start}) / {DAY_MS})").cast("int").alias("day")
    daily = enriched.where(F.col("record_ts") < start + days * DAY_MS).groupBy("id", day).agg(
        F.count(F.lit(1)).alias("reports"), F.max(F.col("status").eqNullSafe(F.lit("out-of-order")).cast("int")).alias("faults"))
    begins = F.lit(start) + F.col("day").cast("long") * DAY_MS
    registered = versions.select("id", "valid_from", "valid_to", F.explode(F.sequence(F.lit(-history), F.lit(days - 1))).alias("day")).where(
        (F.col("valid_from") < begins) & (F.col("valid_to").isNull() | (F.col("valid_to") >= begins))).select("id", "day")
    week = Window.partitionBy("id").orderBy("day").rangeBetween(-7, -1)
    before = lambda name: F.coalesce(F.sum(name).over(week), F.lit(0))
    rows = registered.join(daily, ["id", "day"], "left").select(
        "id", "day", F.coalesce("faults", F.lit(0)).alias("broke"),
        F.floor(2 * F.log2(before("reports") + 1)).alias("_reports"), before("faults").alias("_faults"))
    rows = cut_lineage(rows, "meter-days")

    alike = ["_reports", "_faults"]
    past = rows.where(F.col("day") < 0)
    overall = past.agg(F.avg("broke").alias("_overall"))  # one row
    rates = past.groupBy(*alike).agg(F.sum("broke").alias("_broke"), F.count(F.lit(1)).alias("_days"))
    share = (F.coalesce("_broke", F.lit(0)) + PRIOR_DAYS * F.coalesce("_overall", F.lit(0.5))) / (F.coalesce("_days", F.lit(0)) + PRIOR_DAYS)
    return (rows.where(F.col("day") >= 0).join(rates, alike, "left").join(F.broadcast(overall))
            .select("id", begins.alias("day_start"), (F.col("broke") == 1).alias("broke"), share.alias("risk")))
