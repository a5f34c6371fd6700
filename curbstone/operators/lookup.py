"""Lookups by meter id and by street name, as of the end of the logs or as of each request.

A lookup is an exact-key semi-join against the latest-status or street table:
no trimming, no case folding. The request log is joined as a table, so any
number of requests is answered in one distributed pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.functions.columns import street_json
from curbstone.operators.ordering import DAY_MS, asof_latest


def requested(requests: DataFrame, kind: str) -> DataFrame:
    """Distinct non-null parameters of the requests of one kind (``meter`` or ``street``)."""
    return (requests.where((F.col("kind") == kind) & F.col("param").isNotNull())
            .select("param").distinct())


def lookup_meters(latest: DataFrame, requests: DataFrame) -> DataFrame:
    """Latest raw status for every requested meter id; missing or empty values are not found."""
    found = latest.where(F.col("value") != F.lit("")).select(F.col("key").alias("param"), "value")
    return requested(requests, "meter").join(found, on="param", how="inner")


def lookup_streets(streets: DataFrame, requests: DataFrame) -> DataFrame:
    """The street lookup JSON for every requested street name that exists."""
    bodies = streets.select(F.col("street").alias("param"),
                            street_json(F.col("street"), F.col("available"), F.col("occupied"),
                                        F.col("outoforder"), F.col("updated")).alias("body"))
    return requested(requests, "street").join(bodies, on="param", how="inner")


def lookup_saved(requests: DataFrame, meters: DataFrame, streets: DataFrame) -> DataFrame:
    """Look up every requested ``(kind, param)`` in saved key-value tables ``(k, v)``.

    Meter requests read ``meters``, street requests ``streets``; the text found is
    returned as stored. Unknown keys, empty texts and other kinds are not found.
    """
    saved = (meters.select(F.lit("meter").alias("kind"), F.col("k").alias("param"), F.col("v").alias("body"))
             .unionByName(streets.select(F.lit("street").alias("kind"), F.col("k").alias("param"),
                                         F.col("v").alias("body")))
             .where(F.col("body") != F.lit("")))
    return (requests.where(F.col("param").isNotNull()).select("kind", "param").distinct()
            .join(saved, ["kind", "param"], "left")
            .select("kind", "param", F.col("body").isNotNull().alias("found"), "body"))


def answer_requests(requests: DataFrame, status_records: DataFrame, street_history: DataFrame,
                    slice_ms: int = DAY_MS) -> DataFrame:
    """Answer each logged request with the state at its arrival.

    ``t`` is ``requested_at`` in ms (truncated). A meter request gets the last
    raw value of that key among status records with ``record_ts <= t``; a street
    request the counters of that street after the last enriched row with
    ``record_ts <= t`` (``street_history`` is the street table's change stream).
    Null parameters, unknown keys and empty values are not found.

    ``status_records`` are status records with a non-null key; copies do no harm. Both
    kinds are answered in one as-of pass, under a key made of the request kind
    and the parameter; a street's JSON is only built for the requests it answers.
    """
    # A request logged twice is two identical rows: ``distinct`` keeps one.
    reqs = (requests.distinct()
            .select("request_id", "kind", "param",
                    F.unix_millis(F.col("requested_at")).alias("probe_ts")))
    probes = (reqs.where(F.col("kind").isin("meter", "street") & F.col("param").isNotNull())
              .select(F.col("request_id").alias("probe_id"),
                      F.concat(F.col("kind"), F.lit("|"), F.col("param")).alias("lookup"), "probe_ts"))
    order = ["record_ts", "partition", "seq"]
    counters = ["street", "available", "occupied", "outoforder", "updated"]
    records = (status_records.select(F.concat(F.lit("meter|"), F.col("key")).alias("lookup"), "value", *order)
               .unionByName(street_history.select(F.concat(F.lit("street|"), F.col("street")).alias("lookup"),
                                                  *counters, *order), allowMissingColumns=True))
    hits = asof_latest(probes, records, "lookup", ["value", *counters], slice_ms)
    rec = F.col("_rec")
    body = F.when(rec["street"].isNull(), rec["value"]).otherwise(street_json(*[rec[c] for c in counters]))
    bodies = (hits.where("found").select("probe_id", body.alias("body"))
              .where(F.col("body").isNotNull() & (F.col("body") != F.lit(""))))
    return (reqs.join(bodies, reqs["request_id"] == bodies["probe_id"], "left")
            .select("request_id", "kind", "param", F.col("body").isNotNull().alias("found"), "body"))


def request_outcomes(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Per request kind and hour of arrival, how many logged requests were
    answered (``found``) and how many were not, from ``answer_requests``."""
    hours = (requests.distinct()
             .select("request_id", (F.unix_millis(F.col("requested_at"))
                                    - F.pmod(F.unix_millis(F.col("requested_at")), F.lit(3_600_000)))
                     .alias("hour_start")))
    return (answers.join(hours, on="request_id", how="inner")
            .groupBy("kind", "hour_start")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(F.col("found"), 1)).alias("found"),
                 F.count(F.when(~F.col("found"), 1)).alias("not_found")))
