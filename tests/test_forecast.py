"""Forecasts: the counts they report, their error, and that later records don't reach them."""

from __future__ import annotations

from curbstone.operators import forecast
from curbstone.operators.ordering import HOUR_MS
from curbstone.plans import jobs
from curbstone.session import cut_lineage
from pyspark.sql import functions as F

START = forecast.FORECAST_START


def street(address):
    return None if address is None else address.split(" ", 1)[-1]


def test_street_forecast(spark, data_root):
    enriched = cut_lineage(jobs.enrich_as_of(spark, f"{data_root}/sf0.01"), "enriched")
    rows = forecast.street_free_forecast(enriched).collect()
    events = sorted(enriched.collect(), key=lambda r: (r["record_ts"], r["partition"], r["seq"]))

    expected, last, known, at = {}, {}, set(), 0
    for hour in range(START, START + 169 * HOUR_MS, HOUR_MS):
        while at < len(events) and events[at]["record_ts"] < hour:
            e = events[at]
            last[e["id"]] = street(e["address"]), e["status"]
            known.add(street(e["address"]))
            at += 1
        for name in known - {None}:
            expected[name, hour] = sum(v == (name, "available") for v in last.values())
    assert len(rows) == sum((name, hour + HOUR_MS) in expected for name, hour in expected) > 1000
    for r in rows:
        assert r["free_before"] == expected[r["street"], r["hour_start"]]
        assert r["actual"] == expected[r["street"], r["hour_start"] + HOUR_MS]
        assert r["predicted"] >= 0
    error = lambda column: sum((r[column] - r["actual"]) ** 2 for r in rows)
    assert error("predicted") < 0.95 * error("free_before")

    # Made up: every meter turns free half-way through the week.
    half = START + 84 * HOUR_MS
    changed = enriched.withColumn("status", F.when(F.col("record_ts") < half, F.col("status")).otherwise("available"))
    early = lambda found: sorted((r["street"], r["hour_start"], round(r["predicted"], 9)) for r in found if r["hour_start"] <= half)
    assert early(forecast.street_free_forecast(changed).collect()) == early(rows)


def test_street_forecast_without_history(spark, data_root):
    enriched = jobs.enrich_as_of(spark, f"{data_root}/sf0.001")
    first = enriched.agg(F.min("record_ts")).first()[0]
    rows = forecast.street_free_forecast(enriched, first, hours=3).collect()
    assert rows and all(r["predicted"] == r["free_before"] for r in rows)
    assert forecast.street_free_forecast(enriched.limit(0)).count() == 0


def test_fault_forecast(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    enriched = cut_lineage(jobs.enrich_as_of(spark, data_dir), "enriched")
    versions = cut_lineage(jobs.meter_history(spark, data_dir), "versions")
    rows = forecast.meter_fault_forecast(enriched, versions).collect()
    faults = {(r["id"], (r["record_ts"] - START) // forecast.DAY_MS) for r in enriched.where("status = 'out-of-order'").collect()}
    spells = versions.collect()
    expected = {(v["id"], START + d * forecast.DAY_MS): (v["id"], d) in faults for d in range(7) for v in spells
                if v["valid_from"] < START + d * forecast.DAY_MS and (v["valid_to"] is None or v["valid_to"] >= START + d * forecast.DAY_MS)}
    assert {(r["id"], r["day_start"]): r["broke"] for r in rows} == expected and len(rows) == len(expected) >= 1000
    share = sum(expected.values()) / len(rows)
    error = sum((r["risk"] - r["broke"]) ** 2 for r in rows) / len(rows)
    assert all(0 <= r["risk"] <= 1 for r in rows) and error < 0.95 * share * (1 - share)

    # Made up: every meter breaks from the fourth day on.
    later = START + 3 * forecast.DAY_MS
    changed = enriched.withColumn("status", F.when(F.col("record_ts") < later, F.col("status")).otherwise("out-of-order"))
    early = lambda found: sorted((r["id"], r["day_start"], round(r["risk"], 9)) for r in found if r["day_start"] <= later)
    assert early(forecast.meter_fault_forecast(changed, versions).collect()) == early(rows)
    assert all(r["risk"] == 0.5 for r in forecast.meter_fault_forecast(enriched.limit(0), versions.where("valid_from < 0")).collect())
