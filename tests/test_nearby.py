"""The nearest free meters against a comparison of all pairs."""

from __future__ import annotations

import math
import random

import pytest
from curbstone.plans import jobs
from curbstone.sources.logs import read_requests
from pyspark.sql import functions as F


def metres(a, b):
    (la, lo), (lb, lp) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - lp) / 2) ** 2
    return 2 * 6371008.8 * math.asin(min(1, math.sqrt(h)))


def nearest(place, own, candidates, k):
    """``candidates``: (id, place) of the free meters."""
    return sorted((metres(place, p), i) for i, p in candidates if i != own)[:k]


def assert_nearest(got, expected):
    assert len(got) == len(expected)
    for (rank, found, away), (distance, wanted) in zip(sorted(got), expected):
        assert away == pytest.approx(distance, abs=1e-3)
        assert found == wanted or distance == pytest.approx(away, abs=1e-6)


def test_job_equals_replaying_the_logs(spark, data_root):
    """On the odd tables, against the meters' and their statuses' state at each request."""
    data_dir = f"{data_root}/odd"
    found = {}
    for r in jobs.nearest_free_meters(spark, data_dir).collect():
        found.setdefault(r["request_id"], []).append((r["rank"], r["free_id"], r["distance_m"]))
    key = lambda r: (r["record_ts"], r["partition"], r["seq"])
    changes = sorted(jobs.cdc_after_image(spark, data_dir).collect(), key=key)
    events = sorted(jobs.enrich_as_of(spark, data_dir).collect(), key=key)
    requests = read_requests(spark, f"{data_dir}/lookup_requests.parquet").where("kind = 'meter'").distinct().select("request_id", "param", F.unix_millis("requested_at").alias("ts")).collect()
    meters, last, c, e, answered = {}, {}, 0, 0, 0
    for request in sorted(requests, key=lambda r: r["ts"]):
        while c < len(changes) and changes[c]["record_ts"] <= request["ts"]:
            meters[changes[c]["id"]] = None if changes[c]["deleted"] else (changes[c]["latitude"], changes[c]["longitude"])
            c += 1
        while e < len(events) and events[e]["record_ts"] <= request["ts"]:
            last[events[e]["id"]] = events[e]["status"]
            e += 1
        spots = {i: p for i, p in meters.items() if p and None not in p and abs(p[0]) <= 90 and abs(p[1]) <= 180}
        expected = nearest(spots[request["param"]], request["param"], [(i, p) for i, p in spots.items() if last.get(i) == "available"], 3) if request["param"] in spots else []
        assert_nearest(found.pop(request["request_id"], []), expected)
        answered += bool(expected)
    assert not found and answered > 100


def crowd(spark, count):
    """Meters close together and two far away, some moved or removed, with their statuses and a lookup of each."""
    rnd = random.Random(5)
    spots = [(52 + rnd.random() / 500, 13 + rnd.random() / 500) for _ in range(count)] + [(-33.0, 151.0), (52.3, 13.4)]
    versions, events = [], []
    for i, (lat, lon) in enumerate(spots):
        end = rnd.choice([None, None, 500])
        versions.append((f"m{i:03}", "1 Elm Row", lat, lon, 0, end))
        if end and i % 2:
            versions.append((f"m{i:03}", "2 Elm Row", lat + 0.001, lon, end, None))
        events += [(f"m{i:03}", rnd.choice(["available", "occupied"]), at, 0, i * 10 + n) for n, at in enumerate(sorted(rnd.sample(range(1, 1000), 4)))]
    lookups = [(i, "meter", f"m{i:03}", rnd.randint(0, 1000)) for i in range(len(spots))]
    requests = spark.createDataFrame(lookups, "request_id long, kind string, param string, ts long").withColumn("requested_at", F.timestamp_millis("ts")).drop("ts")
    tables = (requests, spark.createDataFrame(versions, "id string, address string, latitude double, longitude double, valid_from long, valid_to long"),
              spark.createDataFrame(events, "id string, status string, record_ts long, partition int, seq long"))
    expected = {}
    for n, _, own, ts in lookups:
        last = {i: status for i, status, at, _, _ in sorted(events, key=lambda e: e[2]) if at <= ts}
        spot = {i: (a, b) for i, _, a, b, start, end in versions if start <= ts and (end is None or ts < end)}
        expected[n] = nearest(spot[own], own, [(i, p) for i, p in spot.items() if last.get(i) == "available"], 3) if own in spot else []
    return tables, expected
