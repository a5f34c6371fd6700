"""The bucketed closed-form fold equals a plain sequential fold, whatever the order
of input rows, the bucket width or the number of partitions."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from curbstone.operators import occupancy
from curbstone.operators.ordering import asof_latest, with_neighbor

STATUSES = ["available", "occupied", "out-of-order", "maintenance", "Available", None]
COUNTED = {"available": "available", "occupied": "occupied", "outoforder": "out-of-order"}


def sequential_fold(rows):
    """The floored fold by its formula, one record at a time:
    ``x = max(0, x + [status = c] - [previousStatus = c])``."""
    state, history = {}, {}
    for r in sorted(rows, key=lambda r: (r["record_ts"], r["partition"], r["seq"])):
        old = state.get(r["street"], dict.fromkeys(COUNTED, 0))
        new = {c: max(0, old[c] + (r["status"] == s) - (r["previousStatus"] == s)) for c, s in COUNTED.items()}
        state[r["street"]] = new | {"updated": r["timestamp"]}
        history[(r["partition"], r["seq"])] = (*new.values(), r["timestamp"])
    return state, history


record = st.fixed_dictionaries({
    "street": st.sampled_from(["A St", "B Ave", ""]),
    "record_ts": st.integers(min_value=0, max_value=50),
    "status": st.sampled_from(STATUSES),
    "previousStatus": st.sampled_from(STATUSES),
    "timestamp": st.one_of(st.none(), st.integers(min_value=0, max_value=10_000)),
})


@settings(max_examples=12, deadline=None)
@given(rows=st.lists(record, min_size=1, max_size=40), slice_ms=st.sampled_from([1, 3, 1000]),
       partitions=st.integers(min_value=1, max_value=5), seed=st.integers(0, 10_000))
def test_fold_matches_sequential(spark, rows, slice_ms, partitions, seed):
    for i, r in enumerate(rows):
        r["partition"], r["seq"] = i % 2, i
        r["address"] = f"1 {r['street']}"
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    enriched = spark.createDataFrame(
        [(r["address"], r["previousStatus"], r["status"], r["timestamp"], r["record_ts"], r["partition"], r["seq"])
         for r in shuffled],
        "address string, previousStatus string, status string, timestamp long, record_ts long, "
        "partition int, seq long").repartition(partitions)
    deltas = occupancy.transition_deltas(enriched)
    expected, history = sequential_fold(rows)
    got = {r.street: (r.available, r.occupied, r.outoforder, r.updated)
           for r in occupancy.street_occupancy(deltas, slice_ms=slice_ms).collect()}
    assert got == {s: (c["available"], c["occupied"], c["outoforder"], c["updated"]) for s, c in expected.items()}
    got_history = {(r.partition, r.seq): (r.available, r.occupied, r.outoforder, r.updated)
                   for r in occupancy.counter_history(deltas, slice_ms=slice_ms).collect()}
    assert got_history == history


@settings(max_examples=10, deadline=None)
@given(keys=st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.integers(0, 30)), min_size=1, max_size=30),
       slice_ms=st.sampled_from([1, 4, 100]))
def test_neighbor_matches_sorted_previous(spark, keys, slice_ms):
    rows = [(k, ts, i % 3, i, f"v{i}") for i, (k, ts) in enumerate(keys)]
    df = spark.createDataFrame(rows, "key string, record_ts long, partition int, seq long, v string")
    got = {r.seq: (r._prev.v if r._prev else None)
           for r in with_neighbor(df, ["key"], ["v"], "_prev", "previous", slice_ms).collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2], r[3]))
        for before, after in zip([None] + ordered[:-1], ordered):
            expected[after[3]] = before[4] if before else None
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(recs=st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.integers(0, 40), st.one_of(st.none(), st.text("ab", max_size=2))),
                     min_size=1, max_size=30),
       probes=st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(-5, 45)), min_size=1, max_size=10),
       slice_ms=st.sampled_from([1, 3, 100]))
def test_asof_latest_matches_brute_force(spark, recs, probes, slice_ms):
    records = spark.createDataFrame([(k, t, i % 2, i, v) for i, (k, t, v) in enumerate(recs)],
                                    "key string, record_ts long, partition int, seq long, value string")
    prb = spark.createDataFrame([(i, k, t) for i, (k, t) in enumerate(probes)],
                                "probe_id long, key string, probe_ts long")
    got = {r.probe_id: (r.found, r._rec.value if r._rec else None)
           for r in asof_latest(prb, records, "key", ["value"], slice_ms).collect()}
    expected = {}
    for i, (k, t) in enumerate(probes):
        before = [(rt, j % 2, j, v) for j, (kk, rt, v) in enumerate(recs) if kk == k and rt <= t]
        expected[i] = (True, max(before)[3]) if before else (False, None)
    assert got == expected


@settings(max_examples=8, deadline=None)
@given(rows=st.lists(record, min_size=1, max_size=40), slice_ms=st.sampled_from([1, 4, 1000]))
def test_segment_summaries_merge_to_the_fold(spark, rows, slice_ms):
    for i, r in enumerate(rows):
        r["partition"], r["seq"], r["address"] = 0, i, f"1 {r['street']}"
        r["record_ts"] = r["record_ts"] * 600_000  # spread over several hours
    enriched = spark.createDataFrame(
        [(r["address"], r["previousStatus"], r["status"], r["timestamp"], r["record_ts"], r["partition"], r["seq"])
         for r in rows],
        "address string, previousStatus string, status string, timestamp long, record_ts long, "
        "partition int, seq long")
    deltas = occupancy.transition_deltas(enriched)
    summaries = occupancy.segment_summaries(deltas, slice_ms=slice_ms).collect()
    by_street = {}
    for s in sorted(summaries, key=lambda s: (s.street, s.hour_start)):
        x = by_street.setdefault(s.street, {"available": 0, "occupied": 0, "outoforder": 0})
        for c in x:
            x[c] = getattr(s, f"s_{c}") + max(x[c], -getattr(s, f"m_{c}"))
    expected, _ = sequential_fold(rows)
    assert by_street == {k: {c: v[c] for c in ("available", "occupied", "outoforder")} for k, v in expected.items()}


def test_often_requested_key_is_split(spark):
    """A parameter asked for at every moment meets each slice's records on its own."""
    from pyspark.sql import functions as F

    from curbstone.operators.ordering import time_slice

    records = spark.createDataFrame([("k", 0, 0, 1, "a"), ("k", 5000, 0, 2, "b"), ("other", 1, 0, 3, "c")],
                                    "key string, record_ts long, partition int, seq long, value string")
    probes = spark.range(10_000).select(F.col("id").alias("probe_id"), F.lit("k").alias("key"),
                                        F.col("id").alias("probe_ts"))
    largest = probes.groupBy("key", time_slice("probe_ts", 100)).count().agg(F.max("count")).first()[0]
    assert largest == 100
    got = asof_latest(probes, records, "key", ["value"], 100).groupBy("_rec.value").count().collect()
    assert sorted(map(tuple, got)) == [("a", 5000), ("b", 5000)]


def test_saved_rows_do_not_stretch_slices(spark):
    """A row from before all time leaves the slices of the real records as they are."""
    from curbstone.operators.changelog import SEED_TS

    df = spark.createDataFrame([("k", SEED_TS, -1, -1, "saved"), ("k", 10, 0, 1, "x"), ("k", 25, 0, 2, "y")],
                               "key string, record_ts long, partition int, seq long, v string")
    got = {r.v: r._prev and r._prev.v for r in with_neighbor(df, ["key"], ["v"], "_prev", slice_ms=10).collect()}
    assert got == {"saved": None, "x": "saved", "y": "x"}
