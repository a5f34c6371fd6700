"""Continuous queries over small logs that arrive in several micro-batches (all
records made up for the tests)."""

from __future__ import annotations

import json
import time
import uuid

import pytest

from curbstone.schemas import LOG_SCHEMA
from curbstone.sources.stores import KeyedStore
from curbstone.streaming import queries as q
from tests import scenario

ONCE = {"availableNow": True}


@pytest.fixture
def cfg(scratch):
    base = f"{scratch}/batches-{uuid.uuid4().hex}"
    return q.StreamConfig(changes=f"{base}/changes", status=f"{base}/status", base=f"{base}/out")


def change(ts, seq, mid, address=None, deleted=False):
    row = {"id": mid, "address": address, "latitude": 1.0, "longitude": 2.0}
    value = {"before": row if deleted else None, "after": None if deleted else row, "source": {}}
    return (None, json.dumps(value), ts, 0, seq)


def report(ts, partition, seq, status="occupied", stamp=None, prev="available"):
    return ("m1", json.dumps({"prev": prev, "status": status, "timestamp": stamp}), ts, partition, seq)


def arrive(spark, cfg, changes, reports):
    for path, rows in ((cfg.changes, changes), (cfg.status, reports)):
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def run(*queries):
    for query in queries:
        query.awaitTermination()
        assert query.exception() is None


def test_copies_and_late_records_across_micro_batches(spark, cfg):
    exact = 2 ** 53 + 1  # no floating-point number holds this
    arrive(spark, cfg, [change(10, 1, "m1", "1 Main St")],
           [report(5, 0, 1), report(20, 0, 2, stamp=exact), report(20, 0, 2, stamp=exact)])
    run(*q.start_topology(spark, cfg, ONCE))
    # The report before registration is dropped, the copy counts once.
    assert [(r.seq, r.timestamp) for r in q.read_enriched(spark, cfg).collect()] == [(2, exact)]
    # A copy of an applied record is skipped, a late one from another partition is not.
    arrive(spark, cfg, [], [report(20, 0, 2, stamp=exact), report(30, 0, 3, prev=None), report(25, 1, 7)])
    run(*q.start_topology(spark, cfg, ONCE))
    got = q.read_enriched(spark, cfg).collect()
    assert sorted((r.partition, r.seq, r.address) for r in got) == [
        (0, 2, "1 Main St"), (0, 3, "1 Main St"), (1, 7, "1 Main St")]
    assert list(map(tuple, q.street_store(spark, cfg).read().collect())) == [("Main St", 0, 3, 0, None)]
    arrive(spark, cfg, [change(40, 2, "m1", deleted=True)], [report(41, 0, 5)])
    run(*q.start_topology(spark, cfg, ONCE))
    assert q.read_enriched(spark, cfg).count() == 3


def test_counters_start_while_records_keep_arriving(spark, cfg):
    arrive(spark, cfg, [change(10, 1, "m1", "1 Main St")], [report(20, 0, 1)])
    running = q.start_topology(spark, cfg, {"processingTime": "1 second"})
    try:
        for seq in (2, 3):
            arrive(spark, cfg, [], [report(20 + seq, 0, seq, prev=None)])
        store, until, got = q.street_store(spark, cfg), time.time() + 90, []
        while got != [3] and time.time() < until:
            time.sleep(1)
            got = [r.occupied for r in store.read().collect()]
        assert got == [3]
        assert all(query.isActive for query in running)
    finally:
        for query in running:
            query.stop()


def test_live_availability_follows_moves_and_deletes(spark, cfg):
    scenario.change_log(spark).write.mode("append").parquet(cfg.changes)
    scenario.status_log(spark).write.mode("append").parquet(cfg.status)
    run(q.start_live_availability(spark, cfg, ONCE))
    # street, meters, available, occupied, out of order, other, unreported
    first = {("Main St", 1, 0, 0, 0, 1, 0), ("Oak Ave", 2, 0, 1, 1, 0, 0), ("Broadway", 1, 0, 0, 0, 1, 0)}
    assert set(map(tuple, q.live_store(spark, cfg).read().collect())) == first
    arrive(spark, cfg, [change(300, 100, "m3", deleted=True), change(301, 101, "m6", "3 Main St"),
                        change(302, 102, "m2", "5 Elm St")], [report(303, 0, 100, "available")])
    run(q.start_live_availability(spark, cfg, ONCE))
    assert set(map(tuple, q.live_store(spark, cfg).read().collect())) == {
        ("Main St", 2, 1, 0, 0, 0, 1), ("Oak Ave", 1, 0, 1, 0, 0, 0), ("Elm St", 1, 0, 0, 1, 0, 0)}


def test_store_reads_the_same_across_a_snapshot(spark, scratch):
    from curbstone.schemas import LATEST_STATUS_SCHEMA

    store = KeyedStore(spark, f"{scratch}/snap-{uuid.uuid4().hex}", LATEST_STATUS_SCHEMA, ["key"])

    def put(rows, batch):
        store.upsert(spark.createDataFrame(rows, "key string, value string, gone boolean"), batch, "gone")

    def read(**limits):
        return sorted(map(tuple, store.read(**limits).collect()))

    put([("a", "1", False), ("b", "1", False), ("c", "1", False)], 1)
    put([("a", "2", False), ("b", None, True)], 2)
    before = read()
    store.snapshot(2)
    assert read() == before == [("a", "2"), ("c", "1")]
    put([("c", None, True), ("b", "3", False)], 3)
    assert read() == [("a", "2"), ("b", "3")]
    # Earlier states stay readable.
    assert read(before=2) == [("a", "1"), ("b", "1"), ("c", "1")]
