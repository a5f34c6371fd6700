"""Keyed stores and the writing jobs: upserts, removals, replays and re-runs."""

from __future__ import annotations

import uuid

import pytest

from curbstone.plans import jobs
from curbstone.plans.served import ServedTables
from curbstone.plans.topology import TopologyConfig, run_topology
from curbstone.schemas import LATEST_STATUS_SCHEMA, STREET_SCHEMA
from curbstone.sources.logs import read_log, table_path
from curbstone.sources.stores import KeyedStore
from pyspark.sql import functions as F
from tests.compare import rows


def test_store_upsert_remove_and_replay(spark, scratch):
    store = KeyedStore(spark, f"{scratch}/store-{uuid.uuid4().hex}", LATEST_STATUS_SCHEMA, ["key"])
    assert store.read().count() == 0
    first = spark.createDataFrame([("a", "1", False), ("b", "2", False)], "key string, value string, d boolean")
    store.upsert(first, 1, deleted="d")
    second = spark.createDataFrame([("a", None, True), ("c", "3", False)], "key string, value string, d boolean")
    store.upsert(second, 2, deleted="d")
    store.upsert(second, 2, deleted="d")  # a replayed batch
    assert sorted(map(tuple, store.read().collect())) == [("b", "2"), ("c", "3")]
    store.upsert(spark.createDataFrame([("a", "4", False)], "key string, value string, d boolean"), 3, deleted="d")
    assert sorted(map(tuple, store.read().collect())) == [("a", "4"), ("b", "2"), ("c", "3")]


def test_topology_twice_leaves_same_tables(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    config = TopologyConfig(f"{scratch}/topology-{uuid.uuid4().hex}")
    changes = read_log(spark, table_path(data_dir, "meter_changes"))
    status = read_log(spark, table_path(data_dir, "meter_status"))
    first = rows(run_topology(spark, changes, status, config).toPandas())
    enriched_once = spark.read.parquet(config.path(config.enriched)).count()
    second = rows(run_topology(spark, changes, status, config).toPandas())
    assert first == second == rows(jobs.street_occupancy(spark, data_dir).toPandas())
    assert spark.read.parquet(config.path(config.enriched)).count() == enriched_once
    latest = KeyedStore(spark, config.path(config.latest), LATEST_STATUS_SCHEMA, ["key"]).read()
    assert rows(latest.toPandas()) == rows(jobs.latest_status(spark, data_dir).toPandas())


def test_many_runs_equal_one(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    changes = read_log(spark, table_path(data_dir, "meter_changes"))
    status = read_log(spark, table_path(data_dir, "meter_status"))
    one, many = (ServedTables(spark, f"{scratch}/kv-{uuid.uuid4().hex}") for _ in range(2))
    one.run(changes, status)
    for cut in (1772500000000, 1773619200000, None):
        assert many.run(changes, status, until_ts=cut)
    assert many.run(changes, status) is None  # nothing new
    assert rows(one.read().toPandas()) == rows(many.read().toPandas())


def test_late_records_of_both_logs_count(spark, data_root, scratch):
    """Log partitions that come one after the other, each with records older than those before."""
    data_dir = f"{data_root}/odd"
    changes = read_log(spark, table_path(data_dir, "meter_changes"))
    status = read_log(spark, table_path(data_dir, "meter_status"))
    one, late = (ServedTables(spark, f"{scratch}/kv-{uuid.uuid4().hex}") for _ in range(2))
    one.run(changes, status)
    partitions = sorted(r[0] for r in status.select("partition").distinct().collect())
    half = partitions[:len(partitions) // 2]
    late.run(changes.where("partition = -1"), status.where(status.partition.isin(half)))
    late.run(changes.where("seq % 2 = 0").withColumn("partition", changes.partition * 2), status.where(status.partition.isin(half)))
    late.run(changes.where("seq % 2 = 1").withColumn("partition", changes.partition * 2 + 1), status)
    assert rows(one.read().toPandas()) == rows(late.read().toPandas())


def test_recovery_into_existing_tables(spark, data_root, scratch):
    """Both jobs write the same street table; each leaves it as in a folder of its own."""
    data_dir, out = f"{data_root}/odd", f"{scratch}/recovery-{uuid.uuid4().hex}"
    config = TopologyConfig(out)
    streets = lambda folder: rows(KeyedStore(spark, TopologyConfig(folder).path(config.streets), STREET_SCHEMA, ["street"]).read().toPandas())
    plain = rows(jobs.meter_topology_batch(spark, data_dir, out).toPandas())
    jobs.recover_late_registrations(spark, data_dir, out)
    jobs.recover_late_registrations(spark, data_dir, f"{out}-alone")
    assert streets(out) == streets(f"{out}-alone") != plain
    assert rows(jobs.meter_topology_batch(spark, data_dir, out).toPandas()) == plain


def test_topology_fail_policy_stops_on_unreadable_records(spark, scratch):
    from curbstone.plans.topology import MalformedRecordError
    from tests import scenario

    changes = scenario.change_log(spark)
    # A truncated payload for a registered meter (made up for the test).
    status = scenario.status_log(spark, extra=[(200, "m1", '{"prev":"occupied","sta')])
    config = TopologyConfig(f"{scratch}/strict-{uuid.uuid4().hex}")
    with pytest.raises(MalformedRecordError):
        run_topology(spark, changes, status, config, on_malformed="fail")
    streets = run_topology(spark, changes, status, config)
    assert sorted(map(tuple, streets.collect()), key=str) == sorted(scenario.EXPECTED_STREETS, key=str)
    quarantined = spark.read.parquet(config.path(f"{config.quarantine}/meter_status")).collect()
    assert [(r.key, r.matched) for r in quarantined] == [("m1", True)]


def test_store_names_are_settings(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    changes = read_log(spark, table_path(data_dir, "meter_changes"))
    status = read_log(spark, table_path(data_dir, "meter_status"))
    tables = ServedTables(spark, f"{scratch}/kv-named-{uuid.uuid4().hex}", "iot-meters-update-store", "iot-meters-aggregated-store")
    tables.run(changes, status)
    stores = tables.read()
    names = {r.store for r in stores.select("store").distinct().collect()}
    assert names == {"iot-meters-update-store", "iot-meters-aggregated-store"}
    assert stores.where("store = 'iot-meters-update-store'").count() == jobs.latest_status(spark, data_dir).count()
    # One key at a time gives the same texts, and reads one bucket.
    for store, look_up in (("iot-meters-update-store", tables.meter), ("iot-meters-aggregated-store", tables.street)):
        row = stores.where(stores.store == store).where("v <> ''").orderBy("k").first()
        assert look_up(row["k"]) == row["v"]
        assert look_up(row["k"] + " ") is None
    files = lambda df: len({r[0] for r in df.select(F.input_file_name()).distinct().collect()})
    saved = spark.read.parquet(tables.update.path)
    assert files(saved) > 8 and files(saved.where(tables.update._bucket([F.lit("x")]) == saved["_bucket"])) <= 1
    plan = tables.update.find("x")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_bucket" in plan


@pytest.mark.parametrize("writes_done", [0, 2, 5])
def test_interrupted_run_is_repeated(spark, data_root, scratch, monkeypatch, writes_done):
    """A run that stops after any of its writes leaves no trace once it is run again."""
    data_dir = f"{data_root}/sf0.001"
    changes = read_log(spark, table_path(data_dir, "meter_changes"))
    status = read_log(spark, table_path(data_dir, "meter_status"))
    one, many = (ServedTables(spark, f"{scratch}/kv-{uuid.uuid4().hex}") for _ in range(2))
    one.run(changes, status)
    first_status = status.agg({"record_ts": "min"}).first()[0]
    many.run(changes, status, until_ts=first_status - 1)  # change records only
    before = rows(many.read().toPandas())

    upsert, count = KeyedStore.upsert, iter(range(10))

    def failing(self, *args, **kwargs):
        if next(count) == writes_done:
            raise OSError("stopped")
        upsert(self, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedStore, "upsert", failing)
        many.run(changes, status, until_ts=1773619200000)
    assert rows(many.read().toPandas()) == before
    many.run(changes, status, until_ts=1773000000000)
    many.run(changes, status)
    assert rows(one.read().toPandas()) == rows(many.read().toPandas())
