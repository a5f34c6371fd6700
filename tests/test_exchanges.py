"""The status log is long: how often, and in how many tasks, its records are exchanged."""

from __future__ import annotations

import pytest

from curbstone.operators import enrich, status
from curbstone.operators.ordering import DAY_MS
from curbstone.session import PART_BYTES
from curbstone.sources import logs
from tests.scenario import change_log, status_log


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_status_records_are_exchanged_once_to_be_enriched(spark, no_broadcast):
    versions = enrich.meter_versions(change_log(spark))
    parsed = status.parse_status(status_log(spark))
    alone = _plan(versions).count("Exchange hashpartitioning")
    # The records once, the versions once by meter and hour and once by meter and share.
    assert _plan(enrich.enrich(parsed, versions)).count("Exchange hashpartitioning") == alone + 3


def test_a_longer_log_is_dealt_to_more_tasks(spark, scratch, monkeypatch):
    status_log(spark).write.parquet(f"{scratch}/long-log")
    monkeypatch.setattr(logs, "TASK_BYTES", 40)
    parsed = status.parse_status(logs.read_log(spark, f"{scratch}/long-log"))
    tasks = parsed.rdd.getNumPartitions()
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_copies_in_a_stored_log_count_once(spark):
    log = status_log(spark)
    assert sorted(logs.unrepeated(log.union(log.limit(3))).collect()) == sorted(log.collect())


def test_filter_on_the_matched_version_stays_above_the_join(spark):
    parsed = status.parse_status(status_log(spark), keep_value=True).where("kind != 'tombstone'")
    matched = enrich.match_versions(parsed, enrich.meter_versions(change_log(spark)))
    assert "!Filter" not in matched._jdf.queryExecution().optimizedPlan().toString()


def test_a_joined_log_is_dealt_to_as_many_tasks_as_it_has_bytes_for(spark, scratch, no_broadcast, monkeypatch):
    status_log(spark).write.parquet(f"{scratch}/joined-log")
    log = logs.read_log(spark, f"{scratch}/joined-log")
    joined = log.join(log.select("partition", "seq"), ["partition", "seq"]).select(log.columns)
    monkeypatch.setattr(logs, "TASK_BYTES", logs.stored_bytes(log) // 20)
    assert logs.spread(log, "key").rdd.getNumPartitions() == 20
    assert logs.spread(joined, "key").rdd.getNumPartitions() <= 41


def test_logs_are_read_in_small_parts(spark, scratch):
    """A task that read Spark's usual 128 MB would hold millions of records."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    try:
        for was, then in (("128m", str(PART_BYTES)), ("1m", "1m")):
            spark.conf.set(name, was)
            logs.read_log(spark, scratch)
            assert spark.conf.get(name) == then
    finally:
        spark.conf.set(name, before)
