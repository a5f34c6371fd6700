"""Jobs that keep tables and logs: what they write, read back, and run again (all
records made up for the tests)."""

from __future__ import annotations

import datetime
import uuid

import pytest
from curbstone.plans import jobs
from curbstone.plans.topics import publish
from curbstone.plans.topology import TopologyConfig, read_enriched_log
from curbstone.schemas import LOG_SCHEMA
from tests import scenario

BAD = [(200, "m1", '{"prev":"occupied","sta'), (210, "m9", "")]


@pytest.fixture(scope="module")
def tables(spark, scratch):
    """The scenario as a folder of tables, with unreadable records in both logs."""
    folder = f"{scratch}/tables-{uuid.uuid4().hex}"
    broken = spark.createDataFrame([(None, "not json", 5, 0, 99)], LOG_SCHEMA)
    scenario.change_log(spark).unionByName(broken).write.parquet(f"{folder}/meter_changes.parquet")
    scenario.status_log(spark, extra=BAD).write.parquet(f"{folder}/meter_status.parquet")
    requests = [(1, "meter", "m1"), (2, "meter", "m1"), (3, "street", "Oak Ave"), (4, "street", "oak ave"),
                (5, "meter", "m9"), (6, "city", "m1"), (7, "meter", None)]
    at = datetime.datetime(2026, 1, 1)
    spark.createDataFrame([(i, at, k, p) for i, k, p in requests],
                          "request_id bigint, requested_at timestamp, kind string, param string") \
        .write.parquet(f"{folder}/lookup_requests.parquet")
    return folder


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("job", ["meter_table", "latest_status", "street_occupancy", "enrich_as_of", "enriched_json"])
def test_core_jobs_write_what_they_return(spark, tables, scratch, job):
    out = f"{scratch}/{job}-{uuid.uuid4().hex}"
    first = found(getattr(jobs, job)(spark, tables, out_dir=out, name="chosen-name"))
    assert first and spark.read.parquet(f"{out}/chosen-name").count() >= len(first)
    assert found(getattr(jobs, job)(spark, tables, out_dir=out, name="chosen-name")) == first
    if job == "meter_table":
        assert [r.seq for r in spark.read.parquet(f"{out}/quarantine/meter_changes").collect()] == [99]
    if job.startswith("enrich"):
        # Written once in two runs, and only the registered meter's record is set aside.
        assert spark.read.parquet(f"{out}/chosen-name").count() == len(first)
        assert [r.key for r in spark.read.parquet(f"{out}/quarantine/meter_status").collect()] == ["m1"]


def test_lookups_read_the_saved_tables(spark, tables):
    got = {(r.kind, r.param): (r.found, r.body) for r in jobs.lookup_saved_tables(spark, tables).collect()}
    assert got == {
        ("meter", "m1"): (True, BAD[0][2]),
        ("street", "Oak Ave"): (True, '{"street":"Oak Ave","available":0,"occupied":1,"outoforder":1,"updated":1070}'),
        ("street", "oak ave"): (False, None), ("meter", "m9"): (False, None), ("city", "m1"): (False, None)}


def test_late_registration_is_recovered_once(spark, tables, scratch):
    config = TopologyConfig(f"{scratch}/late-{uuid.uuid4().hex}")
    for _ in range(2):
        got = jobs.recover_late_registrations(spark, tables, config.base).collect()
        assert [(r.id, r.address, r.record_ts, r.registered_ts) for r in got] == [("m5", "7 Oak Ave", 140, 145)]
        log = [r.record_ts for r in read_enriched_log(spark, config.path(config.enriched)).collect()]
        assert sorted(log) == [100, 110, 120, 130, 140, 150, 160, 170, 190]


def test_archive_counts_missing_offsets(spark, scratch):
    folder, day = f"{scratch}/gaps-{uuid.uuid4().hex}", 86_400_000
    rows = [("a", "1", 5, 0, 3), ("a", "1", 5, 0, 3), (None, None, 6, 0, 5), ("a", "x", day + 1, 0, 9), ("b", "", 7, 1, 0)]
    for name in ("meter_changes", "meter_status"):
        spark.createDataFrame(rows if name == "meter_status" else [], LOG_SCHEMA).write.parquet(f"{folder}/{name}.parquet")
    for _ in range(2):
        got = [(r.log, str(r.day), *r[2:]) for r in jobs.archive_logs(spark, folder, f"{folder}/out").collect()]
        assert sorted(got) == [("meter_status", "1970-01-01", 0, 2, 3, 5, 1),
                               ("meter_status", "1970-01-01", 1, 1, 0, 0, 0),
                               ("meter_status", "1970-01-02", 0, 1, 9, 9, 3)]


def test_messages_are_published_with_their_order(spark, scratch):
    """Written to files here, with the columns that a broker's sink takes."""
    out = f"{scratch}/published-{uuid.uuid4().hex}"
    message = spark.createDataFrame([("enriched", "m1", "{}", 2, 7, 100)], "topic string, key string, value string, partition int, seq long, record_ts long")
    publish(message, {"path": out}, fmt="parquet")
    row = spark.read.parquet(out).first()
    assert tuple(row)[:3] == ("enriched", "m1", "{}")
    assert {h["key"]: bytes(h["value"]) for h in row["headers"]} == {"record_ts": b"100", "partition": b"2", "seq": b"7"}


@pytest.fixture
def written(spark, monkeypatch):
    """The columns and the optimized plan of every frame written during a test."""
    frames, writer = [], type(spark.range(0).write)
    parquet = writer.parquet

    def record(write, *args, **kwargs):
        frames.append((set(write._df.columns), write._df._jdf.queryExecution().optimizedPlan().toString()))
        return parquet(write, *args, **kwargs)

    monkeypatch.setattr(writer, "parquet", record)
    return frames


@pytest.mark.parametrize("job, columns", [("recover_late_registrations", {"kind", "prev"}), ("meter_topology_batch", {"kind", "prev"}),
                                          ("scan_enriched", {"key", "value", "record_ts"})])
def test_status_records_are_stored_once(spark, tables, scratch, written, job, columns):
    getattr(jobs, job)(spark, tables, out_dir=f"{scratch}/{job}-{uuid.uuid4().hex}").collect()
    assert sum(columns <= names for names, _ in written) == 1


def test_readable_records_are_not_searched_for_mended_ones(spark, tables, scratch, written):
    jobs.replay_quarantined_status(spark, tables, out_dir=f"{scratch}/replay-{uuid.uuid4().hex}")
    log = next(plan for names, plan in written if names == {"key", "value", "record_ts", "partition", "seq"})
    assert "Join" not in log
