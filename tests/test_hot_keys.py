"""On real tables, the width of the time slices changes no result."""

from __future__ import annotations

from pyspark.sql import functions as F

from curbstone.operators import changelog, enrich, lookup, occupancy, status
from curbstone.operators.enrich import match_versions
from curbstone.plans import jobs
from curbstone.plans.reference_sql import REFERENCE_SQL
from curbstone.sources import logs
from curbstone.sources.logs import read_log, table_path
from tests.compare import assert_same, duck

SMALL = 7_000  # ms: nearly every record is in a slice of its own


def _logs(spark, data_dir):
    return (read_log(spark, table_path(data_dir, "meter_changes")),
            read_log(spark, table_path(data_dir, "meter_status")))


def test_split_street_fold_and_history(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    changes, st = _logs(spark, data_dir)
    deltas = occupancy.transition_deltas(enrich.enrich_as_of(changes, st, slice_ms=SMALL))
    con = duck(data_dir)
    assert_same(occupancy.street_occupancy(deltas, slice_ms=SMALL), con.execute(REFERENCE_SQL["street_occupancy"]).df())
    assert_same(occupancy.counter_history(deltas, slice_ms=SMALL),
                con.execute(REFERENCE_SQL["street_counter_history"]).df())
    assert_same(occupancy.segment_summaries(deltas, slice_ms=SMALL).drop("last_order"),
                con.execute(REFERENCE_SQL["street_segment_summaries"]).df())


def test_split_neighbors(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    changes, st = _logs(spark, data_dir)
    con = duck(data_dir)
    parsed = status.parse_status(st)
    assert_same(status.inconsistent_transitions(parsed, slice_ms=SMALL),
                con.execute(REFERENCE_SQL["inconsistent_transitions"]).df())
    assert_same(status.late_payload_timestamps(parsed, slice_ms=SMALL),
                con.execute(REFERENCE_SQL["late_payload_timestamps"]).df())
    assert_same(changelog.meter_history(changelog.cdc_after_image(changes), slice_ms=2),
                con.execute(REFERENCE_SQL["meter_history"]).df())


def test_split_asof_lookups(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    changes, st = _logs(spark, data_dir)
    records = (st.where(F.col("key").isNotNull()).select("key", "value", "record_ts", "partition", "seq")
               .distinct())
    history = occupancy.counter_history(occupancy.transition_deltas(enrich.enrich_as_of(changes, st)))
    requests = jobs._requests(spark, data_dir)
    got = lookup.answer_requests(requests, records, history, slice_ms=SMALL)
    assert_same(got, duck(data_dir).execute(REFERENCE_SQL["answer_lookup_requests"]).df())


def test_events_meet_few_versions_of_a_meter_that_changes_often(spark):
    """A made-up meter that changes every minute, and is gone for a while in every hour."""
    minute = 60_000
    versions = [("m1", f"{i} A St", i * minute, (i + 1) * minute) for i in range(3000) if i % 60 < 50] + [("m1", "last", 3000 * minute, None)]
    df = spark.createDataFrame([(*v, 1.0, 2.0) for v in versions], "id string, address string, valid_from long, valid_to long, latitude double, longitude double")
    events = spark.createDataFrame([("m1", i * minute + 30_000) for i in range(-1, 3005)], "key string, record_ts long")
    expected = {i: ("last" if i >= 3000 else f"{i} A St" if 0 <= i and i % 60 < 50 else None) for i in range(-1, 3005)}
    found = match_versions(events, df, "left").collect()
    assert {(r.record_ts - 30_000) // minute: r.address for r in found} == expected and len(found) == len(expected)
    assert all(r._matched == (r.address is not None) for r in found)
    assert match_versions(events, df).count() == sum(a is not None for a in expected.values())


def test_a_busy_meter_is_dealt_to_more_tasks_the_more_it_sends(spark, monkeypatch):
    """A made-up meter that sends nearly all records, with a quiet one beside it."""
    monkeypatch.setattr(logs, "SHARE_RECORDS", 50)
    meters = spark.createDataFrame([(m, "1 A St", 0, None, 1.0, 2.0) for m in ("busy", "quiet")],
                                   "id string, address string, valid_from long, valid_to long, latitude double, longitude double")
    for n in (1_000, 4_000):
        log = spark.range(n).select(F.when(F.col("id") < 20, "quiet").otherwise("busy").alias("key"), F.lit("{}").alias("value"),
                                    F.col("id").alias("record_ts"), F.lit(0).alias("partition"), F.col("id").alias("seq"))
        parsed = status.parse_status(log)
        largest = parsed.groupBy("key", "_share").count().agg(F.max("count")).first()[0]
        assert largest < 100
        assert parsed.where("key = 'quiet'").select("_share").distinct().count() == 1
        assert match_versions(parsed, meters).count() == n
        assert match_versions(parsed.withColumn("_share", F.col("_share") + 0), meters).count() == n
