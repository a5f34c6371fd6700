"""The hand-checked scenario: joins as of arrival, floored counters, latest raw status."""

from __future__ import annotations

from pyspark.sql import functions as F

from curbstone.operators import enrich, lookup, occupancy, status
from tests import scenario


def _streets(spark, changes, st):
    enriched = enrich.enrich_as_of(changes, st)
    return enriched, occupancy.street_occupancy(occupancy.transition_deltas(enriched))


def test_enrichment_uses_the_row_in_force_at_arrival(spark):
    enriched, _ = _streets(spark, scenario.change_log(spark), scenario.status_log(spark))
    rows = {r.record_ts: r.address for r in enriched.collect()}
    # m5 at 140 is dropped (registered at 145); m9 never registered.
    assert sorted(rows) == [100, 110, 120, 130, 150, 160, 170, 190]
    assert rows[110] == "14 Main St" and rows[170] == "9 Oak Ave"
    assert rows[130] is None


def test_street_counters_fold_with_floor(spark):
    _, streets = _streets(spark, scenario.change_log(spark), scenario.status_log(spark))
    got = sorted(tuple(r) for r in streets.collect())
    assert got == sorted(scenario.EXPECTED_STREETS, key=str)


def test_latest_status_keeps_raw_values_and_deletes_on_null(spark):
    st = scenario.status_log(spark, extra=[(200, "m1", None), (210, "m2", "")])
    latest = {r.key: r.value for r in status.latest_status(st).collect()}
    assert sorted(latest) == ["m2", "m3", "m4", "m5", "m9"]
    assert latest["m2"] == ""
    requests = spark.createDataFrame([("meter", "m1"), ("meter", "m2"), ("meter", "m9"), ("meter", None)],
                                     "kind string, param string")
    found = {r.param for r in lookup.lookup_meters(status.latest_status(st), requests).collect()}
    assert found == {"m9"}


def test_street_lookup_is_exact(spark):
    _, streets = _streets(spark, scenario.change_log(spark), scenario.status_log(spark))
    requests = spark.createDataFrame([("street", "Broadway"), ("street", "main st"), ("street", "Main St "),
                                      ("meter", "Broadway")], "kind string, param string")
    got = {r.param: r.body for r in lookup.lookup_streets(streets, requests).collect()}
    assert got == {"Broadway": '{"street":"Broadway","available":0,"occupied":0,"outoforder":0,"updated":null}'}


def test_copies_of_a_record_count_once(spark):
    st = scenario.status_log(spark)
    doubled = st.unionByName(st)
    _, once = _streets(spark, scenario.change_log(spark), st)
    _, twice = _streets(spark, scenario.change_log(spark), doubled)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_resume_from_saved_state_equals_one_pass(spark):
    from curbstone.operators import changelog
    from curbstone.plans.topology import resume_street_table

    changes, st = scenario.change_log(spark), scenario.status_log(spark)
    cut = 150
    early_c, early_s = changes.where(F.col("record_ts") <= cut), st.where(F.col("record_ts") <= cut)
    _, saved_streets = _streets(spark, early_c, early_s)
    saved_meters = changelog.meter_table(changelog.cdc_after_image(early_c))
    resumed = resume_street_table(changes.where(F.col("record_ts") > cut), st.where(F.col("record_ts") > cut),
                                  saved_meters, saved_streets)
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(scenario.EXPECTED_STREETS, key=str)


def test_resume_with_split_meter_history(spark):
    """Saved meter rows sit at the lowest time; splitting their ids into
    buckets (a row budget of 1) must neither overflow nor change the result."""
    from curbstone.operators import changelog, enrich

    changes, st = scenario.change_log(spark), scenario.status_log(spark)
    cut = 150
    saved = changelog.meter_table(changelog.cdc_after_image(changes.where(F.col("record_ts") <= cut)))
    later_c, later_s = changes.where(F.col("record_ts") > cut), st.where(F.col("record_ts") > cut)
    whole = enrich.enrich(status.parse_status(later_s), enrich.meter_versions(later_c, saved_meters=saved))
    split = enrich.enrich(status.parse_status(later_s),
                          enrich.meter_versions(later_c, saved_meters=saved, slice_ms=1))
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    assert split.count() == 3  # m1, m2 and m3; m9 was never registered
