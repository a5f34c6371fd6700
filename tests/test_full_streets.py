"""Periods without a free meter, against replaying the logs record by record."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from curbstone.functions.columns import street_of
from curbstone.operators import full_streets
from curbstone.plans import jobs
from curbstone.sources.logs import read_requests


def replayed(changes, reports):
    """Per street, the periods in which all of its meters were taken or broken."""
    at = defaultdict(list)
    for r in sorted(changes, key=lambda r: (r["record_ts"], r["partition"], r["seq"])):
        at[r["record_ts"]].append(("place", r["id"], None if r["deleted"] else r["street"]))
    for r in sorted(reports, key=lambda r: (r["record_ts"], r["partition"], r["seq"])):
        at[r["record_ts"]].append(("free", r["key"], r["status"] == "available"))
    place, free, meters, open_, since, periods = {}, {}, Counter(), Counter(), {}, {}
    for ts in sorted(at):
        touched = set()
        for what, meter, value in at[ts]:
            for sign in (-1, 1):
                if sign == 1:
                    (place if what == "place" else free)[meter] = value
                street = place.get(meter)
                if street is not None:
                    meters[street] += sign
                    open_[street] += sign * free.get(meter, True)
                    touched.add(street)
        for street in touched:
            full = meters[street] > 0 and open_[street] == 0
            if full and street not in since:
                since[street] = ts
            elif not full and street in since:
                periods[street, since.pop(street)] = ts
    return periods | {(street, ts): None for street, ts in since.items()}


def test_full_periods_equal_replaying_the_logs(spark, data_root):
    data_dir = f"{data_root}/odd"
    changes = jobs.cdc_after_image(spark, data_dir).withColumn("street", street_of(F.col("address"))).collect()
    reports = jobs.parse_status(spark, data_dir).where("kind = 'valid'").collect()
    expected = replayed(changes, reports)
    asked = {r["request_id"]: (r["param"], r["ts"]) for r in read_requests(spark, f"{data_dir}/lookup_requests.parquet")
             .where("kind = 'street'").select("request_id", "param", F.unix_millis("requested_at").alias("ts")).collect()}
    by_street = defaultdict(list)
    for street, ts in asked.values():
        by_street[street].append(ts)
    wanted = {(street, start, end, sum(start <= ts and (end is None or ts < end) for ts in by_street[street]))
              for (street, start), end in expected.items()}
    got = list(map(tuple, jobs.street_full_periods(spark, data_dir).collect()))
    assert len(got) == len(set(got)) and set(got) == wanted
    assert sum(r[3] for r in got) > 0


def test_moves_do_not_split_a_period_and_the_last_meter_ends_it(spark):
    """Records made up for the test."""
    after = spark.createDataFrame([
        (0, 1, 10, "a", "1 Elm St", False), (0, 2, 10, "b", "2 Elm St", False), (0, 3, 40, "a", "1 Oak St", False),
        (0, 4, 60, "b", None, True)], "partition int, seq long, record_ts long, id string, address string, deleted boolean")
    parsed = spark.createDataFrame([
        (0, 1, 5, "a", "occupied"), (0, 2, 20, "b", "out-of-order"), (0, 3, 30, "b", None), (0, 4, 30, "b", "available"),
        (0, 5, 30, "b", "occupied"), (0, 6, 80, "a", "available")],
        "partition int, seq long, record_ts long, key string, status string").withColumn("kind", F.lit("valid"))
    for slice_ms in (7, 1000):
        periods = full_streets.full_periods(full_streets.meter_states(after, parsed, slice_ms), slice_ms)
        assert set(map(tuple, periods.collect())) == {("Elm St", 20, 60), ("Oak St", 40, 80)}
