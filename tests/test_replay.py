"""Mending quarantined status records."""

from __future__ import annotations

import json
import re
import uuid

from curbstone.operators import occupancy
from curbstone.operators.status import mended_status_events
from curbstone.plans import jobs
from curbstone.plans.topology import TopologyConfig, read_enriched_log
from curbstone.schemas import STREET_SCHEMA
from curbstone.sources.stores import KeyedStore
from tests.compare import rows

# Made-up values: the timestamp each is mended to, or "no".
VALUES = [
    ("{'prev': 'occupied', 'status': 'available', 'timestamp': 12}", 12), ('{"status":"a","timestamp":"-12"}', -12), ('{"status":"a","timestamp":12.99}', 12),
    ('{"status":"a","timestamp":-0.5}', 0), ('{"status":"a","timestamp":"12.5"}', "no"), ('{"status":"a","timestamp":true}', "no"), ('{"status":"a","timestamp":{"a":1}}', "no"),
    ('{"status":"a","timestamp":1.5e3}', 1500), ('{"status":"a","timestamp":9223372036854775808}', "no"), ('{"status":"a","timestamp":""}', "no"), ("{'status': 'it's'}", "no"),
    ("{'status':'a'}", None), ('{"status":"a","time', "no"), ("[1]", "no"), ("{'status':'a','timestamp':'1 2'}", "no"), ("{'status':'a'} x", "no"),
]


def test_plain_meanings_are_mended(spark):
    df = spark.createDataFrame([("m1", v, "malformed", i) for i, (v, _) in enumerate(VALUES)], "key string, value string, kind string, seq long").selectExpr(
        "*", "seq AS record_ts", "0 AS partition", "'1 A St' AS address", "1.0D AS latitude", "2.0D AS longitude")
    assert {r.seq: r.timestamp for r in mended_status_events(df).collect()} == {i: t for i, (_, t) in enumerate(VALUES) if t != "no"}


def plainly(value):
    """The payload of a value that can be mended, by Python's own JSON reader."""
    for text in (value, value.replace("'", '"')):
        try:
            payload = json.loads(text)
        except ValueError:
            continue
        if isinstance(payload, dict):
            time = payload.get("timestamp")
            if isinstance(time, str) and re.fullmatch("-?[0-9]+", time):
                time = int(time)
            if time is None or (isinstance(time, (int, float)) and not isinstance(time, bool)):
                return payload.get("prev"), payload.get("status"), None if time is None else int(time)
            return None
    return None


def test_replay_corrects_the_street_table(spark, data_root, scratch):
    data_dir, config = f"{data_root}/odd", TopologyConfig(f"{scratch}/replay-{uuid.uuid4().hex}")
    bad = jobs.malformed_status_events(spark, data_dir).where("matched").collect()
    expected = {(r.partition, r.seq): (r.key, *plainly(r.value)) for r in bad if plainly(r.value)}
    for _ in range(2):
        found = jobs.replay_quarantined_status(spark, data_dir, config.base)
        assert {(r.partition, r.seq): (r.id, r.previousStatus, r.status, r.timestamp) for r in found.collect()} == expected
        assert expected and spark.read.parquet(config.path(f"{config.quarantine}/meter_status")).count() == len(bad) - len(expected)
    log = read_enriched_log(spark, config.path(config.enriched))
    plain = jobs.enrich_as_of(spark, data_dir)
    assert log.count() == plain.count() + len(expected)
    streets = KeyedStore(spark, config.path(config.streets), STREET_SCHEMA, ["street"]).read()
    assert rows(streets.toPandas()) == rows(occupancy.street_occupancy(occupancy.transition_deltas(plain.unionByName(found))).toPandas())
