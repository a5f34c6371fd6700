"""What an as-of search stores on its way."""

from __future__ import annotations

from curbstone.operators import ordering
from curbstone.operators.ordering import asof_latest


def test_asof_stores_only_what_probes_need(spark, monkeypatch):
    """Made-up records, one a second: those before the last of a slice are not stored."""
    stored = {}

    def note(df, name):
        stored[name] = df.localCheckpoint()
        return stored[name]

    monkeypatch.setattr(ordering, "cut_lineage", note)
    records = spark.range(5000).selectExpr("'a' AS key", "id * 1000 AS record_ts", "0 AS partition", "id AS seq", "id AS value")
    probes = spark.createDataFrame([(1, "a", 4_321_500), (2, "b", 5)], "probe_id long, key string, probe_ts long")
    found = {r.probe_id: r._rec and r._rec.value for r in asof_latest(probes, records, "key", ["value"], 1_000_000).collect()}
    assert found == {1: 4321, 2: None}
    assert stored["asof-tagged"].count() <= 5 + 2
