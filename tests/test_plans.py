"""Plan checks: batch jobs stay in the JVM, never pair all rows, and push time
filters into the scans. What a job writes or checkpoints on its way is checked too."""

from __future__ import annotations

import contextlib
import io

import pytest

from curbstone.plans import jobs
from curbstone.plans.reference_sql import REFERENCE_SQL

WRITERS = {"meter_topology_batch", "street_occupancy_resume", "street_table_from_enriched_log",
           "materialize_tables", "sink_enriched", "scan_enriched"}
BATCH = sorted(n for n in REFERENCE_SQL if n not in WRITERS)
PYTHON_OPERATORS = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                    "FlatMapGroupsInPandasWithState"]
PAIRING = ["CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """The plans of all DataFrames that are checkpointed or written during a test."""
    plans = []
    frame, writer = type(spark.range(0)), type(spark.range(0).write)
    checkpoint, parquet = frame.checkpoint, writer.parquet

    def record_checkpoint(df, *args, **kwargs):
        plans.append(plan_text(df))
        return checkpoint(df, *args, **kwargs)

    def record_write(write, *args, **kwargs):
        plans.append(plan_text(write._df))
        return parquet(write, *args, **kwargs)

    monkeypatch.setattr(frame, "checkpoint", record_checkpoint)
    monkeypatch.setattr(writer, "parquet", record_write)
    return plans


@pytest.mark.parametrize("name", BATCH)
def test_batch_plan_shape(spark, data_root, stored_plans, name):
    last = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    text = "\n".join([*stored_plans, last])
    for op in PYTHON_OPERATORS + PAIRING:
        assert op not in text, f"{name} uses {op}"
    if name != "log_quality_report":
        # Only the run report's global counts may gather into one partition.
        assert "SinglePartition" not in text, f"{name} gathers rows into one partition"


@pytest.mark.parametrize("name", ["meter_table_as_of", "latest_status_as_of"])
def test_cutoff_reaches_the_scan(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "LessThanOrEqual(record_ts,1773619200000)" in text


def test_cutoff_reaches_the_status_scan_of_the_enrichment(spark, data_root):
    from curbstone.operators.enrich import enrich_as_of
    from curbstone.sources.logs import read_log, table_path

    d = f"{data_root}/sf0.001"
    df = enrich_as_of(read_log(spark, table_path(d, "meter_changes"), until_ts=1773619200000),
                      read_log(spark, table_path(d, "meter_status"), until_ts=1773619200000))
    assert "LessThanOrEqual(record_ts,1773619200000)" in plan_text(df)


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(jobs.parse_status(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<key:string,value:string,record_ts:bigint,partition:int,seq:bigint>" in text
    text = plan_text(jobs.meter_table_as_of(spark, f"{data_root}/sf0.001"))
    assert "key:string" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_enrichment_without_broadcast_matches(spark, data_root):
    """Above the broadcast threshold the as-of join is a sort-merge join (with
    adaptive skew splitting); the result is the same."""
    from curbstone.operators.enrich import enrich_as_of
    from curbstone.sources.logs import read_log, table_path

    logs = [read_log(spark, table_path(f"{data_root}/sf0.001", name)) for name in ("meter_changes", "meter_status")]
    expected = sorted(map(tuple, enrich_as_of(*logs).collect()), key=str)
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = enrich_as_of(*logs)
        text = plan_text(df)
        joins = [line.strip(" :+-") for line in text.split("\n\n")[0].splitlines() if "Join" in line]
        assert joins[0].startswith("SortMergeJoin Inner")  # the as-of join itself
        assert sorted(map(tuple, df.collect()), key=str) == expected
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_valid_records_are_selected_after_the_parse(spark, data_root):
    """A filter on a parsed field must not bring a copy of the parse down to the scan."""
    parsed = jobs.parse_status(spark, f"{data_root}/sf0.001").where("kind = 'valid'")
    scan_filters = [part for part in plan_text(parsed).split("\n\n") if ") Filter" in part.split("\n")[0]]
    assert scan_filters and not any("from_json" in part for part in scan_filters)
