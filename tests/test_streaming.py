"""Continuous queries over time-sliced log files equal the batch jobs, across
restarts from the checkpoints and a replayed micro-batch."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbstone.plans import jobs, streams
from curbstone.streaming import queries as q
from tests.compare import rows

# Slice boundaries in ms since 1970 (2026-03-02 .. 2026-03-30, uneven on purpose).
CUTS = [1772400000000, 1772900000000, 1773619200000, 1774000000000, None]


def _stage(spark, data_dir, src, k, lo, hi):
    for name in ("meter_changes", "meter_status"):
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        if lo is not None:
            df = df.where(df.record_ts > lo)
        if hi is not None:
            df = df.where(df.record_ts <= hi)
        table = pa.Table.from_pandas(df.toPandas(), preserve_index=False)
        os.makedirs(f"{src}/{name}", exist_ok=True)
        pq.write_table(table, f"{src}/{name}/slice-{k:03d}.parquet")


@pytest.fixture(scope="module")
def streamed(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    src, out = f"{scratch}/stream-src", f"{scratch}/stream-out"
    cfg = q.StreamConfig(changes=f"{src}/meter_changes", status=f"{src}/meter_status", base=out)
    once = {"availableNow": True}
    lo = None
    for k, hi in enumerate(CUTS):
        _stage(spark, data_dir, src, k, lo, hi)
        lo = hi
        # Each pass is a restart: new query objects resuming from the checkpoints.
        for query in q.start_topology(spark, cfg, once) + [q.start_meter_table(spark, cfg, once)]:
            query.awaitTermination()
            assert query.exception() is None
    return data_dir, cfg


def test_stream_enrich_equals_batch(spark, streamed):
    data_dir, cfg = streamed
    assert rows(q.read_enriched(spark, cfg).toPandas()) == rows(jobs.enrich_as_of(spark, data_dir).toPandas())


def test_stream_streets_equal_batch(spark, streamed):
    data_dir, cfg = streamed
    got = q.street_store(spark, cfg).read().toPandas()
    assert rows(got) == rows(jobs.street_occupancy(spark, data_dir).toPandas())


def test_stream_latest_status_equals_batch(spark, streamed):
    data_dir, cfg = streamed
    got = q.latest_store(spark, cfg).read().toPandas()
    assert rows(got) == rows(jobs.latest_status(spark, data_dir).toPandas())


def test_stream_meter_table_equals_batch(spark, streamed):
    data_dir, cfg = streamed
    got = q.meter_store(spark, cfg).read().toPandas()
    assert rows(got) == rows(jobs.meter_table(spark, data_dir).toPandas())


def test_replayed_batch_changes_nothing(spark, streamed):
    data_dir, cfg = streamed
    before = rows(q.street_store(spark, cfg).read().toPandas())
    # Drop the record of the last completed micro-batch, as after a crash
    # between writing the output and committing it; the restart replays it.
    commits = f"{cfg.checkpoint('streets')}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    query = q.start_street_occupancy(spark, cfg, {"availableNow": True})
    query.awaitTermination()
    assert os.path.exists(f"{commits}/{last}")
    assert rows(q.street_store(spark, cfg).read().toPandas()) == before


@pytest.mark.parametrize("name,batch", [("stream_enrich", "enrich_as_of"), ("stream_topology", "street_occupancy"),
                                        ("stream_meter_table", "meter_table")])
def test_streams_over_odd_tables_equal_batch(spark, data_root, name, batch):
    from curbstone.plans import streams

    data_dir = f"{data_root}/odd"
    got = getattr(streams, name)(spark, data_dir).toPandas()
    assert rows(got) == rows(getattr(jobs, batch)(spark, data_dir).toPandas())


def test_streams_follow_a_table_of_several_files(spark, data_root, scratch):
    """A table may be a folder of files instead of a single one."""
    data_dir, split = f"{data_root}/sf0.001", f"{scratch}/split-tables"
    for name in ("meter_changes", "meter_status"):
        spark.read.parquet(f"{data_dir}/{name}.parquet").repartition(3).write.parquet(f"{split}/{name}.parquet")
    assert rows(streams.stream_enrich(spark, split).toPandas()) == rows(jobs.enrich_as_of(spark, data_dir).toPandas())
