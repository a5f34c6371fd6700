"""Continuous jobs run over a folder of tables until the logs are consumed.

Each function starts the continuous queries on the ``meter_changes`` and
``meter_status`` files of ``data_dir`` with an ``availableNow`` trigger (process
everything present, then stop), waits for them, and returns the table they
keep. Outputs and checkpoints go to ``out_dir`` (by default a new folder under
the session's shared folder); calling again with the same ``out_dir`` resumes
from the checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbstone.session import run_folder
from curbstone.sources.logs import table_path
from curbstone.sources.stores import is_folder
from curbstone.streaming import queries as q

AVAILABLE_NOW = {"availableNow": True}


def _files(spark: SparkSession, data_dir: str, table: str) -> tuple[str, str | None]:
    """The folder to follow for a table's files and the name to look for in it, if only one.

    A table is a folder of files or a single file; a stream can only follow folders.
    """
    path = table_path(data_dir, table)
    return (path, None) if is_folder(spark, path) else (data_dir, path.rsplit("/", 1)[1])


def _config(spark: SparkSession, data_dir: str, name: str, out_dir: str | None) -> q.StreamConfig:
    changes, changes_glob = _files(spark, data_dir, "meter_changes")
    status, status_glob = _files(spark, data_dir, "meter_status")
    return q.StreamConfig(changes=changes, status=status, base=out_dir or run_folder(spark, name),
                          changes_glob=changes_glob, status_glob=status_glob)


def _finish(*queries) -> None:
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def stream_enrich(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enrich the status stream against the changing meter table; returns the enriched log's rows."""
    cfg = _config(spark, data_dir, "stream-enrich", out_dir)
    _finish(q.start_enrich(spark, cfg, AVAILABLE_NOW))
    return q.read_enriched(spark, cfg)


def stream_street_occupancy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enrich, then fold the enriched log continuously into the street store; returns the store."""
    cfg = _config(spark, data_dir, "stream-streets", out_dir)
    _finish(q.start_enrich(spark, cfg, AVAILABLE_NOW))
    _finish(q.start_street_occupancy(spark, cfg, AVAILABLE_NOW))
    return q.street_store(spark, cfg).read()


def stream_latest_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the latest raw status per key continuously; returns the latest-status store."""
    cfg = _config(spark, data_dir, "stream-latest", out_dir)
    _finish(q.start_latest_status(spark, cfg, AVAILABLE_NOW))
    return q.latest_store(spark, cfg).read()


def stream_meter_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the change log continuously into the meter store; returns the meter table."""
    cfg = _config(spark, data_dir, "stream-meters", out_dir)
    _finish(q.start_meter_table(spark, cfg, AVAILABLE_NOW))
    return q.meter_store(spark, cfg).read()


def stream_topology(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the three continuous queries over both logs; returns the street store."""
    cfg = _config(spark, data_dir, "stream-topology", out_dir)
    _finish(*q.start_topology(spark, cfg, AVAILABLE_NOW))
    return q.street_store(spark, cfg).read()


def stream_live_availability(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep the live counts of registered meters per street continuously; returns the counts."""
    cfg = _config(spark, data_dir, "stream-live", out_dir)
    _finish(q.start_live_availability(spark, cfg, AVAILABLE_NOW))
    return q.live_store(spark, cfg).read()


def stream_overstays(spark: SparkSession, data_dir: str, limit_ms: int = 7_200_000, out_dir: str | None = None) -> DataFrame:
    """Alert continuously to each parking stay longer than ``limit_ms``; returns the alerts."""
    cfg = _config(spark, data_dir, "stream-overstays", out_dir)
    _finish(q.start_overstays(spark, cfg, limit_ms, AVAILABLE_NOW))
    return q.overstay_store(spark, cfg).read().select(*q.OVERSTAY_SCHEMA.names)
