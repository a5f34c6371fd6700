"""Jobs over a folder of tables (``meter_changes``, ``meter_status``, ``lookup_requests``).

Every function takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that keep
a table or log write it under ``out_dir`` (by default a new folder below the
session's shared folder) and return it as written; jobs that use an
intermediate result twice store it while the plan is made. Point-in-time jobs take a ``cutoff`` in ms since
1970 (default 2026-03-16 00:00 UTC) that is pushed into the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.functions.columns import utc_day
from curbstone.operators import changelog, enrich, forecast, full_streets, lookup, nearby, occupancy, quality, status, suggest, usage
from curbstone.plans import topology
from curbstone.plans.served import ServedTables
from curbstone.plans.topology import TopologyConfig
from curbstone.session import cut_lineage, run_folder
from curbstone.sources.logs import distinct_records, read_log, read_requests, table_path
from curbstone.sources.stores import path_exists

DEFAULT_CUTOFF = 1773619200000  # 2026-03-16 00:00 UTC


def _changes(spark: SparkSession, data_dir: str, until_ts: int | None = None,
             after_ts: int | None = None) -> DataFrame:
    return read_log(spark, table_path(data_dir, "meter_changes"), until_ts=until_ts, after_ts=after_ts)


def _status(spark: SparkSession, data_dir: str, until_ts: int | None = None,
            after_ts: int | None = None) -> DataFrame:
    return read_log(spark, table_path(data_dir, "meter_status"), until_ts=until_ts, after_ts=after_ts)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, table_path(data_dir, "lookup_requests"))


def _enriched(spark: SparkSession, data_dir: str, until_ts: int | None = None) -> DataFrame:
    return enrich.enrich_as_of(_changes(spark, data_dir, until_ts), _status(spark, data_dir, until_ts))


def _deltas(spark: SparkSession, data_dir: str, until_ts: int | None = None) -> DataFrame:
    return occupancy.transition_deltas(_enriched(spark, data_dir, until_ts))


def _config(spark: SparkSession, name: str, out_dir: str | None, **names: str) -> TopologyConfig:
    return TopologyConfig(out_dir or run_folder(spark, name), **names)


def _write_enriched(spark: SparkSession, data_dir: str, config: TopologyConfig) -> None:
    """Append the enriched log and its quarantine."""
    parsed = status.parse_status(_status(spark, data_dir), keep_value=True)
    matched = topology.match_records(parsed, enrich.meter_versions(_changes(spark, data_dir)))
    topology.write_enriched_log(matched, config)


# -- change log ---------------------------------------------------------------

def scan_meter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every change record by shape and by its effect on the meter table."""
    return changelog.scan_meter_changes(_changes(spark, data_dir))


def cdc_after_image(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert and delete records as meter rows keyed by their own id."""
    return changelog.cdc_after_image(_changes(spark, data_dir))


def malformed_meter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of change records that are not JSON objects."""
    return changelog.malformed_meter_changes(_changes(spark, data_dir))


def meter_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                name: str = "meters") -> DataFrame:
    """Write the meter table after the whole change log, and a quarantine of unreadable records."""
    decoded = cut_lineage(changelog.decode_changes(_changes(spark, data_dir), keep_key=True), "decoded-changes")
    return topology.write_meter_table(decoded, _config(spark, "meter-table", out_dir, meters=name))


def meter_table_as_of(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """The meter table from the change records that had arrived by ``cutoff``."""
    return changelog.meter_table(changelog.cdc_after_image(_changes(spark, data_dir, cutoff)))


def meter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every meter version with the interval in which it was in force."""
    return changelog.meter_history(changelog.cdc_after_image(_changes(spark, data_dir)))


def meter_street_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters whose street changed in an update."""
    return changelog.meter_street_moves(changelog.cdc_after_image(_changes(spark, data_dir)))


def street_of_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """The street derived from each distinct meter address."""
    return changelog.street_of_address(changelog.cdc_after_image(_changes(spark, data_dir)))


def meters_per_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters currently registered per street."""
    return changelog.meters_per_street(
        changelog.meter_table(changelog.cdc_after_image(_changes(spark, data_dir))))


def rekey_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserted meter rows re-keyed by their own id (the record key is discarded)."""
    after = changelog.cdc_after_image(_changes(spark, data_dir))
    return after.where(~F.col("deleted")).select(
        F.col("id").alias("key"), "id", "address", "latitude", "longitude", "record_ts", "partition", "seq")


# -- status log ---------------------------------------------------------------

def scan_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status log read with its envelope schema, one row per record, raw text kept."""

    return distinct_records(_status(spark, data_dir))


def parse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status record with a key, classified and decoded."""
    return status.parse_status(_status(spark, data_dir)).drop("_share")


def latest_status(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  name: str = "iot-meters-update") -> DataFrame:
    """Write the table of the last raw status value per meter key."""
    return topology.write_latest_status(_status(spark, data_dir), _config(spark, "latest-status", out_dir, latest=name))


def latest_status_as_of(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """The last raw status value per meter key among records up to ``cutoff``."""
    return status.latest_status(_status(spark, data_dir, cutoff))


def redelivered_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status messages sent again under a new offset."""
    return status.redelivered_status_events(_status(spark, data_dir))


def inconsistent_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose reported previous status disagrees with the meter's previous record."""
    return status.inconsistent_transitions(status.parse_status(_status(spark, data_dir)))


def late_payload_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose payload timestamp goes back against the meter's previous record."""
    return status.late_payload_timestamps(status.parse_status(_status(spark, data_dir)))


# -- enrichment ---------------------------------------------------------------

def enrich_as_of(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 name: str = "iot-meters-enriched") -> DataFrame:
    """Join status records to the meter row in force at their arrival and append
    them to the enriched log; unreadable records of registered meters are quarantined."""
    config = _config(spark, "enriched", out_dir, enriched=name)
    _write_enriched(spark, data_dir, config)
    return topology.read_enriched_log(spark, config.path(name))


def enriched_json(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  name: str = "iot-meters-enriched") -> DataFrame:
    """The enriched log's JSON messages keyed by meter id, as appended to the log."""
    config = _config(spark, "enriched", out_dir, enriched=name)
    _write_enriched(spark, data_dir, config)
    return topology.read_messages(spark, config.path(name)).select("partition", "seq", "key", "value")


def recover_late_registrations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recover the status records lost because their meter was registered too late.

    They are appended to the enriched log, once, and the street table is written
    anew from the whole log; returns the recovered records.
    """
    config = _config(spark, "recovered", out_dir)
    after = changelog.cdc_after_image(_changes(spark, data_dir))
    parsed = status.parse_status(_status(spark, data_dir), keep_value=True)
    records = topology.match_records(parsed, changelog.meter_history(after), "left")
    topology.write_enriched_log(records.where("_matched"), config)
    # No meter was in force yet for a record that came too early, so only the unmatched ones need a search.
    lost = records.where(~F.col("_matched")).drop("address", "latitude", "longitude")
    recovered = cut_lineage(enrich.late_registrations(lost, after), "recovered")
    topology.append_new(topology.enriched_log(recovered), config.path(config.enriched))
    topology.write_street_table(topology.read_enriched_log(spark, config.path(config.enriched)), config)
    return recovered


def replay_quarantined_status(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mend unreadable status records of registered meters where their meaning is plain.

    They are appended to the enriched log, once, and the street table is written anew from
    the whole log; the others are quarantined. Returns the mended records.
    """
    config = _config(spark, "replayed", out_dir)
    parsed = status.parse_status(_status(spark, data_dir), keep_value=True)
    matched = topology.match_records(parsed, enrich.meter_versions(_changes(spark, data_dir)))
    unreadable = F.col("kind") == "malformed"
    mended = cut_lineage(status.mended_status_events(matched.where(unreadable)), "mended")
    unmended = matched.where(unreadable).join(mended.select("partition", "seq"), ["partition", "seq"], "left_anti")
    topology.write_enriched_log(matched.where(~unreadable).unionByName(unmended), config)
    topology.append_new(topology.enriched_log(mended), config.path(config.enriched))
    topology.write_street_table(topology.read_enriched_log(spark, config.path(config.enriched)), config)
    return mended


def latest_enriched_per_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last enriched row of each meter."""
    return enrich.latest_enriched_per_meter(_enriched(spark, data_dir))


def dropped_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid status records dropped for lack of a registered meter, with the reason."""
    return quality.dropped_status_events(status.parse_status(_status(spark, data_dir)),
                                         enrich.meter_versions(_changes(spark, data_dir)))


def unregistered_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key, dropped valid records and whether the meter was ever registered."""
    return quality.unregistered_meters(dropped_status_events(spark, data_dir),
                                       changelog.cdc_after_image(_changes(spark, data_dir)))


def malformed_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of unparsable status records, flagged when their meter was registered."""
    return quality.malformed_status_events(status.parse_status(_status(spark, data_dir), keep_value=True),
                                           enrich.meter_versions(_changes(spark, data_dir)))


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that never reach a table, join or group because of a null key."""
    return quality.drop_null_keys(_status(spark, data_dir),
                                  changelog.decode_changes(_changes(spark, data_dir)),
                                  _enriched(spark, data_dir))


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each class of dirt and fate in both logs."""

    changes, st = _changes(spark, data_dir), _status(spark, data_dir)
    # The parsed log and the enriched rows feed several counts: compute each once.
    parsed = cut_lineage(status.parse_status(st), "parsed-status")
    versions = cut_lineage(enrich.meter_versions(changes), "meter-versions")
    enriched = cut_lineage(enrich.enrich(parsed, versions), "enriched")
    return quality.log_quality_report(
        spark, changes, changelog.scan_meter_changes(changes), st, parsed,
        enriched, quality.dropped_status_events(parsed, versions),
        status.redelivered_status_events(st))


def meter_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter and reported status, the time spent in it (until the meter's next enriched record)."""
    from curbstone.operators.usage import meter_status_durations as durations

    return durations(_enriched(spark, data_dir))


# -- street counters ----------------------------------------------------------

def transition_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enriched record, its street and the change it asks of each counter."""
    return _deltas(spark, data_dir).drop("record_ts", "timestamp")


def street_occupancy(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     name: str = "iot-meters-aggregated") -> DataFrame:
    """Write the street table: floored counters and last payload timestamp per street."""
    return topology.write_street_table(_enriched(spark, data_dir), _config(spark, "street-table", out_dir, streets=name))


def street_occupancy_as_of(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF) -> DataFrame:
    """The street table over the records that had arrived by ``cutoff``."""
    return occupancy.street_occupancy(_deltas(spark, data_dir, cutoff))


def street_segment_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per street and hour, the mergeable (sum, lowest prefix) summary of counter changes."""
    return occupancy.segment_summaries(_deltas(spark, data_dir)).drop("last_order")


def street_counter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each street's counters right after every enriched record folded into it."""
    return occupancy.counter_history(_deltas(spark, data_dir))


def street_occupancy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each street's counters at the end of every hour in which it changed."""
    return occupancy.hourly_snapshots(occupancy.counter_history(_deltas(spark, data_dir)))


def group_by_street(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streets tracked, with enriched record and meter counts."""
    return occupancy.group_by_street(_enriched(spark, data_dir))


def street_last_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per street, the payload timestamp of its last folded record."""
    return occupancy.street_last_update(_deltas(spark, data_dir))


def street_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each street's counters as the street lookup's JSON."""
    return occupancy.street_json_table(occupancy.street_occupancy(_deltas(spark, data_dir)))


def street_counter_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded counters beside the meters whose latest status places them on the street."""
    e = cut_lineage(_enriched(spark, data_dir), "enriched")
    return occupancy.street_counter_reconciliation(
        occupancy.street_occupancy(occupancy.transition_deltas(e)),
        enrich.latest_enriched_per_meter(e))


# -- lookups ------------------------------------------------------------------

def lookup_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest raw status of every requested meter id."""
    return lookup.lookup_meters(status.latest_status(_status(spark, data_dir)), _requests(spark, data_dir))


def lookup_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Street lookup JSON of every requested street name."""
    return lookup.lookup_streets(occupancy.street_occupancy(_deltas(spark, data_dir)),
                                 _requests(spark, data_dir))


def answer_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request answered with the state at its arrival."""
    st = _status(spark, data_dir)
    records = st.where(F.col("key").isNotNull()).select("key", "value", "record_ts", "partition", "seq")
    requests = _requests(spark, data_dir)
    asked = lookup.requested(requests, "street").withColumnRenamed("param", "street")
    history = occupancy.counter_history(_deltas(spark, data_dir).join(asked, "street", "left_semi"))
    return lookup.answer_requests(requests, records, history)


# -- jobs that write tables ---------------------------------------------------

def meter_topology_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         on_malformed: str = "quarantine") -> DataFrame:
    """Run the whole dataflow once, writing every table; returns the street table.

    Outputs go to ``out_dir`` (by default a new folder under the session's
    shared folder). ``on_malformed="fail"`` stops on unreadable records
    instead of quarantining them.
    """

    config = _config(spark, "topology", out_dir)
    return topology.run_topology(spark, _changes(spark, data_dir), _status(spark, data_dir), config, on_malformed)


def street_occupancy_resume(spark: SparkSession, data_dir: str, cutoff: int = DEFAULT_CUTOFF,
                            out_dir: str | None = None) -> DataFrame:
    """Save the street and meter tables as of ``cutoff``, then continue the street
    table from that saved state with only the later records, and write it."""
    from curbstone.schemas import METER_SCHEMA, STREET_SCHEMA

    base = out_dir or run_folder(spark, "street-resume")
    street_occupancy_as_of(spark, data_dir, cutoff).write.parquet(f"{base}/saved_streets")
    meter_table_as_of(spark, data_dir, cutoff).write.parquet(f"{base}/saved_meters")
    saved_streets = spark.read.schema(STREET_SCHEMA).parquet(f"{base}/saved_streets")
    saved_meters = spark.read.schema(METER_SCHEMA).parquet(f"{base}/saved_meters")
    resumed = topology.resume_street_table(_changes(spark, data_dir, after_ts=cutoff),
                                  _status(spark, data_dir, after_ts=cutoff), saved_meters, saved_streets)
    resumed.write.parquet(f"{base}/streets")
    return spark.read.schema(STREET_SCHEMA).parquet(f"{base}/streets")


def sink_enriched(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the enriched log (JSON messages keyed by meter id, order columns
    kept) to a log folder, idempotently, and return the log as written."""
    from curbstone.schemas import ENRICHED_LOG_SCHEMA

    path = f"{out_dir or run_folder(spark, 'enriched-log')}/enriched"
    log = topology.enriched_log(_enriched(spark, data_dir))
    # Records are read twice only to compare them with those of a log that is already there.
    topology.append_new(cut_lineage(log, "enriched") if path_exists(spark, path) else log, path)
    return spark.read.schema(ENRICHED_LOG_SCHEMA).parquet(path)


def scan_enriched(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched log, then read it back into enriched rows, as the
    street counters consume it."""

    base = out_dir or run_folder(spark, "enriched-scan")
    sink_enriched(spark, data_dir, base)
    return topology.read_enriched_log(spark, f"{base}/enriched")


def street_table_from_enriched_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the enriched log, then rebuild the street table from that log alone."""
    from curbstone.schemas import STREET_SCHEMA

    base = out_dir or run_folder(spark, "street-rebuild")
    topology.enriched_log(_enriched(spark, data_dir)).write.parquet(f"{base}/enriched")
    rebuilt = occupancy.street_occupancy(occupancy.transition_deltas(
        topology.read_enriched_log(spark, f"{base}/enriched")))
    rebuilt.write.parquet(f"{base}/streets")
    return spark.read.schema(STREET_SCHEMA).parquet(f"{base}/streets")


def materialize_tables(spark: SparkSession, data_dir: str, cutoffs: tuple = (DEFAULT_CUTOFF,),
                       out_dir: str | None = None, update_name: str = "update",
                       aggregated_name: str = "aggregated") -> DataFrame:
    """Fill the served stores in consecutive incremental runs (one per cutoff,
    then one for the rest of the logs) and return them as ``(store, k, v)``."""

    tables = ServedTables(spark, out_dir or run_folder(spark, "stores"), update_name, aggregated_name)
    for until in (*cutoffs, None):
        tables.run(_changes(spark, data_dir), _status(spark, data_dir), until)
    return tables.read()


def lookup_saved_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        update_name: str = "update", aggregated_name: str = "aggregated") -> DataFrame:
    """Bring the served stores up to date, then answer every requested lookup from them alone."""
    tables = ServedTables(spark, out_dir or run_folder(spark, "stores"), update_name, aggregated_name)
    tables.run(_changes(spark, data_dir), _status(spark, data_dir))
    stores = tables.read()
    return lookup.lookup_saved(_requests(spark, data_dir), stores.where(F.col("store") == update_name),
                               stores.where(F.col("store") == aggregated_name))


def archive_logs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive both logs by log and UTC day, each record once, before they expire.

    Returns, read back from the archive, the records of each log, day and
    partition and how many offsets are missing before them.
    """
    path = f"{out_dir or run_folder(spark, 'archive')}/archive"
    for name, log in (("meter_changes", _changes(spark, data_dir)), ("meter_status", _status(spark, data_dir))):
        dated = distinct_records(log).select("*", F.lit(name).alias("log"),
                                             utc_day(F.col("record_ts")).alias("day"))
        topology.append_new(cut_lineage(dated, "dated-log"), path, by=("log", "day"))
    return quality.archived_offsets(spark.read.schema(dated.schema).parquet(path))


def street_turnover_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per street and day, how many parking stays began and how long they lasted."""
    return usage.street_turnover_daily(_enriched(spark, data_dir))


def street_free_forecast(spark: SparkSession, data_dir: str, start: int = forecast.FORECAST_START) -> DataFrame:
    """Forecast, one hour ahead for a week from ``start``, how many meters will be free on each street."""
    return forecast.street_free_forecast(_enriched(spark, data_dir), start)


def meter_fault_forecast(spark: SparkSession, data_dir: str, start: int = forecast.FORECAST_START) -> DataFrame:
    """How likely each registered meter is to report a fault, for each day of a week from ``start``."""
    versions = cut_lineage(enrich.meter_versions(_changes(spark, data_dir)), "meter-versions")
    return forecast.meter_fault_forecast(enrich.enrich(status.parse_status(_status(spark, data_dir)), versions), versions, start)


def nearest_free_meters(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every meter lookup, the ``k`` nearest other meters that were free at that moment."""
    changes = _changes(spark, data_dir)
    versions = cut_lineage(enrich.meter_versions(changes), "meter-versions")
    enriched = enrich.enrich(status.parse_status(_status(spark, data_dir)), versions)
    return nearby.nearest_free_meters(_requests(spark, data_dir), versions, enriched, k)


def street_full_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every period in which a street had no free meter, and how often it was looked up then."""
    after = changelog.cdc_after_image(_changes(spark, data_dir))
    states = full_streets.meter_states(after, status.parse_status(_status(spark, data_dir)))
    return full_streets.with_lookups(full_streets.full_periods(states), _requests(spark, data_dir))


def suggest_streets(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every street lookup that found nothing, the ``k`` known streets spelled most like it."""
    return suggest.suggest_streets(lookup.requested(_requests(spark, data_dir), "street"),
                                   occupancy.group_by_street(_enriched(spark, data_dir)), k)


def lookup_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request kind and hour, logged lookups found and not found at their arrival."""
    return lookup.request_outcomes(_requests(spark, data_dir), answer_lookup_requests(spark, data_dir))


def street_occupancy_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per street and hour in which its counters changed: counters at the end of
    the hour, meters registered on the street then, and the occupied share."""
    snapshots = occupancy.hourly_snapshots(occupancy.counter_history(_deltas(spark, data_dir)))
    versions = changelog.meter_history(changelog.cdc_after_image(_changes(spark, data_dir)))
    return occupancy.occupancy_rate_hourly(snapshots, versions)


def meter_uptime_gaps(spark: SparkSession, data_dir: str, min_gap_ms: int = 3_600_000) -> DataFrame:
    """Per meter key, silences longer than ``min_gap_ms`` (default one hour)
    between consecutive status records."""
    from curbstone.operators.usage import meter_uptime_gaps as gaps

    st = _status(spark, data_dir).where(F.col("key").isNotNull())
    return gaps(distinct_records(st.select("key", "record_ts", "partition", "seq")), min_gap_ms)


def meter_battery_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter key, the last reported battery level, signal strength and firmware."""
    return usage.meter_battery_levels(_status(spark, data_dir))
