"""Continuous forms of the dataflow on Structured Streaming.

Three queries, each with its own checkpoint, as in the batch dataflow:

* enrichment: both logs -> enriched log (appended per micro-batch);
* street counters: enriched log -> street store (upserts per micro-batch);
* latest status: status log -> latest-status store (upserts per micro-batch);

plus the meter table (change log -> meter store) and the live counts of registered
meters (both logs -> live store). No watermark is set: no
record is ever too late and state never expires, as the logs promise nothing
about lateness.
"""

from curbstone.streaming.queries import (
    StreamConfig, start_enrich, start_latest_status, start_live_availability, start_meter_table,
    start_street_occupancy, start_topology,
)

__all__ = ["StreamConfig", "start_enrich", "start_latest_status", "start_live_availability",
           "start_meter_table", "start_street_occupancy", "start_topology"]
