"""A small hand-checkable scenario built as log rows (all values made up for the tests)."""

from __future__ import annotations

import json

from curbstone.schemas import LOG_SCHEMA

# (record_ts, meter id, address) of each registration or move.
METERS = [(10, "m1", "12 Main St"), (11, "m2", "14 Main St"), (12, "m3", "Broadway"), (13, "m4", None),
          (145, "m5", "7 Oak Ave"), (165, "m2", "9 Oak Ave")]

# (record_ts, key, prev, status, timestamp) of each status report.
REPORTS = [(100, "m1", "available", "occupied", 1000), (110, "m2", None, "available", 1010),
           (120, "m3", "out-of-order", "out-of-order", 1020), (130, "m4", "available", "occupied", 1030),
           (140, "m5", None, "available", 1040), (150, "m5", "available", "occupied", 1050),
           (160, "m1", "occupied", "maintenance", 900), (170, "m2", "available", "out-of-order", 1070),
           (180, "m9", None, "available", 1080), (190, "m3", None, "Available", None)]

EXPECTED_STREETS = [("Broadway", 0, 0, 0, None), ("Main St", 1, 0, 0, 900), ("Oak Ave", 0, 1, 1, 1070)]


def change_log(spark):
    rows = []
    for seq, (ts, mid, address) in enumerate(METERS):
        value = {"before": None, "after": {"id": mid, "address": address, "latitude": 41.0, "longitude": -72.0},
                 "source": {"table": "meter"}, "op": "c"}
        rows.append((json.dumps({"id": mid}), json.dumps(value), ts, 0, seq))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def status_log(spark, extra: list | None = None):
    rows = []
    for seq, (ts, key, prev, status, stamp) in enumerate(REPORTS):
        rows.append((key, json.dumps({"prev": prev, "status": status, "timestamp": stamp}), ts, 0, seq))
    for i, (ts, key, value) in enumerate(extra or []):
        rows.append((key, value, ts, 0, len(REPORTS) + i))
    return spark.createDataFrame(rows, LOG_SCHEMA)
