"""Reference SQL (DuckDB dialect) for the batch jobs, used as an independent check.

Each query runs over the views ``meter_changes``, ``meter_status`` and
``lookup_requests`` and states the job's result in the most direct way:
the as-of join as a last-value scan over the merged logs, the street fold as
a running sum over each street's whole history. They are slow by design and
serve only to compare with the Spark jobs, which compute the same results
with parallel, skew-safe plans.
"""

from __future__ import annotations

DEFAULT_CUTOFF = 1773619200000  # 2026-03-16 00:00 UTC


def _base(changes: str = "meter_changes", status: str = "meter_status") -> str:
    """Common steps: decoded change log, parsed status log, enriched rows, deltas."""
    return f"""
ch00 AS (
  SELECT DISTINCT partition, seq, record_ts, key, value,
         coalesce(try(json_type(value)) = 'OBJECT', false) AS is_obj
  FROM {changes}),
ch0 AS (SELECT *, CASE WHEN is_obj THEN value END AS vj FROM ch00),
ch1 AS (
  SELECT *, coalesce(list_contains(json_keys(vj), 'payload'), false) AS wrapped FROM ch0),
ch2 AS (
  SELECT *, CASE WHEN wrapped THEN json_extract(vj, '$.payload') ELSE vj::JSON END AS msg FROM ch1),
ch3 AS (
  SELECT *, coalesce(json_type(msg) = 'OBJECT' AND list_contains(json_keys(msg), 'source'), false)
              AS envelope FROM ch2),
ch4 AS (
  SELECT *,
         envelope AND coalesce(json_type(msg, '$.after') <> 'NULL', false) AS has_after,
         CASE WHEN envelope THEN json_extract(msg, '$.after') ELSE msg END AS row_j,
         json_extract_string(msg, '$.before.id') AS before_id
  FROM ch3),
ch AS (
  SELECT partition, seq, record_ts, key, value,
         CASE WHEN NOT is_obj THEN 'none' WHEN wrapped THEN 'wrapped'
              WHEN envelope THEN 'envelope' ELSE 'flat' END AS shape,
         CASE WHEN value IS NULL THEN 'tombstone'
              WHEN NOT is_obj THEN 'malformed'
              WHEN has_after THEN CASE WHEN json_extract_string(row_j, '$.id') IS NOT NULL
                                       THEN 'upsert' ELSE 'skip' END
              WHEN envelope AND before_id IS NOT NULL THEN 'delete'
              WHEN envelope THEN 'skip'
              WHEN json_extract_string(row_j, '$.id') IS NOT NULL THEN 'upsert'
              ELSE 'skip' END AS kind,
         CASE WHEN envelope THEN json_extract_string(msg, '$.op') END AS op,
         json_extract_string(row_j, '$.id') AS row_id,
         json_extract_string(row_j, '$.address') AS row_address,
         TRY_CAST(json_extract(row_j, '$.latitude') AS DOUBLE) AS row_latitude,
         TRY_CAST(json_extract(row_j, '$.longitude') AS DOUBLE) AS row_longitude,
         before_id,
         (has_after OR (is_obj AND NOT envelope)) AS carries_row
  FROM ch4),
ai AS (
  SELECT partition, seq, record_ts,
         CASE WHEN kind = 'upsert' THEN row_id ELSE before_id END AS id,
         CASE WHEN kind = 'upsert' THEN row_address END AS address,
         CASE WHEN kind = 'upsert' THEN row_latitude END AS latitude,
         CASE WHEN kind = 'upsert' THEN row_longitude END AS longitude,
         kind = 'delete' AS deleted
  FROM ch WHERE kind IN ('upsert', 'delete')),
st AS (SELECT DISTINCT partition, seq, record_ts, key, value FROM {status}),
sp00 AS (
  SELECT partition, seq, record_ts, key, value,
         CASE WHEN coalesce(try(json_type(value)) = 'OBJECT', false) THEN value END AS vj
  FROM st WHERE key IS NOT NULL),
sp0 AS (
  SELECT partition, seq, record_ts, key, value, vj,
         CASE WHEN value IS NULL THEN 'tombstone'
              WHEN value = '' THEN 'empty'
              WHEN vj IS NOT NULL
                   AND coalesce(json_type(vj, '$.timestamp') IN ('NULL', 'BIGINT', 'UBIGINT'), true)
                THEN 'valid'
              ELSE 'malformed' END AS kind
  FROM sp00),
sp AS (
  SELECT partition, seq, record_ts, key, value, kind,
         CASE WHEN kind = 'valid' THEN json_extract_string(vj, '$.prev') END AS prev,
         CASE WHEN kind = 'valid' THEN json_extract_string(vj, '$.status') END AS status,
         CASE WHEN kind = 'valid' THEN TRY_CAST(json_extract(vj, '$.timestamp') AS BIGINT) END AS timestamp
  FROM sp0),
merged AS (
  SELECT id AS k, record_ts, 0 AS side, partition, seq,
         {{'deleted': deleted, 'address': address, 'latitude': latitude, 'longitude': longitude}} AS m,
         NULL::VARCHAR AS prev, NULL::VARCHAR AS status, NULL::BIGINT AS timestamp, NULL::VARCHAR AS kind
  FROM ai
  UNION ALL
  SELECT key, record_ts, 1, partition, seq, NULL, prev, status, timestamp, kind FROM sp),
in_force AS (
  SELECT *, last_value(m IGNORE NULLS) OVER (
              PARTITION BY k ORDER BY record_ts, side, partition, seq
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur
  FROM merged),
enr AS (
  SELECT k AS id, cur.address AS address, cur.latitude AS latitude, cur.longitude AS longitude,
         prev AS previousStatus, status, timestamp, record_ts, partition, seq
  FROM in_force WHERE side = 1 AND kind = 'valid' AND cur IS NOT NULL AND NOT cur.deleted),
dl AS (
  SELECT partition, seq, record_ts, id,
         CASE WHEN address IS NULL THEN NULL ELSE substr(address, instr(address, ' ') + 1) END AS street,
         (status IS NOT DISTINCT FROM 'available')::INT - (previousStatus IS NOT DISTINCT FROM 'available')::INT AS d_available,
         (status IS NOT DISTINCT FROM 'occupied')::INT - (previousStatus IS NOT DISTINCT FROM 'occupied')::INT AS d_occupied,
         (status IS NOT DISTINCT FROM 'out-of-order')::INT - (previousStatus IS NOT DISTINCT FROM 'out-of-order')::INT AS d_outoforder,
         timestamp, status
  FROM enr),
run AS (
  SELECT *,
    sum(d_available) OVER w AS p_a, sum(d_occupied) OVER w AS p_o, sum(d_outoforder) OVER w AS p_x
  FROM dl WHERE street IS NOT NULL
  WINDOW w AS (PARTITION BY street ORDER BY record_ts, partition, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
hist AS (
  SELECT partition, seq, record_ts, street,
    (p_a - least(0, min(p_a) OVER w))::INT AS available,
    (p_o - least(0, min(p_o) OVER w))::INT AS occupied,
    (p_x - least(0, min(p_x) OVER w))::INT AS outoforder,
    timestamp AS updated
  FROM run
  WINDOW w AS (PARTITION BY street ORDER BY record_ts, partition, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
occ AS (
  SELECT street,
    (sum(d_available) - least(0, min(p_a)))::INT AS available,
    (sum(d_occupied) - least(0, min(p_o)))::INT AS occupied,
    (sum(d_outoforder) - least(0, min(p_x)))::INT AS outoforder,
    last(timestamp ORDER BY record_ts, partition, seq) AS updated
  FROM run GROUP BY street),
latest AS (
  SELECT key, value FROM (
    SELECT key, last(value ORDER BY record_ts, partition, seq) AS value
    FROM st WHERE key IS NOT NULL GROUP BY key) WHERE value IS NOT NULL),
meters AS (
  SELECT id, a.address AS address, a.latitude AS latitude, a.longitude AS longitude FROM (
    SELECT id, last({{'deleted': deleted, 'address': address, 'latitude': latitude, 'longitude': longitude}}
                    ORDER BY record_ts, partition, seq) AS a
    FROM ai GROUP BY id) WHERE NOT a.deleted)
"""


def _q(select: str, changes: str = "meter_changes", status: str = "meter_status") -> str:
    return "WITH " + _base(changes, status).strip() + "\n" + select.strip() + "\n"


def _upto(table: str, cutoff: int = DEFAULT_CUTOFF) -> str:
    return f"(SELECT * FROM {table} WHERE record_ts <= {int(cutoff)})"


SCAN_METER_CHANGES_SQL = _q("""
SELECT partition, seq, record_ts, shape, kind, op,
       CASE WHEN kind = 'upsert' THEN row_id WHEN kind = 'delete' THEN before_id END AS id
FROM ch""")

CDC_AFTER_IMAGE_SQL = _q("SELECT partition, seq, record_ts, id, address, latitude, longitude, deleted FROM ai")

MALFORMED_METER_CHANGES_SQL = _q("SELECT partition, seq, record_ts, key, value FROM ch WHERE kind = 'malformed'")

METER_TABLE_SQL = _q("SELECT id, address, latitude, longitude FROM meters")

METER_TABLE_AS_OF_SQL = _q("SELECT id, address, latitude, longitude FROM meters",
                           changes=_upto("meter_changes"))

METER_HISTORY_SQL = _q("""
SELECT partition, seq, id, address, latitude, longitude, valid_from, valid_to, ended_by FROM (
  SELECT partition, seq, id, address, latitude, longitude, deleted, record_ts AS valid_from,
         lead(record_ts) OVER w AS valid_to,
         CASE WHEN lead(record_ts) OVER w IS NULL THEN NULL
              WHEN lead(deleted) OVER w THEN 'delete' ELSE 'update' END AS ended_by
  FROM ai WINDOW w AS (PARTITION BY id ORDER BY record_ts, partition, seq))
WHERE NOT deleted""")

STREET_OF_ADDRESS_SQL = _q("""
SELECT DISTINCT address, substr(address, instr(address, ' ') + 1) AS street
FROM ai WHERE NOT deleted AND address IS NOT NULL""")

METERS_PER_STREET_SQL = _q("""
SELECT substr(address, instr(address, ' ') + 1) AS street, count(*) AS meters
FROM meters WHERE address IS NOT NULL GROUP BY 1""")

METER_STREET_MOVES_SQL = _q("""
SELECT partition, seq, record_ts, id, old_street, new_street FROM (
  SELECT partition, seq, record_ts, id,
         lag(street) OVER w AS old_street, street AS new_street,
         row_number() OVER w AS rn
  FROM (SELECT *, CASE WHEN address IS NULL THEN NULL
                       ELSE substr(address, instr(address, ' ') + 1) END AS street
        FROM ai WHERE NOT deleted)
  WINDOW w AS (PARTITION BY id ORDER BY record_ts, partition, seq))
WHERE rn > 1 AND old_street IS DISTINCT FROM new_street""")

PARSE_STATUS_SQL = _q("SELECT partition, seq, record_ts, key, kind, prev, status, timestamp FROM sp")

LATEST_STATUS_SQL = _q("SELECT key, value FROM latest")

LATEST_STATUS_AS_OF_SQL = _q("SELECT key, value FROM latest", status=_upto("meter_status"))

ENRICH_AS_OF_SQL = _q("""
SELECT id, address, latitude, longitude, previousStatus, status, timestamp, record_ts, partition, seq
FROM enr""")

TRANSITION_DELTAS_SQL = _q("SELECT partition, seq, street, d_available, d_occupied, d_outoforder FROM dl")

STREET_OCCUPANCY_SQL = _q("SELECT street, available, occupied, outoforder, updated FROM occ")

STREET_OCCUPANCY_AS_OF_SQL = _q("SELECT street, available, occupied, outoforder, updated FROM occ",
                                changes=_upto("meter_changes"), status=_upto("meter_status"))

STREET_COUNTER_HISTORY_SQL = _q("""
SELECT partition, seq, record_ts, street, available, occupied, outoforder, updated FROM hist""")

STREET_OCCUPANCY_HOURLY_SQL = _q("""
SELECT street, record_ts - record_ts % 3600000 AS hour_start,
       last(available ORDER BY record_ts, partition, seq) AS available,
       last(occupied ORDER BY record_ts, partition, seq) AS occupied,
       last(outoforder ORDER BY record_ts, partition, seq) AS outoforder,
       last(updated ORDER BY record_ts, partition, seq) AS updated
FROM hist GROUP BY 1, 2""")

STREET_SEGMENT_SUMMARIES_SQL = _q("""
SELECT street, hour_start, count(*) AS rows,
  sum(d_available)::INT AS s_available, least(0, min(q_a))::INT AS m_available,
  sum(d_occupied)::INT AS s_occupied, least(0, min(q_o))::INT AS m_occupied,
  sum(d_outoforder)::INT AS s_outoforder, least(0, min(q_x))::INT AS m_outoforder,
  last(timestamp ORDER BY record_ts, partition, seq) AS last_timestamp
FROM (
  SELECT *, record_ts - record_ts % 3600000 AS hour_start,
    sum(d_available) OVER w AS q_a, sum(d_occupied) OVER w AS q_o, sum(d_outoforder) OVER w AS q_x
  FROM dl WHERE street IS NOT NULL
  WINDOW w AS (PARTITION BY street, record_ts - record_ts % 3600000
               ORDER BY record_ts, partition, seq
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
GROUP BY street, hour_start""")

GROUP_BY_STREET_SQL = _q("""
SELECT street, count(*) AS records, count(DISTINCT id) AS meters,
       min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts
FROM dl WHERE street IS NOT NULL GROUP BY street""")

STREET_LAST_UPDATE_SQL = _q("""
SELECT street,
       last(timestamp ORDER BY record_ts, partition, seq) AS updated,
       last(partition ORDER BY record_ts, partition, seq) AS last_partition,
       last(seq ORDER BY record_ts, partition, seq) AS last_seq
FROM dl WHERE street IS NOT NULL GROUP BY street""")

STREET_JSON_SQL = _q("""
SELECT street, to_json({'street': street, 'available': available, 'occupied': occupied,
                        'outoforder': outoforder, 'updated': updated}) AS json
FROM occ""")

ENRICHED_JSON_SQL = _q("""
SELECT partition, seq, id AS key,
  '{' || concat_ws(',',
     CASE WHEN address IS NOT NULL THEN '"address":' || to_json(address) END,
     '"id":' || to_json(id),
     CASE WHEN latitude IS NOT NULL THEN '"latitude":' || to_json(latitude) END,
     CASE WHEN longitude IS NOT NULL THEN '"longitude":' || to_json(longitude) END,
     CASE WHEN previousStatus IS NOT NULL THEN '"previousStatus":' || to_json(previousStatus) END,
     CASE WHEN status IS NOT NULL THEN '"status":' || to_json(status) END,
     CASE WHEN timestamp IS NOT NULL THEN '"timestamp":' || to_json(timestamp) END) || '}' AS value
FROM enr""")

LATEST_ENRICHED_PER_METER_SQL = _q("""
SELECT id, address, latitude, longitude, previousStatus, status, timestamp, record_ts, partition, seq
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY record_ts DESC, partition DESC, seq DESC) AS rn
      FROM enr) WHERE rn = 1""")

STREET_COUNTER_RECONCILIATION_SQL = _q("""
SELECT o.street, o.available, o.occupied, o.outoforder,
       count(*) FILTER (WHERE l.status = 'available') AS cur_available,
       count(*) FILTER (WHERE l.status = 'occupied') AS cur_occupied,
       count(*) FILTER (WHERE l.status = 'out-of-order') AS cur_outoforder
FROM occ o LEFT JOIN (
  SELECT substr(address, instr(address, ' ') + 1) AS street, status FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY record_ts DESC, partition DESC, seq DESC) AS rn
    FROM enr) WHERE rn = 1 AND address IS NOT NULL) l ON l.street = o.street
GROUP BY o.street, o.available, o.occupied, o.outoforder""")

_DROPPED = """
dropped AS (
  SELECT a.partition, a.seq, a.record_ts, a.k AS key,
         CASE WHEN EXISTS (SELECT 1 FROM ai WHERE ai.id = a.k AND NOT ai.deleted
                           AND ai.record_ts <= a.record_ts) THEN 'deleted' ELSE 'unregistered' END AS reason
  FROM in_force a WHERE a.side = 1 AND a.kind = 'valid' AND (a.cur IS NULL OR a.cur.deleted))
"""

DROPPED_STATUS_EVENTS_SQL = _q(", " + _DROPPED.strip() + "\nSELECT partition, seq, record_ts, key, reason FROM dropped")

UNREGISTERED_METERS_SQL = _q(", " + _DROPPED.strip() + """
SELECT key, count(*) AS dropped, count(*) FILTER (WHERE reason = 'deleted') AS deleted,
       min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts,
       EXISTS (SELECT 1 FROM ai WHERE ai.id = d.key AND NOT ai.deleted) AS ever_registered
FROM dropped d GROUP BY key""")

MALFORMED_STATUS_EVENTS_SQL = _q("""
SELECT a.partition, a.seq, a.record_ts, a.k AS key, s.value, a.kind,
       (a.cur IS NOT NULL AND NOT a.cur.deleted) AS matched
FROM in_force a JOIN sp s ON s.partition = a.partition AND s.seq = a.seq
WHERE a.side = 1 AND a.kind IN ('malformed', 'empty')""")

REDELIVERED_STATUS_EVENTS_SQL = _q("""
SELECT partition, seq, record_ts, key, first_p AS original_partition, first_s AS original_seq FROM (
  SELECT *, first_value(partition) OVER w AS first_p, first_value(seq) OVER w AS first_s,
         row_number() OVER w AS rn
  FROM st WHERE key IS NOT NULL AND value IS NOT NULL
  WINDOW w AS (PARTITION BY key, value ORDER BY record_ts, partition, seq))
WHERE rn > 1""")

INCONSISTENT_TRANSITIONS_SQL = _q("""
SELECT partition, seq, record_ts, key, prev, expected_prev FROM (
  SELECT *, lag(status) OVER w AS expected_prev, row_number() OVER w AS rn
  FROM sp WHERE kind = 'valid'
  WINDOW w AS (PARTITION BY key ORDER BY record_ts, partition, seq))
WHERE rn > 1 AND prev IS DISTINCT FROM expected_prev""")

LATE_PAYLOAD_TIMESTAMPS_SQL = _q("""
SELECT partition, seq, record_ts, key, timestamp, previous_timestamp, record_ts - timestamp AS lag_ms FROM (
  SELECT *, lag(timestamp) OVER (PARTITION BY key ORDER BY record_ts, partition, seq) AS previous_timestamp
  FROM sp WHERE kind = 'valid')
WHERE timestamp < previous_timestamp""")

DROP_NULL_KEYS_SQL = _q("""
SELECT DISTINCT 'meter_status' AS log, partition, seq, 'null_key' AS reason FROM meter_status WHERE key IS NULL
UNION ALL
SELECT 'meter_changes', partition, seq, 'null_id' FROM ch WHERE kind = 'skip' AND carries_row
UNION ALL
SELECT 'meter_status', partition, seq, 'null_street' FROM enr WHERE address IS NULL""")

LOOKUP_METERS_SQL = _q("""
SELECT DISTINCT r.param, l.value
FROM lookup_requests r JOIN latest l ON l.key = r.param
WHERE r.kind = 'meter' AND l.value <> ''""")

LOOKUP_STREETS_SQL = _q("""
SELECT DISTINCT r.param,
       to_json({'street': o.street, 'available': o.available, 'occupied': o.occupied,
                'outoforder': o.outoforder, 'updated': o.updated}) AS body
FROM lookup_requests r JOIN occ o ON o.street = r.param
WHERE r.kind = 'street'""")

ANSWER_LOOKUP_REQUESTS_SQL = _q(""",
req AS (SELECT DISTINCT request_id, kind, param, epoch_us(requested_at) // 1000 AS t FROM lookup_requests),
mb AS (
  SELECT r.request_id,
         (SELECT last(s.value ORDER BY s.record_ts, s.partition, s.seq) FROM st s
          WHERE s.key = r.param AND s.record_ts <= r.t) AS body
  FROM req r WHERE r.kind = 'meter'),
sb AS (
  SELECT r.request_id,
         (SELECT last(to_json({'street': h.street, 'available': h.available, 'occupied': h.occupied,
                               'outoforder': h.outoforder, 'updated': h.updated})::VARCHAR
                      ORDER BY h.record_ts, h.partition, h.seq)
          FROM hist h WHERE h.street = r.param AND h.record_ts <= r.t) AS body
  FROM req r WHERE r.kind = 'street'),
b AS (SELECT * FROM mb UNION ALL SELECT * FROM sb)
SELECT r.request_id, r.kind, r.param,
       coalesce(b.body IS NOT NULL AND b.body <> '', false) AS found,
       CASE WHEN b.body <> '' THEN b.body END AS body
FROM req r LEFT JOIN b ON b.request_id = r.request_id""")

LOOKUP_REQUEST_OUTCOMES_SQL = ANSWER_LOOKUP_REQUESTS_SQL.replace("""SELECT r.request_id, r.kind, r.param,
       coalesce(b.body IS NOT NULL AND b.body <> '', false) AS found,
       CASE WHEN b.body <> '' THEN b.body END AS body
FROM req r LEFT JOIN b ON b.request_id = r.request_id""", """SELECT r.kind, r.t - r.t % 3600000 AS hour_start, count(*) AS requests,
       count(*) FILTER (WHERE coalesce(b.body IS NOT NULL AND b.body <> '', false)) AS found,
       count(*) FILTER (WHERE NOT coalesce(b.body IS NOT NULL AND b.body <> '', false)) AS not_found
FROM req r LEFT JOIN b ON b.request_id = r.request_id
GROUP BY 1, 2""")

STREET_OCCUPANCY_RATE_HOURLY_SQL = _q(""",
ver AS (
  SELECT address, valid_from, valid_to FROM (
    SELECT address, deleted, record_ts AS valid_from,
           lead(record_ts) OVER (PARTITION BY id ORDER BY record_ts, partition, seq) AS valid_to
    FROM ai) WHERE NOT deleted AND address IS NOT NULL),
snap AS (
  SELECT street, record_ts - record_ts % 3600000 AS hour_start,
         last(available ORDER BY record_ts, partition, seq) AS available,
         last(occupied ORDER BY record_ts, partition, seq) AS occupied,
         last(outoforder ORDER BY record_ts, partition, seq) AS outoforder
  FROM hist GROUP BY 1, 2),
reg AS (
  SELECT s.*, (SELECT count(*) FROM ver v
               WHERE substr(v.address, instr(v.address, ' ') + 1) = s.street
                 AND v.valid_from <= s.hour_start + 3599999
                 AND (v.valid_to IS NULL OR v.valid_to > s.hour_start + 3599999)) AS registered
  FROM snap s)
SELECT street, hour_start, available, occupied, outoforder, registered,
       CASE WHEN registered > 0 THEN occupied / registered END AS occupied_rate
FROM reg""")

METER_UPTIME_GAPS_SQL = _q("""
SELECT partition, seq, key, record_ts AS gap_start, next_ts AS gap_end, next_ts - record_ts AS gap_ms
FROM (SELECT *, lead(record_ts) OVER (PARTITION BY key ORDER BY record_ts, partition, seq) AS next_ts
      FROM st WHERE key IS NOT NULL)
WHERE next_ts - record_ts > 3600000""")

LOG_QUALITY_REPORT_SQL = _q(", " + _DROPPED.strip() + """,
redelivered AS (
  SELECT count(*) AS n FROM (
    SELECT row_number() OVER (PARTITION BY key, value ORDER BY record_ts, partition, seq) AS rn
    FROM st WHERE key IS NOT NULL AND value IS NOT NULL) WHERE rn > 1),
measures(log, measure) AS (VALUES
  ('meter_changes', 'rows'), ('meter_changes', 'distinct'), ('meter_changes', 'upsert'),
  ('meter_changes', 'delete'), ('meter_changes', 'skip'), ('meter_changes', 'tombstone'),
  ('meter_changes', 'malformed'),
  ('meter_status', 'rows'), ('meter_status', 'distinct'), ('meter_status', 'null_key'),
  ('meter_status', 'tombstone'), ('meter_status', 'empty'), ('meter_status', 'malformed'),
  ('meter_status', 'valid'), ('meter_status', 'enriched'), ('meter_status', 'unregistered'),
  ('meter_status', 'deleted'), ('meter_status', 'null_street'), ('meter_status', 'redelivered')),
counts AS (
  SELECT 'meter_changes' AS log, 'rows' AS measure, count(*) AS records FROM meter_changes
  UNION ALL SELECT 'meter_changes', 'distinct', count(*) FROM (SELECT DISTINCT partition, seq FROM meter_changes)
  UNION ALL SELECT 'meter_changes', kind, count(*) FROM ch GROUP BY kind
  UNION ALL SELECT 'meter_status', 'rows', count(*) FROM meter_status
  UNION ALL SELECT 'meter_status', 'distinct', count(*) FROM st
  UNION ALL SELECT 'meter_status', 'null_key', count(*) FROM st WHERE key IS NULL
  UNION ALL SELECT 'meter_status', kind, count(*) FROM sp GROUP BY kind
  UNION ALL SELECT 'meter_status', 'enriched', count(*) FROM enr
  UNION ALL SELECT 'meter_status', reason, count(*) FROM dropped GROUP BY reason
  UNION ALL SELECT 'meter_status', 'null_street', count(*) FROM enr WHERE address IS NULL
  UNION ALL SELECT 'meter_status', 'redelivered', n FROM redelivered)
SELECT m.log, m.measure, coalesce(c.records, 0)::BIGINT AS records
FROM measures m LEFT JOIN counts c ON c.log = m.log AND c.measure = m.measure""")

METER_STATUS_DURATIONS_SQL = _q("""
SELECT id, status, count(*) AS records, count(duration) AS measured,
       coalesce(sum(duration), 0)::BIGINT AS total_ms
FROM (SELECT id, status,
             lead(record_ts) OVER (PARTITION BY id ORDER BY record_ts, partition, seq) - record_ts AS duration
      FROM enr)
GROUP BY id, status""")

SCAN_STATUS_EVENTS_SQL = _q("SELECT key, value, record_ts, partition, seq FROM st")

REKEY_METERS_SQL = _q("""
SELECT id AS key, id, address, latitude, longitude, record_ts, partition, seq FROM ai WHERE NOT deleted""")

SINK_ENRICHED_SQL = _q("""
SELECT id AS key,
  '{' || concat_ws(',',
     CASE WHEN address IS NOT NULL THEN '"address":' || to_json(address) END,
     '"id":' || to_json(id),
     CASE WHEN latitude IS NOT NULL THEN '"latitude":' || to_json(latitude) END,
     CASE WHEN longitude IS NOT NULL THEN '"longitude":' || to_json(longitude) END,
     CASE WHEN previousStatus IS NOT NULL THEN '"previousStatus":' || to_json(previousStatus) END,
     CASE WHEN status IS NOT NULL THEN '"status":' || to_json(status) END,
     CASE WHEN timestamp IS NOT NULL THEN '"timestamp":' || to_json(timestamp) END) || '}' AS value,
  record_ts, partition, seq
FROM enr""")

# The enriched log read back gives the enriched rows.
SCAN_ENRICHED_SQL = ENRICH_AS_OF_SQL

# The street table after resuming from a saved state equals the one-pass table.
STREET_OCCUPANCY_RESUME_SQL = STREET_OCCUPANCY_SQL
# Rebuilding the street table from the enriched log gives the street table.
STREET_TABLE_FROM_ENRICHED_LOG_SQL = STREET_OCCUPANCY_SQL
# The whole dataflow returns the street table.
METER_TOPOLOGY_BATCH_SQL = STREET_OCCUPANCY_SQL

MATERIALIZE_TABLES_SQL = _q("""
SELECT 'update' AS store, key AS k, value AS v FROM latest
UNION ALL
SELECT 'aggregated', street, to_json({'street': street, 'available': available, 'occupied': occupied,
                                      'outoforder': outoforder, 'updated': updated}) FROM occ""")

REFERENCE_SQL = {
    "scan_meter_changes": SCAN_METER_CHANGES_SQL,
    "cdc_after_image": CDC_AFTER_IMAGE_SQL,
    "malformed_meter_changes": MALFORMED_METER_CHANGES_SQL,
    "meter_table": METER_TABLE_SQL,
    "meter_table_as_of": METER_TABLE_AS_OF_SQL,
    "meter_history": METER_HISTORY_SQL,
    "street_of_address": STREET_OF_ADDRESS_SQL,
    "meters_per_street": METERS_PER_STREET_SQL,
    "meter_street_moves": METER_STREET_MOVES_SQL,
    "parse_status": PARSE_STATUS_SQL,
    "latest_status": LATEST_STATUS_SQL,
    "latest_status_as_of": LATEST_STATUS_AS_OF_SQL,
    "enrich_as_of": ENRICH_AS_OF_SQL,
    "transition_deltas": TRANSITION_DELTAS_SQL,
    "street_occupancy": STREET_OCCUPANCY_SQL,
    "street_occupancy_as_of": STREET_OCCUPANCY_AS_OF_SQL,
    "street_counter_history": STREET_COUNTER_HISTORY_SQL,
    "street_occupancy_hourly": STREET_OCCUPANCY_HOURLY_SQL,
    "street_segment_summaries": STREET_SEGMENT_SUMMARIES_SQL,
    "group_by_street": GROUP_BY_STREET_SQL,
    "street_last_update": STREET_LAST_UPDATE_SQL,
    "street_json": STREET_JSON_SQL,
    "enriched_json": ENRICHED_JSON_SQL,
    "latest_enriched_per_meter": LATEST_ENRICHED_PER_METER_SQL,
    "street_counter_reconciliation": STREET_COUNTER_RECONCILIATION_SQL,
    "dropped_status_events": DROPPED_STATUS_EVENTS_SQL,
    "unregistered_meters": UNREGISTERED_METERS_SQL,
    "malformed_status_events": MALFORMED_STATUS_EVENTS_SQL,
    "redelivered_status_events": REDELIVERED_STATUS_EVENTS_SQL,
    "inconsistent_transitions": INCONSISTENT_TRANSITIONS_SQL,
    "late_payload_timestamps": LATE_PAYLOAD_TIMESTAMPS_SQL,
    "drop_null_keys": DROP_NULL_KEYS_SQL,
    "lookup_meters": LOOKUP_METERS_SQL,
    "lookup_streets": LOOKUP_STREETS_SQL,
    "answer_lookup_requests": ANSWER_LOOKUP_REQUESTS_SQL,
    "log_quality_report": LOG_QUALITY_REPORT_SQL,
    "street_occupancy_resume": STREET_OCCUPANCY_RESUME_SQL,
    "street_table_from_enriched_log": STREET_TABLE_FROM_ENRICHED_LOG_SQL,
    "meter_topology_batch": METER_TOPOLOGY_BATCH_SQL,
    "materialize_tables": MATERIALIZE_TABLES_SQL,
    "meter_status_durations": METER_STATUS_DURATIONS_SQL,
    "scan_status_events": SCAN_STATUS_EVENTS_SQL,
    "rekey_meters": REKEY_METERS_SQL,
    "sink_enriched": SINK_ENRICHED_SQL,
    "scan_enriched": SCAN_ENRICHED_SQL,
    "lookup_request_outcomes": LOOKUP_REQUEST_OUTCOMES_SQL,
    "street_occupancy_rate_hourly": STREET_OCCUPANCY_RATE_HOURLY_SQL,
    "meter_uptime_gaps": METER_UPTIME_GAPS_SQL,
}
