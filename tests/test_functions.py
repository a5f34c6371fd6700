"""Column functions: street names, payload decoding, change decoding, JSON output."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from curbstone.functions.columns import (as_written, counter_delta, utc_day, decode_change, decode_status, enriched_json,
                                         street_json, street_of)

STREETS = [
    ("12 Main St", "Main St"), ("Broadway", "Broadway"), ("Main St", "St"), ("12  Main", " Main"),
    (" Main", "Main"), ("12 ", ""), ("", ""), ("12\tMain", "12\tMain"), (None, None),
    ("7 Rue de l'Église", "Rue de l'Église"),
]


def test_street_of(spark):
    df = spark.createDataFrame([(a,) for a, _ in STREETS], "address string")
    got = [r.street for r in df.select(street_of(F.col("address")).alias("street")).collect()]
    assert got == [s for _, s in STREETS]


STATUS = [
    ('{"prev":"a","status":"b","timestamp":5}', ("valid", "a", "b", 5)),
    ('{"status":"b"}', ("valid", None, "b", None)),
    ("{}", ("valid", None, None, None)),
    ('{"Status":"b"}', ("valid", None, None, None)),
    ('{"status":7,"timestamp":1,"x":2}', ("valid", None, "7", 1)),
    ('{ "status" : "b" , "timestamp" : null }', ("valid", None, "b", None)),
    ('{"status":"b","timestamp":"5"}', ("malformed", None, None, None)),
    ('{"status":"b","timestamp":5.9}', ("malformed", None, None, None)),
    ('{"status":1.50,"prev":1e3}', ("valid", "1e3", "1.50", None)),
    ('{"status":"1.50","prev":true}', ("valid", "true", "1.50", None)),
    ("nope", ("malformed", None, None, None)),
    # Made up for the test: text after a complete object.
    ('{"status":"b"} x', ("malformed", None, None, None)),
    ('{"status":"b"}}', ("malformed", None, None, None)),
    ('{"status":"b"}]}', ("malformed", None, None, None)),
    ('{"status":"b"},{"status":"c"}', ("malformed", None, None, None)),
    (' {"status":"b"} ', ("valid", None, "b", None)),
    ("[1]", ("malformed", None, None, None)),
    ("null", ("malformed", None, None, None)),
    ("{'status':'b'}", ("malformed", None, None, None)),
    ('{"prev":"occupied","sta', ("malformed", None, None, None)),
    ("", ("empty", None, None, None)),
    (None, ("tombstone", None, None, None)),
]


def test_decode_status(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(STATUS)], "i int, value string")
    got = {r.i: (r.kind, r.prev, r.status, r.timestamp) for r in decode_status(df).collect()}
    assert [got[i] for i in range(len(STATUS))] == [e for _, e in STATUS]


ROW = {"id": "m1", "address": "12 Main St", "latitude": 34.5, "longitude": -118.25}
ENVELOPE = {"before": None, "after": ROW, "source": {"table": "meter"}, "op": "c"}
CHANGES = [
    (json.dumps(ENVELOPE), ("envelope", "upsert", "c", "m1", "12 Main St")),
    (json.dumps({"schema": {"type": "struct"}, "payload": ENVELOPE}), ("wrapped", "upsert", "c", "m1", "12 Main St")),
    (json.dumps(ROW), ("flat", "upsert", None, "m1", "12 Main St")),
    (json.dumps({"schema": {}, "payload": ROW}), ("wrapped", "upsert", None, "m1", "12 Main St")),
    (json.dumps({"before": ROW, "after": None, "source": {}, "op": "d"}), ("envelope", "delete", "d", "m1", None)),
    (json.dumps({"before": None, "after": None, "source": {}, "op": "d"}), ("envelope", "skip", "d", None, None)),
    (json.dumps({"id": 7, "extra": 1}), ("flat", "upsert", None, "7", None)),
    (json.dumps({"before": None, "after": {"id": None, "address": "x"}, "source": {}, "op": "c"}),
     ("envelope", "skip", "c", None, None)),
    # An envelope without ``source`` is read as a flat row, and has no id.
    (json.dumps({"before": None, "after": ROW, "op": "c"}), ("flat", "skip", None, None, None)),
    ("nope", ("none", "malformed", None, None, None)),
    ('{"id":"m1","address":"12 Ma', ("none", "malformed", None, None, None)),
    (None, ("none", "tombstone", None, None, None)),
]


def test_decode_change(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CHANGES)], "i int, value string")
    got = {r.i: (r.shape, r.kind, r.op, r.id, r.address) for r in decode_change(df).collect()}
    assert [got[i] for i in range(len(CHANGES))] == [e for _, e in CHANGES]


@pytest.mark.parametrize("status,prev,expected", [
    ("available", "occupied", 1), ("occupied", "available", -1), ("available", "available", 0),
    (None, "available", -1), ("available", None, 1), ("Available", None, 0), (None, None, 0),
])
def test_counter_delta(spark, status, prev, expected):
    df = spark.createDataFrame([(status, prev)], "status string, prev string")
    got = df.select(counter_delta(F.col("status"), F.col("prev"), "available").alias("d")).first().d
    assert got == expected


def test_street_json_keeps_null_and_order(spark):
    df = spark.createDataFrame([("Oak Ave", 0, 1, 1, 1070), ("Größe Straße", 2, 0, 0, None)],
                               "street string, a int, o int, x int, u long")
    got = [r.j for r in df.select(street_json(F.col("street"), F.col("a"), F.col("o"), F.col("x"),
                                              F.col("u")).alias("j")).collect()]
    assert got == ['{"street":"Oak Ave","available":0,"occupied":1,"outoforder":1,"updated":1070}',
                   '{"street":"Größe Straße","available":2,"occupied":0,"outoforder":0,"updated":null}']


def test_enriched_json_omits_nulls_and_round_trips(spark):
    df = spark.createDataFrame([("9 Oak Ave", "m2", 41.301252, -72.848893, None, "available", 1010)],
                               "address string, id string, lat double, lon double, prev string, "
                               "status string, ts long")
    text = df.select(enriched_json(F.col("address"), F.col("id"), F.col("lat"), F.col("lon"), F.col("prev"),
                                   F.col("status"), F.col("ts")).alias("v")).first().v
    assert text == ('{"address":"9 Oak Ave","id":"m2","latitude":41.301252,"longitude":-72.848893,'
                    '"status":"available","timestamp":1010}')
    assert json.loads(text)["latitude"] == 41.301252


def test_from_kafka_maps_columns(spark):
    from curbstone.sources.logs import from_kafka

    # A DataFrame shaped like the Kafka source's output (made-up values).
    df = spark.createDataFrame(
        [(b"m1", b'{"status":"available"}', "iot-meters", 3, 42, "2026-03-02 00:00:01.5", 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp string, "
        "timestampType int").withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    row = from_kafka(df).first()
    assert tuple(row) == ("m1", '{"status":"available"}', 1772409601500, 3, 42)


def test_enriched_json_writes_plain_decimals(spark):
    def text(latitude, longitude):
        one = F.lit("1")
        return spark.range(1).select(enriched_json(one, one, F.lit(latitude), F.lit(longitude), one, one, F.lit(1))).first()[0]

    assert '"latitude":0.0005,"longitude":-0.0000123,' in text(0.0005, -1.23e-5)
    assert '"latitude":52.52,"longitude":0.0,' in text(52.52, 0.0)


def test_change_with_text_after_it_is_malformed(spark):
    row = '{"id":"m1","address":"1 A St","latitude":1.5,"longitude":2.0}'
    df = spark.createDataFrame([(row,), (row + " x",), (row + "}",)], "value string")
    assert [r.kind for r in decode_change(df).collect()] == ["upsert", "malformed", "malformed"]


def test_number_ids_are_kept_as_written(spark):
    values = ['{"source":{},"after":{"id":1.50}}', '{"source":{},"before":{"id": 1e3},"after":null}', '{"id":7}']
    df = spark.createDataFrame(list(enumerate(values)), "i int, value string")
    assert [r.id for r in decode_change(df).orderBy("i").collect()] == ["1.50", "1e3", "7"]


def test_text_that_closes_its_surroundings_is_malformed(spark):
    """Made-up texts that would be one object if they were pasted into other JSON."""
    texts = ['{"status":"a"}],"x":[1', '{"status":"a"},{"status":"b"}', '{"status":"a"},{"_end":"1"}]}', '{"status":"a"}]', '{"status":"a"} ', '{"status":"a","_end":7}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    assert [r.kind for r in decode_status(df).orderBy("i").collect()] == ["malformed"] * 4 + ["valid"] * 2
    assert [r.kind for r in decode_change(df).orderBy("i").collect()] == ["malformed"] * 4 + ["skip"] * 2


def test_numbers_as_written_come_from_their_own_field(spark):
    """Made-up values that hold fields of one name in several places, or numbers in texts."""
    changes = [('{"source":{},"before":{"id":7.0},"after":{"id":7}}', "7"), ('{"source":{},"before":{"id":7.0},"after":null}', "7.0"),
               ('{"payload":{"source":{"id":1},"after":{"note":"id\\": 2.0","id":2}}}', "2"), ('{"x":{"id":3},"id":3.00}', "3.00")]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(changes)], "i int, value string")
    assert [r.id for r in decode_change(df).orderBy("i").collect()] == [e for _, e in changes]
    status = spark.createDataFrame([('{"diag":{"status":1.5,"n":[1,-2e3]},"note":"say \\"status\\":1.5","status":1.50,"prev":-0}',)], "value string")
    assert tuple(decode_status(status).select("prev", "status").first()) == ("-0", "1.50")


def test_utc_day_ignores_the_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        days = spark.createDataFrame([(0,), (86_399_999,), (86_400_000,), (-1,)], "t long").select(utc_day(F.col("t")).cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in days] == ["1970-01-01", "1970-01-01", "1970-01-02", "1969-12-31"]


def test_words_are_not_cast_to_numbers(spark):
    """A cast that fails is slow: only texts that begin like a number are cast."""
    text = str(as_written(F.col("read"), F.col("text"), "status")).lower()
    assert "in(substr(read, 1, 1), '-', '0'" in text.split("try_cast")[0]
