"""Scalar column expressions: payload decoding, street names, counter deltas, JSON output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbstone.schemas import METER_SCHEMA, STATUS_PAYLOAD_TYPE

# Strict JSON: single-quoted text and bare NaN are not JSON.
JSON_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
                     "mode": "PERMISSIVE"}


# A number outside of texts, with all that stands between it and the number before.
BEFORE_NUMBER = r'\G([^"0-9-]*+(?:"(?:[^"\\]++|\\.)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'


def parse_one_object(text: Column, fields: str) -> Column:
    """Parse a text that must hold one JSON object and nothing else.

    ``fields`` is a struct or map type. Spark's reader ignores whatever follows the first
    value, so the text is read as the first of two elements of an array. The second
    holds a hash of the text, which the text itself can't hold: if it isn't found in
    its place, something else was. See ``only_object`` for the result; its field ``bad``
    is set if some field has another type than ``fields`` asks for.
    """
    element = fields[:-1] + ",_end:string>" if fields.startswith("struct") else fields
    return F.from_json(F.concat(F.lit('{"v":['), text, F.lit(',{"_end":"'), F.xxhash64(text), F.lit('"}]}')),
                       f"v array<{element}>, bad string",
                       dict(JSON_READ_OPTIONS, columnNameOfCorruptRecord="bad"))


def only_object(parsed: Column, text: Column) -> Column:
    """The object that ``parse_one_object`` found in ``text``, or null."""
    end = F.get(parsed["v"], F.lit(1))["_end"]
    return F.when((F.size(parsed["v"]) == 2) & (end == F.xxhash64(text).cast("string")), F.get(parsed["v"], F.lit(0)))


def as_written(read: Column, text: Column, *path: str) -> Column:
    """A scalar JSON field as it stands in ``text``, under the field names of ``path``.

    ``read`` is the field from Spark's JSON reader, which rewrites numbers (1.50 as
    1.5). Only where it is a number, the text is read again with its numbers in quotes.
    """
    *outer, field = path
    kind = "".join(f"{name} struct<" if i == 0 else f"{name}:struct<" for i, name in enumerate(outer)) + f"{field}{':' if outer else ' '}string" + ">" * len(outer)
    exact = F.from_json(F.regexp_replace(text, BEFORE_NUMBER, '$1"$2"'), kind, JSON_READ_OPTIONS)
    for name in path:
        exact = exact[name]
    # Most texts are words: the cast, which is slow to fail, is left out for them.
    number = F.when(read.substr(1, 1).isin(*"-0123456789"), read.try_cast("double"))
    return F.when(number.isNotNull(), F.coalesce(exact, read)).otherwise(read)


def with_parsed(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add a parsed column that is computed once per row.

    A filter on a plain column is moved below it with a copy of the parse for every
    use, down to the scan. Filters on the output of a generator stay above it.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def decode_status(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``kind, prev, status, timestamp`` decoded from the status text column ``value``.

    ``kind`` is ``tombstone`` (null), ``empty`` (""), ``valid`` (a JSON object
    whose ``timestamp`` is absent, null or an integer) or ``malformed``
    (anything else: not JSON, not an object, single-quoted, truncated, a text
    or fractional timestamp). ``prev`` and ``status`` are the fields' text (a
    number or boolean as written); other kinds carry nulls. Field names are
    case-sensitive and extra fields are ignored.

    The text is parsed once per row, also if the caller filters on ``kind``.
    """
    cols = [c for c in df.columns]
    read = with_parsed(df, "_read", parse_one_object(F.col(value), STATUS_PAYLOAD_TYPE))
    one = F.when(F.col("_read.bad").isNull(), only_object(F.col("_read"), F.col(value)))
    parsed = with_parsed(read, "_payload", one)
    v, p = F.col(value), F.col("_payload")
    bad = p.isNull()
    kind = (F.when(v.isNull(), F.lit("tombstone"))
            .when(v == F.lit(""), F.lit("empty"))
            .when(bad, F.lit("malformed"))
            .otherwise(F.lit("valid")))
    ok = ~bad & (v != F.lit(""))
    return parsed.select(*cols, kind.alias("kind"),
                         F.when(ok, as_written(p["prev"], v, "prev")).alias("prev"),
                         F.when(ok, as_written(p["status"], v, "status")).alias("status"),
                         F.when(ok, p["timestamp"]).alias("timestamp"))


def decode_change(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``shape, kind, op, id, address, latitude, longitude, null_id`` decoded
    from the change text column ``value``.

    Shapes: ``wrapped`` (an object with a ``payload`` field, which is then the
    message), ``envelope`` (a message with a ``source`` field), ``flat`` (a meter
    row) and ``none`` (null or not a JSON object). Kinds: ``tombstone``,
    ``malformed``, ``upsert`` (a non-null ``after``, or a flat row, whose id is
    not null), ``delete`` (a null ``after`` with a ``before.id``) and ``skip``.
    ``null_id`` marks a carried row discarded because its id is null.
    An id given as a JSON number counts as its text, as written; unknown fields are ignored.
    Each JSON text is parsed once.
    """
    as_map = "map<string,string>"
    cols = [c for c in df.columns]
    v = F.col(value)
    step1 = (with_parsed(df, "_read", parse_one_object(v, as_map))
             .withColumn("_top", only_object(F.col("_read"), v)).drop("_read"))
    top = F.col("_top")
    wrapped = top.isNotNull() & F.map_contains_key(top, F.lit("payload"))
    step2 = step1.select(*cols, "_top", wrapped.alias("_wrapped"),
                         F.when(wrapped, top["payload"]).otherwise(v).alias("_msg_text"))
    step3 = with_parsed(
        step2, "_msg", F.when(F.col("_wrapped"), F.from_json(F.col("_msg_text"), as_map, JSON_READ_OPTIONS))
        .otherwise(F.col("_top")))
    msg = F.col("_msg")
    envelope = F.coalesce(F.map_contains_key(msg, F.lit("source")), F.lit(False))
    step4 = step3.select(*cols, "_top", "_wrapped", "_msg", envelope.alias("_env"),
                         F.when(envelope, msg["after"]).otherwise(F.col("_msg_text")).alias("_row_text"),
                         msg["before"].alias("_before_text"))
    rows = F.struct(F.from_json(F.col("_row_text"), METER_SCHEMA, JSON_READ_OPTIONS).alias("after"),
                    F.from_json(F.col("_before_text"), "id string", JSON_READ_OPTIONS)["id"].alias("before_id"))
    step5 = with_parsed(step4, "_rows", rows).select(
        *cols, "_top", "_wrapped", "_msg", "_env", F.col("_row_text").isNotNull().alias("_has_row"),
        F.col("_rows.after").alias("_row"), F.col("_rows.before_id").alias("_before_id"))
    is_object = F.col("_top").isNotNull()
    env, row, before_id = F.col("_env"), F.col("_row"), F.col("_before_id")
    shape = (F.when(~is_object, F.lit("none"))
             .when(F.col("_wrapped"), F.lit("wrapped"))
             .when(env, F.lit("envelope"))
             .otherwise(F.lit("flat")))
    kind = (F.when(v.isNull(), F.lit("tombstone"))
            .when(~is_object, F.lit("malformed"))
            .when(env & F.col("_has_row"),
                  F.when(row["id"].isNotNull(), F.lit("upsert")).otherwise(F.lit("skip")))
            .when(env & before_id.isNotNull(), F.lit("delete"))
            .when(env, F.lit("skip"))
            .when(row["id"].isNotNull(), F.lit("upsert"))
            .otherwise(F.lit("skip")))
    step6 = step5.select(*cols, shape.alias("shape"), kind.alias("kind"),
                         F.when(env, F.col("_msg")["op"]).alias("op"), "_row", "_before_id", "_wrapped",
                         F.when(env & (kind == "delete"), "before").when(env, "after").otherwise("").alias("_holder"),
                         (is_object & F.col("_has_row")).alias("_carries"))
    k = F.col("kind")
    up = k == F.lit("upsert")
    # Where the id stands depends on the shape of the message.
    row_id = F.when(up, F.col("_row.id")).when(k == F.lit("delete"), F.col("_before_id"))
    id_ = F.lit(None).cast("string")
    for wrapped_in in ((), ("payload",)):
        for holder in ((), ("after",), ("before",)):
            here = (F.col("_wrapped") == bool(wrapped_in)) & (F.col("_holder") == "".join(holder))
            id_ = F.when(here, as_written(row_id, v, *wrapped_in, *holder, "id")).otherwise(id_)
    return step6.select(
        *cols, "shape", "kind", "op", id_.alias("id"),
        F.when(up, F.col("_row.address")).alias("address"),
        F.when(up, F.col("_row.latitude")).alias("latitude"),
        F.when(up, F.col("_row.longitude")).alias("longitude"),
        (F.coalesce(F.col("_carries"), F.lit(False)) & (k == F.lit("skip"))).alias("null_id"))


def street_of(address: Column) -> Column:
    """The street of an address: the text after its first space (U+0020), or the
    whole address when it has none. Nothing is trimmed or case-folded; a null
    address has a null street and ``""`` is a street."""
    return address.substr(F.instr(address, " ") + F.lit(1), F.length(address) + F.lit(1))


def utc_day(record_ts: Column) -> Column:
    """The UTC date of a time in ms since 1970, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(record_ts / F.lit(86_400_000)).cast("int"))


def counter_delta(status: Column, previous: Column, counted: str) -> Column:
    """+1 when ``status`` is the counted status, -1 when ``previous`` is; exact,
    case-sensitive, and a null equals nothing."""
    return (status.eqNullSafe(F.lit(counted)).cast("int")
            - previous.eqNullSafe(F.lit(counted)).cast("int"))


def street_json(street: Column, available: Column, occupied: Column, outoforder: Column,
                updated: Column) -> Column:
    """The street lookup's JSON text; field order fixed, a null ``updated`` kept as null."""
    return F.to_json(F.struct(street.alias("street"), available.alias("available"),
                              occupied.alias("occupied"), outoforder.alias("outoforder"),
                              updated.alias("updated")),
                     {"ignoreNullFields": "false"})


def enriched_json(address: Column, id_: Column, latitude: Column, longitude: Column,
                  previous: Column, status: Column, timestamp: Column) -> Column:
    """The enriched-log message: fields in alphabetical order, nulls omitted.

    Numbers are in plain decimal form, also those near zero.
    """
    text = F.to_json(F.struct(address.alias("address"), id_.alias("id"),
                              latitude.alias("latitude"), longitude.alias("longitude"),
                              previous.alias("previousStatus"), status.alias("status"),
                              timestamp.alias("timestamp")),
                     {"ignoreNullFields": "true"})
    for name, number in (("latitude", latitude), ("longitude", longitude)):
        field = f'"{name}":'
        plain = F.rtrim(number.cast("decimal(38,30)").cast("string"), F.lit("0"))
        text = F.when(number.cast("string").contains("E") & plain.isNotNull(),
                      F.replace(text, F.concat(F.lit(field), number.cast("string")), F.concat(F.lit(field), plain))).otherwise(text)
    return text
