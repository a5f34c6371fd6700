"""Removal of lines that many documents share, found with two Bloom filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from curbstone.llm.names import give_back, set_aside
from curbstone.llm.storage import saved

PROBES = 3
SEGMENTS = 64
SALTS = 32


def line_keys(text: bytes | None) -> list[bytes]:
    """What lines are compared by: ends stripped of ASCII white space, A-Z lower-cased."""
    return [line.strip().lower() for line in (text or b"").split(b"\n")]


def candidate_keys(text: bytes | None, min_chars: int) -> set[bytes]:
    """The distinct keys of a text that have at least ``min_chars`` code points."""
    return {k for k in line_keys(text) if len(k) >= min_chars and len(k.decode("utf-8", "replace")) >= min_chars}


def bit_positions(keys: list[bytes], filter_bits: int) -> np.ndarray:
    """The bits of a Bloom filter that each key sets: one row of ``PROBES`` per key."""
    hashes = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return (hashes[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) % np.uint64(filter_bits)


def bits_set(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which keys' bits are all set; ``bits`` holds eight per byte, ``at`` one row per key."""
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).all(1)


def set_bits(bits: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))


def lines_seen_twice(docs: DataFrame, min_chars: int, filter_bits: int) -> np.ndarray:
    """A Bloom filter (eight bits per byte) of the line keys that two documents or more hold.

    Every task fills two filters, for keys seen once and for keys seen again.
    Two tasks' filters merge by OR, except that what both have seen once has been
    seen twice. The merged filter has no false negatives, and its size is fixed.
    """
    width = filter_bits // 8 // SEGMENTS

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(filter_bits // 8, np.uint8), np.zeros(filter_bits // 8, np.uint8)
        for batch in batches:
            for text in batch.column(0):
                keys = candidate_keys(text.as_py(), min_chars)
                if keys:
                    at = bit_positions(list(keys), filter_bits)
                    set_bits(twice, at[bits_set(once, at)])
                    set_bits(once, at)
        if once.any():
            for i in range(SEGMENTS):
                part = slice(i * width, (i + 1) * width)
                yield segment(i, once[part], twice[part])

    def segment(i: int, once: np.ndarray, twice: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"segment": pa.array([i], pa.int32()), "once": [once.tobytes()], "twice": [twice.tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = (np.frombuffer(row[c], np.uint8) for c in ("once", "twice"))
                a, b = merged.get(row["segment"], (np.zeros_like(once), np.zeros_like(once)))
                merged[row["segment"]] = a | once, b | twice | (a & once)
        for i, (once, twice) in merged.items():
            yield segment(i, once, twice)

    kind = "segment int, once binary, twice binary"
    parts = docs.select(F.col("text").cast("binary")).mapInArrow(fill, kind).repartition(SEGMENTS // 4, "segment").mapInArrow(merge, kind)
    bits = np.zeros(filter_bits // 8, np.uint8)
    for row in parts.select("segment", "twice").collect():  # filter_bits / 8 bytes in all
        bits[row["segment"] * width:(row["segment"] + 1) * width] = np.frombuffer(row["twice"], np.uint8)
    return bits


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, filter_bits: int = 1 << 26) -> DataFrame:
    """Remove every line that at least ``min_docs`` documents hold, from all of them.

    Texts are split at newlines. Lines are equal if they are so without white
    space at their ends and with A-Z in lower case; keys shorter than
    ``min_chars`` code points always stay. Each row counts as a document, and a
    line repeated within one counts once.

    Returns the columns of ``docs`` with the other lines joined again in ``text``,
    and ``n_lines`` and ``n_dropped`` (bigint); columns of these names are
    replaced. A null or empty text is one empty line, and a document that loses
    all its lines stays, with an empty text.

    Only lines that a Bloom filter suspects to repeat are shuffled, to be counted
    exactly. ``filter_bits`` (a power of two) is best ten times the number of
    distinct lines; a fuller filter sends more lines to be counted, and the
    result is the same.
    """
    seen_twice = docs.sparkSession.sparkContext.broadcast(lines_seen_twice(docs, min_chars, filter_bits))

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeats = seen_twice.value
        for batch in batches:
            ids, found = [], []
            for text_id, text in zip(batch.column("text_id").to_pylist(), batch.column("text")):
                keys = list(candidate_keys(text.as_py(), min_chars))
                if keys:
                    hits = np.flatnonzero(bits_set(repeats, bit_positions(keys, filter_bits)))
                    ids += [text_id] * len(hits)
                    found += [keys[i] for i in hits]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(found, pa.binary())], names=["text_id", "key"])

    # Equal texts lose the same lines, so a text's digest says what to drop from it.
    text_id = F.md5(F.coalesce("text", F.lit("")))
    texts = docs.select(text_id.alias("text_id"), F.col("text").cast("binary").alias("text"))
    suspects = saved(texts.mapInArrow(suspect, "text_id string, key binary"), "suspected-lines")
    repeated = suspects.groupBy("key").count().where(F.col("count") >= min_docs).select("key")
    # A line may be in a third of all texts: its rows are dealt to many tasks.
    salted = suspects.withColumn("salt", F.pmod(F.xxhash64("text_id"), F.lit(SALTS)))
    drops = salted.join(repeated.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(SALTS - 1).cast("bigint")))), ["key", "salt"]).groupBy("text_id").agg(F.collect_set("key").alias("_drop"))

    @F.pandas_udf("text string, n_lines bigint, n_dropped bigint")
    def clean(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, drops):
            lines = (text or b"").split(b"\n")
            gone = set() if drop is None else {bytes(k) for k in drop}
            kept = [line for line, key in zip(lines, line_keys(text)) if key not in gone] if gone else lines
            rows.append((b"\n".join(kept).decode("utf-8", "replace"), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    docs = set_aside(docs, replaced=("n_lines", "n_dropped"))
    joined = docs.withColumn("_text_id", text_id).join(drops.withColumnRenamed("text_id", "_text_id"), "_text_id", "left")
    cleaned = joined.withColumn("_clean", clean(F.col("text").cast("binary"), "_drop"))
    result = cleaned.withColumns({c: F.col(f"_clean.{c}") for c in ("text", "n_lines", "n_dropped")})
    return give_back(result.drop("_text_id", "_drop", "_clean"))
