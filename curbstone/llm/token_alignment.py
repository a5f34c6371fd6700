"""Where the tokens of two tokenizers line up, and which ids they pair.

Both encode the same bytes. Places where tokens of both end cut a text into groups;
two tokens are linked if their bytes overlap. A long text is cut into byte ranges
that are encoded and aligned by different tasks. Each range becomes a fragment: an
open stretch up to its first shared end, the closed groups after it, and an open
stretch after its last. Neighbouring fragments join into one, in any grouping, so
a tree of tasks puts long texts together.
"""

from __future__ import annotations

import json
import pickle
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, functions as F

from curbstone.llm.storage import saved

# How byte-level vocabularies of this kind split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A place where neither tokenizer joins what stands on its two sides.
CUT = re.compile(rb"(?<=[!-~])(?= [A-Za-z])")
RANGE_BYTES = 1 << 16
FAN_IN = 16
OUT_BYTES = 1 << 22


def byte_tokens(tokenizer: str) -> dict[bytes, int]:
    """The ids of a byte-level vocabulary (JSON text) by their bytes, special tokens left out.

    Printable Latin-1 characters stand for their own bytes, and the characters from
    U+0100 on for the other bytes in order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    byte_of = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}
    spec = json.loads(tokenizer)
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece of a sentencepiece model stands for."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


class Stretch(NamedTuple):
    """Neighbouring tokens of both tokenizers, with the byte of the text each ends at."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def between(self, low: int, high: int) -> Stretch:
        """The tokens that end after ``low``, up to ``high``."""
        a, b = (slice(*np.searchsorted(ends, [low, high], "right")) for ends in (self.a_ends, self.b_ends))
        return Stretch(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])

    def __add__(self, after: Stretch) -> Stretch:
        return Stretch(*map(np.concatenate, zip(self, after)))


class Aligned(NamedTuple):
    """Whole groups: their text, how many tokens and groups there are, and the two ids of every link."""

    groups: bytes
    counts: np.ndarray
    linked: np.ndarray

    def __add__(self, after: Aligned) -> Aligned:
        return Aligned(b";".join(filter(None, (self.groups, after.groups))), self.counts + after.counts, np.concatenate([self.linked, after.linked], axis=1))


NOTHING = Stretch(*[np.zeros(0, np.int64)] * 4)
NO_GROUPS = Aligned(b"", np.zeros(3, np.int64), np.zeros((2, 0), np.int64))


class Fragment(NamedTuple):
    """A byte range of a text. ``head`` is None if no two tokens end together in it; all are in ``tail`` then."""

    head: Stretch | None
    closed: Aligned
    tail: Stretch


class TokenizerPair:
    """Two tokenizers that encode the same bytes; workers build them once."""

    def __init__(self, byte_level: str, pieces: bytes):
        self.files = byte_level, pieces
        self.ids = byte_tokens(byte_level)
        self.first = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=self.ids, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.first_bytes = [b""] * (max(self.ids.values()) + 1)
        for token, i in self.ids.items():
            self.first_bytes[i] = token
        self.second_bytes = piece_bytes(self.second)
        self.lengths = [np.array([len(t) for t in table]) for table in (self.first_bytes, self.second_bytes)]
        numbers = range(max(len(self.first_bytes), len(self.second_bytes)))
        self.written = {mark: np.array([f"{i}{mark}".encode() for i in numbers], object) for mark in ",|;"}

    def __reduce__(self):
        return TokenizerPair, self.files

    def encode(self, data: bytes) -> Stretch | None:
        """The tokens of UTF-8 text that starts with a space; None if they don't spell it."""
        try:
            text = data.decode()
        except UnicodeDecodeError:
            return None
        a, b = self.first.encode_ordinary(text), self.second.encode(text[1:])  # the second adds the space
        if b"".join(map(self.first_bytes.__getitem__, a)) != data or b"".join(map(self.second_bytes.__getitem__, b)) != data:
            return None
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        return Stretch(a, self.lengths[0][a].cumsum(), b, self.lengths[1][b].cumsum())

    def align(self, tokens: Stretch) -> Aligned:
        """The groups of a stretch that begins and ends where tokens of both do."""
        a, a_ends, b, b_ends = tokens
        if not len(a):
            return NO_GROUPS
        over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)  # who holds each token's last byte
        ends_a, ends_b = b_ends[over_a] == a_ends, a_ends[over_b] == b_ends  # tokens that end a group
        first = self.written[","][a]
        second = self.written[","][b]
        first[ends_a], second[ends_b] = self.written["|"][a[ends_a]], self.written[";"][b[ends_b]]
        # A token comes after those of its own side, and after the other side's earlier groups.
        text = np.empty(len(a) + len(b), object)
        upto_a, upto_b = np.flatnonzero(ends_a) + 1, np.concatenate([[0], np.flatnonzero(ends_b) + 1])
        text[np.arange(len(a)) + upto_b[ends_a.cumsum() - ends_a]] = first
        text[np.arange(len(b)) + upto_a[ends_b.cumsum() - ends_b]] = second
        inner = ~ends_b  # a shared end makes one link, any other end one as well
        linked = np.stack([np.concatenate([a, a[over_b[inner]]]), np.concatenate([b[over_a], b[inner]])])
        return Aligned(b"".join(text.tolist())[:-1], np.array([len(a), len(b), len(upto_a)]), linked)

    def fragment(self, window: bytes, start: int, low: int, high: int) -> Fragment | None:
        """The fragment of the bytes from ``low`` to ``high``, read from a window that starts at ``start``."""
        tokens = self.encode(window)
        if tokens is None:
            return None
        tokens = tokens._replace(a_ends=tokens.a_ends + start, b_ends=tokens.b_ends + start).between(low, high)
        shared = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
        if not len(shared):
            return Fragment(None, NO_GROUPS, tokens)
        first, last = shared[0], shared[-1]
        return Fragment(tokens.between(low, first), self.align(tokens.between(first, last)), tokens.between(last, high))

    def join(self, left: Fragment | None, right: Fragment | None) -> Fragment | None:
        """One fragment for two neighbouring ranges. None, a range that can't be spelled, stays None."""
        if left is None or right is None:
            return None
        if right.head is None:
            return left._replace(tail=left.tail + right.tail)
        middle = left.tail + right.head
        if left.head is None:
            return right._replace(head=middle)
        return Fragment(left.head, left.closed + self.align(middle) + right.closed, right.tail)

    def finish(self, whole: Fragment | None) -> Aligned:
        """The groups of a fragment that covers a whole text."""
        return NO_GROUPS if whole is None else self.align(whole.head) + whole.closed


def byte_ranges(data: bytes, size: int) -> list[tuple[int, int, int, int]]:
    """Ranges of about ``size`` bytes that cover ``data``, each with a window around it to encode.

    A window begins and ends at a ``CUT``, so its tokens are those of the whole text. A
    stretch without one that goes on for over ``size`` bytes stays in one range.
    """
    cuts = np.array([0, *(m.start() for m in CUT.finditer(data)), len(data)])
    ranges, low = [], 0
    while low < len(data):
        high = min(low + size, len(data))
        stop = int(cuts[np.searchsorted(cuts, high)])
        if stop - high > size:
            high = stop
        ranges.append((low, high, int(cuts[np.searchsorted(cuts, low, "right") - 1]), stop))
        low = high
    return ranges


def align_documents(docs: DataFrame, byte_level_path: str, pieces_path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Align the tokens of two tokenizers in every whole text of ``docs`` (``doc_id``, ``text``).

    ``byte_level_path`` names a byte-level BPE vocabulary in JSON, ``pieces_path`` a
    sentencepiece model. Both encode the text after a space, special tokens as plain text.

    Returns one row per row of ``docs``: ``doc_id``; the numbers of tokens ``n_a`` and ``n_b``
    and of groups ``n_groups``; ``groups``, their ids as ``a1,a2|b1;a3|b2,b3``; and the
    distinct linked ids ``a_ids`` and ``b_ids`` with the number of their ``links``. Null and
    empty texts have no tokens, nor have texts that the tokens of either don't spell.

    Texts over ``range_bytes`` are cut into such ranges, which are spread over tasks.
    """
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast(TokenizerPair(a.read(), b.read()))
    doc_id = docs.select("doc_id").schema[0].dataType.simpleString()
    columns = f"doc_id {doc_id}, n_a bigint, n_b bigint, n_groups bigint, groups string, a_ids array<int>, b_ids array<int>, links array<int>"
    types = pa.schema([("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()), *[(c, pa.list_(pa.int32())) for c in ("a_ids", "b_ids", "links")]])

    def batch_of(ids: pa.Array, found: list[Aligned]) -> pa.RecordBatch:
        rows = []
        for groups, counts, linked in found:
            pairs, links = np.unique(linked[0] << 32 | linked[1], return_counts=True)
            rows.append((*counts.tolist(), groups, pairs >> 32, pairs & 0xFFFFFFFF, links))
        values = [pa.array(column, pa.binary()).cast(pa.string()) if field.name == "groups" else pa.array(column, field.type) for column, field in zip(zip(*rows), types)]
        return pa.RecordBatch.from_arrays([ids, *values], names=["doc_id", *types.names])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = shared.value
        for batch in batches:
            found, size, start = [], 0, 0
            for i, text in enumerate(batch.column("text"), 1):
                tokens = pair.encode(b" " + text.as_py()) if text.as_py() else None
                found.append(NO_GROUPS if tokens is None else pair.align(tokens))
                size += len(found[-1].groups)
                if size > OUT_BYTES or i == batch.num_rows:
                    yield batch_of(batch.column("doc_id").slice(start, i - start), found)
                    found, size, start = [], 0, i

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row, data = batch.column("row")[i].as_py(), b" " + batch.column("text")[i].as_py()
                ranges = byte_ranges(data, range_bytes)
                for at in range(0, len(ranges), 64):
                    some = ranges[at:at + 64]
                    yield pa.RecordBatch.from_arrays([
                        batch.column("doc_id").take(pa.array([i] * len(some))), pa.array([row] * len(some), pa.int64()), pa.array(range(at, at + len(some)), pa.int64()),
                        pa.array([data[start:stop] for _, _, start, stop in some], pa.binary()), *[pa.array([r[c] for r in some], pa.int64()) for c in range(3)],
                    ], names=["doc_id", "row", "part", "window", "low", "high", "start"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                window, start, low, high = (batch.column(c)[i].as_py() for c in ("window", "start", "low", "high"))
                fragment = pickle.dumps(shared.value.fragment(window, start, low, high))
                yield pa.RecordBatch.from_arrays([*[batch.column(c).slice(i, 1) for c in ("doc_id", "row", "part")], pa.array([fragment], pa.binary())], names=["doc_id", "row", "part", "fragment"])

    def join(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("part")
        first, *others = (pickle.loads(f.as_py()) for f in rows.column("fragment"))
        for fragment in others:
            first = shared.value.join(first, fragment)
        return rows.slice(0, 1).set_column(rows.schema.get_field_index("fragment"), "fragment", pa.array([pickle.dumps(first)], pa.binary()))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield batch_of(batch.column("doc_id").slice(i, 1), [shared.value.finish(pickle.loads(batch.column("fragment")[i].as_py()))])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    is_long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    kind = f"doc_id {doc_id}, row bigint, part bigint"
    long_texts = texts.where(is_long).withColumn("row", F.monotonically_increasing_id())
    ranges = saved(long_texts.mapInArrow(cut, f"{kind}, window binary, low bigint, high bigint, start bigint"), "byte-ranges")
    fragments = ranges.repartition("row", "part").mapInArrow(encode, f"{kind}, fragment binary")
    parts = ranges.agg(F.max("part")).first()[0] or 0
    while parts:
        fragments = fragments.withColumn("_block", F.expr(f"part div {FAN_IN}")).groupBy("row", "_block").applyInArrow(
            lambda rows: join(rows.drop_columns("_block")), f"{kind}, fragment binary").withColumn("part", F.expr(f"part div {FAN_IN}"))
        parts //= FAN_IN
    return texts.where(~is_long).mapInArrow(whole, columns).unionByName(fragments.mapInArrow(finish, columns))


def count_links(aligned: DataFrame, frequent: int = 1 << 20) -> DataFrame:
    """How usual the links of each document are in the whole corpus.

    ``aligned`` is the result of ``align_documents``, maybe with other columns. Returns its
    columns without the linked ids, and ``n_links``; ``count_sum``, over the links, how many
    links of all documents pair the same two ids; and ``n_best``, the links whose ids
    are paired as often as any with that second id.

    The counts of the most frequent pairs, at most ``frequent``, are sent to all tasks.
    Links of other pairs are joined with the table of counts.
    """
    rows = saved(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")  # written once, the numbers stay
    zipped = F.inline(F.arrays_zip(F.col("a_ids").alias("a"), F.col("b_ids").alias("b"), F.col("links").alias("n")))
    counts = rows.select(zipped).groupBy("a", "b").agg(F.sum("n").alias("total"))
    best = counts.groupBy("b").agg(F.max("total").alias("most"))
    counts = saved(counts.join(best, "b").select("a", "b", "total", (F.col("total") == F.col("most")).alias("best")), "pair-counts")

    # The lowest level of counts from which on at most ``frequent`` pairs are left.
    level = F.floor(F.log2("total") * 8)
    sizes, lowest, sent = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True), 1 << 10, 0
    for at, pairs in sizes:
        if sent + pairs > frequent:
            break
        lowest, sent = at, sent + pairs
    table = counts.where(level >= lowest).select((F.shiftleft(F.col("a").cast("bigint"), 32) + F.col("b")).alias("pair"), "total", "best").toPandas().sort_values("pair")
    shared = rows.sparkSession.sparkContext.broadcast([table[c].to_numpy() for c in table])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, totals, best = shared.value
        for batch in batches:
            sums, rest = [], []
            for a, b, n in zip(*(batch.column(c) for c in ("a_ids", "b_ids", "links"))):
                a, b, n = (np.asarray(x.values, np.int64) for x in (a, b, n))
                wanted = a << 32 | b
                at = np.minimum(np.searchsorted(pairs, wanted), max(len(pairs) - 1, 0))
                known = pairs[at] == wanted if len(pairs) else np.zeros(len(wanted), bool)
                at = at[known]
                sums.append((int(n.sum()), int((n[known] * totals[at]).sum()) if len(at) else 0, int(n[known][best[at].astype(bool)].sum()) if len(at) else 0))
                rest.append((a[~known], b[~known], n[~known]))
            values = [*[pa.array(c, pa.int64()) for c in zip(*sums)], *[pa.array(c, pa.list_(pa.int32())) for c in zip(*rest)]]
            if sums:
                yield pa.RecordBatch.from_arrays([batch.column("_row"), *values], names=["_row", "n_links", "count_sum", "n_best", "a_ids", "b_ids", "links"])

    found = saved(rows.select("_row", "a_ids", "b_ids", "links").mapInArrow(look_up, "_row bigint, n_links bigint, count_sum bigint, n_best bigint, a_ids array<int>, b_ids array<int>, links array<int>"), "links-found")
    rare = found.select("_row", zipped).join(counts, ["a", "b"]).select("_row", F.lit(0).cast("bigint").alias("n_links"), (F.col("n") * F.col("total")).alias("count_sum"), F.when(F.col("best"), F.col("n")).otherwise(0).cast("bigint").alias("n_best"))
    sums = found.select(rare.columns).unionByName(rare).groupBy("_row").agg(*[F.sum(c).alias(c) for c in rare.columns[1:]])
    return rows.drop("a_ids", "b_ids", "links").join(sums, "_row").drop("_row")
