"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles; documents whose fingerprints differ in a few bits are near copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from curbstone.llm.components import connected_components
from curbstone.llm.names import give_back, set_aside
from curbstone.llm.storage import saved

BITS = 64
SEED = 42


def text_fingerprint(text: bytes | None, words: int) -> int:
    """The 64-bit SimHash of one UTF-8 text, as a signed number."""
    tokens = (text or b"").lower().split()  # ASCII letters and white space only
    if not tokens:
        return 0
    runs = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, words: int = 4) -> Column:
    """SimHash of a text column: a bigint, zero for null, empty and blank texts."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, words) for t in texts], dtype="int64")

    return of(text.cast("binary"))


def fingerprint_hex(value: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def link_with_tree(prints: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all of ``prints`` lying within ``radius`` bits of each other.

    Inserts the fingerprints into a BK-tree, whose children are keyed by their
    distance to the parent, and looks each one up first, following only edges
    whose distance can hold a match. Fingerprints that are connected already
    need no further link, so a subtree that lies wholly in the component of the
    one looked up is skipped: groups of copies cost neither all their pairs nor
    the time to compare them.
    """
    children: list[dict[int, int]] = []
    group: list[int] = []  # union-find parents
    whole: list[bool] = []  # all nodes below are in the node's own component
    links = []

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for new, value in enumerate(prints):
        children.append({})
        group.append(new)
        whole.append(True)
        if not new:
            continue
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            own, other = find(new), find(node)
            if own == other and whole[node]:
                continue
            distance = (value ^ prints[node]).bit_count()
            if distance <= radius and own != other:
                group[own] = other
                links.append((value, prints[node]))
            open_nodes += [c for d, c in children[node].items() if abs(d - distance) <= radius]
        node = 0
        while True:
            whole[node] = whole[node] and find(node) == find(new)
            distance = (value ^ prints[node]).bit_count()
            if distance not in children[node]:
                children[node][distance] = new
                break
            node = children[node][distance]
    return links


def shard_masks(radius: int, blocks: int) -> list[int]:
    """Bit masks of which at least one is equal in any two fingerprints within ``radius``.

    The bits are cut into ``blocks`` runs. Differing in ``radius`` bits touches
    that many runs at most, so the other ``blocks - radius`` agree.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    runs = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(x) for x in combinations(runs, blocks - radius)]


def link_fingerprints(prints: DataFrame, max_distance: int = 4, blocks: int = 6) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_distance`` bits.

    ``prints`` has one bigint column ``fingerprint`` without repeats. Each goes
    to one shard per mask of ``shard_masks``; every shard builds and searches its
    own BK-tree. A shard holds only fingerprints that agree in a third of their
    bits or more, a handful unless the texts are copies of each other; use more
    ``blocks`` for more than a few billion documents.
    """
    if not max_distance < blocks <= BITS:
        raise ValueError("blocks must be greater than max_distance")
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in shard_masks(max_distance, blocks)]
    value = F.col("fingerprint")
    shards = prints.select(value, F.posexplode(F.array(*(value.bitwiseAND(F.lit(m)) for m in masks))).alias("mask", "bits"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = np.empty((0, 3), np.int64)
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("mask", "bits", "fingerprint")], 1)
            rows = np.concatenate([carry, rows])
            starts = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(1)]) if len(rows) else np.empty(0, int)
            carry = rows[starts[-1]:] if len(starts) else rows
            yield from found(rows, starts)
        yield from found(carry, np.array([0, len(carry)]))

    def found(rows: np.ndarray, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        many = np.flatnonzero(np.diff(starts) > 1)
        links = [x for i in many for x in link_with_tree([v % (1 << BITS) for v in rows[starts[i]:starts[i + 1], 2].tolist()], max_distance)]
        ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return shards.repartition("mask", "bits").sortWithinPartitions("mask", "bits", "fingerprint").mapInArrow(link, "a bigint, b bigint")


def fingerprint_components(rows: DataFrame, max_distance: int = 4, blocks: int = 6) -> DataFrame:
    """The component of each distinct ``fingerprint`` of ``rows``.

    ``rows`` has ``doc_id`` and ``fingerprint``. Returns ``fingerprint``, ``root``
    (a fingerprint that names the component) and ``component_id``, the smallest
    ``doc_id`` in it, null if none of its documents has an id.
    """
    firsts = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(link_fingerprints(firsts.select("fingerprint"), max_distance, blocks))
    rooted = firsts.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "root", "component_id")


def near_duplicate_groups(docs: DataFrame, words: int = 4, max_distance: int = 4, blocks: int = 6) -> DataFrame:
    """Each document's fingerprint and the group of near copies it belongs to.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the
    smallest id among all documents connected through links of at most
    ``max_distance`` differing bits, the document itself included. Texts shorter
    than a shingle are hashed whole; null, empty and blank texts share the
    fingerprint zero and are linked like any others. Rows without an id belong
    to a group but never name it.
    """
    rows = saved(docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint")), "prints")
    return rows.join(fingerprint_components(rows, max_distance, blocks), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, max_distance: int = 4, blocks: int = 6) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id.

    Returns the columns of ``docs``. Of repeated rows one stays; a group without
    any id keeps one of its rows.
    """
    row, print_ = "_row", "_fingerprint"
    docs = set_aside(docs)
    rows = saved(docs.withColumns({print_: fingerprint(F.col("text"), words), row: F.monotonically_increasing_id()}), "prints")
    slim = rows.select("doc_id", F.col(print_).alias("fingerprint"), row)
    groups = slim.join(fingerprint_components(slim, max_distance, blocks), "fingerprint")
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first"))
    kept = rows.join(first.select(F.col(f"first.{row}").alias(row)), row, "left_semi")
    return give_back(kept.drop(row, print_))
