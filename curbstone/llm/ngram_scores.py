"""Language-model scores of documents by stupid backoff over runs of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, functions as F

from curbstone.llm.storage import saved

BACKOFF = 0.4
NO_ID = -(1 << 63)  # stands for a null id
FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd; joins the hashes of words to the key of a run
BLOCK_WORDS = 1 << 19  # documents are looked up in blocks of about so many words
LEAST_PART_BITS = 10  # the runs are counted in 2^10 parts or more
PART_RUNS = 1 << 22  # runs in one part, at most
SPARE_BITS = 16  # of a run's key, beyond those that number all runs


def packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed with all first bytes first."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()


def word_blocks(docs: DataFrame) -> DataFrame:
    """The words (A-Z lower-cased, split at ASCII white space) of whole documents, by the block.

    ``ids`` and ``sizes`` have a number per document, ``words`` is the compressed text of
    all of them, and ``n`` is how many words that is.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, words = [], [], []

        def block() -> pa.RecordBatch:
            columns = [packed(np.array(ids, np.int64)), packed(np.array(sizes, np.int64)), zstandard.compress(b" ".join(words), 6)]
            return pa.RecordBatch.from_arrays([pa.array([len(words)]), *(pa.array([c], pa.binary()) for c in columns)], names=["n", "ids", "sizes", "words"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = (text.as_py() or b"").lower().split()
                ids.append(doc_id)
                sizes.append(len(found))
                words += found
                if len(ids) + len(words) >= BLOCK_WORDS:
                    yield block()
                    ids, sizes, words = [], [], []
        if ids:
            yield block()

    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id")
    texts = docs.select(doc_id, F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(build, "n bigint, ids binary, sizes binary, words binary").withColumn("block", F.monotonically_increasing_id())


class Runs:
    """All runs of one to ``order`` words in a block's documents.

    ``keys`` has the runs of one word, then those of two and so on, each as a hash of
    ``key_bits`` bits; ``doc`` tells which document each is from. ``ends`` has, by
    length, the positions in the block of the runs' last words.
    """

    def __init__(self, block: dict, order: int, key_bits: int) -> None:
        self.ids, self.sizes = unpacked(block["ids"]), unpacked(block["sizes"])
        coded = pa.array(zstandard.decompress(block["words"]).split(), pa.binary()).dictionary_encode()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64)
        words = hashes[coded.indices.to_numpy()]
        doc = np.repeat(np.arange(len(self.ids)), self.sizes)
        before = np.arange(len(words)) - (np.cumsum(self.sizes) - self.sizes)[doc]
        keys = [words]
        for _ in range(1, order):
            keys.append(np.r_[np.uint64(0), keys[-1]][:-1] * FACTOR + words)
        self.ends = [np.flatnonzero(before >= i) for i in range(order)]
        self.keys = np.concatenate([k[e] for k, e in zip(keys, self.ends)]) >> np.uint64(64 - key_bits)
        self.doc = np.concatenate([doc[e] for e in self.ends])


def score_documents(docs: DataFrame, order: int = 3) -> DataFrame:
    """How well the rest of the corpus predicts each document, word by word.

    Reads ``doc_id`` and ``text``. A word scores its share among the words that
    follow the ``order - 1`` words before it anywhere else in ``docs``. If that run
    occurs nowhere else, it scores 0.4 times what it does after one word less, and
    at last 0.4 times its share of all words, those of the document included.
    Every word counts, however rare.

    Returns one row per distinct ``doc_id``: ``pairs`` (bigint), how many word pairs
    it has, and ``score`` (double), the mean base-2 logarithm over them, at most
    zero and higher for more usual texts. Texts of fewer than two words have
    no pairs and a null score. Rows that share an id, or have none, are each scored
    against all other rows, and their words' mean is returned.

    Words and runs are counted in parts by their hash. Each block of documents
    sends a part its distinct ones once and gets their counts back, so that even a
    run that all documents hold is no more than one entry per block. Hashes grow with
    the corpus: at any size, fewer than one run in 65,000 shares its count with another.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    blocks = saved(word_blocks(docs), "word-blocks")
    total = blocks.agg(F.sum("n")).first()[0] or 0
    part_bits = max(LEAST_PART_BITS, (total * order // PART_RUNS).bit_length())
    key_bits = min(64, (total * order).bit_length() + SPARE_BITS)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            keys, n = np.unique(Runs(block, order, key_bits).keys, return_counts=True)
            if not len(keys):
                continue
            part = (keys >> np.uint64(key_bits - part_bits)).astype(np.int64)
            edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True])
            asked = [packed(np.concatenate([np.diff(keys[a:b], prepend=np.uint64(0)).view(np.int64), n[a:b]])) for a, b in zip(edges, edges[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(part[edges[:-1]]), pa.array(np.full(len(asked), block["block"])), pa.array(asked, pa.binary())], names=["part", "block", "runs"])

    def count(asked: pa.Table) -> pa.Table:
        parts = [unpacked(x).reshape(2, -1) for x in asked.column("runs").to_pylist()]
        _, place = np.unique(np.concatenate([np.cumsum(keys) for keys, _ in parts]), return_inverse=True)
        seen = np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)
        found = np.split(seen[place], np.cumsum([p.shape[1] for p in parts])[:-1])
        return pa.table({"block": asked.column("block"), "part": asked.column("part"), "seen": pa.array([packed(x) for x in found], pa.binary())})

    def score(answers: pa.Table, block: pa.Table) -> pa.Table:
        runs = Runs(block.to_pylist()[0], order, key_bits)
        answered = sorted(zip(answers.column("part").to_pylist(), answers.column("seen").to_pylist()))
        _, place = np.unique(runs.keys, return_inverse=True)
        seen = np.concatenate([np.empty(0, np.int64), *(unpacked(x) for _, x in answered)])[place]
        repeated = np.flatnonzero(seen > 1)
        _, own, times = np.unique(place[repeated] * len(runs.ids) + runs.doc[repeated], return_inverse=True, return_counts=True)
        elsewhere = np.zeros(len(seen), np.int64)
        elsewhere[repeated] = seen[repeated] - times[own]
        edges = np.cumsum([len(e) for e in runs.ends])
        value = np.log2(seen[:edges[0]]) - np.log2(max(total, 1))
        before = elsewhere[:edges[0]]  # by position, the run that ends there
        for ends, a, b in zip(runs.ends[1:], edges, edges[1:]):
            others = elsewhere[a:b]
            share = np.log2(np.maximum(others, 1)) - np.log2(np.maximum(before[ends - 1], 1))
            value[ends] = np.where(others > 0, share, np.log2(BACKOFF) + value[ends])
            before = np.zeros(len(value), np.int64)
            before[ends] = others
        scored = runs.ends[1]
        sums = np.bincount(runs.doc[:edges[0]][scored], value[scored], len(runs.ids)).astype(float)
        return pa.table({"doc_id": runs.ids, "pairs": np.maximum(runs.sizes - 1, 0), "score": sums})

    asked = blocks.mapInArrow(ask, "part bigint, block bigint, runs binary")
    answers = asked.groupBy("part").applyInArrow(count, "block bigint, part bigint, seen binary")
    scored = answers.groupBy("block").cogroup(blocks.groupBy("block")).applyInArrow(score, "doc_id bigint, pairs bigint, score double")
    sums = scored.groupBy("doc_id").agg(F.sum("pairs").alias("pairs"), F.sum("score").alias("score"))
    return sums.select(F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "pairs", F.when(F.col("pairs") > 0, F.col("score") / F.col("pairs")).alias("score"))
