"""Searching a table of vectors in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

Search = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str, zero_allowed: bool) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be compared.

    Leaves out null ids and vectors that are null, empty, of another length than
    most, or hold null or non-finite components; all-zero ones too unless
    ``zero_allowed``. An id names one vector: of rows that share an id, the one
    with the smallest vector counts.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = rows.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).alias("vector")).where("id IS NOT NULL").where((F.size(vector) > 0) & finite)
    if not zero_allowed:
        good = good.where(F.exists(vector, lambda x: x != 0))
    usual = good.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size(vector) == (usual["n"] if usual else 0)).groupBy("id").agg(F.min("vector").alias("vector"))


def matrix(vectors: pa.Array) -> np.ndarray:
    """A list column without nulls as a matrix of doubles."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def search_in_blocks(rows: DataFrame, queries: DataFrame, index: Callable[[np.ndarray, np.ndarray], Search], score_type: str) -> DataFrame:
    """Compare the queries of each block with the block's rows.

    Both tables have ``block``, ``id`` and ``vector``. A task builds the index of a
    block from its rows, then passes it one batch of queries after another, so it
    holds one block and one batch at a time. The search returns arrays of query
    ids, row ids and scores. Gives ``query_id``, ``vec_id`` and ``score``.
    """
    schema = f"query_id bigint, vec_id bigint, score {score_type}"
    kind = pa.float64() if score_type == "double" else pa.int64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, parts, search = None, [], None
        for batch in batches:
            blocks, asks = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("block", "asks"))
            cuts = np.flatnonzero(np.diff(blocks) | np.diff(asks)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                if start == end:
                    continue
                ids, vectors = batch.column("id").to_numpy()[start:end], matrix(batch.column("vector").slice(start, end - start))
                if blocks[start] != block:
                    block, parts, search = blocks[start], [], None
                if not asks[start]:
                    parts.append((ids, vectors))
                elif parts:
                    search = search or index(*(np.concatenate(x) for x in zip(*parts)))
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(search(ids, vectors), (pa.int64(), pa.int64(), kind))], names=["query_id", "vec_id", "score"])

    both = rows.select("block", F.lit(0).alias("asks"), "id", "vector").unionByName(queries.select("block", F.lit(1).alias("asks"), "id", "vector"))
    return both.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(run, schema)


def best_of_blocks(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores of each query over all blocks, ranked from 1; ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def block_of(id_: Column, blocks: Column | int) -> Column:
    return F.pmod(F.xxhash64(id_), F.lit(blocks) if isinstance(blocks, int) else blocks)
