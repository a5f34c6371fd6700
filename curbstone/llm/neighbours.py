"""Approximate nearest neighbours by cosine: an inverted file with adaptive scans."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from curbstone.llm.search_blocks import best_of_blocks, block_of, matrix, search_in_blocks, usable_vectors
from curbstone.llm.storage import saved

COLUMNS = 16  # dimensions added between two tests


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares within range
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def list_centres(sample: np.ndarray, lists: int, seed: int, rounds: int = 10) -> np.ndarray:
    """Unit centres of ``lists`` groups of directions, by k-means on a sample."""
    random = np.random.default_rng(seed)
    centres = sample[random.permutation(len(sample))[:lists]]
    for _ in range(rounds if len(sample) else 0):
        nearest = (sample @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        full = np.linalg.norm(sums, axis=1) > 1e-9
        centres = np.where(full[:, None], sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9), centres)
    return centres


def adaptive_scan(k: int, rotation: np.ndarray, certainty: float):
    """An index for ``search_in_blocks`` that scans rotated vectors a few columns at a time.

    After a random rotation, the distance over the first columns estimates the whole
    one. A candidate is abandoned as soon as the estimate exceeds the k-th best
    distance by more than chance explains: by ``certainty`` standard errors. Those
    left at the end are compared by their exact cosines.
    """
    def index(ids: np.ndarray, vectors: np.ndarray):
        own = unit(vectors)
        rotated = own @ rotation
        dims = rotated.shape[1]
        blocks = [(end := min(start + COLUMNS, dims), np.ascontiguousarray(rotated[:, start:end])) for start in range(0, dims, COLUMNS)]

        def search(query_ids: np.ndarray, queries: np.ndarray):
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for query_id, query, turned in zip(query_ids, unit(queries), unit(queries) @ rotation):
                others = np.flatnonzero(ids != query_id)
                first = others[:4 * k]
                distances = ((rotated[first] - turned) ** 2).sum(1)
                worst = np.partition(distances, k - 1)[k - 1] if len(first) >= k else np.inf
                partial = np.zeros(len(others))
                for end, columns in blocks:
                    partial += ((columns[others] - turned[end - columns.shape[1]:end]) ** 2).sum(1)
                    allowed = worst * end / dims * (1 + certainty / end**0.5) ** 2 if end < dims else worst + 1e-9
                    stay = partial <= allowed
                    others, partial = others[stay], partial[stay]
                scores = (own[others] * query).sum(1)
                best = np.lexsort((ids[others], -scores))[:k]
                out.append((np.full(len(best), query_id), ids[others[best]], scores[best]))
            return tuple(np.concatenate(x) for x in zip(*out))

        return search

    return index


def nearest_neighbours(rows: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding", lists: int = 32,
                       probes: int = 24, sample_rows: int = 10_000, block_rows: int = 4096, certainty: float = 2.1, seed: int = 0) -> DataFrame:
    """The ``k`` nearest rows found for every query row, by cosine.

    ``is_query`` is a condition on ``id``. Every usable vector is in one of ``lists``
    lists, by its nearest centre; a query scans the ``probes`` lists whose centres
    are nearest to it. More probes find more of the true neighbours: without any
    structure in the data, three quarters of the lists are needed for nine in ten.

    The centres are fitted on about ``sample_rows`` vectors chosen by a hash of their
    ids. Lists are searched in blocks of about ``block_rows``, so a list may hold any
    share of the rows.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine in
    double precision; ties go to the smaller id. A row is never its own neighbour.
    See ``usable_vectors`` for rows that take no part; an empty table gives no rows.
    """
    vectors = saved(usable_vectors(rows, id_column, vector_column, zero_allowed=False), "vectors")
    total = vectors.count()
    share = min(1.0, sample_rows / max(total, 1))
    picked = vectors.where(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 20)) < share * (1 << 20)).orderBy("id").toArrow()
    if not len(picked):
        picked = vectors.limit(1).toArrow()
    sample = unit(matrix(picked["vector"].combine_chunks())) if len(picked) else np.zeros((0, 1))
    centres = list_centres(sample, lists, seed)
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(sample.shape[1],) * 2))[0]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                order = np.argsort(-(unit(matrix(batch.column("vector"))) @ centres.T), axis=1, kind="stable")[:, :probes]
                near = pa.ListArray.from_arrays(np.arange(len(batch) + 1) * order.shape[1], order.astype(np.int32).ravel())
                yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("vector"), near], names=["id", "vector", "near"])

    kind = dict(vectors.dtypes)["vector"]
    listed = saved(vectors.mapInArrow(assign, f"id bigint, vector {kind}, near array<int>"), "lists")
    sizes = listed.groupBy(F.get("near", F.lit(0)).alias("list")).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    data = listed.withColumn("list", F.get("near", F.lit(0))).join(F.broadcast(sizes), "list").withColumn("part", block_of(F.col("id"), F.col("blocks")))
    asked = listed.where(is_query).withColumn("list", F.explode("near")).join(F.broadcast(sizes), "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    number = F.col("part") * lists + F.col("list")
    found = search_in_blocks(data.withColumn("block", number), asked.withColumn("block", number), adaptive_scan(k, rotation, certainty), "double")
    return best_of_blocks(found, k)
