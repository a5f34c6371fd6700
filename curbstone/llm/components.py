"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from curbstone.llm.storage import saved


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked number with the smallest number it is connected to.

    ``links`` has two bigint columns, ``a`` and ``b``; direction, repeats, nulls
    and self-links don't matter. Returns ``node``, ``root`` for each number that
    has a link to another one; an empty input gives an empty result.

    Alternates two star operations until nothing changes: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    The number of rounds grows with the logarithm of the longest chain. A node
    with very many neighbours is only ever aggregated (map-side first) or the
    unique side of a join, so none of its rows need to meet in one task.
    """
    a, b = F.col("a"), F.col("b")
    edges = saved(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        low = _smallest_neighbour(both).select("a", F.least("a", "low").alias("low"))
        large = both.where(b > a).join(low, "a").select(b.alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        low = _smallest_neighbour(large)
        small = large.join(low, "a").where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        edges = saved(small.unionByName(low.withColumnRenamed("low", "b")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(a.alias("node"), b.alias("root"))
        before = now
