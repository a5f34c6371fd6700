"""From raw documents to training sequences, stage by stage.

Each stage takes the documents that the one before it kept and writes its own
result, so a failed run costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from curbstone.llm import mixing, packing, queries, quality, repeated_lines, simhash
from curbstone.llm.storage import saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = queries.quality_model(docs, queries.read(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model, docs) >= 0.5)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines that ten or more documents share."""
    cleaned = repeated_lines.drop_repeated_lines(docs, min_docs=10)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words meet their weights."""
    return mixing.repeat_documents(mixing.mix_sources(docs, **queries.MIX)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the packed pieces."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "stage")
    return docs
