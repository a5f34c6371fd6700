"""The chain from raw documents to training sequences, on invented documents with odd rows and on none."""

import uuid

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, _key string, size string"
LABELS = "doc_id bigint, quality int, toxic int"


def tables(spark, scratch, rows, labels):
    folder = f"{scratch}/corpus-{uuid.uuid4().hex}"
    spark.createDataFrame([(i, t, "en", s, None, "mine", "big") for i, t, s in rows], SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return folder


def test_odd_documents_pass_through_every_stage(spark, scratch):
    good = [(i, " ".join(f"word{(i * 37 + j * j) % 901}" for j in range(80)) + "\nshared footer", "ab"[i % 2]) for i in range(40)]
    junk = [(100 + i, "$$$ " * (5 + i), "a") for i in range(20)]
    odd = [(None, good[0][1] + " without an id", None), (200, None, "a"), (201, "", None), (202, good[1][1], "b"), (202, good[1][1], "b"), (203, good[2][1] * 300, "c")]
    folder = tables(spark, scratch, good + junk + odd, [(i, 1, 0) for i, _, _ in good[:30]] + [(i, 0, 0) for i, _, _ in junk[:15]] + [(None, 1, 0), (31, None, None)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        kept[name] = docs
        assert name == "packing" or docs.columns == columns
    ids = lambda name: {r[0] for r in kept[name].select("doc_id").collect()}
    assert {i for i, _, _ in good} <= ids("quality classifier") and not ids("quality classifier") & {i for i, _, _ in junk}
    assert kept["line dedup"].where(F.array_contains(F.split("text", "\n"), "shared footer")).count() == 0
    near = kept["SimHash near-dedup"]
    assert near.where("doc_id IN (1, 202)").count() == 1  # copies of one text
    assert kept["packing"].agg(F.sum("length")).first()[0] > 0 and ids("packing") <= ids("mixing sources to target weights")


def test_no_documents_give_no_sequences(spark, scratch):
    assert corpus_pipeline.run(spark, tables(spark, scratch, [], [])).count() == 0
