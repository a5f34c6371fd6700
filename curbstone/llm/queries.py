"""The operators with production settings, applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from curbstone.llm import (exact_top, filter_audit, html_text, language, mixing, neighbours, ngram_scores, packing, quality, repeated_lines,
                           shards, simhash, token_alignment)

TOKENIZER = "word_bpe_49k.json"
MIX = {"weights": [3, 1, 2], "share": 1.5, "max_epochs": 2.0}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it is in."""
    groups = simhash.near_duplicate_groups(read(spark, data_dir, "documents"), words=4, max_distance=4)
    return groups.select("doc_id", simhash.fingerprint_hex(F.col("fingerprint")).alias("fingerprint"), "component_id")


def held_out() -> F.Column:
    """Documents whose labels are kept for judging the quality model."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    return quality.train_quality_model(docs, labels.where(~held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, from a model that never saw the held-out labels."""
    docs = read(spark, data_dir, "documents")
    model = quality_model(docs, read(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.quality_score(F.col("text"), model, docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt at random into 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    return shards.shuffle_into_shards(read(spark, data_dir, "documents"), 40).select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more share."""
    cleaned = repeated_lines.drop_repeated_lines(read(spark, data_dir, "documents"), min_docs=10)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs, **MIX).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 4096 tokens."""
    packed = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth one."""
    return neighbours.nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("id") % 50 == 0, k=5)


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one."""
    return exact_top.top_inner_products(read(spark, data_dir, "embeddings"), F.col("id") % 100 == 0, k=10)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return read(spark, data_dir, "pages").select("page_id", "url", html_text.visible_text(F.col("html")).alias("text"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document."""
    return ngram_scores.score_documents(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read(spark, data_dir, "documents")
    test = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train_language_model(docs.where(~test))
    found = docs.select("doc_id", F.coalesce(test, F.lit(False)).alias("held_out"), language.detect_language(F.col("text"), model, docs).alias("found"))
    return found.select("doc_id", "held_out", F.coalesce("found.nearest", F.lit("und")).alias("lang_pred"), F.col("found.similarity").alias("score"),
                        F.col("found.language").isNull().alias("rejected"))


def filter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order of the filters."""
    checked = filter_audit.with_text_checks(read(spark, data_dir, "documents"))
    marks = read(spark, data_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return filter_audit.audit_filters(checked.join(marks, "doc_id", "left"), list("ABCDE"), "lang", ["good", "toxic"])


def token_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_documents(read(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    counted = token_alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
