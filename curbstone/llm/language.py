"""The language of texts: nearest of several clustered TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
CHUNK = 1 << 20
LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


@dataclass
class LanguageModel:
    """``centroids``: one column of unit length per cluster, scaled by ``weight`` (inverse document frequency).

    ``languages`` and ``limit`` belong to the columns: the language of each cluster, and
    the similarity below which a text is too far from it.
    """

    weight: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    limit: np.ndarray


def text_counts(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The hashed runs of three bytes in a text's lower-cased words, with one space around each, and how often each occurs.

    ASCII digits and punctuation part words, so marks between them don't hide their ends.
    """
    words = (text or b"").translate(LETTERS_ONLY).decode("utf-8", "replace").lower().encode().split()
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    counts = np.zeros(FEATURES, np.int64)
    for start in range(0, len(data) - 2, CHUNK):  # bounds the memory for very long texts
        a, b, c = (data[start + i:start + i + CHUNK][:len(data) - 2 - start].astype(np.uint32) for i in range(3))
        counts += np.bincount(((a | b << 8 | c << 16) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS), minlength=FEATURES)
    found = np.flatnonzero(counts)
    return found, counts[found]


def unit_vector(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Term frequencies, damped by a logarithm, times document weights, at length one."""
    values = (1 + np.log(counts)) * weights
    return values / max(np.sqrt((values ** 2).sum()), 1e-12)


def cluster(rows: list[tuple[np.ndarray, np.ndarray]], clusters: int, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of sparse unit vectors (one column each), by cosine, and each row's similarity to all.

    The first centroid is the mean; each further one starts from the row that is
    farthest from those before it. Clusters that lose their rows are dropped.
    """
    def mean(members: list[int]) -> np.ndarray:
        total = np.zeros(FEATURES)
        for i in members:
            total[rows[i][0]] += rows[i][1]
        return total / max(np.sqrt((total ** 2).sum()), 1e-12)

    def similarity(centroids: np.ndarray) -> np.ndarray:
        return np.array([values @ centroids[found] for found, values in rows])

    centroids = mean(list(range(len(rows))))[:, None]
    near = similarity(centroids)
    while centroids.shape[1] < min(clusters, len(rows)):
        found, values = rows[int(near.max(1).argmin())]
        start = np.zeros(FEATURES)
        start[found] = values
        centroids = np.column_stack([centroids, start])
        near = similarity(centroids)
    for _ in range(rounds):
        nearest = near.argmax(1)
        centroids = np.column_stack([mean(np.flatnonzero(nearest == c).tolist()) for c in np.unique(nearest)])
        near = similarity(centroids)
    return centroids, near


def train_language_model(docs: DataFrame, clusters: int = 4, max_rows: int = 2_000, far_share: float = 0.01, seed: int = 0) -> LanguageModel:
    """Learn languages from ``text`` and ``lang`` of the rows of ``docs`` that have both.

    Document frequencies are counted over all these rows. The ``clusters`` centroids of
    a language come from about ``max_rows`` of its rows, chosen by a hash, which fit
    in one task. ``far_share`` of them lie farther from their centroid than its limit.
    Without any row the model knows no language.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, holders = 0, np.zeros(FEATURES, np.int64)
        for batch in batches:
            texts += batch.num_rows
            for text in batch.column(0):
                holders[text_counts(text.as_py())[0]] += 1
        found = np.flatnonzero(holders)
        yield pa.RecordBatch.from_pydict({"feature": [-1, *found.tolist()], "texts": [texts, *holders[found].tolist()]}, pa.schema([("feature", pa.int32()), ("texts", pa.int64())]))

    totals = known.select(F.col("text").cast("binary")).mapInArrow(count, "feature int, texts bigint").groupBy("feature").agg(F.sum("texts").alias("texts")).toPandas()  # at most FEATURES + 1 rows
    holders = np.zeros(FEATURES + 1)
    holders[totals["feature"].to_numpy(int)] = totals["texts"]  # the number of texts comes last
    weight = np.log((1 + holders[-1]) / (1 + holders[:-1])) + 1

    per_language = known.groupBy(F.col("lang").alias("language")).agg(F.count(F.lit(1)).alias("rows"))
    share = F.least(F.lit(1.0), F.lit(float(max_rows)) / F.col("rows"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 20)) < share * (1 << 20)
    sample = known.join(F.broadcast(per_language), F.col("lang") == F.col("language")).where(drawn)  # one row per language

    def fit(table: pa.Table) -> pa.Table:
        texts = sorted((text or b"") for text in table.column("text").to_pylist())
        rows = [(found, unit_vector(counts, weight[found])) for found, counts in map(text_counts, texts)]
        centroids, near = cluster(rows, clusters)
        nearest = near.argmax(1)
        limits = [float(np.quantile(near[nearest == c, c], far_share)) if (nearest == c).any() else 1.0 for c in range(centroids.shape[1])]
        return pa.table({"language": table.column("language").take(pa.array([0] * len(limits))), "centroid": [c.astype(np.float32).tobytes() for c in centroids.T], "far": limits})

    fitted = sample.select("language", F.col("text").cast("binary").alias("text")).groupBy("language").applyInArrow(fit, "language string, centroid binary, far double")
    found = sorted(fitted.collect(), key=lambda r: (r["language"], r["centroid"]))  # a few centroids per language
    columns = [np.frombuffer(r["centroid"], np.float32) for r in found] or [np.zeros(FEATURES, np.float32)]
    return LanguageModel(weight, np.column_stack(columns), [r["language"] for r in found], np.array([r["far"] for r in found]))


def detect_language(text: Column, model: LanguageModel, docs: DataFrame) -> Column:
    """The language of each whole text, as a struct.

    ``nearest`` is the language of the nearest centroid, ``similarity`` the cosine to it,
    from 0 to 1, and ``language`` the same language, or null if the text lies beyond
    that centroid's limit. Null texts and texts without a letter have no language and
    similarity 0, as have all if the model knows none. Ties go to the first language by name.
    ``docs`` names the session that sends the model out.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weight, model.centroids.astype(np.float32), model.languages, model.limit))

    @F.pandas_udf("nearest string, language string, similarity double")
    def detect(texts: pd.Series) -> pd.DataFrame:
        weight, centroids, languages, limit = shared.value
        rows = []
        for text in texts:
            if text is None or not languages:
                rows.append((None, None, 0.0))
                continue
            found, counts = text_counts(text)
            near = unit_vector(counts, weight[found]) @ centroids[found]
            best = int(near.argmax())
            rows.append((languages[best], languages[best] if near[best] >= limit[best] else None, min(max(float(near[best]), 0.0), 1.0)))
        return pd.DataFrame(rows, columns=["nearest", "language", "similarity"])

    return detect(F.when(text.rlike(r"\p{L}"), text).cast("binary"))
