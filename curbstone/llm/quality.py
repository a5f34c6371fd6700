"""Quality scores of texts: a linear classifier on n-grams weighted by naive Bayes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
# Shares of a text's word pairs that hold one word twice; each share passed is a feature.
REPEAT_SHARES = (0.02, 0.05, 0.1, 0.2, 0.4)


@dataclass
class QualityModel:
    """``ratio``: log-count ratio of each feature; ``weight``: learned weight on it."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float


def text_features(text: bytes | None) -> np.ndarray:
    """The distinct features of a text.

    They are its runs of three bytes, hashed to ``FEATURE_BITS``, and how large a
    share of its word pairs repeats one word.
    """
    data = np.frombuffer(text or b"", np.uint8)
    present = np.zeros(FEATURES, bool)
    for start in range(0, max(len(data) - 2, 0), 1 << 20):  # bounds the memory for very long texts
        a, b, c = (data[start + i:start + i + (1 << 20)][:len(data) - 2 - start].astype(np.uint32) for i in range(3))
        present[((a | b << 8 | c << 16) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)] = True
    words = (text or b"").split()
    repeats = sum(map(eq, words, words[1:]))
    for i, share in enumerate(REPEAT_SHARES):
        present[i] |= repeats > share * len(words)
    return np.flatnonzero(present).astype(np.int32)


def fit_linear(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 20, smoothing: float = 1.0, seed: int = 0) -> QualityModel:
    """Fit a hinge-loss model on n-gram indicators scaled by class log-count ratios.

    The ratio of a feature compares its smoothed share of all indicators among
    texts labelled 1 with that among texts labelled 0. Each text's scaled vector
    has unit length. The model is found by dual coordinate descent: in random
    order, each text's multiplier moves to its best value within [0, C], where C
    makes up for unequal numbers of the two labels.
    """
    counts = np.full((2, FEATURES), smoothing)
    for features, label in zip(rows, labels):
        counts[int(label), features] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    signs = np.where(labels == 1, 1.0, -1.0)
    share = np.where(labels == 1, (labels == 1).mean(), (labels == 0).mean()) if len(labels) else signs
    limits = cost / (2 * share)
    values = [ratio[f] / max(np.sqrt((ratio[f] ** 2).sum()), 1e-12) for f in rows]
    squares = [float((v ** 2).sum()) + 1 for v in values]  # the bias is a feature that is always one
    weight, bias, multipliers = np.zeros(FEATURES), 0.0, np.zeros(len(rows))
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            gradient = signs[i] * (values[i] @ weight[rows[i]] + bias) - 1
            new = min(max(multipliers[i] - gradient / squares[i], 0.0), limits[i])
            if step := (new - multipliers[i]) * signs[i]:
                weight[rows[i]] += step * values[i]
                bias += step
                multipliers[i] = new
    return QualityModel(ratio, weight, bias)


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, seed: int = 0) -> QualityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks (``doc_id``, ``quality`` 0 or 1).

    At most about ``max_rows`` labelled documents are used, chosen by a hash of
    their ids: that many fit in one task, which fits the model. Rows with null ids or
    other labels are ignored. Without any labelled text the model scores all texts 0.5.
    """
    marked = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("label")).where("doc_id IS NOT NULL")
    share = min(1.0, max_rows / max(marked.count(), 1))
    chosen = marked.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(chosen, "doc_id").select("text", "label")

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array([text_features(t.as_py()) for t in batch.column("text")], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([features, batch.column("label")], names=["features", "label"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, marks = [], []
        for batch in batches:
            features += [np.asarray(x.values) for x in batch.column("features")]
            marks += batch.column("label").to_pylist()
        # A fixed order makes the fit repeatable however the rows arrive.
        order = sorted(range(len(marks)), key=lambda i: (marks[i], len(features[i]), features[i].tobytes()))
        model = fit_linear([features[i] for i in order], np.array([marks[i] for i in order], np.int64))
        yield pa.RecordBatch.from_pydict({"ratio": [model.ratio.tobytes()], "weight": [model.weight.tobytes()], "bias": [model.bias]})

    sample = rows.mapInArrow(featurize, "features array<int>, label int").repartition(1)
    fitted = sample.mapInArrow(fit, "ratio binary, weight binary, bias double").collect()
    if not fitted:
        return QualityModel(np.zeros(FEATURES), np.zeros(FEATURES), 0.0)
    return QualityModel(np.frombuffer(fitted[0]["ratio"]), np.frombuffer(fitted[0]["weight"]), fitted[0]["bias"])


def quality_score(text: Column, model: QualityModel, docs: DataFrame) -> Column:
    """The model's score of each text, from 0 to 1; 0.5 and more means quality 1.

    Every text is scored whole. Null and empty texts have no features and get the
    score of the model's bias. ``docs`` names the session that sends the model out.
    """
    product = model.ratio * model.weight
    tables = docs.sparkSession.sparkContext.broadcast((product.astype(np.float32), (model.ratio ** 2).astype(np.float32), model.bias))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        products, squares, bias = tables.value
        margins = []
        for text in texts:
            found = text_features(text)
            margins.append(products[found].sum(dtype=np.float64) / max(np.sqrt(squares[found].sum(dtype=np.float64)), 1e-12) + bias)
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins, np.float64), -500, 500))))

    return score(text.cast("binary"))
