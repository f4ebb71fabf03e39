"""A text classifier: a linear support vector machine on naive Bayes features.

A text is described by which words, punctuation runs and pairs of them it
holds. Each of these n-grams is scaled by the logarithm of how much more common
it is in one class (counted over all labelled documents), and a hinge-loss
linear model is fitted by dual coordinate descent on a bounded sample.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.labelled import fit_sigmoid, held_out, training_rows
from shopstar.llm.tables import read

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: N-grams are hashed to so many features, which bounds the model.
FEATURES = 1 << 18
#: The classifier learns from at most so many labelled documents.
MAX_SAMPLE = 20_000
PASSES = 8
PENALTY = 1.0


class Features:
    """The hashed one- and two-token n-grams that a text holds, each once."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        tokens = TOKEN.findall(text or "")
        if len(self.known) > 250_000:
            self.known = {}
        for token in set(tokens).difference(self.known):
            self.known[token] = zlib.crc32(token.encode())
        ones = np.fromiter(map(self.known.__getitem__, tokens), np.uint64, len(tokens))
        twos = (ones[:-1] * np.uint64(0x9E3779B97F4A7C15) + ones[1:]) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)
        present = np.zeros(FEATURES, bool) if len(tokens) > FEATURES // 16 else None
        both = np.concatenate([ones, twos]) % np.uint64(FEATURES)
        if present is None:
            return np.unique(both).astype(np.int64)
        present[both.astype(np.int64)] = True
        return np.flatnonzero(present)


def log_count_ratios(rows: DataFrame) -> np.ndarray:
    """For each feature, the log ratio of its shares in documents labelled 1 and 0.

    Counted over all ``rows``; at most ``FEATURES`` sums come to the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, counts = Features(), np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            for text, label in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                counts[label, features(text)] += 1
        used = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])], ["feature", "zero", "one"])

    sums = rows.select("text", "label").mapInArrow(count, "feature long, zero long, one long").groupBy("feature").agg(
        F.sum("zero").alias("zero"), F.sum("one").alias("one")).toArrow()
    shares = np.ones((2, FEATURES))
    for k, name in enumerate(("zero", "one")):
        shares[k, sums["feature"].to_numpy()] += sums[name].to_numpy()
    return np.log(shares[1] / shares[1].sum()) - np.log(shares[0] / shares[0].sum())


def _unit(features: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """The values of a text's features, scaled to length 1."""
    values = ratios[features]
    return values / max(1e-9, np.sqrt(values @ values))


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray) -> np.ndarray:
    """Weights (the last is the bias) that minimise the hinge loss plus half their square."""
    weights, alpha, order = np.zeros(FEATURES + 1), np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            features, values = rows[i]
            gradient = signs[i] * (values @ weights[features] + weights[-1]) - 1
            new = min(max(alpha[i] - gradient / (values @ values + 1), 0.0), PENALTY)
            if new != alpha[i]:
                step = (new - alpha[i]) * signs[i]
                weights[features] += step * values
                weights[-1] += step
                alpha[i] = new
    return weights


class Model(NamedTuple):
    """What scoring needs: feature ratios, weights (the last is the bias), slope and offset of the score."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    offset: float


def fit(rows: DataFrame) -> Model:
    """Learn from ``doc_id``, ``text`` and ``label`` (0 or 1).

    Ratios come from all rows, the model from those with the ``MAX_SAMPLE``
    smallest hashes of ``doc_id``; a fifth of them only sets slope and offset.
    Without rows every score is one half.
    """
    ratios = log_count_ratios(rows)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in batches:
            found = [features(text).astype(np.int32).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.binary()), batch.column("label")], ["key", "features", "label"])

    described = rows.select(F.xxhash64("doc_id").alias("key"), "text", "label").mapInArrow(describe, "key long, features binary, label int")
    sample = described.orderBy("key", "features").limit(MAX_SAMPLE).toArrow()
    labels = sample["label"].to_numpy()
    if not len(labels):
        return Model(ratios, np.zeros(FEATURES + 1), 0.0, 0.0)
    found = [np.frombuffer(row, np.int32) for row in sample["features"].to_pylist()]
    described = [(row, _unit(row, ratios)) for row in found]
    check = np.arange(len(labels)) % 5 == 4
    weights = dual_coordinate_descent([d for d, c in zip(described, check, strict=True) if not c], np.where(labels[~check] == 1, 1.0, -1.0))
    check = check if check.any() else ~check
    margins = np.array([v @ weights[f] + weights[-1] for (f, v), c in zip(described, check, strict=True) if c])
    return Model(ratios, weights, *fit_sigmoid(margins, labels[check]))


def score(spark: SparkSession, text: Column | str, model: Model) -> Column:
    """The chance of label 1 for each whole text, 0 to 1; null counts as empty."""
    # A plain tuple: workers unpickle broadcasts without this package.
    shared = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ratios, weights, slope, offset = shared.value
        features = Features()
        for texts in batches:
            found = (features(text.as_py()) for text in texts)
            margins = np.array([_unit(f, ratios) @ weights[f] + weights[-1] for f in found])
            yield pa.array(1 / (1 + np.exp(-np.clip(slope * margins + offset, -30, 30))), pa.float64())

    return scores(text)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    model = fit(training_rows(spark, data_dir, "quality", MAX_SAMPLE))
    docs = read(spark, data_dir, "documents")
    return docs.select("doc_id", held_out().alias("held_out"), score(spark, "text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
