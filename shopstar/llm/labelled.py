"""Labelled documents, split for learning and for judging what was learned."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import read
from shopstar.session import ScratchTables


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept from learning: a third of all, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(spark: SparkSession, data_dir: str, label: str, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of labelled documents that are not held out.

    With more than ``most`` labels, those with the smallest hashes of ``doc_id``
    are a random sample. They are chosen from the labels alone, so the texts are
    read once and never shuffled, and written, so that every pass of a fit reads
    the sample only.
    """
    labels = read(spark, data_dir, "labels").where(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).cast("int").alias("label"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # At most ``most`` ids, so they fit a broadcast.
    rows = read(spark, data_dir, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return ScratchTables(spark, "labelled").put(rows, "rows")


def fit_sigmoid(values: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None) -> tuple[float, float]:
    """Slope and offset that turn values into chances of label 1 (Platt scaling).

    Targets are drawn in by one row of each class, so separable values and a
    single class give finite results.
    """
    weights = np.ones(len(values)) if weights is None else weights
    ones, zeros = (weights * labels).sum(), (weights * (1 - labels)).sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x = np.stack([values, np.ones(len(values))], axis=1)
    beta = np.array([0.0, np.log((ones + 1) / (zeros + 1))])
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weights * (chance - target)) + 1e-3 * beta
        curve = (x * (weights * chance * (1 - chance))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, gradient)
        beta -= step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])
