"""Logistic regression for a few features, and the labelled samples models are fitted to."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def probability(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The last weight is the intercept."""
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 0.1, steps: int = 30) -> np.ndarray:
    """Weights by Newton's method with a ridge penalty."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = probability(weights, features)
        slope = x.T @ (p - labels) + penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def in_holdout(doc_id: Column) -> Column:
    """A quarter of all documents, chosen by id, whose labels no model sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def log_odds_shift(share: float, labels: Sequence[int]) -> float:
    """What to add to an intercept fitted to ``labels`` where label 1 has this share in truth."""
    ones, zeros = sum(labels) + 0.5, len(labels) - sum(labels) + 0.5
    return float(np.log(share / (1 - share)) - np.log(ones / zeros))


@dataclass
class Sample:
    texts: list[bytes]
    labels: list[int]
    #: Share of label 1 among all labelled documents outside the holdout.
    share: float


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int = 2000, max_bytes: int = 8192) -> Sample:
    """Up to ``per_class`` documents of either label (0 and 1), outside the holdout.

    The choice follows a hash of the id, so it is the same for any partitioning. Texts
    longer than ``max_bytes`` are left out, which bounds what the driver holds. The ids are
    chosen first, and no text is shuffled but those of the sample.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).where("label in (0, 1)").where(~in_holdout(F.col("doc_id")))
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    rows = docs.select("doc_id", "text").where(F.octet_length("text") <= max_bytes)
    texts, of_each = [], []
    for value in (0, 1):
        fitting = rows.select("doc_id").join(known.where(F.col("label") == value), "doc_id", "left_semi")
        ids = fitting.orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class).distinct()
        # At most ``per_class`` ids, whatever the size of the tables.
        picked = rows.join(F.broadcast(ids), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(per_class).collect()
        texts += [row.text.encode() for row in picked]
        of_each += [value] * len(picked)
    share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    return Sample(texts, of_each, share)
