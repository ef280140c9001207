"""Utilities for drawing bounded training samples and fitting linear models."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    desc,
    shiftrightunsigned,
    struct,
    xxhash64,
)

FOLDS = 5


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set for evaluation. False if ``doc_id`` is null."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_docs: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and full ``text`` for at most ``max_docs`` documents, roughly balanced by label.

    Sampling hashes ``doc_id`` in the labels table only, so it is independent of partitioning and only the sampled
    texts are shuffled. Rows with a null id, label or text are dropped, and the result is deduplicated by id.
    """
    labels = labels.select("doc_id", col(label_col).alias("label")).dropna()
    label_counts = (
        labels.groupBy("label").count().orderBy(desc("count"), "label").limit(max_docs)
    )
    # Approximate the document's rank in a random ordering of the documents with its label.
    approx_rank = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53 * col("count")
    sampled_ids = (
        labels.join(broadcast(label_counts), "label")
        .filter(approx_rank < 2 * max_docs)
        .select(approx_rank.alias("place"), "doc_id", "label")
        .distinct()
        .orderBy("place", "doc_id", "label")
        .limit(max_docs)
    )
    texts = (
        docs.select("doc_id", col("text").cast("string"))
        .dropna()
        .join(broadcast(sampled_ids), "doc_id")
    )
    return (
        texts.groupBy("doc_id")
        .agg(F.min(struct("label", "text")).alias("first"))
        .select("doc_id", "first.*")
    )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.1
) -> tuple[np.ndarray, float]:
    """Fit a low-dimensional logistic regression with Newton's method and return its weights and intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        predicted = sigmoid(design @ weights)
        hessian = design.T * (predicted * (1 - predicted)) @ design + ridge * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (predicted - labels) + ridge * weights
        )
    return weights[:-1], float(weights[-1])


def fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, cost: float = 10.0, max_passes: int = 30
) -> np.ndarray:
    """Fit a hinge-loss SVM by dual coordinate descent (Hsieh et al., 2008) and return its weights.

    Labels are +1 or -1; rows labelled 0 are ignored. Include a constant feature to fit an intercept.
    """
    weights = np.zeros(features.shape[1], features.dtype)
    duals = np.zeros(len(features))
    squared_norms = np.einsum("ij,ij->i", features, features)
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        largest_step = 0.0
        for row in rng.permutation(np.flatnonzero(labels)):
            margin_violation = 1 - labels[row] * (features[row] @ weights)
            step = min(
                max(margin_violation / squared_norms[row], -duals[row]),
                cost - duals[row],
            )
            if step:
                duals[row] += step
                weights += float(step * labels[row]) * features[row]
                largest_step = max(largest_step, abs(step))
        if largest_step < 0.02:
            break
    return weights
