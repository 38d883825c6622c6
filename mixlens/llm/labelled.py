"""Bounded samples of labelled texts and a small logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most labelled rows a classifier is fitted on. The sample is the rows of
# smallest id hash, so it is the same in every run; scoring covers all rows.
SAMPLE_ROWS = 24_000


def smallest_draws(rows: DataFrame, draw: str, n: int) -> DataFrame:
    """The rows among which the ``n`` of smallest ``draw``, a 64-bit hash, are found.

    A threshold lets about twice as many pass, so that an order and a limit
    after it gather few rows from each partition, however many there are.
    """
    share = 2 * n / max(rows.count(), 1)
    return rows if share >= 1 else rows.filter(F.col(draw) < int((share - 0.5) * (1 << 64)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, training: Column,
                    rows: int = SAMPLE_ROWS) -> DataFrame:
    """(text, label, part) of at most ``rows`` labelled training documents.

    ``part`` (0, 1 or 2) splits the sample at random, so that a model can be
    calibrated on texts its vocabulary was not drawn from. Rows with a null
    label are unlabelled.
    """
    usable = (labels.filter(training & F.col(label).isNotNull())
              .select("doc_id", F.col(label).cast("int").alias("label"), F.xxhash64("doc_id").alias("draw")))
    chosen = (smallest_draws(usable, "draw", rows)
              .orderBy("draw", "doc_id", "label").limit(rows)
              .withColumn("part", F.pmod(F.xxhash64("draw"), F.lit(3)).cast("int")).drop("draw"))
    # At most `rows` rows of three numbers, so broadcasting them is safe at any size.
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("text", "label", "part"))


def fit_evidence(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """A logistic regression in which no measure of evidence may lower the score.

    Measures that come out negative are left out (weight zero) and the rest is
    fitted again, until none is negative.
    """
    used = list(range(features.shape[1]))
    while True:
        beta = fit_logistic(features[:, used], labels)
        negative = [k for k, w in zip(used, beta[1:]) if w < 0]
        if not negative:
            weights = dict(zip(used, beta[1:]))
            return (beta[0], *(weights.get(k, 0.0) for k in range(features.shape[1])))
        used = [k for k in used if k not in negative]


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0,
                 steps: int = 50) -> tuple[float, ...]:
    """Intercept and weights of a ridge-penalised logistic regression (Newton's method).

    Without rows of both labels the weights are zero and the intercept is the
    smoothed share of label 1.
    """
    n, k = features.shape
    share = (labels.sum() + 0.5) / (n + 1)
    beta = np.zeros(k + 1)
    beta[0] = np.log(share / (1 - share))
    if n == 0 or k == 0 or labels.min() == labels.max():
        return tuple(beta)
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(n), (features - mean) / scale])
    penalty = np.diag([1e-6] + [ridge] * k)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty
        change = np.linalg.solve(hessian, x.T @ (labels - p) - penalty @ beta)
        beta = beta + np.clip(change, -5, 5)
        if np.abs(change).max() < 1e-8:
            break
    weights = beta[1:] / scale
    return (float(beta[0] - weights @ mean), *map(float, weights))


def logistic(features: np.ndarray, beta: tuple[float, ...]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(beta[0] + features @ np.array(beta[1:]), -30, 30)))
