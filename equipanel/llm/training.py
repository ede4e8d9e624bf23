"""Shared classifier training utilities: bounded stratified sampling and logistic regression."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    forall,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from equipanel.operators.joins import lookup_join
from equipanel.session import checkpoint_df

# Stop fitting once a step's relative reduction in loss falls below this threshold.
_TOLERANCE = 1e-4


def draw_labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[Column],
    max_documents: int,
) -> DataFrame:
    """Sample up to `max_documents` texts, stratified as evenly as possible by `label_cols`.

    Returns `doc_id`, `text`, the label values as the array `labels`, and a `weight` that restores
    the true class proportions (1 if every row was sampled). Sampling is deterministic by id, and
    only sampled texts are shuffled. Rows with a null id, label or text are dropped, and repeated
    rows are deduplicated.
    """
    valid_labels = checkpoint_df(
        labels.select("doc_id", array(*label_cols).alias("labels"))
        .filter(forall("labels", isnotnull))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .distinct()
    )
    class_sizes = checkpoint_df(
        valid_labels.groupBy("labels").agg(count("*").alias("class_size"))
    )
    # A row's expected rank in a random ordering of its class.
    expected_rank = pmod(xxhash64("doc_id"), lit(2**48)) / 2**48 * col("class_size")
    sampled_labels = (
        lookup_join(valid_labels, class_sizes, "labels")
        .filter(expected_rank < 2 * max_documents)
        .orderBy(expected_rank, "doc_id", "labels")
        .limit(max_documents)
        .withColumn(
            "weight", col("class_size") / count("*").over(Window.partitionBy("labels"))
        )
    )
    return checkpoint_df(
        documents.select("doc_id", "text")
        .filter("text IS NOT NULL")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "labels", "weight")
        .agg(F.min("text").alias("text"))
    )


def assign_fold(text_col: str, n_folds: int) -> Column:
    """Return a cross-validation `fold` column that keeps duplicate texts in the same fold."""
    return pmod(xxhash64(text_col), lit(n_folds)).alias("fold")


@dataclass
class SparseMatrix:
    """Sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def from_dense(cls, matrix: np.ndarray) -> "SparseMatrix":
        """Convert a dense matrix to sparse format."""
        rows, columns = np.nonzero(matrix)
        return cls(rows, columns, matrix[rows, columns], matrix.shape)

    def beside(self, dense: np.ndarray) -> "SparseMatrix":
        """Return this matrix with the columns of `dense` appended on the right."""
        other = self.from_dense(dense)
        return SparseMatrix(
            np.concatenate([self.rows, other.rows]),
            np.concatenate([self.columns, other.columns + self.shape[1]]),
            np.concatenate([self.values, other.values]),
            (self.shape[0], self.shape[1] + other.shape[1]),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product `A @ vector`."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product `A.T @ vector`."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: SparseMatrix, labels: np.ndarray, weights: np.ndarray, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit weighted logistic regression by Newton's method, returning coefficients and intercept.

    The intercept is only weakly regularized. It stays finite with one class and is 0 with no rows.
    """
    n_rows, n_features = features.shape
    if not weights.any():
        return np.zeros(n_features), 0.0
    design, weights = features.beside(np.ones((n_rows, 1))), weights / weights.mean()
    penalties = np.append(np.full(n_features, ridge), 0.01)

    def loss(params: np.ndarray) -> float:
        logits = design.times(params)
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits)
            + penalties @ params**2 / 2
        )

    def newton_step(params: np.ndarray) -> np.ndarray:
        probs = sigmoid(design.times(params))
        curvature = weights * probs * (1 - probs)
        return _solve_conjugate_gradient(
            lambda step: design.transposed_times(curvature * design.times(step))
            + penalties * step,
            design.transposed_times(weights * (labels - probs)) - penalties * params,
        )

    params = np.zeros(n_features + 1)
    previous_loss, current_loss = np.inf, loss(params)
    while previous_loss - current_loss > _TOLERANCE * current_loss:
        previous_loss, step = current_loss, newton_step(params)
        while (current_loss := loss(params + step)) > previous_loss:
            step /= 2
        params += step
    return params[:-1], float(params[-1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve `matvec(x) = rhs` for a positive definite operator."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    error = initial_error = rhs @ rhs
    while error > 1e-3 * initial_error:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, previous_error = residual @ residual, error
        direction = residual + error / previous_error * direction
    return solution
