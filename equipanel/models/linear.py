"""Fit multiple small ridge regressions from a single aggregation of their normal equations."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, get

from equipanel.functions.literals import typed_literal
from equipanel.functions.vectors import array_over_slots, sum_slots


def lower_triangle(template: str, size: int) -> Column:
    """Build the lower triangle of a symmetric matrix from a SQL template over `{i}` and `{j}`."""
    return array(
        *(
            array_over_slots(template.replace("{j}", str(row)), row + 1)
            for row in range(size)
        )
    )


def to_symmetric_matrix(lower: list[list[float | None]]) -> np.ndarray:
    """Expand a collected `lower_triangle` result into the full symmetric matrix."""
    matrix = np.zeros((len(lower), len(lower)))
    for row, entries in enumerate(lower):
        matrix[row, : row + 1] = matrix[: row + 1, row] = np.array(entries, dtype=float)
    return matrix


@dataclass(frozen=True)
class Ridge:
    """Ridge regressions on the `features` array, with one row of coefficients per `model` index."""

    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, train_df: DataFrame, n_models: int, n_features: int, penalty: float = 0.1
    ) -> "Ridge":
        """Fit each model to the `target` column of its training rows.

        The L2 penalty shrinks coefficients toward 0, and a model with no training rows gets all
        zeros. Coefficients are rounded so that summation order does not affect predictions.
        """
        equations_df = train_df.groupBy("model").agg(
            lower_triangle("sum(features[{i}] * features[{j}])", n_features),
            array_over_slots("sum(features[{i}] * target)", n_features),
        )
        coefficients = np.zeros((n_models, n_features))
        for model, gram, moments in equations_df.collect():
            regularized_gram = to_symmetric_matrix(gram) + penalty * np.eye(n_features)
            coefficients[model] = np.linalg.solve(regularized_gram, moments)
        return cls(coefficients.round(9))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a `fitted` column with each row's prediction."""
        model_coefficients = get(
            typed_literal(self.coefficients.tolist(), "array<array<double>>"), "model"
        )
        fitted = sum_slots("features[{i}] * own[{i}]", self.coefficients.shape[1])
        return (
            df.withColumn("own", model_coefficients)
            .withColumn("fitted", fitted)
            .drop("own")
        )
