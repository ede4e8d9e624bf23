"""PCA and regression across bucket scores, using only country-years that have every bucket."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from equipanel.catalog import Catalog
from equipanel.functions.literals import create_literal_df
from equipanel.functions.numbers import EPSILON
from equipanel.functions.vectors import array_over_slots
from equipanel.models.linear import to_symmetric_matrix, lower_triangle
from equipanel.operators.scoring import MIN_BUCKETS, compute_country_scores
from equipanel.schema import BIGINT, DOUBLE, STRING, build_schema

_LOADINGS_SCHEMA = build_schema(
    bucket=STRING, n_rows=BIGINT, loading=DOUBLE, weight=DOUBLE, explained_share=DOUBLE
)
_REGRESSION_SCHEMA = build_schema(
    term=STRING, n_rows=BIGINT, coefficient=DOUBLE, r_squared=DOUBLE
)

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12


class Moments(NamedTuple):
    """Row count, means and covariance of the bucket scores, and which buckets are non-constant."""

    n: int
    means: np.ndarray
    covariance: np.ndarray
    varies: np.ndarray


def principal_bucket_weights(
    observations: DataFrame, catalog: Catalog, countries: DataFrame
) -> DataFrame:
    """Derive bucket weights from the first principal component of the score correlation matrix.

    The weights are null if any bucket is constant.
    """
    moments = complete_case_moments(observations, catalog, countries)
    pca_stats = [(None, None, None)] * len(catalog.buckets)
    if moments.n > 1 and moments.varies.all():
        eigenvalues, eigenvectors = np.linalg.eigh(
            _correlation_matrix(moments.covariance)
        )
        loadings = eigenvectors[:, -1] * (1 if eigenvectors[:, -1].sum() >= 0 else -1)
        pca_stats = [
            (loading, loading**2, eigenvalues[-1] / len(loadings))
            for loading in loadings
        ]
    rows = [
        (bucket, moments.n, *stats) for bucket, stats in zip(catalog.buckets, pca_stats)
    ]
    return create_literal_df(observations.sparkSession, rows, _LOADINGS_SCHEMA)


def regress_bucket(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    outcome: str = "Learning",
) -> DataFrame:
    """Fit an OLS regression of the `outcome` bucket on the other buckets and an intercept.

    The coefficients are null if the outcome is constant or the solution is not unique.
    """
    moments = complete_case_moments(observations, catalog, countries)
    terms = [bucket for bucket in catalog.buckets if bucket != outcome] + ["intercept"]
    fit = (
        _fit_ols(moments, catalog.buckets.index(outcome))
        if outcome in catalog.buckets
        else None
    )
    coefficients, r_squared = fit or ([None] * len(terms), None)
    rows = [
        (term, moments.n, coefficient, r_squared)
        for term, coefficient in zip(terms, coefficients)
    ]
    return create_literal_df(observations.sparkSession, rows, _REGRESSION_SCHEMA)


def complete_case_moments(
    observations: DataFrame, catalog: Catalog, countries: DataFrame
) -> Moments:
    """Compute the moments of the index rows that have every bucket, in a single aggregation."""
    n_buckets = len(catalog.buckets)
    complete_df = compute_country_scores(
        observations, catalog, countries, min_buckets=max(n_buckets, MIN_BUCKETS)
    )
    [(n, means, ranges, covariance)] = complete_df.agg(
        count("*"),
        array_over_slots("avg(scores[{i}])", n_buckets),
        array_over_slots("max(scores[{i}]) - min(scores[{i}])", n_buckets),
        lower_triangle("covar_pop(scores[{i}], scores[{j}])", n_buckets),
    ).collect()
    varies = np.array(ranges, dtype=float) >= EPSILON
    return Moments(
        n, np.array(means, dtype=float), to_symmetric_matrix(covariance), varies
    )


def _correlation_matrix(covariance: np.ndarray) -> np.ndarray:
    stddevs = np.sqrt(np.diag(covariance))
    return covariance / np.outer(stddevs, stddevs)


def _fit_ols(moments: Moments, outcome: int) -> tuple[list[float], float] | None:
    predictors = [i for i in range(len(moments.means)) if i != outcome]
    cov_xx = moments.covariance[np.ix_(predictors, predictors)]
    if (
        not moments.varies.all()
        or np.linalg.eigvalsh(_correlation_matrix(cov_xx))[0] < _COLLINEARITY_TOLERANCE
    ):
        return None
    cov_xy = moments.covariance[predictors, outcome]
    slopes = np.linalg.solve(cov_xx, cov_xy)
    intercept = moments.means[outcome] - slopes @ moments.means[predictors]
    return [*slopes, intercept], slopes @ cov_xy / moments.covariance[outcome, outcome]
