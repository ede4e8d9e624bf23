"""Global trends adjusted for changes in which countries report each year.

Each bucket is fitted with a two-way fixed effects model: score = country effect + year effect.
Demeaning by country removes the country effects, which leaves one normal equation per year
regardless of the number of countries.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, count, expr

from equipanel.catalog import Catalog
from equipanel.functions.literals import create_literal_df
from equipanel.functions.vectors import array_over_slots
from equipanel.operators.scoring import build_bucket_profiles, explode_bucket_scores
from equipanel.schema import (
    BIGINT,
    CODE_YEAR,
    DOUBLE,
    INDEX_YEARS,
    INT,
    STRING,
    YearRange,
    expand_year_range,
    build_schema,
)

_TREND_SCHEMA = build_schema(
    bucket=STRING, year=INT, n_countries=BIGINT, raw_mean=DOUBLE, adjusted_mean=DOUBLE
)


def coverage_adjusted_trend(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    years: YearRange = INDEX_YEARS,
) -> DataFrame:
    """Return the raw mean score and the estimated full-coverage mean per bucket and year.

    A year is comparable with the bucket's best-covered year only if the two are connected,
    directly or transitively, by shared reporting countries. Other years are excluded.
    """
    profiles_df = build_bucket_profiles(
        observations, catalog, countries, CODE_YEAR, years
    )
    equations_df = _normal_equations(
        explode_bucket_scores(profiles_df, catalog, CODE_YEAR), years
    )
    # Safe to collect: there is only one row per bucket and year.
    by_bucket = groupby(sorted(equations_df.collect()), key=lambda row: row.bucket)
    rows = [
        (bucket, years[0] + row.slot, row.n, row.raw_mean, adjusted_mean)
        for bucket, bucket_equations in by_bucket
        for row, adjusted_mean in _solve_adjusted_means(list(bucket_equations))
    ]
    return create_literal_df(observations.sparkSession, rows, _TREND_SCHEMA)


def _normal_equations(scores_df: DataFrame, years: YearRange) -> DataFrame:
    scores_by_year = array_over_slots(
        "max(bucket_score) FILTER (WHERE year = {i})", expand_year_range(years)
    )
    series_df = scores_df.groupBy("bucket", "country_iso3").agg(
        scores_by_year.alias("by_year"),
        count("*").alias("n_years"),
        avg("bucket_score").alias("own_mean"),
    )
    overlap = array_over_slots(
        "sum(nvl2(by_year[{i}], 1 / n_years, 0))", len(expand_year_range(years))
    )
    return (
        series_df.selectExpr("*", "posexplode(by_year) AS (slot, score)")
        .filter("score IS NOT NULL")
        .groupBy("bucket", "slot")
        .agg(
            expr("count(*) AS n"),
            expr("avg(score) AS raw_mean"),
            expr("sum(score - own_mean) AS surplus"),
            expr("sum(score / n_years) AS share_of_means"),
            overlap.alias("overlap"),
        )
    )


def _solve_adjusted_means(equations: list[Row]) -> Iterator[tuple[Row, float]]:
    """Solve for the adjusted mean of each year connected to the year with the most scores."""
    connected = [max(equations, key=lambda row: (row.n, -row.slot))]
    for row in connected:
        connected += [
            other
            for other in equations
            if row.overlap[other.slot] and other not in connected
        ]

    overlap = np.array(
        [[row.overlap[other.slot] for other in connected] for row in connected]
    )
    normal_matrix = np.diag([row.n for row in connected]) - overlap
    # Year effects are identified only up to a constant, so the first one is set to 0.
    year_effects = np.zeros(len(connected))
    year_effects[1:] = np.linalg.solve(
        normal_matrix[1:, 1:], [row.surplus for row in connected[1:]]
    )

    year_weights = np.diag(overlap)
    mean_country_effect = (
        sum(row.share_of_means for row in connected) - year_weights @ year_effects
    ) / year_weights.sum()
    return zip(connected, year_effects + mean_country_effect)
