"""Measure how far indicators declined during a crisis and whether they recovered."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr

from equipanel.catalog import Catalog
from equipanel.functions.numbers import EPSILON, snap_to_zero
from equipanel.operators.countries import filter_aggregated_countries
from equipanel.operators.filters import drop_missing, filter_years
from equipanel.operators.scaling import (
    compute_indicator_ranges,
    with_measure,
    with_norm,
)
from equipanel.schema import INDEX_YEARS, SERIES_KEY, YearRange

PANDEMIC_YEARS: YearRange = (2020, 2021)


def crisis_recovery(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame | None,
    crisis_years: YearRange = PANDEMIC_YEARS,
    years: YearRange = INDEX_YEARS,
) -> DataFrame:
    """Compute loss and recovery for each country and indicator scored before and during a crisis.

    A year's score is its mean normalized value. `baseline` is the last pre-crisis score, and `loss`
    is the baseline minus the worst crisis score. `status` is `no_loss`, `unknown` if there is no
    post-crisis data, `recovered` if a later year reached the baseline, or else `not_recovered`.
    """
    measured = with_measure(observations, catalog)
    ranges = compute_indicator_ranges(measured, countries)
    normalized = with_norm(filter_years(measured, *years), ranges, catalog)
    yearly_scores = (
        normalized.groupBy(*SERIES_KEY, "year").agg(avg("norm").alias("score")).dropna()
    )
    start, end = crisis_years
    series = yearly_scores.groupBy(*SERIES_KEY).agg(
        expr(f"max(year) FILTER (WHERE year < {start:d}) AS baseline_year"),
        expr(f"max_by(score, year) FILTER (WHERE year < {start:d}) AS baseline"),
        expr(f"min(score) FILTER (WHERE year BETWEEN {start:d} AND {end:d}) AS worst"),
        expr(
            f"collect_list(struct(year, score)) FILTER (WHERE year > {end:d}) AS since"
        ),
    )
    recovery_year = (
        f"array_min(filter(since, later -> later.score >= baseline - {EPSILON}).year)"
    )
    status = """
        CASE WHEN loss <= 0 THEN 'no_loss' WHEN size(since) = 0 THEN 'unknown'
            WHEN recovery_year IS NOT NULL THEN 'recovered' ELSE 'not_recovered' END AS status
    """
    return (
        filter_aggregated_countries(
            drop_missing(series, ["baseline", "worst"]), countries
        )
        .withColumn("loss", snap_to_zero(col("baseline") - col("worst")))
        .withColumn("recovery_year", expr(f"if(loss > 0, {recovery_year}, NULL)"))
        .selectExpr(
            *SERIES_KEY, "baseline_year", "baseline", "loss", status, "recovery_year"
        )
    )
