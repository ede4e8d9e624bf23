"""Annual time series analysis per country and indicator.

A *yearly value* is the mean of the finite values for a country code, indicator and year. Duplicate
and breakdown rows are all included, and country names are ignored. A series has at most one value
per year, so windows over it stay small regardless of the number of underlying observations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    regr_intercept,
    regr_slope,
    size,
    try_divide,
    when,
)

from equipanel.catalog import Catalog
from equipanel.functions.numbers import EPSILON, array_median, snap_to_zero, is_finite
from equipanel.functions.vectors import array_over_slots
from equipanel.operators.countries import filter_aggregated_countries
from equipanel.operators.filters import filter_years
from equipanel.schema import (
    INDEX_YEARS,
    REPORT_YEARS,
    SERIES_KEY,
    YearRange,
    expand_year_range,
)

# Makes a median absolute deviation comparable to a normal distribution's standard deviation.
_MAD_TO_Z = 0.6745


def filter_finite_observations(
    observations: DataFrame, catalog: Catalog, years: YearRange
) -> DataFrame:
    """Keep observations of catalog indicators within `years` that have a finite value."""
    rows = filter_years(observations, *years)
    return rows.filter(catalog.lists_indicator() & is_finite(col("value")))


def yearly_series(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame | None,
    years: YearRange,
) -> DataFrame:
    """Build a `points` array of (`year`, `value`) per country code and indicator, sorted by year."""
    point_template = (
        "struct({i} AS year, avg(value) FILTER (WHERE year = {i}) AS value)"
    )
    points = F.filter(
        array_over_slots(point_template, expand_year_range(years)),
        lambda point: point["value"].isNotNull(),
    )
    grouped = filter_finite_observations(observations, catalog, years).groupBy(
        *SERIES_KEY
    )
    return filter_aggregated_countries(grouped.agg(points.alias("points")), countries)


def latest_values(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    years: YearRange = REPORT_YEARS,
) -> DataFrame:
    """Return the two latest yearly values of each series, regardless of the gap between them."""
    return yearly_series(observations, catalog, countries, years).selectExpr(
        *SERIES_KEY,
        "try_element_at(points, -1).year AS year",
        "try_element_at(points, -1).value AS value",
        "try_element_at(points, -2).year AS previous_year",
        "try_element_at(points, -2).value AS previous_value",
    )


def interpolate_gaps(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    years: YearRange = REPORT_YEARS,
) -> DataFrame:
    """Fill missing years in each series by linear interpolation, without extrapolating."""
    return (
        yearly_series(observations, catalog, countries, years)
        .selectExpr("*", "posexplode(points) AS (at, known)")
        .selectExpr(*SERIES_KEY, "known", "get(points, at + 1) AS next")
        .selectExpr(
            "*", "explode(sequence(known.year, nvl(next.year - 1, known.year))) AS year"
        )
        .selectExpr("*", "(year - known.year) / (next.year - known.year) AS way")
        .selectExpr(
            *SERIES_KEY,
            "year",
            "if(way > 0, known.value + (next.value - known.value) * way, known.value) AS value",
            "year > known.year AS is_imputed",
        )
    )


def series_outliers(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    years: YearRange = REPORT_YEARS,
    min_years: int = 5,
    threshold: float = 3.5,
) -> DataFrame:
    """Detect yearly values far from their series' median, such as misplaced decimal points.

    Uses a modified z-score based on the median absolute deviation (MAD), which is robust to the
    outliers themselves. Series with a near-zero MAD are skipped.
    """
    deviations = expr("transform(points.value, value -> abs(value - series_median))")
    robust_z = try_divide(_MAD_TO_Z * (col("value") - col("series_median")), col("mad"))
    return (
        yearly_series(observations, catalog, countries, years)
        .filter(size("points") >= min_years)
        .withColumn("series_median", array_median(col("points.value")))
        .withColumn("deviations", deviations)
        .withColumn("mad", array_median(col("deviations")))
        .select(*SERIES_KEY, inline("points"), "series_median", "mad")
        .withColumn("robust_z", when(col("mad") >= EPSILON, robust_z))
        .filter(F.abs("robust_z") > threshold)
        .drop("mad")
    )


def project_trends(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    years: YearRange = INDEX_YEARS,
    goal_year: int = 2030,
    min_years: int = 3,
) -> DataFrame:
    """Fit a least-squares linear trend to each series and project its value at `goal_year`."""
    points = yearly_series(observations, catalog, countries, years).select(
        *SERIES_KEY, inline("points")
    )
    year_offset = col("year") - goal_year
    trends = points.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_years"),
        snap_to_zero(regr_slope("value", year_offset)).alias("slope"),
        snap_to_zero(regr_intercept("value", year_offset)).alias(f"value_{goal_year}"),
    )
    return trends.filter(col("n_years") >= min_years)


def check_regional_aggregates(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    years: YearRange = REPORT_YEARS,
) -> DataFrame:
    """Compare each published regional value with the pupil-weighted mean of its member countries."""
    countries_with_region = countries.filter("region_code IS NOT NULL")
    members = countries_with_region.filter("pupils > 0").selectExpr(
        "country_iso3", "region_code", "double(pupils) AS pupils"
    )
    # Add each region's own code with null `pupils`, so one pass aggregates regions and members.
    regions = countries_with_region.selectExpr(
        "region_code AS country_iso3", "region_code"
    ).distinct()
    region_lookup = members.unionByName(regions, allowMissingColumns=True)
    return (
        yearly_series(observations, catalog, None, years)
        .join(region_lookup, "country_iso3")
        .select("region_code", "indicator_id", "pupils", inline("points"))
        .groupBy("region_code", "indicator_id", "year")
        .agg(
            expr("max(value) FILTER (WHERE pupils IS NULL) AS published_value"),
            expr("count(pupils) AS n_members"),
            expr("sum(value * pupils) / sum(pupils) AS member_value"),
        )
        .filter("published_value IS NOT NULL")
        .withColumn("difference", snap_to_zero(expr("published_value - member_value")))
    )
