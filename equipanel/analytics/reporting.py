"""Data completeness reports. A value counts as reported unless it is null or NaN."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    size,
    sort_array,
    try_divide,
    zip_with,
)

from equipanel.catalog import Catalog
from equipanel.functions.literals import generate_literal_rows, explode_years
from equipanel.functions.numbers import has_value
from equipanel.operators.countries import filter_countries
from equipanel.operators.filters import filter_years
from equipanel.schema import REPORT_YEARS, SERIES_KEY, YearRange

# 2**14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def coverage_by_indicator(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    years: YearRange = REPORT_YEARS,
) -> DataFrame:
    """Compute the share of countries and pupils covered by each indicator in each year."""
    pupil_counts = countries.selectExpr("country_iso3", "greatest(pupils, 0) AS pupils")
    coverage = (
        _reported_years(observations, catalog, years)
        .join(pupil_counts, "country_iso3")
        .withColumn("year", explode("years"))
        .groupBy("indicator_id", "year")
        .agg(count("*").alias("n_countries"), F.sum("pupils").alias("pupils"))
    )
    total_countries, total_pupils = pupil_counts.agg(
        count("*"), F.sum("pupils")
    ).first()
    return (
        generate_literal_rows(observations.sparkSession, catalog.explode_ids())
        .select("*", explode_years(years))
        .join(coverage, ["indicator_id", "year"], "left")
        .fillna(0, ["n_countries", "pupils"])
        .select(
            "indicator_id",
            "year",
            "n_countries",
            try_divide("n_countries", lit(total_countries)).alias("country_share"),
            "pupils",
            try_divide("pupils", lit(total_pupils or 0)).alias("pupil_share"),
        )
    )


def series_gaps(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    years: YearRange = REPORT_YEARS,
) -> DataFrame:
    """Report time series completeness and freshness for every country and indicator."""
    reported_years = coalesce("years", array())
    # Pad both ends so that gaps at the start and end of the year range are counted too.
    gaps = zip_with(
        array_prepend(reported_years, years[0] - 1),
        array_append(reported_years, years[1] + 1),
        lambda prev_year, next_year: next_year - prev_year - 1,
    )
    return (
        countries.select("country_iso3", catalog.explode_ids())
        .join(_reported_years(observations, catalog, years), list(SERIES_KEY), "left")
        .select(
            *SERIES_KEY,
            size(reported_years).cast("bigint").alias("n_years"),
            array_min(reported_years).alias("first_year"),
            array_max(reported_years).alias("last_year"),
            array_max(gaps).alias("longest_gap"),
        )
    )


def approx_reporting_countries(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    years: YearRange = REPORT_YEARS,
) -> DataFrame:
    """Estimate the number of reporting countries by indicator, by year, by both and overall.

    HyperLogLog sketches are built once per indicator and year, then merged to get the totals.
    """
    sketches = (
        filter_countries(
            _filter_reported_observations(observations, catalog, years), countries
        )
        .groupBy("indicator_id", "year")
        .agg(
            count("*").alias("n_values"),
            hll_sketch_agg("country_iso3", _SKETCH_PRECISION).alias("sketch"),
        )
    )
    return sketches.cube("indicator_id", "year").agg(
        F.sum("n_values").alias("n_values"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_countries"),
    )


def _filter_reported_observations(
    observations: DataFrame, catalog: Catalog, years: YearRange
) -> DataFrame:
    rows = filter_years(observations, *years)
    return rows.filter(catalog.lists_indicator() & has_value(col("value")))


def _reported_years(
    observations: DataFrame, catalog: Catalog, years: YearRange
) -> DataFrame:
    """Collect a sorted array of reported `years` in the range per country code and indicator."""
    sorted_years = sort_array(collect_set("year")).alias("years")
    series_years = (
        _filter_reported_observations(observations, catalog, years)
        .select(*SERIES_KEY, "year")
        .distinct()
    )
    return series_years.groupBy(*SERIES_KEY).agg(sorted_years)
