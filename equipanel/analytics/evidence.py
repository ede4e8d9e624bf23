"""Audit reports on the observations behind each score and those that set the scaling ranges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from equipanel.catalog import Catalog
from equipanel.operators.countries import filter_aggregated_countries
from equipanel.operators.filters import drop_missing, filter_years
from equipanel.operators.ordering import top_k_per_group
from equipanel.operators.scaling import (
    compute_indicator_ranges,
    is_scalable,
    with_measure,
    with_norm,
)
from equipanel.operators.scoring import require_min_buckets
from equipanel.schema import INDEX_YEARS, AREA_YEAR_KEY, YearRange


def index_evidence(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    years: YearRange = INDEX_YEARS,
) -> DataFrame:
    """Compute the share of each index row's weight that comes from low-confidence observations.

    These are observations the publisher imputed or flagged as estimated or provisional, and
    observations of indicators with no scaling range, which score zero regardless of their value.
    """
    quality_flags = {
        "imputed_share": expr("(is_imputed OR obs_status = 'I') IS TRUE"),
        "estimated_share": expr("(obs_status IN ('E', 'P')) IS TRUE"),
        "unscaled_share": ~is_scalable(),
    }
    measured = with_measure(observations, catalog)
    ranges = compute_indicator_ranges(measured, countries)
    normalized = with_norm(filter_years(measured, *years), ranges, catalog)
    valid_rows = drop_missing(normalized, [*AREA_YEAR_KEY, "norm"])
    bucket_stats = valid_rows.groupBy(
        *AREA_YEAR_KEY, catalog.bucket_position().alias("slot")
    ).agg(
        count("*").alias("n_rows"),
        *(avg(flag.cast("double")).alias(name) for name, flag in quality_flags.items()),
    )
    index_stats = bucket_stats.groupBy(*AREA_YEAR_KEY).agg(
        count("*").alias("n_buckets"),
        F.sum("n_rows").alias("n_rows"),
        *(avg(name).alias(name) for name in quality_flags),
    )
    return filter_aggregated_countries(require_min_buckets(index_stats), countries)


def range_setters(
    observations: DataFrame, catalog: Catalog, countries: DataFrame
) -> DataFrame:
    """Find the country that sets each indicator's min and max, and the bound if it were excluded.

    One mistyped extreme value rescales every country, so review any large gap to `next_bound`.
    """
    extremes = (
        with_measure(observations, catalog)
        .groupBy("indicator_id", "country_iso3")
        .agg(F.min("x").alias("low"), F.max("x").alias("high"))
        .filter("low IS NOT NULL")
    )
    bounds = filter_aggregated_countries(extremes, countries).unpivot(
        ["indicator_id", "country_iso3"], ["low", "high"], "side", "x"
    )
    most_extreme_first = [expr("if(side = 'low', x, -x)"), "country_iso3"]
    return (
        top_k_per_group(bounds, ["indicator_id", "side"], most_extreme_first, 2)
        .groupBy("indicator_id", "side")
        .agg(
            expr("min_by(country_iso3, place) AS country_iso3"),
            expr("min_by(x, place) AS bound"),
            expr("max(x) FILTER (WHERE place = 2) AS next_bound"),
        )
    )
