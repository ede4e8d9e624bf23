"""Disparities between groups, districts and buckets that national scores hide."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr

from equipanel.analytics.indicators import PARITY_GROUPS, parity_group_number
from equipanel.analytics.series import filter_finite_observations
from equipanel.catalog import Catalog
from equipanel.functions.numbers import score_sort_key, snap_to_zero
from equipanel.operators import scoring
from equipanel.operators.countries import filter_aggregated_countries
from equipanel.operators.joins import lookup_join
from equipanel.operators.ordering import (
    top_k_per_group,
    percentile_weight,
    with_group_order,
)
from equipanel.operators.scaling import compute_indicator_ranges, with_measure
from equipanel.schema import CODE_YEAR, REPORT_YEARS, SERIES_KEY, YearRange
from equipanel.session import checkpoint_df


def index_group_gaps(
    observations: DataFrame, catalog: Catalog, countries: DataFrame
) -> DataFrame:
    """Compute the index for both groups of each breakdown (e.g. girls and boys) and their gap.

    Both use the national index's scale and only the buckets that both groups report, so coverage
    differences don't affect the gap. The gap is negative if the first group scores lower.
    """
    breakdown_keys = (*CODE_YEAR, "disagg_type")
    keys = (*breakdown_keys, "side")
    ranges = compute_indicator_ranges(with_measure(observations, catalog), countries)
    group_rows = observations.filter(col("disagg_type").isin(*PARITY_GROUPS))
    group_rows = group_rows.withColumn("side", parity_group_number()).filter("side > 0")
    profiles = scoring.build_bucket_profiles(
        group_rows, catalog, countries, keys, ranges=ranges
    )
    n_groups = count("*").over(Window.partitionBy(*breakdown_keys, "bucket"))
    return (
        scoring.explode_bucket_scores(
            profiles.repartition(*breakdown_keys), catalog, keys
        )
        .withColumn("n_sides", n_groups)
        .filter("n_sides = 2")
        .groupBy(*breakdown_keys)
        .agg(
            expr("count_if(side = 1) AS n_buckets"),
            expr("avg(bucket_score) FILTER (WHERE side = 1) AS group_index"),
            expr("avg(bucket_score) FILTER (WHERE side = 2) AS other_index"),
        )
        .transform(scoring.require_min_buckets)
        .withColumn("gap", snap_to_zero(expr("group_index - other_index")))
    )


def district_disparities(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    years: YearRange = REPORT_YEARS,
) -> DataFrame:
    """Compute exact percentiles of district means for countries that report by district."""
    keys = (*SERIES_KEY, "year")
    district_means = (
        filter_finite_observations(observations, catalog, years)
        .filter("disagg_type = 'district' AND disagg_value IS NOT NULL")
        .groupBy(*keys, "disagg_value")
        .agg(avg("value").alias("value"))
        .drop("disagg_value")
    )
    value = col("value")
    ordered = with_group_order(
        filter_aggregated_countries(district_means, countries), keys, value
    )
    return ordered.groupBy(*keys).agg(
        count("*").alias("n_districts"),
        *(
            F.sum(value * percentile_weight(pct / 100)).alias(f"p{pct}")
            for pct in (10, 50, 90)
        ),
    )


def weakest_buckets(
    observations: DataFrame, catalog: Catalog, countries: DataFrame
) -> DataFrame:
    """Find the bucket where each country most lags its income group in its latest index year.

    The benchmark is that year's mean over the group's countries that have the bucket. Countries
    without an income group are compared with each other.
    """
    peer_keys = ("income_group", "year", "bucket")
    profiles = scoring.build_bucket_profiles(
        observations, catalog, countries, CODE_YEAR
    )
    profiles = checkpoint_df(
        scoring.require_min_buckets(profiles).join(
            countries.select("country_iso3", "income_group"), "country_iso3"
        )
    )
    scores = scoring.explode_bucket_scores(
        profiles, catalog, (*CODE_YEAR, "income_group")
    )
    benchmarks = scores.groupBy(*peer_keys).agg(avg("bucket_score").alias("peer_score"))
    shortfalls = lookup_join(
        scores, checkpoint_df(benchmarks), peer_keys, nulls_match=True
    ).withColumn("shortfall", snap_to_zero(expr("peer_score - bucket_score")))
    order_by = [desc("year"), score_sort_key(col("shortfall")).desc(), "bucket"]
    return top_k_per_group(shortfalls, ["country_iso3"], order_by, 1).select(
        *CODE_YEAR, "income_group", "bucket", "bucket_score", "peer_score", "shortfall"
    )
