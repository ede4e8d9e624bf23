"""Aggregate normalized observations into bucket scores and the composite index.

The intermediate representation is a *profile*: one row per country and year, with a `scores` array
holding one element per entry in `Catalog.buckets` (null if the bucket is missing). Building
profiles takes a single shuffle of partial aggregates, so it is not affected by skew, even if one
country has a third of the rows. Weights and the minimum bucket count are then applied row by row.

Despite its name, a higher `inequity_index` means better equity.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline, lit, try_divide, when

from equipanel.catalog import Catalog, Weights
from equipanel.functions.literals import typed_literal
from equipanel.functions.vectors import array_over_slots, sum_slots
from equipanel.operators.countries import filter_aggregated_countries
from equipanel.operators.filters import drop_missing, filter_years
from equipanel.operators.scaling import (
    normalize_indicator,
    compute_indicator_ranges,
    is_scalable,
    with_measure,
    with_norm,
)
from equipanel.schema import CODE_YEAR, INDEX_YEARS, AREA_YEAR_KEY, YearRange

MIN_BUCKETS = 2


def aggregate_bucket_scores(
    scored_df: DataFrame,
    catalog: Catalog,
    keys: Sequence[str] = AREA_YEAR_KEY,
    repeats: str | None = None,
) -> DataFrame:
    """Aggregate non-null `norm` values into profiles of per-bucket `scores` and `row_counts`.

    Each score is a mean. Duplicate and breakdown rows are included; rows with a null key are
    dropped. If the rows are pre-aggregated means, `repeats` names their observation count column.
    """
    num_buckets = len(catalog.buckets)
    sum_expr = f"sum(norm * {repeats})" if repeats else "sum(norm)"
    count_expr = f"sum(nvl2(norm, {repeats}, 0))" if repeats else "count(norm)"
    slot_filter = "FILTER (WHERE slot = {i})"
    valid_df = drop_missing(scored_df, keys).withColumn(
        "slot", catalog.bucket_position()
    )
    profiles = valid_df.groupBy(*keys).agg(
        array_over_slots(
            f"try_divide({sum_expr} {slot_filter}, {count_expr} {slot_filter})",
            num_buckets,
        ).alias("scores"),
        array_over_slots(f"{count_expr} {slot_filter}", num_buckets).alias(
            "row_counts"
        ),
    )
    return require_min_buckets(with_bucket_count(profiles, catalog), 1)


def aggregate_bucket_scores_from_stats(
    stats_df: DataFrame, catalog: Catalog, keys: Sequence[str] = AREA_YEAR_KEY
) -> DataFrame:
    """Build profiles from summary statistics, for when ranges are only known after aggregation.

    Each row has `n_rows`, `n_finite` and the mean `x` for one key and indicator, plus that
    indicator's `min_x` and `max_x`. Scaling is linear, so the scaled mean equals the mean of the
    scaled rows.
    """
    repeats = when(is_scalable(), col("n_finite")).otherwise(col("n_rows"))
    scored_df = stats_df.withColumns(
        {"norm": normalize_indicator(catalog), "repeats": repeats}
    )
    return aggregate_bucket_scores(scored_df, catalog, keys, "repeats")


def with_bucket_count(profiles: DataFrame, catalog: Catalog) -> DataFrame:
    """Add `n_buckets`, the number of non-null bucket scores in each profile."""
    n_buckets = sum_slots("int(scores[{i}] IS NOT NULL)", len(catalog.buckets))
    return profiles.withColumn("n_buckets", n_buckets.cast("bigint"))


def build_bucket_profiles(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame | None,
    keys: Sequence[str] = AREA_YEAR_KEY,
    years: YearRange = INDEX_YEARS,
    ranges: DataFrame | None = None,
) -> DataFrame:
    """Build profiles for recognized countries, without applying the minimum bucket count.

    `ranges` overrides the per-indicator minima and maxima, which by default span all years.
    """
    measures_df = with_measure(observations, catalog)
    if ranges is None:
        ranges = compute_indicator_ranges(measures_df, countries)
    scored_df = with_norm(filter_years(measures_df, *years), ranges, catalog)
    return filter_aggregated_countries(
        aggregate_bucket_scores(scored_df, catalog, keys), countries
    )


def require_min_buckets(profiles: DataFrame, minimum: int = MIN_BUCKETS) -> DataFrame:
    """Filter to profiles with at least `minimum` non-null bucket scores."""
    return profiles.filter(col("n_buckets") >= minimum)


def attach_weights(
    profiles: DataFrame, catalog: Catalog, weights: Weights | None = None
) -> DataFrame:
    """Add a `weights` array aligned with `scores`. Buckets are equally weighted by default."""
    return profiles.withColumn(
        "weights", typed_literal(catalog.weight_vector(weights), "array<double>")
    )


def weighted_index(profiles: DataFrame, catalog: Catalog) -> DataFrame:
    """Add `inequity_index`, the mean of `scores` weighted by `weights`.

    Weights are renormalized over the buckets present, so a missing bucket is not treated as zero.
    The index is null if those weights sum to 0.
    """
    num_buckets = len(catalog.buckets)
    weighted_sum = sum_slots("coalesce(scores[{i}] * weights[{i}], 0D)", num_buckets)
    total_weight = sum_slots("if(scores[{i}] IS NULL, 0D, weights[{i}])", num_buckets)
    return profiles.withColumn(
        "inequity_index", try_divide(weighted_sum, total_weight)
    ).drop("weights")


def score_profiles(
    profiles: DataFrame,
    catalog: Catalog,
    min_buckets: int = MIN_BUCKETS,
    weights: Weights | None = None,
) -> DataFrame:
    """Filter to profiles with at least `min_buckets` buckets and add `inequity_index`."""
    weighted_df = attach_weights(
        require_min_buckets(profiles, min_buckets), catalog, weights
    )
    return weighted_index(weighted_df, catalog)


def build_index(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame | None,
    years: YearRange = INDEX_YEARS,
    min_buckets: int = MIN_BUCKETS,
    weights: Weights | None = None,
    keys: Sequence[str] = AREA_YEAR_KEY,
) -> DataFrame:
    """Compute the unrounded composite index per key. `countries=None` includes aggregate areas."""
    profiles = build_bucket_profiles(observations, catalog, countries, keys, years)
    return score_profiles(profiles, catalog, min_buckets, weights).select(
        *keys, "inequity_index"
    )


def compute_country_scores(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame | None,
    years: YearRange = INDEX_YEARS,
    min_buckets: int = MIN_BUCKETS,
) -> DataFrame:
    """Score profiles by country code and year, so that name variants do not split a country."""
    profiles = build_bucket_profiles(observations, catalog, countries, CODE_YEAR, years)
    return score_profiles(profiles, catalog, min_buckets).drop("row_counts")


def explode_bucket_scores(
    profiles: DataFrame,
    catalog: Catalog,
    keys: Sequence[str] = AREA_YEAR_KEY,
    min_buckets: int = MIN_BUCKETS,
) -> DataFrame:
    """Explode profiles to one row per scored bucket, with its equal-weight index contribution.

    `weight` and `contribution` are null for profiles with fewer than `min_buckets` buckets.
    """
    bucket_structs = arrays_zip(
        catalog.bucket_names().alias("bucket"),
        col("row_counts").alias("n_rows"),
        col("scores").alias("bucket_score"),
    )
    n_buckets = col("n_buckets")
    weight = when(n_buckets >= min_buckets, try_divide(lit(1), n_buckets))
    return (
        profiles.select(*keys, inline(bucket_structs), "n_buckets")
        .filter("bucket_score IS NOT NULL")
        .withColumns({"weight": weight, "contribution": col("bucket_score") * weight})
    )
