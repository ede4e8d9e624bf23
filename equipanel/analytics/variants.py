"""Index variants by weights, scaling bounds, gap filling, minimum bucket count and release date."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    sequence,
    try_divide,
    unix_micros,
    when,
)

from equipanel.catalog import Catalog, Weights
from equipanel.functions.literals import (
    typed_literal,
    generate_literal_rows,
    explode_years,
)
from equipanel.functions.vectors import array_over_slots, sum_slots
from equipanel.operators import scoring
from equipanel.operators.countries import filter_countries, filter_aggregated_countries
from equipanel.operators.filters import filter_years
from equipanel.operators.joins import lookup_join
from equipanel.operators.ordering import order_statistics
from equipanel.operators.revisions import deduplicate_revisions
from equipanel.operators.scaling import compute_indicator_ranges, with_measure
from equipanel.schema import CODE_YEAR, INDEX_YEARS, AREA_YEAR_KEY, YearRange
from equipanel.session import checkpoint_df

_EDITION_KEYS = ("indicator_id", "edition")
# Editions are release timestamps; this sentinel sorts stored observations before every release.
_STORED_EDITION = -(2**63)


def index_weight_schemes(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    schemes: Mapping[str, Weights],
) -> DataFrame:
    """Compute the index for each weighting scheme, reusing one set of bucket scores."""
    scheme_records = [
        {"scheme": name, "weights": catalog.weight_vector(weights)}
        for name, weights in sorted(schemes.items())
    ]
    exploded_schemes = inline(
        typed_literal(
            scheme_records, "array<struct<scheme:string,weights:array<double>>>"
        )
    )
    profiles = scoring.build_bucket_profiles(observations, catalog, countries)
    scheme_profiles = scoring.require_min_buckets(profiles).select(
        *AREA_YEAR_KEY, "scores", exploded_schemes
    )
    return scoring.weighted_index(scheme_profiles, catalog).select(
        "scheme", *AREA_YEAR_KEY, "inequity_index"
    )


def index_robust_bounds(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    tail: Fraction = Fraction(1, 40),
) -> DataFrame:
    """Compute the index per country code, scaled between the exact `tail` and `1 - tail` quantiles.

    Values outside the bounds are clipped (winsorized), so a few data entry errors cannot compress
    the scale.
    """
    values = with_measure(observations, catalog).select(
        "country_iso3", "indicator_id", "x"
    )
    values = filter_countries(values.filter("x IS NOT NULL"), countries)
    bound_positions = {
        "min_x": _quantile_position(tail),
        "max_x": _quantile_position(1 - tail),
    }
    ranges = order_statistics(values, ["indicator_id"], "x", bound_positions)
    profiles = scoring.build_bucket_profiles(
        observations, catalog, countries, CODE_YEAR, ranges=ranges
    )
    return scoring.score_profiles(profiles, catalog).select(
        *CODE_YEAR, "n_buckets", "inequity_index"
    )


def index_carried_forward(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    years: YearRange = INDEX_YEARS,
    max_age: int = 3,
) -> DataFrame:
    """Compute a more stable index by forward-filling bucket scores for up to `max_age` years."""
    n_buckets = len(catalog.buckets)
    not_null_filter = "FILTER (WHERE scores[{i}] IS NOT NULL)"
    lookback_years = (years[0] - max_age, years[1])
    # Repartition the few profiles per country before exploding, so the copies need no shuffle.
    candidates = (
        scoring.build_bucket_profiles(
            observations, catalog, countries, CODE_YEAR, lookback_years
        )
        .repartition("country_iso3")
        .withColumn("age", explode(sequence(lit(0), lit(max_age))))
        .withColumn("year", expr("year + age"))
    )
    filled_profiles = (
        filter_years(candidates, *years)
        .groupBy(*CODE_YEAR)
        .agg(
            array_over_slots(
                f"min_by(scores[{{i}}], age) {not_null_filter}", n_buckets
            ).alias("scores"),
            sum_slots(f"if(min(age) {not_null_filter} > 0, 1, 0)", n_buckets)
            .cast("bigint")
            .alias("n_carried"),
        )
    )
    scored = scoring.score_profiles(
        scoring.with_bucket_count(filled_profiles, catalog), catalog
    )
    return scored.select(*CODE_YEAR, "n_buckets", "n_carried", "inequity_index")


def bucket_minimum_tradeoff(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    years: YearRange = INDEX_YEARS,
    max_threshold: int = 6,
) -> DataFrame:
    """Return yearly country coverage and mean index for `min_buckets` from 1 to `max_threshold`."""
    exploded_thresholds = explode(sequence(lit(1), lit(max_threshold))).alias(
        "min_buckets"
    )
    threshold_stats = (
        scoring.compute_country_scores(
            observations, catalog, countries, years, min_buckets=1
        )
        .select("year", "n_buckets", "inequity_index", exploded_thresholds)
        .filter("n_buckets >= min_buckets")
        .groupBy("year", "min_buckets")
        .agg(count("*").alias("n_countries"), avg("inequity_index").alias("mean_index"))
    )
    share = try_divide("n_countries", lit(countries.count()))
    return (
        generate_literal_rows(observations.sparkSession, explode_years(years))
        .select("year", exploded_thresholds)
        .join(threshold_stats, ["year", "min_buckets"], "left")
        .fillna(0, ["n_countries"])
        .select(
            "year",
            "min_buckets",
            "n_countries",
            share.alias("country_share"),
            "mean_index",
        )
    )


def index_vintages(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    revisions: DataFrame,
    years: YearRange = INDEX_YEARS,
) -> DataFrame:
    """Compute the point-in-time index as of each release date.

    An indicator's range depends only on its own edition, so each edition is aggregated once. The
    aggregates, rather than the observations, are then joined to every vintage that uses it.
    """
    observation_cols = (*AREA_YEAR_KEY, "indicator_id", "value")
    edition = unix_micros("released_at").alias("edition")
    stored = observations.select(
        *observation_cols, lit(_STORED_EDITION).alias("edition")
    )
    messages = revisions.select("revision_id", *observation_cols, edition)

    def union_with_stored(revisions_df: DataFrame) -> DataFrame:
        return with_measure(
            stored.unionByName(revisions_df.drop("revision_id")), catalog
        )

    # Redelivered messages cannot change a minimum or maximum, so deduplicate only for the means.
    ranges = compute_indicator_ranges(
        union_with_stored(messages), countries, _EDITION_KEYS
    )
    ranges = ranges.select(*_EDITION_KEYS, "min_x", "max_x")
    vintage_ranges = checkpoint_df(
        _editions_by_vintage(revisions, catalog).join(ranges, list(_EDITION_KEYS))
    )
    edition_stats = (
        filter_years(union_with_stored(deduplicate_revisions(messages)), *years)
        .groupBy(*AREA_YEAR_KEY, *_EDITION_KEYS)
        .agg(
            expr("count(*) AS n_rows"),
            expr("count(x) AS n_finite"),
            expr("avg(x) AS x"),
        )
    )
    country_stats = filter_aggregated_countries(edition_stats, countries).repartition(
        *AREA_YEAR_KEY
    )
    keys = ("vintage", *AREA_YEAR_KEY)
    profiles = scoring.aggregate_bucket_scores_from_stats(
        lookup_join(country_stats, vintage_ranges, _EDITION_KEYS), catalog, keys
    )
    return scoring.score_profiles(profiles, catalog).select(*keys, "inequity_index")


def _editions_by_vintage(revisions: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the effective `edition` of each catalog indicator as of each `vintage`."""
    released_edition = expr(
        "if(array_contains(released, indicator_id), unix_micros(vintage), NULL)"
    )
    latest_edition = F.max(released_edition).over(
        Window.partitionBy("indicator_id").orderBy("vintage")
    )
    released_ids = collect_set(when(catalog.lists_indicator(), col("indicator_id")))
    return (
        revisions.groupBy(col("released_at").alias("vintage"))
        .agg(released_ids.alias("released"))
        .select("*", catalog.explode_ids())
        .withColumn("edition", coalesce(latest_edition, lit(_STORED_EDITION)))
        .drop("released")
    )


def _quantile_position(quantile: Fraction) -> Column:
    """Return ceil(quantile * group_size), at least 1, using exact integer arithmetic."""
    numerator, denominator = quantile.as_integer_ratio()
    return expr(
        f"greatest(1, (group_size * {numerator} + {denominator - 1}) DIV {denominator})"
    )
