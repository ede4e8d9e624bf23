"""Country rankings, regional summaries and rank sensitivity analysis.

Ranks start at 1 for the highest score; scores equal to nine decimal places share a rank.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    inline,
    lag,
    struct,
    try_divide,
    var_pop,
    when,
)

from equipanel.analytics.variants import index_weight_schemes
from equipanel.catalog import Catalog, Weights
from equipanel.functions.numbers import array_median, snap_to_zero
from equipanel.functions.vectors import sum_slots
from equipanel.operators.ordering import percentile_weight, with_group_order, with_rank
from equipanel.operators.scoring import MIN_BUCKETS, compute_country_scores
from equipanel.schema import CODE_YEAR, AREA_YEAR_KEY

_PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_ZERO_VARIATION_TOLERANCE = 1e-12


def regional_scores(
    observations: DataFrame, catalog: Catalog, countries: DataFrame
) -> DataFrame:
    """Return the index per country code and year, joined with the country attributes."""
    scores = compute_country_scores(observations, catalog, countries)
    return scores.select(*CODE_YEAR, "inequity_index").join(countries, "country_iso3")


def rank_countries(
    observations: DataFrame, catalog: Catalog, countries: DataFrame
) -> DataFrame:
    """Return each country's world rank, regional rank and year-over-year world rank gain."""
    base_cols = (*CODE_YEAR, "region_code", "inequity_index")
    # Duplicate each row for the world and regional scopes so one ranking pass computes both.
    scoped_scores = (
        regional_scores(observations, catalog, countries)
        .selectExpr(*base_cols, "explode(array(true, false)) AS worldwide")
        .filter("worldwide OR region_code IS NOT NULL")
        .selectExpr("*", "if(worldwide, NULL, region_code) AS league")
    )
    prior_year = Window.partitionBy("country_iso3").orderBy("year").rangeBetween(-1, -1)
    return (
        with_rank(scoped_scores, ["year", "league"], "inequity_index")
        .repartition("country_iso3")
        .groupBy(*base_cols)
        .agg(
            expr("max(rank) FILTER (WHERE worldwide) AS world_rank"),
            expr("max(rank) FILTER (WHERE NOT worldwide) AS region_rank"),
        )
        .withColumn(
            "places_gained", F.max("world_rank").over(prior_year) - col("world_rank")
        )
    )


def decompose_index_change(
    observations: DataFrame, catalog: Catalog, countries: DataFrame
) -> DataFrame:
    """Decompose each change in a country's index into real change and a coverage effect.

    Real change is the mean score change of the buckets present in both years. The remainder is
    the coverage effect, caused by buckets that are present in only one of them.
    """
    n_buckets = len(catalog.buckets)
    country_window = Window.partitionBy("country_iso3").orderBy("year")
    delta_template = "scores[{i}] - earlier.scores[{i}]"
    n_shared = sum_slots(f"int({delta_template} IS NOT NULL)", n_buckets).cast("bigint")
    total_change = expr("inequity_index - earlier.inequity_index")
    real_change = try_divide(
        sum_slots(f"coalesce({delta_template}, 0D)", n_buckets), n_shared
    )
    return (
        compute_country_scores(observations, catalog, countries)
        .withColumn(
            "earlier",
            lag(struct("year", "scores", "inequity_index")).over(country_window),
        )
        .filter("earlier IS NOT NULL")
        .withColumns({"n_shared": n_shared, "total": total_change, "real": real_change})
        .select(
            *CODE_YEAR,
            col("earlier.year").alias("previous_year"),
            "n_shared",
            snap_to_zero(col("total")).alias("total_change"),
            snap_to_zero(col("real")).alias("real_change"),
            snap_to_zero(col("total") - col("real")).alias("coverage_effect"),
        )
    )


def regional_rollup(
    observations: DataFrame, catalog: Catalog, countries: DataFrame
) -> DataFrame:
    """Return the unweighted and pupil-weighted mean index by subregion, region and world."""
    group_cols = ["year", "region_code", "subregion"]
    level_sql = "CASE grouping_id() WHEN 0 THEN 'subregion' WHEN 1 THEN 'region' ELSE 'world' END"
    metrics = {
        "n_countries": "count(*)",
        "mean_index": "avg(inequity_index)",
        "pupils": "sum(counted)",
        "weighted_index": "try_divide(sum(inequity_index * counted), sum(counted))",
    }
    return (
        regional_scores(observations, catalog, countries)
        .withColumn("counted", expr("greatest(pupils, 0)"))
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            expr(level_sql).alias("level"),
            *(expr(sql).alias(name) for name, sql in metrics.items()),
        )
        .select("year", "level", "region_code", "subregion", *metrics)
    )


def index_inequality(
    observations: DataFrame, catalog: Catalog, countries: DataFrame
) -> DataFrame:
    """Compute yearly exact percentiles, Gini coefficient and between-region variance share.

    Given each score's sorted position, percentiles and Gini reduce to weighted sums: in the sum of
    pairwise absolute differences, the score at position i of n has coefficient 2 * (2i - n - 1).
    """
    score = col("inequity_index")
    scores = regional_scores(observations, catalog, countries).select(
        "year", "region_code", score
    )
    weighted_terms = {
        name: score * percentile_weight(quantile)
        for name, quantile in _PERCENTILES.items()
    }
    weighted_terms["differences"] = score * expr("2 * position - group_size - 1")
    region_stats = (
        with_group_order(scores, ["year"], score)
        .groupBy("year", "region_code")
        .agg(
            count("*").alias("n"),
            F.sum(score).alias("total"),
            var_pop(score).alias("variance"),
            *(F.sum(term).alias(name) for name, term in weighted_terms.items()),
        )
    )
    year_window = Window.partitionBy("year")
    mean_deviation = col("total") / col("n") - F.sum("total").over(year_window) / F.sum(
        "n"
    ).over(year_window)
    ss_between = expr("sum(n * offset * offset)")
    ss_within = expr("sum(n * variance)")
    between_share = when(
        ss_between + ss_within >= _ZERO_VARIATION_TOLERANCE,
        ss_between / (ss_between + ss_within),
    )
    return (
        region_stats.withColumn("offset", mean_deviation)
        .groupBy("year")
        .agg(
            F.sum("n").alias("n_countries"),
            *(F.sum(name).alias(name) for name in _PERCENTILES),
            snap_to_zero(
                expr("try_divide(sum(differences), sum(n) * sum(total))")
            ).alias("gini"),
            snap_to_zero(between_share).alias("between_share"),
        )
    )


def rank_sensitivity(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    schemes: Mapping[str, Weights],
) -> DataFrame:
    """Return the best, worst and median rank of each index row across weighting schemes."""
    scores = index_weight_schemes(observations, catalog, countries, schemes)
    ranked = with_rank(
        scores.filter("inequity_index IS NOT NULL"),
        ["scheme", "year"],
        "inequity_index",
    )
    return ranked.groupBy(*AREA_YEAR_KEY).agg(
        count("*").alias("n_schemes"),
        F.min("rank").alias("best_rank"),
        F.max("rank").alias("worst_rank"),
        # The collected list stays small: one rank per scheme.
        array_median(collect_list("rank")).alias("median_rank"),
    )


def leave_one_bucket_out(
    observations: DataFrame, catalog: Catalog, countries: DataFrame
) -> DataFrame:
    """Compute the mean absolute score and rank change from excluding each bucket, per year."""
    bucket_scores = arrays_zip(
        catalog.bucket_names().alias("bucket"), col("scores").alias("own")
    )
    leave_one_out_sql = (
        "coalesce((inequity_index * n_buckets - own) / (n_buckets - 1), inequity_index)"
    )
    scenarios = (
        compute_country_scores(observations, catalog, countries)
        .select(*CODE_YEAR, "n_buckets", "inequity_index", inline(bucket_scores))
        .selectExpr(
            "bucket",
            *CODE_YEAR,
            f"n_buckets - int(own IS NOT NULL) >= {MIN_BUCKETS} AS is_kept",
            f"posexplode(array(inequity_index, {leave_one_out_sql})) AS (is_new, score)",
        )
    )
    shifts = (
        with_rank(scenarios, ["bucket", "year", "is_kept", "is_new"], "score")
        .groupBy("bucket", *CODE_YEAR, "is_kept")
        .agg(
            expr("max(score) - min(score) AS score"),
            expr("max(rank) - min(rank) AS rank"),
        )
    )
    return shifts.groupBy("bucket", "year").agg(
        expr("count_if(is_kept) AS n_kept"),
        expr("count_if(NOT is_kept) AS n_lost"),
        snap_to_zero(expr("avg(score) FILTER (WHERE is_kept)")).alias(
            "mean_score_shift"
        ),
        snap_to_zero(expr("avg(rank) FILTER (WHERE is_kept)")).alias("mean_rank_shift"),
    )
