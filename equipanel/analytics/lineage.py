"""Data lineage from index scores to their source files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, get

from equipanel.catalog import Catalog
from equipanel.functions.numbers import snap_to_zero
from equipanel.operators.countries import filter_aggregated_countries
from equipanel.operators.filters import drop_missing, filter_years
from equipanel.operators.joins import lookup_join
from equipanel.operators.scaling import (
    compute_indicator_ranges,
    with_measure,
    with_norm,
)
from equipanel.operators.scoring import (
    MIN_BUCKETS,
    aggregate_bucket_scores,
    require_min_buckets,
)
from equipanel.schema import INDEX_YEARS, AREA_YEAR_KEY, YearRange
from equipanel.session import checkpoint_df


def index_sources(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame | None,
    years: YearRange = INDEX_YEARS,
    min_buckets: int = MIN_BUCKETS,
) -> DataFrame:
    """Link each row of the equally weighted index to every `path` that supplies its observations.

    `weight` is the file's share of the score and `contribution` is the amount it adds. Across an
    index row's files, weights sum to 1 and contributions sum to the score. A file that only sets an
    indicator's minimum or maximum is not linked.
    """
    measured = with_measure(observations, catalog)
    ranges = compute_indicator_ranges(measured, countries)
    normalized = with_norm(filter_years(measured, *years), ranges, catalog)
    file_stats = (
        drop_missing(normalized, [*AREA_YEAR_KEY, "norm"])
        .groupBy(*AREA_YEAR_KEY, "path", "indicator_id")
        .agg(count("*").alias("n_figures"), avg("norm").alias("norm"))
    )
    file_stats = checkpoint_df(filter_aggregated_countries(file_stats, countries))
    profiles = aggregate_bucket_scores(file_stats, catalog, repeats="n_figures").drop(
        "scores"
    )
    bucket_row_count = get("row_counts", catalog.bucket_position())
    return (
        lookup_join(
            file_stats,
            checkpoint_df(require_min_buckets(profiles, min_buckets)),
            AREA_YEAR_KEY,
        )
        .withColumn("weight", col("n_figures") / (col("n_buckets") * bucket_row_count))
        .withColumn("contribution", snap_to_zero(col("weight") * col("norm")))
        .drop("norm", "row_counts", "n_buckets")
    )
