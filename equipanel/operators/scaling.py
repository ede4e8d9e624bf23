"""Min-max normalization of observations to the range [0, 1].

Each indicator's range is computed over all recognized countries and all years, including rows that
are later filtered out by year or name. Ranges are aggregated in a separate pass and the result, one
row per catalog indicator, is broadcast; a window would put each indicator on a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, try_divide, when

from equipanel.catalog import Catalog
from equipanel.functions.literals import generate_literal_rows
from equipanel.functions.numbers import (
    clamp,
    finite_or_null,
    nan_to_null,
    parity_goodness,
)
from equipanel.operators.countries import filter_countries, filter_aggregated_countries
from equipanel.operators.filters import drop_missing
from equipanel.operators.joins import lookup_join
from equipanel.schema import AREA_YEAR_KEY
from equipanel.session import checkpoint_df


def attach_catalog(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Filter to catalog indicators and add the `bucket` and `export_name` columns."""
    catalog_cols = {name: catalog.field(name) for name in ("bucket", "export_name")}
    return df.filter(catalog.lists_indicator()).withColumns(catalog_cols)


def with_measure(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Filter to catalog indicators and add `x`, the measure to normalize.

    `x` is the raw value, or its closeness to 1 under parity scoring. Non-finite values give null.
    """
    value = finite_or_null(col("value"))
    x = when(_uses_scoring(catalog, "parity"), parity_goodness(value)).otherwise(value)
    return observations.filter(catalog.lists_indicator()).withColumn("x", x)


def compute_indicator_ranges(
    measures_df: DataFrame,
    countries: DataFrame | None,
    group_cols: Sequence[str] = ("indicator_id",),
) -> DataFrame:
    """Compute `n_rows`, `n_finite`, `min_x` and `max_x` per indicator over recognized countries."""
    keys = group_cols if countries is None else ("country_iso3", *group_cols)
    ranges = measures_df.groupBy(*keys).agg(
        expr("count(*) AS n_rows"),
        expr("count(x) AS n_finite"),
        expr("min(x) AS min_x"),
        expr("max(x) AS max_x"),
    )
    if countries is None:
        return ranges
    country_ranges = filter_aggregated_countries(ranges, countries)
    return country_ranges.groupBy(*group_cols).agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n_finite) AS n_finite"),
        expr("min(min_x) AS min_x"),
        expr("max(max_x) AS max_x"),
    )


def is_scalable() -> Column:
    """Return whether `min_x` is below `max_x`, which requires at least two distinct values."""
    return expr("coalesce(min_x < max_x, false)")


def minmax_scale(x: Column, lower_is_better: Column) -> Column:
    """Scale `x` from [`min_x`, `max_x`] to [0, 1], where 1 is best.

    If the range is degenerate, every row scores 0, even if `x` is null or lower is better.
    """
    min_x, max_x = col("min_x"), col("max_x")
    scaled = try_divide(clamp(x, min_x, max_x) - min_x, max_x - min_x)
    return when(~is_scalable(), 0.0).when(lower_is_better, 1 - scaled).otherwise(scaled)


def normalize_indicator(catalog: Catalog) -> Column:
    """Scale `x` using the indicator's scoring direction from the catalog."""
    return minmax_scale(col("x"), _uses_scoring(catalog, "lower"))


def attach_ranges(measures_df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add `min_x` and `max_x` from `ranges`, which has at most one row per catalog indicator."""
    bounds_df = ranges.select("indicator_id", "min_x", "max_x")
    return measures_df.join(broadcast(bounds_df), "indicator_id", "left")


def with_norm(measures_df: DataFrame, ranges: DataFrame, catalog: Catalog) -> DataFrame:
    """Add `norm`, the value of `x` scaled by its indicator's range."""
    return attach_ranges(measures_df, ranges).withColumn(
        "norm", normalize_indicator(catalog)
    )


def score_indicators(
    observations: DataFrame, catalog: Catalog, countries: DataFrame | None
) -> DataFrame:
    """Return country observations with `bucket` and `norm`, dropping rows with no year or score."""
    measures_df = with_measure(observations, catalog)
    ranges = compute_indicator_ranges(measures_df, countries)
    scored_df = with_norm(filter_countries(measures_df, countries), ranges, catalog)
    return drop_missing(scored_df, ["year", "norm"]).select(
        *AREA_YEAR_KEY,
        "indicator_id",
        nan_to_null(col("value")).alias("value"),
        catalog.field("bucket").alias("bucket"),
        "norm",
    )


def compute_normalization_bounds(
    observations: DataFrame, catalog: Catalog, countries: DataFrame | None
) -> DataFrame:
    """Return the range of every catalog indicator, flagging those that cannot be scaled."""
    ranges = compute_indicator_ranges(with_measure(observations, catalog), countries)
    return (
        generate_literal_rows(observations.sparkSession, catalog.explode_ids())
        .join(ranges, "indicator_id", "left")
        .fillna(0, ["n_rows", "n_finite"])
        .withColumn("is_degenerate", ~is_scalable())
    )


def minmax_normalize(
    df: DataFrame, column: str, group_cols: Sequence[str], higher_is_better: bool = True
) -> DataFrame:
    """Add `norm` by min-max scaling `column` per group, using the same rules as for indicators."""
    x = finite_or_null(col(column))
    ranges = df.groupBy(*group_cols).agg(
        F.min(x).alias("min_x"), F.max(x).alias("max_x")
    )
    joined_df = lookup_join(df, checkpoint_df(ranges), group_cols, nulls_match=True)
    norm = minmax_scale(x, lit(not higher_is_better))
    return joined_df.withColumn("norm", norm).drop("min_x", "max_x")


def _uses_scoring(catalog: Catalog, scoring: str) -> Column:
    indicator_ids = [
        entry.indicator_id for entry in catalog if entry.scoring == scoring
    ]
    return col("indicator_id").isin(indicator_ids)
