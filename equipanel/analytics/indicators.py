"""Cross-indicator reports: wide-format panel, parity ratios, correlations and quantiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    expr,
    get,
    percentile_approx,
    try_divide,
    try_element_at,
    when,
)

from equipanel.analytics.series import filter_finite_observations
from equipanel.catalog import Catalog, to_column_name
from equipanel.functions.literals import typed_literal
from equipanel.functions.numbers import EPSILON, clamp, parity_goodness
from equipanel.functions.vectors import array_over_slots
from equipanel.operators.countries import filter_countries, filter_aggregated_countries
from equipanel.schema import CODE_YEAR, INDEX_YEARS, REPORT_YEARS, SERIES_KEY, YearRange

# Maps each breakdown to (typically disadvantaged group, reference group).
PARITY_GROUPS = {
    "sex": ("female", "male"),
    "location": ("rural", "urban"),
    "wealth": ("poorest", "richest"),
    "disability": ("disabled", "not_disabled"),
}

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Correlations per block, small enough for the aggregation buffers to fit whole-stage codegen.
_STRIP_WIDTH = 4


def indicator_panel(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    years: YearRange = REPORT_YEARS,
) -> DataFrame:
    """Pivot to one row per country and year, with each indicator's mean raw value as a column."""
    columns = [
        col("means")[i].alias(to_column_name(name))
        for i, name in enumerate(catalog.ids)
    ]
    means = _indicator_means(observations, catalog, years)
    return means.join(countries, "country_iso3").select(
        *CODE_YEAR, "name_short", *columns
    )


def parity_group_number() -> Column:
    """Return the position (1 or 2) of a row's group in its breakdown's `PARITY_GROUPS` pair."""
    groups = try_element_at(
        typed_literal(PARITY_GROUPS, "map<string,array<string>>"), "disagg_type"
    )
    return array_position(groups, col("disagg_value"))


def breakdown_parity(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    years: YearRange = REPORT_YEARS,
) -> DataFrame:
    """Compute the ratio of the two groups' mean values wherever a breakdown reports both."""
    means = (
        filter_finite_observations(observations, catalog, years)
        .filter(col("disagg_type").isin(*PARITY_GROUPS))
        .withColumn("side", parity_group_number())
        .groupBy(*SERIES_KEY, "year", "disagg_type")
        .agg(
            expr("avg(value) FILTER (WHERE side = 1) AS group_value"),
            expr("avg(value) FILTER (WHERE side = 2) AS other_value"),
        )
    )
    parity = try_divide("group_value", "other_value")
    return (
        filter_aggregated_countries(means, countries)
        .filter("group_value IS NOT NULL AND other_value IS NOT NULL")
        .withColumns({"parity": parity, "goodness": parity_goodness(parity)})
    )


def indicator_correlations(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    years: YearRange = INDEX_YEARS,
) -> DataFrame:
    """Compute the Pearson correlation of each indicator pair over the country-years with both.

    To avoid a self-join, each yearly value is paired with the array of all values for its country
    and year, then aggregated into its indicator's row of the correlation matrix in column blocks.
    """
    other_value = "get(means, strip + {i})"
    pair_filter = f"FILTER (WHERE {other_value} IS NOT NULL)"
    moments = f"""struct(
        count({other_value}) AS n_pairs,
        covar_pop(own, {other_value}) AS covariance,
        stddev_pop(own) {pair_filter} * stddev_pop({other_value}) AS spread,
        least(max(own) {pair_filter} - min(own) {pair_filter}, max({other_value}) - min({other_value})) AS span
    )"""
    matrix = (
        filter_aggregated_countries(
            _indicator_means(observations, catalog, years), countries
        )
        .selectExpr("means", "posexplode(means) AS (slot, own)")
        .filter("own IS NOT NULL AND slot + 1 < size(means)")
        .selectExpr(
            "*",
            f"explode(sequence(slot + 1, size(means) - 1, {_STRIP_WIDTH})) AS strip",
        )
        .groupBy("slot", "strip")
        .agg(array_over_slots(moments, _STRIP_WIDTH).alias("entries"))
        .selectExpr("slot", "strip", "posexplode(entries) AS (at, entry)")
        .selectExpr("slot", "strip + at AS other_slot", "entry.*")
    )
    ids = catalog.indicator_ids()
    correlation = clamp(try_divide("covariance", "spread"), -1.0, 1.0)
    return matrix.filter("n_pairs > 0").select(
        get(ids, "slot").alias("indicator_a"),
        get(ids, "other_slot").alias("indicator_b"),
        "n_pairs",
        when(col("span") >= EPSILON, correlation).alias("correlation"),
    )


def approx_quantiles(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    years: YearRange = REPORT_YEARS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles per indicator and year using mergeable sketches with bounded rank error."""
    estimates = percentile_approx(
        "value", list(_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        filter_countries(
            filter_finite_observations(observations, catalog, years), countries
        )
        .groupBy("indicator_id", "year")
        .agg(
            count("*").alias("n_values"),
            *(estimates[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def _indicator_means(
    observations: DataFrame, catalog: Catalog, years: YearRange
) -> DataFrame:
    """Return a `means` array of yearly values per country code and year, in `Catalog.ids` order."""
    position = catalog.indicator_position()
    means = array_over_slots("avg(value) FILTER (WHERE slot = {i})", len(catalog.ids))
    finite_rows = filter_finite_observations(observations, catalog, years).withColumn(
        "slot", position
    )
    return finite_rows.groupBy(*CODE_YEAR).agg(means.alias("means"))
