"""Data quality reports on rows that the index would otherwise silently drop, split or average."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
)

from equipanel.catalog import Catalog
from equipanel.functions.literals import explode_years
from equipanel.functions.numbers import has_value, is_finite, is_number, nan_to_null
from equipanel.functions.vectors import sum_slots
from equipanel.operators.layouts import VALUE_HEADERS
from equipanel.operators.reshape import union_indicators
from equipanel.operators.revisions import has_observation_key
from equipanel.operators.scoring import MIN_BUCKETS, build_bucket_profiles
from equipanel.operators.staged import get_year_columns
from equipanel.schema import CODE_YEAR, OBSERVATION_KEY, INDEX_YEARS, YearRange
from equipanel.sizing import materialize_in_small_tasks

_VALID_YEAR_RANGE = (1960, 2030)
# Gross rates include over-age pupils, so percentages can legitimately exceed 100.
_MAX_PERCENT = 200


def with_validation_reason(observations: DataFrame, catalog: Catalog) -> DataFrame:
    """Add `reason`: the first validation rule a row fails, or null. A missing `value` is valid."""
    value = nan_to_null(col("value"))
    exceeds_max_percent = (value > _MAX_PERCENT) & (catalog.field("unit") == "percent")
    rules = {
        "unknown_indicator": isnull("indicator_id") | ~catalog.lists_indicator(),
        "missing_code": _is_blank("country_iso3"),
        "missing_name": _is_blank("country_name"),
        "bad_year": isnull("year") | ~col("year").between(*_VALID_YEAR_RANGE),
        "infinite_value": ~is_finite(value),
        "out_of_range": (value < 0) | exceeds_max_percent,
    }
    reason = coalesce(*(when(is_violated, name) for name, is_violated in rules.items()))
    return observations.withColumn("reason", reason)


def unparsed_cells(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Count non-numeric value cells in staged sheets, grouped by pattern.

    The pattern replaces each run of digits with `9`, so `88,5` and `7,25` are grouped together.
    """

    def explode_value_cells(name: str, sheet: DataFrame) -> DataFrame:
        columns = get_year_columns(sheet) + [
            header for header in sheet.columns if header in VALUE_HEADERS
        ]
        cell = explode(array(*columns).cast("array<string>")).alias("cell")
        return sheet.select(lit(name).alias("source_table"), "indicator_id", cell)

    return (
        union_indicators(
            explode_value_cells(name, sheet) for name, sheet in sheets.items()
        )
        .filter(~is_number(col("cell")))
        .withColumn("pattern", regexp_replace("cell", "[0-9]+", "9"))
        .groupBy("source_table", "indicator_id", "pattern")
        .agg(count("*").alias("n_cells"), F.min("cell").alias("example"))
    )


def dropped_areas(observations: DataFrame, countries: DataFrame) -> DataFrame:
    """List codes dropped by the country filter, with any match after trimming and uppercasing."""
    spellings = observations.groupBy("country_iso3", "country_name").agg(
        count("*").alias("n_rows"), count_if(has_value(col("value"))).alias("n_values")
    )
    most_frequent = (
        "min(struct(-n_rows, country_name)) FILTER (WHERE country_name IS NOT NULL)"
    )
    areas = spellings.groupBy("country_iso3").agg(
        expr(most_frequent)["country_name"].alias("usual_name"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_values").alias("n_values"),
    )
    valid_codes = countries.selectExpr("country_iso3 AS likely_code")
    dropped = areas.join(valid_codes, expr("country_iso3 = likely_code"), "left_anti")
    return dropped.join(
        valid_codes, expr("upper(trim(country_iso3)) = likely_code"), "left"
    )


def conflicting_duplicates(observations: DataFrame) -> DataFrame:
    """Find observation keys with multiple distinct finite values. Exact duplicates don't conflict."""
    conflicts = (
        observations.filter(has_observation_key() & is_finite(col("value")))
        .groupBy(*OBSERVATION_KEY, "value")
        .agg(count("*").alias("copies"))
        .groupBy(*OBSERVATION_KEY)
        .agg(
            expr("sum(copies) AS n_rows"),
            expr("count(*) AS n_distinct"),
            expr("min(value) AS min_value"),
            expr("max(value) AS max_value"),
            expr("sum(value * copies) / sum(copies) AS mean_value"),
        )
        .filter("n_distinct > 1")
    )
    return materialize_in_small_tasks(conflicts, observations)


def spelling_splits(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    min_buckets: int = MIN_BUCKETS,
) -> DataFrame:
    """Find country-years whose buckets are split across multiple spellings of the country name."""
    main_name = expr("min(struct(-n_buckets, country_name)).country_name")
    return (
        build_bucket_profiles(observations, catalog, countries)
        .groupBy(*CODE_YEAR)
        .agg(
            count("*").alias("n_names"),
            _count_distinct_buckets(catalog).alias("n_buckets"),
            main_name.alias("main_name"),
            F.max("n_buckets").alias("main_buckets"),
            count_if(col("n_buckets") >= min_buckets).alias("n_index_rows"),
        )
        .filter("n_names > 1")
    )


def index_exclusions(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    years: YearRange = INDEX_YEARS,
) -> DataFrame:
    """Report why a country-year has no index: `no_data`, `one_bucket` or `split_names`."""
    # Wrap the name in a struct so null names still form a group and their buckets are counted.
    with_spelling = observations.withColumn("spelling", struct("country_name"))
    is_indexed = isnotnull("spelling.country_name") & (col("n_buckets") >= MIN_BUCKETS)
    bucket_coverage = (
        build_bucket_profiles(
            with_spelling, catalog, countries, (*CODE_YEAR, "spelling"), years
        )
        .groupBy(*CODE_YEAR)
        .agg(
            _count_distinct_buckets(catalog).alias("n_buckets"),
            bool_or(is_indexed).alias("indexed"),
        )
    )
    reason = "CASE n_buckets WHEN 0 THEN 'no_data' WHEN 1 THEN 'one_bucket' ELSE 'split_names' END"
    return (
        countries.select("country_iso3", explode_years(years))
        .join(bucket_coverage, list(CODE_YEAR), "left")
        .filter("indexed IS NOT TRUE")
        .fillna(0, ["n_buckets"])
        .select(*CODE_YEAR, "n_buckets", expr(reason).alias("reason"))
    )


def _is_blank(column: str) -> Column:
    return isnull(column) | (trim(column) == "")


def _count_distinct_buckets(catalog: Catalog) -> Column:
    """Return an aggregate expression counting the buckets scored in any of a group's profiles."""
    return sum_slots("max(int(scores[{i}] IS NOT NULL))", len(catalog.buckets)).cast(
        "bigint"
    )
