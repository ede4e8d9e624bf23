"""Queries that run a single pipeline step in isolation, for inspection and reuse."""

from pyspark.sql import DataFrame, SparkSession

from equipanel.catalog import DEFAULT_CATALOG
from equipanel.operators import countries, coverage, filters, ranking, scaling, scoring
from equipanel.queries import shared_sql as sql
from equipanel.queries.shared_sql import NAME_YEAR_KEY, OBSERVATION_COLUMNS
from equipanel.schema import INDEX_YEARS, AREA_YEAR_KEY
from equipanel.sources import store
from equipanel.sources.tables import InputTables

_OUTPUT_COLUMNS = (*AREA_YEAR_KEY, "indicator_id", "value")
_HAS_KEY = f"{sql.HAS_OBSERVATION_KEY} AND country_name IS NOT NULL"


def read_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the observations of the six standard indicators."""
    path = InputTables(spark, tables_dir).path("observations")
    return store.read_indicators(spark, path, DEFAULT_CATALOG.ids).select(
        *_OUTPUT_COLUMNS
    )


READ_INDICATORS_SQL = f"""
    SELECT {NAME_YEAR_KEY}, indicator_id, value FROM observations
    WHERE indicator_id IN ({sql.STANDARD_IDS})
"""


def filter_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter observations to the years covered by the index."""
    return filters.filter_years(
        InputTables(spark, tables_dir).observations, *INDEX_YEARS
    )


FILTER_YEARS_SQL = f"""
    SELECT {OBSERVATION_COLUMNS} FROM observations WHERE year BETWEEN 2015 AND 2024
"""


def drop_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop placeholder observations, which have a missing year or value."""
    return filters.drop_missing(
        InputTables(spark, tables_dir).observations, ["year", "value"]
    )


DROP_MISSING_SQL = f"""
    SELECT {OBSERVATION_COLUMNS} FROM observations WHERE year IS NOT NULL AND {sql.HAS_VALUE}
"""


def keep_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter observations to recognized countries, excluding aggregates and unknown codes."""
    tables = InputTables(spark, tables_dir)
    return countries.filter_countries(tables.observations, tables.countries)


KEEP_COUNTRIES_SQL = (
    f"SELECT {OBSERVATION_COLUMNS} FROM observations WHERE {sql.IS_COUNTRY}"
)


def attach_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner join observations for all areas to the catalog, adding bucket and export name."""
    tables = InputTables(spark, tables_dir)
    return scaling.attach_catalog(
        tables.observations.select(*_OUTPUT_COLUMNS), tables.catalog
    )


ATTACH_CATALOG_SQL = f"""
    SELECT {NAME_YEAR_KEY}, indicator_id, value, bucket, export_name FROM {sql.measured_rows(areas="true")}
"""


def minmax_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min-max normalize values to [0, 1] per indicator and year.

    Unlike the index, which pools all years, this compares areas within the same year.
    """
    observations_df = InputTables(spark, tables_dir).observations.select(
        *_OUTPUT_COLUMNS
    )
    return scaling.minmax_normalize(observations_df, "value", ["indicator_id", "year"])


MINMAX_NORMALIZE_SQL = f"""
    SELECT {NAME_YEAR_KEY}, indicator_id, value,
        CASE WHEN min(x) OVER w < max(x) OVER w
            THEN (x - min(x) OVER w) / (max(x) OVER w - min(x) OVER w) ELSE 0 END AS norm
    FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS x FROM observations)
    WINDOW w AS (PARTITION BY indicator_id, year)
"""


def bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the buckets per country and year, before the minimum bucket threshold is applied."""
    return scoring.build_bucket_profiles(*InputTables(spark, tables_dir).panel).select(
        *AREA_YEAR_KEY, "n_buckets"
    )


BUCKET_COUNTS_SQL = (
    f"SELECT {NAME_YEAR_KEY}, n_buckets FROM {sql.index(NAME_YEAR_KEY, minimum=1)}"
)


def coverage_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag whether each area, year and indicator has a value, including non-catalog indicators."""
    return coverage.coverage_flags(InputTables(spark, tables_dir).observations)


COVERAGE_FLAGS_SQL = f"""
    SELECT {NAME_YEAR_KEY}, indicator_id, bool_or({sql.HAS_VALUE}) AS has_value
    FROM observations WHERE {_HAS_KEY} GROUP BY ALL
"""


def coverage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count non-missing values per area and year, across all areas and indicators."""
    return coverage.coverage_counts(InputTables(spark, tables_dir).observations)


COVERAGE_COUNTS_SQL = f"""
    SELECT {NAME_YEAR_KEY}, count(*) AS n_values FROM observations WHERE {sql.HAS_VALUE} GROUP BY ALL
"""


def distinct_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows for each distinct year in the store, which helps spot mistyped years."""
    non_null_years_df = filters.drop_missing(
        InputTables(spark, tables_dir).observations, ["year"]
    )
    return ranking.distinct_years(non_null_years_df)


DISTINCT_YEARS_SQL = """
    SELECT year, count(*) AS n_rows FROM observations WHERE year IS NOT NULL GROUP BY year
"""
