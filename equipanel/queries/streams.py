"""Queries that replay a table through a streaming job, restarting the job between input batches."""

from pyspark.sql import DataFrame, SparkSession

from equipanel.queries import shared_sql as sql
from equipanel.queries.index import BUILD_INDEX_SQL
from equipanel.queries.revisions import LATEST_REVISIONS
from equipanel.session import new_scratch_path
from equipanel.sources.tables import InputTables
from equipanel.streaming.job import replay
from equipanel.streaming.landing import LandingStream
from equipanel.streaming.observations import CoverageStream, IndexStream
from equipanel.streaming.revisions import (
    ArrivalsStream,
    BreachStream,
    CurrentValuesStream,
)


def stream_harmonize_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally ingest landing files into the observation store, with each row's source file."""
    tables = InputTables(spark, tables_dir)
    job = LandingStream(
        spark, new_scratch_path(spark, "landing"), tables.catalog, tables.aliases
    )
    return replay(job, tables.landing_files)


def stream_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally update the indicator and value counts per country and year."""
    tables = InputTables(spark, tables_dir)
    job = CoverageStream(
        spark, new_scratch_path(spark, "coverage"), tables.catalog, tables.countries
    )
    return replay(job, tables.observations)


STREAM_COVERAGE_SQL = f"""
    SELECT {sql.NAME_YEAR_KEY}, count(DISTINCT indicator_id) FILTER ({sql.HAS_VALUE}) AS available_count,
        count(*) FILTER ({sql.HAS_VALUE}) AS n_values
    FROM {sql.measured_rows()} WHERE country_name IS NOT NULL AND year IS NOT NULL GROUP BY {sql.NAME_YEAR_KEY}
"""


def stream_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally update the composite index as observations arrive."""
    tables = InputTables(spark, tables_dir)
    job = IndexStream(
        spark, new_scratch_path(spark, "index"), tables.catalog, tables.countries
    )
    return replay(job, tables.observations)


STREAM_INDEX_SQL = BUILD_INDEX_SQL


def stream_current_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track the latest value per observation key, handling late and duplicate messages."""
    job = CurrentValuesStream(spark, new_scratch_path(spark, "current-values"))
    return replay(job, InputTables(spark, tables_dir).revisions)


STREAM_CURRENT_VALUES_SQL = f"""
    SELECT {sql.OBSERVATION_KEY_COLUMNS}, revision_id, released_at, {sql.VALUE_OR_NULL} AS value
    FROM {LATEST_REVISIONS}
"""


def stream_release_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count total, missing-value and late messages per release and arrival day."""
    job = ArrivalsStream(spark, new_scratch_path(spark, "arrivals"))
    return replay(job, InputTables(spark, tables_dir).revisions)


STREAM_RELEASE_ARRIVALS_SQL = f"""
    SELECT indicator_id, released_at, make_timestamp(epoch_us(received_at))::DATE AS received_day,
        count(*) AS n_messages, count(*) FILTER (NOT {sql.HAS_VALUE}) AS n_missing,
        count(*) FILTER (epoch_us(received_at) - epoch_us(released_at) > 168 * 3600e6) AS n_late
    FROM (SELECT DISTINCT * FROM revisions) GROUP BY indicator_id, released_at, received_day
"""


def stream_bound_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit one alert for each incoming value outside its indicator's stored range."""
    tables = InputTables(spark, tables_dir)
    job = BreachStream(spark, new_scratch_path(spark, "breaches"), *tables.panel)
    return replay(job, tables.revisions)


STREAM_BOUND_BREACHES_SQL = f"""
    SELECT DISTINCT revision_id, indicator_id, country_iso3, year, value,
        CASE WHEN x < low THEN 'below' ELSE 'above' END AS side,
        CASE WHEN x < low THEN low ELSE high END AS bound
    FROM {sql.measured_rows("revisions")}
    JOIN (SELECT indicator_id, min(x) AS low, max(x) AS high FROM {sql.measured_rows()} GROUP BY ALL)
        USING (indicator_id)
    WHERE x < low OR x > high
"""
