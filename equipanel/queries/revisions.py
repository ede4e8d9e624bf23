"""Queries that apply data revisions and track changes across releases."""

from pyspark.sql import DataFrame, SparkSession

from equipanel.operators import revisions
from equipanel.operators.scoring import build_index
from equipanel.plans import revise
from equipanel.queries import shared_sql as sql
from equipanel.queries.index import materialize_index
from equipanel.queries.publish import scratch_publisher
from equipanel.queries.shared_sql import OBSERVATION_KEY_COLUMNS, OBSERVATION_COLUMNS
from equipanel.session import new_scratch_path
from equipanel.sources.store import write_indicators
from equipanel.sources.tables import InputTables

LATEST_REVISIONS = f"""(
    SELECT * FROM revisions WHERE {sql.HAS_OBSERVATION_KEY}
    QUALIFY row_number()
        OVER (PARTITION BY {OBSERVATION_KEY_COLUMNS} ORDER BY released_at DESC, revision_id DESC) = 1
)"""
_VALUES_BY_RELEASE = f"""(
    SELECT {OBSERVATION_KEY_COLUMNS}, released_at, {sql.VALUE_OR_NULL} AS value
    FROM revisions WHERE {sql.HAS_OBSERVATION_KEY}
    QUALIFY row_number() OVER (PARTITION BY {OBSERVATION_KEY_COLUMNS}, released_at ORDER BY revision_id DESC) = 1
)"""


def _create_temp_store(tables: InputTables) -> str:
    """Copy the observations to a temporary store so the input table is not modified."""
    path = new_scratch_path(tables.spark, "observations")
    write_indicators(tables.observations, path)
    return path


def replace_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite each republished indicator with its latest release and return the store."""
    tables = InputTables(spark, tables_dir)
    return revise.replace_indicators(tables.revisions, _create_temp_store(tables))


REPLACE_INDICATORS_SQL = f"""
    SELECT {OBSERVATION_COLUMNS} FROM observations ANTI JOIN revisions USING (indicator_id)
    UNION ALL
    SELECT {OBSERVATION_COLUMNS} FROM (SELECT DISTINCT * FROM revisions)
    QUALIFY released_at = max(released_at) OVER (PARTITION BY indicator_id)
"""


def upsert_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the latest revision for each observation key and return the store."""
    tables = InputTables(spark, tables_dir)
    quarantine_path = new_scratch_path(spark, "quarantine")
    merged = revise.upsert_revisions(
        tables.revisions, _create_temp_store(tables), quarantine_path
    )
    return merged.drop("released_at")


UPSERT_REVISIONS_SQL = f"""
    WITH winners AS {LATEST_REVISIONS}
    SELECT {OBSERVATION_COLUMNS}, revision_id FROM winners
    UNION ALL
    SELECT {OBSERVATION_COLUMNS}, NULL FROM observations o ANTI JOIN winners w
        ON o.indicator_id = w.indicator_id AND o.country_iso3 = w.country_iso3 AND o.year = w.year
        AND o.disagg_type IS NOT DISTINCT FROM w.disagg_type
        AND o.disagg_value IS NOT DISTINCT FROM w.disagg_value
"""


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return each observation's versions with their validity periods (SCD Type 2)."""
    revisions_df = InputTables(spark, tables_dir).revisions
    return revise.write_revision_history(
        revisions_df, new_scratch_path(spark, "history")
    )


REVISION_HISTORY_SQL = f"""
    WITH starts AS (
        SELECT * FROM {_VALUES_BY_RELEASE} WINDOW w AS (PARTITION BY {OBSERVATION_KEY_COLUMNS} ORDER BY released_at)
        QUALIFY row_number() OVER w = 1 OR value IS DISTINCT FROM lag(value) OVER w
    )
    SELECT {OBSERVATION_KEY_COLUMNS}, (row_number() OVER v)::INT AS version, value, released_at AS valid_from,
        lead(released_at) OVER v AS valid_to
    FROM starts WINDOW v AS (PARTITION BY {OBSERVATION_KEY_COLUMNS} ORDER BY released_at)
"""


def release_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the values added, removed and changed in each release relative to the previous one."""
    return revisions.release_diff(InputTables(spark, tables_dir).revisions)


RELEASE_DIFF_SQL = f"""
    WITH releases AS (
        SELECT *, row_number() OVER (PARTITION BY indicator_id ORDER BY released_at) AS edition
        FROM (SELECT DISTINCT indicator_id, released_at FROM revisions)
    ), present AS (
        SELECT * FROM {_VALUES_BY_RELEASE} JOIN releases USING (indicator_id, released_at)
        WHERE isfinite(value)
    ), compared AS (
        SELECT {OBSERVATION_KEY_COLUMNS}, edition, max(present_value) AS a, max(earlier_value) AS b FROM (
            SELECT {OBSERVATION_KEY_COLUMNS}, edition, value AS present_value, NULL AS earlier_value FROM present
            UNION ALL
            SELECT {OBSERVATION_KEY_COLUMNS}, edition + 1, NULL, value FROM present
        ) GROUP BY ALL
    )
    SELECT indicator_id, released_at, count(a) FILTER (b IS NULL) AS n_added,
        count(b) FILTER (a IS NULL) AS n_removed, count(*) FILTER (a != b) AS n_changed,
        count(*) FILTER (a = b) AS n_same, avg(abs(a - b)) FILTER (a != b) AS mean_change
    FROM releases LEFT JOIN compared USING (indicator_id, edition)
    GROUP BY indicator_id, released_at
"""


def refresh_index_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the index, apply the latest releases and return the change set for BI tools."""
    tables = InputTables(spark, tables_dir)
    publisher = scratch_publisher(tables)
    if old_index_path := materialize_index(tables):
        publisher.index(old_index_path)
    revised_df = revisions.apply_latest_releases(tables.observations, tables.revisions)
    new_index_df = build_index(revised_df, tables.catalog, tables.countries)
    return publisher.update_index(
        new_index_df, f"{publisher.out_dir}/inequity_index_changes"
    )


REFRESH_INDEX_CHANGES_SQL = f"""
    SELECT ISO3, Country, Year,
        CASE WHEN a.InequityIndex IS NULL THEN 'insert'
            WHEN b.InequityIndex IS NULL THEN 'delete' ELSE 'update' END AS change_type,
        a.InequityIndex AS old_index, b.InequityIndex AS new_index
    FROM {sql.index_extract()} a
    FULL JOIN {sql.index_extract(sql.scored_rows(f"({REPLACE_INDICATORS_SQL})"))} b
        USING (ISO3, Country, Year)
    WHERE a.InequityIndex IS DISTINCT FROM b.InequityIndex
"""
