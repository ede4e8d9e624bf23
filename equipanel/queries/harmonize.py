"""Queries that harmonize landing files and staged sheets into observations."""

from pyspark.sql import DataFrame, SparkSession

from equipanel.operators import staged
from equipanel.operators.name_rules import NameRules
from equipanel.operators.sheets import sheet_layouts
from equipanel.plans.harmonize import (
    audit_landing,
    harmonize,
    harmonize_format,
    harmonize_sheets,
)
from equipanel.plans.index import store_index
from equipanel.plans.lineage import write_lineage
from equipanel.queries import shared_sql as sql
from equipanel.session import new_scratch_path
from equipanel.sources import landing
from equipanel.sources.tables import InputTables


def harmonize_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the observation store from the preferred source files in each landing folder."""
    tables = InputTables(spark, tables_dir)
    store_path = f"{new_scratch_path(spark, 'harmonize')}/observations"
    return harmonize(
        spark, tables.landing_files, store_path, tables.catalog, tables.aliases
    )


def harmonize_unlisted_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the store, resolving unlisted names or keeping them as codes, and score all areas."""
    tables = InputTables(spark, tables_dir)
    scratch_dir = new_scratch_path(spark, "harmonize")
    path = f"{scratch_dir}/observations"
    rules = NameRules(recognize=True, keep=True)
    store = harmonize(
        spark, tables.landing_files, path, tables.catalog, tables.aliases, rules
    )
    store_index(spark, path, f"{scratch_dir}/index", tables.catalog, countries=None)
    return store


def trace_index_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the lineage of each score: its source files and their weights and contributions."""
    tables = InputTables(spark, tables_dir)
    path = new_scratch_path(spark, "lineage")
    lookups = (tables.catalog, tables.countries, tables.aliases)
    return write_lineage(spark, tables.landing_files, path, *lookups)


# Expects harmonized `observations` with a `path` column identifying the source file.
SOURCES_OF_SCORES_SQL = f"""
    SELECT {sql.NAME_YEAR_KEY}, path, indicator_id, count(*) AS n_figures,
        sum(1 / (n_buckets * n_rows)) AS weight,
        {sql.snap_to_zero("sum(norm / (n_buckets * n_rows))")} AS contribution
    FROM {sql.scored_rows()}
    JOIN {sql.buckets(sql.NAME_YEAR_KEY)} USING ({sql.NAME_YEAR_KEY}, bucket)
    JOIN {sql.index(sql.NAME_YEAR_KEY)} USING ({sql.NAME_YEAR_KEY})
    GROUP BY {sql.NAME_YEAR_KEY}, path, indicator_id
"""


def harmonize_bank_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse observations from all World Bank ZIP archives, which already include country codes."""
    return _harmonize_format(InputTables(spark, tables_dir), "zip", aliases=None)


def harmonize_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse observations from all CSV files, detecting each file's layout from its header."""
    tables = InputTables(spark, tables_dir)
    return _harmonize_format(tables, "csv", tables.aliases)


def harmonize_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse observations from the first sheet of each downloaded workbook."""
    tables = InputTables(spark, tables_dir)
    return _harmonize_format(tables, "xlsx", tables.aliases)


def _harmonize_format(
    tables: InputTables, file_format: str, aliases: DataFrame | None
) -> DataFrame:
    spark, files = tables.spark, tables.landing_files
    report_path = new_scratch_path(spark, "unreadable")
    return harmonize_format(
        spark, files, file_format, report_path, tables.catalog, aliases
    )


def detect_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect the layout and column mapping of each readable CSV file and workbook."""
    tables = InputTables(spark, tables_dir)
    blocks = landing.decode_formats(tables.landing_files, tables.catalog, "csv", "xlsx")
    return sheet_layouts(blocks)


def audit_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the ingestion status and observation count of each landing file."""
    tables = InputTables(spark, tables_dir)
    quarantine_path = new_scratch_path(spark, "quarantine")
    return audit_landing(spark, tables.landing_files, quarantine_path, tables.catalog)


def select_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the file to load for each folder and indicator, or null if the source is missing."""
    tables = InputTables(spark, tables_dir)
    return landing.select_sources(tables.landing_files, tables.catalog)


SELECT_SOURCES_SQL = """
    WITH folders AS (
        SELECT DISTINCT split_part(path, '/', 1) AS folder FROM landing_files WHERE path LIKE '%/%'
    ), names (source, prefix, extension, preference) AS (
        VALUES ('WorldBank', '/wb_', 'zip', 1), ('UNESCO', '/unesco/', 'xlsx', 1),
            ('UNESCO', '/unesco/', 'xls', 2), ('UNESCO', '/unesco/', 'csv', 3)
    )
    SELECT folder, indicator_id,
        arg_min(path, preference) FILTER (path IS NOT NULL) AS path,
        arg_min(extension, preference) FILTER (path IS NOT NULL) AS file_format,
        count(path) AS n_candidates
    FROM folders CROSS JOIN indicator_catalog
    LEFT JOIN names USING (source)
    LEFT JOIN landing_files ON path = folder || prefix || indicator_id || '.' || extension
    GROUP BY folder, indicator_id
"""


def _observations_sql(
    cells_query: str,
    code_col: str,
    name_col: str,
    year: str = "try_cast(substr(header, 2) AS INT)",
    unit: str = "unit",
    source: str = "UNESCO",
    breakdown: tuple[str, str] = ("NULL", "NULL"),
) -> str:
    return f"""
        SELECT {code_col} AS country_iso3, {name_col} AS country_name, {year} AS year, indicator_id,
            {sql.number("cell")} AS value, {unit} AS unit, '{source}' AS source,
            {breakdown[0]}::VARCHAR AS disagg_type, {breakdown[1]}::VARCHAR AS disagg_value,
            false AS is_imputed, NULL::VARCHAR AS obs_status
        FROM ({cells_query}) JOIN indicator_catalog USING (indicator_id)
    """


def _cells_sql(table: str, columns: str = "'^y[0-9]{4}$'") -> str:
    return f"SELECT * FROM {table} UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS({columns})))"


def tidy_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert the staged long-format sheet to the observation schema."""
    tables = InputTables(spark, tables_dir)
    return staged.tidy_long_sheet(tables.read("raw_long"), tables.catalog)


TIDY_LONG_SQL = _observations_sql(
    "SELECT *, obs_value AS cell FROM raw_long",
    "ref_area",
    "location_name",
    year=f"try_cast(trunc({sql.number('time_period')}) AS INT)",
)


def tidy_bank_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot the staged World Bank sheet, including placeholder rows from its text columns."""
    tables = InputTables(spark, tables_dir)
    return staged.tidy_bank_sheet(tables.read("raw_bank_wide"), tables.catalog)


TIDY_BANK_WIDE_SQL = _observations_sql(
    _cells_sql("raw_bank_wide", "* EXCLUDE (indicator_id, country_name, country_code)"),
    "country_code",
    "country_name",
    source="WorldBank",
)


def tidy_plain_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot the staged wide-format sheet into observations, using its country code column."""
    tables = InputTables(spark, tables_dir)
    return staged.tidy_plain_sheet(tables.read("raw_plain_wide"), tables.catalog)


TIDY_PLAIN_WIDE_SQL = _observations_sql(_cells_sql("raw_plain_wide"), "code", "country")


def tidy_portal_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivot the staged portal sheet into observations, looking up country codes by name."""
    tables = InputTables(spark, tables_dir)
    sheet = tables.read("raw_portal_wide")
    return staged.tidy_portal_sheet(sheet, tables.catalog, tables.aliases)


_PORTAL_CELLS = f"""
    SELECT * FROM ({_cells_sql("raw_portal_wide")})
    LEFT JOIN (
        SELECT {sql.fold("alias")} AS fold, min(country_iso3) AS code FROM country_aliases
        GROUP BY fold HAVING count(DISTINCT country_iso3) = 1
    ) ON fold = {sql.fold("geo_area_name")}
"""
TIDY_PORTAL_WIDE_SQL = _observations_sql(
    _PORTAL_CELLS, "code", "geo_area_name", unit="units"
)


def tidy_portal_breakdowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like `tidy_portal_wide`, but keep sex, location, wealth and disability breakdown labels."""
    tables = InputTables(spark, tables_dir)
    sheet = tables.read("raw_portal_wide")
    return staged.tidy_portal_sheet(
        sheet, tables.catalog, tables.aliases, keep_breakdowns=True
    )


TIDY_PORTAL_BREAKDOWNS_SQL = _observations_sql(
    f"""
    SELECT *, [
        pair FOR pair IN [
            ['sex', lower(trim(sex, ' '))], ['location', lower(trim(locality, ' '))],
            ['wealth', lower(trim(wealth, ' '))], ['disability', lower(trim(disability, ' '))]
        ] IF pair[2] NOT IN ('', 'bothsex', 'allarea', 'total')
    ] AS marks
    FROM ({_PORTAL_CELLS})
    """,
    "code",
    "geo_area_name",
    unit="units",
    breakdown=(
        "nullif(array_to_string([mark[1] FOR mark IN marks], '|'), '')",
        "nullif(array_to_string([mark[2] FOR mark IN marks], '|'), '')",
    ),
)


def harmonize_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the observation store from all four staged sheets."""
    tables = InputTables(spark, tables_dir)
    store_path = new_scratch_path(spark, "observations")
    return harmonize_sheets(
        tables.staged_sheets, store_path, tables.catalog, tables.aliases
    )


HARMONIZE_STAGED_SQL = " UNION ALL ".join(
    [TIDY_BANK_WIDE_SQL, TIDY_PORTAL_WIDE_SQL, TIDY_PLAIN_WIDE_SQL, TIDY_LONG_SQL]
)
