"""Queries on country names and codes."""

from pyspark.sql import DataFrame, SparkSession

from equipanel.analytics import free_names, names
from equipanel.queries import shared_sql as sql
from equipanel.sources.tables import InputTables

_NORMALIZED_NAMES = f"""(
    SELECT country_name, {sql.fold("country_name")} AS fold, count(*) AS n_rows
    FROM observations WHERE country_name IS NOT NULL GROUP BY country_name
)"""
_NORMALIZED_ALIASES = f"(SELECT *, {sql.fold('alias')} AS fold FROM country_aliases)"


def resolve_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each observed country name to a code, or flag it as unmatched or ambiguous."""
    tables = InputTables(spark, tables_dir)
    return names.name_resolution_report(tables.observations, tables.aliases)


RESOLVE_COUNTRY_CODES_SQL = f"""
    WITH counted AS (
        SELECT country_name, n_rows, count(DISTINCT country_iso3) AS n, min(country_iso3) AS code
        FROM {_NORMALIZED_NAMES} LEFT JOIN {_NORMALIZED_ALIASES} USING (fold) GROUP BY ALL
    )
    SELECT country_name, CASE n WHEN 1 THEN code END AS country_iso3,
        CASE n WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS status,
        CASE n WHEN 1 THEN code ELSE country_name END AS code_or_name, n_rows
    FROM counted
"""


def match_free_form_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fuzzy-match portal sheet names to countries, handling word order, long forms and typos."""
    tables = InputTables(spark, tables_dir)
    sheet = tables.read("raw_portal_wide")
    return free_names.match_free_text_names(
        sheet, "geo_area_name", tables.aliases, tables.countries
    )


def suggest_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest country codes for unmatched names that are at edit distance 1 from an alias."""
    tables = InputTables(spark, tables_dir)
    return names.suggest_aliases(tables.observations, tables.aliases)


# DuckDB measures Levenshtein distance in bytes, and a UTF-8 character can take up to four.
SUGGEST_ALIASES_SQL = f"""
    SELECT country_name, country_iso3, min(alias) AS alias,
        count(*) OVER (PARTITION BY country_name) AS n_codes
    FROM (SELECT * FROM {_NORMALIZED_NAMES} ANTI JOIN {_NORMALIZED_ALIASES} USING (fold)) n
    JOIN {_NORMALIZED_ALIASES} a ON levenshtein(n.fold, a.fold) <= 4,
    LATERAL unnest(range(length(n.fold) + 1)) places (i)
    WHERE left(n.fold, i) = left(a.fold, i) AND (
        substr(n.fold, i + 2) IN (substr(a.fold, i + 1), substr(a.fold, i + 2))
        OR substr(n.fold, i + 1) = substr(a.fold, i + 2)
    )
    GROUP BY country_name, country_iso3
"""


def link_area_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group current, retired and mistyped codes into connected components by shared name."""
    tables = InputTables(spark, tables_dir)
    return names.group_linked_country_codes(tables.observations, tables.countries)


LINK_AREA_IDENTITIES_SQL = f"""
    WITH RECURSIVE uses AS (
        SELECT DISTINCT country_iso3 AS code, {sql.fold("country_name")} AS fold
        FROM observations WHERE country_iso3 IS NOT NULL
    ), reached (country_iso3, code) AS (
        SELECT code, code FROM uses
        UNION
        SELECT r.country_iso3, b.code
        FROM reached r JOIN uses a ON a.code = r.code JOIN uses b ON b.fold = a.fold
    )
    SELECT country_iso3, family_code, count(*) OVER w AS family_size,
        count(name_short) OVER w AS n_recognized
    FROM (SELECT country_iso3, min(code) AS family_code FROM reached GROUP BY country_iso3)
    LEFT JOIN countries USING (country_iso3) WINDOW w AS (PARTITION BY family_code)
"""
