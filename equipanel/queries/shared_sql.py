"""SQL fragments shared by the DuckDB statements of multiple queries."""

from equipanel.catalog import DEFAULT_CATALOG
from equipanel.schema import OBSERVATION_KEY, OBSERVATIONS_SCHEMA

NAME_YEAR_KEY = "country_iso3, country_name, year"
CODE_YEAR_KEY = "country_iso3, year"
OBSERVATION_COLUMNS = ", ".join(OBSERVATIONS_SCHEMA.names)
OBSERVATION_KEY_COLUMNS = ", ".join(OBSERVATION_KEY)
STANDARD_IDS = ", ".join(f"'{name}'" for name in DEFAULT_CATALOG.ids)

IS_COUNTRY = "country_iso3 IN (SELECT country_iso3 FROM countries)"
HAS_VALUE = "(value IS NOT NULL AND NOT isnan(value))"
VALUE_OR_NULL = "CASE WHEN NOT isnan(value) THEN value END"
HAS_OBSERVATION_KEY = "country_iso3 IS NOT NULL AND year IS NOT NULL"

PARITY_GROUPS = """(
    VALUES ('sex', 'female', 'male'), ('location', 'rural', 'urban'),
        ('wealth', 'poorest', 'richest'), ('disability', 'disabled', 'not_disabled')
) sides (disagg_type, one, other)"""


def number(expr: str) -> str:
    """Return SQL that parses a string as a double, or yields null if it is not numeric."""
    trimmed = f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    pattern = r"(?i)[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)"
    parsed = f"try_cast(ltrim({trimmed}, '+') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN {parsed} END"


def fold(expr: str) -> str:
    """Return SQL that lowercases a name and strips accents, spaces and punctuation.

    An empty result becomes null.
    """
    return rf"nullif(regexp_replace(lower(strip_accents({expr})), '[^\pL\pN]', '', 'g'), '')"


def snap_to_zero(expr: str) -> str:
    """Return SQL that replaces near-zero values with 0."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def years(first_year: int, last_year: int) -> str:
    """Return a subquery with one row per year in an inclusive range."""
    return f"(SELECT range::INT AS year FROM range({first_year}, {last_year + 1}))"


def measured_rows(table: str = "observations", areas: str = IS_COUNTRY) -> str:
    """Return a subquery that joins rows to the indicator catalog and adds the scoring input `x`."""
    return f"""(
        SELECT o.*, bucket, export_name, scoring,
            CASE WHEN NOT isfinite(value) THEN NULL
                WHEN scoring = 'parity' THEN 1 - abs(value - 1) ELSE value END AS x
        FROM {table} o JOIN indicator_catalog USING (indicator_id)
        WHERE {areas}
    )"""


def normalized_rows(source_sql: str) -> str:
    """Return a subquery that scales `x` between `low` and `high` into `norm`.

    Rows with a null `year` or `norm` are dropped.
    """
    return f"""(
        SELECT * FROM (
            SELECT *, CASE WHEN low IS NULL OR low = high THEN 0
                WHEN x IS NULL THEN NULL
                WHEN scoring = 'lower' THEN 1 - (least(greatest(x, low), high) - low) / (high - low)
                ELSE (least(greatest(x, low), high) - low) / (high - low) END AS norm
            FROM {source_sql}
        ) WHERE norm IS NOT NULL AND year IS NOT NULL
    )"""


def scored_rows(
    table: str = "observations", areas: str = IS_COUNTRY, per: str = "indicator_id"
) -> str:
    """Return a subquery that min-max normalizes a table's rows, per indicator by default."""
    return normalized_rows(f"""(
        SELECT *, min(x) OVER w AS low, max(x) OVER w AS high
        FROM {measured_rows(table, areas)} WINDOW w AS (PARTITION BY {per})
    )""")


def buckets(keys: str, scored_sql: str = scored_rows(), first_year: int = 2015) -> str:
    """Return a subquery of bucket scores per group, excluding groups with a null key."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
    return f"""(
        SELECT {keys}, bucket, count(*) AS n_rows, avg(norm) AS bucket_score
        FROM {scored_sql} WHERE {keys_not_null} AND year BETWEEN {first_year} AND 2024 GROUP BY ALL
    )"""


def index(keys: str, scored_sql: str = scored_rows(), minimum: int = 2) -> str:
    """Return a subquery of the equally weighted index and its `n_buckets`."""
    return f"""(
        SELECT {keys}, count(*) AS n_buckets, avg(bucket_score) AS inequity_index
        FROM {buckets(keys, scored_sql)} GROUP BY ALL HAVING count(*) >= {minimum}
    )"""


def index_extract(scored_sql: str = scored_rows()) -> str:
    """Return a subquery of the rounded index with its export column names."""
    return f"""(
        SELECT country_iso3 AS ISO3, country_name AS Country, year AS Year,
            round_even(round(inequity_index * 1000, 9), 0) / 1000 AS InequityIndex
        FROM {index(NAME_YEAR_KEY, scored_sql)}
    )"""


def yearly_means(first_year: int = 2010, areas: str = IS_COUNTRY) -> str:
    """Return a subquery that averages finite values per country code, indicator and year."""
    return f"""(
        SELECT country_iso3, indicator_id, year, avg(value) AS value
        FROM {measured_rows(areas=areas)}
        WHERE isfinite(value) AND year BETWEEN {first_year} AND 2024 GROUP BY ALL
    )"""
