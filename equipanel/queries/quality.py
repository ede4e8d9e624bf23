"""Data quality queries on the observations."""

from pyspark.sql import DataFrame, SparkSession

from equipanel.analytics import evidence, quality, sampling
from equipanel.operators.staged import StagedSheets
from equipanel.plans import validate
from equipanel.queries import shared_sql as sql
from equipanel.queries.shared_sql import CODE_YEAR_KEY, NAME_YEAR_KEY
from equipanel.schema import AREA_YEAR_KEY
from equipanel.session import new_scratch_path
from equipanel.sources.tables import InputTables


def validate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine invalid observations and return each with its first failed validation rule."""
    tables = InputTables(spark, tables_dir)
    out_dir = new_scratch_path(spark, "validation")
    quarantined = validate.validate_observations(
        tables.read("observations"),
        f"{out_dir}/clean",
        f"{out_dir}/quarantine",
        tables.catalog,
    )
    return quarantined.select(*AREA_YEAR_KEY, "indicator_id", "value", "reason")


VALIDATE_OBSERVATIONS_SQL = f"""
    SELECT {NAME_YEAR_KEY}, indicator_id, value, CASE
        WHEN c.unit IS NULL THEN 'unknown_indicator'
        WHEN coalesce(trim(country_iso3, ' '), '') = '' THEN 'missing_code'
        WHEN coalesce(trim(country_name, ' '), '') = '' THEN 'missing_name'
        WHEN year IS NULL OR year NOT BETWEEN 1960 AND 2030 THEN 'bad_year'
        WHEN isinf(value) THEN 'infinite_value'
        WHEN NOT isnan(value) AND (value < 0 OR c.unit = 'percent' AND value > 200)
            THEN 'out_of_range'
    END AS reason
    FROM observations LEFT JOIN indicator_catalog c USING (indicator_id) WHERE reason IS NOT NULL
"""


def unparsed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the non-numeric text patterns in staged sheets that silently parse to null."""
    return quality.unparsed_cells(
        InputTables(spark, tables_dir).staged_sheets._asdict()
    )


_VALUE_CELLS = " UNION ALL ".join(f"""
    SELECT '{table_name}' AS source_table, indicator_id, cell
    FROM {table_name} UNPIVOT (cell FOR header IN (COLUMNS('^(y[0-9]{{4}}|obs_value)$')))
    """ for table_name in StagedSheets._fields)
UNPARSED_CELLS_SQL = f"""
    SELECT source_table, indicator_id, regexp_replace(cell, '[0-9]+', '9', 'g') AS pattern,
        count(*) AS n_cells, min(cell) AS example
    FROM ({_VALUE_CELLS}) WHERE {sql.number("cell")} IS NULL GROUP BY ALL
"""


def dropped_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the areas dropped by the country filter: aggregates and mistyped or retired codes."""
    tables = InputTables(spark, tables_dir)
    return quality.dropped_areas(tables.observations, tables.countries)


DROPPED_AREAS_SQL = f"""
    WITH dropped AS (
        SELECT *, count(country_name) OVER (PARTITION BY country_iso3, country_name) AS uses
        FROM observations ANTI JOIN countries USING (country_iso3)
    )
    SELECT d.country_iso3, first(country_name ORDER BY uses DESC, country_name) AS usual_name,
        count(*) AS n_rows, count(*) FILTER ({sql.HAS_VALUE}) AS n_values,
        min(c.country_iso3) AS likely_code
    FROM dropped d LEFT JOIN countries c ON c.country_iso3 = upper(trim(d.country_iso3, ' '))
    GROUP BY d.country_iso3
"""


def conflicting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate observation keys with conflicting values, which the index averages."""
    return quality.conflicting_duplicates(InputTables(spark, tables_dir).observations)


CONFLICTING_DUPLICATES_SQL = f"""
    SELECT {sql.OBSERVATION_KEY_COLUMNS}, count(*) AS n_rows, count(DISTINCT value) AS n_distinct,
        min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
    FROM observations WHERE {sql.HAS_OBSERVATION_KEY} AND isfinite(value)
    GROUP BY ALL HAVING n_distinct > 1
"""


def spelling_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find countries whose index rows are split, duplicated or dropped due to name variants."""
    return quality.spelling_splits(*InputTables(spark, tables_dir).panel)


SPELLING_SPLITS_SQL = f"""
    SELECT {CODE_YEAR_KEY}, count(DISTINCT country_name) AS n_names, count(DISTINCT bucket) AS n_buckets,
        first(country_name ORDER BY own DESC, country_name) AS main_name, max(own) AS main_buckets,
        count(DISTINCT country_name) FILTER (own >= 2) AS n_index_rows
    FROM (SELECT *, count(*) OVER (PARTITION BY {NAME_YEAR_KEY}) AS own FROM {sql.buckets(NAME_YEAR_KEY)})
    GROUP BY {CODE_YEAR_KEY} HAVING n_names > 1
"""


def index_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each country-year missing from the index, with the reason it was excluded."""
    return quality.index_exclusions(*InputTables(spark, tables_dir).panel)


INDEX_EXCLUSIONS_SQL = f"""
    SELECT {CODE_YEAR_KEY}, count(DISTINCT bucket) AS n_buckets,
        CASE n_buckets WHEN 0 THEN 'no_data' WHEN 1 THEN 'one_bucket' ELSE 'split_names' END
            AS reason
    FROM (SELECT country_iso3, unnest(range(2015, 2025))::INT AS year FROM countries)
    ANTI JOIN {sql.index(NAME_YEAR_KEY)} USING ({CODE_YEAR_KEY})
    LEFT JOIN {sql.scored_rows()} USING ({CODE_YEAR_KEY})
    GROUP BY {CODE_YEAR_KEY}
"""


def index_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the weighted share of imputed, estimated and unscaled values in each index row."""
    return evidence.index_evidence(*InputTables(spark, tables_dir).panel)


INDEX_EVIDENCE_SQL = f"""
    WITH weighted AS (
        SELECT *, 1 / n_buckets / count(*) OVER (PARTITION BY {NAME_YEAR_KEY}, bucket) AS weight
        FROM {sql.scored_rows()} JOIN {sql.index(NAME_YEAR_KEY)} USING ({NAME_YEAR_KEY})
    )
    SELECT {NAME_YEAR_KEY}, n_buckets, count(*) AS n_rows,
        sum(if(is_imputed OR obs_status = 'I', weight, 0)) AS imputed_share,
        sum(if(obs_status IN ('E', 'P'), weight, 0)) AS estimated_share,
        sum(if(low < high, 0, weight)) AS unscaled_share
    FROM weighted GROUP BY ALL
"""


def range_setters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the countries whose extreme values determine each indicator's normalization bounds."""
    return evidence.range_setters(*InputTables(spark, tables_dir).panel)


RANGE_SETTERS_SQL = " UNION ALL ".join(
    f"""
    SELECT indicator_id, '{side}' AS side, setter AS country_iso3, {agg_func}(x) AS bound,
        {agg_func}(x) FILTER (code != setter) AS next_bound
    FROM (
        SELECT indicator_id, x, country_iso3 AS code,
            first(code) OVER (PARTITION BY indicator_id ORDER BY x {direction}, code) AS setter
        FROM {sql.measured_rows()} WHERE x IS NOT NULL
    ) GROUP BY indicator_id, setter
    """
    for side, agg_func, direction in [("low", "min", "ASC"), ("high", "max", "DESC")]
)


def audit_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 20 observations per indicator and year."""
    return sampling.draw_audit_sample(*InputTables(spark, tables_dir).panel)
