"""Queries for the composite index, its components and its variants."""

from pyspark.sql import DataFrame, SparkSession

from equipanel.analytics import variants
from equipanel.catalog import DEFAULT_CATALOG, Indicator
from equipanel.operators import scaling, scoring
from equipanel.plans.index import store_index
from equipanel.queries import shared_sql as sql
from equipanel.queries.shared_sql import CODE_YEAR_KEY, NAME_YEAR_KEY
from equipanel.schema import CODE_YEAR, INDEX_SCHEMA
from equipanel.session import create_empty_df, new_scratch_path
from equipanel.sources.store import read_index
from equipanel.sources.tables import InputTables


def materialize_index(tables: InputTables) -> str | None:
    """Build and write the index, returning its path or `None` if it is empty."""
    index_path = new_scratch_path(tables.spark, "index")
    store_path = tables.path("observations")
    is_written = store_index(
        tables.spark, store_path, index_path, tables.catalog, tables.countries
    )
    return index_path if is_written else None


def build_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Materialize and read back the composite education equity score per country and year."""
    path = materialize_index(InputTables(spark, tables_dir))
    return read_index(spark, path) if path else create_empty_df(spark, INDEX_SCHEMA)


BUILD_INDEX_SQL = f"SELECT * EXCLUDE (n_buckets) FROM {sql.index(NAME_YEAR_KEY)}"


def standard_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the index from the six standard indicators, ignoring the input catalog."""
    tables = InputTables(spark, tables_dir)
    return scoring.build_index(tables.observations, DEFAULT_CATALOG, tables.countries)


_STANDARD_CATALOG_VALUES = ", ".join(
    str(tuple(indicator)) for indicator in DEFAULT_CATALOG
)
STANDARD_INDEX_SQL = f"""
    WITH indicator_catalog ({", ".join(Indicator._fields)}) AS (VALUES {_STANDARD_CATALOG_VALUES})
    {BUILD_INDEX_SQL}
"""


def score_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize each country observation to the range [0, 1]."""
    return scaling.score_indicators(*InputTables(spark, tables_dir).panel)


SCORE_INDICATORS_SQL = f"""
    SELECT {NAME_YEAR_KEY}, indicator_id, {sql.VALUE_OR_NULL} AS value, bucket, norm FROM {sql.scored_rows()}
"""


def normalization_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the min-max normalization bounds for each indicator."""
    return scaling.compute_normalization_bounds(*InputTables(spark, tables_dir).panel)


NORMALIZATION_BOUNDS_SQL = f"""
    SELECT indicator_id, count(m.source) AS n_rows, count(x) AS n_finite,
        min(x) AS min_x, max(x) AS max_x, count(DISTINCT x) < 2 AS is_degenerate
    FROM indicator_catalog LEFT JOIN {sql.measured_rows()} m USING (indicator_id) GROUP BY indicator_id
"""


def bucket_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the index's bucket scores, including groups below the minimum bucket count."""
    tables = InputTables(spark, tables_dir)
    return scoring.explode_bucket_scores(
        scoring.build_bucket_profiles(*tables.panel), tables.catalog
    )


BUCKET_SCORES_SQL = f"""
    SELECT *, CASE WHEN n_buckets >= 2 THEN 1 / n_buckets END AS weight,
        bucket_score * weight AS contribution
    FROM (SELECT *, count(*) OVER (PARTITION BY {NAME_YEAR_KEY}) AS n_buckets FROM {sql.buckets(NAME_YEAR_KEY)})
"""


def index_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the index by country code and year, so name variants cannot split a group."""
    scores = scoring.compute_country_scores(*InputTables(spark, tables_dir).panel)
    return scores.select(*CODE_YEAR, "n_buckets", "inequity_index")


INDEX_BY_CODE_SQL = f"SELECT * FROM {sql.index(CODE_YEAR_KEY)}"


def index_all_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the index without the country filter.

    Aggregate areas are scored too, and their values affect the normalization bounds.
    """
    tables = InputTables(spark, tables_dir)
    return scoring.build_index(tables.observations, tables.catalog, countries=None)


INDEX_ALL_AREAS_SQL = f"""
    SELECT * EXCLUDE (n_buckets) FROM {sql.index(NAME_YEAR_KEY, sql.scored_rows(areas="true"))}
"""


def index_weight_schemes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the index under each alternative bucket weighting scheme."""
    tables = InputTables(spark, tables_dir)
    return variants.index_weight_schemes(*tables.panel, tables.schemes)


INDEX_WEIGHT_SCHEMES_SQL = f"""
    WITH weighted AS (
        SELECT *, CASE WHEN isfinite(weight) AND weight >= 0 THEN weight
            ELSE 1 / (SELECT count(DISTINCT bucket) FROM indicator_catalog) END AS w
        FROM {sql.buckets(NAME_YEAR_KEY)} b
        CROSS JOIN (SELECT DISTINCT scheme FROM bucket_weights) s
        LEFT JOIN bucket_weights USING (scheme, bucket)
    )
    SELECT scheme, {NAME_YEAR_KEY}, sum(bucket_score * w) / nullif(sum(w), 0) AS inequity_index
    FROM weighted GROUP BY ALL HAVING count(*) >= 2
"""


def index_robust_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the index using each indicator's exact 2.5th and 97.5th percentiles as bounds."""
    return variants.index_robust_bounds(*InputTables(spark, tables_dir).panel)


_WITH_PERCENTILE_BOUNDS = f"""(
    SELECT * FROM {sql.measured_rows()} LEFT JOIN (
        SELECT indicator_id,
            list(x ORDER BY x)[(count(*) + 39) // 40] AS low,
            list(x ORDER BY x)[(39 * count(*) + 39) // 40] AS high
        FROM {sql.measured_rows()} WHERE x IS NOT NULL GROUP BY indicator_id
    ) USING (indicator_id)
)"""
INDEX_ROBUST_BOUNDS_SQL = f"SELECT * FROM {sql.index(CODE_YEAR_KEY, sql.normalized_rows(_WITH_PERCENTILE_BOUNDS))}"


def index_carried_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the index with missing bucket scores forward-filled for up to three years."""
    return variants.index_carried_forward(*InputTables(spark, tables_dir).panel)


INDEX_CARRIED_FORWARD_SQL = f"""
    WITH carried AS (
        SELECT country_iso3, t.year, bucket, max(b.year) AS taken_from,
            arg_max(bucket_score, b.year) AS score
        FROM {sql.buckets(CODE_YEAR_KEY, first_year=2012)} b
        JOIN {sql.years(2015, 2024)} t ON t.year - b.year BETWEEN 0 AND 3
        GROUP BY ALL
    )
    SELECT {CODE_YEAR_KEY}, count(*) AS n_buckets, count(*) FILTER (taken_from < year) AS n_carried,
        avg(score) AS inequity_index
    FROM carried GROUP BY {CODE_YEAR_KEY} HAVING count(*) >= 2
"""


def bucket_minimum_tradeoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return country coverage and mean index per year for each minimum bucket count."""
    return variants.bucket_minimum_tradeoff(*InputTables(spark, tables_dir).panel)


BUCKET_MINIMUM_TRADEOFF_SQL = f"""
    SELECT t.year, min_buckets, count(inequity_index) AS n_countries,
        n_countries / nullif((SELECT count(*) FROM countries), 0) AS country_share,
        avg(inequity_index) AS mean_index
    FROM (SELECT year, unnest(range(1, 7))::INT AS min_buckets FROM {sql.years(2015, 2024)}) t
    LEFT JOIN {sql.index(CODE_YEAR_KEY, minimum=1)} i ON i.year = t.year AND n_buckets >= min_buckets
    GROUP BY t.year, min_buckets
"""


def index_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a point-in-time snapshot of the index as of each release date."""
    tables = InputTables(spark, tables_dir)
    return variants.index_vintages(*tables.panel, tables.revisions)


_VINTAGE_SNAPSHOTS = f"""(
    WITH vintages AS (SELECT DISTINCT released_at AS vintage FROM revisions),
    in_force AS (
        SELECT vintage, indicator_id, max(released_at) AS released_at
        FROM vintages JOIN revisions ON released_at <= vintage GROUP BY vintage, indicator_id
    )
    SELECT vintage, {sql.OBSERVATION_COLUMNS}
    FROM (SELECT DISTINCT * FROM revisions) JOIN in_force USING (indicator_id, released_at)
    UNION ALL
    SELECT vintage, {sql.OBSERVATION_COLUMNS}
    FROM observations CROSS JOIN vintages ANTI JOIN in_force USING (vintage, indicator_id)
)"""
_VINTAGE_SCORES = sql.scored_rows(_VINTAGE_SNAPSHOTS, per="vintage, indicator_id")
INDEX_VINTAGES_SQL = f"""
    SELECT * EXCLUDE (n_buckets) FROM {sql.index(f"vintage, {NAME_YEAR_KEY}", _VINTAGE_SCORES)}
"""
