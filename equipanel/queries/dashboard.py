"""Queries for the map dashboard."""

from pyspark.sql import DataFrame, SparkSession

from equipanel.operators import ranking
from equipanel.operators.scoring import build_index
from equipanel.plans.dashboard import Dashboard
from equipanel.queries.index import BUILD_INDEX_SQL, materialize_index
from equipanel.schema import INDEX_SCHEMA
from equipanel.session import create_empty_df
from equipanel.sources.tables import InputTables

_RANK_ORDER = "round(inequity_index, 9) DESC, country_iso3, country_name"


def _open_dashboard(spark: SparkSession, tables_dir: str) -> Dashboard:
    index_path = materialize_index(InputTables(spark, tables_dir))
    return (
        Dashboard.open(spark, index_path)
        if index_path
        else Dashboard(create_empty_df(spark, INDEX_SCHEMA))
    )


def dashboard_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the years available in the dashboard, with the default year flagged."""
    return _open_dashboard(spark, tables_dir).years()


DASHBOARD_YEARS_SQL = f"""
    SELECT year, row_number() OVER (ORDER BY year)::INT AS place, count(*) AS n_rows,
        year = max(year) OVER () AS is_default
    FROM ({BUILD_INDEX_SQL}) GROUP BY year
"""


def dashboard_map(
    spark: SparkSession, tables_dir: str, year: int | None = None
) -> DataFrame:
    """Return each country's score for `year`, or for the default year if omitted."""
    return _open_dashboard(spark, tables_dir).map(year)


DASHBOARD_MAP_SQL = (
    f"SELECT * FROM ({BUILD_INDEX_SQL}) QUALIFY year = max(year) OVER ()"
)


def top_k(spark: SparkSession, tables_dir: str, year: int | None = None) -> DataFrame:
    """Return the ten most equitable countries for `year`, or for the default year if omitted."""
    return _open_dashboard(spark, tables_dir).top(year)


TOP_K_SQL = f"{DASHBOARD_MAP_SQL} ORDER BY {_RANK_ORDER} LIMIT 10"


def bottom_k(
    spark: SparkSession, tables_dir: str, year: int | None = None
) -> DataFrame:
    """Return the ten least equitable countries for `year`, or for the default year if omitted."""
    return _open_dashboard(spark, tables_dir).bottom(year)


BOTTOM_K_SQL = f"""
    SELECT * FROM ({DASHBOARD_MAP_SQL})
    QUALIFY row_number() OVER (ORDER BY {_RANK_ORDER}) > count(*) OVER () - 10
"""


def dashboard_top_bottom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most and ten least equitable countries for every year."""
    return ranking.top_and_bottom_k(build_index(*InputTables(spark, tables_dir).panel))


DASHBOARD_TOP_BOTTOM_SQL = f"""
    WITH ordered AS (
        SELECT *, row_number() OVER (PARTITION BY year ORDER BY {_RANK_ORDER}) AS number,
            greatest(count(*) OVER (PARTITION BY year) - 10, 0) AS above_bottom
        FROM ({BUILD_INDEX_SQL})
    ), sides AS (
        SELECT *, 'top' AS side, number AS place FROM ordered
        UNION ALL
        SELECT *, 'bottom', number - above_bottom FROM ordered
    )
    SELECT year, side, place::INT AS place, country_iso3, country_name, inequity_index
    FROM sides WHERE place BETWEEN 1 AND 10
"""


def recent_best(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten rows for the most recent year, as a spot check of a new index."""
    return ranking.most_recent_top_k(build_index(*InputTables(spark, tables_dir).panel))


RECENT_BEST_SQL = f"""
    SELECT row_number() OVER (ORDER BY year DESC, {_RANK_ORDER})::INT AS place, *
    FROM ({BUILD_INDEX_SQL}) QUALIFY place <= 10
"""
