"""Queries for within-country disparities."""

from pyspark.sql import DataFrame, SparkSession

from equipanel.analytics import disparities
from equipanel.queries import shared_sql as sql
from equipanel.queries.shared_sql import CODE_YEAR_KEY
from equipanel.sources.tables import InputTables


def index_group_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the index and gap for each pair of groups, e.g. girls vs. boys or rural vs. urban."""
    return disparities.index_group_gaps(*InputTables(spark, tables_dir).panel)


INDEX_GROUP_GAPS_SQL = f"""
    WITH scores AS {sql.buckets(f"{CODE_YEAR_KEY}, disagg_type, disagg_value")}
    SELECT {CODE_YEAR_KEY}, disagg_type, count(*) AS n_buckets,
        avg(a.bucket_score) AS group_index, avg(b.bucket_score) AS other_index,
        {sql.snap_to_zero("group_index - other_index")} AS gap
    FROM scores a JOIN scores b USING ({CODE_YEAR_KEY}, disagg_type, bucket)
    JOIN {sql.PARITY_GROUPS} USING (disagg_type)
    WHERE a.disagg_value = one AND b.disagg_value = other
    GROUP BY {CODE_YEAR_KEY}, disagg_type HAVING count(*) >= 2
"""


def district_disparities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the p10, p50 and p90 of each indicator across a country's school districts."""
    return disparities.district_disparities(*InputTables(spark, tables_dir).panel)


DISTRICT_DISPARITIES_SQL = f"""
    WITH districts AS (
        SELECT country_iso3, indicator_id, year, disagg_value, avg(value) AS level
        FROM {sql.measured_rows()}
        WHERE disagg_type = 'district' AND disagg_value IS NOT NULL
            AND isfinite(value) AND year BETWEEN 2010 AND 2024
        GROUP BY ALL
    )
    SELECT country_iso3, indicator_id, year, count(*) AS n_districts,
        quantile_cont(level, 0.1) AS p10, quantile_cont(level, 0.5) AS p50,
        quantile_cont(level, 0.9) AS p90
    FROM districts GROUP BY ALL
"""


def weakest_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the bucket furthest below the income group mean in each country's latest year."""
    return disparities.weakest_buckets(*InputTables(spark, tables_dir).panel)


WEAKEST_BUCKETS_SQL = f"""
    WITH scores AS (
        SELECT {CODE_YEAR_KEY}, income_group, bucket, bucket_score
        FROM {sql.buckets(CODE_YEAR_KEY)} JOIN countries USING (country_iso3)
        QUALIFY count(*) OVER (PARTITION BY {CODE_YEAR_KEY}) >= 2
    ), compared AS (
        SELECT *, avg(bucket_score) OVER (PARTITION BY income_group, year, bucket) AS peer_score
        FROM scores
    )
    SELECT *, {sql.snap_to_zero("peer_score - bucket_score")} AS shortfall FROM compared
    QUALIFY row_number()
        OVER (PARTITION BY country_iso3 ORDER BY year DESC, round(shortfall, 9) DESC, bucket) = 1
"""
