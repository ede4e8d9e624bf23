"""Queries that compare countries and regions by their index."""

from pyspark.sql import DataFrame, SparkSession

from equipanel.analytics import standings
from equipanel.queries import shared_sql as sql
from equipanel.queries.index import INDEX_WEIGHT_SCHEMES_SQL
from equipanel.queries.shared_sql import CODE_YEAR_KEY, NAME_YEAR_KEY
from equipanel.sources.tables import InputTables

_INDEX_WITH_REGIONS = f"{sql.index(CODE_YEAR_KEY)} JOIN countries USING (country_iso3)"


def _rank_sql(partition_by: str, score_col: str = "inequity_index") -> str:
    return (
        f"rank() OVER (PARTITION BY {partition_by} ORDER BY round({score_col}, 9) DESC)"
    )


def index_league_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each country's world rank, regional rank and year-over-year world rank change."""
    return standings.rank_countries(*InputTables(spark, tables_dir).panel)


INDEX_LEAGUE_TABLE_SQL = f"""
    WITH ranked AS (
        SELECT {CODE_YEAR_KEY}, region_code, inequity_index, {_rank_sql("year")} AS world_rank,
            CASE WHEN region_code IS NOT NULL THEN {_rank_sql("year, region_code")} END
                AS region_rank
        FROM {_INDEX_WITH_REGIONS}
    )
    SELECT a.*, b.world_rank - a.world_rank AS places_gained
    FROM ranked a LEFT JOIN ranked b ON b.country_iso3 = a.country_iso3 AND b.year = a.year - 1
"""


def index_change_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decompose each change in a country's index into real change and a coverage effect."""
    return standings.decompose_index_change(*InputTables(spark, tables_dir).panel)


INDEX_CHANGE_SPLIT_SQL = f"""
    WITH scores AS {sql.buckets(CODE_YEAR_KEY)}, steps AS (
        SELECT {CODE_YEAR_KEY}, lag(year) OVER w AS previous_year,
            inequity_index - lag(inequity_index) OVER w AS total
        FROM {sql.index(CODE_YEAR_KEY)} WINDOW w AS (PARTITION BY country_iso3 ORDER BY year)
        QUALIFY previous_year IS NOT NULL
    ), moves AS (
        SELECT steps.*, count(b.bucket) AS n_shared, avg(a.bucket_score - b.bucket_score) AS moved
        FROM steps JOIN scores a USING ({CODE_YEAR_KEY}) LEFT JOIN scores b
            ON b.country_iso3 = a.country_iso3 AND b.bucket = a.bucket AND b.year = previous_year
        GROUP BY ALL
    )
    SELECT {CODE_YEAR_KEY}, previous_year, n_shared, {sql.snap_to_zero("total")} AS total_change,
        {sql.snap_to_zero("moved")} AS real_change, {sql.snap_to_zero("total - moved")} AS coverage_effect
    FROM moves
"""


def regional_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up the index by subregion, region and world, both unweighted and weighted by pupils."""
    return standings.regional_rollup(*InputTables(spark, tables_dir).panel)


REGIONAL_ROLLUP_SQL = f"""
    SELECT year,
        CASE grouping(region_code, subregion)
            WHEN 0 THEN 'subregion' WHEN 1 THEN 'region' ELSE 'world' END AS level,
        region_code, subregion, count(*) AS n_countries, avg(inequity_index) AS mean_index,
        coalesce(sum(pupils) FILTER (pupils > 0), 0)::BIGINT AS pupils,
        sum(inequity_index * pupils) FILTER (pupils > 0) / sum(pupils) FILTER (pupils > 0)
            AS weighted_index
    FROM {_INDEX_WITH_REGIONS} GROUP BY year, ROLLUP (region_code, subregion)
"""


def index_inequality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the index's yearly percentiles, Gini coefficient and between-region variance share."""
    return standings.index_inequality(*InputTables(spark, tables_dir).panel)


INDEX_INEQUALITY_SQL = f"""
    WITH scores AS (
        SELECT year, inequity_index AS score, avg(score) OVER (PARTITION BY year) AS overall,
            avg(score) OVER (PARTITION BY year, region_code) AS regional
        FROM {_INDEX_WITH_REGIONS}
    ), differences AS (
        SELECT year, avg(abs(a.score - b.score)) / nullif(2 * avg(a.score), 0) AS raw_gini
        FROM scores a JOIN scores b USING (year) GROUP BY year
    ), spread AS (
        SELECT year, count(*) AS n_countries, quantile_cont(score, 0.1) AS p10,
            quantile_cont(score, 0.5) AS p50, quantile_cont(score, 0.9) AS p90,
            sum((regional - overall) ^ 2) AS regions, sum((score - overall) ^ 2) AS total
        FROM scores GROUP BY year
    )
    SELECT year, n_countries, p10, p50, p90, {sql.snap_to_zero("raw_gini")} AS gini,
        CASE WHEN total >= 1e-12 THEN {sql.snap_to_zero("regions / total")} END AS between_share
    FROM spread JOIN differences USING (year)
"""


def rank_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how sensitive each country's rank is to the bucket weighting scheme."""
    tables = InputTables(spark, tables_dir)
    return standings.rank_sensitivity(*tables.panel, tables.schemes)


RANK_SENSITIVITY_SQL = f"""
    SELECT {NAME_YEAR_KEY}, count(*) AS n_schemes, min(place) AS best_rank, max(place) AS worst_rank,
        median(place) AS median_rank
    FROM (
        SELECT *, {_rank_sql("scheme, year")} AS place
        FROM ({INDEX_WEIGHT_SCHEMES_SQL}) WHERE inequity_index IS NOT NULL
    ) GROUP BY {NAME_YEAR_KEY}
"""


def leave_one_bucket_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each bucket's influence on scores and ranks with a leave-one-out analysis."""
    return standings.leave_one_bucket_out(*InputTables(spark, tables_dir).panel)


LEAVE_ONE_BUCKET_OUT_SQL = f"""
    WITH trials AS (
        SELECT omitted, {CODE_YEAR_KEY}, avg(bucket_score) AS old_score,
            avg(bucket_score) FILTER (bucket != omitted) AS new_score,
            count(*) FILTER (bucket != omitted) >= 2 AS kept
        FROM {sql.buckets(CODE_YEAR_KEY)}
        CROSS JOIN (SELECT DISTINCT bucket AS omitted FROM indicator_catalog)
        GROUP BY omitted, {CODE_YEAR_KEY} HAVING count(*) >= 2
    ), shifts AS (
        SELECT *, abs(new_score - old_score) AS score_shift, abs(
            {_rank_sql("omitted, year, kept", "new_score")}
            - {_rank_sql("omitted, year, kept", "old_score")}
        ) AS rank_shift
        FROM trials
    )
    SELECT omitted AS bucket, year, count(*) FILTER (kept) AS n_kept,
        count(*) FILTER (NOT kept) AS n_lost,
        {sql.snap_to_zero("avg(score_shift) FILTER (kept)")} AS mean_score_shift,
        {sql.snap_to_zero("avg(rank_shift) FILTER (kept)")} AS mean_rank_shift
    FROM shifts GROUP BY omitted, year
"""
