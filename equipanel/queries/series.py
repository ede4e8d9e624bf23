"""Queries on the raw indicator values: time series, panels, distributions and completeness."""

from pyspark.sql import DataFrame, SparkSession

from equipanel.analytics import indicators, recovery, reporting, series
from equipanel.catalog import DEFAULT_CATALOG, to_column_name
from equipanel.queries import shared_sql as sql
from equipanel.sources.tables import InputTables

_SERIES_KEY = "country_iso3, indicator_id"
_REPORTED_YEARS = f"""(
    SELECT DISTINCT {_SERIES_KEY}, year FROM {sql.measured_rows()}
    WHERE {sql.HAS_VALUE} AND year BETWEEN 2010 AND 2024
)"""


def series_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect outliers in each country's yearly series using a robust (median/MAD) z-score."""
    return series.series_outliers(*InputTables(spark, tables_dir).panel)


SERIES_OUTLIERS_SQL = f"""
    WITH centred AS (
        SELECT *, median(value) OVER w AS series_median FROM {sql.yearly_means()}
        WINDOW w AS (PARTITION BY {_SERIES_KEY}) QUALIFY count(*) OVER w >= 5
    ), scaled AS (
        SELECT *, median(abs(value - series_median)) OVER (PARTITION BY {_SERIES_KEY}) AS spread
        FROM centred
    )
    SELECT * EXCLUDE (spread), 0.6745 * (value - series_median) / spread AS robust_z
    FROM scaled WHERE spread >= 1e-9 AND abs(robust_z) > 3.5
"""


def check_regional_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile published regional aggregates with the pupil-weighted mean of member countries."""
    return series.check_regional_aggregates(*InputTables(spark, tables_dir).panel)


CHECK_REGIONAL_AGGREGATES_SQL = f"""
    WITH published AS (
        SELECT country_iso3 AS region_code, indicator_id, year, value AS published_value
        FROM {sql.yearly_means(areas="country_iso3 IN (SELECT region_code FROM countries)")}
    ), members AS (
        SELECT region_code, indicator_id, year, count(*) AS n,
            sum(value * pupils) / sum(pupils) AS member_value
        FROM {sql.yearly_means()} JOIN countries USING (country_iso3) WHERE pupils > 0 GROUP BY ALL
    )
    SELECT published.*, coalesce(n, 0) AS n_members, member_value,
        {sql.snap_to_zero("published_value - member_value")} AS difference
    FROM published LEFT JOIN members USING (region_code, indicator_id, year)
"""


def coverage_by_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the share of countries and pupils covered by each indicator per year."""
    return reporting.coverage_by_indicator(*InputTables(spark, tables_dir).panel)


COVERAGE_BY_INDICATOR_SQL = f"""
    WITH sizes AS (SELECT country_iso3, greatest(coalesce(pupils, 0), 0) AS size FROM countries)
    SELECT indicator_id, year, count(size) AS n_countries,
        n_countries / nullif((SELECT count(*) FROM sizes), 0) AS country_share,
        coalesce(sum(size), 0)::BIGINT AS pupils,
        pupils / nullif((SELECT sum(size) FROM sizes), 0) AS pupil_share
    FROM (SELECT indicator_id, unnest(range(2010, 2025))::INT AS year FROM indicator_catalog)
    LEFT JOIN {_REPORTED_YEARS} USING (indicator_id, year) LEFT JOIN sizes USING (country_iso3)
    GROUP BY indicator_id, year
"""


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the completeness and freshness of each country-indicator series."""
    return reporting.series_gaps(*InputTables(spark, tables_dir).panel)


SERIES_GAPS_SQL = f"""
    WITH steps AS (
        SELECT *, year - lag(year, 1, 2009) OVER (PARTITION BY {_SERIES_KEY} ORDER BY year) - 1 AS gap
        FROM {_REPORTED_YEARS}
    )
    SELECT {_SERIES_KEY}, count(year) AS n_years, min(year) AS first_year, max(year) AS last_year,
        coalesce(greatest(max(gap), 2024 - max(year)), 15) AS longest_gap
    FROM countries CROSS JOIN indicator_catalog LEFT JOIN steps USING ({_SERIES_KEY}) GROUP BY {_SERIES_KEY}
"""


def latest_indicator_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the latest and previous values for each country and indicator."""
    return series.latest_values(*InputTables(spark, tables_dir).panel)


LATEST_INDICATOR_VALUES_SQL = f"""
    SELECT *, lag(year) OVER w AS previous_year, lag(value) OVER w AS previous_value
    FROM {sql.yearly_means()} WINDOW w AS (PARTITION BY {_SERIES_KEY} ORDER BY year)
    QUALIFY lead(year) OVER w IS NULL
"""


def indicator_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot to one row per country and year, with a column for each standard indicator."""
    tables = InputTables(spark, tables_dir)
    return indicators.indicator_panel(
        tables.observations, DEFAULT_CATALOG, tables.countries
    )


_PANEL_COLUMNS = ", ".join(
    f"avg(value) FILTER (indicator_id = '{indicator_id}') AS {to_column_name(indicator_id)}"
    for indicator_id in DEFAULT_CATALOG.ids
)
INDICATOR_PANEL_SQL = f"""
    SELECT country_iso3, year, name_short, {_PANEL_COLUMNS}
    FROM observations JOIN countries USING (country_iso3)
    WHERE indicator_id IN ({sql.STANDARD_IDS}) AND year BETWEEN 2010 AND 2024 AND isfinite(value)
    GROUP BY country_iso3, year, name_short
"""


def interpolate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill missing years between reported values in each series by linear interpolation."""
    return series.interpolate_gaps(*InputTables(spark, tables_dir).panel)


INTERPOLATE_GAPS_SQL = f"""
    WITH known AS {sql.yearly_means()}, spans AS (
        SELECT {_SERIES_KEY}, unnest(range(min(year), max(year) + 1))::INT AS year
        FROM known GROUP BY {_SERIES_KEY}
    )
    SELECT s.*, CASE WHEN a.year = b.year THEN a.value
        ELSE a.value + (b.value - a.value) * (s.year - a.year) / (b.year - a.year) END AS value,
        a.year < b.year AS is_imputed
    FROM spans s
    ASOF JOIN known a
        ON a.country_iso3 = s.country_iso3 AND a.indicator_id = s.indicator_id AND s.year >= a.year
    ASOF JOIN known b
        ON b.country_iso3 = s.country_iso3 AND b.indicator_id = s.indicator_id AND s.year <= b.year
"""


def breakdown_parity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute parity indices by sex, location, wealth and disability."""
    return indicators.breakdown_parity(*InputTables(spark, tables_dir).panel)


BREAKDOWN_PARITY_SQL = f"""
    WITH means AS (
        SELECT {_SERIES_KEY}, year, disagg_type, avg(value) FILTER (disagg_value = one) AS group_value,
            avg(value) FILTER (disagg_value = other) AS other_value
        FROM {sql.measured_rows()} JOIN {sql.PARITY_GROUPS} USING (disagg_type)
        WHERE isfinite(value) AND year BETWEEN 2010 AND 2024 GROUP BY {_SERIES_KEY}, year, disagg_type
    )
    SELECT *, group_value / nullif(other_value, 0) AS parity, 1 - abs(parity - 1) AS goodness
    FROM means WHERE group_value IS NOT NULL AND other_value IS NOT NULL
"""


def indicator_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the Pearson correlation for each pair of indicators."""
    return indicators.indicator_correlations(*InputTables(spark, tables_dir).panel)


INDICATOR_CORRELATIONS_SQL = f"""
    WITH known AS {sql.yearly_means(2015)}
    SELECT a.indicator_id AS indicator_a, b.indicator_id AS indicator_b, count(*) AS n_pairs,
        CASE WHEN least(max(a.value) - min(a.value), max(b.value) - min(b.value)) >= 1e-9
            THEN corr(a.value, b.value) END AS correlation
    FROM known a JOIN known b USING (country_iso3, year)
    WHERE a.indicator_id < b.indicator_id GROUP BY indicator_a, indicator_b
"""


def project_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a linear trend to each series and extrapolate it to the 2030 target year."""
    return series.project_trends(*InputTables(spark, tables_dir).panel)


PROJECT_TRENDS_SQL = f"""
    SELECT {_SERIES_KEY}, count(*) AS n_years, {sql.snap_to_zero("regr_slope(value, year)")} AS slope,
        {sql.snap_to_zero("avg(value) + regr_slope(value, year) * (2030 - avg(year))")} AS value_2030
    FROM {sql.yearly_means(2015)} GROUP BY {_SERIES_KEY} HAVING count(*) >= 3
"""


def approx_indicator_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate quantiles per indicator and year."""
    return indicators.approx_quantiles(*InputTables(spark, tables_dir).panel)


def approx_reporting_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the distinct count of reporting countries by indicator, year, both and overall."""
    return reporting.approx_reporting_countries(*InputTables(spark, tables_dir).panel)


def crisis_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the 2020-2021 drop in score and the recovery year per country and indicator."""
    return recovery.crisis_recovery(*InputTables(spark, tables_dir).panel)


CRISIS_RECOVERY_SQL = f"""
    WITH yearly AS (
        SELECT country_iso3, indicator_id, year, avg(norm) AS score
        FROM {sql.scored_rows()} WHERE year BETWEEN 2015 AND 2024 GROUP BY ALL
    ), baselines AS (
        SELECT country_iso3, indicator_id, max(year) AS baseline_year,
            arg_max(score, year) AS baseline
        FROM yearly WHERE year < 2020 GROUP BY ALL
    ), compared AS (
        SELECT country_iso3, indicator_id, baseline_year, baseline, max(year) AS last_year,
            {sql.snap_to_zero("baseline - min(score) FILTER (year IN (2020, 2021))")} AS loss,
            min(year) FILTER (year >= 2022 AND score >= baseline - 1e-9) AS regained
        FROM baselines JOIN yearly USING (country_iso3, indicator_id) GROUP BY 1, 2, 3, 4
    )
    SELECT country_iso3, indicator_id, baseline_year, baseline, loss,
        CASE WHEN loss <= 0 THEN 'no_loss' WHEN last_year < 2022 THEN 'unknown'
            WHEN regained IS NULL THEN 'not_recovered' ELSE 'recovered' END AS status,
        CASE WHEN loss > 0 THEN regained END AS recovery_year
    FROM compared WHERE loss IS NOT NULL
"""
