"""Dashboard queries on the index: available years, top and bottom k rows, and latest records.

Scores are compared to nine decimal places. Ties are broken by country code, then name, ascending.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from equipanel.functions.numbers import score_sort_key
from equipanel.operators.filters import filter_index_by_year
from equipanel.operators.ordering import top_k_per_group
from equipanel.schema import INDEX_YEARS, YearRange
from equipanel.session import checkpoint_df


def distinct_years(index_df: DataFrame) -> DataFrame:
    """Return the distinct years in ascending order, with their row counts in `n_rows`."""
    return index_df.groupBy("year").agg(count("*").alias("n_rows")).orderBy("year")


def default_year(
    index_df: DataFrame, preferred_years: YearRange = INDEX_YEARS
) -> int | None:
    """Return the latest year in `preferred_years`, else the latest overall; `None` if empty."""
    if not filter_index_by_year(index_df, preferred_years[1]).isEmpty():
        return preferred_years[1]
    year = col("year")
    latest_year = coalesce(
        F.max(when(year.between(*preferred_years), year)), F.max(year)
    )
    return index_df.agg(latest_year).first()[0]


def year_options(
    index_df: DataFrame, preferred_years: YearRange = INDEX_YEARS
) -> DataFrame:
    """Return the available years, numbered in ascending order, with the default year flagged."""
    is_default = (col("year") == default_year(index_df, preferred_years)).alias(
        "is_default"
    )
    years_df = _with_row_number(distinct_years(index_df), [col("year")])
    return years_df.select("year", "place", "n_rows", is_default)


def top_k(index_df: DataFrame, year: int, k: int = 10) -> DataFrame:
    """Return the `k` highest-scoring rows for a year, in descending score order."""
    return filter_index_by_year(index_df, year).orderBy(*_best_first_order()).limit(k)


def bottom_k(index_df: DataFrame, year: int, k: int = 10) -> DataFrame:
    """Return the `k` lowest-scoring rows for a year, in descending score order (lowest last)."""
    return (
        filter_index_by_year(index_df, year)
        .orderBy(*_worst_first_order())
        .limit(k)
        .orderBy(*_best_first_order())
    )


def top_and_bottom_k(index_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the top and bottom `k` rows for every year, labeled by the `side` column."""
    index_df = checkpoint_df(index_df)
    top_df = top_k_per_group(index_df, ["year"], _best_first_order(), k)
    worst_first_df = top_k_per_group(index_df, ["year"], _worst_first_order(), k)
    bottom_df = top_k_per_group(worst_first_df, ["year"], _best_first_order(), k)
    combined_df = top_df.withColumn("side", lit("top")).unionByName(
        bottom_df.withColumn("side", lit("bottom"))
    )
    return combined_df.select(
        "year", "side", "place", "country_iso3", "country_name", "inequity_index"
    )


def most_recent_top_k(index_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the latest year's top `k` rows, filling from earlier years if it has fewer."""
    sort_keys = [-col("year"), *_best_first_order()]
    return _with_row_number(index_df.orderBy(*sort_keys).limit(k), sort_keys)


def latest_per_country(
    df: DataFrame,
    key_col: str = "ISO3",
    order_col: str = "Year",
    name_col: str = "Country",
) -> DataFrame:
    """Return the latest record for each country code, breaking ties by name in ascending order."""
    return top_k_per_group(
        df, [key_col], [desc(order_col), name_col], 1, "_place"
    ).drop("_place")


def _best_first_order() -> list[Column]:
    return [
        -score_sort_key(col("inequity_index")),
        col("country_iso3"),
        col("country_name"),
    ]


def _worst_first_order() -> list[Column]:
    return [key.desc() for key in _best_first_order()]


def _with_row_number(df: DataFrame, sort_keys: list[Column]) -> DataFrame:
    """Prepend a 1-based row number, `place`, in ascending order of `sort_keys`.

    All rows are collected into one array, so use this only on small inputs such as a top ten.
    """
    entry = struct(*sort_keys, struct(*df.columns).alias("row"))
    collected_df = df.agg(sort_array(collect_list(entry)).alias("entries"))
    return collected_df.select(posexplode("entries")).selectExpr(
        "pos + 1 AS place", "col.row.*"
    )
