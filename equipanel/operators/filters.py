"""Row filters shared by the index, the extracts and the dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from equipanel.functions.literals import quote_identifier
from equipanel.functions.numbers import to_year


def filter_years(df: DataFrame, start: int, end: int) -> DataFrame:
    """Filter to an inclusive range of years, dropping rows with a null year."""
    return df.filter(col("year").between(start, end))


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in `columns`. Unlike `dropna`, supports predicate pushdown."""
    float_cols = [
        name
        for name, dtype in df.dtypes
        if name in columns and dtype in ("float", "double")
    ]
    predicates = [f"{quote_identifier(name)} IS NOT NULL" for name in columns]
    predicates += [f"NOT isnan({quote_identifier(name)})" for name in float_cols]
    return df.filter(" AND ".join(predicates)) if predicates else df


def clean_index(index_df: DataFrame) -> DataFrame:
    """Parse the year as an integer and drop rows missing a code, a score or a valid year."""
    if dict(index_df.dtypes)["year"] != "int":
        # Parsing blocks predicate pushdown on the year, so only do it when needed.
        index_df = index_df.withColumn("year", to_year(col("year")))
    return drop_missing(index_df, ["country_iso3", "year", "inequity_index"])


def filter_index_by_year(index_df: DataFrame, year: int) -> DataFrame:
    """Return the index rows for a single year, as used to render a map."""
    return index_df.filter(col("year") == year)
