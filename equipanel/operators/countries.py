"""Filter out non-country aggregates and resolve publishers' country names to ISO3 codes.

The country and alias tables grow with the data, so neither is broadcast without a size check.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from equipanel.functions.text import fold
from equipanel.operators.joins import lookup_join
from equipanel.session import checkpoint_df


def filter_countries(df: DataFrame, countries: DataFrame | None) -> DataFrame:
    """Keep rows whose code exactly matches a recognized country; `None` disables the filter.

    Safe for input that is heavily skewed by country.
    """
    if countries is None:
        return df
    return lookup_join(
        df, countries.select("country_iso3"), "country_iso3", "left_semi"
    )


def filter_aggregated_countries(
    aggregated_df: DataFrame, countries: DataFrame | None
) -> DataFrame:
    """Like `filter_countries`, for input where aggregating by code has already reduced skew.

    Spark pushes this filter below the aggregation only when `countries` is under the broadcast
    threshold. Otherwise only the aggregated rows are shuffled, and adaptive query execution
    handles any remaining skew, such as a country that appears under many names.
    """
    if countries is None:
        return aggregated_df
    codes_df = countries.selectExpr("country_iso3 AS recognized_code")
    return aggregated_df.join(
        codes_df, expr("country_iso3 = recognized_code"), "left_semi"
    )


def resolve_unique_codes(candidates: DataFrame, *keys: str) -> DataFrame:
    """Return each key's unique `country_iso3`, or null with `is_ambiguous` set on a conflict."""
    min_code = F.min("country_iso3")
    max_code = F.max("country_iso3")
    return candidates.groupBy(*keys).agg(
        when(min_code == max_code, min_code).alias("country_iso3"),
        (min_code != max_code).alias("is_ambiguous"),
    )


def match_names(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add `country_iso3` and `status` to a table of distinct `country_name` values.

    Names and aliases are normalized with `fold` before joining. A name is `matched` if it maps to
    one code, `ambiguous` if it maps to several, and `unmatched` if it maps to none.
    """
    codes_df = resolve_unique_codes(
        aliases.withColumn("fold", fold(col("alias"))), "fold"
    )
    joined_df = names.withColumn("fold", fold(col("country_name"))).join(
        codes_df, "fold", "left"
    )
    return joined_df.withColumn("status", match_status()).drop("fold", "is_ambiguous")


def match_status() -> Column:
    """Return the match status after a left join to the output of `resolve_unique_codes`."""
    is_ambiguous = col("is_ambiguous")
    return (
        when(is_ambiguous, "ambiguous")
        .when(~is_ambiguous, "matched")
        .otherwise("unmatched")
    )


def resolve_country_codes(
    df: DataFrame, column: str, aliases: DataFrame | None, keep_unmatched: bool = False
) -> DataFrame:
    """Add `country_iso3` by looking up the names in `column`, preserving the row count.

    Each distinct name is normalized once, and the input rows are joined on the raw text. Unmatched
    and ambiguous names get a null code, or fall back to the name itself with `keep_unmatched`.
    """
    if aliases is None:
        resolved_df = df.withColumn("country_iso3", lit(None).cast("string"))
    else:
        names_df = df.select(col(column).alias("country_name")).distinct()
        matched_df = match_names(names_df, aliases).filter("country_iso3 IS NOT NULL")
        codes_df = checkpoint_df(
            matched_df.select(col("country_name").alias(column), "country_iso3")
        )
        resolved_df = lookup_join(df.drop("country_iso3"), codes_df, column, "left")
    if keep_unmatched:
        return resolved_df.withColumn("country_iso3", coalesce("country_iso3", column))
    return resolved_df
