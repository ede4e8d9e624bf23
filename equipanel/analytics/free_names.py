"""Report the matched country and match method for free-text country names."""

from pyspark.sql import DataFrame

from equipanel.analytics.names import count_rows_by_name
from equipanel.operators.free_names import recognize_names
from equipanel.operators.joins import lookup_join
from equipanel.session import checkpoint_df


def match_free_text_names(
    df: DataFrame, column: str, aliases: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return one row per distinct name in `column` with its `recognize_names` match result."""
    short_names = countries.selectExpr("name_short AS alias", "country_iso3")
    matches = recognize_names(
        count_rows_by_name(df, column), aliases.unionByName(short_names)
    )
    labels = countries.select("country_iso3", "name_short")
    return lookup_join(checkpoint_df(matches), labels, "country_iso3", "left").select(
        "country_name",
        "country_iso3",
        "name_short",
        "status",
        "method",
        "suggested_iso3",
        "n_rows",
    )
