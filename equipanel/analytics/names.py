"""Reports for maintaining the alias table: unmatched names and linked country codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from equipanel.functions.text import fold
from equipanel.operators.components import connected_components
from equipanel.operators.countries import match_names
from equipanel.operators.joins import lookup_join
from equipanel.operators.near_texts import one_edit_apart
from equipanel.session import checkpoint_df


def count_rows_by_name(df: DataFrame, column: str = "country_name") -> DataFrame:
    """Count rows per distinct non-null value of `column`, as `country_name` and `n_rows`."""
    names = df.select(col(column).alias("country_name")).filter(
        "country_name IS NOT NULL"
    )
    return names.groupBy("country_name").agg(count("*").alias("n_rows"))


def name_resolution_report(observations: DataFrame, aliases: DataFrame) -> DataFrame:
    """Report the alias match status of each distinct country name in the observations."""
    return match_names(count_rows_by_name(observations), aliases).select(
        "country_name",
        "country_iso3",
        "status",
        coalesce("country_iso3", "country_name").alias("code_or_name"),
        "n_rows",
    )


def suggest_aliases(observations: DataFrame, aliases: DataFrame) -> DataFrame:
    """For each unmatched name, suggest the country codes with an alias at edit distance 1."""
    folded_aliases = checkpoint_df(aliases.withColumn("fold", fold(col("alias"))))
    names = count_rows_by_name(observations).select(
        "country_name", fold(col("country_name"))
    )
    unmatched = checkpoint_df(
        names.toDF("country_name", "fold").join(folded_aliases, "fold", "left_anti")
    )

    candidates = checkpoint_df(
        one_edit_apart(unmatched, folded_aliases)
        .join(folded_aliases.withColumnRenamed("fold", "known_fold"), "known_fold")
        .groupBy("fold", "country_iso3")
        .agg(F.min("alias").alias("alias"))
    )
    candidate_counts = unmatched.join(
        candidates.groupBy("fold").agg(count("*").alias("n_codes")), "fold"
    )
    return lookup_join(candidates, candidate_counts, "fold").select(
        "country_name", "country_iso3", "alias", "n_codes"
    )


def group_linked_country_codes(
    observations: DataFrame, countries: DataFrame
) -> DataFrame:
    """Group country codes into connected components, linked transitively by shared names."""
    rows_with_code = observations.filter("country_iso3 IS NOT NULL")
    spellings = rows_with_code.select("country_iso3", "country_name").distinct()
    code_names = checkpoint_df(
        spellings.select("country_iso3", fold(col("country_name")).alias("fold"))
    )

    # Linking each code to one hub code per name gives the same components as linking all pairs.
    hubs = (
        code_names.filter("fold IS NOT NULL")
        .groupBy("fold")
        .agg(F.min("country_iso3").alias("hub"), F.max("country_iso3").alias("last"))
        .filter("hub != last")
    )
    edges = lookup_join(code_names, checkpoint_df(hubs.drop("last")), "fold")
    components = connected_components(edges.selectExpr("country_iso3 AS a", "hub AS b"))

    codes = checkpoint_df(
        code_names.select("country_iso3")
        .distinct()
        .join(
            components.withColumnRenamed("node", "country_iso3"), "country_iso3", "left"
        )
        .join(
            countries.selectExpr("country_iso3", "true AS recognized"),
            "country_iso3",
            "left",
        )
        .withColumn("component", coalesce("component", "country_iso3"))
    )
    component_stats = codes.groupBy("component").agg(
        F.min("country_iso3").alias("family_code"),
        count("*").alias("family_size"),
        count("recognized").alias("n_recognized"),
    )
    return lookup_join(codes, component_stats, "component").drop(
        "component", "recognized"
    )
