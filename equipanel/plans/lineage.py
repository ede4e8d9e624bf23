"""Lineage job that links scores to source files, so that suspect scores or files can be traced."""

from pyspark.sql import DataFrame, SparkSession

from equipanel.analytics.lineage import index_sources
from equipanel.catalog import DEFAULT_CATALOG, Catalog
from equipanel.plans.harmonize import file_observations
from equipanel.sources.landing import Landing, decode_selected_files, read_landing
from equipanel.sources.outputs import overwrite_output


def write_lineage(
    spark: SparkSession,
    landing: Landing,
    path: str,
    catalog: Catalog = DEFAULT_CATALOG,
    countries: DataFrame | None = None,
    aliases: DataFrame | None = None,
) -> DataFrame:
    """Write the lineage table (`index_sources`) for a landing area and return it."""
    decoded_df = decode_selected_files(read_landing(spark, landing), catalog)
    observations = file_observations(
        decoded_df, catalog, aliases, f"{path.rstrip('/')}_problems"
    )
    lineage_df = index_sources(observations, catalog, countries)
    overwrite_output(lineage_df, path, "lineage")
    return spark.read.schema(lineage_df.schema).parquet(path)
