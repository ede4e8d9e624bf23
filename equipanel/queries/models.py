"""Queries that fit a model to the bucket scores."""

from pyspark.sql import DataFrame, SparkSession

from equipanel.models import bootstrap, prediction, profiles, structure, trend
from equipanel.sources.tables import InputTables


def approx_peer_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each country's five approximate nearest neighbors by bucket profile."""
    return profiles.find_peer_countries(*InputTables(spark, tables_dir).panel)


def cluster_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group countries into five clusters by bucket profile."""
    return profiles.cluster_countries(*InputTables(spark, tables_dir).panel)


def regional_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each region's mean index."""
    return bootstrap.regional_confidence_intervals(
        *InputTables(spark, tables_dir).panel
    )


def coverage_adjusted_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each bucket's global trend, adjusted for yearly changes in country coverage."""
    return trend.coverage_adjusted_trend(*InputTables(spark, tables_dir).panel)


def principal_bucket_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive principal component bucket weights as an alternative to equal weighting."""
    return structure.principal_bucket_weights(*InputTables(spark, tables_dir).panel)


def learning_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regress the Learning bucket score on the other bucket scores."""
    return structure.regress_bucket(
        *InputTables(spark, tables_dir).panel, outcome="Learning"
    )


def impute_bucket_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every bucket score for each index row, with held-out scores for evaluation."""
    return prediction.impute_bucket_scores(*InputTables(spark, tables_dir).panel)


def nowcast_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each country's 2024 index from earlier years."""
    return prediction.nowcast_index(*InputTables(spark, tables_dir).panel)
