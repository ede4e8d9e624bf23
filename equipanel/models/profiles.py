"""Cluster countries and find their peers, using bucket scores as feature vectors."""

from pyspark.sql import DataFrame

from equipanel.catalog import Catalog
from equipanel.functions.vectors import array_over_slots
from equipanel.models.kmeans import kmeans
from equipanel.models.neighbours import nearest_neighbours
from equipanel.operators.scoring import build_bucket_profiles
from equipanel.schema import CODE_YEAR
from equipanel.session import checkpoint_df


def country_feature_vectors(
    observations: DataFrame, catalog: Catalog, countries: DataFrame
) -> DataFrame:
    """Return the code (`id`) and mean scores (`point`) of each country that has every bucket.

    Means are rounded to 12 decimals so that summation order does not affect the vectors.
    """
    mean_scores = array_over_slots(
        "rint(avg(scores[{i}]) * 1e12) / 1e12", len(catalog.buckets)
    )
    profiles_df = build_bucket_profiles(observations, catalog, countries, CODE_YEAR)
    vectors_df = (
        profiles_df.groupBy("country_iso3").agg(mean_scores).toDF("id", "point")
    )
    return checkpoint_df(vectors_df.filter("forall(point, score -> score IS NOT NULL)"))


def find_peer_countries(
    observations: DataFrame, catalog: Catalog, countries: DataFrame, k: int = 5
) -> DataFrame:
    """Return each country's `k` most similar countries, ranked nearest first."""
    vectors_df = country_feature_vectors(observations, catalog, countries)
    peers_df = nearest_neighbours(vectors_df, len(catalog.buckets), k)
    return peers_df.toDF("country_iso3", "place", "peer_iso3", "distance")


def cluster_countries(
    observations: DataFrame, catalog: Catalog, countries: DataFrame, k: int = 5
) -> DataFrame:
    """Group countries into `k` clusters with k-means, numbered from the highest-scoring."""
    vectors_df = country_feature_vectors(observations, catalog, countries)
    return kmeans(vectors_df, len(catalog.buckets), k).toDF(
        "country_iso3", "cluster", "distance"
    )
