"""Lloyd's k-means with deterministic initialization.

MLlib's random initialization depends on partitioning, so the same countries could land in different
clusters after the store is rewritten. This implementation instead starts from equal-sized groups of
points ranked by the sum of their coordinates.
"""

import json
from statistics import fmean

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_min, col, count, desc, expr, get, lit, sqrt

from equipanel.functions.literals import typed_literal
from equipanel.functions.vectors import array_over_slots, sum_slots
from equipanel.operators.ordering import with_group_order

Centroids = list[list[float]]

# Squared distance below which a point is considered to coincide with a centroid.
_ZERO_DISTANCE_TOLERANCE = 1e-25


def kmeans(points: DataFrame, dims: int, k: int, settled: float = 0.99) -> DataFrame:
    """Cluster rows of `id` and `point`, returning `id`, `cluster` and `distance` to the centroid.

    Converges once at least a fraction `settled` of the points keep their cluster assignment.
    Clusters are numbered from 1 by descending mean coordinate, and there are fewer than `k` only if
    there are fewer than `k` distinct points. `points` is scanned once per iteration.
    """
    coordinate_sum = sum_slots("point[{i}]", dims)
    ranked_df = with_group_order(
        points.withColumn("world", lit(0)), ["world"], coordinate_sum
    )
    initial_df = ranked_df.withColumn(
        "cluster", expr(f"(rank - 1) * {k:d} DIV group_size")
    )
    centroids = [
        row.mean
        for row in _collect_cluster_stats(initial_df.withColumn("was", lit(None)), dims)
    ]
    if not centroids:
        return points.selectExpr(
            "id", "int(NULL) AS cluster", "double(NULL) AS distance"
        )

    prev_centroids, seen_states = None, []
    # Every iteration lowers the squared error, so only rounding could cause a cycle.
    while (prev_centroids, centroids) not in seen_states:
        seen_states.append((prev_centroids, centroids))
        prev_cluster = (
            _nearest_centroid(prev_centroids) if prev_centroids else lit(None)
        )
        stats = _collect_cluster_stats(
            points.withColumns(
                {"cluster": _nearest_centroid(centroids), "was": prev_cluster}
            ),
            dims,
        )
        n_unchanged = sum(row.stayed for row in stats)
        n_points = sum(row.size for row in stats)
        # Here `centroids` are the means of the clusters defined by `prev_centroids`.
        if prev_centroids and n_unchanged >= settled * n_points:
            return _assign_clusters(points, prev_centroids, centroids)
        means = [row.mean for row in stats]
        extra_centroids = _find_farthest_point(points, means) if len(means) < k else []
        has_same_clusters = len(means) == len(centroids) and not extra_centroids
        prev_centroids = centroids if has_same_clusters else None
        centroids = means + extra_centroids
    raise RuntimeError("k-means came back to earlier centres without settling.")


def _collect_cluster_stats(assignments: DataFrame, dims: int) -> list[Row]:
    summary = assignments.groupBy("cluster").agg(
        count("*").alias("size"),
        expr("count_if(cluster = was) AS stayed"),
        array_over_slots("rint(avg(point[{i}]) * 1e13) / 1e13", dims).alias("mean"),
    )
    return sorted(summary.collect())


def _squared_distances_sql(centroids: Centroids) -> str:
    """Build a SQL expression for a point's squared distance to each centroid."""
    squared_diffs = (
        "zip_with(point, centre, (here, there) -> (here - there) * (here - there))"
    )
    return f"""transform(
        from_json('{json.dumps(centroids)}', 'array<array<double>>'),
        centre -> reduce({squared_diffs}, 0D, (total, square) -> total + square)
    )"""


def _nearest_centroid(centroids: Centroids) -> Column:
    indexed_distances = f"transform({_squared_distances_sql(centroids)}, (gap, at) -> struct(gap, at AS at))"
    return array_min(expr(indexed_distances))["at"]


def _find_farthest_point(points: DataFrame, centroids: Centroids) -> Centroids:
    """Find the point farthest from its nearest centroid, to reseed an empty cluster.

    Returns a one-element list, or an empty list if every point coincides with a centroid.
    """
    distances = points.withColumn(
        "gap", array_min(expr(_squared_distances_sql(centroids)))
    )
    farthest = (
        distances.filter(col("gap") > _ZERO_DISTANCE_TOLERANCE)
        .orderBy(desc("gap"), "id")
        .take(1)
    )
    return [row.point for row in farthest]


def _assign_clusters(
    points: DataFrame, centroids: Centroids, means: Centroids
) -> DataFrame:
    """Assign points to the nearest of `centroids` and compute the distance to the cluster mean."""
    ranked_means = sorted(means, key=lambda mean: (fmean(mean), mean), reverse=True)
    cluster_ids = typed_literal(
        [ranked_means.index(mean) + 1 for mean in means], "array<int>"
    )
    return points.withColumn("own", _nearest_centroid(centroids)).select(
        "id",
        get(cluster_ids, "own").alias("cluster"),
        sqrt(get(expr(_squared_distances_sql(means)), "own")).alias("distance"),
    )
