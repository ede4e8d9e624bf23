"""Exact k-nearest-neighbour search in low dimensions, without an all-pairs comparison.

The space is partitioned as in a k-d tree until every cell is small. Each point is first queried
against its own cell, which gives an upper bound on the search radius, and then only against the
other cells within that radius.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, sqrt

from equipanel.functions.numbers import EPSILON
from equipanel.functions.vectors import array_over_slots, sum_slots
from equipanel.operators.joins import lookup_join
from equipanel.operators.ordering import top_k_per_group
from equipanel.session import checkpoint_df

_FOUND = (
    "point array<double>, cell string, neighbour array<string>, distance array<double>"
)


def nearest_neighbours(
    points: DataFrame, dims: int, k: int, cell_size: int = 1024
) -> DataFrame:
    """Find the `k` nearest neighbours of each (`id`, `point`) row.

    Returns `id`, `place` (1-based rank), `neighbour` and Euclidean `distance`.
    """
    # Duplicate points share one query. They are equidistant from every other point, so keeping
    # k + 1 of them as candidates is enough.
    wanted = k + 1
    members = top_k_per_group(points, ["point"], ["id"], wanted, "copy")
    members, levels = _partition_into_cells(members, dims, max(cell_size, wanted))

    same_cell_df = checkpoint_df(_search(members.where("copy = 1"), members, wanted))
    cross_cell_df = _search(
        _find_candidate_cells(same_cell_df, levels, dims, k), members, wanted
    )

    candidates_df = same_cell_df.union(cross_cell_df).selectExpr(
        "point", "inline(arrays_zip(distance, neighbour))"
    )
    nearest_df = (
        top_k_per_group(candidates_df, ["point"], ["distance", "neighbour"], wanted)
        .groupBy("point")
        .agg(expr("sort_array(collect_list(struct(distance, neighbour))) AS nearest"))
    )
    exclude_self_sql = f"slice(filter(nearest, near -> near.neighbour != id), 1, {k:d})"
    return (
        lookup_join(points, checkpoint_df(nearest_df), "point")
        .selectExpr("id", f"posexplode({exclude_self_sql}) AS (at, near)")
        .selectExpr("id", "at + 1 AS place", "near.neighbour", "near.distance")
    )


def _partition_into_cells(
    points: DataFrame, dims: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with a `cell` column, along with the splits at each tree level."""
    members = checkpoint_df(points.withColumn("cell", lit("")))
    levels = []
    while not (
        splits_df := checkpoint_df(_compute_splits(members, dims, cell_size))
    ).isEmpty():
        levels.append(splits_df)
        child_index_sql = "size(filter(cuts, cut -> cut < point[axis]))"
        child_cell = expr(f"if(cuts IS NULL, cell, concat(cell, {child_index_sql}))")
        reassigned_df = lookup_join(members, splits_df, "cell", "left").withColumn(
            "cell", child_cell
        )
        members = checkpoint_df(reassigned_df.drop("axis", "cuts"))
    return members, levels


def _compute_splits(members: DataFrame, dims: int, cell_size: int) -> DataFrame:
    """Return each oversized cell's highest-variance `axis` and its quartiles as split points.

    A quartile is skipped if ties would leave less than 5% of the cell on one side of it, because
    a child cell with too few points cannot bound their search radius.
    """
    percentiles_sql = "array(0.05, 0.25, 0.45, 0.5, 0.7, 0.75, 0.95)"
    axis_stats_sql = f"""struct(
        var_pop(point[{{i}}]) AS variance,
        {{i}} AS axis,
        min(point[{{i}}]) AS least,
        max(point[{{i}}]) AS greatest,
        percentile_approx(point[{{i}}], {percentiles_sql}, 200) AS q
    )"""
    axis_priority_sql = (
        "transform(axes, a -> struct(a.q[0] < a.q[6], a.least < a.greatest, a AS a))"
    )
    quartiles_sql = (
        "array(q[1], if(q[2] > q[1], q[3], NULL), if(q[4] > q[3], q[5], NULL))"
    )
    # A split below the maximum always leaves points on both sides, however many values tie.
    fallback_split_sql = "if(q[0] < q[6], q[0], least)"
    return (
        members.groupBy("cell")
        .agg(
            count("*").alias("size"),
            array_over_slots(axis_stats_sql, dims).alias("axes"),
        )
        .where(col("size") > cell_size)
        .selectExpr("cell", f"array_max({axis_priority_sql}).a AS widest")
        .select("cell", "widest.*")
        .selectExpr("*", f"filter({quartiles_sql}, cut -> cut < q[6]) AS cuts")
        .selectExpr(
            "cell",
            "axis",
            f"if(size(cuts) > 0, cuts, array({fallback_split_sql})) AS cuts",
        )
    )


def _find_candidate_cells(
    same_cell_df: DataFrame, levels: list[DataFrame], dims: int, k: int
) -> DataFrame:
    """Pair each `point` with every other `cell` no farther than its kth same-cell neighbour.

    During the tree traversal, `gaps` holds the point's distance to the cell along each axis.
    """
    gap_sql = (
        "greatest(gap, get(cuts, n - 1) - point[axis], point[axis] - get(cuts, n))"
    )
    children_sql = f"""transform(sequence(0, size(cuts)), n -> struct(
        concat(cell, n) AS cell, transform(gaps, (gap, at) -> if(at = axis, {gap_sql}, gap)) AS gaps
    ))"""
    frontier_df = same_cell_df.selectExpr(
        "point",
        "cell AS home",
        f"coalesce(get(distance, {k:d}), double('inf')) + {EPSILON} AS radius",
        "'' AS cell",
        f"array_repeat(0D, {dims:d}) AS gaps",
    )
    for splits_df in levels:
        next_level_sql = (
            f"inline(if(cuts IS NULL, array(struct(cell, gaps)), {children_sql}))"
        )
        frontier_df = (
            lookup_join(checkpoint_df(frontier_df), splits_df, "cell", "left")
            .selectExpr("point", "home", "radius", next_level_sql)
            .where(sqrt(sum_slots("gaps[{i}] * gaps[{i}]", dims)) <= col("radius"))
        )
    return frontier_df.where("cell != home")


def _search(probes: DataFrame, members: DataFrame, wanted: int) -> DataFrame:
    """Find each probe's nearest members in its `cell`, buffering members and streaming probes."""

    def search_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_cell, member_buffer = None, []
        for batch in batches:
            for (cell, is_probe), group_pdf in batch.groupby(
                ["cell", "is_probe"], sort=False
            ):
                if cell != current_cell:
                    current_cell, member_buffer = cell, []
                if not is_probe:
                    member_buffer.append(group_pdf)
                elif member_buffer:
                    yield _find_nearest_in_cell(
                        group_pdf, pd.concat(member_buffer), wanted
                    )

    combined_df = members.selectExpr("cell", "false AS is_probe", "point", "id").union(
        probes.selectExpr("cell", "true AS is_probe", "point", "NULL AS id")
    )
    sorted_df = combined_df.repartition("cell").sortWithinPartitions(
        "cell", "is_probe", "id"
    )
    return sorted_df.mapInPandas(search_partition, _FOUND)


def _find_nearest_in_cell(
    probes: pd.DataFrame, members: pd.DataFrame, wanted: int
) -> pd.DataFrame:
    axes = zip(np.stack(probes["point"]).T, np.stack(members["point"]).T)
    distances = np.sqrt(
        sum(
            np.subtract.outer(probe_coords, member_coords) ** 2
            for probe_coords, member_coords in axes
        )
    )
    n_neighbours = min(wanted, len(members))
    nearest_indices = np.argpartition(distances, range(n_neighbours), axis=1)[
        :, :n_neighbours
    ]
    return probes[["point", "cell"]].assign(
        neighbour=list(members["id"].to_numpy()[nearest_indices]),
        distance=list(np.take_along_axis(distances, nearest_indices, axis=1)),
    )
