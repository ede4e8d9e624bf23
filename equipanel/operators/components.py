"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node is merged into the node with the smallest hash among itself and its
neighbours. This removes a constant fraction of the nodes in expectation, regardless of topology,
so even a long chain takes a logarithmic number of iterations, each on a smaller graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from equipanel.operators.joins import lookup_join
from equipanel.session import checkpoint_df


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` to each `node` that has an edge `(a, b)` to a different node.

    The component ID is one of the component's nodes, not necessarily the smallest.
    """
    remaining_edges = checkpoint_df(_normalize_edges(edges))
    mappings: list[DataFrame] = []
    while not mappings or not remaining_edges.isEmpty():
        mapping_df = checkpoint_df(_merge_targets(remaining_edges, seed=len(mappings)))
        mappings.append(mapping_df)
        remaining_edges = checkpoint_df(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(remaining_edges, "a", mapping_df), "b", mapping_df
                )
            )
        )

    components_df = mappings.pop()
    while mappings:
        components_df = checkpoint_df(
            _relabel_nodes(mappings.pop(), "component", components_df)
        )
    return components_df


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_a, hashed_b = (
        f"struct(xxhash64({seed}, {endpoint}) AS lot, {endpoint} AS node)"
        for endpoint in "ab"
    )
    endpoints_df = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({hashed_a}, {hashed_b}) AS target"
    )
    return endpoints_df.groupBy("node").agg(expr("min(target).node AS component"))


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace each node in `column` with its merge target, leaving unmapped nodes unchanged."""
    targets_df = mapping_df.selectExpr(f"node AS {column}", "component AS _target")
    joined_df = lookup_join(df, targets_df, column, "left")
    return joined_df.withColumn(column, coalesce("_target", column)).drop("_target")
