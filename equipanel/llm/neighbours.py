"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so clusters of similar vectors
cannot skew a shard. The index is an ordinary DataFrame with one row of flat arrays per shard, which
can be stored as Parquet and reused. Queries run against every shard in blocks of bounded size, and
the per-shard results are merged.

Input rows have a `vec_id` and an `embedding`. Rows are dropped if the id is null, or if the vector
is null, empty or zero or has a null or non-finite component. Only vectors of the same dimension are
compared. Rows are deduplicated by id and dimension, keeping the first vector in sort order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from equipanel.llm.batches import expand_ranges
from equipanel.llm.hnsw import Graph
from equipanel.operators.joins import lookup_join
from equipanel.session import checkpoint_df, get_shuffle_partitions

# Identical vectors share a node. Node i's sorted ids are `ids[id_offsets[i]:id_offsets[i + 1]]`.
_INDEX_SCHEMA = (
    "dimension int, shard long, degree long, vectors array<double>, neighbours array<int>, "
    "ids array<long>, id_offsets array<long>"
)
_SEARCH_BEAM_WIDTH = 200
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    degree: int = 16,
    beam_width: int = 100,
    shard_components: int = 3_200_000,
    min_shards: int = 8,
) -> DataFrame:
    """Build an index with up to about `shard_components` vector components per shard.

    The default fits 50,000 vectors of dimension 64. Each node gets `degree` edges, selected from
    the `beam_width` nearest candidates found by a search.
    """
    if degree < 2:
        raise ValueError("A node needs at least two links.")
    valid_df = _filter_valid_vectors(vectors)
    sharded_df = _assign_groups(
        valid_df, _group_counts(valid_df, shard_components, min_shards), "shard"
    )
    shards = _group_across_partitions(sharded_df, "dimension", "shard")
    return checkpoint_df(
        shards.applyInArrow(
            lambda table: _build_shard_index(table, degree, beam_width), _INDEX_SCHEMA
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam_width: int | None = _SEARCH_BEAM_WIDTH,
    exclude_self: bool = True,
    block_components: int = 1_600_000,
) -> DataFrame:
    """Return each query's top `k` neighbours as `query_id`, `rank` (1-based), `vec_id`, `score`.

    The score is the cosine similarity of the original vectors in double precision, with ties broken
    by the smaller id. A wider beam improves recall but is slower; `None` runs a brute-force search.
    """
    unique_queries = checkpoint_df(
        _filter_valid_vectors(queries)
        .groupBy("vec_id", "dimension")
        .agg(F.min("embedding").alias("embedding"))
    )
    n_blocks = _group_counts(unique_queries, block_components, at_least=1)
    n_shards = checkpoint_df(
        index.groupBy("dimension").agg((F.max("shard") + 1).alias("count"))
    )

    def replicate_and_group(
        df: DataFrame, counts: DataFrame, group_col: str
    ) -> GroupedData:
        group_id = explode(sequence(lit(0), col("count") - 1)).alias(group_col)
        replicated_df = lookup_join(df, counts, "dimension").select(
            *df.columns, group_id
        )
        return _group_across_partitions(replicated_df, "dimension", "shard", "block")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_shard(shard, block, k + exclude_self, beam_width)

    blocks = _assign_groups(unique_queries, n_blocks, "block")
    cogrouped = replicate_and_group(index, n_blocks, "block").cogroup(
        replicate_and_group(blocks, n_shards, "shard")
    )
    hits = cogrouped.applyInArrow(search, "query_id long, vec_id long, score double")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        (hits.filter("query_id != vec_id") if exclude_self else hits)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def measure_recall(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam_width: int = _SEARCH_BEAM_WIDTH,
) -> float | None:
    """Return recall@k of the approximate search, or `None` if the queries have no neighbours.

    The ground truth requires a full scan of every shard, so prefer a sample of the real queries.
    """
    approx_hits = search_index(index, queries, k, beam_width).selectExpr(
        "query_id", "vec_id", "1 AS hit"
    )
    ground_truth = search_index(index, queries, k, None).join(
        approx_hits, ["query_id", "vec_id"], "left"
    )
    return ground_truth.selectExpr("avg(coalesce(hit, 0))").first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.select(
            col("vec_id").cast("long"), col("embedding").cast("array<double>")
        )
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("forall(embedding, x -> abs(x) < double('inf'))")
        .withColumn("dimension", size("embedding"))
    )


def _group_counts(
    vectors: DataFrame, components_per_group: int, at_least: int
) -> DataFrame:
    """Return the group `count` per dimension, targeting `components_per_group` values in each."""
    n_groups = greatest(ceil(F.sum("dimension") / components_per_group), lit(at_least))
    return checkpoint_df(vectors.groupBy("dimension").agg(n_groups.alias("count")))


def _assign_groups(vectors: DataFrame, counts: DataFrame, group_col: str) -> DataFrame:
    group_id = pmod(xxhash64("vec_id"), col("count"))
    return (
        lookup_join(vectors, counts, "dimension")
        .withColumn(group_col, group_id)
        .drop("count")
    )


def _group_across_partitions(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by `keys`, so Spark does not coalesce small but slow partitions."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)


def _build_shard_index(table: pa.Table, degree: int, beam_width: int) -> pa.Table:
    ids = table["vec_id"].to_numpy()
    vectors, nodes = np.unique(_to_embedding_matrix(table), axis=0, return_inverse=True)
    id_order = np.lexsort([nodes, ids])
    ids, first_indices = np.unique(ids[id_order], return_index=True)
    used_nodes, nodes = np.unique(nodes[id_order[first_indices]], return_inverse=True)

    # The insertion order depends only on the shard's contents, so the graph is deterministic.
    order = np.random.default_rng(0).permutation(len(used_nodes))
    vectors = vectors[used_nodes[order]]
    nodes = np.argsort(order)[nodes]
    arrays = {
        "vectors": vectors.ravel(),
        "neighbours": Graph.build(
            _l2_normalize(vectors), degree, beam_width
        ).neighbours,
        "ids": ids[np.argsort(nodes, kind="stable")],
        "id_offsets": np.cumulative_sum(np.bincount(nodes), include_initial=True),
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    metadata = {
        "dimension": table["dimension"][:1],
        "shard": table["shard"][:1],
        "degree": [degree],
    }
    return pa.table(metadata | list_columns)


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam_width: int | None
) -> pa.Table:
    """Rescore each query's candidates exactly and return the `k` lowest ids of each top-k node."""
    if not shard.num_rows or not block.num_rows:
        return _HITS_SCHEMA.empty_table()
    flat_vectors, neighbours, ids, offsets = (
        shard[name][0].values.to_numpy()
        for name in ("vectors", "neighbours", "ids", "id_offsets")
    )
    all_queries = _rescale_vectors(_to_embedding_matrix(block))
    query_ids = block["vec_id"].to_numpy()
    vectors = _rescale_vectors(flat_vectors.reshape(-1, all_queries.shape[1]))
    norms = np.linalg.norm(vectors, axis=1)
    graph = Graph(_l2_normalize(vectors), shard["degree"][0].as_py(), neighbours)

    hits = []
    for start in range(0, len(all_queries), graph.batch_size):
        queries = all_queries[start : start + graph.batch_size]
        if beam_width:
            nodes = graph.search(_l2_normalize(queries), max(beam_width, k))
        else:
            kth = min(max(_SEARCH_BEAM_WIDTH, k), len(vectors)) - 1
            nodes = np.argpartition(-(queries @ vectors.T) / norms, kth)[:, : kth + 1]
        dot_products = np.einsum("qnd,qd->qn", vectors[nodes], queries)
        scores = dot_products / (
            norms[nodes] * np.linalg.norm(queries, axis=1, keepdims=True)
        )
        top_k = np.lexsort([ids[offsets[:-1][nodes]], -scores, nodes < 0])[:, :k]
        rows, ranks = np.nonzero(np.take_along_axis(nodes, top_k, axis=1) >= 0)
        hit_nodes = nodes[rows, top_k[rows, ranks]]
        scores = scores[rows, top_k[rows, ranks]]
        id_counts = np.minimum(offsets[hit_nodes + 1] - offsets[hit_nodes], k)
        hit_indices, id_indices = expand_ranges(offsets[hit_nodes], id_counts)
        columns = [
            query_ids[start + rows[hit_indices]],
            ids[id_indices],
            scores[hit_indices],
        ]
        hits.append(pa.table(columns, schema=_HITS_SCHEMA))
    return pa.concat_tables(hits)


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["embedding"]).to_numpy().reshape(table.num_rows, -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale by powers of two to avoid overflow when squaring; cosine similarity is unchanged."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)
