"""Test HNSW nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from equipanel.llm import queries
from equipanel.llm.hnsw import Graph
from equipanel.llm.neighbours import build_index, measure_recall, search_index
from equipanel.sources.tables import InputTables
from tests.comparison import normalize_rows, rows
from tests.llm.corpus import with_conflicting_columns
from tests.samples import make_df


def vectors(spark, records):
    return with_conflicting_columns(
        make_df(spark, records, "vec_id long, embedding array<double>")
    )


def unit(points) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_neighbours(records, query_ids, k=5) -> list[tuple]:
    ids = [row[0] for row in records]
    points = unit(np.array([row[1] for row in records]))
    results = []
    for query_id in query_ids:
        distances = -(points * points[ids.index(query_id)]).sum(axis=1)
        top_k = [pair for pair in sorted(zip(distances, ids)) if pair[1] != query_id][
            :k
        ]
        results += [
            (query_id, rank, vec_id, -distance)
            for rank, (distance, vec_id) in enumerate(top_k, 1)
        ]
    return normalize_rows(results)


def test_single_graph_has_high_recall_with_near_duplicate_cluster():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4_500, 64))
    points[::3] = points[0] + 0.05 * points[::3]
    points = unit(points).astype(np.float32)
    query_ids = np.arange(0, 4_500, 20)
    graph = Graph.build(points, degree=16, beam_width=100)

    assert [layer.shape for layer in graph.layers] == [(4_500, 32), (281, 16), (17, 16)]
    assert all(layer.max() < len(layer) for layer in graph.layers)
    expected = np.argsort(-points[query_ids] @ points.T)[:, :6]
    actual = graph.search(points[query_ids], beam_width=100)[:, :6]
    assert (
        np.mean([np.isin(ids, true_ids) for ids, true_ids in zip(actual, expected)])
        > 0.95
    )


def test_persisted_index_merges_results_across_shards_and_query_blocks(
    spark, tmp_path, no_broadcast
):
    records = list(
        enumerate(np.random.default_rng(1).normal(size=(6_000, 24)).tolist())
    )
    df = vectors(spark, records)
    build_index(df, shard_components=48_000, min_shards=1).write.parquet(
        f"{tmp_path}/index"
    )
    index = spark.read.parquet(f"{tmp_path}/index")
    assert rows(index.selectExpr("count(*)", "sum(size(ids))")) == [(3, 6_000)]

    result = search_index(index, df.filter("vec_id % 50 = 0"), block_components=1_000)
    expected = {
        (row[0], *row[2:])
        for row in brute_force_neighbours(records, range(0, 6_000, 50))
    }
    hits = rows(result.drop("rank"))
    assert len(hits) == len(expected)
    assert len(expected.intersection(hits)) >= 0.98 * len(expected)


def test_recall_is_measured_against_exact_search(spark):
    records = list(
        enumerate(np.random.default_rng(3).normal(size=(1_000, 24)).tolist())
    )
    index = build_index(vectors(spark, records), degree=2, beam_width=4, min_shards=1)
    query_df = vectors(spark, records[:20])
    ground_truth = brute_force_neighbours(records, range(20))
    hits = set(rows(search_index(index, query_df, beam_width=6), "query_id", "vec_id"))
    recall = np.mean(
        [(query_id, vec_id) in hits for query_id, _, vec_id, _ in ground_truth]
    )
    assert (
        measure_recall(index, query_df, beam_width=6) == pytest.approx(recall)
        and 0 < recall < 0.9
    )


def test_breaks_ties_between_equal_vectors_by_smallest_id(spark):
    embeddings = np.random.default_rng(2).normal(size=(3_000, 8)).tolist()
    records = [
        (n, embeddings[n] if n % 3 == 0 else embeddings[0]) for n in range(3_000)
    ]
    df = vectors(spark, records)
    result = search_index(build_index(df), df.filter("vec_id IN (1, 2999)"))
    assert rows(result) == brute_force_neighbours(records, [1, 2_999])


def test_handles_invalid_duplicate_and_extreme_vectors(spark):
    valid = [
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (3, [0.0, -1e-300]),
        (4, [1.0, 1.0, 1.0]),
    ]
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    df = vectors(spark, [*valid, *valid, *enumerate(invalid, 10), (None, [1.0, 0.0])])
    assert rows(search_index(build_index(df), df)) == [
        (1, 1, 2, 0.6),
        (1, 2, 3, 0),
        (2, 1, 1, 0.6),
        (2, 2, 3, -0.8),
        (3, 1, 1, 0),
        (3, 2, 2, -0.8),
    ]


def test_empty_index_returns_no_results(spark):
    assert search_index(
        build_index(vectors(spark, [])), vectors(spark, [(1, [1.0])])
    ).isEmpty()


def test_matches_brute_force_on_sample_embeddings(spark, sample_tables):
    records = InputTables(spark, sample_tables).read("embeddings").collect()
    expected = brute_force_neighbours(
        records, [row.vec_id for row in records if row.vec_id % 50 == 0]
    )
    assert rows(queries.nearest_embeddings(spark, sample_tables)) == expected
