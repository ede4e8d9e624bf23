"""Test SimHash fingerprints and near-duplicate groups against brute-force references."""

import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from equipanel.llm import pigeonhole, queries
from equipanel.llm.hamming import plan_probes, find_spanning_edges
from equipanel.llm.simhash import near_duplicate_groups, remove_near_duplicates
from equipanel.sources.tables import InputTables
from tests.comparison import normalize_rows, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, 1)) if words]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_near_pairs(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    unsigned = fingerprints.view(np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance, 1)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(records) -> list[tuple]:
    ids = np.array([doc_id for doc_id, _ in records])
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text in records], np.uint64
    )
    components = reference_connected_components(
        ids.tolist(), ids[brute_force_near_pairs(fingerprints, 4)].tolist()
    )
    return normalize_rows(
        (doc_id, f"{bits:016x}", components[doc_id])
        for doc_id, bits in zip(components, fingerprints.tolist())
    )


def make_skewed_fingerprints() -> np.ndarray:
    """Generate a dense cluster, a long chain, and random values sharing their even bits below 32."""
    rng = np.random.default_rng(0)

    def random_bit_masks(count: int, max_bits: int) -> np.ndarray:
        return np.bitwise_or.reduce(1 << rng.integers(0, 64, (count, max_bits)), axis=1)

    random_values = rng.integers(-(2**63), 2**63, 2_000) & ~0x55555555
    chain = np.bitwise_xor.accumulate(random_bit_masks(150, 4))
    return np.unique(
        [
            *(12_345 ^ random_bit_masks(800, 3)),
            *chain,
            *random_values,
            *random_values ^ random_bit_masks(2_000, 4),
        ]
    )


@pytest.mark.parametrize("max_distance", [0, 1, 3, 4, 7])
def test_spanning_edges_yield_same_components_as_all_pairs(
    spark, no_broadcast, max_distance
):
    fingerprints = make_skewed_fingerprints()
    fingerprints_df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = find_spanning_edges(fingerprints_df, max_distance, tile_rows=200).collect()
    nodes = fingerprints.tolist()
    pairs = fingerprints[brute_force_near_pairs(fingerprints, max_distance)].tolist()
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, pairs)
    assert len(edges) < 8 * len(fingerprints)


def test_probe_plan_groups_correlated_bits_and_skips_their_partition(spark):
    fingerprints = (
        np.random.default_rng(0).integers(-(2**63), 2**63, 10_000) & ~0x55555555
    )
    fingerprints[::2] |= 0x55555555
    plan = plan_probes(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 4
    )
    assert sorted(plan.partitions[0]) == list(range(0, 32, 2))
    assert plan.candidates(fingerprints[:1], 0).ravel().tolist() == [0] + [5_000] * 5
    thresholds = plan.thresholds(fingerprints)
    assert set(thresholds[0]) == {-1}
    assert set(thresholds.sum(axis=0)) == {4 - len(plan.partitions) + 1}


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    valid_allocations = [
        allocation for allocation in product(range(6), repeat=3) if sum(allocation) == 5
    ]
    for query_costs, thresholds in zip(
        costs.T, pigeonhole.allocate_thresholds(costs).T
    ):
        assert tuple(thresholds + 1) == min(
            valid_allocations,
            key=lambda allocation: query_costs[allocation, (0, 1, 2)].sum(),
        )


def test_partition_count_decreases_with_corpus_size():
    assert [
        pigeonhole.choose_partition_count(10**power, 4) for power in (3, 8, 11)
    ] == [4, 3, 2]


def test_edge_case_long_and_near_duplicate_texts_match_reference(
    spark, tmp_path, no_broadcast
):
    words = prose(0, 1_500).split()
    variants = [
        " ".join(words[:i] + words[i + 3 :]).upper() for i in range(0, 1_500, 25)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *variants,
        *["the same again"] * 50,
        prose(1, 70_000),
        prose(2, 100),
    ]
    records = [(7 * i % len(texts) - 9, text) for i, text in enumerate(texts)]
    documents(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    assert rows(
        queries.near_duplicates(spark, str(tmp_path))
    ) == reference_duplicate_groups(records)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (prose(seed, 50) for seed in range(3))
    records = [
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (4, text_a.upper()),
        (3, text_b),
        (None, text_c),
    ]
    docs_df = documents(spark, records)
    groups = rows(near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert groups == normalize_rows([(3, 3)] * 3 + [(None, 3), (4, 3), (None, None)])
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert rows(deduplicated_df, "doc_id", "text") == normalize_rows(
        [(3, text_a), (3, text_b), (None, text_c)]
    )


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_documents_match_reference(spark, sample_tables):
    records = (
        InputTables(spark, sample_tables)
        .read("documents")
        .select("doc_id", "text")
        .collect()
    )
    assert rows(
        queries.near_duplicates(spark, sample_tables)
    ) == reference_duplicate_groups(records)
