"""Exact Hamming-distance linking of 64-bit fingerprints, without enumerating all pairs.

Two passes over the fingerprints collect the statistics for a `ProbePlan`; their size depends only
on the number of bits. Fingerprints and probes are then grouped into buckets, where candidate pairs
are verified. Skewed buckets are split into tiles spread across tasks, and each task emits only a
spanning forest of the edges it finds.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

from equipanel.llm.batches import expand_ranges, split_ranges_by_size
from equipanel.llm.pigeonhole import (
    FINGERPRINT_BITS,
    BLOCK_BITS,
    ProbePlan,
    split_into_blocks,
    partition_correlated_bits,
    choose_partition_count,
    extract_bits,
)
from equipanel.operators.joins import lookup_join
from equipanel.session import checkpoint_df, get_shuffle_partitions

_ROWS_PER_CELL = 500_000
_CANDIDATES_PER_BATCH = 1 << 19


def find_spanning_edges(
    distinct_df: DataFrame, max_distance: int, tile_rows: int = 2_048
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all pairs within `max_distance`.

    The `fingerprint` values must be distinct and cheap to scan repeatedly. Each tile holds about
    `tile_rows` fingerprints and as many probes. Tiles are hash-partitioned into cells, which are
    verified one at a time.
    """
    fingerprints = distinct_df.select("fingerprint")
    postings = _build_postings(fingerprints, plan_probes(fingerprints, max_distance))
    bucket_stats = checkpoint_df(
        postings.groupBy("bucket").agg(
            expr("count_if(NOT probing) AS n_members"),
            expr("count_if(probing) AS n_probes"),
        )
    ).selectExpr(
        "*",
        f"ceil(n_members / {tile_rows}) AS member_slices",
        f"ceil(n_probes / {tile_rows}) AS probe_slices",
    )
    n_rows = bucket_stats.selectExpr(
        "sum(n_members * greatest(probe_slices, 1) + n_probes * greatest(member_slices, 1))"
    ).first()[0]
    n_cells = max(
        4 * get_shuffle_partitions(distinct_df.sparkSession),
        (n_rows or 0) // _ROWS_PER_CELL,
    )

    skewed_buckets = bucket_stats.filter("member_slices > 1 OR probe_slices > 1").drop(
        "n_members", "n_probes"
    )
    tiled_postings = _assign_tiles(
        lookup_join(postings, skewed_buckets, "bucket", "left")
    )
    cells = tiled_postings.withColumn("cell", pmod("tile", lit(n_cells))).groupBy(
        "cell"
    )
    return cells.applyInArrow(
        lambda cell: _find_cell_edges(cell, max_distance), "a long, b long"
    )


def plan_probes(fingerprints: DataFrame, max_distance: int) -> ProbePlan:
    """Build a probe plan by grouping correlated bits and counting their values in all fingerprints."""

    def count_bit_pairs(values: np.ndarray) -> np.ndarray:
        bits = (values[:, None] >> np.arange(FINGERPRINT_BITS) & 1).astype(float)
        return np.append(bits.T @ bits, len(values)).astype(np.int64)

    sums = _sum_batch_counts(
        fingerprints, count_bit_pairs, FINGERPRINT_BITS * FINGERPRINT_BITS + 1
    )
    cooccurrence = sums[:-1].reshape(FINGERPRINT_BITS, FINGERPRINT_BITS)
    total = int(sums[-1])
    partitions = partition_correlated_bits(
        cooccurrence, total, choose_partition_count(total, max_distance)
    )
    blocks = [
        block for partition in partitions for block in split_into_blocks(partition)
    ]

    def count_block_values(values: np.ndarray) -> np.ndarray:
        bins = [
            extract_bits(values, block) | i << BLOCK_BITS
            for i, block in enumerate(blocks)
        ]
        return np.bincount(np.concatenate(bins), minlength=len(blocks) << BLOCK_BITS)

    counts = _sum_batch_counts(
        fingerprints, count_block_values, len(blocks) << BLOCK_BITS
    )
    return ProbePlan.from_counts(
        max_distance, partitions, counts.reshape(len(blocks), -1)
    )


def spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce an edge list to one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(roots, np.maximum(*endpoints.T), np.minimum(*endpoints.T))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return np.column_stack([nodes, nodes[roots]])[nodes != nodes[roots]]


def _sum_batch_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply `count_fn` to each batch of fingerprints and sum the resulting length-`size` vectors."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += count_fn(batch["fingerprint"].to_numpy())
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch([nonzero_indices, counts[nonzero_indices]], ["cell", "n"])

    partial_counts = fingerprints.mapInArrow(count_partition, "cell long, n long")
    nonzero_sums = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(size, np.int64)
    sums[nonzero_sums["cell"].to_numpy()] = nonzero_sums["n"].to_numpy()
    return sums


def _build_postings(fingerprints: DataFrame, plan: ProbePlan) -> DataFrame:
    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buckets, values, is_probe in plan.postings(
                batch["fingerprint"].to_numpy()
            ):
                columns = [buckets, values, pa.repeat(is_probe, len(values))]
                yield pa.record_batch(columns, ["bucket", "fingerprint", "probing"])

    return fingerprints.mapInArrow(
        generate_postings, "bucket long, fingerprint long, probing boolean"
    )


def _assign_tiles(postings: DataFrame) -> DataFrame:
    """Salt each row into one slice of its bucket side and replicate it per slice of the other side."""

    def slice_count_sql(is_probe_sql: str) -> str:
        return f"greatest(if({is_probe_sql}, probe_slices, member_slices), 1)"

    return postings.selectExpr(
        "*",
        f"pmod(xxhash64(fingerprint), {slice_count_sql('probing')}) AS own",
        f"explode(sequence(0, {slice_count_sql('NOT probing')} - 1)) AS other",
    ).selectExpr(
        "xxhash64(bucket, if(probing, own, other), if(probing, other, own)) AS tile",
        "fingerprint",
        "probing",
    )


def _find_cell_edges(cell: pa.Table, max_distance: int) -> pa.Table:
    tiles, values, is_probe = (
        cell[name].to_numpy() for name in ("tile", "fingerprint", "probing")
    )
    order = np.argsort(tiles[~is_probe])
    member_tiles = tiles[~is_probe][order]
    members = values[~is_probe][order]
    probes = values[is_probe]
    starts = np.searchsorted(member_tiles, tiles[is_probe])
    sizes = np.searchsorted(member_tiles, tiles[is_probe], side="right") - starts

    forest = np.empty((0, 2), np.int64)
    for low, high in split_ranges_by_size(sizes, _CANDIDATES_PER_BATCH):
        probe_indices, member_indices = expand_ranges(starts[low:high], sizes[low:high])
        a = probes[low:high][probe_indices]
        b = members[member_indices]
        # Each edge is found from both endpoints, so only the larger one needs to emit it.
        is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (a > b)
        forest = spanning_forest(
            np.vstack([forest, np.column_stack([a[is_match], b[is_match]])])
        )
    return pa.table({"a": forest[:, 0], "b": forest[:, 1]})
