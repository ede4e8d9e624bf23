"""Probe planning for Hamming search using the general pigeonhole principle (Qin et al., 2018).

Split the 64 bits into m partitions, with thresholds of at least -1 that sum to d - m + 1. Any two
fingerprints within Hamming distance d are then within the threshold in at least one partition.
Every such allocation is correct, so each fingerprint uses the one that minimizes its candidates:
it skips partitions where its value is frequent and probes a larger radius in others.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

FINGERPRINT_BITS = 64
# Exact histograms cover blocks of up to this many bits; wider partitions span several blocks.
BLOCK_BITS = 16
# Shuffling one probe takes about as long as verifying this many candidates.
_PROBE_COST = 100
_PROBES_PER_BATCH = 1 << 18


def choose_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the cheapest partition count, from 2 to `max_distance`, assuming uniform data.

    Larger inputs favour fewer, wider partitions, which need more probes but have smaller buckets.
    """

    def estimate_cost(n_partitions: int) -> float:
        budgets = map(len, np.array_split(np.arange(max_distance + 1), n_partitions))
        widths = map(len, np.array_split(np.arange(FINGERPRINT_BITS), n_partitions))
        return sum(
            _hamming_ball_sizes(width, max_distance)[budget]
            * (_PROBE_COST + n_fingerprints / 2**width)
            for width, budget in zip(widths, budgets)
        )

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def partition_correlated_bits(
    cooccurrence: np.ndarray, total: int, n_partitions: int
) -> list[np.ndarray]:
    """Group the bits into `n_partitions` partitions, given their pairwise `cooccurrence` counts.

    Each partition is seeded with the most correlated unassigned bit and greedily extended with the
    bits most correlated with it. This concentrates skew in a few partitions, which threshold
    allocation can then avoid.
    """
    frequencies = cooccurrence / max(total, 1)
    covariance = frequencies - np.outer(frequencies.diagonal(), frequencies.diagonal())
    std_products = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    is_constant = covariance.diagonal() == 0
    affinity = np.outer(is_constant, is_constant).astype(float)
    np.divide(np.abs(covariance), std_products, out=affinity, where=std_products > 0)

    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in map(len, np.array_split(np.arange(FINGERPRINT_BITS), n_partitions)):
        bits: list[int] = []
        while len(bits) < width:
            bits.append(
                unassigned.pop(
                    affinity[np.ix_(bits or unassigned, unassigned)]
                    .sum(axis=0)
                    .argmax()
                )
            )
        partitions.append(np.array(bits))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each fingerprint's minimum-cost thresholds by dynamic programming over the partitions.

    `costs[p, t + 1, f]` is the cost of threshold t, from -1 to d, for fingerprint f in partition p.
    Returns `thresholds[p, f]`; for each fingerprint the budgets t + 1 sum to d + 1.
    """
    _, n_budgets, n_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: total + 1] + min_costs[total::-1]
            for total in range(n_budgets)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])

    remaining = np.full(n_fingerprints, n_budgets - 1)
    budgets = []
    for choice in reversed(choices):
        budgets.append(choice[remaining, np.arange(n_fingerprints)])
        remaining = remaining - budgets[-1]
    return np.array([remaining, *reversed(budgets)]) - 1


def split_into_blocks(partition: np.ndarray) -> list[np.ndarray]:
    """Split a partition into blocks of at most `BLOCK_BITS` bits."""
    return np.array_split(partition, -(-len(partition) // BLOCK_BITS))


def extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer."""
    return sum(
        (fingerprints >> bit & 1) << position
        for position, bit in enumerate(bits.tolist())
    )


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions and the statistics used to choose which buckets to probe.

    For each block, `nearby[d, v]` is the number of fingerprints at Hamming distance d from value v.
    """

    max_distance: int
    total: int
    partitions: list[np.ndarray]
    nearby: list[list[np.ndarray]]

    @classmethod
    def from_counts(
        cls, max_distance: int, partitions: list[np.ndarray], counts: np.ndarray
    ) -> "ProbePlan":
        """Build a plan from value histograms, given as one row per block in order."""
        histograms = iter(counts)
        nearby = [
            [
                _counts_by_distance(next(histograms), len(block), max_distance)
                for block in split_into_blocks(partition)
            ]
            for partition in partitions
        ]
        return cls(max_distance, int(counts[0].sum()), partitions, nearby)

    def candidates(self, fingerprints: np.ndarray, partition_id: int) -> np.ndarray:
        """Estimate the candidate count for each threshold from -1, assuming independent blocks."""
        counts = np.zeros((self.max_distance + 1, len(fingerprints)))
        counts[0] = self.total
        for block, nearby in zip(
            split_into_blocks(self.partitions[partition_id]), self.nearby[partition_id]
        ):
            fractions = nearby[:, extract_bits(fingerprints, block)] / self.total
            counts = np.array(
                [
                    (counts[: distance + 1] * fractions[distance::-1]).sum(axis=0)
                    for distance in range(len(counts))
                ]
            )
        return np.cumulative_sum(counts, axis=0, include_initial=True)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Choose each fingerprint's partition thresholds to minimize probe and candidate costs."""
        costs = [
            self.candidates(fingerprints, partition_id)
            + _PROBE_COST * _hamming_ball_sizes(len(bits), self.max_distance)[:, None]
            for partition_id, bits in enumerate(self.partitions)
        ]
        return allocate_thresholds(np.array(costs))

    def postings(
        self, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield `(buckets, fingerprints, is_probe)` batches of index entries and probes."""
        thresholds = self.thresholds(fingerprints)
        for partition_id, bits in enumerate(self.partitions):
            index_buckets = extract_bits(fingerprints, bits) | partition_id << 32
            yield index_buckets, fingerprints, False
            for distance in range(min(thresholds[partition_id].max(), len(bits)) + 1):
                bit_combinations = combinations(range(len(bits)), distance)
                flip_masks = np.array(
                    [sum(1 << bit for bit in flipped) for flipped in bit_combinations]
                )
                probe_indices = np.flatnonzero(thresholds[partition_id] >= distance)
                n_batches = (
                    1 + len(probe_indices) * len(flip_masks) // _PROBES_PER_BATCH
                )
                for batch in np.array_split(probe_indices, n_batches):
                    buckets = index_buckets[batch, None] ^ flip_masks
                    yield buckets.ravel(), np.repeat(
                        fingerprints[batch], len(flip_masks)
                    ), True


def _hamming_ball_sizes(width: int, max_distance: int) -> np.ndarray:
    """Return the number of `width`-bit values within each radius from -1 to `max_distance`."""
    return np.cumsum(
        [0, *(comb(width, distance) for distance in range(max_distance + 1))]
    )


def _counts_by_distance(
    counts: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    nearby = np.zeros((max_distance + 1, len(values)), np.float32)
    nearby[0] = counts[values]
    for bit in range(width):
        nearby[1:] += nearby[:-1, values ^ 1 << bit]
    return nearby
