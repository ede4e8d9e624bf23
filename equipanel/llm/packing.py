"""Sequence packing with the minimum bin slack heuristic (Gupta and Ho, 1999).

Each sequence is seeded with the longest remaining piece (Fleszar and Hindi, 2002), since long
pieces are hard to combine if left until the end. A subset-sum search over the available lengths
then selects the pieces that best fill the remaining capacity, and removes them from the pool.

Pieces of equal length are interchangeable, so the search needs only a histogram of lengths. Its
size is bounded by the capacity rather than the corpus size, so the corpus is packed globally,
avoiding the wasted space of per-shard packing. Spark computes the histogram, indexes the pieces
within each length, and assigns each piece to a sequence and offset.
"""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from equipanel.session import checkpoint_df, get_shuffle_partitions


class PackingPattern(NamedTuple):
    """A sequence layout as `(length, piece count)` pairs, and the number of sequences using it."""

    contents: list[tuple[int, int]]
    repeats: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `doc_id`, `piece` and `length`.

    Sequence ids start at 0, and pieces are contiguous within a sequence. Existing `sequence_id` and
    `offset` columns are replaced; all others are preserved. Duplicate rows are each placed, and rows
    of equal length are placed in a deterministic, pseudo-random order. Rows whose length is null,
    below 1 or above `capacity` cannot be packed and get nulls in both columns.
    """
    is_valid_length = col("length").between(1, capacity)
    hashed_df = checkpoint_df(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            when(is_valid_length, col("length"))
            .otherwise(0)
            .cast("long")
            .alias("length"),
            xxhash64("doc_id", "piece").alias("lot"),
        )
    )
    # Salt with `lane` to spread skewed lengths, such as full-length pieces, across all tasks.
    salted_df = hashed_df.withColumn(
        "lane", pmod("lot", lit(get_shuffle_partitions(hashed_df.sparkSession)))
    )
    bucket_counts = checkpoint_df(
        salted_df.groupBy("length", "lane").agg(F.count("*").alias("n"))
    )
    histogram = dict(
        bucket_counts.filter("length > 0").groupBy("length").sum("n").collect()
    )

    bucket_offset = F.sum("n").over(Window.partitionBy("length").orderBy("lane")) - col(
        "n"
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("lot")) - 1
    )
    indexed_df = salted_df.join(
        bucket_counts.select("length", "lane", bucket_offset.alias("ahead")).hint(
            "merge"
        ),
        ["length", "lane"],
    ).withColumn("number", col("ahead") + index_in_bucket)
    placement = _piece_placement(minimum_slack_patterns(histogram, capacity))
    return indexed_df.select("row", placement.alias("seat")).select("row.*", "seat.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces from `tokenize_into_pieces` into one row per sequence.

    Each row has the token `ids`, plus the `doc_ids` and `lengths` of its pieces for building
    attention masks. The number of pieces per sequence is bounded by its token count.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def minimum_slack_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns that combine the longest remaining piece with the best-fitting other pieces.

    Removing pieces cannot enable a tighter fit, so each pattern is repeated until there are too few
    pieces left for it.
    """
    available = dict(sorted(histogram.items()))
    while available:
        longest = next(reversed(available))
        slack = capacity - longest
        candidates = {
            length: count - (length == longest)
            for length, count in available.items()
            if length <= slack
        }
        selected = dict(solve_subset_sum(candidates, slack))
        contents = [(longest, 1 + selected.pop(longest, 0)), *selected.items()]
        repeats = min(available[length] // count for length, count in contents)
        for length, count in contents:
            available[length] -= count * repeats
            if not available[length]:
                del available[length]
        yield PackingPattern(contents, repeats)


def solve_subset_sum(
    available: Mapping[int, int], capacity: int
) -> list[tuple[int, int]]:
    """Return the `(length, count)` pairs with the largest total within `capacity`, longest first.

    `available` must be ordered by ascending length. Ties are broken in favour of longer pieces,
    which saves the short ones for gaps that only they can fill.
    """
    # Bit s of `reachable` is set if some subset of the pieces processed so far sums to s.
    reachable, full_mask = 1, (2 << capacity) - 1
    reachable_by_prefix = []
    for length, count in available.items():
        reachable_by_prefix.append(reachable)
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining and reachable != full_mask:
            group_size = min(group_size, remaining)
            reachable |= (reachable << group_size * length) & full_mask
            remaining = remaining - group_size
            group_size = 2 * group_size

    contents, target = [], reachable.bit_length() - 1
    for (length, count), prefix_reachable in zip(
        reversed(available.items()), reversed(reachable_by_prefix)
    ):
        if length <= target:
            n_selected = min(count, target // length)
            while not prefix_reachable >> (target - n_selected * length) & 1:
                n_selected -= 1
            if n_selected:
                contents.append((length, n_selected))
                target -= n_selected * length
    return contents


def _piece_placement(patterns: Iterable[PackingPattern]) -> Column:
    """Map a piece's `length` and index within that length (`number`) to `sequence_id`, `offset`."""
    # A run is one pattern's slots for one length. The first run is a sentinel for invalid lengths.
    runs, first_sequence = [(0, 1, 0, 0, 1)], 0
    for contents, repeats in patterns:
        offset = 0
        for length, count in contents:
            runs.append((length, count, first_sequence, offset, count * repeats))
            offset += count * length
        first_sequence += repeats
    lengths, slots_per_sequence, first_sequences, offsets, run_sizes = np.array(
        sorted(runs)
    ).T
    run_starts = np.cumsum(run_sizes) - run_sizes

    @arrow_udf("sequence_id long, offset long")
    def place_pieces(length: pa.Array, index: pa.Array) -> pa.Array:
        length, index = length.to_numpy(), index.to_numpy()
        slot = run_starts[np.searchsorted(lengths, length)] + index
        run = np.searchsorted(run_starts, slot, side="right") - 1
        sequence, rank = np.divmod(slot - run_starts[run], slots_per_sequence[run])
        fields = (first_sequences[run] + sequence, offsets[run] + rank * length)
        arrays = [pa.array(field, mask=length == 0) for field in fields]
        return pa.StructArray.from_arrays(arrays, ["sequence_id", "offset"])

    return place_pieces("length", "number")
