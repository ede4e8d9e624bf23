"""Exact ranks and order statistics within groups that are too large for one task.

A window partitioned by year or indicator would sort each whole group on one executor. Instead,
values are range-partitioned into bands of roughly equal size, as in a sample sort. Each band is
sorted separately, and a small table of offsets converts positions within a band to positions within
the group. A value frequent enough to overfill a band becomes a boundary and gets its own band,
which needs no ordering and is salted into sub-partitions (`_piece`). Boundaries are approximate,
but they only affect load balancing: results are exact.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    rank,
    when,
)

from equipanel.functions.literals import typed_literal
from equipanel.functions.numbers import score_sort_key
from equipanel.operators.joins import lookup_join
from equipanel.session import checkpoint_df, get_shuffle_partitions

_BANDS_PER_TASK = 2
_HELPER_COLUMNS = (
    "_value",
    "_band",
    "_piece",
    "_size",
    "_before_band",
    "_before_piece",
)


def with_group_order(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Rank the rows of each group by `value`, ascending. Values must be finite.

    Adds `rank` (ties share a rank and leave a gap), `position` (a unique 1-based row number) and
    `group_size`. Nulls in `group_cols` form their own groups.
    """
    banded_df = _assign_bands(df, value)
    return _assign_positions(
        _with_offsets(banded_df, _compute_offsets(banded_df, group_cols), group_cols),
        group_cols,
    ).drop(*_HELPER_COLUMNS)


def with_rank(df: DataFrame, group_cols: Sequence[str], score_col: str) -> DataFrame:
    """Add `rank` within each group by descending score, compared to nine decimals.

    Ties share a rank and leave a gap.
    """
    return with_group_order(df, group_cols, 0 - score_sort_key(col(score_col))).drop(
        "position", "group_size"
    )


def percentile_weight(quantile: float) -> Column:
    """Return a row's weight in the percentile at position 1 + quantile * (n - 1).

    Requires the columns added by `with_group_order`. The weighted sum of the values interpolates
    linearly between the two nearest rows.
    """
    target_position = 1 + quantile * (col("group_size") - 1)
    return greatest(1 - F.abs(col("position") - target_position), lit(0.0))


def order_statistics(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    positions: Mapping[str, Column],
) -> DataFrame:
    """Return one row per group, with a column for the value at each of the named `positions`.

    Positions are 1-based, in ascending order, and given as expressions over `group_size`. Only the
    bands that contain a requested position are shuffled and sorted.
    """
    banded_df = _assign_bands(
        df.select(*group_cols, col(value_col).alias("_value")), col("_value")
    )
    first_position = col("_before_piece") + 1
    last_position = col("_before_piece") + col("_size")
    contains_position = exists(
        array(*positions.values()),
        lambda position: position.between(first_position, last_position),
    )
    agg_exprs = [
        F.max(when(col("position") == position, col("_value"))).alias(name)
        for name, position in positions.items()
    ]
    pruned_df = checkpoint_df(
        _with_offsets(
            banded_df,
            _compute_offsets(banded_df, group_cols).filter(contains_position),
            group_cols,
        )
    )
    return _assign_positions(pruned_df, group_cols).groupBy(*group_cols).agg(*agg_exprs)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in `rank_col`.

    Spark limits every group to `k` rows per task before the shuffle, so skewed groups are safe as
    long as `k` is within `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def _assign_bands(df: DataFrame, value: Column) -> DataFrame:
    """Add each row's band and salt, checkpointing so every pass and retry sees the same rows."""
    n_bands = _BANDS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    # Adding zero normalizes -0.0 to 0.0, which a binary search would treat as different values.
    values_df = df.withColumn("_value", value + 0.0)
    checkpointed_df = checkpoint_df(
        values_df.withColumn("_piece", monotonically_increasing_id())
    )
    probabilities = [i / n_bands for i in range(1, n_bands)]
    quantile_counts = Counter(
        checkpointed_df.approxQuantile("_value", probabilities, 0.25 / n_bands) or [0.0]
    )
    boundaries = sorted(
        {
            -math.inf,
            math.inf,
            *quantile_counts,
            *(math.nextafter(quantile, math.inf) for quantile in quantile_counts),
        }
    )
    # A value that spans n quantiles has about n bands' worth of rows, so it gets n salt values.
    salt_counts = typed_literal(
        [quantile_counts[boundary] or 1 for boundary in boundaries], "array<int>"
    )
    band = col("_band").cast("int")
    return (
        Bucketizer(splits=boundaries, inputCol="_value", outputCol="_band")
        .transform(checkpointed_df)
        .withColumns({"_band": band, "_piece": col("_piece") % get(salt_counts, band)})
    )


def _compute_offsets(banded_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each sub-partition's row count and its starting offset within its group."""
    group_window = Window.partitionBy(*group_cols)
    preceding_bands_window = group_window.orderBy("_band").rangeBetween(
        Window.unboundedPreceding, -1
    )
    cumulative_window = group_window.orderBy("_band", "_piece")
    total_size = F.sum("_size")
    sizes_df = banded_df.groupBy(*group_cols, "_band", "_piece").agg(
        count("*").alias("_size")
    )
    return sizes_df.withColumns(
        {
            "_before_band": coalesce(total_size.over(preceding_bands_window), lit(0)),
            "_before_piece": total_size.over(cumulative_window) - col("_size"),
            "group_size": total_size.over(group_window),
        }
    )


def _with_offsets(
    banded_df: DataFrame, offsets_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return lookup_join(
        banded_df,
        checkpoint_df(offsets_df),
        ["_band", "_piece", *group_cols],
        nulls_match=True,
    )


def _assign_positions(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Sort each sub-partition and add its offsets to the local ranks and row numbers."""
    partition_cols = ["_band", "_piece", *group_cols]
    window = Window.partitionBy(*partition_cols)
    # Break ties on the remaining columns so that positions are deterministic across task retries.
    tiebreak_cols = [
        name for name in df.columns if name not in (*group_cols, *_HELPER_COLUMNS)
    ]
    row_number = F.row_number().over(window.orderBy("_value", *tiebreak_cols))
    # There are too few distinct keys for hash partitioning to distribute them evenly.
    return df.repartitionByRange(*partition_cols).withColumns(
        {
            "rank": col("_before_band") + rank().over(window.orderBy("_value")),
            "position": col("_before_piece") + row_number,
        }
    )
