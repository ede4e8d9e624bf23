"""A skew-aware lookup join that is safe for lookup tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr
from pyspark.sql.types import BooleanType, NumericType, TimestampType

from equipanel.functions.literals import quote_identifier
from equipanel.session import checkpoint_df, get_shuffle_partitions, get_conf_bytes

_ROW_OVERHEAD_BYTES = 24
_PROFILE_SAMPLE_FRACTION = 0.02
_HASHED_BYTES_PER_TASK = 32 << 20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per join key.

    The lookup table is broadcast only if its measured size is within the session's broadcast
    threshold. Otherwise `df` is split: rows with skewed keys are broadcast-joined to just the
    lookup rows for those keys, and only the rest are shuffled. Either side may be evaluated more
    than once, so checkpoint expensive inputs. `how` is inner, left, left_semi or left_anti.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup_bytes = _measure_size_bytes(lookup_df)
    if fits_broadcast(lookup_df, lookup_bytes):
        return _join(df, broadcast(lookup_df), join_keys, how, nulls_match)
    hinted_lookup_df = lookup_df.hint(
        _choose_shuffle_join_strategy(lookup_df.sparkSession, lookup_bytes)
    )
    skewed_keys_df = _find_skewed_keys(df, join_keys)
    if skewed_keys_df is None:
        return _join(df, hinted_lookup_df, join_keys, how, nulls_match)

    def filter_by_skew(side_df: DataFrame, join_type: str) -> DataFrame:
        return _join(
            side_df, broadcast(skewed_keys_df), join_keys, join_type, nulls_match=True
        )

    skewed_lookup_df = broadcast(filter_by_skew(lookup_df, "left_semi"))
    broadcast_joined_df = _join(
        filter_by_skew(df, "left_semi"), skewed_lookup_df, join_keys, how, nulls_match
    )
    shuffle_joined_df = _join(
        filter_by_skew(df, "left_anti"), hinted_lookup_df, join_keys, how, nulls_match
    )
    return broadcast_joined_df.union(shuffle_joined_df)


def fits_broadcast(df: DataFrame, size_bytes: int | None = None) -> bool:
    """Whether the uncompressed `size` of `df` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return (
        threshold > 0
        and (_measure_size_bytes(df) if size_bytes is None else size_bytes) <= threshold
    )


def _choose_shuffle_join_strategy(spark: SparkSession, lookup_bytes: int) -> str:
    """Return a join hint, preferring a shuffle hash join because it streams the probe side.

    The hash table cannot spill, so a lookup table with large partitions uses a sort-merge join
    instead. Adaptive query execution may coalesce shuffle partitions down to one per core.
    """
    n_tasks = min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return (
        "shuffle_hash" if lookup_bytes <= n_tasks * _HASHED_BYTES_PER_TASK else "merge"
    )


def _measure_size_bytes(df: DataFrame) -> int:
    size_exprs = [str(_ROW_OVERHEAD_BYTES + 8 * len(df.schema))] + [
        f"coalesce(octet_length(string({quote_identifier(field.name)})), 0)"
        for field in df.schema
        if not isinstance(field.dataType, (NumericType, BooleanType, TimestampType))
    ]
    [(total_bytes,)] = df.selectExpr(f"sum({' + '.join(size_exprs)})").collect()
    return total_bytes or 0


def _join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    """Join, returning the columns of `df` in order, then the non-key columns of `lookup_df`."""
    key_aliases = {name: f"_lookup_{i}" for i, name in enumerate(join_keys)}
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{quote_identifier(key)} {equality_op} {alias}"
        for key, alias in key_aliases.items()
    )
    joined_df = df.join(lookup_df.withColumnsRenamed(key_aliases), expr(condition), how)
    return joined_df.drop(*key_aliases.values())


def _find_skewed_keys(df: DataFrame, join_keys: list[str]) -> DataFrame | None:
    """Return the keys with more than half an average shuffle partition's rows, or `None`.

    There are always fewer than two such keys per partition. Frequencies are estimated from a
    sample, which affects only the join strategy, never the result.
    """
    sample_df = df.select(*join_keys).sample(_PROFILE_SAMPLE_FRACTION, seed=0)
    counts_df = checkpoint_df(
        sample_df.groupBy(*join_keys).agg(count("*").alias("_rows"))
    )
    total_count, max_count = counts_df.agg(F.sum("_rows"), F.max("_rows")).first()
    threshold = (total_count or 0) / (2 * get_shuffle_partitions(df.sparkSession))
    return (
        counts_df.filter(col("_rows") > threshold).select(*join_keys)
        if (max_count or 0) > threshold
        else None
    )
