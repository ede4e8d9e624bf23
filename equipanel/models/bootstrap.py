"""Bootstrap confidence intervals for each region's mean index."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    pandas_udf,
    percentile,
    posexplode,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from equipanel.analytics.standings import regional_scores
from equipanel.catalog import Catalog
from equipanel.functions.numbers import clamp
from equipanel.operators.ordering import with_group_order
from equipanel.session import checkpoint_df


def regional_confidence_intervals(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    n_resamples: int = 1_000,
) -> DataFrame:
    """Return the mean index and its 95% interval per region and year, resampling countries."""
    scores = regional_scores(observations, catalog, countries).selectExpr(
        "struct(region_code, year) AS grouping", "inequity_index AS value"
    )
    return bootstrap_means(checkpoint_df(scores), n_resamples).selectExpr(
        "grouping.*", "n AS n_countries", "mean AS mean_index", "low", "high"
    )


def bootstrap_means(
    values: DataFrame,
    n_resamples: int = 1_000,
    confidence_level: float = 0.95,
    shard_size: int = 2_000,
) -> DataFrame:
    """Bootstrap the mean of `value` per `grouping`, returning `n`, `mean`, `low` and `high`.

    Groups are sharded so that no task has to hold a whole group. Each resample's draws are split
    across the shards by a single multinomial, so this is the standard bootstrap at any
    `shard_size`.
    """

    def compute_resample_sums(shards: pd.DataFrame) -> pd.Series:
        sums = []
        for shard_values, shard_id, group_size, seed in shards.itertuples(index=False):
            draw_counts = shard_draw_counts(
                seed, shard_id, group_size, shard_size, n_resamples
            )
            samples = np.random.default_rng([seed, shard_id, shard_id + 1]).choice(
                shard_values, draw_counts.sum()
            )
            sums.append(
                np.bincount(
                    np.repeat(range(n_resamples), draw_counts), samples, n_resamples
                )
            )
        return pd.Series(sums)

    shards = (
        with_group_order(values, ["grouping"], col("value"))
        .groupBy(
            "grouping",
            "group_size",
            expr(f"(position - 1) DIV {shard_size:d} AS shard"),
        )
        .agg(sort_array(collect_list("value")).alias("members"))
        .withColumn("seed", shiftrightunsigned(xxhash64("grouping"), 1))
    )
    shard_struct = struct("members", "shard", "group_size", "seed")
    sums = pandas_udf(compute_resample_sums, "array<double>")(shard_struct)
    quantiles = [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
    intervals = (
        shards.select("grouping", posexplode(sums).alias("resample", "total"))
        .groupBy("grouping", "resample")
        .agg(F.sum("total").alias("total"))
        .groupBy("grouping")
        .agg(percentile("total", quantiles).alias("totals"))
    )
    group_stats = values.groupBy("grouping").agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    bounds = [
        clamp(col("totals")[i] / col("n"), col("least"), col("greatest")).alias(name)
        for i, name in enumerate(("low", "high"))
    ]
    return group_stats.join(intervals, "grouping").select(
        "grouping", "n", "mean", *bounds
    )


def shard_draw_counts(
    seed: int, shard_id: int, group_size: int, shard_size: int, n_resamples: int
) -> np.ndarray:
    """Return the number of draws allocated to one shard in each resample.

    The shard range is bisected repeatedly, and a binomial splits the draws between the halves. Each
    split is seeded by its range, so all shards compute the same split without coordination.
    """
    low = 0
    high = -(-group_size // shard_size)
    draws = np.full(n_resamples, group_size)
    while high - low > 1:
        middle = (low + high) // 2
        left_fraction = (middle - low) / (min(high, group_size / shard_size) - low)
        left_draws = np.random.default_rng([seed, low, high]).binomial(
            draws, left_fraction
        )
        low, high, draws = (
            (low, middle, left_draws)
            if shard_id < middle
            else (middle, high, draws - left_draws)
        )
    return draws
