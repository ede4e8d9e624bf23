"""Operators for the revision feed: latest releases, upserts and version history.

A release is identified by `indicator_id` and `released_at`. Redelivered messages are exact
duplicates. The latest version of an observation is the one with the greatest `released_at`, with
ties broken by the greatest `revision_id`, so results do not depend on arrival order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lead, max_by, row_number

from equipanel.functions.numbers import is_finite, nan_to_null
from equipanel.operators.joins import lookup_join
from equipanel.operators.ordering import top_k_per_group
from equipanel.schema import (
    OBSERVATION_KEY,
    OBSERVATIONS_SCHEMA,
    VERSIONED_OBSERVATIONS_SCHEMA,
)
from equipanel.session import checkpoint_df

RELEASE_KEY = ("indicator_id", "released_at")


def has_observation_key() -> Column:
    """Return whether a revision has the country code and year needed to identify an observation."""
    return expr("country_iso3 IS NOT NULL AND year IS NOT NULL")


def deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    """Drop redelivered messages. They are exact duplicates, so a hash aggregate is sufficient."""
    return revisions.dropDuplicates(
        [name for name in revisions.columns if name != "value"]
    )


def get_latest_releases(revisions: DataFrame) -> DataFrame:
    """Return the observations from each indicator's latest release."""
    latest_keys_df = revisions.groupBy("indicator_id").agg(
        F.max("released_at").alias("released_at")
    )
    latest_df = lookup_join(
        revisions, checkpoint_df(latest_keys_df), RELEASE_KEY, "left_semi"
    )
    return deduplicate_revisions(
        latest_df.select("revision_id", *OBSERVATIONS_SCHEMA.names)
    ).drop("revision_id")


def filter_by_revised_indicators(
    df: DataFrame, revisions: DataFrame, how: str
) -> DataFrame:
    """Keep rows whose indicator is in the feed (`left_semi`) or absent from it (`left_anti`)."""
    counts_df = checkpoint_df(revisions.groupBy("indicator_id").count())
    # Dynamic partition pruning only applies to the store if the other join side has a filter.
    return lookup_join(
        df, counts_df.filter("count > 0").drop("count"), "indicator_id", how
    )


def apply_latest_releases(observations: DataFrame, revisions: DataFrame) -> DataFrame:
    """Replace each revised indicator with its latest release, without writing to the store."""
    unrevised_df = filter_by_revised_indicators(observations, revisions, "left_anti")
    return unrevised_df.unionByName(checkpoint_df(get_latest_releases(revisions)))


def merge_revisions(stored_df: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert revisions, replacing all stored rows for each revised key with its latest version.

    `stored_df` includes the version columns, which are null for rows that were never revised.
    Previously revised rows are ranked with the new messages, so a stale message cannot overwrite
    them.
    """
    columns = VERSIONED_OBSERVATIONS_SCHEMA.names
    versions_df = revisions.filter(has_observation_key()).select(*columns)
    versions_df = versions_df.unionByName(stored_df.filter("revision_id IS NOT NULL"))
    newest_first = [desc("released_at"), desc("revision_id")]
    latest_df = checkpoint_df(
        top_k_per_group(versions_df, OBSERVATION_KEY, newest_first, 1).select(*columns)
    )

    unrevised_df = stored_df.filter("revision_id IS NULL")
    revised_keys_df = latest_df.select(*OBSERVATION_KEY)
    unchanged_df = lookup_join(
        unrevised_df, revised_keys_df, OBSERVATION_KEY, "left_anti", nulls_match=True
    )
    return unchanged_df.unionByName(latest_df)


def get_values_by_release(revisions: DataFrame) -> DataFrame:
    """Return the `value` with the greatest `revision_id` for each observation key and release."""
    grouped = revisions.filter(has_observation_key()).groupBy(
        *OBSERVATION_KEY, "released_at"
    )
    return grouped.agg(nan_to_null(max_by("value", "revision_id")).alias("value"))


def revision_history(revisions: DataFrame) -> DataFrame:
    """Return every version of each observation with its validity interval (SCD Type 2).

    A new version starts when the value changes. A release that omits an observation does not close
    its current version.
    """
    key_window = Window.partitionBy(*OBSERVATION_KEY).orderBy("released_at")
    is_first = row_number().over(key_window) == 1
    is_changed = ~col("value").eqNullSafe(lag("value").over(key_window))
    versions_df = (
        get_values_by_release(revisions)
        .withColumn("starts", is_first | is_changed)
        .filter("starts")
    )
    return versions_df.select(
        *OBSERVATION_KEY,
        row_number().over(key_window).alias("version"),
        "value",
        col("released_at").alias("valid_from"),
        lead("released_at").over(key_window).alias("valid_to"),
    )


def release_diff(revisions: DataFrame) -> DataFrame:
    """Count the observations added, removed and changed since each indicator's previous release.

    Each finite value is compared with the previous finite value for the same key. Keys last seen
    in the previous release form the overlap; the added and removed counts are derived from the
    overlap and the row counts of the two releases.
    """
    key_window = Window.partitionBy(*OBSERVATION_KEY).orderBy("released_at")
    finite_df = get_values_by_release(revisions).filter(is_finite(col("value")))
    deltas_df = finite_df.select(
        *RELEASE_KEY,
        lag("released_at").over(key_window).alias("last_seen"),
        F.abs(col("value") - lag("value").over(key_window)).alias("change"),
    )
    delta_stats_df = deltas_df.groupBy(*RELEASE_KEY, "last_seen").agg(
        expr("count(*) AS n"),
        expr("count_if(change > 0) AS n_changed"),
        expr("sum(change) AS change"),
    )

    indicator_window = Window.partitionBy("indicator_id").orderBy("released_at")
    releases_df = revisions.select(*RELEASE_KEY).distinct()
    releases_df = releases_df.withColumn(
        "previous", lag("released_at").over(indicator_window)
    )

    def sum_overlap(col_name: str) -> Column:
        return expr(f"coalesce(sum({col_name}) FILTER (WHERE last_seen = previous), 0)")

    totals_df = (
        releases_df.join(delta_stats_df, list(RELEASE_KEY), "left")
        .groupBy(*RELEASE_KEY)
        .agg(
            expr("coalesce(sum(n), 0) AS n_present"),
            sum_overlap("n").alias("n_both"),
            sum_overlap("n_changed").alias("n_changed"),
            sum_overlap("change").alias("change"),
        )
    )
    return totals_df.withColumn(
        "n_before", lag("n_present", 1, 0).over(indicator_window)
    ).selectExpr(
        *RELEASE_KEY,
        "n_present - n_both AS n_added",
        "n_before - n_both AS n_removed",
        "n_changed",
        "n_both - n_changed AS n_same",
        "try_divide(change, n_changed) AS mean_change",
    )
