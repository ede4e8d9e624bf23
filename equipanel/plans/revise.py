"""Idempotent jobs that apply new releases to the store."""

from pyspark.sql import DataFrame

from equipanel.operators import revisions as feed
from equipanel.schema import REVISIONS_SCHEMA, VERSIONED_OBSERVATIONS_SCHEMA
from equipanel.sources import filesystem
from equipanel.sources.outputs import overwrite_output
from equipanel.sources.store import read_store, write_indicators


def replace_indicators(revisions: DataFrame, store_path: str) -> DataFrame:
    """Overwrite each republished indicator with its latest release and return the updated store.

    Partitions of other indicators are neither read nor modified.
    """
    write_indicators(feed.get_latest_releases(revisions), store_path)
    return read_store(revisions.sparkSession, store_path)


def upsert_revisions(
    revisions: DataFrame, store_path: str, quarantine_path: str
) -> DataFrame:
    """Upsert revisions by observation key and return the updated store.

    Revised rows keep their `revision_id` and `released_at`, so stale messages cannot overwrite them
    in later merges. Only indicators present in the feed are rewritten. Messages without a country
    code or year are written to the quarantine table.
    """
    spark = revisions.sparkSession
    stored_df = read_store(spark, store_path, VERSIONED_OBSERVATIONS_SCHEMA)
    _append_to_quarantine(
        revisions.filter(~feed.has_observation_key()), quarantine_path
    )

    affected_df = feed.filter_by_revised_indicators(stored_df, revisions, "left_semi")
    # New files are staged and swapped in on commit, so the store can be read during the write.
    write_indicators(feed.merge_revisions(affected_df, revisions), store_path)
    return read_store(spark, store_path, VERSIONED_OBSERVATIONS_SCHEMA)


def write_revision_history(revisions: DataFrame, path: str) -> DataFrame:
    """Write the version history of every observation to a table and return it."""
    history_df = feed.revision_history(revisions)
    overwrite_output(history_df, path, "history")
    return revisions.sparkSession.read.schema(history_df.schema).parquet(path)


def _append_to_quarantine(rejected_df: DataFrame, path: str) -> None:
    """Append rejected messages that are not already in the quarantine table."""
    spark = rejected_df.sparkSession
    new_df = feed.deduplicate_revisions(rejected_df.select(*REVISIONS_SCHEMA.names))
    if filesystem.exists(spark, path):
        existing_ids_df = (
            spark.read.schema(REVISIONS_SCHEMA).parquet(path).select("revision_id")
        )
        new_df = new_df.join(existing_ids_df, "revision_id", "left_anti")
    new_df.write.mode("append").parquet(path)
