"""Readers and writers for the observation store and the stored index.

Readers support both the batch and the streaming layout, so downstream jobs can run on either.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from equipanel.catalog import list_indicator_ids
from equipanel.errors import MissingInputError
from equipanel.operators.joins import lookup_join
from equipanel.schema import (
    INDEX_SCHEMA,
    INT,
    AREA_YEAR_KEY,
    OBSERVATIONS_SCHEMA,
    STRING,
    require_columns,
    build_schema,
)
from equipanel.session import checkpoint_df
from equipanel.sizing import concurrent_writers
from equipanel.sources import filesystem
from equipanel.sources.batch_tables import AppendOnlyTable, KeyedTable
from equipanel.sources.landing import find_superseded_paths
from equipanel.sources.outputs import write_with_counts, overwrite_output

log = logging.getLogger(__name__)

_PARTITION_PREFIX = "indicator_id="
# Spark writes an empty id to this partition and would read it back as null.
_NULL_PARTITION = f"{_PARTITION_PREFIX}__HIVE_DEFAULT_PARTITION__"


def write_indicators(
    observations: DataFrame, path: str, ids_to_count: Sequence[str] = ()
) -> dict[str, int]:
    """Write observations partitioned by indicator, overwriting only the partitions in the input.

    Each task writes its own rows, since repartitioning by indicator would send a whole indicator
    to one task. Returns the row count of each indicator in `ids_to_count` that has any rows.
    """
    require_columns(observations, OBSERVATIONS_SCHEMA)
    if StreamingStore(path).exists(observations.sparkSession):
        raise ValueError(
            f"The store at {path} belongs to a stream; batch jobs can only read it."
        )

    def write(df: DataFrame) -> None:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        with concurrent_writers(df.sparkSession):
            writer.partitionBy("indicator_id").parquet(path)

    counts = write_with_counts(
        observations, write, *(col("indicator_id") == name for name in ids_to_count)
    )
    return {name: count for name, count in sorted(zip(ids_to_count, counts)) if count}


def read_store(
    spark: SparkSession, path: str, schema: StructType = OBSERVATIONS_SCHEMA
) -> DataFrame:
    """Read all observations from a store, or from any Parquet table with the same columns."""
    if not filesystem.exists(spark, path):
        raise MissingInputError(
            f"No observations at {path}: run the harmonize stage first."
        )
    streaming_store = StreamingStore(path)
    if streaming_store.exists(spark):
        return streaming_store.read(spark).select(*schema.names)
    df = spark.read.schema(schema).parquet(path).select(*schema.names)
    if filesystem.exists(spark, f"{path}/{_NULL_PARTITION}"):
        return df.fillna("", ["indicator_id"])
    return df


def read_indicators(spark: SparkSession, path: str, ids: Sequence[str]) -> DataFrame:
    """Read the given indicators' observations. Warn for each missing one; raise if none exist."""
    df, found_ids = scan_indicators(spark, path, ids)
    if not found_ids:
        raise MissingInputError(
            f"No wanted indicator is in {path}: run the harmonize stage first."
        )
    return df


def scan_indicators(
    spark: SparkSession, path: str, ids: Sequence[str]
) -> tuple[DataFrame, set[str]]:
    """Return the given indicators' observations and the ids found, warning for each missing id."""
    df = read_store(spark, path).filter(col("indicator_id").isin(list(ids)))
    partition_dirs = [
        name
        for name in filesystem.list_dir(spark, path)
        if name.startswith(_PARTITION_PREFIX)
    ]
    if partition_dirs and _NULL_PARTITION not in partition_dirs:
        stored_ids = {
            unquote(name.removeprefix(_PARTITION_PREFIX)) for name in partition_dirs
        }
    else:
        stored_ids = set(list_indicator_ids(df))
    for missing_id in sorted(set(ids) - stored_ids):
        log.warning("Indicator %s is absent from %s and is skipped.", missing_id, path)
    return df, stored_ids & set(ids)


def write_index(index: DataFrame, path: str) -> int:
    """Overwrite the stored index with the unrounded `index` and return the row count.

    Each file is sorted by year, so a query for one year can skip the other years' Parquet pages.
    """
    return overwrite_output(index.sortWithinPartitions("year"), path, "index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored index. Raise if it is missing or only partially written."""
    names = filesystem.list_dir(spark, path)
    if "snapshots" in names:
        return get_streaming_index_table(path).read(spark)
    if "_temporary" in names or not filesystem.exists(spark, path):
        raise MissingInputError(
            f"No finished index at {path}: run the index stage first."
        )
    return spark.read.parquet(path)


def get_streaming_index_table(path: str) -> KeyedTable:
    """Return the keyed table in which a streaming job maintains the index."""
    return KeyedTable(path, INDEX_SCHEMA, AREA_YEAR_KEY)


@dataclass(frozen=True)
class StreamingStore:
    """The streaming observation store: an append-only table and a ledger of the files seen.

    Rows from a superseded file are filtered out at read time, which avoids rewriting earlier
    batches. A batch is committed once its ledger entry, which is written last, exists.
    """

    path: str

    @property
    def rows(self) -> AppendOnlyTable:
        """The observations from every file that was the preferred source when it arrived."""
        schema = build_schema(build_schema(path=STRING), OBSERVATIONS_SCHEMA)
        return AppendOnlyTable(
            f"{self.path}/rows", schema, partition_by=["indicator_id"]
        )

    @cached_property
    def ledger(self) -> KeyedTable:
        """The table of all source files seen so far, keyed by path."""
        schema = build_schema(
            path=STRING, folder=STRING, indicator_id=STRING, preference=INT
        )
        return KeyedTable(f"{self.path}/ledger", schema, ["path"])

    def exists(self, spark: SparkSession) -> bool:
        """Return whether a streaming job has written to this path."""
        return filesystem.exists(spark, self.rows.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current observations, each with the `path` of its source file."""
        next_batch_id = self.ledger.last_batch(spark) + 1
        superseded = checkpoint_df(
            find_superseded_paths(self.ledger.read(spark, before=next_batch_id))
        )
        return lookup_join(
            self.rows.read(spark, before=next_batch_id), superseded, "path", "left_anti"
        )
