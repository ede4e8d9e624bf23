"""Parquet tables updated incrementally by a stream, at a cost proportional to the batch size.

Each micro-batch writes a directory named after its id. A batch replayed after a failure overwrites
its own directory, and readers skip uncommitted directories, which gives exactly-once semantics.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import StructType

from equipanel.operators.ordering import top_k_per_group
from equipanel.schema import BIGINT, build_schema
from equipanel.session import create_empty_df
from equipanel.sources import filesystem
from equipanel.sources.filesystem import ManagedDirectories
from equipanel.sources.outputs import overwrite_output


@dataclass(frozen=True)
class AppendOnlyTable:
    """An append-only table with one directory per batch."""

    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    _own: ManagedDirectories = field(
        default_factory=ManagedDirectories, compare=False, repr=False
    )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any previous attempt with the same id."""
        batch_dir = self._folder(batch_id)
        df = df.select(*self.schema.names)
        self._own.claim(df.sparkSession, batch_dir)
        write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        overwrite_output(df, batch_dir, "batch", self.partition_by, **write_options)

    def retire(self, spark: SparkSession, before: int) -> None:
        """Delete batches with an id below `before`, but only those written by this run."""
        for batch_id in self.batches(spark, before):
            self._own.remove(spark, self._folder(batch_id))

    def batches(self, spark: SparkSession, before: float = math.inf) -> list[int]:
        """Return committed batch ids in ascending order. Only the latest can be uncommitted."""
        names = filesystem.list_dir(spark, self.path)
        all_ids = (
            int(name.removeprefix("batch="))
            for name in names
            if name.startswith("batch=")
        )
        batch_ids = sorted(batch_id for batch_id in all_ids if batch_id < before)
        if batch_ids and not filesystem.exists(
            spark, f"{self._folder(batch_ids[-1])}/_SUCCESS"
        ):
            batch_ids.pop()
        return batch_ids

    def read(self, spark: SparkSession, before: float = math.inf) -> DataFrame:
        """Read all committed batches, or only those with an id below `before`."""
        return self.read_batches(spark, self.batches(spark, before)).drop("batch")

    def read_batches(self, spark: SparkSession, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch` partition column."""
        schema = build_schema(self.schema, batch=BIGINT)
        if not batch_ids:
            return create_empty_df(spark, schema)
        reader = spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids)).select(*schema.names)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key, stored as a snapshot plus later upserts.

    After `compact_after` upserts, the table is compacted into a new snapshot to keep reads fast.
    The previous snapshot and the upserts in between are retained for batch replays and in-flight
    readers. Older ones are deleted by the run that wrote them.
    """

    path: str
    schema: StructType
    key: Sequence[str]
    compact_after: int = 20

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Replace the table's contents by writing `df` as a new snapshot."""
        spark = df.sparkSession
        self._snapshots.append(df, batch_id)
        if previous_ids := self._snapshots.batches(spark, before=batch_id):
            self._snapshots.retire(spark, before=previous_ids[-1])
            self._upserts.retire(spark, before=previous_ids[-1] + 1)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of `df`, which must have unique keys."""
        spark = df.sparkSession
        self._upserts.append(df, batch_id)
        _, upsert_ids = self._current(spark)
        if len(upsert_ids) >= self.compact_after:
            self.replace(self.read(spark), batch_id)

    def last_batch(self, spark: SparkSession) -> int:
        """Return the id of the last committed batch, or -1 if there is none."""
        snapshot_ids, upsert_ids = self._current(spark)
        return max(snapshot_ids + upsert_ids, default=-1)

    def read(self, spark: SparkSession, before: float = math.inf) -> DataFrame:
        """Read the table's current state, or its state just before batch `before`."""
        snapshot_ids, upsert_ids = self._current(spark, before)
        df = self._snapshots.read_batches(spark, snapshot_ids)
        if upsert_ids:
            # While the upserts are small enough to broadcast, the snapshot is not shuffled.
            upserts_df = self._upserts.read_batches(spark, upsert_ids)
            join_condition = expr(
                " AND ".join(f"old.{name} <=> new.{name}" for name in self.key)
            )
            unchanged_df = df.alias("old").join(
                upserts_df.alias("new"), join_condition, "left_anti"
            )
            latest_df = top_k_per_group(
                upserts_df, self.key, [desc("batch")], 1, "_age"
            )
            df = unchanged_df.unionByName(latest_df.drop("_age"))
        return df.select(*self.schema.names)

    def _current(
        self, spark: SparkSession, before: float = math.inf
    ) -> tuple[list, list]:
        """Return the latest snapshot id (as a list, empty if none) and the ids of later upserts."""
        snapshot_ids = self._snapshots.batches(spark, before)[-1:]
        upsert_ids = self._upserts.batches(spark, before)
        return snapshot_ids, [
            batch_id
            for batch_id in upsert_ids
            if batch_id > max(snapshot_ids, default=-1)
        ]

    @cached_property
    def _snapshots(self) -> AppendOnlyTable:
        return AppendOnlyTable(f"{self.path}/snapshots", self.schema)

    @cached_property
    def _upserts(self) -> AppendOnlyTable:
        return AppendOnlyTable(f"{self.path}/upserts", self.schema)
