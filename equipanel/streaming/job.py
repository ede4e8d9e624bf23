"""Base classes for the streaming job lifecycle, and helpers to replay a table as a stream."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from equipanel.catalog import Catalog
from equipanel.session import configured, new_scratch_path, get_shuffle_partitions
from equipanel.sizing import get_scan_conf, estimate_num_tasks, concurrent_writers
from equipanel.sources import filesystem

# Keep state on disk in RocksDB with changelog checkpointing, unless the session overrides this.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that maintains a table under `folder` and stores its checkpoint alongside.

    No job sets a watermark, so late data is never dropped. State therefore uses the same key as
    the result wherever possible, so that it grows with the result rather than with the input.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the query, triggering every `interval` or, if unset, until caught up.

        The first start fixes the number of `state_partitions` for the lifetime of the job; it
        defaults to the session's number of shuffle partitions. If given, it also sets the number
        of tasks that scan the input files.
        """
        self.check_resumable()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.updates(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self.apply)
            .trigger(**trigger)
        )
        conf = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        }
        if state_partitions:
            conf["spark.sql.shuffle.partitions"] = state_partitions
            conf |= get_scan_conf(self.spark, state_partitions)
        # A streaming query copies the session configuration when it starts.
        with configured(self.spark, conf):
            return writer.start()

    def catch_up(self, stream: DataFrame, state_partitions: int | None = None) -> None:
        """Process all available data, then stop."""
        self.start(stream, state_partitions=state_partitions).awaitTermination()

    def check_resumable(self) -> None:
        """Raise if the existing checkpoint is incompatible with this job."""

    @abstractmethod
    def updates(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into a stream of updates."""

    @abstractmethod
    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of updates. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""


class CatalogStreamJob(StreamJob):
    """A streaming job whose checkpoint is only valid for the catalog it was started with."""

    def __init__(self, spark: SparkSession, folder: str, catalog: Catalog) -> None:
        super().__init__(spark, folder)
        self.catalog = catalog

    def check_resumable(self) -> None:
        fingerprint = self.catalog.fingerprint()
        if filesystem.list_dir(self.spark, f"{self.folder}/catalog") not in (
            [],
            [fingerprint],
        ):
            raise ValueError(
                f"{self.folder} was started with another catalog; use a new folder."
            )
        filesystem.touch(self.spark, f"{self.folder}/catalog/{fingerprint}")


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder`, regardless of file age."""
    return spark.readStream.load(
        folder,
        "parquet",
        schema,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )


def replay(job: StreamJob, df: DataFrame, deliveries: int = 3) -> DataFrame:
    """Replay a stored table through a new job as if it were a live feed, and return the result.

    Rows are randomly split into deliveries, which are moved into the input directory one at a
    time. The job stops after each delivery and resumes from its checkpoint.
    """
    spark = job.spark
    scratch_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{scratch_dir}/waiting"
    input_dir = f"{scratch_dir}/feed"
    with_delivery = df.withColumn("delivery", floor(rand(seed=0) * deliveries))
    with concurrent_writers(spark):
        with_delivery.write.partitionBy("delivery").parquet(staging_dir)

    # Spark never coalesces small state partitions, so scale their number with the table size.
    target_partitions = max(
        df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    min_partitions = estimate_num_tasks(df.count() / deliveries)
    state_partitions = max(
        min_partitions, min(target_partitions, get_shuffle_partitions(spark))
    )
    delivery_dirs = [
        name
        for name in filesystem.list_dir(spark, staging_dir)
        if name.startswith("delivery=")
    ]
    for i, name in enumerate(delivery_dirs):
        filesystem.move(spark, f"{staging_dir}/{name}", f"{input_dir}/{i}")
        job.catch_up(read_parquet_stream(spark, input_dir, df.schema), state_partitions)
    return job.result()
