"""Streaming jobs for the revision feed, whose messages can be late, out of order or duplicated."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    struct,
    unix_micros,
)
from pyspark.sql.types import StructType

from equipanel.catalog import Catalog
from equipanel.functions.numbers import has_value, nan_to_null
from equipanel.operators.countries import filter_countries
from equipanel.operators.revisions import RELEASE_KEY, has_observation_key
from equipanel.operators.scaling import (
    attach_ranges,
    compute_indicator_ranges,
    with_measure,
)
from equipanel.schema import (
    BIGINT,
    DATE,
    DOUBLE,
    OBSERVATION_KEY,
    RANGES_SCHEMA,
    REVISIONS_SCHEMA,
    STRING,
    build_schema,
)
from equipanel.session import cached
from equipanel.sources.batch_tables import AppendOnlyTable, KeyedTable
from equipanel.streaming.job import CatalogStreamJob, StreamJob

_MICROS_PER_HOUR = 3_600_000_000


class CurrentValuesStream(StreamJob):
    """Maintain the latest value of each observation. Withdrawn ones are kept with a null value."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = _select_revision_fields(
            *OBSERVATION_KEY, "revision_id", "released_at", "value"
        )
        self.table = KeyedTable(f"{folder}/current_values", schema, OBSERVATION_KEY)

    def updates(self, stream: DataFrame) -> DataFrame:
        version = struct(
            "released_at", "revision_id", nan_to_null(col("value")).alias("value")
        )
        grouped = stream.filter(has_observation_key()).groupBy(*OBSERVATION_KEY)
        return grouped.agg(F.max(version).alias("newest")).select(
            *OBSERVATION_KEY, "newest.*"
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        self.table.upsert(updates, batch_id)

    def result(self) -> DataFrame:
        return self.table.read(self.spark)


class ArrivalsStream(StreamJob):
    """Count total, missing-value and late messages per release and UTC arrival day."""

    _DAY = (*RELEASE_KEY, "received_day")
    _COUNTS = ("n_messages", "n_missing", "n_late")

    def __init__(
        self, spark: SparkSession, folder: str, late_after_hours: int = 168
    ) -> None:
        super().__init__(spark, folder)
        self.late_after_hours = late_after_hours
        count_fields = dict.fromkeys(self._COUNTS, BIGINT)
        schema = build_schema(
            _select_revision_fields(*RELEASE_KEY), received_day=DATE, **count_fields
        )
        self.table = KeyedTable(f"{folder}/arrivals", schema, self._DAY)

    def updates(self, stream: DataFrame) -> DataFrame:
        # Use epoch microseconds so that neither derived column depends on the session time zone.
        received_us = unix_micros("received_at")
        released_us = unix_micros("released_at")
        day = date_from_unix_date(
            floor(received_us / (24 * _MICROS_PER_HOUR)).cast("int")
        )
        messages = stream.select(
            "revision_id",
            *RELEASE_KEY,
            day.alias("received_day"),
            (~has_value(col("value"))).alias("is_missing"),
            (
                received_us - released_us > self.late_after_hours * _MICROS_PER_HOUR
            ).alias("is_late"),
        )
        return deduplicate_stream(messages)

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        increments = updates.selectExpr(
            *self._DAY,
            "1 AS n_messages",
            "int(is_missing) AS n_missing",
            "int(is_late) AS n_late",
        )
        by_day = increments.unionByName(
            self.table.read(self.spark, before=batch_id)
        ).groupBy(*self._DAY)
        self.table.replace(
            by_day.agg(*(F.sum(name).alias(name) for name in self._COUNTS)), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read(self.spark)


class BreachStream(CatalogStreamJob):
    """Emit an alert for each value outside its indicator's range, as it would shift every score.

    The ranges are computed from `observations` on the first start and persisted, so they do not
    change when the job is resumed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        observations: DataFrame,
        catalog: Catalog,
        countries: DataFrame | None,
    ) -> None:
        super().__init__(spark, folder, catalog)
        self.observations = observations
        self.countries = countries
        message_schema = _select_revision_fields(
            "revision_id", "indicator_id", "country_iso3", "year", "value"
        )
        self.alerts = AppendOnlyTable(
            f"{folder}/alerts", build_schema(message_schema, side=STRING, bound=DOUBLE)
        )
        self.ranges = AppendOnlyTable(f"{folder}/ranges", RANGES_SCHEMA)

    def updates(self, stream: DataFrame) -> DataFrame:
        if not self.ranges.batches(self.spark):
            baseline = with_measure(self.observations, self.catalog)
            self.ranges.append(
                compute_indicator_ranges(baseline, self.countries), batch_id=0
            )
        breaches = (
            attach_ranges(
                with_measure(stream, self.catalog), self.ranges.read(self.spark)
            )
            .filter("x < min_x OR x > max_x")
            .withColumn("side", expr("if(x < min_x, 'below', 'above')"))
            .withColumn("bound", expr("if(x < min_x, min_x, max_x)"))
        )
        return deduplicate_stream(breaches.select(*self.alerts.schema.names))

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            self.alerts.append(filter_countries(updates, self.countries), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read(self.spark)


def deduplicate_stream(messages: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch in which it first arrives.

    `dropDuplicates` alone would shuffle every duplicate of a message to the same task, so each
    Arrow batch is deduplicated locally first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return messages.mapInArrow(
        deduplicate_batches, messages.schema.toNullable()
    ).dropDuplicates()


def _select_revision_fields(*names: str) -> StructType:
    return StructType([REVISIONS_SCHEMA[name] for name in names])
