"""Streaming jobs that incrementally maintain coverage counts and the index from observations.

Both aggregate before filtering countries, so skewed country keys are partially aggregated before
the shuffle, and each micro-batch contains only the countries and years that changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, isnotnull, when
from pyspark.sql.types import ArrayType

from equipanel.catalog import Catalog
from equipanel.functions.literals import create_literal_df
from equipanel.functions.numbers import has_value
from equipanel.functions.vectors import array_over_slots, sum_slots
from equipanel.operators.countries import filter_aggregated_countries
from equipanel.operators.filters import drop_missing
from equipanel.operators.scaling import attach_ranges, with_measure
from equipanel.operators.scoring import (
    aggregate_bucket_scores_from_stats,
    score_profiles,
)
from equipanel.schema import (
    AREA_YEAR_SCHEMA,
    BIGINT,
    DOUBLE,
    INDEX_YEARS,
    AREA_YEAR_KEY,
    RANGES_SCHEMA,
    build_schema,
)
from equipanel.session import cached
from equipanel.sources.batch_tables import KeyedTable
from equipanel.sources.store import get_streaming_index_table
from equipanel.streaming.job import CatalogStreamJob

_STATS_SCHEMA = build_schema(
    n_rows=BIGINT, n_finite=BIGINT, x=DOUBLE, least=DOUBLE, greatest=DOUBLE
)


class CoverageStream(CatalogStreamJob):
    """Count the distinct indicators and the rows that have a value, per country and year."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Catalog,
        countries: DataFrame | None,
    ) -> None:
        super().__init__(spark, folder, catalog)
        self.countries = countries
        schema = build_schema(AREA_YEAR_SCHEMA, available_count=BIGINT, n_values=BIGINT)
        self.table = KeyedTable(f"{folder}/coverage", schema, AREA_YEAR_KEY)

    def updates(self, stream: DataFrame) -> DataFrame:
        reported_slot = when(has_value(col("value")), self.catalog.indicator_position())
        # Streaming aggregations do not support distinct counts, so keep a flag per catalog indicator.
        available_count = sum_slots("max(int(reported <=> {i}))", len(self.catalog.ids))
        return (
            drop_missing(stream.filter(self.catalog.lists_indicator()), AREA_YEAR_KEY)
            .withColumn("reported", reported_slot)
            .groupBy(*AREA_YEAR_KEY)
            .agg(
                available_count.cast("bigint").alias("available_count"),
                count("reported").alias("n_values"),
            )
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            filter_aggregated_countries(updates, self.countries), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read(self.spark)


class IndexStream(CatalogStreamJob):
    """Maintain the composite index at `folder/index`, where `read_index` can load it.

    The state holds unscaled statistics per country, year and indicator, which stay valid when a
    range widens. A batch within the known ranges rescores only the updated rows. A batch that
    changes a range rescores all rows from the stored statistics, without rereading observations.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Catalog,
        countries: DataFrame | None,
    ) -> None:
        super().__init__(spark, folder, catalog)
        self.countries = countries
        state_schema = build_schema(AREA_YEAR_SCHEMA, tallies=ArrayType(_STATS_SCHEMA))
        self.tallies = KeyedTable(f"{folder}/tallies", state_schema, AREA_YEAR_KEY)
        self.ranges = KeyedTable(f"{folder}/ranges", RANGES_SCHEMA, ["indicator_id"])
        self.index = get_streaming_index_table(f"{folder}/index")

    def updates(self, stream: DataFrame) -> DataFrame:
        slot_filter = "FILTER (WHERE slot = {i})"
        stats_sql = f"""struct(
            count(*) {slot_filter} AS n_rows, count(x) {slot_filter} AS n_finite,
            try_divide(sum(x) {slot_filter}, count(x) {slot_filter}) AS x,
            min(x) {slot_filter} AS least, max(x) {slot_filter} AS greatest
        )"""
        # Rows outside the index still affect the ranges; aggregate them into one group per country.
        in_index = isnotnull("country_name") & col("year").between(*INDEX_YEARS)
        return (
            with_measure(stream, self.catalog)
            .withColumns(
                {name: when(in_index, col(name)) for name in ("country_name", "year")}
            )
            .withColumn("slot", self.catalog.indicator_position())
            .groupBy(*AREA_YEAR_KEY)
            .agg(array_over_slots(stats_sql, len(self.catalog.ids)).alias("tallies"))
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        with cached(
            filter_aggregated_countries(updates, self.countries)
        ) as updated_stats:
            self.tallies.upsert(updated_stats, batch_id)
            previous_ranges = self.ranges.read(self.spark, before=batch_id)
            ranges = self._widened(previous_ranges, updated_stats)
            # Safe to collect: both tables have at most one row per catalog indicator.
            if batch_id > 0 and set(ranges.collect()) == set(previous_ranges.collect()):
                self.index.upsert(self._scored(updated_stats, ranges), batch_id)
            else:
                self.ranges.replace(ranges, batch_id)
                self.index.replace(
                    self._scored(self.tallies.read(self.spark), ranges), batch_id
                )

    def result(self) -> DataFrame:
        return self.index.read(self.spark)

    def _widened(
        self, previous_ranges: DataFrame, updated_stats: DataFrame
    ) -> DataFrame:
        finite_stats = self._per_indicator(updated_stats).filter("n_finite > 0")
        rows = (
            finite_stats.selectExpr(
                "indicator_id", "least AS min_x", "greatest AS max_x"
            )
            .unionByName(previous_ranges)
            .groupBy("indicator_id")
            .agg(F.min("min_x").alias("min_x"), F.max("max_x").alias("max_x"))
            .collect()
        )
        return create_literal_df(self.spark, rows, RANGES_SCHEMA)

    def _scored(self, stats: DataFrame, ranges: DataFrame) -> DataFrame:
        indicator_stats = attach_ranges(self._per_indicator(stats), ranges)
        return score_profiles(
            aggregate_bucket_scores_from_stats(indicator_stats, self.catalog),
            self.catalog,
        )

    def _per_indicator(self, stats: DataFrame) -> DataFrame:
        exploded = stats.selectExpr(
            *AREA_YEAR_KEY, "posexplode(tallies) AS (slot, tally)"
        )
        indicator_id = get(self.catalog.indicator_ids(), "slot").alias("indicator_id")
        return exploded.select(*AREA_YEAR_KEY, indicator_id, "tally.*").filter(
            "n_rows > 0"
        )
