"""Access to a directory of input tables, each stored as `NAME.parquet`."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from equipanel import schema
from equipanel.catalog import Catalog, Weights, load_weight_schemes
from equipanel.operators.staged import StagedSheets


@dataclass
class InputTables:
    """The input tables in `folder`, loaded lazily with their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, table_schema: StructType | None = None) -> DataFrame:
        """Read a table, inferring the schema from its files unless one is given."""
        return self.spark.read.load(self.path(name), "parquet", table_schema)

    @cached_property
    def observations(self) -> DataFrame:
        """The harmonized observations."""
        return self.read("observations", schema.OBSERVATIONS_SCHEMA)

    @cached_property
    def revisions(self) -> DataFrame:
        """The feed of revisions from later releases."""
        return self.read("revisions", schema.REVISIONS_SCHEMA)

    @cached_property
    def landing_files(self) -> DataFrame:
        """The downloaded files as raw bytes."""
        return self.read("landing_files", schema.LANDING_FILES_SCHEMA)

    @cached_property
    def staged_sheets(self) -> StagedSheets:
        """The publishers' sheets as string columns, with varying year columns."""
        return StagedSheets(*map(self.read, StagedSheets._fields))

    @cached_property
    def countries(self) -> DataFrame:
        """The recognized countries."""
        return self.read("countries", schema.COUNTRIES_SCHEMA)

    @cached_property
    def aliases(self) -> DataFrame:
        """The lookup table of country name aliases."""
        return self.read("country_aliases", schema.ALIASES_SCHEMA)

    @cached_property
    def catalog(self) -> Catalog:
        """The catalog of indicators that make up the index."""
        return Catalog.from_frame(self.read("indicator_catalog", schema.CATALOG_SCHEMA))

    @cached_property
    def schemes(self) -> dict[str, Weights]:
        """The alternative bucket weighting schemes."""
        return load_weight_schemes(
            self.read("bucket_weights", schema.BUCKET_WEIGHTS_SCHEMA)
        )

    @property
    def panel(self) -> tuple[DataFrame, Catalog, DataFrame]:
        """Observations, catalog and countries: the first three arguments of most reports."""
        return self.observations, self.catalog, self.countries
