"""Data access for the map dashboard, backed by the stored index."""

from pyspark.sql import DataFrame, SparkSession

from equipanel.operators import ranking
from equipanel.operators.filters import clean_index, filter_index_by_year
from equipanel.sources.store import read_index


class Dashboard:
    """Dashboard views over an index. Methods use the default year when `year` is omitted."""

    def __init__(self, index: DataFrame) -> None:
        self.index = clean_index(index)

    @classmethod
    def open(cls, spark: SparkSession, index_path: str) -> "Dashboard":
        """Load the index from `index_path`. Raises an error if it does not exist."""
        return cls(read_index(spark, index_path))

    def years(self) -> DataFrame:
        """Return the available years, with the default year flagged."""
        return ranking.year_options(self.index)

    def map(self, year: int | None = None) -> DataFrame:
        """Return each country's score for a year, with no fallback to earlier years."""
        return filter_index_by_year(self.index, self._or_default(year))

    def top(self, year: int | None = None, k: int = 10) -> DataFrame:
        """Return the `k` most equitable countries for a year."""
        return ranking.top_k(self.index, self._or_default(year), k)

    def bottom(self, year: int | None = None, k: int = 10) -> DataFrame:
        """Return the `k` least equitable countries for a year, with the lowest score last."""
        return ranking.bottom_k(self.index, self._or_default(year), k)

    def _or_default(self, year: int | None) -> int | None:
        return ranking.default_year(self.index) if year is None else year
