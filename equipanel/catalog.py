"""Index configuration: the indicator catalog and the bucket weights.

Both are small and do not grow with the data. They are collected to the driver after a size check
and embedded in query plans as literals, so catalog lookups need no join and the indicator filter
is pushed down to the scan.
"""

import hashlib
import json
import math
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, explode, try_element_at

from equipanel.functions.literals import typed_literal
from equipanel.session import collect_config_table

WORLD_BANK = "WorldBank"
UNESCO = "UNESCO"

Weights = Mapping[str, float | None]


class Indicator(NamedTuple):
    """A single catalog entry.

    `scoring` is `higher` (higher is better), `lower` (lower is better) or `parity` (closer to 1 is
    better).
    """

    indicator_id: str
    bucket: str
    export_name: str
    unit: str = "percent"
    source: str = UNESCO
    scoring: str = "higher"


@dataclass(frozen=True)
class Catalog:
    """The indicators that make up an index."""

    indicators: tuple[Indicator, ...]

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Catalog":
        """Load a catalog from a DataFrame with one column per `Indicator` field."""
        rows = collect_config_table(df.select(*Indicator._fields), "catalog indicators")
        return cls(tuple(sorted(Indicator(*row) for row in rows)))

    def __post_init__(self) -> None:
        if len(set(self.ids)) < len(self.indicators):
            raise ValueError("A catalog must list each indicator once.")

    def __iter__(self) -> Iterator[Indicator]:
        return iter(self.indicators)

    @property
    def ids(self) -> list[str]:
        """The indicator IDs in code point order."""
        return sorted(indicator.indicator_id for indicator in self)

    @property
    def buckets(self) -> list[str]:
        """The distinct buckets in code point order, which is the order of every score array."""
        return sorted({indicator.bucket for indicator in self})

    def fingerprint(self, *other_settings) -> str:
        """Hash the catalog and other settings to check that saved progress matches the config."""
        settings_json = json.dumps([sorted(self), *other_settings], sort_keys=True)
        return hashlib.sha256(settings_json.encode()).hexdigest()

    def only(self, ids: Collection[str]) -> "Catalog":
        """Return a catalog filtered to the given indicator IDs."""
        return Catalog(tuple(entry for entry in self if entry.indicator_id in ids))

    def indicator_ids(self) -> Column:
        """Return the indicator IDs as an array literal, aligned with per-indicator arrays."""
        return typed_literal(self.ids, "array<string>")

    def explode_ids(self) -> Column:
        """Generate one `indicator_id` row per indicator."""
        return explode(self.indicator_ids()).alias("indicator_id")

    def bucket_names(self) -> Column:
        """Return the bucket names as an array literal, aligned with score arrays."""
        return typed_literal(self.buckets, "array<string>")

    def lists_indicator(self) -> Column:
        """Check whether a row's `indicator_id` is in the catalog."""
        return col("indicator_id").isin(self.ids)

    def field(self, name: str) -> Column:
        """Look up the field `name` for a row's `indicator_id`; null if not in the catalog."""
        values = {entry.indicator_id: getattr(entry, name) for entry in self}
        return try_element_at(
            typed_literal(values, "map<string,string>"), "indicator_id"
        )

    def indicator_position(self) -> Column:
        """Return the zero-based position of a row's `indicator_id` in `ids`."""
        return array_position(self.indicator_ids(), col("indicator_id")) - 1

    def bucket_position(self) -> Column:
        """Return the zero-based position in `buckets` of the bucket for a row's `indicator_id`."""
        buckets = self.buckets
        positions = {entry.indicator_id: buckets.index(entry.bucket) for entry in self}
        return try_element_at(
            typed_literal(positions, "map<string,int>"), "indicator_id"
        )

    def weight_vector(self, weights: Weights | None = None) -> list[float]:
        """Return one weight per bucket, using 1/n for missing, negative or non-finite weights."""
        buckets = self.buckets
        raw_weights = ((weights or {}).get(bucket) for bucket in buckets)
        return [
            (
                float(weight)
                if weight is not None and 0 <= weight < math.inf
                else 1 / len(buckets)
            )
            for weight in raw_weights
        ]


def list_indicator_ids(df: DataFrame) -> list[str]:
    """Collect the distinct `indicator_id` values of a DataFrame, in code point order."""
    return sorted(
        row.indicator_id for row in df.select("indicator_id").distinct().collect()
    )


def to_column_name(indicator_id: str) -> str:
    """Convert an indicator ID to a column name that needs no quoting."""
    return indicator_id.lower().replace(".", "_")


def load_weight_schemes(df: DataFrame) -> dict[str, Weights]:
    """Collect `scheme`, `bucket` and `weight` rows into a mapping of scheme to bucket weights."""
    schemes: dict[str, dict[str, float | None]] = {}
    for row in collect_config_table(
        df.select("scheme", "bucket", "weight"), "bucket weights"
    ):
        schemes.setdefault(row.scheme, {})[row.bucket] = row.weight
    return schemes


# The six standard indicators, one per bucket, with the names used for them in extracts.
DEFAULT_CATALOG = Catalog(
    (
        Indicator(
            "SE.PRM.CMPT.ZS",
            "Participation",
            "Participation_completion",
            source=WORLD_BANK,
        ),
        Indicator("SDG_4.1.1_read", "Learning", "Learning_proficiency"),
        Indicator("SDG_4.2.2", "EarlyChildhood", "EarlyChildhood_participation"),
        Indicator(
            "SDG_4.5.1_GPI_SEC",
            "Equity",
            "Equity_gender_parity",
            "ratio",
            scoring="parity",
        ),
        Indicator("SDG_4.a.1_elec", "Infrastructure", "Infrastructure_electricity"),
        Indicator("SDG_4.c.1_prim", "Teachers", "Teachers_trained"),
    )
)
