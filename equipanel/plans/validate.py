"""Job that validates the store before scoring and quarantines invalid rows."""

import logging

from pyspark.sql import DataFrame

from equipanel.analytics.quality import with_validation_reason
from equipanel.catalog import DEFAULT_CATALOG, Catalog
from equipanel.schema import OBSERVATIONS_SCHEMA, require_columns
from equipanel.sources.outputs import overwrite_output

log = logging.getLogger(__name__)


def validate_observations(
    observations: DataFrame,
    clean_path: str,
    quarantine_path: str,
    catalog: Catalog = DEFAULT_CATALOG,
) -> DataFrame:
    """Split observations into a clean store and a quarantine table; return the quarantined rows.

    Quarantined rows keep all their columns and include a `reason`. Raises an error if a required
    column is missing or has the wrong type.
    """
    require_columns(observations, OBSERVATIONS_SCHEMA)
    validated_df = with_validation_reason(observations, catalog)
    clean_df = validated_df.filter("reason IS NULL").drop("reason")
    overwrite_output(clean_df, clean_path, "clean_observations", ["indicator_id"])
    overwrite_output(
        validated_df.filter("reason IS NOT NULL"), quarantine_path, "quarantine"
    )

    quarantined_df = observations.sparkSession.read.schema(validated_df.schema).parquet(
        quarantine_path
    )
    for reason, count in sorted(quarantined_df.groupBy("reason").count().collect()):
        log.warning("%d observations are quarantined for %s.", count, reason)
    return quarantined_df
