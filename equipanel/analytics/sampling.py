"""Reproducible, exactly uniform sampling, stratified by indicator and year, for manual audits.

Rows have no unique id, and hashing their content would give all duplicates of a row the same random
key. Instead, rows are grouped and counted, each group member gets its own random key (`ticket`),
and the smallest keys are selected. The first stage samples from a fixed number of hash cells per
stratum and the second from the rows of the selected cells, so very few rows are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit, pmod, xxhash64

from equipanel.analytics.series import filter_finite_observations
from equipanel.catalog import Catalog
from equipanel.operators.countries import filter_countries
from equipanel.operators.ordering import top_k_per_group
from equipanel.schema import INDEX_YEARS, YearRange
from equipanel.session import checkpoint_df

_STRATUM_COLUMNS = ("indicator_id", "year")
_CELL_COLUMNS = (*_STRATUM_COLUMNS, "cell")
_CONTENT_COLUMNS = ("country_iso3", "country_name", "value")
_CELLS_PER_STRATUM = 512


def draw_audit_sample(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame | None,
    years: YearRange = INDEX_YEARS,
    size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Sample `size` rows per indicator and year without replacement, or all if there are fewer."""
    cell = pmod(xxhash64(lit(seed), *_CONTENT_COLUMNS), lit(_CELLS_PER_STRATUM))
    population = filter_countries(
        filter_finite_observations(observations, catalog, years), countries
    )
    population = population.select(
        *_STRATUM_COLUMNS, *_CONTENT_COLUMNS, cell.alias("cell")
    )

    # The size of these three DataFrames is bounded by the catalog, years and constants above.
    cell_counts = checkpoint_df(population.groupBy(*_CELL_COLUMNS).count())
    stratum_counts = cell_counts.groupBy(*_STRATUM_COLUMNS).agg(
        F.sum("count").alias("stratum_rows")
    )
    draws = _sample_from_groups(cell_counts, _STRATUM_COLUMNS, size, seed).join(
        broadcast(stratum_counts), list(_STRATUM_COLUMNS)
    )
    draws = broadcast(
        checkpoint_df(draws.select(*_CELL_COLUMNS, "member", "draw", "stratum_rows"))
    )

    row_counts = (
        population.join(draws, list(_CELL_COLUMNS), "left_semi")
        .groupBy(*_CELL_COLUMNS, *_CONTENT_COLUMNS)
        .count()
    )
    sampled_rows = _sample_from_groups(
        row_counts, _CELL_COLUMNS, size, seed
    ).selectExpr(*_CELL_COLUMNS, *_CONTENT_COLUMNS, "draw AS member")
    return sampled_rows.join(draws, [*_CELL_COLUMNS, "member"]).select(
        *_STRATUM_COLUMNS, "draw", "stratum_rows", *_CONTENT_COLUMNS
    )


def _sample_from_groups(
    groups: DataFrame, partition_by: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample `size` members per `partition_by` key from groups of `count` members each.

    Only a group's `size` smallest random keys can be selected, so they are generated directly as
    order statistics: for m exponential keys, the minimum and each subsequent gap are exponential
    with rates m, m - 1 and so on.
    """
    group_columns = [name for name in groups.columns if name != "count"]
    hash_expr = f"xxhash64({seed:d}, {', '.join(group_columns)}, member)"
    uniform = f"(shiftrightunsigned({hash_expr}, 12) + 0.5D) / pow(2, 52)"
    gap = expr(f"-ln({uniform}) / (count - member + 1)")

    # Prune early: if a group's smallest key is outside the top `size`, so are all its other keys.
    group_minimums = groups.withColumn("member", lit(1)).withColumn("ticket", gap)
    candidates = (
        top_k_per_group(group_minimums, partition_by, ["ticket", *group_columns], size)
        .withColumn(
            "member", expr(f"explode(sequence(1, int(least(count, {size:d}))))")
        )
        .withColumn(
            "ticket",
            F.sum(gap).over(
                Window.partitionBy(*partition_by, "place").orderBy("member")
            ),
        )
    )
    return top_k_per_group(
        candidates, partition_by, ["ticket", "place", "member"], size, "draw"
    )
