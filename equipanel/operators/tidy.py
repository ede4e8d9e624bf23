"""Convert a source DataFrame with its original headers to the observations schema.

`indicator_id` and `unit` are literals or, for a table with multiple indicators, expressions over
its `indicator_id` column. No rows are dropped: duplicates, aggregates and empty cells are all kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, lower, nullif, trim, when

from equipanel.catalog import UNESCO, WORLD_BANK
from equipanel.errors import SchemaError
from equipanel.functions.numbers import to_number, to_year
from equipanel.operators import layouts
from equipanel.operators.countries import resolve_country_codes
from equipanel.operators.reshape import (
    conform_observations,
    resolve_columns,
    unpivot_except,
    unpivot_years,
)

Label = Column | str

# The portal's breakdown columns by `disagg_type`, and the values that denote the total population.
BREAKDOWN_HEADERS = {
    "sex": ("Sex",),
    "location": ("Location",),
    "wealth": ("Wealth", "Quantile"),
    "disability": ("Disability", "Disability status"),
}
_TOTAL_LABELS = ("", "bothsex", "allarea", "total")

_INDICATOR_HEADERS = {"indicator_id": ("indicator_id",)}
_AREA_HEADERS = {
    "country_name": layouts.NAME_HEADERS,
    "country_iso3": layouts.CODE_HEADERS,
}


def tidy_worldbank(df: DataFrame, indicator_id: Label, unit: Label) -> DataFrame:
    """Convert the World Bank bulk layout. Its text columns produce extra rows with a null year."""
    rename_map = {
        layouts.WORLD_BANK_NAME_HEADER: "country_name",
        layouts.WORLD_BANK_CODE_HEADER: "country_iso3",
    }
    if not set(rename_map) <= set(df.columns):
        raise SchemaError(f"The bulk layout needs the columns {list(rename_map)}.")
    id_cols = [name for name in (*rename_map, "indicator_id") if name in df.columns]
    long_df = unpivot_except(df, id_cols).withColumnsRenamed(rename_map)
    return conform_observations(long_df, indicator_id, unit, WORLD_BANK)


def tidy_sdg_portal(
    df: DataFrame,
    indicator_id: Label,
    unit: Label,
    aliases: DataFrame | None = None,
    keep_breakdowns: bool = False,
) -> DataFrame:
    """Convert the SDG portal layout to observations.

    Country codes are looked up by name before unpivoting, so once per row rather than per cell.
    A unit column in the source takes precedence over `unit`, even where it is null. Breakdown rows
    are always kept, but their labels are kept only if `keep_breakdowns` is set.
    """
    portal_headers = {
        "country_name": (layouts.PORTAL_NAME_HEADER,),
        "unit": layouts.UNIT_HEADERS,
    }
    wide_df = resolve_columns(
        df,
        _INDICATOR_HEADERS | portal_headers | BREAKDOWN_HEADERS | _get_year_headers(df),
    )
    if keep_breakdowns:
        wide_df = _label_breakdowns(wide_df)
    if not set(layouts.UNIT_HEADERS).isdisjoint(df.columns):
        unit = col("unit")
    long_df = unpivot_years(resolve_country_codes(wide_df, "country_name", aliases))
    return conform_observations(long_df, indicator_id, unit, UNESCO)


def tidy_wide(
    df: DataFrame, indicator_id: Label, unit: Label, aliases: DataFrame | None = None
) -> DataFrame:
    """Convert a generic wide layout, looking up codes by name only if there is no code column."""
    wide_df = resolve_columns(
        df, _INDICATOR_HEADERS | _AREA_HEADERS | _get_year_headers(df)
    )
    if set(layouts.CODE_HEADERS).isdisjoint(df.columns):
        wide_df = resolve_country_codes(wide_df, "country_name", aliases)
    return conform_observations(unpivot_years(wide_df), indicator_id, unit, UNESCO)


def tidy_long(df: DataFrame, indicator_id: Label, unit: Label) -> DataFrame:
    """Convert the long layout row by row. Missing columns are null and codes are not looked up."""
    year_value_headers = {"year": layouts.YEAR_HEADERS, "value": layouts.VALUE_HEADERS}
    parsed_df = resolve_columns(
        df, _INDICATOR_HEADERS | _AREA_HEADERS | year_value_headers
    ).withColumns({"year": to_year(col("year")), "value": to_number(col("value"))})
    return conform_observations(parsed_df, indicator_id, unit, UNESCO)


def tidy_auto(
    df: DataFrame, indicator_id: Label, unit: Label, aliases: DataFrame | None = None
) -> DataFrame:
    """Detect the layout (portal, wide or long) from the headers and convert to observations."""
    layout = layouts.detect_layout(df.columns)
    if layout == "long":
        return tidy_long(df, indicator_id, unit)
    tidy_fn = tidy_sdg_portal if layout == "portal" else tidy_wide
    return tidy_fn(df, indicator_id, unit, aliases)


def _get_year_headers(df: DataFrame) -> dict[str, tuple[str]]:
    return {name: (name,) for name in df.columns if layouts.is_year_header(name)}


def _label_breakdowns(df: DataFrame) -> DataFrame:
    """Add `disagg_type` and `disagg_value`, joining multiple breakdowns with `|`."""
    type_exprs, value_exprs = [], []
    for disagg_type in BREAKDOWN_HEADERS:
        disagg_value = lower(trim(disagg_type))
        is_breakdown = ~disagg_value.isin(*_TOTAL_LABELS)
        type_exprs.append(when(is_breakdown, disagg_type))
        value_exprs.append(when(is_breakdown, disagg_value))
    exprs_by_column = {"disagg_type": type_exprs, "disagg_value": value_exprs}
    return df.withColumns(
        {
            name: nullif(concat_ws("|", *exprs), lit(""))
            for name, exprs in exprs_by_column.items()
        }
    )
