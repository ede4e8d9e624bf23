"""Transform staged sheets: source tables loaded as strings, with multiple indicators per table.

Staging gives columns warehouse-friendly names, such as `y2020` for `2020`. Each transform restores
the source headers, filters to catalog indicators and applies the rules for its layout.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from equipanel.catalog import Catalog
from equipanel.operators import layouts, tidy
from equipanel.operators.reshape import union_indicators

_BANK_HEADERS = {
    "country_name": layouts.WORLD_BANK_NAME_HEADER,
    "country_code": layouts.WORLD_BANK_CODE_HEADER,
}
_PORTAL_HEADERS = {
    "geo_area_name": layouts.PORTAL_NAME_HEADER,
    "units": "Units",
    "sex": "Sex",
    "locality": "Location",
    "wealth": "Wealth",
    "disability": "Disability",
}
_PLAIN_HEADERS = {"country": "Country", "code": "Code"}
_LONG_HEADERS = {
    "location_name": "LOCATION_NAME",
    "ref_area": "REF_AREA",
    "time_period": "TIME_PERIOD",
}


class StagedSheets(NamedTuple):
    """One DataFrame per layout, with fields named after the staging tables."""

    raw_bank_wide: DataFrame
    raw_portal_wide: DataFrame
    raw_plain_wide: DataFrame
    raw_long: DataFrame


def harmonize_staged_sheets(
    sheets: StagedSheets, catalog: Catalog, aliases: DataFrame | None
) -> DataFrame:
    """Convert all four staged layouts to observations and union them."""
    observation_dfs = [
        tidy_bank_sheet(sheets.raw_bank_wide, catalog),
        tidy_portal_sheet(sheets.raw_portal_wide, catalog, aliases),
        tidy_plain_sheet(sheets.raw_plain_wide, catalog),
        tidy_long_sheet(sheets.raw_long, catalog),
    ]
    return union_indicators(observation_dfs)


def get_year_columns(sheet: DataFrame) -> list[str]:
    """Return the column names that consist of `y` followed by exactly four digits."""
    return [
        name
        for name in sheet.columns
        if name[:1] == "y" and layouts.is_year_header(name[1:])
    ]


def tidy_bank_sheet(sheet: DataFrame, catalog: Catalog) -> DataFrame:
    """Convert a staged sheet in the World Bank bulk layout to observations."""
    return tidy.tidy_worldbank(*_restore_source_headers(sheet, catalog, _BANK_HEADERS))


def tidy_portal_sheet(
    sheet: DataFrame,
    catalog: Catalog,
    aliases: DataFrame | None,
    keep_breakdowns: bool = False,
) -> DataFrame:
    """Convert a staged sheet in the SDG portal layout to observations."""
    return tidy.tidy_sdg_portal(
        *_restore_source_headers(sheet, catalog, _PORTAL_HEADERS),
        aliases,
        keep_breakdowns
    )


def tidy_plain_sheet(sheet: DataFrame, catalog: Catalog) -> DataFrame:
    """Convert a staged wide-format sheet with a country code column to observations."""
    return tidy.tidy_wide(*_restore_source_headers(sheet, catalog, _PLAIN_HEADERS))


def tidy_long_sheet(sheet: DataFrame, catalog: Catalog) -> DataFrame:
    """Convert a staged long-format sheet to observations."""
    return tidy.tidy_long(*_restore_source_headers(sheet, catalog, _LONG_HEADERS))


def _restore_source_headers(
    sheet: DataFrame, catalog: Catalog, header_mapping: Mapping[str, str]
) -> tuple[DataFrame, Column, Column]:
    """Return catalog rows with source headers restored, plus indicator ID and unit expressions."""
    rename_map = {
        **header_mapping,
        **{name: name[1:] for name in get_year_columns(sheet)},
    }
    df = sheet.filter(catalog.lists_indicator())
    df = df.toDF(*(rename_map.get(name, name) for name in sheet.columns))
    return df, col("indicator_id"), catalog.field("unit")
