"""Detect a source table's layout and map its headers to standard fields.

- `bank`: World Bank bulk archives, with a name, a code and any number of value columns.
- `portal`: one column per year, and a name but no ISO code.
- `wide`: any other table with one column per year.
- `long`: one observation per row.

Header matching is exact and case-sensitive: `Ref_Area` is a name and `REF_AREA` is a code.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, array_distinct, col, get, size, when

from equipanel.functions.literals import typed_literal

# Known source headers for each field, in order of preference.
NAME_HEADERS = ("Country", "COUNTRY", "country", "Ref_Area", "LOCATION_NAME")
CODE_HEADERS = ("ISO3", "Code", "Country Code", "REF_AREA", "LOCATION")
YEAR_HEADERS = ("Year", "Time", "TIME_PERIOD", "Year_Code")
VALUE_HEADERS = ("Value", "OBS_VALUE", "Observation Value", "obs_value")
UNIT_HEADERS = ("Units", "Unit")
PORTAL_NAME_HEADER = "GeoAreaName"
WORLD_BANK_NAME_HEADER = "Country Name"
WORLD_BANK_CODE_HEADER = "Country Code"

_YEAR_PATTERN = "[0-9]{4}"


def is_year_header(header: str) -> bool:
    """Return whether the header is a four-digit year, as used in wide tables."""
    return re.fullmatch(_YEAR_PATTERN, header) is not None


def detect_layout(headers: Sequence[str]) -> str:
    """Detect a table's layout from its headers. Does not apply to bulk archives."""
    if PORTAL_NAME_HEADER in headers:
        return "portal"
    is_wide = set(YEAR_HEADERS).isdisjoint(headers) and any(
        map(is_year_header, headers)
    )
    return "wide" if is_wide else "long"


def with_layout(tables_df: DataFrame) -> DataFrame:
    """Apply the `detect_layout` rules to one row per table, using `header` and `file_format`.

    Adds `layout`, the distinct `year_headers`, and the source column name for each field.
    """
    is_world_bank = col("file_format") == "zip"
    year_headers = array_distinct(
        F.filter("header", lambda header: header.rlike(rf"\A{_YEAR_PATTERN}\z"))
    )
    layout = (
        when(is_world_bank, "bank")
        .when(array_contains("header", PORTAL_NAME_HEADER), "portal")
        .when(
            _first_matching_header(YEAR_HEADERS).isNull() & (size("year_headers") > 0),
            "wide",
        )
        .otherwise("long")
    )
    is_portal = col("layout") == "portal"
    is_long = col("layout") == "long"
    name_header = when(is_world_bank, WORLD_BANK_NAME_HEADER).when(
        is_portal, PORTAL_NAME_HEADER
    )
    field_headers = {
        "name_column": name_header.otherwise(_first_matching_header(NAME_HEADERS)),
        "code_column": when(is_world_bank, WORLD_BANK_CODE_HEADER).when(
            ~is_portal, _first_matching_header(CODE_HEADERS)
        ),
        "year_column": when(is_long, _first_matching_header(YEAR_HEADERS)),
        "value_column": when(is_long, _first_matching_header(VALUE_HEADERS)),
        "unit_column": when(is_portal, _first_matching_header(UNIT_HEADERS)),
    }
    return (
        tables_df.withColumn("year_headers", year_headers)
        .withColumn("layout", layout)
        .withColumns(field_headers)
    )


def _first_matching_header(headers: Sequence[str]) -> Column:
    candidates = typed_literal(list(headers), "array<string>")
    return get(
        F.filter(candidates, lambda candidate: array_contains("header", candidate)), 0
    )
