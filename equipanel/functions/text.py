"""String cleaning and name normalization for matching."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, pandas_udf, regexp_replace, when

from equipanel.schema import STRING

# Strings that represent a missing value in downloaded tables.
NULL_PLACEHOLDERS = ("", "NA", "N/A", "n/a", "NaN", "null")

_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"


def null_if_placeholder(cell: Column) -> Column:
    """Replace values that exactly match one of `NULL_PLACEHOLDERS` with null."""
    return when(~cell.isin(*NULL_PLACEHOLDERS), cell)


def _normalize_nfd_series(texts: pd.Series) -> pd.Series:
    return texts.str.normalize("NFD").str.lower()


def _normalize_nfd_column(text: Column) -> Column:
    """Apply NFD normalization and lowercase the result.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF and callers apply it to
    distinct names only.
    """
    return pandas_udf(_normalize_nfd_series, STRING)(text)


def fold(text: Column) -> Column:
    """Normalize (NFD) and lowercase text, keeping only letters and digits; null if none remain."""
    return nullif(
        regexp_replace(_normalize_nfd_column(text), _SEPARATOR_PATTERN, ""), lit("")
    )


def unaccented(text: Column) -> Column:
    """Lowercase text and strip accents; like `fold`, but keeps whitespace and punctuation."""
    return regexp_replace(_normalize_nfd_column(text), r"\p{M}+", "")
