"""Operators for reshaping source tables.

Columns are referenced by position because source headers may be duplicated, contain dots, or
differ only in case, and Spark's name resolution is case-insensitive.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from equipanel.functions.numbers import to_number, to_year
from equipanel.operators.layouts import is_year_header
from equipanel.schema import OBSERVATIONS_SCHEMA


def resolve_columns(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Select each target column from its first alias present in `df`, or null if none is present.

    Aliases are resolved per column, not per row: a null value does not fall back to the next alias.
    """
    headers = df.columns

    def resolve_source_expr(candidates: Sequence[str]) -> str:
        matches = (f"_{headers.index(name)}" for name in candidates if name in headers)
        return next(matches, "CAST(NULL AS STRING)")

    return (
        _rename_by_position(df)
        .selectExpr(*map(resolve_source_expr, aliases.values()))
        .toDF(*aliases)
    )


def unpivot_years(df: DataFrame) -> DataFrame:
    """Unpivot columns with four-digit headers into `year` and `value`, keeping the other columns.

    Empty cells also produce rows. If a year header is duplicated, only its first column is used.
    """
    headers = df.columns
    id_positions = [i for i, name in enumerate(headers) if not is_year_header(name)]
    year_positions = sorted(
        {headers.index(name) for name in headers if is_year_header(name)}
    )
    return _unpivot(df, id_positions, year_positions)


def unpivot_except(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot all columns except `id_cols`. Non-numeric headers produce a null `year`."""
    id_positions = [df.columns.index(name) for name in id_cols]
    return _unpivot(
        df, id_positions, [i for i in range(len(df.columns)) if i not in id_positions]
    )


def conform_observations(
    df: DataFrame,
    indicator_id: Column | str,
    unit: Column | str,
    source: Column | str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Select `extra_cols`, then the eleven observation columns, filling missing ones with null."""
    metadata = {
        "indicator_id": indicator_id,
        "unit": unit,
        "source": source,
        "is_imputed": False,
    }
    labeled_df = df.withColumns({name: lit(value) for name, value in metadata.items()})
    existing_cols = labeled_df.columns
    cast_exprs = [
        f"CAST({field.name if field.name in existing_cols else 'NULL'} "
        f"AS {field.dataType.simpleString()}) AS {field.name}"
        for field in OBSERVATIONS_SCHEMA
    ]
    return labeled_df.selectExpr(*extra_cols, *cast_exprs)


def union_indicators(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def _rename_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"_{i}" for i in range(len(df.columns))))


def _unpivot(
    df: DataFrame, id_positions: list[int], value_positions: list[int]
) -> DataFrame:
    headers = df.columns
    id_positions = [i for i in id_positions if headers[i] not in ("year", "value")]
    id_cols = [f"_{i}" for i in id_positions]
    cell_structs = [
        struct(to_year(lit(headers[i])).alias("year"), expr(f"string(_{i}) AS cell"))
        for i in value_positions
    ]
    cell_array = array(*cell_structs).cast("array<struct<year:int,cell:string>>")
    exploded_df = _rename_by_position(df).select(*id_cols, inline(cell_array))
    parsed_df = exploded_df.select(*id_cols, "year", to_number(col("cell")))
    return parsed_df.toDF(*(headers[i] for i in id_positions), "year", "value")
