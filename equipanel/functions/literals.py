"""Helpers for embedding literals in query plans."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json, inline, lit, sequence
from pyspark.sql.types import StructType

from equipanel.schema import YearRange


def typed_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a typed column that Spark constant-folds into a literal."""
    return from_json(lit(json.dumps(value)), data_type)


def generate_literal_rows(spark: SparkSession, generator: Column) -> DataFrame:
    """Build a DataFrame from a generator over literals, so reports can include empty groups."""
    return spark.range(1, numPartitions=1).select(generator)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of model coefficients; missing trailing fields are null."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return generate_literal_rows(
        spark, inline(typed_literal(records, f"array<{schema.simpleString()}>"))
    )


def explode_years(years: YearRange) -> Column:
    """Generate one `year` row per year in an inclusive range."""
    return explode(sequence(lit(years[0]), lit(years[1]))).alias("year")


def quote_identifier(name: str) -> str:
    """Quote a column name so that dots in IDs like `SDG_4.2.2` are not parsed as field access."""
    return "`" + name.replace("`", "``") + "`"
