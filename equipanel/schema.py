"""Keys, year ranges and schemas of the tables shared between jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from equipanel.errors import SchemaError

YearRange = tuple[int, int]

# Inclusive year ranges: the goal period covered by the index, and the longer reporting period.
INDEX_YEARS: YearRange = (2015, 2024)
REPORT_YEARS: YearRange = (2010, 2024)

# The published index key includes the country name, so two spellings produce two rows.
AREA_YEAR_KEY = ("country_iso3", "country_name", "year")
CODE_YEAR = ("country_iso3", "year")
SERIES_KEY = ("country_iso3", "indicator_id")
OBSERVATION_KEY = (
    "indicator_id",
    "country_iso3",
    "year",
    "disagg_type",
    "disagg_value",
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from other schemas followed by named, nullable columns."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


AREA_YEAR_SCHEMA = build_schema(country_iso3=STRING, country_name=STRING, year=INT)
OBSERVATIONS_SCHEMA = build_schema(
    AREA_YEAR_SCHEMA,
    indicator_id=STRING,
    value=DOUBLE,
    unit=STRING,
    source=STRING,
    disagg_type=STRING,
    disagg_value=STRING,
    is_imputed=BOOLEAN,
    obs_status=STRING,
)
TRACED_OBSERVATIONS_SCHEMA = build_schema(OBSERVATIONS_SCHEMA, code_origin=STRING)
INDEX_SCHEMA = build_schema(AREA_YEAR_SCHEMA, inequity_index=DOUBLE)
RANGES_SCHEMA = build_schema(indicator_id=STRING, min_x=DOUBLE, max_x=DOUBLE)

VERSION_SCHEMA = build_schema(revision_id=BIGINT, released_at=TIMESTAMP)
REVISIONS_SCHEMA = build_schema(
    VERSION_SCHEMA, build_schema(received_at=TIMESTAMP), OBSERVATIONS_SCHEMA
)
VERSIONED_OBSERVATIONS_SCHEMA = build_schema(OBSERVATIONS_SCHEMA, VERSION_SCHEMA)

LANDING_FILES_SCHEMA = build_schema(path=STRING, content=BinaryType())
COUNTRIES_SCHEMA = build_schema(
    country_iso3=STRING,
    name_short=STRING,
    region_code=STRING,
    subregion=STRING,
    income_group=STRING,
    pupils=BIGINT,
)
ALIASES_SCHEMA = build_schema(alias=STRING, country_iso3=STRING)
NAME_CODES_SCHEMA = build_schema(
    country_name=STRING, country_iso3=STRING, code_origin=STRING
)
CATALOG_SCHEMA = build_schema(
    indicator_id=STRING,
    bucket=STRING,
    export_name=STRING,
    unit=STRING,
    source=STRING,
    scoring=STRING,
)
BUCKET_WEIGHTS_SCHEMA = build_schema(scheme=STRING, bucket=STRING, weight=DOUBLE)


def expand_year_range(years: YearRange) -> range:
    """Return all years in an inclusive range."""
    return range(years[0], years[1] + 1)


def require_columns(df: DataFrame, schema: StructType) -> None:
    """Raise `SchemaError` unless `df` has every column of `schema` with its exact type."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"{field.name} must be {field.dataType.simpleString()} but is "
        + (
            actual_types[field.name].simpleString()
            if field.name in actual_types
            else "missing"
        )
        for field in schema
        if actual_types.get(field.name) != field.dataType
    ]
    if errors:
        raise SchemaError("; ".join(errors))
