"""Small test datasets and helpers for building them. All areas and values are synthetic."""

import io
import math
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from equipanel import schema

PRESCHOOL = "SDG_4.2.2"
PARITY = "SDG_4.5.1_GPI_SEC"
COMPLETION = "SE.PRM.CMPT.ZS"
ELECTRICITY = "SDG_4.a.1_elec"
READING = "SDG_4.1.1_read"
TEACHERS = "SDG_4.c.1_prim"
INF, NAN = math.inf, math.nan

COUNTRY_NAMES = {"AAA": "Aland", "BBB": "Bland", "CCC": "Cland"}

# Hand-computed example covering a minimum outside the index years, a duplicate key, an aggregate
# with an outlier, an alternate country spelling, an infinite value, and a single-value indicator.
PANEL = [
    ("AAA", "Aland", 2010, PRESCHOOL, 0.0),
    ("AAA", "Aland", 2020, PRESCHOOL, 40.0),
    ("AAA", "Aland", 2020, PRESCHOOL, 60.0),
    ("AAA", "Aland", 2021, PRESCHOOL, 70.0),
    ("BBB", "Bland", 2020, PRESCHOOL, 100.0),
    ("CCC", "Cland", 2020, PRESCHOOL, 80.0),
    ("WLD", "World", 2020, PRESCHOOL, 500.0),
    ("AAA", "Aland", 2020, PARITY, 1.0),
    ("BBB", "Bland", 2020, PARITY, 1.25),
    ("BBB", "Bland", 2021, PARITY, 0.5),
    ("AAA", "Aland", 2020, COMPLETION, 90.0),
    ("CCC", "Cland, Rep.", 2020, COMPLETION, 50.0),
    ("BBB", "Bland", 2020, COMPLETION, INF),
    ("BBB", "Bland", 2020, ELECTRICITY, 75.0),
    ("AAA", "Aland", 2021, ELECTRICITY, None),
]
PANEL_INDEX = [
    ("AAA", "Aland", 2020, 2.5 / 3),
    ("AAA", "Aland", 2021, 0.35),
    ("BBB", "Bland", 2020, 0.5),
]

WORLD_BANK_CSV = (
    '\ufeff"Data Source","Sample",\r\n\r\n"Last Updated Date","2025-01-01",\r\n\r\n'
    '"Country Name","Country Code","Indicator Name","Indicator Code","2019","2020",\r\n'
    '"Aland","AAA","Completion","SE.PRM.CMPT.ZS","88.5","90",\r\n'
    '"Cland, Rep.","CCC","Completion","SE.PRM.CMPT.ZS","..","50",\r\n'
    '"World","WLD","Completion","SE.PRM.CMPT.ZS","","70",\r\n'
)
SDG_PORTAL_ROWS = [
    ["GeoAreaCode", "GeoAreaName", "Sex", "Units", 2019, 2020],
    [901, "Aland", "FEMALE", "PERCENT", 35, 40],
    [901, "Aland", "MALE", "PERCENT", None, 60],
    [902, "Bland", "BOTHSEX", None, "<5", 100],
    [1, "World", "BOTHSEX", "PERCENT", 55, 56.5],
]

FIRST_RELEASE_TIME = datetime(2026, 2, 1, 23, 30, tzinfo=UTC)


def make_arrow_table(records: Iterable[tuple], table_schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with null."""
    row_dicts = [dict(zip(table_schema.names, record)) for record in records]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(table_schema))


def make_df(
    spark: SparkSession, records: Iterable[tuple], table_schema: StructType | str
) -> DataFrame:
    struct_type = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    return spark.createDataFrame(make_arrow_table(records, struct_type))


def make_observation(
    code, name, year, indicator_id, value, disagg_type=None, disagg_value=None
) -> tuple:
    return (
        code,
        name,
        year,
        indicator_id,
        value,
        "percent",
        "UNESCO",
        disagg_type,
        disagg_value,
        False,
        None,
    )


def make_revision(
    revision_id: int, release_day: int, *observation, hours_late: float = 1
) -> tuple:
    """Build a revision record released `release_day` days after the first release."""
    released_at = FIRST_RELEASE_TIME + timedelta(days=release_day)
    return (
        revision_id,
        released_at,
        released_at + timedelta(hours=hours_late),
        *make_observation(*observation),
    )


def observations(spark: SparkSession, records: Iterable[tuple] = PANEL) -> DataFrame:
    return make_df(
        spark,
        [make_observation(*record) for record in records],
        schema.OBSERVATIONS_SCHEMA,
    )


def countries(spark: SparkSession, codes: Iterable[str] = COUNTRY_NAMES) -> DataFrame:
    return make_df(
        spark,
        [(code, COUNTRY_NAMES.get(code, code)) for code in codes],
        schema.COUNTRIES_SCHEMA,
    )


def aliases(spark: SparkSession) -> DataFrame:
    return make_df(
        spark,
        [(name, code) for code, name in COUNTRY_NAMES.items()],
        schema.ALIASES_SCHEMA,
    )


def landing_files(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    return make_df(spark, files.items(), schema.LANDING_FILES_SCHEMA)


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_csv_lines(path: Path | str) -> list[str]:
    """Read the lines of a CSV output in part-file order, keeping only the first header."""
    files = sorted(Path(path).glob("*.csv")) or [Path(path)]
    parts = [part.read_text().splitlines() for part in files]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def make_zip_archive(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_world_bank_archive(table: str = WORLD_BANK_CSV) -> bytes:
    return make_zip_archive(
        {"Metadata_API_x.csv": "decoy", "API_x.csv": table, "API_old.csv": "decoy"}
    )


def csv_file(table: list[list]) -> bytes:
    lines = (
        ",".join("" if cell is None else str(cell) for cell in row) for row in table
    )
    return "\n".join(lines).encode()


def workbook(table: list[list]) -> bytes:
    """Build an XLSX workbook with inline strings and numeric cells, omitting empty cells."""

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    rendered_rows = (
        "".join(
            render_cell(f"{chr(ord('A') + col_index)}{row_number}", value)
            for col_index, value in enumerate(row)
        )
        for row_number, row in enumerate(table, 1)
    )
    return make_workbook_from_xml(
        "".join(f"<row>{cells_xml}</row>" for cells_xml in rendered_rows)
    )


def make_workbook_from_xml(rows_xml: str, strings_xml: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet, stored as `sheet2.xml`, has the given rows."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_uri = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    notes_xml = '<row><c t="inlineStr"><is><t>Notes</t></is></c></row>'
    return make_zip_archive(
        {
            "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_uri}"><sheets>'
            '<sheet name="Table" r:id="b"/><sheet name="Notes" r:id="a"/></sheets></workbook>',
            "xl/_rels/workbook.xml.rels": '<Relationships xmlns="urn:links">'
            f'<Relationship Id="a" Type="{rels_uri}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{rels_uri}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{rels_uri}/sharedStrings" Target="sharedStrings.xml"/>'
            "</Relationships>",
            "xl/sharedStrings.xml": f"<sst {main_xmlns}>{strings_xml}</sst>",
            **{
                f"xl/worksheets/sheet{sheet_number}.xml": (
                    f"<worksheet {main_xmlns}><sheetData>{rows}</sheetData></worksheet>"
                )
                for sheet_number, rows in enumerate((notes_xml, rows_xml), 1)
            },
        }
    )
