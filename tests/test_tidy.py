"""Tests for reading source files and normalizing their layouts to the observation schema."""

import pytest

from equipanel import schema
from equipanel.errors import SchemaError, UnreadableFileError
from equipanel.operators import tidy
from equipanel.operators.countries import resolve_country_codes
from equipanel.operators.reshape import resolve_columns, unpivot_years
from equipanel.sources import publisher_files
from tests import samples
from tests.comparison import normalize_rows, rows
from tests.samples import PRESCHOOL, make_df

FIELDS = ("country_iso3", "country_name", "year", "value", "unit")

# Maps each case name to its input table and expected observations.
TABLE_CASES = {
    "portal": (
        samples.SDG_PORTAL_ROWS,
        [
            ("AAA", "Aland", 2019, 35, "PERCENT"),
            ("AAA", "Aland", 2020, 40, "PERCENT"),
            ("AAA", "Aland", 2019, None, "PERCENT"),
            ("AAA", "Aland", 2020, 60, "PERCENT"),
            ("BBB", "Bland", 2019, None, None),
            ("BBB", "Bland", 2020, 100, None),
            (None, "World", 2019, 55, "PERCENT"),
            (None, "World", 2020, 56.5, "PERCENT"),
        ],
    ),
    "portal ignores a code column": (
        [["GeoAreaName", "ISO3", "Year", 2020], [" ALAND", "XXA", 1999, 1]],
        [("AAA", " ALAND", 2020, 1, "percent")],
    ),
    "portal without years": (
        [["GeoAreaName", "Year", "Value"], ["Aland", 2020, 1]],
        [],
    ),
    "wide keeps its own codes": (
        [
            ["Country", "Code", 2019, 20201, "2021 [YR2021]", 2019, "year", "value"],
            ["Aland", "XXA", 0.98, 7, 7, 7, 7, 7],
            ["Bland", "NA", "n/a"],
        ],
        [
            ("XXA", "Aland", 2019, 0.98, "percent"),
            (None, "Bland", 2019, None, "percent"),
        ],
    ),
    "wide looks codes up": (
        [["country", "COUNTRY", "Unit", 2019], ["Bland", "Aland", "ignored", 1]],
        [("AAA", "Aland", 2019, 1, "percent")],
    ),
    "long tells headers apart by case": (
        [
            ["REF_AREA", "Ref_Area", "TIME_PERIOD", "OBS_VALUE", 2020],
            ["AAA", "Aland", 2021, None, 9],
            ["BBB", "Bland", "2020.0", 75, 9],
            ["CCC", "Cland", "2019/20", "1e1", 9],
        ],
        [
            ("AAA", "Aland", 2021, None, "percent"),
            ("BBB", "Bland", 2020, 75, "percent"),
            ("CCC", "Cland", None, 10, "percent"),
        ],
    ),
    "long never looks up": (
        [["Country", "year", "value"], ["Aland", 2020, 1]],
        [(None, "Aland", None, None, "percent")],
    ),
}
WRITERS = {"csv": samples.csv_file, "xlsx": samples.workbook}


@pytest.mark.parametrize("extension", WRITERS)
@pytest.mark.parametrize("case", TABLE_CASES)
def test_tidy_auto_normalizes_single_file(spark, tmp_path, case, extension):
    table, expected = TABLE_CASES[case]
    path = tmp_path / f"table.{extension}"
    path.write_bytes(WRITERS[extension](table))
    raw_df = publisher_files.read_table(spark, str(path))
    tidy_df = tidy.tidy_auto(raw_df, PRESCHOOL, "percent", samples.aliases(spark))
    assert tidy_df.schema.simpleString() == schema.OBSERVATIONS_SCHEMA.simpleString()
    assert rows(tidy_df, *FIELDS) == normalize_rows(expected)


def test_tidy_worldbank_keeps_aggregates_and_null_year_rows(spark, tmp_path):
    samples.write_files(tmp_path, {"bulk.ZIP": samples.make_world_bank_archive()})
    raw_df = publisher_files.read_table(spark, f"{tmp_path}/bulk.ZIP")
    tidy_df = tidy.tidy_worldbank(raw_df, samples.COMPLETION, "percent")
    assert rows(tidy_df.selectExpr("count(*)", "count(year)")) == [(15, 6)]
    assert rows(
        tidy_df.filter("value IS NOT NULL"), "country_iso3", "year", "value", "source"
    ) == [
        ("AAA", 2019, 88.5, "WorldBank"),
        ("AAA", 2020, 90, "WorldBank"),
        ("CCC", 2020, 50, "WorldBank"),
        ("WLD", 2020, 70, "WorldBank"),
    ]
    with pytest.raises(SchemaError):
        tidy.tidy_worldbank(raw_df.drop("Country Code"), samples.COMPLETION, "percent")


@pytest.mark.parametrize("extension", WRITERS)
def test_multiple_files_are_aligned_by_header(spark, tmp_path, extension):
    first = WRITERS[extension]([["Country", 2019, 2020], ["Aland", 1, 2]])
    second = WRITERS[extension]([[2020, "Country"], [3, "Bland"]])
    samples.write_files(tmp_path, {f"a.{extension}": first, f"b.{extension}": second})
    raw_df = publisher_files.read_table(spark, f"{tmp_path}/*.{extension}")
    assert rows(unpivot_years(raw_df).dropna()) == [
        ("Aland", 2019, 1),
        ("Aland", 2020, 2),
        ("Bland", 2020, 3),
    ]


@pytest.mark.parametrize("note", ['a, "b"', "two\nlines", '"\n1,"\n'])
def test_large_csv_is_split_even_with_multiline_cells(spark, tmp_path, configure, note):
    configure("spark.sql.files.maxPartitionBytes", "1k")
    escaped_note = note.replace('"', '""')
    lines = "".join(f'{number},"{escaped_note}"\r\n' for number in range(2_000))
    samples.write_files(
        tmp_path, {"large.csv": f'\ufeff"Value",Note\r\n{lines}'.encode()}
    )
    raw_df = publisher_files.read_table(spark, f"{tmp_path}/large.csv")
    assert rows(raw_df, "Value", "Note") == normalize_rows(
        (str(number), note) for number in range(2_000)
    )
    splits_df = publisher_files.decode_table(spark, f"{tmp_path}/large.csv").filter(
        "block = 0"
    )
    assert splits_df.count() > 5


# These file contents are intentionally malformed.
@pytest.mark.parametrize(
    ("name", "content", "message"),
    [
        ("a.json", b"{}", "expected one of"),
        ("a.xls", b"\xd0\xcf", "expected one of"),
        ("a.csv", b"", "empty"),
        ("a.csv", b"Country,2020\nChad,88,5", "more cells"),
        ("a.csv", "Country,2020\nCôte,1".encode("latin-1"), "UnicodeDecodeError"),
        ("a.csv", b'Country,2020\n"cut off', "unexpected end"),
        ("a.xlsx", b"", "empty"),
        ("a.xlsx", b"PK", "not a zip"),
        ("a.zip", samples.make_zip_archive({"notes.csv": "x"}), "no member"),
    ],
)
def test_unreadable_file_raises_error(spark, tmp_path, name, content, message):
    samples.write_files(tmp_path, {name: content})
    with pytest.raises(UnreadableFileError, match=message):
        publisher_files.read_table(spark, f"{tmp_path}/{name}")


def test_resolve_columns_uses_first_matching_alias_without_coalescing(spark):
    df = make_df(spark, [("x", None)], "second string, first string")
    resolved_df = resolve_columns(
        df, {"a": ["First", "first", "second"], "b": ["third"]}
    )
    assert rows(resolved_df) == [(None, None)]


def test_resolve_country_codes_preserves_all_rows(spark):
    alias_rows = [
        ("Aland", "AAA"),
        ("ALAND", "AAA"),
        ("Shared", "AAA"),
        ("shared", "BBB"),
        ("?", "CCC"),
    ]
    aliases_df = make_df(spark, alias_rows, schema.ALIASES_SCHEMA)
    names_df = make_df(
        spark, [("Åland",), ("Åland",), ("Shared",), ("!",), (None,)], "name string"
    )
    assert rows(resolve_country_codes(names_df, "name", aliases_df)) == normalize_rows(
        [
            ("Åland", "AAA"),
            ("Åland", "AAA"),
            ("Shared", None),
            ("!", None),
            (None, None),
        ]
    )
    resolved_df = resolve_country_codes(
        names_df, "name", aliases_df, keep_unmatched=True
    )
    assert rows(resolved_df, "country_iso3") == normalize_rows(
        [("AAA",), ("AAA",), ("Shared",), ("!",), (None,)]
    )
    assert (
        rows(resolve_country_codes(names_df, "name", None), "country_iso3")
        == [(None,)] * 5
    )
