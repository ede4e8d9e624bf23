"""End-to-end tests for harmonizing a landing area."""

import io
import logging

import pytest
from pyspark.sql.functions import expr

from equipanel import schema
from equipanel.catalog import DEFAULT_CATALOG
from equipanel.queries import harmonize as queries
from equipanel.queries.streams import stream_harmonize_files
from equipanel.sources import landing
from tests import samples
from tests.comparison import assert_tables_equal, normalize_rows, rows
from tests.samples import COMPLETION, ELECTRICITY, PARITY, PRESCHOOL, READING, TEACHERS

OBSERVATIONS_WITH_PATH_SCHEMA = schema.build_schema(
    schema.build_schema(path=schema.STRING), schema.OBSERVATIONS_SCHEMA
)
VALID_CSV = b"Country,2020\nAland,1\n"

# Synthetic downloads, most of them deliberately invalid, each with its expected status.
DOWNLOADS = {
    f"a/wb_{COMPLETION}.zip": (samples.make_world_bank_archive(), "loaded"),
    f"a/unesco/{PRESCHOOL}.xlsx": (samples.workbook(samples.SDG_PORTAL_ROWS), "loaded"),
    f"a/unesco/{PRESCHOOL}.csv": (VALID_CSV, "superseded"),
    f"a/unesco/{PARITY}.xls": (b"\xd0\xcf\x11\xe0", "unsupported"),
    f"a/unesco/{PARITY}.csv": (VALID_CSV, "superseded"),
    f"a/unesco/{READING}.xlsx": (b"", "unreadable"),
    f"a/unesco/{READING}.csv": (VALID_CSV, "superseded"),
    f"a/unesco/{TEACHERS}.csv": (b"Country,2020\n", "no_rows"),
    f"a/unesco/{ELECTRICITY}.csv": (b"Country,2020\nAland,..\n", "no_values"),
    f"a/unesco/{ELECTRICITY} (1).csv": (VALID_CSV, "ignored"),
    f"a/unesco/{COMPLETION}.csv": (VALID_CSV, "ignored"),
    f"b 100%+é/wb_{COMPLETION}.zip": (
        samples.make_world_bank_archive()[:-30],
        "unreadable",
    ),
    f"b 100%+é/unesco/{PRESCHOOL}.csv": (
        VALID_CSV * 3000 + b"Bland,1,surplus",
        "unreadable",
    ),
    f"b 100%+é/unesco/{PARITY}.csv": (
        "Country,2020\nÅland,1".encode("latin-1"),
        "unreadable",
    ),
    f"b 100%+é/unesco/{READING}.csv": (b'Country,2020\n"cut off', "unreadable"),
    f"b 100%+é/unesco/{TEACHERS}.csv": (b"\xef\xbb\xbf\r\n", "unreadable"),
    f"c/wb_{COMPLETION}.zip": (
        samples.make_world_bank_archive("a\nb\nCountry,2020\n"),
        "unreadable",
    ),
    f"_late/unesco/{TEACHERS}.csv": (VALID_CSV, "loaded"),
    f".hidden/unesco/{TEACHERS}.csv": (VALID_CSV, "loaded"),
    "c/_notes/.empty": (b"", "ignored"),
}
DOWNLOAD_CONTENTS = {path: content for path, (content, _) in DOWNLOADS.items()}
INVALID_PATHS = sorted(
    path for path, (_, status) in DOWNLOADS.items() if status.startswith("un")
)


def expected_observations_with_paths(reference, paths):
    records = [(path, *row) for path in paths for row in reference.rows[path] or []]
    return samples.make_arrow_table(records, OBSERVATIONS_WITH_PATH_SCHEMA)


@pytest.mark.parametrize(
    ("query", "extension"),
    [
        (queries.harmonize_bank_archives, ".zip"),
        (queries.harmonize_csv_files, ".csv"),
        (queries.harmonize_workbooks, ".xlsx"),
    ],
)
def test_each_file_format_matches_reference(
    spark, sample_tables, plain_landing, query, extension
):
    paths = [path for path in plain_landing.rows if path.endswith(extension)]
    assert_tables_equal(
        query(spark, sample_tables),
        expected_observations_with_paths(plain_landing, paths),
    )


def test_batch_and_streaming_outputs_match_reference(
    spark, sample_tables, plain_landing
):
    expected = expected_observations_with_paths(plain_landing, plain_landing.chosen)
    assert_tables_equal(
        queries.harmonize_landing(spark, sample_tables), expected.drop(["path"])
    )
    assert_tables_equal(stream_harmonize_files(spark, sample_tables), expected)


def test_detected_layouts_and_audit_counts_match_reference(
    spark, sample_tables, plain_landing
):
    layouts = [
        (path, *layout)
        for path, layout in plain_landing.layouts.items()
        if layout[0] != "bank"
    ]
    assert rows(queries.detect_layouts(spark, sample_tables)) == normalize_rows(layouts)

    rows_by_path = {
        path: plain_landing.rows[path] or [] for path in plain_landing.chosen
    }
    expected = [
        (
            path,
            len(content),
            len(file_rows),
            sum(row[4] is not None for row in file_rows),
        )
        for path, content in plain_landing.contents.items()
        for file_rows in [rows_by_path.get(path, [])]
    ]
    assert rows(
        queries.audit_landing_files(spark, sample_tables).drop("status")
    ) == normalize_rows(expected)


def test_unmatched_country_name_resolution_matches_reference(
    spark, sample_tables, plain_landing
):
    harmonized_df = queries.harmonize_unlisted_names(spark, sample_tables)
    original_code = expr(
        "if(code_origin IN ('recognized', 'kept'), NULL, country_iso3)"
    )
    expected = expected_observations_with_paths(
        plain_landing, plain_landing.chosen
    ).drop(["path"])
    assert_tables_equal(
        harmonized_df.withColumn("country_iso3", original_code).drop("code_origin"),
        expected,
    )

    unmatched_df = harmonized_df.filter("code_origin != 'alias'").select(
        "country_name", "country_iso3"
    )
    for name, code in unmatched_df.distinct().collect():
        candidates = plain_landing.candidates(name)
        assert code == (min(candidates) if len(candidates) == 1 else name)


def test_files_in_landing_root_are_treated_as_one_delivery(spark, tmp_path):
    files = {f"wb_{COMPLETION}.zip": b"x", f"unesco/{PARITY}.csv": b"x"}
    files_df = landing.read_landing(spark, samples.write_files(tmp_path, files))
    sources_df = landing.select_sources(files_df, DEFAULT_CATALOG).dropna()
    assert rows(sources_df, "folder", "path") == normalize_rows(
        (".", f"./{name}") for name in files
    )
