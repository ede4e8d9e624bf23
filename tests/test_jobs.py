"""Test the persisted pipeline stages: outputs, untouched files, failure handling and recovery."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from equipanel import schema
from equipanel.catalog import DEFAULT_CATALOG
from equipanel.errors import MissingInputError, SchemaError
from equipanel.operators.revisions import apply_latest_releases
from equipanel.plans import revise
from equipanel.plans.dashboard import Dashboard
from equipanel.plans.validate import validate_observations
from equipanel.sources.store import read_indicators, read_store, write_indicators
from tests import samples
from tests.comparison import normalize_rows, rows
from tests.samples import (
    NAN,
    PANEL,
    PANEL_INDEX,
    PARITY,
    PRESCHOOL,
    READING,
    TEACHERS,
    make_df,
)


@pytest.fixture
def store(spark, tmp_path) -> str:
    write_indicators(samples.observations(spark), f"{tmp_path}/store")
    return f"{tmp_path}/store"


def get_part_file_mtimes(folder) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


def test_missing_indicators_are_skipped_with_warning(spark, store, caplog):
    assert read_indicators(spark, store, DEFAULT_CATALOG.ids).count() == len(PANEL)
    assert [record.args[0] for record in caplog.records] == [READING, TEACHERS]
    with pytest.raises(MissingInputError, match="harmonize stage"):
        read_indicators(spark, store, [READING, TEACHERS])


def test_special_indicator_ids_round_trip_as_partition_values(spark, tmp_path, caplog):
    ids = ["1.10", "a/b=c %41+", "é"]
    observations_df = samples.observations(
        spark, [("A", "a", 1, indicator_id, NAN) for indicator_id in ids]
    )
    write_indicators(observations_df, str(tmp_path))
    assert rows(
        read_indicators(spark, str(tmp_path), ids), "indicator_id", "value"
    ) == normalize_rows((indicator_id, NAN) for indicator_id in ids)
    assert not caplog.records


def test_missing_or_partially_written_index_raises(spark, tmp_path):
    (tmp_path / "unfinished" / "_temporary").mkdir(parents=True)
    for name in ("missing", "unfinished"):
        with pytest.raises(MissingInputError, match="index stage"):
            Dashboard.open(spark, f"{tmp_path}/{name}")


def test_validation_quarantines_invalid_rows_and_enforces_schema(
    spark, tmp_path, caplog
):
    observations_df = samples.observations(
        spark, [*PANEL, (" ", None, 5, "unknown", -1.0)]
    )
    paths = (f"{tmp_path}/clean", f"{tmp_path}/quarantine")
    quarantined_df = validate_observations(observations_df, *paths)
    assert rows(quarantined_df, "value", "reason") == [
        (-1, "unknown_indicator"),
        (500, "out_of_range"),
        (samples.INF, "infinite_value"),
    ]
    assert rows(
        read_store(spark, paths[0]).union(quarantined_df.drop("reason"))
    ) == rows(observations_df)
    assert "1 observations are quarantined for out_of_range" in caplog.text

    for invalid_df in (
        observations_df.drop("unit"),
        observations_df.withColumn("year", col("year").cast("long")),
    ):
        with pytest.raises(SchemaError):
            validate_observations(invalid_df, *paths)


def feed(spark, *revisions):
    return make_df(
        spark,
        [samples.make_revision(*revision) for revision in revisions],
        schema.REVISIONS_SCHEMA,
    )


def test_release_overwrites_only_its_indicator_partition(spark, store):
    original_mtimes = get_part_file_mtimes(f"{store}/indicator_id={PRESCHOOL}")
    observation = ("AAA", "Aland", 2020, PARITY, NAN)
    latest_release = [(revision_id, 5, *observation) for revision_id in (1, 1, 2)]
    revisions_df = feed(spark, (9, 0, *observation[:4], 1.0), *latest_release)
    for _ in range(2):
        stored_df = revise.replace_indicators(revisions_df, store)
        assert (
            rows(stored_df.filter(col("indicator_id") == PARITY), "value")
            == [("NaN",)] * 2
        )
    assert get_part_file_mtimes(f"{store}/indicator_id={PRESCHOOL}") == original_mtimes


def test_upsert_does_not_overwrite_with_late_arriving_older_revision(
    spark, store, tmp_path
):
    original_mtimes = get_part_file_mtimes(f"{store}/indicator_id={PARITY}")
    quarantine_path = f"{tmp_path}/quarantine"
    key = ("AAA", "Aland", 2020, PRESCHOOL)
    null_key_revision = (7, 0, None, "?", 2020, PRESCHOOL, 1.0)
    newer_df = feed(spark, (1, 30, *key, None), null_key_revision, null_key_revision)
    older_df = feed(
        spark, (2, 0, *key, 11.0), (3, 0, *key, 12.0, "sex", "male"), null_key_revision
    )
    for revisions_df in (newer_df, older_df, older_df):
        merged_df = revise.upsert_revisions(revisions_df, store, quarantine_path)

    assert merged_df.count() == len(PANEL)
    assert rows(merged_df.filter("revision_id > 0"), "revision_id", "value") == [
        (1, None),
        (3, 12),
    ]
    assert rows(spark.read.parquet(quarantine_path), "revision_id") == [(7,)]
    assert get_part_file_mtimes(f"{store}/indicator_id={PARITY}") == original_mtimes


def test_apply_latest_releases_handles_many_indicators(spark):
    other_revisions = [
        (n, 0, "AAA", "Aland", 2020, f"other {n}", 1.0) for n in range(10_001)
    ]
    revisions_df = feed(
        spark, (-1, 0, "AAA", "Aland", 2020, PARITY, 1.0), *other_revisions
    )
    revised_df = apply_latest_releases(samples.observations(spark), revisions_df)
    assert revised_df.count() == len(PANEL) - 3 + 10_002


DOWNLOADS = {
    f"a/wb_{samples.COMPLETION}.zip": samples.make_world_bank_archive(),
    f"b/unesco/{PRESCHOOL}.csv": samples.csv_file(samples.SDG_PORTAL_ROWS),
}
EXPECTED_ROW_COUNTS = {
    "observations": 23,
    "index": 2,
    "coverage_by_country_year": 8,
    "inequity_index": 2,
    "inequity_index_latest": 1,
    "indicators_long": 10,
    "coverage": 4,
}
