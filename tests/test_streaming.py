"""Test streaming jobs with controlled input order, restarts between batches and batch replays."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from equipanel import schema
from equipanel.catalog import DEFAULT_CATALOG
from equipanel.operators.scoring import build_index
from equipanel.sources.batch_tables import KeyedTable
from equipanel.sources.store import read_index, write_indicators
from equipanel.streaming.job import read_parquet_stream
from equipanel.streaming.landing import LandingStream
from equipanel.streaming.observations import CoverageStream, IndexStream
from equipanel.streaming.revisions import (
    ArrivalsStream,
    BreachStream,
    CurrentValuesStream,
)
from tests import samples
from tests.comparison import normalize_rows, rows
from tests.samples import (
    ELECTRICITY,
    NAN,
    PANEL,
    PARITY,
    PRESCHOOL,
    make_df,
    make_observation,
    make_revision,
)

OBSERVATION_KEY = ("AAA", "Aland", 2020, PRESCHOOL)


def append_and_process(job, records, source_schema, crash=False):
    """Append records to the job's source, process all available input and return the result.

    If `crash` is set, inject a failure after the batch is written so that it is replayed.
    """
    spark = job.spark
    source_dir = f"{job.folder}/feed"
    make_df(spark, records, source_schema).write.mode("append").parquet(source_dir)
    stream_df = spark.readStream.schema(source_schema).parquet(source_dir)
    if crash:
        original_apply = job.apply

        def apply_then_fail(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            raise OSError("a failure made up for the test")

        with pytest.MonkeyPatch.context() as monkeypatch:
            monkeypatch.setattr(job, "apply", apply_then_fail)
            with pytest.raises(StreamingQueryException, match="made up"):
                job.catch_up(stream_df)
    job.catch_up(stream_df)
    return job.result()


def test_streaming_index_matches_batch_index_after_each_micro_batch(spark, tmp_path):
    countries = samples.countries(spark)
    job = IndexStream(spark, str(tmp_path), DEFAULT_CATALOG, countries)
    in_range_batch = [("CCC", "Cland", 2020, PARITY, 0.9)]
    # A constant indicator scores zero for every row. A second distinct value removes those
    # default scores, so Aland's 2021 row drops out of the index.
    range_changing_batch = [("CCC", None, 1990, ELECTRICITY, 10.0)]
    all_records = []
    for batch in (PANEL, in_range_batch, range_changing_batch):
        all_records += batch
        append_and_process(
            job,
            [make_observation(*record) for record in batch],
            schema.OBSERVATIONS_SCHEMA,
            crash=True,
        )
        expected = build_index(
            samples.observations(spark, all_records), DEFAULT_CATALOG, countries
        )
        assert rows(read_index(spark, f"{tmp_path}/index")) == rows(expected)
    assert job.result().filter("year = 2021").isEmpty()
    assert [path.name for path in (tmp_path / "index/upserts").iterdir()] == ["batch=1"]


def test_coverage_counts_duplicate_rows_but_not_replayed_batches(spark, tmp_path):
    job = CoverageStream(
        spark, str(tmp_path), DEFAULT_CATALOG, samples.countries(spark)
    )
    assert job.result().isEmpty()
    batch = [
        make_observation(*OBSERVATION_KEY, 1.0),
        make_observation("BBB", "Bland", 1, PARITY, NAN),
    ]
    append_and_process(job, batch, schema.OBSERVATIONS_SCHEMA)
    assert rows(
        append_and_process(job, batch, schema.OBSERVATIONS_SCHEMA, crash=True)
    ) == [
        ("AAA", "Aland", 2020, 1, 2),
        ("BBB", "Bland", 1, 0, 0),
    ]


def test_stream_rejects_restart_with_different_catalog(spark, tmp_path):
    def make_job(indicator_id):
        return CoverageStream(
            spark, str(tmp_path), DEFAULT_CATALOG.only([indicator_id]), None
        )

    append_and_process(
        make_job(PRESCHOOL),
        [make_observation(*OBSERVATION_KEY, 1.0)],
        schema.OBSERVATIONS_SCHEMA,
    )
    with pytest.raises(ValueError, match="another catalog"):
        append_and_process(make_job(PARITY), [], schema.OBSERVATIONS_SCHEMA)


def test_out_of_order_revision_does_not_overwrite_tombstone(spark, tmp_path):
    job = CurrentValuesStream(spark, str(tmp_path))
    append_and_process(
        job,
        [
            make_revision(1, 30, *OBSERVATION_KEY, 5.0),
            make_revision(2, 30, *OBSERVATION_KEY, NAN),
        ],
        schema.REVISIONS_SCHEMA,
    )
    current_df = append_and_process(
        job,
        [make_revision(3, 0, *OBSERVATION_KEY, 7.0)],
        schema.REVISIONS_SCHEMA,
        crash=True,
    )
    assert rows(current_df, "revision_id", "value") == [(2, None)]


def test_arrivals_are_deduplicated_and_counted_by_utc_day(spark, tmp_path, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    job = ArrivalsStream(spark, str(tmp_path))
    on_time_revision = make_revision(1, 0, *OBSERVATION_KEY, NAN, hours_late=168)
    late_revision = make_revision(2, 0, *OBSERVATION_KEY, 1.0, hours_late=168.01)
    append_and_process(job, [on_time_revision] * 3, schema.REVISIONS_SCHEMA)
    arrivals_df = append_and_process(
        job, [on_time_revision, late_revision], schema.REVISIONS_SCHEMA, crash=True
    )
    counts_df = arrivals_df.selectExpr(
        "string(received_day)", "n_messages", "n_missing", "n_late"
    )
    assert rows(counts_df) == [("2026-02-08", 2, 1, 1)]


def test_each_breach_alerts_once_against_initial_ranges(spark, tmp_path, no_broadcast):
    def make_job(records):
        observations_df = samples.observations(spark, records)
        return BreachStream(
            spark,
            str(tmp_path),
            observations_df,
            DEFAULT_CATALOG,
            samples.countries(spark),
        )

    first_batch = [
        make_revision(1, 0, *OBSERVATION_KEY, 101.0),
        make_revision(2, 0, *OBSERVATION_KEY, 100.0),
    ]
    second_batch = [
        make_revision(3, 0, *OBSERVATION_KEY, 150.0),
        make_revision(4, 0, "BBB", None, None, PARITY, 1.6),
        make_revision(5, 0, "WLD", "World", 2020, PRESCHOOL, 900.0),
    ]
    append_and_process(make_job(PANEL), first_batch, schema.REVISIONS_SCHEMA)
    alerts_df = append_and_process(
        make_job([*PANEL, (*OBSERVATION_KEY, 200.0)]),
        first_batch + second_batch,
        schema.REVISIONS_SCHEMA,
        crash=True,
    )
    assert rows(alerts_df, "revision_id", "side", "bound") == [
        (1, "above", 100),
        (3, "above", 100),
        (4, "below", 0.5),
    ]


def test_only_higher_priority_file_replaces_rows(spark, tmp_path, caplog):
    job = LandingStream(spark, str(tmp_path), DEFAULT_CATALOG, None)
    csv_content = samples.csv_file([["Country", 2020], ["Aland", 1]])
    xlsx_content = samples.workbook([["Country", 2020], ["Aland", 2]])

    def ingest_files(crash=False, **files):
        file_records = [
            (f"{name[0]}/unesco/{PARITY}.{name[2:]}", content)
            for name, content in files.items()
        ]
        stored_df = append_and_process(
            job, file_records, schema.LANDING_FILES_SCHEMA, crash
        )
        return rows(stored_df.selectExpr("left(path, 1)", "value"))

    assert ingest_files(a_csv=csv_content, b_xlsx=xlsx_content, c_csv=csv_content) == [
        ("a", 1),
        ("b", 2),
        ("c", 1),
    ]
    second_batch = {
        "a_xlsx": xlsx_content,
        "b_csv": csv_content,
        "b_xlsx": xlsx_content,
        "c_xls": b"binary",
    }
    assert ingest_files(crash=True, **second_batch) == [("a", 2), ("b", 2)]
    assert f"c/unesco/{PARITY}.xls is unsupported" in caplog.text
    with pytest.raises(ValueError, match="belongs to a stream"):
        write_indicators(samples.observations(spark), job.store.path)


def test_keyed_table_compacts_and_ignores_uncommitted_batch(spark, tmp_path):
    table_schema = schema.build_schema(key=schema.STRING, n=schema.INT)
    table = KeyedTable(str(tmp_path), table_schema, ["key"], compact_after=2)
    for batch_id, keys in [
        (0, ["a", "b"]),
        (1, ["a", None]),
        (1, ["a", None]),
        (2, [None]),
    ]:
        table.upsert(
            make_df(spark, [(key, batch_id) for key in keys], table_schema), batch_id
        )
    # Simulate an interrupted write with a deliberately corrupt part file.
    samples.write_files(tmp_path, {"upserts/batch=3/part-0.parquet": b"PAR1"})

    current_df = table.read(spark)
    assert rows(current_df) == normalize_rows([("a", 1), ("b", 0), (None, 2)])
    assert {Path(name).parts[-3:-1] for name in current_df.inputFiles()} == {
        ("snapshots", "batch=1"),
        ("upserts", "batch=2"),
    }
    assert rows(table.read(spark, before=1)) == [("a", 0), ("b", 0)]


def test_keyed_table_cleans_up_old_batches_and_replays_idempotently(spark, tmp_path):
    table_schema = schema.build_schema(key=schema.INT, n=schema.INT)
    KeyedTable(str(tmp_path), table_schema, ["key"]).upsert(
        make_df(spark, [(0, 0)], table_schema), 0
    )
    table = KeyedTable(str(tmp_path), table_schema, ["key"], compact_after=2)
    for batch_id in sorted(2 * [*range(1, 10)]):
        table.upsert(
            table.read(spark, before=batch_id).selectExpr("key", "n + 1 AS n"), batch_id
        )
    assert rows(table.read(spark)) == [(0, 9)]
    # Cleanup must not delete batches written by an earlier run (batch 0).
    assert sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/batch=*")
    ) == [
        "snapshots/batch=7",
        "snapshots/batch=9",
        "upserts/batch=0",
        "upserts/batch=8",
        "upserts/batch=9",
    ]


def test_deduplication_uses_rocksdb_state_without_watermark(spark, tmp_path):
    duplicates_df = make_df(
        spark,
        [make_revision(1, 0, *OBSERVATION_KEY, 1.0)] * 50,
        schema.REVISIONS_SCHEMA,
    )
    duplicates_df.write.parquet(f"{tmp_path}/in")
    job = ArrivalsStream(spark, str(tmp_path))
    query = job.start(
        read_parquet_stream(spark, f"{tmp_path}/in", schema.REVISIONS_SCHEMA)
    )
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert (state.operatorName, state.numRowsTotal) == ("dedupe", 1)
    assert any(name.startswith("rocksdb") for name in state.customMetrics)
    # Most duplicates are removed map-side, before the shuffle.
    assert state.customMetrics["numDroppedDuplicateRows"] < 10
