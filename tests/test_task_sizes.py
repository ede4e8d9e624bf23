"""Tests that the data each task holds, reads or writes stays bounded as tables grow."""

import time
import uuid
from contextlib import contextmanager

import pytest

from equipanel.analytics.quality import conflicting_duplicates
from equipanel.catalog import DEFAULT_CATALOG
from equipanel.operators.countries import filter_countries
from equipanel.operators.scoring import build_index
from equipanel.sources.store import read_store, write_indicators
from equipanel.streaming.job import replay
from equipanel.streaming.observations import IndexStream
from tests import samples
from tests.comparison import assert_tables_equal


def panel(spark, n_rows=4_000, code="string(id % 1000)"):
    """Build synthetic observations for two indicators and 1,000 areas, with several values each."""
    return spark.range(n_rows, numPartitions=4).selectExpr(
        f"{code} AS country_iso3",
        "'Aland' AS country_name",
        "2020 AS year",
        f"if(id % 2000 < 1000, '{samples.PRESCHOOL}', '{samples.READING}') AS indicator_id",
        "double(id) AS value",
        *(
            f"string(NULL) AS {name}"
            for name in ("unit", "source", "disagg_type", "disagg_value")
        ),
        "false AS is_imputed",
        "string(NULL) AS obs_status",
    )


def make_even_codes_df(spark):
    return spark.range(0, 1000, 2).selectExpr("string(id) AS country_iso3")


@pytest.mark.parametrize(
    "code, kept",
    [("string(id % 1000)", 2_000), ("string(if(id < 2000, 0, id % 1000))", 3_000)],
)
def test_filter_countries_avoids_sort(spark, no_broadcast, capsys, code, kept):
    filtered_df = filter_countries(panel(spark, code=code), make_even_codes_df(spark))
    assert len(filtered_df.collect()) == kept
    filtered_df.explain()
    assert "Sort" not in capsys.readouterr().out


def test_large_lookup_falls_back_to_sort_merge_join(
    spark, no_broadcast, capsys, monkeypatch
):
    monkeypatch.setattr("equipanel.operators.joins._HASHED_BYTES_PER_TASK", 100)
    filtered_df = filter_countries(panel(spark), make_even_codes_df(spark))
    assert len(filtered_df.collect()) == 2_000
    filtered_df.explain()
    assert "SortMergeJoin" in capsys.readouterr().out


def test_write_indicators_does_not_buffer_entire_partition(spark, tmp_path):
    def wait_for_part_file(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while not any(tmp_path.rglob("part-*")):
            if time.monotonic() > deadline:
                raise TimeoutError(
                    "The task holds all of its rows before it writes any."
                )
            time.sleep(0.05)

    observations_df = panel(spark, 40_000).coalesce(1)
    blocking_df = observations_df.mapInArrow(wait_for_part_file, observations_df.schema)
    ids = [samples.PRESCHOOL, samples.READING]
    assert write_indicators(blocking_df, str(tmp_path), ids) == dict.fromkeys(
        ids, 20_000
    )
    assert_tables_equal(read_store(spark, str(tmp_path)), observations_df)


@pytest.fixture
def stored_panel(spark, tmp_path, configure, monkeypatch) -> str:
    """Write a table that needs 20 tasks by row count but only one per core by byte size."""
    monkeypatch.setattr("equipanel.sizing._ROWS_PER_TASK", 200)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    panel(spark).write.option("maxRecordsPerFile", 100).parquet(f"{tmp_path}/panel")
    return f"{tmp_path}/panel"


@contextmanager
def wide_stages(spark, at_least: int):
    """Assert that enough stages run far more tasks than cores and session config is restored."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = filter(
        None, (tracker.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    assert sum(stage.numCompletedTasks >= 14 for stage in stages) >= at_least
    assert spark.conf.getAll == original_conf


def test_conflicting_duplicates_tasks_scale_with_row_count(spark, stored_panel):
    with wide_stages(spark, at_least=3):
        conflicts = conflicting_duplicates(read_store(spark, stored_panel)).collect()
    actual = sorted(
        (row.min_value, row.mean_value, row.n_distinct) for row in conflicts
    )
    assert actual == [(min_value, min_value + 1_000, 2) for min_value in range(2_000)]


def test_replay_state_partitions_scale_with_row_count(spark, stored_panel, tmp_path):
    job = IndexStream(spark, f"{tmp_path}/job", DEFAULT_CATALOG, None)
    observations_df = read_store(spark, stored_panel)
    index_df = replay(job, observations_df, deliveries=2)
    assert_tables_equal(index_df, build_index(observations_df, DEFAULT_CATALOG, None))
    assert len(list((tmp_path / "job/progress/state/0").glob("[0-9]*"))) == 10
