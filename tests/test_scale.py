"""Test cluster-scale behaviour: physical plans, data skew and shared checkpoint storage."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    rank,
    row_number,
    spark_partition_id,
)

from equipanel.catalog import DEFAULT_CATALOG
from equipanel.operators.components import connected_components
from equipanel.operators.joins import fits_broadcast, lookup_join
from equipanel.operators.ordering import order_statistics, with_group_order
from equipanel.operators.ranking import top_and_bottom_k
from equipanel.operators.revisions import filter_by_revised_indicators
from equipanel.operators.scoring import build_index
from equipanel.plans.dashboard import Dashboard
from equipanel.schema import INDEX_SCHEMA
from equipanel.session import get_checkpoint_dir
from equipanel.sources.store import (
    read_indicators,
    read_store,
    write_index,
    write_indicators,
)
from equipanel.sources.tables import InputTables
from tests import samples
from tests.comparison import assert_tables_equal, rows

NUM_TASKS = 16


@pytest.fixture
def plan(capsys):
    def get_plan_text(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_plan_text


@pytest.fixture
def fixed_tasks(configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", str(NUM_TASKS))


def get_max_task_share(df) -> float:
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def test_index_shuffles_only_partial_aggregates_and_uses_no_python_udfs(
    spark, sample_tables, plan
):
    plan_text = plan(build_index(*InputTables(spark, sample_tables).panel))
    lines = plan_text.splitlines()
    shuffle_inputs = [
        child for parent, child in zip(lines, lines[1:]) if "Exchange hash" in parent
    ]
    assert len(shuffle_inputs) == 3
    assert all("partial_" in line for line in shuffle_inputs)
    for forbidden in (
        "Python",
        "Window",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
        "disagg_",
    ):
        assert forbidden not in plan_text


def test_large_countries_table_is_not_broadcast(
    spark, sample_tables, plan, no_broadcast
):
    plan_text = plan(build_index(*InputTables(spark, sample_tables).panel))
    assert (
        plan_text.count("BroadcastHashJoin")
        == plan_text.count("BroadcastHashJoin [indicator_id")
        == 1
    )


def test_filters_are_pushed_down_to_store(spark, tmp_path, plan, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    write_indicators(samples.observations(spark), str(tmp_path))
    observations_df = read_indicators(spark, str(tmp_path), DEFAULT_CATALOG.ids)
    index = build_index(observations_df, DEFAULT_CATALOG, None)
    index.collect()
    # Only the executed plan shows which of the scans planned for partition pruning actually run.
    plan_text = plan(index).partition("== Initial Plan ==")[0]
    assert plan_text.count("FileScan") == 2
    assert "PartitionFilters: []" not in plan_text
    # Min-max ranges are computed over all years, so only the scoring scan may filter by year.
    assert plan_text.count("GreaterThanOrEqual(year,2015)") == 1


def test_dashboard_year_filter_is_pushed_down_to_stored_index(
    spark, tmp_path, plan, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    write_index(
        samples.make_df(spark, samples.PANEL_INDEX, INDEX_SCHEMA), str(tmp_path)
    )
    dashboard = Dashboard.open(spark, str(tmp_path))
    for view in (dashboard.map, dashboard.top, dashboard.bottom):
        assert "EqualTo(year,2021)" in plan(view())


def test_merge_reads_only_revised_indicator_partitions(
    spark, tmp_path, plan, configure
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    write_indicators(samples.observations(spark), str(tmp_path))
    revised_df = samples.observations(spark).limit(1)
    affected_df = filter_by_revised_indicators(
        read_store(spark, str(tmp_path)), revised_df, "left_semi"
    )
    assert "dynamicpruningexpression(indicator_id" in plan(affected_df)


def test_top_k_limit_is_applied_before_shuffle(spark, sample_tables, plan):
    plan_text = plan(
        top_and_bottom_k(build_index(*InputTables(spark, sample_tables).panel))
    )
    assert plan_text.count("10, Partial") == 2


def test_fits_broadcast_measures_size_in_bytes(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "64KB")
    assert fits_broadcast(spark.range(100).selectExpr("string(id)"))
    assert not fits_broadcast(spark.range(100).selectExpr("repeat(string(id), 1000)"))
    assert not fits_broadcast(spark.range(10_000))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_matches_regular_join(spark, no_broadcast, how, nulls_match):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 100 END AS k"
    facts = spark.range(6_000, numPartitions=8).selectExpr(key_expr, "id")
    lookup = spark.range(80).selectExpr("nullif(id % 60, 50) AS k", "id AS label")
    condition = facts.k.eqNullSafe(lookup.k) if nulls_match else facts.k == lookup.k
    expected = facts.join(lookup, condition, how).drop(lookup.k)
    assert_tables_equal(lookup_join(facts, lookup, "k", how, nulls_match), expected)


@pytest.mark.parametrize("hot", ["7", "NULL"])
@pytest.mark.parametrize("placed", ["id % 2 = 0", "id < 20000"])
def test_hot_key_rows_are_spread_across_tasks(
    spark, no_broadcast, fixed_tasks, hot, placed
):
    facts = spark.range(40_000, numPartitions=32).selectExpr(
        f"if({placed}, {hot}, id) AS k"
    )
    lookup = spark.range(40_000).selectExpr("id AS k")
    assert get_max_task_share(facts.join(lookup, "k", "left")) > 0.5
    assert get_max_task_share(lookup_join(facts, lookup, "k", "left")) < 0.2


def test_uniform_keys_use_single_join(spark, no_broadcast, plan):
    joined_df = lookup_join(
        spark.range(10_000), spark.range(0, 10_000, 2), "id", "left_anti"
    )
    assert plan(joined_df).count("Join") == 1
    assert joined_df.count() == 5_000


@pytest.fixture
def tied_values(spark):
    """Return skewed data: one group holds most rows, and half its values tie at 0.0 or -0.0."""
    value_expr = "CASE id % 4 WHEN 0 THEN 0D WHEN 1 THEN -0D ELSE double(hash(id) % 5000) END AS v"
    return spark.range(40_000, numPartitions=32).selectExpr(
        "if(id % 25 = 0, 1, NULL) AS g", value_expr
    )


@pytest.mark.parametrize("input_parts", [1, 32])
def test_ranks_are_exact_without_partition_skew(tied_values, fixed_tasks, input_parts):
    ranked_df = with_group_order(tied_values.coalesce(input_parts), ["g"], col("v"))
    group_window = Window.partitionBy("g").orderBy("v")
    expected = tied_values.select(
        "*",
        count("*").over(Window.partitionBy("g")).alias("group_size"),
        rank().over(group_window).cast("long").alias("rank"),
        row_number().over(group_window).cast("long").alias("position"),
    )
    assert_tables_equal(ranked_df, expected)
    assert get_max_task_share(ranked_df) < 0.2


def test_order_statistics_are_exact(tied_values):
    size = col("group_size")
    positions = {"first": lit(1), "fifth": size / 5, "middle": size / 2, "last": size}
    result = order_statistics(tied_values, ["g"], "v", positions)
    all_rows = tied_values.collect()
    assert result.count() == 2
    for group, *stats in result.collect():
        values = sorted(row.v for row in all_rows if row.g == group)
        assert stats == [
            values[0],
            values[len(values) // 5 - 1],
            values[len(values) // 2 - 1],
            values[-1],
        ]


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [f"chain{i}" for i in random.Random(0).sample(range(400), 400)]
    edges = [*zip(chain, chain[1:]), *[("star", f"star{i}") for i in range(300)]]
    edges += [("pair1", "pair2"), ("pair2", "pair1"), ("loop", "loop")]
    result = connected_components(samples.make_df(spark, edges, "a string, b string"))
    sizes_df = result.groupBy("component").agg(
        expr("collect_set(left(node, 4))"), count("*")
    )
    assert rows(sizes_df.drop("component")) == [
        (["chai"], 400),
        (["pair"], 2),
        (["star"], 301),
    ]


def make_fake_session(master: str, **conf: str):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_requires_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn")[0])
    session, checkpoint_dirs = make_fake_session("local[2]")
    assert [get_checkpoint_dir(session)] == checkpoint_dirs
