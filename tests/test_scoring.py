"""Test the index, its coverage counts and its rankings against hand-computed results."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from equipanel import schema
from equipanel.catalog import DEFAULT_CATALOG, Catalog, Indicator
from equipanel.operators import ranking, scaling, scoring
from equipanel.operators.filters import clean_index
from tests import samples
from tests.comparison import normalize_rows, rows
from tests.samples import (
    COMPLETION,
    ELECTRICITY,
    INF,
    NAN,
    PANEL_INDEX,
    PARITY,
    PRESCHOOL,
    make_df,
)


@pytest.fixture
def panel(spark):
    return samples.observations(spark), DEFAULT_CATALOG, samples.countries(spark)


def test_indicator_scores_match_hand_computed_values(panel):
    scored_df = scaling.score_indicators(*panel)
    assert rows(
        scored_df, "indicator_id", "country_iso3", "year", "norm"
    ) == normalize_rows(
        [
            (PRESCHOOL, "AAA", 2010, 0),
            (PRESCHOOL, "AAA", 2020, 0.4),
            (PRESCHOOL, "AAA", 2020, 0.6),
            (PRESCHOOL, "AAA", 2021, 0.7),
            (PRESCHOOL, "BBB", 2020, 1),
            (PRESCHOOL, "CCC", 2020, 0.8),
            (PARITY, "AAA", 2020, 1),
            (PARITY, "BBB", 2020, 0.5),
            (PARITY, "BBB", 2021, 0),
            (COMPLETION, "AAA", 2020, 1),
            (COMPLETION, "CCC", 2020, 0),
            (ELECTRICITY, "BBB", 2020, 0),
            (ELECTRICITY, "AAA", 2021, 0),
        ]
    )


def test_index_matches_hand_computed_values(panel):
    assert rows(scoring.build_index(*panel)) == normalize_rows(PANEL_INDEX)


def test_grouping_by_code_merges_name_variants(panel):
    index = scoring.build_index(*panel, keys=schema.CODE_YEAR)
    assert rows(index.filter("country_iso3 = 'CCC'")) == [("CCC", 2020, 0.4)]


def test_aggregates_affect_range_without_country_filter(spark):
    index = scoring.build_index(
        samples.observations(spark), DEFAULT_CATALOG, None, min_buckets=1
    )
    assert {("WLD", "World", 2020, 1), ("AAA", "Aland", 2021, 0.07)} <= set(rows(index))


def test_weights_are_renormalized_over_available_buckets(panel):
    weights = dict.fromkeys(DEFAULT_CATALOG.buckets, 0.0) | {
        "Equity": 1.0,
        "Participation": 3.0,
    }
    index = scoring.build_index(*panel, weights=weights)
    assert rows(index, "country_iso3", "year", "inequity_index") == normalize_rows(
        [("AAA", 2020, 1), ("AAA", 2021, None), ("BBB", 2020, 0.5)]
    )


def test_invalid_weights_default_to_equal_weight():
    raw_weights = dict(zip(DEFAULT_CATALOG.buckets, [None, NAN, INF, -1.0, 0.0]))
    assert DEFAULT_CATALOG.weight_vector(raw_weights) == [1 / 6] * 4 + [0.0, 1 / 6]


def test_empty_catalog_returns_empty_index(spark):
    index = scoring.build_index(
        samples.observations(spark), Catalog(()), samples.countries(spark)
    )
    assert index.schema.simpleString() == schema.INDEX_SCHEMA.simpleString()
    assert index.isEmpty()


def test_catalog_rejects_duplicates_and_oversized_input(spark):
    with pytest.raises(ValueError, match="once"):
        Catalog(DEFAULT_CATALOG.indicators * 2)
    oversized_df = spark.range(20_000).select(
        *(col("id").alias(name) for name in Indicator._fields)
    )
    with pytest.raises(ValueError, match="at most"):
        Catalog.from_frame(oversized_df)


@pytest.mark.parametrize(("higher", "ends"), [(True, (0, 1)), (False, (1, 0))])
def test_minmax_normalize(spark, higher, ends):
    values = [(None, v) for v in (10.0, 20.0, 30.0, None, INF)] + [
        ("flat", 7.0),
        ("flat", None),
    ]
    df = make_df(spark, values, "g string, v double")
    scaled_df = scaling.minmax_normalize(df, "v", ["g"], higher)
    expected = [ends[0], 0.5, ends[1], None, None, 0, 0]
    assert rows(scaled_df) == normalize_rows(
        (*row, norm) for row, norm in zip(values, expected)
    )


OBSERVATION_STRATEGY = st.tuples(
    st.sampled_from(["AAA", "BBB", "WLD", None]),
    st.sampled_from(["Name", "Name", None]),
    st.sampled_from([2014, 2015, 2024, None]),
    st.sampled_from([PRESCHOOL, PARITY, COMPLETION]),
    st.integers(-5, 200).map(lambda n: n / 4) | st.sampled_from([None, NAN, INF]),
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(OBSERVATION_STRATEGY, min_size=60, max_size=120))
def test_index_is_invariant_to_order_partitioning_duplication_and_weight_scale(
    spark, records
):
    countries = samples.countries(spark)
    observations_df = samples.observations(spark, records)
    index_rows = rows(scoring.build_index(observations_df, DEFAULT_CATALOG, countries))
    assert all(0 <= row[-1] <= 1 for row in index_rows)

    duplicated_df = samples.observations(spark, records[::-1] * 2).repartition(3)
    weights = dict.fromkeys(DEFAULT_CATALOG.buckets, 7.0)
    rebuilt_index = scoring.build_index(
        duplicated_df, DEFAULT_CATALOG, countries, weights=weights
    )
    assert rows(rebuilt_index) == index_rows


@pytest.fixture
def index(spark):
    scores = [
        ("D", "d", 0.1),
        ("B", "b2", 0.5 + 1e-12),
        ("B", "b1", 0.5),
        ("A", "a", 0.5),
    ]
    rows_2020 = [
        (code, name, 2020, score) for code, name, score in [*scores, ("C", "c", 0.9)]
    ]
    return make_df(
        spark, [*rows_2020, ("A", "a", 2021, 0.2)], schema.INDEX_SCHEMA
    ).repartition(3)


def names(df):
    return [row.country_name for row in df.collect()]


def test_top_and_bottom_k_sort_descending_and_break_ties_by_code_then_name(index):
    assert names(ranking.top_k(index, 2020, 3)) == ["c", "a", "b1"]
    assert names(ranking.bottom_k(index, 2020, 3)) == ["b1", "b2", "d"]
    ranked_df = ranking.top_and_bottom_k(index, 3).orderBy(
        "year", desc("side"), "place"
    )
    assert names(ranked_df) == ["c", "a", "b1", "b1", "b2", "d", "a", "a"]


def test_most_recent_top_k_falls_back_to_earlier_years(index):
    top_rows = ranking.most_recent_top_k(index, 2).collect()
    assert [(row.place, row.country_name, row.year) for row in top_rows] == [
        (1, "a", 2021),
        (2, "c", 2020),
    ]


@pytest.mark.parametrize(
    ("years", "expected"),
    [([2014, 2020, 2030], 2020), ([2010, 2030], 2030), ([], None)],
)
def test_default_year_prefers_index_years(spark, years, expected):
    index = make_df(spark, [(year,) for year in years], "year int")
    assert ranking.default_year(index) == expected
    assert [tuple(row) for row in ranking.year_options(index).collect()] == [
        (year, position, 1, year == expected) for position, year in enumerate(years, 1)
    ]


def test_clean_index_drops_invalid_rows(spark):
    records = [
        ("A", "2020.5", 0.5),
        (None, "2020", 0.5),
        ("B", "n/a", 0.5),
        ("C", "2020", NAN),
    ]
    index = make_df(
        spark, records, "country_iso3 string, year string, inequity_index double"
    )
    assert rows(clean_index(index)) == [("A", 2020, 0.5)]
