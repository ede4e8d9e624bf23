"""Tests for report queries on small synthetic datasets with hand-calculated expected values."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from equipanel import schema
from equipanel.analytics import reporting
from equipanel.catalog import DEFAULT_CATALOG
from equipanel.cli import discover_queries
from tests import samples
from tests.comparison import normalize_rows, rows
from tests.samples import INF, NAN, make_observation, make_revision
from tests.samples import PRESCHOOL as P
from tests.samples import READING as R
from tests.samples import TEACHERS as T

COUNTRIES = [
    ("A", "Aland", "R1", "s1", "low", 100),
    ("B", "Bland", "R1", None, "low", 300),
    ("C", "Cland", None, None, None, 0),
    ("D", "Dland", "R2", "s2", "high", None),
]
WEIGHTING_SCHEMES = [
    ("early", "EarlyChildhood", 1.0),
    ("early", "Learning", 0.0),
    ("early", "Teachers", 0.0),
    ("partial", "Teachers", 1.0),
    ("partial", "Learning", None),
]


def make_observations(code, year, values: dict, *breakdown, name="n") -> list[tuple]:
    return [
        make_observation(code, name, year, indicator, value, *breakdown)
        for indicator, value in values.items()
    ]


def make_time_series(code, indicator, values_by_year: dict) -> list[tuple]:
    return [
        make_observation(code, "n", year, indicator, value)
        for year, value in values_by_year.items()
    ]


# The year 2000 rows set each indicator's min-max bounds to 0 and 100, so score = value / 100.
MIN_MAX_OBSERVATIONS = make_observations(
    "A", 2000, {P: 0, R: 0, T: 0}
) + make_observations("B", 2000, {P: 100, R: 100, T: 100})
# The index is 0.3 for A in 2018; 0.6, 0.6 and 0.2 in 2020; and 0.2 for B and 0.8 for C in 2021.
PANEL = [
    *MIN_MAX_OBSERVATIONS,
    *make_observations("A", 2018, {P: 20, R: 40}),
    *make_observations("A", 2020, {P: 40, R: 60, T: 80}),
    *make_observations("B", 2020, {P: 50, R: 70}),
    *make_observations("C", 2020, {P: 10, T: 30}),
    *make_observations("A", 2021, {P: 50}),
    *make_observations("B", 2021, {R: 10, T: 30}),
    *make_observations("C", 2021, {P: 90, T: 70}),
]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and checks the filtered result."""

    def assert_query_result(
        name, expected, where="true", observations=PANEL, revisions=(), sheets=None
    ):
        tables = {
            "observations": (observations, schema.OBSERVATIONS_SCHEMA),
            "revisions": (revisions, schema.REVISIONS_SCHEMA),
            "countries": (COUNTRIES, schema.COUNTRIES_SCHEMA),
            "indicator_catalog": (
                DEFAULT_CATALOG.only([P, R, T]),
                schema.CATALOG_SCHEMA,
            ),
            "bucket_weights": (WEIGHTING_SCHEMES, schema.BUCKET_WEIGHTS_SCHEMA),
        }
        for table, (records, table_schema) in (tables | (sheets or {})).items():
            pq.write_table(
                samples.make_arrow_table(records, table_schema),
                tmp_path / f"{table}.parquet",
            )
        actual = (
            discover_queries()[name](spark, str(tmp_path))
            .filter(where)
            .toArrow()
            .to_pylist()
        )
        assert normalize_rows(row.values() for row in actual) == normalize_rows(
            expected
        )

    return assert_query_result


def get_release_timestamp(release: int):
    return samples.make_arrow_table(
        [make_revision(0, release, *[None] * 5)], schema.VERSION_SCHEMA
    )[1][0].as_py()


def test_league_table_ranks_ties_equally_and_has_null_change_after_gap_year(check):
    expected = [
        ("A", 2018, "R1", 0.3, 1, 1, None),
        ("A", 2020, "R1", 0.6, 1, 1, None),
        ("B", 2020, "R1", 0.6, 1, 1, None),
        ("C", 2020, None, 0.2, 3, None, None),
        ("B", 2021, "R1", 0.2, 2, 1, -1),
        ("C", 2021, None, 0.8, 1, None, 2),
    ]
    check("index_league_table", expected)


def test_change_split_compares_with_previous_available_year(check):
    expected = [
        ("A", 2020, 2018, 2, 0.3, 0.2, 0.1),
        ("B", 2021, 2020, 1, -0.4, -0.6, 0.2),
        ("C", 2021, 2020, 2, 0.6, 0.6, 0),
    ]
    check("index_change_split", expected)


def test_rollup_distinguishes_null_groups_by_level(check):
    expected = [
        (2020, "world", None, None, 3, 1.4 / 3, 400, 0.6),
        (2020, "region", "R1", None, 2, 0.6, 400, 0.6),
        (2020, "region", None, None, 1, 0.2, 0, None),
        (2020, "subregion", "R1", "s1", 1, 0.6, 100, 0.6),
        (2020, "subregion", "R1", None, 1, 0.6, 300, 0.6),
        (2020, "subregion", None, None, 1, 0.2, 0, None),
    ]
    check("regional_rollup", expected, "year = 2020")


def test_inequality_with_one_two_and_three_countries(check):
    expected = [
        (2018, 1, 0.3, 0.3, 0.3, 0, None),
        (2020, 3, 0.28, 0.6, 0.6, 1.6 / 8.4, 1),
        (2021, 2, 0.26, 0.5, 0.74, 0.3, 1),
    ]
    check("index_inequality", expected)


def test_weight_schemes_handle_zero_sum_and_missing_weights(check):
    expected = [
        ("early", "B", "n", 2021, None),
        ("early", "C", "n", 2021, 0.9),
        ("partial", "B", "n", 2021, 0.25),
        ("partial", "C", "n", 2021, 0.75),
    ]
    check("index_weight_schemes", expected, "year = 2021")


def test_rank_sensitivity_skips_schemes_without_a_score(check):
    expected = [("B", "n", 2020, 2, 1, 2, 1.5), ("B", "n", 2021, 1, 2, 2, 2)]
    check("rank_sensitivity", expected, "country_iso3 = 'B'")


def test_leave_one_bucket_out_drops_rows_and_breaks_tie(check):
    expected = [
        ("EarlyChildhood", 2018, 0, 1, None, None),
        ("Learning", 2018, 0, 1, None, None),
        ("Teachers", 2018, 1, 0, 0, 0),
        ("EarlyChildhood", 2020, 1, 2, 0.1, 0),
        ("Learning", 2020, 2, 1, 0, 0),
        ("Teachers", 2020, 2, 1, 0.05, 0.5),
    ]
    check("leave_one_bucket_out", expected, "year < 2021")


def test_bucket_scores_are_forward_filled_for_three_years(check):
    expected = [
        ("A", 2018, 2, 0, 0.3),
        ("A", 2019, 2, 2, 0.3),
        ("A", 2020, 3, 0, 0.6),
        ("A", 2021, 3, 2, 1.9 / 3),
        ("A", 2022, 3, 3, 1.9 / 3),
        ("A", 2023, 3, 3, 1.9 / 3),
    ]
    check("index_carried_forward", expected, "country_iso3 = 'A'")


def test_bucket_minimum_tradeoff(check):
    expected = [(2021, 1, 3, 0.75, 0.5), (2021, 2, 2, 0.5, 0.5), (2021, 3, 0, 0, None)]
    check("bucket_minimum_tradeoff", expected, "year = 2021 AND min_buckets < 4")


def test_robust_bounds_are_the_2nd_and_78th_of_80_values(check):
    records = [
        make_observation("D", "n", 2000, P, value)
        for value in range(2, 80)
        if value != 40
    ]
    for code, value in {"A": -1_000, "B": 1_000, "C": 40}.items():
        records += make_observations(code, 2020, {P: value, R: 5})
    expected = [("A", 2020, 2, 0), ("B", 2020, 2, 0.5), ("C", 2020, 2, 0.25)]
    check("index_robust_bounds", expected, observations=records)


def test_each_vintage_is_normalized_independently(check):
    revisions = [
        make_revision(1, 0, "A", "n", 2000, P, 0),
        make_revision(2, 0, "A", "n", 2000, P, 20),
        make_revision(3, 0, "A", "n", 2020, P, 10),
        make_revision(4, 5, "A", "n", 2020, R, 7),
    ]
    expected = [
        (get_release_timestamp(0), "A", "n", 2020, 1.9 / 3),
        (get_release_timestamp(5), "A", "n", 2020, 1.3 / 3),
    ]
    check("index_vintages", expected, "year = 2020", revisions=revisions)


def test_exclusions_and_spelling_splits(check):
    records = [
        *PANEL,
        *make_observations("D", 2020, {P: 1}, name="b"),
        *make_observations("D", 2020, {R: 1}, name="a"),
    ]
    expected = [
        ("D", 2020, 2, "split_names"),
        ("A", 2021, 1, "one_bucket"),
        ("D", 2021, 0, "no_data"),
    ]
    check("index_exclusions", expected, "year IN (2020, 2021)", records)
    check("spelling_splits", [("D", 2020, 2, 2, "a", 1, 0)], observations=records)


def test_weakest_buckets_picks_first_bucket_on_tie(check):
    expected = [
        ("A", 2020, "low", "EarlyChildhood", 0.4, 0.45, 0.05),
        ("B", 2021, "low", "Learning", 0.1, 0.1, 0),
        ("C", 2021, None, "EarlyChildhood", 0.9, 0.9, 0),
    ]
    check("weakest_buckets", expected)


def test_range_setters_reports_extremes_and_next_closest_values(check):
    expected = [(P, "low", "A", 0, 10), (P, "high", "B", 100, 90)]
    check("range_setters", expected, f"indicator_id = '{P}'")


def test_evidence_uses_same_observation_weights_as_index(check):
    imputed = (*make_observation("A", "n", 2020, P, 2)[:-2], True, "E")
    records = [imputed, *make_observations("A", 2020, {P: 1, R: 1})]
    check(
        "index_evidence",
        [("A", "n", 2020, 2, 3, 0.25, 0.25, 0.5)],
        observations=records,
    )


def test_group_gaps_and_parity_use_only_shared_indicators(check):
    records = MIN_MAX_OBSERVATIONS + make_observations(
        "A", 2020, {P: 60, R: 20, T: 99}, "sex", "female"
    )
    records += make_observations("A", 2020, {P: 20, R: 0}, "sex", "male")
    check(
        "index_group_gaps", [("A", 2020, "sex", 2, 0.4, 0.1, 0.3)], observations=records
    )
    expected = [
        ("A", P, 2020, "sex", 60, 20, 3, -1),
        ("A", R, 2020, "sex", 20, 0, None, None),
    ]
    check("breakdown_parity", expected, observations=records)


def test_districts_are_averaged_before_computing_percentiles(check):
    values = [("x", 5), ("x", 15), ("y", 20), ("z", 70), ("w", INF), (None, 99)]
    records = [
        make_observation("A", "n", 2020, P, value, "district", district)
        for district, value in values
    ]
    check("district_disparities", [("A", P, 2020, 3, 12, 20, 60)], observations=records)


def test_outliers_require_five_years_and_nonzero_mad(check):
    records = [
        *make_time_series("A", P, dict(enumerate([10, 11, 12, 13, 112], 2015))),
        *make_time_series("B", P, dict(enumerate([10, 10, 10, 10, 112], 2015))),
        *make_time_series("C", P, dict(enumerate([10, 11, 12, 112], 2015))),
    ]
    check("series_outliers", [("A", P, 2019, 112, 12, 67.45)], observations=records)


def test_regional_aggregates_are_compared_with_pupil_weighted_mean(check):
    values = {"R1": 50, "R2": 7, "A": 20, "B": 40, "D": 9}
    records = [
        make_observation(code, "n", 2020, P, value) for code, value in values.items()
    ]
    expected = [("R1", P, 2020, 50, 2, 35, 15), ("R2", P, 2020, 7, 0, None, None)]
    check("check_regional_aggregates", expected, observations=records)


SERIES_WITH_GAPS = make_time_series(
    "A", P, {2009: 1, 2015: 10, 2018: 30, 2019: 50, 2020: INF, 2021: NAN}
)
SERIES_WITH_GAPS += make_time_series("A", P, {2018: 50})


def test_series_with_gaps_duplicates_and_non_finite_values(check):
    filled = [(2015, 10, False), (2016, 20, True), (2017, 30, True), (2018, 40, False)]
    check(
        "interpolate_gaps",
        [("A", P, *row) for row in filled],
        "year < 2019",
        SERIES_WITH_GAPS,
    )
    check(
        "latest_indicator_values",
        [("A", P, 2019, 50, 2018, 40)],
        observations=SERIES_WITH_GAPS,
    )
    check("project_trends", [("A", P, 3, 10, 160)], observations=SERIES_WITH_GAPS)
    check(
        "indicator_panel",
        [("A", 2018, "Aland", None, 40, *[None] * 4)],
        "year = 2018",
        SERIES_WITH_GAPS,
    )


def test_completeness_counts_infinities_but_not_nan(check):
    expected = [
        ("A", P, 4, 2015, 2020, 5),
        *(("A", indicator, 0, None, None, 15) for indicator in (R, T)),
    ]
    check("series_gaps", expected, "country_iso3 = 'A'", SERIES_WITH_GAPS)
    expected = [(P, 2020, 1, 0.25, 100, 0.25), (P, 2021, 0, 0, 0, 0)]
    predicate = f"indicator_id = '{P}' AND year IN (2020, 2021)"
    check("coverage_by_indicator", expected, predicate, SERIES_WITH_GAPS)


def test_completeness_over_more_than_64_years(spark):
    observations_df = samples.make_df(
        spark,
        make_time_series("AAA", P, {1960: 1, 2024: 1}),
        schema.OBSERVATIONS_SCHEMA,
    )
    report_args = (
        observations_df,
        DEFAULT_CATALOG.only([P]),
        samples.countries(spark, ["AAA"]),
        (1960, 2024),
    )
    assert rows(reporting.series_gaps(*report_args)) == [("AAA", P, 2, 1960, 2024, 63)]
    covered_df = reporting.coverage_by_indicator(*report_args).filter("n_countries = 1")
    assert rows(covered_df, "year") == [(1960,), (2024,)]


def test_correlations_require_overlapping_years_and_nonzero_variance(check):
    records = make_time_series("A", P, {2015: 1, 2016: 2, 2017: 3, 2018: 9})
    records += make_time_series("A", R, {2015: 1, 2016: 3, 2017: 2}) + make_time_series(
        "A", T, {2018: 4, 2019: 5}
    )
    check(
        "indicator_correlations",
        [(R, P, 3, 0.5), (P, T, 1, None)],
        observations=records,
    )


def test_crisis_recovery_classifies_each_outcome(check):
    records = [
        *MIN_MAX_OBSERVATIONS,
        *make_time_series(
            "A",
            P,
            {2015: 99, 2017: 50, 2020: 45, 2021: 30, 2022: 49, 2023: 50, 2024: 1},
        ),
        *make_time_series("A", R, {2019: 50, 2021: 60, 2022: 70}),
        *make_time_series("A", T, {2019: 50, 2020: 40, 2022: NAN}),
        *make_time_series("B", P, {2019: 50, 2020: 40, 2024: 45}),
        *make_time_series("B", R, {2014: 50, 2020: 40}),
        *make_time_series("B", T, {2019: 50, 2022: 40}),
    ]
    expected = [
        ("A", P, 2017, 0.5, 0.2, "recovered", 2023),
        ("A", R, 2019, 0.5, -0.1, "no_loss", None),
        ("A", T, 2019, 0.5, 0.1, "unknown", None),
        ("B", P, 2019, 0.5, 0.1, "not_recovered", None),
    ]
    check("crisis_recovery", expected, observations=records)


def test_dropped_areas_and_conflicting_duplicates(check):
    dirty_rows = [(" a", "y", 1), (" a", "x", NAN), (None, None, 1)]
    dirty_rows += [("A", "n", value) for value in (1, 1, 4, INF)]
    records = [
        make_observation(code, name, 2020, P, value) for code, name, value in dirty_rows
    ]
    expected = [(" a", "x", 2, 1, "A"), (None, None, 1, 1, None)]
    check("dropped_areas", expected, observations=records)
    expected = [(P, "A", 2020, None, None, 3, 2, 1, 4, 2)]
    check("conflicting_duplicates", expected, observations=records)


def test_revision_reports_handle_corrections_duplicates_updates_and_withdrawals(check):
    events = [
        (1, 0, 9),
        (2, 0, 5),
        (2, 0, 5),
        (3, 1, 5),
        (4, 2, 8),
        (5, 3, NAN),
        (6, 4, None),
    ]
    revisions = [
        make_revision(n, release, "A", "n", 2020, P, value)
        for n, release, value in events
    ]
    versions = [
        (1, 5, get_release_timestamp(0), get_release_timestamp(2)),
        (2, 8, get_release_timestamp(2), get_release_timestamp(3)),
        (3, None, get_release_timestamp(3), None),
    ]
    expected = [(P, "A", 2020, None, None, *version) for version in versions]
    check("revision_history", expected, revisions=revisions)
    expected = [
        (P, get_release_timestamp(0), 1, 0, 0, 0, None),
        (P, get_release_timestamp(1), 0, 0, 0, 1, None),
        (P, get_release_timestamp(2), 0, 0, 1, 0, 3),
        (P, get_release_timestamp(3), 0, 1, 0, 0, None),
        (P, get_release_timestamp(4), 0, 0, 0, 0, None),
    ]
    check("release_diff", expected, revisions=revisions)


def test_portal_sheet_breakdown_labels_and_unparsed_cells(spark, sample_tables, check):
    def make_sheet(name: str, *records: dict) -> tuple[list, StructType]:
        sheet_schema = spark.read.parquet(f"{sample_tables}/{name}.parquet").schema
        return [
            [record.get(column) for column in sheet_schema.names] for record in records
        ], sheet_schema

    base_row = {"indicator_id": P, "geo_area_name": "Aland", "units": "%"}
    disaggregated_row = base_row | {
        "sex": " Female",
        "locality": "ALLAREA",
        "wealth": "POOREST",
    }
    portal_rows = [
        disaggregated_row | {"y2020": "88,5"},
        base_row | {"y2020": " +1e1 ", "y2021": "100,25"},
    ]
    sheets = {
        name: make_sheet(name)
        for name in ("raw_bank_wide", "raw_plain_wide", "raw_long")
    }
    sheets["raw_portal_wide"] = make_sheet("raw_portal_wide", *portal_rows)
    sheets["country_aliases"] = ([("Aland", "A")], schema.ALIASES_SCHEMA)

    expected = [
        (
            "A",
            "Aland",
            2020,
            P,
            None,
            "%",
            "UNESCO",
            "sex|wealth",
            "female|poorest",
            False,
            None,
        ),
        ("A", "Aland", 2020, P, 10, "%", "UNESCO", None, None, False, None),
    ]
    check("tidy_portal_breakdowns", expected, "year = 2020", sheets=sheets)
    check("unparsed_cells", [("raw_portal_wide", P, "9,9", 2, "100,25")], sheets=sheets)
