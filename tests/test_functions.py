"""Test the column functions for parsing, rounding and text normalization."""

import re
import unicodedata

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from equipanel.functions import numbers, text
from tests.samples import INF, NAN, make_df


def evaluate_column_function(spark, function, values, data_type="string"):
    input_df = make_df(spark, enumerate(values), f"n int, x {data_type}")
    return [
        row[1] for row in sorted(input_df.select("n", function(col("x"))).collect())
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numbers_and_years_parse_without_raising(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        " 5 ": 5,
        "\t+.5\r\n": 0.5,
        "5.": 5,
        "1e1": 10,
        "inf": INF,
        " -Infinity": -INF,
    }
    invalid = [
        "..",
        "<5",
        "1,200",
        "1d",
        "1f",
        "NaN",
        "",
        " ",
        "1_0",
        "0x1p3",
        "٣",
        "5\0",
        None,
    ]
    assert evaluate_column_function(spark, numbers.to_number, valid) == list(
        valid.values()
    )
    assert evaluate_column_function(spark, numbers.to_number, invalid) == [None] * len(
        invalid
    )

    years = {"2015": 2015, "2015.5": 2015, "-0.9": 0, "2147483647.9": 2**31 - 1}
    years |= dict.fromkeys(["2019/20", "inf", "2147483648", "1e999"])
    assert evaluate_column_function(spark, numbers.to_year, years) == list(
        years.values()
    )


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("019.eE+- ,d\n", max_size=6), min_size=100, max_size=200))
def test_to_number_matches_python_float(spark, cells):
    def parse_float(cell):
        try:
            return float(cell)
        except ValueError:
            return None

    assert evaluate_column_function(spark, numbers.to_number, cells) == [
        parse_float(cell) for cell in cells
    ]


def test_to_number_rejects_long_input_in_linear_time(spark):
    assert evaluate_column_function(
        spark, numbers.to_number, ["1" * 1_000_000 + "x"]
    ) == [None]


def test_infinities_count_as_values_but_not_as_finite(spark):
    values = [1.5, INF, -INF, NAN, None]
    assert evaluate_column_function(spark, numbers.has_value, values, "double") == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert evaluate_column_function(
        spark, numbers.finite_or_null, values, "double"
    ) == [1.5, *[None] * 4]
    assert evaluate_column_function(spark, numbers.nan_to_null, values, "double") == [
        1.5,
        INF,
        -INF,
        None,
        None,
    ]


def test_parity_is_symmetric_and_not_clamped(spark):
    scores = evaluate_column_function(
        spark, numbers.parity_goodness, [0.75, 1.0, 1.25, 2.5], "double"
    )
    assert scores == [0.75, 1.0, 0.75, -0.5]


def test_round_half_even_matches_numpy_on_ties(spark):
    ties = [float(f"0.{thousandths:03d}5") for thousandths in range(1000)] + [
        INF,
        -12.0625,
    ]
    assert evaluate_column_function(
        spark, numbers.round_half_even, ties, "double"
    ) == list(np.round(ties, 3))


def test_round_score_ignores_floating_point_noise(spark):
    scores = [0.4375 - 1e-16, 0.4375, 0.4375 + 1e-16, 0.4375 - 1e-11]
    assert evaluate_column_function(spark, numbers.round_score, scores, "double") == [
        0.438,
        0.438,
        0.438,
        0.437,
    ]


def test_array_median(spark):
    arrays = [[3.0], [4.0, 1.0], [9.0, 1.0, 2.0], []]
    assert evaluate_column_function(
        spark, numbers.array_median, arrays, "array<double>"
    ) == [3, 2.5, 2, None]


def test_normalization_ignores_case_accents_spaces_and_punctuation(spark):
    spellings = ["Côte d'Ivoire", "CO\u0302TE D’IVOIRE", " cote-divoire\xa0"]
    assert set(evaluate_column_function(spark, text.fold, spellings)) == {"cotedivoire"}
    assert evaluate_column_function(spark, text.fold, ["", "--", None]) == [None] * 3
    expected_unaccented = ["cote d'ivoire", "cote d’ivoire", " cote-divoire\xa0"]
    assert (
        evaluate_column_function(spark, text.unaccented, spellings)
        == expected_unaccented
    )


def test_normalization_preserves_non_latin_scripts(spark):
    names = ["Ελλάς", "Россия", "한국", "中国 2", "İstanbul", "Straße"]
    expected = [
        re.sub(r"[\W_]", "", unicodedata.normalize("NFD", name).lower())
        for name in names
    ]
    assert evaluate_column_function(spark, text.fold, names) == expected
