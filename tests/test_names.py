"""Test fuzzy matching of free-text country names that are missing from the alias table."""

import random

from equipanel import schema
from equipanel.analytics.free_names import match_free_text_names
from equipanel.queries import names as queries
from equipanel.sources.iso_countries import build_iso_country_tables
from equipanel.sources.tables import InputTables
from tests.comparison import normalize_rows, rows
from tests.labelled_names import COUNTRY_NAMES, OTHER_AREAS
from tests.samples import make_df


def match(spark, names, aliases, countries):
    names_df = make_df(spark, [(name,) for name in names], "name string")
    return match_free_text_names(names_df, "name", aliases, countries)


def test_real_names_match_by_strictest_applicable_method(spark):
    countries, aliases = build_iso_country_tables(spark)
    expected = [
        ("NORWAY", "NOR", "alias"),
        ("Korea (Republic of)", "KOR", "same_words"),
        ("Dem. Rep. of the Congo", "COD", "same_words"),
        ("Tobago and Trinidad", "TTO", "same_words"),
        ("The Hashemite Kingdom of Jordan", "JOR", "short_form"),
        ("Republic of Guinea", "GIN", "short_form"),
        ("Republic of Equatorial Guinea", "GNQ", "short_form"),
        ("Denmark (excluding Greenland)", "DNK", "first_clause"),
        ("Republic of Mozambiqe", "MOZ", "misspelt"),
        ("Korea", None, "short_form"),
        ("Irak", None, "misspelt"),
        ("Cuba.", "CUB", "alias"),
        ("Kuba", None, "misspelt"),
        ("DRC", "COD", "initials"),
        ("Trin. & Tob.", "TTO", "abbreviated"),
        ("Lebanese Republic", "LBN", "adjective"),
        ("Australia and New Zealand", None, None),
        ("Sub-Saharan Africa (excluding South Africa)", None, None),
        ("Republic of", None, None),
        ("", None, None),
    ]
    result = match(spark, [None, *(row[0] for row in expected)], aliases, countries)
    assert rows(result, "country_name", "country_iso3", "method") == normalize_rows(
        expected
    )
    assert rows(result.filter("status = 'ambiguous'"), "country_name") == [
        ("Irak",),
        ("Korea",),
    ]
    doubtful_df = result.filter("status = 'doubtful'")
    assert rows(doubtful_df, "country_name", "suggested_iso3") == [("Kuba", "CUB")]


def test_labelled_names_match_with_full_precision_and_high_recall(spark):
    countries, aliases = build_iso_country_tables(spark)
    expected_codes = {
        name: code for code, names in COUNTRY_NAMES.items() for name in names
    }
    result = match(spark, [*expected_codes, *OTHER_AREAS], aliases, countries)
    matched = dict(
        rows(result.filter("status = 'matched'"), "country_name", "country_iso3")
    )
    assert matched.items() - expected_codes.items() == set()
    assert len(matched) >= 0.9 * len(expected_codes), (
        expected_codes.keys() - matched.keys()
    )


def test_held_out_aliases_match_using_only_short_names(spark, sample_tables):
    tables = InputTables(spark, sample_tables)
    short_names = dict(tables.countries.select("country_iso3", "name_short").collect())
    held_out = {
        alias: code
        for alias, code in tables.aliases.collect()
        if short_names[code] in alias and short_names[code] != alias
    }
    result = match(
        spark, held_out, make_df(spark, [], schema.ALIASES_SCHEMA), tables.countries
    )
    matched = dict(result.select("country_name", "country_iso3").dropna().collect())
    assert len(held_out) > 50
    assert matched.items() <= held_out.items()
    assert len(matched) >= 0.9 * len(held_out)


def test_only_aggregates_are_unmatched_in_portal_sheet(spark, sample_tables):
    tables = InputTables(spark, sample_tables)
    result = queries.match_free_form_names(spark, sample_tables)
    named_rows_df = tables.read("raw_portal_wide").filter("geo_area_name IS NOT NULL")
    assert result.selectExpr("sum(n_rows)").first()[0] == named_rows_df.count()
    country_observations_df = tables.observations.join(tables.countries, "country_iso3")
    assert (
        result.filter("status = 'unmatched'")
        .join(country_observations_df, "country_name")
        .isEmpty()
    )
