"""Test spaced-seed matching against a brute-force search over all document-item alignments."""

import random
from itertools import combinations, groupby, product

import pytest

from equipanel.llm import queries
from equipanel.llm.decontamination import (
    OverlapRule,
    find_contamination,
    remove_contaminated,
)
from tests.comparison import normalize_rows, rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.samples import make_df

BENCHMARK_WORDS = [f"w{number}" for number in range(13)]


def benchmark(spark, records):
    return with_conflicting_columns(
        make_df(spark, records, "item_id long, text string")
    )


def replace_words_at(positions) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(BENCHMARK_WORDS)
    )


def brute_force_matches(texts, items) -> list[tuple]:
    matches = []
    for (doc_id, words), (item_id, item) in product(enumerate(texts), enumerate(items)):
        for offset in range(-len(item), len(words)):
            overlap = range(max(0, -offset), min(len(item), len(words) - offset))
            is_mismatch = {i: item[i] != words[i + offset] for i in overlap}
            windows = (overlap[i : i + 13] for i in range(len(overlap) - 12))
            covered = {
                i
                for window in windows
                if sum(map(is_mismatch.get, window)) <= 2
                for i in window
            }
            groups = groupby(overlap, covered.__contains__)
            for run in (list(group) for is_covered, group in groups if is_covered):
                span = (
                    run[0] + offset,
                    run[0],
                    len(run),
                    sum(map(is_mismatch.get, run)),
                )
                matches.append((doc_id, item_id, *span))
    return normalize_rows(matches)


def test_tolerates_two_substitutions_but_not_three(spark):
    patterns = [*combinations(range(13), 2), *combinations(range(13), 3)]
    df = documents(
        spark,
        enumerate(f"before {replace_words_at(pattern)} after" for pattern in patterns),
    )
    matches = find_contamination(df, benchmark(spark, [(7, replace_words_at([]))]))
    assert rows(matches) == normalize_rows(
        (doc_id, 7, 1, 0, 13, 2) for doc_id in range(78)
    )


def test_matches_brute_force_on_repetitive_texts(spark, no_broadcast):
    rng = random.Random(0)
    texts = [rng.choices("ab", k=length) for length in range(80)]
    items = [rng.choices("ab", k=length) for length in range(13, 30)]
    matches = find_contamination(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, enumerate(map(" ".join, items))),
    )
    assert rows(matches) == brute_force_matches(texts, items)


def test_handles_formatting_short_items_long_texts_and_edge_cases(spark):
    short_item = "What is the Straße called, in 2026?"
    chinese_item = "这是一个为了测试而编造的很长的问题"
    items = [
        (1, replace_words_at([])),
        (1, replace_words_at([])),
        (None, short_item),
        (3, chinese_item),
        (4, "one"),
        (5, None),
    ]
    contaminated = [
        (
            1,
            f"{prose(0, 200_000)} “{replace_words_at([]).upper().replace(' ', ' —\n')}”",
        ),
        (None, "what is the STRASSE called in ２０２６"),
        (3, f"前言：{chinese_item.replace('测', '考')}。"),
    ]
    halves = [" ".join(BENCHMARK_WORDS[:7]), " ".join(BENCHMARK_WORDS[7:])]
    clean = list(
        enumerate([*EDGE_CASE_TEXTS, *halves, short_item.replace("is", "was")], 1)
    )
    df = documents(spark, 2 * (contaminated + clean))

    matches = find_contamination(df, benchmark(spark, items))
    expected = [(1, 1, 200_000), (None, None, 0), (3, 3, 2)]
    assert rows(matches, "doc_id", "item_id", "doc_start") == normalize_rows(expected)
    clean_df = remove_contaminated(df, benchmark(spark, items))
    assert clean_df.dtypes == df.dtypes
    assert rows(clean_df, "doc_id", "text") == normalize_rows(2 * clean)


def test_reports_one_match_per_occurrence_in_long_text(spark):
    df = documents(spark, [(1, " ".join(BENCHMARK_WORDS * 40_000))])
    matches = find_contamination(df, benchmark(spark, [(7, replace_words_at([]))]))
    assert rows(matches.selectExpr("count(*)", "max(doc_start)")) == [
        (40_000, 13 * 39_999)
    ]


def test_handles_empty_inputs(spark):
    records = [(1, replace_words_at([]))]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, records)).collect()
        == []
    )
    assert (
        remove_contaminated(documents(spark, records), benchmark(spark, [])).count()
        == 1
    )


def test_rejects_masks_that_could_miss_a_match():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))
    with pytest.raises(ValueError, match="short enough"):
        OverlapRule(min_item_words=5)


def test_finds_all_verbatim_items_in_sample_documents(spark, sample_tables):
    sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    verbatim = {tuple(row.values()) for row in run_sql(sql, sample_tables).to_pylist()}
    matches = set(
        rows(queries.benchmark_leaks(spark, sample_tables), "doc_id", "item_id")
    )
    assert verbatim and verbatim <= matches
    assert len(matches) < 1.2 * len(verbatim)
