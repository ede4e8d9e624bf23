"""Test line deduplication against hand-written cases, a sequential reference and SQL."""

import random

import pytest

from equipanel.llm import queries
from equipanel.llm.line_dedup import dedup_lines, remove_repeated_lines
from tests.comparison import assert_tables_equal, normalize_rows, rows, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def reference_line_dedup(records, window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(records):
        lines, duplicate_indices = (text or "").split("\n"), set()
        non_blank_indices = [
            i for i, line in enumerate(lines) if line.strip(" \t\r\f\v")
        ]
        for indices in zip(*(non_blank_indices[offset:] for offset in range(window))):
            window_lines = tuple(lines[i].strip(" \t\r\f\v") for i in indices)
            if window_lines in seen:
                duplicate_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window_lines)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
        results.append((doc_id, None if text is None else deduped_text))
    return normalize_rows(results)


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    records = [
        (2, "new\na\n\n b\r\nc\nd\nown\nb\nc\nd\n"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nx\nc\nd"),
        (4, "p\nq\nr\np\nq\nr"),
    ]
    result = {
        row[0]: row[1:] for row in dedup_lines(documents(spark, records)).collect()
    }
    assert result == {
        1: ("a\nb\nc\nd", []),
        2: ("new\nown\n", [(1, 6), (7, 10)]),
        3: ("a\nb\nx\nc\nd", []),
        4: ("p\nq\nr", [(3, 6)]),
    }


@pytest.mark.parametrize("window", [1, 3])
def test_matches_reference_on_edge_case_long_and_duplicated_texts(
    spark, no_broadcast, window
):
    rng = random.Random(0)
    lines = ["", " ", "a ", *"abcdefghijklmnop"]
    texts = ["\n".join(rng.choices(lines, k=i % 30)) for i in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        *["x\ny\nz"] * 3_000,
        "\n".join(map(str, [*range(50_000)] * 2)),
    ]
    records = list(enumerate(texts))
    result = dedup_lines(documents(spark, records), window)
    assert rows(result, "doc_id", "text") == reference_line_dedup(records, window)


def test_drops_only_emptied_documents_and_preserves_schema(spark):
    text = "a\nb\nc"
    unchanged = [
        (None, text),
        (None, text),
        (3, None),
        (4, ""),
        (5, "a\nb"),
        (6, "a\nb"),
    ]
    df = documents(spark, [*unchanged, (1, f"{text}\n \n"), (2, f"{text}\nd")])
    result = remove_repeated_lines(df)
    assert result.dtypes == df.dtypes
    assert rows(result, "doc_id", "text") == normalize_rows([*unchanged, (2, "d")])
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_matches_sql_on_sample_documents(spark, sample_tables):
    expected = run_sql(queries.DEDUPLICATED_LINES_SQL, sample_tables)
    assert_tables_equal(queries.deduplicated_lines(spark, sample_tables), expected)
