"""Test the compression classifier's held-out accuracy, sampling and logistic regression."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from equipanel.llm import queries
from equipanel.llm.quality import QualityClassifier
from equipanel.llm.training import (
    SparseMatrix,
    fit_logistic,
    draw_labelled_sample,
    sigmoid,
)
from equipanel.sources.tables import InputTables
from tests.comparison import assert_tables_equal, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def junk(seed: int, n_words: int) -> str:
    """Generate deliberately corrupted, low-quality text."""
    return prose(seed, n_words).upper().replace(" ", "!! ")


def example(number: int) -> tuple:
    label = int(number % 4 > 0)
    return number, (prose if label else junk)(number, 40 + number % 400), label


@pytest.fixture(scope="module")
def classifier(spark) -> QualityClassifier:
    invalid_records = [
        (1_000, None, 1),
        (1_001, "", 1),
        (1_002, "one", None),
        (None, "one", 0),
    ]
    train_df = documents(
        spark, [*map(example, range(300)), example(0), *invalid_records], "quality int"
    )
    return QualityClassifier.fit(train_df, train_df)


def scores(spark, classifier, texts) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select(
        "doc_id", classifier.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_filters_unseen_texts_by_quality(spark, classifier):
    docs_df = documents(
        spark, 2 * [example(doc_id) for doc_id in range(300, 500)], "quality int"
    )
    assert_tables_equal(classifier.keep_good(docs_df), docs_df.filter("quality = 1"))


def test_scores_long_texts_in_full_and_handles_edge_cases(spark, classifier):
    texts = [
        junk(0, 2_000) + prose(0, 200_000),
        prose(0, 2_000) + junk(0, 200_000),
        *EDGE_CASE_TEXTS,
    ]
    mostly_good, mostly_junk, null, empty, *others = scores(spark, classifier, texts)
    assert mostly_good > 0.9 and mostly_junk < 0.1 and null == empty == 0
    assert all(0 <= score <= 1 for score in others)
    assert scores(spark, classifier, []) == []


@pytest.mark.parametrize(
    ("records", "expected"),
    [([], 0.5), ([example(0)], 0), ([example(1), example(2)], 1)],
)
def test_fit_with_no_labels_or_single_class(spark, records, expected):
    train_df = documents(spark, records, "quality int")
    actual = scores(
        spark, QualityClassifier.fit(train_df, train_df), [prose(9, 99), junk(9, 99)]
    )
    assert actual == pytest.approx([expected] * 2, abs=0.05)


def test_predicts_held_out_labels_without_leakage(spark, sample_tables, tmp_path):
    tables = InputTables(spark, sample_tables)
    scores_df = queries.quality_scores(spark, sample_tables)
    labels_df = tables.read("labels")
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    metrics_df = held_out_df.selectExpr(
        "avg(int(predicted = quality))", "avg(pow(score - quality, 2))"
    )
    accuracy, mean_squared_error = metrics_df.first()
    assert accuracy > 0.95 and mean_squared_error < 0.04

    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    labels_df.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    tables.read("documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_tables_equal(queries.quality_scores(spark, str(tmp_path)), scores_df)


def test_sample_size_is_bounded_and_weights_sum_to_class_counts(spark):
    docs_df = spark.range(10_000).selectExpr(
        "id AS doc_id", "'x' AS text", "id < 20 AS rare"
    )
    sample_df = draw_labelled_sample(docs_df, docs_df, [col("rare")], max_documents=100)
    class_totals_df = sample_df.groupBy(col("labels")[0]).agg(
        count("*"), F.sum("weight")
    )
    assert rows(class_totals_df) == [(False, 80, 9_980), (True, 20, 20)]


def test_logistic_regression_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(50_000, 2))
    labels = rng.random(50_000) < sigmoid(features @ [2.0, -1.0] + 0.5)
    fitted = fit_logistic(
        SparseMatrix.from_dense(features), labels, np.ones(50_000), ridge=1.0
    )
    assert np.append(*fitted) == pytest.approx([2, -1, 0.5], abs=0.05)
