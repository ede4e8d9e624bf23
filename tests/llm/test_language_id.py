"""Test language identification against a reference implementation and on held-out documents."""

import math
import re
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from equipanel.llm import queries
from equipanel.llm.language_id import LanguageIdentifier
from equipanel.sources.tables import InputTables
from tests.comparison import assert_tables_equal, rows
from tests.llm.corpus import documents, prose

ALPHABETS = {"aa": "abcdefg", "bb": "cdefghi", "cc": "efghiäö"}
TRAINING = [
    (doc_id, prose(doc_id, 150, letters), language)
    for doc_id, (language, letters) in enumerate([*ALPHABETS.items()] * 3)
]


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    invalid_rows = [
        (100, None, "dd"),
        (101, "xyz", None),
        (None, "xyz", "ee"),
        (102, "123", "ff"),
    ]
    return LanguageIdentifier.fit(
        documents(spark, [*TRAINING, *TRAINING, *invalid_rows], "lang string")
    )


def predict_languages(spark, identifier, texts) -> list[tuple]:
    predictions = documents(spark, enumerate(texts)).select(
        "doc_id", identifier.predict("text")
    )
    return [tuple(prediction) for _, prediction in sorted(predictions.collect())]


def plain_prediction(text: str) -> tuple[str, float]:
    def extract_features(word: str, order: int) -> list[str]:
        ngrams = [f" {word} "[i : i + order] for i in range(len(word) + 3 - order)]
        return [gram for gram in ngrams if gram != " "] if order else [word]

    counts = defaultdict(Counter)
    for _, training_text, language in TRAINING:
        for word in training_text.split():
            for order in range(6):
                counts[language, order].update(extract_features(word, order))

    def score_word(word: str, language: str) -> float:
        for order in (0, 5, 4, 3, 2, 1):
            lang_counts, all_counts = counts[language, order], [
                counts[lang, order] for lang in ALPHABETS
            ]
            if seen := [
                gram
                for gram in extract_features(word, order)
                if any(c[gram] for c in all_counts)
            ]:
                return fmean(
                    math.log(lang_counts[gram] / lang_counts.total() or 1e-7)
                    for gram in seen
                )
        return math.log(1e-7)

    words = re.findall(r"[^\W\d]+", text.lower())
    mean_scores = {
        lang: fmean(score_word(word, lang) for word in words) for lang in ALPHABETS
    }
    best_lang = max(mean_scores, key=mean_scores.get)
    return best_lang, math.exp(mean_scores[best_lang]) / sum(
        map(math.exp, mean_scores.values())
    )


def test_scores_match_reference_for_known_and_unseen_words(spark, identifier):
    texts = [
        prose(50 + n, n + 1, letters)
        for letters in ALPHABETS.values()
        for n in range(6)
    ]
    texts += ["ABBAABBA, 12x", "zäz", "zzhizz q", "unrünun", prose(1, 9, "abcdefghiäö")]
    expected = [
        (lang, pytest.approx(score)) for lang, score in map(plain_prediction, texts)
    ]
    assert predict_languages(spark, identifier, texts) == expected


def test_texts_without_letters_are_undetermined_and_unknown_letters_tie(
    spark, identifier
):
    assert identifier.languages == list(ALPHABETS)
    texts = [None, "", " \n", "12 + 3 🙂", "\u0301", "™", "汉字"]
    assert predict_languages(spark, identifier, texts) == [("und", 0)] * 6 + [
        ("aa", 1 / 3)
    ]
    assert predict_languages(spark, identifier, []) == []


def test_long_text_is_not_truncated(spark, identifier):
    text = f"{prose(0, 100_000, ALPHABETS['aa'])} {prose(0, 200_000, ALPHABETS['cc'])}"
    assert predict_languages(spark, identifier, [text])[0][0] == "cc"


def test_fit_respects_max_entries_and_accepts_empty_input(spark):
    small_model = LanguageIdentifier.fit(
        documents(spark, TRAINING, "lang string"), max_entries=900
    )
    assert 0 < len(small_model.entry_gains) <= 900
    empty_model = LanguageIdentifier.fit(documents(spark, [], "lang string"))
    assert predict_languages(spark, empty_model, ["abc"]) == [("und", 0)]


def test_held_out_accuracy_without_label_leakage(spark, sample_tables, tmp_path):
    labelled_df = InputTables(spark, sample_tables).read("documents")
    predictions = queries.document_languages(spark, sample_tables)
    held_out = predictions.filter("held_out").join(labelled_df, "doc_id")
    [(count, accuracy)] = rows(
        held_out.selectExpr("count(*)", "avg(int(lang = lang_pred))")
    )
    assert count > 200 and accuracy > 0.98

    masked_label = "if(crc32(string(doc_id)) % 4 = 2, 'leaked', lang) AS lang"
    labelled_df.selectExpr("doc_id", "text", masked_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_tables_equal(queries.document_languages(spark, str(tmp_path)), predictions)
