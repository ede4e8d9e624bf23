"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its known character n-grams, at the
highest order that has any. A word or n-gram missing from a language gets a fixed, very low
frequency there. A text is assigned the language with the highest mean score over all its words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, struct

from equipanel.llm.batches import (
    expand_ranges,
    map_texts,
    iter_text_chunks,
    to_utf8_bytes,
)
from equipanel.llm.training import draw_labelled_sample
from equipanel.llm.words import Words
from equipanel.operators.joins import lookup_join
from equipanel.session import checkpoint_df

UNDETERMINED = "und"

_WHOLE_WORD_ORDER = 0
_UNSEEN_FREQUENCY = 1e-7


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language identification model with sparse per-language word and n-gram scores.

    `features` holds sorted feature hashes. The entries for feature `i` span `offsets[i]` to
    `offsets[i + 1]` (CSR layout). Each entry has a language index and a gain: the feature's log
    frequency in that language relative to the frequency assigned to unseen features.
    """

    languages: list[str]
    longest_ngram: int
    features: np.ndarray
    offsets: np.ndarray
    entry_languages: np.ndarray
    entry_gains: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        label_col: str = "lang",
        max_documents: int = 10_000,
        longest_ngram: int = 5,
        max_entries: int = 4_000_000,
    ) -> "LanguageIdentifier":
        """Fit word and n-gram frequencies on a sample of at most `max_documents` labelled texts.

        The model has at most `max_entries` entries. Each (language, n-gram order) pair gets an
        equal budget and keeps only the features frequent enough to be guaranteed to fit in it.
        """
        sample = draw_labelled_sample(
            documents, documents, [col(label_col).cast("string")], max_documents
        )
        counts = checkpoint_df(_count_features(sample, longest_ngram))
        totals = checkpoint_df(
            counts.groupBy("language", "order").agg(F.sum("n").alias("total"))
        )
        min_frequency = max(totals.count() / max_entries, _UNSEEN_FREQUENCY)
        frequency = col("n") / col("total")
        entries = (
            lookup_join(counts, totals, ["language", "order"])
            .filter(frequency >= min_frequency)
            .select(
                "feature", "language", log(frequency / _UNSEEN_FREQUENCY).alias("gain")
            )
            .toArrow()
            .sort_by("feature")
        )
        languages = pc.unique(entries["language"]).sort()
        features, entry_starts = np.unique(
            entries["feature"].to_numpy(), return_index=True
        )
        return cls(
            languages.to_pylist(),
            longest_ngram,
            features,
            np.append(entry_starts, entries.num_rows),
            pc.index_in(entries["language"], languages).to_numpy(),
            entries["gain"].to_numpy().astype(np.float32),
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the predicted `language` of the whole text and a `score` in [0, 1].

        The score is the softmax probability of that language over the mean per-word log
        likelihoods, so it is low for mixed-language text. Ties are broken alphabetically. Null
        texts and texts without letters get `und` with score 0, as do all texts if the model is empty.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
        return map_texts(
            text, lambda: self._predict_chunk, "language string, score double"
        )

    def _predict_chunk(self, texts: list[bytes]) -> pa.Array:
        words = Words(texts, letters_only=True)
        distinct_indices, inverse = words.distinct()
        gains_by_language = self._score_words(words, distinct_indices)
        gain_sums = [
            np.bincount(words.owners, gains[inverse], len(texts))
            for gains in gains_by_language
        ]
        mean_gains = np.array(gain_sums) / np.maximum(words.counts, 1)
        scores = 1 / np.exp(mean_gains - mean_gains.max(axis=0)).sum(axis=0)

        has_letters = [
            any(map(str.isalpha, text.decode(errors="replace"))) for text in texts
        ]
        predictions = pa.array(self.languages).take(mean_gains.argmax(axis=0))
        return pa.StructArray.from_arrays(
            [
                pc.if_else(has_letters, predictions, UNDETERMINED),
                np.where(has_letters, scores, 0.0),
            ],
            ["language", "score"],
        )

    def _score_words(self, words: Words, word_indices: np.ndarray) -> np.ndarray:
        """Return the gains of the selected words as a (language, word) matrix."""
        gains = np.zeros((len(word_indices), len(self.languages)))
        unscored = np.arange(len(word_indices))
        for order in (_WHOLE_WORD_ORDER, *range(self.longest_ngram, 0, -1)):
            word_rows, hashes = _hash_features(words, word_indices[unscored], order)
            feature_indices = np.searchsorted(self.features, hashes) % len(
                self.features
            )
            is_known = self.features[feature_indices] == hashes
            word_rows = word_rows[is_known]
            feature_indices = feature_indices[is_known]

            entry_starts = self.offsets[feature_indices]
            hits, entry_indices = expand_ranges(
                entry_starts, self.offsets[feature_indices + 1] - entry_starts
            )
            n_known = np.bincount(word_rows, minlength=len(unscored))
            flat_indices = (
                unscored[word_rows[hits]] * len(self.languages)
                + self.entry_languages[entry_indices]
            )
            np.add.at(
                gains.reshape(-1),
                flat_indices,
                self.entry_gains[entry_indices] / n_known[word_rows[hits]],
            )
            unscored = unscored[n_known == 0]
        return gains.T


def _hash_features(
    words: Words, word_indices: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the selected words, or their character n-grams with each word padded by spaces.

    Returns the position in `word_indices` of each feature's source word, and the feature hashes.
    """
    if order == _WHOLE_WORD_ORDER:
        return np.arange(len(word_indices)), words.hashes[word_indices]
    # Skip padding for unigrams, since a lone space carries no information.
    padding = int(order > 1)
    word_starts = words.starts[word_indices] - padding
    word_ends = words.ends[word_indices] + padding
    word_rows, ngram_starts = expand_ranges(
        word_starts, np.maximum(word_ends - word_starts - order + 1, 0)
    )
    return word_rows, words.hash_spans(ngram_starts, ngram_starts + order, salt=order)


def _count_features(sample: DataFrame, longest_ngram: int) -> DataFrame:
    def count_chunk(language: str, texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        words = Words(texts, letters_only=True)
        distinct_indices, word_inverse = words.distinct()
        word_counts = np.bincount(word_inverse)
        for order in range(longest_ngram + 1):
            word_rows, hashes = _hash_features(words, distinct_indices, order)
            features, feature_inverse = np.unique(hashes, return_inverse=True)
            counts = np.bincount(feature_inverse, word_counts[word_rows]).astype(
                np.int64
            )
            columns = [
                *(pa.repeat(value, len(counts)) for value in (language, order)),
                features,
            ]
            yield pa.record_batch(
                [*columns, counts], ["language", "order", "feature", "n"]
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                language_texts = batch["text"].filter(
                    pc.equal(batch["language"], language)
                )
                for _, texts in iter_text_chunks(language_texts):
                    yield from count_chunk(language, texts)

    return (
        sample.select(
            col("labels")[0].alias("language"), to_utf8_bytes("text").alias("text")
        )
        .mapInArrow(
            count_partition, "language string, order long, feature long, n long"
        )
        .groupBy("language", "order", "feature")
        .agg(F.sum("n").alias("n"))
    )
