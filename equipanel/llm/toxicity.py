"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression model over a text's word and stem counts, plus the
predicted probabilities of all earlier categories. During training those probabilities are
out-of-fold predictions, so later models weight them by how well they generalize to unseen texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    sqrt,
    when,
)

from equipanel.functions.literals import quote_identifier
from equipanel.llm.batches import group_into_lists, map_texts
from equipanel.llm.training import (
    SparseMatrix,
    fit_logistic,
    assign_fold,
    draw_labelled_sample,
    sigmoid,
)
from equipanel.llm.words import Words

# Prefix lengths used as stems, so that a word's inflected and compound forms share features.
_STEM_LENGTHS = range(3, 9)
# Minimum features per model, even if the sample is too small for any of them to be significant.
_MIN_FEATURES = 20
# A feature must be this many times as frequent in a category as outside it. This filters out
# common words, which would make the matrix dense.
_MIN_LIFT = 4
# Cap on each feature's count per text, so that long texts cannot accumulate weak evidence.
_MAX_COUNT = 3
_L2_PENALTY = 1.0
_COUNTS = "array<struct<feature: int, n: byte>>"


@dataclass(frozen=True)
class CategoryModel:
    """Logistic model for one category, with a coefficient per feature and per earlier category."""

    coefficients: np.ndarray
    earlier_coefficients: np.ndarray
    intercept: float

    def predict(self, counts: SparseMatrix, earlier_probs: np.ndarray) -> np.ndarray:
        """Return the category's probability for each row."""
        chain_logits = (earlier_probs * self.earlier_coefficients).sum(axis=1)
        return sigmoid(counts.times(self.coefficients) + chain_logits + self.intercept)


@dataclass(frozen=True)
class ToxicityChain:
    """Classifier chain with one model per category over a sorted `vocabulary` of feature hashes."""

    categories: list[str]
    vocabulary: np.ndarray
    links: list[CategoryModel]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_documents: int = 10_000,
        max_features: int = 10_000,
        n_folds: int = 4,
    ) -> "ToxicityChain":
        """Fit the chain to the binary `categories` columns of `labels`, in the given order.

        Trains on a sample of at most `max_documents`, excluding rows with a missing label. Spark
        counts words and stems and selects the `max_features` most informative ones; the models are
        then fitted to that small matrix on the driver. With no labels, every probability is 0.5.
        """
        label_cols = [
            col(quote_identifier(name)).cast("boolean") for name in categories
        ]
        sample = draw_labelled_sample(documents, labels, label_cols, max_documents)
        vocabulary = _select_features(sample, len(categories), max_features)

        def extract_features(texts: list[bytes]) -> pa.Array:
            counts = _feature_counts(texts, vocabulary)
            fields = [counts.columns.astype(np.int32), counts.values.astype(np.int8)]
            entries = pa.StructArray.from_arrays(fields, ["feature", "n"])
            return group_into_lists(entries, counts.rows, len(texts))

        features_col = map_texts("text", lambda: extract_features, _COUNTS).alias(
            "present"
        )
        train_df = sample.select(
            "doc_id", "labels", "weight", assign_fold("text", n_folds), features_col
        )
        table = train_df.toArrow().sort_by("doc_id")
        rows = pc.list_parent_indices(table["present"]).to_numpy()
        columns, values = (
            field.to_numpy() for field in pc.list_flatten(table["present"]).flatten()
        )
        models = fit_classifier_chain(
            SparseMatrix(
                rows, columns.astype(np.int64), values, (len(table), len(vocabulary))
            ),
            pc.list_flatten(table["labels"]).to_numpy().reshape(-1, len(categories)),
            table["weight"].to_numpy(),
            table["fold"].to_numpy(),
        )
        return cls(list(categories), vocabulary, models)

    def predict(self, text: Column | str) -> Column:
        """Return a struct column with each category's probability for the whole text.

        Feature counts ignore position, are capped at three and are not normalized by text length.
        A null or empty text gets the same score as a text with no features in the vocabulary.
        """
        schema = ", ".join(
            f"{quote_identifier(name)} double" for name in self.categories
        )
        return map_texts(text, lambda: self._predict_chunk, schema)

    def _predict_chunk(self, texts: list[bytes]) -> pa.Array:
        counts = _feature_counts(texts, self.vocabulary)
        probs = np.empty((len(texts), 0))
        for model in self.links:
            probs = np.column_stack([probs, model.predict(counts, probs)])
        return pa.StructArray.from_arrays(list(probs.T), self.categories)


def fit_classifier_chain(
    counts: SparseMatrix, labels: np.ndarray, weights: np.ndarray, fold_ids: np.ndarray
) -> list[CategoryModel]:
    """Fit one model per column of `labels`, using earlier models' out-of-fold predictions."""
    models = []
    earlier_probs = np.empty((len(labels), 0))
    for target in labels.T:
        models.append(_fit_category_model(counts, earlier_probs, target, weights))
        if len(models) < labels.shape[1]:
            oof_probs = np.empty(len(target))
            for fold in np.unique(fold_ids):
                held_out = fold_ids == fold
                model = _fit_category_model(
                    counts, earlier_probs, target, np.where(held_out, 0, weights)
                )
                oof_probs[held_out] = model.predict(counts, earlier_probs)[held_out]
            earlier_probs = np.column_stack([earlier_probs, oof_probs])
    return models


def _fit_category_model(
    counts: SparseMatrix,
    earlier_probs: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> CategoryModel:
    """Fit one category's model on the rows with non-zero weight."""
    scales = _feature_scales(counts, (weights > 0) & labels, (weights > 0) & ~labels)
    active_entries = np.flatnonzero(scales[counts.columns] * weights[counts.rows])
    columns = counts.columns[active_entries]
    values = counts.values[active_entries] * scales[columns]
    scaled = SparseMatrix(counts.rows[active_entries], columns, values, counts.shape)
    coefficients, intercept = fit_logistic(
        scaled.beside(earlier_probs), labels, weights, _L2_PENALTY
    )
    return CategoryModel(
        coefficients[: len(scales)] * scales, coefficients[len(scales) :], intercept
    )


def _feature_scales(
    counts: SparseMatrix, is_positive: np.ndarray, is_negative: np.ndarray
) -> np.ndarray:
    """Return each feature's log-count ratio (Wang and Manning, 2012), or 0 if not significant.

    Without the significance test, a long text would match enough spurious features to look toxic.
    Up to `_MIN_FEATURES` features are exempt from it. These are selected greedily, each halving the
    weight of the positive texts that contain it, so they do not all represent one word or language.
    """
    negative_freqs = np.bincount(
        counts.columns, is_negative[counts.rows], counts.shape[1]
    )
    rows = counts.rows[is_positive[counts.rows]]
    columns = counts.columns[is_positive[counts.rows]]

    def score_features(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doc_freqs = np.array(
            [np.bincount(columns, weights[rows], len(negative_freqs)), negative_freqs]
        )
        return _association_scores(
            doc_freqs, np.array([[weights.sum()], [is_negative.sum()]])
        )

    log_lifts, llr_scores = score_features(is_positive)
    selected = np.zeros(len(log_lifts), bool)
    residual_weights = is_positive.astype(float)
    for _ in range(min(_MIN_FEATURES, len(log_lifts))):
        gains = np.where(selected, 0, score_features(residual_weights)[1])
        if gains[best := gains.argmax()] <= 0:
            break
        selected[best] = True
        residual_weights[rows[columns == best]] /= 2
    return np.where(
        selected | (llr_scores >= np.log(len(llr_scores) + 1)), log_lifts, 0
    )


def _association_scores(
    doc_freqs: np.ndarray, class_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's log lift and log-likelihood ratio from per-class document counts."""
    class_sizes = class_sizes + 1.0
    doc_freqs = doc_freqs + class_sizes / class_sizes.sum() / 2
    observed = np.array([doc_freqs, class_sizes - doc_freqs])
    expected = observed.sum(axis=1, keepdims=True) * class_sizes / class_sizes.sum()
    log_lifts = np.log(doc_freqs[0] / class_sizes[0]) - np.log(
        doc_freqs[1] / class_sizes[1]
    )
    log_lifts[log_lifts < np.log(_MIN_LIFT)] = 0
    return log_lifts, np.where(
        log_lifts > 0, (observed * np.log(observed / expected)).sum(axis=(0, 1)), 0
    )


def _select_features(
    sample: DataFrame, n_categories: int, max_features: int
) -> np.ndarray:
    """Return the sorted hashes of the features most over-represented in any category."""

    def extract_features(texts: list[bytes]) -> pa.Array:
        words = Words(texts)
        unique_indices, inverse = words.distinct()
        hashes, is_valid = _hash_word_features(words, unique_indices)
        features = np.unique(hashes[is_valid])
        counts = _build_count_matrix(
            words,
            inverse,
            _lookup_feature_indices(hashes, is_valid, features),
            len(features),
        )
        return group_into_lists(features[counts.columns], counts.rows, len(texts))

    label_cols = [
        col("labels")[category].cast("int") for category in range(n_categories)
    ]
    base_rates = sample.agg(*map(avg, label_cols)).first()
    z_scores = [
        _z_score(label, rate)
        for label, rate in zip(label_cols, base_rates)
        if rate not in (None, 0, 1)
    ]
    feature = explode(map_texts("text", lambda: extract_features, "array<long>"))
    top_features = (
        sample.select("labels", feature.alias("feature"))
        .groupBy("feature")
        .agg(count("*").alias("n"), array_max(array(lit(0.0), *z_scores)).alias("z"))
        .filter("n > 1 AND z > 0")
        .orderBy(desc("z"), "feature")
        .limit(max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _z_score(label: Column, base_rate: float) -> Column:
    """Return the z-score of a group's label rate against `base_rate`; null if lift is too low."""
    group_rate = avg(label)
    has_lift = group_rate * (1 - base_rate) >= _MIN_LIFT * base_rate * (1 - group_rate)
    return when(
        has_lift,
        (group_rate - base_rate) * sqrt(count("*") / (base_rate * (1 - base_rate))),
    )


def _feature_counts(texts: list[bytes], vocabulary: np.ndarray) -> SparseMatrix:
    """Count the occurrences of each vocabulary feature in each text, capped at `_MAX_COUNT`."""
    words = Words(texts)
    unique_indices, inverse = words.distinct()
    feature_indices = _lookup_feature_indices(
        *_hash_word_features(words, unique_indices), vocabulary
    )
    return _build_count_matrix(words, inverse, feature_indices, len(vocabulary))


def _hash_word_features(
    words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of word and stem hashes per selected word, and a mask of the valid hashes."""
    starts = words.starts[word_indices]
    ends = words.ends[word_indices]
    stems = [
        words.hash_spans(starts, np.minimum(starts + n, ends), salt=n)
        for n in _STEM_LENGTHS
    ]
    is_valid = (ends - starts)[:, None] >= [0, *_STEM_LENGTHS]
    return np.column_stack([words.hashes[word_indices], *stems]), is_valid


def _lookup_feature_indices(
    hashes: np.ndarray, is_valid: np.ndarray, vocabulary: np.ndarray
) -> np.ndarray:
    """Return each hash's index in the vocabulary, or -1 if it is invalid or not found."""
    indices = np.full(hashes.shape, -1)
    indices[is_valid] = (
        pc.index_in(hashes[is_valid], pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    return indices


def _build_count_matrix(
    words: Words, inverse: np.ndarray, feature_indices: np.ndarray, n_features: int
) -> SparseMatrix:
    """Build the text-by-feature count matrix from each distinct word's `feature_indices`."""
    matched_words = np.flatnonzero((feature_indices >= 0).any(axis=1)[inverse])
    word_features = feature_indices[inverse[matched_words]]
    packed_keys = np.sort(
        (words.owners[matched_words, None] << 32 | word_features)[word_features >= 0]
    )
    run_starts = np.flatnonzero(np.diff(packed_keys, prepend=-1))
    rows, columns = np.divmod(packed_keys[run_starts], 1 << 32)
    counts = np.minimum(np.diff(run_starts, append=len(packed_keys)), _MAX_COUNT)
    return SparseMatrix(rows, columns, counts, (len(words.counts), n_features))
