"""Compression-based text quality classifier.

One zstandard dictionary is trained on texts labelled good and one on texts labelled bad. Logistic
regression converts the difference in compressed size, normalized by text length, to a probability.
It is fitted on out-of-fold measurements, so no text is measured with a dictionary trained on it.

Texts are compressed in short blocks. In one long stream the compressor would soon rely on the text
itself rather than on the dictionary, weakening the signal for longer texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, octet_length, xxhash64

from equipanel.llm.batches import (
    ChunkFunction,
    map_texts,
    iter_text_chunks,
    to_utf8_bytes,
)
from equipanel.llm.training import (
    SparseMatrix,
    fit_logistic,
    assign_fold,
    draw_labelled_sample,
    sigmoid,
)

# Compression dictionaries in class order: (bad, good).
Dictionaries = tuple[bytes, bytes]

_BLOCK_BYTES = 2_048
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4
# Length smoothing: a text of this length gets half weight, as shorter ones barely compress.
_HALF_EVIDENCE_BYTES = 200


@dataclass(frozen=True)
class QualityClassifier:
    """Per-class compression dictionaries and a logistic model that calibrates the scores."""

    dictionaries: Dictionaries
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_documents: int = 10_000,
        max_blocks: int = 4_000,
        dictionary_bytes: int = 256 << 10,
    ) -> "QualityClassifier":
        """Train on the documents that `labels` marks as 1 (good) or 0 (bad).

        A sample of at most `max_documents` is used, and the dictionaries are built from at most
        `max_blocks` blocks of 2 KB per class. If only one class is labelled, it is predicted for
        all texts; with no labels at all, texts score 0.5.
        """
        sample = draw_labelled_sample(
            documents, labels, [col(label_col).cast("boolean")], max_documents
        )
        sample = sample.select(
            "text",
            "weight",
            col("labels")[0].cast("int").alias("good"),
            assign_fold("text", _NUM_FOLDS),
        )
        class_blocks = [
            _sample_blocks(sample.filter(f"good = {is_good}"), max_blocks)
            for is_good in (0, 1)
        ]
        # Use the same dictionary size for both classes to avoid bias towards the majority class.
        size = min(
            dictionary_bytes,
            *(sum(len(block) for _, block in blocks) // 3 for blocks in class_blocks),
        )

        def train_dictionaries(held_out_fold: int | None) -> Dictionaries:
            train_blocks = (
                [block for fold, block in blocks if fold != held_out_fold]
                for blocks in class_blocks
            )
            return tuple(_train_dictionary(blocks, size) for blocks in train_blocks)

        oof_savings = _out_of_fold_savings(
            sample, [train_dictionaries(fold) for fold in range(_NUM_FOLDS)]
        )
        bytes_saved, lengths, is_good, weights = (
            column.to_numpy() for column in oof_savings.columns
        )
        features = SparseMatrix.from_dense(_compression_features(bytes_saved, lengths))
        return cls(
            train_dictionaries(None),
            *fit_logistic(features, is_good, weights, ridge=0.05),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good. Null or empty texts score 0."""

        def build_scorer() -> ChunkFunction:
            compressors = _build_compressors(self.dictionaries)

            def score_chunk(texts: list[bytes]) -> pa.Array:
                bytes_saved = np.array(
                    [_bytes_saved(text, compressors) for text in texts]
                )
                lengths = np.array([len(text) for text in texts])
                logits = (
                    _compression_features(bytes_saved, lengths) * self.coefficients
                ).sum(axis=1)
                return pa.array(
                    np.where(lengths > 0, sigmoid(logits + self.intercept), 0.0)
                )

            return score_chunk

        return map_texts(text, build_scorer, "double")

    def keep_good(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows whose text scores at least `threshold`, preserving duplicates."""
        return documents.filter(self.score("text") >= threshold)


def _compression_features(bytes_saved: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the bytes saved as a percentage of smoothed length, and a short-text feature."""
    smoothed_lengths = lengths + _HALF_EVIDENCE_BYTES
    return np.column_stack(
        [100 * bytes_saved / smoothed_lengths, _HALF_EVIDENCE_BYTES / smoothed_lengths]
    )


def _bytes_saved(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> int:
    bad, good = compressors
    return sum(
        len(bad.compress(block)) - len(good.compress(block))
        for block in _split_into_blocks(text)
    )


def _split_into_blocks(text: bytes) -> list[bytes]:
    size = len(text)
    n_blocks = -(-len(text) // _BLOCK_BYTES)
    return [
        text[size * i // n_blocks : size * (i + 1) // n_blocks] for i in range(n_blocks)
    ]


def _build_compressors(dictionaries: Dictionaries) -> list[zstandard.ZstdCompressor]:
    return [
        zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstandard.ZstdCompressionDict(data), write_dict_id=False
        )
        for data in dictionaries
    ]


def _sample_blocks(sample: DataFrame, max_blocks: int) -> list[tuple[int, bytes]]:
    """Sample up to `max_blocks` distinct `(fold, block)` pairs from the texts."""

    def split_texts(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [_split_into_blocks(text) for text in texts], pa.list_(pa.binary())
        )

    block = explode(map_texts("text", lambda: split_texts, "array<binary>")).alias(
        "block"
    )
    shuffled_df = (
        sample.select("fold", block).distinct().orderBy(xxhash64("block"), "fold")
    )
    sampled_blocks = shuffled_df.limit(max_blocks).toArrow()
    return list(
        zip(sampled_blocks["fold"].to_pylist(), sampled_blocks["block"].to_pylist())
    )


def _train_dictionary(blocks: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, blocks, k=200, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little training data, so fall back to using the raw text as the dictionary.
        return b"".join(blocks)[:size]


def _out_of_fold_savings(
    sample: DataFrame, fold_dictionaries: list[Dictionaries]
) -> pa.Table:
    """Compute the bytes saved for each text using the dictionaries trained without its fold."""

    def compute_savings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [
            _build_compressors(dictionaries) for dictionaries in fold_dictionaries
        ]
        for batch in batches:
            folds = batch["fold"].to_pylist()
            bytes_saved = [
                _bytes_saved(text, compressors[folds[row]])
                for start, texts in iter_text_chunks(batch["text"])
                for row, text in enumerate(texts, start)
            ]
            passthrough = batch.select(["length", "good", "weight"])
            yield passthrough.add_column(0, "saved", pa.array(bytes_saved, pa.int64()))

    texts = sample.select(
        to_utf8_bytes("text").alias("text"),
        octet_length("text").alias("length"),
        "good",
        "weight",
        "fold",
    )
    savings_df = texts.mapInArrow(
        compute_savings, "saved long, length int, good int, weight double"
    )
    table = savings_df.filter("length > 0").toArrow()
    return table.sort_by([(name, "ascending") for name in table.column_names])
