"""Benchmark contamination detection using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the words selected by a fixed mask from a span of text. Words at the mask's
zero positions are ignored, so a substitution there does not prevent a match. Documents and items
are joined on their seeds. Each seed match gives a candidate alignment, verified word by word.

A Bloom filter of the benchmark's seeds lets the corpus scan drop nearly all seeds, and nearly all
documents, before any shuffle. It has no false negatives, so no join match is lost.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, inline, shiftright, size, struct, xxhash64

from equipanel.llm.batches import group_into_lists, map_texts
from equipanel.llm.documents import document_key, join_findings
from equipanel.llm.words import Words, mix64
from equipanel.operators.joins import lookup_join
from equipanel.session import checkpoint_df

_SEEDED_TEXT_TYPE = (
    "array<struct<words: array<long>, seeds: array<struct<seed: long, position: int>>>>"
)
_BLOOM_NUM_HASHES = 4
_BLOOM_BITS_PER_SEED = 128
# Cap the filter at 32 MB. A larger benchmark only sends more false positives to the join.
_MAX_BLOOM_BITS = 1 << 28


@dataclass(frozen=True)
class OverlapRule:
    """Match criteria: `window` aligned words with at most `max_substitutions` substitutions.

    Items shorter than the window must match exactly and in full, and items with fewer than
    `min_item_words` words are ignored. The masks are validated to detect every such match,
    regardless of where the substitutions occur.
    """

    window: int = 13
    max_substitutions: int = 2
    min_item_words: int = 7
    masks: tuple[str, ...] = ("1111011", "111001011")

    def __post_init__(self):
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError("No mask is short enough for the shortest items.")
        for substitutions in combinations(range(self.window), self.max_substitutions):
            if not any(self._avoids(mask, set(substitutions)) for mask in self.masks):
                raise ValueError(
                    f"The masks would miss a copy changed at words {substitutions}."
                )

    def _avoids(self, mask: str, substitutions: set[int]) -> bool:
        return any(
            substitutions.isdisjoint(shift + offset for offset in _mask_offsets(mask))
            for shift in range(self.window - len(mask) + 1)
        )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per passage shared by a document and a benchmark item (`item_id`, `text`).

    The output columns are `doc_id`, `item_id`, the passage's zero-based word offsets `doc_start`
    and `item_start`, `n_words` and `n_substituted`. Case, punctuation and whitespace are ignored.
    Null and empty texts never match, and duplicate rows in either input count once.
    """
    return (
        _find_overlaps(documents, benchmark, rule).select("key.doc_id", "*").drop("key")
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that share a passage with the benchmark, preserving all columns."""
    contaminated_keys = (
        _find_overlaps(documents, benchmark, rule).select("key").distinct()
    )
    return join_findings(documents, contaminated_keys, "left_anti").select("row.*")


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    item_key = struct("item_id", xxhash64("text").alias("text_hash")).alias("item")
    items = checkpoint_df(
        benchmark.select("item_id", "text")
        .distinct()
        .select(item_key, _extract_seeds("text", rule).alias("item_words", "seeds"))
        .filter(size("item_words") >= rule.min_item_words)
    )
    item_seeds = items.select("item", inline("seeds").alias("seed", "item_position"))
    candidates = checkpoint_df(
        documents.select(
            document_key(), _extract_seeds("text", rule, _SeedFilter.of(item_seeds))
        )
    )
    alignments = checkpoint_df(
        lookup_join(candidates.select("key", inline("seeds")), item_seeds, "seed")
        .select("key", "item", (col("position") - col("item_position")).alias("shift"))
        .distinct()
    )
    with_items = lookup_join(alignments, items.drop("seeds"), "item")
    return _verify_alignments(
        with_items.join(candidates.drop("seeds").hint("merge"), "key"), rule
    ).distinct()


def _verify_alignments(alignments: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare `words` with `item_words` at each `shift` and merge matching windows into passages."""
    # Slice to the span aligned with the item, so join output does not grow with document length.
    sliced = alignments.withColumn("low", expr("greatest(0, -shift)")).withColumn(
        "words", expr("slice(words, low + shift + 1, size(item_words) - low)")
    )
    compared = sliced.selectExpr(
        "key",
        "item.item_id",
        "shift",
        "low",
        f"least({rule.window}, size(item_words)) AS width",
        f"if(size(item_words) < {rule.window}, 0, {rule.max_substitutions}) AS allowed",
        "low + size(words) AS high",
        "transform(item_words, (word, at) -> int(word != get(words, at - low))) AS differs",
    ).filter("high - low >= width")

    def count_mismatches(start: str, end: str) -> str:
        return f"aggregate(sequence({start}, {end} - 1), 0, (n, word) -> n + differs[word])"

    match_starts_sql = f"filter(sequence(low, high - width), at -> {count_mismatches('at', 'at + width')} <= allowed)"
    passages_sql = """
        zip_with(
            filter(passing, (at, n) -> coalesce(at - get(passing, n - 1) > width, true)),
            filter(passing, (at, n) -> coalesce(get(passing, n + 1) - at > width, true)),
            (opening, closing) -> struct(opening AS start, closing + width AS stop)
        )
    """
    return (
        compared.withColumn("passing", expr(match_starts_sql))
        .select("*", inline(expr(passages_sql)))
        .selectExpr(
            "key",
            "item_id",
            "start + shift AS doc_start",
            "start AS item_start",
            "stop - start AS n_words",
            f"{count_mismatches('start', 'stop')} AS n_substituted",
        )
    )


@dataclass(frozen=True)
class _SeedFilter:
    """A Bloom filter of seeds, stored as a bit array packed into 64-bit cells."""

    cells: np.ndarray

    @classmethod
    def of(cls, seeds: DataFrame) -> "_SeedFilter":
        """Build the filter on the cluster, collecting only its non-zero cells to the driver."""
        target_bits = max(seeds.count(), 1) * _BLOOM_BITS_PER_SEED
        index_mask = min(1 << target_bits.bit_length(), _MAX_BLOOM_BITS) - 1
        bit_exprs = [
            f"((seed & {index_mask}) + {probe} * shiftright(seed, 32)) & {index_mask}"
            for probe in range(_BLOOM_NUM_HASHES)
        ]
        nonzero_cells = (
            seeds.selectExpr(f"explode(array({', '.join(bit_exprs)})) AS bit")
            .groupBy(shiftright("bit", 6).alias("cell"))
            .agg(expr("bit_or(shiftleft(1L, int(bit & 63))) AS bits"))
            .toArrow()
        )
        cells = np.zeros(index_mask // 64 + 1, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells)

    def passing(self, seeds: np.ndarray) -> np.ndarray:
        """Return the indices of the seeds that may be in the filter."""
        indices = np.arange(len(seeds))
        index_mask = 64 * len(self.cells) - 1
        for probe in range(_BLOOM_NUM_HASHES):
            bits = (seeds + probe * (seeds >> 32)) & index_mask
            hits = np.flatnonzero(self.cells[bits >> 6] >> (bits & 63) & 1 == 1)
            indices, seeds = indices[hits], seeds[hits]
        return indices


def _extract_seeds(
    text_col: str, rule: OverlapRule, seed_filter: _SeedFilter | None = None
) -> Column:
    """Return a generator column that emits each text's hashed `words` and its `seeds`.

    If `seed_filter` is given, only seeds that pass it are kept. Texts with no seeds emit no row.
    """

    def extract_chunk_seeds(texts: list[bytes]) -> pa.Array:
        words = Words(texts)
        seeds_by_mask = [
            _compute_mask_seeds(words, mask, salt, seed_filter)
            for salt, mask in enumerate(rule.masks)
        ]
        starts, seeds = map(np.concatenate, zip(*seeds_by_mask))
        order = np.argsort(starts, kind="stable")
        starts, seeds, text_indices = (
            starts[order],
            seeds[order],
            words.owners[starts[order]],
        )

        positions = (
            starts - (np.cumsum(words.counts) - words.counts)[text_indices]
        ).astype(np.int32)
        seed_structs = pa.StructArray.from_arrays(
            [seeds, positions], ["seed", "position"]
        )
        fields = [
            group_into_lists(words.hashes, words.owners, len(texts)),
            group_into_lists(seed_structs, text_indices, len(texts)),
        ]
        texts_with_seeds = np.unique(text_indices)
        rows = pa.StructArray.from_arrays(fields, ["words", "seeds"]).take(
            texts_with_seeds
        )
        return group_into_lists(rows, texts_with_seeds, len(texts))

    return inline(map_texts(text_col, lambda: extract_chunk_seeds, _SEEDED_TEXT_TYPE))


def _compute_mask_seeds(
    words: Words, mask: str, salt: int, seed_filter: _SeedFilter | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word indices and seeds for mask positions that lie within a single text."""
    n_positions = max(len(words.hashes) - len(mask) + 1, 0)
    combined_hashes = np.zeros(n_positions, np.int64)
    for offset in _mask_offsets(mask):
        combined_hashes *= 0x2545F4914F6CDD1D
        combined_hashes += words.hashes[offset : offset + n_positions]
    seeds = mix64(combined_hashes, salt)
    starts = seed_filter.passing(seeds) if seed_filter else np.arange(n_positions)
    starts = starts[words.owners[starts] == words.owners[starts + len(mask) - 1]]
    return starts, seeds[starts]
