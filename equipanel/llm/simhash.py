"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Documents are linked if their fingerprints are within a small Hamming distance, and each connected
component forms a group. Fingerprints are deduplicated first, so exact copies add no search cost.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnull, min_by, struct

from equipanel.llm.batches import map_texts
from equipanel.llm.documents import document_key, join_findings
from equipanel.llm.hamming import find_spanning_edges
from equipanel.operators.components import connected_components
from equipanel.operators.joins import lookup_join
from equipanel.session import checkpoint_df

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    ASCII letters are lowercased and words are split on ASCII whitespace. Each shingle of
    `shingle_words` words (all words, for shorter texts) is joined by spaces and hashed with XXH64.
    A bit is set if it is set in over half of the hashes. Null texts and texts with no words give 0.
    """

    def fingerprint_chunk(texts: list[bytes]) -> pa.Array:
        bits = np.array([_majority_bits(text, shingle_words) for text in texts])
        return pa.array(np.packbits(bits).view(np.int64))

    return map_texts(text, lambda: fingerprint_chunk, "long")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Texts without words are grouped like any others. Duplicate rows and null ids are preserved;
    `component_id` is null only if every id in the group is null.
    """
    grouped_df = _assign_duplicate_groups(documents, shingle_words, max_distance)
    return grouped_df.selectExpr(
        "key.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def remove_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group, preserving all columns."""
    canonical_keys = (
        _assign_duplicate_groups(documents, shingle_words, max_distance)
        .filter("key = leader")
        .select("key")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    canonical_df = join_findings(documents, canonical_keys, "left_semi")
    return (
        canonical_df.withColumn("copy", row_number).filter("copy = 1").select("row.*")
    )


def _assign_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `leader` (the canonical key of its group)."""

    def canonical_key(key_col: str) -> Column:
        return min_by(key_col, struct(isnull(f"{key_col}.doc_id"), key_col)).alias(
            "leader"
        )

    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = checkpoint_df(documents.select(document_key(), fingerprint))
    distinct_df = checkpoint_df(
        fingerprints.groupBy("fingerprint").agg(
            canonical_key("key"), count("*").alias("n")
        )
    )
    components = connected_components(find_spanning_edges(distinct_df, max_distance))
    members = checkpoint_df(
        distinct_df.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("n > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "leader", "coalesce(component, fingerprint) AS component"
        )
    )
    canonical_keys = checkpoint_df(
        members.groupBy("component").agg(canonical_key("leader"))
    )
    key_lookup = checkpoint_df(
        lookup_join(members.drop("leader"), canonical_keys, "component").drop(
            "component"
        )
    )
    grouped_df = lookup_join(fingerprints, key_lookup, "fingerprint", "left")
    return grouped_df.withColumn("leader", coalesce("leader", "key"))


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return 2 * bit_counts > n_shingles
