"""Test sequence packing against exhaustive search and with round trips through the sequences."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from equipanel.llm import queries
from equipanel.llm.encoding import ID_TYPE, tokenize_into_pieces
from equipanel.llm.packing import (
    assemble_sequences,
    minimum_slack_patterns,
    pack_pieces,
)
from equipanel.sources.tables import InputTables
from tests.comparison import normalize_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.samples import make_df

BYTE_BPE = "byte_bpe_50k.json"


def reference_chunks(
    records, capacity: int, tokenizer_name: str = BYTE_BPE
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    chunks = []
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = sorted(range(len(ids), 0, -capacity))
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            content = np.array(ids[start:end], ID_TYPE).tobytes()
            chunks.append((doc_id, piece, start, end - start, content))
    return chunks


def check_sequence_lengths(packed_df) -> list[int]:
    """Assert that each sequence's pieces are contiguous and return the sequence lengths."""
    sequences = defaultdict(list)
    for row in packed_df.filter("sequence_id IS NOT NULL").orderBy("offset").collect():
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        assert [row.offset for row in pieces] == [
            0,
            *accumulate(row.length for row in pieces[:-1]),
        ]
    return [
        sum(row.length for row in sequences[sequence_id])
        for sequence_id in range(len(sequences))
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_each_pattern_minimizes_slack_given_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for pattern, repeats in minimum_slack_patterns(Counter(lengths), 30):
        for _ in range(repeats):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subsets = (
                (longest, *combo)
                for size in range(11)
                for combo in combinations(others, size)
            )
            best_subset = max(
                (sum(subset), subset) for subset in subsets if sum(subset) <= 30
            )[1]
            assert dict(pattern) == Counter(best_subset)
            remaining -= Counter(best_subset)
    assert not remaining


def test_minimum_slack_uses_fewer_sequences_than_best_fit_decreasing():
    patterns = list(minimum_slack_patterns({3: 2 * 10**12, 2: 4 * 10**12}, 7))
    assert patterns == [([(3, 1), (2, 2)], 2 * 10**12)]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json"])
def test_edge_case_token_ids_match_tokenizers_library(spark, name):
    unicode_sample = " ".join(
        f"{chr(code_point)}'s\n " for code_point in range(0, 0xD800, 7)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_sample,
        "a" * 15,
        " a" * 15,
        " a" * 16,
        "\n" * 1_200_000 + "x",
    ]
    records = [*enumerate(texts), (None, "twice"), (None, "twice")]
    pieces_df = tokenize_into_pieces(
        documents(spark, records), get_tokenizer_path(name), 2, 16
    )
    assert rows(pieces_df) == normalize_rows(reference_chunks(records, 16, name))


def test_word_level_caching_respects_token_boundaries(spark):
    rng = random.Random(0)
    fragments = [*"   \n\t\xa0\u2003\u3000\x1caé1.—", "'s", " the"]
    records = [(n, "".join(rng.choices(fragments, k=n % 12))) for n in range(5_000)]
    pieces_df = tokenize_into_pieces(
        documents(spark, records), get_tokenizer_path(BYTE_BPE), 2, 64
    )
    assert rows(pieces_df) == normalize_rows(reference_chunks(records, 64))


def test_assembled_sequences_contain_each_piece_exactly_once(spark):
    records = [(doc_id, prose(doc_id, doc_id % 50)) for doc_id in range(300)]
    pieces_df = tokenize_into_pieces(
        documents(spark, records), get_tokenizer_path(BYTE_BPE), 2, 64
    )
    actual = [
        (doc_id, row.ids[4 * (end - length) : 4 * end])
        for row in assemble_sequences(pack_pieces(pieces_df, 64)).collect()
        for doc_id, length, end in zip(
            row.doc_ids, row.lengths, accumulate(row.lengths)
        )
    ]
    assert normalize_rows(actual) == normalize_rows(
        (piece[0], piece[4]) for piece in reference_chunks(records, 64)
    )


def test_packing_handles_duplicates_invalid_lengths_and_empty_input(spark):
    records = [(1, 0, 4, 99)] * 3 + [(None, 0, 2), (2, 0, None), (3, 0, 0), (4, 0, 11)]
    pieces_df = with_conflicting_columns(
        make_df(spark, records, "doc_id long, piece int, length int, offset int")
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert sorted(packed_df.columns) == sorted([*pieces_df.columns, "sequence_id"])
    assert check_sequence_lengths(packed_df) == [10, 4]
    assert rows(packed_df.filter("offset IS NULL"), "doc_id") == [(2,), (3,), (4,)]
    assert queries.packing_manifest(documents(spark, [])).collect() == []


def test_skewed_piece_length_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.shuffle.partitions", "16")
    pieces_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "0 AS piece", "3 AS length"
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert Counter(check_sequence_lengths(packed_df)) == {9: 6_666, 6: 1}
    assert (
        max(row[1] for row in packed_df.groupBy(spark_partition_id()).count().collect())
        < 6_000
    )


def test_sample_documents_pack_with_high_utilization(spark, sample_tables):
    records = (
        InputTables(spark, sample_tables)
        .read("documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_chunks(records, 1_024)
    ]
    packed_df = queries.packed_sequences(spark, sample_tables)
    assert rows(packed_df.drop("sequence_id", "offset")) == normalize_rows(expected)
    lengths = check_sequence_lengths(packed_df)
    assert max(lengths) == 1_024 and sum(lengths) > 0.99 * 1_024 * len(lengths)
