"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from equipanel.llm.batches import iter_text_chunks, to_utf8_bytes

ID_TYPE = np.dtype("<u4")

# The split regex used by the byte-level pre-tokenizer.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# `tiktoken` overflows its stack on whitespace runs about ten times this long.
_MAX_FAST_WHITESPACE_RUN = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(r"\s\s{99,}")
# UTF-8 lead bytes of all whitespace characters. A space followed by any other byte starts a word.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"
_WORD_START_PATTERN = re.compile(b" [^" + _WHITESPACE_LEAD_BYTES + rb"]|\Z")

_CHUNK_BYTES = 2 << 20
_PIECES_PER_BATCH = 256
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PIECE_TYPES = {
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids": pa.binary(),
}


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Encode each text with a `tokenizers` file, append `eos_id`, and split to fit `max_length`.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset within the
    document), `length`, and `ids` packed as little-endian uint32. Only a document's first piece
    can be shorter than `max_length`. Null and empty texts produce only `eos_id`, and special
    tokens in a text are treated as plain text. Every row is encoded, including duplicates and
    rows with a null id.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    ranks = _byte_pair_ranks(json.loads(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = (
            _ByteLevelEncoder(tokenizer_json, ranks)
            if ranks
            else _Encoder(tokenizer_json)
        )
        for batch in batches:
            for row_offset, texts in iter_text_chunks(batch["text"], _CHUNK_BYTES):
                pieces = [
                    (row_index, *piece)
                    for row_index, ids in enumerate(
                        encoder.encode_all(texts), row_offset
                    )
                    for piece in _split_into_pieces(
                        np.append(ids, np.uint32(eos_id)), max_length
                    )
                ]
                row_indices, *fields = zip(*pieces)
                columns = map(pa.array, fields, _PIECE_TYPES.values())
                doc_ids = batch["doc_id"].take(pa.array(row_indices))
                table = pa.table([doc_ids, *columns], ["doc_id", *_PIECE_TYPES])
                yield from table.to_batches(_PIECES_PER_BATCH)

    text = to_utf8_bytes(make_valid_utf8("text")).alias("text")
    return documents.select(col("doc_id").cast("long"), text).mapInArrow(
        tokenize_partition, _PIECES_SCHEMA
    )


def _split_into_pieces(
    ids: np.ndarray, max_length: int
) -> Iterator[tuple[int, int, int, bytes]]:
    first_end = (len(ids) - 1) % max_length + 1
    for piece_index, end in enumerate(range(first_end, len(ids) + 1, max_length)):
        start = max(end - max_length, 0)
        yield piece_index, start, end - start, ids[start:end].astype(
            ID_TYPE, copy=False
        ).tobytes()


class _Encoder:
    """General-purpose encoder backed by the `tokenizers` library."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode_all(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Return an iterator over the token ids of each text."""
        return map(self._encode, texts)

    def _encode(self, text: bytes) -> np.ndarray:
        encoding = self._tokenizer.encode(text.decode(), add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _ByteLevelEncoder(_Encoder):
    """Fast path for plain byte-level BPE: the same ids as `_Encoder`, about ten times as fast.

    Tokens never cross the boundary before a word's leading space, so each distinct word in a
    chunk is encoded only once. `tiktoken` applies the BPE merges.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int]):
        super().__init__(tokenizer_json)
        self._merger = tiktoken.Encoding(
            "byte_level",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode_all(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        prefix_ends = [_WORD_START_PATTERN.search(text).start() for text in texts]
        suffixes = [text[prefix_end:] for text, prefix_end in zip(texts, prefix_ends)]
        joined_text = b"".join(suffixes)
        byte_values = np.frombuffer(joined_text, np.uint8)
        space_offsets = np.flatnonzero(byte_values[:-1] == ord(" "))
        word_starts = space_offsets[
            ~np.isin(byte_values[space_offsets + 1], list(_WHITESPACE_LEAD_BYTES))
        ]

        ids, token_counts = self._encode_words(joined_text, word_starts)
        cumulative_words = np.searchsorted(
            word_starts, np.cumsum(list(map(len, suffixes)))
        )
        ids_by_suffix = np.split(
            ids, np.cumulative_sum(token_counts, include_initial=True)[cumulative_words]
        )
        for text, prefix_end, suffix_ids in zip(texts, prefix_ends, ids_by_suffix):
            yield np.concatenate([self._encode(text[:prefix_end]), suffix_ids])

    def _encode_words(
        self, joined_text: bytes, word_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the token count of each word."""
        buffers = [
            None,
            pa.py_buffer(np.append(word_starts, len(joined_text))),
            pa.py_buffer(joined_text),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_starts), buffers
        ).dictionary_encode()
        _, offsets, data = words.dictionary.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(words.dictionary) + 1)

        ids = self._encode(data[: offsets[-1]].to_pybytes())
        token_starts = np.cumulative_sum(self._token_bytes[ids], include_initial=True)
        ids_by_distinct_word = pa.LargeListArray.from_arrays(
            np.searchsorted(token_starts, offsets), ids
        )
        ids_by_word = ids_by_distinct_word.take(words.indices)
        return ids_by_word.values.to_numpy(), ids_by_word.value_lengths().to_numpy()

    def _encode(self, text: bytes) -> np.ndarray:
        if any(
            len(run) > _MAX_FAST_WHITESPACE_RUN
            for run in _LONG_WHITESPACE_PATTERN.findall(text.decode())
        ):
            return super()._encode(text)
        return self._merger.encode_to_numpy(text.decode(), disallowed_special=())


def _byte_pair_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    required_settings = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model.get("type") != "BPE"
        or any(map(model.get, unsupported_options))
        or config["normalizer"]
        or any(
            pre_tokenizer.get(name) != value
            for name, value in required_settings.items()
        )
        or not all(token["special"] for token in config["added_tokens"])
    ):
        return None

    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable_bytes)}
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    merged_ids = [model["vocab"][token] for token in merged_tokens]
    if (
        merged_ids != sorted(set(merged_ids))
        or not char_to_byte.keys() <= model["vocab"].keys()
    ):
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in [*char_to_byte, *merged_tokens]
    }
