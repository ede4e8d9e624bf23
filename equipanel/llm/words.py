"""Vectorized tokenization and word hashing for a chunk of texts, with no Python object per word."""

import unicodedata

import numpy as np
import pyarrow as pa

# Character classes: separator, part of a multi-character word, or single-character word.
_GAP, _JOINING, _ALONE = range(3)
# Kana and the Han blocks, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = (
    range(0x3040, 0x3100),
    range(0x3400, 0xA000),
    range(0x20000, 0x32400),
)

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class Words:
    """Tokenized words of several texts, NFKC-normalized and case-folded, ignoring punctuation.

    A word is a run of letters, marks and digits, or a single Han or kana character. With
    `letters_only` it is any run of letters and marks. Word `i` spans the characters from
    `starts[i]` to `ends[i]`, belongs to text `owners[i]`, and has the 64-bit hash `hashes[i]`.
    Text `t` has `counts[t]` words. Memory usage is about 40 bytes per character.
    """

    def __init__(self, texts: list[bytes], letters_only: bool = False):
        decoded = (text.decode(errors="replace") for text in texts)
        normalized = [
            unicodedata.normalize("NFKC", text).casefold() for text in decoded
        ]
        joined = " ".join(["", *normalized, ""]).encode("utf-32-le")
        code_points = np.frombuffer(joined, "<u4").astype(np.int64)

        char_classes = _classify_code_points(code_points, letters_only)
        in_word = char_classes != _GAP
        is_joining = char_classes == _JOINING
        is_boundary = ~(is_joining[:-1] & is_joining[1:])
        self.starts = np.flatnonzero(in_word[1:] & is_boundary) + 1
        self.ends = np.flatnonzero(in_word[:-1] & is_boundary) + 1

        text_ends = np.cumsum([len(text) + 1 for text in normalized])
        self.counts = np.diff(np.searchsorted(self.starts, text_ends), prepend=0)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

        code_points *= in_word
        code_points += 1
        self._sums = _powers(_HASH_BASE, len(code_points))
        self._sums *= code_points.view(np.uint64)
        np.cumsum(self._sums, out=self._sums)
        self._inverse_powers = _powers(_HASH_BASE_INVERSE, len(code_points))
        self.hashes = self.hash_spans(self.starts, self.ends)

    def hash_spans(
        self, starts: np.ndarray, ends: np.ndarray, salt: int = 0
    ) -> np.ndarray:
        """Hash arbitrary character spans, treating every non-word character as a space."""
        prefix_sums = np.where(starts > 0, self._sums[starts - 1], 0)
        return mix64(
            (self._sums[ends - 1] - prefix_sums) * self._inverse_powers[starts], salt
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of one occurrence of each distinct word, and the inverse mapping."""
        encoded = pa.array(self.hashes).dictionary_encode()
        inverse = encoded.indices.to_numpy().astype(np.int64)
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[inverse] = np.arange(len(inverse))
        return unique_indices, inverse


def mix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finaliser, returning signed integers."""
    mixed = values.view(np.uint64) ^ np.uint64(salt << 40)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)


def _classify_code_points(code_points: np.ndarray, letters_only: bool) -> np.ndarray:
    unique_points = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(unique_points[-1] + 1, np.uint8)
    lookup[unique_points] = [
        _classify_code_point(point, letters_only) for point in unique_points.tolist()
    ]
    return lookup[code_points]


def _classify_code_point(code_point: int, letters_only: bool) -> int:
    if unicodedata.category(chr(code_point))[0] not in (
        "LM" if letters_only else "LMN"
    ):
        return _GAP
    if not letters_only and any(
        code_point in block for block in _UNSPACED_SCRIPT_RANGES
    ):
        return _ALONE
    return _JOINING
