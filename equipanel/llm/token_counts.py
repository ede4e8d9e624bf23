"""Token counting with a unigram vocabulary, using Viterbi search without materializing tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text. For each position the search
stores only the best path's score and token count, so it needs no lattice and no backtracking.

Segmentation matches the Unigram model of the `tokenizers` library:

- Scores are summed in double precision, and a path replaces another only if it is strictly better.
  Pieces that end at one position are tried longest first, so a tie goes to the longer last piece.
- An out-of-vocabulary character is unknown, and scores 10 less than the lowest-scoring piece.
- With byte fallback it counts as one token per UTF-8 byte. Otherwise consecutive unknown characters
  are fused into one token.
"""

import heapq
import math
import re
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column

from equipanel.llm.batches import ChunkFunction, map_texts

_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
# Each task's token count cache is cleared once its keys exceed this many characters in total.
_MAX_CACHED_CHARACTERS = 6_000_000


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their scores, with `▁` representing a space.

    Texts are normalized by the SentencePiece model in `normalizer`. Without one, the only
    normalization is a prepended space.
    """

    scores: dict[str, float]
    byte_fallback: bool = False
    normalizer: bytes | None = None

    @classmethod
    def from_sentencepiece(cls, path: str) -> "UnigramVocabulary":
        """Load pieces and scores from a model file. Control tokens are treated as plain text."""
        model_proto = Path(path).read_bytes()
        model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        piece_ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in piece_ids
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        return cls(scores, any(map(model.is_byte, piece_ids)), model_proto)


def count_tokens(text: Column | str, vocabulary: UnigramVocabulary) -> Column:
    """Count the tokens in the best segmentation of the full text; 0 if it is null or empty."""
    # If no piece spans a word boundary, each word can be segmented independently and cached.
    crosses_words = any(
        _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in vocabulary.scores
    )
    segment_re = re.compile(
        "(?s).+"
        if crosses_words
        else f"{_SPACE_MARKER}*+[^{_SPACE_MARKER}]+|{_SPACE_MARKER}+"
    )

    def build_counter() -> ChunkFunction:
        count_segment, normalize = (
            _SegmentCountCache(vocabulary).__getitem__,
            _mark_spaces,
        )
        if model_proto := vocabulary.normalizer:
            normalize = sentencepiece.SentencePieceProcessor(
                model_proto=model_proto
            ).normalize

        def count(text: bytes) -> int:
            return sum(
                map(
                    count_segment,
                    segment_re.findall(normalize(text.decode(errors="replace"))),
                )
            )

        return lambda texts: pa.array([count(text) for text in texts], pa.int64())

    return map_texts(text, build_counter, "long")


def _mark_spaces(text: str) -> str:
    return text and _SPACE_MARKER + text.replace(" ", _SPACE_MARKER)


class _SegmentCountCache(dict):
    """Cache of token counts by segment, computed on first lookup."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score, True))
        self._automaton.make_automaton()
        self._alphabet = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._unknown = (1, min(vocabulary.scores.values()) - _UNKNOWN_PENALTY, False)
        self._byte_fallback = vocabulary.byte_fallback
        self._characters = 0

    def __missing__(self, segment: str) -> int:
        if self._characters > _MAX_CACHED_CHARACTERS:
            self.clear()
            self._characters = 0
        self._characters += len(segment)
        count = self[segment] = self._search(segment)
        return count

    def _search(self, segment: str) -> int:
        matches = self._automaton.iter(segment)
        if not self._alphabet.issuperset(segment):
            unknown_positions = (
                pos for pos, char in enumerate(segment) if char not in self._alphabet
            )
            unknown_matches = ((pos, self._unknown) for pos in unknown_positions)
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))

        # Entry i describes the best path ending at character i; index -1 holds the empty path.
        best_scores = [-math.inf] * len(segment) + [0.0]
        counts = [0] * len(best_scores)
        last_unknown = None
        for end, (length, score, is_piece) in matches:
            prev_end = end - length
            score += best_scores[prev_end]
            if score > best_scores[end]:
                best_scores[end] = score
                if is_piece:
                    counts[end] = counts[prev_end] + 1
                elif self._byte_fallback:
                    counts[end] = counts[prev_end] + len(segment[end].encode())
                else:
                    counts[end] = counts[prev_end] + (prev_end != last_unknown)
                    last_unknown = end
        return counts[-2]
