"""Chunked text processing in Python UDFs, so task memory does not scale with Arrow batch size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

ChunkFunction = Callable[[list[bytes]], pa.Array]

_CHUNK_BYTES = 1 << 20


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def map_texts(
    text: Column | str, make_chunk_fn: Callable[[], ChunkFunction], data_type: str
) -> Column:
    """Map each text to a value, using the function that `make_chunk_fn` builds once per task."""

    @arrow_udf(data_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = make_chunk_fn()
        for texts in batches:
            for _, chunk in iter_text_chunks(texts):
                yield chunk_fn(chunk)

    return process_batches(to_utf8_bytes(text))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (start row, texts) chunks of about `chunk_bytes` bytes, never splitting a text."""
    for start, end in split_ranges_by_size(
        pc.binary_length(texts).to_numpy(), chunk_bytes
    ):
        yield start, texts[start:end].to_pylist()


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive half-open index ranges by cumulative size.

    Within each range, the sizes of all items after the first sum to less than `limit`.
    """
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return pairwise([*starts.tolist(), len(sizes)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range index and position, one entry per element."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts + lengths - np.cumsum(lengths))[range_indices],
    )


def group_into_lists(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.Array:
    """Group values into an Arrow list array; the input must be sorted by `parent_indices`."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
