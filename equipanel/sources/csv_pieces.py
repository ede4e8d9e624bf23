"""Split large CSV files on record boundaries, even when fields contain line breaks.

A task cannot know whether its byte range starts inside a quoted field, so it scans the range for
both cases. Propagating the quote state from the start of the file then selects the correct result.
"""

import codecs
import csv
import io
import re
from collections.abc import Callable, Iterator
from contextlib import suppress
from typing import IO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from equipanel.session import checkpoint_df
from equipanel.sources import directories
from equipanel.sources.decoders import csv_lines

# A quote opens a quoted field only at the start of the field; anywhere else it is a literal.
_RECORD_PATTERN = re.compile(
    rb'(?:[^"\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+"|(?<=[^,\r\n])")*+\n'
)
_RECORDS_PATTERN = re.compile(b"(?:" + _RECORD_PATTERN.pattern + b")*+")
_BOUNDARY_CANDIDATES_TYPE = pa.list_(
    pa.struct({"cut": pa.int64(), "ends_inside": pa.bool_()})
)


def split_csv_files(root: str, files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Return the `name` and `content` of splits of about `split_bytes`, each with its file's header."""
    byte_ranges_df = files_df.selectExpr(
        "name",
        "size AS file_size",
        f"explode(sequence(0, size, {split_bytes}L)) AS start",
    ).selectExpr("*", f"least(file_size - start, {split_bytes}L) AS size")
    candidates = _map_byte_ranges(
        root, _scan_boundary_candidates, _BOUNDARY_CANDIDATES_TYPE
    ).alias("readings")
    boundaries_sql = """
        aggregate(
            stretches,
            named_struct('cuts', array(0L), 'inside', false),
            (known, own) -> named_struct(
                'cuts', array_append(known.cuts, own.readings[int(known.inside)].cut),
                'inside', own.readings[int(known.inside)].ends_inside
            ),
            known -> array_append(array_distinct(array_compact(known.cuts)), file_size)
        ) AS cuts
    """
    ranges_sql = "transform(slice(cuts, 2, size(cuts)), (end, n) -> struct(cuts[n], end - cuts[n]))"
    splits_df = (
        directories.repartition_by_size(byte_ranges_df, "name", "start")
        .select("*", candidates)
        .groupBy("name", "file_size")
        .agg(expr("sort_array(collect_list(struct(start, readings))) AS stretches"))
        .selectExpr("name", boundaries_sql)
        .selectExpr("name", f"inline({ranges_sql}) AS (start, size)")
    )
    content = _map_byte_ranges(root, _read_split, pa.binary()).alias("content")
    return directories.repartition_by_size(
        checkpoint_df(splits_df), "name", "start"
    ).select("name", content)


def _map_byte_ranges(root: str, read_fn: Callable, return_type: pa.DataType) -> Column:
    """Return a column that opens each row's file `name` and calls `read_fn(file, start, size)`."""

    @arrow_udf(from_arrow_type(return_type))
    def read_ranges(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        fs, base_path = directories.resolve_filesystem(root)
        for columns in batches:
            for name, start, size in zip(*(column.to_pylist() for column in columns)):
                with io.BufferedReader(
                    fs.open_input_file(f"{base_path}/{name}")
                ) as file:
                    yield pa.array([read_fn(file, start, size)], return_type)

    return read_ranges("name", "start", "size")


def _scan_boundary_candidates(file: IO[bytes], start: int, size: int) -> list[dict]:
    """Return a byte range's first record offset and final quote state for both starting states.

    The first candidate assumes that the range starts outside a quoted field, the second inside.
    """
    end_offset = _seek_line_start(file, start + size)
    start_offset = _seek_line_start(file, start)
    chunk = file.read(end_offset - start_offset)
    unquoted_chunk = chunk if start else chunk.removeprefix(codecs.BOM_UTF8)
    quoted_chunk = b'"' + chunk
    partial_record = _RECORD_PATTERN.match(quoted_chunk)
    return [
        {
            "cut": start_offset,
            "ends_inside": not _RECORDS_PATTERN.fullmatch(unquoted_chunk),
        },
        {
            "cut": partial_record and start_offset + partial_record.end() - 1,
            "ends_inside": not _RECORDS_PATTERN.fullmatch(quoted_chunk),
        },
    ]


def _seek_line_start(file: IO[bytes], offset: int) -> int:
    """Seek to the first line that starts at or after `offset` and return its position."""
    file.seek(max(offset - 1, 0))
    if offset:
        file.readline()
    return file.tell()


def _read_split(file: IO[bytes], start: int, size: int) -> bytes:
    file.seek(start)
    records, header = file.read(size), io.StringIO()
    if start:
        file.seek(0)
        # A malformed header is reported when the first split is parsed.
        with suppress(csv.Error, ValueError):
            csv.writer(header).writerow(next(csv_lines(file), []))
    return header.getvalue().encode() + records
