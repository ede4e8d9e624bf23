"""Read publishers' tables by path or glob, as string columns named after the file headers.

These readers pair with `operators.tidy`. For a landing area with many heterogeneous files, use
`plans.harmonize` instead. Both use the same decoders, so a file is accepted or rejected by the same
rules regardless of its size or the other files in its directory.
"""

import io
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, explode, expr, posexplode, transform

from equipanel.errors import UnreadableFileError
from equipanel.functions.literals import typed_literal
from equipanel.functions.text import null_if_placeholder
from equipanel.session import new_scratch_path, get_conf_bytes, materialize_to_parquet
from equipanel.sources import decoders, directories
from equipanel.sources.csv_pieces import split_csv_files
from equipanel.sources.landing import Decoder, decode_files

_DECODERS: dict[str, Decoder] = {
    ".csv": lambda content, _: decoders.csv_lines(io.BytesIO(content)),
    ".xlsx": lambda content, _: decoders.workbook_lines(content),
    ".zip": lambda content, _: decoders.archive_lines(content),
}


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a .csv, .xlsx or .zip file, or a glob of them, with the reader for its extension."""
    return _align_by_header(decode_table(spark, path))


def read_csv_table(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of any size, aligning columns by header."""
    return _align_by_header(_decode(spark, path, _DECODERS[".csv"], in_pieces=True))


def read_zipped_csv(
    spark: SparkSession, path: str, prefix: str = "API_", header_row: int = 2
) -> DataFrame:
    """Read the first `prefix*.csv` member of each archive, aligning columns by header."""
    return _align_by_header(
        _decode(
            spark,
            path,
            lambda content, _: decoders.archive_lines(content, prefix, header_row),
        )
    )


def read_workbook(spark: SparkSession, path: str) -> DataFrame:
    """Read the first sheet of each .xlsx workbook, aligning columns by header."""
    return _align_by_header(_decode(spark, path, _DECODERS[".xlsx"]))


def decode_table(spark: SparkSession, path: str) -> DataFrame:
    """Decode a file or glob into blocks with per-file headers. Raise if any file is unreadable."""
    extension = PurePosixPath(path).suffix.lower()
    if extension not in _DECODERS:
        raise UnreadableFileError(
            f"Cannot read {path}: expected one of {', '.join(_DECODERS)}."
        )
    return _decode(spark, path, _DECODERS[extension], in_pieces=extension == ".csv")


def _decode(
    spark: SparkSession, path: str, decoder: Decoder, in_pieces: bool = False
) -> DataFrame:
    root, files = directories.glob_files(spark, path)
    if in_pieces:
        contents = split_csv_files(
            root, files, get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
        )
    else:
        content = directories.read_file_content(root, "name").alias("content")
        contents = directories.repartition_by_size(files, "name").select(
            "name", content
        )
    decoder_input = contents.selectExpr("name AS path", "'' AS file_format", "content")
    blocks = materialize_to_parquet(
        decode_files(decoder_input, decoder), new_scratch_path(spark, "decoded")
    )

    block_count, first_error = blocks.selectExpr(
        "count(*)", "min(concat(path, ': ', error))"
    ).first()
    if first_error:
        raise UnreadableFileError(f"Cannot read {root}/{first_error}")
    if not block_count:
        raise UnreadableFileError(f"Cannot read {path}: there is no such file.")
    return blocks


def _align_by_header(blocks: DataFrame) -> DataFrame:
    min_positions = (
        blocks.select(posexplode("header"))
        .groupBy("col")
        .agg(F.min("pos").alias("pos"))
    )
    column_names = [
        name for _, name in sorted(min_positions.select("pos", "col").collect())
    ]
    positions = transform(
        typed_literal(column_names, "array<string>"),
        lambda name: array_position("header", name).cast("int") - 1,
    )
    records = blocks.withColumn("at", positions).select(
        "at", explode("records").alias("record")
    )
    columns = (expr(f"get(record, at[{i}])") for i in range(len(column_names)))
    return records.select(*map(null_if_placeholder, columns)).toDF(*column_names)
