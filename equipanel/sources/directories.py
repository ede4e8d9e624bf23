"""Distributed file listing and reading on the executors.

Spark's built-in file sources collect all file names on the driver, ignore those that start with
`_` or `.`, and skip empty files. Every download must be accounted for, so files are read through
PyArrow instead, which supports mounted disks, HDFS, S3, Google Cloud Storage and Azure. Each `root`
is a fully qualified path, as returned by `filesystem.qualify_path`.
"""

import posixpath
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_schema

from equipanel.session import checkpoint_df, get_shuffle_partitions
from equipanel.sources import filesystem

_LISTING_SCHEMA = pa.schema(
    {"name": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_TASK = 64 << 20


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files under `root` with their relative `name`, `size` and `modified` time.

    Directories are traversed breadth-first, with each level listed in parallel across tasks.
    """

    def list_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = resolve_filesystem(root)
        entries = (
            {
                "name": posixpath.join(directory, info.base_name),
                "modified": info.mtime_ns,
            }
            | {"size": info.size if info.is_file else None}
            for batch in batches
            for directory in batch["name"].to_pylist()
            for info in fs.get_file_info(
                arrow_fs.FileSelector(f"{base_path}/{directory}", True)
            )
        )
        for chunk in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), _LISTING_SCHEMA)

    dirs_df = spark.range(1, numPartitions=1).selectExpr("'' AS name")
    files_df = None
    while True:
        entries_df = checkpoint_df(
            dirs_df.mapInArrow(list_dirs, from_arrow_schema(_LISTING_SCHEMA))
        )
        new_files_df = entries_df.where("size IS NOT NULL")
        files_df = files_df.union(new_files_df) if files_df else new_files_df
        dirs_df = entries_df.where("size IS NULL").select("name")
        if dirs_df.isEmpty():
            return files_df
        dirs_df = dirs_df.repartition(get_shuffle_partitions(spark), "name")


def glob_files(spark: SparkSession, pattern: str) -> tuple[str, DataFrame]:
    """Return the root directory and the files matching a path or glob, in `list_files` format."""
    pattern = filesystem.qualify_path(spark, pattern)
    fs, path = resolve_filesystem(pattern)
    if (info := fs.get_file_info(path)).is_file:
        entry = {"name": info.base_name, "size": info.size, "modified": info.mtime_ns}
        files_df = spark.createDataFrame(pa.Table.from_pylist([entry], _LISTING_SCHEMA))
        return posixpath.dirname(pattern), files_df
    root, glob = re.fullmatch(r"([^*?\[{]*)/(.*)", pattern, re.DOTALL).groups()
    return root, list_files(spark, root).where(
        col("name").rlike(rf"\A{_glob_to_regex(glob)}\z")
    )


def repartition_by_size(files_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, choosing the partition count from the total `size` before any read."""
    n_partitions = (files_df.agg(F.sum("size")).first()[0] or 0) // _BYTES_PER_TASK
    min_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    return checkpoint_df(files_df.repartition(max(n_partitions, min_partitions), *keys))


def read_file_content(root: str, name_col: Column | str) -> Column:
    """Return a column with the bytes of a file under `root`, opened only if the plan uses it."""

    @arrow_udf("binary")
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, base_path = resolve_filesystem(root)
        for names in batches:
            for file_name in names.to_pylist():
                with fs.open_input_file(f"{base_path}/{file_name}") as file:
                    yield pa.array([file.read()], pa.binary())

    return read(name_col)


def resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve an absolute path or URI to a filesystem and a literal (not URL-decoded) path in it."""
    base_uri, fs_path = re.fullmatch(
        r"(?:file:(?://)?|(\w+://[^/]*))?(.*)", path, re.DOTALL
    ).groups()
    if not base_uri:
        return arrow_fs.LocalFileSystem(), fs_path.rstrip("/")
    fs, base_path = arrow_fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", base_uri) + "/"
    )
    return fs, base_path.rstrip("/") + fs_path.rstrip("/")


def _glob_to_regex(glob: str) -> str:
    def translate(token: re.Match) -> str:
        if choices := token["choices"]:
            return f"(?:{'|'.join(map(_glob_to_regex, choices.split(',')))})"
        if token["set"]:
            return token["set"].replace("[!", "[^")
        return {"*": "[^/]*", "?": "[^/]"}.get(token[0]) or re.escape(token[0])

    return re.sub(r"(?s)\{(?P<choices>[^{}]+)\}|(?P<set>\[[^\]]+\])|.", translate, glob)
