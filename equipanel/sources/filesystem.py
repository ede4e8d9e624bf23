"""File system operations that the DataFrame API lacks, for any file system Spark supports.

They use the session's Hadoop client, so paths and credentials are the same as for reads.
"""

import shutil
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from itertools import accumulate

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it is missing or is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.isDirectory(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Fetch all entries in one Py4J call; iterating would take several calls per entry.
    joined = spark._jvm.scala.collection.mutable.ArraySeq.make(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory to `target`, which must not already exist."""
    fs, source = _resolve_hadoop_path(spark, path)
    _, destination = _resolve_hadoop_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Could not move {path} to {target}.")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with its scheme and host so that it resolves the same on every executor."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def concatenate(spark: SparkSession, paths: Sequence[str], target: str) -> None:
    """Concatenate files, in order, into a new file on the same file system.

    On a mounted file system, tasks copy the files to their byte offsets in parallel. Other file
    systems allow only one writer per file, so the bytes are streamed through a small buffer.
    """
    fs, destination = _resolve_hadoop_path(spark, target)
    sources = [_resolve_hadoop_path(spark, path)[1] for path in paths]
    if fs.getUri().getScheme() != "file":
        copy_bytes = spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
        with closing(fs.create(destination, False)) as output_stream:
            for source in sources:
                with closing(fs.open(source)) as input_stream:
                    copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES, False)
        return

    local_target, *local_sources = (
        fs.pathToFile(p).getPath() for p in (destination, *sources)
    )
    offsets = accumulate(
        (fs.getFileStatus(source).getLen() for source in sources), initial=0
    )

    def copy_to_offset(path_and_offset: tuple[str, int]) -> None:
        path, offset = path_and_offset
        with open(path, "rb") as source_file, open(local_target, "r+b") as target_file:
            target_file.seek(offset)
            shutil.copyfileobj(source_file, target_file, _COPY_BUFFER_BYTES)

    fs.getRawFileSystem().create(destination, False).close()
    num_tasks = min(len(local_sources), spark.sparkContext.defaultParallelism) or 1
    spark.sparkContext.parallelize(
        list(zip(local_sources, offsets)), num_tasks
    ).foreach(copy_to_offset)


def publish_file(spark: SparkSession, path: str, target: str) -> None:
    """Replace `target` with a completed file by renaming it, falling back to a copy."""
    fs, source = _resolve_hadoop_path(spark, path)
    _, destination = _resolve_hadoop_path(spark, target)
    if fs.getUri().getScheme() == "file":
        # Avoid writing a checksum file, which would go stale if the target is edited manually.
        fs = fs.getRawFileSystem()
    if not fs.rename(source, destination):
        copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
        copy(fs, source, fs, destination, False, True, fs.getConf())


class ManagedDirectories:
    """Tracks the directories created by this run so that it never deletes any others."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def claim(self, spark: SparkSession, path: str) -> None:
        """Register a directory that is about to be created, unless the path already exists."""
        if not exists(spark, path):
            self._paths.add(path)

    def remove(self, spark: SparkSession, path: str) -> None:
        """Delete a directory if this run created it."""
        if path in self._paths:
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique directory path starting with `prefix`, and delete the directory on exit."""
    managed_dirs = ManagedDirectories()
    path = f"{prefix}-{uuid.uuid4().hex}"
    managed_dirs.claim(spark, path)
    try:
        yield path
    finally:
        managed_dirs.remove(spark, path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
