"""Safe overwrites that only ever replace a previous version of the same output.

Spark's overwrite mode clears any directory it is given, so a mistyped or swapped path could delete
the downloads or the store. Each output directory therefore has a marker file that names its kind.
"""

import posixpath
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if, lit

from equipanel.session import cached
from equipanel.sources import filesystem

_TEMPORARY_DIR = "_temporary"


def overwrite_output(
    df: DataFrame,
    path: str,
    kind: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    **options: str | bool,
) -> int:
    """Overwrite `path` with `df` and return the row count.

    The directory must be new, empty or a previous output of the same `kind`.
    """
    spark, marker = df.sparkSession, f"_holds_{kind}"
    _require_replaceable(spark, path, marker, partition_by)

    def write(output_df: DataFrame) -> None:
        writer = output_df.write.option("partitionOverwriteMode", "static")
        writer.save(path, file_format, "overwrite", list(partition_by), **options)

    [row_count] = write_with_counts(df, write, lit(True))
    filesystem.touch(spark, f"{path}/{marker}")
    return row_count


def write_unless_empty(
    df: DataFrame, path: str, write_fn: Callable[[DataFrame, str], int]
) -> int:
    """Write `df` with `write_fn`, leaving `path` untouched if `df` is empty.

    `write_fn` must return the row count. Rows are computed once and written once, whether or not
    `path` already exists.
    """
    spark = df.sparkSession
    if filesystem.exists(spark, path):
        with cached(df):
            return 0 if df.isEmpty() else write_fn(df, path)
    with sibling_staging_dir(spark, path) as staging_dir:
        if row_count := write_fn(df, f"{staging_dir}/output"):
            filesystem.move(spark, f"{staging_dir}/output", path)
        return row_count


def sibling_staging_dir(spark: SparkSession, path: str) -> AbstractContextManager[str]:
    """Return a context manager for a hidden staging directory on the same file system as `path`."""
    parent = posixpath.dirname(path.rstrip("/"))
    return filesystem.temporary_folder(spark, posixpath.join(parent, ".staging"))


def write_with_counts(
    df: DataFrame, write_fn: Callable[[DataFrame], None], *conditions: Column
) -> list[int]:
    """Write `df` and count the rows matching each condition in the same pass."""
    observation = Observation()
    metrics = {f"n{i}": count_if(condition) for i, condition in enumerate(conditions)}
    write_fn(
        df.observe(
            observation,
            count("*"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
    )
    return [observation.get.get(name, 0) for name in metrics]


def _require_replaceable(
    spark: SparkSession, path: str, marker: str, partition_by: Sequence[str]
) -> None:
    if filesystem.is_file(spark, path):
        raise FileExistsError(f"{path} is a file; it is not replaced.")
    names = filesystem.list_dir(spark, path)
    # An interrupted write leaves a temporary directory but no marker.
    is_previous_output = marker in names or _TEMPORARY_DIR in names
    prefixes = ("part-", *(f"{column}=" for column in partition_by))
    for name in names:
        base_name = (
            name[1:-4] if name.startswith(".") and name.endswith(".crc") else name
        )
        is_output_entry = base_name.startswith(prefixes) or base_name in (
            marker,
            _TEMPORARY_DIR,
            "_SUCCESS",
        )
        if not (is_previous_output and is_output_entry):
            raise FileExistsError(f"{path} holds {name}, which this job did not write.")
