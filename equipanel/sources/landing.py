"""List, select and decode the downloaded files in the landing area.

Files are represented as rows of `path` and `content`, whether read from a directory or a table.
Paths are relative: `FOLDER/wb_ID.zip` or `FOLDER/unesco/ID.EXT`, one folder per delivery.
"""

from collections import deque
from collections.abc import Callable, Iterator
from itertools import batched, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnotnull,
    lit,
    regexp_replace,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from equipanel.catalog import UNESCO, WORLD_BANK, Catalog
from equipanel.errors import MissingInputError
from equipanel.functions.literals import typed_literal
from equipanel.operators.joins import lookup_join
from equipanel.schema import INT, STRING, build_schema
from equipanel.session import checkpoint_df
from equipanel.sources import directories, filesystem
from equipanel.sources.decoders import Line, download_lines

Landing = str | DataFrame
Decoder = Callable[[bytes, str], Iterator[Line]]

# Each publisher's file paths relative to a delivery folder, most preferred first.
_FILE_NAME_TEMPLATES = {
    WORLD_BANK: ("wb_{}.zip",),
    UNESCO: ("unesco/{}.xlsx", "unesco/{}.xls", "unesco/{}.csv"),
}

_BLOCK_SCHEMA = build_schema(
    error=STRING,
    block=INT,
    header=ArrayType(STRING),
    records=ArrayType(ArrayType(STRING)),
)
_RECORDS_PER_BLOCK = 2_000
_MAX_BUFFERED_BLOCKS = 25
_TASKS_PER_CORE = 4
_SOURCE_COLUMNS = ("path", "indicator_id", "file_format", "content")


def read_landing(spark: SparkSession, landing: Landing) -> DataFrame:
    """Read the `path` and `content` of every file in a landing directory or a table of files.

    Files in the landing root rather than in a delivery folder are assigned to the delivery `.`.
    `version` is a hash that changes when the file changes.
    """
    if isinstance(landing, DataFrame):
        return landing.select("path", "content", xxhash64("content").alias("version"))
    if not filesystem.exists(spark, landing):
        raise MissingInputError(f"There is no landing directory at {landing}.")
    root = filesystem.qualify_path(spark, landing)
    return directories.repartition_by_size(
        directories.list_files(spark, root), "name"
    ).select(
        regexp_replace("name", r"\A((unesco/)?[^/]+)\z", "./$1").alias("path"),
        directories.read_file_content(root, "name").alias("content"),
        xxhash64("size", "modified").alias("version"),
    )


def watch_landing(spark: SparkSession, directory: str) -> DataFrame:
    """Return a stream that emits `directory` once per micro-batch for `LandingStream` to rescan.

    Spark's file source is not used because it skips empty files and folders starting with `_`
    or `.`.
    """
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return rate_stream.select(lit(directory).alias("directory"))


def with_source_metadata(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Add each path's `folder`, `indicator_id`, `file_format` and `preference` (0 is best).

    The last three are null for files that do not match a catalog indicator.
    """
    metadata_by_name = {
        template.format(entry.indicator_id): {
            "indicator_id": entry.indicator_id,
            "file_format": template.rpartition(".")[2],
            "preference": preference,
        }
        for entry in catalog
        for preference, template in enumerate(
            _FILE_NAME_TEMPLATES.get(entry.source, ())
        )
    }
    map_type = (
        "map<string,struct<indicator_id:string,file_format:string,preference:int>>"
    )
    name_in_folder = expr("get(split(path, '/', 2), 1)")
    enriched = files.withColumns(
        {
            "folder": expr(
                "if(contains(path, '/'), substring_index(path, '/', 1), NULL)"
            ),
            "holds": try_element_at(
                typed_literal(metadata_by_name, map_type), name_in_folder
            ),
        }
    )
    return enriched.select(*files.columns, "folder", "holds.*")


def filter_candidate_files(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the files that match a catalog indicator, with the `with_source_metadata` columns."""
    return with_source_metadata(files, catalog).where("indicator_id IS NOT NULL")


def find_superseded_paths(candidates: DataFrame) -> DataFrame:
    """Return the paths superseded by a more preferred file for the same folder and indicator."""
    best_preference = F.min("preference").over(
        Window.partitionBy("folder", "indicator_id")
    )
    return (
        candidates.withColumn("best", best_preference)
        .where("preference > best")
        .select("path")
    )


def select_sources(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Select the file to load per folder and catalog indicator; `path` is null if there is none."""
    candidate = when(
        isnotnull("indicator_id"),
        struct("preference", "indicator_id", "path", "file_format"),
    )
    # Unmatched files are not collected, so a folder's list has at most three entries per indicator.
    candidates_by_folder = (
        with_source_metadata(files.select("path"), catalog)
        .where("folder IS NOT NULL")
        .groupBy("folder")
        .agg(sort_array(collect_list(candidate)).alias("candidates"))
    )
    indicator_candidates = expr(
        "filter(candidates, file -> file.indicator_id = indicator_id)"
    )
    return (
        candidates_by_folder.select("*", catalog.explode_ids())
        .withColumn("own", indicator_candidates)
        .selectExpr(
            "folder",
            "indicator_id",
            "get(own, 0).path AS path",
            "get(own, 0).file_format AS file_format",
            "bigint(size(own)) AS n_candidates",
        )
    )


def decode_selected_files(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Decode the files that `select_sources` selects into blocks.

    Selection uses only paths and is applied as a filter, so it does not shuffle file contents.
    """
    superseded = find_superseded_paths(
        filter_candidate_files(files.select("path"), catalog)
    )
    return decode_paths(
        filter_candidate_files(spread(files), catalog), superseded, "left_anti"
    )


def decode_paths(candidates: DataFrame, paths: DataFrame, how: str) -> DataFrame:
    """Decode the candidates with the given paths (`left_semi`), or all others (`left_anti`)."""
    selected = lookup_join(candidates, checkpoint_df(paths.select("path")), "path", how)
    return decode_files(selected.select(*_SOURCE_COLUMNS))


def decode_formats(files: DataFrame, catalog: Catalog, *formats: str) -> DataFrame:
    """Decode all candidates with the given extensions into blocks, including superseded ones."""
    candidates = filter_candidate_files(spread(files), catalog)
    return decode_files(
        candidates.where(col("file_format").isin(*formats)).select(*_SOURCE_COLUMNS)
    )


def spread(files: DataFrame) -> DataFrame:
    """Repartition files across all cores, unless the table already has enough partitions."""
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() >= _TASKS_PER_CORE * num_cores:
        return files
    return files.repartition(num_cores, "path")


def decode_files(files: DataFrame, decoder: Decoder = download_lines) -> DataFrame:
    """Decode each file's `content` into numbered blocks of `records`, each with the `header`.

    A readable file always yields block 0, even with no records. An unreadable file yields a single
    row with its `error`. Blocks keep rows small, so later steps can process a large file in
    parallel.
    """
    output_schema = build_schema(
        files.drop("content").schema, _BLOCK_SCHEMA
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata_rows = batch.drop_columns("content").to_pylist()
            for metadata, content in zip(metadata_rows, batch["content"]):
                for block in _decode_validated_blocks(
                    content.as_py(), metadata["file_format"], decoder
                ):
                    yield pa.RecordBatch.from_pylist([metadata | block], arrow_schema)

    return files.mapInArrow(decode_batches, output_schema)


def _decode_validated_blocks(
    content: bytes, file_format: str, decoder: Decoder
) -> Iterator[dict]:
    """Decode a whole file before returning any blocks, since an error anywhere invalidates it.

    A file with too many blocks to buffer is decoded a second time and streamed lazily.
    """
    try:
        blocks = _chunk_into_blocks(
            decoder(content, file_format) if content else iter(())
        )
        buffered = list(islice(blocks, _MAX_BUFFERED_BLOCKS))
        has_more = bool(deque(blocks, maxlen=1))
    except MemoryError:
        raise
    except Exception as error:
        # The ZIP, XML and CSV parsers raise many different exception types on corrupt input.
        return iter([{"error": f"{type(error).__name__}: {error}"}])
    return (
        _chunk_into_blocks(decoder(content, file_format))
        if has_more
        else iter(buffered)
    )


def _chunk_into_blocks(lines: Iterator[Line]) -> Iterator[dict]:
    header = next(lines, None)
    if header is None:
        raise ValueError("the file is empty")
    chunks = batched(lines, _RECORDS_PER_BLOCK)
    yield {"block": 0, "header": header, "records": next(chunks, ())}
    for block_index, records in enumerate(chunks, 1):
        yield {"block": block_index, "header": header, "records": records}
