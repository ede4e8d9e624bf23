"""Corpus-wide deduplication of repeated line sequences, using only built-in Spark functions.

Every window of consecutive lines (three by default) is hashed. The first occurrence of each
window, ordered by document id and then by line number, is kept. Lines covered by later occurrences
are merged into spans and removed.

Text is split on line feeds, and lines are compared after trimming whitespace. Blank lines do not
count towards a window and are removed only if they fall inside a removed window. Null texts and
texts with fewer non-blank lines than the window are never changed. Rows with the same id and text
are treated as one document and get the same result; null ids sort first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from equipanel.llm.documents import document_key, join_findings
from equipanel.operators.joins import lookup_join
from equipanel.session import checkpoint_df

_WHITESPACE = " \t\r\f\v"


def dedup_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Return each row's `doc_id`, deduplicated `text`, and `removed` line spans.

    Each span is a zero-based range of lines from `start` (inclusive) to `end` (exclusive).
    A text becomes empty if all its lines are removed.
    """
    return _apply_line_dedup(documents, window_size).select(
        "row.doc_id", "text", "removed"
    )


def remove_repeated_lines(documents: DataFrame, window_size: int = 3) -> DataFrame:
    """Deduplicate `text`, preserving all columns and dropping documents that become blank."""
    became_blank = (size("removed") > 0) & ~col("text").rlike(f"[^{_WHITESPACE}\n]")
    output_rows = when(~became_blank, array(col("row").withField("text", col("text"))))
    # Use a generator, since a filter would be pushed down and rebuild each text a second time.
    return _apply_line_dedup(documents, window_size).select(inline(output_rows))


def _apply_line_dedup(documents: DataFrame, window_size: int) -> DataFrame:
    joined = join_findings(
        documents, _find_duplicate_spans(documents, window_size), "left"
    )
    lines = when(isnotnull("removed"), split("row.text", "\n"))
    return joined.withColumn("lines", lines).select(
        "row",
        coalesce(_remove_spans(col("lines"), col("removed")), "row.text").alias("text"),
        coalesce("removed", array()).alias("removed"),
    )


def _find_duplicate_spans(documents: DataFrame, window_size: int) -> DataFrame:
    """Return the merged spans to remove per document `key`, shuffling only hashes and positions."""
    windows = checkpoint_df(_hash_line_windows(documents, window_size))
    position = struct("key", "start")
    first_occurrences = checkpoint_df(
        windows.groupBy("hash", "check")
        .agg(F.min(position).alias("first"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    duplicates = lookup_join(windows, first_occurrences, ["hash", "check"]).filter(
        position > col("first")
    )
    spans = sort_array(collect_set(struct("start", "end"))).alias("spans")
    return (
        duplicates.groupBy("key")
        .agg(spans)
        .select("key", _merge_spans(col("spans")).alias("removed"))
    )


def _hash_line_windows(documents: DataFrame, window_size: int) -> DataFrame:
    """Return each window's span and two independent 64-bit hashes, as one would collide at scale."""
    if window_size < 1:
        raise ValueError("A window needs at least one line.")
    numbered_lines = transform(
        split("text", "\n"),
        lambda line, line_number: struct(
            btrim(line, lit(_WHITESPACE)).alias("content"), line_number.alias("number")
        ),
    )
    lines = col("lines")

    def hash_window(first_line: Column, index: Column) -> Column:
        contents = [lines[index + offset]["content"] for offset in range(window_size)]
        return struct(
            xxhash64(*contents).alias("hash"),
            xxhash64(lit(1), *contents).alias("check"),
            first_line["number"].alias("start"),
            (lines[index + (window_size - 1)]["number"] + 1).alias("end"),
        )

    start_lines = F.slice(lines, 1, greatest(size(lines) - (window_size - 1), lit(0)))
    non_blank_lines = F.filter(
        numbered_lines, lambda line: line["content"] != ""
    ).alias("lines")
    return documents.select(document_key(), non_blank_lines).select(
        "key", inline(transform(start_lines, hash_window))
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""
    first_spans = F.filter(spans, lambda span, i: _has_gap(get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: _has_gap(span, get(spans, i + 1)))
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _has_gap(prev_span: Column, next_span: Column) -> Column:
    return coalesce(prev_span["end"] < next_span["start"], lit(True))


def _remove_spans(lines: Column, spans: Column) -> Column:
    """Rebuild the text from the lines outside the given spans."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(size(lines)))
    retained_segments = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return array_join(flatten(retained_segments), "\n")
