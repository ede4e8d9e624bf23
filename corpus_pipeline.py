"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the
label and benchmark tables. Every stage except the last preserves its input columns, regardless of
their names. The logic depends only on `doc_id` and `text`, so nulls in other columns pass through.
Empty input produces empty output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from equipanel.llm.decontamination import remove_contaminated
from equipanel.llm.line_dedup import remove_repeated_lines
from equipanel.llm.queries import packing_manifest, quality_classifier
from equipanel.llm.simhash import remove_near_duplicates
from equipanel.session import new_scratch_path
from equipanel.sources.tables import InputTables

log = logging.getLogger(__name__)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null or empty text.

    A score of exactly 0.5 passes. Duplicate rows are either all kept or all dropped.
    """
    return quality_classifier(InputTables(spark, sf_dir)).keep_good(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line sequences, drop documents left empty, and recompute `n_chars`.

    The occurrence with the smallest id is kept (nulls first). Null and empty texts pass through
    unchanged, and duplicate rows get the same output text.
    """
    return remove_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row per SimHash group: the document with the smallest id.

    Null and empty texts form one group. A null id is kept only if its group has no non-null id.
    """
    return remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark, including all their duplicates.

    Null and empty texts never match and are kept.
    """
    return remove_contaminated(docs, InputTables(spark, sf_dir).read("benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token sequence.

    A null or empty text is a single EOS token. All rows are packed, even duplicates and null ids.
    """
    return packing_manifest(docs)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage's output is written as Parquet to a new subdirectory of `output_dir` (by default a
    directory in `spark.checkpoint.dir`) and read back, so losing an executor never triggers
    recomputation of an earlier stage.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = InputTables(spark, sf_dir).read("documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        path = f"{base_dir}/{stage_number}_{name}"
        result = stage(spark, docs, sf_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
        log.info("Stage %s is stored at %s.", name, path)
    return docs
