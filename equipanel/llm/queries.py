"""Corpus queries with production settings, over a directory of tables stored as `NAME.parquet`.

- `documents`: `doc_id`, `text`, `lang`, `source`, `n_chars`
- `labels`: `doc_id`, `quality`, `toxic`
- `benchmark`: `item_id`, `text`
- `pages`: `page_id`, `url`, `html`
- `embeddings`: `vec_id`, `embedding`

Vocabulary files are read from the directory set in the `TOKENIZER_DIR` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, length, sha1

from equipanel.llm import warc
from equipanel.llm.decontamination import find_contamination
from equipanel.llm.encoding import tokenize_into_pieces
from equipanel.llm.language_id import LanguageIdentifier
from equipanel.llm.line_dedup import dedup_lines
from equipanel.llm.neighbours import build_index, search_index
from equipanel.llm.packing import pack_pieces
from equipanel.llm.quality import QualityClassifier
from equipanel.llm.simhash import near_duplicate_groups
from equipanel.llm.token_counts import UnigramVocabulary, count_tokens
from equipanel.session import new_scratch_path
from equipanel.sources.tables import InputTables

SEQUENCE_TOKENS = 1_024
END_OF_DOCUMENT = 2


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip all pages through WARC and return each page's record and payload metadata."""
    scratch_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        InputTables(spark, tables_dir).read("pages"), f"{scratch_dir}/warc"
    )
    entries = warc.scan_archives(spark, f"{scratch_dir}/warc").withColumns(
        {
            "page_id": col("headers")[warc.PAGE_ID_FIELD.lower()].cast("long"),
            "payload_bytes": length("payload").cast("long"),
            "payload_digest": sha1("payload"),
        }
    )
    metadata_df = entries.drop("headers", "http_headers", "payload")
    records = warc.quarantine_gaps(metadata_df, f"{scratch_dir}/quarantine")
    return warc.resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "if(record_type = 'revisit', original.payload_bytes, payload_bytes) AS payload_bytes",
        "if(record_type = 'revisit', original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "url",
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens in each document using a 32,000-piece vocabulary."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        _vocabulary_path("piece_bpe_32k.model")
    )
    documents = InputTables(spark, tables_dir).read("documents")
    return documents.select(
        "doc_id", count_tokens("text", vocabulary).alias("n_tokens")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five nearest neighbours, excluding itself, of each vector with `vec_id % 50 = 0`."""
    embeddings = InputTables(spark, tables_dir).read("embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter("vec_id % 50 = 0"), k=5
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = InputTables(spark, tables_dir).read("documents")
    held_out = _is_held_out(2, of=4)
    prediction = LanguageIdentifier.fit(documents.filter(~held_out)).predict("text")
    return documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).selectExpr("doc_id", "held_out", "guess.language AS lang_pred", "guess.score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the placement of each piece."""
    return packing_manifest(InputTables(spark, tables_dir).read("documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(InputTables(spark, tables_dir).read("documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove spans of three or more lines that already occur earlier in the corpus."""
    return dedup_lines(InputTables(spark, tables_dir).read("documents")).selectExpr(
        "doc_id",
        "text",
        "aggregate(removed, 0L, (n, span) -> n + span.end - span.start) AS n_lines_removed",
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, number, regexp_replace(line, '^[ \t\r\f\v]+|[ \t\r\f\v]+$', '', 'g') AS content
    FROM lines WHERE content != ''
), windows AS (
    SELECT doc_id, number AS opening, lead(number, 2) OVER own AS closing,
        [content, lead(content) OVER own, lead(content, 2) OVER own] AS contents
    FROM filled WINDOW own AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    FROM windows WHERE closing IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, opening) > 1
), covered AS (
    SELECT DISTINCT doc_id, unnest(generate_series(opening, closing)) AS number, true AS gone
    FROM later
), rebuilt AS (
    SELECT doc_id, count(gone) AS n_gone,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS kept
    FROM lines LEFT JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, kept AS text, coalesce(n_gone, 0) AS n_lines_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find document passages that match a benchmark item, allowing for a few changed words."""
    tables = InputTables(spark, tables_dir)
    return find_contamination(tables.read("documents"), tables.read("benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    tables = InputTables(spark, tables_dir)
    score = quality_classifier(tables).score("text")
    return (
        tables.read("documents")
        .select("doc_id", _is_held_out(1, of=3).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def quality_classifier(tables: InputTables) -> QualityClassifier:
    """Train the classifier for `quality_scores`, reserving the held-out labels for evaluation."""
    labels = tables.read("labels").filter(~_is_held_out(1, of=3))
    return QualityClassifier.fit(tables.read("documents"), labels)


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Pack documents and return each piece's placement, with a checksum replacing its token ids."""
    tokenizer_path = _vocabulary_path("byte_bpe_50k.json")
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _is_held_out(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _vocabulary_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
