"""End-to-end tests of the five pipeline stages, on a corpus with a test case for each stage."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.comparison import rows
from tests.llm.corpus import documents, prose
from tests.samples import make_df


def lines(seed: int, count: int) -> str:
    return "\n".join(prose(1_000 * seed + i, 25) for i in range(count))


LEAK, ONE_LINE = prose(1, 30), prose(2, 3_000)
CLEAN_DOCS = {doc_id: lines(doc_id, 4) for doc_id in range(1, 61)} | {61: ONE_LINE}
# Synthetic texts, deliberately corrupted for the test.
LOW_QUALITY_DOCS = {
    doc_id: lines(doc_id, 4).upper().replace(" ", "!! ") for doc_id in range(100, 130)
}
INJECTED_DOCS = {
    200: None,
    201: CLEAN_DOCS[1],
    202: f"{CLEAN_DOCS[2]}\n{lines(202, 2)}",
    203: f"{ONE_LINE} again",
    204: f"{lines(204, 3)} {LEAK}",
}


def write_tables(spark, tables_dir, records, labels, benchmark_items) -> str:
    docs_df = documents(spark, records).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{tables_dir}/documents.parquet")
    make_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tables_dir}/labels.parquet"
    )
    make_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{tables_dir}/benchmark.parquet"
    )
    return str(tables_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, no_broadcast):
    records = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
        (5, CLEAN_DOCS[5]),
    ]
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    tables_dir = write_tables(spark, tmp_path, records, labels, [(1, LEAK)])
    packed_df = corpus_pipeline.run(spark, tables_dir, f"{tmp_path}/out")

    input_df = spark.read.parquet(f"{tables_dir}/documents.parquet")
    remaining_ids = sorted(doc_id for doc_id, _ in records)
    removed_by_stage = [[*LOW_QUALITY_DOCS, 200], [201], [5, 203], [204]]
    for stage_number, ((name, _), removed_ids) in enumerate(
        zip(corpus_pipeline.STAGES, removed_by_stage), 1
    ):
        for doc_id in removed_ids:
            remaining_ids.remove(doc_id)
        stage_df = spark.read.parquet(f"{tmp_path}/out/{stage_number}_{name}")
        assert stage_df.dtypes == input_df.dtypes
        assert sorted(row.doc_id for row in stage_df.collect()) == remaining_ids, name

    deduplicated_text = lines(202, 2)
    assert rows(stage_df.filter("doc_id = 202"), "text", "n_chars") == [
        (deduplicated_text, len(deduplicated_text))
    ]
    assert (
        sorted(row.doc_id for row in packed_df.filter("piece = 0").collect())
        == remaining_ids
    )
    with pytest.raises(Exception, match="already exists"):
        corpus_pipeline.run(spark, tables_dir, f"{tmp_path}/out")


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
