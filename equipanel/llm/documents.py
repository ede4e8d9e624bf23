"""Helpers for building document join keys and joining per-document findings back to source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, xxhash64

from equipanel.operators.joins import fits_broadcast
from equipanel.session import checkpoint_df


def document_key() -> Column:
    """Return a `key` struct that sorts by id, nulls first, and distinguishes texts sharing an id."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def join_findings(documents: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join documents to findings on `key`, nesting the document columns in a `row` struct.

    Findings are broadcast if they are small enough, which avoids shuffling the texts. Otherwise
    a shuffle hash join shuffles the texts once, without sorting them.
    """
    findings = checkpoint_df(findings)
    strategy = "broadcast" if fits_broadcast(findings) else "shuffle_hash"
    keyed_documents = documents.select(struct("*").alias("row"), document_key())
    return keyed_documents.join(findings.hint(strategy), "key", how)
