"""Labelled rows for classifiers: which may be learnt from, and a bounded sample of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels are only for evaluation."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def training_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows (doc_id, text, label) that are not held out.

    Rows without a label are left out. The sample is the same in every run: labelled ids are
    taken in the order of a hash, and only this bounded list is sent to the executors.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & ~is_held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
