"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, parts: int) -> F.Column:
    """The document's fold, 0 to parts - 1: CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """At most `rows` labelled documents as (text, label): those first by a hash
    of the id, so any scale and partitioning picks without bias. Rows without
    id, text or label are left out."""
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("text", "label")
