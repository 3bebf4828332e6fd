"""Bounded samples of documents for fitting models: so many documents, each with its whole text."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmetrics.llm.storage import stored


def _texts_of(docs: DataFrame, ids: DataFrame, *columns: str) -> Iterator:
    """Rows with a text whose id is in ``ids``, a small table: texts stay where they are, but for those chosen."""
    rows = docs.join(stored(ids, "sample"), "doc_id", "left_semi").where(F.length("text") > 0)
    # Of rows that repeat an id one is enough.
    rows = rows.groupBy("doc_id", *columns).agg(F.min("text").alias("text"))
    return rows.orderBy("doc_id", *columns).toLocalIterator()


def labelled_sample(docs: DataFrame, label: str, per_label: int) -> Iterator[tuple[str, object]]:
    """Texts of up to ``per_label`` documents of each label value, as ``(text, label)`` pairs.

    The documents are those with the smallest hash of their id, so reruns fit the same model. Rows
    without text or label are left out.
    """
    labelled = docs.where(F.col(label).isNotNull() & (F.length("text") > 0))
    chosen = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = labelled.select("doc_id", label).withColumn("rank", F.row_number().over(chosen)).where(F.col("rank") <= per_label)
    for row in _texts_of(labelled, ids.select("doc_id").distinct(), label):
        yield row["text"], row[label]


def sampled_texts(docs: DataFrame, n_docs: int) -> Iterator[str]:
    """Texts of the ``n_docs`` documents with the smallest hash of their id, but for those without text."""
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_docs)
    for row in _texts_of(docs, ids):
        yield row["text"]
