"""Token counts through a lasting cache keyed by content and tokenizer version.

The cache is a Parquet table of content digests and counts, one partition per tokenizer file
(named by the file's own digest). Texts whose digest is in the cache are never encoded again;
of the others each distinct text is encoded once and its count appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmetrics.llm.text_hashing import CHUNK_BYTES
from chainmetrics.llm.tokenizing import task_encoder

_COUNTS = "digest binary, n_tokens long"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file; another file, or a changed one, has other counts."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()[:16]


def content_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _cached(spark: SparkSession, folder: str) -> DataFrame:
    try:
        counts = spark.read.schema(_COUNTS).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _COUNTS)
    # A rerun after a stop may have appended a count twice.
    return counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _count(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with task_encoder(tokenizer_path, len) as encoder:
            for batch in batches:
                size = max(1, int(len(batch) * CHUNK_BYTES / (1 + batch["text"].str.len().sum())))
                for start in range(0, len(batch), size):
                    part = batch.iloc[start : start + size]
                    yield pd.DataFrame(
                        {"digest": part["digest"], "n_tokens": [sum(v) for v in encoder.values(part["text"])]}
                    )

    return rows.mapInPandas(count, _COUNTS)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_folder: str) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null texts count as empty,
    and an empty text has no tokens. No begin, end or padding tokens are counted.
    """
    spark = docs.sparkSession
    folder = f"{cache_folder.rstrip('/')}/tokenizer={tokenizer_version(tokenizer_path)}"
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), content_digest(text).alias("digest"))
    # One document stands for each distinct missing text, so hot texts do not meet in one task.
    missing = keyed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    missing = missing.join(_cached(spark, folder), "digest", "left_anti")
    texts = docs.select("doc_id", text.alias("text"), content_digest(text).alias("digest"))
    first = F.col("t.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("t.digest") == F.col("m.digest"))
    texts = texts.alias("t").join(missing.alias("m"), first, "left_semi").select("digest", "text")
    _count(texts, tokenizer_path).write.mode("append").parquet(folder)
    return keyed.join(_cached(spark, folder), "digest").select("doc_id", "n_bytes", "n_tokens")
