"""From raw documents to a training mix in token files.

Each stage takes ``(spark, docs, folder)``, where ``folder`` has the tables that go with the documents, and
returns what the next stage works on. All but the last return the columns of ``docs``. ``run`` writes every
stage's result as a table in the cluster's shared folder and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmetrics.llm.decontaminate import find_contamination
from chainmetrics.llm.language_id import UNDETERMINED, fit_languages, language_of
from chainmetrics.llm.mixing import mixed_documents
from chainmetrics.llm.near_duplicates import NearDuplicateSettings, near_duplicates
from chainmetrics.llm.queries import tokenizer_file
from chainmetrics.llm.storage import stored
from chainmetrics.llm.token_files import read_token_files, write_token_files
from chainmetrics.plans.workspace import new_run_folder
from chainmetrics.tables import read_table

# A near copy shares four in five of its word runs; 24 of 48 equal hashes miss fewer than one such link in a million.
NEAR_COPIES = NearDuplicateSettings(percent=80, min_matches=24)


def _told_apart(docs: DataFrame) -> DataFrame:
    """``docs`` as ``(row, doc_id, text, repeated)``, with an id of its own for each text whose ``doc_id`` is null or also has other texts.

    ``row`` has all columns as they were, so none can clash. New ids are hashes above 2^62, so of near copies one with a usual id stays.
    ``repeated`` marks rows whose ``doc_id`` is null or that of other rows too.
    """
    text_hash = F.xxhash64("text")
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("rows"), (F.min(text_hash) != F.max(text_hash)).alias("several"))
    ids = stored(ids.where("doc_id IS NOT NULL AND rows > 1").select("doc_id", "several"), "repeated-ids")
    rows = docs.select(F.struct("*").alias("row"), "doc_id").join(ids, "doc_id", "left")
    own_id = F.shiftrightunsigned(F.xxhash64("doc_id", "row.text"), 2) + F.lit(1 << 62)
    return rows.select(
        "row", F.when(F.col("doc_id").isNull() | F.col("several"), own_id).otherwise(F.col("doc_id")).alias("doc_id"),
        F.col("row.text").alias("text"), (F.col("doc_id").isNull() | F.col("several").isNotNull()).alias("repeated"),
    )


def _without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows told apart, without those whose ``doc_id`` is rejected. Texts stay in place if few are."""
    return rows.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no known language: null texts and texts without a letter."""
    model = fit_languages(docs)
    if model is None:
        # No row names a language to learn, so only the text itself can tell.
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(F.col("text"), model)["lang_pred"] != UNDETERMINED)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows that repeat it."""
    rows = _told_apart(docs)
    kept = _without(rows, near_duplicates(rows, NEAR_COPIES).where(~F.col("kept")))
    once = kept.where("repeated").dropDuplicates(["doc_id"])
    return kept.where("NOT repeated").select("row.*").unionByName(once.select("row.*"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that have a passage of the benchmark."""
    rows = _told_apart(docs)
    found = find_contamination(rows, read_table(spark, folder, "benchmark"))
    return _without(rows, found.where("contaminated")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the training mix reads it, in training order."""
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files in the order of the stored ``docs``; return each document's place, length and checksum."""
    files = new_run_folder(spark, "token-files")
    stored_order = [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    write_token_files(docs, tokenizer_file("word_bpe_49k.json"), files, order=stored_order)
    n_tokens = (F.length("ids") / 4).cast("long")
    return read_token_files(spark, files).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("source mix", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
