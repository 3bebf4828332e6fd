"""Runners of the corpus operators over a folder of tables; each takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmetrics.llm.decontaminate import find_contamination
from chainmetrics.llm.fill_in_middle import digests, fill_in_middle, restored
from chainmetrics.llm.fingerprints import fingerprint_edits
from chainmetrics.llm.html_text import extract_main_text
from chainmetrics.llm.language_id import fit_languages, identify_languages
from chainmetrics.llm.mixing import mix_sources
from chainmetrics.llm.near_duplicates import near_duplicates
from chainmetrics.llm.packing import pack_documents
from chainmetrics.llm.personal_data import KINDS, find_personal_data, fit_spans
from chainmetrics.llm.token_counts import count_tokens
from chainmetrics.llm.token_files import read_token_files, write_token_files
from chainmetrics.llm.toxicity import fit_toxicity, score_toxicity
from chainmetrics.plans.workspace import new_run_folder
from chainmetrics.tables import read_table

CONTEXT_TOKENS = 512


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """Fold of a document, from 0, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds, F.lit(0))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it is longer than a context of 512 tokens."""
    docs = read_table(spark, folder, "documents")
    counts = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), new_run_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the written files."""
    files = new_run_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), files)
    n_tokens = (F.length("ids") / 4).cast("long")
    return read_token_files(spark, files).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, and its length."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; every fifth is held out from the fit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = fit_toxicity(docs.where(fold(5) != 0).join(labels, "doc_id"))
    return score_toxicity(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and their likeness."""
    return fingerprint_edits(read_table(spark, folder, "documents"))


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in passages of the benchmark, with the items they are from."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; every third is held out from the fit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    predicted = identify_languages(docs, fit_languages(docs.where(fold(3) != 1)))
    return predicted.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes of every document, in training order."""
    return mix_sources(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the fixed patterns' finds, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = find_personal_data(docs, fit_spans(docs))
    count = lambda kind: F.regexp_count("pattern_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2("pattern_spans", 256).alias("base_sha256"), "spans")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one that stays."""
    return near_duplicates(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1,024 ids, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was turned into a fill-in-the-middle text, with digests of that text and of the one restored from it."""
    pieces = fill_in_middle(read_table(spark, folder, "documents"))
    return digests(restored(pieces), "restored_sha256").select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"
    )
