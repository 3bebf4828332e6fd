"""Stages of the corpus pipeline on small texts made up for these tests."""

from pyspark.sql import functions as F

import corpus_pipeline
from chainmetrics.llm.storage import stored
from chainmetrics.llm.token_files import read_token_files, write_token_files

SCHEMA = "doc_id long, text string, lang string, source string"


def test_documents_stay_if_no_row_has_a_language(spark):
    texts = ["plain words", "été", "日本語", "12 + 3", "", None]
    docs = spark.createDataFrame([(k, text, None, "a") for k, text in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_near_copies_of_four_fifths_go(spark):
    words = [f"w{k}" for k in range(100)]
    # One changed word is in 5 of 96 runs of five words: 86 are shared of 106 (81 %), then 81 of 111 (73 %).
    changed = lambda *places: " ".join("new" if k in places else word for k, word in enumerate(words))
    docs = spark.createDataFrame([(1, changed(), "aa", "a"), (2, changed(20, 60), "aa", "a"), (3, changed(10, 40, 80), "aa", "a")], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_token_files_keep_the_order_of_the_mix(spark, tmp_path):
    order = [5, 2, 9, 5, 1, 2, 7, 5]
    docs = spark.createDataFrame([(k, f"text {k}", "aa", "a") for k in order], SCHEMA).repartition(1)
    mixed = stored(docs.withColumn("at", F.monotonically_increasing_id()).repartitionByRange(3, "at").sortWithinPartitions("at").drop("at"), "mix")
    want = [r.doc_id for r in mixed.select("doc_id", "_metadata.file_name", "_metadata.row_index").orderBy("file_name", "row_index").collect()]
    rows = corpus_pipeline.write_tokens(spark, mixed, "").orderBy("start").collect()
    assert [r.doc_id for r in rows] == want != sorted(want)
    write_token_files(docs, corpus_pipeline.tokenizer_file("word_bpe_49k.json"), str(tmp_path / "files"), order=[-F.col("doc_id")])
    assert [r.doc_id for r in read_token_files(spark, str(tmp_path / "files")).orderBy("start").collect()] == sorted(order, reverse=True)
    assert read_token_files(spark, str(tmp_path / "files"), 5).count() == 3


def test_rows_are_judged_by_their_own_text_whatever_their_id(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, "clean words"), (1, "12"), (None, "34"), (None, "other clean words"), (2, f"see {item}"), (2, "more clean words"), (None, f"and {item}")]
    docs = spark.createDataFrame([(doc_id, text, "aa", "a") for doc_id, text in rows], SCHEMA)
    texts = lambda kept: {(r.doc_id, r.text) for r in kept.collect()}
    known = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert known.columns == docs.columns and texts(known) == set(rows) - {(1, "12"), (None, "34")}
    assert texts(corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))) == {r for r in rows if item not in r[1]}
    copies = [(3, item), (None, item), (5, item), (5, "clean words"), (5, "clean words"), (None, "other clean words")]
    docs = spark.createDataFrame([(doc_id, text, "aa", "a") for doc_id, text in copies], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.count() == 3 and texts(kept) == {(3, item), (5, "clean words"), (None, "other clean words")}


def test_all_stages_on_odd_rows_with_clashing_columns(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    prose = [" ".join(f"{a}{k % 7}{b} word" for b in "xyz" for a in "abcdefg") for k in range(6)]
    rows = [(k, text) for k, text in enumerate(prose)]
    rows += [(0, prose[0]), (None, "no id but words"), (7, None), (8, ""), (9, "12 + 3"), (10, f"see {item}"), (11, "x" * 50_000), (11, "another text")]
    schema = "doc_id long, text string, lang string, source string, shared string, row long, key string, rank int, repeated string"
    docs = spark.createDataFrame([(*row, "aa", None if k % 4 == 0 else f"s{k % 3}", "kept", k, "k", 1, "r") for k, row in enumerate(rows)], schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.dtypes == [tuple(column.split()) if "long" not in column else (column.split()[0], "bigint") for column in schema.split(", ")]
        assert docs.where("shared != 'kept' OR key != 'k'").isEmpty()
    kept = {(r.doc_id, r.text) for r in docs.collect()}
    assert kept <= {*rows[:6], (None, "no id but words"), (11, "x" * 50_000), (11, "another text")} and len(kept) >= 6
    tokens = corpus_pipeline.write_tokens(spark, docs, str(tmp_path))
    assert tokens.count() == docs.count()


def test_all_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
