"""Removal of repeated rows, on made-up rows."""

from pyspark.sql import functions as F

from chainmetrics.sources.raw_chain import dedupe_snapshots


def test_large_tables_are_deduplicated_by_more_tasks(spark):
    rows = spark.range(300).select((F.col("id") % 100).alias("a"), F.nullif(F.col("id") % 2, F.lit(0)).alias("b"))
    distinct = dedupe_snapshots(rows, task_rows=10)
    assert distinct.rdd.getNumPartitions() == 30
    assert sorted(row["a"] for row in distinct.collect()) == list(range(100))
