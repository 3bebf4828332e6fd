"""Distinct contracts over any range of days, from small stored summaries instead of the chain.

A summary is a sketch of the contracts that one ticker landed on one day. Its size has a fixed limit, and sketches
of several days merge into that of all of them, so a contract seen on many days counts once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainmetrics.functions.times import utc_date
from chainmetrics.sources.loads import LOAD, LOAD_FIELD, commit, load_folder, new_load, read_commits

# 2^13 registers: a standard error of about 1.2 %, in at most some 8 kB.
SKETCH_BITS = 13
_SUMMARY = "ticker string, day date, contracts binary"
_COMMITS = "load string, last_day date"


def summarise_days(raw: DataFrame, path: str) -> None:
    """Add a summary for each ticker and UTC landing day after the last stored day; older ones stay as they are.

    Pass only days that are over, as a stored day is never read again. The new summaries count all at once, so a job that
    was stopped can simply run again.
    """
    spark = raw.sparkSession
    last = read_commits(spark, path, _COMMITS).agg(F.max("last_day")).first()[0]
    rows = raw.select("ticker", utc_date("landed_at").alias("day"), "contract_symbol").where("day IS NOT NULL")
    if last is not None:
        rows = rows.where(F.col("day") > F.lit(last))
    load = new_load()
    folder = load_folder(path, load)
    rows.groupBy("ticker", "day").agg(F.hll_sketch_agg("contract_symbol", SKETCH_BITS).alias("contracts")).write.parquet(folder)
    newest = spark.read.schema(_SUMMARY).parquet(folder).agg(F.max("day").alias("last_day")).where("last_day IS NOT NULL")
    if not newest.isEmpty():
        commit(newest.select(F.lit(load).alias(LOAD), "last_day"), path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """All stored summaries: ``ticker, day, contracts``."""
    commits = read_commits(spark, path, _COMMITS)
    if commits.isEmpty():
        return spark.createDataFrame([], _SUMMARY)
    stored = spark.read.schema(f"{_SUMMARY}, {LOAD_FIELD.fields[0].name} string").parquet(path)
    return stored.join(commits, LOAD, "left_semi").select("ticker", "day", "contracts")


def contracts_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Distinct contracts for each ``(ticker, first_day, last_day)`` of ``ranges``, both days included; 0 if nothing landed."""
    asked = ranges.select("ticker", "first_day", "last_day").distinct()
    within = F.expr("r.ticker <=> s.ticker AND s.day BETWEEN r.first_day AND r.last_day")
    merged = asked.alias("r").join(summaries.alias("s"), within, "left").groupBy("r.ticker", "first_day", "last_day").agg(
        F.hll_union_agg("contracts").alias("contracts")
    )
    return merged.withColumn("contracts", F.coalesce(F.hll_sketch_estimate("contracts"), F.lit(0)))


def contracts_of_last_days(summaries: DataFrame, spans: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """Per ticker and day, the distinct contracts of the last 7, 30 and 90 calendar days, that day included.

    A ticker has one small summary per day, which bounds what its window holds.
    """
    by_day = Window.partitionBy("ticker").orderBy(F.unix_date("day"))
    return summaries.select("ticker", "day", *(
        F.hll_sketch_estimate(F.hll_union_agg("contracts").over(by_day.rangeBetween(1 - span, 0))).alias(f"contracts_{span}d")
        for span in spans
    ))
