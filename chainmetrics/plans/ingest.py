"""From vendor quotes to verdicts for many ingest runs at once, each landing only the tickers that it requested."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chainmetrics.operators.enrich import historical_enrich
from chainmetrics.operators.quality import failed_errors_by
from chainmetrics.settings import DEFAULT_SETTINGS, ChainSettings
from chainmetrics.sources.chain_store import scan_chain, write_partitioned_chain
from chainmetrics.sources.feed import landed_quotes, normalise_ticker, validate_feed_quotes
from chainmetrics.sources.loads import LOAD, LOAD_FIELD, commit, load_folder, new_load, read_commits
from chainmetrics.sources.raw_chain import read_landed_csv, scan_raw_chain, write_landed_csv

_RESULTS = (
    "run_id long, missing_tickers string, quarantined long, landed long, skipped long, stored long, "
    "failed_error_names string, verdict string"
)
_COMMITS = f"{_RESULTS}, load string, committed_ns long"
_RUN_FIELD = StructType([StructField("run_id", LongType()), *LOAD_FIELD.fields])


def _table(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}"


def sorted_quotes(quotes: DataFrame, requests: DataFrame) -> DataFrame:
    """Every quote with its run, ticker and failed rules, and where it goes: ``quarantined``, ``landed`` or ``skipped``.

    Valid quotes are landed if their run requested the ticker. Tickers are compared in upper case and without white space around them.
    """
    checked = validate_feed_quotes(quotes).withColumnRenamed("batch_id", "run_id").withColumn("ticker", normalise_ticker("underlying"))
    wanted = requested_tickers(requests).withColumn("requested", F.lit(True))
    goes_to = F.when(~F.col("valid"), "quarantined").when(F.col("requested"), "landed").otherwise("skipped")
    return checked.join(wanted, ["run_id", "ticker"], "left").withColumn("goes_to", goes_to).drop("requested", "valid")


def requested_tickers(requests: DataFrame) -> DataFrame:
    """Distinct ``(run_id, ticker)``; requests without text are left out."""
    wanted = requests.select("run_id", normalise_ticker("ticker_text").alias("ticker"))
    return wanted.where(F.col("ticker").isNotNull()).distinct()


def ingest_runs(
    spark: SparkSession, quotes: DataFrame, marks: DataFrame, requests: DataFrame, path: str,
    settings: ChainSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Land, transform, store and check the quotes of all given runs below ``path``; one result row per run.

    Invalid quotes go to the quarantine table with their reasons. Valid ones of requested tickers are landed as CSV files per run and
    ticker, which the transform reads; the enriched chain is stored by ticker and expiration and checked per run. A run that
    lands nothing has the verdict ``FAILED`` and stops no other. All runs are worked on by the same few Spark jobs, however many
    there are. Their tables become visible with the results, in one file. If runs are ingested again, their new rows replace the
    earlier ones.
    """
    load = new_load()
    staged = load_folder(_table(path, "sorted"), load)
    sorted_quotes(quotes, requests).write.parquet(staged)
    rows = spark.read.parquet(staged)
    rows.where("goes_to = 'quarantined'").drop("goes_to").write.parquet(load_folder(_table(path, "quarantine"), load))

    landing = load_folder(_table(path, "landing"), load)
    landing_rows = landed_quotes(rows.where("goes_to = 'landed'"), marks, also=("run_id",))
    write_landed_csv(landing_rows, landing, by=("run_id",))
    run_id = F.regexp_extract("source_file", r"/run_id=(-?[0-9]+)/[^/]*$", 1).cast("long")
    typed = scan_raw_chain(read_landed_csv(spark, landing)).withColumn("run_id", run_id)
    store = load_folder(_table(path, "chain"), load)
    write_partitioned_chain(historical_enrich(typed, settings), store)

    stored = scan_chain(spark, store, StructType(_RUN_FIELD.fields[:1]))
    checked = failed_errors_by(stored, ["run_id"], settings).withColumnRenamed("rows", "stored")
    counted = rows.groupBy("run_id").agg(*(F.count_if(F.col("goes_to") == c).alias(c) for c in ("quarantined", "landed", "skipped")))
    landed = rows.where("goes_to = 'landed'").select("run_id", "ticker").distinct()
    missing = requested_tickers(requests).join(landed, ["run_id", "ticker"], "left_anti").groupBy("run_id").agg(
        F.array_join(F.array_sort(F.collect_list("ticker")), ", ").alias("missing_tickers")
    )
    runs = requests.select("run_id").unionByName(quotes.select(F.col("batch_id").alias("run_id"))).where("run_id IS NOT NULL").distinct()
    for part in (counted, missing, checked):
        runs = runs.join(part, "run_id", "left")
    runs = runs.na.fill(0, ["quarantined", "landed", "skipped", "stored"]).na.fill("", ["missing_tickers", "failed_error_names"])
    verdict = F.when(F.col("landed") == 0, "FAILED").when(F.col("failed_error_names") != "", "DEGRADED").otherwise("SUCCESS")
    results = runs.withColumns({"verdict": verdict, LOAD: F.lit(load), "committed_ns": F.lit(time.time_ns())})
    names = [field.split()[0] for field in _COMMITS.split(", ")]
    commit(results.select(names), path)
    return _latest(spark, path).where(F.col(LOAD) == load).drop(LOAD, "committed_ns")


def _latest(spark: SparkSession, path: str) -> DataFrame:
    """The last result of every run, with the load that has its rows."""
    last = Window.partitionBy("run_id").orderBy(F.desc("committed_ns"), LOAD)
    return read_commits(spark, path, _COMMITS).withColumn("age", F.row_number().over(last)).where("age = 1").drop("age")


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """The last result of every run that was ever ingested below ``path``."""
    return _latest(spark, path).drop(LOAD, "committed_ns")


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The enriched chain of all runs, with their ``run_id``."""
    rows = scan_chain(spark, _table(path, "chain"), _RUN_FIELD)
    return rows.join(_latest(spark, path).select("run_id", LOAD), ["run_id", LOAD], "left_semi").drop(LOAD)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Invalid quotes of all runs with their ``reasons``, each once, however often its run was ingested."""
    rows = spark.read.parquet(_table(path, "quarantine"))
    return rows.join(_latest(spark, path).select("run_id", LOAD), ["run_id", LOAD], "left_semi").drop(LOAD)
