"""Batch jobs that write tables: transform, full run, incremental runs and keyed merges."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from chainmetrics.functions.times import utc_date
from chainmetrics.operators import coverage, quality
from chainmetrics.operators.enrich import enrich_chain
from chainmetrics.operators.snapshots import latest_key
from chainmetrics.schema import LANDING_COLUMNS
from chainmetrics.settings import DEFAULT_SETTINGS, ChainSettings
from chainmetrics.sources.chain_store import count_partitions, scan_chain, write_partitioned_chain
from chainmetrics.sources.raw_chain import read_landed_csv, scan_raw_chain

AUDIT_SCHEMA = "rows_read long, rows_written long, matched boolean"


def transform_run(spark: SparkSession, typed: DataFrame, output_path: str, as_of=None,
                  settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Enrich the typed chain, replace the partitioned store, and audit the row counts.

    Rows read and written are counted by scans of their own, which read hardly any column. A count taken
    while writing would count the rows of repeated tasks again. The count of rows read also tells the store how large its
    partitions get, so text files are parsed twice, not three times. Any failure propagates and nothing is reported as written.
    """
    counts = count_partitions(typed)
    rows_read = counts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    write_partitioned_chain(enrich_chain(typed, as_of, settings), output_path, counts=counts)
    rows_written = scan_chain(spark, output_path).count()
    return spark.createDataFrame([(rows_read, rows_written, rows_read == rows_written)], AUDIT_SCHEMA)


def transform_landed_csv(spark: SparkSession, landing_path: str, output_path: str, as_of=None,
                         settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """From a folder of landed CSV files to the stored enriched chain, which is returned read back.

    Raises an error if the store does not hold as many rows as were read.
    """
    audit = transform_run(spark, scan_raw_chain(read_landed_csv(spark, landing_path)), output_path, as_of, settings).first()
    if not audit["matched"]:
        raise RuntimeError(f"{audit['rows_read']} rows read, but {audit['rows_written']} written to {output_path}")
    return scan_chain(spark, output_path).drop(*LANDING_COLUMNS)


def full_run(spark: SparkSession, typed: DataFrame, requests: DataFrame, run_id: int,
             output_path: str, as_of=None, settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Coverage, transform, reload, quality report and verdict of one ingest run.

    Raises :class:`~chainmetrics.operators.coverage.TickerCoverageError` before writing
    anything when none of the run's requested tickers has chain rows.
    """
    cov = coverage.ticker_coverage(requests.where(F.col("run_id") == run_id), typed)
    coverage.ensure_coverage(cov, run_id)
    missing = cov.where(~F.col("found") & F.col("ticker").isNotNull()).agg(
        F.array_join(F.array_sort(F.collect_list("ticker")), ",").alias("missing_tickers")
    )
    audit = transform_run(spark, typed, output_path, as_of, settings)
    report = quality.quality_report(scan_chain(spark, output_path), settings)
    gate = quality.quality_gate(report)
    return (
        missing.crossJoin(audit).crossJoin(gate)
        .select(
            F.lit(run_id).cast("long").alias("run_id"), "missing_tickers", "rows_read",
            "rows_written", "verdict", "failed_error_names", "failed_warnings",
        )
    )


# ---- incremental transform ----------------------------------------------------------

LOAD = "load"
_COMMIT_SCHEMA = "bound timestamp, load string"


def _commits(spark: SparkSession, store_path: str) -> DataFrame:
    """Finished loads of the store with the latest landing time that each covers."""
    try:
        return spark.read.schema(_COMMIT_SCHEMA).parquet(f"{store_path.rstrip('/')}_commits")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _COMMIT_SCHEMA)


def append_increment(spark: SparkSession, typed: DataFrame, store_path: str,
                     upper: dt.datetime, as_of=None, settings: ChainSettings = DEFAULT_SETTINGS) -> str | None:
    """Enrich rows landed after the last commit and up to ``upper``, and write them as a new load.

    Returns the load's name, or None when the store already covers ``upper``. Every attempt
    has a partition of its own, which readers do not see before :func:`commit_increment`.
    """
    low = _commits(spark, store_path).agg(F.max("bound")).first()[0]
    if low is not None and upper <= low:
        return None
    batch = typed.where(F.col("landed_at") <= F.lit(upper))
    if low is not None:
        batch = batch.where(F.col("landed_at") > F.lit(low))
    load = f"load-{uuid.uuid4().hex}"
    write_partitioned_chain(enrich_chain(batch, as_of, settings), f"{store_path.rstrip('/')}/{LOAD}={load}")
    return load


def commit_increment(spark: SparkSession, store_path: str, upper: dt.datetime, load: str) -> None:
    """Make a written load visible. The commit is one file of one row, so it happens whole or not at all."""
    commit = spark.createDataFrame([(upper, load)], _COMMIT_SCHEMA).coalesce(1)
    commit.write.mode("append").parquet(f"{store_path.rstrip('/')}_commits")


def incremental_transform(spark: SparkSession, typed: DataFrame, store_path: str,
                          bounds: list[dt.datetime], as_of=None,
                          settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Run the transform once per bound, each run enriching only newly landed rows.

    A run stopped anywhere can be started again: a load that was not committed, whole or in
    part, stays invisible and its rows are written anew, so none is lost or repeated.
    """
    for upper in sorted(bounds):
        load = append_increment(spark, typed, store_path, upper, as_of, settings)
        if load is not None:
            commit_increment(spark, store_path, upper, load)
    return read_incremental_store(spark, store_path)


def read_incremental_store(spark: SparkSession, store_path: str) -> DataFrame:
    """Rows of all committed loads."""
    rows = scan_chain(spark, store_path, StructType([StructField(LOAD, StringType())]))
    return rows.join(_commits(spark, store_path), LOAD, "left_semi").drop(LOAD)


# ---- keyed upsert of the current chain ----------------------------------------------

DAY = "landed_day"


def _deltas(table_path: str) -> str:
    return f"{table_path.rstrip('/')}/deltas"


def merge_days(typed: DataFrame, table_path: str) -> None:
    """Merge landing-day batches of typed rows into the current-quote table.

    Every UTC landing day is one batch: it is reduced to its own latest row per contract
    (with the day's row count) and stored as that day's partition of the table, replacing
    only that partition. Re-applying a day therefore changes nothing, and any set of days
    can be applied in one job. Reading the table merges the days by the latest-quote
    order, so a row that landed late never replaces a newer quote.
    """
    rows = typed.withColumn(DAY, utc_date("landed_at"))
    per_day = latest_quote_per_contract_by(rows, [DAY])
    (
        per_day.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(_deltas(table_path))
    )


def latest_quote_per_contract_by(typed: DataFrame, extra_keys: list[str]) -> DataFrame:
    """Latest quote and row count per contract within each value of ``extra_keys``."""
    from chainmetrics.operators.snapshots import QUOTE_COLUMNS, with_pull_time

    rows = with_pull_time(typed)
    payload = F.struct(*[F.col(c) for c in QUOTE_COLUMNS if c != "contract_symbol"],
                       F.col("pulled_at"), F.col("landed_at"))
    best = rows.groupBy("contract_symbol", *extra_keys).agg(
        F.max_by(payload, latest_key()).alias("q"), F.count(F.lit(1)).alias("snapshots")
    )
    return best.select("contract_symbol", *extra_keys, "q.*", "snapshots")


def apply_day(typed: DataFrame, table_path: str, day: dt.date) -> None:
    """Merge one landing day's rows (the daily run); re-running a day is harmless."""
    merge_days(typed.where(utc_date("landed_at") == F.lit(day)), table_path)


def read_current(spark: SparkSession, table_path: str, batch_column: str = DAY) -> DataFrame:
    """The current quote of every contract: the latest row over all merged batches."""
    deltas = spark.read.parquet(_deltas(table_path))
    payload = F.struct(*[F.col(c) for c in deltas.columns
                         if c not in ("contract_symbol", "snapshots", batch_column)])
    merged = deltas.groupBy("contract_symbol").agg(
        F.max_by(payload, latest_key()).alias("q"), F.sum("snapshots").alias("snapshots")
    )
    out = merged.select("contract_symbol", "q.*", "snapshots")
    return out.select(
        "contract_symbol", "ticker", "expiration", "option_type", "strike", "spot_price", "bid", "ask",
        "last_price", "volume", "open_interest", "pulled_at", "landed_at", "snapshots",
    )


def chain_upsert_merge(spark: SparkSession, typed: DataFrame, table_path: str) -> DataFrame:
    """Merge the whole typed chain day by day and return the current-quote table."""
    merge_days(typed, table_path)
    return read_current(spark, table_path)
