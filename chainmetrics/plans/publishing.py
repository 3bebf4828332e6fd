"""Releasing newly landed chain data to its readers only after its quality checks pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainmetrics.functions.times import utc_date
from chainmetrics.operators.enrich import historical_enrich
from chainmetrics.operators.quality import failed_errors_by
from chainmetrics.schema import ENRICHED_CHAIN_SCHEMA
from chainmetrics.settings import DEFAULT_SETTINGS, ChainSettings
from chainmetrics.sources.chain_store import scan_chain, write_partitioned_chain
from chainmetrics.sources.loads import LOAD, LOAD_FIELD, commit, load_folder, new_load, read_commits

_VERDICTS = "ticker string, landed_day date, rows long, published boolean, failed_error_names string, load string"
_KEYS = ["ticker", "landed_day"]


def _chain(path: str) -> str:
    return f"{path.rstrip('/')}/published"


def _held_back(path: str) -> str:
    return f"{path.rstrip('/')}/held_back"


def publish_checked_loads(spark: SparkSession, typed: DataFrame, path: str, settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Check each new delivery and publish those without a failed ERROR check; returns the verdicts on all so far.

    A delivery is all rows of one ticker that landed on one UTC date; pass whole days. Rows are valued at their own pull date. They
    are enriched and checked where no reader looks, then written to the published chain or to the table of rows held back.
    Both become visible with the verdicts, in a single file. A job stopped before that has published nothing, and when it
    runs again, deliveries with a verdict are left out, so rows are neither lost nor repeated. One such job may run at a time.

    Only the published chain has a directory per ticker and expiration. Rows held back are reviewed as a whole, so they lie in few files.
    """
    verdicts = read_commits(spark, _chain(path), _VERDICTS)
    rows = typed.withColumn("landed_day", utc_date("landed_at")).join(verdicts, _KEYS, "left_anti")
    load = new_load()
    staged = load_folder(f"{path.rstrip('/')}/staged", load)
    historical_enrich(rows, settings).write.parquet(staged)
    enriched = spark.read.parquet(staged)

    judged = f"{staged}_verdicts"
    failed = failed_errors_by(enriched, _KEYS, settings)
    failed.select(*_KEYS, "rows", (F.col("failed_error_names") == "").alias("published"), "failed_error_names", F.lit(load).alias(LOAD)).write.parquet(judged)
    new = spark.read.schema(_VERDICTS).parquet(judged)
    if not new.isEmpty():
        passed, refused = (enriched.join(new.where(verdict), _KEYS, "left_semi").drop("landed_day") for verdict in ("published", "NOT published"))
        write_partitioned_chain(passed, load_folder(_chain(path), load))
        refused.write.parquet(load_folder(_held_back(path), load))
        commit(new, _chain(path))
    return read_commits(spark, _chain(path), _VERDICTS).drop(LOAD)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The chain that readers see: all rows of the published deliveries, and no others."""
    return _visible(spark, path, scan_chain(spark, _chain(path), LOAD_FIELD))


def read_held_back(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the deliveries that failed a check, for review."""
    schema = StructType(ENRICHED_CHAIN_SCHEMA.fields + LOAD_FIELD.fields)
    return _visible(spark, path, spark.read.schema(schema).parquet(_held_back(path)))


def _visible(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    loads = read_commits(spark, _chain(path), _VERDICTS).select(LOAD).distinct()
    return rows.join(loads, LOAD, "left_semi").drop(LOAD)
