"""The lasting log of check results: append, de-duplication, trends and past verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmetrics.functions.times import utc_date
from chainmetrics.operators.quality import CHECK_NAMES

LOG_COLUMNS = (
    "run_id", "check_name", "description", "failed_count", "total_count", "passed",
    "severity", "logged_at",
)


def _rate(failed: str, total: str, when_empty):
    return F.when(F.col(total) != 0, F.try_divide(F.col(failed).cast("double"), F.col(total).cast("double"))) \
        .otherwise(when_empty)


def quality_log_dedup(log: DataFrame) -> DataFrame:
    """One result per (run, check): the latest logged row, with the number of copies.

    Ties on the log time go to the larger failed count, the larger total, then a failed
    verdict. The choice is a ``max_by`` aggregate, combined on each task before the shuffle.
    """
    key = F.struct(
        F.col("logged_at"), F.col("failed_count"), F.col("total_count"), ~F.col("passed"),
        F.col("severity"), F.col("description"),
    )
    payload = F.struct(*[F.col(c) for c in LOG_COLUMNS if c not in ("run_id", "check_name")])
    best = log.groupBy("run_id", "check_name").agg(
        F.max_by(payload, key).alias("r"), F.count(F.lit(1)).alias("copies")
    )
    return best.select(
        "run_id", "check_name",
        *[F.col(f"r.{c}").alias(c) for c in LOG_COLUMNS if c not in ("run_id", "check_name")],
        "copies",
    ).withColumn("failure_rate", _rate("failed_count", "total_count", F.lit(0.0)))


def quality_trend(dedup: DataFrame) -> DataFrame:
    """Per UTC day and check: runs, summed counts, pooled failure rate and failed runs."""
    per_day = dedup.groupBy(utc_date("logged_at").alias("day"), "check_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("failed_count").alias("failed"),
        F.sum("total_count").alias("total"),
        F.count_if(~F.col("passed")).alias("failed_runs"),
    )
    return per_day.select(
        "day", "check_name", "runs", "failed", "total",
        _rate("failed", "total", F.lit(None).cast("double")).alias("failure_rate"),
        "failed_runs",
    )


def run_verdict_history(dedup: DataFrame) -> DataFrame:
    """The gate verdict of every logged run, rebuilt from its de-duplicated check results."""
    order = F.coalesce(
        F.nullif(F.array_position(F.array(*[F.lit(n) for n in CHECK_NAMES]), F.col("check_name")), F.lit(0)),
        F.lit(len(CHECK_NAMES) + 1),
    )
    failed_error = ~F.col("passed") & (F.col("severity") == "ERROR")
    names = F.array_sort(F.collect_list(F.when(failed_error, F.struct(order.alias("o"), F.col("check_name")))))
    per_run = dedup.groupBy("run_id").agg(
        F.count_distinct("check_name").cast("int").alias("checks_logged"),
        F.count_if(failed_error).cast("int").alias("failed_errors"),
        F.count_if(~F.col("passed") & (F.col("severity") == "WARN")).cast("int").alias("failed_warnings"),
        F.array_join(F.transform(names, lambda s: s["check_name"]), ", ").alias("failed_error_names"),
        F.count_distinct(F.when(F.col("check_name").isin(*CHECK_NAMES), F.col("check_name"))).alias("_known"),
    )
    return per_run.select(
        "run_id", "checks_logged", "failed_errors", "failed_warnings", "failed_error_names",
        F.when(F.col("failed_errors") > 0, "DEGRADED").otherwise("SUCCESS").alias("verdict"),
        (F.col("_known") == len(CHECK_NAMES)).alias("complete"),
    )


def append_quality_log(spark: SparkSession, report: DataFrame, run_id: int, log_path: str) -> DataFrame:
    """Append one run's check results to the log table at ``log_path`` and return the log.

    The log is partitioned by run id and each append overwrites only its own run's
    partition (dynamic partition overwrite), so rerunning a run replaces its rows instead
    of duplicating them, and other runs are never rewritten.
    """
    rows = report.select(
        F.lit(run_id).cast("long").alias("run_id"), "check_name", "description",
        F.col("failed_count").cast("long"), F.col("total_count").cast("long"), "passed",
        "severity", F.current_timestamp().alias("logged_at"),
    )
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(log_path)
    )
    return read_quality_log(spark, log_path)


def seed_quality_log(history: DataFrame, log_path: str) -> None:
    """Start a log table from earlier results (rows kept as they are, repeats included)."""
    history.select(*LOG_COLUMNS).write.mode("overwrite").partitionBy("run_id").parquet(log_path)


def read_quality_log(spark: SparkSession, log_path: str) -> DataFrame:
    schema = (
        "check_name string, description string, failed_count long, total_count long, "
        "passed boolean, severity string, logged_at timestamp, run_id long"
    )
    return spark.read.schema(schema).parquet(log_path).select(*LOG_COLUMNS)
