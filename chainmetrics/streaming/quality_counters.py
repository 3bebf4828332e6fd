"""Hourly per-ticker counts of rows flagged by the row-level quote checks, from the landing stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainmetrics.operators.quality import check_by_name, flag
from chainmetrics.operators.snapshots import pull_time_or_landing
from chainmetrics.settings import DEFAULT_SETTINGS, ChainSettings
from chainmetrics.sources.raw_chain import scan_raw_chain

KEY = ["ticker", "window_start"]
RULES = ("null_zero_bid", "bid_ask_inversion", "volume_oi_outlier")


def start_quality_counters(raw_stream: DataFrame, table_path: str, checkpoint: str,
                           allowed_lateness_hours: int = 2,
                           settings: ChainSettings = DEFAULT_SETTINGS,
                           available_now: bool = True) -> list[StreamingQuery]:
    """Count rows and check flags per ticker and UTC pull hour as rows land.

    A row counts only if it landed at most ``allowed_lateness_hours`` after its hour closed; later ones
    are counted apart. The rule uses the row's own times alone, so neither batch boundaries nor a row
    dated far ahead change what counts. Each micro-batch stores its partial counts in a partition of its own,
    which a repeated batch replaces; readers add them up.
    """
    typed = scan_raw_chain(raw_stream).withColumn("pulled_at", pull_time_or_landing(raw_stream))
    hour = F.date_trunc("hour", "pulled_at")
    closed = hour + F.expr(f"INTERVAL {1 + allowed_lateness_hours} HOURS")
    rows = typed.withColumn("window_start", hour).withColumn("on_time", F.col("landed_at") <= closed)

    def store(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(*KEY).agg(
            F.count_if("on_time").alias("rows"),
            *[F.count_if(F.col("on_time") & flag(check_by_name(name), settings)).alias(name) for name in RULES],
            F.count_if(~F.col("on_time")).alias("late_dropped"),
        )
        counts.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")

    writer = rows.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return [(writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()]


def read_quality_counters(spark: SparkSession, table_path: str) -> DataFrame:
    """Counts per (ticker, hour) over all batches; hours without an on-time row are left out."""
    counts = [F.sum(name).alias(name) for name in ("rows", *RULES, "late_dropped")]
    return spark.read.parquet(table_path).groupBy(*KEY).agg(*counts).where("rows > 0")
