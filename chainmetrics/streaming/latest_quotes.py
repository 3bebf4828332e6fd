"""Streaming upsert of the latest quote of every contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainmetrics.plans.jobs import latest_quote_per_contract_by, read_current
from chainmetrics.sources.raw_chain import scan_raw_chain

BATCH = "batch_id"


def start_latest_quotes_stream(raw_stream: DataFrame, table_path: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Keep a contract-keyed current-quote table up to date as rows land.

    Each micro-batch is reduced to its latest row per contract and stored as the batch's
    own partition of the table; a replayed batch id overwrites its partition, so restarts
    from ``checkpoint`` never count rows twice. Reading merges partitions in latest-quote
    order, so a row that lands late never replaces a newer quote.
    """
    typed = scan_raw_chain(raw_stream)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        reduced = latest_quote_per_contract_by(batch, []).withColumn(BATCH, F.lit(batch_id))
        (
            reduced.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(f"{table_path.rstrip('/')}/deltas")
        )

    writer = typed.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest_quotes(spark: SparkSession, table_path: str) -> DataFrame:
    return read_current(spark, table_path, batch_column=BATCH)
