"""Vendor quotes joined with the spot price of their moment, both read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainmetrics.sources.feed import normalise_ticker

_MICROS_PER_HOUR = 3_600_000_000
_QUOTE = ["symbol", "ticker", "pulled_at", "batch_id", "bid_px", "ask_px"]


def attach_spot(quotes: DataFrame, marks: DataFrame, disorder: str = "0 seconds") -> DataFrame:
    """Each quote with ``spot_price`` and ``mark_id`` of the latest mark at its pull, NULL if there is none in the hour before.

    Of marks from the same moment the one with the larger id counts. Marks that arrive up to ten minutes after the pull are waited for, so a
    quote comes out once both streams are that far, and marks are kept for about an hour. ``disorder``: how late rows of either stream may be
    against its own latest row. ``quotes`` needs a ``quote_id`` that tells repeated rows apart. Quotes without a ticker are left out.

    Streams are matched by ticker and hour, with each mark in its own hour and the next, so that a busy ticker is
    spread over many tasks.
    """
    hour = lambda c: F.floor(F.unix_micros(c) / _MICROS_PER_HOUR)
    left = quotes.withColumn("ticker", normalise_ticker("underlying")).where("ticker IS NOT NULL")
    left = left.withWatermark("pulled_at", disorder).select("quote_id", *_QUOTE, hour("pulled_at").alias("hour"))
    # Known from the later of its two times on, a mark can serve pulls from ten minutes before that to an hour after it.
    right = marks.where("price > 0").withColumn("known_at", F.greatest("received_at", "marked_at")).withWatermark("known_at", disorder)
    right = right.select(
        F.col("ticker").alias("mark_ticker"), "marked_at", "received_at", "known_at", "mark_id", "price",
        F.explode(F.array(hour("marked_at"), hour("marked_at") + 1)).alias("mark_hour"),
    )
    matches = F.expr("""
        ticker = mark_ticker AND hour = mark_hour
        AND marked_at BETWEEN pulled_at - INTERVAL 1 HOUR AND pulled_at
        AND received_at <= pulled_at + INTERVAL 10 MINUTES
        AND known_at BETWEEN pulled_at - INTERVAL 1 HOUR AND pulled_at + INTERVAL 10 MINUTES
    """)
    latest = F.max_by(F.struct("price", "mark_id"), F.struct("marked_at", "mark_id")).alias("mark")
    joined = left.join(right, matches, "left").groupBy("quote_id", *_QUOTE).agg(latest)
    return joined.select(*_QUOTE, F.col("mark.price").alias("spot_price"), F.col("mark.mark_id").alias("mark_id"))


def start_spot_stream(quotes: DataFrame, marks: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append quotes with their spot price to a Parquet table, each once, also across restarts from ``checkpoint``."""
    writer = attach_spot(quotes, marks).writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_path)
