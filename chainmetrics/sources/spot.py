"""Underlying spot marks: cleaning, daily bars and realised volatility."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmetrics.functions.times import utc_date


def spot_marks_clean(marks: DataFrame, late_after_seconds: int = 600) -> DataFrame:
    """One row per mark id with a positive price; repeated deliveries collapse to one.

    Repeats of a mark id are identical, so any copy serves; the de-duplication is a
    map-side combined aggregation keyed by mark id.
    """
    usable = marks.where(F.col("price").isNotNull() & (F.col("price") > 0))
    one = usable.dropDuplicates(["mark_id"])
    late = (F.unix_micros("received_at") - F.unix_micros("marked_at")) > F.lit(late_after_seconds * 1_000_000)
    return one.select("mark_id", "ticker", "marked_at", "price", "received_at", late.alias("late"))


def spot_daily_close(clean: DataFrame) -> DataFrame:
    """Daily open, high, low, close and mark count per underlying (UTC days)."""
    order = F.struct("marked_at", "mark_id")
    return clean.groupBy("ticker", utc_date("marked_at").alias("day")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("marks"),
    )


def realized_volatility(daily: DataFrame, periods_per_year: int = 252) -> DataFrame:
    """Annualised sample volatility of daily log returns between available closes."""
    prev = F.lag("close").over(Window.partitionBy("ticker").orderBy("day"))
    returns = daily.select("ticker", "day", F.ln(F.col("close") / prev).alias("r"))
    per_ticker = returns.groupBy("ticker").agg(
        F.count("r").alias("returns"),
        (F.stddev_samp("r") * F.lit(math.sqrt(periods_per_year))).alias("realized_vol"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return per_ticker.where(F.col("returns") >= 2)
