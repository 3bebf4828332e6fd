"""Loading the input tables of a dataset folder (one Parquet table per name)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmetrics.functions.times import utc_date


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def valuation_date(raw_chain: DataFrame) -> dt.date | None:
    """Run date of a batch over landed rows: the UTC date of the latest landing.

    Valuing a snapshot at the date of its own last landing (rather than the wall clock)
    makes reruns over old landings reproducible. Only one scalar reaches the driver.
    """
    return raw_chain.agg(utc_date(F.max("landed_at")).alias("d")).first()["d"]
