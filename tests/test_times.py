"""Reading of dates and times, and the median of times, on made-up values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainmetrics.functions.times import median_micros, parse_expiration, parse_pull_time, within_month

# Text and the microseconds after midnight of 2025-03-04 that it stands for.
PULLS = {
    "2025-03-04T00:00:01": 1_000_000, "2025-03-04 00:00:01Z": 1_000_000, "2025-03-04T00:00:01.5+00:00": 1_500_000,
    "2025-03-04T00:00:01.1234567": 1_123_456, "2025-03-04T00:00:01\n": None, " 2025-03-04T00:00:01": None, "2025-03-04T00:00:01+01:00": None,
    "2025-02-30T00:00:01": None, "2025-03-04T24:00:00": None, "2025-03-04T00:00:60": None, "2025-03-04T00:00:01.": None, "": None, None: None,
}
DATES = {
    "2025-3-4": dt.date(2025, 3, 4), "2024-02-29": dt.date(2024, 2, 29), "2025-02-29": None, "2025-03-04\n": None, " 2025-03-04": None,
    "2025-03-04T00": None, "2025-13-01": None, "2025-03": None, "": None, None: None,
}


def test_pull_times_and_expirations(spark):
    midnight = 1_741_046_400_000_000
    pulls = spark.createDataFrame([(t,) for t in PULLS], "t string").select("t", (F.unix_micros(parse_pull_time("t")) - midnight).alias("v"))
    assert {r["t"]: r["v"] for r in pulls.collect()} == PULLS
    dates = spark.createDataFrame([(t,) for t in DATES], "t string").select("t", parse_expiration("t").alias("v"))
    assert {r["t"]: r["v"] for r in dates.collect()} == DATES


@pytest.mark.parametrize("values", [[], [5], [1, 2], [7, 7, 7, 9], [3, 10**15, 10**15 + 1, 10**15 + 1, None], list(range(0, 99_000, 7))])
def test_median_is_exact_and_found_by_counts(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v long").select(F.timestamp_micros("v").alias("t"))
    known = sorted(v for v in values if v is not None)
    assert median_micros(rows, "t", buckets=10) == (known[(len(known) - 1) // 2] if known else None)


def test_months_end_before_the_next(spark):
    rows = spark.sql("SELECT explode(array(timestamp'2025-01-31 23:59:59.999999', timestamp'2025-02-01', timestamp'2025-02-28 23:00:00', timestamp'2025-03-01')) AS t")
    assert rows.where(within_month("t", dt.datetime(2025, 2, 1))).count() == 2
