"""Date and time parsing that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_SECOND = 1_000_000

# Expiration text: four-digit year, one- or two-digit month and day, hyphens.
EXPIRATION_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# Pull time text: date, `T` or space, time, optional fraction, optional UTC suffix.
PULL_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(\+00:00|Z)?\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def parse_expiration(text: Column | str) -> Column:
    """`YYYY-M-D` text to a date; anything else, or an impossible date, is NULL."""
    t = _col(text)
    return F.when(t.rlike(EXPIRATION_PATTERN), t.try_cast("date"))


def parse_pull_time(text: Column | str) -> Column:
    """Fetch timestamp text read as UTC; NULL for NULL or any other shape.

    The fraction is cut to microseconds. Text without a suffix gets one before the cast, so
    the session time zone never applies.
    """
    t = _col(text)
    zoned = F.concat(t, F.when(t.endswith("Z") | t.endswith("+00:00"), F.lit("")).otherwise(F.lit("Z")))
    return F.when(t.rlike(PULL_TIME_PATTERN), zoned.try_cast("timestamp"))


def within_month(ts: Column | str, start: dt.datetime) -> Column:
    """Whether an instant lies in the month that begins at ``start``. Unlike a truncated time, Parquet scans skip by this filter."""
    first = F.lit(start).cast("timestamp")
    return (_col(ts) >= first) & (_col(ts) < first + F.expr("INTERVAL 1 MONTH"))


def median_micros(rows: DataFrame, ts: str, buckets: int = 1000) -> int | None:
    """The lower median of a time column in microseconds since 1970; None if it has no value.

    Each pass counts rows in equal buckets of time and goes on within the one that holds the median, so no
    task ever sorts or keeps the times.
    """
    times = rows.select(F.unix_micros(ts).alias("t")).where("t IS NOT NULL")
    low, high, count = times.agg(F.min("t"), F.max("t"), F.count("t")).first()
    rank = (count + 1) // 2
    while count and low < high:
        width = (high - low) // buckets + 1
        bucket = F.floor((F.col("t") - F.lit(low)) / F.lit(width)).alias("bucket")
        for row in times.where(F.col("t").between(low, high)).groupBy(bucket).count().orderBy("bucket").collect():
            if rank <= row["count"]:
                break
            rank -= row["count"]
        low += row["bucket"] * width
        high = min(high, low + width - 1)
    return low


def utc_iso_text(ts: Column | str) -> Column:
    """Instant as `YYYY-MM-DDTHH:MM:SS.ffffff+00:00`, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    rest = micros - days * F.lit(_MICROS_PER_DAY)

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    hours = F.floor(rest / F.lit(_MICROS_PER_HOUR))
    minutes = F.floor((rest % F.lit(_MICROS_PER_HOUR)) / F.lit(_MICROS_PER_MINUTE))
    secs = F.floor((rest % F.lit(_MICROS_PER_MINUTE)) / F.lit(_MICROS_PER_SECOND))
    frac = F.lpad((rest % F.lit(_MICROS_PER_SECOND)).cast("string"), 6, "0")
    return F.concat(
        F.date_from_unix_date(days.cast("int")).cast("string"), F.lit("T"),
        two(hours), F.lit(":"), two(minutes), F.lit(":"), two(secs), F.lit("."), frac,
        F.lit("+00:00"),
    )
