"""As-of join: attach to each event the latest mark of the same key at or before its time.

Spark has no as-of join operator, so it is composed from ordinary ones. Events and marks
are unioned and a running ``last(ignorenulls)`` is taken per (key, time bucket), so no
window ever holds all rows of one key, however hot. Events whose bucket has no earlier
mark take the last mark of the nearest earlier bucket, from a small table with one row
per (key, bucket) that is carried forward with a window per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: str, bucket_seconds: int):
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000))


def asof_join(events: DataFrame, marks: DataFrame, *, key: str, event_time: str,
              mark_time: str, mark_order: str, mark_values: list[str], out: str = "mark",
              bucket_seconds: int = 3600) -> DataFrame:
    """Events with a struct column ``out`` holding the prevailing mark (or NULL).

    The prevailing mark has the largest ``mark_time`` at or before ``event_time``; ties
    go to the larger ``mark_order``. The struct has fields ``mark_time``, ``mark_order``
    and every column of ``mark_values``. Every event row is kept exactly once.
    """
    event_cols = events.columns
    mark_struct = F.struct(
        F.col(mark_time).alias("mark_time"), F.col(mark_order).alias("mark_order"),
        *[F.col(c) for c in mark_values],
    )
    m = marks.select(
        F.col(key).alias("_k"), F.col(mark_time).alias("_t"), F.lit(0).alias("_kind"),
        F.col(mark_order).alias("_o"), mark_struct.alias("_m"),
    )
    e = events.select(
        F.col(key).alias("_k"), F.col(event_time).alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(m.schema["_o"].dataType).alias("_o"),
        F.lit(None).cast(m.schema["_m"].dataType).alias("_m"),
        F.struct(*[F.col(c) for c in event_cols]).alias("_e"),
    )
    m = m.withColumn("_e", F.lit(None).cast(e.schema["_e"].dataType))
    both = m.unionByName(e).withColumn("_b", _bucket("_t", bucket_seconds))
    running = Window.partitionBy("_k", "_b").orderBy("_t", "_kind", "_o").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    in_bucket = both.withColumn("_found", F.last("_m", ignorenulls=True).over(running)).where(
        F.col("_kind") == 1
    )
    # Last mark of every bucket that has marks, and every bucket that has events.
    mark_buckets = marks.select(
        F.col(key).alias("_k"), _bucket(mark_time, bucket_seconds).alias("_b"),
        mark_struct.alias("_m"), F.struct(F.col(mark_time), F.col(mark_order)).alias("_ord"),
    ).groupBy("_k", "_b").agg(F.max_by("_m", "_ord").alias("_last"))
    event_buckets = events.select(
        F.col(key).alias("_k"), _bucket(event_time, bucket_seconds).alias("_b")
    ).distinct()
    buckets = event_buckets.join(mark_buckets, ["_k", "_b"], "full")
    earlier = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select(
        "_k", "_b", F.last("_last", ignorenulls=True).over(earlier).alias("_prev")
    )
    resolved = in_bucket.join(carried, ["_k", "_b"], "left").select(
        "_e", F.coalesce(F.col("_found"), F.col("_prev")).alias(out)
    )
    return resolved.select(*[F.col(f"_e.{c}").alias(c) for c in event_cols], out)
