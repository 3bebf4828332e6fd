"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight and a schedule: how strongly it is drawn at the start and at the end of
training. The schedule is integrated to the source's cumulative demand for words; a document's
place among its source's words, put through the inverse of that demand, is its training position.
All steps are native expressions, and only ids and sizes are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmetrics.llm.storage import stored


@dataclass(frozen=True)
class MixSettings:
    """``weights``, ``first_rates`` and ``last_rates`` repeat over the sources in code-point order.

    The rates say how strongly a source is drawn at the start and at the end of training; only
    their ratio counts. ``total_share``: words to take, as a part of all words. ``max_repeats``: how
    often a source may be used at most. ``bucket_rows``: rows of a source summed by one task.
    """

    weights: tuple[float, ...] = (3.0, 1.0, 2.0)
    first_rates: tuple[float, ...] = (1.0, 0.5, 1.5)
    last_rates: tuple[float, ...] = (1.0, 1.5, 0.5)
    total_share: float = 1.5
    max_repeats: float = 2.0
    bucket_rows: int = 10_000


def _repeating(values: tuple[float, ...], rank: str) -> Column:
    return F.element_at(F.array(*map(F.lit, values)), (F.col(rank) - 1) % len(values) + 1)


def source_targets(sized: DataFrame, settings: MixSettings) -> DataFrame:
    """One row per source: its size, target and rates. ``sized`` has ``source`` and ``size``.

    Targets follow the weights, but none is above ``max_repeats`` times its source's size; what
    is over is shared among the others. With the sources in order of size per weight, the
    common level is the highest of those that result when the first k sources are full.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    sources = sources.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    sources = sources.withColumn("weight", _repeating(settings.weights, "rank"))
    full = settings.max_repeats * F.col("source_size")
    everything = Window.partitionBy()
    before = Window.orderBy(full / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    words_left = settings.total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn("level", words_left / weight_left)
    return sources.select(
        "source", "source_size", "source_rows",
        F.least(full, F.max("level").over(everything) * F.col("weight")).alias("target"),
        _repeating(settings.first_rates, "rank").alias("first_rate"),
        _repeating(settings.last_rates, "rank").alias("last_rate"),
    )


def _training_time(share: Column) -> Column:
    """When, from 0 to 1, a source's cumulative demand reaches ``share`` of its target.

    The rate runs straight from the first to the last one, so the demand is a quadratic.
    """
    mean = (F.col("first_rate") + F.col("last_rate")) / 2
    first, slope = F.col("first_rate") / mean, (F.col("last_rate") - F.col("first_rate")) / mean
    return 2 * share / (first + F.sqrt(first * first + 2 * slope * share))


def mix_sources(docs: DataFrame, settings: MixSettings = MixSettings(), also: tuple[str, ...] = ()) -> DataFrame:
    """One row per row of ``docs``, in training order.

    Returns ``doc_id, size`` (words), ``source_size, target`` (of its source), ``taken`` (words that the mix
    takes of it, repeats counted) and ``positions`` (from 0 to 1, one per reading). ``docs`` needs
    ``doc_id, text, source``; of its other columns only those named by ``also`` are returned. Words are runs without white space; a null
    text has none, and a null source is a source of its own. Documents are taken in the order of
    a hash of their id, so reruns agree; the last one that a source needs is taken in part. Rows that
    are not taken have no position and come last.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size"), *also), "sizes")
    targets = stored(source_targets(sized, settings), "targets")

    order = F.xxhash64("doc_id", "size")
    rows = sized.alias("d").join(targets.alias("s"), F.expr("d.source <=> s.source")).select("d.*", *(
        f"s.{c}" for c in ("source_size", "source_rows", "target", "first_rate", "last_rate")
    ))
    rows = rows.withColumn("order", order).withColumn(
        "bucket", F.pmod(F.xxhash64("order"), F.ceil(F.col("source_rows") / settings.bucket_rows))
    )
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    buckets = buckets.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    inside = Window.partitionBy("source", "bucket").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("place", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    rows = rows.alias("d").join(
        buckets.alias("b"), F.expr("d.source <=> b.source AND d.bucket = b.bucket")
    ).select("d.*", (F.col("d.place") + F.col("b.bucket_start")).alias("start"))

    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    part = F.greatest(F.lit(0).cast("long"), F.least("size", rest - F.col("start")))
    readings = passes + F.when(part > 0, 1).otherwise(0)
    # A reading lies in the middle of the words that it adds to its source's demand.
    middle = lambda n: (n * F.col("source_size") + F.col("start") + F.col("size") / 2) / F.col("target")
    positions = F.when(
        (readings > 0) & (F.col("size") > 0),
        F.transform(F.sequence(F.lit(0).cast("long"), readings.cast("long") - 1), lambda n: _training_time(F.least(middle(n), F.lit(1.0)))),
    ).otherwise(F.array().cast("array<double>"))
    return rows.select(
        "doc_id", "size", "source_size", "target",
        (passes * F.col("size") + part).cast("long").alias("taken"),
        positions.alias("positions"), *also,
    ).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def mixed_documents(docs: DataFrame, settings: MixSettings = MixSettings()) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the mix reads it. Rows that share an id are told apart by their text."""
    text_hash = F.xxhash64("text").alias("text_hash")
    mixed = mix_sources(docs.select("doc_id", "text", "source", text_hash), settings, also=("text_hash",))
    readings = mixed.groupBy("doc_id", "text_hash").agg(F.max("positions").alias("positions")).where("size(positions) > 0")
    # The rows travel as one column, so that none of theirs can clash.
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_hash).alias("d")
    same = F.expr("d.doc_id <=> r.doc_id AND d.text_hash = r.text_hash")
    placed = rows.join(readings.alias("r"), same).select("row", F.explode("positions").alias("position"))
    return placed.orderBy("position").select("row.*")
