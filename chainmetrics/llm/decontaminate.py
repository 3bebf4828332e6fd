"""Finding benchmark passages in a corpus by winnowed word-run fingerprints.

Every run of ``gram_words`` words is hashed, and of each window of consecutive hashes the smallest
is kept as a fingerprint. Texts that share ``span_words`` words in a row always share a
fingerprint, whatever surrounds the span. Documents are joined with the benchmark on fingerprints;
in those that meet, the hits are extended to whole spans, compared word by word. Everything is
a native expression: no row leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmetrics.llm.storage import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class WinnowSettings:
    """``span_words``: length of the shared spans to find. ``gram_words``: words per fingerprint.

    Benchmark items with fewer than ``span_words`` words are one span each. ``broadcast_rows``: a
    fingerprint table of at most so many rows is sent to every executor; a larger one is shuffled.
    """

    span_words: int = 10
    gram_words: int = 5
    broadcast_rows: int = 2_000_000


def words(text: Column) -> Column:
    """Lower-cased runs of digits, ASCII letters and characters beyond ASCII; null has none."""
    split = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _NOT_WORD)
    return F.array_remove(split, "")


def _runs(tokens: str, length: str | int, make: str) -> str:
    """SQL for ``make`` (of a run ``w``) over all runs of ``length`` words; none if the text is shorter."""
    last = f"size({tokens}) - {length} + 1"
    return (
        f"transform(if({last} > 0, sequence(1, {last}), array()), "
        f"i -> {make.replace('w', f'slice({tokens}, i, {length})')})"
    )


def fingerprints(tokens: str, settings: WinnowSettings) -> Column:
    """Distinct smallest hashes of each window of word-run hashes in the array column ``tokens``."""
    width = settings.span_words - settings.gram_words + 1
    hashes = _runs(tokens, settings.gram_words, "xxhash64(w)")
    return F.expr(
        f"array_distinct(transform(array({hashes}), h -> transform("
        f"if(size(h) >= {width}, sequence(1, size(h) - {width} + 1), array()), "
        f"i -> array_min(slice(h, i, {width}))))[0])"
    )


def _sendable(table: DataFrame, settings: WinnowSettings) -> DataFrame:
    """Broadcast ``table`` if its counted rows are within the bound, else leave it to a shuffle."""
    return F.broadcast(table) if table.count() <= settings.broadcast_rows else table


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: WinnowSettings = WinnowSettings()
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_hit, item_ids, contaminated``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other
    columns are ignored. ``n_hit`` counts the document's words that lie in any occurrence of a span
    of an item, and ``item_ids`` has the items, as sorted strings, of which a span occurs. Null and
    empty texts have no words and no hits; items without words match nothing, and items without an
    id count as hits but are not listed. Rows that repeat a ``doc_id`` are judged by their own text.
    """
    span = settings.span_words
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("tokens"))
    items = items.where("size(tokens) > 0").withColumn("length", F.least(F.size("tokens"), F.lit(span)))
    spans = items.select("item_id", "length", F.explode(F.expr(_runs("tokens", "length", "w"))).alias("span"))
    spans = stored(spans.groupBy("length", "span").agg(F.collect_set("item_id").alias("item_ids")), "spans")
    lengths = sorted(row["length"] for row in spans.select("length").distinct().collect())
    # A full span has one window of run hashes; shorter items have no window and are looked up whole.
    keys = [
        spans.where(F.col("length") == span).select(F.explode(fingerprints("span", settings)).alias("key")),
        spans.where(F.col("length") < span).select(F.expr("xxhash64(length, span)").alias("key")),
    ]
    keys = stored(keys[0].unionByName(keys[1]).distinct(), "fingerprints")

    tokens = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("tokens"))
    short = [F.expr(_runs("tokens", n, f"xxhash64({n}, w)")) for n in lengths if n < span]
    numbered = tokens.withColumn("row", F.monotonically_increasing_id())
    marked = numbered.select(
        "row", "doc_id", "text_hash", F.size("tokens").alias("n_words"),
        F.explode_outer(F.concat(fingerprints("tokens", settings), *short)).alias("key"),
    )
    found = marked.join(_sendable(keys.withColumn("found", F.lit(True)), settings), "key", "left")
    judged = found.groupBy("row", "doc_id", "text_hash", "n_words").agg(F.max("found").alias("found"))
    judged = stored(judged.drop("row"), "judged")

    suspects = judged.where("found").select("doc_id", "text_hash").distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.text_hash") == F.col("s.text_hash"))
    suspects = tokens.alias("d").join(suspects.alias("s"), same, "left_semi").dropDuplicates(["doc_id", "text_hash"])
    runs = F.concat(*(F.expr(_runs("tokens", n, f"struct(i AS start, {n} AS length, w AS span)")) for n in lengths or [span]))
    occurring = suspects.select("doc_id", "text_hash", F.inline(runs)).join(_sendable(spans, settings), ["length", "span"])
    covered = F.expr("explode(sequence(start, start + length - 1))")
    hits = occurring.select("doc_id", "text_hash", covered.alias("position")).distinct()
    hits = hits.groupBy("doc_id", "text_hash").agg(F.count("*").alias("n_hit"))
    named = occurring.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids")
    )
    pair = F.col("h.doc_id").eqNullSafe(F.col("n.doc_id")) & (F.col("h.text_hash") == F.col("n.text_hash"))
    results = hits.alias("h").join(named.alias("n"), pair).select("h.doc_id", "h.text_hash", "n_hit", "item_ids")
    same = F.col("j.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("j.text_hash") == F.col("r.text_hash"))
    return judged.alias("j").join(results.alias("r"), same, "left").select(
        "j.doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )
