"""Snapshot history of the chain: pull-time order, current and day-end quotes, lifecycle.

"Latest" always means the order: pull time, then landed_at, then the smaller bid, then
the smaller ask (NULL last). Picking the latest row of a group is the maximum of an
ordering struct, which Spark aggregates partially on each task before the shuffle, so
a group with very many rows never has to be sorted in one place.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmetrics.functions.contract import mid_price, symbol_kind
from chainmetrics.functions.times import parse_pull_time, utc_date

QUOTE_COLUMNS = (
    "contract_symbol", "ticker", "expiration", "option_type", "strike", "spot_price",
    "bid", "ask", "last_price", "volume", "open_interest",
)


def pull_time_or_landing(df: DataFrame) -> Column:
    """Pull time parsed from the fetch timestamp, or the landing time when it does not parse."""
    return F.coalesce(parse_pull_time("fetch_timestamp"), F.col("landed_at"))


# Fields that decide between rows of one pull and landing, in this order: bid and ask always, the others only to make the choice
# deterministic. Of the first group the smaller value wins, of the second the larger.
_SMALLER_WINS = ("bid", "ask", "last_price", "volume", "open_interest", "spot_price")
_LARGER_WINS = ("expiration", "option_type", "ticker", "strike")


def _latest_fields(columns: Collection[str]) -> list[Column]:
    """Ordering fields of :func:`latest_key`; of those that only break ties, just the ones in ``columns``."""
    fields = [F.col("pulled_at"), F.col("landed_at")]
    for c in _SMALLER_WINS:
        if c in columns or c in ("bid", "ask"):
            # NULL comes last: a presence flag goes before the negated value.
            fields += [F.col(c).isNotNull().alias(f"{c}_present"), (-F.col(c)).alias(f"{c}_neg")]
    return fields + [F.col(c) for c in _LARGER_WINS if c in columns]


def latest_key() -> Column:
    """Ordering struct whose maximum is the latest row of a contract."""
    return F.struct(*_latest_fields(_SMALLER_WINS + _LARGER_WINS))


def _latest_rows(rows: DataFrame, keys: list[str], columns: Sequence[str], *aggregates: Column) -> DataFrame:
    """``columns`` of the latest row per key, and further aggregates of all its rows.

    The ordering fields hold most values already, so they are carried once and read back from there.
    """
    ordering = ("pulled_at", "landed_at", *_SMALLER_WINS, *_LARGER_WINS)
    carried = [F.col(c) for c in columns if c not in ordering]
    best = rows.groupBy(*keys).agg(F.max(F.struct(*_latest_fields(columns), *carried)).alias("q"), *aggregates)
    value = lambda c: -F.col(f"q.{c}_neg") if c in _SMALLER_WINS else F.col(f"q.{c}")
    others = [c for c in best.columns if c not in (*keys, "q")]
    return best.select(*keys, *(value(c).alias(c) for c in columns), *others)


def with_pull_time(typed: DataFrame) -> DataFrame:
    return typed.withColumn("pulled_at", pull_time_or_landing(typed))


def latest_quote_per_contract(typed: DataFrame) -> DataFrame:
    """Current state of the chain: the latest typed quote of every contract, with its count."""
    columns = [*(c for c in QUOTE_COLUMNS if c != "contract_symbol"), "pulled_at", "landed_at"]
    return _latest_rows(with_pull_time(typed), ["contract_symbol"], columns, F.count(F.lit(1)).alias("snapshots"))


def day_end_quotes(typed: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each contract's latest quote of every UTC pull day: ``contract_symbol, day`` and ``columns``.

    Without ``columns`` all typed columns and ``pulled_at`` are returned. Name those that you need, as all of them go through the shuffle.
    """
    rows = with_pull_time(typed).withColumn("day", utc_date("pulled_at"))
    keys = ["contract_symbol", "day"]
    return _latest_rows(rows, keys, columns or [c for c in rows.columns if c not in keys])


def contract_lifecycle(typed: DataFrame) -> DataFrame:
    """First and last pull, distinct pulls and days, rows and peak open interest per contract.

    Two aggregation levels (contract and pull time, then contract) replace two distinct
    counts, which Spark would otherwise plan by duplicating every input row.
    """
    rows = with_pull_time(typed)
    per_pull = rows.groupBy("contract_symbol", "pulled_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("open_interest").alias("max_oi"),
        F.max_by(F.col("ticker"), latest_key()).alias("ticker"),
        F.max(latest_key()).alias("key"),
    )
    return per_pull.groupBy("contract_symbol").agg(
        F.max_by(F.col("ticker"), F.col("key")).alias("ticker"),
        F.min("pulled_at").alias("first_seen"),
        F.max("pulled_at").alias("last_seen"),
        F.count(F.lit(1)).alias("pulls"),
        F.sum("rows").alias("rows"),
        F.count_distinct(utc_date("pulled_at")).alias("days_quoted"),
        F.max("max_oi").alias("max_oi"),
    )


def new_listings(lifecycle: DataFrame) -> DataFrame:
    """Contracts first seen per ticker and UTC day, split by the symbol's call/put letter."""
    kind = symbol_kind("contract_symbol")
    return lifecycle.groupBy("ticker", utc_date("first_seen").alias("day")).agg(
        F.count(F.lit(1)).alias("new_contracts"),
        F.count_if(kind == "C").alias("new_calls"),
        F.count_if(kind == "P").alias("new_puts"),
    )


def snapshot_diff(typed_distinct: DataFrame) -> DataFrame:
    """Quote changes between consecutive pulls of each contract (first pull gives no row)."""
    rows = with_pull_time(typed_distinct).withColumn("mid", mid_price("bid", "ask"))
    order = Window.partitionBy("contract_symbol").orderBy(
        "pulled_at", "landed_at",
        F.col("bid").asc_nulls_last(), F.col("ask").asc_nulls_last(),
        F.col("last_price").asc_nulls_last(), F.col("volume").asc_nulls_last(),
        F.col("open_interest").asc_nulls_last(), F.col("spot_price").asc_nulls_last(),
    )

    def change(c: str) -> Column:
        return F.col(c) - F.lag(c).over(order)

    return rows.select(
        "contract_symbol", "pulled_at",
        F.lag("pulled_at").over(order).alias("prev_pulled_at"),
        change("bid").alias("bid_change"),
        change("ask").alias("ask_change"),
        change("mid").alias("mid_change"),
        change("volume").alias("volume_change"),
        F.row_number().over(order).alias("_n"),
    ).where(F.col("_n") > 1).drop("_n")


def conflicting_quotes(typed: DataFrame) -> DataFrame:
    """Contract pulls landed more than once with different quote values."""
    version = F.struct("bid", "ask", "last_price", "volume", "open_interest", "spot_price")
    groups = typed.where(F.col("fetch_timestamp").isNotNull()).groupBy(
        "contract_symbol", "fetch_timestamp"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(version).alias("distinct_versions"),
        F.min("bid").alias("min_bid"), F.max("bid").alias("max_bid"),
        F.min("ask").alias("min_ask"), F.max("ask").alias("max_ask"),
    )
    return groups.where(F.col("distinct_versions") > 1)


def duplicate_rows_report(raw: DataFrame) -> DataFrame:
    """Exact repeats per ticker and UTC landing day, and distinct contract pulls."""
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    pull = F.when(F.col("fetch_timestamp").isNotNull(),
                  F.struct("contract_symbol", "fetch_timestamp"))
    report = per_row.groupBy("ticker", utc_date("landed_at").alias("landed_day")).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct(pull).alias("distinct_contract_pulls"),
    )
    return report.select(
        "ticker", "landed_day", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "distinct_contract_pulls",
    )


def late_rows_report(typed: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Rows landed long after their pull, per ticker and UTC pull day, with the worst delay."""
    pulled = parse_pull_time("fetch_timestamp")
    delay = F.floor((F.unix_micros("landed_at") - F.unix_micros(pulled)) / F.lit(1_000_000))
    rows = typed.select("ticker", utc_date(pulled).alias("pull_day"), delay.alias("delay"))
    return rows.groupBy("ticker", "pull_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("delay") > late_after_seconds).alias("late_rows"),
        F.max("delay").cast("long").alias("max_delay_seconds"),
    )


def snapshot_gaps(typed: DataFrame, first_slot_minute: int = 14 * 60 + 30,
                  slot_minutes: int = 30, slots: int = 14) -> DataFrame:
    """Per ticker and weekday between its first and last pull, the pull slots with no rows."""
    pulled = parse_pull_time("fetch_timestamp")
    rows = typed.select("ticker", pulled.alias("pulled_at")).where(F.col("pulled_at").isNotNull())
    day = utc_date("pulled_at")
    micros_into_day = F.unix_micros("pulled_at") - F.unix_date(day).cast("long") * F.lit(86_400_000_000)
    offset = micros_into_day - F.lit(first_slot_minute * 60_000_000)
    slot = F.floor(offset / F.lit(slot_minutes * 60_000_000))
    filled = rows.select("ticker", day.alias("day"), slot.alias("slot")).where(
        (F.col("slot") >= 0) & (F.col("slot") < slots)
    ).distinct()
    seen = filled.groupBy("ticker", "day").agg(F.collect_set("slot").alias("seen"))
    bounds = rows.groupBy("ticker").agg(F.min(day).alias("first"), F.max(day).alias("last"))
    days = bounds.select(
        "ticker", F.explode(F.sequence("first", "last")).alias("day")
    ).where(~F.dayofweek("day").isin(1, 7))
    joined = days.join(seen, ["ticker", "day"], "left").withColumn(
        "seen", F.coalesce(F.col("seen"), F.array().cast("array<bigint>"))
    )
    missing = F.filter(F.sequence(F.lit(0), F.lit(slots - 1)),
                       lambda k: ~F.array_contains(F.col("seen"), k.cast("bigint")))
    first_missing = F.array_min(missing)
    start = F.lit(first_slot_minute) + first_missing * F.lit(slot_minutes)
    label = F.concat(F.lpad(F.floor(start / 60).cast("string"), 2, "0"), F.lit(":"),
                     F.lpad((start % 60).cast("string"), 2, "0"))
    return joined.select(
        "ticker", "day",
        F.size("seen").cast("int").alias("slots_seen"),
        (F.lit(slots) - F.size("seen")).cast("int").alias("slots_missing"),
        F.when(first_missing.isNotNull(), label).alias("first_missing_slot"),
    )
