"""Trading-activity reports over current and day-end quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmetrics.functions.contract import spread_pct, symbol_kind
from chainmetrics.operators.quality import check_by_name, flag
from chainmetrics.settings import DEFAULT_SETTINGS, ChainSettings


def _sum0(c: str):
    return F.coalesce(F.sum(c), F.lit(0.0))


def put_share(enriched: DataFrame) -> DataFrame:
    """Per ticker: share of contracts that are puts and share of volume traded in puts."""
    total = F.sum("volume")
    puts = F.coalesce(F.sum(F.when(F.col("is_put") == 1, F.col("volume"))), F.lit(0.0))
    return enriched.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("is_put").alias("put_share_contracts"),
        F.when(total != 0, F.try_divide(puts, total)).alias("put_share_volume"),
    )


def put_call_ratio_daily(day_end: DataFrame) -> DataFrame:
    """Daily put/call volume and open-interest ratios per ticker (side from the symbol)."""
    kind = symbol_kind("contract_symbol")

    def side_sum(c: str, side: str):
        return F.coalesce(F.sum(F.when(kind == side, F.col(c))), F.lit(0.0))

    sums = day_end.groupBy("ticker", "day").agg(
        side_sum("volume", "C").alias("call_volume"),
        side_sum("volume", "P").alias("put_volume"),
        side_sum("open_interest", "C").alias("call_oi"),
        side_sum("open_interest", "P").alias("put_oi"),
    )
    return sums.select(
        "ticker", "day", "call_volume", "put_volume",
        F.when(F.col("call_volume") != 0, F.try_divide("put_volume", "call_volume")).alias("put_call_volume_ratio"),
        "call_oi", "put_oi",
        F.when(F.col("call_oi") != 0, F.try_divide("put_oi", "call_oi")).alias("put_call_oi_ratio"),
    )


def ticker_daily_summary(day_end_enriched: DataFrame) -> DataFrame:
    """Contracts, expirations, volume, open interest, mean spread and mean IV per ticker and day."""
    return day_end_enriched.groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_distinct("expiration").alias("expirations"),
        _sum0("volume").alias("total_volume"),
        _sum0("open_interest").alias("total_oi"),
        F.avg("bid_ask_spread_pct").alias("avg_spread_pct"),
        F.avg("implied_volatility").alias("avg_iv"),
        (F.count("implied_volatility") / F.count(F.lit(1))).alias("iv_coverage"),
    )


def volume_by_expiration(latest: DataFrame) -> DataFrame:
    """Current open interest and volume per ticker and expiration, with each expiration's OI share."""
    kind = symbol_kind("contract_symbol")
    sums = latest.groupBy("ticker", "expiration").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if(kind == "C").alias("calls"),
        F.count_if(kind == "P").alias("puts"),
        _sum0("volume").alias("total_volume"),
        _sum0("open_interest").alias("total_oi"),
    )
    # The window runs over the aggregated rows: one per ticker and expiration.
    ticker_oi = F.sum("total_oi").over(Window.partitionBy("ticker"))
    return sums.withColumn(
        "oi_share", F.when(ticker_oi != 0, F.try_divide(F.col("total_oi"), ticker_oi))
    )


def most_active_contracts(day_end: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` contracts by day-end volume per ticker and day.

    ``row_number() <= n`` plans as a group limit, so each task keeps at most ``n`` rows per
    group before the shuffle.
    """
    order = Window.partitionBy("ticker", "day").orderBy(
        F.col("volume").desc(), F.col("contract_symbol").asc()
    )
    ranked = day_end.where(F.col("volume") > 0).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(
        "ticker", "day", F.col("rank").cast("int").alias("rank"), "contract_symbol",
        "volume", "open_interest", "bid", "ask",
    )


def unusual_activity_daily(day_end: DataFrame, settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Day-end contracts whose volume exceeds the outlier multiple of open interest."""
    rule = check_by_name("volume_oi_outlier")
    unusual = day_end.where(flag(rule, settings)).select(
        "ticker", "day", "contract_symbol", "volume", "open_interest",
        F.try_divide(F.col("volume"), F.col("open_interest")).alias("ratio"),
    )
    per_day = unusual.groupBy("ticker", "day").agg(F.count(F.lit(1)).alias("ticker_day_unusual"))
    return unusual.join(per_day, ["ticker", "day"])


def open_interest_change(day_end: DataFrame) -> DataFrame:
    """Day-over-day change of each contract's day-end open interest (gaps not filled)."""
    rows = day_end.where(F.col("open_interest").isNotNull()).select(
        "contract_symbol", "day", "open_interest"
    )
    order = Window.partitionBy("contract_symbol").orderBy("day")
    return rows.select(
        "contract_symbol", "day", "open_interest",
        F.lag("day").over(order).alias("prev_day"),
        F.lag("open_interest").over(order).alias("prev_oi"),
    ).withColumn("oi_change", F.col("open_interest") - F.col("prev_oi"))


def liquidity_ranking(latest: DataFrame) -> DataFrame:
    """Tickers ranked by the total volume of their current chains.

    Contracts are first summed per ticker and spread. The median spread, the smallest with at least half of the values at or below
    it, then follows from running counts, so no ticker's spreads are held in memory.
    """
    per_spread = latest.groupBy("ticker", spread_pct("bid", "ask").alias("spread")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("volume").alias("volume"), F.sum("open_interest").alias("oi"),
        F.count_if(F.col("bid").isNull() | (F.col("bid") <= 0)).alias("zero_bids"),
    )
    ticker = Window.partitionBy("ticker")
    known = F.when(F.col("spread").isNotNull(), F.col("n"))
    half = 2 * F.sum(known).over(ticker.orderBy("spread")) >= F.sum(known).over(ticker)
    per_ticker = per_spread.withColumn("upper", F.when(half, F.col("spread"))).groupBy("ticker").agg(
        F.sum("n").alias("contracts"),
        _sum0("volume").alias("total_volume"),
        _sum0("oi").alias("total_oi"),
        F.min("upper").alias("median_spread"),
        (F.sum("zero_bids") / F.sum("n")).alias("zero_bid_share"),
    )
    # One row per ticker: ranking the aggregate needs no partitioning.
    rank = F.row_number().over(Window.orderBy(F.col("total_volume").desc(), F.col("ticker").asc()))
    return per_ticker.withColumn("rank", rank.cast("int"))


def partition_sizes(typed: DataFrame) -> DataFrame:
    """Rows per (ticker, expiration) store partition, each ticker's rows and shares of the total."""
    sizes = typed.groupBy("ticker", "expiration").agg(F.count(F.lit(1)).alias("rows"))
    ticker_rows = F.sum("rows").over(Window.partitionBy("ticker"))
    # Counted on its own, as a window over all partitions would put them in one task.
    total = typed.agg(F.count(F.lit(1))).scalar()
    return sizes.select("ticker", "expiration", "rows", ticker_rows.alias("ticker_rows")).select(
        "*", (F.col("ticker_rows") / total).alias("ticker_share"), (F.col("rows") / total).alias("partition_share")
    )
