"""Enrichment of the typed chain with the seven per-contract metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmetrics.functions.blackscholes import implied_volatility
from chainmetrics.functions.contract import (
    days_to_expiration,
    is_put,
    mid_price,
    moneyness,
    spread_pct,
    volume_oi_ratio,
)
from chainmetrics.functions.times import parse_pull_time, utc_date
from chainmetrics.schema import METRIC_COLUMNS
from chainmetrics.settings import DEFAULT_SETTINGS, ChainSettings


def with_metrics(typed: DataFrame, as_of, settings: ChainSettings = DEFAULT_SETTINGS,
                 floor_dte: bool = True) -> DataFrame:
    """Append the metrics; ``as_of`` is a date, ISO text, a column, or None for today.

    The six native metrics stay inside whole-stage codegen; only the implied volatility
    goes through one Arrow-batched Python UDF. Nothing shuffles.
    """
    with_native = typed.withColumns({
        "dte": days_to_expiration("expiration", as_of, floor_at_zero=floor_dte),
        "moneyness": moneyness("strike", "spot_price"),
        "mid_price": mid_price("bid", "ask"),
        "bid_ask_spread_pct": spread_pct("bid", "ask"),
        "volume_oi_ratio": volume_oi_ratio("volume", "open_interest"),
        "is_put": is_put("option_type"),
    })
    return with_native.withColumn(
        "implied_volatility",
        implied_volatility(
            F.col("option_type"), F.col("spot_price"), F.col("strike"),
            F.col("dte"), F.col("mid_price"), settings,
        ),
    )


def enrich_chain(typed: DataFrame, as_of=None, settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Typed chain plus dte, moneyness, mid, spread, implied volatility, volume/OI and put flag.

    Same rows as the input, in the input's columns followed by the metrics in fixed order.
    """
    base = [c for c in typed.columns if c not in METRIC_COLUMNS]
    return with_metrics(typed, as_of, settings).select(*base, *METRIC_COLUMNS)


def pull_date(fetch_timestamp: Column | str = "fetch_timestamp") -> Column:
    """UTC date of the pull time parsed from the fetch timestamp; NULL when it does not parse."""
    return utc_date(parse_pull_time(fetch_timestamp))


def historical_enrich(typed: DataFrame, settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Enrichment valued at each row's own pull date instead of one run date.

    Rows without a parseable fetch timestamp get NULL dte and so NULL implied volatility.
    The result does not depend on the clock.
    """
    return enrich_chain(typed, as_of=pull_date("fetch_timestamp"), settings=settings)
