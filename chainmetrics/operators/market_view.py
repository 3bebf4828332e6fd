"""What option prices say about the future: expected dividends, early exercise, and where a ticker will stand at expiry."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from chainmetrics.functions.blackscholes import implied_volatility
from chainmetrics.functions.contract import symbol_kind
from chainmetrics.functions.early_exercise import american_volatility
from chainmetrics.functions.times import parse_expiration
from chainmetrics.operators.enrich import pull_date
from chainmetrics.settings import DEFAULT_SETTINGS, ChainSettings

# Python workers do not need this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def american_implied_volatility(typed_dated: DataFrame, settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every quote's volatility if its holder may exercise early, and what early exercise adds to its price.

    Input: typed rows with ``dte`` and ``mid_price``. Nothing shuffles.
    """
    valued = american_volatility(*(F.col(c) for c in ("option_type", "spot_price", "strike", "dte", "mid_price")), settings)
    return typed_dated.select("contract_symbol", "landed_at", "mid_price", "dte", valued.alias("v")).select(
        "contract_symbol", "landed_at", "mid_price", "dte", "v.american_iv", "v.exercise_premium"
    )


def dividend_adjusted_volatility(
    typed_dated: DataFrame, parity: DataFrame, settings: ChainSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Every quote valued with the dividends that matching calls and puts of its day and expiration imply.

    ``parity`` has the pairs of :func:`~chainmetrics.operators.volatility.put_call_parity_check`. The median of their gaps
    is the share of the spot price that dividends take until expiry, so a few wrong quotes barely move it. Quotes
    without pairs keep ``carry`` 1. A median covers the pairs of one ticker, day and expiration: its strikes times the day's pulls.
    """
    place = {"day": pull_date("fetch_timestamp"), "expires": parse_expiration("expiration")}
    carries = parity.withColumns(place).groupBy("ticker", *place).agg(
        F.count(F.lit(1)).alias("pairs"), (1 + F.median("rel_gap")).alias("carry")
    )
    columns = ("contract_symbol", "landed_at", "ticker", "option_type", "strike", "spot_price", "mid_price", "dte")
    rows = typed_dated.select(*columns, *(value.alias(name) for name, value in place.items()))
    same = F.expr("r.ticker <=> c.ticker AND r.day = c.day AND r.expires = c.expires")
    rows = rows.alias("r").join(carries.alias("c"), same, "left").select(
        "r.*", F.coalesce("c.pairs", F.lit(0)).alias("pairs"), F.coalesce("c.carry", F.lit(1.0)).alias("carry")
    )
    dte, carry, left = F.col("dte"), F.col("carry"), F.col("spot_price") * F.col("carry")
    days = F.lit(settings.days_per_year)
    return rows.select(
        "contract_symbol", "landed_at", "pairs", "carry",
        (left * F.exp(F.lit(settings.risk_free_rate) * dte / days)).alias("forward"),
        F.when((dte > 0) & (carry > 0), F.ln(1 / carry) * days / dte).alias("dividend_yield"),
        implied_volatility(F.col("option_type"), left, F.col("strike"), dte, F.col("mid_price"), settings).alias("adjusted_iv"),
    )


def nearest_call_prices(strikes: np.ndarray, prices: np.ndarray, discount: float) -> np.ndarray:
    """The call prices nearest to ``prices`` (least squares) that leave no free profit.

    Over rising ``strikes`` they are never negative, and their slopes lie between ``-discount`` and 0 and never
    decrease. Each such rule is a row of ``rules @ result >= floor``. Broken rules are bound one by one, the worst first, and released once
    they no longer hold the prices back. This ends at the only solution.
    """
    count, scale = len(strikes), max(np.abs(prices).max(), strikes[-1] - strikes[0])
    prices, gaps = prices / scale, np.diff(strikes) / scale
    slopes = (np.eye(count)[1:] - np.eye(count)[:-1]) / gaps[:, None]
    rules = np.vstack([slopes[:1], np.diff(slopes, axis=0), -slopes[-1:], np.eye(count)[-1:]])
    floor = np.zeros(count + 1)
    floor[0] = -discount
    size = np.linalg.norm(rules, axis=1)
    rules, floor = rules / size[:, None], floor / size
    force, bound, result = np.zeros(count + 1), np.zeros(count + 1, dtype=bool), prices
    # Every round ends nearer to the solution, so no set of bound rules returns; rounding alone could make it go on.
    for _ in range(20 * count):
        broken = np.where(bound, 0.0, floor - rules @ result)
        if broken.max() <= 1e-12:
            break
        bound[broken.argmax()] = True
        while True:
            held = rules[bound]
            wanted = np.zeros(count + 1)
            wanted[bound] = np.linalg.solve(held @ held.T, floor[bound] - held @ prices)
            released = bound & (wanted <= 0)
            if not released.any():
                break
            step = (force[released] / (force[released] - wanted[released])).min()
            force = force + step * (wanted - force)
            bound &= ~(released & (force <= 1e-15))
            force[~bound] = 0.0
        force = wanted
        result = prices + rules.T @ force
    return result * scale


def _repaired(strikes: Column, prices: Column, discount: Column) -> Column:
    @pandas_udf("array<double>")
    def repaired(strikes: pd.Series, prices: pd.Series, discount: pd.Series) -> pd.Series:
        return pd.Series([nearest_call_prices(*group) for group in zip(strikes, prices, discount, strict=True)], dtype=object)

    return repaired.asNondeterministic()(strikes, prices, discount)


def risk_neutral_distribution(
    typed_dated: DataFrame, settings: ChainSettings = DEFAULT_SETTINGS, min_strikes: int = 3
) -> DataFrame:
    """Probability of each strike as the price at expiry, per ticker, pull and expiration date.

    Input: typed rows without exact repeats, with ``dte`` and ``mid_price``. Puts count as the calls that parity makes of
    them. Quotes are averaged per strike before a pull's strikes meet in one row, so such a row is as long as the list of strikes of
    one expiration. The bend of the repaired prices at a strike is its probability.
    """
    kind, keys = symbol_kind("contract_symbol"), ["ticker", "fetch_timestamp", "expiration"]
    discount = F.exp(-F.lit(settings.risk_free_rate) * F.col("dte") / F.lit(settings.days_per_year))
    as_call = F.when(kind == "C", F.col("mid_price")).otherwise(F.col("mid_price") + F.col("spot_price") - F.col("strike") * discount)
    usable = typed_dated.where(
        F.col("mid_price").isNotNull() & (F.col("spot_price") > 0) & (F.col("strike") > 0) & (F.col("dte") > 0) & kind.isNotNull()
    )
    by_strike = usable.select(
        "ticker", "fetch_timestamp", parse_expiration("expiration").alias("expiration"), "strike", as_call.alias("price"), discount.alias("discount")
    ).groupBy(*keys, "strike").agg(F.avg("price").alias("price"), F.max("discount").alias("discount"))
    groups = by_strike.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("strike", "price"))).alias("quotes"), F.max("discount").alias("discount")
    ).where(F.size("quotes") >= min_strikes)
    groups = groups.withColumn("repaired", _repaired(F.col("quotes.strike"), F.col("quotes.price"), F.col("discount")))
    slopes = F.expr("""concat(
        array(-discount),
        transform(sequence(1, size(quotes) - 1), i -> (repaired[i] - repaired[i - 1]) / (quotes[i].strike - quotes[i - 1].strike)),
        array(0D)
    )""")
    rows = groups.withColumn("slopes", slopes).select(*keys, "discount", "repaired", "slopes", F.posexplode("quotes").alias("i", "quote"))
    return rows.select(
        *keys, "quote.strike", F.col("quote.price").alias("call_price"), F.expr("greatest(repaired[i], 0D)").alias("repaired_price"),
        F.expr("greatest((slopes[i + 1] - slopes[i]) / discount, 0D)").alias("probability"),
    )
