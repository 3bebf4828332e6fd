"""Reports on held contracts: summed greeks, explained gains, max pain, volatility rank and results at expiry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainmetrics.functions.blackscholes import normal_cdf
from chainmetrics.functions.contract import is_call_type, symbol_kind
from chainmetrics.functions.times import parse_expiration
from chainmetrics.operators.volatility import dte_bucket
from chainmetrics.settings import DEFAULT_SETTINGS, ChainSettings

SHARES_PER_CONTRACT = 100


def _with_greeks(day_end_enriched: DataFrame, columns: list[str], settings: ChainSettings) -> DataFrame:
    """``columns`` of quotes with a positive implied volatility and an open interest, their greeks per share, and ``shares`` held.

    Vega is per volatility point and theta per calendar day.
    """
    rate, days = F.lit(settings.risk_free_rate), F.lit(settings.days_per_year)
    rows = day_end_enriched.where((F.col("implied_volatility") > 0) & F.col("open_interest").isNotNull()).select(
        *columns,
        F.col("spot_price").alias("s"), F.col("implied_volatility").alias("v"), (F.col("dte") / days).alias("t"),
        F.when(is_call_type("option_type"), 1.0).otherwise(-1.0).alias("w"),
        F.col("strike").alias("k"), (F.col("open_interest") * SHARES_PER_CONTRACT).alias("shares"),
    )
    s, k, v, t, w = (F.col(c) for c in "skvtw")
    spread = v * F.sqrt(t)
    rows = rows.withColumn("d1", (F.ln(s / k) + (rate + v * v / 2) * t) / spread).withColumn("d2", F.col("d1") - spread)
    rows = rows.withColumns({
        "density": F.exp(-F.col("d1") * F.col("d1") / 2) / F.sqrt(2 * F.pi()),
        "n1": normal_cdf(w * F.col("d1")), "n2": normal_cdf(w * F.col("d2")),
    })
    density = F.col("density")
    greeks = {
        "delta": w * F.col("n1"),
        "gamma": density / (s * spread),
        "vega": s * density * F.sqrt(t) / 100,
        "theta": (-s * density * v / (2 * F.sqrt(t)) - w * rate * k * F.exp(-rate * t) * F.col("n2")) / days,
    }
    return rows.select(*columns, "shares", *(g.alias(name) for name, g in greeks.items()))


GREEKS = ("delta", "gamma", "vega", "theta")


def greeks_exposure_daily(day_end_enriched: DataFrame, settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Delta, gamma, vega and theta of all open contracts per ticker, day and expiration.

    Vega is per volatility point and theta per calendar day. Rows without a positive implied
    volatility or without open interest are left out.
    """
    keys = ["ticker", "day", "expiration"]
    return _with_greeks(day_end_enriched, keys, settings).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("contracts"), *(F.sum(F.col(g) * F.col("shares")).alias(g) for g in GREEKS)
    )


def pnl_explain_daily(day_end_enriched: DataFrame, settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Why the value of open contracts changed since their previous quote, per ticker and day.

    The change of the mid price is split by the greeks of the previous quote into parts from the spot price, volatility and
    time; ``unexplained`` is the rest. Amounts are for the contracts that were open then. A contract's first quote has nothing to
    compare with. A contract has one quote per day, which bounds its window.
    """
    state = ["spot_price", "implied_volatility", "mid_price"]
    rows = _with_greeks(day_end_enriched, ["contract_symbol", "ticker", "day", *state], settings)
    earlier = F.lag(F.struct("day", "shares", *state, *GREEKS)).over(Window.partitionBy("contract_symbol").orderBy("day"))
    rows = rows.withColumn("was", earlier).where(F.col("was").isNotNull())
    move = {c: F.col(c) - F.col(f"was.{c}") for c in state}
    spot = move["spot_price"]
    parts = {
        "actual": move["mid_price"],
        "from_spot": F.col("was.delta") * spot + F.col("was.gamma") * spot * spot / 2,
        "from_volatility": F.col("was.vega") * 100 * move["implied_volatility"],
        "from_time": F.col("was.theta") * F.datediff("day", "was.day"),
    }
    sums = rows.groupBy("ticker", "day").agg(
        F.count(F.lit(1)).alias("contracts"), *(F.sum(part * F.col("was.shares")).alias(name) for name, part in parts.items())
    )
    return sums.withColumn("unexplained", F.col("actual") - F.col("from_spot") - F.col("from_volatility") - F.col("from_time"))


def max_pain(latest: DataFrame) -> DataFrame:
    """Per ticker and expiration date, the strike at which open contracts pay their holders least.

    Open interest is first summed by strike. Running sums along the strikes then give the payout at
    each of them, so no strike is compared with every other one. Ties go to the lowest strike.
    """
    kind, oi = symbol_kind("contract_symbol"), F.col("open_interest")
    keys = ["ticker", "expiration"]
    strikes = (
        latest.where((oi > 0) & F.col("strike").isNotNull() & kind.isNotNull())
        .withColumn("expiration", parse_expiration("expiration")).where(F.col("expiration").isNotNull())
        .groupBy(*keys, "strike")
        .agg(F.sum(F.when(kind == "C", oi).otherwise(0.0)).alias("calls"), F.sum(F.when(kind == "P", oi).otherwise(0.0)).alias("puts"))
    )
    lower = Window.partitionBy(*keys).orderBy("strike")
    higher = Window.partitionBy(*keys).orderBy(F.col("strike").desc())
    strike = F.col("strike")
    to_calls = strike * F.sum("calls").over(lower) - F.sum(F.col("calls") * strike).over(lower)
    to_puts = F.sum(F.col("puts") * strike).over(higher) - strike * F.sum("puts").over(higher)
    # Rounded, so that equal payouts stay equal in whatever order they were summed.
    payouts = strikes.withColumn("payout", F.round(SHARES_PER_CONTRACT * (to_calls + to_puts), 4))
    return payouts.groupBy(*keys).agg(
        F.min_by("strike", F.struct("payout", "strike")).alias("max_pain_strike"), F.min("payout").alias("min_payout"),
        F.sum("calls").alias("call_oi"), F.sum("puts").alias("put_oi"), F.count(F.lit(1)).alias("strikes"),
    )


def iv_rank_daily(term: DataFrame, horizon: int = 30, past_days: int = 365) -> DataFrame:
    """Each ticker's volatility at a fixed horizon, and its place among the ticker's past year.

    Total variance is interpolated between the expirations around the horizon. ``iv_rank`` places the
    day between the lowest and highest value, ``iv_percentile`` is the share of earlier days below it.
    """
    off, dte, point = F.abs(F.col("atm_moneyness") - 1), F.col("dte"), F.struct("dte", "atm_iv")
    daily = term.groupBy("ticker", "day").agg(
        F.min_by(point, F.when(dte <= horizon, F.struct(-dte, off, F.col("expiration")))).alias("near"),
        F.min_by(point, F.when(dte >= horizon, F.struct(dte, off, F.col("expiration")))).alias("far"),
    )
    near, far = F.col("near.dte"), F.col("far.dte")
    variance = lambda side: F.col(f"{side}.atm_iv") * F.col(f"{side}.atm_iv") * F.col(f"{side}.dte")
    between = variance("near") + (variance("far") - variance("near")) * (horizon - near) / (far - near)
    daily = daily.select(
        "ticker", "day",
        F.when(near < far, F.sqrt(between / horizon)).otherwise(F.coalesce("near.atm_iv", "far.atm_iv")).alias("iv30"),
    )
    # A ticker has one row per day, so a window holds at most a year of single values.
    by_day = Window.partitionBy("ticker").orderBy(F.unix_date("day"))
    year, earlier = by_day.rangeBetween(1 - past_days, 0), by_day.rangeBetween(1 - past_days, -1)
    low, high = F.min("iv30").over(year), F.max("iv30").over(year)
    rows = daily.select(
        "ticker", "day", "iv30", F.count(F.lit(1)).over(year).alias("days"),
        F.when(high > low, (F.col("iv30") - low) / (high - low)).alias("iv_rank"),
        F.collect_list("iv30").over(earlier).alias("earlier"),
    )
    below = F.size(F.filter("earlier", lambda x: x < F.col("iv30")))
    return rows.withColumn("iv_percentile", F.when(F.size("earlier") > 0, below / F.size("earlier"))).drop("earlier")


def expiry_backtest(day_end_enriched: DataFrame, daily_close: DataFrame, stale_days: int = 4) -> DataFrame:
    """Result of buying at the day-end mid price and holding to expiry, by ticker, kind and days to expiry.

    An expiration settles at the ticker's last close on or up to ``stale_days`` before it. Quotes of
    that day or later are unsettled, as no later close exists.
    """
    settled_on = F.explode(F.sequence("day", F.date_add("day", stale_days)))
    closes = daily_close.select("ticker", F.struct("day", "close").alias("last"), settled_on.alias("expires"))
    closes = closes.groupBy("ticker", "expires").agg(F.max("last").alias("last"))
    quotes = day_end_enriched.where((F.col("mid_price") > 0) & (F.col("dte") > 0) & F.col("strike").isNotNull()).select(
        "ticker", "day", F.when(symbol_kind("contract_symbol") == "C", "call").when(symbol_kind("contract_symbol") == "P", "put").alias("kind"),
        dte_bucket(F.col("dte")).alias("dte_bucket"), "strike", "mid_price", parse_expiration("expiration").alias("expires"),
    ).where(F.col("kind").isNotNull())
    rows = quotes.join(closes, ["ticker", "expires"], "left")
    gain = (F.col("last.close") - F.col("strike")) * F.when(F.col("kind") == "call", 1).otherwise(-1)
    payoff = F.when(F.col("last.day") > F.col("day"), F.greatest(gain, F.lit(0.0)))
    rows = rows.withColumn("payoff", payoff).withColumn("paid", F.when(F.col("payoff").isNotNull(), F.col("mid_price")))
    return rows.groupBy("ticker", "kind", "dte_bucket").agg(
        F.count(F.lit(1)).alias("quotes"), F.count("payoff").alias("settled"),
        F.avg("paid").alias("avg_mid"), F.avg("payoff").alias("avg_payoff"),
        (F.sum("payoff") / F.sum("paid") - 1).alias("total_return"),
        F.avg((F.col("payoff") > F.col("paid")).cast("double")).alias("win_share"),
    )
