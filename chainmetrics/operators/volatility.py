"""Volatility analytics: surfaces, term structure, smiles, feed comparison, no-arbitrage checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmetrics.functions.contract import is_call_type, moneyness, spread_pct, symbol_kind
from chainmetrics.settings import DEFAULT_SETTINGS, ChainSettings


def _with_iv(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("implied_volatility").isNotNull() & F.col("moneyness").isNotNull())


def dte_bucket(dte: Column) -> Column:
    return (
        F.when(dte <= 7, "0-7").when(dte <= 30, "8-30").when(dte <= 90, "31-90")
        .when(dte <= 180, "91-180").when(dte.isNotNull(), "181+")
    )


def iv_surface_grid(enriched: DataFrame, moneyness_width: float = 0.05) -> DataFrame:
    """Mean, min and max implied volatility per ticker, dte bucket and moneyness bucket."""
    per_unit = round(1 / moneyness_width)
    rows = _with_iv(enriched).select(
        "ticker", dte_bucket(F.col("dte")).alias("dte_bucket"),
        (F.floor(F.col("moneyness") * per_unit) / per_unit).alias("moneyness_bucket"),
        "implied_volatility",
    )
    return rows.groupBy("ticker", "dte_bucket", "moneyness_bucket").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("implied_volatility").alias("avg_iv"),
        F.min("implied_volatility").alias("min_iv"),
        F.max("implied_volatility").alias("max_iv"),
    )


def iv_term_structure(enriched: DataFrame) -> DataFrame:
    """At-the-money volatility per ticker, pull day and expiration.

    The at-the-money row is a ``min_by`` over (distance from moneyness 1, call before put,
    symbol), an aggregate combined per task before the shuffle.
    """
    key = F.struct(
        F.abs(F.col("moneyness") - 1.0), F.coalesce(symbol_kind("contract_symbol"), F.lit("Z")),
        F.col("contract_symbol"),
    )
    pick = F.struct("dte", "strike", "moneyness", "implied_volatility")
    atm = _with_iv(enriched).groupBy("ticker", "day", "expiration").agg(F.min_by(pick, key).alias("a"))
    return atm.select(
        "ticker", "day", "expiration", F.col("a.dte").alias("dte"),
        F.col("a.strike").alias("atm_strike"), F.col("a.moneyness").alias("atm_moneyness"),
        F.col("a.implied_volatility").alias("atm_iv"),
    )


def iv_smile_fit(enriched: DataFrame, min_points: int = 5) -> DataFrame:
    """Least-squares quadratic smile ``iv = a + b x + c x^2`` with ``x = ln(moneyness)``.

    Moment sums, coefficients and residuals are all taken over windows of one group: a ticker's
    quotes of one day and expiration. The rows are shuffled once. Groups with fewer than
    ``min_points`` rows or three different ``x`` have no fit.
    """
    keys = ["ticker", "day", "expiration"]
    group = Window.partitionBy(*keys)
    rows = _with_iv(enriched).where(F.col("moneyness") > 0).select(
        *keys, F.ln("moneyness").alias("x"), F.col("implied_volatility").alias("y")
    )
    rows = rows.withColumns({
        "n": F.count(F.lit(1)).over(group), "mx": F.avg("x").over(group),
        "low": F.min("x").over(group), "high": F.max("x").over(group),
    })
    # Centred at the mean, which keeps the normal equations well conditioned.
    rows = rows.withColumn("u", F.col("x") - F.col("mx"))
    u, y = F.col("u"), F.col("y")
    moments = {"s1": u, "s2": u * u, "s3": u * u * u, "s4": u * u * u * u, "t0": y, "t1": u * y, "t2": u * u * y}
    inside = (F.col("x") > F.col("low")) & (F.col("x") < F.col("high"))
    rows = rows.withColumns(
        {name: F.sum(term).over(group) for name, term in moments.items()} | {"inside": F.count_if(inside).over(group)}
    ).where((F.col("n") >= min_points) & (F.col("inside") > 0))
    n, mx, s1, s2, s3, s4, t0, t1, t2 = (F.col(c) for c in ("n", "mx", *moments))

    def det3(a11, a12, a13, a21, a22, a23, a31, a32, a33):
        return a11 * (a22 * a33 - a23 * a32) - a12 * (a21 * a33 - a23 * a31) + a13 * (a21 * a32 - a22 * a31)

    det = det3(n, s1, s2, s1, s2, s3, s2, s3, s4)
    rows = rows.withColumns({
        "a0": F.try_divide(det3(t0, s1, s2, t1, s2, s3, t2, s3, s4), det),
        "b0": F.try_divide(det3(n, t0, s2, s1, t1, s3, s2, t2, s4), det),
        "c": F.try_divide(det3(n, s1, t0, s1, s2, t1, s2, s3, t2), det),
    })
    a0, b0, c = F.col("a0"), F.col("b0"), F.col("c")
    error = y - (a0 + b0 * u + c * u * u)
    # Back from the centred variable u = x - mx to x.
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("points"), F.max(a0 - b0 * mx + c * mx * mx).alias("a"), F.max(b0 - 2 * c * mx).alias("b"),
        F.max(c).alias("c"), F.sqrt(F.avg(error * error)).alias("rmse"),
    )


def _feed_pairs(enriched: DataFrame, placeholder_below: float) -> DataFrame:
    return enriched.where(
        F.col("implied_volatility").isNotNull() & F.col("yf_implied_volatility").isNotNull()
        & (F.col("yf_implied_volatility") >= placeholder_below)
    )


def feed_iv_comparison(enriched: DataFrame, placeholder_below: float = 0.001) -> DataFrame:
    """Per ticker, how our implied volatility differs from the feed's, and feed placeholders."""
    pair = (
        F.col("implied_volatility").isNotNull() & F.col("yf_implied_volatility").isNotNull()
        & (F.col("yf_implied_volatility") >= placeholder_below)
    )
    diff = F.col("implied_volatility") - F.col("yf_implied_volatility")
    per = enriched.groupBy("ticker").agg(
        F.count_if(pair).alias("pairs"),
        F.avg(F.when(pair, F.abs(diff))).alias("mean_abs_diff"),
        F.avg(F.when(pair, diff)).alias("mean_diff"),
        F.count_if(F.col("yf_implied_volatility") < placeholder_below).alias("placeholder_rows"),
    )
    return per.where(F.col("pairs") > 0)


def feed_iv_regression(enriched: DataFrame, placeholder_below: float = 0.001, min_pairs: int = 10) -> DataFrame:
    """Per ticker, ordinary least squares of the feed's volatility on ours."""
    ours, feed = F.col("implied_volatility"), F.col("yf_implied_volatility")
    per = _feed_pairs(enriched, placeholder_below).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.regr_slope(feed, ours).alias("slope"),
        F.regr_intercept(feed, ours).alias("intercept"),
        F.pow(F.corr(feed, ours), 2).alias("r2"),
        F.var_pop(ours).alias("_var"),
    )
    return per.where((F.col("pairs") >= min_pairs) & (F.col("_var") > 0)).drop("_var")


def put_call_parity_check(typed_dated: DataFrame, settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Deviation from put-call parity for call and put quotes of the same pull.

    Input: typed rows without exact repeats, with ``dte`` and ``mid_price``. Both sides of a
    pair are chosen in one grouped aggregation (latest landing, then smaller bid), so no
    self-join is needed.
    """
    kind = symbol_kind("contract_symbol")
    usable = typed_dated.where(
        F.col("mid_price").isNotNull() & (F.col("spot_price") > 0) & F.col("dte").isNotNull()
        & F.col("strike").isNotNull() & kind.isin("C", "P")
    )
    key = F.struct(F.col("landed_at"), -F.col("bid"))
    side = F.struct("mid_price", "spot_price", "dte")
    sides = usable.groupBy("ticker", "expiration", "strike", "fetch_timestamp").agg(
        F.max_by(F.when(kind == "C", side), F.when(kind == "C", key)).alias("c"),
        F.max_by(F.when(kind == "P", side), F.when(kind == "P", key)).alias("p"),
    ).where(F.col("c").isNotNull() & F.col("p").isNotNull())
    spot = F.col("c.spot_price")
    discounted = F.col("strike") * F.exp(-F.lit(settings.risk_free_rate) * F.col("c.dte") / F.lit(settings.days_per_year))
    gap = F.col("c.mid_price") - F.col("p.mid_price") - (spot - discounted)
    return sides.select(
        "ticker", "expiration", "strike", "fetch_timestamp",
        F.col("c.mid_price").alias("call_mid"), F.col("p.mid_price").alias("put_mid"),
        gap.alias("parity_gap"), F.try_divide(gap, spot).alias("rel_gap"),
    )


def arbitrage_bound_violations(enriched: DataFrame, settings: ChainSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Rows whose mid price is at or outside the European no-arbitrage bounds."""
    s, k, mid = F.col("spot_price"), F.col("strike"), F.col("mid_price")
    rows = enriched.where(mid.isNotNull() & (s > 0) & (k > 0) & (F.col("dte") > 0))
    d = k * F.exp(-F.lit(settings.risk_free_rate) * F.col("dte") / F.lit(settings.days_per_year))
    call = is_call_type("option_type")
    lower = F.when(call, F.greatest(s - d, F.lit(0.0))).otherwise(F.greatest(d - s, F.lit(0.0)))
    upper = F.when(call, s).otherwise(d)
    bounded = rows.select("contract_symbol", "landed_at", "mid_price",
                          lower.alias("lower_bound"), upper.alias("upper_bound"))
    kind = F.when(F.col("mid_price") <= F.col("lower_bound"), "below_lower").when(
        F.col("mid_price") >= F.col("upper_bound"), "above_upper")
    return bounded.withColumn("kind", kind).where(F.col("kind").isNotNull())


def iv_vs_realized(term: DataFrame, realized: DataFrame, min_dte: int = 20, max_dte: int = 40) -> DataFrame:
    """Average near-the-money implied volatility against realised volatility per ticker."""
    atm = term.where(F.col("dte").between(min_dte, max_dte)).groupBy("ticker").agg(
        F.avg("atm_iv").alias("avg_atm_iv")
    ).where(F.col("avg_atm_iv").isNotNull())
    joined = atm.join(realized.select("ticker", "realized_vol"), "ticker")
    return joined.select(
        "ticker", "avg_atm_iv", "realized_vol",
        (F.col("avg_atm_iv") - F.col("realized_vol")).alias("premium"),
        F.when(F.col("realized_vol") != 0, F.try_divide(F.col("avg_atm_iv"), F.col("realized_vol"))).alias("ratio"),
    )


def spread_stats_by_moneyness(typed: DataFrame, width: float = 0.1, wide_above: float = 0.5) -> DataFrame:
    """Quote width statistics per ticker and moneyness bucket."""
    per_unit = round(1 / width)
    rows = typed.select(
        "ticker", moneyness("strike", "spot_price").alias("m"), spread_pct("bid", "ask").alias("sp")
    ).where(F.col("m").isNotNull() & F.col("sp").isNotNull())
    return rows.groupBy("ticker", (F.floor(F.col("m") * per_unit) / per_unit).alias("moneyness_bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("sp").alias("avg_spread"),
        F.max("sp").alias("max_spread"),
        F.count_if(F.col("sp") < 0).alias("crossed"),
        F.count_if(F.col("sp") > wide_above).alias("wide"),
    )


def iv_percentiles_approx(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of implied volatility per ticker.

    ``approx_percentile`` keeps a mergeable quantile summary per task, so no group is ever
    sorted whole; its rank error is at most ``rows / accuracy``.
    """
    per = enriched.where(F.col("implied_volatility").isNotNull()).groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("implied_volatility", [0.05, 0.5, 0.95], accuracy).alias("p"),
    )
    return per.select("ticker", "rows", F.col("p")[0].alias("p05"), F.col("p")[1].alias("p50"),
                      F.col("p")[2].alias("p95"))


def distinct_contracts_approx(raw: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Rows and an approximate distinct-contract count per ticker and UTC landing day (HLL++)."""
    from chainmetrics.functions.times import utc_date

    return raw.groupBy("ticker", utc_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("contract_symbol", rsd=relative_sd).alias("approx_contracts"),
    )
