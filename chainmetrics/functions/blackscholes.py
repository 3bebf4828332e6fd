"""Black-Scholes implied volatility over whole Arrow batches.

Spark has no normal distribution function, so the solver runs as one scalar
``pandas_udf``: rows arrive in Arrow batches, invalid rows are masked out, and the
remaining rows are solved together in NumPy: by a few Newton steps, or by a fixed-step
bisection where the price hardly depends on volatility. The price is
strictly increasing in volatility, so the root in (0, cap] is unique whenever
``max(w*(S - K*exp(-rT)), 0) < price <= BS(cap)``; otherwise the result is NULL.

The kernels are built inside :func:`_kernels` so the UDF closure is pickled by value
and Python workers do not need this package on their path.
"""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from chainmetrics.functions.contract import is_call_type
from chainmetrics.settings import DEFAULT_SETTINGS, ChainSettings

# Bisection halvings of [0, cap]; 52 steps reach the double resolution of the bracket.
BISECTION_STEPS = 52
# Newton steps at most; most contracts need four to six.
NEWTON_STEPS = 9


def _kernels() -> SimpleNamespace:
    """NumPy kernels: normal CDF, Black-Scholes price and the vectorised solver."""

    # Cumulative normal distribution, Hart (1968) double-precision rational
    # approximation as published by West (2005), "Better approximations to cumulative
    # normal functions". Coefficients, highest power first.
    numerator = (
        3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
        112.079291497871, 221.213596169931, 220.206867912376,
    )
    denominator = (
        8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
        296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
    )
    switch_point = 7.07106781186547
    sqrt_two_pi = 2.506628274631

    def norm_cdf(z: np.ndarray) -> np.ndarray:
        x = np.asarray(np.abs(z))
        gauss = np.exp(-0.5 * x * x)
        num = np.zeros_like(x)
        for coef in numerator:
            num = num * x + coef
        den = np.zeros_like(x)
        for coef in denominator:
            den = den * x + coef
        with np.errstate(divide="ignore", invalid="ignore"):
            tail = np.asarray(gauss * num / den)
        far = x >= switch_point
        if far.any():
            y = x[far]
            cont = y + 0.65
            for k in (4.0, 3.0, 2.0, 1.0):
                cont = y + k / cont
            tail[far] = np.exp(-0.5 * y * y) / cont / sqrt_two_pi
        return np.where(z > 0, 1.0 - tail, tail)

    def price(w, spot, discounted_strike, t, sigma):
        v = sigma * np.sqrt(t)
        d1 = np.log(spot / discounted_strike) / v + 0.5 * v
        d2 = d1 - v
        return w * (spot * norm_cdf(w * d1) - discounted_strike * norm_cdf(w * d2))

    def newton(w, spot, discounted_strike, t, target, cap):
        """Volatility per row, and whether it is settled: as exact as bisection would give it.

        Starts where the price is steepest and stays within the bracket found so far.
        """
        root_t, log_ratio = np.sqrt(t), np.log(spot / discounted_strike)
        sigma = np.clip(np.sqrt(2.0 * np.abs(log_ratio) / t), 0.01 * cap, 0.99 * cap)
        lo, hi = np.zeros(sigma.shape), np.full(sigma.shape, cap)
        for _ in range(NEWTON_STEPS):
            v = sigma * root_t
            d1 = log_ratio / v + 0.5 * v
            gap = w * (spot * norm_cdf(w * d1) - discounted_strike * norm_cdf(w * (d1 - v))) - target
            vega = spot * root_t * np.exp(-0.5 * d1 * d1) / sqrt_two_pi
            lo, hi = np.where(gap < 0, sigma, lo), np.where(gap < 0, hi, sigma)
            with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
                step = sigma - gap / vega
            step = np.where((step >= lo) & (step <= hi), step, 0.5 * (lo + hi))
            moved, sigma = np.abs(step - sigma), step
            # Rounding errors of the price must not reach the digits of the volatility that are kept.
            exact = 4.5e-16 * (spot + discounted_strike) < 1e-11 * vega
            if not (exact & (moved >= 1e-9)).any():
                break
        return sigma, exact & (moved < 1e-9)

    def solve(is_call, spot, strike, dte, mid, rate, cap, days_per_year, fast=False):
        """Implied volatility per row; NaN where no root lies in (0, cap].

        ``fast`` takes Newton steps first. That is exact to about 11 decimals, bisection alone to the last bit.
        """
        spot = np.asarray(spot, dtype="float64")
        strike = np.asarray(strike, dtype="float64")
        dte = np.asarray(dte, dtype="float64")
        mid = np.asarray(mid, dtype="float64")
        out = np.full(spot.shape, np.nan)
        with np.errstate(invalid="ignore"):
            valid = (
                np.isfinite(spot) & np.isfinite(strike) & np.isfinite(dte) & np.isfinite(mid)
                & (spot > 0) & (strike > 0) & (dte > 0) & (mid > 0)
            )
        idx = np.nonzero(valid)[0]
        if idx.size == 0:
            return out
        w = np.where(np.asarray(is_call)[idx], 1.0, -1.0)
        s, p = spot[idx], mid[idx]
        t = dte[idx] / days_per_year
        d = strike[idx] * np.exp(-rate * t)
        lower = np.maximum(w * (s - d), 0.0)
        upper = price(w, s, d, t, np.full(s.shape, cap))
        ok = (p > lower) & (p <= upper)
        sel = np.nonzero(ok)[0]
        if sel.size == 0:
            return out
        w, s, d, t, p = w[sel], s[sel], d[sel], t[sel], p[sel]
        if fast:
            sigma, settled = newton(w, s, d, t, p, cap)
            out[idx[sel[settled]]] = sigma[settled]
            sel = sel[~settled]
            w, s, d, t, p = w[~settled], s[~settled], d[~settled], t[~settled], p[~settled]
        lo = np.zeros(s.shape)
        hi = np.full(s.shape, cap)
        for _ in range(BISECTION_STEPS):
            mid_sigma = 0.5 * (lo + hi)
            below = price(w, s, d, t, mid_sigma) < p
            lo = np.where(below, mid_sigma, lo)
            hi = np.where(below, hi, mid_sigma)
        sigma = 0.5 * (lo + hi)
        sigma = np.where((sigma > 0) & (sigma <= cap), sigma, np.nan)
        out[idx[sel]] = sigma
        return out

    return SimpleNamespace(norm_cdf=norm_cdf, price=price, solve=solve)


KERNELS = _kernels()


def implied_volatility_numpy(option_type, spot, strike, dte, mid, settings: ChainSettings = DEFAULT_SETTINGS):
    """Unrounded implied volatility of plain arrays (NaN where none); for checks and tests."""
    kinds = pd.Series(option_type, dtype="object")
    is_call = kinds.str.lower().str.startswith("c", na=False).to_numpy(dtype=bool)
    return KERNELS.solve(
        is_call, spot, strike, dte, mid,
        settings.risk_free_rate, settings.iv_cap, settings.days_per_year,
    )


def implied_volatility_udf(settings: ChainSettings = DEFAULT_SETTINGS):
    """Scalar pandas UDF ``(side, spot, strike, dte, mid) -> double`` (unrounded).

    ``side`` is 1 for a call, -1 for a put and NULL for a contract that never prices: a number, as text is slow to hand over.
    """
    solve = _kernels().solve
    rate, cap, days = settings.risk_free_rate, settings.iv_cap, settings.days_per_year

    @pandas_udf("double")
    def implied_volatility(side: pd.Series, spot: pd.Series, strike: pd.Series,
                           dte: pd.Series, mid: pd.Series) -> pd.Series:
        sides = side.to_numpy(dtype="float64", na_value=np.nan)
        sigma = solve(
            sides > 0,
            spot.to_numpy(dtype="float64", na_value=np.nan),
            strike.to_numpy(dtype="float64", na_value=np.nan),
            dte.to_numpy(dtype="float64", na_value=np.nan),
            mid.to_numpy(dtype="float64", na_value=np.nan),
            rate, cap, days, fast=True,
        )
        # NaN reaches Spark as NULL.
        sigma[np.isnan(sides)] = np.nan
        return pd.Series(sigma)

    # Spark repeats a deterministic function below every filter on its result; this one is too costly for that.
    return implied_volatility.asNondeterministic()


def normal_cdf(value: Column) -> Column:
    """Cumulative standard normal distribution."""
    cdf = _kernels().norm_cdf

    @pandas_udf("double")
    def normal(z: pd.Series) -> pd.Series:
        return pd.Series(cdf(z.to_numpy(dtype="float64", na_value=np.nan)))

    return normal(value)


def implied_volatility(option_type: Column, spot: Column, strike: Column, dte: Column,
                       mid: Column, settings: ChainSettings = DEFAULT_SETTINGS) -> Column:
    """Implied volatility rounded to 6 decimals; NULL when the contract has no root."""
    side = F.when(is_call_type(option_type), 1.0).when(option_type.isNotNull(), -1.0)
    raw = implied_volatility_udf(settings)(side, spot, strike, dte, mid)
    return F.round(F.nanvl(raw, F.lit(None).cast("double")), 6)
