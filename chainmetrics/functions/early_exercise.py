"""Implied volatility of options that their holder may exercise at any time.

Without dividends a call is never worth exercising early, so it keeps its Black-Scholes volatility. A put is
valued on a binomial tree over whole Arrow batches. The tree's last step uses the Black-Scholes price, which makes its
error shrink evenly with the number of steps, so two trees together cancel most of it.

The module travels to Python workers by value, so they do not need this package on their path.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from chainmetrics import settings as settings_module
from chainmetrics.functions import blackscholes
from chainmetrics.functions.blackscholes import KERNELS
from chainmetrics.settings import DEFAULT_SETTINGS, ChainSettings

for _module in (sys.modules[__name__], blackscholes, settings_module):
    cloudpickle.register_pickle_by_value(_module)

TREE_STEPS = 64
# Puts valued together: the nodes of their trees stay in the processor's cache.
_PUTS_AT_ONCE = 1024
# The search ends when a tree's price is this close, as a share of the strike and of the price.
_STRIKE_SHARE, _PRICE_SHARE = 1e-6, 1e-4
_MAX_STEPS = 60


def _tree(spot: np.ndarray, t: np.ndarray, sigma: np.ndarray, rate: float, steps: int) -> np.ndarray:
    """Value of puts with strike 1 on a tree of so many steps."""
    dt = t / steps
    up, discount = np.exp(sigma * np.sqrt(dt)), np.exp(-rate * dt)
    # A tiny volatility can't keep up with the interest of a step; its path then always rises.
    rise = np.clip((1 / discount - 1 / up) / (up - 1 / up), 0.0, 1.0)
    price = spot * up ** (2.0 * np.arange(steps)[:, None] - (steps - 1))
    value = np.maximum(KERNELS.price(-1.0, price, discount, dt, sigma), 1 - price)
    rise, fall = discount * rise, discount * (1 - rise)
    for _ in range(steps - 1):
        price = price[:-1] * up
        value = np.maximum(rise * value[1:] + fall * value[:-1], 1 - price)
    return value[0]


def american_put(spot, strike, t, sigma, rate: float, steps: int = TREE_STEPS) -> np.ndarray:
    """Fair value of puts that can be exercised at any time up to ``t`` years from now."""
    spot, strike, t, sigma = np.broadcast_arrays(*(np.asarray(x, dtype="float64") for x in (spot, strike, t, sigma)))
    out = np.empty(spot.shape)
    for start in range(0, len(out), _PUTS_AT_ONCE):
        part = slice(start, start + _PUTS_AT_ONCE)
        put = (spot[part] / strike[part], t[part], sigma[part], rate)
        value = 2 * _tree(*put, steps) - _tree(*put, steps // 2)
        out[part] = strike[part] * np.maximum(value, 1 - put[0])
    return out


def _solve_puts(spot, strike, t, price, highest, rate: float) -> np.ndarray:
    """Volatility up to ``highest`` at which each put is worth ``price``, by regula falsi within a shrinking bracket."""
    low, high = np.zeros(len(price)), highest.copy()
    below, above = np.maximum(strike - spot, 0.0) - price, american_put(spot, strike, t, high, rate) - price
    sigma, close = high.copy(), _STRIKE_SHARE * strike + _PRICE_SHARE * price
    # Rounding of the tree can leave the upper end just below the price; that end is then the answer.
    rows = np.nonzero(above > close)[0]
    for step in range(_MAX_STEPS):
        if not len(rows):
            break
        a, b, fa, fb = low[rows], high[rows], below[rows], above[rows]
        # Every third step halves the bracket, as prices barely move with small volatilities.
        guess = (a + b) / 2 if step % 3 == 2 else b - fb * (b - a) / (fb - fa)
        miss = american_put(spot[rows], strike[rows], t[rows], guess, rate) - price[rows]
        over = miss > 0
        # The end that stays loses half its weight, so that it moves soon as well.
        high[rows], above[rows] = np.where(over, guess, b), np.where(over, miss, fb / 2)
        low[rows], below[rows] = np.where(over, a, guess), np.where(over, fa / 2, miss)
        sigma[rows] = guess
        rows = rows[np.abs(miss) > close[rows]]
    return sigma


def american_volatility_numpy(is_call, spot, strike, dte, price, settings: ChainSettings = DEFAULT_SETTINGS):
    """``(volatility, premium)`` of plain arrays, NaN where there is none; ``premium`` is what early exercise adds to the price."""
    rate, cap = settings.risk_free_rate, settings.iv_cap
    sigma = KERNELS.solve(is_call, spot, strike, dte, price, rate, cap, settings.days_per_year)
    with np.errstate(invalid="ignore"):
        put = ~is_call & (spot > 0) & (strike > 0) & (dte > 0) & (price > 0) & np.isfinite(spot + strike + price)
        sigma[put & (price <= strike - spot)] = np.nan
        rows = np.nonzero(put & (price > strike - spot))[0]
    t = dte / settings.days_per_year
    # The price of early exercise can only lower the volatility that explains the whole price.
    highest = np.where(np.isnan(sigma[rows]), cap, sigma[rows])
    beyond = np.isnan(sigma[rows])
    beyond[beyond] = american_put(spot[rows][beyond], strike[rows][beyond], t[rows][beyond], cap, rate) < price[rows][beyond]
    rows, highest = rows[~beyond], highest[~beyond]
    sigma[rows] = _solve_puts(spot[rows], strike[rows], t[rows], price[rows], highest, rate)
    premium = np.full(len(sigma), np.nan)
    premium[~np.isnan(sigma) & is_call] = 0.0
    european = KERNELS.price(-1.0, spot[rows], strike[rows] * np.exp(-rate * t[rows]), t[rows], sigma[rows])
    premium[rows] = np.maximum(price[rows] - european, 0.0)
    return sigma, premium


def american_volatility(option_type: Column, spot: Column, strike: Column, dte: Column, price: Column,
                        settings: ChainSettings = DEFAULT_SETTINGS) -> Column:
    """Struct of ``american_iv`` and ``exercise_premium``; both NULL where no volatility up to the cap explains the price."""

    @pandas_udf("american_iv double, exercise_premium double")
    def volatility(option_type: pd.Series, spot: pd.Series, strike: pd.Series, dte: pd.Series, price: pd.Series) -> pd.DataFrame:
        numbers = [c.to_numpy(dtype="float64", na_value=np.nan) for c in (spot, strike, dte, price)]
        is_call = option_type.str.lower().str.startswith("c", na=False).to_numpy(dtype=bool)
        sigma, premium = american_volatility_numpy(is_call, *numbers, settings)
        found = ~np.isnan(sigma) & option_type.notna().to_numpy()
        return pd.DataFrame({
            "american_iv": pd.Series(sigma).astype("Float64").where(found, None),
            "exercise_premium": pd.Series(premium).astype("Float64").where(found, None),
        })

    return volatility.asNondeterministic()(option_type, spot, strike, dte, price)
