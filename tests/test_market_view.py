"""Dividends, early exercise and probabilities read from option prices.

The quotes are made up for these tests.
"""

import datetime as dt
import math

import numpy as np
import pytest

from chainmetrics.functions.blackscholes import KERNELS
from chainmetrics.functions.early_exercise import american_put, american_volatility_numpy
from chainmetrics.operators import market_view, volatility

RATE = 0.053
QUOTE = ("contract_symbol string, ticker string, expiration string, option_type string, strike double, spot_price double, bid double, "
         "mid_price double, dte int, fetch_timestamp string, landed_at timestamp")
PULL, LANDED = "2025-01-02T15:00:00+00:00", dt.datetime(2025, 1, 2, 15, 1)


def _plain_tree(spot, strike, t, sigma, steps):
    """An American put on a tree whose every node is compared with exercise."""
    up, discount = math.exp(sigma * math.sqrt(t / steps)), math.exp(-RATE * t / steps)
    rise = (1 / discount - 1 / up) / (up - 1 / up)
    values = [max(strike - spot * up ** (2 * i - steps), 0) for i in range(steps + 1)]
    for n in range(steps - 1, -1, -1):
        values = [max(strike - spot * up ** (2 * i - n), discount * (rise * values[i + 1] + (1 - rise) * values[i])) for i in range(n + 1)]
    return values[0]


def test_american_volatility_explains_the_price():
    puts = [(s, 100.0, dte, v) for s in (70.0, 95.0, 100.0, 130.0) for dte in (5, 90, 500) for v in (0.15, 0.6, 3.0)]
    spot, strike, dte, sigma = (np.array(c, dtype="float64") for c in zip(*puts, strict=True))
    prices = np.array([_plain_tree(s, k, d / 365, v, 400) for s, k, d, v in puts])
    allowed = 0.005 * prices + 0.005
    assert (np.abs(american_put(spot, strike, dte / 365, sigma, RATE) - prices) <= allowed).all()
    found, premium = american_volatility_numpy(np.zeros(len(puts), dtype=bool), spot, strike, dte, prices)
    # A price that is all exercise value tells no volatility.
    clear = prices > np.maximum(strike - spot, 0) + 0.01
    assert clear.sum() > 25 and not np.isnan(found[clear]).any()
    assert np.isnan(found[prices <= strike - spot]).all()
    again = np.array([_plain_tree(s, k, d / 365, v, 400) for s, k, d, v in zip(spot[clear], strike[clear], dte[clear], found[clear], strict=True)])
    assert (np.abs(again - prices[clear]) <= allowed[clear]).all()
    european = KERNELS.solve(np.zeros(len(puts), dtype=bool), spot, strike, dte, prices, RATE, 5.0, 365.0)
    both = ~np.isnan(found) & ~np.isnan(european)
    assert (found[both] <= european[both] + 1e-9).all() and (premium[both] >= 0).all()


def test_american_volatility_of_rows(spark):
    rows = [("call", 100.0, 10.0, 100), ("put", 100.0, 10.0, 100), ("put", 80.0, 19.0, 100), ("put", 100.0, None, 100), (None, 100.0, 10.0, 100),
            ("put", 100.0, 10.0, 0), ("put", 100.0, 99.99, 100), ("call", 100.0, 10.0, None), ("put", -1.0, 10.0, 100)]
    quotes = spark.createDataFrame(
        [(str(i), "AA", "", kind, 100.0, spot, 1.0, price, dte, PULL, LANDED) for i, (kind, spot, price, dte) in enumerate(rows)], QUOTE)
    got = {r.contract_symbol: (r.american_iv, r.exercise_premium) for r in market_view.american_implied_volatility(quotes).collect()}
    assert got["0"] == (pytest.approx(KERNELS.solve(np.array([True]), 100.0 * np.ones(1), 100.0 * np.ones(1), 100.0 * np.ones(1), 10.0 * np.ones(1), RATE, 5.0, 365.0)[0]), 0.0)
    assert 0 < got["1"][0] < 1 and got["1"][1] > 0
    assert all(got[str(i)] == (None, None) for i in range(2, len(rows)))


def test_dividends_come_from_the_median_pair(spark):
    carry, dte, sigma = 0.97, 180, 0.4
    rows = []
    for n, strike in enumerate(range(80, 125, 5)):
        discounted, t = strike * math.exp(-RATE * dte / 365), dte / 365
        for kind, w in (("call", 1.0), ("put", -1.0)):
            price = float(KERNELS.price(w, 100 * carry, discounted, t, sigma)) + (30 if n < 2 and w > 0 else 0)
            # Two ways to write one date; the first two calls are wrong by far.
            rows.append((f"AA250701{kind[0].upper()}{strike * 1000:08d}", "AA", "2025-07-01" if n % 2 else "2025-7-1", kind, float(strike),
                         100.0, price, price, dte, PULL, LANDED))
    rows.append(("BB250701C00100000", "BB", "2025-07-01", "call", 100.0, 100.0, 9.0, 9.0, dte, PULL, LANDED))
    rows.append(("CC", None, None, None, None, None, None, None, None, None, None))
    quotes = spark.createDataFrame(rows, QUOTE)
    got = {r.contract_symbol: r for r in market_view.dividend_adjusted_volatility(quotes, volatility.put_call_parity_check(quotes)).collect()}
    assert len(got) == len(rows)
    for r in [got[row[0]] for row in rows[4:18]]:
        assert (r.pairs, r.carry, r.adjusted_iv) == (9, pytest.approx(carry), pytest.approx(sigma, abs=1e-5))
        assert r.forward == pytest.approx(97 * math.exp(RATE * dte / 365))
        assert r.dividend_yield == pytest.approx(-math.log(carry) * 365 / dte)
    alone, empty = got["BB250701C00100000"], got["CC"]
    assert (alone.pairs, alone.carry, alone.dividend_yield) == (0, 1.0, 0.0) and alone.adjusted_iv > 0
    assert tuple(empty)[2:] == (0, 1.0, None, None, None)


def test_nearest_prices_are_the_nearest():
    random = np.random.default_rng(5)
    for count in (3, 4, 7, 20, 60):
        for noise in (0.0, 0.5, 5.0, 100.0):
            strikes = np.cumsum(random.choice([0.5, 1.0, 2.5, 20.0], count)) + 50
            spots = random.uniform(strikes[0], strikes[-1], 500)
            discount = 0.98
            fair = discount * np.maximum(spots[:, None] - strikes, 0).mean(axis=0)
            prices = fair + noise * random.normal(size=count)
            result = market_view.nearest_call_prices(strikes, prices, discount)
            slopes = np.concatenate([[-discount], np.diff(result) / np.diff(strikes), [0.0]])
            assert (np.diff(slopes) >= -1e-7).all() and result[-1] >= -1e-7
            if noise == 0:
                assert np.abs(result - fair).max() < 1e-6
            # All allowed prices are mixtures of these corners plus a constant. None of them may lie on the far side of the result.
            corners = discount * np.maximum(strikes[:, None] - strikes, 0)
            away = prices - result
            size = 1e-7 * (1 + np.abs(prices).max()) * (1 + np.abs(corners).max()) * count
            assert ((corners - result) @ away <= size).all() and away.sum() <= size


def test_probabilities_sum_to_one(spark):
    prices = {90.0: 14.0, 100.0: 3.0, 110.0: 4.0, 120.0: 0.5}
    rows = [(f"AA250701C{int(k) * 1000:08d}", "AA", "2025-07-01", "call", k, 100.0, p, p, 180, PULL, LANDED) for k, p in prices.items()]
    rows += [("BB250701C00100000", "BB", "2025-07-01", "call", 100.0, 100.0, 9.0, 9.0, 180, PULL, LANDED)]
    got = market_view.risk_neutral_distribution(spark.createDataFrame(rows, QUOTE)).orderBy("strike").collect()
    assert [(r.strike, r.call_price) for r in got] == list(prices.items())
    assert sum(r.probability for r in got) == pytest.approx(1) and min(r.probability for r in got) >= 0
    assert any(abs(r.repaired_price - r.call_price) > 0.1 for r in got)
