"""Reports on held contracts and field repair, against direct computation and worked examples.

The small quotes and prices are made up for these tests.
"""

import datetime as dt
import math

import pytest

from chainmetrics.operators import positions, volatility
from chainmetrics.plans import runs

DAY = dt.date


def _cdf(x):
    return (1 + math.erf(x / math.sqrt(2))) / 2


def _greeks(r):
    """Delta, gamma, vega per point and theta per day of one share."""
    w, t, v, s, k = 1 if r.option_type.lower().startswith("c") else -1, r.dte / 365, r.implied_volatility, r.spot_price, r.strike
    d1 = (math.log(s / k) + (0.053 + v * v / 2) * t) / (v * math.sqrt(t))
    d2, density = d1 - v * math.sqrt(t), math.exp(-d1 * d1 / 2) / math.sqrt(2 * math.pi)
    theta = -s * density * v / (2 * math.sqrt(t)) - w * 0.053 * k * math.exp(-0.053 * t) * _cdf(w * d2)
    return w * _cdf(w * d1), density / (s * v * math.sqrt(t)), s * density * math.sqrt(t) / 100, theta / 365


def test_greeks_match_the_formulas(spark, odd_root):
    day_end = runs._day_end_enriched(spark, odd_root)
    want = {}
    for r in day_end.where("implied_volatility > 0 AND open_interest IS NOT NULL").collect():
        old = want.get((r.ticker, r.day, r.expiration), (0, 0, 0, 0, 0))
        want[r.ticker, r.day, r.expiration] = (old[0] + 1, *(o + g * r.open_interest * 100 for o, g in zip(old[1:], _greeks(r), strict=True)))
    rows = positions.greeks_exposure_daily(day_end).collect()
    assert len(rows) == len(want) > 100
    for r in rows:
        assert (r.contracts, r.delta, r.gamma, r.vega, r.theta) == pytest.approx(want[r.ticker, r.day, r.expiration], rel=1e-6, abs=1e-6)


def test_gains_are_explained_from_the_previous_quote(spark, odd_root):
    day_end = runs._day_end_enriched(spark, odd_root)
    quotes, want = {}, {}
    for r in day_end.where("implied_volatility > 0 AND open_interest IS NOT NULL").collect():
        quotes.setdefault(r.contract_symbol, []).append(r)
    for rows in quotes.values():
        rows.sort(key=lambda r: r.day)
        for was, now in zip(rows, rows[1:]):
            delta, gamma, vega, theta = _greeks(was)
            spot, actual = now.spot_price - was.spot_price, now.mid_price - was.mid_price
            parts = [actual, delta * spot + gamma * spot ** 2 / 2, vega * 100 * (now.implied_volatility - was.implied_volatility),
                     theta * (now.day - was.day).days]
            parts = [p * was.open_interest * 100 for p in (*parts, parts[0] - sum(parts[1:]))]
            old = want.get((now.ticker, now.day), [0] * 6)
            want[now.ticker, now.day] = [a + b for a, b in zip(old, (1, *parts), strict=True)]
    rows = positions.pnl_explain_daily(day_end).collect()
    assert len(rows) == len(want) > 100
    for r in rows:
        assert list(r)[2:] == pytest.approx(want[r.ticker, r.day], rel=1e-6, abs=1e-3)


def test_max_pain_matches_all_payouts(spark):
    quotes = [("C", 10.0, 5.0), ("C", 12.0, 1.0), ("P", 11.0, 3.0), ("P", 14.0, 2.0), ("P", 14.0, 1.0), ("C", 13.0, None), ("P", None, 9.0)]
    rows = [(f"AA250103{kind}0000000{n}", "AA", "2025-01-03" if n % 2 else "2025-1-3", strike, oi) for n, (kind, strike, oi) in enumerate(quotes)]
    rows += [("AA", "AA", "2025-01-03", 10.0, 9.0), ("AA250103C00000001", "AA", "soon", 10.0, 9.0)]
    row, = positions.max_pain(spark.createDataFrame(rows, "contract_symbol string, ticker string, expiration string, strike double, open_interest double")).collect()
    held = [q for q in quotes if None not in q]
    payout = lambda p: 100 * sum(oi * max(p - k if kind == "C" else k - p, 0) for kind, k, oi in held)
    best = min(sorted({k for _, k, _ in held}), key=payout)
    assert tuple(row) == ("AA", DAY(2025, 1, 3), best, payout(best), 6.0, 6.0, 4)


def test_volatility_rank(spark):
    term = [
        ("AA", DAY(2024, 1, 1), "a", 30, 1.0, 0.9), ("AA", DAY(2025, 1, 1), "a", 20, 1.0, 0.2), ("AA", DAY(2025, 1, 1), "b", 40, 1.0, 0.4),
        ("AA", DAY(2025, 1, 2), "a", 10, 1.0, 0.5), ("AA", DAY(2025, 1, 3), "b", 50, 1.1, 0.7), ("AA", DAY(2025, 1, 3), "c", 50, 1.0, 0.1),
    ]
    rows = positions.iv_rank_daily(spark.createDataFrame(term, "ticker string, day date, expiration string, dte int, atm_moneyness double, atm_iv double"))
    first = math.sqrt((0.04 * 20 + 0.16 * 40) / 2 / 30)
    got = [tuple(r)[2:] for r in rows.orderBy("day").collect()]
    # 2024 was a leap year, so its first day is 366 days before the second row.
    assert got == [
        (0.9, 1, None, None), (pytest.approx(first), 1, None, None), (0.5, 2, 1.0, 0.0 if first >= 0.5 else 1.0), (0.1, 3, 0.0, 0.0),
    ]


def test_results_at_expiry(spark):
    columns = "contract_symbol string, ticker string, day date, expiration string, dte int, strike double, mid_price double"
    quotes = [
        ("AA250110C00010000", "AA", DAY(2025, 1, 2), "2025-01-10", 8, 10.0, 1.0), ("AA250110C00014000", "AA", DAY(2025, 1, 2), "2025-01-10", 8, 14.0, 1.0),
        ("AA250110P00014000", "AA", DAY(2025, 1, 8), "2025-01-10", 2, 14.0, 1.0), ("AA250301C00010000", "AA", DAY(2025, 2, 1), "2025-03-01", 28, 10.0, 1.0),
        ("AA250110X", "AA", DAY(2025, 1, 2), "2025-01-10", 8, 10.0, 1.0),
    ]
    closes = spark.createDataFrame([("AA", DAY(2025, 1, 7), 99.0), ("AA", DAY(2025, 1, 8), 13.0)], "ticker string, day date, close double")
    rows = positions.expiry_backtest(spark.createDataFrame(quotes, columns), closes).collect()
    assert {tuple(r) for r in rows} == {("AA", "call", "8-30", 3, 2, 1.0, 1.5, 0.5, 0.5), ("AA", "put", "0-7", 1, 0, None, None, None, None)}


def test_reports_solve_for_volatility_once(spark, small_root):
    for report in (runs.run_iv_smile_fit, runs.run_iv_term_structure, runs.run_iv_surface_grid, runs.run_iv_vs_realized,
                   runs.run_feed_iv_regression, runs.run_iv_percentiles_approx):
        assert report(spark, small_root)._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_smile_needs_three_different_strikes(spark):
    rows = [("AA", DAY(2025, 1, 2), "2025-02-01", 1.0 + k % 2, 0.2) for k in range(9)]
    quotes = spark.createDataFrame(rows, "ticker string, day date, expiration string, moneyness double, implied_volatility double")
    assert volatility.iv_smile_fit(quotes).count() == 0
