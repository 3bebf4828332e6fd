"""Per-contract metrics on hand-built rows, including odd and edge inputs."""

import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings as hsettings, strategies as st
from pyspark.sql import functions as F

from chainmetrics.functions.blackscholes import KERNELS, implied_volatility_numpy
from chainmetrics.functions.numbers import parse_decimal
from chainmetrics.operators.enrich import enrich_chain
from chainmetrics.operators.quality import quality_gate, quality_report
from chainmetrics.schema import TYPED_CHAIN_SCHEMA
from chainmetrics.settings import ChainSettings

AS_OF = dt.date(2025, 1, 2)


def _typed(spark, rows):
    full = []
    for r in rows:
        sym, ticker, exp, kind, strike, spot, bid, ask, vol, oi = r
        full.append((sym, ticker, exp, kind, strike, spot, bid, ask, None, vol, oi, None,
                     "2025-01-02T15:00:00+00:00", f"landing/2025-01-02/{ticker}_options_raw.csv",
                     dt.datetime(2025, 1, 2, 15, 0)))
    return spark.createDataFrame(full, TYPED_CHAIN_SCHEMA)


# Edge rows: id, ticker, expiration, type, strike, spot, bid, ask, volume, open interest.
EDGE_ROWS = [
    ("E01", "SPY", "2025-02-01", "call", 500.0, 500.0, 9.9, 10.1, 100.0, 1000.0),
    ("E02", "SPY", "2025-04-02", "put", 450.0, 500.0, 4.4, 4.6, 50.0, 500.0),
    ("E03", "SPY", "2025-02-01", "call", 550.0, 500.0, 0.0, 0.1, 0.0, 10.0),
    ("E04", "QQQ", "2025-02-01", "put", 430.0, 430.0, None, 5.0, 10.0, None),
    ("E05", "QQQ", "2025-02-01", "call", 430.0, 430.0, 10.2, 9.8, 10.0, 100.0),
    ("E06", "AAPL", "2024-12-28", "call", 190.0, 190.0, 1.0, 1.2, 5.0, 50.0),
    ("E07", "AAPL", "2026-01-02", "call", 220.0, 190.0, 11.9, 12.1, 1001.0, 100.0),
    ("E08", "AAPL", "2026-01-02", "PUT", 190.0, 190.0, 14.9, 15.1, 1000.0, 100.0),
    ("E09", "SPY", "not-a-date", "call", 500.0, 500.0, 0.0, 0.0, None, 10.0),
    ("E10", "SPY", "2025-02-01", "call", 500.0, 0.0, 1.0, 1.0, 7.0, 0.0),
]

# Expected: dte, moneyness, mid, spread, implied volatility, volume/OI, put flag.
EDGE_EXPECTED = {
    "E01": (30, 1.0, 10.0, 0.02, 0.155475, 0.1, 0),
    "E02": (90, 0.9, 4.5, 0.044444, 0.235924, 0.1, 1),
    "E03": (30, 1.1, 0.05, 2.0, 0.130985, 0.0, 0),
    "E04": (30, 1.0, None, None, None, None, 1),
    "E05": (30, 1.0, 10.0, -0.04, 0.184127, 0.1, 0),
    "E06": (0, 1.0, 1.1, 0.181818, None, 0.1, 0),
    "E07": (365, 1.157895, 12.0, 0.016667, 0.251749, 10.01, 0),
    "E08": (365, 1.0, 15.0, 0.013333, 0.265086, 10.0, 0),
    "E09": (None, 1.0, 0.0, None, None, None, 0),
    "E10": (30, None, 1.0, 0.0, None, None, 0),
}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-6


def test_edge_rows_metrics(spark):
    out = enrich_chain(_typed(spark, EDGE_ROWS), AS_OF).collect()
    assert len(out) == len(EDGE_ROWS)
    for row in out:
        got = (row.dte, row.moneyness, row.mid_price, row.bid_ask_spread_pct,
               row.implied_volatility, row.volume_oi_ratio, row.is_put)
        want = EDGE_EXPECTED[row.contract_symbol]
        assert all(_close(g, w) for g, w in zip(got, want)), (row.contract_symbol, got, want)


def test_edge_rows_report_and_gate(spark):
    report = quality_report(enrich_chain(_typed(spark, EDGE_ROWS), AS_OF))
    got = {r.check_name: (r.failed_count, r.total_count, r.status) for r in report.collect()}
    assert got == {
        "null_zero_bid": (3, 10, "WARN"),
        "bid_ask_inversion": (1, 10, "ERROR"),
        "iv_null_rate": (4, 10, "ERROR"),
        "volume_oi_outlier": (1, 10, "PASS"),
        "negative_dte": (0, 10, "PASS"),
    }
    gate = quality_gate(report).first()
    assert gate.verdict == "DEGRADED" and gate.failed_errors == 2 and gate.failed_warnings == 1
    assert gate.failed_error_names == "bid_ask_inversion, iv_null_rate"


def test_iv_null_rate_threshold_is_inclusive(spark):
    rows = [r for r in EDGE_ROWS if r[0] in ("E01", "E02", "E03", "E06", "E07")]
    report = {r.check_name: r for r in quality_report(enrich_chain(_typed(spark, rows), AS_OF)).collect()}
    assert report["iv_null_rate"].failure_rate == pytest.approx(0.2)
    assert report["iv_null_rate"].passed
    assert quality_gate(quality_report(enrich_chain(_typed(spark, rows), AS_OF))).first().verdict == "SUCCESS"


def test_empty_table_report_passes(spark):
    report = quality_report(enrich_chain(_typed(spark, []), AS_OF)).collect()
    assert len(report) == 5 and all(r.passed and r.failure_rate == 0.0 for r in report)


def test_dte_rules(spark):
    df = spark.createDataFrame(
        [("2025-02-01",), ("2025-01-02",), ("2024-12-28",), (None,), ("not-a-date",), ("2025-3-7",),
         ("2025-03-21T00:00:00",), ("2025/03/21",), ("",), ("2025-02-30",)], "expiration string")
    from chainmetrics.functions.contract import days_to_expiration
    got = [r[0] for r in df.select(days_to_expiration("expiration", AS_OF)).collect()]
    assert got == [30, 0, 0, None, None, 64, None, None, None, None]


def test_numeric_text_parsing(spark):
    texts = ["12.0", " 16.53 ", "-0", "1e-05", "", " ", "NaN", "nan", "inf", "-inf", "N/A", "abc",
             "1,234.5", "--", "1e999", None, "+3", "5.", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [12.0, 16.53, -0.0, 1e-05, None, None, None, None, None, None, None, None,
                   None, None, None, None, 3.0, None, None]


@pytest.mark.parametrize("kind,spot,strike,days,rate,price,expected", [
    ("call", 500, 500, 30, 0.05, 10, 0.156618),
    ("put", 500, 500, 30, 0.05, 10, 0.192683),
    ("call", 500, 500, 30, 0.053, 10, 0.155475),
    ("put", 500, 450, 90, 0.053, 4.5, 0.235924),
    ("call", 190, 220, 365, 0.053, 12, 0.251749),
    ("put", 500, 550, 365, 0.053, 40, 0.136905),
    ("call", 100, 100, 365, 0.05, 10.450583572185565, 0.2),
    ("call", 500, 500, 30, 0.05, 0.01, None),
    ("call", 500, 500, 30, 0.05, 300, None),
    ("call", 500, 500, 30, 0.05, 500, None),
    ("call", 500, 500, 0, 0.05, 10, None),
    ("call", 500, 500, 30, 0.05, 0, None),
    (None, 500, 500, 30, 0.05, 10, None),
    ("call", float("nan"), 500, 30, 0.05, 10, None),
])
def test_implied_volatility_values(kind, spot, strike, days, rate, price, expected):
    got = implied_volatility_numpy([kind], [spot], [strike], [days], [price],
                                   ChainSettings(risk_free_rate=rate))[0]
    if kind is None:
        got = float("nan")
    if expected is None:
        assert math.isnan(got)
    else:
        assert round(got, 6) == pytest.approx(expected, abs=1e-6)


@hsettings(max_examples=60, deadline=None)
@given(
    call=st.booleans(), spot=st.floats(10, 1000), moneyness=st.floats(0.6, 1.6),
    days=st.integers(1, 730), sigma=st.floats(0.05, 3.0),
)
def test_price_volatility_round_trip(call, spot, moneyness, days, sigma):
    strike = spot * moneyness
    t = days / 365.0
    w = 1.0 if call else -1.0
    d = strike * math.exp(-0.053 * t)
    price = float(KERNELS.price(np.array([w]), np.array([spot]), np.array([d]), np.array([t]), np.array([sigma]))[0])
    floor = max(w * (spot - d), 0.0)
    # Skip prices that sit on the no-arbitrage floor, where volatility is not identifiable.
    if price - floor < 1e-6 * spot:
        return
    got = implied_volatility_numpy(["call" if call else "put"], [spot], [strike], [days], [price])[0]
    back = float(KERNELS.price(np.array([w]), np.array([spot]), np.array([d]), np.array([t]), np.array([got]))[0])
    assert back == pytest.approx(price, rel=1e-9, abs=1e-9)


def test_enrichment_keeps_rows_and_plan_has_one_arrow_udf(spark, odd_root):
    from chainmetrics.plans.runs import _enriched, _typed as typed_of
    enriched = _enriched(spark, odd_root)
    assert enriched.count() == typed_of(spark, odd_root).count()
    plan = enriched._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_newton_steps_give_the_volatilities_of_bisection():
    """Made-up contracts of all kinds: to the digits that are kept, both ways agree, also on which have no volatility."""
    rng = np.random.default_rng(7)
    spot, call = rng.uniform(1, 900, 20_000), rng.random(20_000) < 0.5
    strike, days = spot * np.exp(rng.normal(0, 0.5, 20_000)), rng.integers(0, 900, 20_000)
    t, sigma = np.maximum(days, 1) / 365.0, np.clip(np.exp(rng.normal(-1, 1, 20_000)), 0.001, 4.99)
    prices = np.round(KERNELS.price(np.where(call, 1.0, -1.0), spot, strike * np.exp(-0.053 * t), t, sigma), 2)
    slow, fast = (KERNELS.solve(call, spot, strike, days, prices, 0.053, 5.0, 365.0, fast=f) for f in (False, True))
    assert 1_000 < np.isnan(slow).sum() < 15_000
    np.testing.assert_allclose(fast, slow, rtol=0, atol=1e-10)
