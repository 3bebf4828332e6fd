"""Approximate and fitted queries against brute-force answers computed on the driver side."""

import math

import numpy as np
from pyspark.sql import functions as F

from chainmetrics.operators import enrich, volatility
from chainmetrics.plans import runs


def test_percentiles_rank_error_within_one_percent(spark, small_root):
    hist = enrich.historical_enrich(runs._typed(spark, small_root))
    approx = {r.ticker: r for r in volatility.iv_percentiles_approx(hist).collect()}
    values = {}
    for r in hist.where(F.col("implied_volatility").isNotNull()).select("ticker", "implied_volatility").collect():
        values.setdefault(r.ticker, []).append(r.implied_volatility)
    assert set(approx) == set(values)
    for ticker, vals in values.items():
        vals = sorted(vals)
        n = len(vals)
        assert approx[ticker].rows == n
        for q, got in ((0.05, approx[ticker].p05), (0.5, approx[ticker].p50), (0.95, approx[ticker].p95)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, "reported value must be an actual value"
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_contracts_error_bounds(spark, small_root):
    raw = runs._raw(spark, small_root)
    approx = volatility.distinct_contracts_approx(raw)
    exact = raw.groupBy("ticker", F.to_date("landed_at").alias("day")).agg(
        F.count_distinct("contract_symbol").alias("exact"), F.count(F.lit(1)).alias("n"))
    rows = approx.join(exact, ["ticker", "day"]).collect()
    assert len(rows) == approx.count() == exact.count()
    errors = [abs(r.approx_contracts - r.exact) / r.exact for r in rows]
    assert all(r.rows == r.n for r in rows)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_smile_fit_matches_least_squares(spark, odd_root):
    day_end = runs._day_end_enriched(spark, odd_root)
    fits = {(r.ticker, r.day, r.expiration): r for r in volatility.iv_smile_fit(day_end).collect()}
    pts = {}
    for r in day_end.where(F.col("implied_volatility").isNotNull() & (F.col("moneyness") > 0)).collect():
        pts.setdefault((r.ticker, r.day, r.expiration), []).append((math.log(r.moneyness), r.implied_volatility))
    expected = {k: v for k, v in pts.items() if len(v) >= 5 and len({x for x, _ in v}) >= 3}
    assert set(fits) == set(expected) != set()
    for key, points in expected.items():
        x = np.array([p[0] for p in points])
        y = np.array([p[1] for p in points])
        coef, *_ = np.linalg.lstsq(np.vstack([np.ones_like(x), x, x * x]).T, y, rcond=None)
        fit = fits[key]
        scale = max(1.0, float(np.abs(coef).max()))
        assert np.allclose([fit.a, fit.b, fit.c], coef, atol=1e-6 * scale)
        rmse = math.sqrt(np.mean((y - (coef[0] + coef[1] * x + coef[2] * x * x)) ** 2))
        assert abs(fit.rmse - rmse) <= 1e-7
