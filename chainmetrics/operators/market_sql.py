"""Reference SQL (DuckDB dialect) for spot, vendor-feed, check-log and volatility queries."""

from __future__ import annotations

from chainmetrics.operators.chain_sql import (
    HISTORICAL_CTES,
    TYPED_CHAIN_CTE,
    pull_time,
)
from chainmetrics.operators.history_sql import DAY_END_HISTORICAL_CTES

_TRIM = r"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def _ticker(col: str) -> str:
    return f"nullif(upper({_TRIM.format(c=col)}), '')"


CLEAN_MARKS_CTE = """clean AS (
  SELECT mark_id, any_value(ticker) AS ticker, any_value(marked_at) AS marked_at,
    any_value(price) AS price, any_value(received_at) AS received_at
  FROM spot_marks WHERE price > 0 GROUP BY mark_id
)"""

SPOT_MARKS_CLEAN_SQL = f"""WITH {CLEAN_MARKS_CTE}
SELECT mark_id, ticker, timezone('UTC', marked_at) AS marked_at, price, timezone('UTC', received_at) AS received_at,
  epoch_us(received_at) - epoch_us(marked_at) > 600000000 AS late
FROM clean"""

DAILY_CTE = """daily AS (
  SELECT ticker, CAST(timezone('UTC', marked_at) AS DATE) AS day,
    arg_min(price, {'t': marked_at, 'i': mark_id}) AS open, max(price) AS high, min(price) AS low,
    arg_max(price, {'t': marked_at, 'i': mark_id}) AS close, count(*) AS marks
  FROM clean GROUP BY ALL
)"""

SPOT_DAILY_CLOSE_SQL = f"WITH {CLEAN_MARKS_CTE}, {DAILY_CTE} SELECT * FROM daily"

REALIZED_CTE = """realized AS (
  SELECT ticker, count(r) AS returns, stddev_samp(r) * sqrt(252.0e0) AS realized_vol,
    min(day) AS first_day, max(day) AS last_day
  FROM (SELECT ticker, day, ln(close / lag(close) OVER (PARTITION BY ticker ORDER BY day)) AS r FROM daily) q
  GROUP BY ticker HAVING count(r) >= 2
)"""

REALIZED_VOLATILITY_SQL = f"WITH {CLEAN_MARKS_CTE}, {DAILY_CTE}, {REALIZED_CTE} SELECT * FROM realized"

SPOT_CONSISTENCY_SQL = f"""WITH {CLEAN_MARKS_CTE}, {TYPED_CHAIN_CTE},
q AS (SELECT row_number() OVER () AS qid, ticker, spot_price, {pull_time('fetch_timestamp')} AS t
      FROM typed WHERE spot_price > 0 AND {pull_time('fetch_timestamp')} IS NOT NULL),
m AS (SELECT q.qid, arg_max(c.price, {{'t': c.marked_at, 'i': c.mark_id}}) AS price
      FROM q JOIN clean c ON c.ticker = q.ticker AND timezone('UTC', c.marked_at) <= q.t GROUP BY q.qid),
j AS (SELECT q.ticker, q.spot_price, m.price FROM q LEFT JOIN m USING (qid))
SELECT ticker, count(*) AS rows, count(price) AS matched,
  avg(abs(spot_price - price) / price) AS mean_abs_rel_diff,
  coalesce(count_if(abs(spot_price - price) / price > 0.01), 0) AS off_by_1pct
FROM j GROUP BY ticker"""

FEED_QUOTE_VALIDATION_SQL = f"""
SELECT symbol, timezone('UTC', pulled_at) AS pulled_at, batch_id, len(reasons) = 0 AS valid, reasons
FROM (SELECT *, list_filter([
  CASE WHEN {_ticker('underlying')} IS NULL THEN 'no_underlying' END,
  CASE WHEN expiry IS NULL THEN 'no_expiry' END,
  CASE WHEN coalesce(lower({_TRIM.format(c='kind')}) IN ('call', 'put'), false) THEN NULL ELSE 'bad_kind' END,
  CASE WHEN bid_px IS NULL OR isnan(bid_px) OR isinf(bid_px) THEN 'bad_bid' END,
  CASE WHEN ask_px IS NULL OR isnan(ask_px) OR isinf(ask_px) THEN 'bad_ask' END], lambda x: x IS NOT NULL) AS reasons
  FROM feed_quotes) q"""

FEED_BATCH_COVERAGE_SQL = f"""WITH
req AS (SELECT DISTINCT run_id, {_ticker('ticker_text')} AS ticker FROM watch_requests
        WHERE {_ticker('ticker_text')} IS NOT NULL),
dlv AS (SELECT batch_id AS run_id, {_ticker('underlying')} AS ticker, count(*) AS quotes FROM feed_quotes
        WHERE {_ticker('underlying')} IS NOT NULL GROUP BY ALL)
SELECT coalesce(req.run_id, dlv.run_id) AS run_id, coalesce(req.ticker, dlv.ticker) AS ticker,
  req.ticker IS NOT NULL AS requested, dlv.ticker IS NOT NULL AS delivered, coalesce(dlv.quotes, 0) AS quotes
FROM req FULL JOIN dlv ON req.run_id = dlv.run_id AND req.ticker = dlv.ticker"""

TICKER_COVERAGE_SQL = f"""WITH {TYPED_CHAIN_CTE},
req AS (SELECT DISTINCT run_id, {_ticker('ticker_text')} AS ticker FROM watch_requests
        WHERE {_ticker('ticker_text')} IS NOT NULL),
found AS (SELECT run_id, ticker, ticker IN (SELECT ticker FROM typed) AS found FROM req)
SELECT * FROM found
UNION ALL
SELECT DISTINCT run_id, NULL, false FROM watch_requests
WHERE run_id NOT IN (SELECT run_id FROM found WHERE found)"""

DEDUP_CTE = """dedup AS (
  SELECT run_id, check_name, r.description, r.failed_count, r.total_count, r.passed, r.severity,
    r.logged_at, copies,
    CASE WHEN r.total_count <> 0 THEN r.failed_count / r.total_count ELSE 0.0e0 END AS failure_rate
  FROM (SELECT run_id, check_name, count(*) AS copies,
          arg_max({'description': description, 'failed_count': failed_count, 'total_count': total_count,
                   'passed': passed, 'severity': severity, 'logged_at': timezone('UTC', logged_at)},
                  {'l': logged_at, 'f': failed_count, 't': total_count, 'p': NOT passed,
                   's': severity, 'd': description}) AS r
        FROM check_history GROUP BY run_id, check_name) q
)"""

QUALITY_LOG_DEDUP_SQL = f"WITH {DEDUP_CTE} SELECT * FROM dedup"

QUALITY_TREND_SQL = f"""WITH {DEDUP_CTE}
SELECT CAST(logged_at AS DATE) AS day, check_name, count(*) AS runs, sum(failed_count) AS failed,
  sum(total_count) AS total,
  CASE WHEN sum(total_count) <> 0 THEN sum(failed_count) / sum(total_count) END AS failure_rate,
  count_if(NOT passed) AS failed_runs
FROM dedup GROUP BY ALL"""

RUN_VERDICT_HISTORY_SQL = f"""WITH {DEDUP_CTE},
o AS (SELECT *, coalesce(list_position(['null_zero_bid', 'bid_ask_inversion', 'iv_null_rate',
        'volume_oi_outlier', 'negative_dte'], check_name), 6) AS ord FROM dedup)
SELECT run_id, CAST(count(DISTINCT check_name) AS INTEGER) AS checks_logged,
  CAST(count_if(NOT passed AND severity = 'ERROR') AS INTEGER) AS failed_errors,
  CAST(count_if(NOT passed AND severity = 'WARN') AS INTEGER) AS failed_warnings,
  coalesce(string_agg(CASE WHEN NOT passed AND severity = 'ERROR' THEN check_name END, ', '
    ORDER BY ord, check_name), '') AS failed_error_names,
  CASE WHEN count_if(NOT passed AND severity = 'ERROR') > 0 THEN 'DEGRADED' ELSE 'SUCCESS' END AS verdict,
  count(DISTINCT CASE WHEN ord <= 5 THEN check_name END) = 5 AS complete
FROM o GROUP BY run_id"""

IV_SURFACE_GRID_SQL = f"""WITH RECURSIVE {DAY_END_HISTORICAL_CTES}
SELECT ticker, CASE WHEN dte <= 7 THEN '0-7' WHEN dte <= 30 THEN '8-30' WHEN dte <= 90 THEN '31-90'
  WHEN dte <= 180 THEN '91-180' ELSE '181+' END AS dte_bucket,
  floor(moneyness * 20) / 20 AS moneyness_bucket, count(*) AS rows, avg(implied_volatility) AS avg_iv,
  min(implied_volatility) AS min_iv, max(implied_volatility) AS max_iv
FROM day_end_hist WHERE implied_volatility IS NOT NULL AND moneyness IS NOT NULL GROUP BY ALL"""

TERM_CTE = """term AS (
  SELECT ticker, day, expiration, a.dte AS dte, a.strike AS atm_strike, a.moneyness AS atm_moneyness,
    a.implied_volatility AS atm_iv
  FROM (SELECT ticker, day, expiration,
          arg_min({'dte': dte, 'strike': strike, 'moneyness': moneyness, 'implied_volatility': implied_volatility},
                  {'d': abs(moneyness - 1.0e0),
                   'k': coalesce(nullif(regexp_extract(contract_symbol, '[0-9]{6}([CP])[0-9]{8}$', 1), ''), 'Z'),
                   's': contract_symbol}) AS a
        FROM day_end_hist WHERE implied_volatility IS NOT NULL AND moneyness IS NOT NULL
        GROUP BY ticker, day, expiration) q
)"""

IV_TERM_STRUCTURE_SQL = f"WITH RECURSIVE {DAY_END_HISTORICAL_CTES}, {TERM_CTE} SELECT * FROM term"

_PAIRS = ("implied_volatility IS NOT NULL AND yf_implied_volatility IS NOT NULL "
          "AND yf_implied_volatility >= 0.001e0")

FEED_IV_COMPARISON_SQL = f"""WITH RECURSIVE {HISTORICAL_CTES}
SELECT ticker, count_if({_PAIRS}) AS pairs,
  avg(CASE WHEN {_PAIRS} THEN abs(implied_volatility - yf_implied_volatility) END) AS mean_abs_diff,
  avg(CASE WHEN {_PAIRS} THEN implied_volatility - yf_implied_volatility END) AS mean_diff,
  coalesce(count_if(yf_implied_volatility < 0.001e0), 0) AS placeholder_rows
FROM hist GROUP BY ticker HAVING count_if({_PAIRS}) > 0"""

FEED_IV_REGRESSION_SQL = f"""WITH RECURSIVE {HISTORICAL_CTES}
SELECT ticker, count(*) AS pairs, regr_slope(yf_implied_volatility, implied_volatility) AS slope,
  regr_intercept(yf_implied_volatility, implied_volatility) AS intercept,
  pow(corr(yf_implied_volatility, implied_volatility), 2) AS r2
FROM hist WHERE {_PAIRS} GROUP BY ticker
HAVING count(*) >= 10 AND var_pop(implied_volatility) > 0"""

PUT_CALL_PARITY_CHECK_SQL = f"""WITH {TYPED_CHAIN_CTE.replace('FROM chain_snapshots', 'FROM (SELECT DISTINCT * FROM chain_snapshots)')},
d AS (
  SELECT *, regexp_extract(contract_symbol, '[0-9]{{6}}([CP])[0-9]{{8}}$', 1) AS kind, (bid + ask) / 2.0e0 AS mid,
    CAST(CASE WHEN date_diff('day', CAST({pull_time('fetch_timestamp')} AS DATE), exp) < 0 THEN 0
         ELSE date_diff('day', CAST({pull_time('fetch_timestamp')} AS DATE), exp) END AS INTEGER) AS dte
  FROM (SELECT *, CASE WHEN regexp_full_match(expiration, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN TRY_CAST(
     regexp_extract(expiration, '^([0-9]{{4}})-', 1) || '-' ||
     lpad(regexp_extract(expiration, '^[0-9]{{4}}-([0-9]{{1,2}})-', 1), 2, '0') || '-' ||
     lpad(regexp_extract(expiration, '-([0-9]{{1,2}})$', 1), 2, '0') AS DATE) END AS exp FROM typed) t
),
u AS (SELECT * FROM d WHERE mid IS NOT NULL AND spot_price > 0 AND dte IS NOT NULL AND strike IS NOT NULL AND kind IN ('C', 'P')),
s AS (
  SELECT ticker, expiration, strike, fetch_timestamp,
    arg_max(CASE WHEN kind = 'C' THEN {{'mid': mid, 'spot': spot_price, 'dte': dte}} END,
            CASE WHEN kind = 'C' THEN {{'l': landed_at, 'b': -bid}} END) AS c,
    arg_max(CASE WHEN kind = 'P' THEN {{'mid': mid, 'spot': spot_price, 'dte': dte}} END,
            CASE WHEN kind = 'P' THEN {{'l': landed_at, 'b': -bid}} END) AS p
  FROM u GROUP BY ALL
)
SELECT ticker, expiration, strike, fetch_timestamp, c.mid AS call_mid, p.mid AS put_mid,
  c.mid - p.mid - (c.spot - strike * exp(-0.053e0 * c.dte / 365.0e0)) AS parity_gap,
  (c.mid - p.mid - (c.spot - strike * exp(-0.053e0 * c.dte / 365.0e0))) / c.spot AS rel_gap
FROM s WHERE c IS NOT NULL AND p IS NOT NULL"""

ARBITRAGE_BOUND_VIOLATIONS_SQL = f"""WITH RECURSIVE {HISTORICAL_CTES},
b AS (
  SELECT contract_symbol, landed_at, mid_price,
    CASE WHEN lower(option_type) LIKE 'c%' THEN greatest(spot_price - dd, 0.0e0) ELSE greatest(dd - spot_price, 0.0e0) END AS lower_bound,
    CASE WHEN lower(option_type) LIKE 'c%' THEN spot_price ELSE dd END AS upper_bound
  FROM (SELECT *, strike * exp(-0.053e0 * dte / 365.0e0) AS dd FROM hist
        WHERE mid_price IS NOT NULL AND spot_price > 0 AND strike > 0 AND dte > 0) q
)
SELECT contract_symbol, timezone('UTC', landed_at) AS landed_at, mid_price, lower_bound, upper_bound,
  CASE WHEN mid_price <= lower_bound THEN 'below_lower' ELSE 'above_upper' END AS kind
FROM b WHERE mid_price <= lower_bound OR mid_price >= upper_bound"""

IV_VS_REALIZED_SQL = f"""WITH RECURSIVE {DAY_END_HISTORICAL_CTES}, {TERM_CTE}, {CLEAN_MARKS_CTE}, {DAILY_CTE}, {REALIZED_CTE}
SELECT a.ticker, a.avg_atm_iv, r.realized_vol, a.avg_atm_iv - r.realized_vol AS premium,
  CASE WHEN r.realized_vol <> 0 THEN a.avg_atm_iv / r.realized_vol END AS ratio
FROM (SELECT ticker, avg(atm_iv) AS avg_atm_iv FROM term WHERE dte BETWEEN 20 AND 40 GROUP BY ticker) a
JOIN realized r USING (ticker) WHERE a.avg_atm_iv IS NOT NULL"""

SPREAD_STATS_BY_MONEYNESS_SQL = f"""WITH {TYPED_CHAIN_CTE},
r AS (SELECT ticker, CASE WHEN spot_price > 0 THEN round(strike / spot_price, 6) END AS m,
        CASE WHEN (bid + ask) / 2.0e0 > 0 THEN round((ask - bid) / ((bid + ask) / 2.0e0), 6) END AS sp FROM typed)
SELECT ticker, floor(m * 10) / 10 AS moneyness_bucket, count(*) AS rows, avg(sp) AS avg_spread,
  max(sp) AS max_spread, coalesce(count_if(sp < 0), 0) AS crossed, coalesce(count_if(sp > 0.5e0), 0) AS wide
FROM r WHERE m IS NOT NULL AND sp IS NOT NULL GROUP BY ALL"""
