"""Reference SQL (DuckDB dialect) stating what the chain queries return.

Each constant is one statement over the input tables registered as views under their
own names. The statements restate the documented semantics independently of the Spark
code, including the same fixed-step bisection for implied volatility, and serve as an
oracle in tests.
"""

from __future__ import annotations

from chainmetrics.operators.quality import CHECKS

_RATE = "0.053e0"
_CAP = "5.0e0"
_DAYS = "365.0e0"
_STEPS = 52


def _num(col: str) -> str:
    """Text to double: trimmed plain decimal, else NULL; NaN and infinities NULL."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _ncdf(z: str) -> str:
    """Standard normal CDF, Hart (1968) as given by West (2005)."""
    x = f"abs({z})"
    g = f"exp(-0.5e0 * {x} * {x})"
    num = ("((((((3.52624965998911e-02 * {x} + 0.700383064443688) * {x} + 6.37396220353165) * {x}"
           " + 33.912866078383) * {x} + 112.079291497871) * {x} + 221.213596169931) * {x}"
           " + 220.206867912376)").format(x=x)
    den = ("(((((((8.83883476483184e-02 * {x} + 1.75566716318264) * {x} + 16.064177579207) * {x}"
           " + 86.7807322029461) * {x} + 296.564248779674) * {x} + 637.333633378831) * {x}"
           " + 793.826512519948) * {x} + 440.413735824752)").format(x=x)
    cont = f"({x} + 1.0e0 / ({x} + 2.0e0 / ({x} + 3.0e0 / ({x} + 4.0e0 / ({x} + 0.65e0)))))"
    tail = (f"(CASE WHEN {x} < 7.07106781186547 THEN {g} * {num} / {den} "
            f"ELSE {g} / {cont} / 2.506628274631 END)")
    return f"(CASE WHEN {z} > 0 THEN 1.0e0 - {tail} ELSE {tail} END)"


def _bs(sigma: str) -> str:
    """Black-Scholes price for columns w, s, d (discounted strike), t at volatility sigma."""
    v = f"(({sigma}) * sqrt(t))"
    d1 = f"(ln(s / d) / {v} + 0.5e0 * {v})"
    d2 = f"({d1} - {v})"
    return f"(w * (s * {_ncdf(f'w * {d1}')} - d * {_ncdf(f'w * {d2}')}))"


_EXPIRY_DATE = (
    "(CASE WHEN regexp_full_match(expiration, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN TRY_CAST("
    "regexp_extract(expiration, '^([0-9]{4})-', 1) || '-' || "
    "lpad(regexp_extract(expiration, '^[0-9]{4}-([0-9]{1,2})-', 1), 2, '0') || '-' || "
    "lpad(regexp_extract(expiration, '-([0-9]{1,2})$', 1), 2, '0') AS DATE) END)"
)

# Pull time read as UTC from the fetch timestamp text (NULL for other shapes).
PULL_TIME = (
    "(CASE WHEN regexp_full_match({c}, "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(\\+00:00|Z)?') "
    "THEN TRY_CAST(regexp_extract({c}, '^([0-9-]{{10}})', 1) || ' ' || "
    "regexp_extract({c}, '^.{{11}}([0-9:]{{8}})', 1) || '.' || "
    "rpad(left(coalesce(nullif(regexp_extract({c}, '^.{{19}}\\.([0-9]+)', 1), ''), '0'), 6), 6, '0') "
    "AS TIMESTAMP) END)"
)


def pull_time(col: str) -> str:
    return PULL_TIME.format(c=col)


# The typed chain: chain files only, numeric text typed as doubles.
TYPED_CHAIN_CTE = f"""typed AS (
  SELECT contract_symbol, ticker, expiration, option_type,
    {_num('strike')} AS strike, {_num('spot_price')} AS spot_price, {_num('bid')} AS bid,
    {_num('ask')} AS ask, {_num('last_price')} AS last_price, {_num('volume')} AS volume,
    {_num('open_interest')} AS open_interest,
    {_num('yf_implied_volatility')} AS yf_implied_volatility,
    fetch_timestamp, source_file, landed_at
  FROM chain_snapshots WHERE ends_with(source_file, '_options_raw.csv')
)"""

# Valuation date: the UTC date of the latest landing.
VALUATION_DATE_CTE = """valuation AS (
  SELECT CAST(timezone('UTC', max(landed_at)) AS DATE) AS d FROM chain_snapshots
)"""


def enrich_ctes(source: str, as_of_expr: str, name: str) -> str:
    """CTEs adding the seven metrics to ``source``; the result is named ``name``."""
    return f"""{name}_m AS (
  SELECT *, CAST(CASE WHEN dte_raw < 0 THEN 0 ELSE dte_raw END AS INTEGER) AS dte
  FROM (SELECT src.*, date_diff('day', {as_of_expr}, {_EXPIRY_DATE}) AS dte_raw,
               CASE WHEN spot_price > 0 THEN round(strike / spot_price, 6) END AS moneyness,
               (bid + ask) / 2.0e0 AS mid_price,
               CASE WHEN (bid + ask) / 2.0e0 > 0 THEN round((ask - bid) / ((bid + ask) / 2.0e0), 6) END
                 AS bid_ask_spread_pct,
               CASE WHEN open_interest > 0 THEN volume / open_interest END AS volume_oi_ratio,
               CASE WHEN option_type = 'put' THEN 1 ELSE 0 END AS is_put,
               CASE WHEN lower(option_type) LIKE 'c%' THEN 1.0e0 ELSE -1.0e0 END AS w
        FROM {source} src) x
),
{name}_ivin AS (
  SELECT DISTINCT w, spot_price AS s, strike AS k, dte, mid_price AS p,
         dte / {_DAYS} AS t, strike * exp(-{_RATE} * (dte / {_DAYS})) AS d
  FROM {name}_m
  WHERE option_type IS NOT NULL AND spot_price > 0 AND strike > 0 AND dte > 0 AND mid_price > 0
),
{name}_bis(w, s, k, dte, p, t, d, lo, hi, step) AS (
  SELECT w, s, k, dte, p, t, d, 0.0e0, {_CAP}, 0 FROM {name}_ivin
  WHERE p > greatest(w * (s - d), 0.0e0) AND p <= {_bs(_CAP)}
  UNION ALL
  SELECT w, s, k, dte, p, t, d,
         CASE WHEN pm < p THEN m ELSE lo END, CASE WHEN pm < p THEN hi ELSE m END, step + 1
  FROM (SELECT *, {_bs('m')} AS pm
        FROM (SELECT *, 0.5e0 * (lo + hi) AS m FROM {name}_bis WHERE step < {_STEPS}) q1) q2
),
{name}_iv AS (
  SELECT w, s, k, dte, p, 0.5e0 * (lo + hi) AS sigma FROM {name}_bis WHERE step = {_STEPS}
),
{name} AS (
  SELECT m.* EXCLUDE (dte_raw, w, dte, moneyness, mid_price, bid_ask_spread_pct, volume_oi_ratio, is_put),
         m.dte, m.moneyness, m.mid_price, m.bid_ask_spread_pct,
         CASE WHEN iv.sigma > 0 AND iv.sigma <= {_CAP} THEN round(iv.sigma, 6) END AS implied_volatility,
         m.volume_oi_ratio, m.is_put
  FROM {name}_m m LEFT JOIN {name}_iv iv
    ON m.option_type IS NOT NULL AND iv.w = m.w AND iv.s = m.spot_price AND iv.k = m.strike
       AND iv.dte = m.dte AND iv.p = m.mid_price
)"""


ENRICHED_CTES = f"""{VALUATION_DATE_CTE},
{TYPED_CHAIN_CTE},
{enrich_ctes('typed', '(SELECT d FROM valuation)', 'enriched')}"""

HISTORICAL_CTES = f"""{TYPED_CHAIN_CTE},
typed_pull AS (SELECT *, CAST({pull_time('fetch_timestamp')} AS DATE) AS pull_day FROM typed),
{enrich_ctes('typed_pull', 'src.pull_day', 'hist')}"""


def with_chain(select: str) -> str:
    """A statement over the enriched chain (CTE ``enriched``) and typed chain (``typed``)."""
    return f"WITH RECURSIVE {ENRICHED_CTES}\n{select}"


def with_history(select: str) -> str:
    """A statement over the chain enriched at each row's pull date (CTE ``hist``)."""
    return f"WITH RECURSIVE {HISTORICAL_CTES}\n{select}"


SCAN_RAW_CHAIN_SQL = f"WITH {TYPED_CHAIN_CTE} SELECT * FROM typed"

CAST_TYPES_SQL = f"""SELECT contract_symbol, landed_at,
  {_num('strike')} AS strike, {_num('spot_price')} AS spot_price, {_num('bid')} AS bid,
  {_num('ask')} AS ask, {_num('last_price')} AS last_price, {_num('volume')} AS volume,
  {_num('open_interest')} AS open_interest, {_num('yf_implied_volatility')} AS yf_implied_volatility
FROM chain_snapshots"""

DEDUPE_SNAPSHOTS_SQL = "SELECT DISTINCT * FROM chain_snapshots"

ENRICH_CHAIN_SQL = with_chain("SELECT * FROM enriched")
DTE_SQL = with_chain("SELECT contract_symbol, expiration, dte FROM enriched")
MONEYNESS_SQL = with_chain("SELECT contract_symbol, strike, spot_price, moneyness FROM enriched")
MID_PRICE_SQL = with_chain("SELECT contract_symbol, bid, ask, mid_price FROM enriched")
SPREAD_PCT_SQL = with_chain("SELECT contract_symbol, bid, ask, bid_ask_spread_pct FROM enriched")
IMPLIED_VOLATILITY_SQL = with_chain(
    "SELECT contract_symbol, mid_price, dte, implied_volatility FROM enriched")
VOLUME_OI_RATIO_SQL = with_chain(
    "SELECT contract_symbol, volume, open_interest, volume_oi_ratio FROM enriched")
IS_PUT_SQL = with_chain("SELECT contract_symbol, option_type, is_put FROM enriched")

HISTORICAL_ENRICH_SQL = with_history(
    "SELECT contract_symbol, ticker, expiration, fetch_timestamp, landed_at, mid_price, dte, "
    "implied_volatility FROM hist")

# Flag predicates of the five checks, over the enriched columns.
FLAGS = {
    "null_zero_bid": "(bid IS NULL OR bid <= 0)",
    "bid_ask_inversion": "coalesce(bid > ask, false)",
    "iv_null_rate": "(implied_volatility IS NULL)",
    "volume_oi_outlier": "coalesce(open_interest > 0 AND volume > 10.0e0 * open_interest, false)",
    "negative_dte": "coalesce(dte < 0, false)",
}

_DESCRIPTIONS = ", ".join(
    "('{}', '{}')".format(rule.name, rule.description.replace("'", "''")) for rule in CHECKS
)


def _report(source: str, keys: str = "") -> str:
    key_sel = f"{keys}, " if keys else ""
    group = f"GROUP BY {keys}" if keys else ""
    return f"""counts AS (
  SELECT {key_sel}count(*) AS total,
    count_if({FLAGS['null_zero_bid']}) AS f1, count_if({FLAGS['bid_ask_inversion']}) AS f2,
    count_if({FLAGS['iv_null_rate']}) AS f3, count_if({FLAGS['volume_oi_outlier']}) AS f4,
    count_if({FLAGS['negative_dte']}) AS f5
  FROM {source} {group}
),
report AS (
  SELECT {key_sel}r.suite_order, r.check_name, d.description, r.severity,
    CAST(r.failed AS BIGINT) AS failed_count, CAST(c.total AS BIGINT) AS total_count,
    CASE WHEN c.total = 0 THEN 0.0e0 ELSE r.failed / c.total END AS failure_rate, r.tol
  FROM counts c, LATERAL (
    SELECT 1 AS suite_order, 'null_zero_bid' AS check_name, 'WARN' AS severity, c.f1 AS failed, 0.0e0 AS tol
    UNION ALL SELECT 2, 'bid_ask_inversion', 'ERROR', c.f2, 0.0e0
    UNION ALL SELECT 3, 'iv_null_rate', 'ERROR', c.f3, 0.20e0
    UNION ALL SELECT 4, 'volume_oi_outlier', 'WARN', c.f4, NULL
    UNION ALL SELECT 5, 'negative_dte', 'ERROR', c.f5, 0.0e0) r
    JOIN (VALUES {_DESCRIPTIONS}) d(check_name, description) ON d.check_name = r.check_name
),
verdicts AS (
  SELECT *, CASE WHEN tol IS NULL THEN true ELSE failure_rate <= tol END AS passed FROM report
)"""


QUALITY_REPORT_SQL = with_chain(f""", {_report('enriched')}
SELECT CAST(suite_order AS INTEGER) AS suite_order, check_name, description, failed_count, total_count,
  passed, severity, failure_rate, CASE WHEN passed THEN 'PASS' ELSE severity END AS status
FROM verdicts""")


def _single_check(name: str, source: str = "enriched") -> str:
    return f""", {_report(source)}
SELECT check_name, description, failed_count, total_count, passed, severity, failure_rate,
  CASE WHEN passed THEN 'PASS' ELSE severity END AS status
FROM verdicts WHERE check_name = '{name}'"""


CHECK_NULL_ZERO_BID_SQL = with_chain(_single_check("null_zero_bid"))
CHECK_BID_ASK_INVERSION_SQL = with_chain(_single_check("bid_ask_inversion"))
CHECK_IV_NULL_RATE_SQL = with_chain(_single_check("iv_null_rate"))
CHECK_VOLUME_OI_OUTLIER_SQL = with_chain(_single_check("volume_oi_outlier"))
CHECK_NEGATIVE_DTE_SQL = with_chain(f""", unfloored AS (
  SELECT e.* EXCLUDE (dte), CAST(date_diff('day', (SELECT d FROM valuation), {_EXPIRY_DATE}) AS INTEGER) AS dte
  FROM enriched e
){_single_check('negative_dte', 'unfloored')}""")

QUALITY_GATE_SQL = with_chain(f""", {_report('enriched')}
SELECT CAST(count_if(NOT passed AND severity = 'ERROR') AS INTEGER) AS failed_errors,
  CAST(count_if(NOT passed AND severity = 'WARN') AS INTEGER) AS failed_warnings,
  coalesce(string_agg(CASE WHEN NOT passed AND severity = 'ERROR' THEN check_name END, ', '
                      ORDER BY suite_order), '') AS failed_error_names,
  CASE WHEN count_if(NOT passed AND severity = 'ERROR') > 0 THEN 'DEGRADED' ELSE 'SUCCESS' END AS verdict
FROM verdicts""")

QUALITY_REPORT_BY_TICKER_SQL = with_chain(f""", {_report('enriched', 'ticker')}
SELECT ticker, check_name, failed_count, total_count, failure_rate, passed,
  CASE WHEN passed THEN 'PASS' ELSE severity END AS status
FROM verdicts""")

QUALITY_REPORT_BY_PARTITION_SQL = with_chain(f"""
SELECT ticker, expiration, count(*) AS rows,
  count_if({FLAGS['null_zero_bid']}) AS null_zero_bid,
  count_if({FLAGS['bid_ask_inversion']}) AS bid_ask_inversion,
  count_if({FLAGS['iv_null_rate']}) AS iv_null,
  count_if({FLAGS['volume_oi_outlier']}) AS volume_oi_outlier,
  count_if({FLAGS['iv_null_rate']}) / count(*) AS iv_null_rate,
  count_if({FLAGS['bid_ask_inversion']}) > 0 OR count_if({FLAGS['iv_null_rate']}) / count(*) > 0.20e0
    AS degraded
FROM enriched GROUP BY ticker, expiration""")

ROW_FLAGS_SQL = with_chain(f"""
SELECT contract_symbol, landed_at, flags, CAST(len(flags) AS INTEGER) AS n_flags
FROM (SELECT contract_symbol, landed_at, list_filter([
  CASE WHEN {FLAGS['null_zero_bid']} THEN 'null_zero_bid' END,
  CASE WHEN {FLAGS['bid_ask_inversion']} THEN 'bid_ask_inversion' END,
  CASE WHEN {FLAGS['iv_null_rate']} THEN 'iv_null_rate' END,
  CASE WHEN {FLAGS['volume_oi_outlier']} THEN 'volume_oi_outlier' END,
  CASE WHEN {FLAGS['negative_dte']} THEN 'negative_dte' END], lambda x: x IS NOT NULL) AS flags
  FROM enriched)""")

FAILURE_SAMPLES_SQL = with_chain(f""", unfloored AS (
  SELECT e.* EXCLUDE (dte), CAST(date_diff('day', (SELECT d FROM valuation), {_EXPIRY_DATE}) AS INTEGER) AS dte,
    round(CASE WHEN open_interest <> 0 THEN volume / open_interest END, 1) AS ratio
  FROM enriched e
),
floored AS (
  SELECT e.* EXCLUDE (dte), dte, round(CASE WHEN open_interest <> 0 THEN volume / open_interest END, 1) AS ratio FROM enriched e
),
flagged AS (
  SELECT 'null_zero_bid' AS check_name, * FROM floored WHERE {FLAGS['null_zero_bid']}
  UNION ALL SELECT 'bid_ask_inversion', * FROM floored WHERE {FLAGS['bid_ask_inversion']}
  UNION ALL SELECT 'iv_null_rate', * FROM floored WHERE {FLAGS['iv_null_rate']}
  UNION ALL SELECT 'volume_oi_outlier', * FROM floored WHERE {FLAGS['volume_oi_outlier']}
  UNION ALL SELECT 'negative_dte', * FROM unfloored WHERE {FLAGS['negative_dte']}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY check_name ORDER BY
    CASE WHEN check_name = 'volume_oi_outlier' THEN ratio END DESC NULLS LAST,
    contract_symbol ASC NULLS LAST, landed_at ASC NULLS LAST) AS sample_rank
  FROM flagged
)
SELECT check_name, CAST(sample_rank AS INTEGER) AS sample_rank, contract_symbol, ticker, expiration,
  option_type, strike,
  CASE WHEN check_name IN ('null_zero_bid', 'bid_ask_inversion', 'iv_null_rate') THEN bid END AS bid,
  CASE WHEN check_name IN ('null_zero_bid', 'bid_ask_inversion', 'iv_null_rate') THEN ask END AS ask,
  CASE WHEN check_name = 'iv_null_rate' THEN mid_price END AS mid_price,
  CASE WHEN check_name IN ('iv_null_rate', 'negative_dte') THEN dte END AS dte,
  CASE WHEN check_name = 'iv_null_rate' THEN spot_price END AS spot_price,
  CASE WHEN check_name = 'volume_oi_outlier' THEN volume END AS volume,
  CASE WHEN check_name = 'volume_oi_outlier' THEN open_interest END AS open_interest,
  CASE WHEN check_name = 'volume_oi_outlier' THEN ratio END AS ratio
FROM ranked WHERE sample_rank <= 3""")

TOP_VOLUME_OUTLIERS_SQL = f"""WITH {TYPED_CHAIN_CTE}
SELECT CAST(row_number() OVER (ORDER BY ratio_display DESC, contract_symbol, landed_at) AS INTEGER) AS rank,
  contract_symbol, ticker, expiration, option_type, strike, volume, open_interest, ratio_display
FROM (SELECT *, round(volume / open_interest, 1) AS ratio_display FROM typed
      WHERE {FLAGS['volume_oi_outlier']}) q
ORDER BY ratio_display DESC, contract_symbol, landed_at LIMIT 3"""

IV_NULL_REASONS_SQL = with_chain(f"""
SELECT ticker, reason, count(*) AS rows FROM (
  SELECT ticker, CASE
    WHEN option_type IS NULL OR spot_price IS NULL OR strike IS NULL OR dte IS NULL OR mid_price IS NULL
      THEN 'missing_input'
    WHEN dte = 0 THEN 'expired'
    WHEN mid_price <= 0 OR spot_price <= 0 OR strike <= 0 THEN 'nonpositive_input'
    WHEN mid_price <= greatest(
      (CASE WHEN lower(option_type) LIKE 'c%' THEN 1.0e0 ELSE -1.0e0 END)
        * (spot_price - strike * exp(-{_RATE} * (dte / {_DAYS}))), 0.0e0) THEN 'below_intrinsic'
    ELSE 'above_cap' END AS reason
  FROM enriched WHERE implied_volatility IS NULL) q
GROUP BY ticker, reason""")

QUALITY_REPORT_ALL_LEVELS_SQL = f"""WITH RECURSIVE {HISTORICAL_CTES},
days AS (SELECT *, CAST(timezone('UTC', landed_at) AS DATE) AS landed_day FROM hist)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(ticker) = 0 THEN 'ticker' END,
    CASE WHEN grouping(expiration) = 0 THEN 'expiration' END, CASE WHEN grouping(landed_day) = 0 THEN 'landed_day' END), ''), 'all') AS level,
  ticker, expiration, landed_day, count(*) AS rows,
  count_if({FLAGS['null_zero_bid']}) AS null_zero_bid,
  count_if({FLAGS['bid_ask_inversion']}) AS bid_ask_inversion,
  count_if({FLAGS['iv_null_rate']}) AS iv_null,
  count_if({FLAGS['volume_oi_outlier']}) AS volume_oi_outlier,
  count_if({FLAGS['iv_null_rate']}) / count(*) AS iv_null_rate,
  count_if({FLAGS['bid_ask_inversion']}) > 0 OR count_if({FLAGS['iv_null_rate']}) / count(*) > 0.20e0 AS degraded
FROM days GROUP BY CUBE (ticker, expiration, landed_day)"""
