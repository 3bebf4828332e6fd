"""Reference SQL (DuckDB dialect) for snapshot-history and activity queries."""

from __future__ import annotations

from chainmetrics.operators.chain_sql import (
    TYPED_CHAIN_CTE,
    enrich_ctes,
    pull_time,
    with_chain,
)

# Latest-first order of a contract's rows: pull time, landing, smaller bid and ask, then
# the remaining quote fields only to make the choice deterministic.
LATEST_ORDER = """pulled_at DESC, landed_at DESC, bid ASC NULLS LAST, ask ASC NULLS LAST,
  last_price ASC NULLS LAST, volume ASC NULLS LAST, open_interest ASC NULLS LAST,
  spot_price ASC NULLS LAST, expiration DESC NULLS LAST, option_type DESC NULLS LAST,
  ticker DESC NULLS LAST, strike DESC NULLS LAST"""

SNAPSHOT_CTES = f"""{TYPED_CHAIN_CTE},
pulled AS (
  SELECT *, coalesce({pull_time('fetch_timestamp')}, timezone('UTC', landed_at)) AS pulled_at FROM typed
),
latest AS (
  SELECT contract_symbol, ticker, expiration, option_type, strike, spot_price, bid, ask, last_price,
    volume, open_interest, pulled_at, timezone('UTC', landed_at) AS landed_at, snapshots
  FROM (SELECT *, row_number() OVER (PARTITION BY contract_symbol ORDER BY {LATEST_ORDER}) AS rn,
               count(*) OVER (PARTITION BY contract_symbol) AS snapshots FROM pulled) q
  WHERE rn = 1
),
day_end AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, CAST(pulled_at AS DATE) AS day,
      row_number() OVER (PARTITION BY contract_symbol, CAST(pulled_at AS DATE) ORDER BY {LATEST_ORDER}) AS rn
    FROM pulled) q WHERE rn = 1
)"""

_KIND = "regexp_extract(contract_symbol, '[0-9]{6}([CP])[0-9]{8}$', 1)"


def with_snapshots(select: str) -> str:
    return f"WITH {SNAPSHOT_CTES}\n{select}"


LATEST_QUOTE_PER_CONTRACT_SQL = with_snapshots("SELECT * FROM latest")

PUT_CALL_RATIO_DAILY_SQL = with_snapshots(f"""
SELECT ticker, day, call_volume, put_volume,
  CASE WHEN call_volume <> 0 THEN put_volume / call_volume END AS put_call_volume_ratio,
  call_oi, put_oi, CASE WHEN call_oi <> 0 THEN put_oi / call_oi END AS put_call_oi_ratio
FROM (SELECT ticker, day,
  coalesce(sum(CASE WHEN {_KIND} = 'C' THEN volume END), 0.0e0) AS call_volume,
  coalesce(sum(CASE WHEN {_KIND} = 'P' THEN volume END), 0.0e0) AS put_volume,
  coalesce(sum(CASE WHEN {_KIND} = 'C' THEN open_interest END), 0.0e0) AS call_oi,
  coalesce(sum(CASE WHEN {_KIND} = 'P' THEN open_interest END), 0.0e0) AS put_oi
  FROM day_end GROUP BY ticker, day) q""")

VOLUME_BY_EXPIRATION_SQL = with_snapshots(f"""
SELECT *, CASE WHEN sum(total_oi) OVER (PARTITION BY ticker) <> 0
  THEN total_oi / sum(total_oi) OVER (PARTITION BY ticker) END AS oi_share
FROM (SELECT ticker, expiration, count(*) AS contracts, count_if({_KIND} = 'C') AS calls,
  count_if({_KIND} = 'P') AS puts, coalesce(sum(volume), 0.0e0) AS total_volume,
  coalesce(sum(open_interest), 0.0e0) AS total_oi
  FROM latest GROUP BY ticker, expiration) q""")

MOST_ACTIVE_CONTRACTS_SQL = with_snapshots("""
SELECT ticker, day, CAST(rank AS INTEGER) AS rank, contract_symbol, volume, open_interest, bid, ask
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, day ORDER BY volume DESC, contract_symbol) AS rank
      FROM day_end WHERE volume > 0) q WHERE rank <= 5""")

UNUSUAL_ACTIVITY_DAILY_SQL = with_snapshots("""
SELECT ticker, day, contract_symbol, volume, open_interest, volume / open_interest AS ratio,
  count(*) OVER (PARTITION BY ticker, day) AS ticker_day_unusual
FROM day_end WHERE open_interest > 0 AND volume > 10.0e0 * open_interest""")

OPEN_INTEREST_CHANGE_SQL = with_snapshots("""
SELECT contract_symbol, day, open_interest,
  lag(day) OVER w AS prev_day, lag(open_interest) OVER w AS prev_oi,
  open_interest - lag(open_interest) OVER w AS oi_change
FROM day_end WHERE open_interest IS NOT NULL
WINDOW w AS (PARTITION BY contract_symbol ORDER BY day)""")

CONTRACT_LIFECYCLE_SQL = with_snapshots(f"""
SELECT l.contract_symbol, l.ticker, a.first_seen, a.last_seen, a.pulls, a.rows, a.days_quoted, a.max_oi
FROM latest l JOIN (
  SELECT contract_symbol, min(pulled_at) AS first_seen, max(pulled_at) AS last_seen,
    count(DISTINCT pulled_at) AS pulls, count(*) AS rows,
    count(DISTINCT CAST(pulled_at AS DATE)) AS days_quoted, max(open_interest) AS max_oi
  FROM pulled GROUP BY contract_symbol) a USING (contract_symbol)""")

NEW_LISTINGS_SQL = with_snapshots(f"""
SELECT l.ticker, CAST(a.first_seen AS DATE) AS day, count(*) AS new_contracts,
  count_if({_KIND.replace('contract_symbol', 'l.contract_symbol')} = 'C') AS new_calls,
  count_if({_KIND.replace('contract_symbol', 'l.contract_symbol')} = 'P') AS new_puts
FROM latest l JOIN (SELECT contract_symbol, min(pulled_at) AS first_seen FROM pulled
                    GROUP BY contract_symbol) a USING (contract_symbol)
GROUP BY l.ticker, CAST(a.first_seen AS DATE)""")

SNAPSHOT_DIFF_SQL = f"""WITH {TYPED_CHAIN_CTE.replace('FROM chain_snapshots', 'FROM (SELECT DISTINCT * FROM chain_snapshots)')},
pulled AS (
  SELECT *, coalesce({pull_time('fetch_timestamp')}, timezone('UTC', landed_at)) AS pulled_at,
    (bid + ask) / 2.0e0 AS mid FROM typed
),
ordered AS (
  SELECT *, row_number() OVER w AS n, lag(pulled_at) OVER w AS prev_pulled_at,
    bid - lag(bid) OVER w AS bid_change, ask - lag(ask) OVER w AS ask_change,
    mid - lag(mid) OVER w AS mid_change, volume - lag(volume) OVER w AS volume_change
  FROM pulled
  WINDOW w AS (PARTITION BY contract_symbol ORDER BY pulled_at, landed_at, bid ASC NULLS LAST,
    ask ASC NULLS LAST, last_price ASC NULLS LAST, volume ASC NULLS LAST,
    open_interest ASC NULLS LAST, spot_price ASC NULLS LAST)
)
SELECT contract_symbol, pulled_at, prev_pulled_at, bid_change, ask_change, mid_change, volume_change
FROM ordered WHERE n > 1"""

LIQUIDITY_RANKING_SQL = with_snapshots("""
SELECT *, CAST(row_number() OVER (ORDER BY total_volume DESC, ticker) AS INTEGER) AS rank
FROM (SELECT ticker, count(*) AS contracts, coalesce(sum(volume), 0.0e0) AS total_volume,
  coalesce(sum(open_interest), 0.0e0) AS total_oi,
  quantile_disc(CASE WHEN (bid + ask) / 2.0e0 > 0 THEN round((ask - bid) / ((bid + ask) / 2.0e0), 6) END, 0.5)
    AS median_spread,
  count_if(bid IS NULL OR bid <= 0) / count(*) AS zero_bid_share
  FROM latest GROUP BY ticker) q""")

CONFLICTING_QUOTES_SQL = f"""WITH {TYPED_CHAIN_CTE}
SELECT contract_symbol, fetch_timestamp, count(*) AS rows,
  count(DISTINCT {{'b': bid, 'a': ask, 'l': last_price, 'v': volume, 'o': open_interest, 's': spot_price}})
    AS distinct_versions,
  min(bid) AS min_bid, max(bid) AS max_bid, min(ask) AS min_ask, max(ask) AS max_ask
FROM typed WHERE fetch_timestamp IS NOT NULL
GROUP BY contract_symbol, fetch_timestamp
HAVING count(DISTINCT {{'b': bid, 'a': ask, 'l': last_price, 'v': volume, 'o': open_interest, 's': spot_price}}) > 1"""

DUPLICATE_ROWS_REPORT_SQL = """
SELECT ticker, landed_day, sum(copies) AS rows, count(*) AS distinct_rows,
  sum(copies) - count(*) AS repeated_rows,
  count(DISTINCT CASE WHEN fetch_timestamp IS NOT NULL
        THEN {'c': contract_symbol, 'f': fetch_timestamp} END) AS distinct_contract_pulls
FROM (SELECT *, CAST(timezone('UTC', landed_at) AS DATE) AS landed_day, count(*) AS copies
      FROM chain_snapshots GROUP BY ALL) q
GROUP BY ticker, landed_day"""

LATE_ROWS_REPORT_SQL = f"""WITH {TYPED_CHAIN_CTE},
d AS (
  SELECT ticker, CAST({pull_time('fetch_timestamp')} AS DATE) AS pull_day,
    CAST(floor((epoch_us(timezone('UTC', landed_at)) - epoch_us({pull_time('fetch_timestamp')})) / 1e6) AS BIGINT)
      AS delay
  FROM typed
)
SELECT ticker, pull_day, count(*) AS rows, coalesce(count_if(delay > 3600), 0) AS late_rows, max(delay) AS max_delay_seconds
FROM d GROUP BY ticker, pull_day"""

SNAPSHOT_GAPS_SQL = f"""WITH {TYPED_CHAIN_CTE},
p AS (SELECT ticker, {pull_time('fetch_timestamp')} AS t FROM typed),
p2 AS (SELECT ticker, t, CAST(t AS DATE) AS day,
         CAST(floor((epoch_us(t) - epoch_us(CAST(CAST(t AS DATE) AS TIMESTAMP)) - 52200000000) / 1800000000) AS BIGINT) AS slot
       FROM p WHERE t IS NOT NULL),
seen AS (SELECT ticker, day, count(DISTINCT slot) AS n, list(DISTINCT slot) AS slots
         FROM p2 WHERE slot >= 0 AND slot < 14 GROUP BY ticker, day),
bounds AS (SELECT ticker, min(day) AS f, max(day) AS l FROM p2 GROUP BY ticker),
days AS (SELECT ticker, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds)
SELECT d.ticker, d.day, CAST(coalesce(s.n, 0) AS INTEGER) AS slots_seen,
  CAST(14 - coalesce(s.n, 0) AS INTEGER) AS slots_missing,
  (SELECT lpad(CAST((870 + 30 * min(k)) // 60 AS VARCHAR), 2, '0') || ':' ||
          lpad(CAST((870 + 30 * min(k)) % 60 AS VARCHAR), 2, '0')
   FROM range(14) r(k) WHERE NOT list_contains(coalesce(s.slots, []), k)) AS first_missing_slot
FROM days d LEFT JOIN seen s USING (ticker, day)
WHERE dayofweek(d.day) NOT IN (0, 6)"""

PARTITION_SIZES_SQL = f"""WITH {TYPED_CHAIN_CTE}
SELECT ticker, expiration, rows, sum(rows) OVER (PARTITION BY ticker) AS ticker_rows,
  sum(rows) OVER (PARTITION BY ticker) / sum(rows) OVER () AS ticker_share,
  rows / sum(rows) OVER () AS partition_share
FROM (SELECT ticker, expiration, count(*) AS rows FROM typed GROUP BY ticker, expiration) q"""

PUT_SHARE_SQL = with_chain("""
SELECT ticker, count(*) AS rows, avg(is_put) AS put_share_contracts,
  CASE WHEN sum(volume) = 0 THEN NULL
       ELSE coalesce(sum(CASE WHEN is_put = 1 THEN volume END), 0.0e0) / sum(volume) END
    AS put_share_volume
FROM enriched GROUP BY ticker""")

DAY_END_HISTORICAL_CTES = f"""{SNAPSHOT_CTES},
day_end_pull AS (SELECT *, CAST({pull_time('fetch_timestamp')} AS DATE) AS pull_day FROM day_end),
{enrich_ctes('day_end_pull', 'src.pull_day', 'day_end_hist')}"""


def with_day_end_history(select: str) -> str:
    """A statement over day-end quotes enriched at their own pull dates (``day_end_hist``)."""
    return f"WITH RECURSIVE {DAY_END_HISTORICAL_CTES}\n{select}"


TICKER_DAILY_SUMMARY_SQL = with_day_end_history("""
SELECT ticker, day, count(*) AS contracts, count(DISTINCT expiration) AS expirations,
  coalesce(sum(volume), 0.0e0) AS total_volume, coalesce(sum(open_interest), 0.0e0) AS total_oi,
  avg(bid_ask_spread_pct) AS avg_spread_pct, avg(implied_volatility) AS avg_iv,
  count(implied_volatility) / count(*) AS iv_coverage
FROM day_end_hist GROUP BY ticker, day""")
