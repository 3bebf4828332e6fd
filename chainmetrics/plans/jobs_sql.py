"""Reference SQL (DuckDB dialect) for what the table-writing jobs return when read back."""

from __future__ import annotations

from chainmetrics.operators.chain_sql import TYPED_CHAIN_CTE, with_chain
from chainmetrics.operators.history_sql import LATEST_QUOTE_PER_CONTRACT_SQL

_TRIM = r"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"

TRANSFORM_RUN_SQL = f"""WITH {TYPED_CHAIN_CTE}
SELECT count(*) AS rows_read, count(*) AS rows_written, true AS matched FROM typed"""

ROW_AUDIT_SQL = TRANSFORM_RUN_SQL

WRITE_PARTITIONED_CHAIN_SQL = with_chain("SELECT * FROM enriched")

SCAN_CHAIN_SQL = WRITE_PARTITIONED_CHAIN_SQL

# The looked-up pair is the (ticker, expiration) with the most rows (ties by text).
CHAIN_LOOKUP_SQL = with_chain("""
, top AS (SELECT ticker, expiration FROM typed GROUP BY ticker, expiration
          ORDER BY count(*) DESC, ticker ASC NULLS FIRST, expiration ASC NULLS FIRST LIMIT 1)
SELECT e.* FROM enriched e JOIN top t ON e.ticker IS NOT DISTINCT FROM t.ticker
  AND e.expiration IS NOT DISTINCT FROM t.expiration""")

PARTITION_OVERWRITE_BY_TICKER_SQL = with_chain("""
, cut AS (SELECT make_timestamp(CAST(quantile_disc(epoch_us(landed_at), 0.5) AS BIGINT)) AS c FROM typed),
top AS (SELECT ticker FROM typed GROUP BY ticker ORDER BY count(*) DESC, ticker LIMIT 1)
SELECT contract_symbol, ticker, expiration, landed_at, mid_price, dte, implied_volatility
FROM enriched
WHERE ticker = (SELECT ticker FROM top)
   OR timezone('UTC', landed_at) < (SELECT c FROM cut)""")

INCREMENTAL_TRANSFORM_SQL = with_chain(
    "SELECT contract_symbol, ticker, expiration, landed_at, mid_price, dte, implied_volatility, is_put "
    "FROM enriched")

CHAIN_UPSERT_MERGE_SQL = LATEST_QUOTE_PER_CONTRACT_SQL

LAND_RAW_QUOTES_SQL = f"""WITH
q AS (SELECT row_number() OVER () AS qid, *, nullif(upper({_TRIM.format(c='underlying')}), '') AS t FROM feed_quotes),
m AS (SELECT q.qid, arg_max(s.price, {{'t': s.marked_at, 'i': s.mark_id}}) AS price
      FROM q JOIN spot_marks s ON s.ticker = q.t AND s.price > 0 AND s.marked_at <= q.pulled_at GROUP BY q.qid)
SELECT symbol AS contract_symbol, t AS ticker, CAST(expiry AS VARCHAR) AS expiration, lower(kind) AS option_type,
  CASE WHEN isfinite(strike_px) THEN strike_px END AS strike, m.price AS spot_price,
  CASE WHEN isfinite(bid_px) THEN bid_px END AS bid, CASE WHEN isfinite(ask_px) THEN ask_px END AS ask,
  CASE WHEN isfinite(last_px) THEN last_px END AS last_price, CAST(vol AS DOUBLE) AS volume,
  CAST(oi AS DOUBLE) AS open_interest, CASE WHEN isfinite(feed_iv) THEN feed_iv END AS yf_implied_volatility,
  strftime(timezone('UTC', pulled_at), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS fetch_timestamp
FROM q LEFT JOIN m USING (qid) WHERE t IS NOT NULL"""
