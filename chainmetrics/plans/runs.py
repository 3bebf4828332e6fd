"""Runners over a dataset folder: each takes ``(spark, root)`` and returns a DataFrame.

A runner reads the tables it needs from ``root``, values the chain at the date of its
latest landing (see :func:`chainmetrics.tables.valuation_date`) and calls the library
operator. Runners never collect rows; at most one scalar reaches the driver.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmetrics.functions.contract import days_to_expiration, mid_price
from chainmetrics.functions.times import median_micros, parse_pull_time
from chainmetrics.operators import (
    activity,
    asof,
    coverage,
    enrich,
    market_view,
    positions,
    quality,
    quality_log,
    repair,
    snapshots,
    volatility,
)
from chainmetrics.plans import ingest, jobs, publishing, workspace
from chainmetrics.schema import LANDING_COLUMNS
from chainmetrics.settings import DEFAULT_SETTINGS
from chainmetrics.sources import chain_store, daily_contracts, feed, raw_chain, spot
from chainmetrics.tables import read_table, valuation_date


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chain_snapshots")


def _typed(spark: SparkSession, root: str) -> DataFrame:
    return raw_chain.scan_raw_chain(_raw(spark, root))


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    return enrich.enrich_chain(raw_chain.scan_raw_chain(raw), valuation_date(raw))


# ---- scans and typing -------------------------------------------------------------

def run_scan_raw_chain(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, root)


def run_cast_types(spark: SparkSession, root: str) -> DataFrame:
    typed = raw_chain.cast_types(_raw(spark, root))
    return typed.select("contract_symbol", "landed_at", *[
        "strike", "spot_price", "bid", "ask", "last_price", "volume", "open_interest",
        "yf_implied_volatility",
    ])


def run_dedupe_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return raw_chain.dedupe_snapshots(_raw(spark, root))


# ---- per-contract metrics ---------------------------------------------------------

def _metric(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return _enriched(spark, root).select("contract_symbol", *cols)


def run_dte(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    typed = raw_chain.scan_raw_chain(raw)
    return typed.select(
        "contract_symbol", "expiration",
        days_to_expiration("expiration", valuation_date(raw)).alias("dte"),
    )


def run_moneyness(spark: SparkSession, root: str) -> DataFrame:
    return _metric(spark, root, "strike", "spot_price", "moneyness")


def run_mid_price(spark: SparkSession, root: str) -> DataFrame:
    return _metric(spark, root, "bid", "ask", "mid_price")


def run_spread_pct(spark: SparkSession, root: str) -> DataFrame:
    return _metric(spark, root, "bid", "ask", "bid_ask_spread_pct")


def run_implied_volatility(spark: SparkSession, root: str) -> DataFrame:
    return _metric(spark, root, "mid_price", "dte", "implied_volatility")


def run_volume_oi_ratio(spark: SparkSession, root: str) -> DataFrame:
    return _metric(spark, root, "volume", "open_interest", "volume_oi_ratio")


def run_is_put(spark: SparkSession, root: str) -> DataFrame:
    return _metric(spark, root, "option_type", "is_put")


def run_enrich_chain(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root)


def run_historical_enrich(spark: SparkSession, root: str) -> DataFrame:
    return enrich.historical_enrich(_typed(spark, root)).select(
        "contract_symbol", "ticker", "expiration", "fetch_timestamp", "landed_at",
        "mid_price", "dte", "implied_volatility",
    )


# ---- quality ----------------------------------------------------------------------

def _unsolved_chain(spark: SparkSession, root: str) -> DataFrame:
    """Typed chain for the checks that need no implied volatility; days to expiration may be negative."""
    raw = _raw(spark, root)
    nothing = F.lit(None).cast("double")
    return raw_chain.scan_raw_chain(raw).withColumns({
        "dte": days_to_expiration("expiration", valuation_date(raw), floor_at_zero=False),
        "implied_volatility": nothing,
        "mid_price": nothing,
    })


def run_check_null_zero_bid(spark: SparkSession, root: str) -> DataFrame:
    return quality.single_check(_unsolved_chain(spark, root), "null_zero_bid")


def run_check_bid_ask_inversion(spark: SparkSession, root: str) -> DataFrame:
    return quality.single_check(_unsolved_chain(spark, root), "bid_ask_inversion")


def run_check_iv_null_rate(spark: SparkSession, root: str) -> DataFrame:
    return quality.single_check(_enriched(spark, root), "iv_null_rate")


def run_check_volume_oi_outlier(spark: SparkSession, root: str) -> DataFrame:
    return quality.single_check(_unsolved_chain(spark, root), "volume_oi_outlier")


def run_check_negative_dte(spark: SparkSession, root: str) -> DataFrame:
    return quality.single_check(_unsolved_chain(spark, root), "negative_dte")


def run_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report(_enriched(spark, root))


def run_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_gate(quality.quality_report(_enriched(spark, root)))


def run_failure_samples(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    as_of = valuation_date(raw)
    enriched = enrich.enrich_chain(raw_chain.scan_raw_chain(raw), as_of)
    return quality.failure_samples(enriched, days_to_expiration("expiration", as_of, floor_at_zero=False))


def run_top_volume_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.top_volume_outliers(_typed(spark, root))


def run_row_flags(spark: SparkSession, root: str) -> DataFrame:
    return quality.row_flags(_enriched(spark, root))


def run_quality_report_by_ticker(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report_by_ticker(_enriched(spark, root))


def run_quality_report_by_partition(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report_by_partition(_enriched(spark, root))


def run_iv_null_reasons(spark: SparkSession, root: str) -> DataFrame:
    return quality.iv_null_reasons(_enriched(spark, root), DEFAULT_SETTINGS)


# ---- snapshot history and activity --------------------------------------------------

def run_put_share(spark: SparkSession, root: str) -> DataFrame:
    return activity.put_share(_enriched(spark, root))


def run_latest_quote_per_contract(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.latest_quote_per_contract(_typed(spark, root))


def run_put_call_ratio_daily(spark: SparkSession, root: str) -> DataFrame:
    return activity.put_call_ratio_daily(snapshots.day_end_quotes(_typed(spark, root), ["ticker", "volume", "open_interest"]))


# What the metrics and the reports on valued quotes read.
_VALUED_COLUMNS = (
    "ticker", "expiration", "option_type", "strike", "spot_price", "bid", "ask", "volume", "open_interest", "fetch_timestamp",
)


def _day_end_enriched(spark: SparkSession, root: str) -> DataFrame:
    day_end = snapshots.day_end_quotes(_typed(spark, root), _VALUED_COLUMNS)
    return enrich.with_metrics(day_end, enrich.pull_date("fetch_timestamp"))


def run_ticker_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return activity.ticker_daily_summary(_day_end_enriched(spark, root))


def run_volume_by_expiration(spark: SparkSession, root: str) -> DataFrame:
    return activity.volume_by_expiration(snapshots.latest_quote_per_contract(_typed(spark, root)))


def run_most_active_contracts(spark: SparkSession, root: str) -> DataFrame:
    return activity.most_active_contracts(snapshots.day_end_quotes(_typed(spark, root), ["ticker", "volume", "open_interest", "bid", "ask"]))


def run_unusual_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    return activity.unusual_activity_daily(snapshots.day_end_quotes(_typed(spark, root), ["ticker", "volume", "open_interest"]))


def run_open_interest_change(spark: SparkSession, root: str) -> DataFrame:
    return activity.open_interest_change(snapshots.day_end_quotes(_typed(spark, root), ["open_interest"]))


def run_contract_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.contract_lifecycle(_typed(spark, root))


def run_new_listings(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.new_listings(snapshots.contract_lifecycle(_typed(spark, root)))


def run_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    distinct = raw_chain.dedupe_snapshots(_raw(spark, root), by=["contract_symbol"])
    return snapshots.snapshot_diff(raw_chain.scan_raw_chain(distinct))


def run_liquidity_ranking(spark: SparkSession, root: str) -> DataFrame:
    return activity.liquidity_ranking(snapshots.latest_quote_per_contract(_typed(spark, root)))


def run_conflicting_quotes(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.conflicting_quotes(_typed(spark, root))


def run_duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.duplicate_rows_report(_raw(spark, root))


def run_late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.late_rows_report(_typed(spark, root))


def run_snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.snapshot_gaps(_typed(spark, root))


def run_partition_sizes(spark: SparkSession, root: str) -> DataFrame:
    return activity.partition_sizes(_typed(spark, root))


# ---- spot marks, vendor feed, coverage ----------------------------------------------

def _marks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "spot_marks")


def run_spot_marks_clean(spark: SparkSession, root: str) -> DataFrame:
    return spot.spot_marks_clean(_marks(spark, root))


def run_spot_daily_close(spark: SparkSession, root: str) -> DataFrame:
    return spot.spot_daily_close(spot.spot_marks_clean(_marks(spark, root))).select(
        "ticker", "day", "open", "high", "low", "close", "marks"
    )


def run_realized_volatility(spark: SparkSession, root: str) -> DataFrame:
    return spot.realized_volatility(spot.spot_daily_close(spot.spot_marks_clean(_marks(spark, root))))


def run_spot_consistency(spark: SparkSession, root: str) -> DataFrame:
    typed = _typed(spark, root).withColumn("_pulled", parse_pull_time("fetch_timestamp")).where(
        (F.col("spot_price") > 0) & F.col("_pulled").isNotNull()
    ).select("ticker", "spot_price", "_pulled")
    clean = spot.spot_marks_clean(_marks(spark, root))
    joined = asof.asof_join(
        typed, clean, key="ticker", event_time="_pulled", mark_time="marked_at",
        mark_order="mark_id", mark_values=["price"], out="mark",
    )
    rel = F.abs(F.col("spot_price") - F.col("mark.price")) / F.col("mark.price")
    return joined.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("mark").alias("matched"),
        F.avg(rel).alias("mean_abs_rel_diff"),
        F.count_if(rel > 0.01).alias("off_by_1pct"),
    )


def run_feed_quote_validation(spark: SparkSession, root: str) -> DataFrame:
    """Writes the quarantine table on the way; the rows returned are all quotes with their verdicts."""
    quotes = read_table(spark, root, "feed_quotes")
    feed.split_feed_quotes(quotes, workspace.new_run_folder(spark, "quarantine"))
    checked = feed.validate_feed_quotes(quotes)
    return checked.select("symbol", "pulled_at", "batch_id", "valid", "reasons")


def run_feed_batch_coverage(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_batch_coverage(
        read_table(spark, root, "watch_requests"), read_table(spark, root, "feed_quotes")
    )


def run_ticker_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Reports runs that found nothing as a warning: their coverage is what the reader wants to see."""
    table = workspace.new_run_folder(spark, "ticker_coverage")
    try:
        coverage.record_coverage(coverage.ticker_coverage(read_table(spark, root, "watch_requests"), _typed(spark, root)), table)
    except coverage.TickerCoverageError as error:
        warnings.warn(str(error), stacklevel=2)
    return spark.read.parquet(table)


# ---- check-result log ---------------------------------------------------------------

def _dedup_log(spark: SparkSession, root: str) -> DataFrame:
    return quality_log.quality_log_dedup(read_table(spark, root, "check_history"))


def run_quality_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    return _dedup_log(spark, root)


def run_quality_trend(spark: SparkSession, root: str) -> DataFrame:
    return quality_log.quality_trend(_dedup_log(spark, root))


def run_run_verdict_history(spark: SparkSession, root: str) -> DataFrame:
    return quality_log.run_verdict_history(_dedup_log(spark, root))


# ---- volatility analytics -----------------------------------------------------------

def _historical(spark: SparkSession, root: str) -> DataFrame:
    return enrich.historical_enrich(_typed(spark, root))


def run_iv_surface_grid(spark: SparkSession, root: str) -> DataFrame:
    return volatility.iv_surface_grid(_day_end_enriched(spark, root))


def run_iv_term_structure(spark: SparkSession, root: str) -> DataFrame:
    return volatility.iv_term_structure(_day_end_enriched(spark, root))


def run_iv_smile_fit(spark: SparkSession, root: str) -> DataFrame:
    return volatility.iv_smile_fit(_day_end_enriched(spark, root))


def run_feed_iv_comparison(spark: SparkSession, root: str) -> DataFrame:
    return volatility.feed_iv_comparison(_historical(spark, root))


def run_feed_iv_regression(spark: SparkSession, root: str) -> DataFrame:
    return volatility.feed_iv_regression(_historical(spark, root))


def _dated(typed: DataFrame) -> DataFrame:
    """Typed rows with their mid price and the days from their own pull to expiration."""
    return typed.withColumns({
        "dte": days_to_expiration("expiration", enrich.pull_date("fetch_timestamp")),
        "mid_price": mid_price("bid", "ask"),
    })


def _dated_distinct(spark: SparkSession, root: str) -> DataFrame:
    return _dated(raw_chain.scan_raw_chain(raw_chain.dedupe_snapshots(_raw(spark, root))))


def run_put_call_parity_check(spark: SparkSession, root: str) -> DataFrame:
    return volatility.put_call_parity_check(_dated_distinct(spark, root))


def run_american_implied_volatility(spark: SparkSession, root: str) -> DataFrame:
    return market_view.american_implied_volatility(_dated(_typed(spark, root)))


def run_dividend_adjusted_volatility(spark: SparkSession, root: str) -> DataFrame:
    return market_view.dividend_adjusted_volatility(_dated(_typed(spark, root)), run_put_call_parity_check(spark, root))


def run_risk_neutral_distribution(spark: SparkSession, root: str) -> DataFrame:
    return market_view.risk_neutral_distribution(_dated_distinct(spark, root))


def run_arbitrage_bound_violations(spark: SparkSession, root: str) -> DataFrame:
    return volatility.arbitrage_bound_violations(_historical(spark, root))


def run_iv_vs_realized(spark: SparkSession, root: str) -> DataFrame:
    term = volatility.iv_term_structure(_day_end_enriched(spark, root))
    realized = spot.realized_volatility(spot.spot_daily_close(spot.spot_marks_clean(_marks(spark, root))))
    return volatility.iv_vs_realized(term, realized)


def run_spread_stats_by_moneyness(spark: SparkSession, root: str) -> DataFrame:
    return volatility.spread_stats_by_moneyness(_typed(spark, root))


def run_iv_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return volatility.iv_percentiles_approx(_historical(spark, root))


def run_distinct_contracts_approx(spark: SparkSession, root: str) -> DataFrame:
    return volatility.distinct_contracts_approx(_raw(spark, root))


def run_quality_report_all_levels(spark: SparkSession, root: str) -> DataFrame:
    return quality.quality_report_all_levels(_historical(spark, root))


def run_active_contracts_any_range(spark: SparkSession, root: str) -> DataFrame:
    """Stores the daily summaries, then answers from them alone."""
    summaries = workspace.new_run_folder(spark, "daily_contracts")
    daily_contracts.summarise_days(_raw(spark, root), summaries)
    return daily_contracts.contracts_of_last_days(daily_contracts.read_summaries(spark, summaries))


# ---- open contracts -----------------------------------------------------------------

def run_greeks_exposure_daily(spark: SparkSession, root: str) -> DataFrame:
    return positions.greeks_exposure_daily(_day_end_enriched(spark, root))


def run_pnl_explain_daily(spark: SparkSession, root: str) -> DataFrame:
    return positions.pnl_explain_daily(_day_end_enriched(spark, root))


def run_max_pain(spark: SparkSession, root: str) -> DataFrame:
    return positions.max_pain(snapshots.latest_quote_per_contract(_typed(spark, root)))


def run_iv_rank_daily(spark: SparkSession, root: str) -> DataFrame:
    return positions.iv_rank_daily(run_iv_term_structure(spark, root))


def run_expiry_backtest(spark: SparkSession, root: str) -> DataFrame:
    return positions.expiry_backtest(_day_end_enriched(spark, root), run_spot_daily_close(spark, root))


def run_repair_contract_fields(spark: SparkSession, root: str) -> DataFrame:
    """Repaired fields of every quote, valued at its own pull date."""
    return enrich.historical_enrich(repair.repair_contract_fields(_typed(spark, root))).select(
        "contract_symbol", "ticker", "landed_at", "expiration", "option_type", "strike", "filled", "conflict",
        "dte", "implied_volatility",
    )


# ---- jobs that write tables (each run takes a fresh folder below spark.checkpoint.dir) ----

def run_transform_run(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    out = workspace.new_run_folder(spark, "options_chain")
    return jobs.transform_run(spark, raw_chain.scan_raw_chain(raw), out, valuation_date(raw))


def run_row_audit(spark: SparkSession, root: str) -> DataFrame:
    return run_transform_run(spark, root)


def run_write_partitioned_chain(spark: SparkSession, root: str) -> DataFrame:
    out = workspace.new_run_folder(spark, "options_chain")
    chain_store.write_partitioned_chain(_enriched(spark, root), out)
    return chain_store.scan_chain(spark, out)


def run_scan_chain(spark: SparkSession, root: str) -> DataFrame:
    return run_write_partitioned_chain(spark, root)


def run_chain_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Looks up the pair with the most rows, a value derived from the data itself."""
    out = workspace.new_run_folder(spark, "options_chain")
    counts = chain_store.count_partitions(_typed(spark, root))
    chain_store.write_partitioned_chain(_enriched(spark, root), out, counts=counts)
    top = counts.orderBy(F.col("rows").desc(), "ticker", "expiration").first()
    return chain_store.chain_lookup(spark, out, top["ticker"], top["expiration"])


def _runnable_run(spark: SparkSession, root: str) -> int:
    """The latest ingest run that requested at least one ticker present in the chain."""
    cov = coverage.ticker_coverage(read_table(spark, root, "watch_requests"), _typed(spark, root))
    return cov.where("found").agg(F.max("run_id")).first()[0]


def run_full_run(spark: SparkSession, root: str) -> DataFrame:
    raw = _raw(spark, root)
    out = workspace.new_run_folder(spark, "options_chain")
    return jobs.full_run(
        spark, raw_chain.scan_raw_chain(raw), read_table(spark, root, "watch_requests"),
        _runnable_run(spark, root), out, valuation_date(raw),
    )


def run_quality_log(spark: SparkSession, root: str) -> DataFrame:
    history = read_table(spark, root, "check_history")
    log = workspace.new_run_folder(spark, "quality_log")
    quality_log.seed_quality_log(history, log)
    next_run = (history.agg(F.max("run_id")).first()[0] or 0) + 1
    report = quality.quality_report(_enriched(spark, root))
    return quality_log.append_quality_log(spark, report, next_run, log)


def run_partition_overwrite_by_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Reruns the ticker with the most rows over a store cut at the median landing time."""
    raw = _raw(spark, root)
    typed = raw_chain.scan_raw_chain(raw)
    as_of = valuation_date(raw)
    cut = F.timestamp_micros(F.lit(median_micros(typed, "landed_at")).cast("long"))
    ticker = typed.groupBy("ticker").count().orderBy(F.col("count").desc(), "ticker").first()["ticker"]
    out = workspace.new_run_folder(spark, "options_chain")
    chain_store.write_partitioned_chain(enrich.enrich_chain(typed.where(F.col("landed_at") < cut), as_of), out)
    chain_store.overwrite_ticker(
        enrich.enrich_chain(typed.where(F.col("ticker") == ticker), as_of), out, ticker)
    return chain_store.scan_chain(spark, out).select(
        "contract_symbol", "ticker", "expiration", "landed_at", "mid_price", "dte", "implied_volatility")


def run_incremental_transform(spark: SparkSession, root: str) -> DataFrame:
    """One run per calendar month of landings, ending at the latest landing."""
    raw = _raw(spark, root)
    typed = raw_chain.scan_raw_chain(raw)
    ends = [r["b"] for r in typed.groupBy(F.date_trunc("month", "landed_at").alias("m")).agg(
        F.max("landed_at").alias("b")).collect()]
    store = workspace.new_run_folder(spark, "options_chain_incremental")
    result = jobs.incremental_transform(spark, typed, store, ends, valuation_date(raw))
    return result.select("contract_symbol", "ticker", "expiration", "landed_at", "mid_price", "dte",
                         "implied_volatility", "is_put")


def run_chain_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    table = workspace.new_run_folder(spark, "current_chain")
    return jobs.chain_upsert_merge(spark, _typed(spark, root), table)


def run_land_raw_quotes(spark: SparkSession, root: str) -> DataFrame:
    landing = workspace.new_run_folder(spark, "landing")
    feed.land_raw_quotes(read_table(spark, root, "feed_quotes"), _marks(spark, root), landing)
    return raw_chain.scan_raw_chain(raw_chain.read_landed_csv(spark, landing)).drop(*LANDING_COLUMNS)


def run_ingest_runs(spark: SparkSession, root: str) -> DataFrame:
    quotes, requests = read_table(spark, root, "feed_quotes"), read_table(spark, root, "watch_requests")
    return ingest.ingest_runs(spark, quotes, _marks(spark, root), requests, workspace.new_run_folder(spark, "ingest"))


def run_publish_checked_loads(spark: SparkSession, root: str) -> DataFrame:
    return publishing.publish_checked_loads(spark, _typed(spark, root), workspace.new_run_folder(spark, "checked_chain"))


def run_quote_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Fits the model on every quote valued at its pull date and scores every quote."""
    from chainmetrics.operators import anomaly

    hist = _historical(spark, root)
    return anomaly.score_quotes(hist, anomaly.fit_quote_anomaly_model(hist))
