"""Physical-plan properties the jobs rely on at scale."""

import datetime as dt

from chainmetrics.functions.times import within_month
from chainmetrics.operators import quality
from chainmetrics.plans import runs
from chainmetrics.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_failure_samples_limit_each_check_before_the_shuffle(spark, small_root):
    plan = _plan(runs.run_failure_samples(spark, small_root))
    assert "WindowGroupLimit" in plan


def test_quality_report_scans_the_chain_once(spark, small_root):
    plan = _plan(quality.quality_report(runs._enriched(spark, small_root)))
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan


def test_raw_scan_pushes_the_chain_file_filter(spark, small_root):
    plan = _plan(runs._typed(spark, small_root))
    assert "PushedFilters: [IsNotNull(source_file), StringEndsWith(source_file,_options_raw.csv)]" in plan


def test_checks_of_bids_volume_and_days_do_not_solve_for_volatility(spark, small_root):
    assert "ArrowEvalPython" in _plan(runs.run_check_iv_null_rate(spark, small_root))
    for check in (runs.run_check_null_zero_bid, runs.run_check_bid_ask_inversion,
                  runs.run_check_volume_oi_outlier, runs.run_check_negative_dte):
        assert "ArrowEvalPython" not in _plan(check(spark, small_root))


def test_daily_ratios_carry_only_what_they_need(spark, small_root):
    scan = next(line for line in _plan(runs.run_put_call_ratio_daily(spark, small_root)).splitlines() if "FileScan parquet" in line)
    read = scan[scan.index("["):scan.index("]")]
    assert "volume" in read and not any(c in read for c in ("strike", "spot_price", "last_price", "expiration", "option_type"))


def test_quote_changes_shuffle_rows_once(spark, small_root):
    assert _plan(runs.run_snapshot_diff(spark, small_root)).count("Exchange hashpartitioning") == 1


def test_months_are_a_filter_of_the_scan(spark, small_root):
    raw = read_table(spark, small_root, "chain_snapshots")
    assert "GreaterThanOrEqual(landed_at" in _plan(raw.where(within_month("landed_at", dt.datetime(2025, 2, 1))))
