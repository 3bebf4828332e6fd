"""Past verdicts name failed checks in the usual order, unknown ones last."""

import datetime as dt

from chainmetrics.operators.quality_log import run_verdict_history


def test_unknown_check_names_come_last(spark):
    logged = dt.datetime(2025, 1, 2)
    rows = [(1, name, "", 5, 10, False, "ERROR", logged) for name in ("zzz_new", "aaa_new", "iv_null_rate", "null_zero_bid")]
    log = spark.createDataFrame(
        rows, "run_id long, check_name string, description string, failed_count long, total_count long, "
        "passed boolean, severity string, logged_at timestamp")
    assert run_verdict_history(log).first()["failed_error_names"] == "null_zero_bid, iv_null_rate, aaa_new, zzz_new"
