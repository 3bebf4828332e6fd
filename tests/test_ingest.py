"""Ingest runs, published deliveries and compacted stores on rows made up for these tests, with stops and reruns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chainmetrics.operators.enrich import historical_enrich
from chainmetrics.plans import ingest, publishing, runs
from chainmetrics.plans.workspace import new_run_folder

QUOTES = (
    "symbol string, underlying string, expiry date, kind string, strike_px double, bid_px double, ask_px double, last_px double, "
    "vol long, oi long, feed_iv double, pulled_at timestamp, batch_id long"
)
PULL = dt.datetime(2025, 3, 3, 15, 0)


class Stopped(Exception):
    """The job was stopped here."""


def _stop(*args, **kwargs):
    raise Stopped


def _rows(df):
    return sorted(map(str, df.collect()))


def _quote(run, ticker, bid=5.0, ask=5.2, kind="call", expiry=dt.date(2025, 6, 20)):
    return (f"{ticker}-{run}", ticker, expiry, kind, 100.0, bid, ask, 5.1, 10, 20, 0.2, PULL, run)


@pytest.fixture(scope="module")
def feed(spark):
    """Run 1 is clean, 2 has a crossed quote, 3 requests nothing that it has, 4 has no quotes and 5 no requests."""
    quotes = [
        _quote(1, " aaa "), _quote(1, " aaa "), _quote(1, "BBB"), _quote(1, "AAA", bid=None), _quote(1, None, kind="x"),
        _quote(2, "AAA", bid=5.3), _quote(2, "AAA", kind=" Put "), _quote(3, "AAA"), _quote(3, "AAA", ask=float("nan")), _quote(5, "AAA"),
    ]
    wanted = [(1, "aaa"), (1, "AAA "), (1, "ZZZ"), (1, "CCC\t"), (1, None), (2, "Aaa"), (3, "BBB"), (3, ""), (4, "AAA")]
    requests = [(k, run, text, PULL) for k, (run, text) in enumerate(wanted)]
    marks = [(1, "AAA", PULL - dt.timedelta(minutes=5), 100.0, PULL)]
    return (
        spark.createDataFrame(quotes, QUOTES),
        spark.createDataFrame(marks, "mark_id long, ticker string, marked_at timestamp, price double, received_at timestamp"),
        spark.createDataFrame(requests, "request_id long, run_id long, ticker_text string, requested_at timestamp"),
    )


def test_runs_land_what_they_requested_and_failing_ones_stop_no_other(spark, feed, monkeypatch):
    path = new_run_folder(spark, "ingest")
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "commit", _stop)
        with pytest.raises(Stopped):
            ingest.ingest_runs(spark, *feed, path)
    want = {
        1: ("CCC, ZZZ", 2, 2, 1, 2, "", "SUCCESS"),
        2: ("", 0, 2, 0, 2, "bid_ask_inversion", "DEGRADED"),
        3: ("BBB", 1, 0, 1, 0, "", "FAILED"),
        4: ("AAA", 0, 0, 0, 0, "", "FAILED"),
        5: ("", 0, 0, 1, 0, "", "FAILED"),
    }
    assert {r.run_id: tuple(r)[1:] for r in ingest.ingest_runs(spark, *feed, path).collect()} == want
    stored, quarantine = (_rows(read(spark, path)) for read in (ingest.read_ingested, ingest.read_quarantine))
    assert len(stored) == 4 and len(quarantine) == 3
    # Ingested again, one run alone and then all: nothing is stored or kept in quarantine twice.
    quotes, marks, requests = feed
    ingest.ingest_runs(spark, quotes.where("batch_id = 1"), marks, requests.where("run_id = 1"), path)
    ingest.ingest_runs(spark, *feed, path)
    assert {r.run_id: tuple(r)[1:] for r in ingest.read_results(spark, path).collect()} == want
    assert _rows(ingest.read_quarantine(spark, path)) == quarantine
    same = ["run_id", "contract_symbol", "ticker", "spot_price", "bid", "implied_volatility"]
    rows = ingest.read_ingested(spark, path)
    assert rows.count() == 4 and rows.where("implied_volatility IS NULL").isEmpty()
    assert {r.spot_price for r in rows.select(same).collect()} == {100.0}


def test_deliveries_are_published_whole_or_held_back(spark, small_root, monkeypatch):
    typed = runs._typed(spark, small_root).where("month(landed_at) = 1")
    path = new_run_folder(spark, "published")
    early = typed.where("day(landed_at) < 12")
    publishing.publish_checked_loads(spark, early, path)
    seen = _rows(publishing.read_published(spark, path))
    for step in ("commit", "write_partitioned_chain", "failed_errors_by"):
        with monkeypatch.context() as patch:
            patch.setattr(publishing, step, _stop)
            with pytest.raises(Stopped):
                publishing.publish_checked_loads(spark, typed, path)
        assert _rows(publishing.read_published(spark, path)) == seen
    for _ in range(2):
        verdicts = publishing.publish_checked_loads(spark, typed, path)
    rows = historical_enrich(typed).withColumn("landed_day", F.to_date("landed_at"))
    for published, table in ((True, publishing.read_published), (False, publishing.read_held_back)):
        chosen = verdicts.where(F.col("published") == published)
        assert not chosen.isEmpty() and chosen.agg(F.sum("rows")).first()[0] == table(spark, path).count()
        want = rows.join(chosen, ["ticker", "landed_day"], "left_semi").select(table(spark, path).columns)
        assert _rows(table(spark, path)) == _rows(want)
    # Verdicts follow from the rows: crossed quotes, or more than a fifth without a volatility.
    shares = rows.groupBy("ticker", "landed_day").agg(F.count_if(F.expr("bid > ask")).alias("crossed"), F.avg(F.col("implied_volatility").isNull().cast("int")).alias("missing"))
    good = {(r.ticker, r.landed_day) for r in shares.where("crossed = 0 AND missing <= 0.2").collect()}
    assert {(r.ticker, r.landed_day) for r in verdicts.where("published").collect()} == good


def test_rows_held_back_lie_in_few_files(spark, small_root):
    path = new_run_folder(spark, "published")
    typed = runs._typed(spark, small_root).where("month(landed_at) = 1")
    publishing.publish_checked_loads(spark, typed, path)
    files = spark.read.parquet(f"{path}/held_back").inputFiles()
    assert 0 < len(files) <= spark.sparkContext.defaultParallelism
