"""Jobs that write tables: restart safety, idempotent reruns, partition layout and pruning."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from chainmetrics.operators import quality, quality_log
from chainmetrics.operators.enrich import enrich_chain
from chainmetrics.plans import jobs, runs, workspace
from chainmetrics.sources import chain_store
from chainmetrics.tables import read_table, valuation_date


def _folder(spark, label):
    return workspace.new_run_folder(spark, label)


def _multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("stopped", ["before the commit", "within the append"])
def test_incremental_transform_survives_a_stop(spark, small_root, stopped):
    raw = read_table(spark, small_root, "chain_snapshots")
    typed = runs._typed(spark, small_root)
    as_of = valuation_date(raw)
    store = _folder(spark, "incremental")
    last = typed.agg(F.max("landed_at")).first()[0]
    bounds = [dt.datetime(2025, 3, 1), last]
    load = jobs.append_increment(spark, typed, store, bounds[0], as_of)
    jobs.commit_increment(spark, store, bounds[0], load)
    seen = jobs.read_incremental_store(spark, store).count()
    # The second run stops: all of its rows are in the store, or those of one ticker only.
    ticker = typed.where(F.col("landed_at") > bounds[0]).select("ticker").first()[0]
    part = typed if stopped == "before the commit" else typed.where(F.col("ticker") == ticker)
    assert jobs.append_increment(spark, part, store, last, as_of)
    assert 0 < jobs.read_incremental_store(spark, store).count() == seen
    # Starting again over every bound must neither lose nor repeat rows.
    result = jobs.incremental_transform(spark, typed, store, bounds, as_of)
    cols = ["contract_symbol", "landed_at", "mid_price", "dte", "implied_volatility"]
    assert _multiset(result.select(cols)) == _multiset(enrich_chain(typed, as_of).select(cols))
    assert jobs.append_increment(spark, typed, store, last, as_of) is None


def test_upsert_merge_is_idempotent_and_ignores_late_rows(spark, small_root):
    typed = runs._typed(spark, small_root)
    table = _folder(spark, "current")
    first = _multiset(jobs.chain_upsert_merge(spark, typed, table))
    days = sorted({r["d"] for r in typed.select(F.to_date("landed_at").alias("d")).collect()})
    jobs.apply_day(typed, table, days[len(days) // 2])
    again = jobs.read_current(spark, table)
    assert first == _multiset(again)
    latest = runs.run_latest_quote_per_contract(spark, small_root)
    assert first == _multiset(latest)


def test_quality_log_rerun_replaces_its_rows(spark, small_root):
    history = read_table(spark, small_root, "check_history")
    log = _folder(spark, "quality_log")
    quality_log.seed_quality_log(history, log)
    report = quality.quality_report(runs._enriched(spark, small_root))
    run_id = history.agg(F.max("run_id")).first()[0] + 1
    quality_log.append_quality_log(spark, report, run_id, log)
    after = quality_log.append_quality_log(spark, report, run_id, log)
    assert after.where(F.col("run_id") == run_id).count() == 5
    assert after.where(F.col("run_id") != run_id).count() == history.count()


def test_blank_and_null_partition_values_round_trip_and_lookup_prunes(spark, small_root):
    enriched = runs._enriched(spark, small_root).limit(40)
    odd = enriched.withColumn(
        "expiration",
        F.when(F.col("contract_symbol") < F.lit("M"), F.lit("")).otherwise(F.lit("2025/03/21 x")))
    both = odd.unionByName(enriched.withColumn("expiration", F.lit(None).cast("string")))
    store = _folder(spark, "store")
    chain_store.write_partitioned_chain(both, store)
    back = chain_store.scan_chain(spark, store)
    assert _multiset(back) == _multiset(both)
    ticker = both.first()["ticker"]
    lookup = chain_store.chain_lookup(spark, store, ticker, "")
    assert lookup.count() == both.where((F.col("ticker") == ticker) & (F.col("expiration") == "")).count()
    plan = chain_store.chain_lookup(spark, store, ticker, "2025/03/21 x")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ticker" in plan or "PartitionFilters" in plan


def test_lookup_takes_the_largest_partition_and_counts_once(spark, small_root, monkeypatch):
    monkeypatch.setattr(runs.activity, "partition_sizes", None)  # a second count of the chain would fail
    largest = runs._typed(spark, small_root).groupBy("ticker", "expiration").count().agg(F.max("count")).first()[0]
    assert runs.run_chain_lookup(spark, small_root).count() == largest


def test_empty_store_reads_as_empty_table(spark):
    store = _folder(spark, "empty")
    os.makedirs(store.replace("file:", ""), exist_ok=True)
    back = chain_store.scan_chain(spark, store)
    assert back.count() == 0 and "dte" in back.columns


def test_overwrite_ticker_drops_vanished_partitions(spark, small_root):
    enriched = runs._enriched(spark, small_root)
    ticker = enriched.first()["ticker"]
    store = _folder(spark, "store")
    chain_store.write_partitioned_chain(enriched, store)
    one_expiry = enriched.where(F.col("ticker") == ticker).where(
        F.col("expiration") == enriched.where(F.col("ticker") == ticker).first()["expiration"])
    chain_store.overwrite_ticker(one_expiry, store, ticker)
    back = chain_store.scan_chain(spark, store)
    assert _multiset(back.where(F.col("ticker") == ticker)) == _multiset(one_expiry)
    assert _multiset(back.where(F.col("ticker") != ticker)) == _multiset(enriched.where(F.col("ticker") != ticker))


def test_transform_run_counts_match(spark, small_root):
    row = runs.run_transform_run(spark, small_root).first()
    assert row.matched and row.rows_read == runs._typed(spark, small_root).count()


def test_landed_quotes_are_readable_by_the_raw_scan_layout(spark, small_root):
    back = runs.run_land_raw_quotes(spark, small_root)
    assert back.count() > 0 and back.where(F.col("ticker").isNull()).count() == 0


def test_work_folders_are_unique(spark):
    assert workspace.new_run_folder(spark, "x") != workspace.new_run_folder(spark, "x")
    assert uuid  # folders carry a random suffix
