"""Distinct contracts from stored daily summaries, against exact counts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from chainmetrics.operators import quality
from chainmetrics.plans import runs
from chainmetrics.plans.workspace import new_run_folder
from chainmetrics.sources.daily_contracts import contracts_in_ranges, contracts_of_last_days, read_summaries, summarise_days


def test_any_range_is_close_to_the_exact_count(spark, small_root):
    raw = runs._raw(spark, small_root)
    seen = {}
    for r in raw.select("ticker", F.to_date("landed_at").alias("day"), "contract_symbol").collect():
        seen.setdefault((r.ticker, r.day), set()).add(r.contract_symbol)
    exact = lambda ticker, first, last: len(set().union(*(c for (t, d), c in seen.items() if t == ticker and first <= d <= last)))
    path, days = new_run_folder(spark, "daily"), sorted({d for _, d in seen})
    # Stored in two steps; running the second one again adds nothing.
    summarise_days(raw.where(F.to_date("landed_at") <= days[len(days) // 2]), path)
    for _ in range(2):
        summarise_days(raw, path)
    summaries = read_summaries(spark, path)
    assert summaries.count() == len(seen)
    pick = random.Random(1)
    tickers = sorted({t for t, _ in seen if t})
    asked = [(pick.choice(tickers), *sorted(pick.sample(days, 2))) for _ in range(60)] + [(tickers[0], dt.date(1999, 1, 1), dt.date(1999, 2, 1))]
    ranges = spark.createDataFrame(asked, "ticker string, first_day date, last_day date")
    answers = [(r.contracts, exact(r.ticker, r.first_day, r.last_day)) for r in contracts_in_ranges(summaries, ranges).collect()]
    answers += [(r[f"contracts_{n}d"], exact(r.ticker, r.day - dt.timedelta(n - 1), r.day))
                for r in contracts_of_last_days(summaries).collect() if r.ticker for n in (7, 30, 90)]
    assert len(answers) > 1000 and (0, 0) in answers
    errors = [abs(got - want) / max(want, 1) for got, want in answers]
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_levels_of_an_empty_chain_and_their_sums(spark, odd_root):
    enriched = runs._enriched(spark, odd_root)
    total, = quality.quality_report_all_levels(enriched.limit(0)).collect()
    assert tuple(total) == ("all", None, None, None, 0, 0, 0, 0, 0, 0.0, False)
    sums = quality.quality_report_all_levels(enriched).groupBy("level").agg(F.sum("rows"), F.sum("iv_null"), F.sum("volume_oi_outlier")).collect()
    assert len(sums) == 8 and len({tuple(r)[1:] for r in sums}) == 1
