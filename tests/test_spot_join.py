"""Quotes joined with spot marks as streams, with late marks, repeated rows and a restart; all rows are made up."""

import datetime as dt

from chainmetrics.plans.workspace import new_run_folder
from chainmetrics.streaming.spot_join import start_spot_stream

QUOTES = "quote_id string, symbol string, underlying string, pulled_at timestamp, batch_id long, bid_px double, ask_px double"
MARKS = "mark_id long, ticker string, marked_at timestamp, price double, received_at timestamp"


def at(minute):
    return dt.datetime(2025, 3, 3, 15) + dt.timedelta(minutes=minute)


def test_late_marks_count_if_they_come_within_ten_minutes(spark):
    base = new_run_folder(spark, "spot")
    names = iter("abcdefghijklmnop")
    quote = lambda ticker, minute: (next(names), "s", ticker, at(minute), 1, 1.0, 2.0)
    steps = [
        # The mark of minute 4 is not there yet when the stream stops.
        ([quote(" aaa", 5), quote(" aaa", 5), quote("AAA", 58), quote("BBB", 5), quote(None, 5)],
         [(1, "AAA", at(0), 10.0, at(0)), (2, "AAA", at(3), 11.0, at(3)), (3, "AAA", at(3), -1.0, at(3)), (9, "CCC", at(6), 1.0, at(6))]),
        ([quote("AAA", 65), quote("AAA", 70), quote("AAA", 130), quote("zzz", 900)],
         [(4, "AAA", at(4), 12.0, at(14)), (5, "AAA", at(4), 13.0, at(16)), (6, "AAA", at(64), 14.0, at(64)), (7, "AAA", at(64), 15.0, at(64)),
          (7, "AAA", at(64), 15.0, at(64)), (8, "ZZZ", at(900), 1.0, at(900))]),
    ]
    for quotes, marks in steps:
        spark.createDataFrame(quotes, QUOTES).write.mode("append").parquet(f"{base}/quotes")
        spark.createDataFrame(marks, MARKS).write.mode("append").parquet(f"{base}/marks")
        streams = [spark.readStream.schema(schema).parquet(f"{base}/{name}") for schema, name in ((QUOTES, "quotes"), (MARKS, "marks"))]
        start_spot_stream(*streams, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    rows = spark.read.parquet(f"{base}/table").where("ticker != 'ZZZ'").collect()
    got = sorted((r.ticker, r.pulled_at, r.mark_id or 0, r.spot_price or 0) for r in rows)
    assert got == [
        ("AAA", at(5), 4, 12.0), ("AAA", at(5), 4, 12.0), ("AAA", at(58), 5, 13.0), ("AAA", at(65), 7, 15.0),
        ("AAA", at(70), 7, 15.0), ("AAA", at(130), 0, 0), ("BBB", at(5), 0, 0),
    ]
