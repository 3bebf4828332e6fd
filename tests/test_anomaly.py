"""The quote-anomaly model on held-out quotes with corrupted copies."""

from pyspark.sql import functions as F

from chainmetrics.operators import anomaly, enrich
from chainmetrics.plans import runs


def test_held_out_corrupted_quotes_score_higher(spark, small_root):
    hist = enrich.historical_enrich(runs._typed(spark, small_root))
    cut = hist.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_micros(landed_at))")).first()[0]
    train = hist.where(F.unix_micros("landed_at") < cut)
    held = hist.where(F.unix_micros("landed_at") >= cut)
    model = anomaly.fit_quote_anomaly_model(train)
    # Deliberately corrupted copies of held-out quotes, made up for the test: prices off by 10x.
    corrupted = held.withColumn("contract_symbol", F.concat(F.lit("BAD"), "contract_symbol")).withColumns({
        "ask": F.col("ask") * 10, "mid_price": F.col("mid_price") * 10,
        "bid_ask_spread_pct": F.lit(1.9), "volume": F.col("volume") * 1000,
    })
    scored = anomaly.score_quotes(held.unionByName(corrupted), model)
    flagged = scored.groupBy(F.col("contract_symbol").startswith("BAD").alias("bad")).agg(
        F.avg(F.col("anomalous").cast("double")).alias("rate")).collect()
    rates = {r.bad: r.rate for r in flagged}
    assert rates[True] > 0.8
    assert rates[False] < 0.2
    assert scored.count() == 2 * held.count()
