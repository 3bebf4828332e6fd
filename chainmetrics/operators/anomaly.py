"""A learned quote-anomaly score: robust z-scores of quote features per ticker.

The model is a small table, one row per ticker and feature, holding the median and
interquartile range learned from past quotes with ``approx_percentile`` (a mergeable
summary, so fitting never sorts a ticker's rows in one task). Scoring joins the model
to new quotes and takes the largest absolute robust z-score over the features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_NAMES = ("spread", "iv_gap", "volume_vs_oi", "mid_vs_last")


def features() -> dict:
    """Feature expressions over the enriched chain (NULL when not computable)."""
    return {
        "spread": F.col("bid_ask_spread_pct"),
        "iv_gap": F.col("implied_volatility") - F.col("yf_implied_volatility"),
        "volume_vs_oi": F.log1p(F.col("volume")) - F.log1p(F.col("open_interest")),
        "mid_vs_last": F.try_divide(F.col("mid_price") - F.col("last_price"), F.col("mid_price")),
    }
# IQR of a normal distribution is 1.349 standard deviations.
_IQR_TO_SIGMA = 1.349


def _long_features(enriched: DataFrame) -> DataFrame:
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), expr.cast("double").alias("value"))
        for name, expr in features().items()
    ]))
    return enriched.select("ticker", stacked.alias("f")).select("ticker", "f.feature", "f.value").where(
        F.col("value").isNotNull() & ~F.isnan("value"))


def fit_quote_anomaly_model(enriched: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median and robust spread of every feature per ticker."""
    q = _long_features(enriched).groupBy("ticker", "feature").agg(
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"),
        F.count(F.lit(1)).alias("n"),
    )
    return q.select(
        "ticker", "feature", "n", F.col("q")[1].alias("median"),
        ((F.col("q")[2] - F.col("q")[0]) / _IQR_TO_SIGMA).alias("scale"),
    )


def score_quotes(enriched: DataFrame, model: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Each quote with its anomaly score (largest robust |z|) and whether it exceeds ``threshold``.

    The model has one row per ticker and feature, so the join input on that side stays
    as small as the ticker universe; adaptive execution broadcasts it when it is small.
    """
    wide = model.groupBy("ticker").agg(*[
        F.max_by(F.struct("median", "scale"), F.col("feature") == name).alias(name) for name in FEATURE_NAMES
    ])
    scored = enriched.join(wide.select("ticker", *[F.col(n).alias(f"_m_{n}") for n in FEATURE_NAMES]), "ticker", "left")
    z = [
        F.abs(F.try_divide(expr - F.col(f"_m_{name}.median"), F.col(f"_m_{name}.scale")))
        for name, expr in features().items()
    ]
    score = F.greatest(*[F.coalesce(v, F.lit(0.0)) for v in z])
    return scored.select(
        "contract_symbol", "ticker", "landed_at", score.alias("score"),
        (score > threshold).alias("anomalous"),
    )
