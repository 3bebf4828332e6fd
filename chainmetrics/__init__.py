"""Option-chain analytics on Spark.

Loads landed option-chain quotes, types and enriches them with per-contract metrics
(days to expiration, moneyness, mid price, relative spread, Black-Scholes implied
volatility, volume/open-interest ratio, put flag), stores the enriched chain as Parquet
partitioned by ticker and expiration, and checks it against data-quality rules.
"""

from chainmetrics.operators.enrich import enrich_chain, historical_enrich
from chainmetrics.operators.quality import quality_gate, quality_report
from chainmetrics.settings import DEFAULT_SETTINGS, ChainSettings
from chainmetrics.sources.raw_chain import cast_types, scan_raw_chain

__all__ = [
    "DEFAULT_SETTINGS",
    "ChainSettings",
    "cast_types",
    "enrich_chain",
    "historical_enrich",
    "quality_gate",
    "quality_report",
    "scan_raw_chain",
]
