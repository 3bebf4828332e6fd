"""Column layouts of the raw, typed and enriched option chain."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Text columns of a landed chain file, in file order.
RAW_TEXT_COLUMNS = (
    "contract_symbol",
    "ticker",
    "expiration",
    "option_type",
    "strike",
    "spot_price",
    "bid",
    "ask",
    "last_price",
    "volume",
    "open_interest",
    "yf_implied_volatility",
    "fetch_timestamp",
)

# Numeric fields that arrive as text and are typed as doubles.
NUMERIC_COLUMNS = (
    "strike",
    "spot_price",
    "bid",
    "ask",
    "last_price",
    "volume",
    "open_interest",
    "yf_implied_volatility",
)

# Landing metadata carried next to each raw row.
LANDING_COLUMNS = ("source_file", "landed_at")

# Metrics appended by the enrichment, in output order.
METRIC_COLUMNS = (
    "dte",
    "moneyness",
    "mid_price",
    "bid_ask_spread_pct",
    "implied_volatility",
    "volume_oi_ratio",
    "is_put",
)

PARTITION_COLUMNS = ("ticker", "expiration")


def _field(name: str) -> StructField:
    if name in NUMERIC_COLUMNS:
        return StructField(name, DoubleType())
    if name == "landed_at":
        return StructField(name, TimestampType())
    return StructField(name, StringType())


RAW_CHAIN_SCHEMA = StructType(
    [StructField(c, StringType()) for c in RAW_TEXT_COLUMNS + ("source_file",)]
    + [StructField("landed_at", TimestampType())]
)

TYPED_CHAIN_SCHEMA = StructType([_field(c) for c in RAW_TEXT_COLUMNS + LANDING_COLUMNS])

ENRICHED_CHAIN_SCHEMA = StructType(
    TYPED_CHAIN_SCHEMA.fields
    + [
        StructField("dte", IntegerType()),
        StructField("moneyness", DoubleType()),
        StructField("mid_price", DoubleType()),
        StructField("bid_ask_spread_pct", DoubleType()),
        StructField("implied_volatility", DoubleType()),
        StructField("volume_oi_ratio", DoubleType()),
        StructField("is_put", IntegerType()),
    ]
)

# Landed CSV files carry only the text columns; the file name is added on read.
CSV_FILE_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_TEXT_COLUMNS])
