"""The stored enriched chain: Parquet partitioned by ticker, then expiration.

Hive-style directories cannot tell an empty text from NULL (both become the default
partition), so each partition column travels with a small flag column that marks empty
text; reads restore the exact value. Any other text, padded or unusual, is escaped into
the directory name by Spark and read back unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from chainmetrics.plans.workspace import new_run_folder
from chainmetrics.schema import ENRICHED_CHAIN_SCHEMA, PARTITION_COLUMNS


# Rows of a partition that one file holds at most.
FILE_ROWS = 1_000_000


def _blank_flag(c: str) -> str:
    return f"_{c}_blank"


STORED_SCHEMA = StructType(
    ENRICHED_CHAIN_SCHEMA.fields
    + [StructField(_blank_flag(c), BooleanType()) for c in PARTITION_COLUMNS]
)


def with_blank_flags(df: DataFrame) -> DataFrame:
    """Add the flags that mark empty-text partition values."""
    return df.withColumns({
        _blank_flag(c): F.coalesce(F.col(c) == F.lit(""), F.lit(False)) for c in PARTITION_COLUMNS
    })


def file_slices(rows: Column, file_rows: int = FILE_ROWS) -> Column:
    """Into how many files a partition of so many rows is dealt: one up to the limit, beyond it so many that none passes it."""
    return F.when(rows <= file_rows, F.lit(1)).otherwise(F.ceil(2 * rows / file_rows)).cast("int")


def count_partitions(rows: DataFrame, partitions: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Rows of each partition as ``partitions, rows``. This reads the partition columns only, and the counts are stored, so ``rows`` is read once."""
    counts = rows.groupBy(*partitions).agg(F.count("*").alias("rows"))
    folder = new_run_folder(rows.sparkSession, "partition-rows")
    counts.write.parquet(folder)
    return rows.sparkSession.read.schema(counts.schema).parquet(folder)


def dealt_to_files(rows: DataFrame, partitions: Sequence[str] = PARTITION_COLUMNS, file_rows: int = FILE_ROWS,
                   counts: DataFrame | None = None) -> DataFrame:
    """``rows`` shuffled so that each partition is written as one file, but a large one by several tasks.

    Partitions are counted first, unless ``counts`` has the result of :func:`count_partitions`, for these rows or for more of which
    they are a part: a partition may then get more files than it needs, never larger ones. The number of tasks is that of shuffle
    partitions, as most of the work of small partitions is to create their files, whatever their size.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = count_partitions(rows, partitions) if counts is None else counts
    large = counts.select(*partitions, file_slices(F.col("rows"), file_rows).alias("slices")).where("slices > 1")
    if large.isEmpty():
        return rows.repartition(tasks, *partitions)
    same = F.expr(" AND ".join(f"r.`{c}` <=> l.`{c}`" for c in partitions))
    dealt = rows.alias("r").join(large.alias("l"), same, "left").select(
        "r.*", F.pmod(F.xxhash64(*(f"r.`{c}`" for c in rows.columns)), F.coalesce("l.slices", F.lit(1))).alias("slice")
    )
    return dealt.repartition(tasks, *partitions, "slice").drop("slice")


def write_partitioned_chain(enriched: DataFrame, path: str, mode: str = "overwrite", file_rows: int = FILE_ROWS,
                            counts: DataFrame | None = None) -> None:
    """Replace (or append to) the store, one directory per (ticker, expiration) value with one file, or several if it is large."""
    rows = with_blank_flags(dealt_to_files(enriched, file_rows=file_rows, counts=counts))
    rows.write.mode(mode).partitionBy(*PARTITION_COLUMNS).parquet(path)


def partition_value(name: str) -> Column:
    """The exact value of a partition column, from its folder and its flag."""
    return F.when(F.col(_blank_flag(name)), F.lit("")).otherwise(F.col(name)).alias(name)


def _restore(df: DataFrame, extra: list[str]) -> DataFrame:
    names = ENRICHED_CHAIN_SCHEMA.fieldNames() + extra
    return df.select(*(partition_value(n) if n in PARTITION_COLUMNS else F.col(n) for n in names))


def read_stored(spark: SparkSession, path: str, extra: StructType | None = None) -> DataFrame:
    """The store as it is on disk, with the flags; :func:`partition_value` gives exact partition values."""
    schema = StructType(STORED_SCHEMA.fields + (extra.fields if extra else []))
    return spark.read.schema(schema).parquet(path)


def scan_chain(spark: SparkSession, path: str, extra: StructType | None = None) -> DataFrame:
    """Read the store with the declared enriched schema (expiration stays text).

    Partition values come from directory names; a folder with no rows gives an empty
    table with the same schema.
    """
    return _restore(read_stored(spark, path, extra), [f.name for f in extra.fields] if extra else [])


def chain_lookup(spark: SparkSession, path: str, ticker: str, expiration: str) -> DataFrame:
    """Rows of one (ticker, expiration) pair, read from that pair's directory only.

    The filters are on the raw partition columns, so Spark prunes every other directory
    before listing files (visible as ``PartitionFilters`` in the plan).
    """
    raw = read_stored(spark, path)

    def match(c: str, value: str):
        if value == "":
            return F.col(c).isNull() & F.col(_blank_flag(c))
        return F.col(c) == F.lit(value)

    return _restore(raw.where(match("ticker", ticker) & match("expiration", expiration)), [])


# Characters Spark escapes as %XX in Hive-style partition directory names.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def partition_dir_name(value: str | None) -> str:
    """Directory text Spark writes for a partition value (the default name for NULL or empty)."""
    if value is None or value == "":
        return "__HIVE_DEFAULT_PARTITION__"
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED or ord(ch) < 0x20 else ch for ch in value)


def overwrite_ticker(enriched_ticker: DataFrame, path: str, ticker: str) -> None:
    """Replace every partition of one ticker in the store and touch no other ticker.

    The ticker's whole subtree is overwritten, so its expirations that no longer have
    rows disappear as well.
    """
    rows = with_blank_flags(enriched_ticker.where(F.col("ticker") == F.lit(ticker))).drop("ticker")
    target = f"{path.rstrip('/')}/ticker={partition_dir_name(ticker)}"
    dealt_to_files(rows, ["expiration"]).write.mode("overwrite").partitionBy("expiration").parquet(target)
