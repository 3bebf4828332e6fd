"""Landed raw chain: reading chain files, typing numeric text, removing exact repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmetrics.functions.numbers import parse_decimal
from chainmetrics.schema import CSV_FILE_SCHEMA, NUMERIC_COLUMNS

# Landed chain files are named `<TICKER>_options_raw.csv`; anything else is not chain data.
CHAIN_FILE_SUFFIX = "_options_raw.csv"
_CHAIN_PART = r"_options_raw\.csv(/[^/]*)?$"
# Quotes inside text are doubled, and padding is kept.
CSV_FORMAT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Rows that one task compares at most when repeats are removed.
TASK_ROWS = 500_000


def is_chain_file(source_file) -> F.Column:
    """True when the last path segment of the landed file ends with the chain suffix."""
    path = F.col(source_file) if isinstance(source_file, str) else source_file
    return path.endswith(CHAIN_FILE_SUFFIX)


def cast_types(raw: DataFrame) -> DataFrame:
    """Type the eight numeric text fields as doubles; junk, NaN and infinities become NULL.

    Every other column passes unchanged and no row is dropped.
    """
    return raw.withColumns({c: parse_decimal(c) for c in NUMERIC_COLUMNS if c in raw.columns})


def scan_raw_chain(raw: DataFrame) -> DataFrame:
    """The typed chain: rows of chain files only, numeric fields typed, repeats kept.

    The file filter is a plain column predicate, so it reaches the Parquet scan as a
    pushed filter and the scan reads only the columns that later steps use.
    """
    return cast_types(raw.where(is_chain_file("source_file")))


def read_landed_csv(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read landed chain CSV files below ``landing_path`` as the raw chain table.

    A chain file is named ``*_options_raw.csv``. It can also be a folder of that name with the parts that
    Spark wrote. All fields are text, and empty text is NULL. The header must match the declared
    columns, so a reordered file fails instead of silently swapping values. The file's path and
    modification time become ``source_file`` and ``landed_at``.
    """
    path = F.col("_metadata.file_path")
    files = (
        spark.read.schema(CSV_FILE_SCHEMA)
        .options(**CSV_FORMAT, enforceSchema=False, recursiveFileLookup=True)
        .csv(landing_path)
        .where(path.rlike(_CHAIN_PART))
    )
    return files.select(
        *(F.nullif(F.col(c), F.lit("")).alias(c) for c in CSV_FILE_SCHEMA.fieldNames()),
        F.regexp_replace(path, _CHAIN_PART, CHAIN_FILE_SUFFIX).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def write_landed_csv(rows: DataFrame, landing_path: str, by: tuple[str, ...] = ()) -> None:
    """Write rows in the raw chain layout as chain files, one folder of parts per ticker, within folders per value of ``by``.

    The rebalance hint lets adaptive execution split a ticker that holds much of the data into
    several parts instead of one task.
    """
    named = rows.select(*by, *CSV_FILE_SCHEMA.fieldNames(), F.concat("ticker", F.lit(CHAIN_FILE_SUFFIX)).alias("file"))
    files = named.hint("rebalance", *by, "file").write.mode("overwrite").options(**CSV_FORMAT)
    files.partitionBy(*by, "file").csv(landing_path)


def dedupe_snapshots(raw: DataFrame, task_rows: int = TASK_ROWS, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct raw row over all columns (NULLs compare equal).

    Distinct rows hash on the whole row, so a hot ticker does not concentrate the work. If the shuffle partitions of
    the session would hold more than ``task_rows`` rows each, there are more of them, so that no task outgrows its memory.
    Name the columns that the next step groups by in ``by``: rows are then dealt by them, and are not shuffled again.
    """
    tasks, usual = -(-raw.count() // task_rows), int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if by or tasks > usual:
        raw = raw.repartition(max(tasks, usual), *(by or raw.columns))
    return raw.dropDuplicates()
