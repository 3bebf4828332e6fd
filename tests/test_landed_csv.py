"""Landed CSV files: what is read back, and the way from vendor quotes to the stored chain.

The odd field texts are made up for these tests.
"""

import pytest
from pyspark.sql import functions as F

from chainmetrics.plans import jobs, runs
from chainmetrics.schema import RAW_TEXT_COLUMNS
from chainmetrics.sources import raw_chain


def _row(**fields):
    return tuple(fields.get(c) for c in RAW_TEXT_COLUMNS)


def test_text_survives_and_other_files_are_ignored(spark, tmp_path):
    rows = [_row(contract_symbol="a", ticker="A", option_type=' say "put", or , '), _row(contract_symbol="b", ticker="A", bid="1,234.5", ask="")]
    raw_chain.write_landed_csv(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_TEXT_COLUMNS)), str(tmp_path))
    (tmp_path / "notes.csv").write_text("anything\nelse\n")
    (tmp_path / "B_options_raw.csv").write_text(",".join(RAW_TEXT_COLUMNS) + "\nc,B" + "," * 11 + "\n")
    got = {tuple(r)[:13] for r in raw_chain.read_landed_csv(spark, str(tmp_path)).collect()}
    assert got == {rows[0], _row(contract_symbol="b", ticker="A", bid="1,234.5"), _row(contract_symbol="c", ticker="B")}


def test_reordered_columns_fail(spark, tmp_path):
    (tmp_path / "A_options_raw.csv").write_text(",".join(reversed(RAW_TEXT_COLUMNS)) + "\n" + "," * 12 + "\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        raw_chain.read_landed_csv(spark, str(tmp_path)).collect()


def test_landed_rows_are_read_twice(spark, small_root, tmp_path):
    """Once to count them and once to store them; the filter counts how often it sees a row."""
    typed, seen = runs._typed(spark, small_root), spark.sparkContext.accumulator(0)

    def passes(ticker):
        seen.add(1)
        return True

    audit = jobs.transform_run(spark, typed.where(F.udf(passes, "boolean")("ticker")), str(tmp_path / "chain"), "2025-01-02").first()
    assert audit["matched"] and seen.value == 2 * audit["rows_read"] == 2 * typed.count()
