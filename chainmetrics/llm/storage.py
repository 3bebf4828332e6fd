"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chainmetrics.plans.workspace import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared folder and return the table read back.

    This cuts the lineage without relying on any one executor, and gives later joins exact
    sizes to choose their strategy by.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
