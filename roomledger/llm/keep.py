"""Intermediate tables written once to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roomledger.sources.sinks import new_run_dir, write_table


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame as Parquet in a fresh shared folder and return it as read back.

    The frame is computed once, its lineage ends at the files, and a lost
    executor costs no recomputation.
    """
    path = new_run_dir(df.sparkSession, purpose)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
