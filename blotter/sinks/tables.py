"""Typed table output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.session import scratch_path


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write ``df`` as Parquet in place of what ``path`` holds.

    Spark removes the old files first, so a reader finds no table until the
    write is done; a write that was stopped has to be run again."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """``df``, computed once and read from a Parquet table below the shared folder.

    For rows that many passes read: each pass takes only its columns from the table."""
    path = scratch_path(df.sparkSession, purpose)
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
