"""Idempotent per-batch output and its compaction."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch=<id>``.

    Overwriting the batch's own folder makes a replayed batch (after a
    crash between writing and committing the offset) harmless.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def read_changelog(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows written by a ``batch_writer`` with their ``batch`` number."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest_by_key(changes: DataFrame, keys: Sequence[str], order: Sequence[str] = ("batch",)) -> DataFrame:
    """For each key, the row from the latest batch (by ``order``)."""
    values = [c for c in changes.columns if c not in keys and c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_w")
    return changes.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in values])
