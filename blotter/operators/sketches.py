"""Bounded-memory summaries: heavy hitters by mergeable Misra-Gries counters.

Each partition keeps at most ``k`` counters.  Arrow batches are counted
exactly (a batch is bounded), added to the running counters and, when more
than ``k`` remain, every counter is lowered by the (k+1)-th largest count and
the non-positive ones are dropped.  Partition summaries are then added up
by a grouped sum, which is a distributed shuffle of at most ``k`` rows per
partition.  Every estimate is at most the true count and at least the true
count minus n / (k + 1), n being all rows, so a hot key holding a third of
the rows costs nothing extra: it is one counter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMMARY_SCHEMA = "item string, cnt long"


def _prune(counts: pd.Series, k: int) -> pd.Series:
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    lowered = counts - cut
    return lowered[lowered > 0]


def _summaries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        for b in batches:
            batch = b["item"].dropna().value_counts()
            counters = _prune(counters.add(batch, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({"item": counters.index.astype(object), "cnt": counters.values.astype("int64")})
    return summarise


def heavy_hitters(df: DataFrame, item: str, share: float, error: float) -> DataFrame:
    """Items of ``df[item]`` (nulls ignored, but counted in n) whose count may
    reach ``share`` of all rows, with estimated counts.

    With ``k = ceil(1 / error)`` counters the estimate is within
    ``error * n`` below the true count.  Items are reported when the
    estimate reaches ``(share - error) * n``: every item with at least
    ``share * n`` rows is reported and none with fewer than
    ``(share - error) * n``.
    """
    k = int(-(-1 // error))
    summaries = df.select(F.col(item).cast("string").alias("item")) \
        .mapInPandas(_summaries(k), _SUMMARY_SCHEMA)
    found = summaries.groupBy("item").agg(F.sum("cnt").alias("est")).withColumn("_one", F.lit(1))
    # n is a plain row count, which a Parquet scan answers from file metadata;
    # it is a single row, so it is broadcast and joined on a constant key.
    total = df.agg(F.count(F.lit(1)).alias("n")).withColumn("_one", F.lit(1))
    joined = found.join(F.broadcast(total), "_one")
    return joined.filter(F.col("est") >= F.lit(share - error) * F.col("n")) \
        .select(F.col("item").alias(item), F.col("est").cast("long").alias("est"))
