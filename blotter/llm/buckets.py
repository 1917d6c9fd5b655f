"""Work units for comparing the members of candidate buckets.

A bucket is a set of rows that share a key.  Small buckets are one unit.  A
larger one is cut into chunks, and each pair of chunks is a unit, so every two
members still meet while no task holds more than two chunks at once."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Members of a chunk.  Two chunks fit in one Arrow batch of default size.
CHUNK = 4096


def bucket_sizes(entries: DataFrame) -> DataFrame:
    """``(bucket, members)`` of the buckets with two members or more."""
    return entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")


def compare_units(entries: DataFrame, sizes: DataFrame, member: str, chunk: int = CHUNK) -> DataFrame:
    """``entries`` with the units that compare them.

    ``member`` names the column that tells a bucket's members apart; its hash
    picks the chunk.  Members of buckets missing in ``sizes`` are left out.
    Added columns: ``unit``, ``part`` (the member's chunk) and ``inner``, true
    in the one unit that answers for the pairs within that chunk."""
    chunks = F.ceil(F.col("members") / chunk).cast("int")
    own = F.pmod(F.xxhash64(F.lit("chunk"), F.col(member)), chunks).cast("int")
    others = F.filter(F.sequence(F.lit(0), chunks - 1), lambda c: (chunks == 1) | (c != own))
    units = F.transform(others, lambda c: F.struct(
        F.xxhash64("bucket", F.least(c, own), F.greatest(c, own)).alias("unit"), own.alias("part"),
        ((chunks == 1) | (c == F.when(own == 0, 1).otherwise(0))).alias("inner")))
    return entries.join(sizes, "bucket").select(*entries.columns, F.inline(units))


def by_unit(units: DataFrame) -> DataFrame:
    """Deal the units out to tasks, each unit's rows together."""
    return units.repartition("unit").sortWithinPartitions("unit")


def whole_runs(frames: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """The sorted ``frames``, cut anew so that equal keys stay together."""
    rest = None
    for frame in frames:
        if rest is not None and len(rest):
            frame = pd.concat([rest, frame], ignore_index=True)
        if not len(frame):
            continue
        keys = frame[key].to_numpy()
        before_last = (keys != keys[-1]).nonzero()[0]
        cut = before_last[-1] + 1 if len(before_last) else 0
        if cut:
            yield frame.iloc[:cut]
        rest = frame.iloc[cut:]
    if rest is not None and len(rest):
        yield rest
