"""Reproducible train/test splits.

Both splits draw a pseudo-random number per row from a seeded MD5 digest
of the row key (report number and receipt time), so the assignment is the
same whatever the partitioning or the order of the input.  Rows with equal
keys are interchangeable in the output.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.lookup import bounded_broadcast

TWO_32 = float(2 ** 32)


def split_key(report_id: str = "report_id", reported_at: str = "reported_at") -> Column:
    """Text key of a row: report number and receipt time to the microsecond."""
    return F.concat_ws(":", F.col(report_id).cast("string"),
                       F.date_format(reported_at, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def _digest(seed: int, key: Column) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), key))


def hash_word(seed: int, key: Column, word: int = 0) -> Column:
    """The ``word``-th 32-bit word of the seeded digest, as a bigint."""
    return F.conv(F.substring(_digest(seed, key), 8 * word + 1, 8), 16, 10).cast("bigint")


def uniform(seed: int, key: Column) -> Column:
    """A pseudo-random number in [0, 1) from the first 32 bits of the digest."""
    return hash_word(seed, key, 0) / F.lit(TWO_32)


def hash_split(df: DataFrame, ratio: float = 0.6, seed: int = 11, key: Column | None = None,
               out: str = "split") -> DataFrame:
    """Each row is 'train' with probability ``ratio``, else 'test'."""
    k = split_key() if key is None else key
    return df.withColumn(out, F.when(uniform(seed, k) < ratio, "train").otherwise("test"))


def exact_split(df: DataFrame, ratio: float = 0.7, seed: int = 11, key: Column | None = None,
                out: str = "split") -> DataFrame:
    """Exactly ``floor(ratio * n)`` rows are 'train', drawn without replacement.

    Rows are ordered by a 64-bit seeded digest of the key, then the key;
    the first ``floor(ratio * n)`` are train.  The cut is found without a
    global sort and without gathering any group in one task:

    1. count rows per digest bucket (the top bits; about sqrt(n) buckets)
       and locate the bucket holding the cut from their running totals;
    2. inside that bucket only, count rows per distinct key and locate the
       key holding the cut, and how many of its rows must still be train;
    3. assign rows outside the cut key by comparison.  Rows of the cut key
       are identical in their key, so any of them may be chosen: each scan
       partition takes its share in scan order, from per-partition counts.
    """
    k = split_key() if key is None else key
    base = df.withColumns({"_h1": hash_word(seed, k, 0), "_h2": hash_word(seed, k, 1), "_k": k})
    n = base.count()
    target = math.floor(Fraction(str(ratio)) * n)
    if target <= 0 or target >= n:
        label = "train" if target >= n else "test"
        return base.withColumn(out, F.lit(label)).drop("_h1", "_h2", "_k")

    bits = max(1, min(31, round(math.log2(max(n, 2)) / 2)))
    base = base.withColumn("_b", F.shiftright("_h1", 32 - bits))
    buckets = base.groupBy("_b").agg(F.count(F.lit(1)).alias("c"))
    running = F.sum("c").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
    cut_bucket = (buckets.withColumn("cum", running).filter(F.col("cum") > target)
                  .orderBy("_b").select("_b", (F.col("cum") - F.col("c")).alias("before")).first())
    b, before_b = cut_bucket["_b"], cut_bucket["before"]

    keys = (base.filter(F.col("_b") == b).groupBy("_h1", "_h2", "_k")
            .agg(F.count(F.lit(1)).alias("c")))
    order = Window.orderBy("_h1", "_h2", "_k").rowsBetween(Window.unboundedPreceding, 0)
    need = target - before_b
    cut = (keys.withColumn("cum", F.sum("c").over(order)).filter(F.col("cum") > need)
           .orderBy("_h1", "_h2", "_k").first())
    take = need - (cut["cum"] - cut["c"])
    cut_key = F.struct(F.lit(cut["_h1"]).cast("bigint").alias("_h1"),
                       F.lit(cut["_h2"]).cast("bigint").alias("_h2"),
                       F.lit(cut["_k"]).cast("string").alias("_k"))
    row_key = F.struct("_h1", "_h2", "_k")

    outside = base.filter(row_key != cut_key).withColumn(
        out, F.when((F.col("_b") < b) | ((F.col("_b") == b) & (row_key < cut_key)), "train")
        .otherwise("test"))
    inside = base.filter(row_key == cut_key).withColumns(
        {"_pid": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()})
    if take > 0:
        per_part = (inside.groupBy("_pid").agg(F.count(F.lit(1)).alias("kp"))
                    .withColumn("_before", F.coalesce(F.sum("kp").over(
                        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                    .withColumn("_quota", F.greatest(F.lit(0), F.least("kp", F.lit(take) - F.col("_before"))))
                    .select("_pid", "_quota"))
        local = F.col("_seq") - F.shiftleft(F.col("_pid").cast("long"), 33)
        inside = (inside.join(bounded_broadcast(per_part), "_pid")
                  .withColumn(out, F.when(local < F.col("_quota"), "train").otherwise("test"))
                  .drop("_quota"))
    else:
        inside = inside.withColumn(out, F.lit("test"))
    inside = inside.drop("_pid", "_seq")
    return outside.unionByName(inside).drop("_h1", "_h2", "_k", "_b")
