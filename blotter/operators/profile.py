"""Frequency profiles of incident tables.

Every profile is a grouped count: Spark runs a partial (map-side)
aggregation before the shuffle, so a hot key such as the busiest address
is combined inside each task and never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import WEEKDAYS, bucket_label, hour2, hour_bucket, weekday_name
from blotter.functions.text import normalize, streets


def frequency(df: DataFrame, key: str) -> DataFrame:
    """Rows per value of ``key``, largest first, then key ascending (null first)."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_first(key)))


def weekday_frequency(df: DataFrame, key: str = "day_of_week") -> DataFrame:
    """Rows per stored weekday name, Monday to Sunday, zero for an absent day.

    Values other than the seven names are not counted.  The counts are
    taken first (at most seven groups survive the filter), then joined to a
    seven-row calendar, so the join is between two tiny tables.
    """
    spark = df.sparkSession
    days = spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(WEEKDAYS)], "day_pos int, day_of_week string")
    counts = (df.filter(F.col(key).isin(WEEKDAYS))
              .groupBy(F.col(key).alias("day_of_week")).agg(F.count(F.lit(1)).alias("n")))
    return (F.broadcast(days).join(counts, "day_of_week", "left")
            .select("day_pos", "day_of_week", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
            .orderBy("day_pos"))


def location_counts(df: DataFrame, address: str = "address", x: str = "x", y: str = "y") -> DataFrame:
    """Rows per exact location (address with coordinates); nulls group together."""
    return df.groupBy(address, x, y).agg(F.count(F.lit(1)).alias("n"))


def top_locations(df: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` busiest locations, busiest first, with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a TakeOrderedAndProject: each task
    keeps its own top ``k`` and only those rows are merged, so the final
    ranking runs on at most ``k`` rows.
    """
    order = [F.desc("n"), F.asc_nulls_first("address"), F.asc_nulls_first("x"),
             F.asc_nulls_first("y")]
    top = location_counts(df).orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "address", "x", "y", "n").orderBy("rank"))


def hour_histogram(df: DataFrame, ts: str = "occurred_at", widths: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Rows per hour-of-day bucket for each bucket width.

    Counts by hour once (24 groups after partial aggregation), then rolls
    the 24 counts up into each width, so the data is scanned once.
    """
    by_hour = (df.filter(F.col(ts).isNotNull())
               .groupBy(F.hour(ts).alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    w = F.explode(F.array(*[F.lit(int(v)) for v in widths])).alias("width")
    rolled = (by_hour.select("hour", "n", w)
              .groupBy("width", hour_bucket("hour", F.col("width")).alias("bucket"))
              .agg(F.sum("n").alias("n")))
    return (rolled.select("width", "bucket", bucket_label("bucket", F.col("width")).alias("label"),
                          F.col("n").cast("long").alias("n"))
            .orderBy("width", "bucket"))


def street_frequency(df: DataFrame, address: str = "address") -> DataFrame:
    """Credits per street: an intersection credits its first two streets,
    a block address credits itself."""
    credited = df.filter(F.col(address).isNotNull()).select(F.explode(streets(address)).alias("street"))
    return (credited.groupBy("street").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("street")))


def one_scan_profile(df: DataFrame) -> DataFrame:
    """Category, weekday, district, resolution and hour counts in one scan.

    Each row is fanned out into five (dimension, value) pairs by a
    generator and counted by a single aggregation; the partial aggregate
    sits in the same stage as the scan, so only the distinct pairs of each
    task are shuffled.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("dimension"), normalize(c).alias("value"))
          for c in ("category", "day_of_week", "district", "resolution")],
        F.struct(F.lit("hour").alias("dimension"), hour2("occurred_at").alias("value")),
    )
    return (df.select(F.inline(pairs))
            .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("dimension", F.desc("n"), F.asc_nulls_first("value")))


def crosstab_share(df: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Rows per (row_key, col_key) pair, with the pair's share of its
    ``col_key`` total.

    The totals come from a window over the already aggregated pairs, whose
    size is the number of distinct pairs, not the number of input rows.
    """
    counts = df.groupBy(row_key, col_key).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(col_key))
    return counts.withColumn("share", F.col("n") / total)


def daily_counts(df: DataFrame, ts: str = "occurred_at") -> DataFrame:
    """Rows per calendar day from the first to the last day, zero-count days included.

    The day spine has one row per calendar day between the extremes (a
    bounded, data-derived range); it is generated by Spark from the
    min/max and joined to the per-day counts.
    """
    counted = (df.filter(F.col(ts).isNotNull())
               .groupBy(F.to_date(ts).alias("day")).agg(F.count(F.lit(1)).alias("n")))
    bounds = counted.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return (spine.join(counted, "day", "left")
            .select("day", weekday_name("day").alias("weekday"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"))
            .orderBy("day"))
