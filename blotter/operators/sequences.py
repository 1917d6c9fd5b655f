"""Frequent ordered pairs and triples of items with a limit on the time between.

A sequence can hold any number of events, so it is cut into days.  Each day also
gets the events shortly before and after it, and looks, for each of its own
events, which items came within reach before and which after.  An event with
item b between an a and a c proves the triple (a, b, c).  The items that follow
are stored as bits, so a day sends one row for each two items and not one for
each triple."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.patterns import min_count
from blotter.session import shared_dir

DAY = 24 * 3600 * 1_000_000
# Marks of events by items that are held at once.
MARKS = 1 << 24
FOUND = "sequence long, first int, second int, word int, bits long"


def _day(t: Column) -> Column:
    """Days since 1970 of a time in microseconds."""
    return ((t - F.pmod(t, F.lit(DAY))) / DAY).cast("int")


def _packed(marks: np.ndarray) -> np.ndarray:
    """Rows of truth values as rows of 64-bit words, lowest bit first."""
    wide = np.zeros((len(marks), -(-marks.shape[1] // 64) * 64), bool)
    wide[:, :marks.shape[1]] = marks
    return np.packbits(wide, axis=1, bitorder="little").view(np.int64)


def _proven(events: pd.DataFrame, items: int, gap: int) -> Iterator[pd.DataFrame]:
    """The items that follow each item, and each two, as bits.  ``first`` is -1 for
    pairs.  ``t`` counts from the start of the day, so that it lies between
    ``-gap`` and ``DAY + gap``."""
    unit = events.groupby(["sequence", "day"], sort=False).ngroup().to_numpy()
    item, t = events["item"].to_numpy(), events["t"].to_numpy()
    key = unit * (DAY + 4 * gap) + t
    times = [np.sort(key[item == i]) for i in range(items)]
    own = np.flatnonzero((t >= 0) & (t < DAY))
    own = own[np.lexsort((item[own], unit[own]))]
    for part in np.array_split(own, len(own) * items // MARKS + 1):
        at = key[part]
        before = np.column_stack([np.searchsorted(k, at) > np.searchsorted(k, at - gap) for k in times])
        after = _packed(np.column_stack([
            np.searchsorted(k, at + gap, "right") > np.searchsorted(k, at, "right") for k in times]))
        for first in range(-1, items):
            rows = np.flatnonzero(before[:, first]) if first >= 0 else np.arange(len(part))
            if not len(rows):
                continue
            group = unit[part[rows]] * items + item[part[rows]]
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            bits = np.bitwise_or.reduceat(after[rows], starts, axis=0)
            event, word = np.nonzero(bits)
            where = part[rows[starts[event]]]
            yield pd.DataFrame({"sequence": events["sequence"].to_numpy()[where], "first": first, "second": item[where],
                                "word": word, "bits": bits[event, word]})


def frequent_sequences(events: DataFrame, min_support: float, gap: int) -> DataFrame:
    """``(items, freq, confidence, interest)`` of the ordered pairs and triples that
    at least ``ceil(min_support * n)`` of the ``n`` sequences contain.

    ``events(source, t, item)`` has no null ``t`` (microseconds since 1970) or
    ``item``.  The events of one source, null included, in one week from Monday to
    Sunday are a sequence.  It contains a pattern if it has its items in order, each
    later than the one before by at most ``gap``, which is less than a day.
    ``confidence`` is the share of the sequences with the pattern's beginning that
    contain all of it, and ``interest`` is that less the last item's share of all."""
    spark = events.sparkSession
    shared_dir(spark)
    # 1970 began on a Thursday.
    week = F.floor((F.col("day") + 3) / 7)
    dated = (events.select("source", "item", "t", _day(F.col("t")).alias("day"))
             .select(F.xxhash64(F.col("source").isNull(), "source", week).alias("sequence"), "item", "t", "day", week.alias("week"))
             .distinct().checkpoint(eager=True))
    n = dated.select("sequence").distinct().count()
    # Each sequence adds its items once, so at most its mean number of items / min_support are frequent.
    single = sorted((r.item, r.freq) for r in dated.select("sequence", "item").distinct().groupBy("item").agg(
        F.count("*").alias("freq")).where(F.col("freq") >= min_count(n, min_support)).collect())
    patterns = "items array<string>, freq long"
    if not single:
        return spark.createDataFrame([], f"{patterns}, confidence double, interest double")
    codes = spark.createDataFrame([(item, i) for i, (item, _) in enumerate(single)], "item string, code int")
    # An event near midnight also goes to the next or last day, if that is in the same week.
    days = F.array_distinct(F.array(*[_day(F.col("t") + shift) for shift in (-gap, 0, gap)]))
    near = (dated.join(F.broadcast(codes), "item")  # as many rows as there are frequent items
            .select("sequence", "week", "t", F.col("code").alias("item"), F.explode(days).alias("day"))
            .where(week == F.col("week"))
            .select("sequence", "day", "item", (F.col("t") - F.col("day").cast("long") * DAY).alias("t")))

    def proven(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            if not len(frame):
                continue
            last = ((frame["sequence"] == frame["sequence"].iloc[-1]) & (frame["day"] == frame["day"].iloc[-1])).to_numpy()
            if not last.all():
                yield from _proven(frame[~last], len(single), gap)
            rest = frame[last]
        if rest is not None and len(rest):
            yield from _proven(rest, len(single), gap)

    found = (near.repartition("sequence", "day").sortWithinPartitions("sequence", "day").mapInPandas(proven, FOUND)
             .groupBy("sequence", "first", "second", "word").agg(F.bit_or("bits").alias("bits")))
    counted = (found.select("first", "second", "word", "bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
               .where("shiftrightunsigned(bits, bit) & 1 = 1")
               .groupBy("first", "second", (F.col("word") * 64 + F.col("bit")).alias("third")).agg(F.count("*").alias("freq"))
               .where(F.col("freq") >= min_count(n, min_support)))
    names = F.array(*[F.lit(item) for item, _ in single])
    items = F.transform(F.filter(F.array("first", "second", "third"), lambda c: c >= 0), lambda c: F.get(names, c))
    longer = counted.select(items.alias("items"), "freq").checkpoint(eager=True)
    alone = spark.createDataFrame([([item], freq) for item, freq in single], patterns)
    begun = longer.union(alone).select(F.col("items").alias("begin"), F.col("freq").alias("begun"))
    ends = alone.select(F.col("items")[0].alias("end"), F.col("freq").alias("ended"))
    return (longer.withColumns({"begin": F.slice("items", 1, F.size("items") - 1), "end": F.element_at("items", -1)})
            .join(begun, "begin").join(ends, "end")
            .select("items", "freq", (F.col("freq") / F.col("begun")).alias("confidence"),
                    (F.col("freq") / F.col("begun") - F.col("ended") / n).alias("interest")))
