"""Days on which a district's level of daily incidents shifted lastingly."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import normalize
from blotter.operators.segments import best_cut, equal_runs
from blotter.session import shared_dir
from blotter.sources.drops import parse_drop_lines
from blotter.sources.tables import read_incidents, read_report_lines

# What each stretch must gain, in logarithms of the number of days.
PENALTY = 3


def level_stretches(incidents: DataFrame) -> DataFrame:
    """``(district, start_day, end_day, n, mean)``: each district's days, from the
    first to the last of all districts, cut where its level shifts.

    Every row of ``incidents(district, occurred_at)`` with a time counts, repeated
    ones too; a null district is one of its own.  A task holds one district's
    daily counts, so its size depends on the calendar and not on the rows."""
    shared_dir(incidents.sparkSession)
    daily = (incidents.where("occurred_at is not null")
             .groupBy(normalize("district").alias("district"), F.unix_date(F.to_date("occurred_at")).alias("day"))
             .agg(F.count("*").alias("n")).checkpoint(eager=True))
    first, last = daily.agg(F.min("day"), F.max("day")).first()

    def stretches(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        starts, n = equal_runs(series["day"].to_numpy(np.int64), series["n"].to_numpy(), first, last)
        days = np.diff(starts, append=last + 1)
        cuts = best_cut(days, n, PENALTY * math.log(last + 1 - first))
        return pd.DataFrame({"district": series["district"].iloc[0], "start": starts[cuts],
                             "end": np.append(starts[cuts[1:]], last + 1) - 1, "n": np.add.reduceat(days * n, cuts)})

    found = daily.groupBy("district").applyInPandas(stretches, "district string, start int, end int, n long")
    return found.select("district", F.date_from_unix_date("start").alias("start_day"), F.date_from_unix_date("end").alias("end_day"),
                        "n", (F.col("n") / (F.col("end") - F.col("start") + 1)).alias("mean"))


def daily_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of constant level in the history and the daily drops."""
    good, _ = parse_drop_lines(read_report_lines(spark, data_dir))
    return level_stretches(read_incidents(spark, data_dir).select("district", "occurred_at").union(
        good.select("district", "occurred_at")))
