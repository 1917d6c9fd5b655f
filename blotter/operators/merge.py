"""Upsert of parsed drop records into the incident history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The ten recorded fields of a report version (report_id first).
RECORD_FIELDS = ["report_id", "occurred_at", "category", "descript", "day_of_week", "district",
                 "resolution", "address", "x", "y"]


def merge_versions(history: DataFrame, drops: DataFrame) -> DataFrame:
    """One current row per report_id across history rows and drop records.

    Versions are ordered: history rows by ``reported_at``; after all of
    them, drop records by the file date (``drop_YYYYMMDD_...``), then file
    name, then line number.  The last version wins.  The winner is a
    ``max`` over an ordering struct, which Spark combines map-side, so a
    report with very many versions is reduced inside each task before the
    shuffle.
    """
    data = [F.col(c) for c in RECORD_FIELDS[1:]]
    hist = history.select(
        "report_id",
        F.struct(F.lit(0).alias("src"), F.col("reported_at").alias("at"),
                 F.lit(None).cast("string").alias("file_date"),
                 F.lit(None).cast("string").alias("file_name"),
                 F.lit(None).cast("long").alias("line_no")).alias("order"),
        F.struct(*data, F.lit("history").alias("source")).alias("row"))
    drop = drops.select(
        "report_id",
        F.struct(F.lit(1).alias("src"), F.lit(None).cast("timestamp_ntz").alias("at"),
                 F.regexp_extract("file_name", r"drop_(\d{8})", 1).alias("file_date"),
                 F.col("file_name"), F.col("line_no")).alias("order"),
        F.struct(*data, F.lit("drop").alias("source")).alias("row"))
    latest = (hist.unionByName(drop).groupBy("report_id")
              .agg(F.max(F.struct("order", "row")).alias("w")))
    return latest.select("report_id", *[F.col(f"w.row.{c}").alias(c) for c in RECORD_FIELDS[1:]],
                         F.col("w.row.source").alias("source"))
