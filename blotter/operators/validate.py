"""Row checks against the district and offense lists and basic consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import weekday_name
from blotter.functions.text import normalize
from blotter.operators.lookup import bounded_broadcast


def validate_reports(df: DataFrame, districts: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``problems`` (sorted problem codes) and ``valid`` to every row.

    Codes: ``no_time`` (no occurrence time), ``bad_category`` and
    ``bad_district`` (not on the list after normalisation), ``no_place``
    (missing or 0,0 coordinates), ``early_report`` (received before it
    occurred) and ``bad_weekday`` (stored weekday differs from the date's).
    The lists are small fixed tables; their size is checked before they
    are broadcast.
    """
    known_cat = bounded_broadcast(
        categories.select(normalize("category").alias("_cat")).distinct()
        .withColumn("_cat_ok", F.lit(True)))
    known_dis = bounded_broadcast(
        districts.select(normalize("district").alias("_dis")).distinct()
        .withColumn("_dis_ok", F.lit(True)))
    staged = (df.withColumns({"_cat": normalize("category"), "_dis": normalize("district"),
                              "_day": normalize("day_of_week")})
              .join(known_cat, "_cat", "left").join(known_dis, "_dis", "left"))
    occurred, reported = F.col("occurred_at"), F.col("reported_at")
    checks = [
        F.when(occurred.isNull(), F.lit("no_time")),
        F.when(F.col("_cat_ok").isNull(), F.lit("bad_category")),
        F.when(F.col("_dis_ok").isNull(), F.lit("bad_district")),
        F.when(F.col("x").isNull() | F.col("y").isNull() | ((F.col("x") == 0) & (F.col("y") == 0)),
               F.lit("no_place")),
        F.when(reported < occurred, F.lit("early_report")),
        F.when(occurred.isNotNull() & (F.col("_day").isNull() | (F.col("_day") != weekday_name(occurred))),
               F.lit("bad_weekday")),
    ]
    problems = F.array_sort(F.array_compact(F.array(*checks)))
    return (staged.withColumn("problems", problems)
            .withColumn("valid", F.size("problems") == 0)
            .drop("_cat", "_dis", "_day", "_cat_ok", "_dis_ok"))
