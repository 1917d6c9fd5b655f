"""Checks of the daily drops: an audit of each file, and how far new reports
differ from the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.features import ADDRESS_FEATURES, LABEL, address_features
from blotter.session import shared_dir
from blotter.sources.drops import DROP_FIELDS, classify_lines, parse_drop_lines
from blotter.sources.tables import read_incidents, read_report_lines


def drop_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drop file, its lines by outcome and how many repeat or revise a report.

    A good line is ``resent`` if an earlier good line of any file has the same ten
    fields, null equal to null.  Files are ordered by the date in their name, then
    by name.  ``revisions`` are the other good lines whose report is in the
    history."""
    shared_dir(spark)
    place = F.struct(F.regexp_extract("file_name", r"drop_(\d{8})", 1).alias("date"), "file_name", "line_no")
    lines = classify_lines(read_report_lines(spark, data_dir)).select(
        "file_name", "status", "report_id", place.alias("place"), F.struct(*DROP_FIELDS).alias("record")).checkpoint(eager=True)
    good = lines.where("status = 'good'")
    # Grouping finds the first line of each record without bringing its copies together.
    first = good.groupBy("record").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    known = read_incidents(spark, data_dir).select("report_id").distinct().withColumn("is_known", F.lit(True))
    marked = good.join(first, "place", "left").join(known, "report_id", "left").select(
        "file_name", "status", F.col("is_first").isNull().alias("again"), F.col("is_known").isNotNull().alias("known"))
    others = lines.where("status != 'good'").select("file_name", "status", F.lit(False), F.lit(False))
    return marked.union(others).groupBy("file_name").agg(
        F.count("*").alias("lines"), F.count_if(F.col("status") == "skip").alias("skipped"),
        F.count_if(F.col("status") == "good").alias("good"), F.count_if(F.col("status") == "bad").alias("rejected"),
        F.count_if("again").alias("resent"), F.count_if(~F.col("again") & F.col("known")).alias("revisions"))


def feature_drift(history: DataFrame, new: DataFrame, features: list[str]) -> DataFrame:
    """``(feature, distance, unseen)``: how far the values of two tables differ.

    ``distance`` is half the sum, over all values, of the difference between their
    shares: 0 for equal shares, 1 if no value is in both, null if a table is empty.
    Null is a value.  ``unseen`` counts new rows whose value the history lacks."""
    def values(rows: DataFrame, old: int) -> DataFrame:
        pairs = F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features]))
        return rows.select(pairs).groupBy("feature", "value").agg(F.count("*").alias("n")).select(
            "feature", "value", (F.col("n") * old).alias("old"), (F.col("n") * (1 - old)).alias("new"))

    counts = values(history, 1).union(values(new, 0)).groupBy("feature", "value").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new"))
    totals = counts.groupBy("feature").agg(F.sum("old").alias("all_old"), F.sum("new").alias("all_new"))
    gap = F.abs(F.try_divide("old", "all_old") - F.try_divide("new", "all_new"))
    found = counts.join(F.broadcast(totals), "feature").groupBy("feature").agg(  # a row for each feature
        (F.sum(gap) / 2).alias("distance"), F.sum(F.when(F.col("old") == 0, F.col("new")).otherwise(0)).alias("unseen"))
    every = history.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return every.join(found, "feature", "left").select(
        "feature", F.when(F.col("distance") > 1, 1.0).otherwise(F.col("distance")).alias("distance"), F.coalesce("unseen", F.lit(0).cast("long")).alias("unseen"))


def new_report_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drift of each model feature and the category in the daily drops."""
    good, _ = parse_drop_lines(read_report_lines(spark, data_dir))
    return feature_drift(address_features(read_incidents(spark, data_dir)), address_features(good), [*ADDRESS_FEATURES, LABEL])
