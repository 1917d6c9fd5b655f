"""Likely corrections of misspelt addresses in the daily drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import normalize
from blotter.operators.spelling import one_slip_pairs
from blotter.session import shared_dir
from blotter.sources.drops import parse_drop_lines
from blotter.sources.tables import read_incidents, read_report_lines


def misspelt_addresses(new: DataFrame, history: DataFrame) -> DataFrame:
    """``(address, match, lines, reports)`` for each address of ``new`` that the
    history lacks and each address of the history one typing slip away.

    Both tables have a column ``address``, which is normalised; null and empty
    ones are left out.  Addresses with other house numbers are other places and
    never match.  ``lines`` counts the rows of ``new`` with the address and
    ``reports`` the distinct ``report_id`` of the history with the match."""
    shared_dir(history.sparkSession)
    known = (history.select(normalize("address").alias("match"), "report_id").where("match != ''").distinct()
             .groupBy("match").agg(F.count("report_id").alias("reports")).checkpoint(eager=True))
    unknown = (new.select(normalize("address").alias("word")).where("word != ''")
               .groupBy("word").agg(F.count("*").alias("lines"))
               .join(known.select(F.col("match").alias("word")), "word", "left_anti").checkpoint(eager=True))
    pairs = one_slip_pairs(unknown.select("word"), known.select("match"))
    return pairs.join(unknown, "word").join(known, "match").select(F.col("word").alias("address"), "match", "lines", "reports")


def address_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known addresses one typing slip away from each new one in the drops."""
    good, _ = parse_drop_lines(read_report_lines(spark, data_dir))
    return misspelt_addresses(good, read_incidents(spark, data_dir))
