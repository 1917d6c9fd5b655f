"""Offences that tend to follow one another in a district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.calendar import epoch_micros
from blotter.functions.text import normalize
from blotter.operators.sequences import frequent_sequences
from blotter.sources.tables import read_incidents

SUPPORT = 0.015
WITHIN_US = 4 * 3600 * 1_000_000


def following_offences(incidents: DataFrame, min_support: float = SUPPORT) -> DataFrame:
    """``(items, freq, confidence, interest)``: pairs and triples of categories, each
    at most four hours after the one before, by the district weeks that have them.

    Rows without a time or category don't count, and repeated rows change nothing."""
    events = incidents.where("occurred_at is not null and category is not null").select(
        normalize("district").alias("source"), epoch_micros("occurred_at").alias("t"), normalize("category").alias("item"))
    return frequent_sequences(events, min_support, WITHIN_US)


def offence_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frequent offence sequences of the incident history."""
    return following_offences(read_incidents(spark, data_dir))
