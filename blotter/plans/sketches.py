"""Approximate profiles from bounded-memory sketches: distinct addresses
(HyperLogLog++), delay quantiles (quantile summaries) and the busiest
addresses (Misra-Gries counters).  Each sketch combines map-side, so a
district or address holding most of the rows is still one small state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import normalize
from blotter.operators.delay import delay_seconds
from blotter.operators.sketches import heavy_hitters
from blotter.sources.tables import read_incidents

# Relative standard deviation of the distinct-count sketch: 1%, so the 5%
# bound is five standard deviations.
DISTINCT_RSD = 0.01
DELAY_QUANTILES = [0.5, 0.9, 0.99]
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
TOP_SHARE = 0.01
TOP_ERROR = 0.0005


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct normalised addresses per normalised district."""
    df = read_incidents(spark, data_dir).select(normalize("district").alias("district"),
                                                normalize("address").alias("address"))
    return df.groupBy("district").agg(
        F.approx_count_distinct("address", DISTINCT_RSD).cast("double").alias("distinct_addresses"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised district, the 50th, 90th and 99th percentile of the
    reporting delay in whole seconds."""
    df = read_incidents(spark, data_dir).filter(F.col("occurred_at").isNotNull()).select(
        normalize("district").alias("district"), delay_seconds().alias("delay"))
    qs = F.array(*[F.lit(q) for q in DELAY_QUANTILES])
    per = df.groupBy("district").agg(
        F.percentile_approx("delay", qs, QUANTILE_ACCURACY).alias("values"))
    return per.select("district", F.posexplode("values").alias("i", "delay_s")).select(
        "district", F.element_at(qs, F.col("i") + 1).alias("q"), F.col("delay_s").cast("long"))


def approx_top_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses with at least 1% of all incidents, with estimated counts."""
    df = read_incidents(spark, data_dir).select(normalize("address").alias("address"))
    return heavy_hitters(df, "address", TOP_SHARE, TOP_ERROR)
