"""Parquet tables of a data folder.

Each reader takes the folder that holds the tables and returns a lazy
DataFrame, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eleven columns of a stored incident report, in table order.
INCIDENT_COLUMNS = [
    "report_id", "occurred_at", "category", "descript", "day_of_week", "district",
    "resolution", "address", "x", "y", "reported_at",
]

# The six free-text fields that are normalised before counting or encoding.
TEXT_COLUMNS = ["category", "descript", "day_of_week", "district", "resolution", "address"]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident history: one row per received version of a report."""
    return _table(spark, data_dir, "incident_reports")


def read_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw daily CSV drops, one row per physical line (file_name, line_no, line)."""
    return _table(spark, data_dir, "report_lines")


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The police district list."""
    return _table(spark, data_dir, "districts")


def read_offense_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid offense categories."""
    return _table(spark, data_dir, "offense_categories")
