"""Versions and copies in the incident history.

A report can arrive several times: exact re-sent copies and later
versions with another resolution.  Every operator here first collapses
exact copies with a grouped count on all columns.  That aggregation is
combined map-side, so a group of copies, however large, shrinks to one row
per task before any shuffle, and the per-report step only sees distinct
versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.tables import INCIDENT_COLUMNS


def distinct_rows(df: DataFrame, columns=INCIDENT_COLUMNS) -> DataFrame:
    """Distinct rows (null equal to null) with ``copies``, their multiplicity."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def exact_duplicate_rows(df: DataFrame, columns=INCIDENT_COLUMNS) -> DataFrame:
    """Rows that occur two or more times, with the number of copies."""
    return distinct_rows(df, columns).filter(F.col("copies") >= 2)


def current_reports(df: DataFrame, key: str = "report_id", received: str = "reported_at",
                    columns=INCIDENT_COLUMNS) -> DataFrame:
    """One row per report: its latest received version plus ``versions``,
    the number of distinct rows the report has."""
    others = [c for c in columns if c not in (key, received)]
    latest = F.max(F.struct(F.col(received), *[F.col(c) for c in others])).alias("_latest")
    per_report = (distinct_rows(df, columns).groupBy(key)
                  .agg(latest, F.count(F.lit(1)).cast("int").alias("versions")))
    return per_report.select(key, *[F.col(f"_latest.{c}").alias(c) for c in others],
                             F.col(f"_latest.{received}").alias(received), "versions")


def report_versions(df: DataFrame, key: str = "report_id", received: str = "reported_at",
                    columns=INCIDENT_COLUMNS) -> DataFrame:
    """Reports with two or more distinct versions: first and last receipt
    and the resolution stored on each."""
    return (distinct_rows(df, columns).groupBy(key)
            .agg(F.count(F.lit(1)).cast("int").alias("versions"),
                 F.min(received).alias("first_at"), F.max(received).alias("last_at"),
                 F.min_by("resolution", received).alias("first_resolution"),
                 F.max_by("resolution", received).alias("last_resolution"))
            .filter(F.col("versions") >= 2))
