"""Copies, versions and validity of the incident history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators import history, validate
from blotter.sinks.tables import write_table
from blotter.sources.tables import (
    INCIDENT_COLUMNS, read_districts, read_incidents, read_offense_categories,
)
from blotter.plans.sql import norm

_COLS = ", ".join(INCIDENT_COLUMNS)


def current_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest received version of every report, with its version count."""
    return history.current_reports(read_incidents(spark, data_dir))


# One row per report; when two distinct rows share the latest receipt time
# either may win, so the check compares the key, receipt time and count.
CURRENT_REPORTS_SQL = f"""
WITH d AS (SELECT DISTINCT {_COLS} FROM incident_reports)
SELECT report_id, max(reported_at) AS reported_at, CAST(count(*) AS INTEGER) AS versions
FROM d GROUP BY report_id
"""


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows occurring more than once, identical in every column, with copies."""
    return history.exact_duplicate_rows(read_incidents(spark, data_dir))


EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {_COLS}, count(*) AS copies FROM incident_reports GROUP BY ALL HAVING count(*) >= 2
"""


def report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with several differing versions: first/last receipt and resolution."""
    return history.report_versions(read_incidents(spark, data_dir))


REPORT_VERSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT {_COLS} FROM incident_reports)
SELECT report_id, CAST(count(*) AS INTEGER) AS versions, min(reported_at) AS first_at,
       max(reported_at) AS last_at
FROM d GROUP BY report_id HAVING count(*) >= 2
"""


def validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row with its sorted problem codes and a validity flag."""
    checked = validate.validate_reports(
        read_incidents(spark, data_dir), read_districts(spark, data_dir),
        read_offense_categories(spark, data_dir))
    return checked.select("report_id", "reported_at", "problems", "valid")


VALIDATE_REPORTS_SQL = f"""
WITH cats AS (SELECT DISTINCT {norm('category')} AS c FROM offense_categories),
dis AS (SELECT DISTINCT {norm('district')} AS d FROM districts),
r AS (SELECT *, {norm('category')} AS nc, {norm('district')} AS nd, {norm('day_of_week')} AS nw
      FROM incident_reports),
p AS (
  SELECT r.report_id, r.reported_at, list_sort(list_filter([
    CASE WHEN occurred_at IS NULL THEN 'no_time' END,
    CASE WHEN nc IS NULL OR nc NOT IN (SELECT c FROM cats) THEN 'bad_category' END,
    CASE WHEN nd IS NULL OR nd NOT IN (SELECT d FROM dis) THEN 'bad_district' END,
    CASE WHEN x IS NULL OR y IS NULL OR (x = 0 AND y = 0) THEN 'no_place' END,
    CASE WHEN reported_at < occurred_at THEN 'early_report' END,
    CASE WHEN occurred_at IS NOT NULL AND (nw IS NULL OR nw <> dayname(occurred_at))
         THEN 'bad_weekday' END], lambda v: v IS NOT NULL)) AS problems
  FROM r)
SELECT report_id, reported_at, problems, len(problems) = 0 AS valid FROM p
"""


def run_validate_reports(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Check the history and write valid rows to ``clean`` and the others,
    with their problems, to ``quarantine`` below ``output_dir``."""
    checked = validate.validate_reports(
        read_incidents(spark, input_dir), read_districts(spark, input_dir),
        read_offense_categories(spark, input_dir)).persist()
    try:
        write_table(checked.filter("valid").drop("problems", "valid"), f"{output_dir}/clean")
        write_table(checked.filter("NOT valid").drop("valid"), f"{output_dir}/quarantine")
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{output_dir}/quarantine")
