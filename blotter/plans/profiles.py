"""Frequency profiles of the incident history.

All rows count, repeated rows and later versions included, because the
profiles describe what was received.  Text is normalised first, so stored
case and spacing never split a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.calendar import WEEKDAYS
from blotter.functions.text import normalize
from blotter.operators import clean, profile
from blotter.plans.sql import hour2 as sql_hour2
from blotter.plans.sql import norm
from blotter.sources.tables import read_incidents


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident row with its six text fields normalised."""
    df = read_incidents(spark, data_dir)
    return clean.normalize_text(df).select(
        "report_id", "reported_at", "category", "descript", "day_of_week", "district",
        "resolution", "address")


NORMALIZE_TEXT_SQL = f"""
SELECT report_id, reported_at, {norm('category')} AS category, {norm('descript')} AS descript,
       {norm('day_of_week')} AS day_of_week, {norm('district')} AS district,
       {norm('resolution')} AS resolution, {norm('address')} AS address
FROM incident_reports
"""


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each incident's occurrence time."""
    df = read_incidents(spark, data_dir).select("report_id", "reported_at", "occurred_at")
    return clean.with_time_parts(df)


TIME_PARTS_SQL = f"""
SELECT report_id, reported_at, occurred_at, year(occurred_at) AS year, month(occurred_at) AS month,
       day(occurred_at) AS day, hour(occurred_at) AS hour, minute(occurred_at) AS minute,
       second(occurred_at) AS second, {sql_hour2('occurred_at')} AS hour2
FROM incident_reports
"""


def _frequency(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    df = read_incidents(spark, data_dir).select(normalize(key).alias(key))
    return profile.frequency(df, key)


def category_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per normalised offense category, largest first."""
    return _frequency(spark, data_dir, "category")


def district_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per normalised police district, largest first."""
    return _frequency(spark, data_dir, "district")


def resolution_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per normalised resolution; 'None' (no action) is a value, null is missing."""
    return _frequency(spark, data_dir, "resolution")


def _frequency_sql(key: str) -> str:
    return f"""
SELECT {key}, count(*) AS n FROM (SELECT {norm(key)} AS {key} FROM incident_reports)
GROUP BY {key} ORDER BY n DESC, {key} ASC NULLS FIRST
"""


CATEGORY_FREQUENCY_SQL = _frequency_sql("category")
DISTRICT_FREQUENCY_SQL = _frequency_sql("district")
RESOLUTION_FREQUENCY_SQL = _frequency_sql("resolution")


def weekday_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored weekday, Monday to Sunday, zero for an absent day."""
    df = read_incidents(spark, data_dir).select(normalize("day_of_week").alias("day_of_week"))
    return profile.weekday_frequency(df)


WEEKDAY_FREQUENCY_SQL = f"""
WITH days(day_pos, day_of_week) AS (VALUES {', '.join(f"({i + 1}, '{d}')" for i, d in enumerate(WEEKDAYS))}),
counts AS (SELECT {norm('day_of_week')} AS day_of_week, count(*) AS n FROM incident_reports GROUP BY 1)
SELECT d.day_pos, d.day_of_week, coalesce(c.n, 0) AS n
FROM days d LEFT JOIN counts c USING (day_of_week) ORDER BY d.day_pos
"""


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per location: normalised address with its exact coordinates."""
    df = read_incidents(spark, data_dir).select(normalize("address").alias("address"), "x", "y")
    return profile.location_counts(df)


LOCATION_COUNTS_SQL = f"""
SELECT address, x, y, count(*) AS n
FROM (SELECT {norm('address')} AS address, x, y FROM incident_reports) GROUP BY address, x, y
"""


def top_locations(spark: SparkSession, data_dir: str, k: int = 25) -> DataFrame:
    """The 25 busiest locations, busiest first."""
    df = read_incidents(spark, data_dir).select(normalize("address").alias("address"), "x", "y")
    return profile.top_locations(df, k)


TOP_LOCATIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, address ASC NULLS FIRST, x ASC NULLS FIRST,
                                y ASC NULLS FIRST) AS INTEGER) AS rank, address, x, y, n
FROM ({LOCATION_COUNTS_SQL}) ORDER BY rank LIMIT 25
"""


def hour_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per hour-of-day bucket at widths 1, 2 and 3."""
    return profile.hour_histogram(read_incidents(spark, data_dir).select("occurred_at"))


HOUR_HISTOGRAM_SQL = """
SELECT w AS width, CAST(floor(hour(occurred_at) / w) AS INTEGER) AS bucket,
       format('{}~{}', CAST(w * floor(hour(occurred_at) / w) AS INTEGER),
              CAST(w * (floor(hour(occurred_at) / w) + 1) AS INTEGER)) AS label,
       count(*) AS n
FROM incident_reports, (VALUES (1), (2), (3)) t(w)
WHERE occurred_at IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2
"""


def street_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits per street; an intersection credits each of its first two streets."""
    df = read_incidents(spark, data_dir).select(normalize("address").alias("address"))
    return profile.street_frequency(df)


STREET_FREQUENCY_SQL = f"""
WITH a AS (SELECT {norm('address')} AS address FROM incident_reports WHERE address IS NOT NULL),
s AS (
  SELECT address AS street FROM a WHERE NOT contains(address, '/')
  UNION ALL SELECT trim(string_split(address, '/')[1]) FROM a WHERE contains(address, '/')
  UNION ALL SELECT trim(string_split(address, '/')[2]) FROM a WHERE contains(address, '/'))
SELECT street, count(*) AS n FROM s GROUP BY street ORDER BY n DESC, street
"""


def preview_rows(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The first 20 normalised incidents in report-number order."""
    rows = normalize_text(spark, data_dir)
    order = [F.asc("report_id"), F.asc("reported_at")]
    top = rows.orderBy(*order).limit(k)
    return (top.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
            .select("pos", *rows.columns).orderBy("pos"))


def one_scan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, weekday, district, resolution and hour counts from one scan."""
    return profile.one_scan_profile(read_incidents(spark, data_dir))


ONE_SCAN_PROFILE_SQL = f"""
SELECT dimension, value, count(*) AS n FROM (
  SELECT 'category' AS dimension, {norm('category')} AS value FROM incident_reports
  UNION ALL SELECT 'day_of_week', {norm('day_of_week')} FROM incident_reports
  UNION ALL SELECT 'district', {norm('district')} FROM incident_reports
  UNION ALL SELECT 'resolution', {norm('resolution')} FROM incident_reports
  UNION ALL SELECT 'hour', {sql_hour2('occurred_at')} FROM incident_reports)
GROUP BY dimension, value
"""
