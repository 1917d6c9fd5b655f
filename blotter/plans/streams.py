"""The streaming jobs run over the stored tables.

Each table's own Parquet files are the stream: Spark's file source picks them
up where they lie, so no row passes through the driver.  (The source takes a
pattern that matches one table, not the path of a single file.)  A job runs until it
has caught up, keeps its progress in the shared folder and returns what it has
written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.session import scratch_path
from blotter.sources.tables import read_incidents
from blotter.streaming import jobs

# Stored files that a micro-batch takes.  Each batch reports on every partition of
# the state to the driver, however few rows it has, so many small ones add up.
BATCH_BYTES = 2 ** 30


def streaming_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The good drop lines, parsed as their files arrive."""
    out = scratch_path(spark, "ingest-out")
    jobs.start_drop_ingest(spark, f"{data_dir}/report_line[s].parquet", out,
                           scratch_path(spark, "ingest-progress")).awaitTermination()
    return jobs.read_drop_ingest(spark, out)[0]


def _caught_up(spark: SparkSession, data_dir: str, start, read) -> DataFrame:
    out = scratch_path(spark, "stream-out")
    schema = read_incidents(spark, data_dir).schema
    stream = jobs.report_stream(spark, f"{data_dir}/incident_report[s].parquet", schema, None, BATCH_BYTES)
    start(stream, out, scratch_path(spark, "stream-progress")).awaitTermination()
    return read(spark, out)


def streaming_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running incidents per category."""
    return _caught_up(spark, data_dir, jobs.start_category_counts, jobs.read_category_counts)


def streaming_hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents per district and hour of occurrence.

    All stored files are one micro-batch: their modification times need not
    follow the stored order, and a later file read first would make the rows of
    earlier ones late.  Once the stream has caught up, an end mark closes the
    windows still open."""
    out, progress, ends = (scratch_path(spark, f"windows-{part}") for part in ("out", "progress", "ends"))
    schema = read_incidents(spark, data_dir).schema
    for marks in (0, 1):
        jobs.write_end_marks(spark, ends, marks)
        stream = jobs.report_stream(spark, f"{data_dir}/incident_report[s].parquet", schema, files_per_batch=None)
        jobs.start_hourly_windows(stream, out, progress, ends).awaitTermination()
    return jobs.read_hourly_windows(spark, out)


def streaming_dedup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct incident row once."""
    return _caught_up(spark, data_dir, jobs.start_dedup, jobs.read_dedup)


def streaming_current_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every report."""
    return _caught_up(spark, data_dir, jobs.start_current_reports, jobs.read_current_reports)
