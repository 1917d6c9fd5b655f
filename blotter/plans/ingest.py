"""Raw daily CSV drops: parse, quarantine and merge into current reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.operators.merge import merge_versions
from blotter.sinks.tables import write_table
from blotter.sources.drops import parse_drop_lines
from blotter.sources.tables import read_incidents, read_report_lines


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good drop lines as typed records (file_name, line_no, ten fields)."""
    good, _ = parse_drop_lines(read_report_lines(spark, data_dir))
    return good


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined drop lines with the reason each was rejected."""
    _, bad = parse_drop_lines(read_report_lines(spark, data_dir))
    return bad


def run_csv_ingest(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Parse the drops of ``input_dir``; write typed good rows to
    ``records`` and quarantined lines to ``quarantine`` below ``output_dir``.

    Output folders are replaced as a whole, so rerunning after a failure
    gives the same tables.
    """
    good, bad = parse_drop_lines(read_report_lines(spark, input_dir))
    write_table(good, f"{output_dir}/records")
    write_table(bad, f"{output_dir}/quarantine")
    return spark.read.parquet(f"{output_dir}/records")


def report_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every report across history and drops."""
    good, _ = parse_drop_lines(read_report_lines(spark, data_dir))
    return merge_versions(read_incidents(spark, data_dir), good)


def run_report_merge(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Merge the drops of ``input_dir`` into its history and write the
    current-report table to ``output_dir/current``.

    The result is a pure function of the inputs and is written by
    replacing the folder, so a rerun with the same drops leaves the table
    unchanged and a stopped run can simply be started again.
    """
    write_table(report_merge(spark, input_dir), f"{output_dir}/current")
    return spark.read.parquet(f"{output_dir}/current")
