"""Streams that stop and go on from their saved progress."""

import os

import pytest
from pyspark.sql import functions as F

from blotter.functions.text import normalize
from blotter.plans import profiles, streams
from blotter.session import scratch_path
from blotter.sources.drops import parse_drop_lines
from blotter.sources.tables import read_incidents
from blotter.streaming import jobs
from blotter.streaming.changelog import read_changelog
from tests.conftest import sf_dir


def counted(df):
    return sorted(map(str, df.groupBy(*df.columns).count().collect()))


def in_two_halves(spark, table, key, run):
    """Let half of ``table`` arrive, run, let the rest arrive and run again."""
    landing = scratch_path(spark, "landing")
    for half in (0, 1):
        table.where(F.pmod(F.xxhash64(key), F.lit(2)) == half).repartition(3).write.mode("append").parquet(landing)
        run(landing).awaitTermination()


def test_ingest_goes_on_after_a_stop(spark):
    lines = spark.read.parquet(f"{sf_dir('odd')}/report_lines.parquet")
    out, progress = scratch_path(spark, "out"), scratch_path(spark, "progress")
    in_two_halves(spark, lines, "file_name", lambda folder: jobs.start_drop_ingest(spark, folder, out, progress))
    for got, want in zip(jobs.read_drop_ingest(spark, out), parse_drop_lines(lines)):
        assert counted(got) == counted(want)


@pytest.mark.parametrize("start,read,want", [
    (jobs.start_dedup, jobs.read_dedup, lambda t: t.distinct()),
    (jobs.start_current_reports, jobs.read_current_reports,
     lambda t: t.groupBy("report_id").agg(F.max("reported_at").alias("reported_at"))),
])
def test_report_streams_go_on_after_a_stop(spark, start, read, want):
    reports = spark.read.parquet(f"{sf_dir('odd')}/incident_reports.parquet").limit(3000).cache()
    out, progress = scratch_path(spark, "out"), scratch_path(spark, "progress")
    in_two_halves(spark, reports, "reported_at", lambda folder: start(
        jobs.report_stream(spark, folder, reports.schema), out, progress))
    expected = want(reports)
    assert counted(read(spark, out).select(expected.columns)) == counted(expected)


def test_hourly_windows_of_a_stored_table(spark):
    folder = sf_dir("sf0.001")
    table = spark.read.parquet(f"{folder}/incident_reports.parquet").where("occurred_at is not null")
    want = table.groupBy(F.date_trunc("hour", "occurred_at").cast("timestamp_ntz").alias("window_start"),
                         normalize("district").alias("district")).agg(F.count("*").alias("n"))
    # The table is one file, so no row is late, and each window is written once.
    assert counted(streams.streaming_hourly_windows(spark, folder)) == counted(want)


def test_hourly_windows_of_files_finished_out_of_order(spark, tmp_path):
    table = spark.read.parquet(f"{sf_dir('sf0.001')}/incident_reports.parquet").where("occurred_at is not null")
    stored = tmp_path / "incident_reports.parquet"
    table.repartitionByRange(4, "occurred_at").sortWithinPartitions("occurred_at").write.parquet(str(stored))
    files = sorted(stored.glob("part-*"))
    assert len(files) == 4
    for age, file in enumerate(files):
        os.utime(file, (1.7e9 - 60 * age,) * 2)
    found = streams.streaming_hourly_windows(spark, str(tmp_path))
    assert found.agg(F.sum("n")).first()[0] == table.count()


def test_windows_wait_for_the_watermark(spark):
    rows = spark.sql("""select timestamp_ntz'2024-03-01 10:15:00' as occurred_at, 'north' as district
                        union all select timestamp_ntz'2024-03-03 09:00:00', 'north'""")
    landing, out, progress, ends = (scratch_path(spark, p) for p in ("landing", "out", "progress", "ends"))
    rows.write.parquet(landing)
    found = []
    for marks in (0, 1):
        jobs.write_end_marks(spark, ends, marks)
        jobs.start_hourly_windows(jobs.report_stream(spark, landing, rows.schema), out, progress, ends).awaitTermination()
        found.append(jobs.read_hourly_windows(spark, out).count())
    assert found == [1, 2]


def test_windows_keep_clock_times_in_any_time_zone(spark):
    """In Berlin, the hour after two was skipped on this day."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        rows = spark.sql("""select timestamp_ntz'2024-03-31 02:30:00' as occurred_at, 'north' as district
                            union all select timestamp_ntz'2024-03-31 03:30:00', 'north'""")
        landing, out, progress, ends = (scratch_path(spark, p) for p in ("landing", "out", "progress", "ends"))
        rows.write.parquet(landing)
        for marks in (0, 1):
            jobs.write_end_marks(spark, ends, marks)
            stream = jobs.report_stream(spark, landing, rows.schema)
            jobs.start_hourly_windows(stream, out, progress, ends).awaitTermination()
        found = jobs.read_hourly_windows(spark, out).select(F.col("window_start").cast("string"), "n").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, found)) == [("2024-03-31 02:00:00", 1), ("2024-03-31 03:00:00", 1)]


def test_small_stored_files_share_a_batch(spark, scratch, monkeypatch):
    folder = f"{scratch}/many-files"
    read_incidents(spark, sf_dir("sf0.001")).repartition(6).write.parquet(f"{folder}/incident_reports.parquet")
    monkeypatch.setattr(streams, "scratch_path", lambda _, purpose: f"{folder}/{purpose}")
    counts = {tuple(r) for r in streams.streaming_category_counts(spark, folder).collect()}
    assert counts == {tuple(r) for r in profiles.category_frequency(spark, sf_dir("sf0.001")).collect()}
    assert read_changelog(spark, f"{folder}/stream-out").select("batch").distinct().count() == 1
