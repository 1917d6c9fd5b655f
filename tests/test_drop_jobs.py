"""The file audit, drift and refreshed counts of the daily drops."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from blotter.plans import drop_checks, ingest
from blotter.plans.daily_refresh import DailyCounts, daily_counts_refresh_job
from blotter.functions.text import normalize
from blotter.session import scratch_path
from blotter.sources.drops import DROP_FIELDS
from blotter.sources.tables import read_incidents, read_report_lines
from tests.conftest import sf_dir


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_audit_equals_a_loop_over_the_lines(spark, name):
    folder = sf_dir(name)
    good = {(r.file_name, r.line_no): r for r in ingest.csv_ingest(spark, folder).collect()}
    bad = {(r.file_name, r.line_no) for r in ingest.malformed_lines(spark, folder).collect()}
    known = {r.report_id for r in read_incidents(spark, folder).collect()}
    seen, want = set(), defaultdict(Counter)
    rows = read_report_lines(spark, folder).collect()
    for r in sorted(rows, key=lambda r: (r.file_name[5:13], r.file_name, r.line_no)):
        key, counts = (r.file_name, r.line_no), want[r.file_name]
        counts["lines"] += 1
        counts["rejected"] += key in bad
        counts["skipped"] += key not in bad and key not in good
        if key in good:
            record = tuple(good[key][f] for f in DROP_FIELDS)
            counts["good"] += 1
            counts["resent"] += record in seen
            counts["revisions"] += record not in seen and good[key].report_id in known
            seen.add(record)
    got = {r.file_name: r.asDict() for r in drop_checks.drop_file_audit(spark, folder).collect()}
    assert got == {f: {"file_name": f, **{c: counts[c] for c in (
        "lines", "skipped", "good", "rejected", "resent", "revisions")}} for f, counts in want.items()}


def test_drift(spark):
    def drift(old, new):
        frames = [spark.createDataFrame(rows, "same string, other int") for rows in (old, new)]
        return {r.feature: (r.distance, r.unseen) for r in drop_checks.feature_drift(*frames, ["same", "other"]).collect()}

    assert drift([("a", 1), (None, 1)], [(None, 2), ("a", 3), ("a", 3), (None, 2)]) == {"same": (0.0, 0), "other": (1.0, 4)}
    assert drift([("a", 1)] * 3 + [("b", None)], [("a", None), ("c", 1)]) == {"same": (0.5, 1), "other": (0.25, 0)}
    assert drift([], [("a", 1)]) == {"same": (None, 1), "other": (None, 1)} and drift([], []) == {
        "same": (None, 0), "other": (None, 0)}


def test_drift_of_the_tables(spark):
    rows = drop_checks.new_report_drift(spark, sf_dir("odd")).collect()
    assert sorted(r.feature for r in rows) == ["address", "category", "day_of_week", "district", "hour2"]
    assert all(0 <= r.distance <= 1 for r in rows)


def counted(frame):
    return {tuple(r) for r in frame.select("day", "district", "category", "n").collect()}


@pytest.fixture(scope="module")
def fresh(spark):
    """The counts of the merged table, made anew."""
    merged = ingest.report_merge(spark, sf_dir("odd"))
    return counted(merged.groupBy(F.to_date("occurred_at").alias("day"), normalize("district").alias("district"),
                                  normalize("category").alias("category")).agg(F.count("*").alias("n")))


def test_refresh_equals_a_fresh_count_in_any_order_of_files(spark, fresh):
    assert counted(daily_counts_refresh_job(spark, sf_dir("odd"))) == fresh
    history, lines = read_incidents(spark, sf_dir("odd")), read_report_lines(spark, sf_dir("odd")).persist()
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    store = DailyCounts(spark, scratch_path(spark, "counts"))
    for part in (files[1::2], files[:9], files[1::2], files):  # later files first, some of them again
        got = store.refresh(history, lines.where(F.col("file_name").isin(part)))
    assert counted(got) == fresh


def test_a_stopped_run_starts_again(spark, fresh, monkeypatch):
    history, lines = read_incidents(spark, sf_dir("odd")), read_report_lines(spark, sf_dir("odd"))
    folder, write = scratch_path(spark, "counts"), DailyCounts._write

    def stopping(at):
        calls = []

        def stopped(self, rows, name):
            calls.append(name)
            if len(calls) == at:
                raise InterruptedError(name)
            write(self, rows, name)

        return stopped

    for at in (2, 3, 5, 1, 2, 3):
        monkeypatch.setattr(DailyCounts, "_write", stopping(at))
        with pytest.raises(InterruptedError):
            DailyCounts(spark, folder).refresh(history, lines)
    monkeypatch.setattr(DailyCounts, "_write", write)
    assert counted(DailyCounts(spark, folder).refresh(history, lines)) == fresh


def test_only_touched_days_are_written(spark):
    record = "2024-03-0{},THEFT,x,Friday,NORTH,NONE,A ST,1,1,{}"
    history = spark.createDataFrame([], read_incidents(spark, sf_dir("odd")).schema)
    store = DailyCounts(spark, scratch_path(spark, "counts"))
    for name, day, report in (("drop_20240301_a.csv", 1, 7), ("drop_20240302_a.csv", 2, 8), ("drop_20240303_a.csv", 3, 7)):
        lines = spark.createDataFrame([(name, 1, record.format(f"{day} 10:00:00", report))], "file_name string, line_no long, line string")
        got = store.refresh(history, lines)
    assert sorted((str(r.day), r.n) for r in got.collect()) == [("2024-03-02", 1), ("2024-03-03", 1)]
    last = store._stored("counts", "day date, n long").groupBy("run").agg(F.sort_array(F.collect_set(F.col("day").cast("string"))).alias("d"))
    assert [r.d for r in last.orderBy("run").collect()] == [["2024-03-01"], ["2024-03-02"], ["2024-03-01", "2024-03-03"]]
