"""Drop parsing against a plain-Python reading of the rules, and the merge."""

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from blotter.plans import ingest
from blotter.sources.drops import parse_drop_lines
from tests import drop_parser
from tests.conftest import sf_dir


def _expected(folder):
    lines = pd.read_parquet(f"{sf_dir(folder)}/report_lines.parquet")
    good, bad = {}, {}
    for f, n, line in lines.itertuples(index=False):
        status, v = drop_parser.parse(line)
        if status == "good":
            good[(f, n)] = tuple(v)
        elif status == "bad":
            bad[(f, n)] = v
    return good, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_python(spark, folder):
    want_good, want_bad = _expected(folder)
    got_good = {(r[0], r[1]): tuple(r[2:]) for r in ingest.csv_ingest(spark, sf_dir(folder)).collect()}
    got_bad = {(r[0], r[1]): r[3] for r in ingest.malformed_lines(spark, sf_dir(folder)).collect()}
    assert got_bad == want_bad
    assert got_good.keys() == want_good.keys()
    for k, v in want_good.items():
        assert got_good[k] == v, k


def test_hand_made_lines(spark):
    # Made-up drop lines covering each rule.
    h = drop_parser.HEADER
    rows = [
        ("drop_20250101_a.csv", 1, "﻿" + h),
        ("drop_20250101_a.csv", 2, '2025-01-01 10:00:00,THEFT,"A, ""B""",Monday,X,"ARREST, BOOKED",'
                                   '1 Block of A ST,-1.5,2.5,7\r'),
        ("drop_20250101_a.csv", 3, ""),
        ("drop_20250101_a.csv", 4, "2025-01-01 10:00:00,THEFT"),
        ("drop_20250101_a.csv", 5, "2025-02-30 10:00:00,T,D,Monday,X,NONE,A,1,2,8"),
        ("drop_20250101_a.csv", 6, ",T,D,Monday,X,NONE,A,N/A,2,9"),
        ("drop_20250101_a.csv", 7, h),
        ("drop_20250101_a.csv", 8, ',T,"unclosed,Monday,X,NONE,A,1,2,9'),
        ("drop_20250101_a.csv", 9, ",,,,,,,,,10"),
    ]
    good, bad = parse_drop_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    g = {r["line_no"]: r for r in good.collect()}
    b = {r["line_no"]: r["reason"] for r in bad.collect()}
    assert sorted(g) == [2, 9]
    assert g[2]["descript"] == 'A, "B"' and g[2]["resolution"] == "ARREST, BOOKED"
    assert g[2]["x"] == -1.5 and g[2]["report_id"] == 7
    assert g[9]["occurred_at"] is None and g[9]["category"] is None
    assert b == {4: "fields", 5: "timestamp", 6: "number", 8: "fields"}


def test_merge_keeps_latest(spark):
    d = sf_dir("sf0.01")
    merged = ingest.report_merge(spark, d)
    assert merged.count() == merged.select("report_id").distinct().count()
    hist = spark.read.parquet(f"{d}/incident_reports.parquet")
    good = ingest.csv_ingest(spark, d)
    ids = hist.select("report_id").union(good.select("report_id")).distinct().count()
    assert merged.count() == ids
    # a report absent from the drops keeps a history row with its latest receipt
    only_hist = merged.filter("source = 'history'").join(good.select("report_id"), "report_id", "left_anti")
    latest = (hist.withColumn("at", F.max("reported_at").over(Window.partitionBy("report_id")))
              .filter("reported_at = at").drop("at", "reported_at"))
    fields = [c for c in latest.columns if c != "report_id"]
    cond = [F.col(f"m.{c}").eqNullSafe(F.col(f"h.{c}")) for c in ["report_id"] + fields]
    check = only_hist.alias("m").join(latest.alias("h"), cond).select("m.report_id").distinct()
    assert check.count() == only_hist.count()
    # drop winners are the last line of the latest file
    last = (good.selectExpr("report_id", "struct(substr(file_name, 6, 8), file_name, line_no) AS k",
                            "category").groupBy("report_id").agg({"k": "max"}))
    assert merged.filter("source = 'drop'").count() == last.count()


def test_merge_rerun_is_stable(spark, scratch):
    d = sf_dir("sf0.001")
    a = ingest.run_report_merge(spark, d, f"{scratch}/merge").collect()
    b = ingest.run_report_merge(spark, d, f"{scratch}/merge").collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_a_line_of_many_quotes_parses(spark):
    """A made-up line whose description is 100,000 doubled quotes."""
    from blotter.sources.drops import classify_lines
    line = '2025-01-01 10:00:00,THEFT,"' + '""' * 100_000 + ',",Monday,CENTRAL,NONE,A ST,1.5,2.5,7'
    row = classify_lines(spark.createDataFrame([("f", 1, line)], "file_name string, line_no long, line string")).first()
    assert (row.status, row.report_id, row.descript) == ("good", 7, '"' * 100_000 + ",")
