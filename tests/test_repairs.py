"""Repaired reports and the monthly backlog against SQL, and made-up edge cases."""

from datetime import datetime

import pytest

from blotter.plans import backlog, repairs
from blotter.sources.tables import INCIDENT_COLUMNS
from tests.conftest import assert_same_rows, duck, sf_dir


@pytest.mark.parametrize("query, sql", [(repairs.report_repair_job, repairs.REPORT_REPAIR_SQL),
                                        (backlog.case_backlog_job, backlog.CASE_BACKLOG_SQL)])
@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_equals_sql(spark, query, sql, name):
    assert_same_rows(query(spark, sf_dir(name)), duck(sf_dir(name)), sql)


def test_ties_and_missing_addresses(spark):
    rows = [(1, "north", "A St", 1.0, 1.0), (2, "south", "a st", 1.0, 0.5), (3, "?", "A  ST", 0.0, 0.0), (4, None, None, None, 2.0),
            (5, "NORTH", "", 500.0, 1.0), (6, "?", "B St", 3.0, 3.0)]
    got = repairs.repair_reports(spark.createDataFrame(rows, "report_id long, district string, address string, x double, y double"),
                                 spark.createDataFrame([("NORTH",), ("South",)], "district string")).collect()
    assert {r.report_id: (r.district, r.x, r.y, r.filled, r.complete) for r in got} == {
        1: ("North", 1.0, 1.0, [], True), 2: ("South", 1.0, 0.5, [], True), 3: ("North", 1.0, 0.5, ["district", "place"], True),
        4: (None, None, 2.0, [], False), 5: ("North", 500.0, 1.0, [], False), 6: ("?", 3.0, 3.0, [], False)}


def test_backlog_follows_changed_reports(spark):
    def at(month, day):
        return datetime(2024, month, day)

    rows = [(1, at(1, 31), "NONE", "theft"), (1, at(4, 1), "ARREST", "fraud"), (2, at(2, 29), None, "theft"), (2, at(2, 29), None, "theft")]
    got = backlog.case_backlog(spark.createDataFrame(
        rows, "report_id long, reported_at timestamp_ntz, resolution string, category string")).collect()
    assert {(r.month.month, r.category): (r.reports, r.unresolved, r.mean_age) for r in got} == {
        (1, "Theft"): (1, 1, 1.0), (2, "Theft"): (2, 2, 15.5), (3, "Theft"): (2, 2, 46.5), (4, "Theft"): (1, 1, 62.0),
        (4, "Fraud"): (1, 0, None)}


def test_written_tables(spark, scratch):
    repaired = repairs.run_report_repair(spark, sf_dir("odd"), f"{scratch}/repairs")
    assert repaired.columns == [*INCIDENT_COLUMNS, "filled", "complete"]
    assert backlog.run_case_backlog(spark, sf_dir("odd"), f"{scratch}/backlog").count() > 0
