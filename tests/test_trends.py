"""History checks, cross-tabs and time series against their reference SQL."""

import pytest

from blotter.plans import history
from tests.conftest import assert_same_rows, duck, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_reports(spark, folder):
    d = sf_dir(folder)
    got = history.current_reports(spark, d)
    assert_same_rows(got.select("report_id", "reported_at", "versions"), duck(d),
                     history.CURRENT_REPORTS_SQL)
    # every returned row is one of the input rows
    inp = spark.read.parquet(f"{d}/incident_reports.parquet")
    assert got.drop("versions").exceptAll(inp).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_versions(spark, folder):
    d = sf_dir(folder)
    got = history.report_versions(spark, d)
    assert_same_rows(got.select("report_id", "versions", "first_at", "last_at"), duck(d),
                     history.REPORT_VERSIONS_SQL)
