"""Physical plans: column pruning reaches the Parquet scan through the
scan spreading, and the drop-line filter is applied to parsed rows."""

from blotter.plans import ingest, profiles, sketches
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_reads_only_its_column(spark):
    plan = _plan(profiles.category_frequency(spark, sf_dir("sf0.01")))
    assert "ReadSchema: struct<category:string>" in plan


def test_heavy_hitters_read_one_column_and_count_from_metadata(spark):
    plan = _plan(sketches.approx_top_addresses(spark, sf_dir("sf0.01")))
    assert "ReadSchema: struct<address:string>" in plan
    assert "ReadSchema: struct<>" in plan


def test_drop_filter_is_not_pushed_into_the_scan(spark):
    plan = _plan(ingest.csv_ingest(spark, sf_dir("sf0.01")))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("DataFilters: []" in line for line in scans)
    assert "Generate" in plan
