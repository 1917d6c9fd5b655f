"""The profile reports, and the text that the jobs write, read back."""

import pytest
from pyspark.sql import functions as F

from blotter.plans import mining, models, profiles, reports
from blotter.session import scratch_path
from tests.conftest import assert_same_rows, duck, sf_dir


def lines(spark, folder):
    return [r["value"] for r in spark.read.text(folder).collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_matches_sql(spark, folder):
    d = sf_dir(folder)
    assert_same_rows(reports.incident_profile_job(spark, d), duck(d), reports.INCIDENT_PROFILE_SQL)


def test_profile_is_written_in_report_order(spark):
    d, out = sf_dir("odd"), scratch_path(spark, "profile")
    reports.run_incident_profile(spark, d, out)
    rows = reports.incident_profile_job(spark, d).orderBy("report", "line").collect()
    for report in reports.PROFILE_REPORTS:
        want = [f"{r['label'] or ''}: {r['n']}" for r in rows if r["report"] == report]
        assert want and lines(spark, f"{out}/{report}") == want


def test_itemset_and_rule_lines(spark):
    d = sf_dir("sf0.001")
    want = {f"{{{', '.join(r['items'])}}}: {r['freq']}" for r in mining.large_itemsets(spark, d).collect()}
    assert {r["text"] for r in reports.itemset_report_text(spark, d).collect()} == want
    # Made-up rules whose values need rounding, a sign or no exponent.
    rules = spark.createDataFrame([(["A", "B"], "C", 0.50004, -0.00436), (["A"], "D", 1.0, 0.00002)],
                                  "antecedent array<string>, consequent string, confidence double, interest double")
    assert {tuple(r) for r in reports.rule_lines(rules).collect()} == {
        ("conf", "conf({A, B}=>{C})=0.5"), ("interest", "interest({A, B}=>{C})=-0.0044"),
        ("conf", "conf({A}=>{D})=1.0"), ("interest", "interest({A}=>{D})=0.0")}


def test_prediction_and_metric_lines(spark):
    d, out = sf_dir("sf0.001"), scratch_path(spark, "tree")
    stored = reports.run_decision_tree(spark, d, out).where("split = 'test'").collect()
    want = sorted(f"{r['label'] == r['prediction']}: {r['label']}, {r['prediction']}" for r in stored)
    assert sorted(lines(spark, f"{out}/predictions")) == want
    (metric,) = lines(spark, f"{out}/metrics")
    wrong = sum(not r["correct"] for r in stored) / len(stored)
    assert metric.startswith("Test Rate = ") and float(metric.split(" = ")[1]) == pytest.approx(wrong)


def test_tuning_trials_rank_the_grid(spark):
    d = sf_dir("sf0.001")
    grid = {r["grid_pos"]: r for r in models.logistic_grid_search_job(spark, d).collect()}
    ranked = models.tuning_trials(spark, d).orderBy("position").collect()
    assert [(r["reg_param"], r["intercept"]) for _, r in sorted(grid.items())] == models.GRID
    assert [r["grid_pos"] for r in ranked] == sorted(grid, key=lambda p: (grid[p]["error"], p))
    assert [p for p, r in grid.items() if r["best"]] == [ranked[0]["grid_pos"]]


def test_preview_is_the_head_of_the_cleaned_table(spark):
    d = sf_dir("odd")
    got = profiles.preview_rows(spark, d).orderBy("pos").collect()
    want = profiles.normalize_text(spark, d).orderBy("report_id", "reported_at").limit(20).collect()
    assert [r["pos"] for r in got] == list(range(1, 21))
    assert [(r["report_id"], r["reported_at"]) for r in got] == [(r["report_id"], r["reported_at"]) for r in want]
