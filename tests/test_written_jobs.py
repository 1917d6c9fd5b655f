"""What the jobs leave in their output folders, read back and compared with
the results they are made from."""

import pytest
from pyspark.sql import functions as F

from blotter.plans import features, history, ingest, mining, models, reports
from blotter.session import scratch_path
from blotter.sources.drops import parse_drop_lines
from tests.conftest import sf_dir


def lines(spark, folder):
    return [r["value"] for r in spark.read.text(folder).collect()]


def bag(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.001")


def test_ingest_writes_records_and_quarantine(spark):
    d, out = sf_dir("odd"), scratch_path(spark, "ingest")
    ingest.run_csv_ingest(spark, d, out)
    for name, want in zip(("records", "quarantine"), parse_drop_lines(spark.read.parquet(f"{d}/report_lines.parquet"))):
        assert bag(spark.read.parquet(f"{out}/{name}").select(want.columns)) == bag(want)


def test_validation_writes_every_row_once(spark):
    d, out = sf_dir("odd"), scratch_path(spark, "checked")
    history.run_validate_reports(spark, d, out)
    clean, bad = (spark.read.parquet(f"{out}/{name}") for name in ("clean", "quarantine"))
    source = spark.read.parquet(f"{d}/incident_reports.parquet")
    assert bag(clean.select(source.columns).union(bad.select(source.columns))) == bag(source)
    assert clean.count() and bad.where("size(problems) = 0").count() == 0


def test_itemset_job_writes_rules_and_their_text(spark, folder):
    out = scratch_path(spark, "rules")
    rules = reports.run_itemset_rules(spark, folder, out)
    assert sorted(lines(spark, f"{out}/itemsets")) == sorted(
        r["text"] for r in reports.itemset_lines(mining.large_itemsets(spark, folder)).collect())
    for kind, name in (("conf", "confidence"), ("interest", "interest")):
        found = lines(spark, f"{out}/{name}")
        assert len(found) == rules.count() > 0 and all(line.startswith(f"{kind}({{") for line in found)


def test_export_writes_codes_in_both_layouts(spark, folder):
    out = scratch_path(spark, "export")
    stored = reports.run_encode_export(spark, folder, out)
    assert bag(stored) == bag(reports.encode_export_job(spark, folder).select(stored.columns))
    codes = sorted(tuple(r)[1:] for r in stored.collect())
    read = [tuple(map(int, line.split(", "))) for line in lines(spark, f"{out}/encoded_csv")]
    first = [line.split(": ") for line in lines(spark, f"{out}/encoded_label_first")]
    assert sorted(read) == codes
    assert sorted((*map(int, rest.split()), int(label)) for label, rest in first) == codes
    sizes = spark.read.parquet(f"{out}/vocabulary").groupBy("feature").count()
    assert bag(sizes) == bag(features.feature_vocabulary(spark, folder).groupBy("feature").count())


@pytest.mark.parametrize("run,job", [(reports.run_logistic_train_score, models.logistic_train_score_job),
                                     (reports.run_random_forest, models.random_forest_job)])
def test_classifiers_write_predictions_and_the_error(spark, folder, run, job):
    out = scratch_path(spark, "classifier")
    run(spark, folder, out)
    test = job(spark, folder).where("split = 'test'")
    wrong = test.agg(F.avg((~F.col("correct")).cast("double"))).first()[0]
    assert len(lines(spark, f"{out}/predictions")) == test.count()
    assert [float(line.split(" = ")[1]) for line in lines(spark, f"{out}/metrics")] == [pytest.approx(wrong)]


def test_grid_search_writes_its_best_candidate(spark, folder):
    out = scratch_path(spark, "grid")
    reports.run_logistic_grid_search(spark, folder, out)
    best = spark.read.parquet(f"{out}/trials").where("best").first()
    error, strength, intercept = (line.split(" = ")[1] for line in lines(spark, f"{out}/summary"))
    assert (float(error), float(strength), intercept) == (
        pytest.approx(best["error"]), best["reg_param"], str(best["intercept"]))
