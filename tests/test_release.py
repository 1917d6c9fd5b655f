"""The choice and release of a classifier."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from blotter.functions.text import normalize
from blotter.operators.features import LABEL
from blotter.plans import ingest, release
from blotter.sources.tables import read_incidents
from tests.conftest import sf_dir


def test_split_at_an_exact_rank(spark):
    start = datetime(2024, 1, 1)
    times = [start + timedelta(microseconds=i * i * 977_777_777) for i in range(37)] + [start + timedelta(days=3)] * 9
    frame = spark.createDataFrame([(t,) for t in times] + [(None,)], "occurred_at timestamp_ntz").repartition(3)
    cut = sorted(times)[math.ceil(0.6 * len(times)) - 1]
    train, later = (sorted(r[0] for r in part.collect()) for part in release.split_by_time(frame))
    assert train == sorted(t for t in times if t <= cut) and later == sorted(t for t in times if t > cut)
    assert [part.count() for part in release.split_by_time(frame.limit(0))] == [0, 0]


def test_naive_bayes_shares(spark):
    """Made-up rows: shares equal the normalised product of densities."""
    rows = [("00", "Monday", "A", f"{i % 3} St", "x" if i % 2 else "y") for i in range(12)] + [("05", "Friday", "B", "0 St", "y")]
    frame = spark.createDataFrame(rows, "hour2 string, day_of_week string, district string, address string, category string")
    vocabulary = {c: sorted({r[i] for r in rows}) for i, c in enumerate(frame.columns)} | {LABEL: ["unseen", "x", "y"]}
    shares = [r.shares for r in release._fit_bayes(frame, vocabulary).score(frame).collect()]
    assert all(s[0] == 0 and sum(s) == pytest.approx(1) for s in shares) and shares[-1][2] == pytest.approx(1)


@pytest.fixture(scope="module")
def released(spark, scratch):
    folder = f"{scratch}/release"
    return release.run_model_release(spark, sf_dir("sf0.01"), folder), folder


def test_released_model(spark, released):
    probabilities, folder = released
    trials = spark.read.parquet(f"{folder}/candidates").collect()
    assert {t.name for t in trials} == set(release.CANDIDATES) and all(0 < t.log_loss < 35 and 0 <= t.accuracy <= 1 for t in trials)
    assert [t.name for t in trials if t.released] == [min(trials, key=lambda t: t.log_loss).name]
    assert PipelineModel.load(f"{folder}/model/stages").stages
    history = Counter(r[0] for r in read_incidents(spark, sf_dir("sf0.01")).select(normalize("category")).collect() if r[0])
    lines = {(r.file_name, r.line_no): r.c for r in ingest.csv_ingest(spark, sf_dir("sf0.01")).withColumn(
        "c", normalize("category")).collect()}
    found = defaultdict(dict)
    for r in probabilities.collect():
        found[r.file_name, r.line_no][r.category] = r.probability
    assert found.keys() == lines.keys()
    assert all(p.keys() == history.keys() and sum(p.values()) == pytest.approx(1) for p in found.values())
    known = [(found[k][c], history[c] / history.total()) for k, c in lines.items() if c in history]
    ours, shares = (-sum(math.log(max(p[i], 1e-15)) for p in known) / len(known) for i in (0, 1))
    assert ours < shares + 0.1
