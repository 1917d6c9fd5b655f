"""Classifier jobs: accuracy laws on the incident table, and learning a
known rule from made-up rows, including a save/load round trip."""

import os

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from blotter.operators import encoding, models
from blotter.plans import models as M
from tests.conftest import sf_dir


def _majority_share(out):
    train_top = (out.filter("split = 'train'").groupBy("label").count()
                 .orderBy(F.desc("count"), "label").first()["label"])
    test = out.filter("split = 'test'")
    return test.filter(F.col("label") == train_top).count() / test.count()


def test_decision_tree_job_law(spark):
    out = M.decision_tree_job(spark, sf_dir("sf0.01")).persist()
    assert out.columns == ["report_id", "split", "label", "prediction", "correct"]
    assert out.filter("split = 'train' AND (prediction IS NOT NULL OR correct IS NOT NULL)").count() == 0
    acc = out.filter("split = 'test'").select(F.avg(F.col("correct").cast("double"))).first()[0]
    assert acc >= _majority_share(out) - 0.02
    again = M.decision_tree_job(spark, sf_dir("sf0.01"))
    assert out.exceptAll(again).count() == 0
    out.unpersist()


def _rule_rows(spark):
    # Made-up rows: the label follows the colour, the shape is noise, and a
    # null colour is a category of its own.
    colours = ["red", "blue", "green", None]
    labels = {"red": "A", "blue": "B", "green": "C", None: "D"}
    rows = [(colours[i % 4], f"s{i % 7}", labels[colours[i % 4]]) for i in range(800)]
    return spark.createDataFrame(rows, "colour string, shape string, label string")


def test_forest_and_tree_learn_a_rule_and_round_trip(spark, scratch):
    df = _rule_rows(spark)
    vocab = encoding.fit_vocabulary(df, ["colour", "shape", "label"])
    cols = ["colour", "shape"]
    for name, learner in (("tree", models.decision_tree(models.max_bins(vocab, cols))),
                          ("forest", models.random_forest(models.max_bins(vocab, cols), num_trees=5))):
        model = models.fit(df, vocab, cols, "label", learner)
        scored = models.score(model, df)
        assert scored.filter(F.col("predicted_label") != F.col("label")).count() == 0
        path = os.path.join(scratch, f"rule-{name}")
        model.write().overwrite().save(path)
        loaded = models.score(PipelineModel.load(path), df.select("colour", "shape"))
        assert sorted(map(tuple, loaded.select("colour", "shape", "predicted_label").collect()),
                      key=repr) == sorted(map(tuple, scored.select("colour", "shape",
                                                                   "predicted_label").collect()), key=repr)


def test_unseen_feature_value_is_scored(spark):
    df = _rule_rows(spark)
    vocab = encoding.fit_vocabulary(df, ["colour", "shape", "label"])
    model = models.fit(df, vocab, ["colour", "shape"], "label",
                       models.decision_tree(models.max_bins(vocab, ["colour", "shape"])))
    new = spark.createDataFrame([("purple", "s99")], "colour string, shape string")
    assert models.score(model, new).first()["predicted_label"] in {"A", "B", "C", "D"}


def test_address_tree_law(spark):
    out = M.decision_tree_address_job(spark, sf_dir("sf0.01")).persist()
    assert out.filter("split = 'train' AND (prediction IS NOT NULL OR correct IS NOT NULL)").count() == 0
    right = out.filter("split = 'test'").select(F.avg(F.col("correct").cast("double"))).first()[0]
    assert right >= _majority_share(out) - 0.02
    out.unpersist()


def test_regression_gives_the_probability_of_its_choice(spark):
    folder = sf_dir("sf0.001")
    job = M.logistic_train_score_job(spark, folder)
    labels = {r["label"] for r in job.where("split = 'train'").select("label").distinct().collect()}
    found = M.logistic_regression(spark, folder).collect()
    assert len(found) == job.where("split = 'test'").count() > 0
    assert all(r["prediction"] in labels and 1 / len(labels) <= r["p_pred"] <= 1 for r in found)


def test_one_hot_regression_ignores_the_order_of_values(spark):
    """Other names give the values other codes, but not other predictions."""
    rows = _rule_rows(spark)
    renamed = rows.replace({"red": "x", "blue": "w", "green": "a", "s0": "z", "s3": "b"}, subset=["colour", "shape"])
    found = []
    for df in (rows, renamed):
        vocab = encoding.fit_vocabulary(df, ["colour", "shape", "label"])
        model = models.fit(df, vocab, ["colour", "shape"], "label", models.logistic(1.0, True), True)
        found.append({tuple(r) for r in models.score(model, df).select("label", "predicted_label").collect()})
    assert found[0] == found[1] == {(label, label) for label in "ABCD"}


def test_one_hot_job_scores_the_test_rows(spark):
    folder = sf_dir("sf0.001")
    out = M.logistic_one_hot(spark, folder)
    assert out.columns == ["report_id", "split", "label", "prediction"]
    assert out.count() == M.logistic_train_score_job(spark, folder).count()
    assert out.where("(split = 'test') != (prediction is not null)").count() == 0


def test_forest_job_law(spark):
    """Four input columns, and hardly worse than the most frequent label."""
    out = M.random_forest_job(spark, sf_dir("sf0.01")).persist()
    right = out.filter("split = 'test'").select(F.avg(F.col("correct").cast("double"))).first()[0]
    assert right >= _majority_share(out) - 0.01
    columns, forest = models.tree_parts(M.fit_forest(spark, sf_dir("sf0.01"))[2])
    assert len(columns) == forest.numFeatures == 4
    out.unpersist()


def test_values_with_like_labels_stand_together(spark):
    rows = [(f"{kind}{i}", "xy"[kind == "b"]) for kind in "ab" for i in range(4) for _ in range(30)]
    rows += [(f"{kind}{i}", "yx"[kind == "b"]) for kind in "ab" for i in range(4) for _ in range(5)] + [("rare", "x"), (None, "y")]
    frame = spark.createDataFrame(rows, "place string, label string")
    values = sorted({r[0] for r in rows if r[0]})
    order, middle = models.likeness_order(frame, "place", "label", values, 20)
    assert "".join(v[0] for v in order) in ("aaaarbbbb", "bbbbraaaa") and middle == 4


def test_regression_weighs_equal_rows_by_their_number(spark):
    """Made-up rows: each different row is learned from once, nulls included."""
    df = _rule_rows(spark)
    once = models.counted(df, ["colour", "shape"], "label")
    want = df.groupBy("colour", "shape", "label").count().selectExpr("*", "double(count) AS weight").drop("count")
    assert once.count() == 28 and sorted(map(str, once.collect())) == sorted(map(str, want.collect()))


def test_fits_read_one_table_of_cleaned_rows(spark):
    folder = sf_dir("sf0.001")
    read = [set(M.prepared(spark, folder, **which)[0].inputFiles())
            for which in ({}, {"calendar": True}, {"train_vocab": True})]
    assert read[0] == read[1] == read[2] and not any("incident_reports" in path for path in read[0])


def test_all_settings_of_a_regression_share_their_passes(spark):
    """Made-up rows: the settings together start few jobs, and each is at its minimum."""
    rows = [(f"{i * i % 11:02}", f"{i % 7}", "abc"[(i * i % 11 + i * 13 % 5) // 5 % 3]) for i in range(600)]
    df = spark.createDataFrame(rows, "hour string, place string, label string")
    cols, grid = ["hour", "place"], [(10.0 ** e, icpt) for e in (-2, 0, 2) for icpt in (True, False)]
    vocab = encoding.fit_vocabulary(df, [*cols, "label"])
    spark.sparkContext.setJobGroup("grid", "one fit of all settings")
    prep, learned = models.fit_logistic_grid(df, vocab, cols, "label", grid)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("grid"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs < 30
    coded = prep.transform(models.label_indexer(vocab, "label").transform(df.withColumn("weight", F.lit(1.0))))
    for (reg, icpt), model in zip(grid, learned):
        want = models.logistic(reg, icpt, 200, 1e-10).fit(coded)
        assert abs(model.coefficientMatrix.toArray() - want.coefficientMatrix.toArray()).max() < 1e-4
        assert abs(model.interceptVector.toArray() - want.interceptVector.toArray()).max() < 1e-3
