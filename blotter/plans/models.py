"""Classifier jobs: logistic regression, its grid search, decision trees and
a random forest, each trained on the 60/40 seeded split of labelled rows."""

from __future__ import annotations

import functools

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import encoding, features, growth, models, pruning
from blotter.plans.features import LABEL, with_holdout_split
from blotter.sinks.tables import kept
from blotter.sources.tables import read_incidents

ADDRESS = features.ADDRESS_FEATURES
CALENDAR = features.CALENDAR_FEATURES
# Smallest node of the forest's trees in rows.  Smaller leaves hold too few rows to
# vote: a deep tree then memorises combinations that it saw once.
NODE_ROWS = 50
# Groups of neighbours in the order of addresses between which the forest can split.
ADDRESS_BINS = 64
# Regularisation strengths 1e-5 ... 1e5 (outer) times intercept on, off (inner).
GRID = [(10.0 ** e, icpt) for e in range(-5, 6) for icpt in (True, False)]


_FITTED: dict = {}


def _input_stamp(spark: SparkSession, data_dir: str) -> tuple:
    """How many files hold the incidents, and a checksum of their names, sizes
    and times.  Spark lists them, so any storage it reads will do."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{data_dir}/incident_reports.parquet").select("path", "length", "modificationTime"))
    return tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64(*files.columns))).first())


def fitted_once(fit):
    """Fit a model (or the tuning grid) once per session and input.

    The fits are seeded, so the scoring, evaluation, round-trip, description and
    report jobs that share one reuse it instead of training it again.  Only the
    last result of each fit is held."""
    @functools.wraps(fit)
    def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs):
        slot = fit.__name__, repr(args), repr(sorted(kwargs.items()))
        source = data_dir, _input_stamp(spark, data_dir)
        held = _FITTED.get(slot)
        if held is None or held[0] is not spark or held[1] != source:
            held = _FITTED[slot] = spark, source, fit(spark, data_dir, *args, **kwargs)
        return held[2]
    return wrapper


@fitted_once
def cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled incidents with their split and the features of both sets.

    Cleaning text takes longer than the rest of a pass over the incidents, so all
    fits read the cleaned rows from one table."""
    # Filtered as stored: a label is null only where its text is, and needs no cleaning for that.
    reports = features.address_features(features.labelled(read_incidents(spark, data_dir)), keep=(
        "reported_at", F.month("occurred_at").alias("month"), F.year("occurred_at").alias("year")))
    return kept(with_holdout_split(reports), "reports")


def prepared(spark: SparkSession, data_dir: str, calendar: bool = False, train_vocab: bool = False):
    """(split rows, vocabulary) for a feature set.

    Feature vocabularies come from all labelled rows, or from train rows
    only with ``train_vocab``; the label vocabulary always covers all rows.
    """
    cols = CALENDAR if calendar else ADDRESS
    rows = cleaned_rows(spark, data_dir).select("report_id", "reported_at", *cols, LABEL, "split")
    if not train_vocab:
        return rows, encoding.fit_vocabulary(rows, [*cols, LABEL])
    return rows, encoding.fit_vocabulary(_train(rows), cols) | encoding.fit_vocabulary(rows, [LABEL])


def _train(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("split") == "train")


def scored_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """report_id, split, label, prediction and correct (null on train rows).

    Only test rows pass through the model."""
    known = "report_id", "split", F.col(LABEL).alias("label")
    scored = models.score(model, rows.filter(F.col("split") == "test")).select(
        *known, F.col("predicted_label").alias("prediction"), (F.col(LABEL) == F.col("predicted_label")).alias("correct"))
    return scored.unionByName(_train(rows).select(
        *known, F.lit(None).cast("string").alias("prediction"), F.lit(None).cast("boolean").alias("correct")))


@fitted_once
def fit_logistic(spark: SparkSession, data_dir: str, one_hot: bool = False):
    rows, vocab = prepared(spark, data_dir, train_vocab=one_hot)
    model = models.fit(_train(rows), vocab, ADDRESS, LABEL, models.logistic(1.0, True), one_hot)
    return rows, vocab, model


def logistic_train_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression (L2 1, intercept) on codes as numbers; every row
    with its split and, on test rows, the prediction and whether it is right."""
    rows, _, model = fit_logistic(spark, data_dir)
    return scored_rows(model, rows)


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows with the regression's prediction and its probability."""
    rows, _, model = fit_logistic(spark, data_dir)
    test = rows.filter(F.col("split") == "test")
    scored = models.score(model, test)
    return scored.select("report_id", F.col(LABEL).alias("label"),
                         F.col("predicted_label").alias("prediction"),
                         models.top_probability().alias("p_pred"))


def logistic_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same regression on one-hot coded features (vocabularies from train rows)."""
    rows, _, model = fit_logistic(spark, data_dir, one_hot=True)
    return scored_rows(model, rows).drop("correct")


@fitted_once
def grid_search(spark: SparkSession, data_dir: str, grid=GRID) -> DataFrame:
    """Holdout error of every grid candidate, with the best one flagged."""
    rows, vocab = prepared(spark, data_dir)
    prep, learned = models.fit_logistic_grid(_train(rows), vocab, ADDRESS, LABEL, grid)
    errors = models.grid_errors(prep, learned, rows.filter(F.col("split") == "test"), vocab, LABEL)
    best = min(range(len(grid)), key=lambda i: (errors[i], i))
    data = [(i + 1, float(r), bool(icpt), e, i == best) for i, ((r, icpt), e) in
            enumerate(zip(grid, errors))]
    return spark.createDataFrame(
        data, "grid_pos int, reg_param double, intercept boolean, error double, best boolean")


def logistic_grid_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 22-candidate regularisation and intercept grid on one fixed split."""
    return grid_search(spark, data_dir)


def tuning_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid candidates ranked by holdout error, best first."""
    from pyspark.sql import Window
    trials = grid_search(spark, data_dir)
    pos = F.row_number().over(Window.orderBy("error", "grid_pos"))
    return trials.select(pos.alias("position"), "grid_pos", "reg_param", "intercept", "error")


@fitted_once
def fit_tree(spark: SparkSession, data_dir: str, calendar: bool = True):
    rows, vocab = prepared(spark, data_dir, calendar=calendar)
    cols = CALENDAR if calendar else ADDRESS
    # Two splits on the digits of an address code single out any address.
    digits = () if calendar else ("address",)
    return rows, vocab, pruning.fit_pruned_tree(_train(rows), vocab, cols, LABEL, digits)


def decision_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini tree of depth 30 on calendar features, scored on the test rows."""
    rows, _, model = fit_tree(spark, data_dir, calendar=True)
    return scored_rows(model, rows)


def decision_tree_address_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same tree on the address feature set."""
    rows, _, model = fit_tree(spark, data_dir, calendar=False)
    return scored_rows(model, rows)


def forest_on_addresses(train: DataFrame, vocab: dict[str, list[str]]):
    """The forest on four columns.  Addresses stand in an order of likeness, which
    needs few bins however many there are."""
    order, middle = models.likeness_order(train, "address", LABEL, vocab["address"], NODE_ROWS)
    learner = models.random_forest(models.max_bins(vocab, ADDRESS[:-1], floor=ADDRESS_BINS), min_instances=NODE_ROWS)
    return growth.fit(train, {**vocab, "address": order}, ADDRESS, LABEL, learner, ordered={"address": middle})


@fitted_once
def fit_forest(spark: SparkSession, data_dir: str):
    rows, vocab = prepared(spark, data_dir, train_vocab=True)
    return rows, vocab, forest_on_addresses(_train(rows), vocab)


def random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """50-tree entropy forest of depth 15 on the address features, scored on test rows."""
    rows, _, model = fit_forest(spark, data_dir)
    return scored_rows(model, rows)
