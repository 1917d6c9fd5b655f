"""Choosing a classifier on the latest incidents, and releasing it.

The four classifiers learn from the earlier part of the history and are compared
by log loss on the later part, as a released model will meet later reports, too.
The best one then learns from the whole history and gives each new report a
probability for every category."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import bayes, encoding, models, pruning
from blotter.operators.features import ADDRESS_FEATURES, CALENDAR_FEATURES, LABEL, address_features, labelled
from blotter.plans.models import forest_on_addresses
from blotter.sinks.tables import kept, write_table
from blotter.sources.drops import parse_drop_lines
from blotter.sources.tables import read_incidents, read_report_lines

TRAIN_PERCENT = 60
# Microseconds of a day, an hour, a minute, a second and one.
STEPS = [86_400_000_000, 3_600_000_000, 60_000_000, 1_000_000, 1]
Vocabulary = dict[str, list[str]]


@dataclass
class Released:
    """A fitted classifier.  ``shares`` turns what its stages add to a row into
    one probability per category, in the order of ``labels``."""

    labels: list[str]
    stages: PipelineModel
    shares: Column
    bayes_model: bayes.GaussianNB | None = None

    def score(self, rows: DataFrame) -> DataFrame:
        return self.stages.transform(rows).select(*rows.columns, self.shares.alias("shares"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """The stages with their vocabularies, the categories and, for naive Bayes,
        the mean and variance of each category and feature."""
        self.stages.write().overwrite().save(f"{folder}/stages")
        write_table(spark.createDataFrame(list(enumerate(self.labels)), "code int, category string"), f"{folder}/categories")
        if self.bayes_model:
            write_table(spark.createDataFrame(self.bayes_model.to_rows(), "code int, feature string, mean double, variance double"),
                        f"{folder}/statistics")


def _fit_bayes(train: DataFrame, vocabulary: Vocabulary) -> Released:
    stages = Pipeline(stages=models.feature_stages(vocabulary, ADDRESS_FEATURES)).fit(train)
    codes = [f"{c}_idx" for c in ADDRESS_FEATURES]
    coded = stages.transform(models.label_indexer(vocabulary, LABEL).transform(train))
    model = bayes.fit(bayes.class_statistics(coded, "label_idx", codes), "label_idx", codes)
    return Released(vocabulary[LABEL], stages, bayes.class_shares(model, codes, len(vocabulary[LABEL])), model)


CANDIDATES: dict[str, Callable[[DataFrame, Vocabulary], Released]] = {
    "logistic_regression": lambda train, vocabulary: Released(vocabulary[LABEL], models.fit(
        train, vocabulary, ADDRESS_FEATURES, LABEL, models.logistic(1.0, True)), vector_to_array("probability")),
    "decision_tree": lambda train, vocabulary: Released(vocabulary[LABEL], pruning.fit_pruned_tree(
        train, vocabulary, CALENDAR_FEATURES, LABEL), vector_to_array("probability")),
    "random_forest": lambda train, vocabulary: Released(
        vocabulary[LABEL], forest_on_addresses(train, vocabulary), vector_to_array("probability")),
    "naive_bayes": _fit_bayes,
}


def _feature_rows(reports: DataFrame, *keep: str) -> DataFrame:
    return address_features(reports, keep=(*keep, "occurred_at", F.month("occurred_at").alias("month"),
                                           F.year("occurred_at").alias("year")))


def time_at_rank(rows: DataFrame, rank: int, time: Column) -> int:
    """The ``rank``-th smallest value of ``time``, in microseconds.

    Each step counts the days, hours, ... within the one found before, so no sort
    of the rows is needed."""
    found, before = None, 0
    for size, above in zip(STEPS, [None, *STEPS]):
        part = rows if above is None else rows.where(F.floor(time / above) == found)
        for slot, n in part.groupBy(F.floor(time / size).alias("slot")).count().orderBy("slot").collect():
            if before + n >= rank:
                found = slot
                break
            before += n
    return found


def split_by_time(rows: DataFrame, percent: int = TRAIN_PERCENT) -> tuple[DataFrame, DataFrame]:
    """The rows up to the time of the ``percent``-th percentile row, and the later ones.

    Rows without a time are in neither part.  Both are empty if no row has one."""
    time = F.expr("timestampdiff(MICROSECOND, timestamp_ntz'1970-01-01 00:00:00', cast(occurred_at as timestamp_ntz))")
    timed = rows.where(F.col("occurred_at").isNotNull())
    n = timed.count()
    cut = time_at_rank(timed, -(-percent * n // 100), time) if n else 0
    return timed.where(time <= cut), timed.where(time > cut)


def _vocabulary(train: DataFrame, labels: list[str]) -> Vocabulary:
    features = list(dict.fromkeys([*ADDRESS_FEATURES, *CALENDAR_FEATURES]))
    return {**encoding.fit_vocabulary(train, features), LABEL: labels}


def held_out_quality(model: Released, rows: DataFrame) -> tuple[int, float, float]:
    """Rows, mean log loss and accuracy; the first of equally likely categories counts."""
    code = F.array_position(F.array(*map(F.lit, model.labels)), F.col(LABEL)).cast("int")
    scored = model.score(rows).select("shares", code.alias("code"))
    return tuple(scored.agg(F.count("*"), -F.avg(bayes.clipped_log(F.col("shares")[F.col("code") - 1])), F.avg(
        (F.array_position("shares", F.array_max("shares")) == F.col("code")).cast("double"))).first())


@dataclass
class Release:
    """``trials`` has (name, held-out rows, log loss, accuracy), the winner first."""

    trials: list[tuple[str, int, float, float]]
    model: Released


def choose_and_fit(history: DataFrame) -> Release:
    """Compare the candidates on the latest reports and fit the best on all."""
    rows = kept(_feature_rows(labelled(history)), "reports")
    labels = encoding.fit_vocabulary(rows, [LABEL])[LABEL]
    train, later = split_by_time(rows)
    vocabulary = _vocabulary(train, labels)
    trials = [(name, *held_out_quality(fit(train, vocabulary), later)) for name, fit in CANDIDATES.items()]
    trials.sort(key=lambda t: float("inf") if t[2] is None else t[2])
    return Release(trials, CANDIDATES[trials[0][0]](rows, _vocabulary(rows, labels)))


def category_probabilities(release: Release, good_lines: DataFrame) -> DataFrame:
    """One row for each new report and category with its probability."""
    rows = _feature_rows(good_lines, "file_name", "line_no")
    pairs = F.arrays_zip(F.array(*map(F.lit, release.model.labels)).alias("category"), F.col("shares").alias("probability"))
    return release.model.score(rows.drop(LABEL)).select("file_name", "line_no", "report_id", F.inline(pairs)).toDF(
        "file_name", "line_no", "report_id", "category", "probability")


def model_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category probabilities of the new reports by the released model."""
    good, _ = parse_drop_lines(read_report_lines(spark, data_dir))
    return category_probabilities(choose_and_fit(read_incidents(spark, data_dir)), good)


def run_model_release(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Write the comparison to ``candidates``, the released model to ``model`` and
    the new reports' probabilities to ``probabilities`` below ``output_dir``."""
    release = choose_and_fit(read_incidents(spark, input_dir))
    trials = [(*trial, i == 0) for i, trial in enumerate(release.trials)]
    write_table(spark.createDataFrame(trials, "name string, rows long, log_loss double, accuracy double, released boolean"),
                f"{output_dir}/candidates")
    release.model.save(spark, f"{output_dir}/model")
    good, _ = parse_drop_lines(read_report_lines(spark, input_dir))
    write_table(category_probabilities(release, good), f"{output_dir}/probabilities")
    return spark.read.parquet(f"{output_dir}/probabilities")
