"""Multiclass classifiers as ``pyspark.ml`` pipelines.

A pipeline codes each feature with a ``StringIndexerModel`` built from a
fitted vocabulary (null and unseen values share the extra code), codes the
label, assembles a vector and fits a learner.  The fitted ``PipelineModel``
carries its vocabularies, so saving it saves everything needed to score.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier, LogisticRegression, RandomForestClassifier,
)
from pyspark.ml.feature import (
    IndexToString, OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators import regression


def label_indexer(vocab: dict[str, list[str]], label: str) -> StringIndexerModel:
    """Codes the label column as ``label_idx``; a label outside the vocabulary is an error."""
    return StringIndexerModel.from_labels(vocab[label], inputCol=label, outputCol="label_idx",
                                          handleInvalid="error")


def digit_base(arity: int) -> int:
    """The base in which every code of a feature and its extra code has two digits."""
    return math.isqrt(arity) + 1


def digit_stages(column: str, arity: int) -> list:
    """Stages that replace the code ``column_idx`` by its two digits.

    Each digit is an unordered category.  Two splits single out any value, and
    a tree needs about the square root of the feature's arity in bins.
    """
    base = digit_base(arity)
    digits = SQLTransformer(statement=(
        f"SELECT *, string(int({column}_idx) div {base}) AS {column}_high, "
        f"string(int({column}_idx) % {base}) AS {column}_low FROM __THIS__"))
    labels = [str(i) for i in range(base + 1)]
    return [digits] + [StringIndexerModel.from_labels(labels, inputCol=f"{column}_{d}", outputCol=f"{column}_{d}_idx",
                                                      handleInvalid="keep") for d in ("high", "low")]


def likeness_order(train: DataFrame, column: str, label: str, values: Sequence[str],
                   min_rows: int) -> tuple[list[str], float]:
    """``values`` in an order that puts those with like shares of labels together,
    and the middle of those that tell nothing, where unseen values belong.

    Each value is placed by the first principal component of its label shares in
    ``train``, drawn towards the middle if it has few rows.  Values with fewer than
    ``min_rows`` tell nothing reliable and stand in the middle, by name."""
    counts = train.groupBy(column, label).count().where(F.col(column).isNotNull())
    sizes = counts.groupBy(column).agg(F.sum("count").alias("size")).where(F.col("size") >= min_rows)
    table = counts.join(sizes, column).toPandas().pivot_table(index=column, columns=label, values="count", fill_value=0.0)
    at: dict[str, float] = {}
    if len(table):
        size = table.sum(axis=1).to_numpy()
        shares = table.to_numpy() / size[:, None]
        apart = shares - np.average(shares, axis=0, weights=size)
        axis = np.linalg.eigh((apart * size[:, None]).T @ apart)[1][:, -1]
        axis *= np.sign(axis[np.abs(axis).argmax()])
        at = dict(zip(table.index, apart @ axis * size / (size + min_rows)))
    order = sorted(values, key=lambda v: (at.get(v, 0.0), v))
    below, above = (sum(sign * at.get(v, 0.0) > 0 for v in values) for sign in (-1, 1))
    return order, (below + len(values) - above) / 2 - 0.5


def feature_stages(vocab: dict[str, list[str]], features: Sequence[str],
                   one_hot: bool = False, digits: Sequence[str] = (), ordered: dict[str, float] | None = None) -> list:
    """Stages that turn raw feature columns into the ``features`` vector.

    Features named in ``digits`` enter it as two digits of their code, and the
    codes of those in ``ordered`` as numbers, so that trees split them by order.
    ``ordered`` says where null and unseen values stand among the codes."""
    idx = [f"{c}_idx" for c in features]
    stages: list = [StringIndexerModel.from_labels(vocab[c], inputCol=c, outputCol=o,
                                                   handleInvalid="keep")
                    for c, o in zip(features, idx)]
    if one_hot:
        # dropLast removes the reserved unseen/null code, so it maps to all zeros.
        oh = [f"{c}_oh" for c in features]
        stages.append(OneHotEncoder(inputCols=idx, outputCols=oh, dropLast=True))
        idx = oh
    for column in digits:
        stages += digit_stages(column, len(vocab[column]))
        at = idx.index(f"{column}_idx")
        idx[at:at + 1] = [f"{column}_high_idx", f"{column}_low_idx"]
    for column, unseen in (ordered or {}).items():
        # The new column lacks the mark that says that the codes are names.
        stages.append(SQLTransformer(statement=(
            f"SELECT *, if({column}_idx < {len(vocab[column])}, {column}_idx, double({unseen})) AS {column}_order_idx "
            "FROM __THIS__")))
        idx[idx.index(f"{column}_idx")] = f"{column}_order_idx"
    stages.append(VectorAssembler(inputCols=idx, outputCol="features"))
    return stages


def max_bins(vocab: dict[str, list[str]], features: Sequence[str], floor: int = 32,
             digits: Sequence[str] = ()) -> int:
    """Bins a tree needs so every category, the extra code included, can be split off."""
    return max([floor] + [digit_base(len(vocab[c])) + 2 if c in digits else len(vocab[c]) + 1
                          for c in features])


def logistic(reg_param: float = 1.0, intercept: bool = True, max_iter: int = 100,
             tol: float = 1e-6) -> LogisticRegression:
    """Multinomial L2 logistic regression on standardised features of ``counted`` rows."""
    return LogisticRegression(featuresCol="features", labelCol="label_idx", weightCol="weight", family="multinomial",
                              regParam=reg_param, elasticNetParam=0.0, fitIntercept=intercept,
                              maxIter=max_iter, tol=tol, standardization=True)


def counted(train: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Each different row of features and label once, with its number as ``weight``.

    A regression weighs it by that, which gives the same sums over fewer rows.  The
    order within partitions is fixed, so that the sums are rounded alike each time."""
    keys = [*features, label]
    return train.groupBy(*keys).agg(F.count(F.lit(1)).cast("double").alias("weight")).sortWithinPartitions(*keys)


def decision_tree(bins: int, impurity: str = "gini", max_depth: int = 30, seed: int = 11,
                  min_instances: int = 1) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="features", labelCol="label_idx", impurity=impurity,
                                  maxDepth=max_depth, maxBins=bins, seed=seed,
                                  minInstancesPerNode=min_instances,
                                  maxMemoryInMB=256, cacheNodeIds=True, checkpointInterval=10)


def random_forest(bins: int, num_trees: int = 50, impurity: str = "entropy", max_depth: int = 15,
                  subset: str = "sqrt", seed: int = 11, min_instances: int = 1) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="features", labelCol="label_idx", numTrees=num_trees,
                                  impurity=impurity, maxDepth=max_depth, maxBins=bins,
                                  minInstancesPerNode=min_instances,
                                  featureSubsetStrategy=subset, seed=seed, maxMemoryInMB=256,
                                  cacheNodeIds=True, checkpointInterval=10)


def fit(train: DataFrame, vocab: dict[str, list[str]], features: Sequence[str], label: str,
        learner, one_hot: bool = False, digits: Sequence[str] = (), ordered: dict[str, float] | None = None) -> PipelineModel:
    """Fit feature coding plus ``learner`` on the training rows.

    The label is coded for training only; the fitted pipeline needs
    nothing but the feature columns to score, and names its predictions
    through the label vocabulary it carries.
    """
    stages = feature_stages(vocab, features, one_hot, digits, ordered) + [
        learner,
        IndexToString(inputCol="prediction", outputCol="predicted_label", labels=list(vocab[label])),
    ]
    if isinstance(learner, LogisticRegression) and not one_hot:
        prep, learned = fit_logistic_grid(train, vocab, features, label, [(learner.getRegParam(), learner.getFitIntercept())],
                                          max_iter=learner.getMaxIter(), tol=learner.getTol())
        return PipelineModel([*prep.stages, *learned, stages[-1]])
    if isinstance(learner, LogisticRegression):
        train = counted(train, features, label)
    return Pipeline(stages=stages).fit(label_indexer(vocab, label).transform(train))


def fit_logistic_grid(train: DataFrame, vocab: dict[str, list[str]], features: Sequence[str],
                      label: str, grid: Sequence[tuple[float, bool]], max_iter: int = 100, tol: float = 1e-6):
    """Fit one logistic regression per (reg_param, intercept), all in the same passes
    over the training rows.

    Returns (the fitted feature stages, the fitted regressions in grid order).
    """
    prep = PipelineModel(feature_stages(vocab, features))
    coded = PipelineModel(prep.stages[:-1]).transform(label_indexer(vocab, label).transform(train))
    learners = [logistic(reg, icpt, max_iter, tol) for reg, icpt in grid]
    return prep, regression.fit(coded, [f"{c}_idx" for c in features], "label_idx", len(vocab[label]), learners)


def grid_errors(prep: PipelineModel, learned: Sequence, test: DataFrame,
                vocab: dict[str, list[str]], label: str) -> list[float]:
    """Holdout error of every fitted regression, from one pass over the test rows.

    Each model writes only its own prediction column, so the test vectors
    are built once and all errors come out of a single aggregation.
    """
    scored = prep.transform(label_indexer(vocab, label).transform(test)).select("features", "label_idx")
    for i, m in enumerate(learned):
        m = m.copy()
        m.setPredictionCol(f"_pred_{i}").setProbabilityCol("").setRawPredictionCol("")
        scored = m.transform(scored)
    errors = scored.agg(*[F.avg((F.col(f"_pred_{i}") != F.col("label_idx")).cast("double"))
                          .alias(f"e{i}") for i in range(len(learned))]).first()
    return [float(errors[f"e{i}"]) for i in range(len(learned))]


def tree_parts(model: PipelineModel) -> tuple:
    """The columns that a fitted tree or forest splits on, and the model itself."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    return assembler.getInputCols(), next(s for s in model.stages if hasattr(s, "toDebugString"))


def score(model: PipelineModel, df: DataFrame, keep_vectors: bool = False) -> DataFrame:
    """Apply a fitted pipeline; adds ``prediction`` (code) and ``predicted_label``."""
    out = model.transform(df)
    if not keep_vectors:
        drop = [c for c in out.columns if c.endswith("_idx") or c.endswith("_oh")
                or c.endswith("_high") or c.endswith("_low") or c in ("features", "rawPrediction")]
        out = out.drop(*drop)
    return out


def top_probability() -> F.Column:
    """Largest class probability of a scored row."""
    from pyspark.ml.functions import vector_to_array
    return F.array_max(vector_to_array(F.col("probability")))
