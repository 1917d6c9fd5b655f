"""Toxicity categories by a classifier chain.

The categories are predicted one after the other.  Each is a linear model over
words, word stems and symbol runs, and also sees the probabilities of the
categories before it.  For training, those probabilities come from models that
had not seen the document (out-of-fold), so a later model learns how far the
earlier ones can be trusted."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType

# Lengths of the word beginnings that stand for a stem.
STEMS = (4, 5, 6)
# Features kept for each category, by the strength of their association.
FEATURES = 800
# A feature must occur in so many documents of the sample.
MIN_DOCS = 3
FOLDS = 3
# The sample is small: a few tasks per optimiser step keep the steps short.
FIT_TASKS = 4
# Words whose features a Python worker remembers.
REMEMBERED = 500_000

tokens = re.compile(r"[^\W\d_]+|[^\w\s]{2,}").findall


def token_features(token: str) -> list[str]:
    """A token and the stems of a word that is longer than them."""
    return [token] + [f"{token[:n]}-" for n in STEMS if len(token) > n and token[0].isalpha()]


def _features(text: str | None) -> list[str]:
    found = set(tokens(text.lower())) if text else ()
    return sorted({f for token in found for f in token_features(token)})


@dataclass
class ClassifierChain:
    """Fitted weights, in chain order: ``weights[c]`` has one number for each
    feature and then one for each earlier category."""

    categories: list[str]
    features: dict[str, int]
    weights: list[np.ndarray]
    intercepts: list[float]
    seen: dict[str, tuple[int, ...]] = field(default_factory=dict)

    def probabilities(self, text: str | None) -> list[float]:
        """One probability per category; of no text, that of no features."""
        own: set[int] = set()
        for token in set(tokens(text.lower())) if text else ():
            known = self.seen.get(token)
            if known is None:
                if len(self.seen) >= REMEMBERED:
                    self.seen.clear()
                known = self.seen[token] = tuple(
                    self.features[f] for f in token_features(token) if f in self.features)
            own.update(known)
        at, chain = sorted(own), []
        for weight, intercept in zip(self.weights, self.intercepts):
            margin = weight[at].sum() + weight[len(self.features):] @ chain + intercept if chain else (
                weight[at].sum() + intercept)
            chain.append(float(1 / (1 + np.exp(-np.clip(margin, -500, 500)))))
        return chain


def _associated(words: DataFrame, sizes: dict, category: str, features: int) -> DataFrame:
    """The features whose document share differs most between the classes."""
    n, positive = sizes["n"], sizes[category]
    share = F.col("n") / n
    gap = F.col(category) / positive - (F.col("n") - F.col(category)) / (n - positive)
    strength = F.abs(gap) / F.sqrt(share * (1 - share) * (1 / positive + 1 / (n - positive)) + 1e-12)
    return words.orderBy(strength.desc(), "feature").limit(features).select("feature")


def fit_chain(labelled: DataFrame, categories: list[str], features: int = FEATURES, folds: int = FOLDS,
              regularisation: float = 0.0003) -> ClassifierChain:
    """Fit the chain on ``labelled(id, text, <category 0/1> ...)``.

    A category that has only one value in the sample gets that value's
    probability, 0 or 1, whatever the text.  If no feature is frequent enough,
    every text gets the category's share of the sample."""
    make = F.udf(_features, ArrayType(StringType()), useArrow=False)
    rows = labelled.select("id", *categories, make("text").alias("words")).persist()
    sizes = rows.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first().asDict()
    varied = [c for c in categories if sizes["n"] and 0 < sizes[c] < sizes["n"]]
    words = (rows.select(*categories, F.explode("words").alias("feature")).groupBy("feature")
             .agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories])
             .where(F.col("n") >= MIN_DOCS).persist())
    vocabulary = sorted({r.feature for c in varied for r in _associated(words, sizes, c, features).collect()})
    weights, intercepts = [], []
    if vocabulary:
        counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="own")
        table = counter.setBinary(True).transform(rows).select(
            "own", F.pmod(F.xxhash64("id"), F.lit(folds)).alias("fold"), *[F.col(c).cast("double") for c in categories])
    for place, category in enumerate(categories):
        if category not in varied or not vocabulary:
            weights.append(np.zeros(len(vocabulary) + place))
            share = sizes[category] / sizes["n"] if sizes["n"] else 0.0
            intercepts.append(float(np.log(share / (1 - share))) if 0 < share < 1 else 500.0 if share else -500.0)
            if vocabulary:
                table = table.withColumn(f"chain{place}", F.lit(float(intercepts[-1] > 0)))
            continue
        inputs = VectorAssembler(inputCols=["own", *[f"chain{i}" for i in range(place)]], outputCol="x")
        ready = inputs.transform(table).coalesce(FIT_TASKS).persist()
        learner = LogisticRegression(featuresCol="x", labelCol=category, regParam=regularisation,
                                     elasticNetParam=0.5, maxIter=40, standardization=False)
        model = learner.fit(ready)
        weights.append(model.coefficients.toArray())
        intercepts.append(float(model.intercept))
        if place + 1 < len(categories):
            parts = [learner.fit(ready.where(F.col("fold") != k)).transform(ready.where(F.col("fold") == k))
                     for k in range(folds)]
            held_out = parts[0]
            for part in parts[1:]:
                held_out = held_out.union(part)
            table = held_out.select(*table.columns, vector_to_array("probability")[1].alias(f"chain{place}"))
    rows.unpersist()
    words.unpersist()
    return ClassifierChain(categories, {f: i for i, f in enumerate(vocabulary)}, weights, intercepts)


def category_probabilities(spark: SparkSession, model: ClassifierChain, text: Column) -> Column:
    """An array column with one probability per category, in chain order."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(ArrayType(DoubleType()))
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.probabilities, na_action=None)

    return of(text)
