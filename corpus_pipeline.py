"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the stage before
kept and the folder of tables.  Its result is written as Parquet before the
next stage reads it.  All stages but the last return the columns of their
input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import decontamination, language, packing, queries, simhash, toxicity
from blotter.session import scratch_path

# A document whose likeliest language is less probable than this is rejected.
LANGUAGE_SCORE = 0.5
TOXIC = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language learned from ``lang``.

    Rejected are null texts, texts without a letter and texts that no language
    fits better than the others together.  Without any labelled text there is
    nothing to tell languages by, and every text with a letter is rejected."""
    found = language.identify(spark, language.fit(docs), F.col("text"))
    return docs.where((found["lang"] != language.UNKNOWN) & (found["score"] >= LANGUAGE_SCORE))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the classifier chain does not find toxic."""
    model = queries.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.category_probabilities(spark, model, F.col("text"))[1] < TOXIC)


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(row, doc, text)``: every row with a number of its own, as ids can be
    missing or repeated.  It is stored, so that the numbers stay the same."""
    folder = scratch_path(spark, "numbered-rows")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(folder)
    return spark.read.parquet(folder).withColumn("text", F.col("doc.text"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate group."""
    rows = _numbered(spark, docs)
    groups = simhash.near_duplicates(rows.select("row", "text"), "row")
    return rows.join(groups.where("row = component_id").select("row"), "row", "left_semi").select("doc.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that hold no benchmark passage."""
    rows = _numbered(spark, docs)
    found = decontamination.find_contamination(
        rows.select("row", "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="row")
    return rows.join(found.where("n_hit > 0").select("row"), "row", "left_anti").select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of every document to a training sequence."""
    return packing.pack(queries.with_packing_columns(docs))


STAGES = [("language", known_language), ("toxicity", not_toxic), ("near duplicates", one_of_each_group),
          ("benchmarks", without_benchmarks), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result.

    Null texts go in the first stage.  An empty table gives an empty result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
