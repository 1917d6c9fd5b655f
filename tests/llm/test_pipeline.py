"""All stages of the corpus pipeline on made-up documents and odd tables."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def tables(spark, folder, docs, benchmark="nothing of this kind occurs in any of the made up documents here"):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 1, 1), (3, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, benchmark)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def made_up(n):
    words = np.random.default_rng(n).integers(0, 900, 80)
    return " ".join(f"{'bcdfghkl'[w % 8]}{'aeiou'[w % 5]}{'mnprst'[w % 6]}{'xyz'[w % 3]}" for w in words)


def test_rows_are_removed_one_by_one(spark, tmp_path):
    """Ids are missing and repeated, and extra columns have names that stages use."""
    leak = made_up(9)
    texts = [(1, made_up(1)), (None, made_up(1)), (None, made_up(1)), (5, made_up(2)), (5, leak), (5, made_up(3)),
             (None, f"Well, {leak}"), (7, None), (8, ""), (9, made_up(4))]
    docs = spark.createDataFrame([(i, t, "aa", "web", 1) for i, t in texts], DOCS)
    extra = {name: F.lit(1) for name in ("words", "row", "doc", "found", "length", "cluster", "component_id", "_row")}
    folder = tables(spark, tmp_path, docs.withColumns(extra), " ".join(leak.split()[5:40]))
    kept = corpus_pipeline.run(spark, folder).select("doc_id").collect()
    assert sorted((r.doc_id or 0 for r in kept)) in ([0, 5, 5, 9], [1, 5, 5, 9])


def test_empty_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, spark.createDataFrame([], DOCS))).collect() == []
