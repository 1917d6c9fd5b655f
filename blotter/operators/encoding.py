"""Value-to-code vocabularies and integer coding of feature columns.

A vocabulary is model data: one list of values per feature, built by a
distributed distinct and then held on the driver like any fitted model.
Coding uses ``StringIndexerModel`` built from those lists, a JVM-side
lookup that also tags the output with nominal metadata, so tree learners
see every coded column as an unordered category.  Null and unseen values
take the reserved code ``len(values)``.

Jobs that only export codes use ``encode_with_table`` instead, which joins
the distributed vocabulary table and never gathers it on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.lookup import BROADCAST_MAX_ROWS, bounded_broadcast
from blotter.session import shared_dir


def vocabulary_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, value, code) for every distinct non-null value of each column.

    Codes number each feature's values from 0 in ascending code-point
    order (Spark compares strings by their UTF-8 bytes).  One scan: the
    columns are unpivoted into (feature, value) pairs and de-duplicated with a
    map-side combine.  The pairs are then dealt out in ranges, and a value's
    code is its place in its range plus the values of the ranges before, so no
    task sees all values of a feature.  The ranges are kept in the shared
    checkpoint folder: drawn again, they could fall differently.
    """
    shared_dir(df.sparkSession)
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
        for c in columns])))
    placed = (pairs.filter(F.col("value").isNotNull()).distinct()
              .repartitionByRange("feature", "value").sortWithinPartitions("feature", "value")
              .withColumns({"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id()})
              .checkpoint(eager=True))
    before = Window.partitionBy("feature").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy("feature", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))))
    # One row per feature and partition.
    return placed.join(F.broadcast(ranges), ["feature", "_part"]).select(
        "feature", "value", (F.col("_at") - F.col("_first") + F.col("_before")).cast("int").alias("code"))


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Per column, its distinct non-null values in code order."""
    rows = vocabulary_table(df, columns).orderBy("feature", "code").collect()
    vocab: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        vocab[r["feature"]].append(r["value"])
    return vocab


def vocabulary_frame(spark, vocab: dict[str, list[str]]) -> DataFrame:
    """A fitted vocabulary as a (feature, value, code) table."""
    rows = [(f, v, i) for f, values in vocab.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "feature string, value string, code int")


def indexers(vocab: dict[str, list[str]], columns: Sequence[str], outputs: Sequence[str],
             handle_invalid: str = "keep") -> list[StringIndexerModel]:
    """One ``StringIndexerModel`` per column from a fitted vocabulary."""
    return [StringIndexerModel.from_labels(vocab[c], inputCol=f"_s_{c}", outputCol=o,
                                           handleInvalid=handle_invalid)
            for c, o in zip(columns, outputs)]


def encode(df: DataFrame, vocab: dict[str, list[str]], columns: Sequence[str],
           outputs: Sequence[str], handle_invalid: str = "keep", as_int: bool = True) -> DataFrame:
    """Add integer codes ``outputs`` for ``columns`` using ``vocab``.

    Null or unseen values get ``len(vocab[column])``.  With ``as_int`` the
    codes are cast to int (dropping the nominal metadata); otherwise they
    stay doubles with metadata for ``pyspark.ml`` learners.
    """
    staged = df.withColumns({f"_s_{c}": F.col(c).cast("string") for c in columns})
    for model in indexers(vocab, columns, outputs, handle_invalid):
        staged = model.transform(staged)
    staged = staged.drop(*[f"_s_{c}" for c in columns])
    if as_int:
        staged = staged.withColumns({o: F.col(o).cast("int") for o in outputs})
    return staged


def encode_with_table(df: DataFrame, table: DataFrame, columns: Sequence[str], outputs: Sequence[str],
                      max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add integer codes ``outputs`` for ``columns`` by joining a vocabulary
    table of (feature, value, code); null or unseen values get the arity.

    The vocabulary stays distributed: only the per-feature arities (one row
    per feature) reach the driver.  A feature's lookup is broadcast when
    its arity is at most ``max_broadcast_rows`` and joined by shuffle
    otherwise, so millions of addresses never pass through one process.
    """
    arity = {r["feature"]: r["n"] for r in
             table.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
    out = df
    for c, o in zip(columns, outputs):
        n = arity.get(c, 0)
        lookup = table.filter(F.col("feature") == c).select(F.col("value").alias("_v"),
                                                             F.col("code").alias("_code"))
        if n <= max_broadcast_rows:
            lookup = F.broadcast(lookup)
        out = (out.join(lookup, F.col(c).cast("string") == F.col("_v"), "left")
               .withColumn(o, F.coalesce(F.col("_code"), F.lit(n)).cast("int"))
               .drop("_v", "_code"))
    return out


def decode_with_table(df: DataFrame, table: DataFrame, feature: str, code: str, out: str,
                      max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Turn ``code`` back into the value of ``feature`` through a vocabulary
    table, comparing codes as numbers; a code outside it decodes to null."""
    lookup = table.filter(F.col("feature") == feature).select(F.col("code").cast("long").alias("_c"),
                                                              F.col("value").alias(out))
    lookup = bounded_broadcast(lookup, max_broadcast_rows)
    return df.join(lookup, F.col(code).cast("long") == F.col("_c"), "left").drop("_c")


def decode(df: DataFrame, labels: Sequence[str], code: str, out: str) -> DataFrame:
    """Turn numeric codes back into names through the label list."""
    staged = df.withColumn("_code_d", F.col(code).cast("double"))
    conv = IndexToString(inputCol="_code_d", outputCol=out, labels=list(labels))
    return conv.transform(staged).drop("_code_d")


def cardinalities(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: distinct non-null values (arity), whether a null occurs,
    and bins = arity + 1, the bins a tree needs with one extra code."""
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
        for c in columns])))
    return (pairs.groupBy("feature").agg(
        F.count_distinct("value").alias("arity"),
        F.max(F.col("value").isNull()).alias("has_null"))
        .withColumn("bins", F.col("arity") + 1))
