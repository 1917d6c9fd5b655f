"""Feature sets, vocabularies, codes and splits."""

import math

import pytest
from pyspark.sql import functions as F

from blotter.operators import encoding, splits
from blotter.plans import features
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (features.address_features, features.ADDRESS_FEATURES_SQL),
    (features.calendar_features, features.CALENDAR_FEATURES_SQL),
    (features.feature_vocabulary, features.FEATURE_VOCABULARY_SQL),
    (features.feature_cardinalities, features.FEATURE_CARDINALITIES_SQL),
    (features.encode_export, features.ENCODE_EXPORT_SQL),
    (features.encoded_csv_export, features.ENCODED_CSV_EXPORT_SQL),
    (features.encoded_label_first_export, features.ENCODED_LABEL_FIRST_EXPORT_SQL),
    (features.read_encoded_csv, features.READ_ENCODED_CSV_SQL),
    (features.decode_labels, features.DECODE_LABELS_SQL),
    (features.train_test_split, features.TRAIN_TEST_SPLIT_SQL),
    (features.exact_split, features.EXACT_SPLIT_SQL),
    (features.split_sizes, features.SPLIT_SIZES_SQL),
    (features.encode_features, features.ENCODE_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql):
    d = sf_dir(folder)
    assert_same_rows(query(spark, d), duck(d), sql)


def test_unseen_and_null_codes(spark):
    train = spark.createDataFrame([("b",), ("a",), ("c",), ("a",)], "f string")
    vocab = encoding.fit_vocabulary(train, ["f"])
    assert vocab["f"] == ["a", "b", "c"]
    rows = spark.createDataFrame([("b",), ("a",), ("c",), ("z",), (None,)], "f string")
    got = [r["code"] for r in encoding.encode(rows, vocab, ["f"], ["code"]).collect()]
    assert got == [1, 0, 2, 3, 3]


def test_labels_decode_as_numbers(spark):
    labels = [f"L{i}" for i in range(12)]
    rows = spark.createDataFrame([(i,) for i in range(12)], "code int")
    out = encoding.decode(rows, labels, "code", "label").collect()
    assert [r["label"] for r in out] == labels


def test_exact_split_handles_copy_groups(spark):
    # One key repeated many times: the cut may fall inside the copy group.
    rows = [(1, "2024-01-01 00:00:00")] * 500 + [(i, "2024-01-02 00:00:00") for i in range(2, 700)]
    df = (spark.createDataFrame(rows, "report_id long, t string")
          .select("report_id", F.col("t").cast("timestamp_ntz").alias("reported_at")))
    for parts in (1, 3, 7):
        out = splits.exact_split(df.repartition(parts), 0.7, 11)
        counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
        assert counts["train"] == math.floor(0.7 * len(rows))
        assert counts["train"] + counts["test"] == len(rows)


def test_exact_split_ignores_partitioning(spark):
    d = sf_dir("sf0.01")
    rows = spark.read.parquet(f"{d}/incident_reports.parquet").select("report_id", "reported_at")
    a = splits.exact_split(rows, 0.7, 11)
    b = splits.exact_split(rows.repartition(5, "reported_at"), 0.7, 11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_exact_split_takes_the_exact_floor(spark):
    from blotter.operators.splits import exact_split
    from pyspark.sql import functions as F
    for n, train in ((90, 63), (170, 119), (330, 231)):
        rows = exact_split(spark.range(n), 0.7, key=F.col("id").cast("string"))
        assert rows.where("split = 'train'").count() == train
