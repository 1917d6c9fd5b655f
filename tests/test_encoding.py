"""Coding by vocabulary-table join: broadcast and shuffled lookups agree,
null and unseen values take the reserved code, and decoding inverts it."""

from pyspark.sql import functions as F

from blotter.operators import encoding


def _rows(spark):
    # Made-up rows with a repeated value, a null and a value the
    # vocabulary below never saw.
    return spark.createDataFrame(
        [(1, "b", "x"), (2, "a", "y"), (3, None, "x"), (4, "b", "z"), (5, "c", None)],
        "id long, f string, label string")


def test_broadcast_and_shuffled_lookups_agree(spark):
    df = _rows(spark)
    vocab = encoding.vocabulary_table(df.filter(F.col("id") < 4), ["f", "label"])
    small = encoding.encode_with_table(df, vocab, ["f", "label"], ["f_code", "label_code"])
    shuffled = encoding.encode_with_table(df, vocab, ["f", "label"], ["f_code", "label_code"],
                                          max_broadcast_rows=0)
    got = sorted(tuple(r) for r in small.select("id", "f_code", "label_code").collect())
    assert got == sorted(tuple(r) for r in shuffled.select("id", "f_code", "label_code").collect())
    # train vocabulary: f = [a, b], label = [x, y]; null and unseen get the arity
    assert got == [(1, 1, 0), (2, 0, 1), (3, 2, 0), (4, 1, 2), (5, 2, 2)]


def test_decode_inverts_the_codes(spark):
    df = _rows(spark).filter(F.col("label").isNotNull())
    vocab = encoding.vocabulary_table(df, ["label"])
    coded = encoding.encode_with_table(df, vocab, ["label"], ["label_code"])
    back = encoding.decode_with_table(coded.drop("label"), vocab, "label", "label_code", "label")
    assert sorted(tuple(r) for r in back.select("id", "label").collect()) == \
        sorted(tuple(r) for r in df.select("id", "label").collect())


def test_codes_number_values_in_order_across_partitions(spark):
    df = spark.range(5000).select((F.col("id") % 1999).cast("string").alias("f"), (F.col("id") % 3).alias("g"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = encoding.vocabulary_table(df, ["f", "g"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    values = sorted(str(i) for i in range(1999))
    assert sorted(map(tuple, rows)) == sorted(
        [("f", v, i) for i, v in enumerate(values)] + [("g", str(i), i) for i in range(3)])
