"""Feature sets, vocabularies, codes and splits of labelled incidents.

Coded rows number each feature's distinct non-null values from 0 in
ascending code-point order, with the next code reserved for null or unseen
values, and number the labels from 0 in the same order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import normalize
from blotter.operators import encoding, features, splits
from blotter.plans.sql import hour2 as sql_hour2
from blotter.plans.sql import norm
from blotter.sources.encoded import parse_encoded_lines
from blotter.sources.tables import read_incidents

SEED = 11
HOLDOUT_RATIO = 0.6
EXACT_RATIO = 0.7
FEATURE_COLUMNS = features.ADDRESS_FEATURES
CODE_COLUMNS = ["hour_code", "day_code", "district_code", "address_code"]
FEATURE_NAMES = ["hour", "day_of_week", "district", "address"]
LABEL = features.LABEL


def address_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category label with two-digit hour, weekday, district and address."""
    return features.address_features(read_incidents(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category label with two-digit hour, weekday, month, year and district."""
    return features.calendar_features(read_incidents(spark, data_dir))


def labelled_rows(spark: SparkSession, data_dir: str, calendar: bool = False) -> DataFrame:
    """Labelled incidents with a feature set and their receipt time."""
    df = read_incidents(spark, data_dir)
    make = features.calendar_features if calendar else features.address_features
    return features.labelled(make(df, keep=("reported_at",)))


def feature_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, value, code) for the address features and the label."""
    rows = labelled_rows(spark, data_dir)
    return encoding.vocabulary_table(rows, FEATURE_COLUMNS + [LABEL])


def _vocab_sql(columns, table="l") -> str:
    parts = " UNION ALL ".join(f"SELECT DISTINCT '{c}' AS feature, CAST({c} AS VARCHAR) AS value "
                               f"FROM {table} WHERE {c} IS NOT NULL" for c in columns)
    return (f"SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 "
            f"AS INTEGER) AS code FROM ({parts})")


_LABELLED_SQL = f"""
SELECT report_id, reported_at, {norm('category')} AS category, {sql_hour2('occurred_at')} AS hour2,
       {norm('day_of_week')} AS day_of_week, {norm('district')} AS district,
       {norm('address')} AS address, month(occurred_at) AS month, year(occurred_at) AS year
FROM incident_reports WHERE category IS NOT NULL
"""

ADDRESS_FEATURES_SQL = f"""
SELECT report_id, {norm('category')} AS category, {sql_hour2('occurred_at')} AS hour2,
       {norm('day_of_week')} AS day_of_week, {norm('district')} AS district,
       {norm('address')} AS address FROM incident_reports
"""

CALENDAR_FEATURES_SQL = f"""
SELECT report_id, {norm('category')} AS category, {sql_hour2('occurred_at')} AS hour2,
       {norm('day_of_week')} AS day_of_week, month(occurred_at) AS month,
       year(occurred_at) AS year, {norm('district')} AS district FROM incident_reports
"""

FEATURE_VOCABULARY_SQL = f"""
WITH l AS ({_LABELLED_SQL})
{_vocab_sql(FEATURE_COLUMNS + [LABEL])}
"""


def feature_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values, null presence and tree bins of each model feature."""
    df = read_incidents(spark, data_dir)
    rows = features.labelled(features.calendar_features(df.withColumn("_a", normalize("address")),
                                                        keep=(F.col("_a").alias("address"),)))
    cols = ["hour2", "day_of_week", "month", "year", "district", "address", LABEL]
    return encoding.cardinalities(rows, cols)


FEATURE_CARDINALITIES_SQL = f"""
WITH l AS ({_LABELLED_SQL})
{" UNION ALL ".join(f"SELECT '{c}' AS feature, count(DISTINCT {c}) AS arity, "
                    f"bool_or({c} IS NULL) AS has_null, count(DISTINCT {c}) + 1 AS bins FROM l"
                    for c in ["hour2", "day_of_week", "month", "year", "district", "address", "category"])}
"""


def coded_rows(spark: SparkSession, data_dir: str, cleaned: DataFrame | None = None):
    """Labelled rows coded with vocabularies fitted on all labelled rows.

    ``cleaned`` has these rows if they are at hand.

    Returns (coded DataFrame with report_id, reported_at, the four feature
    codes and label_code; the vocabulary as a (feature, value, code) table,
    checkpointed in the shared folder so every join reads one fixed copy).
    """
    rows = labelled_rows(spark, data_dir) if cleaned is None else cleaned
    vocab = encoding.vocabulary_table(rows, FEATURE_COLUMNS + [LABEL]).checkpoint(eager=True)
    coded = encoding.encode_with_table(rows, vocab, FEATURE_COLUMNS + [LABEL],
                                       CODE_COLUMNS + ["label_code"])
    return coded.select("report_id", "reported_at", *CODE_COLUMNS, "label_code",
                        *FEATURE_COLUMNS, LABEL), vocab


def encode_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """report_id and the five integer codes of every labelled row."""
    coded, _ = coded_rows(spark, data_dir)
    return coded.select("report_id", *CODE_COLUMNS, "label_code")


def _code_sql(c: str, vocab_table: str = "v") -> str:
    return (f"coalesce((SELECT code FROM {vocab_table} WHERE feature = '{c}' AND value = l.{c}), "
            f"(SELECT count(*) FROM {vocab_table} WHERE feature = '{c}'))")


_CODES_SQL = ", ".join(f"CAST({_code_sql(c)} AS INTEGER) AS {o}" for c, o in
                      zip(FEATURE_COLUMNS + [LABEL], CODE_COLUMNS + ["label_code"]))

CODED_ROWS_SQL = f"""
WITH l AS ({_LABELLED_SQL}), v AS ({_vocab_sql(FEATURE_COLUMNS + [LABEL])})
SELECT report_id, reported_at, {_CODES_SQL} FROM l
"""

ENCODE_EXPORT_SQL = f"""
SELECT report_id, hour_code, day_code, district_code, address_code, label_code FROM ({CODED_ROWS_SQL})
"""


def encoded_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded rows as text 'h, d, p, a, label'."""
    coded = encode_export(spark, data_dir)
    return coded.select(F.concat_ws(", ", *[F.col(c).cast("string")
                                          for c in CODE_COLUMNS + ["label_code"]]).alias("text"))


def encoded_label_first_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded rows as text 'label: h d p a'."""
    coded = encode_export(spark, data_dir)
    return coded.select(F.concat(F.col("label_code").cast("string"), F.lit(": "),
                                 F.concat_ws(" ", *[F.col(c).cast("string") for c in CODE_COLUMNS]))
                        .alias("text"))


ENCODED_CSV_EXPORT_SQL = f"""
SELECT concat_ws(', ', hour_code, day_code, district_code, address_code, label_code) AS text
FROM ({ENCODE_EXPORT_SQL})
"""

ENCODED_LABEL_FIRST_EXPORT_SQL = f"""
SELECT label_code || ': ' || concat_ws(' ', hour_code, day_code, district_code, address_code) AS text
FROM ({ENCODE_EXPORT_SQL})
"""


def read_encoded_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported coded lines read back as a typed table."""
    lines = encoded_csv_export(spark, data_dir).withColumnRenamed("text", "value")
    return parse_encoded_lines(lines)


READ_ENCODED_CSV_SQL = f"""
SELECT hour_code, day_code, district_code, address_code, label_code FROM ({ENCODE_EXPORT_SQL})
"""


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label codes of the coded rows turned back into category names."""
    coded, vocab = coded_rows(spark, data_dir)
    out = encoding.decode_with_table(coded.drop(LABEL), vocab, LABEL, "label_code", "label")
    return out.select("report_id", "label_code", "label")


DECODE_LABELS_SQL = f"""
WITH l AS ({_LABELLED_SQL}), v AS ({_vocab_sql([LABEL])})
SELECT report_id, CAST({_code_sql(LABEL)} AS INTEGER) AS label_code, category AS label FROM l
"""


def with_holdout_split(rows: DataFrame) -> DataFrame:
    """The 60/40 seeded split of labelled rows."""
    return splits.hash_split(rows, HOLDOUT_RATIO, SEED)


def with_exact_split(rows: DataFrame) -> DataFrame:
    """The exact 70/30 split of labelled rows."""
    return splits.exact_split(rows, EXACT_RATIO, SEED)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled row assigned to train (about 60%) or test, seed 11."""
    rows = features.labelled(read_incidents(spark, data_dir).select(
        "report_id", "reported_at", "category"))
    return with_holdout_split(rows).select("report_id", "reported_at", "split")


_U_SQL = ("CAST(('0x' || substr(md5('11:' || report_id || ':' || "
          "strftime(reported_at, '%Y-%m-%d %H:%M:%S.%f')), 1, 8))::BIGINT AS DOUBLE) / 4294967296.0")

TRAIN_TEST_SPLIT_SQL = f"""
SELECT report_id, reported_at, CASE WHEN {_U_SQL} < 0.6 THEN 'train' ELSE 'test' END AS split
FROM incident_reports WHERE category IS NOT NULL
"""


def exact_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly floor(0.7 n) labelled rows for training, the rest for test."""
    rows = features.labelled(read_incidents(spark, data_dir).select(
        "report_id", "reported_at", "category"))
    return with_exact_split(rows).select("report_id", "reported_at", "split")


_KEY_SQL = "report_id || ':' || strftime(reported_at, '%Y-%m-%d %H:%M:%S.%f')"
EXACT_SPLIT_SQL = f"""
WITH l AS (SELECT report_id, reported_at, md5('11:' || {_KEY_SQL}) AS d, {_KEY_SQL} AS k
           FROM incident_reports WHERE category IS NOT NULL),
r AS (SELECT *, row_number() OVER (ORDER BY ('0x' || substr(d, 1, 8))::BIGINT,
                                            ('0x' || substr(d, 9, 8))::BIGINT, k) AS rn FROM l)
SELECT report_id, reported_at,
       CASE WHEN rn <= floor(0.7 * (SELECT count(*) FROM l)) THEN 'train' ELSE 'test' END AS split
FROM r
"""


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each part of the 60/40 and exact 70/30 splits."""
    holdout = train_test_split(spark, data_dir).groupBy("split").count().select(
        F.lit("60_40").alias("scheme"), "split", F.col("count").alias("rows"))
    exact = exact_split(spark, data_dir).groupBy("split").count().select(
        F.lit("70_30").alias("scheme"), "split", F.col("count").alias("rows"))
    return holdout.unionByName(exact)


SPLIT_SIZES_SQL = f"""
SELECT '60_40' AS scheme, split, count(*) AS rows FROM ({TRAIN_TEST_SPLIT_SQL}) GROUP BY split
UNION ALL SELECT '70_30', 'train', CAST(floor(0.7 * count(*)) AS BIGINT) FROM incident_reports
  WHERE category IS NOT NULL
UNION ALL SELECT '70_30', 'test', count(*) - CAST(floor(0.7 * count(*)) AS BIGINT) FROM incident_reports
  WHERE category IS NOT NULL
"""


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address features coded with vocabularies fitted on the train rows of
    the 60/40 split; the label vocabulary covers all labelled rows."""
    rows = with_holdout_split(labelled_rows(spark, data_dir))
    vocab = encoding.vocabulary_table(rows.filter(F.col("split") == "train"), FEATURE_COLUMNS).unionByName(
        encoding.vocabulary_table(rows, [LABEL]))
    coded = encoding.encode_with_table(rows, vocab, FEATURE_COLUMNS + [LABEL], CODE_COLUMNS + ["label_code"])
    return coded.select("report_id", "split", *CODE_COLUMNS, "label_code")


ENCODE_FEATURES_SQL = f"""
WITH a AS ({_LABELLED_SQL}),
l AS (SELECT *, CASE WHEN {_U_SQL} < 0.6 THEN 'train' ELSE 'test' END AS split FROM a),
t AS (SELECT * FROM l WHERE split = 'train'),
v AS ({_vocab_sql(FEATURE_COLUMNS, 't')} UNION ALL {_vocab_sql([LABEL], 'l')})
SELECT report_id, split, {_CODES_SQL} FROM l
"""
