"""Read back exported coded rows: header-less lines of five integers
separated by a comma and a space, label last."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENCODED_COLUMNS = ["hour_code", "day_code", "district_code", "address_code", "label_code"]


def parse_encoded_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Type a column of coded text lines.

    Lines with fewer than two fields are dropped; each field is read as an
    integer, ignoring spaces around it.
    """
    parts = F.split(F.col(column), ",")
    staged = lines.select(parts.alias("_p")).filter(F.size("_p") >= 2)
    return staged.select(*[
        F.trim(F.try_element_at(F.col("_p"), F.lit(i + 1))).try_cast("int").alias(name)
        for i, name in enumerate(ENCODED_COLUMNS)
    ])


def read_encoded_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read coded text files written by the encode export."""
    return parse_encoded_lines(spark.read.text(path))
