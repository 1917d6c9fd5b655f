"""Model feature sets of incident rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import hour2
from blotter.functions.text import normalize

# Feature columns of the two feature sets, in model order.
ADDRESS_FEATURES = ["hour2", "day_of_week", "district", "address"]
CALENDAR_FEATURES = ["hour2", "day_of_week", "month", "year", "district"]
LABEL = "category"


def address_features(df: DataFrame, keep=()) -> DataFrame:
    """report_id, the normalised category label, two-digit hour, weekday,
    district and address, plus any ``keep`` columns.  Nulls stay null."""
    return df.select(
        "report_id", *keep, normalize("category").alias("category"), hour2("occurred_at").alias("hour2"),
        normalize("day_of_week").alias("day_of_week"), normalize("district").alias("district"),
        normalize("address").alias("address"))


def calendar_features(df: DataFrame, keep=()) -> DataFrame:
    """report_id, the category label, two-digit hour, stored weekday, month,
    year and district, plus any ``keep`` columns."""
    return df.select(
        "report_id", *keep, normalize("category").alias("category"), hour2("occurred_at").alias("hour2"),
        normalize("day_of_week").alias("day_of_week"), F.month("occurred_at").alias("month"),
        F.year("occurred_at").alias("year"), normalize("district").alias("district"))


def labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows that carry a label."""
    return df.filter(F.col(label).isNotNull())
