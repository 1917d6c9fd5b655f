"""Row-level cleaning: normalised text and calendar parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.calendar import hour2
from blotter.functions.text import normalize
from blotter.sources.tables import TEXT_COLUMNS


def normalize_text(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Replace each named text column by its normalised value."""
    return df.withColumns({c: normalize(c) for c in columns})


def with_time_parts(df: DataFrame, ts: str = "occurred_at") -> DataFrame:
    """Add year, month, day, hour, minute, second and the two-digit hour.

    Parts are read from the stored wall-clock value; all are null when the
    timestamp is null.
    """
    t = F.col(ts)
    return df.withColumns({
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "hour": F.hour(t),
        "minute": F.minute(t),
        "second": F.second(t).cast("int"),
        "hour2": hour2(t),
    })
