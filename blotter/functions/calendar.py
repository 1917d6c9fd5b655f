"""Calendar parts of wall-clock timestamps (``timestamp_ntz``: no zone shift)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names in calendar order, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour2(ts: Column | str) -> Column:
    """Two-digit hour ``'00'`` to ``'23'``."""
    return F.lpad(F.hour(_col(ts)).cast("string"), 2, "0")


def hour_bucket(hour: Column | str, width: Column | int) -> Column:
    """Bucket number ``floor(hour / width)``."""
    w = F.lit(width) if isinstance(width, int) else width
    return F.floor(_col(hour) / w).cast("int")


def bucket_label(bucket: Column | str, width: Column | int) -> Column:
    """Bucket label ``'a~b'`` with ``a = width * k`` and ``b = width * (k + 1)``."""
    w = F.lit(width) if isinstance(width, int) else width
    k = _col(bucket)
    return F.format_string("%d~%d", w * k, w * (k + 1))


def weekday_name(ts: Column | str) -> Column:
    """English weekday name of a timestamp or date (``Monday`` ... ``Sunday``)."""
    return F.date_format(_col(ts), "EEEE")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from the start of 1970 to a wall-clock time, whatever the
    session's time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col.cast("timestamp_ntz"))
