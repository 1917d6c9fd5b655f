"""Text report output: one line per row, as the project saves its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, text: str = "text", order_by=None) -> None:
    """Write column ``text`` as lines.

    With ``order_by`` the lines keep that order: the rows are range-sorted,
    so part files hold consecutive lines in file-name order.  Without it
    the lines are written in parallel in no particular order.
    """
    out = df.select(text, *(order_by or []))
    if order_by:
        out = out.orderBy(*order_by)
    out.select(F.col(text).alias("value")).write.mode("overwrite").text(path)
