"""Column expressions: ``Column -> Column`` helpers that stay inside
whole-stage code generation (no Python UDFs)."""

from blotter.functions.text import normalize, streets, itemset_label
from blotter.functions.calendar import (
    hour2, hour_bucket, bucket_label, weekday_name, WEEKDAYS,
)
from blotter.functions.formatting import plain_decimal, round_half_away

__all__ = [
    "normalize", "streets", "itemset_label", "hour2", "hour_bucket", "bucket_label",
    "weekday_name", "WEEKDAYS", "plain_decimal", "round_half_away",
]
