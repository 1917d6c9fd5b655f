"""Readers: the typed incident history, the raw daily CSV drops, the two
lookup lists and the exported coded text."""

from blotter.sources.tables import (
    read_incidents, read_report_lines, read_districts, read_offense_categories,
    INCIDENT_COLUMNS, TEXT_COLUMNS,
)
from blotter.sources.drops import parse_drop_lines, DROP_HEADER, DROP_SCHEMA
from blotter.sources.encoded import read_encoded_csv, parse_encoded_lines

__all__ = [
    "read_incidents", "read_report_lines", "read_districts", "read_offense_categories",
    "INCIDENT_COLUMNS", "TEXT_COLUMNS", "parse_drop_lines", "DROP_HEADER", "DROP_SCHEMA",
    "read_encoded_csv", "parse_encoded_lines",
]
