"""Near repeats against a loop over all pairs of made-up incidents."""

import math
import time
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.plans import near_repeats

REPORTS = "report_id long, category string, occurred_at timestamp_ntz, x double, y double"
START = datetime(2024, 3, 1)


def metres(a, b):
    (x1, y1), (x2, y2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def plain(rows):
    groups = defaultdict(set)
    for report, category, at, x, y in rows:
        if at and x is not None and y is not None and abs(x) <= 180 and abs(y) <= 90 and (x, y) != (0, 0):
            groups[category and category.title()].add((report, at, x, y))
    out = {}
    for category, incidents in groups.items():
        found = [(metres(a[2:], b[2:]) <= 200, abs(a[1] - b[1]) <= timedelta(days=14))
                 for a, b in combinations(incidents, 2) if a[0] != b[0]]
        near, soon, both = (sum(map(f, found)) for f in (lambda p: p[0], lambda p: p[1], all))
        expected = near * soon / len(found) if found else None
        out[category] = (len(incidents), len(found), near, soon, both, expected and pytest.approx(expected),
                         both / expected if expected else None)
    return {k: v[:5] + (v[5] if v[5] is not None else None, v[6] and pytest.approx(v[6])) for k, v in out.items()}


def result(spark, rows):
    frame = spark.createDataFrame(rows, REPORTS).repartition(4)
    return {r[0]: tuple(r[1:]) for r in near_repeats.near_repeats(frame).collect()}


def test_equals_all_pairs(spark):
    rng = np.random.default_rng(8)
    rows = []
    for i in range(500):
        # Around a city, the date line and a pole; many share a place or a time.
        x, y = [(-122.4, 37.7), (179.999, 10.0), (15.0, 89.9995)][i % 3 if i % 5 == 0 else 0]
        x, y = x + rng.integers(-9, 9) * 0.0008, min(90.0, y + rng.integers(-9, 9) * 0.0008)
        at = START + timedelta(hours=int(rng.integers(0, 40)) * 24, minutes=int(rng.integers(0, 2)))
        rows.append((int(rng.integers(0, 400)), ["theft", "THEFT", "Fraud", None][rng.integers(0, 4)], at,
                     float(x - 360 if x > 180 else x), float(y)))
    rows += rows[:50] + [(900, "theft", None, 1.0, 1.0), (901, "theft", START, 0.0, 0.0), (902, "theft", START, None, 3.0),
                         (903, "lone", START, 5.0, 5.0), (904, "theft", START, 200.0, 5.0)]
    assert result(spark, rows) == plain(rows)


def test_one_hot_address_is_counted_without_its_pairs(spark):
    """200,000 incidents at one place, a minute apart, have 2e10 pairs."""
    n = 200_000
    frame = spark.range(n).select(F.col("id").alias("report_id"), F.lit("theft").alias("category"), F.expr(
        "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, cast(id as int))").alias("occurred_at"),
        F.lit(-122.4).alias("x"), F.lit(37.7).alias("y"))
    begun = time.monotonic()
    [row] = near_repeats.near_repeats(frame).collect()
    reach = 14 * 24 * 60
    soon = sum(min(reach, n - 1 - i) for i in range(n))
    assert tuple(row)[1:6] == (n, n * (n - 1) // 2, n * (n - 1) // 2, soon, soon) and row.ratio == pytest.approx(1)
    assert time.monotonic() - begun < 60


def test_empty_table(spark):
    assert result(spark, []) == {}
