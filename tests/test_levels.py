"""Level shifts against every possible cut of short made-up series."""

import math
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from blotter.operators.segments import best_cut, equal_runs
from blotter.plans import levels
from tests.conftest import sf_dir

START = datetime(2024, 1, 1, 13)


def score(series, cuts, penalty):
    parts = [series[a:b] for a, b in zip(cuts, [*cuts[1:], len(series)])]
    return sum(2 * sum(p) * math.log(sum(p) / len(p)) if sum(p) else 0 for p in parts) - penalty * len(parts)


def test_no_cut_is_better():
    rng = np.random.default_rng(2)
    for trial in range(150):
        size, penalty = int(rng.integers(1, 12)), float(rng.choice([0.5, 2, 7]))
        series = np.repeat(rng.integers(0, 9, size), rng.integers(1, 4, size))[:12] * rng.integers(0, 2)
        day = np.flatnonzero(series)
        starts, n = equal_runs(day, series[day], 0, len(series) - 1)
        cuts = starts[best_cut(np.diff(starts, append=len(series)), n, penalty)].tolist()
        every = (score(series.tolist(), [0, *c], penalty) for k in range(len(series)) for c in combinations(range(1, len(series)), k))
        assert score(series.tolist(), cuts, penalty) == pytest.approx(max(every))


def test_planted_shifts(spark):
    """A district whose level trebles on day 40 and one that only reports on day 60."""
    rows = [("north", START + timedelta(days=d)) for d in range(80) for _ in range(5 if d < 40 else 15)]
    rows += [(None, START + timedelta(days=60))] * 30 + [("NORTH", None)]
    got = {(r.district, (r.start_day - START.date()).days, (r.end_day - START.date()).days, r.n, r["mean"])
           for r in levels.level_stretches(spark.createDataFrame(rows, "district string, occurred_at timestamp_ntz")).collect()}
    assert got == {("North", 0, 39, 200, 5.0), ("North", 40, 79, 600, 15.0),
                   (None, 0, 59, 0, 0.0), (None, 60, 60, 30, 30.0), (None, 61, 79, 0, 0.0)}


def test_empty_table(spark):
    assert levels.level_stretches(spark.createDataFrame([], "district string, occurred_at timestamp_ntz")).collect() == []


def test_stretches_cover_all_days(spark):
    rows = levels.daily_change_points(spark, sf_dir("odd")).collect()
    for district in {r.district for r in rows}:
        own = sorted((r.start_day, r.end_day) for r in rows if r.district == district)
        assert own[0][0] == min(r.start_day for r in rows) and own[-1][1] == max(r.end_day for r in rows)
        assert all(b[0] - a[1] == timedelta(days=1) for a, b in zip(own, own[1:]))
