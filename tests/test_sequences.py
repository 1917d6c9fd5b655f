"""Frequent offence sequences against a loop over all events of made-up weeks."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from blotter.functions.text import normalize
from blotter.plans import sequences
from blotter.sources.tables import read_incidents
from tests.conftest import sf_dir

EVENTS = "district string, category string, occurred_at timestamp_ntz"


def plain(rows, support):
    weeks = defaultdict(set)
    for district, category, at in rows:
        if category is not None and at is not None:
            weeks[district and district.title(), (at.date() - timedelta(days=at.weekday()))].add((at, category.title()))
    found = Counter()
    for events in weeks.values():
        follow = {e: [f for f in events if timedelta(0) < f[0] - e[0] <= timedelta(hours=4)] for e in events}
        found.update({(e[1],) for e in events} | {(e[1], f[1]) for e in events for f in follow[e]}
                     | {(e[1], f[1], g[1]) for e in events for f in follow[e] for g in follow[f]})
    n = len(weeks)
    return {p: (freq, pytest.approx(freq / found[p[:-1]]), pytest.approx(freq / found[p[:-1]] - found[p[-1:]] / n))
            for p, freq in found.items() if len(p) > 1 and freq >= math.ceil(support * n)}


def result(spark, rows, support):
    found = sequences.following_offences(spark.createDataFrame(rows, EVENTS).repartition(3), support).collect()
    got = {tuple(r["items"]): (r.freq, r.confidence, r.interest) for r in found}
    assert len(got) == len(found)
    return got


@pytest.mark.parametrize("kinds, support", [(5, 0.1), (70, 0.03)])
def test_equals_a_loop(spark, kinds, support):
    rng = np.random.default_rng(kinds)
    rows = []
    for _ in range(2500):
        # Whole hours, so that many gaps are exactly four hours; around 1970, a Monday's midnight and New Year.
        at = [datetime(1969, 12, 27), datetime(2024, 12, 28)][rng.integers(2)] + timedelta(hours=int(rng.integers(24 * 40)))
        rows.append((["north", "NORTH", "south", None][rng.integers(4)], f"kind{int(rng.integers(kinds))}", at))
    rows += rows[:200] + [("north", None, datetime(2024, 12, 30)), ("east", "kind1", None)]
    want = plain(rows, support)
    assert len(want) > 50 and result(spark, rows, support) == want


def test_empty_table(spark):
    assert result(spark, [], 0.1) == {}


def test_stored_reports(spark):
    reports = read_incidents(spark, sf_dir("sf0.001"))
    rows = [tuple(r) for r in reports.select(normalize("district"), normalize("category"), "occurred_at").collect()]
    # Names as whole words, so that the loop leaves them as they are.
    names = {name: f"N{i}" for i, name in enumerate({r[i] for r in rows for i in (0, 1)} - {None})}
    want = plain([(names.get(d), names.get(c), at) for d, c, at in rows], 0.0005)
    got = sequences.following_offences(reports, 0.0005).collect()
    assert {tuple(names[i] for i in r["items"]): (r.freq, r.confidence, r.interest) for r in got} == want and want
