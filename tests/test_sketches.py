"""Sketch-based profiles against exact answers, within their error bounds."""

import pytest
from pyspark.sql import functions as F

from blotter.operators.sketches import heavy_hitters
from blotter.plans import sketches
from blotter.plans.sql import norm
from tests.conftest import duck, sf_dir

FOLDERS = ["sf0.01", "odd"]


def _key(v):
    return "\0null" if v is None else v


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_addresses_within_five_percent(spark, folder):
    d = sf_dir(folder)
    exact = dict(duck(d).execute(
        f"SELECT {norm('district')} AS d, count(DISTINCT {norm('address')}) "
        "FROM incident_reports GROUP BY 1").fetchall())
    got = {r.district: r.distinct_addresses for r in sketches.approx_distinct_addresses(spark, d).collect()}
    assert set(map(_key, got)) == set(map(_key, exact))
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_quantiles_within_one_percent_of_rank(spark, folder):
    d = sf_dir(folder)
    con = duck(d)
    con.execute(f"""CREATE TABLE dl AS SELECT {norm('district')} AS district,
        CAST(trunc((epoch_us(reported_at) - epoch_us(occurred_at)) / 1000000.0) AS BIGINT) AS delay
        FROM incident_reports WHERE occurred_at IS NOT NULL""")
    got = sketches.approx_delay_quantiles(spark, d).collect()
    by_district = {}
    for r in got:
        by_district.setdefault(_key(r.district), []).append((r.q, r.delay_s))
        where = "district IS NULL" if r.district is None else "district = ?"
        args = [] if r.district is None else [r.district]
        n, below, upto = con.execute(
            f"SELECT count(*), count(*) FILTER (WHERE delay < {r.delay_s}), "
            f"count(*) FILTER (WHERE delay <= {r.delay_s}) FROM dl WHERE {where}", args).fetchone()
        assert below <= r.q * n + 0.01 * n
        assert upto >= r.q * n - 0.01 * n
    for values in by_district.values():
        values.sort()
        assert [q for q, _ in values] == sketches.DELAY_QUANTILES
        assert all(a[1] <= b[1] for a, b in zip(values, values[1:]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_addresses_bounds(spark, folder):
    d = sf_dir(folder)
    con = duck(d)
    n = con.execute("SELECT count(*) FROM incident_reports").fetchone()[0]
    exact = dict(con.execute(f"SELECT {norm('address')}, count(*) FROM incident_reports "
                             f"WHERE {norm('address')} IS NOT NULL GROUP BY 1").fetchall())
    got = {r.address: r.est for r in sketches.approx_top_addresses(spark, d).collect()}
    for a, c in exact.items():
        if c >= 0.01 * n:
            assert a in got
    for a, est in got.items():
        assert exact[a] >= 0.009 * n
        assert abs(est - exact[a]) <= 0.001 * n


def test_heavy_hitters_with_a_hot_key(spark):
    # Made-up items: one key holds a third of the rows, the rest are spread
    # thin, with nulls among them, over several partitions.
    rows = [("hot",)] * 3000 + [(f"k{i % 2000}",) for i in range(5000)] + [(None,)] * 1000 \
        + [("warm",)] * 400
    df = spark.createDataFrame(rows, "item string").repartition(5)
    got = {r.item: r.est for r in heavy_hitters(df, "item", 0.01, 0.001).collect()}
    n = len(rows)
    assert set(got) == {"hot", "warm"}
    assert 3000 - 0.001 * n <= got["hot"] <= 3000
    assert 400 - 0.001 * n <= got["warm"] <= 400


def test_heavy_hitters_counts_nulls_in_n_only(spark):
    df = spark.createDataFrame([(None,)] * 99 + [("a",)], "item string")
    got = heavy_hitters(df, "item", 0.01, 0.001).select("item", F.col("est")).collect()
    assert [(r.item, r.est) for r in got] == [("a", 1)]
