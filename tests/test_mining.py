"""Itemsets and rules against brute-force SQL, FP-growth and a hand-made case."""

import pytest
from pyspark.sql import functions as F

from blotter.operators import patterns
from blotter.plans import mining
from tests.conftest import assert_same_rows, duck, sf_dir

CASES = [
    (mining.baskets, mining.BASKETS_SQL, False),
    (mining.frequent_itemsets, mining.FREQUENT_ITEMSETS_SQL, False),
    (mining.large_itemsets, mining.LARGE_ITEMSETS_SQL, False),
    (mining.qualified_itemsets, mining.QUALIFIED_ITEMSETS_SQL, False),
    (mining.itemset_rules, mining.ITEMSET_RULES_SQL, False),
    (mining.rule_confidence, mining.RULE_CONFIDENCE_SQL, False),
    (mining.rule_interest, mining.RULE_INTEREST_SQL, False),
    (mining.top_rules_by_interest, mining.TOP_RULES_BY_INTEREST_SQL, True),
    (mining.mining_counts, mining.MINING_COUNTS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, query, sql, ordered):
    d = sf_dir(folder)
    assert_same_rows(query(spark, d), duck(d), sql, ordered=ordered)


def _hand_baskets(spark):
    rows = [(["a", "b", "c"],)] * 3 + [(["a", "d"],)] * 2 + [(["e"],)] * 5
    return spark.createDataFrame(rows, "items array<string>")


def test_hand_made_itemsets(spark):
    sets = patterns.frequent_itemsets(_hand_baskets(spark), 0.25)
    got = {tuple(r["items"]): r["freq"] for r in sets.collect()}
    assert got == {("a",): 5, ("e",): 5, ("b",): 3, ("c",): 3, ("a", "b"): 3, ("a", "c"): 3,
                   ("b", "c"): 3, ("a", "b", "c"): 3}
    rules = {(tuple(r["antecedent"]), r["consequent"]): (r["confidence"], r["interest"])
             for r in patterns.association_rules(sets, 10).collect()}
    assert rules[(("b", "c"), "a")] == pytest.approx((1.0, 0.5))
    assert rules[(("a", "c"), "b")] == pytest.approx((1.0, 0.7))
    assert rules[(("a", "b"), "c")] == pytest.approx((1.0, 0.7))


def test_fpgrowth_agrees(spark):
    d = sf_dir("sf0.01")
    b = mining.baskets(spark, d)
    ours = patterns.frequent_itemsets(b, 0.015)
    theirs = patterns.frequent_itemsets_fpgrowth(b, 0.015)
    assert ours.exceptAll(theirs).count() == 0 and theirs.exceptAll(ours).count() == 0


def test_subsets_of_frequent_are_frequent(spark):
    sets = mining.frequent_itemsets(spark, sf_dir("sf0.01"))
    by_items = {tuple(r["items"]): r["freq"] for r in sets.collect()}
    for items, freq in by_items.items():
        for i in range(len(items)):
            sub = items[:i] + items[i + 1:]
            if sub:
                assert by_items[sub] >= freq


@pytest.mark.parametrize("error,failure", [(0.0009, 1e-6), (0.02, 0.001)])
def test_approx_itemsets_within_bounds(spark, error, failure):
    d = sf_dir("sf0.01")
    baskets = [frozenset(r["items"]) for r in mining.baskets(spark, d).select("items").collect()]
    n = len(baskets)
    got = {frozenset(r["items"]): r["support"]
           for r in mining.approx_frequent_itemsets(spark, d, error, failure).collect()}
    true = {items: sum(items <= b for b in baskets) / n for items in got}
    assert all(abs(got[items] - true[items]) <= error for items in got)
    assert all(support >= mining.MIN_SUPPORT - error for support in true.values())
    for r in mining.frequent_itemsets(spark, d).collect():
        assert r["freq"] / n < mining.MIN_SUPPORT + error or frozenset(r["items"]) in got
    # The loose bound is met by part of the baskets, so its estimates are not exact.
    assert (mining.sample_size(error, failure) < n / 1.2) == (got != true)
