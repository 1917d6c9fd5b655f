"""Frequent itemsets and association rules over six-item incident baskets.

A basket holds the two-digit hour and the normalised category, weekday,
district, resolution and address of one incident row; every row counts,
repeated rows included.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.calendar import hour2
from blotter.functions.text import normalize
from blotter.operators import patterns
from blotter.plans.sql import hour2 as sql_hour2
from blotter.plans.sql import norm
from blotter.session import shared_dir
from blotter.sources.tables import read_incidents

MIN_SUPPORT = 0.015
MIN_RULE_SIZE = 3
BASKET_COLUMNS = ["hour", "category", "day_of_week", "district", "resolution", "address"]
ITEMSET_BOUND = patterns.itemset_bound(len(BASKET_COLUMNS), MIN_SUPPORT)


def basket_items(qualify: bool = False) -> list[Column]:
    """The six basket values of a row; with ``qualify`` each is 'column=value'."""
    values = [hour2("occurred_at")] + [normalize(c) for c in BASKET_COLUMNS[1:]]
    if not qualify:
        return values
    return [F.concat(F.lit(f"{name}="), v) for name, v in zip(BASKET_COLUMNS, values)]


def incident_baskets(df: DataFrame, qualify: bool = False) -> DataFrame:
    """One basket per incident row: report_id, reported_at, items."""
    return df.select("report_id", "reported_at", patterns.basket(basket_items(qualify)).alias("items"))


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each incident's basket of up to six distinct items."""
    return incident_baskets(read_incidents(spark, data_dir))


def _mined(spark: SparkSession, data_dir: str, qualify: bool = False):
    incidents = read_incidents(spark, data_dir)
    n = incidents.count()
    b = incident_baskets(incidents, qualify)
    return patterns.frequent_itemsets(b, MIN_SUPPORT, n=n, max_items=len(BASKET_COLUMNS)), n


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every itemset in at least 1.5% of baskets, with its support count."""
    return _mined(spark, data_dir)[0]


def large_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets of three or more items."""
    sets, _ = _mined(spark, data_dir)
    return sets.filter(F.col("size") >= MIN_RULE_SIZE).select("items", "freq")


def itemset_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-consequent rules from large itemsets with freq, confidence and interest."""
    sets, n = _mined(spark, data_dir)
    return patterns.association_rules(sets, n, MIN_RULE_SIZE, max_itemsets=ITEMSET_BOUND)


def rule_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence of each rule from a large itemset."""
    return itemset_rules(spark, data_dir).select("antecedent", "consequent", "confidence")


def rule_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest (confidence minus the consequent's share) of each rule."""
    return itemset_rules(spark, data_dir).select("antecedent", "consequent", "interest")


def top_rules_by_interest(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The 20 rules of highest interest."""
    return patterns.top_rules(itemset_rules(spark, data_dir), k)


def qualified_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent itemsets whose items name their column ('district=Central')."""
    return _mined(spark, data_dir, qualify=True)[0]


def mining_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes behind the itemset report: baskets, threshold, itemsets, rules."""
    sets, n = _mined(spark, data_dir)
    sizes = sets.agg(
        F.count(F.lit(1)).alias("frequent_itemsets"),
        F.count(F.when(F.col("size") >= MIN_RULE_SIZE, 1)).alias("large_itemsets"),
        F.coalesce(F.sum(F.when(F.col("size") >= MIN_RULE_SIZE, F.col("size"))), F.lit(0))
        .cast("long").alias("rules"))
    def measure(name: str, value) -> Column:
        return F.struct(F.lit(name).alias("measure"), value.cast("long").alias("value"))

    measures = F.array(
        measure("baskets", F.lit(n)),
        measure("min_count", F.lit(patterns.min_count(n, MIN_SUPPORT))),
        measure("frequent_itemsets", F.col("frequent_itemsets")),
        measure("large_itemsets", F.col("large_itemsets")),
        measure("rules", F.col("rules")),
    )
    return sizes.select(F.inline(measures))


def sample_size(error: float, failure: float) -> int:
    """Baskets that estimate a support within ``error``, except with
    probability ``failure`` (Hoeffding's bound)."""
    return math.ceil(math.log(2 / failure) / (2 * error * error))


def approx_frequent_itemsets(spark: SparkSession, data_dir: str, error: float = 0.0009, failure: float = 1e-6,
                             seed: int = 11) -> DataFrame:
    """Frequent itemsets estimated from a random share of the baskets.

    The share is set so that each support estimate is within ``error`` of the
    truth, except with probability ``failure``.  An itemset is reported when its
    estimate reaches the support threshold.  The share is a fifth larger than
    the bound asks, as the size of the sample varies, and is never above 1.
    """
    shared_dir(spark)
    incidents = read_incidents(spark, data_dir)
    share = min(1.0, 1.2 * sample_size(error, failure) / max(incidents.count(), 1))
    b = incident_baskets(incidents.sample(fraction=share, seed=seed)).checkpoint(eager=True)
    k = b.count()
    sets = patterns.frequent_itemsets(b, MIN_SUPPORT, n=k, max_items=len(BASKET_COLUMNS))
    return sets.select("items", (F.col("freq") / F.lit(float(max(k, 1)))).alias("support"))


_ITEMS = [sql_hour2("occurred_at")] + [norm(c) for c in BASKET_COLUMNS[1:]]

BASKETS_SQL = f"""
SELECT report_id, reported_at,
       list_sort(list_distinct(list_filter([{', '.join(_ITEMS)}], lambda v: v IS NOT NULL))) AS items
FROM incident_reports
"""

_QUALIFIED = [f"'{c}=' || {v}" for c, v in zip(BASKET_COLUMNS, _ITEMS)]

QUALIFIED_BASKETS_SQL = f"""
SELECT list_sort(list_distinct(list_filter([{', '.join(_QUALIFIED)}], lambda v: v IS NOT NULL))) AS items
FROM incident_reports
"""


def _all_subsets_sql(baskets_sql: str) -> str:
    # Brute force: every non-empty subset of every basket, then a threshold.
    return f"""
WITH b AS ({baskets_sql}),
m AS (SELECT items, unnest(range(1, (1 << len(items)))) AS mask FROM b WHERE len(items) > 0),
s AS (SELECT list_filter(items, lambda x, i: ((mask >> (i - 1)) & 1) = 1) AS items FROM m)
SELECT items, CAST(len(items) AS INTEGER) AS size, count(*) AS freq FROM s GROUP BY items
HAVING count(*) >= (SELECT (count(*) * 15 + 999) // 1000 FROM incident_reports)
"""


FREQUENT_ITEMSETS_SQL = _all_subsets_sql(BASKETS_SQL)
QUALIFIED_ITEMSETS_SQL = _all_subsets_sql(QUALIFIED_BASKETS_SQL)
LARGE_ITEMSETS_SQL = f"SELECT items, freq FROM ({FREQUENT_ITEMSETS_SQL}) WHERE size >= 3"

ITEMSET_RULES_SQL = f"""
WITH f AS ({FREQUENT_ITEMSETS_SQL}),
r AS (SELECT items, freq, unnest(items) AS consequent FROM f WHERE size >= 3),
a AS (SELECT list_filter(items, lambda x: x <> consequent) AS antecedent, consequent, freq FROM r)
SELECT a.antecedent, a.consequent, a.freq, a.freq / fa.freq AS confidence,
       a.freq / fa.freq - fc.freq / (SELECT count(*) FROM incident_reports) AS interest
FROM a JOIN f fa ON fa.items = a.antecedent JOIN f fc ON fc.items = [a.consequent]
"""

RULE_CONFIDENCE_SQL = f"SELECT antecedent, consequent, confidence FROM ({ITEMSET_RULES_SQL})"
RULE_INTEREST_SQL = f"SELECT antecedent, consequent, interest FROM ({ITEMSET_RULES_SQL})"

TOP_RULES_BY_INTEREST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY interest DESC, confidence DESC, antecedent, consequent)
            AS INTEGER) AS rank, antecedent, consequent, confidence, interest
FROM ({ITEMSET_RULES_SQL}) ORDER BY rank LIMIT 20
"""

MINING_COUNTS_SQL = f"""
WITH f AS ({FREQUENT_ITEMSETS_SQL})
SELECT 'baskets' AS measure, (SELECT count(*) FROM incident_reports) AS value
UNION ALL SELECT 'min_count', (SELECT (count(*) * 15 + 999) // 1000 FROM incident_reports)
UNION ALL SELECT 'frequent_itemsets', (SELECT count(*) FROM f)
UNION ALL SELECT 'large_itemsets', (SELECT count(*) FROM f WHERE size >= 3)
UNION ALL SELECT 'rules', (SELECT coalesce(sum(size), 0) FROM f WHERE size >= 3)
"""
