"""Frequent itemsets and one-consequent association rules.

Baskets hold at most one item per basket column, so they are short (six
items here).  Exact mining therefore needs no candidate generation:

1. count single items and keep the frequent ones.  Every basket item is
   one of at most ``width / min_support`` frequent values, a proven bound,
   so that list is small enough to inline into the plan;
2. drop infrequent items from every basket (a narrow projection) and count
   identical reduced baskets, combined map-side; the reduced baskets range
   over the frequent items only, so this shrinks the data to a size set by
   the item universe, not by the number of rows;
3. enumerate the non-empty subsets of each reduced basket with a bit mask
   (at most ``2**width - 1`` each) and sum their weights.

The result is the exact frequent-itemset table that FP-growth would give,
and the whole job is JVM-side DataFrame code.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.operators.lookup import BROADCAST_MAX_ROWS, bounded_broadcast


def basket(items: Sequence[Column]) -> Column:
    """Distinct non-null items sorted ascending by code point."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*items))))


def min_count(n: int, min_support: float) -> int:
    """Smallest basket count meeting ``min_support``: ``ceil(min_support * n)``,
    computed on the decimal value of ``min_support`` so no float error moves it."""
    return max(1, math.ceil(Fraction(str(min_support)) * n))


def frequent_itemsets(baskets: DataFrame, min_support: float = 0.015, items: str = "items",
                      n: int | None = None, max_items: int | None = None) -> DataFrame:
    """All itemsets contained in at least ``ceil(min_support * n)`` baskets.

    Returns ``items`` (sorted), ``size`` and ``freq``.  ``n`` is the number
    of baskets (counted when not given).  ``max_items`` bounds the basket
    width used to size the frequent-item list; it defaults to the widest
    basket found.
    """
    b = baskets.select(F.col(items).alias("items"))
    if n is None or max_items is None:
        stats = b.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("items")).alias("w")).first()
        n = stats["n"] if n is None else n
        max_items = (stats["w"] or 0) if max_items is None else max_items
    width = max_items
    threshold = min_count(n, min_support)
    if n == 0 or width == 0:
        return b.sparkSession.createDataFrame([], "items array<string>, size int, freq bigint")

    singles = (b.select(F.explode("items").alias("item")).groupBy("item")
               .agg(F.count(F.lit(1)).alias("freq")).filter(F.col("freq") >= threshold))
    # Each basket contributes at most `width` items, so at most
    # width * n / threshold <= width / min_support items can be frequent.
    bound = int(width / min_support) + 1
    frequent = [r["item"] for r in singles.limit(bound + 1).collect()]
    if len(frequent) > bound:
        raise AssertionError("frequent-item bound violated")
    if not frequent:
        return b.sparkSession.createDataFrame([], "items array<string>, size int, freq bigint")

    keep = F.array(*[F.lit(v) for v in sorted(frequent)])
    reduced = (b.select(F.array_sort(F.array_intersect("items", keep)).alias("items"))
               .filter(F.size("items") > 0)
               .groupBy("items").agg(F.count(F.lit(1)).alias("w")))
    # Bit i of the mask selects the i-th item: every non-empty subset once.
    masks = F.explode(F.sequence(F.lit(1), F.expr("(1 << size(items)) - 1")))
    subsets = reduced.select("items", "w", masks.alias("mask")).select(
        F.expr("filter(items, (x, i) -> ((mask >> i) & 1) = 1)").alias("items"), "w")
    return (subsets.groupBy("items").agg(F.sum("w").alias("freq"))
            .filter(F.col("freq") >= threshold)
            .select("items", F.size("items").alias("size"), "freq"))


def frequent_itemsets_fpgrowth(baskets: DataFrame, min_support: float = 0.015,
                               items: str = "items", num_partitions: int | None = None) -> DataFrame:
    """The same table computed with MLlib's parallel FP-growth."""
    from pyspark.ml.fpm import FPGrowth

    fp = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=0.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(baskets.select(items))
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.size("items").alias("size"), "freq")


def itemset_bound(width: int, min_support: float) -> int:
    """Most frequent itemsets baskets of at most ``width`` items can have.

    Each basket holds at most ``2**width - 1`` non-empty subsets and each
    frequent itemset needs ``min_support * n`` of them, so there are at most
    ``(2**width - 1) / min_support`` frequent itemsets, whatever ``n`` is.
    """
    return math.floor((2 ** width - 1) / min_support)


def association_rules(itemsets: DataFrame, n: int, min_size: int = 3,
                      max_itemsets: int | None = None) -> DataFrame:
    """One rule per frequent itemset ``S`` of at least ``min_size`` items and
    each item ``j`` of ``S``: ``S - j => j``.

    ``confidence = freq(S) / freq(S - j)``; ``interest = confidence -
    freq(j) / n`` (signed; not lift).  The antecedent and consequent
    supports are equi-joins of the itemset table on sorted arrays; the
    itemset table is small: it is broadcast when ``max_itemsets``, a proven
    bound on its rows (see ``itemset_bound``), allows, and otherwise only
    after its rows are counted.
    """
    sets = itemsets.select("items", "freq")

    def small(df: DataFrame) -> DataFrame:
        if max_itemsets is not None and max_itemsets <= BROADCAST_MAX_ROWS:
            return F.broadcast(df)
        return bounded_broadcast(df)

    lookup = small(sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("ante_freq")))
    single = small(sets.filter(F.size("items") == 1)
                   .select(F.col("items")[0].alias("consequent"), F.col("freq").alias("cons_freq")))
    rules = (sets.filter(F.size("items") >= min_size)
             .select("items", "freq", F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_remove("items", F.col("consequent"))))
    joined = rules.join(lookup, "antecedent").join(single, "consequent")
    confidence = F.col("freq") / F.col("ante_freq")
    return joined.select(
        "antecedent", "consequent", "freq", confidence.alias("confidence"),
        (confidence - F.col("cons_freq") / F.lit(float(n))).alias("interest"))


def top_rules(rules: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rules of highest interest, ranked 1 to ``k``."""
    order = [F.desc("interest"), F.desc("confidence"), F.asc("antecedent"), F.asc("consequent")]
    top = rules.orderBy(*order).limit(k)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
            .select("rank", "antecedent", "consequent", "confidence", "interest").orderBy("rank"))
