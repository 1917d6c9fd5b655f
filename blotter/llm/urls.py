"""URL filtering by rules and, where none fits, by character language models.

Two variable-order Markov models are counted over the URLs that the rules
accept and over those they reject.  A URL without a rule is judged by the
difference of its log-likelihoods per character against a threshold that is
calibrated on ruled URLs held out from counting.

A context is kept when its n-gram makes up at least ``MIN_SHARE`` of a model's
characters.  That bounds each order to ``1 / MIN_SHARE`` n-grams for any
number of URLs."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Characters of context at most.
ORDER = 5
MIN_SHARE = 2e-6
# Score bins for calibration.
BINS = 2000
# Character scores that a Python worker remembers.
REMEMBERED = 500_000

Rule = tuple[str, str, str]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of a URL.

    Both are empty for a null URL or one without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return (F.translate(F.coalesce(F.regexp_extract(url, parts, 1), F.lit("")), UPPER, LOWER),
            F.coalesce(F.regexp_extract(url, parts, 2), F.lit("")))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, else null.

    A rule ``(host, path, verdict)`` fits its host and every subdomain when
    the URL's path starts with the rule's path."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
                       ).otherwise(found)
    return found


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for allowed, urls in frame.groupby("allowed")["url"]:
            counts = Counter()
            for url in urls:
                text = f"\n{url}\n"
                for order in range(ORDER + 1):
                    counts.update(text[i - order:i + 1] for i in range(max(1, order), len(text)))
            yield pd.DataFrame({"allowed": allowed, "gram": list(counts), "n": list(counts.values())})


class MarkovModel:
    """Character probabilities that blend every known context length."""

    def __init__(self, grams: dict[str, int]):
        self.grams, self.contexts = grams, {}
        for gram, n in grams.items():
            total, kinds = self.contexts.get(gram[:-1], (0, 0))
            self.contexts[gram[:-1]] = total + n, kinds + 1

    def log_probability(self, context: str, char: str) -> float:
        p = 1 / 65536
        for start in range(len(context), -1, -1):
            known = self.contexts.get(context[start:])
            if known is None:
                break
            p = (self.grams.get(context[start:] + char, 0) + known[1] * p) / (known[0] + known[1])
        return math.log(p)


class UrlModel:
    """The two Markov models and the calibrated threshold between them."""

    def __init__(self, accepted: MarkovModel, rejected: MarkovModel, threshold: float = 0.0):
        self.accepted, self.rejected, self.threshold, self.seen = accepted, rejected, threshold, {}

    def score(self, url: str | None) -> float:
        """Log-likelihood of acceptance over rejection per character; 0 for null."""
        if url is None:
            return 0.0
        text, total = f"\n{url}\n", 0.0
        for i in range(1, len(text)):
            gram = text[max(0, i - ORDER):i + 1]
            step = self.seen.get(gram)
            if step is None:
                if len(self.seen) >= REMEMBERED:
                    self.seen.clear()
                step = self.seen[gram] = (self.accepted.log_probability(gram[:-1], gram[-1])
                                          - self.rejected.log_probability(gram[:-1], gram[-1]))
            total += step
        return total / (len(text) - 1)


def url_scores(spark: SparkSession, model: UrlModel, url: Column) -> Column:
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(urls: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(u) for u in urls], dtype=float)

    return of(url)


def fit(known: DataFrame, held_out_folds: int = 5) -> UrlModel:
    """Fit on ``known(url, allowed)``: four folds are counted and one sets the
    threshold that separates the two sides best (balanced accuracy)."""
    known = known.dropna()
    fold = F.pmod(F.xxhash64("url"), F.lit(held_out_folds))
    counts = (known.where(fold != 0).mapInPandas(_count, "allowed boolean, gram string, n long")
              .groupBy("allowed", "gram").agg(F.sum("n").alias("n")).checkpoint(eager=True))
    sizes = {r.allowed: r.n for r in counts.where(F.length("gram") == 1).groupBy("allowed").agg(
        F.sum("n").alias("n")).collect()}
    sides = []
    for allowed in (True, False):
        kept = counts.where((F.col("allowed") == allowed) & (F.col("n") >= sizes.get(allowed, 0) * MIN_SHARE))
        sides.append(MarkovModel({r.gram: r.n for r in kept.select("gram", "n").toLocalIterator()}))
    model = UrlModel(*sides)
    score = url_scores(known.sparkSession, model, F.col("url"))
    placed = F.greatest(F.lit(0), F.least(F.lit(BINS), F.floor((score + 5) * (BINS / 10)))).alias("bin")
    bins = (known.where(fold == 0).select("allowed", placed).groupBy("bin")
            .agg(F.count_if("allowed").alias("good"), F.count_if(~F.col("allowed")).alias("bad")).orderBy("bin").collect())
    good, bad = sum(r.good for r in bins) or 1, sum(r.bad for r in bins) or 1
    best, caught, lost = (0.0, 0.0), 0, 0
    for row, following in zip(bins, bins[1:]):
        caught, lost = caught + row.bad, lost + row.good
        gain = caught / bad - lost / good
        if gain > best[0]:
            best = gain, (row.bin + 1 + following.bin) / 2 * 10 / BINS - 5
    model.threshold = best[1]
    return model


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``(id_col, host, path, rule, verdict, score)``, one row per row of ``pages``.

    ``verdict`` is ``allow`` or ``block``: the longest fitting rule's, else
    that of the language models.  A null URL scores 0."""
    host, path = host_and_path(F.col("url"))
    found = (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
             .select("id", "url", host.alias("host"), path.alias("path"))
             .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules)))
    model = fit(found.where("fit is not null").select("url", (F.col("fit.verdict") == "allow").alias("allowed")))
    return (found.withColumn("score", url_scores(pages.sparkSession, model, F.col("url")))
            .select(F.col("id").alias(id_col), "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", F.when(F.col("score") >= model.threshold, "allow").otherwise("block"))
                    .alias("verdict"), "score"))
