"""Quality selection by importance resampling.

Two generative models of hashed words and word pairs are counted: one over
target text of known quality, one over all text.  A document's log importance
weight is the log ratio of its n-grams under the two.  Adding Gumbel noise and
keeping the highest sums draws documents without replacement in proportion to
their weights."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
# Weights are scaled to a document of so many n-grams, so that length alone
# neither selects nor rejects.
NOMINAL_LENGTH = 100
# Words whose hashes a Python worker remembers.
REMEMBERED = 1_000_000
PAIR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def hashed_ngrams(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Buckets of a text's words and pairs of adjacent words."""
    words = text.encode().lower().split() if text else []
    own = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    pairs = (own[:-1] * PAIR ^ own[1:]) * PAIR
    return (np.concatenate((own, pairs)) >> np.uint64(48)).astype(np.int64) % BUCKETS


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes, counts = WordHashes(), np.zeros(BUCKETS, np.int64)
    for frame in frames:
        for text in frame["text"]:
            counts += np.bincount(hashed_ngrams(text, hashes), minlength=BUCKETS)
    yield pd.DataFrame({"bucket": np.arange(BUCKETS), "n": counts})


def ngram_log_shares(texts: DataFrame) -> np.ndarray:
    """Smoothed log share of each bucket over ``texts(text)``."""
    counted = texts.mapInPandas(_count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(BUCKETS, 0.5)
    counts[counted["bucket"]] += counted["n"]
    return np.log(counts / counts.sum())


def log_weights(docs: DataFrame, target: DataFrame, text: Column) -> Column:
    """The log importance weight of a text column of ``docs(text)``; 0 without words."""
    ratio = docs.sparkSession.sparkContext.broadcast(ngram_log_shares(target) - ngram_log_shares(docs))

    @F.pandas_udf("double")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for batch in texts:
            found = (hashed_ngrams(t, hashes) for t in batch)
            yield pd.Series([ratio.value[g].mean() * NOMINAL_LENGTH if len(g) else 0.0 for g in found], dtype=float)

    return of(text)


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 4096, few: int = 10_000) -> float:
    """The ``k``-th largest value of a column without a sort of the table.

    Counts per bin narrow the range until few enough values are left in it."""
    low, high, total = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    left = min(k, total)
    while total > few and low < high:
        width = (high - low) / bins
        at = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        inside = rows.where(F.col(column).between(low, high))
        counts = (inside.groupBy(at.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"),
                                                      F.max(column).alias("high")).orderBy(F.desc("bin")).collect())
        for row in counts:
            if row.n >= left:
                break
            left -= row.n
        low, high, total = row.low, row.high, row.n
    if low == high:
        return low
    values = rows.where(F.col(column).between(low, high)).select(column).toPandas()[column]
    return float(values.nlargest(left).iloc[-1])


def resample(docs: DataFrame, target: DataFrame, share: float = 0.7, id_col: str = "doc_id", text_col: str = "text",
             seed: int = 29) -> DataFrame:
    """``(id_col, log_weight, selected)``, one row per row of ``docs``.

    ``target(text)`` holds text of the wanted kind.  ``share`` of the rows is
    selected; rows that tie with the last one selected are selected too.  The
    noise depends on the id and the seed, so a rerun selects the same rows."""
    texts = docs.select(F.col(text_col).alias("text"))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = (docs.select(F.col(id_col), log_weights(texts, target, F.col(text_col)).alias("log_weight"))
              .withColumn("draw", F.col("log_weight") - F.log(-F.log(uniform))).checkpoint(eager=True))
    rows = scored.count()
    if not rows:
        return scored.select(id_col, "log_weight", F.lit(True).alias("selected"))
    cut = kth_largest(scored, "draw", max(1, round(rows * share)))
    return scored.select(id_col, "log_weight", (F.col("draw") >= cut).alias("selected"))
