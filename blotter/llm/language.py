"""Language identification by word frequency with a character back-off.

A known word scores each language by the log of its relative frequency there.
An unseen word falls back to its character n-grams, from the longest order
down, and takes the first order of which it has a known n-gram.

A word or n-gram is known when it makes up at least ``MIN_SHARE`` of the
training occurrences of its order in any one language, so a small language keeps
its vocabulary beside a dominant one.  At most ``1 / MIN_SHARE`` of an order can
do that in each language, however large the corpus, so the model's size is
bounded before it is broadcast."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SHARE = 5e-6
# Character orders tried for an unseen word, longest first.  Order 0 is the word.
ORDERS = (5, 4, 3, 2, 1)
UNKNOWN = "und"
# Words whose scores a Python worker remembers from text to text.
REMEMBERED = 1 << 16
# The seed of Spark's xxhash64.
SEED = 42

letters = re.compile(r"[^\W\d_]+").findall


def character_grams(word: str, order: int) -> list[str]:
    """The n-grams of a word with its ends marked; none if it is too short."""
    marked = f"<{word}>" if order > 1 else word
    return [marked[i:i + order] for i in range(len(marked) - order + 1)]


def _count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            counts = Counter()
            for text in texts:
                counts.update(letters(text.lower()))
            yield pd.DataFrame({"lang": lang, "gram": list(counts), "n": list(counts.values())})


def _count_grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for lang, words in frame.groupby("lang"):
            for order in ORDERS:
                counts = Counter()
                for word, n in zip(words["gram"], words["n"]):
                    for gram in character_grams(word, order):
                        counts[gram] += n
                yield pd.DataFrame({"lang": lang, "order": order, "gram": list(counts), "n": list(counts.values())})


class LanguageModel:
    """Log frequencies of known words and n-grams, one number per language.

    ``tables`` has for each order the sorted hashes of its known n-grams and a
    matrix with their log frequencies.  Two of a million n-grams share a 64-bit
    hash in one of 30 million models."""

    def __init__(self, langs: list[str], tables: dict[int, tuple[np.ndarray, np.ndarray]]):
        self.langs, self.tables, self.rows = langs, tables, None

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability among those learned."""
        words = letters(text.lower()) if text else []
        # The pattern also takes signs such as a raised two, which aren't letters.
        if not self.langs or not any(c.isalpha() for word in words for c in word):
            return UNKNOWN, 0.0
        if self.rows is None or len(self.rows.at) > REMEMBERED:
            self.rows = WordRows(self)
        total = self.rows.of(words).sum(axis=0, dtype=float)
        best = int(total.argmax())
        return self.langs[best], float(1 / np.exp(total - total[best]).sum())

    def knows(self, word: str) -> bool:
        return bool(self._find(0, [word])[0][0])

    def _find(self, order: int, grams: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which n-grams are known, and the log frequencies of those."""
        keys, scores = self.tables[order]
        hashes = np.fromiter((xxhash.xxh64_intdigest(g.encode(), SEED) for g in grams), np.uint64, len(grams))
        if not len(keys):
            return np.zeros(len(grams), bool), scores
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[at] == hashes
        return known, scores[at[known]]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The log frequencies of each word, or the mean over its known n-grams of
        the longest order that has one, or zeros."""
        out, left = np.zeros((len(words), len(self.langs)), np.float32), np.arange(len(words))
        for order in (0, *ORDERS):
            grams = [character_grams(words[i], order) if order else [words[i]] for i in left]
            known, scores = self._find(order, [g for own in grams for g in own])
            owner = np.repeat(np.arange(len(left)), [len(own) for own in grams])[known]
            n, sums = np.bincount(owner, minlength=len(left)), np.zeros((len(left), len(self.langs)))
            np.add.at(sums, owner, scores)
            out[left[n > 0]] = sums[n > 0] / n[n > 0, None]
            left = left[n == 0]
            if not len(left):
                break
        return out


class WordRows:
    """The scores of the words met so far, as rows of one matrix."""

    def __init__(self, model: LanguageModel):
        self.model, self.at = model, {}
        self.scores = np.zeros((1024, len(model.langs)), np.float32)

    def of(self, words: list[str]) -> np.ndarray:
        if new := [word for word in dict.fromkeys(words) if word not in self.at]:
            first = len(self.at)
            self.at.update(zip(new, range(first, first + len(new))))
            while len(self.at) > len(self.scores):
                self.scores = np.concatenate((self.scores, np.zeros_like(self.scores)))
            self.scores[first:len(self.at)] = self.model.word_scores(new)
        return self.scores[np.fromiter(map(self.at.__getitem__, words), np.int64, len(words))]


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
        min_share: float = MIN_SHARE) -> LanguageModel:
    """Count the words of every labelled text and keep the known ones.

    Rows with a null text or language teach nothing.  Without any other row
    the model knows no language and predicts ``und``."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    words = (rows.mapInPandas(_count_words, "lang string, gram string, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint(eager=True))
    grams = (words.mapInPandas(_count_grams, "lang string, order int, gram string, n long")
             .groupBy("lang", "order", "gram").agg(F.sum("n").alias("n")))
    counts = words.select("lang", F.lit(0).alias("order"), "gram", "n").union(grams).checkpoint(eager=True)
    totals = counts.groupBy("order", "lang").agg(F.sum("n").alias("total"))
    sizes = totals.withColumnRenamed("total", "n").toPandas()
    known = (counts.join(F.broadcast(totals), ["order", "lang"])  # a row for each language and order
             .groupBy("order", "gram").agg(F.max(F.col("n") >= F.col("total") * min_share).alias("known"), F.map_from_entries(
                 F.collect_list(F.struct("lang", "n"))).alias("by_lang")).where("known"))
    langs = sorted(sizes["lang"].unique())
    per_lang = {order: part.set_index("lang")["n"].reindex(langs, fill_value=0).to_numpy()
                for order, part in sizes.groupby("order")}
    # As hashes, so that neither the driver nor a worker holds the n-grams as text.
    counted = known.select("order", F.xxhash64("gram").alias("key"), *[
        F.coalesce(F.col("by_lang")[lang], F.lit(0)).alias(f"n{i}") for i, lang in enumerate(langs)]).toPandas()
    tables = {}
    for order in (0, *ORDERS):
        part = counted[counted["order"] == order]
        keys = part["key"].to_numpy(np.int64).astype(np.uint64)
        n = part[[f"n{i}" for i in range(len(langs))]].to_numpy(float)
        scores = np.log(n + 0.5) - np.log(per_lang.get(order, np.zeros(len(langs))) + 0.5 * (len(part) + 1))
        by_key = np.argsort(keys)
        tables[order] = keys[by_key], scores[by_key].astype(np.float32)
    return LanguageModel(langs, tables)


def identify(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct ``(lang, score)`` for a text column.

    A null text or one without a letter gives ``und`` and 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang", "score"])

    return of(text)
