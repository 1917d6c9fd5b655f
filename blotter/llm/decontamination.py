"""Benchmark passages in documents, found by a prefix-filtered join.

Each benchmark item is cut into windows of consecutive words.  A document
contains a window only if it contains the window's rarest word, so that word
alone is joined (the prefix that full containment needs).  Its place in the
window gives the only possible start in the document; starts that would leave
the document are dropped, and the rest are compared word for word.

The documents are read once and stay in place.  The windows are broadcast in
blocks of at most ``BLOCK`` rows, so a larger benchmark takes more passes, not
more memory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BLOCK = 200_000


def text_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def item_windows(items: DataFrame, window_words: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``(window, items, word, place)``: the distinct windows, the ids of the
    items that hold them, and each window's rarest word with its place.

    Rarity is counted over the benchmark; between equals the longer word is
    taken for the rarer.  An item shorter than a window is one window."""
    words = items.select(F.col(id_col).cast("string").alias("item"), text_words(F.col(text_col)).alias("words")).where(
        F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window_words + 1))
    windows = (words.select("item", "words", F.explode(starts).alias("start"))
               .groupBy(F.slice("words", F.col("start"), F.lit(window_words)).alias("window"))
               .agg(F.collect_set("item").alias("items")))
    counts = words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    rarest = F.min_by(F.struct("word", "place"), F.struct("n", -F.length("word"), "word", "place")).alias("rarest")
    return (windows.select("window", "items", F.posexplode("window").alias("place", "word")).join(counts, "word")
            .groupBy("window").agg(rarest, F.first("items").alias("items"))
            .select("window", "items", "rarest.word", "rarest.place"))


def find_contamination(docs: DataFrame, items: DataFrame, window_words: int = 10, id_col: str = "doc_id",
                       text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """One row per row of ``docs``: ``(id_col, n_words, n_hit, spans, items)``.

    ``spans`` lists the merged ``(start, end)`` word ranges that occur in the
    benchmark, ``n_hit`` the words in them and ``items`` the ids, as text in
    text order, of the items they come from.  A null text has no words.  Items
    without words or with a null id are found in no document's ``items``; the
    passages of the latter still count as hits."""
    windows = item_windows(items, window_words).checkpoint(eager=True)
    blocks = max(1, -(-windows.count() // block))
    # The empty word after a document's last word meets this row, so every
    # document yields a row that tells its length.
    nothing = F.array().cast("array<string>")
    ends = docs.sparkSession.range(1).select(
        nothing.alias("window"), nothing.alias("items"), F.lit("").alias("word"), F.lit(0).alias("place"))
    words = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                        F.array_append(text_words(F.col(text_col)), F.lit("")).alias("words"))
    tokens = words.select("row", "id", "words", F.posexplode_outer("words").alias("at", "word"))

    def matches(part: DataFrame) -> DataFrame:
        start, length = F.col("at") - F.col("place"), F.size("window")
        inside = (start >= 0) & (start + length < F.size("words"))
        same = F.slice("words", F.greatest(start, F.lit(0)) + 1, length) == F.col("window")
        return tokens.join(F.broadcast(part), "word").where((length == 0) | (inside & same)).select(
            "row", "id", start.alias("start"), (start + length).alias("end"), "items")

    parts = [windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == b) for b in range(blocks)]
    parts[0] = parts[0].select(ends.columns).union(ends)
    found = reduce(DataFrame.union, [matches(p.select(ends.columns)) for p in parts])
    hit = F.col("end") > F.col("start")
    spans = F.array_sort(F.collect_set(F.when(hit, F.struct("start", "end"))))
    merged = F.aggregate("ranges", F.expr("cast(array() as array<struct<start:int,end:int>>)"), _merge)
    return (found.groupBy("row").agg(F.first("id").alias("id"), F.max(F.when(~hit, F.col("start"))).alias("n_words"),
                                     spans.alias("ranges"), F.flatten(F.collect_set("items")).alias("items"))
            .select("id", "n_words", merged.alias("spans"), F.array_sort(F.array_distinct("items")).alias("items"))
            .select(F.col("id").alias(id_col), "n_words", F.aggregate(
                "spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]).alias("n_hit"), "spans", "items"))


def _merge(done: Column, span: Column) -> Column:
    """Add a range to a sorted list, joined with the last one if they touch."""
    last = F.try_element_at(done, F.lit(-1))
    joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
    return F.when(last["end"] >= span["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))
                  ).otherwise(F.concat(done, F.array(span)))
