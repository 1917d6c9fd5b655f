"""Language-model scores from counts in log-frequency Bloom filters.

The filters hold every word pair of the training texts with its count on a
logarithmic scale: a pair of level ``q`` is stored ``q`` times, with the numbers
1 to ``q``.  A lookup probes 1, 2, 3 ... until a probe misses, which gives the
level and from it the count.  The probability of a word is its pair count plus
``PRIOR`` times its own frequency, over the count of the word before it plus
``PRIOR``.

The pairs are split by hash into segments, each with a filter of its own, and
the segments into blocks of bounded size.  Each block is broadcast and scores
the pairs that fall into it, so the number of blocks grows with the corpus.

The counts of single words are exact, and an add-one unigram score stands beside
the model's.  Words that make up at least ``FREQUENT`` of all tokens are looked
up where the text is read, and only the others are joined with their counts."""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import scratch_path

FREQUENT = 2e-6
# Counts of one level differ by at most this factor.
LEVEL_BASE = 1.5
HASHES = 5
BITS_PER_ENTRY = 10
# Tokens that a word's own frequency counts for beside the pairs seen.
PRIOR = 1000.0
# Training tokens for each segment of the pairs, and bytes of filters in a block.
SEGMENT_TOKENS = 1 << 20
BLOCK_BYTES = 1 << 27
# The end of a text, counted as a token.  No word can contain a line break.
END = b"\n"
# What a read text yields: its own sums, and a row for each rare token.
PARTS = ["row", "word", "pair", "id", "n_tokens", "n_frequent", "gain", "score"]
# Tokens that are scored at once, and pairs that are counted at once.
TOKENS_AT_ONCE = 1 << 17
PAIRS_AT_ONCE = 1 << 21


def tokens(text: str | None) -> list[bytes]:
    """Whitespace-separated words with A-Z lower-cased, then the end."""
    return [*text.encode().lower().split(), END] if text else [END]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class LogFrequencyFilter:
    """Approximate counts of 64-bit keys.  A count is never too low by more
    than its level's width; with a small chance it is a level too high."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, least: float):
        self.least = max(1.0, least)
        levels = 1 + np.floor(np.log(np.maximum(counts, self.least) / self.least) / np.log(LEVEL_BASE)).astype(int)
        self.levels = int(levels.max(initial=0))
        self.size = max(64, int(levels.sum()) * BITS_PER_ENTRY)
        bits = np.zeros(self.size, bool)
        for level in range(1, self.levels + 1):
            for places in _places(keys[levels >= level], level, np.uint64(self.size)):
                bits[places] = True
        self.bits = np.packbits(bits)

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The estimated count of each key, 0 where the first probe misses."""
        return FilterBlock({0: self}).counts(keys, np.zeros(len(keys), np.int64))


def _places(keys: np.ndarray, level: int, size: np.ndarray) -> np.ndarray:
    """The bits that stand for each key at a level, in filters of ``size`` bits."""
    one = _mixed(keys.astype(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    two = _mixed(one) | np.uint64(1)
    return np.stack([(one + np.uint64(h) * two) % size for h in range(HASHES)]).astype(np.int64)


class FilterBlock:
    """The filters of several segments side by side, so that keys of all of them
    are looked up together."""

    def __init__(self, stored: dict[int, LogFrequencyFilter]):
        self.segments = np.array(sorted(stored), np.int64)
        parts = [stored[s] for s in self.segments.tolist()]
        self.sizes = np.array([p.size for p in parts], np.uint64)
        self.starts = np.cumsum([0, *(8 * len(p.bits) for p in parts)])
        self.bits = np.concatenate([np.zeros(0, np.uint8), *(p.bits for p in parts)])
        self.levels, self.least = max((p.levels for p in parts), default=0), max((p.least for p in parts), default=1.0)

    def counts(self, keys: np.ndarray, segment: np.ndarray) -> np.ndarray:
        """The estimated count of each key in its segment, 0 where there is none."""
        level = np.zeros(len(keys))
        at = np.searchsorted(self.segments, segment)
        open_keys = np.flatnonzero(np.isin(segment, self.segments))
        for probe in range(1, self.levels + 1):
            own = at[open_keys]
            places = _places(keys[open_keys], probe, self.sizes[own]) + self.starts[own]
            open_keys = open_keys[(self.bits[places >> 3] >> (7 - (places & 7)) & 1).all(axis=0)]
            if not len(open_keys):
                break
            level[open_keys] = probe
        # The middle of the whole numbers of a level; 1, 2 and 3 have one each.
        low, high = (np.ceil(self.least * LEVEL_BASE ** (level - k)) for k in (1, 0))
        return np.where(level > 0, (low + high - 1) / 2, 0.0)


@dataclass
class BloomModel:
    """``words`` shares the numbers of the frequent words, from 1, and their exact
    counts; 0 stands for every other word.  Block ``b`` of ``blocks`` shares the
    filters of the segments that leave the rest ``b``."""

    words: Broadcast
    blocks: list[Broadcast]
    segments: int
    least: float
    tokens: int
    vocabulary: int


def _count_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        counts = Counter()
        for text in frame["text"]:
            counts.update(tokens(text))
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def _slices(texts: pd.Series) -> Iterator[tuple[int, list[int], list[bytes], np.ndarray]]:
    """Consecutive texts: the first one's position, where each begins among the
    tokens, the tokens, and the keys of each with the one before it.  A text
    starts after an end."""
    flat, first, start = [], [], 0
    for i, text in enumerate(texts):
        first.append(len(flat))
        flat += tokens(text)
        if len(flat) >= TOKENS_AT_ONCE or i + 1 == len(texts):
            keys = np.fromiter(map(xxhash.xxh64_intdigest, flat), np.uint64, len(flat))
            yield start, first, flat, _mixed(_mixed(np.roll(keys, 1)) + keys)
            flat, first, start = [], [], i + 1


def _segments_of(pairs: np.ndarray, segments: int) -> np.ndarray:
    """The upper half of a pair's key names its segment, and the lower half the
    pair in it.  Of a segment's million pairs, one in 4000 shares its lower half."""
    return ((pairs >> np.uint64(32)) % np.uint64(segments)).astype(np.int64)


def _count_pairs(segments: int):
    """One row for each segment, with its pairs and their counts as arrays."""
    def counted(pairs: list[np.ndarray]) -> pd.DataFrame:
        keys, n = np.unique(np.concatenate(pairs), return_counts=True)
        segment = _segments_of(keys, segments)
        order = np.argsort(segment, kind="stable")
        found, first = np.unique(segment[order], return_index=True)
        keys, n = keys.astype(np.uint32)[order], n.astype(np.uint32)[order]
        return pd.DataFrame({"segment": found, "pairs": [k.tobytes() for k in np.split(keys, first[1:])],
                             "n": [c.tobytes() for c in np.split(n, first[1:])]})

    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            for _, _, _, pairs in _slices(frame["text"]):
                held.append(pairs)
                size += len(pairs)
                if size >= PAIRS_AT_ONCE:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)

    return of


def _segment_filter(part: pd.DataFrame) -> pd.DataFrame:
    keys, where = np.unique(np.frombuffer(b"".join(part["pairs"]), np.uint32), return_inverse=True)
    stored = LogFrequencyFilter(keys, np.bincount(where, np.frombuffer(b"".join(part["n"]), np.uint32)), 1)
    return pd.DataFrame({"segment": part["segment"].iloc[:1], "filter": [pickle.dumps(stored)]})


def fit(texts: DataFrame, segment_tokens: int = SEGMENT_TOKENS,
        block_bytes: int = BLOCK_BYTES) -> tuple[BloomModel, DataFrame]:
    """The model of ``texts(text)`` and the exact count of every word, as
    ``(word, n)``.  A null text is empty; it still has its end."""
    share = texts.sparkSession.sparkContext.broadcast
    counts = texts.mapInPandas(_count_words, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n")).checkpoint(eager=True)
    total, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = total * FREQUENT
    frequent = counts.where(F.col("n") >= least).toPandas()  # at most 1 / FREQUENT rows
    words = {bytes(w): i + 1 for i, w in enumerate(frequent["word"])}
    known = np.concatenate(([0], frequent["n"].to_numpy(np.int64)))
    segments = max(1, -(-total // segment_tokens))
    filters = (texts.mapInPandas(_count_pairs(segments), "segment long, pairs binary, n binary").groupBy("segment")
               .applyInPandas(_segment_filter, "segment long, filter binary").checkpoint(eager=True))
    size = filters.agg(F.coalesce(F.sum(F.length("filter")), F.lit(0))).first()[0]
    n_blocks = min(segments, max(1, -(-size // block_bytes)))
    blocks = []
    for block in range(n_blocks):
        rows = filters.where(F.col("segment") % n_blocks == block).toPandas()  # about ``block_bytes``
        blocks.append(share(FilterBlock({s: pickle.loads(f) for s, f in zip(rows["segment"].tolist(), rows["filter"])})))
    return BloomModel(share((words, known)), blocks, segments, least, int(total), int(vocabulary)), counts


def _score(model: BloomModel, block: int):
    shared_words, shared_filters, n_blocks = model.words, model.blocks[block], len(model.blocks)
    segments, all_shares = model.segments, model.tokens + model.vocabulary + 1

    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, known = shared_words.value
        gain = np.log10(known + 1.0)
        for frame in frames:
            for start, first, flat, pairs in _slices(frame["text"]):
                rows = frame["row"].to_numpy()[start:start + len(first)]
                ids = np.fromiter((words.get(w, 0) for w in flat), np.int64, len(flat))
                keys, where = np.unique(pairs, return_inverse=True)
                segment = _segments_of(keys, segments)
                here = segment % n_blocks == block
                seen = np.zeros(len(keys))
                seen[here] = shared_filters.value.counts(keys[here].astype(np.uint32), segment[here])
                seen, here = seen[where], here[where]
                rare, frequent = np.flatnonzero(here & (ids == 0)), here & (ids > 0)
                n = known[ids]
                score = np.log10(np.minimum(seen, n) + PRIOR * (n + 1) / all_shares) - np.log10(n + PRIOR)
                owner = np.searchsorted(first, rare, side="right") - 1
                yield pd.DataFrame({"row": rows[owner], "word": [flat[i] for i in rare],
                                    "pair": seen[rare]}).reindex(columns=PARTS)
                # The row's own number stands in for a word: it joins no count.
                yield pd.DataFrame({
                    "row": rows, "word": [b"\n%d" % r for r in rows], "id": frame["id"].iloc[start:start + len(first)],
                    "n_tokens": np.add.reduceat(here.astype(np.int64), first),
                    "n_frequent": np.add.reduceat(frequent.astype(np.int64), first),
                    "gain": np.add.reduceat(np.where(frequent, gain[ids], 0), first),
                    "score": np.add.reduceat(np.where(frequent, score, 0), first)}).reindex(columns=PARTS)

    return of


def score_texts(docs: DataFrame, model: BloomModel, counts: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``(id_col, n_tokens, n_known, base_score, score)``, one row per row of ``docs``.

    ``score`` is the model's log10 probability of the text and ``base_score``
    that of add-one unigrams.  ``n_known`` counts the tokens seen in training.
    A null text is empty and has one token, its end."""
    spark, kind = docs.sparkSession, docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if len(model.blocks) > 1:  # each block reads the texts again and must find the same row numbers
        folder = scratch_path(spark, "numbered-texts")
        rows.write.parquet(folder)
        rows = spark.read.parquet(folder)
    parts = reduce(DataFrame.union, [rows.mapInPandas(
        _score(model, block), f"row long, word binary, pair double, id {kind}, n_tokens long, n_frequent long, "
                              "gain double, score double") for block in range(len(model.blocks))])
    rare = counts.where(F.col("n") < model.least)
    all_shares = float(model.tokens + model.vocabulary + 1)
    n = F.coalesce("n", F.lit(0))
    # Every token is also the one before another, an end before the next text's
    # first word, so the counts of the words before are those of the words.
    score = F.log10(F.least("pair", n) + PRIOR * (n + 1) / all_shares) - F.log10(n + PRIOR)
    return (parts.join(rare, "word", "left").groupBy("row")
            .agg(F.max("id").alias(id_col), F.sum("n_tokens").alias("n_tokens"),
                 F.sum(F.coalesce("n_frequent", F.col("n").isNotNull().cast("long"))).alias("n_known"),
                 F.sum(F.coalesce("gain", F.log10(n + 1.0))).alias("base"), F.sum(F.coalesce("score", score)).alias("score"))
            .select(id_col, "n_tokens", "n_known",
                    (F.col("base") - F.col("n_tokens") * F.log10(F.lit(all_shares))).alias("base_score"), "score"))
