"""Near-duplicate documents by SimHash with bit-sliced distance counting.

A document's 64-bit fingerprint has a bit set when more than half of its
shingle hashes have it set.  Two documents are linked when their fingerprints
differ in at most ``radius`` bits.

Only distinct fingerprints are compared.  The 64 bits are cut into
``radius + 2`` bands; fingerprints within the radius agree on at least two
whole bands, so each pair of bands gives candidate buckets.  A bucket with
many members is split once more in the same way over its free bits, which
keeps the work per bucket bounded and loses no link.  Inside a bucket the
fingerprints are stored as vertical bit planes: one machine word holds one bit
of 64 fingerprints, carry-save counters add up 64 distances at a time, and
words in which every distance has passed the radius are abandoned."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from blotter.llm.buckets import CHUNK, bucket_sizes, by_unit, compare_units, whole_runs
from blotter.llm.components import connected_components, local_roots
from blotter.session import shared_dir

FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
# Shingles whose bits are counted at once.
COUNT_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of one text as an unsigned number; 0 without words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), np.uint64, len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNT_BLOCK):
        block = hashes[at:at + COUNT_BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint_column(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """``fingerprint`` of a text column, as a signed 64-bit number."""

    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words, seed) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of(text)


def bit_planes(prints: np.ndarray, spare: int) -> np.ndarray:
    """64 rows; bit ``i`` of row ``b`` is bit ``b`` of fingerprint ``i``.
    ``spare`` zero words follow, so that rows can be read at an offset."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    words = -(-len(prints) // 64)
    planes = np.zeros((64, words + spare), np.uint64)
    planes.view(np.uint8)[:, :-(-len(prints) // 8)] = np.packbits(bits.T, axis=1, bitorder="little")
    return planes


def _ahead(planes: np.ndarray, at: np.ndarray, by: int) -> np.ndarray:
    """The words ``at`` of each row as they stand ``by`` bits further on."""
    skip, bits = divmod(by, 64)
    low = planes[:, at + skip]
    if not bits:
        return low
    return (low >> np.uint64(bits)) | (planes[:, at + skip + 1] << np.uint64(64 - bits))


def close_pairs(prints: np.ndarray, run: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs of one run that differ in ``radius`` bits or
    fewer.  ``run`` numbers the runs; equal numbers stand together, the longest
    run first, so the pairs at one offset always form a prefix."""
    first = np.concatenate(([0], np.flatnonzero(np.diff(run)) + 1, [len(run)]))
    lengths = np.diff(first)
    end = np.repeat(first[1:], lengths)
    planes = bit_planes(prints, lengths.max() // 64 + 2)
    counters = max(1, radius.bit_length())
    for by in range(1, lengths.max()):
        reach = first[np.searchsorted(-lengths, -by, side="left")]  # runs longer than the offset
        words = np.arange(-(-reach // 64))
        valid = np.zeros(len(words) * 64, bool)
        valid[:reach] = np.arange(reach) + by < end[:reach]
        over = ~np.packbits(valid, bitorder="little").view(np.uint64)
        count = np.zeros((counters, len(words)), np.uint64)
        for low in range(0, 64, 8):
            part = planes[low:low + 8]
            for carry in part[:, words] ^ _ahead(part, words, by):
                for k in range(counters):
                    count[k], carry = count[k] ^ carry, count[k] & carry
                over |= carry
            open_words = over != FULL
            if not open_words.all():
                words, over = words[open_words], over[open_words]
                count = np.ascontiguousarray(count[:, open_words])
                if not len(words):
                    break
        if len(words):
            lanes = [np.unpackbits(row.view(np.uint8), bitorder="little") for row in (over, *count)]
            distance = sum(lane.astype(np.int64) << k for k, lane in enumerate(lanes[1:]))
            near = np.flatnonzero((lanes[0] == 0) & (distance <= radius))
            if len(near):
                left = words[near // 64] * 64 + near % 64
                yield left, left + by


def _linked(radius: int):
    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(frames, "unit"):
            _, run, sizes = np.unique(frame["unit"].to_numpy(), return_inverse=True, return_counts=True)
            order = np.lexsort((run, -sizes[run]))
            prints = frame["print"].to_numpy()[order]
            root = np.arange(len(prints))
            for left, right in close_pairs(prints.view(np.uint64), run[order], radius):
                root = local_roots(len(prints), np.concatenate((np.arange(len(root)), left)),
                                   np.concatenate((root, right)))
            moved = np.flatnonzero(root != np.arange(len(root)))
            yield pd.DataFrame({"a": prints[moved], "b": prints[root[moved]]})

    return of


def band_masks(free_bits: list[int], radius: int) -> list[int]:
    """Bit masks, one for each two of ``radius + 2`` bands of ``free_bits``,
    as signed numbers."""
    bands = [part.tolist() for part in np.array_split(free_bits, radius + 2)]
    masks = [sum(1 << bit for band in pair for bit in band) for pair in combinations(bands, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _free(mask: int) -> list[int]:
    return [bit for bit in range(64) if not mask >> bit & 1]


def _entries(prints: DataFrame, masks: Column) -> DataFrame:
    """One row for each fingerprint and mask, with the bucket they name."""
    return (prints.withColumn("mask", F.explode(masks))
            .withColumn("bucket", F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask")))))


def fingerprint_links(prints: DataFrame, radius: int, chunk: int = CHUNK) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` bits.

    ``prints(print)`` holds distinct values.  Not every close pair is returned:
    within a unit, links to the smallest reachable member stand for all."""
    outer = band_masks(list(range(64)), radius)
    entries = _entries(prints, F.array(*map(F.lit, outer)))
    sizes = bucket_sizes(entries).checkpoint(eager=True)
    small = compare_units(entries.select("bucket", "print"), sizes.where(F.col("members") <= chunk), "print", chunk)
    found = by_unit(small.select("unit", "print")).mapInPandas(_linked(radius), "a long, b long")
    crowded = sizes.where(F.col("members") > chunk)
    if crowded.isEmpty():
        return found
    inner = F.create_map(*[x for mask in outer for x in (F.lit(mask), F.array(*[
        F.lit(mask | more) for more in band_masks(_free(mask), radius)]))])
    packed = entries.join(crowded.select("bucket"), "bucket").select("print", inner[F.col("mask")].alias("masks"))
    again = _entries(packed, F.col("masks")).select("bucket", "print").distinct()
    units = compare_units(again, bucket_sizes(again), "print", chunk)
    return found.union(by_unit(units.select("unit", "print")).mapInPandas(_linked(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    radius: int = 2, seed: int = 42) -> DataFrame:
    """``(id_col, fingerprint, component_id)``, one row per row of ``docs``.

    ``fingerprint`` has 16 lower-case hex digits.  ``component_id`` is the
    smallest id reachable over links of at most ``radius`` differing bits.
    A null text or one without words has fingerprint zero and is linked like
    any other.  Repeated ids are kept as they are.  A null id is never the
    smallest; a component of null ids alone has a null ``component_id``."""
    shared_dir(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("id"), fingerprint_column(
        F.col(text_col), shingle_words, seed).alias("print")).checkpoint(eager=True)
    prints = marked.groupBy("print").agg(F.min("id").alias("lowest")).checkpoint(eager=True)
    groups = connected_components(fingerprint_links(prints.select("print"), radius))
    member = prints.join(groups.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "lowest", F.coalesce("component", "print").alias("component"))
    smallest = member.groupBy("component").agg(F.min("lowest").alias("component_id"))
    return (marked.join(member.join(smallest, "component").select("print", "component_id"), "print")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))
