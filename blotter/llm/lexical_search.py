"""Exact ranked search of texts by inner products in ball trees.

A text is a sparse vector with one impact for each term that a query can ask
for, and a query is one with its terms' weights.  Each task builds trees over
chunks of its texts.  A node knows the centroid of its texts and a radius that
holds them all, so by the Cauchy-Schwarz inequality no text in it scores above
``query . centroid + |query| * radius``.  A query walks each tree from the best
bound down and stops when no bound reaches the worst of its best texts so far.
Bounds are rounded up by more than floating point can lose.  Scores at the leaves
are sums of whole numbers, so the result is that of scoring every text.

Texts are read once to become vectors.  Queries are searched in blocks, each
against all vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import shared_dir

# Part of the length normalisation that depends on the text's length, in percent.
LENGTH_PERCENT = 75
# Texts of a tree and of a leaf.
TREE, LEAF = 4096, 32
# Queries are searched together up to this many query terms, so that a task's
# centroids and query vectors stay small.
BLOCK_TERMS = 1 << 14
# Query terms that one pass over the texts looks for, the size of what it broadcasts.
PASS_TERMS = 1 << 19
# Relative room for rounding.  Sums of a million products lose under 1e-9.
ROUNDING = 1e-8
# Partitions whose results meet in one group before the last ranking.
MERGED = 256

# ASCII letters in lower case, digits and all other bytes from 0x80 make up terms.
_TERM_BYTES = bytes(b if chr(b).isalnum() and b < 128 or b > 127 else 32 for b in bytes(range(256)).lower())


def terms(text: str | None) -> list[bytes]:
    """The runs of ASCII letters and digits and of any other non-ASCII characters,
    with A-Z lower-cased.  Null has none."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


@dataclass
class Queries:
    """Queries as sparse rows: ``terms[starts[i]:starts[i + 1]]`` with ``counts``."""

    ids: dict[bytes, int]
    rows: list[int]
    starts: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(texts: list[tuple[int, str | None]]) -> Queries:
        ids: dict[bytes, int] = {}
        found = [np.unique([ids.setdefault(t, len(ids)) for t in terms(text)], return_counts=True) for _, text in texts]
        starts = np.cumsum([0, *(len(t) for t, _ in found)])
        flat, counts = (np.concatenate([np.zeros(0, int), *part]).astype(np.int64) for part in list(zip(*found)) or ((), ()))
        return Queries(ids, [row for row, _ in texts], starts, flat, counts)


def _vectors(shared: Broadcast):
    """Texts as rows of (id, number of terms, query terms, their frequencies)."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.ids.get
        for batch in batches:
            found, lengths = [], []
            for text in batch.column(1):
                words = terms(text.as_py())
                known = np.array([n for n in map(number, words) if n is not None], np.int32)
                found.append(np.unique(known, return_counts=True))
                lengths.append(len(words))
            starts = pa.array(np.cumsum([0, *(len(t) for t, _ in found)]), pa.int32())
            flat, counts = (np.concatenate(part) for part in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.ListArray.from_arrays(starts, pa.array(flat, pa.int32())),
                 pa.ListArray.from_arrays(starts, pa.array(counts, pa.int32()))], ["id", "length", "terms", "counts"])

    return of


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        seen = np.bincount(batch.column(0).flatten(), minlength=len(total))
        seen[:len(total)] += total
        total = seen
    held = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held], pa.int64())], ["term", "n"])


class Vectors:
    """Sparse rows of whole numbers, as in ``Queries``."""

    def __init__(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray):
        self.starts, self.terms, self.values = starts, terms, values

    def __len__(self) -> int:
        return len(self.starts) - 1

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = self.starts[rows + 1] - self.starts[rows]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Vectors(starts, self.terms[at], self.values[at])

    def products(self, dense: np.ndarray, first: int = 0, last: int | None = None) -> np.ndarray:
        """The inner product of each row from ``first`` to ``last`` with a dense vector."""
        bounds = self.starts[first:(len(self) if last is None else last) + 1]
        part = slice(bounds[0], bounds[-1])
        sums = np.concatenate(([0], np.cumsum(dense[self.terms[part]] * self.values[part])))
        return sums[bounds[1:] - bounds[0]] - sums[bounds[:-1] - bounds[0]]

    def columns(self, kept: np.ndarray) -> Vectors:
        """The rows without all terms but the sorted ``kept``, renumbered."""
        at = np.searchsorted(kept, self.terms)
        here = kept[np.minimum(at, len(kept) - 1)] == self.terms
        before = np.concatenate(([0], np.cumsum(here)))
        return Vectors(before[self.starts], at[here], self.values[here])


class BallTree:
    """A binary tree over the rows of ``vectors``, with terms scaled by ``scale``.

    Rows are reordered so that every node is a run of them; ``order`` gives their
    old positions.  Node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    def __init__(self, vectors: Vectors, scale: np.ndarray):
        scaled = Vectors(vectors.starts, vectors.terms, vectors.values * scale[vectors.terms])
        self.order = np.arange(len(vectors))
        self.runs = [(0, len(vectors))]
        norms = np.bincount(np.repeat(self.order, np.diff(scaled.starts)), scaled.values ** 2, len(vectors))
        centroids, radii, first = [], [], 0
        while first < len(self.runs):
            level, first = self.runs[first:], len(self.runs)
            split = max(high - low for low, high in level) > LEAF
            for low, high in level:
                rows = self.order[low:high]
                part = scaled.take(rows)
                centre = np.bincount(part.terms, part.values, len(scale)) / max(1, high - low)
                size = centre @ centre
                # |x - c|^2 = |x|^2 - 2 x.c + |c|^2, and room for what this loses.
                far = norms[rows] - 2 * part.products(centre) + size
                room = ROUNDING * (norms[rows].max(initial=0) + size)
                centroids.append(centre)
                radii.append(np.sqrt(max(0.0, far.max(initial=0)) + room))
                if split:
                    # Order the rows along the line between two distant ones.
                    one = self._dense(part, int(far.argmax()), len(scale))
                    away = norms[rows] - 2 * part.products(one)
                    other = self._dense(part, int(away.argmax()), len(scale))
                    self.order[low:high] = rows[np.argsort(part.products(one - other), kind="stable")]
            if split:
                self.runs += [half for low, high in level for half in ((low, (low + high) // 2), ((low + high) // 2, high))]
        self.centroids, self.radii = np.array(centroids), np.array(radii)
        self.vectors = vectors.take(self.order)

    @staticmethod
    def _dense(rows: Vectors, row: int, size: int) -> np.ndarray:
        part = slice(rows.starts[row], rows.starts[row + 1])
        return np.bincount(rows.terms[part], rows.values[part], size)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Per node and scaled query, a score that no row of the node exceeds."""
        return (self.centroids @ queries.T + self.radii[:, None] * np.linalg.norm(queries, axis=1)) * (1 + ROUNDING)

    def search(self, query: np.ndarray, bounds: np.ndarray, best: list[tuple[int, int]], k: int, base: int) -> None:
        """Put rows that score above 0 into the heap ``best`` of (score, -place).

        A row's place is ``base`` plus its old position; of equal scores, the
        lower place stays."""
        todo = [(-bounds[0], 0)]
        while todo:
            bound, node = heapq.heappop(todo)
            if len(best) == k and -bound < best[0][0]:
                return
            if 2 * node + 1 < len(self.runs):
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(todo, (-bounds[child], child))
                continue
            low, high = self.runs[node]
            scores = self.vectors.products(query, low, high)
            for at in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)):
                entry = int(scores[at]), -(base + int(self.order[low + at]))
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)


def _blocks(queries: Queries) -> Iterator[range]:
    """Consecutive queries of up to ``BLOCK_TERMS`` terms, or a single one."""
    first = 0
    for i in range(1, len(queries.rows) + 1):
        if i == len(queries.rows) or queries.starts[i + 1] - queries.starts[first] > BLOCK_TERMS:
            yield range(first, i)
            first = i


def _search(shared: Broadcast, weights: Broadcast, texts: int, all_terms: int, k: int):
    def impacts(lengths: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        norm = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * texts // max(1, all_terms)
        return 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(norm, np.diff(starts)))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = shared.value, weights.value
        best: list[list[tuple[int, int]]] = [[] for _ in queries.rows]
        held, base, kind = {}, 0, None
        for batch in (whole.slice(first, TREE) for whole in batches for first in range(0, len(whole), TREE)):
            ids, lengths, found, counts = (batch.column(i) for i in range(4))
            kind = ids.type
            starts = found.offsets.to_numpy().astype(np.int64)
            starts, flat = starts - starts[0], found.flatten().to_numpy().astype(np.int64)
            chunk = Vectors(starts, flat, impacts(lengths.to_numpy(), starts, counts.flatten().to_numpy().astype(np.int64)))
            for block in _blocks(queries):
                part = slice(queries.starts[block.start], queries.starts[block.stop])
                used = np.unique(queries.terms[part])
                used = used[weight[used] > 0]
                if not len(used):
                    continue
                # Both sides take the root of a term's weight: rare terms then
                # count for the distance between texts and common ones hardly.
                scale = np.sqrt(weight[used].astype(float))
                tree = BallTree(chunk.columns(used), scale)
                dense = np.zeros((len(block), len(used)), np.int64)
                for row, i in enumerate(block):
                    own = slice(queries.starts[i], queries.starts[i + 1])
                    asked = np.isin(queries.terms[own], used)
                    at = np.searchsorted(used, queries.terms[own][asked])
                    dense[row, at] = queries.counts[own][asked] * weight[used[at]]
                bounds = tree.bounds(dense / scale)
                for row, i in enumerate(block):
                    tree.search(dense[row], bounds[:, row], best[i], k, base)
            # Keep the ids of the texts found so far.
            places = {-place for found_ones in best for _, place in found_ones}
            held = {p: held[p] if p < base else ids[p - base].as_py() for p in places}
            base += len(batch)
        if kind is not None:
            out = [(row, held[-place], score) for row, entries in zip(queries.rows, best) for score, place in entries]
            query, doc, score = list(zip(*out)) or [()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(doc, kind), pa.array(score, pa.int64())],
                                             ["query", "id", "score"])

    return of


def _best(found: DataFrame, k: int, *group: str) -> DataFrame:
    """The ``k`` best rows of each group with their ``rank``."""
    order = Window.partitionBy("query", *group).orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_pass(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    spark, kind = docs.sparkSession, docs.schema["id"].dataType.simpleString()
    shared = spark.sparkContext.broadcast(queries)
    # In the order of ids, so that of equal scores a task meets the lowest id first.
    vectors = (docs.mapInArrow(_vectors(shared), f"id {kind}, length long, terms array<int>, counts array<int>")
               .where("length > 0").sortWithinPartitions(F.asc_nulls_last("id")).checkpoint(eager=True))
    texts, all_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    seen = vectors.select("terms").mapInArrow(_document_frequencies, "term int, n long").groupBy("term").agg(F.sum("n").alias("n"))
    frequency = np.zeros(len(queries.ids), np.int64)
    for term, n in seen.collect():  # at most one row for each query term
        frequency[term] = n
    weights = np.floor(1000 * np.log((2 * texts + 2) / (2 * frequency + 1))).astype(np.int64)
    found = vectors.mapInArrow(_search(shared, spark.sparkContext.broadcast(weights), texts, all_terms, k),
                               f"query long, id {kind}, score long")
    parts = found.withColumn("part", F.floor(F.spark_partition_id() / MERGED))
    return _best(_best(parts, k, "part").drop("rank", "part"), k)


def search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text", pass_terms: int = PASS_TERMS) -> DataFrame:
    """``(item_col, rank, id_col, score)``: the ``k`` best texts for each item.

    Texts without a score above 0 are left out, so an item can have fewer rows or
    none.  Equal scores go by ascending id, null last.  Items are told apart by
    row: those that share an id get a ranking each, and a null id is kept.  Null
    texts have no terms."""
    shared_dir(docs.sparkSession)
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).withColumn(
        "query", F.monotonically_increasing_id()).checkpoint(eager=True)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found, held, size = None, [], 0

    def searched() -> DataFrame:
        part = _search_pass(texts, Queries.of(held), k)
        return part if found is None else found.union(part)

    # Items pass through one by one; those of one pass are held at a time.
    for row in asked.select("query", "text").toLocalIterator():
        held.append((row["query"], row["text"]))
        size += len(terms(row["text"]))
        if size >= pass_terms:
            found, held, size = searched(), [], 0
    if held or found is None:
        found = searched()
    return found.join(asked.select("query", "item"), "query").select(
        F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
