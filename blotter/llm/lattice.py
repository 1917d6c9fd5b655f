"""Near-duplicate embeddings by hashing to the E8 lattice.

Each of several tables projects a vector to eight dimensions at random and
decodes it to the nearest point of the E8 lattice.  The vector enters the cell
of that point and the nearest neighbouring cells.  Vectors that share a cell
are candidates, and their cosine is computed in double precision before they
are linked.

Equal vectors are compared once and weighted by their number.  A pair that
meets in several cells counts only in the smallest of them, so links are
counted where they are found and never listed."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from blotter.llm.buckets import bucket_sizes, by_unit, compare_units, whole_runs
from blotter.llm.components import connected_components, local_roots
from blotter.session import shared_dir

TABLES = 4
PROBES = 3
# Lattice cells per unit of a projected unit vector.  Larger cells find more
# and compare more.
SCALE = 1.2
CHUNK = 1024


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    off = x - near
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to each row of eight numbers."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def e8_neighbours() -> np.ndarray:
    """The 240 shortest vectors of the lattice."""
    pairs = np.zeros((112, 8))
    for row, ((i, j), (a, b)) in enumerate(product(combinations(range(8), 2), product((1, -1), repeat=2))):
        pairs[row, [i, j]] = a, b
    halves = np.array([s for s in product((0.5, -0.5), repeat=8) if sum(v < 0 for v in s) % 2 == 0])
    return np.concatenate((pairs, halves))


def cells(vectors: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE,
          seed: int = 17) -> np.ndarray:
    """The cell numbers of unit ``vectors``: ``tables * (1 + probes)`` a row."""
    rng = np.random.default_rng([seed, vectors.shape[1]])
    mix = rng.integers(1, 1 << 62, 8) | 1
    offset = rng.integers(1, 1 << 62, tables)
    around = e8_neighbours()
    found = []
    for table in range(tables):
        x = vectors @ rng.standard_normal((vectors.shape[1], 8)) * scale
        home = nearest_e8(x)
        nearest = np.argsort(-(x - home) @ around.T, axis=1, kind="stable")[:, :probes]
        for point in (home, *(home + around[nearest[:, p]] for p in range(probes))):
            found.append((np.rint(2 * point).astype(np.int64) * mix).sum(axis=1) + offset[table])
    return np.stack(found, axis=1)


def _cells_column(vector, tables: int, probes: int, scale: float):
    @F.pandas_udf(ArrayType(LongType()))
    def of(vectors: pd.Series) -> pd.Series:
        out = np.empty(len(vectors), object)
        lengths = vectors.map(len).to_numpy()
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            rows = np.stack(vectors.iloc[at].to_list()).astype(np.float64)
            rows /= np.linalg.norm(rows, axis=1, keepdims=True)
            for i, own in zip(at, cells(rows, tables, probes, scale)):
                out[i] = own
        return pd.Series(out)

    return of(vector)


def _first_shared(left: np.ndarray, right: np.ndarray, tables: int) -> np.ndarray:
    """The smallest cell that each row of ``left`` shares with that of ``right``."""
    least = np.full(len(left), np.iinfo(np.int64).max)
    width = left.shape[1] // tables
    for table in range(0, left.shape[1], width):
        for i, j in product(range(table, table + width), repeat=2):
            least = np.where(left[:, i] == right[:, j], np.minimum(least, left[:, i]), least)
    return least


def _counted(min_cosine: float, tables: int):
    def of(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_runs(frames, "unit"):
            unit = frame["unit"].to_numpy()
            ids, copies = frame["rep"].to_numpy(), frame["copies"].to_numpy()
            first = np.concatenate(([0], np.flatnonzero(np.diff(unit)) + 1, [len(unit)]))
            for a, b in zip(first[:-1], first[1:]):
                part = frame.iloc[a:b]
                rows = np.stack(part["embedding"].to_list()).astype(np.float64)
                length = np.linalg.norm(rows, axis=1)
                left, right = np.nonzero(np.triu(rows @ rows.T / np.outer(length, length) >= min_cosine, 1))
                if not len(left):
                    continue
                own, chunk = np.stack(part["cells"].to_list()), part["part"].to_numpy()
                counts = (_first_shared(own[left], own[right], tables) == part["cell"].iloc[0]) & (
                    (chunk[left] != chunk[right]) | part["inner"].to_numpy()[left])
                links = np.bincount(left[counts], copies[a:b][right[counts]], b - a) + np.bincount(
                    right[counts], copies[a:b][left[counts]], b - a)
                root = local_roots(b - a, left, right)
                yield pd.DataFrame({"rep": ids[a:b], "links": links.astype(np.int64), "root": ids[a:b][root]})

    return of


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", min_cosine: float = 0.98, tables: int = TABLES,
                           probes: int = PROBES, scale: float = SCALE) -> DataFrame:
    """``(id_col, n_links, component_id, kept)``, one row per row of ``vectors``.

    Two vectors are linked when their labels are equal, they share a lattice
    cell and their cosine is at least ``min_cosine``.  ``n_links`` counts the
    other vectors linked directly, ``component_id`` is the smallest id
    reachable and ``kept`` marks that vector.  A row with a null id or label,
    or a vector that is null, empty, zero or holds a null or non-finite number,
    is linked with nothing and stays its own component.  Vectors of different
    length are never linked.  Rows that repeat an id are vectors of their own."""
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).alias("embedding"))
    power = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & (power > 0)
                        & (power < float("inf")), F.lit(False))
    # Two hashes name a vector's content; unusable rows get a name of their own.
    rows = rows.withColumns({
        "name": F.when(usable, F.xxhash64("label", "embedding")).otherwise(F.xxhash64("id")),
        "name2": F.when(usable, F.xxhash64(F.lit(1), "label", "embedding"))})
    distinct = (rows.where("name2 is not null").groupBy("name", "name2")
                .agg(F.min("id").alias("lowest"), F.count("*").alias("copies"), F.first("label").alias("label"),
                     F.first("embedding").alias("embedding"))
                .withColumn("rep", F.monotonically_increasing_id())
                .withColumn("cells", _cells_column(F.col("embedding"), tables, probes, scale))
                .checkpoint(eager=True))
    entries = (distinct.select("rep", "label", F.size("embedding").alias("length"), F.explode("cells").alias("cell"))
               .select("rep", "cell", F.xxhash64("label", "length", "cell").alias("bucket")))
    units = compare_units(entries, bucket_sizes(entries), "rep", CHUNK).select(
        "rep", "cell", "unit", "part", "inner")
    found = (by_unit(units.join(distinct.select("rep", "copies", "embedding", "cells"), "rep"))
             .mapInPandas(_counted(min_cosine, tables), "rep long, links long, root long").checkpoint(eager=True))
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    members = (distinct.select("name", "name2", "rep", "copies", "lowest")
               .join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
               .join(groups.withColumnRenamed("node", "rep"), "rep", "left")
               .select("name", "name2", "lowest", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                       F.coalesce("component", "rep").alias("group")))
    smallest = members.groupBy("group").agg(F.min("lowest").alias("component"))
    classes = members.join(smallest, "group").select("name", "name2", "links", "component")
    return (rows.select("id", "name", "name2").join(classes, ["name", "name2"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"),
                    F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept")))
