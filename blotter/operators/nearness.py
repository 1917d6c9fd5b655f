"""Counts of point pairs that are close in place and time.

Pairs are counted, never listed.  Points with one place and time are merged
first.  Space and time are cut into units, and every point also goes to the few
neighbouring units from which it can be reached.  Within a unit, the points of
each place are sorted by time, and a point looks up how many of them lie within
its reach.  So a place with very many points costs one lookup for each of them."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
# Side of a unit in radii.
UNIT_RADII = 10
# Lookups done at once.
LOOKUPS = 1 << 20


def _on_sphere(x, y, cos, sin, radians):
    """Longitude and latitude as a point in space, which has no seams or poles."""
    return [EARTH_RADIUS_M * c for c in (cos(radians(y)) * cos(radians(x)), cos(radians(y)) * sin(radians(x)),
                                         sin(radians(y)))]


def _great_circle(x1: np.ndarray, y1: np.ndarray, x2: np.ndarray, y2: np.ndarray) -> np.ndarray:
    x1, y1, x2, y2 = map(np.radians, (x1, y1, x2, y2))
    chord = np.sin((y2 - y1) / 2) ** 2 + np.cos(y1) * np.cos(y2) * np.sin((x2 - x1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(1, chord)))


def _near_places(places: pd.DataFrame, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs of places of one unit within ``radius``, each with itself."""
    cells = pd.DataFrame({"unit": places["unit"], "place": np.arange(len(places))})
    for axis, c in enumerate(_on_sphere(places["x"], places["y"], np.cos, np.sin, np.radians)):
        cells[axis] = np.floor(c / (radius * 1.001)).astype(np.int64)
    found = [np.zeros((0, 2), np.int64)]
    for step in product((-1, 0, 1), repeat=3):
        moved = cells.assign(**{"to": cells["place"]}).drop(columns="place")
        for axis in range(3):
            moved[axis] += step[axis]
        found.append(cells.merge(moved, on=["unit", 0, 1, 2])[["place", "to"]].to_numpy())
    a, b = np.concatenate(found).T
    x, y = places["x"].to_numpy(), places["y"].to_numpy()
    near = _great_circle(x[a], y[a], x[b], y[b]) <= radius
    return a[near], b[near]


def _count_units(points: pd.DataFrame, groups: list[str], radius: float, gap: int) -> pd.DataFrame:
    """Twice the number of pairs that each group's own points have."""
    points = points[points.groupby("unit")["own"].transform("any")].reset_index(drop=True)
    number = points.groupby(["unit", "x", "y"]).ngroup().to_numpy()
    first = np.unique(number, return_index=True)[1]
    a, b = _near_places(points.loc[first, ["unit", "x", "y"]], radius)
    order = np.argsort(a, kind="stable")
    starts, b = np.searchsorted(a[order], np.arange(len(first) + 1)), b[order]

    # Times count from the start of the unit and stay below three gaps.
    span = 3 * gap + 3
    key = number * span + points["t"].to_numpy()
    by_key = np.argsort(key, kind="stable")
    key = key[by_key]
    before = np.concatenate(([0], np.cumsum(points["n"].to_numpy()[by_key])))
    own = np.flatnonzero(points["own"])
    degree = np.diff(starts)[number[own]]
    twice = np.zeros(len(points), np.int64)
    for part in np.split(np.arange(len(own)), np.flatnonzero(np.diff(np.cumsum(degree) // LOOKUPS)) + 1):
        point, times = own[part], degree[part]
        ends = np.cumsum(times)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[number[point]] - ends + times, times)
        now = b[at] * span + np.repeat(points["t"].to_numpy()[point], times)
        earlier, same, later = (before[np.searchsorted(key, k, side)] for k, side in
                                ((now, "left"), (now, "right"), (now + gap, "right")))
        # Later points are met once, those of the same time from both sides.
        met = np.bincount(np.repeat(np.arange(len(point)), times), 2 * (later - same) + same - earlier, len(point))
        twice[point] = points["n"].to_numpy()[point] * (met.astype(np.int64) - 1)  # no point pairs with itself
    return points[groups].assign(twice=twice).groupby(groups, dropna=False, as_index=False)["twice"].sum()


def close_pairs(points: DataFrame, groups: list[str], radius_m: float, gap: int) -> DataFrame:
    """``(*groups, pairs)``: pairs of one group within ``radius_m`` metres, on a
    sphere, and ``gap`` units of time.

    ``points`` has the columns ``x``, ``y`` (degrees), ``t`` (a whole number) and
    ``n``, the points at that place and time.  Null groups are groups, too."""
    merged = points.groupBy(*groups, "x", "y", "t").agg(F.sum("n").alias("n"))
    side = radius_m * UNIT_RADII
    tiles = []
    for c in _on_sphere(F.col("x"), F.col("y"), F.cos, F.sin, F.radians):
        low, high = (F.floor((c + d) / side + 0.25) for d in (-radius_m, radius_m))
        tiles.append((F.floor(c / side + 0.25), F.array_distinct(F.array(low, high))))
    block = F.floor(F.col("t") / gap)

    def unit(*at: Column) -> Column:
        # Each group column stands beside its null mark, so that no two groups mix.
        return F.xxhash64(*[c for g in groups for c in (F.col(g).isNull(), F.col(g))], *at)

    spread = merged.select("*", *[t.alias(f"own{i}") for i, (t, _) in enumerate(tiles)], F.explode(tiles[0][1]).alias("tile0"),
                           tiles[1][1].alias("tiles1"), tiles[2][1].alias("tiles2"), block.alias("own_block"))
    spread = spread.select("*", F.explode("tiles1").alias("tile1")).select("*", F.explode("tiles2").alias("tile2")).select(
        "*", F.explode(F.array(F.col("own_block") - 1, F.col("own_block"))).alias("block"))
    own = F.struct("own0", "own1", "own2", "own_block") == F.struct("tile0", "tile1", "tile2", "block")
    units = spread.select(*groups, "x", "y", (F.col("t") - F.col("block") * gap).alias("t"), "n", own.alias("own"),
                          unit(*[F.col(c) for c in ("tile0", "tile1", "tile2", "block")]).alias("unit"))

    def counted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            if not len(frame):
                continue
            last = frame["unit"].to_numpy() == frame["unit"].iloc[-1]
            if not last.all():
                yield _count_units(frame[~last], groups, radius_m, gap)
            rest = frame[last]
        if rest is not None and len(rest):
            yield _count_units(rest, groups, radius_m, gap)

    schema = ", ".join(f"`{g}` {points.schema[g].dataType.simpleString()}" for g in groups)
    found = units.repartition("unit").sortWithinPartitions("unit").mapInPandas(counted, f"{schema}, twice long")
    return found.groupBy(*groups).agg(F.sum("twice").alias("pairs")).withColumn("pairs", F.expr("pairs div 2"))
