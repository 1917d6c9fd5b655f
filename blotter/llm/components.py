"""Connected components of a link table, as repeated joins.

Links are contracted towards the smallest node of each component by
alternating two star steps.  Every round is one aggregation and one join per
step, and its result is checkpointed in the shared folder, so neither the
links nor the components ever gather in one process.

A hub, which is a node with more than one in ``HUBS`` of all links, would send
them all to one task of a join.  There are few hubs in any table, so their
lowest neighbours are broadcast instead and the links stay where they are.  Up
to ``TASK_LINKS`` links are no load for a task, so a node with fewer is no hub."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import shared_dir

# Every link has two ends, so there are at most twice as many hubs.
HUBS = 1000
# Links of one node that a task takes like any others: 16 bytes each.
TASK_LINKS = 100_000


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position reachable from each of ``size`` positions over
    the links ``left[i] - right[i]``."""
    root = np.arange(size)
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root = up


def _to_lowest(grouped: DataFrame, keep_centre: bool, most: float | None) -> DataFrame:
    """Point the neighbours of each node at the node's lowest neighbour.

    Nodes with more than ``most`` neighbours are hubs; None says that there are none."""
    lowest = grouped.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.count("*").alias("n"))
    if most is None:
        joined = grouped.join(lowest.select("u", "m"), "u")
    else:
        hubs = lowest.where(F.col("n") > most).select("u", F.col("m").alias("hub_m"))
        marked = grouped.join(F.broadcast(hubs), "u", "left")
        joined = marked.where("hub_m is null").select("u", "v").join(lowest.select("u", "m"), "u").union(
            marked.where("hub_m is not null").select("u", "v", "hub_m"))
    if not keep_centre:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
        lowest.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``.

    ``component`` is the smallest node reachable.  Repeated links, links of a
    node with itself and links with a null end are allowed and change nothing;
    a node that has only such links is not returned."""
    shared_dir(links.sparkSession)

    def settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
        edges = edges.where("u > v").distinct().checkpoint(eager=True)
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        return edges, tuple(mark)

    edges, mark = settled(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                          .where("a is not null and b is not null"))
    while mark[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Distinct links, so no node has more neighbours than there are links.
        most = max(mark[0] / HUBS, task_links) if mark[0] > task_links else None
        wide = _to_lowest(both, keep_centre=False, most=most).where("u > v").distinct()
        edges, new = settled(_to_lowest(wide, keep_centre=True, most=most))
        if new == mark:
            break
        mark = new
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
