"""Packing documents into training sequences of fixed capacity.

Conflict-constrained best fit: pieces are placed longest first, each in the
fullest open bin that has room and holds no piece of the same source and none
of the same duplicate cluster.  Open bins are kept in order of the room left
and carry their sources and clusters as bitmaps; the search starts at the
first bin with enough room and goes on to the next until one is compatible.

Documents are dealt at random into shards of about ``SHARD`` pieces, so a
source or cluster with a large part of all rows spreads evenly, and each shard
is packed on its own in bounded memory."""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
SHARD = 4096


def best_fit(lengths: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """``(bin, start in the bin)`` of each piece.  Sources and clusters are
    numbered from 0; -1 is in conflict with nothing."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    open_bins: list[tuple[int, int]] = []  # (room left, bin), in order
    held: list[tuple[int, int]] = []  # bitmaps of sources and clusters
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        source = 1 << sources[piece] if sources[piece] >= 0 else 0
        cluster = 1 << clusters[piece] if clusters[piece] >= 0 else 0
        at = bisect_left(open_bins, (lengths[piece], -1))
        while at < len(open_bins) and (held[open_bins[at][1]][0] & source or held[open_bins[at][1]][1] & cluster):
            at += 1
        if at < len(open_bins):
            room, number = open_bins.pop(at)
        else:
            room, number = capacity, len(held)
            held.append((0, 0))
        placed[piece] = number, capacity - room
        held[number] = held[number][0] | source, held[number][1] | cluster
        if room > lengths[piece]:
            insort(open_bins, (room - lengths[piece], number))
    return placed


def pack(docs: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id", length_col: str = "length",
         source_col: str = "source", cluster_col: str = "cluster", shard: int = SHARD) -> DataFrame:
    """``(id_col, piece, first, length, bin, offset)``, one row per piece.

    A document longer than ``capacity`` is cut into full pieces and a rest;
    ``first`` is where a piece begins in its document and ``offset`` where it
    lies in its bin.  A null source or cluster is in conflict with nothing.
    A document of null or zero length is one piece of length 0."""
    length = F.greatest(F.coalesce(F.col(length_col), F.lit(0)), F.lit(0))
    rows = docs.select(F.col(id_col).alias("id"), length.cast("long").alias("total"),
                       F.xxhash64(source_col).alias("source"), F.col(source_col).isNull().alias("no_source"),
                       F.xxhash64(cluster_col).alias("cluster"), F.col(cluster_col).isNull().alias("no_cluster"),
                       F.monotonically_increasing_id().alias("row"))
    shards = max(1, -(-docs.count() // shard))
    pieces = (rows.withColumn("piece", F.explode(F.sequence(F.lit(0), F.greatest(
                  F.lit(0), F.ceil(F.col("total") / capacity).cast("int") - 1))))
              .withColumn("first", F.col("piece").cast("long") * capacity)
              .withColumn("length", F.least(F.lit(capacity), F.col("total") - F.col("first")))
              .withColumn("shard", F.pmod(F.xxhash64("row", "piece"), F.lit(shards)))
              .drop("total", "row"))

    def pack_shard(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["id", "piece", "source", "cluster"], ignore_index=True)
        sources, clusters = pd.factorize(part["source"])[0], pd.factorize(part["cluster"])[0]
        sources[part["no_source"]] = clusters[part["no_cluster"]] = -1
        placed = best_fit(part["length"].tolist(), sources.tolist(), clusters.tolist(), capacity)
        part["bin"] = [(int(part["shard"].iloc[0]) << 24) + number for number, _ in placed]
        part["offset"] = [start for _, start in placed]
        return part[["id", "piece", "first", "length", "bin", "offset"]]

    kind = rows.schema["id"].dataType.simpleString()
    return (pieces.groupBy("shard").applyInPandas(
        pack_shard, f"id {kind}, piece int, first long, length long, bin long, offset long")
        .withColumnRenamed("id", id_col))
