"""Connected components of links between ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def local_components(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Smallest member of each node's component, for nodes 0..size-1 and links between them."""
    label = np.arange(size)
    while len(first):
        a, b = label[first], label[second]
        apart = a != b
        if not apart.any():
            break
        first, second = first[apart], second[apart]
        np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (label[label] != label).any():
            label = label[label]
    return label


def components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """(id, component, members): the smallest id reachable from each id, itself included.

    Ids without a link to another id are left out. Each round merges every node into its best
    neighbour and keeps only links between merged nodes, until none is left. That is the smallest
    one at first, which settles groups around one node at once; then the one with the smallest hash,
    so long chains shrink by a share each time.
    """
    pairs = links.select(F.col(first).alias("a"), F.col(second).alias("b")).filter("a != b").distinct()
    pairs = cut_lineage(pairs)
    found, turn = None, 0
    while not pairs.isEmpty():
        best = (
            pairs.union(pairs.select("b", "a"))
            .groupBy("a").agg(F.min(_ranked("b", turn)).alias("best"))
            .select("a", F.least("best", _ranked("a", turn))["node"].alias("target"))
        )
        best = cut_lineage(best)
        # every table joined here was written before, so a skewed key can be split at run time
        if found is None:
            found = best.select(F.col("a").alias("id"), F.col("target").alias("at"))
        else:
            moved = found.join(best.withColumnRenamed("a", "at"), "at", "left")
            found = cut_lineage(moved.select("id", F.coalesce("target", "at").alias("at")))
        left = pairs.join(best.withColumnRenamed("target", "x"), "a").select("x", "b")
        both = left.join(best.select(F.col("a").alias("b"), F.col("target").alias("y")), "b").filter("x != y")
        pairs = cut_lineage(both.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
        turn += 1
    if found is None:
        return pairs.select(F.col("a").alias("id"), F.col("a").alias("component"), F.lit(1).cast("bigint").alias("members"))
    least = cut_lineage(found.groupBy("at").agg(F.min("id").alias("component"), F.count(F.lit(1)).alias("members")))
    return found.join(least, "at").select("id", "component", "members")


def _ranked(node: str, turn: int) -> Column:
    rank = F.col(node) if turn == 0 else F.xxhash64(node)
    return F.struct(rank.alias("rank"), F.col(node).alias("node"))
