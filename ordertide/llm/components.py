"""Connected components of links that many tasks found independently.

Tasks report what they joined as stars: one row ``(node, root)`` per member of a
local group.  A node seen by several tasks ties their roots together.  Only the
distinct ties between roots, a graph far smaller than the stars, go through the
iterative part, so a group of any size costs one row per member and sighting.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.storage import Workspace


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For ``size`` items and links ``left[i]-right[i]``: the smallest item index reachable from each item."""
    root = np.arange(size)
    while left.size:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if np.array_equal(root, before):
            break
    return root


def _digest(edges: DataFrame) -> tuple:
    """Row count and content sum, equal when a step changed nothing."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _contract_roots(ties: DataFrame, work: Workspace) -> DataFrame:
    """Smallest reachable root for each end of the ties ``(a, b)``, ``a > b``; alternating large- and small-star steps."""
    edges, before = work.save(ties, "ties"), None
    while (state := _digest(edges)) != before and state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = work.save(large.distinct(), "large")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = work.save(small.union(least).distinct(), "ties")
        work.drop(edges, large)
        edges, before = after, state
    return edges.select(F.col("a").alias("root"), F.col("b").alias("component"))


def components_of_stars(stars: DataFrame, work: Workspace) -> DataFrame:
    """``(node, component)`` for every node of ``stars(node, root)``; the component is one of its roots.

    Roots must appear as nodes of their own star.  Nodes and roots are longs.
    """
    stars = work.save(stars, "stars")
    nearest = work.save(stars.groupBy("node").agg(F.min("root").alias("root")), "nearest")
    ties = (stars.join(nearest.withColumnRenamed("root", "low"), "node")
            .where("root != low").select(F.col("root").alias("a"), F.col("low").alias("b")).distinct())
    roots = _contract_roots(ties, work)
    labelled = work.save(nearest.join(roots, "root", "left").select("node", F.coalesce("component", "root").alias("component")),
                         "components")
    work.drop(stars, nearest)
    return labelled
