"""Near-duplicate documents by SimHash, with an exact Hamming search in vantage-point trees.

A document's 64-bit fingerprint keeps, per bit, the majority over the hashes of
its word shingles.  Documents link when their fingerprints differ in at most
``radius`` bits; groups are what links connect.

Fingerprints are searched once per distinct value.  Each level of the tree
measures the Hamming distance to a fixed vantage point and splits at a median.
By the triangle inequality, two fingerprints within ``radius`` of each other
have distances to any vantage point at most ``radius`` apart, so it is enough to
send the near side's boundary band to the far side as well: every linked pair
meets in some leaf, and no other branch need be looked at.  The upper levels
deal fingerprints out to tasks; the lower ones run inside each task.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.components import components_of_stars, local_roots
from ordertide.llm.storage import Workspace, free_name

HASH_SEED = 42
# Fingerprints that only shape the upper tree (where to split); every fingerprint is searched.
SHAPE_SAMPLE = 4096
# Fingerprints per task: half a megabyte. Larger shards have less boundary to copy.
SHARD_SIZE = 1 << 16
LEAF_SIZE = 768
# Share of a node that its larger child receives, band included, for random fingerprints and three bits.
SHRINK = 0.64
VANTAGE_POINTS = np.random.default_rng(20).integers(0, 2**64, size=96, dtype=np.uint64)


def simhash(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of a whole text.

    A-Z are lower-cased and words are what ASCII white space separates.  Each
    shingle counts as often as it occurs; a text with fewer words is one
    shingle, and a null text or one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed long."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(name, fingerprint(F.col(text)))


def _split(distance: np.ndarray, median: np.ndarray | int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Which items the near and the far child receive."""
    return distance <= median, distance > median - radius


class TreeTop:
    """The upper levels: a split distance per node, taken from a sample of fingerprints."""

    def __init__(self, sample: np.ndarray, depth: int, radius: int):
        self.depth, self.radius = depth, radius
        self.medians = [np.full(1 << level, 32) for level in range(depth)]
        node = np.zeros(len(sample), dtype=np.int64)
        for level in range(depth):
            distance = np.bitwise_count(sample ^ VANTAGE_POINTS[level])
            order = np.lexsort((distance, node))
            nodes, first, count = np.unique(node[order], return_index=True, return_counts=True)
            middle = distance[order][first + (count - 1) // 2]
            self.medians[level][nodes[count >= 16]] = middle[count >= 16]
            node = 2 * node + (distance > self.medians[level][node])

    def shards(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and shard numbers; a row may go to several shards."""
        row, node = np.arange(len(prints)), np.zeros(len(prints), dtype=np.int64)
        for level in range(self.depth):
            distance = np.bitwise_count(prints[row] ^ VANTAGE_POINTS[level]).astype(np.int64)
            near, far = _split(distance, self.medians[level][node], self.radius)
            row, node = np.concatenate([row[near], row[far]]), np.concatenate([2 * node[near], 2 * node[far] + 1])
        return row, node


def _grow_groups(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect close fingerprints, for a crowd that no vantage point divides.

    Each fingerprint is compared only with those not yet reached, so a dense
    crowd is used up after a few comparisons.
    """
    left, right, rest = [], [], np.arange(len(prints))
    while rest.size:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and rest.size:
            item = frontier.pop()
            close = np.bitwise_count(prints[rest] ^ prints[item]) <= radius
            if close.any():
                found, rest = rest[close], rest[~close]
                left.append(np.full(found.size, item))
                right.append(found)
                frontier.extend(found)
    if not left:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(left), np.concatenate(right)


def close_pairs(prints: np.ndarray, radius: int, level: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of distinct fingerprints that connect everything within ``radius`` bits."""
    if len(prints) <= LEAF_SIZE:
        left, right = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius)
        return left[left < right], right[left < right]
    for level in range(level, len(VANTAGE_POINTS)):
        distance = np.bitwise_count(prints ^ VANTAGE_POINTS[level]).astype(np.int64)
        near, far = _split(distance, int(np.median(distance)), radius)
        if max(near.sum(), far.sum()) <= 0.9 * len(prints):
            parts = []
            for side in (np.flatnonzero(near), np.flatnonzero(far)):
                left, right = close_pairs(prints[side], radius, level + 1)
                parts.append((side[left], side[right]))
            return tuple(np.concatenate(ends) for ends in zip(*parts))
    return _grow_groups(prints, radius)


def group_fingerprints(prints: DataFrame, radius: int, work: Workspace) -> DataFrame:
    """``(fingerprint, component)`` for the distinct fingerprints of ``prints`` that have a neighbour within ``radius`` bits."""
    count = prints.count()
    depth = max(0, math.ceil(math.log(max(count, 1) / SHARD_SIZE) / -math.log(SHRINK)))
    sample = [r[0] for r in prints.orderBy(F.xxhash64("fingerprint")).limit(SHAPE_SAMPLE).collect()]
    top = TreeTop(np.array(sample, dtype=np.int64).view(np.uint64), depth, radius)

    def deal(batches):
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            row, shard = top.shards(values.view(np.uint64))
            yield pd.DataFrame({"shard": shard, "fingerprint": values[row]})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(shard["fingerprint"].to_numpy())
        left, right = close_pairs(values.view(np.uint64), radius, depth)
        root = local_roots(len(values), left, right)
        linked = np.unique(np.concatenate([left, right]))
        return pd.DataFrame({"node": values[linked], "root": values[root[linked]]})

    stars = (prints.select("fingerprint").mapInPandas(deal, "shard long, fingerprint long")
             .groupBy("shard").applyInPandas(search, "node long, root long"))
    return components_of_stars(stars, work).withColumnRenamed("node", "fingerprint")


def group_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3, doc_id: str = "doc_id",
                          text: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``fingerprint`` (long), ``component_id`` and ``kept`` (one row of each group).

    ``component_id`` is the smallest document id of the group, and ``kept`` marks
    that document's row.  Null and empty texts share fingerprint 0 and link like
    any other.  Null ids come last when a row is chosen to stay; of repeated rows
    exactly one stays.  Columns of ``docs`` with the names of new columns are replaced.
    """
    work = Workspace(docs.sparkSession, "simhash_dedup")
    docs = docs.drop("fingerprint", "component_id", "kept")
    row = free_name(docs, "row")
    marked = with_fingerprint(docs, shingle_words, text).withColumn(row, F.monotonically_increasing_id())
    marked = work.save(marked if keep_text else marked.drop(text), "documents")
    first = F.min(F.struct(F.col(doc_id).isNull().alias("n"), F.col(doc_id).alias("id"), F.col(row).alias("row")))
    prints = work.save(marked.groupBy("fingerprint").agg(first.alias("first")), "fingerprints")
    groups = group_fingerprints(prints, radius, work)
    labelled = prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    labelled = work.save(labelled, "labelled")
    firsts = work.save(labelled.groupBy("component").agg(F.min("first").alias("lead")), "firsts")
    labels = work.save(labelled.join(firsts, "component").select("fingerprint", "lead"), "labels")
    return marked.join(labels, "fingerprint", "left").select(
        *docs.columns if keep_text else [c for c in docs.columns if c != text], "fingerprint",
        F.col("lead.id").alias("component_id"), (F.col("lead.row") == F.col(row)).alias("kept"))
