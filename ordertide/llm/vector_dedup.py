"""Near-duplicate embeddings by sorted projection passes.

Each pass gives every vector a key of concatenated hashes: on which side of a few
random hyperplanes it lies, then its place along one more random direction.  The
vectors are sorted by that key, and each is compared with its next neighbours in
the order.  Hyperplanes go through the middle of what they divide, so keys differ
in crowded regions as they do in sparse ones.  A vector's distance from each plane
tells the chance that a partner at the threshold shares its key; passes are added
until few partners would be missed, as measured on a sample.  Verified pairs of all
passes are joined into groups.

Partners in a large group need not be neighbours in any pass, so links are counted
afterwards, exactly, among the members of each group.  Large groups are cut into
blocks and compared block by block in separate tasks.  Equal vectors count as
one with a weight throughout.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.components import components_of_stars, local_roots
from ordertide.llm.storage import Workspace, free_name
from ordertide.llm.vectors import matrix, unit_rows, usable

# Neighbours in sorted order that each vector is compared with, and vectors that one task compares with theirs.
WINDOW = 1024
SEGMENT = 4096
TILE = 512
# The planes of deeper levels are placed per cell of this many levels, on a sample of at most so many vectors and numbers.
CELL_LEVELS = 8
SAMPLE = 16_384
SAMPLE_NUMBERS = 1 << 24
# Passes at most, and those whose vectors are shuffled at the same time.
MOST_PASSES = 48
PASSES_TOGETHER = 4
PLACE_BITS = 20
BLOCK = 2048
# Small groups compared together in one call.
GROUPS_PER_TASK = 500

_GRID = np.linspace(-8, 8, 4001)
_NORMAL = np.array([math.erfc(-x / math.sqrt(2)) / 2 for x in _GRID])


def _middles(run: np.ndarray, at: np.ndarray, runs: int) -> np.ndarray:
    """The median of ``at`` in each run."""
    counts = np.bincount(run, minlength=runs)
    middle = np.cumsum(counts) - counts + np.maximum(counts - 1, 0) // 2
    return at[np.lexsort((at, run))[np.minimum(middle, len(at) - 1)]]


def _divide(units: np.ndarray, number: int, levels: int, threshold: float, seed: int,
            cuts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's run in pass ``number``, and the least chance that a partner at ``threshold`` or nearer is in it too.

    A run is the sides of all planes, read as one binary number.  Missing ``cuts`` are placed in the middle of the given vectors and appended.  For a
    Gaussian direction g and unit vectors x and y of cosine c, g.y is normal with mean
    c * g.x and variance 1 - c * c once g.x is known.
    """
    run, chance = np.zeros(len(units), dtype=np.int64), np.ones(len(units))
    planes = np.random.default_rng([seed, units.shape[1], number]).standard_normal((units.shape[1], levels))
    spread = math.sqrt(max(1 - threshold * threshold, 1e-18))
    for level, at in enumerate((units @ planes).T):
        if level <= CELL_LEVELS:
            cell = run
        if level == len(cuts):
            cuts.append(_middles(cell, at, 1 << min(level, CELL_LEVELS)))
        cut = cuts[level][cell]
        above = at > cut
        margin = np.where(above, threshold * at - cut, cut - threshold * at) / spread
        # Here a partner nearer than the threshold is the likeliest to be cut off.
        nearer = (at * cut > threshold * cut * cut) & (at * cut < cut * cut)
        margin = np.where(nearer, np.sqrt(np.maximum(cut * cut - at * at, 0)), margin)
        chance *= np.interp(margin, _GRID, _NORMAL)
        run = 2 * run + above
    return run, chance


def _plan(sample: np.ndarray, count: int, threshold: float, missed: float, seed: int) -> list[list[np.ndarray]]:
    """The planes' places in each pass over ``count`` vectors, with as many passes as the sample calls for."""
    levels = max(0, math.ceil(math.log2(count / WINDOW)))
    passes, left = [], np.ones(len(sample))
    while not passes or (left.mean() > missed and len(passes) < MOST_PASSES):
        cuts: list[np.ndarray] = []
        run, chance = _divide(sample, len(passes), levels, threshold, seed, cuts)
        _, at, members = np.unique(run, return_inverse=True, return_counts=True)
        # In a run longer than the window only some partners are neighbours.
        others = (members[at] - 1) * (count / len(sample))
        left *= 1 - chance * np.minimum(1, WINDOW / np.maximum(others, 1))
        passes.append(cuts)
    return passes


def _keys(units: np.ndarray, passes: list[list[np.ndarray]], threshold: float, seed: int) -> np.ndarray:
    """The sort key of each vector in each pass: its run, then its place along another direction."""
    keys = np.empty((len(units), len(passes)), dtype=np.int64)
    for number, cuts in enumerate(passes):
        run, _ = _divide(units, number, len(cuts), threshold, seed, cuts)
        along = units @ np.random.default_rng([seed, units.shape[1], number, 1]).standard_normal(units.shape[1])
        place = (1 - np.interp(along, _GRID, _NORMAL)) * ((1 << PLACE_BITS) - 1)
        keys[:, number] = (run << PLACE_BITS) + place.astype(np.int64)
    return keys


def _stars(nodes: np.ndarray, units: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Verified links between neighbours of a sorted segment, as (node, smallest node reached)."""
    left, right = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    for a in range(0, len(units), TILE):
        i, j = np.nonzero(units[a:a + TILE] @ units[a:a + TILE + WINDOW].T >= threshold)
        root = local_roots(min(TILE + WINDOW, len(units) - a), i[i < j], j[i < j])
        linked = np.flatnonzero(root != np.arange(len(root)))
        left.append(a + root[linked])
        right.append(a + linked)
    left, right = np.concatenate(left), np.concatenate(right)
    root = local_roots(len(units), left, right)
    linked = np.unique(np.concatenate([left, right]))
    return nodes[linked], nodes[root[linked]]


def _places(nodes: DataFrame, plans: dict, threshold: float, seed: int, work: Workspace) -> DataFrame:
    """``(node, pass, place)``: where each vector stands when all are sorted by length, pass and key."""
    @F.pandas_udf("array<long>")
    def keys(vectors: pd.Series) -> pd.Series:
        result = [None] * len(vectors)
        lengths = vectors.str.len().to_numpy()
        for dims in np.unique(lengths):
            at = np.flatnonzero(lengths == dims)
            for row, found in zip(at, _keys(unit_rows(matrix(vectors.iloc[at])), plans.get(int(dims), [[]]), threshold, seed)):
                result[row] = found
        return pd.Series(result)

    order = ("dims", "pass", "key", "node")
    keyed = nodes.select("dims", "node", F.posexplode(keys("embedding")).alias("pass", "key"))
    # The numbers hold the partition in their upper bits and the row's place within it in the lower 33.
    ordered = work.save(keyed.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "node", "pass", F.monotonically_increasing_id().alias("number")), "ordered")
    part = F.shiftright("number", 33).alias("part")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    before = ordered.groupBy(part).count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return ordered.withColumn("part", part).join(F.broadcast(before), "part").select(
        "node", "pass", (F.col("before") + F.col("number") % (1 << 33)).alias("place"))


def _groups(nodes: DataFrame, threshold: float, missed: float, seed: int, work: Workspace) -> DataFrame:
    """``(node, component)`` for nodes that some pass linked."""
    nodes = nodes.select("node", "embedding", F.size("embedding").alias("dims"))
    plans = {}
    for dims, count in nodes.groupBy("dims").count().where(F.col("count") > WINDOW).collect():
        wanted = min(SAMPLE, SAMPLE_NUMBERS / dims)
        sample = nodes.where(F.col("dims") == dims).sample(min(1.0, wanted / count), seed).select("embedding").toPandas()
        plans[dims] = _plan(unit_rows(matrix(sample["embedding"])), count, threshold, missed, seed)
    places = work.save(_places(nodes, plans, threshold, seed, work), "places")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        node, root = _stars(rows["node"].to_numpy(), unit_rows(matrix(rows["embedding"])), threshold)
        return pd.DataFrame({"node": node, "root": root})

    # The first vectors of a segment are also the last neighbours of the segment before.
    own = F.floor(F.col("place") / SEGMENT)
    segments = F.when(F.col("place") % SEGMENT < WINDOW, F.array(own, own - 1)).otherwise(F.array(own))
    stars = None
    for first in range(0, max(map(len, plans.values()), default=1), PASSES_TOGETHER):
        dealt = places.where(F.col("pass").between(first, first + PASSES_TOGETHER - 1)).join(nodes, "node").withColumn(
            "segment", F.explode(segments))
        found = work.save(dealt.groupBy("dims", "pass", "segment").applyInPandas(compare, "node long, root long"), "found")
        stars = found if stars is None else stars.union(found)
    return components_of_stars(stars, work)


def _count_links(members: DataFrame, threshold: float, work: Workspace) -> DataFrame:
    """``(node, links)``: the vectors at ``threshold`` or nearer in the node's group, equal vectors counted one by one."""
    large = work.save(members.groupBy("component").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > BLOCK), "large")
    few = max(1, math.ceil(members.count() / GROUPS_PER_TASK))
    blocks = F.ceil(F.col("members") / BLOCK)
    sized = members.join(large, "component", "left").withColumn("blocks", F.coalesce(blocks, F.lit(1))).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    tiles = sized.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "node", "embedding", "weight", "component", "block",
        F.when(F.col("members").isNull(), F.pmod(F.xxhash64("component"), F.lit(few))).otherwise(-1 - F.col("component")).alias("task"),
        F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.groupby("component"):
            units, weight, node = unit_rows(matrix(group["embedding"])), group["weight"].to_numpy(), group["node"].to_numpy()
            own = (group["block"] == key[1]).to_numpy()
            near = units[own] @ units[own if key[1] == key[2] else ~own].T >= threshold
            if key[1] == key[2]:
                np.fill_diagonal(near, False)
                found.append(pd.DataFrame({"node": node, "links": near @ weight + weight - 1}))
            else:
                found.append(pd.DataFrame({"node": node[own], "links": near @ weight[~own]}))
                found.append(pd.DataFrame({"node": node[~own], "links": near.T @ weight[own]}))
        return pd.concat(found)

    counted = tiles.groupBy("task", "first", "second").applyInPandas(compare, "node long, links long")
    return counted.groupBy("node").agg(F.sum("links").alias("links"))


def group_near_vectors(vectors: DataFrame, threshold: float = 0.95, missed: float = 0.001, seed: int = 0,
                       vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vectors`` with ``n_links``, ``component_id`` (smallest id of the group) and ``kept``.

    Vectors link at a cosine of ``threshold`` or more, in double precision, whatever
    their other columns say.  Null vectors, zero vectors and those with null or
    non-finite components link with nothing, and neither do vectors of different
    lengths.  A row that links with nothing is its own group.  Rows
    that share an id count as separate vectors.  Columns of
    ``vectors`` with the names of new columns are replaced.
    """
    work = Workspace(vectors.sparkSession, "vector_dedup")
    vectors = vectors.drop("n_links", "component_id", "kept")
    distinct = vectors.where(usable(F.col(embedding))).groupBy(F.col(embedding).alias("embedding")).agg(
        F.min(vec_id).alias("first_id"), F.count(F.lit(1)).alias("weight"))
    nodes = work.save(distinct.withColumn("node", F.monotonically_increasing_id()), "nodes")
    groups = _groups(nodes, threshold, missed, seed, work)
    members = work.save(nodes.join(groups, "node"), "members")
    links = _count_links(members, threshold, work)
    firsts = work.save(members.groupBy("component").agg(F.min("first_id").alias("least_id")), "firsts")
    linked = members.select("node", "component").join(firsts, "component").join(links, "node").select("node", "least_id", "links")
    key, links_, least = (free_name(vectors, n) for n in ("key", "links", "least_id"))
    found = work.save(nodes.join(linked, "node", "left").where("least_id IS NOT NULL OR weight > 1").select(
        F.col("embedding").alias(key), F.coalesce("links", F.col("weight") - 1).alias(links_),
        F.coalesce("least_id", "first_id").alias(least)), "found")
    component = F.coalesce(least, vec_id)
    return vectors.join(found, F.col(embedding) == F.col(key), "left").select(
        *vectors.columns, F.coalesce(links_, F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col(vec_id) == component, F.lit(True)).alias("kept"))
