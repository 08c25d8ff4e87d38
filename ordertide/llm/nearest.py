"""Exact nearest neighbours by inner product, as a block matrix join in 8-bit integers.

Queries and candidates are cut into blocks, and each pair of blocks is one tile.
Within a tile, vectors rounded to 8-bit integers give approximate products
together with a bound on their rounding error.  Only candidates whose upper
bound reaches a query's current k-th best score are computed in double
precision, and a heap per query keeps the best.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.llm.vectors import matrix, usable

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 32_768
# Queries and candidates whose products are held at the same time.
QUERY_STEP = 1024
STEP = 2048
# Exact products computed in one call.
PAIRS = 1 << 17


def _rounded(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, their scale per row, and the lengths of the rounded rows and of the rounding errors."""
    scale = np.abs(rows).max(axis=1) / 127
    whole = np.rint(rows / scale[:, None]).astype(np.int8)
    back = whole * scale[:, None]
    return whole, scale, np.linalg.norm(back, axis=1), np.linalg.norm(rows - back, axis=1)


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> list[list[tuple]]:
    """For each query its ``k`` best ``(-score, id)`` among ``rows``, best first, without its own id."""
    if len(query_ids) > QUERY_STEP:
        parts = (slice(at, at + QUERY_STEP) for at in range(0, len(query_ids), QUERY_STEP))
        return [best for part in parts for best in nearest_in_block(query_ids[part], queries[part], ids, rows, k)]
    best: list[list[tuple]] = [[] for _ in query_ids]
    floor = np.full(len(query_ids), -np.inf)
    q, q_scale, q_length, q_error = _rounded(queries)
    for at in range(0, len(ids), STEP):
        part, part_ids = rows[at:at + STEP], ids[at:at + STEP]
        c, c_scale, _, c_error = _rounded(part)
        # Products of 8-bit integers are exact in single precision for up to a thousand dimensions.
        exact = np.float32 if rows.shape[1] <= 1000 else np.float64
        near = (q.astype(exact) @ c.astype(exact).T) * q_scale[:, None] * c_scale[None, :]
        slack = q_error[:, None] * np.linalg.norm(part, axis=1)[None, :] + q_length[:, None] * c_error[None, :]
        slack += 1e-6 * (np.abs(near) + slack)
        own = query_ids[:, None] == part_ids[None, :]
        lower = np.where(own, -np.inf, near - slack)
        if len(part_ids) > k:
            floor = np.maximum(floor, np.partition(lower, len(part_ids) - k, axis=1)[:, len(part_ids) - k])
        i, j = np.nonzero((near + slack >= floor[:, None]) & ~own)
        scores = np.empty(len(i))
        for a in range(0, len(i), PAIRS):
            scores[a:a + PAIRS] = np.einsum("ij,ij->i", queries[i[a:a + PAIRS]], part[j[a:a + PAIRS]])
        cuts = np.searchsorted(i, np.arange(len(query_ids) + 1))
        for query, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                score, other = -scores[a:b], part_ids[j[a:b]]
                first = np.lexsort((other, score))[:k]
                best[query] = heapq.nsmallest(k, [*best[query], *zip(score[first].tolist(), other[first].tolist())])
                if len(best[query]) == k:
                    floor[query] = max(floor[query], -best[query][-1][0])
    return best


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 20, vec_id: str = "vec_id",
                    embedding: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` largest inner products, ties to the smaller id.

    A query is not compared with rows of its own id; an id given to several queries
    gets ``k`` ranks over all of them.  Null vectors, zero vectors and
    those with null or non-finite components take no part, nor do candidates of
    another length than the query.  With fewer than ``k`` candidates all are returned.
    """

    def blocks(df: DataFrame, name: str) -> tuple[DataFrame, int]:
        df = df.where(usable(F.col(embedding)) & F.col(vec_id).isNotNull()).select(
            F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("vector"), F.size(embedding).alias("dims"))
        count = max(1, math.ceil(df.count() / (QUERY_BLOCK if name == "q" else CANDIDATE_BLOCK)))
        return df.withColumn(name, F.pmod(F.xxhash64("id", "vector"), F.lit(count))), count

    (asked, query_blocks), (rows, row_blocks) = blocks(queries, "q"), blocks(vectors, "c")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked, rows = asked.withColumn("c", every(row_blocks)), rows.withColumn("q", every(query_blocks))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = left["id"].to_numpy()
        best = nearest_in_block(ids, matrix(left["vector"]), right["id"].to_numpy(), matrix(right["vector"]), k)
        return pd.DataFrame([(query, other, -score) for query, found in zip(ids, best) for score, other in found],
                            columns=["query_id", "vec_id", "score"])

    tile = ("q", "c", "dims")
    found = asked.groupBy(*tile).cogroup(rows.groupBy(*tile)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
