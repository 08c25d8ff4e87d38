"""Contiguous shards of near-equal bytes, cut from a global prefix sum.

Rows are put into one global order and written once, each task noting how many
rows and bytes lie before a row within its partition.  The partitions' totals,
one row each, give every partition's place in the whole; a row's shard follows
from the bytes before it, and its slot from the rows before it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ordertide.llm.storage import Workspace, free_name

PARTITION_BYTES = 32 << 20


def shard_by_bytes(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text", overhead: int = 8) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (0 to ``shards - 1``) and ``slot`` (place in the shard, from 0).

    A row's size is its text's UTF-8 bytes (null: none) plus ``overhead``.  Rows
    follow each other by document id, null ids first; equal rows in any order.  A
    row belongs to the shard in which its middle byte falls, so a shard is off its
    target by at most half a document at either end.  With fewer rows than shards,
    or rows above the target, some shards stay empty.  Columns of ``docs`` with the
    names of new columns are replaced.
    """
    docs = docs.drop("size", "shard", "slot")
    work = Workspace(docs.sparkSession, "sharding")
    part, rows_before, bytes_before, tie, rows_at, bytes_at, first_at = (free_name(docs, n) for n in (
        "part", "rows_before", "bytes_before", "tie", "rows_at", "bytes_at", "first_at"))
    sized = docs.withColumn("size", F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + F.lit(overhead))
    total = sized.agg(F.sum("size")).first()[0] or 0
    ordered = (sized.withColumn(tie, F.monotonically_increasing_id())
               .repartitionByRange(max(1, math.ceil(total / PARTITION_BYTES)), doc_id, tie)
               .sortWithinPartitions(doc_id, tie).drop(tie))

    def number(batches):
        part_number, rows, size = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            before = np.cumsum(sizes) - sizes + size
            places = np.arange(rows, rows + len(sizes))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(sizes), part_number)), pa.array(places), pa.array(before)],
                names=[*batch.schema.names, part, rows_before, bytes_before])
            rows, size = rows + len(sizes), size + int(sizes.sum())

    schema = StructType([*ordered.schema.fields, *(StructField(n, LongType()) for n in (part, rows_before, bytes_before))])
    numbered = work.save(ordered.mapInArrow(number, schema), "ordered")
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    totals = numbered.groupBy(part).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("b")).select(
        part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(rows_at),
        F.coalesce(F.sum("b").over(earlier), F.lit(0)).alias(bytes_at))
    middle = F.col(bytes_at) + F.col(bytes_before) + F.floor(F.col("size") / 2)
    placed = (numbered.join(F.broadcast(totals), part)
              .withColumn("shard", F.least(F.floor(middle / max(total, 1) * shards), F.lit(shards - 1)).cast("int"))
              .withColumn(rows_at, F.col(rows_at) + F.col(rows_before)))
    firsts = placed.groupBy("shard").agg(F.min(rows_at).alias(first_at))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard").select(
        *docs.columns, "size", "shard", (F.col(rows_at) - F.col(first_at)).alias("slot"))
