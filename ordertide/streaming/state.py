"""Read the saved state of a stopped streaming job from its checkpoint.

A checkpoint holds the job's read position and its keyed state as of each
committed batch; Spark's ``statestore`` reader exposes that state as a table,
so saved totals can be inspected before the job resumes from the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.schema import TOTAL_TYPE


def saved_state(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """The keyed state (``key``, ``value`` structs) saved at ``batch_id`` (the last committed by default)."""
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    return reader.load(checkpoint)


def saved_customer_totals(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """Per-customer totals held in the state of the per-customer job.

    The aggregate keeps a row count, a decimal sum with an "all inputs NULL"
    flag, and a maximum event time per customer.
    """
    state = saved_state(spark, checkpoint, batch_id)
    return state.select(
        F.col("key.customer_id").alias("customer_id"),
        F.col("value.count").alias("order_count"),
        F.when(F.col("value.isEmpty"), F.lit(None)).otherwise(F.col("value.sum")).cast(TOTAL_TYPE)
        .alias("total_amount"),
        F.col("value.max").alias("last_event_time"),
    )
