"""Synthetic order events made on the executors, as a table or a stream.

Each row is derived from its sequence number and a seed by hashing, so the
same seed gives the same orders however the work is partitioned, and the
table can be as large as a test or a load run needs.  Shape of an order:
``o-`` plus 8 hex digits, a customer, product and region picked uniformly from
short lists, an amount uniform in 5.00-250.00 in cents, and event times one
``step`` apart from ``start``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.schema import AMOUNT_TYPE, ORDER_COLUMNS

# Value lists of the shop's order producer.
CUSTOMERS = ("c-001", "c-002", "c-003", "c-004", "c-005")
PRODUCTS = ("p-100", "p-200", "p-300", "p-400")
REGIONS = ("london", "manchester", "birmingham", "bristol")
# Amounts are drawn uniformly, in cents, between these bounds (inclusive).
MIN_AMOUNT_CENTS = 500
MAX_AMOUNT_CENTS = 25000


def _draw(seed: int, field: str, n: int, seq: Column) -> Column:
    """A uniform integer in [0, n) for row ``seq`` and ``field``."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), seq), F.lit(n))


def _pick(values: tuple[str, ...], seed: int, field: str, seq: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_draw(seed, field, len(values), seq) + 1).cast("int"))


def order_columns(seq: Column, seed: int, start: dt.datetime, step_ms: int) -> list[Column]:
    """The six order columns for sequence number ``seq``."""
    hex_id = F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("order"), seq.cast("string"))), 1, 8)
    cents = _draw(seed, "amount", MAX_AMOUNT_CENTS - MIN_AMOUNT_CENTS + 1, seq) + MIN_AMOUNT_CENTS
    start_ms = int(start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return [
        F.concat(F.lit("o-"), hex_id).alias("order_id"),
        _pick(CUSTOMERS, seed, "customer", seq).alias("customer_id"),
        _pick(PRODUCTS, seed, "product", seq).alias("product_id"),
        (cents.cast("decimal(12,0)") / 100).cast(AMOUNT_TYPE).alias("amount"),
        _pick(REGIONS, seed, "region", seq).alias("region"),
        F.timestamp_millis(F.lit(start_ms) + seq * F.lit(step_ms)).alias("event_time"),
    ]


def generate_orders(spark: SparkSession, rows: int, seed: int = 7,
                    start: dt.datetime = dt.datetime(2026, 3, 2), step_ms: int = 1000,
                    partitions: int | None = None) -> DataFrame:
    """A table of ``rows`` synthetic orders, computed in parallel on the executors."""
    seq = spark.range(0, rows, numPartitions=partitions).select(F.col("id").alias("seq"))
    return seq.select(*order_columns(F.col("seq"), seed, start, step_ms)).select(*ORDER_COLUMNS)


def generate_order_stream(spark: SparkSession, rows_per_batch: int, seed: int = 7,
                          start: dt.datetime = dt.datetime(2026, 3, 2), step_ms: int = 1000) -> DataFrame:
    """A stream of synthetic orders, ``rows_per_batch`` per micro-batch, numbered across batches."""
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch).load()
    return ticks.select(*order_columns(F.col("value"), seed, start, step_ms)).select(*ORDER_COLUMNS)
