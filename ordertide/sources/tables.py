"""Batch readers of landed tables.

Tables are Parquet folders or files named ``<base>/<name>.parquet``.  Reads are
plain ``spark.read.parquet`` so later ``select``/``where`` calls reach the scan
(column pruning and pushed filters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.schema import TOPIC_COLUMNS

ORDER_EVENT_COLUMNS = (
    "order_id", "customer_id", "product_id", "amount", "region", "event_time", "ingest_time",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """``table_path`` as a pattern: a file stream takes a single file only from a pattern, and a folder from either."""
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed orders as landed: the six order columns plus ``ingest_time``."""
    return read_table(spark, base_dir, "order_events").select(*ORDER_EVENT_COLUMNS)


def topic_records(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """A landed topic: one row per record (partition, offset, broker time, key, value)."""
    return read_table(spark, base_dir, topic).select(*TOPIC_COLUMNS)
