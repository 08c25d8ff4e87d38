"""Batch ingest jobs over a landed order topic: typed table, quarantine, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.config import new_run_dir, prepare_session
from ordertide.functions.decode import ingest_orders, rejected_records
from ordertide.operators.quality import ingest_quality
from ordertide.sources.tables import topic_records

ORDER_TOPIC = "order_messages"
RECORD_ID = ("log_partition", "log_offset")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return the table as read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_orders_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode every order-topic message into the six typed columns and write them to a table.

    Bad records are skipped, never fatal; each kept row carries its topic
    partition and offset, which identify it.
    """
    prepare_session(spark)
    orders = ingest_orders(topic_records(spark, base_dir, ORDER_TOPIC), keep=RECORD_ID)
    return write_table(orders, f"{new_run_dir(spark, 'ingest_orders')}/orders")


def quarantine_malformed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every record typed ingest drops to a quarantine table, with the reason."""
    prepare_session(spark)
    rejected = rejected_records(
        topic_records(spark, base_dir, ORDER_TOPIC),
        keep=(*RECORD_ID, "log_time", "msg_value"),
    )
    return write_table(rejected, f"{new_run_dir(spark, 'quarantine')}/rejected")


def ingest_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly counts of order-topic records received, kept and dropped by typed ingest."""
    prepare_session(spark)
    return ingest_quality(topic_records(spark, base_dir, ORDER_TOPIC))
