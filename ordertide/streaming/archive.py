"""An archive that keeps every order once, however often its message was sent.

Deliveries of one order can lie any distance apart, so no window or watermark finds
them all, and a state of all orders ever seen would grow without end.  Instead each
micro-batch is reduced to its distinct orders and kept in its own folder, split by order
date; readers and compaction merge what several batches hold of one order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ordertide.schema import ORDER_COLUMNS, ORDER_SCHEMA
from ordertide.streaming.batches import BatchFolders

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()), *ORDER_SCHEMA.fields,
    T.StructField("deliveries", T.LongType()), T.StructField("first_log_time", T.TimestampType()),
])


def merge_deliveries(archived: DataFrame) -> DataFrame:
    """One row per distinct order: deliveries added up, the earliest log time kept."""
    return archived.groupBy("order_date", *ORDER_COLUMNS).agg(
        F.sum("deliveries").alias("deliveries"), F.min("first_log_time").alias("first_log_time"))


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Archive rows of decoded orders with their ``log_time``; equal in all six columns is one order."""
    return merge_deliveries(orders.select(
        F.to_date("event_time").alias("order_date"), *ORDER_COLUMNS, F.lit(1).alias("deliveries"), F.col("log_time").alias("first_log_time")))


@dataclass(frozen=True)
class OrderArchive:
    """A table of distinct orders under ``folder``, partitioned by order date."""

    folder: str

    @property
    def batches(self) -> BatchFolders:
        return BatchFolders(self.folder, ARCHIVE_SCHEMA, ("order_date",))

    def write_batch(self, orders: DataFrame, batch_id: int) -> None:
        self.batches.write(distinct_orders(orders), batch_id)

    def writer(self, orders: DataFrame) -> DataStreamWriter:
        return orders.writeStream.outputMode("append").foreachBatch(self.write_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Every archived order once."""
        return merge_deliveries(self.batches.read(spark))

    def compact(self, spark: SparkSession) -> bool:
        """Merge all batches but the latest into one; readers see the same orders before and after."""
        return self.batches.compact(spark, merge_deliveries)
