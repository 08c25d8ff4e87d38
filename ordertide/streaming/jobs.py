"""The streaming order jobs, independent of transport.

Each ``*_stream`` function maps a stream of topic records (or typed orders)
to the stream a sink consumes; ``start`` attaches a checkpoint and trigger.
The same relational operators serve batch and stream.

* Keyed running totals (per customer, per region) run in update mode: a key's
  row is re-emitted whenever its orders change it.  No watermark applies, so
  late orders always count and the final table equals the batch totals.
* Windowed revenue runs in append mode behind a watermark: a window is
  emitted once, when the watermark passes its end, and later orders for it
  are dropped.

Keep ``spark.sql.shuffle.partitions`` fixed before a job's first start: it is
recorded in the checkpoint and sets the number of state partitions for life.
For large key sets use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordertide.functions.decode import ingest_orders
from ordertide.operators.aggregates import customer_totals, region_totals, window_order_counts, window_revenue_by_region
from ordertide.operators.filters import high_value_orders, project_orders
from ordertide.schema import HIGH_VALUE_THRESHOLD, REVENUE_WINDOW, WATERMARK_DELAY


def topic_orders(records: DataFrame) -> DataFrame:
    """Typed orders of a stream of order-topic records; bad records are skipped."""
    return ingest_orders(records)


def with_event_time_watermark(orders: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Orders with an event time, behind a watermark ``delay`` under the greatest event time seen."""
    return orders.where(F.col("event_time").isNotNull()).withWatermark("event_time", delay)


def customer_totals_stream(records: DataFrame) -> DataFrame:
    """Running order count, spend and latest event time per customer (update mode)."""
    return customer_totals(topic_orders(records))


def region_totals_stream(records: DataFrame) -> DataFrame:
    """Running order count and revenue per region (update mode)."""
    return region_totals(topic_orders(records))


def high_value_stream(records: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Orders of at least ``threshold``, four columns; stateless (append mode)."""
    return high_value_orders(topic_orders(records), threshold)


def orders_stream(records: DataFrame) -> DataFrame:
    """Every decoded order, all six columns (append mode)."""
    return project_orders(topic_orders(records))


def windowed_revenue_stream(orders: DataFrame, size: str = REVENUE_WINDOW,
                            delay: str = WATERMARK_DELAY) -> DataFrame:
    """Order count and revenue per region per closed tumbling window (append mode)."""
    return window_revenue_by_region(with_event_time_watermark(orders, delay), size)


def windowed_counts_stream(orders: DataFrame, size: str = REVENUE_WINDOW,
                           delay: str = WATERMARK_DELAY) -> DataFrame:
    """Orders per closed tumbling window (append mode)."""
    return window_order_counts(with_event_time_watermark(orders, delay), size)


def start(writer: DataStreamWriter, checkpoint: str, available_now: bool = True,
          processing_time: str | None = None, name: str | None = None,
          state_partitions: int | None = None, settings: dict[str, str] | None = None) -> StreamingQuery:
    """Start ``writer`` with its checkpoint.

    ``available_now`` processes everything available at start, then stops;
    otherwise the query runs continuously, every ``processing_time``.
    ``state_partitions`` sets the number of shuffle/state partitions of a new
    checkpoint (a restarted query keeps the number its checkpoint recorded):
    size it by the state a job keeps, not by its input, since aggregates
    combine rows before the shuffle.  ``settings`` are session settings for this query alone.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    own = dict(settings or {})
    if state_partitions is not None:
        own["spark.sql.shuffle.partitions"] = str(state_partitions)
    conf = SparkSession.active().conf
    previous = {name: conf.get(name) for name in own}
    for name, value in own.items():
        conf.set(name, value)
    try:
        return writer.start()  # the query takes its own copy of the session settings here
    finally:
        for name, value in previous.items():
            conf.set(name, value)


def run_to_end(writer: DataStreamWriter, checkpoint: str, state_partitions: int | None = None) -> None:
    """Process all available input from the checkpoint's position, then stop."""
    start(writer, checkpoint, available_now=True, state_partitions=state_partitions).awaitTermination()
