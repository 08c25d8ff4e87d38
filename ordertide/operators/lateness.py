"""Event-time lateness over recorded arrivals, computed in batch.

A streaming job sees its input in arrival batches.  Before batch ``b`` its
watermark is the greatest event time of all earlier batches minus the allowed
delay, and a windowed job drops a row whose window has already ended at that
watermark.  Given the arrival time of every row, this module reproduces that
decision exactly for a whole history at once: one small aggregate per arrival
batch, a running maximum over those few rows, and a join back to the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.schema import ARRIVAL_BATCH, REVENUE_WINDOW, WATERMARK_DELAY

# Check SQL (DuckDB): orders a one-minute windowed job with a 5-second
# watermark drops when the landed table arrives in hourly batches.
LATE_ORDERS_SQL = """
WITH b AS (
  SELECT *, epoch_ms(ingest_time) // 3600000 AS batch FROM order_events
), m AS (
  SELECT batch, MAX(event_time) AS max_event FROM b WHERE event_time IS NOT NULL GROUP BY batch
), w AS (
  SELECT batch, MAX(max_event) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL 5 SECOND AS watermark
  FROM m
)
SELECT order_id, customer_id, amount, region, timezone('UTC', event_time) AS event_time,
       timezone('UTC', ingest_time) AS ingest_time, timezone('UTC', watermark) AS watermark
FROM b JOIN w USING (batch)
WHERE event_time IS NOT NULL
  AND make_timestamp((epoch_ms(event_time) // 60000 + 1) * 60000 * 1000) <= timezone('UTC', watermark)
"""


def arrival_batch(arrival_col: str, size: str = ARRIVAL_BATCH):
    """The arrival batch of a row: the start of the ``size`` slot of its arrival time."""
    return F.window(arrival_col, size).start


def arrival_watermarks(orders: DataFrame, arrival_col: str = "ingest_time", size: str = ARRIVAL_BATCH,
                       delay: str = WATERMARK_DELAY) -> DataFrame:
    """Watermark in force at each arrival batch: latest event time of earlier batches minus ``delay``.

    One row per arrival batch holding an event time; the first has a NULL watermark.
    """
    per_batch = (
        orders.where(F.col("event_time").isNotNull())
        .groupBy(arrival_batch(arrival_col, size).alias("arrival_batch"))
        .agg(F.max("event_time").alias("max_event_time"))
    )
    # One row per arrival batch: a global ordering over these few rows is cheap.
    earlier = Window.orderBy("arrival_batch").rowsBetween(Window.unboundedPreceding, -1)
    return per_batch.select(
        "arrival_batch",
        (F.max("max_event_time").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("watermark"),
    )


# Arrival batches whose watermarks are sent to every task: over a century of hours.
BROADCAST_BATCHES = 1_000_000


def with_watermark(rows: DataFrame, arrival_col: str = "ingest_time", size: str = ARRIVAL_BATCH,
                   delay: str = WATERMARK_DELAY) -> DataFrame:
    """Rows with an event time, with their ``arrival_batch`` and the ``watermark`` in force there.

    The watermarks, one row per arrival batch, are counted first and then sent to
    every task, so the rows themselves are not shuffled.
    """
    marks = arrival_watermarks(rows, arrival_col, size, delay)
    known = marks.select(F.unix_micros("arrival_batch"), F.unix_micros("watermark")).limit(BROADCAST_BATCHES + 1).collect()
    if len(known) <= BROADCAST_BATCHES:
        local = rows.sparkSession.createDataFrame([tuple(r) for r in known], "b long, w long")
        marks = F.broadcast(local.select(F.timestamp_micros("b").alias("arrival_batch"), F.timestamp_micros("w").alias("watermark")))
    timed = rows.where(F.col("event_time").isNotNull()).withColumn("arrival_batch", arrival_batch(arrival_col, size))
    return timed.join(marks, "arrival_batch")


def late_rows(orders: DataFrame, arrival_col: str = "ingest_time", size: str = ARRIVAL_BATCH,
              window: str = REVENUE_WINDOW, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Rows a windowed job drops as late: their window ended at or before their batch's watermark.

    Adds ``watermark``.  Rows behind the watermark whose window is still open are kept.
    """
    joined = with_watermark(orders, arrival_col, size, delay)
    return joined.where(F.window("event_time", window).end <= F.col("watermark")).drop("arrival_batch")


def late_orders_report(orders: DataFrame) -> DataFrame:
    """Orders the one-minute regional revenue job drops for arriving after their window closed."""
    return late_rows(orders).select(
        "order_id", "customer_id", "amount", "region", "event_time", "ingest_time", "watermark"
    )


# Check SQL (DuckDB): per window and region, the orders and revenue the windowed job drops as late.
LATE_ORDERS_BY_WINDOW_SQL = """
WITH late AS (""" + LATE_ORDERS_SQL + """)
SELECT make_timestamp((epoch_ms(event_time) // 60000) * 60000 * 1000) AS window_start,
       make_timestamp((epoch_ms(event_time) // 60000 + 1) * 60000 * 1000) AS window_end,
       region, COUNT(*) AS late_orders, CAST(SUM(amount) AS DECIMAL(18,2)) AS late_amount
FROM late GROUP BY ALL
"""


def late_orders_by_window(orders: DataFrame, window: str = REVENUE_WINDOW) -> DataFrame:
    """Per window and region, how many orders and how much revenue the windowed job drops as late."""
    late = late_rows(orders, window=window)
    grouped = late.groupBy(F.window("event_time", window).alias("window"), "region").agg(
        F.count(F.lit(1)).alias("late_orders"), F.sum("amount").cast("decimal(18,2)").alias("late_amount")
    )
    return grouped.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "region", "late_orders", "late_amount",
    )
