"""Single steps of the order jobs, each runnable on its own over the landed tables.

These isolate one operator (a projection, one aggregate, window assignment,
the watermark, a table operation, a restart) so it can be checked and timed
apart from the jobs that combine them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.config import new_run_dir, prepare_session
from ordertide.operators.aggregates import (
    last_event_time,
    order_count,
    total_amount,
    tumbling_window,
)
from ordertide.operators.changelog import customer_changelog_latest, window_changelog_latest
from ordertide.operators.filters import project_order_summary as summary_columns
from ordertide.operators.filters import project_orders as order_columns
from ordertide.operators.lateness import with_watermark
from ordertide.operators.quality import INGESTED_ORDERS_SQL
from ordertide.plans.tables import create_table_if_not_exists, drop_table_if_exists, insert_stream
from ordertide.schema import ORDER_COLUMNS, ORDER_SCHEMA, REVENUE_WINDOW, TOPIC_RECORD_SCHEMA, WATERMARK_DELAY
from ordertide.sources.tables import order_events, table_path, topic_records
from ordertide.sources.topic import landed_topic
from ordertide.streaming.jobs import (
    customer_totals_stream,
    orders_stream,
    run_to_end,
    topic_orders,
    windowed_revenue_stream,
)
from ordertide.streaming.replay import ArrivalReplay
from ordertide.streaming.sinks import ChangelogFolderSink

ORDER_TOPIC = "order_messages"

# Check SQL (DuckDB) for the single steps.
PROJECT_ORDERS_SQL = """
SELECT order_id, customer_id, product_id, amount, region, timezone('UTC', event_time) AS event_time
FROM order_events
"""

PROJECT_ORDER_SUMMARY_SQL = """
SELECT order_id, customer_id, amount, timezone('UTC', event_time) AS event_time FROM order_events
"""

ORDER_COUNT_BY_CUSTOMER_SQL = "SELECT customer_id, COUNT(*) AS order_count FROM order_events GROUP BY customer_id"

SPEND_BY_CUSTOMER_SQL = """
SELECT customer_id, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount FROM order_events GROUP BY customer_id
"""

LAST_EVENT_BY_CUSTOMER_SQL = """
SELECT customer_id, timezone('UTC', MAX(event_time)) AS last_event_time FROM order_events GROUP BY customer_id
"""

EVENT_TIME_MINUS_DELAY_SQL = """
SELECT order_id, timezone('UTC', event_time) AS event_time,
       timezone('UTC', event_time) - INTERVAL 5 SECOND AS watermark_bound
FROM order_events
"""

TUMBLE_ASSIGN_SQL = """
SELECT order_id, customer_id, product_id, amount, region, timezone('UTC', event_time) AS event_time,
       make_timestamp((epoch_ms(event_time) // 60000) * 60000 * 1000) AS window_start,
       make_timestamp((epoch_ms(event_time) // 60000 + 1) * 60000 * 1000) AS window_end
FROM order_events WHERE event_time IS NOT NULL
"""

WATERMARK_BY_ARRIVAL_SQL = """
WITH b AS (
  SELECT *, epoch_ms(ingest_time) // 3600000 AS batch FROM order_events WHERE event_time IS NOT NULL
), m AS (
  SELECT batch, MAX(event_time) AS max_event_time, COUNT(*) AS rows_with_time FROM b GROUP BY batch
), w AS (
  SELECT batch, max_event_time, rows_with_time,
         MAX(max_event_time) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 5 SECOND AS watermark
  FROM m
)
SELECT make_timestamp(w.batch * 3600000 * 1000) AS arrival_start,
       w.rows_with_time, timezone('UTC', w.max_event_time) AS max_event_time, timezone('UTC', w.watermark) AS watermark,
       COUNT(*) FILTER (WHERE b.event_time < w.watermark
                        AND make_timestamp((epoch_ms(b.event_time) // 60000 + 1) * 60000 * 1000)
                            > timezone('UTC', w.watermark)) AS behind_but_open,
       COUNT(*) FILTER (WHERE make_timestamp((epoch_ms(b.event_time) // 60000 + 1) * 60000 * 1000)
                            <= timezone('UTC', w.watermark)) AS late
FROM w JOIN b USING (batch)
GROUP BY w.batch, w.rows_with_time, w.max_event_time, w.watermark
"""

ONE_ARRIVAL_WINDOW_REVENUE_SQL = INGESTED_ORDERS_SQL + """, orders AS (
  SELECT * FROM classified WHERE status = 'ok' AND event_time IS NOT NULL
), windows AS (
  SELECT make_timestamp((epoch_ms(event_time) // 60000) * 60000 * 1000) AS window_start,
         make_timestamp((epoch_ms(event_time) // 60000 + 1) * 60000 * 1000) AS window_end,
         region, COUNT(*) AS order_count, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount
  FROM orders GROUP BY ALL
)
SELECT * FROM windows
WHERE window_end <= (SELECT timezone('UTC', MAX(event_time)) - INTERVAL 5 SECOND FROM orders)
"""


def project_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """All six order columns of the landed orders, in declared order."""
    prepare_session(spark)
    return order_columns(order_events(spark, base_dir))


def project_order_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order id, customer, amount and event time of every landed order."""
    prepare_session(spark)
    return summary_columns(order_events(spark, base_dir))


def order_count_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per customer, repeats and rows with NULL fields included."""
    prepare_session(spark)
    return order_events(spark, base_dir).groupBy("customer_id").agg(order_count())


def spend_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact spend per customer as decimal(18,2); NULL when all of a customer's amounts are NULL."""
    prepare_session(spark)
    return order_events(spark, base_dir).groupBy("customer_id").agg(total_amount())


def last_event_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greatest event time per customer (not the last to arrive)."""
    prepare_session(spark)
    return order_events(spark, base_dir).groupBy("customer_id").agg(last_event_time())


def event_time_minus_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's event time minus the 5-second watermark delay."""
    prepare_session(spark)
    events = order_events(spark, base_dir)
    bound = F.col("event_time") - F.expr(f"INTERVAL {WATERMARK_DELAY}")
    return events.select("order_id", "event_time", bound.alias("watermark_bound"))


def tumble_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with an event time, with the bounds of its one-minute tumbling window."""
    prepare_session(spark)
    events = order_events(spark, base_dir).where(F.col("event_time").isNotNull())
    window = tumbling_window(REVENUE_WINDOW)
    return events.select(*ORDER_COLUMNS, window.start.alias("window_start"), window.end.alias("window_end"))


def stream_watermark_out_of_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hourly arrival batch: rows with an event time, their latest event time, the watermark in
    force, and how many rows were behind it yet counted (window open) or dropped (window closed)."""
    prepare_session(spark)
    events = order_events(spark, base_dir).where(F.col("event_time").isNotNull())
    window_end = F.window("event_time", REVENUE_WINDOW).end
    joined = with_watermark(events)
    return joined.groupBy("arrival_batch", "watermark").agg(
        F.count(F.lit(1)).alias("rows_with_time"),
        F.max("event_time").alias("max_event_time"),
        F.count(F.when((F.col("event_time") < F.col("watermark")) & (window_end > F.col("watermark")), 1))
        .alias("behind_but_open"),
        F.count(F.when(window_end <= F.col("watermark"), 1)).alias("late"),
    ).select(
        F.col("arrival_batch").alias("arrival_start"), "rows_with_time", "max_event_time", "watermark",
        "behind_but_open", "late",
    )


def stream_checkpoint_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """The per-customer job stopped after half of the topic's partitions and restarted from its checkpoint.

    Totals after the restart equal an uninterrupted run: nothing lost or counted twice.
    """
    prepare_session(spark)
    run = new_run_dir(spark, "stream_checkpoint_resume")
    records = topic_records(spark, base_dir, ORDER_TOPIC)
    replay = ArrivalReplay.stage_by(records, F.format_string("p%06d", F.col("log_partition")), f"{run}/parts")
    sink = ChangelogFolderSink(f"{run}/orders_by_customer", ("customer_id",))
    half = len(replay.slots) // 2

    def build(stream):
        return sink.writer(customer_totals_stream(stream), "update")

    replay.run(spark, build, f"{run}/checkpoint", f"{run}/feed", slots=replay.slots[:half], breaks=set())
    replay.run(spark, build, f"{run}/checkpoint", f"{run}/feed", slots=replay.slots[half:], breaks=set())
    return customer_changelog_latest(sink.records(spark))


def sink_upsert_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Windowed revenue per region upserted under its three-part key, with the whole topic in one arrival.

    Nothing is late in a single arrival; windows still open at the final
    watermark (5 seconds before the latest event time) are not emitted.
    """
    prepare_session(spark)
    run = new_run_dir(spark, "sink_upsert_window")
    sink = ChangelogFolderSink(f"{run}/revenue_by_region_window", ("window_start", "window_end", "region"))
    orders = topic_orders(landed_topic(base_dir, ORDER_TOPIC).read_stream(spark))
    run_to_end(sink.writer(windowed_revenue_stream(orders), "append"), f"{run}/checkpoint", state_partitions=4)
    return window_changelog_latest(sink.records(spark))


def _released(spark: SparkSession, name: str, location: str) -> DataFrame:
    """The rows of an external table, read from its files, so that its definition can go from the catalog."""
    rows = spark.read.schema(spark.table(name).schema).parquet(location)
    drop_table_if_exists(spark, name)
    return rows


def table_create_if_not_exists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declare the raw topic table over the landed topic, twice (the second is a no-op)."""
    prepare_session(spark)
    name = f"orders_raw_{uuid.uuid4().hex[:8]}"
    location = table_path(base_dir, ORDER_TOPIC)
    assert create_table_if_not_exists(spark, name, TOPIC_RECORD_SCHEMA, location)
    assert not create_table_if_not_exists(spark, name, TOPIC_RECORD_SCHEMA, location)
    return _released(spark, name, location)


def table_insert_select(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuously insert the decoded orders of the topic into a declared table."""
    prepare_session(spark)
    run = new_run_dir(spark, "table_insert_select")
    name = f"orders_filesystem_{uuid.uuid4().hex[:8]}"
    location = f"{run}/orders_filesystem"
    create_table_if_not_exists(spark, name, ORDER_SCHEMA, location)
    orders = orders_stream(landed_topic(base_dir, ORDER_TOPIC).read_stream(spark))
    insert_stream(orders, name, f"{run}/checkpoint").awaitTermination()
    return _released(spark, name, location)
