"""The streaming order jobs, run end to end over a landed order topic.

Each function starts the job's streaming query on the topic from its earliest
record, runs it until the input is consumed, and returns what its sink then
holds.  Checkpoints and sink folders of a run live together under the shared
checkpoint folder, one new folder per run.  A job that takes ``run_dir`` keeps
them there instead: called again with the same folder, after a failure or a
planned stop, it resumes where its checkpoint stands.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.config import new_run_dir, prepare_session
from ordertide.functions.decode import ingest_orders
from ordertide.functions.encode import decode_messages
from ordertide.operators.aggregates import customer_totals, window_revenue_by_region
from ordertide.operators.changelog import (
    customer_changelog_latest,
    region_changelog_latest,
    window_changelog_latest,
)
from ordertide.operators.filters import ORDER_SUMMARY_COLUMNS
from ordertide.operators.merge import changed_customers, corrected_windows
from ordertide.operators.quality import INGESTED_ORDERS_SQL
from ordertide.plans.ingest import write_table
from ordertide.plans.tables import create_table_if_not_exists, drop_table_if_exists
from ordertide.schema import (
    CUSTOMER_TOTALS_SCHEMA,
    ORDER_COLUMNS,
    ORDER_SCHEMA,
    TOPIC_COLUMNS,
    TOPIC_RECORD_SCHEMA,
    WATERMARK_DELAY,
)
from ordertide.sources.tables import order_events, stream_path, table_path, topic_records
from ordertide.sources.topic import landed_topic
from ordertide.streaming.archive import OrderArchive
from ordertide.streaming.batches import read_folder
from ordertide.streaming.jobs import (
    customer_totals_stream,
    high_value_stream,
    orders_stream,
    region_totals_stream,
    run_to_end,
    topic_orders,
    windowed_counts_stream,
    windowed_revenue_stream,
)
from ordertide.streaming.replay import ArrivalReplay, PacedReplay
from ordertide.streaming.sinks import (
    AppendTopicSink,
    ChangelogFolderSink,
    JsonFilesSink,
    ParquetTableSink,
    PrintSink,
)
from ordertide.streaming.state import saved_customer_totals

ORDER_TOPIC = "order_messages"
WINDOW_KEY = ("window_start", "window_end", "region")
# State partitions of the windowed jobs.  Their state is the open windows only
# (a few minutes behind the watermark, times the regions), and rows are
# combined per task before the shuffle, so this stays small at any input size.
WINDOW_STATE_PARTITIONS = 4

# Check SQL (DuckDB) for the streaming jobs' final tables.  Jobs over the
# order topic see the orders typed ingest keeps; INGESTED_ORDERS_SQL defines
# them (CTE ``classified``, ``status = 'ok'``).
_TOPIC_ORDERS = INGESTED_ORDERS_SQL + """, orders AS (
  SELECT log_partition, log_offset, log_time, order_id, customer_id, product_id, amount, region, event_time
  FROM classified WHERE status = 'ok')
"""

ORDERS_BY_CUSTOMER_JOB_SQL = _TOPIC_ORDERS + """
SELECT customer_id, COUNT(*) AS order_count, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount,
       timezone('UTC', MAX(event_time)) AS last_event_time
FROM orders GROUP BY customer_id
"""

ORDER_COUNTS_BY_REGION_JOB_SQL = _TOPIC_ORDERS + """
SELECT region, COUNT(*) AS order_count, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount
FROM orders GROUP BY region
"""

HIGH_VALUE_ORDERS_JOB_SQL = _TOPIC_ORDERS + """
SELECT order_id, customer_id, amount, timezone('UTC', event_time) AS event_time
FROM orders WHERE amount >= 100.00
"""

TOPIC_ORDERS_SQL = _TOPIC_ORDERS + """
SELECT order_id, customer_id, product_id, amount, region, timezone('UTC', event_time) AS event_time
FROM orders
"""

LAND_RAW_TOPIC_SQL = """
SELECT log_partition, log_offset, timezone('UTC', log_time) AS log_time, msg_key, msg_value
FROM order_messages
"""

HISTORY_PLUS_STREAM_SQL = _TOPIC_ORDERS + """, all_orders AS (
  SELECT customer_id, amount, event_time FROM order_events
  UNION ALL SELECT customer_id, amount, event_time FROM orders)
SELECT customer_id, COUNT(*) AS order_count, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount,
       timezone('UTC', MAX(event_time)) AS last_event_time
FROM all_orders GROUP BY customer_id
"""

SNAPSHOT_RESUME_SQL = _TOPIC_ORDERS + """
SELECT 'snapshot' AS phase, customer_id, COUNT(*) AS order_count,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount, timezone('UTC', MAX(event_time)) AS last_event_time
FROM orders WHERE log_time < TIMESTAMPTZ '2026-03-05 12:00:00+00' GROUP BY customer_id
UNION ALL
SELECT 'final', customer_id, COUNT(*), CAST(SUM(amount) AS DECIMAL(18,2)), timezone('UTC', MAX(event_time))
FROM orders GROUP BY customer_id
"""

# Orders that an hourly-batched stream keeps: behind a 5-second watermark taken
# from earlier arrival batches, a row is dropped once its minute has closed.
_ARRIVAL_KEPT = """
, timed AS (
  SELECT *, epoch_ms({arrival}) // 3600000 AS batch FROM {source} WHERE event_time IS NOT NULL
), marks AS (
  SELECT batch, MAX(MAX(event_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                - INTERVAL 5 SECOND AS watermark
  FROM timed GROUP BY batch
), kept AS (
  SELECT timed.*, make_timestamp((epoch_ms(event_time) // 60000) * 60000 * 1000) AS window_start,
         make_timestamp((epoch_ms(event_time) // 60000 + 1) * 60000 * 1000) AS window_end
  FROM timed JOIN marks USING (batch)
  WHERE marks.watermark IS NULL
     OR make_timestamp((epoch_ms(event_time) // 60000 + 1) * 60000 * 1000) > timezone('UTC', marks.watermark)
), final_mark AS (
  SELECT timezone('UTC', MAX(event_time)) - INTERVAL 5 SECOND AS watermark FROM timed
)
"""

ORDERS_PER_MINUTE_STREAM_SQL = "WITH events AS (SELECT * FROM order_events)" + _ARRIVAL_KEPT.format(
    arrival="ingest_time", source="events") + """
SELECT window_start, window_end, COUNT(*) AS order_count
FROM kept WHERE window_end <= (SELECT watermark FROM final_mark)
GROUP BY ALL
"""

REVENUE_BY_REGION_WINDOW_JOB_SQL = _TOPIC_ORDERS + _ARRIVAL_KEPT.format(
    arrival="log_time", source="orders") + """
SELECT window_start, window_end, region, COUNT(*) AS order_count,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount
FROM kept WHERE window_end <= (SELECT watermark FROM final_mark)
GROUP BY ALL
"""


def orders_by_customer_job(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Main job: running order count, spend and latest event time per customer, upserted by customer.

    Reads the order topic from its earliest record, keeps per-customer state,
    re-emits a customer's row whenever its orders change it, and returns the
    upsert topic's current table once the topic is consumed.
    """
    prepare_session(spark)
    run = run_dir or new_run_dir(spark, "orders_by_customer_job")
    sink = ChangelogFolderSink(f"{run}/orders_by_customer", ("customer_id",))
    records = landed_topic(base_dir, ORDER_TOPIC).read_stream(spark)
    run_to_end(sink.writer(customer_totals_stream(records), "update"), f"{run}/checkpoint")
    return customer_changelog_latest(sink.records(spark))


def order_counts_by_region_job(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running order count and revenue per region, kept current and upserted by region."""
    prepare_session(spark)
    run = run_dir or new_run_dir(spark, "order_counts_by_region_job")
    sink = ChangelogFolderSink(f"{run}/order_counts_by_region", ("region",))
    records = landed_topic(base_dir, ORDER_TOPIC).read_stream(spark)
    run_to_end(sink.writer(region_totals_stream(records), "update"), f"{run}/checkpoint")
    return region_changelog_latest(sink.records(spark))


def high_value_orders_job(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stateless job: orders of at least 100.00 appended, four columns, as keyless JSON messages.

    Returns the output topic's messages decoded back into rows.
    """
    prepare_session(spark)
    run = run_dir or new_run_dir(spark, "high_value_orders_job")
    sink = AppendTopicSink(f"{run}/high_value_orders")
    records = landed_topic(base_dir, ORDER_TOPIC).read_stream(spark)
    run_to_end(sink.writer(high_value_stream(records)), f"{run}/checkpoint")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_SCHEMA.fields
                       if f.name in ORDER_SUMMARY_COLUMNS)
    return decode_messages(sink.messages(spark), schema).select(*ORDER_SUMMARY_COLUMNS)


def print_debug_job(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Debug job: print every decoded order, all six columns, untruncated; returns the rows printed."""
    prepare_session(spark)
    run = run_dir or new_run_dir(spark, "print_debug_job")
    sink = PrintSink(audit_folder=f"{run}/printed")
    records = landed_topic(base_dir, ORDER_TOPIC).read_stream(spark)
    run_to_end(sink.writer(orders_stream(records)), f"{run}/checkpoint")
    return sink.printed(spark, ORDER_SCHEMA)


def filesystem_sink_job(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Archive job: every decoded order appended as JSON lines to one unpartitioned folder.

    Returns the folder read back with the declared six-column schema.
    """
    prepare_session(spark)
    run = run_dir or new_run_dir(spark, "filesystem_sink_job")
    sink = JsonFilesSink(f"{run}/orders_filesystem")
    records = landed_topic(base_dir, ORDER_TOPIC).read_stream(spark)
    run_to_end(sink.writer(orders_stream(records)), f"{run}/checkpoint")
    return sink.read(spark, ORDER_SCHEMA)


def land_raw_topic(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Land every order-topic record, unchanged and exactly once, in an append-only raw table."""
    prepare_session(spark)
    run = run_dir or new_run_dir(spark, "land_raw_topic")
    sink = ParquetTableSink(f"{run}/orders_raw")
    records = landed_topic(base_dir, ORDER_TOPIC).read_stream(spark)
    run_to_end(sink.writer(records.select(*TOPIC_COLUMNS)), f"{run}/checkpoint")
    return sink.read(spark, TOPIC_RECORD_SCHEMA).select(*TOPIC_COLUMNS)


DEDUPLICATED_ORDERS_SQL = _TOPIC_ORDERS + """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS order_date, order_id, customer_id, product_id, amount, region,
       timezone('UTC', event_time) AS event_time, COUNT(*) AS deliveries, timezone('UTC', MIN(log_time)) AS first_log_time
FROM orders GROUP BY order_id, customer_id, product_id, amount, region, orders.event_time
"""


def deduplicated_order_archive_job(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Archive job: every decoded order once, however often it was re-sent, in a table split by order date.

    ``deliveries`` counts the records that carried the order.  Called again with the same
    ``run_dir``, the job archives what the topic has gained and merges older batches.
    """
    prepare_session(spark)
    run = run_dir or new_run_dir(spark, "deduplicated_order_archive_job")
    archive = OrderArchive(f"{run}/orders_archive")
    orders = ingest_orders(landed_topic(base_dir, ORDER_TOPIC).read_stream(spark), keep=("log_time",))
    run_to_end(archive.writer(orders), f"{run}/checkpoint")
    archive.compact(spark)
    return archive.read(spark)


def revenue_by_region_window_job(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Event-time job: orders and revenue per region per closed one-minute window, upserted by window.

    The topic arrives in hourly batches of broker time; the 5-second watermark
    moves between them, late orders are dropped, and each window is emitted
    once, when the watermark passes its end.  Messages are decoded once, when
    the batches are staged.
    """
    prepare_session(spark)
    run = run_dir or new_run_dir(spark, "revenue_by_region_window_job")
    return window_changelog_latest(_publish_windows(spark, base_dir, run)[0].records(spark))


def _publish_windows(spark: SparkSession, base_dir: str, run: str) -> tuple[ChangelogFolderSink, DataFrame]:
    """Run the windowed revenue job in ``run``; returns its upsert topic and the decoded orders it was given."""
    records = topic_records(spark, base_dir, ORDER_TOPIC)
    orders = ingest_orders(records, keep=("log_time",)).select("log_time", "event_time", "region", "amount")
    replay = PacedReplay.open_or_stage(orders, "log_time", run, costly=True)
    sink = ChangelogFolderSink(f"{run}/revenue_by_region_window", WINDOW_KEY)
    replay.run(spark, lambda s: sink.writer(windowed_revenue_stream(s), "append"), run, WINDOW_STATE_PARTITIONS)
    return sink, replay.history(spark, run)


WINDOW_CORRECTIONS_SQL = _TOPIC_ORDERS + _ARRIVAL_KEPT.format(arrival="log_time", source="orders") + """
, published AS (
  SELECT window_start, window_end, region, COUNT(*) AS n, CAST(SUM(amount) AS DECIMAL(18,2)) AS a
  FROM kept WHERE window_end <= (SELECT watermark FROM final_mark) GROUP BY ALL
), correct AS (
  SELECT make_timestamp((epoch_ms(event_time) // 60000) * 60000 * 1000) AS window_start,
         make_timestamp((epoch_ms(event_time) // 60000 + 1) * 60000 * 1000) AS window_end,
         region, COUNT(*) AS order_count, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount
  FROM timed GROUP BY ALL
)
SELECT c.window_start, c.window_end, c.region, c.order_count, c.total_amount,
       p.n AS published_order_count, p.a AS published_total_amount
FROM correct c LEFT JOIN published p ON c.window_start = p.window_start AND c.region IS NOT DISTINCT FROM p.region
WHERE c.window_end <= (SELECT watermark FROM final_mark)
  AND (p.n IS NULL OR p.n <> c.order_count OR p.a IS DISTINCT FROM c.total_amount)
"""


def late_window_corrections_job(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Upsert corrected rows for published windows that miss orders dropped as late; returns the corrections.

    Runs the windowed revenue job in ``run_dir`` if it has not run there, recomputes the closed
    windows from all orders and publishes only rows that differ.  What was published is kept beside them.
    """
    prepare_session(spark)
    run = run_dir or new_run_dir(spark, "late_window_corrections_job")
    sink, orders = _publish_windows(spark, base_dir, run)
    timed = orders.where(F.col("event_time").isNotNull())
    closed = timed.agg(F.max("event_time") - F.expr(f"INTERVAL {WATERMARK_DELAY}")).scalar()
    correct = window_revenue_by_region(timed).where(F.col("window_end") <= closed)
    corrections = write_table(corrected_windows(window_changelog_latest(sink.records(spark)), correct), f"{run}/corrections-{uuid4().hex[:12]}")
    sink.amend(corrections.select(*correct.columns))
    return corrections


def orders_per_minute_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Orders per closed one-minute window, from the landed orders replayed in hourly arrival batches."""
    prepare_session(spark)
    run = run_dir or new_run_dir(spark, "orders_per_minute_stream")
    history = order_events(spark, base_dir).select("ingest_time", "event_time")
    replay = PacedReplay.open_or_stage(history, "ingest_time", run)
    sink = ParquetTableSink(f"{run}/orders_per_minute")
    replay.run(spark, lambda s: sink.writer(windowed_counts_stream(s)), run, WINDOW_STATE_PARTITIONS)
    return sink.read(spark, "window_start timestamp, window_end timestamp, order_count bigint")


# The planned stop of the snapshot job: every record before this broker time is processed, none after.
SNAPSHOT_INSTANT = "2026-03-05 12:00:00"


def customer_totals_snapshot_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stop the per-customer job at a planned point, inspect its saved state, then resume to the end.

    Rows of phase ``snapshot`` are the totals read from the stopped job's state
    store; rows of phase ``final`` are the sink's table after the resumed run.
    """
    prepare_session(spark)
    run = new_run_dir(spark, "customer_totals_snapshot_resume")
    before = F.col("log_time") < F.to_timestamp(F.lit(SNAPSHOT_INSTANT))
    replay = ArrivalReplay.stage_by(topic_records(spark, base_dir, ORDER_TOPIC),
                                    F.when(before, F.lit("a_before")).otherwise(F.lit("b_after")),
                                    f"{run}/arrivals")
    sink = ChangelogFolderSink(f"{run}/orders_by_customer", ("customer_id",))
    checkpoint = f"{run}/checkpoint"

    def build(stream):
        return sink.writer(customer_totals_stream(stream), "update")

    feed = f"{run}/feed"
    before, after = (tuple(s for s in replay.slots if s == name) for name in ("a_before", "b_after"))
    stopped = replay.run(spark, build, checkpoint, feed, slots=before)
    kept = f"{run}/snapshot_totals"
    if stopped:
        batch = stopped.lastProgress["batchId"] if stopped.lastProgress else None
        saved_customer_totals(spark, checkpoint, batch).write.parquet(kept)
    replay.run(spark, build, checkpoint, feed, slots=after)
    final = customer_changelog_latest(sink.records(spark))
    return read_folder(spark, kept, "parquet", CUSTOMER_TOTALS_SCHEMA).select(F.lit("snapshot").alias("phase"), "*").unionByName(
        final.select(F.lit("final").alias("phase"), "*")
    )


# Up to which broker time each of the two compared snapshots covers the topic.
COMPARED_INSTANTS = ("2026-03-05 12:00:00", "2026-03-06 12:00:00")

SNAPSHOT_CHANGES_SQL = _TOPIC_ORDERS + """, saved AS (
  SELECT instant, customer_id, COUNT(*) AS n, CAST(SUM(amount) AS DECIMAL(18,2)) AS a, timezone('UTC', MAX(event_time)) AS t
  FROM orders JOIN (VALUES (1, TIMESTAMPTZ '2026-03-05 12:00:00+00'), (2, TIMESTAMPTZ '2026-03-06 12:00:00+00')) i(instant, upto)
    ON log_time < upto GROUP BY ALL)
SELECT b.customer_id, a.n AS previous_order_count, a.a AS previous_total_amount, a.t AS previous_last_event_time,
       b.n AS order_count, b.a AS total_amount, b.t AS last_event_time
FROM (SELECT * FROM saved WHERE instant = 2) b LEFT JOIN (SELECT * FROM saved WHERE instant = 1) a
  ON a.customer_id IS NOT DISTINCT FROM b.customer_id
WHERE a.n IS NULL OR a.n <> b.n OR a.a IS DISTINCT FROM b.a OR a.t IS DISTINCT FROM b.t
"""


def customer_totals_changes_between_snapshots(spark: SparkSession, base_dir: str,
                                              instants: tuple[str, str] = COMPARED_INSTANTS) -> DataFrame:
    """Customers whose running totals changed between two snapshots of one job, with the values before and after.

    The per-customer job stops at each of ``instants`` (broker time, exclusive) and its saved state is
    kept as a table; the changes come from the two tables, not from the topic.
    """
    prepare_session(spark)
    run = new_run_dir(spark, "customer_totals_changes")
    earlier, later = (F.col("log_time") < F.to_timestamp(F.lit(i)) for i in instants)
    records = topic_records(spark, base_dir, ORDER_TOPIC).where(later)
    replay = ArrivalReplay.stage_by(records, F.when(earlier, F.lit("a_earlier")).otherwise(F.lit("b_later")), f"{run}/arrivals")
    sink = ChangelogFolderSink(f"{run}/orders_by_customer", ("customer_id",))
    saved = spark.createDataFrame([], CUSTOMER_TOTALS_SCHEMA)
    snapshots = []
    for slot in ("a_earlier", "b_later"):
        if slot in replay.slots:
            stopped = replay.run(spark, lambda s: sink.writer(customer_totals_stream(s), "update"), f"{run}/checkpoint", f"{run}/feed", slots=(slot,))
            batch = stopped.lastProgress["batchId"] if stopped.lastProgress else None
            saved = write_table(saved_customer_totals(spark, f"{run}/checkpoint", batch), f"{run}/snapshot-{slot}")
        snapshots.append(saved)
    return changed_customers(*snapshots)


def customer_totals_history_plus_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per-customer totals over the landed order history plus the live order topic, in one table.

    One streaming query reads both: the history folder is consumed once (its
    files are then in the checkpoint's source log), the topic continues.
    """
    prepare_session(spark)
    run = run_dir or new_run_dir(spark, "customer_totals_history_plus_stream")
    history_schema = order_events(spark, base_dir).schema
    history = spark.readStream.schema(history_schema).parquet(stream_path(base_dir, "order_events")).select(*ORDER_COLUMNS)
    topic = topic_orders(landed_topic(base_dir, ORDER_TOPIC).read_stream(spark)).select(*ORDER_COLUMNS)
    sink = ChangelogFolderSink(f"{run}/orders_by_customer", ("customer_id",))
    run_to_end(sink.writer(customer_totals(history.unionByName(topic)), "update"), f"{run}/checkpoint")
    return customer_changelog_latest(sink.records(spark))


# Tables of the order jobs: the name of each, and the landed topic it is declared over.
JOB_TABLES = (("orders_raw", ORDER_TOPIC), ("orders_by_customer", "customer_upserts"))


def cleanup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop the order jobs' table definitions if they exist, leaving their data in place.

    Declares the job tables over the landed topics, then drops the definitions.
    Returns, per table, whether it was dropped, whether it is still defined, and
    how many rows its location still holds.
    """
    prepare_session(spark)
    report = []
    for name, topic in JOB_TABLES:
        location = table_path(base_dir, topic)
        create_table_if_not_exists(spark, name, TOPIC_RECORD_SCHEMA, location)
        dropped = drop_table_if_exists(spark, name)
        remaining = topic_records(spark, base_dir, topic).count()
        report.append((name, location, dropped, spark.catalog.tableExists(name), remaining))
    return spark.createDataFrame(
        report, "table_name string, location string, dropped boolean, still_defined boolean, rows_kept bigint"
    )
