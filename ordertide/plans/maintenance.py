"""Jobs that maintain and check the totals tables: merges and reconciliation."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordertide.config import new_run_dir, prepare_session
from ordertide.functions.decode import ingest_orders
from ordertide.operators.aggregates import customer_totals_keyed
from ordertide.operators.changelog import customer_changelog_keyed, window_changelog_latest
from ordertide.operators.merge import (
    merge_keyed_customer_totals,
    merge_window_revenue as merge_windows,
    reconcile_customer_totals as reconcile,
)
from ordertide.schema import CUSTOMER_TOTALS_SCHEMA, TOTAL_TYPE
from ordertide.functions.keys import with_join_key
from ordertide.plans.tables import VersionedTable, drop_table_if_exists
from ordertide.sources.tables import order_events, topic_records


def _merge_into_table(spark: SparkSession, job: str, table: str | None, existing: DataFrame, merge) -> DataFrame:
    """Commit ``merge(current)`` as the next version of ``table``, which starts out as ``existing``.

    Without a name, the table serves this call only: its definition is dropped
    again, and the result is read from its files.
    """
    name = table or f"{job}_{uuid.uuid4().hex[:8]}"
    versions = VersionedTable(spark, name, f"{new_run_dir(spark, job)}/{name}")
    current = versions.commit(existing) if versions.version < 0 else versions.read()
    merged = versions.commit(merge(current))
    if table is None:
        merged = spark.read.schema(merged.schema).parquet(versions.location)
        drop_table_if_exists(spark, name)
    return merged


def merge_customer_totals(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Merge the landed orders into a table of per-customer totals.

    ``table`` names the catalog table to update; if it does not exist, it starts out
    as the totals read back from the upsert topic.  Matched customers are updated
    and new ones inserted; the table switches to the merged version in one atomic
    catalog update.  Every call adds all orders of ``order_events`` again, so land
    only new ones there.
    """
    prepare_session(spark)
    existing = customer_changelog_keyed(topic_records(spark, base_dir, "customer_upserts"))
    new_orders = order_events(spark, base_dir)
    merged = _merge_into_table(spark, "customer_totals", table, existing,
                               lambda current: merge_keyed_customer_totals(current, new_orders))
    return merged.select("customer_id", "order_count", "total_amount", "last_event_time")


def merge_window_revenue(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Merge the landed orders into a table of per-minute regional revenue; ``table`` as in ``merge_customer_totals``."""
    prepare_session(spark)
    existing = window_changelog_latest(topic_records(spark, base_dir, "window_upserts"))
    new_orders = order_events(spark, base_dir)
    return _merge_into_table(spark, "window_revenue", table, existing,
                             lambda current: merge_windows(current, new_orders))


def reconcile_customer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose upserted totals disagree with totals recomputed from the order topic.

    The recomputed side is the per-customer job's result, computed in batch:
    that job never drops an order, so its final table equals these totals.
    """
    prepare_session(spark)
    sink = customer_changelog_keyed(topic_records(spark, base_dir, "customer_upserts"))
    recomputed = customer_totals_keyed(ingest_orders(topic_records(spark, base_dir, "order_messages")))
    return reconcile(sink, recomputed)


LOAD_LOG = "load_log"
LOAD_LOG_SCHEMA = ("load_date date, new_orders bigint, inserted_customers bigint, updated_customers bigint, "
                   "table_customers bigint, table_orders bigint, table_amount decimal(18,2)")


def _load_day(versions: VersionedTable, day: dt.date, orders: DataFrame) -> None:
    """Merge one day's orders into the totals table and add the load to its log, in one commit.

    What the log says is observed while the merged table is written, so nothing is read twice.
    """
    spark = versions.spark
    current = versions.read() if versions.version >= 0 else with_join_key(spark.createDataFrame([], CUSTOMER_TOTALS_SCHEMA), "customer_id")
    log, seen = versions.read_beside(LOAD_LOG, LOAD_LOG_SCHEMA), Observation()
    merged = merge_keyed_customer_totals(current, orders, sides=True).observe(
        seen, F.sum("new_orders").alias("new_orders"), F.count(F.when(~F.col("existed"), 1)).alias("inserted_customers"),
        F.count(F.when(F.col("existed") & (F.col("new_orders") > 0), 1)).alias("updated_customers"),
        F.count(F.lit(1)).alias("table_customers"), F.sum("order_count").alias("table_orders"),
        F.sum("total_amount").cast(TOTAL_TYPE).alias("table_amount"))

    def with_this_load() -> DataFrame:
        found = seen.get
        names = LOAD_LOG_SCHEMA.replace(" bigint", "").split(", ")[1:6]
        entry = (day, *(found[n] for n in names), found["table_amount"])
        return log.unionByName(spark.createDataFrame([entry], LOAD_LOG_SCHEMA)).coalesce(1)  # one row per day

    versions.commit(merged.drop("existed", "new_orders"), {LOAD_LOG: with_this_load})


def daily_customer_totals_load(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Keep a table of per-customer totals current with daily loads of landed orders; returns the log of loads.

    A load is what arrived on one UTC date.  Loads are merged in date order; the table and
    its log switch to the merged version together, so after a failure the job goes on with
    the first load the log lacks, and running it again changes nothing.  ``table`` names the
    catalog table; without a name it serves this call only.  A date is loaded once:
    run the job when the date is complete.
    """
    prepare_session(spark)
    name = table or f"daily_customer_totals_{uuid.uuid4().hex[:8]}"
    versions = VersionedTable(spark, name, f"{new_run_dir(spark, 'daily_customer_totals')}/{name}")
    orders = order_events(spark, base_dir).select("customer_id", "amount", "event_time", "ingest_time")
    done = {r.load_date for r in versions.read_beside(LOAD_LOG, LOAD_LOG_SCHEMA).select("load_date").collect()}
    days = {r[0] for r in orders.select(F.to_date("ingest_time")).distinct().collect()}  # one value per day
    for day in sorted(days - done):
        # A range of times reaches the scan, which then reads the day's part of the table only.
        of_day = (F.col("ingest_time") >= F.lit(str(day)).cast("timestamp")) & (
            F.col("ingest_time") < F.lit(str(day + dt.timedelta(days=1))).cast("timestamp"))
        _load_day(versions, day, orders.where(of_day))
    log = versions.read_beside(LOAD_LOG, LOAD_LOG_SCHEMA)
    if table is None and versions.version >= 0:
        drop_table_if_exists(spark, name)
    return log
