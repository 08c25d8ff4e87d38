"""Batch jobs over the landed order table.

Each function reads the tables under ``base_dir`` and returns a lazy DataFrame;
nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordertide.config import prepare_session
from ordertide.functions.encode import encode_orders
from ordertide.operators.aggregates import (
    customer_totals,
    region_totals,
    window_order_counts,
    window_revenue,
    window_revenue_by_region,
)
from ordertide.operators.filters import high_value_orders as high_value_filter
from ordertide.operators.history import with_totals_at_event_time
from ordertide.operators.trends import activity_trend, delivery_lag
from ordertide.sources.tables import order_events, topic_records


def orders_by_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many orders has each customer placed, what have they spent, and when was the latest?"""
    prepare_session(spark)
    return customer_totals(order_events(spark, base_dir))


def high_value_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders of at least 100.00, narrowed to order id, customer, amount and event time."""
    prepare_session(spark)
    return high_value_filter(order_events(spark, base_dir))


def revenue_by_region_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and revenue per region per one-minute event-time window."""
    prepare_session(spark)
    return window_revenue_by_region(order_events(spark, base_dir), "1 minute")


def order_counts_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order count and revenue per region over all time."""
    prepare_session(spark)
    return region_totals(order_events(spark, base_dir))


def orders_per_minute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders in each one-minute event-time window."""
    prepare_session(spark)
    return window_order_counts(order_events(spark, base_dir), "1 minute")


def revenue_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue in each one-hour event-time window."""
    prepare_session(spark)
    return window_revenue(order_events(spark, base_dir), "1 hour")


def events_per_5_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order events in each five-minute event-time window."""
    prepare_session(spark)
    return window_order_counts(order_events(spark, base_dir), "5 minutes", name="event_count")


def encode_orders_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed order as the JSON message text a topic or file sink carries."""
    prepare_session(spark)
    return encode_orders(order_events(spark, base_dir))


def late_orders_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders the one-minute windowed job drops as late when the landed table arrives in hourly batches."""
    from ordertide.operators.lateness import late_orders_report as report

    prepare_session(spark)
    return report(order_events(spark, base_dir))


def late_orders_by_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per one-minute window and region: orders and revenue dropped as late under hourly arrival batches."""
    from ordertide.operators.lateness import late_orders_by_window as by_window

    prepare_session(spark)
    return by_window(order_events(spark, base_dir))


def enrich_orders_with_customer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed order with its customer's running totals as they stood when the order happened."""
    prepare_session(spark)
    return with_totals_at_event_time(order_events(spark, base_dir), topic_records(spark, base_dir, "customer_upserts"))


def delivery_lag_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far orders arrive behind their event time, per hour: to watch delivery and judge the watermark delay."""
    prepare_session(spark)
    return delivery_lag(order_events(spark, base_dir))


def hourly_activity_trend_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's orders and revenue per hour beside the hour before and the same hour a day earlier."""
    prepare_session(spark)
    return activity_trend(order_events(spark, base_dir))
