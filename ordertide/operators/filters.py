"""Stateless projections and the high-value filter.

These run in one stage with no shuffle; on a Parquet source the filter and the
column list reach the scan.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.schema import HIGH_VALUE_THRESHOLD, ORDER_COLUMNS

ORDER_SUMMARY_COLUMNS = ("order_id", "customer_id", "amount", "event_time")

# Check SQL (DuckDB, over the landed order table): orders of at least 100.00.
HIGH_VALUE_ORDERS_SQL = """
SELECT order_id, customer_id, amount, timezone('UTC', event_time) AS event_time
FROM order_events
WHERE amount >= 100.00
"""


def project_orders(orders: DataFrame) -> DataFrame:
    """All six order columns in declared order."""
    return orders.select(*ORDER_COLUMNS)


def project_order_summary(orders: DataFrame) -> DataFrame:
    """The four columns of the high-value topic: order id, customer, amount, event time."""
    return orders.select(*ORDER_SUMMARY_COLUMNS)


def high_value_orders(orders: DataFrame, threshold: Decimal = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Orders whose amount is at least ``threshold`` (inclusive; NULL never passes)."""
    return project_order_summary(orders.where(F.col("amount") >= F.lit(threshold)))
