"""Keyed totals and event-time window aggregates.

All of them are one ``groupBy``: Spark aggregates partially before the shuffle,
so a hot customer or region sends one row per map task, not all its orders.
Window functions group by the ``window`` struct itself, which keeps the
watermark on a stream; the struct is flattened only after aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.functions.keys import JOIN_COLUMNS, key_from_join_columns, null_safe_key
from ordertide.schema import REVENUE_WINDOW, TOTAL_TYPE

# Check SQL (DuckDB) for the batch aggregates below.  Views carry the table names.
CUSTOMER_TOTALS_SQL = """
SELECT customer_id, COUNT(*) AS order_count,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount,
       timezone('UTC', MAX(event_time)) AS last_event_time
FROM order_events GROUP BY customer_id
"""

REGION_TOTALS_SQL = """
SELECT region, COUNT(*) AS order_count, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount
FROM order_events GROUP BY region
"""

WINDOW_REVENUE_BY_REGION_SQL = """
SELECT make_timestamp((epoch_ms(event_time) // 60000) * 60000 * 1000) AS window_start,
       make_timestamp((epoch_ms(event_time) // 60000 + 1) * 60000 * 1000) AS window_end,
       region, COUNT(*) AS order_count, CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount
FROM order_events WHERE event_time IS NOT NULL
GROUP BY ALL
"""

ORDERS_PER_MINUTE_SQL = """
SELECT make_timestamp((epoch_ms(event_time) // 60000) * 60000 * 1000) AS window_start,
       make_timestamp((epoch_ms(event_time) // 60000 + 1) * 60000 * 1000) AS window_end,
       COUNT(*) AS order_count
FROM order_events WHERE event_time IS NOT NULL
GROUP BY ALL
"""

REVENUE_PER_HOUR_SQL = """
SELECT make_timestamp((epoch_ms(event_time) // 3600000) * 3600000 * 1000) AS window_start,
       make_timestamp((epoch_ms(event_time) // 3600000 + 1) * 3600000 * 1000) AS window_end,
       CAST(SUM(amount) AS DECIMAL(18,2)) AS total_amount
FROM order_events WHERE event_time IS NOT NULL
GROUP BY ALL
"""

EVENTS_PER_5_MINUTES_SQL = """
SELECT make_timestamp((epoch_ms(event_time) // 300000) * 300000 * 1000) AS window_start,
       make_timestamp((epoch_ms(event_time) // 300000 + 1) * 300000 * 1000) AS window_end,
       COUNT(*) AS event_count
FROM order_events WHERE event_time IS NOT NULL
GROUP BY ALL
"""


def order_count(name: str = "order_count") -> Column:
    """Row count, duplicates and rows with NULL fields included."""
    return F.count(F.lit(1)).alias(name)


def total_amount(column: str = "amount", name: str = "total_amount") -> Column:
    """Exact decimal sum of non-NULL amounts as decimal(18,2); NULL if there are none.

    An overflow raises (ANSI mode) rather than wrapping or losing cents.
    """
    return F.sum(column).cast(TOTAL_TYPE).alias(name)


def last_event_time(column: str = "event_time", name: str = "last_event_time") -> Column:
    """The greatest event time, not the last to arrive."""
    return F.max(column).alias(name)


def customer_totals(orders: DataFrame) -> DataFrame:
    """Order count, spend and latest event time per ``customer_id`` (NULL is one group)."""
    return orders.groupBy("customer_id").agg(order_count(), total_amount(), last_event_time())


def customer_totals_keyed(orders: DataFrame) -> DataFrame:
    """``customer_totals`` grouped by the two join columns of ``customer_id`` (kept in front)."""
    keyed = orders.select(*null_safe_key(F.col("customer_id")), "amount", "event_time")
    totals = keyed.groupBy(*JOIN_COLUMNS).agg(order_count(), total_amount(), last_event_time())
    return totals.select(*JOIN_COLUMNS, key_from_join_columns("customer_id"),
                         "order_count", "total_amount", "last_event_time")


def region_totals(orders: DataFrame) -> DataFrame:
    """Order count and revenue per ``region`` over all time, with no window."""
    return orders.groupBy("region").agg(order_count(), total_amount())


def tumbling_window(size: str, column: str = "event_time") -> Column:
    """The epoch-aligned, half-open window ``[start, start + size)`` holding ``column``."""
    return F.window(column, size).alias("window")


def flatten_window(aggregated: DataFrame, *rest: str) -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end`` columns."""
    return aggregated.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *rest,
    )


def windowed(orders: DataFrame, size: str, keys: tuple[str, ...], aggregates: dict[str, Column]) -> DataFrame:
    """Aggregate orders per tumbling event-time window and ``keys``.

    ``aggregates`` maps output names to aggregate expressions.  Rows with no
    event time are left out.
    """
    grouped = orders.where(F.col("event_time").isNotNull()).groupBy(tumbling_window(size), *keys)
    aggregated = grouped.agg(*[expr.alias(name) for name, expr in aggregates.items()])
    return flatten_window(aggregated, *keys, *aggregates)


def window_revenue_by_region(orders: DataFrame, size: str = REVENUE_WINDOW) -> DataFrame:
    """Order count and revenue per region per tumbling window; empty windows give no row."""
    return windowed(
        orders, size, ("region",), {"order_count": order_count(), "total_amount": total_amount()}
    )


def window_order_counts(orders: DataFrame, size: str, name: str = "order_count") -> DataFrame:
    """Number of orders per tumbling window across all customers and regions."""
    return windowed(orders, size, (), {name: order_count()})


def window_revenue(orders: DataFrame, size: str) -> DataFrame:
    """Revenue per tumbling window across all customers and regions."""
    return windowed(orders, size, (), {"total_amount": total_amount()})
