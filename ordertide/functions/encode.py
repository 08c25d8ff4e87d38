"""Rows to JSON message text, as the sinks and producers send them.

Keys keep the declared column order, NULL fields are written as ``null``,
decimals keep their scale (``142.50``) and timestamps are ISO-8601 UTC with
milliseconds (``2026-03-10T13:00:15.123Z``).  Fixed field order and format
keep the key bytes of an upsert record stable across retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.schema import ORDER_COLUMNS

JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": JSON_TIMESTAMP_FORMAT,
    "timeZone": "UTC",
}
JSON_READ_OPTIONS = {"timestampFormat": JSON_TIMESTAMP_FORMAT, "timeZone": "UTC"}

# Check SQL (DuckDB): the exact message text of every landed order.
ENCODE_ORDERS_JSON_SQL = """
SELECT '{"order_id":' || coalesce(to_json(order_id)::VARCHAR, 'null')
    || ',"customer_id":' || coalesce(to_json(customer_id)::VARCHAR, 'null')
    || ',"product_id":' || coalesce(to_json(product_id)::VARCHAR, 'null')
    || ',"amount":' || coalesce(CAST(amount AS VARCHAR), 'null')
    || ',"region":' || coalesce(to_json(region)::VARCHAR, 'null')
    || ',"event_time":' || coalesce('"' || strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%S.%g') || 'Z"', 'null')
    || '}' AS value
FROM order_events
"""


def json_text(*columns: str | Column) -> Column:
    """One JSON object with the given columns as fields, in the given order."""
    return F.to_json(F.struct(*columns), JSON_WRITE_OPTIONS)


def encode_orders(orders: DataFrame, columns: tuple[str, ...] = ORDER_COLUMNS) -> DataFrame:
    """One keyless JSON message (``value``) per order row."""
    return orders.select(json_text(*columns).alias("value"))


def upsert_records(rows: DataFrame, key_columns: tuple[str, ...], value_columns: tuple[str, ...] | None = None) -> DataFrame:
    """Key/value messages of an upsert topic: JSON key from the primary key, JSON value from the row."""
    values = value_columns or tuple(rows.columns)
    return rows.select(json_text(*key_columns).alias("key"), json_text(*values).alias("value"))


def decode_messages(messages: DataFrame, schema, value_col: str = "value") -> DataFrame:
    """Rows back from JSON messages written by ``encode_orders``/``json_text`` (exact round trip)."""
    parsed = F.from_json(F.col(value_col), schema, JSON_READ_OPTIONS)
    return messages.select(F.explode(F.array(parsed)).alias("m")).select("m.*")
